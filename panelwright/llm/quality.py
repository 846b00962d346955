"""Classify document quality by comparing perplexity with that of trusted text, under a model trained on trusted text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from panelwright.functions.columns import ColumnOrName, as_column
from panelwright.llm.ngram_model import train_model
from panelwright.llm.perplexity import compute_perplexity, shard_model
from panelwright.llm.tables import store, select_texts, filter_by_ids
from panelwright.operators.partitioning import join_summary, with_summary
from panelwright.operators.quantiles import exact_quantiles
from panelwright.sources.outputs import logger

_HASH_BUCKETS = 1_000_000

# Score quantile used as a language's baseline (``level``). Low-quality documents cannot inflate it unless they make up
# nearly all of the language.
_LEVEL_QUANTILE = 0.2

# Weight of the pooled estimate in a language's cutoff, as an equivalent number of its own held-out documents.
_POOLED_WEIGHT = 5


def classify_quality(
    docs: DataFrame,
    trusted: DataFrame,
    language: ColumnOrName = "lang",
    order: int = 3,
    training_fraction: float = 0.5,
    max_training_docs: int | None = None,
    quantile: float = 0.95,
    tolerance: float = 2.0,
    cross_fit: bool = False,
) -> DataFrame:
    """Score each row and decide whether to keep it.

    Returns ``doc_id``, ``lang``, ``perplexity``, ``adjusted_perplexity``, ``threshold``, ``keep`` and ``calibrated``.

    ``trusted`` lists the ``doc_id`` of known good documents, all of which are used. They are split by a hash of the id:
    ``training_fraction`` of them train a Kneser-Ney model, with no cap by default. The rest are held out to calibrate
    the thresholds, because scores on training data are optimistically biased. For a smaller model, set
    ``max_training_docs`` to train on about that many per language at most and hold out the rest. Every document is
    scored in full, without truncation. A language's threshold is ``tolerance`` times its cutoff from
    :func:`compute_language_thresholds`, so almost nothing is dropped from a clean corpus. The threshold applies to the
    adjusted perplexity, which differs from the raw one only when words repeat consecutively.

    With ``cross_fit``, the two folds also swap roles, at the cost of training a second model. Every trusted document is
    then used for both training and calibration, and each document is scored by the model of the fold its id does not
    hash to, which avoids leakage. This requires a trusted document in each fold and cannot be combined with
    ``max_training_docs``.

    ``calibrated`` is false for a language with no held-out documents, whose threshold is estimated from the other
    languages. With no trusted documents there is no model: a warning is logged, and every document with a word is kept.
    The threshold is inclusive. Rows without words or without an id have a null perplexity and are not kept. A null
    language forms its own group, duplicate rows get identical results, and empty input gives empty output.
    """
    if cross_fit and max_training_docs is not None:
        raise ValueError(
            "Cross-fitting learns from every trusted document, so it takes no max_training_docs."
        )
    doc_languages = docs.select(
        col("doc_id").cast("long"), as_column(language).alias("lang")
    )
    splits = _split_train_holdout(
        doc_languages, trusted, training_fraction, max_training_docs
    )
    if splits.isEmpty():
        logger.warning(
            "None of the documents is trusted, so their quality cannot be judged."
        )
    texts = select_texts(docs)

    def train_and_score(train_filter: Column, eval_texts: DataFrame) -> DataFrame:
        model = train_model(filter_by_ids(texts, splits.where(train_filter)), order)
        sharded_model = shard_model(model)
        model.discard()
        return compute_perplexity(eval_texts, sharded_model)

    held_out = col("held_out")
    if cross_fit and splits.select(held_out).distinct().count() == 2:
        in_holdout_fold = _is_outside_sample(lit(training_fraction))
        perplexities = train_and_score(~held_out, texts.where(in_holdout_fold)).union(
            train_and_score(held_out, texts.where(~in_holdout_fold))
        )
        holdout_flags = splits.withColumn("held_out", lit(True))
    else:
        perplexities = train_and_score(~held_out, texts)
        holdout_flags = splits

    scored = store(
        doc_languages.join(perplexities, "doc_id", "left").join(
            holdout_flags, "doc_id", "left"
        ),
        "perplexity",
    )
    score_column = "adjusted_perplexity"
    threshold = (tolerance * col("cut")).alias("threshold")
    calibrated = (col("size") > 0).alias("calibrated")
    with_cutoffs = with_summary(
        scored, compute_language_thresholds(scored, score_column, quantile), ["lang"]
    )
    keep = coalesce(col(score_column) <= threshold, lit(False)).alias("keep")
    return with_cutoffs.select(
        "doc_id", "lang", "perplexity", score_column, threshold, keep, calibrated
    )


def compute_language_thresholds(
    scored: DataFrame, score_column: str, quantile: float
) -> DataFrame:
    """Return, per ``lang``, the cutoff ``cut`` that covers ``quantile`` of good documents, and the holdout ``size``.

    ``held_out`` is true or false for trusted documents and null for all others. The cutoff is a weighted mean of the
    language's own holdout quantile and a pooled estimate, so it shifts smoothly towards the former as labels are added.
    The pooled estimate is the language's baseline times the quantile of all holdout scores, each normalized by its own
    language's baseline. Baselines exclude training documents and count duplicate scores once. A language with only
    training documents falls back to its maximum score.
    """
    score = col(score_column)
    size = col("size")
    holdout = scored.where("held_out")
    distinct_scores = store(
        scored.groupBy("lang", score_column).agg(
            expr("every(held_out IS NOT FALSE) AS unseen")
        ),
        "scores",
    )
    max_score_agg = [F.max(score).alias("highest")]
    baselines = exact_quantiles(
        distinct_scores,
        when(col("unseen"), score),
        {"level": _LEVEL_QUANTILE},
        ["lang"],
        max_score_agg,
    )
    baselines = store(baselines, "language-levels")
    normalized = with_summary(holdout, baselines, ["lang"]).withColumn(
        score_column, score / col("level")
    )
    pooled_cutoff = col("level") * max(
        exact_quantiles(normalized, score_column, {"spread": quantile}).first()[0]
        or 1.0,
        1.0,
    )

    holdout_quantiles = exact_quantiles(
        holdout, score_column, {"own": quantile}, ["lang"], [count(score).alias("size")]
    )
    cutoff = (size * col("own") + _POOLED_WEIGHT * pooled_cutoff) / (
        size + _POOLED_WEIGHT
    )
    language_stats = join_summary(baselines, holdout_quantiles, ["lang"]).fillna(
        0, ["size", "own"]
    )
    return language_stats.select("lang", coalesce(cutoff, "highest").alias("cut"), size)


def _split_train_holdout(
    docs: DataFrame,
    trusted: DataFrame,
    training_fraction: float,
    max_training_docs: int | None,
) -> DataFrame:
    """Return each trusted ``doc_id`` in ``docs`` with a ``held_out`` flag."""
    trusted_docs = store(
        filter_by_ids(docs, trusted).groupBy("doc_id").agg(F.min("lang").alias("lang")),
        "trusted",
    )
    fraction = lit(training_fraction)
    if max_training_docs is not None:
        trusted_docs = with_summary(
            trusted_docs, trusted_docs.groupBy("lang").count(), ["lang"]
        )
        fraction = least(fraction, max_training_docs / col("count"))
    return trusted_docs.select("doc_id", _is_outside_sample(fraction).alias("held_out"))


def _is_outside_sample(fraction: Column) -> Column:
    """Return whether ``doc_id`` hashes outside the first ``fraction`` of the hash buckets."""
    return pmod(xxhash64("doc_id"), lit(_HASH_BUCKETS)) >= fraction * _HASH_BUCKETS
