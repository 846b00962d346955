"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998), estimated by joining count tables.

An n-gram is represented by its word ids, most recent first, zero-padded to the model order. The ids are stored as
columns in a DataFrame and as rows in a NumPy array. The model is a table of weights defined so that a text's log
probability is the sum of the weights of all its n-grams, of every order, found in the table. Scoring is therefore an
inner join and a sum, with no back-off logic:

- an n-gram's weight is its gain over backing off, ``log(p / (backoff * shorter_p))``;
- a context's weight is ``log(backoff)``, applied up front for the word that follows it.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    element_at,
    expr,
    least,
    lit,
    log,
    log1p,
    rint,
)

from panelwright.llm.arrays import (
    limit_batch_bytes,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)
from panelwright.llm.tables import discard, store
from panelwright.session import register_module_by_value

register_module_by_value(__name__)

BOUNDARY, UNKNOWN, FIRST_WORD = 1, 2, 3

# Weights are fixed-point integers in units of this many nats, so sums do not depend on the order of addition.
WEIGHT_UNIT = 2.0**-16

BLOCK_BYTES = 4 << 20

# The large tables (trigrams and above) are joined in this many sequential slices to reduce peak shuffle space.
_JOIN_SLICES = 4

# Maximum number of vocabulary entries (16 bytes each) to broadcast to the executors.
MAX_VOCABULARY_SIZE = 20_000_000

# Discounts for counts of 1, 2 and 3+, used when there is too little training data to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


@dataclass(frozen=True)
class Vocabulary:
    """Encodes texts as n-grams of word ids. ``words`` holds the sorted 64-bit hashes of known words and their ids."""

    words: Broadcast
    order: int

    @property
    def columns(self) -> list[str]:
        """Column names for an n-gram's word ids, most recent word first."""
        return [f"word_{lag}" for lag in range(self.order)]

    def numbers(self, words: pa.Array) -> np.ndarray:
        """Return each word's id, or ``UNKNOWN`` if it is out of vocabulary."""
        (vocab_hashes, vocab_ids), encoded = self.words.value, words.dictionary_encode()
        hashes = _hash_words(encoded.dictionary)
        word_ids = np.full(len(hashes), UNKNOWN)
        sort_idx = np.argsort(hashes)
        if len(vocab_hashes):
            vocab_idx = np.searchsorted(vocab_hashes, hashes[sort_idx], "right") - 1
            word_ids[sort_idx] = np.where(
                vocab_hashes[vocab_idx] == hashes[sort_idx],
                vocab_ids[vocab_idx],
                UNKNOWN,
            )
        return word_ids[encoded.indices.to_numpy()]

    def ngrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the highest-order n-gram at each position and the index of its text.

        Each text is padded on both sides with ``order - 1`` boundary tokens.
        """
        words, word_counts = split_words(texts)
        padding = self.order - 1
        lengths = np.where(word_counts > 0, word_counts + padding, 0)
        tokens = np.full(padding + lengths.sum(), BOUNDARY, np.int32)
        tokens[
            concat_ranges(padding + lengths_to_offsets(lengths)[:-1], word_counts)
        ] = self.numbers(words)
        ngrams = np.stack(
            [tokens[padding - lag : len(tokens) - lag] for lag in range(self.order)]
        )
        return ngrams, np.repeat(np.arange(len(texts)), lengths)


@dataclass(frozen=True)
class NgramModel:
    """A trained n-gram model.

    ``word_weights`` holds the unigram weights, indexed by word id. ``weights`` holds the higher-order n-grams with
    their ``weight`` and may contain multiple rows for the same n-gram.
    """

    vocabulary: Vocabulary
    word_weights: np.ndarray
    weights: DataFrame
    stored: Sequence[DataFrame] = ()

    def discard(self) -> None:
        """Release the materialized tables backing ``weights``."""
        discard(*self.stored)


def train_model(texts: DataFrame, order: int = 3) -> NgramModel:
    """Train a model on the full ``text`` of every row, tokenized on whitespace.

    The vocabulary contains every word that occurs at least twice. Singletons are mapped to the unknown token, whose
    probability is divided by the number of singletons. Only a hash, an id and a weight per vocabulary word are
    collected to the driver, and a vocabulary larger than ``MAX_VOCABULARY_SIZE`` raises ``ValueError``. The n-gram
    tables are not pruned and stay distributed. Null and empty texts are ignored; with no text, the model is uniform.
    """
    if order < 2:
        raise ValueError("Need an order of 2 or more.")
    texts = texts.select(coalesce("text", lit("")).alias("text"))
    word_lookup, n_singletons = _build_vocabulary(texts)
    vocabulary = Vocabulary(
        texts.sparkSession.sparkContext.broadcast(word_lookup), order
    )
    counts = _compute_adjusted_counts(texts, vocabulary)
    columns = vocabulary.columns
    discounts = _estimate_discounts(counts)

    def get_discount(length: int) -> Column:
        return element_at(
            lit(list(discounts[length])), least("count", lit(3)).cast("int")
        )

    def pad_to_order(df: DataFrame, word_cols: list[str], weight: Column) -> DataFrame:
        return df.select(*word_cols, *[lit(0)] * (order - len(word_cols)), weight).toDF(
            *columns, "weight"
        )

    unigram_counts = _to_dense_array(counts[1], vocabulary)
    unigram_probs = _unigram_probabilities(unigram_counts, discounts[1])
    # Word id 0 is unused, so its probability is just the uniform interpolation term.
    lower_order_prob = (col("count") - get_discount(1)) / max(
        int(unigram_counts.sum()), 1
    ) + float(unigram_probs[0])
    lower_order = counts[1].select(columns[0], lower_order_prob.alias("shorter_p"))
    weights, stored = [], []
    for length in range(2, order + 1):
        discount = get_discount(length)
        ngram_cols = columns[:length]
        context_cols = columns[1:length]
        contexts = (
            counts[length]
            .groupBy(context_cols)
            .agg(F.sum("count").alias("total"), F.sum(discount).alias("freed"))
        )
        stored.append(store(contexts, "ngram-contexts", context_cols[0]))
        contexts = stored[-1].withColumn("backoff", col("freed") / col("total"))

        # p = backoff * (own + shorter_p). Single-precision rounding error is far below WEIGHT_UNIT.
        discounted_term = (
            ((col("count") - discount) / col("freed")).cast("float").alias("own")
        )
        next_order_cols = (
            [expr("float(backoff * (own + shorter_p)) AS p")] if length < order else []
        )
        n_slices = _JOIN_SLICES if length > 2 else 1
        slice_dfs = []
        for slice_id in range(n_slices):
            # All three tables contain the previous word, so slicing on it shuffles each row in only one slice.
            in_slice = (
                col(columns[1]) % n_slices == slice_id if n_slices > 1 else lit(True)
            )
            slice_df = (
                counts[length]
                .where(in_slice)
                .join(contexts.where(in_slice).hint("shuffle_hash"), context_cols)
            )
            slice_df = slice_df.select(
                *ngram_cols, discounted_term, col("backoff").cast("float")
            )
            slice_df = slice_df.join(
                lower_order.where(in_slice).hint("shuffle_hash"), ngram_cols[:-1]
            )
            slice_df = slice_df.select(
                *ngram_cols,
                _weight(log1p(col("own") / col("shorter_p"))),
                *next_order_cols,
            )
            slice_dfs.append(store(slice_df, "ngram-weights", ngram_cols[0]))
        ngrams = functools.reduce(DataFrame.union, slice_dfs)
        stored = [*stored, *slice_dfs]
        discard(counts[length])
        if next_order_cols:
            lower_order = ngrams.select(*ngram_cols, col("p").alias("shorter_p"))
        weights += [
            pad_to_order(contexts, context_cols, _weight(log("backoff"))),
            pad_to_order(ngrams, ngram_cols, col("weight")),
        ]

    unigram_probs[UNKNOWN] /= max(n_singletons, 1)
    word_weights = np.rint(np.log(unigram_probs) / WEIGHT_UNIT) + _to_dense_array(
        weights[0].select(columns[0], "weight"), vocabulary
    )
    discard(counts[1])
    return NgramModel(
        vocabulary,
        word_weights.astype(np.int32),
        functools.reduce(DataFrame.union, weights[1:]),
        stored,
    )


def _weight(nats: Column) -> Column:
    return rint(nats / WEIGHT_UNIT).cast("int").alias("weight")


def _hash_words(words: pa.Array) -> np.ndarray:
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(words)
    ).view(np.int64)


def _to_dense_array(unigrams: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Collect a DataFrame of word ids and integer values into a dense array indexed by word id."""
    word_ids, values = (column.to_numpy() for column in unigrams.toArrow().columns)
    dense = np.zeros(len(vocabulary.words.value[0]) + FIRST_WORD, np.int64)
    dense[word_ids] = values
    return dense


def _build_vocabulary(texts: DataFrame) -> tuple[tuple[np.ndarray, np.ndarray], int]:
    """Return the sorted hashes and ids of words that occur at least twice, and the number of singletons.

    Frequent words get the smallest ids, which compress best.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_bytes(batches, "text", BLOCK_BYTES):
            words, counts = split_words(batch["text"])[0].value_counts().flatten()
            yield pa.record_batch([_hash_words(words), counts], ["word", "count"])

    counts = (
        texts.mapInArrow(count_words, "word long, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    counts = store(counts, "word-counts", "word")
    vocab_size, n_singletons = counts.agg(
        count_if(col("count") > 1), count_if(col("count") == 1)
    ).first()
    if vocab_size > MAX_VOCABULARY_SIZE:
        raise ValueError(
            f"The training text repeats {vocab_size} words, more than {MAX_VOCABULARY_SIZE}. Train on less."
        )
    vocab_table = counts.where(col("count") > 1).toArrow().sort_by("word")
    discard(counts)
    word_ids = np.empty(len(vocab_table), np.int32)
    word_ids[np.argsort(-vocab_table["count"].to_numpy(), kind="stable")] = (
        FIRST_WORD + np.arange(len(vocab_table))
    )
    return (vocab_table["word"].to_numpy(), word_ids), n_singletons


def _compute_adjusted_counts(
    texts: DataFrame, vocabulary: Vocabulary
) -> dict[int, DataFrame]:
    """Return count tables keyed by n-gram length.

    The highest order uses raw counts. Lower orders use continuation counts: the number of distinct preceding words.
    """
    order = vocabulary.order
    columns = vocabulary.columns

    def extract_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_bytes(batches, "text", BLOCK_BYTES):
            yield pa.record_batch(list(vocabulary.ngrams(batch["text"])[0]), columns)

    higher_order = texts.mapInArrow(
        extract_ngrams, ", ".join(f"{name} int" for name in columns)
    )
    counts = {}
    for length in range(order, 0, -1):
        higher_order = counts[length] = store(
            higher_order.groupBy(columns[:length]).count(), "ngram-counts", columns[0]
        )
    return counts


def _estimate_discounts(counts: dict[int, DataFrame]) -> dict[int, tuple[float, ...]]:
    """Estimate the three discounts for each n-gram length from the number of n-grams with counts of 1, 2, 3 and 4."""
    count_dfs = [
        df.select(lit(length).alias("length"), "count") for length, df in counts.items()
    ]
    by_length = functools.reduce(DataFrame.union, count_dfs).groupBy("length")
    discounts = dict.fromkeys(counts, _FALLBACK_DISCOUNTS)
    for length, *count_of_counts in by_length.agg(
        *[count_if(col("count") == count) for count in (1, 2, 3, 4)]
    ).collect():
        if all(count_of_counts):
            scale = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
            estimates = tuple(
                count
                - (count + 1)
                * scale
                * count_of_counts[count]
                / count_of_counts[count - 1]
                for count in (1, 2, 3)
            )
            if min(estimates) > 0:
                discounts[length] = estimates
    return discounts


def _unigram_probabilities(
    counts: np.ndarray, discounts: tuple[float, ...]
) -> np.ndarray:
    """Return unigram probabilities interpolated with a uniform distribution over words, boundary and unknown tokens."""
    uniform_prob = 1 / (len(counts) - 1)
    if not counts.any():
        return np.full(len(counts), uniform_prob)
    discount = np.array([0, *discounts])[np.minimum(counts, 3)]
    return (counts - discount + discount.sum() * uniform_prob) / counts.sum()
