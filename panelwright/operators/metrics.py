"""Evaluation metrics, computed for any number of models and folds at once.

Each function takes a DataFrame of predictions and the grouping ``keys`` that identify its models or folds. All of them
use partial aggregation before the shuffle, so one very large model run costs no more than many small ones.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    avg,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    inline,
    lit,
    size,
    stddev_pop,
    struct,
    transform,
    try_divide,
    var_pop,
    when,
)

from panelwright.operators.selection import all_finite
from panelwright.operators.tiers import PROBABILITY_COLUMNS, TIERS
from panelwright.operators.timeline import MIN_BLOCK_ROWS, Timeline


def _has_valid_labels(actual: str, predicted: str, classes: Sequence[str]) -> Column:
    return col(actual).isin(*classes) & col(predicted).isin(*classes)


def _divide_or_zero(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def accuracy(
    predictions_df: DataFrame,
    keys: Sequence[str] = (),
    actual: str = "tier",
    predicted: str = "predicted_tier",
    classes: Sequence[str] = TIERS,
) -> DataFrame:
    """Compute accuracy over the rows where both labels are valid; null for a group with no such rows."""
    is_correct = when(
        _has_valid_labels(actual, predicted, classes),
        (col(actual) == col(predicted)).cast("double"),
    )
    return predictions_df.groupBy(*keys).agg(avg(is_correct).alias("accuracy"))


def confusion_matrix(
    predictions_df: DataFrame,
    keys: Sequence[str] = (),
    actual: str = "tier",
    predicted: str = "predicted_tier",
    classes: Sequence[str] = TIERS,
) -> DataFrame:
    """Return the ``row_count`` for every (actual, predicted) pair of classes present in the group, including zeros."""
    is_actual = {label: col(actual) == label for label in classes}
    is_predicted = {label: col(predicted) == label for label in classes}
    is_present = {
        label: bool_or(is_actual[label] | is_predicted[label]) for label in classes
    }
    cells = [
        struct(
            lit(actual_label).alias(actual),
            lit(predicted_label).alias(predicted),
            count_if(is_actual[actual_label] & is_predicted[predicted_label]).alias(
                "row_count"
            ),
            (is_present[actual_label] & is_present[predicted_label]).alias("_occurs"),
        )
        for actual_label, predicted_label in itertools.product(classes, classes)
    ]
    return (
        predictions_df.where(_has_valid_labels(actual, predicted, classes))
        .groupBy(*keys)
        .agg(array(*cells).alias("_cells"))
        .select(*keys, inline("_cells"))
        .where("_occurs")
        .drop("_occurs")
    )


def classification_report(
    predictions_df: DataFrame,
    keys: Sequence[str] = (),
    actual: str = "tier",
    predicted: str = "predicted_tier",
    classes: Sequence[str] = TIERS,
) -> DataFrame:
    """Compute precision, recall, F1 and support per ``label`` present, plus ``macro`` and ``weighted`` averages.

    0/0 is treated as 0. Every row repeats the group's ``accuracy``.
    """
    metrics = ("precision_score", "recall_score", "f1_score")

    def build_class_row(label: str) -> Column:
        is_actual = col(actual) == label
        is_predicted = col(predicted) == label
        tp = count_if(is_actual & is_predicted)
        support = count_if(is_actual)
        num_predicted = count_if(is_predicted)
        values = (
            _divide_or_zero(tp, num_predicted),
            _divide_or_zero(tp, support),
            _divide_or_zero(2 * tp, support + num_predicted),
        )
        return when(
            support + num_predicted > 0, build_report_row(label, values, support)
        )

    def build_report_row(
        label: str, values: Sequence[Column], support: Column
    ) -> Column:
        metric_cols = [value.alias(metric) for metric, value in zip(metrics, values)]
        return struct(lit(label).alias("label"), *metric_cols, support.alias("support"))

    def average_metric(metric: str, weighted: bool) -> Column:
        terms = transform(
            "_lines",
            lambda row: row[metric] * row["support"] if weighted else row[metric],
        )
        total = aggregate(terms, lit(0.0), lambda acc, x: acc + x)
        return total / (col("_rows") if weighted else size("_lines"))

    average_rows = [
        build_report_row(
            label,
            [average_metric(metric, label == "weighted") for metric in metrics],
            col("_rows"),
        )
        for label in ("macro", "weighted")
    ]
    return (
        predictions_df.where(_has_valid_labels(actual, predicted, classes))
        .groupBy(*keys)
        .agg(
            array_compact(array(*map(build_class_row, classes))).alias("_lines"),
            count("*").alias("_rows"),
            avg((col(actual) == col(predicted)).cast("double")).alias("accuracy"),
        )
        .where(col("_rows") > 0)
        .select(*keys, inline(concat("_lines", array(*average_rows))), "accuracy")
    )


def r_squared(
    predictions_df: DataFrame,
    keys: Sequence[str],
    actual: str,
    predicted: str = "prediction",
) -> DataFrame:
    """Compute ``r2 = 1 - SSE/SST`` over the ``row_count`` rows where both values are finite.

    The score is null with fewer than two such rows. If the actual values are constant, it is 1 for a perfect
    prediction and 0 otherwise.
    """
    valid_actual = when(all_finite([actual, predicted]), col(actual))
    row_count = count(valid_actual)
    sse = F.sum((valid_actual - col(predicted)) ** 2)
    r2 = (
        when(row_count < 2, None)
        .when(F.min(valid_actual) == F.max(valid_actual), (sse == 0).cast("double"))
        .otherwise(1 - try_divide(sse, var_pop(valid_actual) * row_count))
    )
    return predictions_df.groupBy(*keys).agg(
        row_count.alias("row_count"), r2.alias("r2")
    )


def roc_auc(
    predictions_df: DataFrame,
    keys: Sequence[str] = (),
    actual: str = "tier",
    probabilities: Mapping[str, str] = PROBABILITY_COLUMNS,
    min_block_rows: int = MIN_BLOCK_ROWS,
) -> DataFrame:
    """Compute the exact one-vs-rest AUC of each class, such as ``auc_s``, and their unweighted mean ``macro_auc``.

    An AUC is null if the group has no positives or no negatives for that class. To avoid a pairwise join, rows are
    counted per distinct score, and each positive contributes the number of lower-scored negatives plus half of the
    tied ones (the Mann-Whitney U statistic).
    """
    is_valid = col(actual).isin(*probabilities) & all_finite(
        list(probabilities.values())
    )
    class_scores = [
        struct(
            lit(label).alias("_class"),
            when(col("_usable"), col(column)).alias("_score"),
            when(col("_usable"), col(actual) == label).alias("_positive"),
        )
        for label, column in probabilities.items()
    ]
    scores_df = predictions_df.withColumn("_usable", is_valid).select(
        *keys, inline(array(*class_scores))
    )
    counts_df = scores_df.groupBy(*keys, "_class", "_score").agg(
        count_if("_positive").alias("_positives"),
        count_if(~col("_positive")).alias("_negatives"),
    )
    score_timeline = Timeline([*keys, "_class"], ["_score"]).split_large(
        scores_df, min_block_rows
    )
    positives = col("_positives").cast("double")
    negatives = col("_negatives").cast("double")
    u_contribution = positives * (col("_negatives_so_far") - negatives / 2)

    def compute_auc(label: str) -> Column:
        u_statistic, total_positives, total_negatives = (
            F.sum(when(col("_class") == label, term))
            for term in (u_contribution, positives, negatives)
        )
        return try_divide(u_statistic, total_positives * total_negatives)

    auc_cols = {f"auc_{label.lower()}": compute_auc(label) for label in probabilities}
    row_count = (F.sum(col("_positives") + col("_negatives")) / len(auc_cols)).cast(
        "long"
    )
    return (
        score_timeline.running_total(counts_df, "_negatives", "_negatives_so_far")
        .groupBy(*keys)
        .agg(
            row_count.alias("row_count"),
            *[auc.alias(name) for name, auc in auc_cols.items()],
        )
        .withColumn("macro_auc", sum(map(col, auc_cols)) / len(auc_cols))
    )


def summarize_folds(
    fold_scores_df: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Compute each metric's non-null count, unweighted mean and population standard deviation across folds."""
    agg_exprs = [
        agg_expr
        for metric in metrics
        for agg_expr in (
            count(metric).alias(f"{metric}_folds"),
            avg(metric).alias(f"mean_{metric}"),
            stddev_pop(metric).alias(f"std_{metric}"),
        )
    ]
    return fold_scores_df.groupBy(*keys).agg(*agg_exprs)
