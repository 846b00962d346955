"""Jobs that evaluate the model runs recorded in ``prediction_log``. Rows with malformed tiers or values are ignored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelwright.operators import metrics
from panelwright.operators.reshape import append
from panelwright.sources.tables import read_table

RUN_KEY = ("run_id",)
RUN_FOLD_KEY = ("run_id", "fold")


def _read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_log")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's predictions by actual and predicted tier, including zero counts."""
    return metrics.confusion_matrix(
        _read_prediction_log(spark, data_dir), RUN_KEY, "actual_tier"
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per run and tier, plus each run's averages and accuracy."""
    report = metrics.classification_report(
        _read_prediction_log(spark, data_dir), RUN_KEY, "actual_tier"
    )
    return report.withColumnRenamed("label", "tier_label")


def r_squared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute R-squared of the numeric predictions per run and fold."""
    return metrics.r_squared(
        _read_prediction_log(spark, data_dir),
        RUN_FOLD_KEY,
        "actual_value",
        "predicted_value",
    )


def roc_auc_one_vs_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact one-vs-rest ROC AUC of each tier per run and fold."""
    return metrics.roc_auc(
        _read_prediction_log(spark, data_dir), RUN_FOLD_KEY, "actual_tier"
    )


def fold_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of accuracy and AUC across each run's folds."""
    predictions = _read_prediction_log(spark, data_dir)
    auc_scores = metrics.roc_auc(predictions, RUN_FOLD_KEY, "actual_tier").select(
        *RUN_KEY, col("macro_auc").alias("auc")
    )
    fold_scores = append(
        [metrics.accuracy(predictions, RUN_FOLD_KEY, "actual_tier"), auc_scores]
    )
    return metrics.summarize_folds(fold_scores, RUN_KEY, ["accuracy", "auc"])
