"""Streaming inference on incoming monthly records with a saved tier model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelwright.models.logistic import TierLogistic
from panelwright.operators.tiers import PREDICTION_COLUMNS
from panelwright.plans.linear_models import fit_hiring_logistic
from panelwright.plans.subjects import HIRING_BASE
from panelwright.sources.files import StorePath
from panelwright.sources.outputs import JobOutput
from panelwright.sources.tables import PANEL_KEY, read_table, table_path
from panelwright.streaming.runner import run_available_now, stream_table

HIRING_RECORDS_SCHEMA = "area_id long, month_start date, " + ", ".join(
    f"{name} double" for name in HIRING_BASE.features
)


def score_new_records(
    records: DataFrame, model_path: str, output_dir: str
) -> DataFrame:
    """Score new records, append them to the scores table in ``output_dir``, and return the full table.

    Records are deduplicated by area and month, so rows replayed after source file compaction are not scored twice.
    """
    spark = records.sparkSession
    scores_path = f"{output_dir}/scores"
    scores = TierLogistic.load(spark, model_path).score(
        records.dropDuplicates(list(PANEL_KEY))
    )
    scores = scores.select(*PANEL_KEY, "is_scored", *PREDICTION_COLUMNS)
    run_available_now(
        spark,
        scores.writeStream.format("parquet").option("path", scores_path),
        f"{output_dir}/checkpoint",
    )
    return spark.read.schema(scores.schema).parquet(scores_path)


def stream_tier_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    refit: bool = False,
    staged: bool = False,
) -> DataFrame:
    """Stream the hiring records through a saved logistic model and return their tier probabilities.

    Each model is stored with its scores in a ``generation=<number>`` directory, and a resumed run uses the latest one.
    ``refit`` starts a new generation: it fits a model on the current table and rescores every record.
    """
    output_root = JobOutput(spark, "stream_tier_scoring", out_dir).folder
    generations = StorePath(spark, output_root).numbered("generation")
    generation_dir = (
        f"{output_root}/generation={generations[-1] + refit if generations else 0}"
    )
    if not StorePath(spark, f"{generation_dir}/model").is_complete():
        fit_hiring_logistic(read_table(spark, data_dir, "hiring_base")).save(
            spark, f"{generation_dir}/model"
        )
    records = stream_table(
        spark,
        table_path(data_dir, "hiring_base"),
        HIRING_RECORDS_SCHEMA,
        generation_dir,
        staged,
    )
    return score_new_records(records, f"{generation_dir}/model", generation_dir)
