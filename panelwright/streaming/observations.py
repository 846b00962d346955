"""Maintain monthly means and the latest features from a stream with duplicate, late and out-of-order rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    desc,
    inline,
    stddev_samp,
    struct,
    trunc,
    when,
)

from panelwright.functions.numbers import is_finite
from panelwright.operators.selection import first_per_group
from panelwright.session import register_module_by_value
from panelwright.sources.outputs import JobOutput
from panelwright.sources.stored_table import StoredTable
from panelwright.sources.tables import table_path
from panelwright.streaming.runner import run_available_now, stream_table

register_module_by_value(__name__)

OBSERVATIONS_SCHEMA = "obs_id long, series_id long, obs_date date, obs_value double"

# The largest window size used by the latest features.
RECENT_ROWS = 12


def _usable(observations: DataFrame) -> DataFrame:
    valid_df = observations.where(col("obs_date").isNotNull() & is_finite("obs_value"))
    return valid_df.select("series_id", "obs_date", "obs_id", "obs_value")


def _deduplicate_before_shuffle(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch. Streaming deduplication has no map-side step and sends all copies to one task."""
    for batch in batches:
        yield batch.take(np.unique(batch["obs_id"], return_index=True)[1])


class MonthlyMeans:
    """Maintains ``table`` with the mean and count per series and month.

    There is no watermark, because late rows must always be counted and duplicates can arrive at any time. The state
    store retains every ``obs_id``, and the cost of a micro-batch is proportional to its own size.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.folder = base_dir
        schema = "series_id long, month_start date, mean_value double, obs_count long"
        self.table = StoredTable(
            spark, f"{base_dir}/means", schema, ["series_id", "month_start"]
        )

    def run(self, observations: DataFrame) -> None:
        """Process all rows that have arrived since the last run and upsert the affected months."""
        valid_df = _usable(observations)
        means = (
            valid_df.mapInArrow(_deduplicate_before_shuffle, valid_df.schema)
            .dropDuplicates(["obs_id"])
            .groupBy("series_id", trunc("obs_date", "month").alias("month_start"))
            .agg(avg("obs_value").alias("mean_value"), count("*").alias("obs_count"))
        )
        writer = means.writeStream.outputMode("update").foreachBatch(self.table.upsert)
        run_available_now(
            observations.sparkSession, writer, f"{self.folder}/checkpoint"
        )


class LatestFeatures:
    """Maintains ``table`` with each series' latest observation and its lag, change, trend and volatility.

    Each row also stores the series' ``recent`` observations. The latest observations are always among those and the
    incoming rows, so no other state is needed: a duplicate either matches a row in ``recent`` and is dropped, or is
    too old to affect the features.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.folder = base_dir
        schema = (
            "series_id long, obs_id long, obs_date date, obs_value double, "
            "lag_1 double, change_3 double, ma_12 double, std_6 double, "
            "recent array<struct<obs_date: date, obs_id: long, obs_value: double>>"
        )
        self.table = StoredTable(spark, f"{base_dir}/features", schema, ["series_id"])

    def run(self, observations: DataFrame) -> None:
        """Process all rows that have arrived since the last run."""
        run_available_now(
            observations.sparkSession,
            _usable(observations).writeStream.foreachBatch(self.add_batch),
            f"{self.folder}/checkpoint",
        )

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert features for the series in one micro-batch. Only earlier versions are read, so replays are idempotent."""
        stored = self.table.read(before=batch_id, matching=batch_df.select("series_id"))
        candidates = batch_df.unionByName(
            stored.select("series_id", inline("recent"))
        ).distinct()
        recent = first_per_group(
            candidates,
            ["series_id"],
            [desc("obs_date"), desc("obs_id")],
            RECENT_ROWS,
            "age",
        )

        def nth_latest(n: int, column: str = "obs_value") -> Column:
            return F.max(when(col("age") == n, col(column)))

        def aggregate_last_n(n: int, agg_func: Callable[[Column], Column]) -> Column:
            return when(
                count("*") >= n, agg_func(when(col("age") <= n, col("obs_value")))
            )

        features = recent.groupBy("series_id").agg(
            *[
                nth_latest(1, column).alias(column)
                for column in ("obs_id", "obs_date", "obs_value")
            ],
            nth_latest(2).alias("lag_1"),
            (nth_latest(1) - nth_latest(4)).alias("change_3"),
            aggregate_last_n(12, avg).alias("ma_12"),
            aggregate_last_n(6, stddev_samp).alias("std_6"),
            collect_list(struct("obs_date", "obs_id", "obs_value")).alias("recent"),
        )
        self.table.upsert(features, batch_id)


def _stream_observations(output: JobOutput, data_dir: str, staged: bool) -> DataFrame:
    return stream_table(
        output.spark,
        table_path(data_dir, "observations"),
        OBSERVATIONS_SCHEMA,
        output.folder,
        staged,
    )


def stream_monthly_means(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, staged: bool = False
) -> DataFrame:
    """Process the observations as a stream and return the monthly means of each series."""
    output = JobOutput(spark, "stream_monthly_means", out_dir)
    means = MonthlyMeans(spark, output.folder)
    means.run(_stream_observations(output, data_dir, staged))
    return means.table.read()


def stream_latest_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, staged: bool = False
) -> DataFrame:
    """Process the observations as a stream and return each series' latest lag, change, trend and volatility."""
    output = JobOutput(spark, "stream_latest_features", out_dir)
    features = LatestFeatures(spark, output.folder)
    features.run(_stream_observations(output, data_dir, staged))
    return features.table.read().drop("recent")
