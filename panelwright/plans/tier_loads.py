"""Incrementally update tier cut points as loads arrive, without rescanning earlier loads."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from panelwright.operators.partitioning import count_by_label
from panelwright.operators.quantile_summaries import (
    RANK_ERROR,
    estimate_quantiles,
    merge,
    build_quantile_summary,
    compact_summary,
)
from panelwright.operators.tiers import (
    CUT_COLUMNS,
    STANDARD_LEVELS,
    TierLevels,
    apply_cuts,
)
from panelwright.plans.subjects import FIRST_TEST_MONTH, INVESTING
from panelwright.sources.files import StorePath
from panelwright.sources.outputs import JobOutput
from panelwright.sources.tables import PANEL_KEY, read_table


@dataclass(frozen=True)
class IncrementalTierTable:
    """A table partitioned by load ID. Each load is tiered using cut points over all loads up to and including it.

    ``<folder>/summary/load=<n>`` holds a cumulative quantile summary of the finite target values, grouped by ``keys``
    and accurate to within ``rank_error``. ``<folder>/rows/load=<n>`` holds the load's rows. It is written last, so a
    failed load is safe to retry.
    """

    spark: SparkSession
    folder: str
    target: str
    keys: Sequence[str] = ()
    levels: TierLevels = STANDARD_LEVELS
    rank_error: float = RANK_ERROR

    def apply(self, load_id: int, df: DataFrame) -> None:
        """Update the cut points using only the stored summary and ``df``, then append the rows with their ``tier``.

        Idempotent: reapplying a completed load is a no-op. A new load must have a higher ID than all previous loads.
        """
        completed_loads = self.loads()
        if load_id in completed_loads:
            return
        if completed_loads and load_id < completed_loads[-1]:
            raise ValueError(
                f"Load {load_id} comes too late: load {completed_loads[-1]} is already labelled."
            )
        previous_summaries = [
            self._summary(previous_id) for previous_id in completed_loads[-1:]
        ]
        summary = merge(
            [
                *previous_summaries,
                build_quantile_summary(df, self.target, self.keys, self.rank_error),
            ],
            self.keys,
        )
        compact_summary(summary, self.keys, self.rank_error).write.mode(
            "overwrite"
        ).parquet(self._path("summary", load_id))
        tiered_df = apply_cuts(df, self.target, self.cuts(load_id), self.keys).fillna(
            0, "value_count"
        )
        tiered_df.write.mode("overwrite").parquet(self._path("rows", load_id))

    def loads(self) -> list[int]:
        """Return the IDs of the completed loads in ascending order."""
        started_loads = StorePath(self.spark, f"{self.folder}/rows").numbered("load")
        return [
            load_id
            for load_id in started_loads
            if StorePath(self.spark, self._path("rows", load_id)).is_complete()
        ]

    def cuts(self, load_id: int) -> DataFrame:
        """Return the ``value_count`` and cut points as of the given load."""
        return estimate_quantiles(
            self._summary(load_id), self.levels.by_cut_column(), self.keys
        )

    def read(self) -> DataFrame:
        """Read the rows of all completed loads with their ``load``, ``value_count``, cut points and ``tier``."""
        reader = self.spark.read.option("basePath", f"{self.folder}/rows")
        return reader.parquet(
            *[self._path("rows", load_id) for load_id in self.loads()]
        )

    def _summary(self, load_id: int) -> DataFrame:
        return self.spark.read.parquet(self._path("summary", load_id))

    def _path(self, table: str, load_id: int) -> str:
        return f"{self.folder}/{table}/load={load_id}"


def refresh_tier_cuts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_load: int = FIRST_TEST_MONTH.year - 1,
) -> DataFrame:
    """Assign each month of the investing panel a telecom output tier, using the cut points as of its year's load.

    The initial load covers all months through the end of the year ``first_load``; each later year is a separate load.
    A rerun with the same ``out_dir`` reads only the years after the last stored load and leaves existing rows
    unchanged.
    """
    tier_table = IncrementalTierTable(
        spark, JobOutput(spark, "refresh_tier_cuts", out_dir).folder, INVESTING.target
    )
    panel = read_table(spark, data_dir, "investing_base").select(
        *PANEL_KEY, INVESTING.target
    )
    month = col("month_start")
    tier_table.apply(first_load, panel.where(month <= date(first_load, 12, 31)))
    pending_df = panel.where(month > date(tier_table.loads()[-1], 12, 31))
    for year in count_by_label(pending_df.select(F.year(month).alias("year")), "year"):
        tier_table.apply(
            year, panel.where(month.between(date(year, 1, 1), date(year, 12, 31)))
        )
    return tier_table.read().select(
        *PANEL_KEY, col("load").alias("load_year"), "value_count", *CUT_COLUMNS, "tier"
    )
