"""Jobs that incrementally update a stored table from a new batch instead of rebuilding it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, lit, struct

from panelwright.indicators.extractor import LINEAGE_COLUMNS
from panelwright.indicators.investment import EquipmentIndices
from panelwright.operators.partitioning import broadcast_if_small
from panelwright.plans.alignment import align_feed, format_aligned_months
from panelwright.session import materialize
from panelwright.sources.outputs import JobOutput
from panelwright.sources.stored_table import StoredTable
from panelwright.sources.tables import read_table

FIGURE_KEY = ("area_id", "domain_name", "index_type", "month_start")
MONTH_KEY = ("series_id", "month_start")

# An aligned value counts as changed if abs(new - old) exceeds this tolerance times (1 + abs(new)).
CHANGE_TOLERANCE = 1e-9


def _is_before(timestamp_col: str, cutoff: date) -> Column:
    return col(timestamp_col) < lit(cutoff).cast("timestamp_ntz")


class EquipmentReleases:
    """Stored equipment indices in which values from later releases supersede those from earlier ones.

    Each row stores the ``first`` and ``last`` release for its key, and the release count. These aggregates are
    order-independent, so the result does not depend on how files are batched. A ledger of merged files prevents a
    file from being counted twice.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        release_type = "struct<fetched_at: timestamp_ntz, file_id: long, index_value: double, provisional: boolean>"
        schema = (
            "area_id long, domain_name string, index_type string, month_start date, "
            f"first {release_type}, last {release_type}, release_count long"
        )
        self.table = StoredTable(spark, f"{base_dir}/figures", schema, FIGURE_KEY)
        self.ledger = StoredTable(
            spark, f"{base_dir}/merged_files", "file_id long", ["file_id"]
        )

    def merge(self, files: DataFrame) -> None:
        """Merge a batch of files. The ledger is written last, so an interrupted merge reruns under the same version."""
        version = self.ledger.next_version()
        extractor = EquipmentIndices(origin=(*LINEAGE_COLUMNS, "fetched_at"))
        new_sheets = extractor.sheets(files).join(
            self.ledger.read(), "file_id", "left_anti"
        )
        releases = materialize(
            extractor.series(new_sheets)
            .groupBy(*FIGURE_KEY, "file_id", "fetched_at")
            .agg(
                avg("index_value").alias("index_value"),
                bool_or("provisional").alias("provisional"),
            )
        )
        release_struct = struct("fetched_at", "file_id", "index_value", "provisional")
        updates = (
            releases.select(
                *FIGURE_KEY, release_struct.alias("first"), release_struct.alias("last")
            )
            .withColumns({"release_count": lit(1), "is_new": lit(True)})
            .unionByName(
                self.table.read(before=version, matching=releases.select("area_id")),
                allowMissingColumns=True,
            )
            .groupBy(*FIGURE_KEY)
            .agg(
                F.min("first").alias("first"),
                F.max("last").alias("last"),
                F.sum("release_count").alias("release_count"),
                bool_or("is_new").alias("is_new"),
            )
            .where("is_new")
            .drop("is_new")
        )
        self.table.upsert(updates, version)
        self.ledger.upsert(releases.select("file_id").distinct(), version)

    def read(self) -> DataFrame:
        """Return the current and original value for each key, as of the last completed merge."""
        return self.table.read(before=self.ledger.next_version()).select(
            *FIGURE_KEY,
            "last.index_value",
            col("first.index_value").alias("original_value"),
            "last.provisional",
            "last.file_id",
            "release_count",
        )


class AlignedPanel:
    """A stored, edge-filled monthly panel of the observation feed that can be refreshed with late-arriving rows."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        schema = (
            "series_id long, month_start date, fill_method string, aligned_value double"
        )
        self.table = StoredTable(spark, f"{base_dir}/panel", schema, MONTH_KEY)

    def build(self, feed: DataFrame) -> None:
        """Build the panel from all rows of ``feed`` and store it as version 0."""
        self.table.upsert(
            format_aligned_months(align_feed(feed, keep_empty_series=True)), 0
        )

    def refresh(self, feed: DataFrame, is_new: Column, version: int) -> DataFrame:
        """Realign only series with a row matching ``is_new``, upsert the months that differ, and return changed values.

        Idempotent: rerunning with the same version writes and returns the same rows.
        """
        affected_ids = broadcast_if_small(
            feed.where(is_new).select("series_id").distinct()
        )
        realigned = format_aligned_months(
            align_feed(
                feed.join(affected_ids, "series_id", "left_semi"),
                keep_empty_series=True,
            )
        )
        stored = self.table.read(before=version, matching=affected_ids)
        old = col("old_value")
        new = col("aligned_value")
        updates = materialize(
            realigned.join(
                stored.toDF(*MONTH_KEY, "old_method", "old_value"),
                list(MONTH_KEY),
                "left",
            ).where(
                ~(
                    old.eqNullSafe(new)
                    & col("old_method").eqNullSafe(col("fill_method"))
                )
            )
        )
        self.table.upsert(updates.select(realigned.columns), version)
        has_changed = (old.isNull() != new.isNull()) | (
            F.abs(new - old) > CHANGE_TOLERANCE * (1 + F.abs(new))
        )
        return updates.where(has_changed).select(
            *MONTH_KEY, old, new.alias("new_value")
        )


def merge_equipment_releases(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    second_load_from: date = date(2026, 1, 1),
) -> DataFrame:
    """Merge equipment index releases in two batches, replacing provisional values with revised ones."""
    files = read_table(spark, data_dir, "export_files")
    releases = EquipmentReleases(
        spark, JobOutput(spark, "merge_equipment_releases", out_dir).folder
    )
    releases.merge(files.where(_is_before("fetched_at", second_load_from)))
    releases.merge(files.where(~_is_before("fetched_at", second_load_from)))
    return releases.read()


def refresh_aligned_series(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    late_from: date = date(2026, 3, 1),
) -> DataFrame:
    """Refresh a stored panel with late-arriving observations and return the aligned values that changed."""
    feed = read_table(spark, data_dir, "observations")
    panel = AlignedPanel(
        spark, JobOutput(spark, "refresh_aligned_series", out_dir).folder
    )
    panel.build(feed.where(_is_before("received_at", late_from)))
    return panel.refresh(feed, ~_is_before("received_at", late_from), version=1)
