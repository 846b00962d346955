"""Helpers for repartitioning, size checks and joining per-group summaries back to their rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, Row
from pyspark.sql.functions import broadcast, col, lit

from panelwright.functions.columns import as_column
from panelwright.session import materialize

# Maximum row count for broadcasting a narrow summary (keys and a few numeric columns).
MAX_BROADCAST_ROWS = 200_000

# Maximum number of distinct class labels or calendar periods to collect to the driver.
MAX_LABELS = 100_000


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan that has fewer splits than there are cores; larger scans are not shuffled.

    Intended for compact rows that are expensive to process, such as whole compressed files. Call it before any join or
    shuffle, because counting the partitions afterwards would execute that shuffle.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if rows.isStreaming or rows.rdd.getNumPartitions() >= cores:
        return rows
    return rows.repartition(cores, *keys)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def partition_for_compute(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` before a stage that is compute-heavy relative to its input size.

    An explicit partition count stops adaptive query execution (AQE) from coalescing the small partitions.
    """
    return rows.repartition(get_shuffle_partitions(rows), *keys) if keys else rows


def deal(rows: DataFrame, group: str, tasks: int) -> GroupedData:
    """Group by a zero-based integer column, assigning the groups round-robin to ``tasks`` partitions.

    Hash partitioning a few expensive groups would cause skew, giving some tasks several groups and others none.
    """
    rows = rows.withColumn(group, col(group).cast("int"))
    return rows.repartitionById(tasks, group).groupBy(group)


def collect_bounded(
    rows: DataFrame, description: str, limit: int = MAX_LABELS
) -> list[Row]:
    """Collect up to ``limit`` rows, raising ``ValueError`` if there are more to avoid exhausting driver memory."""
    collected = rows.head(limit + 1)
    if len(collected) > limit:
        raise ValueError(f"Expected at most {limit} {description}.")
    return collected


def count_by_label(rows: DataFrame, label: str) -> dict:
    """Count rows per value of a low-cardinality column, such as a class or calendar period, sorted by value."""
    counts = collect_bounded(
        rows.groupBy(as_column(label)).count(), f"values of {label}"
    )
    return dict(sorted(counts, key=lambda row: (row[0] is not None, row[0])))


def fits_broadcast(row_count: int) -> bool:
    """Return whether a narrow table with this many rows is small enough to broadcast."""
    return row_count <= MAX_BROADCAST_ROWS


def broadcast_if_small(summary: DataFrame, row_count: int | None = None) -> DataFrame:
    """Add a broadcast hint if the summary is small enough. Without ``row_count``, materialize and count it first.

    Larger summaries use a shuffle join, where AQE splits skewed partitions.
    """
    if row_count is None:
        summary = materialize(summary)
        row_count = summary.count()
    return broadcast(summary) if fits_broadcast(row_count) else summary


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a summary with one row per group to that group's rows, using null-safe equality on the keys."""
    aliases = {key: f"_key_{i}" for i, key in enumerate(keys)}
    join_condition = [
        as_column(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return rows.join(summary.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def with_summary(rows: DataFrame, summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a summary's columns to the rows with a join (broadcast if small), or as literals if there are no keys."""
    if keys:
        return join_summary(rows, broadcast_if_small(summary), keys)
    values = summary.first() or [None] * len(summary.columns)
    return rows.withColumns(
        {
            field.name: lit(value).cast(field.dataType)
            for field, value in zip(summary.schema, values, strict=True)
        }
    )
