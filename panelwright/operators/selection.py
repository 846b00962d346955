"""Column selection, row filtering and deduplication beyond a plain ``select`` or ``where``."""

from __future__ import annotations

import operator
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, desc, lit, row_number, struct

from panelwright.functions.columns import ColumnOrName
from panelwright.functions.numbers import is_finite
from panelwright.functions.text import WHITESPACE
from panelwright.operators.partitioning import join_summary


def trim_column_names(rows: DataFrame) -> DataFrame:
    """Strip leading and trailing whitespace from all column names."""
    return rows.toDF(*[name.strip(WHITESPACE) for name in rows.columns])


def columns_matching(rows: DataFrame, pattern: str) -> list[str]:
    """Return the column names that fully match a regular expression, in schema order."""
    return [name for name in rows.columns if re.fullmatch(pattern, name, re.ASCII)]


def all_finite(columns: Sequence[ColumnOrName]) -> Column:
    """Return a predicate for rows in which none of ``columns`` is null, NaN or infinite."""
    return reduce(operator.and_, map(is_finite, columns))


def complete_rows(rows: DataFrame, columns: Sequence[ColumnOrName]) -> DataFrame:
    """Keep the rows in which all of ``columns`` are finite."""
    return rows.where(all_finite(columns))


def filter_with_fallback(
    rows: DataFrame, keys: Sequence[str], preferred: Column, fallback: Column
) -> DataFrame:
    """Keep each group's rows that match ``preferred``, or those matching ``fallback`` if none do. Adds ``is_fallback``.

    Groups must be bounded in size, such as the lines of a single file. Aggregate larger groups first.
    """
    return (
        rows.where(preferred | fallback)
        .withColumn("is_fallback", ~coalesce(preferred, lit(False)))
        .withColumn(
            "_falls_back", bool_and("is_fallback").over(Window.partitionBy(*keys))
        )
        .where(col("_falls_back") | ~col("is_fallback"))
        .drop("_falls_back")
    )


def first_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    count: int = 1,
    rank: str | None = None,
) -> DataFrame:
    """Return the first ``count`` rows of each group, optionally with a 1-based ``rank`` column.

    Spark limits each input partition to ``count`` rows per group before the shuffle, so hot keys do not cause skew.
    """
    rank_col = rank or "_rank"
    ranked = rows.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.where(col(rank_col) <= count).drop("_rank")


def keep_first(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate on ``keys`` using map-side aggregation, keeping the first row and adding ``dropped_count``."""
    other_cols = [name for name in rows.columns if name not in (*keys, *order)]
    return (
        rows.groupBy(*keys)
        .agg(
            F.min(struct(*order, *other_cols)).alias("_first"),
            (F.count("*") - 1).alias("dropped_count"),
        )
        .select(*keys, "_first.*", "dropped_count")
    )


def head_and_tail(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], count: int = 5
) -> DataFrame:
    """Return each series' first and last ``count`` rows, deduplicated, with ``from_start`` and ``from_end`` ranks."""
    head = first_per_group(rows, keys, order, count, rank="from_start")
    tail = first_per_group(
        rows, keys, [desc(name) for name in order], count, rank="from_end"
    )
    lengths = rows.groupBy(*keys).agg(F.count("*").alias("_length"))
    rank_sum = col("_length") + 1
    return (
        join_summary(
            head.unionByName(tail, allowMissingColumns=True), lengths, keys, "inner"
        )
        .where(col("from_end").isNull() | (rank_sum - col("from_end") > count))
        .withColumns(
            {
                "from_start": coalesce("from_start", rank_sum - col("from_end")),
                "from_end": coalesce("from_end", rank_sum - col("from_start")),
            }
        )
        .drop("_length")
    )
