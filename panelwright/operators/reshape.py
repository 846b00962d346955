"""Wide/long reshaping, unions and panel joins."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    avg,
    col,
    collect_set,
    explode,
    lit,
    min_by,
    trunc,
    when,
)

from panelwright.functions.columns import ColumnOrName, as_column
from panelwright.operators.align import Calendar, build_calendar_grid
from panelwright.operators.partitioning import collect_bounded

MAX_PIVOT_COLUMNS = 10_000


def append(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def melt(
    wide_df: DataFrame,
    id_cols: Sequence[str],
    columns: Sequence[str] | None = None,
    variable_col: str = "period_label",
    value_col: str = "value",
) -> DataFrame:
    """Unpivot ``columns`` (by default all non-ID columns) to long format, keeping null values."""
    columns = (
        [column for column in wide_df.columns if column not in id_cols]
        if columns is None
        else columns
    )
    return wide_df.unpivot(
        list(map(as_column, id_cols)),
        list(map(as_column, columns)),
        variable_col,
        value_col,
    )


def pivot_mean(
    df: DataFrame,
    keys: Sequence[str],
    label: ColumnOrName,
    value: ColumnOrName,
    labels: Sequence[str] | None = None,
) -> DataFrame:
    """Pivot to one column per label, aggregating by mean. Keys with no non-null values are dropped.

    If ``labels`` is given, other labels are ignored and the input is scanned once, in a single aggregation.
    """
    label, value = as_column(label), as_column(value)
    df = df.where(value.isNotNull())
    if labels is None:
        label_rows = collect_bounded(
            df.select(label).dropna().distinct(), "pivot labels", MAX_PIVOT_COLUMNS
        )
        labels = sorted(row[0] for row in label_rows)
    df = df.where(label.isin(list(labels)))
    if not labels:
        return df.select(*keys).distinct()
    means = [avg(when(label == name, value)).alias(name) for name in labels]
    return df.groupBy(*keys).agg(*means)


def pivot_measures(
    cells_df: DataFrame, keys: Sequence[str], measures: Mapping[str, str]
) -> DataFrame:
    """Pivot the cells of a two-header export to one row per key, taking the text of each measure's leftmost cell."""
    leftmost_cells = [
        min_by("cell", when(col("measure") == header, col("col_no"))).alias(name)
        for name, header in measures.items()
    ]
    return (
        cells_df.where(col("measure").isin(*measures.values()))
        .groupBy(*keys)
        .agg(*leftmost_cells)
    )


def join_by_period(
    panel: DataFrame,
    period_df: DataFrame,
    keys: Sequence[str],
    date_col: str = "month_start",
    unit: str = "month",
) -> DataFrame:
    """Left join ``period_df``, which is unique on ``keys`` and ``period_start``, to the panel rows in each period.

    With ``unit="year"``, a yearly value is repeated for each month, not prorated. Unmatched rows get nulls.
    """
    joined = panel.withColumn("period_start", trunc(date_col, unit)).join(
        period_df, [*keys, "period_start"], "left"
    )
    added_cols = [
        name for name in period_df.columns if name not in (*keys, "period_start")
    ]
    return joined.select(*map(as_column, [*panel.columns, *added_cols]))


def outer_join_panels(
    panels: Mapping[str, DataFrame],
    keys: Sequence[str],
    calendar: Calendar,
    date_col: str = "month_start",
) -> DataFrame:
    """Full outer join any number of panels and the calendar, adding an ``in_<name>`` flag per panel.

    Panels must be unique on ``keys`` and ``date_col`` and have distinct measure names. They are unioned and aggregated
    once, which takes a single shuffle, whereas chained outer joins would take one per panel.
    """
    flag_cols = [f"in_{name}" for name in panels]
    unioned = append(
        panel.withColumn(flag, lit(True))
        for flag, panel in zip(flag_cols, panels.values())
    )
    value_cols = [
        name for name in unioned.columns if name not in (*keys, date_col, *flag_cols)
    ]
    return (
        append([unioned, build_calendar_grid(unioned, keys, calendar, date_col)])
        .groupBy(*keys, date_col)
        .agg(
            *[F.max(flag).isNotNull().alias(flag) for flag in flag_cols],
            *[F.max(as_column(name)).alias(name) for name in value_cols],
        )
    )


def collect_dates_by_key(
    panels: Iterable[DataFrame], keys: Sequence[str], date_col: str = "month_start"
) -> DataFrame:
    """Collect each key's distinct dates across all panels into a ``days`` array."""
    return (
        append(df.select(*keys, date_col) for df in panels)
        .groupBy(*keys)
        .agg(collect_set(date_col).alias("days"))
    )


def left_join_panels(
    dates_by_key: DataFrame,
    panels: Mapping[str, DataFrame],
    calendar: Calendar,
    date_col: str = "month_start",
) -> DataFrame:
    """Compute :func:`outer_join_panels` using left joins onto the output of :func:`collect_dates_by_key`.

    Unlike a full outer join, a left join preserves its input partitioning, so tables that are bucketed identically on
    the keys are joined without a shuffle.
    """
    joined = dates_by_key.withColumn(
        date_col, explode(array_union("days", calendar.periods()))
    ).drop("days")
    join_keys = joined.columns
    flag_cols = [f"in_{name}" for name in panels]
    for flag, panel in zip(flag_cols, panels.values()):
        joined = joined.join(panel.withColumn(flag, lit(True)), join_keys, "left")
    value_cols = map(as_column, joined.drop(*join_keys, *flag_cols).columns)
    return joined.select(
        *join_keys,
        *[col(flag).isNotNull().alias(flag) for flag in flag_cols],
        *value_cols,
    )
