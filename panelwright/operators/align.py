"""Resample series of any frequency to a common calendar.

Series stay in long format: key columns, ``period_start`` and ``value``. Raw rows are first reduced to one mean per
period with map-side aggregation, so later window partitions are bounded by the calendar length regardless of input
size. Missing periods are then generated from the preceding observation, which avoids a join with a calendar table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from enum import Enum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    floor,
    inline,
    lag,
    lead,
    lit,
    month,
    sequence,
    struct,
    transform,
    when,
    year,
)

from panelwright.functions.columns import ColumnOrName, as_column
from panelwright.functions.numbers import is_finite
from panelwright.operators.partitioning import partition_for_compute

_EPOCH = date(1970, 1, 1)


class Frequency(Enum):
    """The length of a calendar period. The value is its number of whole months."""

    DAY = 0
    MONTH = 1
    QUARTER = 3
    YEAR = 12

    def index(self, date_col: ColumnOrName) -> Column:
        """Return the index of the period containing ``date_col``, counted from the Unix epoch."""
        date_col = as_column(date_col)
        if self is Frequency.DAY:
            return datediff(date_col, lit(_EPOCH))
        return floor(
            ((year(date_col) - _EPOCH.year) * 12 + month(date_col) - 1) / self.value
        ).cast("int")

    def start(self, index: Column) -> Column:
        """Return the start date of the period with the given index."""
        if self is Frequency.DAY:
            return date_add(lit(_EPOCH), index)
        return add_months(lit(_EPOCH), index * self.value)


@dataclass(frozen=True)
class Calendar:
    """An inclusive range of periods, from the one containing ``first`` to the one containing ``last``.

    A bound of ``None`` is open: each series then starts at its own first observation or ends at its own last.
    """

    first: date | None = date(1995, 1, 1)
    last: date | None = date(2025, 12, 1)
    frequency: Frequency = Frequency.MONTH

    def __post_init__(self) -> None:
        if self.first and self.last and self.first > self.last:
            raise ValueError(
                f"The calendar ends on {self.last}, before it begins on {self.first}."
            )

    def contains(self, date_col: ColumnOrName) -> Column:
        """Return whether ``date_col`` is within the calendar. The bounds are constant-folded for predicate pushdown."""
        in_range = as_column(date_col).isNotNull()
        if self.first:
            in_range &= as_column(date_col) >= self.frequency.start(self.first_index())
        if self.last:
            in_range &= as_column(date_col) < self.frequency.start(
                self.last_index() + 1
            )
        return in_range

    def first_index(self) -> Column:
        """Return the index of the first period, or null if the calendar has no lower bound."""
        return self.frequency.index(lit(self.first).cast("date"))

    def last_index(self) -> Column:
        """Return the index of the last period, or null if the calendar has no upper bound."""
        return self.frequency.index(lit(self.last).cast("date"))

    def periods(self) -> Column:
        """Return an array of all period start dates. Both bounds must be set."""
        if not (self.first and self.last):
            raise ValueError("An open calendar has no list of periods.")
        return transform(
            sequence(self.first_index(), self.last_index()),
            lambda index: self.frequency.start(index),
        )


STANDARD_CALENDAR = Calendar()
OPEN_MONTHS = Calendar(None, None)
OPEN_YEARS = Calendar(None, None, Frequency.YEAR)


def build_calendar_grid(
    df: DataFrame,
    keys: Sequence[str],
    calendar: Calendar,
    output_col: str = "period_start",
) -> DataFrame:
    """Return one row for each combination of a distinct key in ``df`` and a calendar period."""
    return (
        df.select(*keys).distinct().withColumn(output_col, explode(calendar.periods()))
    )


def unpivot_to_series(
    df: DataFrame,
    keys: Sequence[str],
    date_col: ColumnOrName,
    value_cols: Sequence[str] | Mapping[str, ColumnOrName],
) -> DataFrame:
    """Unpivot value columns to long format: the keys, ``series_name``, ``period_start`` and ``value``.

    Each series is named after its column, unless ``value_cols`` is a mapping from series names to columns.
    """
    series_cols = (
        value_cols
        if isinstance(value_cols, Mapping)
        else dict(zip(value_cols, value_cols))
    )
    structs = [
        struct(
            lit(name).alias("series_name"),
            as_column(value).cast("double").alias("value"),
        )
        for name, value in series_cols.items()
    ]
    return df.select(
        *keys, as_column(date_col).alias("period_start"), inline(array(*structs))
    )


def compute_period_means(
    df: DataFrame,
    keys: Sequence[str],
    calendar: Calendar,
    date_col: ColumnOrName = "period_start",
    value_col: ColumnOrName = "value",
    keep_empty_series: bool = False,
) -> DataFrame:
    """Average the finite values per series and period. Return the keys, ``period_start``, ``value`` and ``obs_count``.

    With ``keep_empty_series``, a series' invalid rows collapse into one placeholder row with a null period. This lets
    :func:`align_to_calendar` include series that have no valid values, without a second scan.
    """
    is_valid = is_finite(value_col) & calendar.contains(date_col)
    period = calendar.frequency.start(calendar.frequency.index(date_col))
    value_col = as_column(value_col)
    if keep_empty_series:
        period = when(is_valid, period)
        value_col = when(is_valid, value_col)
    else:
        df = df.where(is_valid)
    return df.groupBy(*keys, period.alias("period_start")).agg(
        avg(value_col).alias("value"), count(value_col).alias("obs_count")
    )


def align_to_calendar(
    means_df: DataFrame, keys: Sequence[str], calendar: Calendar
) -> DataFrame:
    """Gap-fill the output of :func:`compute_period_means` to one row per series and period, adding ``fill_method``.

    ``observed`` periods keep their mean and count. Gaps are ``interpolated`` linearly by period. ``leading`` periods
    are backfilled from the first mean, and ``carried`` periods are forward-filled from the last. A series with no
    observations is marked ``none`` and is null throughout.
    """
    frequency = calendar.frequency
    series_window = Window.partitionBy(*keys).orderBy("_anchor")
    anchor = col("_anchor")
    next_anchor = col("_next_anchor")
    period = col("_period")
    value = col("value")
    anchors_df = (
        partition_for_compute(means_df, *keys)
        .withColumn("_anchor", frequency.index("period_start"))
        .withColumns(
            {
                "_is_first": lag(anchor).over(series_window).isNull(),
                "_next_anchor": lead(anchor).over(series_window),
                "_next_value": lead(value).over(series_window),
            }
        )
        .where(anchor.isNotNull() | next_anchor.isNull())
    )
    period_range = sequence(
        coalesce(when(col("_is_first"), calendar.first_index()), anchor),
        coalesce(next_anchor - 1, calendar.last_index(), anchor),
    )
    in_gap = (period > anchor) & next_anchor.isNotNull()
    interpolated_value = value + (col("_next_value") - value) / (
        next_anchor - anchor
    ) * (period - anchor)
    fill_method = (
        when(period == anchor, "observed")
        .when(in_gap, "interpolated")
        .when(period < anchor, "leading")
        .when(period > anchor, "carried")
        .otherwise("none")
    )
    has_counts = "obs_count" in means_df.columns
    count_cols = (
        [when(period == anchor, col("obs_count")).otherwise(0).alias("obs_count")]
        if has_counts
        else []
    )
    return anchors_df.withColumn("_period", explode(period_range)).select(
        *keys,
        frequency.start(period).alias("period_start"),
        fill_method.alias("fill_method"),
        when(in_gap, interpolated_value).otherwise(value).alias("value"),
        *count_cols,
    )


def observed_value() -> Column:
    """Return the value of an aligned row if it was observed, or null if it was filled."""
    return when(col("fill_method") == "observed", col("value"))


def known_value() -> Column:
    """Return the value of an aligned row, or null for periods before the series' first observation."""
    return when(
        col("fill_method").isin("observed", "interpolated", "carried"), col("value")
    )


def upsample_yearly_to_monthly(
    yearly_df: DataFrame, keys: Sequence[str], divisor: Column | float = 12
) -> DataFrame:
    """Upsample yearly :func:`compute_period_means` output to monthly by interpolating between January values.

    Use a divisor of 12 for totals and 1 for levels and rates; it may be an expression over the keys. A series ends in
    January of its last year, and the monthly values do not necessarily sum to the yearly value.
    """
    monthly_df = align_to_calendar(yearly_df, keys, OPEN_MONTHS)
    return monthly_df.select(
        *keys, "period_start", (col("value") / divisor).alias("value")
    )
