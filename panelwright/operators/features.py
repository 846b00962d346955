"""Lag, trend, volatility, momentum and growth features.

Steps are row offsets, not calendar intervals: six steps are six years in a yearly series. All features added in one
call share a single shuffle and sort.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, stddev_samp, when

from panelwright.functions.columns import ColumnOrName, as_column
from panelwright.functions.numbers import percent_change
from panelwright.operators.timeline import Timeline


@dataclass(frozen=True)
class Feature:
    """A window expression and the number of preceding and following rows it reads."""

    over: Callable[[WindowSpec], Column]
    before: int = 0
    after: int = 0


def _lag_comparison_feature(
    column: ColumnOrName, steps: int, compare: Callable[[Column, Column], Column]
) -> Feature:
    value = as_column(column)
    return Feature(
        lambda window: compare(value, F.lag(value, steps).over(window)),
        max(steps, 0),
        max(-steps, 0),
    )


def _rolling_feature(
    column: ColumnOrName, window_size: int, agg_func: Callable[[Column], Column]
) -> Feature:
    if window_size < 1:
        raise ValueError(f"A window needs at least one row, not {window_size}.")
    value = as_column(column)

    def build_expr(window: WindowSpec) -> Column:
        frame = window.rowsBetween(1 - window_size, 0)
        return when(
            count(value).over(frame) == window_size, agg_func(value).over(frame)
        )

    return Feature(build_expr, before=window_size - 1)


def lag(column: ColumnOrName, steps: int) -> Feature:
    """Build a feature for the value ``steps`` rows earlier. Negative steps give a lead."""
    return _lag_comparison_feature(column, steps, lambda _, lagged: lagged)


def change(column: ColumnOrName, steps: int) -> Feature:
    """Build a feature for the current value minus the value ``steps`` rows earlier."""
    return _lag_comparison_feature(column, steps, lambda value, lagged: value - lagged)


def growth(column: ColumnOrName, steps: int, zero_tolerance: float = 0.0) -> Feature:
    """Build a feature for the percent change from ``steps`` rows earlier; null where the lagged value is zero."""
    return _lag_comparison_feature(
        column,
        steps,
        lambda value, lagged: percent_change(value, lagged, zero_tolerance),
    )


def moving_average(column: ColumnOrName, window_size: int) -> Feature:
    """Build a rolling mean over the last ``window_size`` rows; null unless the window is full and has no nulls."""
    return _rolling_feature(column, window_size, avg)


def volatility(column: ColumnOrName, window_size: int) -> Feature:
    """Build a rolling sample standard deviation; null unless the last ``window_size`` rows all have a value."""
    return _rolling_feature(column, window_size, stddev_samp)


def add_features(
    df: DataFrame, timeline: Timeline, features: Mapping[str, Feature]
) -> DataFrame:
    """Add one column per named feature."""
    return timeline.slide(
        df,
        lambda window: {
            name: feature.over(window) for name, feature in features.items()
        },
        before=max((feature.before for feature in features.values()), default=0),
        after=max((feature.after for feature in features.values()), default=0),
    )


def add_lags(
    df: DataFrame,
    timeline: Timeline,
    column: str,
    steps: Sequence[int],
    name_template: str = "{column}_lag_{n}",
) -> DataFrame:
    """Add a lag column for each offset in ``steps``."""
    return add_features(
        df,
        timeline,
        {name_template.format(column=column, n=n): lag(column, n) for n in steps},
    )


def add_moving_averages(
    df: DataFrame,
    timeline: Timeline,
    column: str,
    window_sizes: Sequence[int],
    name_template: str = "{column}_ma_{n}",
) -> DataFrame:
    """Add a moving average column for each window size."""
    return add_features(
        df,
        timeline,
        {
            name_template.format(column=column, n=n): moving_average(column, n)
            for n in window_sizes
        },
    )


def add_rates_of_change(
    df: DataFrame,
    timeline: Timeline,
    column: str,
    steps: Sequence[int],
    name_template: str = "{column}_roc_{n}",
    forward_fill_nulls: bool = True,
) -> DataFrame:
    """Add a percent change column for each offset in ``steps``. By default, nulls are forward-filled first."""
    source_col = column
    if forward_fill_nulls:
        source_col = "_carried"
        df = timeline.carry(df, forward={source_col: column})
    rate_features = {
        name_template.format(column=column, n=n): growth(source_col, n) for n in steps
    }
    return add_features(df, timeline, rate_features).drop("_carried")
