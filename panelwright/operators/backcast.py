"""Backcasting: estimating values for the periods before a series' first observation.

The operators take the output of :func:`panelwright.operators.align.align_to_calendar` and process each series in
descending time order. They reuse its partitioning, so they add one sort and no shuffle, and the calendar length bounds
the size of every window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expm1,
    lag,
    last,
    lit,
    log,
    regr_intercept,
    regr_slope,
    stddev_samp,
    when,
)

from panelwright.functions.draws import DEFAULT_SEED, random_normal
from panelwright.functions.numbers import finite_or_null
from panelwright.operators.align import known_value

# A model is fitted only to series with more known values than this, including interpolated and forward-filled ones.
SHORT_SERIES_PERIODS = 24

# The trend slope is the mean first difference over this many initial values.
TREND_FIT_PERIODS = 4

# Differences whose range is at most this are constant up to floating-point noise, so the regression slope is undefined.
MIN_CHANGE_RANGE = 1e-6


def with_backcasts(
    aligned_df: DataFrame,
    keys: Sequence[str],
    noise_scale: float = 1.0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add trend and autoregressive estimates to each series' leading rows. Catalyst prunes any unused columns.

    ``trend_value`` extrapolates the initial ``slope`` backward; ``noisy_trend_value`` adds seeded Gaussian noise
    scaled by ``noise_scale`` times the series' sample standard deviation ``sigma``.

    ``ar_value`` comes from the AR(1) model ``change = intercept + phi * previous change``. It is null if the series
    is too short, its changes are constant, or the fit is non-stationary.
    """
    desc_window = Window.partitionBy(*keys).orderBy(desc("period_start"))
    running_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    known = col("_known")
    is_leading = col("fill_method") == "leading"
    next_values = {
        offset: col(f"_newer_{offset}") for offset in range(1, TREND_FIT_PERIODS)
    }
    lag_cols = {
        f"_newer_{offset}": lag("value", offset).over(desc_window)
        for offset in next_values
    }

    initial_slope = coalesce(
        *[(next_values[offset] - known) / offset for offset in reversed(next_values)]
    )
    change = known - next_values[1]
    prev_change = when(known.isNotNull(), next_values[1] - next_values[2])
    fit_cols = {
        "slope": coalesce(
            last(initial_slope, ignorenulls=True).over(full_window), lit(0.0)
        ),
        "sigma": coalesce(stddev_samp(known).over(full_window), lit(0.0)),
        "phi": regr_slope(change, prev_change).over(full_window),
        "intercept": regr_intercept(change, prev_change).over(full_window),
    }
    helper_cols = {
        "_is_long": count(known).over(full_window) > SHORT_SERIES_PERIODS,
        "_change_span": F.max(prev_change).over(full_window)
        - F.min(prev_change).over(full_window),
        "_last_change": last(change, ignorenulls=True).over(full_window),
        "_steps": count_if(is_leading).over(running_window),
    }

    first_value = col("value")
    steps = col("_steps")
    phi = col("phi")
    trend = when(is_leading, first_value - steps * col("slope"))
    noise = (
        random_normal([*keys, "period_start"], "backcast noise", seed)
        * col("sigma")
        * noise_scale
    )
    can_use_ar = (
        is_leading
        & col("_is_long")
        & (col("_change_span") > MIN_CHANGE_RANGE)
        & (F.abs(phi) < 1)
    )
    cumulative_change = _cumulative_ar_change(
        steps, phi, col("intercept"), col("_last_change")
    )
    estimate_cols = {
        "trend_value": trend,
        "noisy_trend_value": trend + noise if noise_scale else trend,
        "ar_value": when(can_use_ar, finite_or_null(first_value + cumulative_change)),
    }
    return (
        aligned_df.withColumns({"_known": known_value(), **lag_cols})
        .withColumns(fit_cols | helper_cols)
        .withColumns(estimate_cols)
        .drop("_known", *lag_cols, *helper_cols)
    )


def _cumulative_ar_change(
    steps: Column, phi: Column, intercept: Column, last_change: Column
) -> Column:
    """Sum the next ``steps`` AR(1) changes, using geometric series that stay numerically stable as phi approaches 1."""
    geom_sum = when(phi > 0, -expm1(steps * log(phi))).otherwise(
        1 - F.pow(phi, steps)
    ) / (1 - phi)
    cum_geom_sum = when(1 - phi > 1e-9, (steps - phi * geom_sum) / (1 - phi)).otherwise(
        steps * (steps + 1) / 2
    )
    return last_change * phi * geom_sum + intercept * cum_geom_sum


def backcast(
    aligned_df: DataFrame,
    keys: Sequence[str],
    use_model: bool = True,
    noise_scale: float = 1.0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Replace the constant leading values of aligned series with backcast estimates.

    On those rows, ``fill_method`` becomes ``ar`` where the autoregressive model can be used, and ``trend`` otherwise.
    """
    estimates_df = with_backcasts(aligned_df, keys, noise_scale, seed)
    if not use_model:
        estimates_df = estimates_df.withColumn("ar_value", lit(None))
    fill_method = (
        when(col("ar_value").isNotNull(), "ar")
        .when(col("fill_method") == "leading", "trend")
        .otherwise(col("fill_method"))
    )
    value = coalesce(
        "ar_value",
        finite_or_null("noisy_trend_value"),
        finite_or_null("trend_value"),
        "value",
    )
    return estimates_df.withColumns(
        {"fill_method": fill_method, "value": value}
    ).select(aligned_df.columns)
