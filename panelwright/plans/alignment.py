"""Jobs that align the series in the ``observations`` feed to a common calendar and fill their gaps."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, avg, broadcast, col, count, when

from panelwright.functions.draws import DEFAULT_SEED
from panelwright.functions.numbers import count_non_null, row_mean
from panelwright.operators import arima
from panelwright.operators.align import (
    OPEN_MONTHS,
    OPEN_YEARS,
    STANDARD_CALENDAR,
    Calendar,
    Frequency,
    align_to_calendar,
    known_value,
    observed_value,
    compute_period_means,
    upsample_yearly_to_monthly,
)
from panelwright.operators.backcast import backcast, with_backcasts
from panelwright.operators.partitioning import broadcast_if_small, fits_broadcast
from panelwright.plans.series import SERIES_KEY, deduplicate_observations
from panelwright.session import materialize
from panelwright.sources.tables import read_table

# The three series averaged into the composite business survey index.
SURVEY_SERIES = ("bsi_production", "bsi_domestic", "bsi_export")


def compute_feed_means(
    feed: DataFrame,
    calendar: Calendar = STANDARD_CALENDAR,
    keep_empty_series: bool = False,
) -> DataFrame:
    """Deduplicate the observations and compute the mean of each series per calendar period."""
    return compute_period_means(
        deduplicate_observations(feed),
        SERIES_KEY,
        calendar,
        "obs_date",
        "obs_value",
        keep_empty_series,
    )


def align_feed(
    feed: DataFrame,
    calendar: Calendar = STANDARD_CALENDAR,
    keep_empty_series: bool = False,
) -> DataFrame:
    """Align the feed to the calendar, returning one row per series and period."""
    return align_to_calendar(
        compute_feed_means(feed, calendar, keep_empty_series), SERIES_KEY, calendar
    )


def format_aligned_months(aligned: DataFrame) -> DataFrame:
    """Project aligned monthly series to the output schema."""
    return aligned.select(
        "series_id",
        _month_start_column(),
        "fill_method",
        col("value").alias("aligned_value"),
    )


def _month_start_column() -> Column:
    return col("period_start").alias("month_start")


def _read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "observations")


def compute_catalog_means(
    feed: DataFrame, catalog: DataFrame, calendar: Calendar
) -> DataFrame:
    """Compute period means for the series in ``catalog`` and join the catalog columns.

    A small catalog is broadcast to filter the feed during the scan. A large one is joined only after aggregation,
    when each series has at most one row per calendar period.
    """
    catalog_count = catalog.count()
    if fits_broadcast(catalog_count):
        feed = feed.join(
            broadcast(catalog.select("series_id")), "series_id", "left_semi"
        )
    return compute_feed_means(feed, calendar).join(
        broadcast_if_small(catalog, catalog_count), "series_id"
    )


def resample_monthly(
    spark: SparkSession, data_dir: str, calendar: Calendar = STANDARD_CALENDAR
) -> DataFrame:
    """Return the mean and observation count per series and calendar month. Empty months are kept but not filled."""
    aligned = align_feed(
        _read_observations(spark, data_dir), calendar, keep_empty_series=True
    )
    return aligned.select(
        "series_id",
        _month_start_column(),
        observed_value().alias("mean_value"),
        "obs_count",
    )


def resample_quarterly(
    spark: SparkSession, data_dir: str, calendar: Calendar = STANDARD_CALENDAR
) -> DataFrame:
    """Resample series of any frequency to quarterly means, interpolating gaps and forward-filling the last value."""
    aligned = align_feed(
        _read_observations(spark, data_dir),
        replace(calendar, frequency=Frequency.QUARTER),
    )
    quarter_start = col("period_start").alias("quarter_start")
    return aligned.select(
        "series_id", quarter_start, known_value().alias("aligned_value"), "obs_count"
    )


def yearly_to_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsample yearly series to monthly by interpolation.

    Values are treated as annual totals and divided by 12 unless ``is_flow`` is explicitly false.
    """
    yearly_catalog = read_table(spark, data_dir, "series_catalog").where(
        col("frequency") == "Y"
    )
    yearly_means = compute_catalog_means(
        _read_observations(spark, data_dir),
        yearly_catalog.select("series_id", "is_flow"),
        OPEN_YEARS,
    )
    monthly = upsample_yearly_to_monthly(
        yearly_means,
        ["series_id", "is_flow"],
        divisor=when(~col("is_flow"), 1).otherwise(12),
    )
    return monthly.select(
        "series_id", _month_start_column(), col("value").alias("monthly_value")
    )


def upsample_levels(
    spark: SparkSession, data_dir: str, calendar: Calendar = STANDARD_CALENDAR
) -> DataFrame:
    """Upsample quarterly series and yearly level series to monthly by interpolation, without rescaling."""
    is_level = (col("frequency") == "Q") | ((col("frequency") == "Y") & ~col("is_flow"))
    level_ids = (
        read_table(spark, data_dir, "series_catalog")
        .where(is_level)
        .select("series_id")
    )
    aligned = align_to_calendar(
        compute_catalog_means(_read_observations(spark, data_dir), level_ids, calendar),
        SERIES_KEY,
        calendar,
    )
    is_observed = (col("fill_method") == "observed").alias("is_observed")
    return aligned.select(
        "series_id",
        _month_start_column(),
        is_observed,
        known_value().alias("level_value"),
    )


def align_edge_fill(
    spark: SparkSession, data_dir: str, calendar: Calendar = STANDARD_CALENDAR
) -> DataFrame:
    """Align all series by month, interpolating interior gaps and backward- and forward-filling the edges."""
    return format_aligned_months(
        align_feed(
            _read_observations(spark, data_dir), calendar, keep_empty_series=True
        )
    )


def align_backcast(
    spark: SparkSession, data_dir: str, calendar: Calendar = STANDARD_CALENDAR
) -> DataFrame:
    """Align all series by month and backcast leading gaps by autoregression, falling back to a linear trend."""
    aligned = align_feed(
        _read_observations(spark, data_dir), calendar, keep_empty_series=True
    )
    return format_aligned_months(backcast(aligned, SERIES_KEY, noise_scale=0))


def backcast_trend(
    spark: SparkSession,
    data_dir: str,
    noise_scale: float = 1.0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Backcast the leading months of each series from its initial trend plus seeded noise."""
    estimates = with_backcasts(
        align_feed(_read_observations(spark, data_dir)), SERIES_KEY, noise_scale, seed
    )
    return estimates.where(col("fill_method") == "leading").select(
        "series_id",
        _month_start_column(),
        "slope",
        "sigma",
        "trend_value",
        col("noisy_trend_value").alias("backcast_value"),
    )


def backcast_ar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backcast the leading months of each series whose first differences have a stable AR(1) fit."""
    estimates = with_backcasts(
        align_feed(_read_observations(spark, data_dir)), SERIES_KEY
    ).dropna(subset="ar_value")
    return estimates.select(
        "series_id",
        _month_start_column(),
        col("ar_value").alias("backcast_value"),
        "phi",
        "intercept",
    )


def select_ar_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best AR order, with or without a lag-12 term, for backcasting each series with enough history."""
    return arima.select_autoregression(
        compute_feed_means(_read_observations(spark, data_dir)),
        SERIES_KEY,
        STANDARD_CALENDAR,
    )


def backcast_seasonal_arima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backcast each series with enough history using its own seasonal ARIMA model, and include the model orders.

    Seasonal terms are additive: a ``seasonal_ar_order`` or ``seasonal_ma_order`` of 1 adds a single term at lag
    12, without the cross terms at lags 13 and 14 of the usual multiplicative model.
    """
    estimates = arima.backcast_arima(
        compute_feed_means(_read_observations(spark, data_dir)),
        SERIES_KEY,
        STANDARD_CALENDAR,
    )
    model_cols = [
        name
        for name in estimates.columns
        if name not in ("series_id", "period_start", "value")
    ]
    return estimates.select(
        "series_id",
        _month_start_column(),
        col("value").alias("backcast_value"),
        *model_cols,
    )


def backcast_holdout_errors(
    spark: SparkSession, data_dir: str, hidden_months: int = 12
) -> DataFrame:
    """Hold out the first ``hidden_months`` of each series and compute each backcast method's mean absolute error.

    The error is null if the method cannot be fitted to the rest of the series.
    """
    return _compute_holdout_errors(_read_observations(spark, data_dir), hidden_months)


def seasonal_backcast_errors(
    spark: SparkSession, data_dir: str, hidden_months: int = 12
) -> DataFrame:
    """Like ``backcast_holdout_errors``, but for series without seasonal adjustment, where ARIMA should do better."""
    return _compute_holdout_errors(
        read_table(spark, data_dir, "seasonal_observations"), hidden_months
    )


def _compute_holdout_errors(feed: DataFrame, hidden_months: int) -> DataFrame:
    holdout_end = add_months(
        F.min("period_start").over(Window.partitionBy(*SERIES_KEY)), hidden_months
    )
    means = materialize(
        compute_feed_means(feed).withColumn("hidden", col("period_start") < holdout_end)
    )
    train = means.where(~col("hidden"))
    join_keys = [*SERIES_KEY, "period_start"]
    holdout = means.where("hidden").select(*join_keys, col("value").alias("actual"))
    arima_estimates = arima.backcast_arima(train, SERIES_KEY, STANDARD_CALENDAR)
    mae_exprs = [
        avg(F.abs(col(f"{method}_value") - col("actual"))).alias(f"{method}_error")
        for method in ("flat", "trend", "ar", "arima")
    ]
    return (
        with_backcasts(
            align_to_calendar(train, SERIES_KEY, STANDARD_CALENDAR), SERIES_KEY
        )
        .where(col("fill_method") == "leading")
        .withColumnRenamed("value", "flat_value")
        .join(holdout, join_keys)
        .join(
            arima_estimates.select(*join_keys, col("value").alias("arima_value")),
            join_keys,
            "left",
        )
        .groupBy(*SERIES_KEY)
        .agg(count("*").alias("hidden_count"), *mae_exprs)
    )


def pivot_survey_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the three business survey series into columns per area and month, and average the non-null values."""
    survey_catalog = read_table(spark, data_dir, "series_catalog").where(
        col("series_name").isin(*SURVEY_SERIES)
    )
    means = compute_catalog_means(
        _read_observations(spark, data_dir),
        survey_catalog.select("series_id", "area_id", "series_name"),
        OPEN_MONTHS,
    )

    def weighted_mean(series_name: str) -> Column:
        weight = when(col("series_name") == series_name, col("obs_count"))
        return (F.sum(weight * col("value")) / F.sum(weight)).alias(series_name)

    return (
        means.groupBy("area_id", _month_start_column())
        .agg(*map(weighted_mean, SURVEY_SERIES))
        .withColumns(
            {
                "bsi_composite": row_mean(*SURVEY_SERIES),
                "component_count": count_non_null(*SURVEY_SERIES),
            }
        )
    )
