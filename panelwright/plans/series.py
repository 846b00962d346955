"""Jobs that compute window features, fill gaps and profile the series in the ``observations`` feed.

The feed contains duplicate rows and may be heavily skewed towards one series. Rows are ordered by ``obs_date`` and
then ``obs_id``; series too long for one task are processed in blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, trunc

from panelwright.operators import features, fill
from panelwright.operators.selection import head_and_tail, keep_first
from panelwright.operators.summaries import summarize_series
from panelwright.operators.timeline import Timeline
from panelwright.session import materialize
from panelwright.sources.tables import read_table

SERIES_KEY = ("series_id",)
OBSERVATION_ORDER = ("obs_date", "obs_id")
ROLLING_WINDOW_SIZES = (3, 6, 12)


def deduplicate_observations(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Drop duplicate observations. They are exact copies, so partial aggregation reduces them before the shuffle."""
    return df.select(
        "obs_id", "series_id", "obs_date", "obs_value", *extra_columns
    ).distinct()


def _read_dated_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    dated_df = read_table(spark, data_dir, "observations").where(
        col("obs_date").isNotNull()
    )
    return fill.nullify_non_finite(dated_df, ["obs_value"])


def _load_observations_with_timeline(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Timeline]:
    df = _read_dated_observations(spark, data_dir)
    return deduplicate_observations(df), Timeline(
        SERIES_KEY, OBSERVATION_ORDER
    ).split_large(df)


def lag_features(
    spark: SparkSession, data_dir: str, steps: Sequence[int] = (1, 3, 6, -1)
) -> DataFrame:
    """Add lagged values (``lag_n``) within each series, or lead values (``lead_n``) for negative steps."""
    lags = {
        f"lag_{n}" if n >= 0 else f"lead_{-n}": features.lag("obs_value", n)
        for n in steps
    }
    return features.add_features(
        *_load_observations_with_timeline(spark, data_dir), lags
    )


def moving_averages(
    spark: SparkSession, data_dir: str, sizes: Sequence[int] = ROLLING_WINDOW_SIZES
) -> DataFrame:
    """Add trailing moving averages (``ma_n``), computed over full windows only."""
    return features.add_moving_averages(
        *_load_observations_with_timeline(spark, data_dir), "obs_value", sizes, "ma_{n}"
    )


def rolling_volatility(
    spark: SparkSession, data_dir: str, sizes: Sequence[int] = ROLLING_WINDOW_SIZES
) -> DataFrame:
    """Add trailing sample standard deviations (``std_n``), computed over full windows only."""
    stddevs = {f"std_{n}": features.volatility("obs_value", n) for n in sizes}
    return features.add_features(
        *_load_observations_with_timeline(spark, data_dir), stddevs
    )


def momentum(
    spark: SparkSession, data_dir: str, steps: Sequence[int] = ROLLING_WINDOW_SIZES
) -> DataFrame:
    """Add the difference from the value n rows earlier (``change_n``)."""
    changes = {f"change_{n}": features.change("obs_value", n) for n in steps}
    return features.add_features(
        *_load_observations_with_timeline(spark, data_dir), changes
    )


def rate_of_change(
    spark: SparkSession, data_dir: str, steps: Sequence[int] = (1, 3, 12)
) -> DataFrame:
    """Add the percent change from the value n rows earlier (``roc_n``), forward-filling missing values first."""
    return features.add_rates_of_change(
        *_load_observations_with_timeline(spark, data_dir),
        "obs_value",
        steps,
        "roc_{n}",
    )


def carry_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add forward-filled and backward-filled values, and coalesce them in that order into ``filled_value``."""
    df, timeline = _load_observations_with_timeline(spark, data_dir)
    filled_df = timeline.carry(
        df,
        forward={"forward_value": "obs_value"},
        backward={"backward_value": "obs_value"},
    )
    return filled_df.withColumn(
        "filled_value", coalesce("forward_value", "backward_value")
    )


def interpolate_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearly interpolate gaps. Leading nulls remain in ``forward_value`` and are back-filled in ``both_value``."""
    df, timeline = _load_observations_with_timeline(spark, data_dir)
    return fill.interpolate(
        df, timeline, "obs_value", forward="forward_value", both="both_value"
    )


def keep_first_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first observation received for each series and month, with a count of the later ones dropped."""
    observations = deduplicate_observations(
        _read_dated_observations(spark, data_dir), "received_at"
    )
    monthly_df = observations.withColumn("month_start", trunc("obs_date", "month"))
    return keep_first(
        monthly_df, ["series_id", "month_start"], ["received_at", "obs_id"]
    ).drop("received_at")


def series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each series: count, date range, mean, min, max, standard deviation and tier threshold quantiles."""
    df = materialize(
        deduplicate_observations(read_table(spark, data_dir, "observations")).drop(
            "obs_id"
        )
    )
    return summarize_series(
        df, SERIES_KEY, "obs_date", "obs_value", {"q30": 0.30, "q60": 0.60, "q85": 0.85}
    )


def series_head_tail(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the first and last ``count`` observations of each series."""
    df = materialize(
        deduplicate_observations(_read_dated_observations(spark, data_dir))
    )
    return head_and_tail(df, SERIES_KEY, OBSERVATION_ORDER, count)
