"""Jobs that assign each month a tier (S, A, B or C) based on the quantiles of a measure or its growth rate."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, trunc

from panelwright.functions.numbers import is_finite
from panelwright.operators.align import OPEN_MONTHS, Calendar, align_to_calendar
from panelwright.operators.features import add_features, growth, lag, moving_average
from panelwright.operators.partitioning import broadcast_if_small, fits_broadcast
from panelwright.operators.quantiles import approximate_quantiles
from panelwright.operators.tiers import (
    CUT_COLUMNS,
    STANDARD_LEVELS,
    apply_cuts,
    compute_tier_cuts,
    with_per_entity_tiers,
    with_tiers,
)
from panelwright.operators.timeline import Timeline
from panelwright.plans.alignment import compute_catalog_means
from panelwright.plans.series import deduplicate_observations
from panelwright.plans.subjects import FIRST_TEST_MONTH
from panelwright.session import materialize
from panelwright.sources.tables import PANEL_KEY, read_table

# Interpolated values carry floating-point noise. Smaller magnitudes count as zero in divisors and tier comparisons.
NOISE_TOLERANCE = 1e-9


def compute_growth_tiers(
    aligned_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    compare_within: Sequence[str] = (),
) -> DataFrame:
    """Compute the lag, three-month moving average, growth rate and growth tier of aligned monthly series."""
    monthly_df = aligned_df.select(
        *keys, col("period_start").alias("month_start"), col("value").alias(value_col)
    )
    features = {
        "lag_1": lag(value_col, 1),
        "ma_3": moving_average(value_col, 3),
        "growth": growth(value_col, 1, NOISE_TOLERANCE),
    }
    features_df = materialize(
        add_features(monthly_df, Timeline(keys, ["month_start"]), features)
    )
    return with_tiers(features_df, "growth", compare_within, tolerance=NOISE_TOLERANCE)


def nation_revenue_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each nation's monthly order revenue with its moving average, growth rate and tier.

    Serves as an end-to-end example of the library on transactional data.
    """
    orders = read_table(spark, data_dir, "orders").where(
        col("o_orderdate").isNotNull() & is_finite("o_totalprice")
    )
    customers = read_table(spark, data_dir, "customer")
    customer_nations = customers.select(
        col("c_custkey").alias("o_custkey"), col("c_nationkey").alias("nation_key")
    )
    sales = orders.select(
        "o_custkey", trunc("o_orderdate", "month").alias("period_start"), "o_totalprice"
    )
    if fits_broadcast(customers.count()):
        customer_nations = broadcast(customer_nations)
    else:
        # Pre-aggregate to one row per customer and month so that customers with many orders do not skew the join.
        sales = sales.groupBy("o_custkey", "period_start").agg(
            F.sum("o_totalprice").alias("o_totalprice")
        )
    revenue = materialize(
        sales.join(customer_nations.where(col("nation_key").isNotNull()), "o_custkey")
        .groupBy("nation_key", "period_start")
        .agg(F.sum("o_totalprice").alias("value"))
    )
    calendar = Calendar(
        *revenue.agg(F.min("period_start"), F.max("period_start")).first()
    )
    return compute_growth_tiers(
        align_to_calendar(revenue, ["nation_key"], calendar), ["nation_key"], "revenue"
    )


def series_growth_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly moving averages and growth rates for each catalog series, tiered per indicator across areas."""
    keys = ["series_id", "series_name"]
    catalog = read_table(spark, data_dir, "series_catalog").select(keys)
    means = compute_catalog_means(
        read_table(spark, data_dir, "observations"), catalog, OPEN_MONTHS
    )
    return compute_growth_tiers(
        align_to_calendar(means, keys, OPEN_MONTHS),
        keys,
        "monthly_value",
        compare_within=["series_name"],
    )


def quantile_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each month a productivity growth tier, using exact quantiles over all areas."""
    panel = read_table(spark, data_dir, "hiring_base")
    tiered_df = apply_cuts(
        panel, "growth_rate_qoq", compute_tier_cuts(panel, "growth_rate_qoq")
    )
    return tiered_df.select(*PANEL_KEY, "tier", *CUT_COLUMNS)


def quantile_tiers_by_area(
    spark: SparkSession, data_dir: str, learn_before: date = FIRST_TEST_MONTH
) -> DataFrame:
    """Assign each month a business sentiment tier, using per-area cut points.

    Cut points are fitted only on months before ``learn_before`` to avoid data leakage.
    """
    panel = read_table(spark, data_dir, "project_base")
    tiered_df = with_per_entity_tiers(
        panel,
        "bsi_composite",
        ["area_id"],
        learn_from=col("month_start") < learn_before,
    )
    return tiered_df.select(*PANEL_KEY, "tier", *CUT_COLUMNS)


def approx_tier_cuts(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate each indicator's tier cut points over all areas in a single pass, to within ``rank_error``."""
    observations = deduplicate_observations(
        read_table(spark, data_dir, "observations").where(is_finite("obs_value"))
    )
    series_names = read_table(spark, data_dir, "series_catalog").select(
        "series_id", "series_name"
    )
    # Sketches are grouped by name, so join first. A large catalog forces a shuffle join, where AQE handles skewed series.
    joined_df = observations.join(
        broadcast_if_small(series_names, series_names.count()), "series_id"
    )
    return approximate_quantiles(
        joined_df,
        "obs_value",
        STANDARD_LEVELS.by_cut_column(),
        ["series_name"],
        rank_error,
    )
