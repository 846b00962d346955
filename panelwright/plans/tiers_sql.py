"""DuckDB reference queries for the jobs in :mod:`panelwright.plans.tiers`."""

from panelwright.plans.alignment_sql import (
    filled_grid_sql,
    series_spans_sql,
    period_means_sql,
)
from panelwright.plans.series_sql import rolling_statistic_sql


def tiered(
    source: str,
    target: str,
    group: str = "0",
    learn_from: str = "true",
    tolerance: float = 0,
) -> str:
    """Build a subquery that adds per-``group`` cut points and a ``tier`` column to ``source``."""

    def quantile_sql(level: float) -> str:
        position = f"(len(sorted) - 1) * {level}"
        lower = f"sorted[floor({position})::INT + 1]"
        upper = f"sorted[ceil({position})::INT + 1]"
        return f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))"

    def meets_cut_sql(cut_col: str) -> str:
        return f"{target} >= {cut_col} OR {cut_col} - {target} < {tolerance}"

    return f"""(
        WITH grouped AS (SELECT *, {group} AS cut_group FROM {source}), history AS (
            SELECT cut_group, list({target} ORDER BY {target}) AS sorted
            FROM grouped WHERE isfinite({target}) AND {learn_from} GROUP BY cut_group
        ), cuts AS (SELECT cut_group, {quantile_sql(0.85)} AS cut_s, {quantile_sql(0.60)} AS cut_a, {quantile_sql(0.30)} AS cut_b FROM history)
        SELECT * EXCLUDE (cut_group), CASE WHEN isfinite({target}) AND cut_s IS NOT NULL THEN
            CASE WHEN {meets_cut_sql("cut_s")} THEN 'S' WHEN {meets_cut_sql("cut_a")} THEN 'A' WHEN {meets_cut_sql("cut_b")} THEN 'B'
                ELSE 'C' END
        END AS tier
        FROM grouped LEFT JOIN cuts USING (cut_group)
    )"""


def _growth_features_sql(monthly_source: str) -> str:
    return f"""(
        SELECT series_id, period AS month_start, flat, lag(flat) OVER w AS lag_1, {rolling_statistic_sql("avg", "flat", 3)} AS ma_3,
            CASE WHEN abs(lag_1) > 1e-9 THEN (flat / lag_1 - 1) * 100 END AS growth
        FROM {monthly_source} WINDOW w AS (PARTITION BY series_id ORDER BY period)
    )"""


NATION_REVENUE_TIERS = f"""
WITH revenue AS (
    SELECT c_nationkey AS series_id, date_trunc('month', o_orderdate)::DATE AS period, sum(o_totalprice) AS mean
    FROM orders JOIN customer ON o_custkey = c_custkey
    WHERE o_orderdate IS NOT NULL AND isfinite(o_totalprice) AND c_nationkey IS NOT NULL GROUP BY ALL
), spans AS (
    SELECT DISTINCT series_id, min(period) OVER () AS first_period, max(period) OVER () AS last_period FROM revenue
)
SELECT series_id AS nation_key, month_start, flat AS revenue, lag_1, ma_3, growth, tier
FROM {tiered(_growth_features_sql(filled_grid_sql("spans", "revenue")), "growth", tolerance=1e-9)}
"""

SERIES_GROWTH_TIERS = f"""
WITH means AS {period_means_sql()}, named AS (
    SELECT * FROM {_growth_features_sql(filled_grid_sql(series_spans_sql("means"), "means"))} JOIN series_catalog USING (series_id)
)
SELECT series_id, series_name, month_start, flat AS monthly_value, lag_1, ma_3, growth, tier
FROM {tiered("named", "growth", group="series_name", tolerance=1e-9)}
"""

QUANTILE_TIERS = f"""
SELECT area_id, month_start, tier, cut_s, cut_a, cut_b FROM {tiered("hiring_base", "growth_rate_qoq")}
"""

QUANTILE_TIERS_BY_AREA = f"""
SELECT area_id, month_start, tier, cut_s, cut_a, cut_b
FROM {tiered("project_base", "bsi_composite", group="area_id", learn_from="month_start < DATE '2020-01-01'")}
"""
