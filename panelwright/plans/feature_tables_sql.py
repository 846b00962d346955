"""DuckDB reference queries for the jobs in :mod:`panelwright.plans.feature_tables` that do not decode files."""

from panelwright.plans.series_sql import rolling_statistic_sql

_MEASURE_COLUMNS = "COLUMNS(* EXCLUDE (area_id, month_start))"

PROJECT_FEATURES = f"""
WITH panel AS (
    SELECT area_id, month_start, CASE WHEN isfinite({_MEASURE_COLUMNS}) THEN {_MEASURE_COLUMNS} END FROM project_base
), features AS (
    SELECT *, {rolling_statistic_sql("avg", "bsi_composite", 6)} AS bsi_6m_ma, {rolling_statistic_sql("avg", "gdp", 12)} AS gdp_12m_ma,
        {rolling_statistic_sql("stddev_samp", "exchange_rate", 12)} AS exchange_rate_12m_std,
        ccsi - lag(ccsi, 3) OVER w AS ccsi_3m_momentum,
        ict_production - lag(ict_production, 6) OVER w AS ict_prod_6m_momentum,
        lag(corporate_loan_rate, 3) OVER w AS loan_rate_lag_3m
    FROM panel WINDOW w AS (PARTITION BY area_id ORDER BY month_start)
)
SELECT area_id, month_start, first_value({_MEASURE_COLUMNS} IGNORE NULLS)
    OVER (PARTITION BY area_id ORDER BY month_start ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
FROM features
"""
