"""DuckDB reference queries for the output tables of the jobs in :mod:`panelwright.streaming.observations`."""

from panelwright.plans.alignment_sql import period_means_sql
from panelwright.plans.series_sql import rolling_statistic_sql

STREAM_MONTHLY_MEANS = f"SELECT series_id, period AS month_start, mean AS mean_value, obs_count FROM {period_means_sql()}"

STREAM_LATEST_FEATURES = f"""
SELECT series_id, obs_id, obs_date, obs_value, lag(obs_value) OVER w AS lag_1,
    obs_value - lag(obs_value, 3) OVER w AS change_3, {rolling_statistic_sql("avg", "obs_value", 12)} AS ma_12,
    {rolling_statistic_sql("stddev_samp", "obs_value", 6)} AS std_6
FROM (SELECT DISTINCT * FROM observations WHERE obs_date IS NOT NULL AND isfinite(obs_value))
WINDOW w AS (PARTITION BY series_id ORDER BY obs_date, obs_id)
QUALIFY lead(obs_id) OVER w IS NULL
"""
