"""DuckDB reference queries for the jobs in :mod:`panelwright.plans.incremental`."""

from panelwright.plans.alignment_sql import aligned_series_sql

REFRESH_ALIGNED_SERIES = f"""
SELECT series_id, period AS month_start, stored.flat AS old_value, rebuilt.flat AS new_value
FROM {aligned_series_sql()} AS rebuilt
LEFT JOIN {aligned_series_sql(condition="received_at < TIMESTAMP '2026-03-01'")} AS stored USING (series_id, period)
WHERE (old_value IS NULL) <> (new_value IS NULL) OR abs(new_value - old_value) > 1e-9 * (1 + abs(new_value))
"""
