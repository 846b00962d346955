"""DuckDB reference queries for the jobs in :mod:`panelwright.plans.series`."""

_DATED_CTE = """dated AS (
    SELECT DISTINCT obs_id, series_id, obs_date, CASE WHEN isfinite(obs_value) THEN obs_value END AS obs_value
    FROM observations WHERE obs_date IS NOT NULL
)"""

_WINDOW_CLAUSE = """WINDOW w AS (PARTITION BY series_id ORDER BY obs_date, obs_id),
    so_far AS (PARTITION BY series_id ORDER BY obs_date, obs_id ROWS UNBOUNDED PRECEDING),
    to_come AS (PARTITION BY series_id ORDER BY obs_date, obs_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"""


def rolling_statistic_sql(statistic: str, column: str, size: int) -> str:
    """Build SQL for a list aggregate over the last ``size`` rows of window ``w``; null unless all have a value."""
    frame = f"OVER (w ROWS {size - 1} PRECEDING)"
    return f"CASE WHEN count({column}) {frame} = {size} THEN list_{statistic}(list({column}) {frame}) END"


LAG_FEATURES = f"""
WITH {_DATED_CTE}
SELECT *, lag(obs_value, 1) OVER w AS lag_1, lag(obs_value, 3) OVER w AS lag_3, lag(obs_value, 6) OVER w AS lag_6,
    lead(obs_value) OVER w AS lead_1
FROM dated {_WINDOW_CLAUSE}
"""

MOVING_AVERAGES = f"""
WITH {_DATED_CTE}
SELECT *, {", ".join(f"{rolling_statistic_sql('avg', 'obs_value', n)} AS ma_{n}" for n in (3, 6, 12))} FROM dated {_WINDOW_CLAUSE}
"""

ROLLING_VOLATILITY = f"""
WITH {_DATED_CTE}
SELECT *, {", ".join(f"{rolling_statistic_sql('stddev_samp', 'obs_value', n)} AS std_{n}" for n in (3, 6, 12))} FROM dated {_WINDOW_CLAUSE}
"""

MOMENTUM = f"""
WITH {_DATED_CTE}
SELECT *, {", ".join(f"obs_value - lag(obs_value, {n}) OVER w AS change_{n}" for n in (3, 6, 12))} FROM dated {_WINDOW_CLAUSE}
"""

RATE_OF_CHANGE = f"""
WITH {_DATED_CTE}, carried AS (SELECT *, last_value(obs_value IGNORE NULLS) OVER so_far AS known FROM dated {_WINDOW_CLAUSE})
SELECT * EXCLUDE (known),
    {", ".join(f"(known / nullif(lag(known, {n}) OVER w, 0) - 1) * 100 AS roc_{n}" for n in (1, 3, 12))}
FROM carried {_WINDOW_CLAUSE}
"""

CARRY_FILL = f"""
WITH {_DATED_CTE}, carried AS (
    SELECT *, last_value(obs_value IGNORE NULLS) OVER so_far AS forward_value,
        first_value(obs_value IGNORE NULLS) OVER to_come AS backward_value
    FROM dated {_WINDOW_CLAUSE}
)
SELECT *, coalesce(forward_value, backward_value) AS filled_value FROM carried
"""

INTERPOLATE_GAPS = f"""
WITH {_DATED_CTE}, numbered AS (SELECT *, row_number() OVER w AS i FROM dated {_WINDOW_CLAUSE}), neighbours AS (
    SELECT *, last_value(obs_value IGNORE NULLS) OVER so_far AS v0,
        first_value(obs_value IGNORE NULLS) OVER to_come AS v1,
        max(i) FILTER (obs_value IS NOT NULL) OVER so_far AS i0,
        min(i) FILTER (obs_value IS NOT NULL) OVER to_come AS i1
    FROM numbered {_WINDOW_CLAUSE}
)
SELECT obs_id, series_id, obs_date, obs_value,
    coalesce(obs_value, v0 + (v1 - v0) * (i - i0) / (i1 - i0), v0) AS forward_value,
    coalesce(forward_value, v1) AS both_value
FROM neighbours
"""

KEEP_FIRST_PER_MONTH = """
SELECT series_id, date_trunc('month', obs_date)::DATE AS month_start, obs_id, obs_date,
    CASE WHEN isfinite(obs_value) THEN obs_value END AS obs_value,
    count(*) OVER (PARTITION BY series_id, month_start) - 1 AS dropped_count
FROM (SELECT DISTINCT * FROM observations WHERE obs_date IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY series_id, month_start ORDER BY received_at, obs_id) = 1
"""

SERIES_SUMMARY = f"""
WITH {_DATED_CTE}
SELECT series_id, count(obs_value) AS value_count, min(obs_date) AS first_date, max(obs_date) AS last_date,
    avg(obs_value) AS mean_value, min(obs_value) AS min_value, max(obs_value) AS max_value,
    stddev_samp(obs_value) AS std_value, quantile_cont(obs_value, 0.30) AS q30, quantile_cont(obs_value, 0.60) AS q60,
    quantile_cont(obs_value, 0.85) AS q85
FROM (SELECT DISTINCT series_id FROM observations)
LEFT JOIN (SELECT * FROM dated WHERE obs_value IS NOT NULL) USING (series_id)
GROUP BY series_id
"""

SERIES_HEAD_TAIL = f"""
WITH {_DATED_CTE}
SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY obs_date, obs_id) AS from_start,
    row_number() OVER (PARTITION BY series_id ORDER BY obs_date DESC, obs_id DESC) AS from_end
FROM dated QUALIFY from_start <= 5 OR from_end <= 5
"""
