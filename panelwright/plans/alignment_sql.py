"""DuckDB reference queries for the jobs in :mod:`panelwright.plans.alignment`."""


def period_means_sql(unit: str = "month", condition: str = "true") -> str:
    """Build a subquery that computes ``mean`` and ``obs_count`` per series and ``period``."""
    return f"""(
        SELECT series_id, date_trunc('{unit}', obs_date)::DATE AS period, avg(obs_value) AS mean, count(*) AS obs_count
        FROM (SELECT DISTINCT * FROM observations WHERE obs_date IS NOT NULL AND isfinite(obs_value) AND {condition})
        GROUP BY ALL
    )"""


def filled_grid_sql(spans_sql: str, means_sql: str, unit: str = "month") -> str:
    """Build a subquery that joins ``means_sql`` to every period from each span's ``first_period`` to ``last_period``.

    Adds ``fill_method``, ``known`` (the observed, interpolated or forward-filled value) and ``flat`` (``known`` with
    the leading periods backward-filled).
    """
    return f"""(
        WITH grid AS (
            SELECT series_id, unnest(generate_series(first_period, last_period, INTERVAL 1 {unit}))::DATE AS period
            FROM {spans_sql}
        ), joined AS (
            SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY period) AS i
            FROM grid LEFT JOIN {means_sql} USING (series_id, period)
        ), neighbours AS (
            SELECT *, last_value(mean IGNORE NULLS) OVER so_far AS v0,
                first_value(mean IGNORE NULLS) OVER to_come AS v1,
                max(i) FILTER (mean IS NOT NULL) OVER so_far AS i0, min(i) FILTER (mean IS NOT NULL) OVER to_come AS i1
            FROM joined
            WINDOW so_far AS (PARTITION BY series_id ORDER BY i ROWS UNBOUNDED PRECEDING),
                to_come AS (PARTITION BY series_id ORDER BY i ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
        )
        SELECT *, coalesce(mean, v0 + (v1 - v0) * (i - i0) / (i1 - i0), v0) AS known, coalesce(known, v1) AS flat,
            CASE WHEN mean IS NOT NULL THEN 'observed' WHEN v0 + v1 IS NOT NULL THEN 'interpolated'
                WHEN v0 IS NOT NULL THEN 'carried' WHEN v1 IS NOT NULL THEN 'leading' ELSE 'none' END AS fill_method
        FROM neighbours
    )"""


def series_spans_sql(means_sql: str) -> str:
    """Build a subquery that returns the first and last period of each series in ``means_sql``."""
    return f"(SELECT series_id, min(period) AS first_period, max(period) AS last_period FROM {means_sql} GROUP BY ALL)"


def aligned_series_sql(unit: str = "month", condition: str = "true") -> str:
    """Build the :func:`filled_grid_sql` subquery for all series from 1995 to 2025."""
    spans_sql = f"""(
        SELECT DISTINCT series_id, DATE '1995-01-01' AS first_period, DATE '2025-12-01' AS last_period
        FROM observations WHERE {condition}
    )"""
    return filled_grid_sql(spans_sql, period_means_sql(unit, condition), unit)


RESAMPLE_MONTHLY = f"""
SELECT series_id, period AS month_start, mean AS mean_value, coalesce(obs_count, 0) AS obs_count FROM {aligned_series_sql()}
"""

RESAMPLE_QUARTERLY = f"""
SELECT series_id, period AS quarter_start, known AS aligned_value, coalesce(obs_count, 0) AS obs_count
FROM {aligned_series_sql("quarter")} WHERE fill_method <> 'none'
"""

YEARLY_TO_MONTHLY = f"""
SELECT series_id, period AS month_start, known / CASE WHEN NOT is_flow THEN 1 ELSE 12 END AS monthly_value
FROM {filled_grid_sql(series_spans_sql(period_means_sql("year")), period_means_sql("year"))} JOIN series_catalog USING (series_id)
WHERE frequency = 'Y'
"""

UPSAMPLE_LEVELS = f"""
SELECT series_id, period AS month_start, mean IS NOT NULL AS is_observed, known AS level_value
FROM {aligned_series_sql()} JOIN series_catalog USING (series_id)
WHERE fill_method <> 'none' AND (frequency = 'Q' OR frequency = 'Y' AND NOT is_flow)
"""

ALIGN_EDGE_FILL = f"SELECT series_id, period AS month_start, fill_method, flat AS aligned_value FROM {aligned_series_sql()}"

_AUTOREGRESSION_CTES = f"""RECURSIVE months AS MATERIALIZED {aligned_series_sql()}, changes AS (
    SELECT series_id, i, known, known - lead(known) OVER w AS step,
        lead(known) OVER w - lead(known, 2) OVER w AS step_before
    FROM months WHERE known IS NOT NULL WINDOW w AS (PARTITION BY series_id ORDER BY i)
), fits AS (
    SELECT series_id, regr_slope(step, step_before) AS phi, regr_intercept(step, step_before) AS intercept,
        min(i) AS i, arg_min(step, i) AS step, arg_min(known, i) AS reached, false AS is_backcast
    FROM changes GROUP BY series_id
    HAVING count(*) > 24 AND max(step_before) - min(step_before) > 1e-6 AND abs(phi) < 1
), walk AS (
    SELECT * FROM fits
    UNION ALL
    SELECT series_id, phi, intercept, i - 1, intercept + phi * step, reached + (intercept + phi * step), true
    FROM walk WHERE i > 1
)"""

BACKCAST_AR = f"""
WITH {_AUTOREGRESSION_CTES}
SELECT series_id, period AS month_start, reached AS backcast_value, phi, intercept
FROM walk JOIN months USING (series_id, i) WHERE is_backcast
"""

ALIGN_BACKCAST = f"""
WITH {_AUTOREGRESSION_CTES}, slopes AS (
    SELECT series_id, coalesce(-list_avg(list(step ORDER BY i)[:3]), 0) AS slope FROM changes GROUP BY series_id
)
SELECT series_id, period AS month_start,
    CASE WHEN fill_method <> 'leading' THEN fill_method WHEN is_backcast THEN 'ar' ELSE 'trend' END AS fill_method,
    coalesce(known, reached, v1 - (i1 - i) * slope) AS aligned_value
FROM months LEFT JOIN walk USING (series_id, i) LEFT JOIN slopes USING (series_id)
"""

PIVOT_SURVEY_COMPOSITE = """
WITH means AS (
    SELECT area_id, date_trunc('month', obs_date)::DATE AS month_start,
        avg(obs_value) FILTER (series_name = 'bsi_production') AS bsi_production,
        avg(obs_value) FILTER (series_name = 'bsi_domestic') AS bsi_domestic,
        avg(obs_value) FILTER (series_name = 'bsi_export') AS bsi_export
    FROM (SELECT DISTINCT * FROM observations) JOIN series_catalog USING (series_id)
    WHERE obs_date IS NOT NULL AND isfinite(obs_value)
        AND series_name IN ('bsi_production', 'bsi_domestic', 'bsi_export')
    GROUP BY ALL
)
SELECT *, list_avg([bsi_production, bsi_domestic, bsi_export]) AS bsi_composite,
    list_count([bsi_production, bsi_domestic, bsi_export])::INT AS component_count
FROM means
"""
