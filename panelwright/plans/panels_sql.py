"""DuckDB reference queries for the jobs in :mod:`panelwright.plans.panels` that do not parse raw files."""

_PANEL_TABLES = ("hiring_base", "project_base", "investing_base")

JOIN_SUBJECT_PANELS = f"""
WITH present AS ({" UNION ".join(f"SELECT area_id, month_start FROM {panel}" for panel in _PANEL_TABLES)}), grid AS (
    SELECT * FROM present
    UNION
    SELECT area_id, unnest(generate_series(DATE '1995-01-01', DATE '2025-12-01', INTERVAL 1 MONTH))::DATE
    FROM (SELECT DISTINCT area_id FROM present)
)
SELECT area_id, month_start, h.area_id IS NOT NULL AS in_hiring, p.area_id IS NOT NULL AS in_project,
    i.area_id IS NOT NULL AS in_investing,
    CASE WHEN isfinite(growth_rate_qoq) THEN growth_rate_qoq END AS growth_rate_qoq,
    CASE WHEN isfinite(bsi_composite) THEN bsi_composite END AS bsi_composite,
    CASE WHEN isfinite(gdp_telecom) THEN gdp_telecom END AS gdp_telecom
FROM grid
LEFT JOIN hiring_base AS h USING (area_id, month_start)
LEFT JOIN project_base AS p USING (area_id, month_start)
LEFT JOIN investing_base AS i USING (area_id, month_start)
"""

MISSING_AUDIT = " UNION ALL ".join(f"""
    SELECT '{panel}' AS table_name, area_id, column_name, count(*) AS row_count,
        count(*) FILTER (cell IS NULL) AS null_count, count(*) FILTER (isnan(cell)) AS nan_count,
        count(*) FILTER (isinf(cell)) AS infinite_count, count(*) FILTER (isfinite(cell)) = count(*) AS is_complete
    FROM {panel} UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (area_id, month_start))))
    GROUP BY area_id, column_name
    """ for panel in _PANEL_TABLES)
