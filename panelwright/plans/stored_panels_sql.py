"""DuckDB reference queries for the jobs in :mod:`panelwright.plans.stored_panels`."""


def _finite_panel_sql(subject: str, prefix: str = "") -> str:
    measures = "COLUMNS(* EXCLUDE (area_id, month_start))"
    return f"""(
    SELECT area_id, month_start, CASE WHEN isfinite({measures}) THEN {measures} END AS "{prefix}\\0" FROM {subject}_base
) AS {subject}"""


LINE_UP_STORED_PANELS = f"""
WITH present AS (
    SELECT area_id, month_start FROM hiring_base UNION SELECT area_id, month_start FROM project_base
    UNION SELECT area_id, month_start FROM investing_base
), grid AS (
    SELECT * FROM present
    UNION
    SELECT area_id, unnest(generate_series(DATE '1995-01-01', DATE '2025-12-01', INTERVAL 1 MONTH))::DATE
    FROM (SELECT DISTINCT area_id FROM present)
)
SELECT area_id, month_start, hiring.area_id IS NOT NULL AS in_hiring, project.area_id IS NOT NULL AS in_project,
    investing.area_id IS NOT NULL AS in_investing, COLUMNS('^(hiring|project|investing)_')
FROM grid
LEFT JOIN {_finite_panel_sql("hiring", "hiring_")} USING (area_id, month_start)
LEFT JOIN {_finite_panel_sql("project", "project_")} USING (area_id, month_start)
LEFT JOIN {_finite_panel_sql("investing", "investing_")} USING (area_id, month_start)
"""

ENRICH_STORED_PANEL = f"""
WITH yearly AS (
    SELECT area_id, year(month_start) AS year, avg(gfcf_real) AS yearly_gfcf_real,
        avg(software_investment) AS yearly_software_investment
    FROM {_finite_panel_sql("investing")} GROUP BY ALL
)
SELECT hiring.*, bsi_composite, ccsi, yearly_gfcf_real, yearly_software_investment
FROM {_finite_panel_sql("hiring")}
LEFT JOIN {_finite_panel_sql("project")} USING (area_id, month_start)
LEFT JOIN yearly ON yearly.area_id = hiring.area_id AND year = year(hiring.month_start)
"""
