"""DuckDB reference queries for the jobs in :mod:`panelwright.plans.text_tables`."""

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
_MONTH_PATTERN = r"(19|20)\d\d\.(0?[1-9]|1[0-2])"


def _trim_sql(text: str) -> str:
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def _clean_text_sql(text: str) -> str:
    return _trim_sql(f"""replace({text}, '"', '')""")


def _parse_number_sql(text: str) -> str:
    return rf"""CASE WHEN regexp_full_match({_trim_sql(text)}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(try_cast({_trim_sql(text)} AS DOUBLE)) THEN try_cast({_trim_sql(text)} AS DOUBLE) END"""


def _amount_in_won_sql(text: str) -> str:
    return (
        f"{_parse_number_sql(text)} * CASE unit_name WHEN '천원' THEN 1000 ELSE 1 END"
    )


_UNPIVOTED_SHEET = r"annual_sheet UNPIVOT INCLUDE NULLS (cell FOR year_column IN (COLUMNS('^y\d{4}$')))"

MELT_ANNUAL_SHEET = f"""
SELECT sheet_row_id, area_id,
    coalesce(nullif({_clean_text_sql("level3")}, ''), nullif({_clean_text_sql("level2")}, ''), nullif({_clean_text_sql("level1")}, '')) AS sector,
    year_column[2:]::INT AS stat_year, {_amount_in_won_sql("cell")} AS amount
FROM {_UNPIVOTED_SHEET}
"""

SHEET_SECTOR_TOTALS = f"""
WITH cells AS (
    SELECT *, '정보통신업' IN ({_trim_sql("level1")}, {_trim_sql("level2")}, {_trim_sql("level3")}) AS is_sector FROM {_UNPIVOTED_SHEET}
), chosen AS (
    SELECT *, 'sector' AS basis FROM cells WHERE is_sector
    UNION ALL
    SELECT *, 'fallback' FROM cells
    WHERE contains(level1, '전부문') AND area_id NOT IN (SELECT area_id FROM cells WHERE is_sector)
)
SELECT area_id, year_column[2:]::INT AS stat_year, basis, sum(coalesce({_amount_in_won_sql("cell")}, 0)) AS total,
    count(*) AS row_count
FROM chosen GROUP BY ALL
"""

SHEET_CSV_ROUND_TRIP = r"""
SELECT sheet_row_id, area_id, nullif(COLUMNS('^(level\d|unit_name|footnote|y\d{4})$'), '') AS '\1' FROM annual_sheet
"""

TYPE_STAGED_CELLS = rf"""
WITH unmarked AS (
    SELECT *, regexp_replace({_trim_sql("period_label")}, ' p\)$', '') AS label FROM staged_cells
), unsuffixed AS (
    SELECT *, regexp_replace(label, '^({_MONTH_PATTERN})( 월|\.\d+)$', '\1') AS rest FROM unmarked
), bare AS (
    SELECT *, regexp_replace({_trim_sql("rest")}, ' p\)$', '') AS period FROM unsuffixed
), kinds AS (
    SELECT *, try_cast(period[:4] AS INT) AS year_no, CASE
        WHEN regexp_full_match(period, '(19|20)\d\d') THEN 'year'
        WHEN regexp_full_match(period, '(19|20)\d\d\.[1-4]/4') THEN 'quarter'
        WHEN regexp_full_match(period, '{_MONTH_PATTERN}') THEN 'month'
        WHEN regexp_full_match(period, '(19|20)\d\d-\d\d-\d\d') AND try_cast(period AS DATE) IS NOT NULL THEN 'day'
    END AS period_kind
    FROM bare
), starts AS (
    SELECT *, CASE period_kind
        WHEN 'year' THEN make_date(year_no, 1, 1)
        WHEN 'quarter' THEN make_date(year_no, period[6]::INT * 3 - 2, 1)
        WHEN 'month' THEN make_date(year_no, period[6:]::INT, 1)
        WHEN 'day' THEN period::DATE
    END AS period_start
    FROM kinds
)
SELECT cell_id, {_clean_text_sql("category")} AS category,
    coalesce(ends_with({_trim_sql("period_label")}, ' p)'), false) AS provisional, period_kind, period_start,
    (period_start + ('1 ' || period_kind)::INTERVAL)::DATE - 1 AS period_end, {_amount_in_won_sql("cell_text")} AS amount
FROM starts
"""

NUMBER_REPEATED_PERIODS = f"""
WITH labelled AS (
    SELECT cell_id, area_id, {_clean_text_sql("category")} AS category,
        regexp_extract(period_label, '^[^.]*([.][^.]*)?') AS base_label
    FROM staged_cells WHERE dataset = 'survey'
), numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY area_id, category, base_label ORDER BY cell_id) - 1)::INT AS occurrence
    FROM labelled
)
SELECT *, CASE occurrence WHEN 0 THEN '전망' WHEN 1 THEN '실적' END AS reading_kind FROM numbered
"""

PIVOT_EQUIPMENT_INDICES = rf"""
WITH figures AS (
    SELECT area_id, regexp_replace({_trim_sql("period_label")}, ' p\)$', '') AS period, {_parse_number_sql("cell_text")} AS figure,
        CASE {_trim_sql("category")} WHEN '반도체 제조용 기계' THEN 'chip' WHEN '전기기기 및 장치' THEN 'electric'
            WHEN '컴퓨터사무용기계' THEN 'computer' END AS domain_name,
        CASE {_trim_sql("measure_name")} WHEN '원지수 (2020=100)' THEN false
            WHEN '계절조정지수 (2020=100)' THEN true END AS adjusted
    FROM staged_cells WHERE dataset = 'equipment'
)
SELECT area_id, make_date(period[:4]::INT, period[6:]::INT, 1) AS month_start,
    avg(figure) FILTER (domain_name = 'chip' AND NOT adjusted) AS chip_raw,
    avg(figure) FILTER (domain_name = 'chip' AND adjusted) AS chip_adjusted,
    avg(figure) FILTER (domain_name = 'electric' AND NOT adjusted) AS electric_raw,
    avg(figure) FILTER (domain_name = 'electric' AND adjusted) AS electric_adjusted,
    avg(figure) FILTER (domain_name = 'computer' AND NOT adjusted) AS computer_raw,
    avg(figure) FILTER (domain_name = 'computer' AND adjusted) AS computer_adjusted
FROM figures
WHERE regexp_full_match(period, '{_MONTH_PATTERN}') AND figure IS NOT NULL AND domain_name IS NOT NULL AND adjusted IS NOT NULL
GROUP BY ALL
"""
