"""DuckDB reference queries for the corpus jobs whose output can be expressed in SQL."""

BOILERPLATE_LINES_SQL = """
WITH lines AS (
    SELECT doc_id, source, line, place, trim(line, ' ' || chr(9) || chr(13)) AS bare
    FROM documents, unnest(string_split(text, chr(10))) WITH ORDINALITY AS split(line, place)
), contents AS (
    SELECT DISTINCT source, list_sort(list(DISTINCT bare)) AS content
    FROM lines WHERE bare <> '' GROUP BY doc_id, source
), sightings AS (
    SELECT source, others, unnest(content) AS bare
    FROM (SELECT *, count(*) OVER (PARTITION BY source) - 1 AS others FROM contents)
), boilerplate AS (
    SELECT source, bare FROM sightings WHERE others > 0 GROUP BY source, bare, others
    HAVING (count(*) - 1) / others > 0.02 + 3 * sqrt(0.02 * 0.98 / others)
), cleaned AS (
    SELECT doc_id,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (WHERE boilerplate.bare IS NULL), '') AS text,
        count(*) AS n_lines, count(boilerplate.bare) AS n_dropped
    FROM lines
    LEFT JOIN boilerplate ON lines.source IS NOT DISTINCT FROM boilerplate.source AND lines.bare = boilerplate.bare
    GROUP BY doc_id
)
SELECT doc_id, source, cleaned.text, coalesce(n_lines, 0)::INT AS n_lines, coalesce(n_dropped, 0)::INT AS n_dropped
FROM documents LEFT JOIN cleaned USING (doc_id)
"""

# Covers only pages that match an explicit rule; verdicts for the rest are learned from labels.
URL_RULE_VERDICTS_SQL = """
WITH rules(verdict, rule_host, rule_path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
        ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), located AS (
    SELECT page_id, lower(regexp_extract(url, '://([^/?#]*)', 1)) AS host,
        regexp_extract(url, '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, verdict
FROM located JOIN rules ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""
