"""DuckDB reference queries for the jobs in :mod:`panelwright.plans.model_rows` that use no random sampling."""

from panelwright.plans.subjects import INVESTING
from panelwright.plans.tiers_sql import tiered

_COMPLETE_INVESTING_SUBQUERY = "(SELECT * FROM investing_base WHERE isfinite(COLUMNS(* EXCLUDE (area_id, month_start))))"

WEIGHTED_MODEL_ROWS = f"""
SELECT area_id, month_start, tier, (tier = 'S')::INT AS is_s, (tier = 'A')::INT AS is_a, (tier = 'B')::INT AS is_b,
    (tier = 'C')::INT AS is_c,
    count(*) OVER () / (count(DISTINCT tier) OVER () * count(*) OVER (PARTITION BY tier)) AS class_weight
FROM {tiered("hiring_base", "growth_rate_qoq")}
WHERE isfinite(COLUMNS(* EXCLUDE (area_id, month_start, tier)))
"""


def _z_score_sql(feature: str) -> str:
    def train_stat_sql(statistic: str) -> str:
        return f"(SELECT {statistic}({feature}) FROM parted WHERE split = 'train')"

    stddev = f"CASE WHEN {train_stat_sql('min')} = {train_stat_sql('max')} THEN 1 ELSE {train_stat_sql('stddev_pop')} END"
    return f"({feature} - {train_stat_sql('avg')}) / {stddev} AS {feature}"


STANDARDIZE_FEATURES = f"""
WITH parted AS (
    SELECT *, CASE WHEN month_start < DATE '2020-01-01' THEN 'train' ELSE 'test' END AS split FROM {_COMPLETE_INVESTING_SUBQUERY}
)
SELECT area_id, month_start, split, {", ".join(map(_z_score_sql, INVESTING.features))} FROM parted
"""

CONTIGUOUS_FOLDS = f"""
SELECT area_id, month_start, row_number() OVER w AS row_no, (ntile(5) OVER w)::INT AS fold
FROM {_COMPLETE_INVESTING_SUBQUERY} WINDOW w AS (ORDER BY month_start, area_id)
"""

EXPANDING_FOLDS = """
WITH numbered AS (
    SELECT area_id, month_start, dense_rank() OVER (ORDER BY month_start) - 1 AS month_no,
        count(DISTINCT month_start) OVER () // 6 AS block
    FROM investing_base
), repeated AS (SELECT *, unnest([1, 2, 3, 4, 5]) AS fold FROM numbered)
SELECT fold, area_id, month_start, CASE WHEN month_no < fold * block THEN 'train' ELSE 'test' END AS split
FROM repeated WHERE month_no < (fold + 1) * block
"""
