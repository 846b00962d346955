"""DuckDB reference queries for the jobs in :mod:`panelwright.plans.evaluation`."""

_LABELLED_CTE = """labelled AS (
    SELECT * FROM prediction_log WHERE actual_tier IN ('S', 'A', 'B', 'C') AND predicted_tier IN ('S', 'A', 'B', 'C')
), run_tiers AS (
    SELECT run_id, actual_tier AS tier FROM labelled UNION SELECT run_id, predicted_tier FROM labelled
)"""

_FOLDS_SUBQUERY = "(SELECT DISTINCT run_id, fold FROM prediction_log)"

CONFUSION_MATRIX = f"""
WITH {_LABELLED_CTE}, pairs AS (
    SELECT run_id, a.tier AS actual_tier, p.tier AS predicted_tier
    FROM run_tiers AS a JOIN run_tiers AS p USING (run_id)
)
SELECT run_id, actual_tier, predicted_tier, count(prediction_id) AS row_count
FROM pairs LEFT JOIN labelled USING (run_id, actual_tier, predicted_tier) GROUP BY ALL
"""

CLASSIFICATION_REPORT = f"""
WITH {_LABELLED_CTE}, rates AS (
    SELECT run_id, tier,
        coalesce(avg((actual_tier = tier)::INT) FILTER (predicted_tier = tier), 0) AS p,
        coalesce(avg((predicted_tier = tier)::INT) FILTER (actual_tier = tier), 0) AS r,
        count(*) FILTER (actual_tier = tier) AS n, avg((actual_tier = predicted_tier)::INT) AS accuracy
    FROM run_tiers JOIN labelled USING (run_id) GROUP BY ALL
), scores AS (SELECT *, coalesce(2 * p * r / nullif(p + r, 0), 0) AS f FROM rates)
SELECT run_id, tier AS tier_label, p AS precision_score, r AS recall_score, f AS f1_score, n AS support, accuracy
FROM scores
UNION ALL
SELECT run_id, 'macro', avg(p), avg(r), avg(f), sum(n)::BIGINT, max(accuracy) FROM scores GROUP BY run_id
UNION ALL
SELECT run_id, 'weighted', sum(p * n) / sum(n), sum(r * n) / sum(n), sum(f * n) / sum(n), sum(n)::BIGINT, max(accuracy)
FROM scores GROUP BY run_id
"""

R_SQUARED = f"""
WITH used AS (
    SELECT *, avg(actual_value) OVER (PARTITION BY run_id, fold) AS mean
    FROM prediction_log WHERE isfinite(actual_value) AND isfinite(predicted_value)
)
SELECT run_id, fold, count(prediction_id) AS row_count, CASE
    WHEN count(prediction_id) < 2 THEN NULL
    WHEN count(DISTINCT actual_value) = 1 THEN bool_and(actual_value = predicted_value)::DOUBLE
    ELSE 1 - sum((actual_value - predicted_value) ** 2) / sum((actual_value - mean) ** 2)
END AS r2
FROM {_FOLDS_SUBQUERY} LEFT JOIN used USING (run_id, fold) GROUP BY run_id, fold
"""


def _mid_rank_sql(tier: str) -> str:
    return f"""rank() OVER (PARTITION BY run_id, fold ORDER BY p_{tier})
        + (count(*) OVER (PARTITION BY run_id, fold, p_{tier}) - 1) / 2 AS rank_{tier}"""


def _rank_sum_auc_sql(tier: str) -> str:
    positive_filter = f"FILTER (actual_tier = '{tier.upper()}')"
    n_pos = f"count(*) {positive_filter}"
    return f"(sum(rank_{tier}) {positive_filter} - {n_pos} * ({n_pos} + 1) / 2) / nullif({n_pos} * (count(*) - {n_pos}), 0) AS auc_{tier}"


ROC_AUC_ONE_VS_REST = f"""
WITH ranked AS (
    SELECT *, {", ".join(map(_mid_rank_sql, "sabc"))} FROM prediction_log
    WHERE actual_tier IN ('S', 'A', 'B', 'C') AND isfinite(p_s) AND isfinite(p_a) AND isfinite(p_b) AND isfinite(p_c)
), areas AS (
    SELECT run_id, fold, count(prediction_id) AS row_count, {", ".join(map(_rank_sum_auc_sql, "sabc"))}
    FROM {_FOLDS_SUBQUERY} LEFT JOIN ranked USING (run_id, fold) GROUP BY run_id, fold
)
SELECT *, (auc_s + auc_a + auc_b + auc_c) / 4 AS macro_auc FROM areas
"""

FOLD_SCORE_SUMMARY = f"""
WITH {_LABELLED_CTE}, accuracies AS (
    SELECT run_id, fold, avg((actual_tier = predicted_tier)::INT) AS accuracy FROM labelled GROUP BY ALL
)
SELECT run_id, count(accuracy) AS accuracy_folds, avg(accuracy) AS mean_accuracy, stddev_pop(accuracy) AS std_accuracy,
    count(macro_auc) AS auc_folds, avg(macro_auc) AS mean_auc, stddev_pop(macro_auc) AS std_auc
FROM ({ROC_AUC_ONE_VS_REST}) LEFT JOIN accuracies USING (run_id, fold) GROUP BY run_id
"""
