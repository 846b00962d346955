"""Per-entity random forest classifiers for tiers.

A distributed fit per entity would launch thousands of Spark jobs for a few hundred rows each. Instead, each entity is
processed in a single task that trains all of its trees together, level by level. An entity has at most one row per
month, so task size is bounded by the date range.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, shiftrightunsigned

from panelwright.functions.draws import random_long
from panelwright.models.groves import MAX_DEPTH
from panelwright.models.spec import ModelSpec
from panelwright.operators.neighbours import nearest_points
from panelwright.operators.partitioning import partition_for_compute
from panelwright.operators.tiers import (
    PREDICTION_COLUMNS,
    PROBABILITY_COLUMNS,
    TIERS,
    most_probable_tier,
)
from panelwright.session import register_module_by_value

register_module_by_value(__name__)


def score_with_group_forests(
    df: DataFrame, spec: ModelSpec, tree_count: int = 100
) -> DataFrame:
    """Fit a class-balanced forest on each entity's train ``split`` and score all of that entity's rows."""
    passthrough_cols = [*spec.ids, "tier", "split"]
    feature_cols = list(spec.features)
    date_col = spec.day
    probability_cols = [
        lit(None).cast("double").alias(name) for name in PROBABILITY_COLUMNS.values()
    ]
    schema = df.select(*passthrough_cols, *probability_cols).schema

    def fit_and_score(group: pd.DataFrame) -> pd.DataFrame:
        return _score_group(
            group.sort_values(date_col), feature_cols, passthrough_cols, tree_count
        )

    seeded = df.withColumn(
        "_seed", shiftrightunsigned(random_long(spec.keys, "own forest", spec.seed), 1)
    )
    scored = (
        partition_for_compute(seeded, *spec.keys)
        .groupBy(*spec.keys)
        .applyInPandas(fit_and_score, schema)
    )
    return scored.withColumn("predicted_tier", most_probable_tier()).select(
        *passthrough_cols, *PREDICTION_COLUMNS
    )


def _score_group(
    group: pd.DataFrame,
    feature_cols: list[str],
    passthrough_cols: Sequence[str],
    tree_count: int,
) -> pd.DataFrame:
    rng = np.random.default_rng(group["_seed"].iloc[0])
    points = group[feature_cols].to_numpy(float)
    is_train = (group["split"] == "train").to_numpy()
    probabilities = np.full((len(group), len(TIERS)), np.nan)
    if is_train.any():
        labels = group["tier"].map(TIERS.index).to_numpy()
        probabilities = predict_forest_probabilities(
            *_oversample_smote(points[is_train], labels[is_train], rng),
            points,
            tree_count,
            rng,
        )
    return group[passthrough_cols].assign(
        **dict(zip(PROBABILITY_COLUMNS.values(), probabilities.T))
    )


def _oversample_smote(
    points: np.ndarray,
    labels: np.ndarray,
    rng: np.random.Generator,
    neighbour_count: int = 5,
) -> tuple[np.ndarray, np.ndarray]:
    """Oversample minority classes to the majority class size by interpolating between nearest neighbours (SMOTE)."""
    classes, sizes = np.unique(labels, return_counts=True)
    samples = [points]
    for label, size in zip(classes, sizes):
        class_points = points[labels == label]
        synthetic_count = sizes.max() - size
        nearest, _ = nearest_points(
            class_points, class_points, neighbour_count, skip_own=size > 1
        )
        base_idx = rng.integers(size, size=synthetic_count)
        neighbour_idx = nearest[
            base_idx, rng.integers(nearest.shape[1], size=synthetic_count)
        ]
        samples.append(
            class_points[base_idx]
            + rng.random((synthetic_count, 1))
            * (class_points[neighbour_idx] - class_points[base_idx])
        )
    return np.concatenate(samples), np.concatenate(
        [labels, np.repeat(classes, sizes.max() - sizes)]
    )


def predict_forest_probabilities(
    points: np.ndarray,
    labels: np.ndarray,
    queries: np.ndarray,
    tree_count: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Predict class probabilities for ``queries`` with bootstrapped trees, grown to pure leaves or ``MAX_DEPTH``.

    Queries are routed down the trees during training, so no tree is stored. ``node`` holds the active node of each
    sampled ``row``, and ``query_node`` holds the active node of each ``query`` in each tree.
    """
    bootstrap_counts = rng.multinomial(
        len(points), np.full(len(points), 1 / len(points)), size=tree_count
    )
    node, row = np.nonzero(bootstrap_counts)
    counts = bootstrap_counts[node, row, None] * np.eye(len(TIERS))[labels[row]]
    query_node, query = np.divmod(np.arange(tree_count * len(queries)), len(queries))
    ranks = points.argsort(axis=0, kind="stable").argsort(axis=0)
    votes = np.zeros((len(queries), len(TIERS)))

    for depth in range(MAX_DEPTH + 1):
        totals = np.column_stack(
            [np.bincount(node, class_counts) for class_counts in counts.T]
        )
        should_split = (np.count_nonzero(totals, axis=1) > 1) & (depth < MAX_DEPTH)
        is_active_query = should_split[query_node]
        is_active_row = should_split[node]
        leaf_counts = totals[query_node[~is_active_query]]
        np.add.at(
            votes,
            query[~is_active_query],
            leaf_counts / leaf_counts.sum(axis=1, keepdims=True),
        )
        if not should_split.any():
            break
        new_node_ids = should_split.cumsum() - 1
        node, row, counts = (
            new_node_ids[node[is_active_row]],
            row[is_active_row],
            counts[is_active_row],
        )
        query_node = new_node_ids[query_node[is_active_query]]
        query = query[is_active_query]

        feature, threshold = _find_best_splits(
            points, ranks, node, row, counts, totals[should_split], rng
        )
        node = 2 * node + (points[row, feature[node]] > threshold[node])
        query_node = 2 * query_node + (
            queries[query, feature[query_node]] > threshold[query_node]
        )
    return votes / tree_count


def _find_best_splits(
    points: np.ndarray,
    ranks: np.ndarray,
    node: np.ndarray,
    row: np.ndarray,
    counts: np.ndarray,
    totals: np.ndarray,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and threshold that minimise each node's Gini impurity over a random feature subset.

    If all sampled features are constant, the threshold is infinite, so the node moves to the next level unsplit and
    its features are resampled.
    """
    node_count = len(totals)
    feature_count = points.shape[1]
    best_purity = np.zeros(node_count)
    best_feature = np.zeros(node_count, dtype=int)
    best_threshold = np.full(node_count, np.inf)
    sorted_node = np.sort(node)
    starts = np.searchsorted(sorted_node, np.arange(node_count))
    preceding_totals = (totals.cumsum(axis=0) - totals)[sorted_node]
    node_totals = totals[sorted_node]

    def compute_purity(class_counts: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->i", class_counts, class_counts) / np.maximum(
            np.einsum("ij->i", class_counts), 1
        )

    for feature in (
        rng.random((node_count, feature_count))
        .argsort(axis=1)
        .T[: math.isqrt(feature_count)]
    ):
        order = np.argsort(node * len(points) + ranks[row, feature[node]])
        value = points[row[order], feature[sorted_node]]
        next_value = np.roll(value, -1)
        left_counts = counts[order].cumsum(axis=0) - preceding_totals
        scores = np.where(
            next_value > value,
            compute_purity(left_counts) + compute_purity(node_totals - left_counts),
            0,
        )
        scores[starts - 1] = 0

        max_scores = np.maximum.reduceat(scores, starts)
        max_indices = np.flatnonzero(scores == max_scores[sorted_node])
        split_idx = max_indices[np.searchsorted(max_indices, starts)]
        midpoint = value[split_idx] / 2 + next_value[split_idx] / 2
        is_better = max_scores > best_purity
        best_purity[is_better], best_feature[is_better] = (
            max_scores[is_better],
            feature[is_better],
        )
        best_threshold[is_better] = np.where(
            midpoint < next_value[split_idx], midpoint, value[split_idx]
        )[is_better]
    return best_feature, best_threshold
