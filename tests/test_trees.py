"""Tests for subforests, nested forests and Shapley values, using recursive tree traversal as the reference."""

import itertools
import math
import time
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from panelwright.models import forest as forest_module
from panelwright.models.forest import TierForest
from panelwright.models.groves import ForestSettings, NodeBudget, plan_subforests
from panelwright.models.spec import ModelSpec
from panelwright.session import materialize, create_small_dataframe
from tests.support import assert_rows_equal, month

SPEC = ModelSpec(("signal", "weak", "noise", "constant"), "target")
PROBABILITY_COLUMNS = ["p_s", "p_a", "p_b", "p_c"]


@pytest.fixture(scope="module")
def rows(spark):
    samples = np.random.default_rng(8).normal(size=(600, 4)).tolist()
    records = [
        (i % 5, month(i // 5), a, b, c, 0.1, 3 * a + b + d)
        for i, (a, b, c, d) in enumerate(samples)
    ]
    columns_ddl = ", ".join(f"{name} double" for name in (*SPEC.features, SPEC.target))
    return materialize(
        SPEC.tiered(
            create_small_dataframe(
                spark, records, f"area_id long, month_start date, {columns_ddl}"
            )
        )
    )


@pytest.fixture(scope="module")
def forest(rows):
    return TierForest(
        SPEC, ForestSettings(tree_count=5, max_depth=7), grove_nodes=800
    ).fit(rows)


@pytest.fixture(scope="module")
def trees(spark, forest) -> list[dict]:
    nodes = forest.tree_chunks(spark)[0].collect()
    return [
        {node.id: node for node in nodes if node.tree == tree_id}
        for tree_id in range(5)
    ]


def expected_vote(
    tree: dict,
    sample: list,
    known_features,
    node_id: int = 0,
    depth: int = 99,
    min_split: int = 0,
) -> np.ndarray:
    """Return one tree's expected class probabilities given only ``known_features``, truncated at ``depth``."""
    node = tree[node_id]
    if node.left < 0 or not depth or node.rows < min_split:
        return np.array(node.vote)
    if node.feature in known_features:
        child = node.left if sample[node.feature] <= node.threshold else node.right
        return expected_vote(tree, sample, known_features, child, depth - 1, min_split)
    children = (node.left, node.right)
    return (
        sum(
            tree[child].weight * expected_vote(tree, sample, known_features, child)
            for child in children
        )
        / node.weight
    )


def test_subforests_respect_node_limit_and_number_trees_consecutively():
    subforests = plan_subforests(
        [ForestSettings(100, 12), ForestSettings(3, 30), ForestSettings(7, 2)],
        row_count=10**6,
    )
    assert [subforest.settings.tree_count for subforest in subforests] == [
        25,
        25,
        25,
        25,
        1,
        1,
        1,
        7,
    ]
    assert [subforest.first_tree for subforest in subforests] == [
        0,
        25,
        50,
        75,
        100,
        101,
        102,
        103,
    ]
    assert all(
        subforest.nodes <= 250_000 or subforest.settings.tree_count == 1
        for subforest in subforests
    )


def test_node_budget_limits_concurrency_and_runs_oversized_tasks_alone():
    budget = NodeBudget()
    running = []
    observed_totals = []

    def run_task(node_count: int) -> None:
        with budget.reserve(node_count, limit=100):
            running.append(node_count)
            observed_totals.append(sum(running))
            time.sleep(0.1)
            running.remove(node_count)

    with ThreadPoolExecutor(8) as pool:
        list(pool.map(run_task, [40, 40, 40, 500, 40, 40, 40]))
    assert set(observed_totals) == {40, 80, 500}


def test_subforests_differ_and_score_as_one_forest_in_single_or_multiple_passes(
    rows, forest, trees, monkeypatch
):
    assert [subforest.getNumTrees for subforest in forest.groves] == [2, 3]
    assert len({tuple(tree[0].vote) for tree in trees}) == 5
    assert all(len(tree) <= forest.settings.nodes_per_tree(600) for tree in trees)
    samples = [(row[:2], row[2:6]) for row in rows.collect()]
    expected = [
        (
            *ids,
            *np.mean([expected_vote(tree, sample, range(4)) for tree in trees], axis=0),
        )
        for ids, sample in samples
    ]
    assert_rows_equal(
        forest.score(rows).select(*SPEC.ids, *PROBABILITY_COLUMNS),
        expected,
        tolerance=1e-12,
    )
    monkeypatch.setattr(forest_module, "_NODES_PER_PASS", 1)
    assert_rows_equal(
        forest.score(rows).select(*SPEC.ids, *PROBABILITY_COLUMNS),
        expected,
        tolerance=1e-12,
    )
