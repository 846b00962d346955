"""Test nearest neighbour search against brute force, and oversampling on edge-case classes."""

import inspect

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when
from panelwright.operators import neighbours, oversample
from panelwright.operators.neighbours import nearest_neighbours
from panelwright.operators.oversample import balance_classes, generate_synthetic_rows
from panelwright.operators.timeline import Timeline
from panelwright.session import create_small_dataframe
from tests.plain_models import sorted_distances
from tests.support import assert_rows_equal

FEATURES = ["x", "y", "z"]


def labelled(spark, points_by_tier: dict[str, np.ndarray]):
    rows = [
        (tier, *map(float, point))
        for tier, points in points_by_tier.items()
        for point in points
    ]
    schema = "id long, tier string, x double, y double, z double"
    return create_small_dataframe(
        spark, [(i, *row) for i, row in enumerate(rows)], schema
    )


@pytest.mark.parametrize("cell_rows", [16, 300, 5000])
def test_search_is_exact_for_any_cell_size(spark, cell_rows):
    rng = np.random.default_rng(5)
    points_by_tier = {
        "cloud": rng.normal(size=(1500, 3)),
        "a third copies": np.r_[
            rng.normal(size=(600, 3)) * [100, 1, 0.01],
            np.zeros((300, 3)),
            [[1e9, 0, 1e6]],
        ],
        "lattice": rng.integers(5, size=(700, 3)),
        "few": rng.normal(size=(3, 3)),
        "lone": np.ones((1, 3)),
    }
    df = labelled(spark, points_by_tier)
    pairs = nearest_neighbours(
        df, ["id"], FEATURES, "tier", cell_rows=cell_rows, exact=True
    ).toPandas()
    pairs = pairs.sort_values(["id", "distance", "neighbour_id"])
    points = np.concatenate(list(points_by_tier.values()))
    expected = np.concatenate(
        [
            sorted_distances(tier_points)[:, :5].ravel()
            for tier_points in points_by_tier.values()
        ]
    )
    assert np.allclose(pairs["distance"], expected, rtol=1e-12, atol=0)
    assert np.allclose(
        pairs["distance"],
        np.linalg.norm(points[pairs["id"]] - points[pairs["neighbour_id"]], axis=1),
    )
    assert (pairs["neighbour_rank"] == pairs.groupby("id").cumcount() + 1).all()
    assert (pairs["id"] != pairs["neighbour_id"]).all() and not pairs.duplicated(
        ["id", "neighbour_id"]
    ).any()


def test_query_rows_are_searched_against_all_rows(spark):
    points = np.r_[np.random.default_rng(9).normal(size=(600, 3)), np.zeros((60, 3))]
    df = labelled(spark, {"S": points})
    is_query = col("id") % 7 == 0
    pairs = nearest_neighbours(
        df, ["id"], FEATURES, "tier", cell_rows=100, exact=True, wanted=is_query
    )
    actual = pairs.toPandas().sort_values(["id", "neighbour_rank"])
    assert np.allclose(actual["distance"], sorted_distances(points)[::7, :5].ravel())


def test_search_with_slack_respects_distance_bound_and_has_high_recall(spark):
    points = np.random.default_rng(7).normal(size=(2000, 3))
    pairs = nearest_neighbours(
        labelled(spark, {"S": points}),
        ["id"],
        FEATURES,
        "tier",
        slack=1.0,
        cell_rows=100,
    )
    actual = (
        pairs.toPandas()
        .sort_values(["id", "neighbour_rank"])["distance"]
        .to_numpy()
        .reshape(-1, 5)
    )
    exact = sorted_distances(points)[:, :5]
    assert (actual <= 2 * exact).all() and 0.9 < (
        actual <= exact[:, -1:] + 1e-12
    ).mean() < 1


@pytest.fixture(scope="module")
def cloud(spark):
    """Return a two-class dataset with 15 equal-variance features, and each row's fifth-nearest-neighbour distance."""
    points = np.random.default_rng(8).normal(size=(4003, 15))
    feature_names = [f"x{axis}" for axis in range(15)]
    table = pa.table(
        [np.arange(4003), ["S"] * 4000 + ["C"] * 3, *points.T],
        ["id", "tier", *feature_names],
    )
    kth_distances = np.array(
        [
            np.partition(np.linalg.norm(points[:4000] - point, axis=1), 5)[5]
            for point in points[:4000]
        ]
    )
    return (
        spark.createDataFrame(table),
        feature_names,
        points,
        np.r_[kth_distances, [np.inf] * 3],
    )


def test_approximate_search_reaches_target_recall_when_visit_budget_is_exceeded(cloud):
    df, feature_names, points, kth_distances = cloud
    pairs = nearest_neighbours(
        df, ["id"], feature_names, "tier", cell_rows=128, affordable_visits=8
    ).toPandas()
    assert list(pairs.groupby("id").size()) == [5] * 4000 + [2] * 3
    assert 0.94 < (pairs["distance"] <= kth_distances[pairs["id"]] + 1e-12).mean() < 1
    assert np.allclose(
        pairs["distance"],
        np.linalg.norm(points[pairs["id"]] - points[pairs["neighbour_id"]], axis=1),
    )
    assert ((pairs["id"] < 4000) == (pairs["neighbour_id"] < 4000)).all()
    assert (pairs["id"] != pairs["neighbour_id"]).all() and not pairs.duplicated(
        ["id", "neighbour_id"]
    ).any()


def test_falls_back_to_exact_search_when_refinement_misses_target_recall(
    cloud, monkeypatch
):
    monkeypatch.setattr(neighbours, "_MAX_REFINEMENTS", 0)
    df, feature_names, _, kth_distances = cloud
    pairs = nearest_neighbours(
        df, ["id"], feature_names, "tier", cell_rows=1024, affordable_visits=1
    ).toPandas()
    assert (
        len(pairs) == 20_006
        and (pairs["distance"] <= kth_distances[pairs["id"]] + 1e-12).all()
    )


def test_tiny_classes_are_oversampled_to_majority_class_size(spark):
    tier = when(col("id") == 0, "lone").when(col("id") < 3, "pair").otherwise("huge")
    df = spark.range(25_003).withColumns({"tier": tier, "x": col("id") + 0.5})
    synthetic = (
        generate_synthetic_rows(df, ["id"], ["x"]).toPandas().sort_values("sample_no")
    )
    singleton = synthetic.query("tier == 'lone'")
    pair = synthetic.query("tier == 'pair'")
    assert list(singleton["sample_no"]) == list(range(1, 25_000)) and list(
        pair["sample_no"]
    ) == list(range(1, 24_999))
    assert (
        (singleton["x"] == 0.5).all()
        and pair["x"].between(1.5, 2.5).all()
        and pair["x"].nunique() == len(pair)
    )


def test_synthetic_rows_depend_on_seed_but_not_partitioning(spark):
    rng = np.random.default_rng(6)
    df = labelled(
        spark, {"S": rng.integers(2, size=(40, 3)), "C": rng.normal(size=(70, 3))}
    )

    def collect_synthetic(train_df, seed):
        return sorted(
            generate_synthetic_rows(train_df, ["id"], FEATURES, seed=seed).collect()
        )

    assert (
        collect_synthetic(df, 42)
        == collect_synthetic(df.repartition(3), 42)
        != collect_synthetic(df, 43)
    )


def test_balanced_classes_are_not_oversampled(spark):
    df = labelled(spark, {"S": np.eye(3), "C": np.eye(3)})
    assert_rows_equal(balance_classes(df, ["id"], FEATURES).select(df.columns), df)


def test_pairs_are_computed_and_materialized_only_for_query_rows_and_probes(
    spark, monkeypatch
):
    materialized_dfs = []
    original_materialize = neighbours.materialize
    monkeypatch.setattr(
        neighbours,
        "materialize",
        lambda df: materialized_dfs.append(original_materialize(df))
        or materialized_dfs[-1],
    )
    points = np.random.default_rng(4).normal(size=(3000, 3))
    df = labelled(spark, {"S": points})
    is_query = when(col("id") % 100 == 0, True)
    pairs = nearest_neighbours(
        df, ["id"], FEATURES, "tier", cell_rows=1000, exact=True, wanted=is_query
    )
    actual = pairs.toPandas().sort_values(["id", "neighbour_rank"])
    assert np.allclose(actual["distance"], sorted_distances(points)[::100, :5].ravel())
    assert len(points) < materialized_dfs[-1].count() < 2 * len(points)


@pytest.mark.parametrize("skip_own", [False, True])
def test_candidate_shortlisting_prunes_comparisons_without_changing_neighbours(
    skip_own,
):
    rng = np.random.default_rng(2)
    gaussian = rng.normal(size=(400, 6))
    assert (neighbours._shortlist_candidates(gaussian, gaussian, 5) >= 0).all()
    with_outlier = np.r_[np.full((1, 6), 1e12), gaussian]
    lattice = rng.integers(3, size=(400, 6)) / 10
    for points in (
        gaussian,
        gaussian + 1e9,
        gaussian * 1e-165,
        gaussian * 1e154,
        with_outlier,
        lattice,
        gaussian.repeat(2, axis=0),
    ):
        with np.errstate(over="ignore"):
            sq_distances = np.minimum(
                sum(np.square(axis[:, None] - axis) for axis in points.T),
                np.finfo(float).max,
            )
        if skip_own:
            np.fill_diagonal(sq_distances, np.inf)
        indices, distances = neighbours.nearest_points(points, points, 5, skip_own)
        assert (indices == sq_distances.argsort(axis=1, kind="stable")[:, :5]).all()
        assert (distances == np.sqrt(np.sort(sq_distances, axis=1)[:, :5])).all()


def test_deduplication_shuffles_only_heavily_duplicated_points(spark, monkeypatch):
    ranked_dfs = []
    original_first_per_group = neighbours.first_per_group
    monkeypatch.setattr(
        neighbours,
        "first_per_group",
        lambda *args, **kwargs: ranked_dfs.append(args[0])
        or original_first_per_group(*args, **kwargs),
    )
    gaussian = np.random.default_rng(3).normal(size=(200, 3))
    points = np.r_[
        gaussian, gaussian[:1].repeat(5, axis=0), np.zeros((4, 3)), -np.zeros((4, 3))
    ]
    pairs = nearest_neighbours(
        labelled(spark, {"S": points}), ["id"], FEATURES, "tier", exact=True
    ).toPandas()
    distances = pairs.sort_values(["id", "neighbour_rank"])["distance"]
    assert ranked_dfs[0].count() == 8 and np.allclose(
        distances, sorted_distances(points)[:, :5].ravel()
    )


def test_pruning_unused_pairs_before_sort_does_not_change_synthetic_rows(
    spark, monkeypatch
):
    sorted_counts = []
    original_number = Timeline.number
    rng = np.random.default_rng(1)
    monkeypatch.setattr(
        Timeline,
        "number",
        lambda *args: sorted_counts.append(args[1].count()) or original_number(*args),
    )
    df = labelled(
        spark, {"S": rng.normal(size=(600, 3)), "C": rng.normal(size=(1200, 3))}
    )
    with_pruning = sorted(generate_synthetic_rows(df, ["id"], FEATURES).collect())
    monkeypatch.setattr(oversample, "_SPARE_DEVIATIONS", -6)
    assert with_pruning == sorted(
        generate_synthetic_rows(df, ["id"], FEATURES).collect()
    )
    assert (
        len(with_pruning) == 600 < sorted_counts[0] < 900 and sorted_counts[1] == 3000
    )
