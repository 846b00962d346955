"""Test forests stored as a node table against brute-force searches over each node's rows."""

import pickle

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit, randn, when
from pytest import approx

from panelwright.models import forest as forest_module
from panelwright.models import large_forests
from panelwright.models import votes as votes_module
from panelwright.models.forest import RegressionForest, TierForest
from panelwright.models.groves import ForestSettings
from panelwright.models.histograms import (
    BinnedBlock,
    BootstrapSample,
    PartialTree,
    Splitter,
)
from panelwright.models.large_forests import TrainingSizes, grow_nodes
from panelwright.session import materialize, create_small_dataframe
from tests.support import NAN, assert_rows_equal, month, physical_plan
from tests.test_trees import PROBABILITY_COLUMNS, SPEC, expected_vote

SETTINGS = ForestSettings(tree_count=4, max_depth=3, min_split=150)


@pytest.fixture(scope="module")
def rows(spark):
    feature_cols = [
        randn(seed).alias(name) for seed, name in enumerate(SPEC.features[:3], 1)
    ]
    id_cols = [col("id").alias("area_id"), lit(month(0)).alias("month_start")]
    df = spark.range(0, forest_module.SMALL_TRAINING_ROWS + 1, 1, 1).select(
        *id_cols, *feature_cols
    )
    return materialize(
        SPEC.tiered(
            df.selectExpr("*", "0.1D AS constant", "3 * signal + weak AS target")
        )
    )


@pytest.fixture(scope="module")
def forest(rows):
    return TierForest(SPEC, SETTINGS).fit(rows)


@pytest.mark.parametrize(
    ("classes", "weighted", "depth"),
    [(3, False, 3), (3, True, 30), (0, False, 30), (0, True, 2)],
)
def test_every_node_has_best_split_across_all_blocks(spark, classes, weighted, depth):
    rng = np.random.default_rng(3)
    size = 3000
    settings = ForestSettings(2, depth, min_split=5, min_leaf=2)
    points = rng.integers(20, size=(size, 4)).astype(float)
    label = points[:, 0] + points[:, 1] + rng.normal(size=size) * 3
    label = np.digitize(label, [14, 24]).astype(float) if classes else label
    weight = rng.integers(1, 5, size) / 2 if weighted else np.ones(size)
    records = zip(range(size), points.tolist(), label.tolist(), weight.tolist())
    examples = create_small_dataframe(
        spark,
        records,
        "_draw long, _point array<double>, _label double, _weight double",
    )
    examples = examples if weighted else examples.drop("_weight")
    node_rows = grow_nodes(
        examples, size, classes, [settings], 7, TrainingSizes(1000, subtree_rows=2500)
    ).collect()
    nodes, votes = {(node.tree, node.id): node for node in node_rows}, label[:, None]
    votes = np.eye(classes)[label.astype(int)] if classes else votes
    splitter = Splitter(np.empty((4, 0)), classes, 2 if classes else 4, weighted, 7)
    assert len(nodes) == len(node_rows)

    def impurity(sample: np.ndarray) -> float:
        return weight[sample] @ np.square(
            votes[sample] - np.average(votes[sample], 0, weight[sample])
        ).sum(axis=1)

    def check_subtree(tree: int, node_id: int, sample: np.ndarray) -> None:
        node, best_gain = nodes.pop((tree, node_id)), 0
        assert (node.rows, node.weight) == (len(sample), weight[sample].sum())
        assert node.vote == approx(np.average(votes[sample], 0, weight[sample]))
        if node_id < 2**depth - 1 and len(sample) >= settings.min_split:
            for values in points[sample].T[
                splitter._features(tree, np.array([node_id]))[:, 0]
            ]:
                for left in values <= np.unique(values)[:, None]:
                    if min(left.sum(), (~left).sum()) >= settings.min_leaf:
                        best_gain = max(
                            best_gain,
                            impurity(sample)
                            - impurity(sample[left])
                            - impurity(sample[~left]),
                        )
        assert node.gain == approx(best_gain, abs=1e-9)
        if node.left >= 0:
            left = points[sample, node.feature] <= node.threshold
            assert impurity(sample) - impurity(sample[left]) - impurity(
                sample[~left]
            ) == approx(best_gain)
            check_subtree(tree, node.left, sample[left])
            check_subtree(tree, node.right, sample[~left])

    sorted_idx = np.argsort(label, kind="stable")
    for tree in range(settings.tree_count):
        blocks = [
            sorted_idx[sorted_idx % 3 == block].repeat(
                splitter.bootstrap(tree, block, 1000)
            )
            for block in range(3)
        ]
        check_subtree(tree, 0, np.concatenate(blocks))
    assert not nodes


def test_bootstrap_counts_are_poisson_and_feature_sampling_is_uniform():
    splitter = Splitter(np.empty((9, 0)), 4, 3, False, 42)
    counts = np.array(
        [
            splitter.bootstrap(tree, block, 100_000)
            for tree in (0, 1)
            for block in (0, 1)
        ],
        float,
    )
    assert counts.mean(axis=1) == approx(1, abs=0.02) and np.cov(counts) == approx(
        np.eye(4), abs=0.03
    )
    features = splitter._features(0, np.arange(30_000))
    assert (
        np.bincount(features.ravel()) == approx(10_000, rel=0.04)
        and np.diff(np.sort(features, axis=0), axis=0).all()
    )


def test_large_forest_uses_node_table_and_is_invariant_to_row_order_and_partitioning(
    rows, forest
):
    refitted = TierForest(SPEC, SETTINGS).fit(
        rows.repartition(3).sortWithinPartitions("noise")
    )
    assert not forest.groves and sorted(forest.nodes.collect()) == sorted(
        refitted.nodes.collect()
    )
    importances = forest.importances()
    assert (
        max(importances, key=importances.get) == "signal"
        and importances["constant"] == 0
        and sum(importances.values()) == approx(1)
    )


def test_large_forest_matches_spark_ml_score_and_importances(rows):
    settings = ForestSettings(4, 4)
    small_df = rows.where("area_id > 0")
    large, small = (
        RegressionForest(SPEC, settings).fit(train_df) for train_df in (rows, small_df)
    )
    assert small.groves and not large.groves
    assert large.evaluate(rows) == approx(small.evaluate(rows), abs=0.01)
    assert large.importances() == approx(small.importances(), abs=0.01)


def test_large_forest_rejects_non_finite_features(rows):
    with pytest.raises(Exception, match="must be finite"):
        TierForest(SPEC, SETTINGS).fit(
            rows.withColumn("noise", when(col("area_id") == 7, NAN).otherwise(0.0))
        )


def test_broadcast_values_do_not_require_package_on_executors(spark, rows, monkeypatch):
    broadcast_values = []
    original_broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: broadcast_values.append(value) or original_broadcast(value),
    )
    stream = (
        spark.readStream.format("rate")
        .load()
        .withColumns(dict.fromkeys(SPEC.features, col("value")))
    )
    TierForest(SPEC, ForestSettings(1, 1)).fit(rows).score(stream)
    assert len(broadcast_values) == 2 and b"panelwright" not in pickle.dumps(
        broadcast_values
    )


def test_trees_and_votes_are_shuffled_in_batches(rows, forest, monkeypatch):
    shuffle_counts = []
    original_meet = votes_module.meet

    def meet_spy(points, chunks, *args):
        votes_df = original_meet(points, chunks, *args)
        shuffle_counts.extend([chunks.count(), votes_df.count()])
        return votes_df

    monkeypatch.setattr(votes_module, "meet", meet_spy)
    nodes = forest.nodes.withColumn("chunk", col("tree") % 2)
    subset_df = rows.where("area_id < 500")
    pruning_specs = [votes_module.PruningSpec(range(4), depth, 2) for depth in range(3)]
    actual = votes_module.compute_mean_votes(
        forest.points(subset_df), nodes, 2, pruning_specs
    ).collect()
    assert (
        shuffle_counts == [2, 2 * len(pruning_specs)]
        and len({(row.area_id, row["_candidate"]) for row in actual}) == 1500
    )
    node_rows = nodes.collect()
    trees = [
        {node.id: node for node in node_rows if node.tree == tree} for tree in range(4)
    ]
    for row in actual:
        point = [row[name] for name in SPEC.features]
        expected = [
            expected_vote(tree, point, range(4), depth=row["_candidate"])
            for tree in trees
        ]
        assert row["_mean_vote"] == approx(np.mean(expected, axis=0), abs=1e-12)


@pytest.fixture(scope="module")
def examples(spark):
    point = "array(sin(id), cos(id * id), id % 7) AS _point"
    label = "double(sin(id) + cos(3 * id) > 0) AS _label"
    return spark.range(3000).selectExpr("xxhash64(id) AS _draw", point, label)


def test_deep_trees_on_single_block_are_completed_without_shuffle(
    examples, monkeypatch, capsys
):
    written_dfs = []
    original_parquet = DataFrameWriter.parquet
    settings = [ForestSettings(3, 4)]
    expected = grow_nodes(examples, 3000, 2, settings, 7).collect()
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda self, path: written_dfs.append(self._df) or original_parquet(self, path),
    )
    actual = grow_nodes(
        examples, 3000, 2, settings, 7, TrainingSizes(shallow_depth=1)
    ).collect()
    assert sorted(actual) == sorted(expected) and "Exchange" not in physical_plan(
        written_dfs[-1], capsys
    )


def test_training_rows_are_binned_and_batched_before_partitioning_into_blocks(
    examples, monkeypatch
):
    row_counts = []
    original_deal = large_forests.deal
    grow_args = (3000, 0, [ForestSettings(2, 2)], 7, TrainingSizes(1500))
    monkeypatch.setattr(
        large_forests,
        "deal",
        lambda rows, *args: row_counts.append(rows.count())
        or original_deal(rows, *args),
    )
    single_partition, multi_partition = (
        sorted(grow_nodes(examples.repartition(n), *grow_args).collect())
        for n in (1, 3)
    )
    assert row_counts == [2, 6] and single_partition == multi_partition


def test_scoring_shuffles_rows_only_when_forest_does_not_fit_in_one_task(
    rows, forest, monkeypatch, capsys
):
    subset_df = rows.where("area_id < 200")
    columns = [*SPEC.ids, "predicted_tier", *PROBABILITY_COLUMNS]
    unshuffled_df = forest.score(subset_df).select(columns)
    assert "Exchange" not in physical_plan(unshuffled_df, capsys)
    monkeypatch.setattr(votes_module, "SHARED_NODES", forest.nodes.count() - 1)
    shuffled_df = forest.score(subset_df).select(columns)
    assert "Exchange" in physical_plan(shuffled_df, capsys)
    assert_rows_equal(unshuffled_df, shuffled_df.collect(), tolerance=1e-12)
    assert not forest.score(subset_df.limit(0)).collect()


@pytest.mark.parametrize(("classes", "node_count"), [(4, 3), (4, 200), (0, 3)])
def test_batched_histograms_match_bincount(classes, node_count):
    rng = np.random.default_rng(6)
    size = 40_000
    nodes = np.arange(node_count)
    bins = rng.integers(32, size=(size, 2), dtype=np.uint8)
    label = rng.integers(4, size=size, dtype=np.uint8)
    counts = rng.integers(1, 4, size, np.uint8)
    row_nodes = rng.integers(node_count, size=size)
    splitter = Splitter(np.empty((2, 0)), classes, 2, False, 7)
    sample = BootstrapSample(bins, label, np.empty(0), counts)
    stats = [counts * (label == class_id) for class_id in range(classes)] or [
        counts * label,
        counts,
    ]
    cells = bins.T.astype(int) * node_count + row_nodes
    expected = [
        np.concatenate([np.bincount(cell_ids, stat, 32 * node_count) for stat in stats])
        for cell_ids in cells
    ]
    assert (
        splitter.count(0, nodes, sample, np.arange(size), row_nodes) == expected
    ).all()


@pytest.mark.parametrize(
    ("width", "depth"), [(3, 0), (12, 5), (12, 11), (13, 8), (15, 11)]
)
def test_bitwise_row_routing_matches_naive_tree_traversal(width, depth):
    rng = np.random.default_rng(depth)
    size = 50_001
    splits = []
    bins = rng.integers(32, size=(size, width), dtype=np.uint8)
    counts = rng.integers(3, size=size, dtype=np.uint8)
    row_nodes = np.zeros(size, np.int64)
    for level in range(depth):
        for node in np.unique(row_nodes[row_nodes >= 2**level - 1])[level > 1 :][
            :40
        ].tolist():
            feature = rng.integers(width)
            threshold = rng.integers(31)
            in_node = row_nodes == node
            splits.append((node, feature, threshold))
            row_nodes[in_node] = 2 * node + 1 + (bins[in_node, feature] > threshold)
    nodes = np.unique(row_nodes)[::-2][::-1]
    partial_tree = PartialTree(0, 30, 2, 1, np.reshape(splits, (-1, 3)))
    rows, positions, _ = map(
        np.concatenate, zip(*partial_tree.place(BinnedBlock(bins), counts, nodes))
    )
    assert np.array_equal(
        rows, np.flatnonzero((counts > 0) & np.isin(row_nodes, nodes))
    )
    assert np.array_equal(nodes[positions], row_nodes[rows])


@pytest.mark.parametrize("classes", [2, 0])
def test_jointly_trained_forests_match_separately_trained_forests(examples, classes):
    settings = [ForestSettings(2, 3, min_leaf=400), ForestSettings(3, 4)]
    sizes = TrainingSizes(1500, 3, 300)
    joint_nodes = grow_nodes(
        examples, 3000, classes, settings, 7, sizes, twins=True
    ).collect()
    first, second = (
        grow_nodes(examples, 3000, classes, [config], 7, sizes).collect()
        for config in settings
    )
    assert sorted(joint_nodes) == sorted(
        [*first, *((node.tree + 2, *node[1:]) for node in second)]
    )


def test_fit_each_trains_all_settings_in_single_call(rows, forest, monkeypatch):
    calls = []
    original_grow_nodes = forest_module.grow_nodes
    monkeypatch.setattr(
        forest_module,
        "grow_nodes",
        lambda *args, **kwargs: calls.append(1) or original_grow_nodes(*args, **kwargs),
    )
    stump, refitted = forest.fit_each(rows, [ForestSettings(1, 1), SETTINGS])
    assert (
        len(calls) == 1
        and stump.nodes.count() == 3
        and refitted.train_rows == forest.train_rows
    )
    assert sorted(refitted.nodes.collect()) == sorted(forest.nodes.collect())


@pytest.mark.parametrize("closed_share", [0.1, 0.9, 1])
@pytest.mark.parametrize(("classes", "weighted"), [(3, False), (3, True), (0, False)])
def test_histograms_ignore_rows_of_closed_nodes_without_prefiltering(
    classes, weighted, closed_share
):
    rng = np.random.default_rng(5)
    rows = np.arange(60_000)
    nodes = np.arange(7, 12)
    bins, counts = (
        rng.integers(32, size=shape, dtype=np.uint8)
        for shape in [(len(rows), 4), len(rows)]
    )
    sample = BootstrapSample(
        bins, (rows // 20_000).astype(np.uint8), rng.random(len(rows)), counts
    )
    row_nodes = np.where(
        rng.random(len(rows)) < closed_share, -1, rng.integers(5, size=len(rows))
    )
    splitter = Splitter(np.empty((4, 0)), classes, 2 if classes else 4, weighted, 7)
    block = BinnedBlock(bins)
    actual = splitter.count_steps(0, nodes, sample, block, block.steps(rows, row_nodes))
    active_rows = rng.permutation(rows[row_nodes >= 0])
    assert actual == approx(
        splitter.count(0, nodes, sample, active_rows, row_nodes[active_rows]), rel=1e-12
    )


def test_histograms_are_preaggregated_per_bundle_before_shuffle(examples, monkeypatch):
    shuffle_counts = []
    df_class = type(examples)
    results = []
    original_repartition = df_class.repartition
    monkeypatch.setattr(
        df_class,
        "repartition",
        lambda self, *args: shuffle_counts.append(self.count())
        or original_repartition(self, *args),
    )
    for bundle_cells in (1, 10**6):
        sizes = TrainingSizes(500, bundle_cells=bundle_cells)
        results.append(
            sorted(
                grow_nodes(
                    examples, 3000, 0, [ForestSettings(1, 2)], 7, sizes
                ).collect()
            )
        )
    assert shuffle_counts == [6, 6, 2, 2] and results[0] == results[1]


@pytest.mark.parametrize(
    ("classes", "weighted", "cell_bytes"), [(0, False, 9), (0, True, 17), (4, False, 1)]
)
def test_histogram_compression_is_lossless_and_stores_counts_as_small_integers(
    classes, weighted, cell_bytes
):
    rng = np.random.default_rng(4)
    rows = np.arange(3000)
    label = (
        rng.integers(4, size=3000, dtype=np.uint8)
        if classes
        else rng.integers(-1, 2, 3000) / 3
    )
    bins = rng.integers(32, size=(3000, 2), dtype=np.uint8)
    counts = np.ones(3000, np.uint8)
    splitter = Splitter(np.empty((2, 0)), classes, 2, weighted, 7)
    sample = BootstrapSample(bins, label, rows % 3 / 7, counts)
    histogram = splitter.count(0, np.arange(100), sample, rows, rows % 100)
    nonempty_mask, *values = compressed = splitter.condense(histogram)
    assert np.array_equal(
        splitter.add_up([compressed, splitter.condense(0 * histogram), compressed]),
        2 * histogram,
    )
    assert (
        sum(array.nbytes for array in values)
        == cell_bytes * np.unpackbits(nonempty_mask).sum()
    )
