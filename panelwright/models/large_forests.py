"""Distributed random forest training for large datasets, writing directly to a node table.

The algorithm matches Spark ML: 32 bins per feature, Poisson bootstrap samples, and the best split by Gini impurity or
variance. Only the distribution of the work differs.

1. Rows are quantized to one byte per feature, hash-partitioned by ID into *blocks*, and materialized once.
2. At each level, every block builds histograms for the open nodes of all trees. The nonzero cells are shuffled by tree
   and summed, and the best splits are written to the table. Non-integer sums compress poorly, so each task
   pre-aggregates them over a *bundle* of blocks before the shuffle.
3. A deep tree soon has more histogram cells than rows, so its nodes are deferred once they fit in a single task. A
   final pass shuffles the rows by deferred node and grows the subtrees locally. With only one block, the rows are
   already co-located, and the trees are divided among that block's tasks.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod

from panelwright.models.groves import ForestSettings
from panelwright.models.histograms import (
    NUM_BINS,
    BinnedBlock,
    BootstrapSample,
    PartialTree,
    Splitter,
    to_node_table,
)
from panelwright.operators.matrices import as_matrix, pack_arrays, unpack_arrays
from panelwright.operators.partitioning import deal
from panelwright.session import (
    run_concurrently,
    allocate_unique_path,
    materialize,
    register_module_by_value,
)

register_module_by_value(__name__)

_NODES = """
    tree int, id int, left int, right int, feature int, threshold double, rows long, weight double, vote array<double>,
    gain double, cut int, is_open boolean
"""

# Maximum number of values in a block's quantile summary of one feature.
_MARKS = 1024

# Number of rows a task buffers before splitting them by block.
_DEALT_ROWS = 250_000

# Maximum number of blocks per bundle, regardless of the number of features.
_MAX_BUNDLE = 4

# Number of trees that share each pass over the blocks, and number of such batches trained concurrently.
_TREES_PER_BATCH, _GROWING_BATCHES = 256, 3


@dataclass(frozen=True)
class TrainingSizes:
    """Work partitioning settings. They must not depend on the machine, as the blocks determine the bootstrap samples.

    In trees whose maximum depth exceeds ``shallow_depth``, nodes with at most ``subtree_rows`` rows are deferred.
    A bundle holds as many blocks as fit in ``bundle_cells`` cells (rows times features), at about seven bytes per cell.
    """

    block_rows: int = 1_000_000
    shallow_depth: int = 12
    subtree_rows: int = 100_000
    bundle_cells: int = 40_000_000


def grow_nodes(
    examples: DataFrame,
    size: int,
    classes: int,
    forests: Sequence[ForestSettings],
    seed: int,
    sizes: TrainingSizes = TrainingSizes(),
    twins: bool = False,
) -> DataFrame:
    """Train all ``forests`` and return their persisted nodes, with trees numbered consecutively across forests.

    ``examples`` has ``size`` rows, with an ID hash in ``_draw``, finite features in ``_point``, a ``_label`` and an
    optional ``_weight``. The label is a class index below ``classes``, or a regression target if ``classes`` is 0.
    Each node considers the square root of the number of features for classification, and all features for regression.

    With ``twins``, each forest gets the same random draws as if it were trained alone, and the forests share
    histograms wherever their trees have identical splits.
    """
    num_features = examples.select(F.size("_point")).first()[0]
    num_blocks = math.ceil(size / sizes.block_rows)
    examples = examples.withColumn("block", pmod("_draw", num_blocks))
    value_counts_df = examples.select("block", "_point").mapInArrow(
        _count_values, "block long, feature long, data binary"
    )
    quantiles_df = value_counts_df.groupBy("block", "feature").applyInArrow(
        _build_quantile_summary, "feature long, value double, count long"
    )
    bin_edges = dict(
        quantiles_df.groupBy("feature")
        .applyInArrow(_compute_bin_thresholds, "feature long, edges array<double>")
        .collect()
    )

    features_per_node = math.ceil(math.sqrt(num_features)) if classes else num_features
    is_weighted = "_weight" in examples.columns
    splitter = Splitter(
        np.array([bin_edges[index] for index in range(num_features)]),
        classes,
        features_per_node,
        is_weighted,
        seed % 2**64,
    )
    chunks_df = examples.mapInArrow(
        lambda batches: _bin_features(batches, splitter), "block long, data binary"
    )
    blocks_df = deal(chunks_df, "block", num_blocks).applyInArrow(
        _merge_block_chunks, "block int, data binary"
    )
    blocks_per_bundle = (
        1
        if classes and not is_weighted
        else min(sizes.bundle_cells // (sizes.block_rows * num_features), _MAX_BUNDLE)
        or 1
    )
    if (num_bundles := math.ceil(num_blocks / blocks_per_bundle)) < num_blocks:
        blocks_df = blocks_df.repartitionById(
            num_bundles, (col("block") / blocks_per_bundle).cast("int")
        )

    tree_batches = {}
    empty_splits = np.empty((0, 3), np.int32)
    for tree_id, (settings, index_in_forest) in enumerate(
        (forest, i) for forest in forests for i in range(forest.tree_count)
    ):
        tree = PartialTree(
            tree_id,
            settings.max_depth,
            settings.min_split,
            settings.min_leaf,
            empty_splits,
            index_in_forest if twins else None,
        )
        tree_batches.setdefault(tree.draw // _TREES_PER_BATCH, []).append(tree)
    spark = examples.sparkSession
    trainer = _ForestTrainer(
        materialize(blocks_df), num_blocks, num_bundles, splitter, sizes
    )
    paths = itertools.chain(
        *run_concurrently(spark, trainer.grow, tree_batches.values(), _GROWING_BATCHES)
    )
    return (
        spark.read.schema(_NODES)
        .parquet(*paths)
        .where("NOT is_open")
        .drop("cut", "is_open")
    )


@dataclass(frozen=True)
class _ForestTrainer:
    """Runs the training passes over the materialized blocks, which have one partition per bundle."""

    blocks: DataFrame
    block_count: int
    bundle_count: int
    splitter: Splitter
    sizes: TrainingSizes

    def grow(self, batch: Sequence[PartialTree]) -> list[str]:
        """Train a batch of trees and return the paths of their nodes. Only the splits that route rows are collected."""
        trees = {tree.tree: tree for tree in batch}
        paths = []
        frontier, deferred = {tree_id: np.zeros(1, np.int64) for tree_id in trees}, {}
        while frontier:
            paths.append(
                self._split_level(
                    {
                        tree_id: (trees[tree_id], nodes)
                        for tree_id, nodes in frontier.items()
                    }
                )
            )
            level = (
                self.blocks.sparkSession.read.schema(_NODES)
                .parquet(paths[-1])
                .where("is_open OR cut >= 0")
            )
            level = level.select("tree", "rows", "id", "feature", "cut").toArrow()
            level = np.column_stack([column.to_numpy() for column in level.columns])
            level, frontier = level[np.lexsort([level[:, 2], level[:, 0]])], {}
            for tree_nodes in filter(
                len, np.split(level, 1 + np.flatnonzero(np.diff(level[:, 0])))
            ):
                tree_id, is_split = int(tree_nodes[0, 0]), tree_nodes[:, 4] >= 0
                splits = np.vstack(
                    [trees[tree_id].splits, tree_nodes[is_split, 2:].astype(np.int32)]
                )
                trees[tree_id], (row_counts, nodes) = (
                    trees[tree_id]._replace(splits=splits),
                    tree_nodes[~is_split, 1:3].T,
                )
                is_deferred = (row_counts <= self.sizes.subtree_rows) & (
                    trees[tree_id].max_depth > self.sizes.shallow_depth
                )
                if is_deferred.any():
                    deferred.setdefault(tree_id, []).append(
                        (nodes[is_deferred], row_counts[is_deferred])
                    )
                if not is_deferred.all():
                    frontier[tree_id] = nodes[~is_deferred]
        if deferred:
            paths.append(
                self._finish(
                    {
                        tree_id: (trees[tree_id], *np.hstack(entries))
                        for tree_id, entries in deferred.items()
                    }
                )
            )
        return paths

    def _split_level(self, frontier: dict[int, tuple[PartialTree, np.ndarray]]) -> str:
        splitter = self.splitter

        def build_histograms(
            bundle: dict[int, tuple[BootstrapSample, BinnedBlock]], twins: list[tuple]
        ) -> Iterator[tuple]:
            histograms_by_block = [
                splitter.count_twins(sample, block, twins)
                for sample, block in bundle.values()
            ]
            for (tree, _), histogram, *other_histograms in zip(
                twins, *histograms_by_block, strict=True
            ):
                yield tree.tree, 0, min(bundle), splitter.condense(
                    sum(other_histograms, histogram)
                )

        def find_best_splits(
            packs: list[list[np.ndarray]], tree: PartialTree, nodes: np.ndarray
        ) -> pa.Table:
            return to_node_table(splitter.split(tree, nodes, splitter.add_up(packs)))

        return self._pass(frontier, build_histograms, find_best_splits)

    def _finish(
        self, waiting: dict[int, tuple[PartialTree, np.ndarray, np.ndarray]]
    ) -> str:
        splitter = self.splitter
        subtree_rows = self.sizes.subtree_rows

        def partition_rows(
            bundle: dict[int, tuple[BootstrapSample, BinnedBlock]], twins: list[tuple]
        ) -> Iterator[tuple]:
            for (block_id, (sample, block)), (
                tree,
                nodes,
                row_counts,
            ) in itertools.product(bundle.items(), twins):
                rows, node_indices, _ = map(
                    np.concatenate,
                    zip(*tree.place(block, sample.times, nodes), strict=True),
                )
                part_ids = row_counts.cumsum() // subtree_rows
                for part_id in np.unique(part_ids).tolist():
                    selected = np.flatnonzero((part_ids == part_id).take(node_indices))
                    root_indices = node_indices.take(selected).astype(
                        np.min_scalar_type(len(nodes))
                    )
                    arrays = [
                        array.take(rows[selected], axis=0) if len(array) else array
                        for array in sample
                    ]
                    yield tree.tree, part_id, block_id, [root_indices, *arrays]

        def grow_subtrees(
            packs: list[list[np.ndarray]],
            tree: PartialTree,
            nodes: np.ndarray,
            _: np.ndarray,
        ) -> pa.Table:
            root_indices, *sample = map(np.concatenate, zip(*packs, strict=True))
            levels = list(
                splitter.finish(tree, BootstrapSample(*sample), nodes[root_indices])
            )
            node_table = to_node_table(
                {
                    name: np.concatenate([level[name] for level in levels])
                    for name in levels[0]
                }
            )
            return node_table.filter(pc.invert(node_table["is_open"]))

        return self._pass(
            waiting, partition_rows, grow_subtrees, in_place=self.block_count == 1
        )

    def _pass(
        self,
        tree_states: dict[int, tuple],
        map_fn: Callable,
        reduce_fn: Callable,
        in_place: bool = False,
    ) -> str:
        """Run one map-reduce pass over the blocks, write the resulting nodes and return their path.

        ``map_fn`` runs once per bundle and group of trees that share a seed. ``reduce_fn`` combines its output by tree
        and part. With a single block, ``in_place`` reduces within the map task to avoid a shuffle.
        """
        spark = self.blocks.sparkSession
        splitter = self.splitter
        # Use plain tuples: broadcasts pickle classes by reference, and executors may not have this package installed.
        plain_states = {
            tree_id: (tuple(tree), *node_arrays)
            for tree_id, (tree, *node_arrays) in tree_states.items()
        }
        broadcast_states = spark.sparkContext.broadcast(plain_states)
        num_cores = spark.sparkContext.defaultParallelism
        tree_ids_by_seed = {}
        for tree, *_ in tree_states.values():
            tree_ids_by_seed.setdefault(tree.draw, []).append(tree.tree)
        num_shards = min(
            len(tree_ids_by_seed),
            num_cores // math.gcd(num_cores, self.bundle_count),
            math.ceil(4 * num_cores / self.bundle_count),
        )

        def get_tree_state(tree_id: int) -> tuple:
            fields, *node_arrays = broadcast_states.value[tree_id]
            return PartialTree(*fields), *node_arrays

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks_by_id, shard_id = {}, len(tree_ids_by_seed)
            for task in (task for batch in batches for task in batch.to_pylist()):
                shard_id, arrays = task["id"], unpack_arrays(task["data"])
                blocks_by_id[task["block"]] = arrays, BinnedBlock(arrays[0])
            for seed_id, tree_ids in list(tree_ids_by_seed.items())[
                shard_id::num_shards
            ]:
                bundle = {
                    block_id: (
                        BootstrapSample(
                            *arrays,
                            splitter.bootstrap(seed_id, block_id, len(arrays[0])),
                        ),
                        block,
                    )
                    for block_id, (arrays, block) in sorted(blocks_by_id.items())
                }
                for tree_id, part_id, block_id, arrays in map_fn(
                    bundle, list(map(get_tree_state, tree_ids))
                ):
                    if in_place:
                        yield from reduce_fn(
                            [arrays], *get_tree_state(tree_id)
                        ).to_batches()
                    else:
                        data = pack_arrays(*arrays)
                        yield pa.record_batch(
                            {
                                "tree": [tree_id],
                                "part": [part_id],
                                "block": [block_id],
                                "data": [data],
                            }
                        )

        def reduce_group(packs: pa.Table) -> pa.Table:
            # Sum in block order so that floating-point rounding is the same in every run.
            sorted_arrays = [
                unpack_arrays(packs["data"][i].as_py())
                for i in pc.sort_indices(packs["block"]).to_pylist()
            ]
            return reduce_fn(sorted_arrays, *get_tree_state(packs["tree"][0].as_py()))

        tasks_df = spark.range(0, num_shards, 1, num_shards).crossJoin(
            self.blocks.hint("shuffle_replicate_nl")
        )
        result_df = tasks_df.mapInArrow(
            map_partition,
            _NODES if in_place else "tree long, part long, block long, data binary",
        )
        if not in_place:
            grouped = result_df.repartition(
                max(num_cores, self.block_count), "tree", "part"
            ).groupBy("tree", "part")
            result_df = grouped.applyInArrow(reduce_group, _NODES)
        path = allocate_unique_path(spark, "nodes")
        result_df.write.parquet(path)
        broadcast_states.destroy()
        return path


def _split_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.Table]]:
    """Yield ``(block ID, chunk)`` pairs, where each chunk holds rows from a single block."""
    buffer = []
    for batch in itertools.chain(filter(len, batches), [None]):
        buffer += [] if batch is None else [batch]
        if buffer and (batch is None or sum(map(len, buffer)) >= _DEALT_ROWS):
            table = pa.Table.from_batches(buffer).combine_chunks().sort_by("block")
            buffer = []
            block_ids, starts, row_counts = np.unique(
                table["block"].to_numpy(), return_index=True, return_counts=True
            )
            yield from zip(
                block_ids.tolist(),
                map(table.slice, starts.tolist(), row_counts.tolist()),
                strict=True,
            )


def _count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the serialized distinct values and their counts for each block chunk and feature."""
    for block_id, chunk in _split_by_block(batches):
        value_counts = [
            pack_arrays(*np.unique(column, return_counts=True))
            for column in as_matrix(chunk["_point"]).T
        ]
        yield pa.record_batch(
            {
                "block": [block_id] * len(value_counts),
                "feature": np.arange(len(value_counts)),
                "data": value_counts,
            }
        )


def _concat_packs(packs: pa.Table) -> list[np.ndarray]:
    return [
        np.concatenate(parts)
        for parts in zip(*map(unpack_arrays, packs["data"].to_pylist()), strict=True)
    ]


def _build_quantile_summary(packs: pa.Table) -> pa.Table:
    """Summarize one feature of a block by its values at evenly spaced ranks, or by all values if there are few.

    Each value's ``count`` is the number of rows since the previous value in the summary.
    """
    values, counts = _concat_packs(packs)
    values, inverse = np.unique(values, return_inverse=True)
    ranks = np.bincount(inverse, counts).astype(np.int64).cumsum()
    selected = np.arange(len(values))
    if len(values) > _MARKS:
        selected = np.unique(np.searchsorted(ranks, np.linspace(0, ranks[-1], _MARKS)))
    feature = np.full(len(selected), packs["feature"][0].as_py())
    return pa.table(
        {
            "feature": feature,
            "value": values[selected],
            "count": np.diff(ranks[selected], prepend=0),
        }
    )


def _compute_bin_thresholds(marks: pa.Table) -> pa.Table:
    """Compute the upper edges of one feature's roughly equal-frequency bins. Unused bins end at infinity."""
    values, inverse = np.unique(marks["value"].to_numpy(), return_inverse=True)
    ranks = np.bincount(inverse, marks["count"].to_numpy()).cumsum()
    bin_ends = np.arange(len(values) - 1)
    if len(values) > NUM_BINS:
        nearest = np.rint(
            np.interp(
                np.arange(1, NUM_BINS) * ranks[-1] / NUM_BINS, ranks[:-1], bin_ends
            )
        )
        bin_ends = np.unique(nearest).astype(int)
    midpoints = np.clip(
        values[bin_ends] / 2 + values[bin_ends + 1] / 2,
        values[bin_ends],
        np.nextafter(values[bin_ends + 1], -np.inf),
    )
    edges = [*midpoints.tolist(), *[math.inf] * (NUM_BINS - len(midpoints))]
    return pa.table({"feature": marks["feature"][:1], "edges": [edges]})


def _bin_features(
    batches: Iterator[pa.RecordBatch], splitter: Splitter
) -> Iterator[pa.RecordBatch]:
    """Replace feature values with bin indices and serialize each block chunk as one row."""
    for block_id, chunk in _split_by_block(batches):
        bins = np.column_stack(
            list(
                map(np.searchsorted, splitter.thresholds, as_matrix(chunk["_point"]).T)
            )
        )
        labels = (
            chunk["_label"].to_numpy().astype(np.uint8 if splitter.classes else float)
        )
        weights = chunk["_weight"].to_numpy() if splitter.weighted else np.empty(0)
        data = pack_arrays(
            bins.astype(np.uint8), labels, weights, chunk["_draw"].to_numpy()
        )
        yield pa.record_batch({"block": [block_id], "data": [data]})


def _merge_block_chunks(pieces: pa.Table) -> pa.Table:
    """Merge a block's chunks into one row, sorting the examples by content so that their order is deterministic."""
    bins, labels, weights, id_hashes = _concat_packs(pieces)
    order = np.lexsort([*bins.T[::-1], *filter(len, [weights, id_hashes, labels])])
    data = pack_arrays(
        bins[order], labels[order], weights[order] if len(weights) else weights
    )
    return pa.table({"block": pieces["block"][:1], "data": [data]})
