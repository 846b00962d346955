"""Store decision trees as a node table in shared storage, and apply them to input rows.

Neither the trees nor the rows need to fit in one process. Each *chunk* of whole trees is paired with each *block* of
rows, both of bounded size, and the partial results are summed per row.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, get, lit, pmod, sequence, xxhash64

from panelwright.models.groves import SubforestModel
from panelwright.operators.matrices import as_matrix, take_unchecked
from panelwright.operators.partitioning import deal, get_shuffle_partitions
from panelwright.session import allocate_unique_path, register_module_by_value

register_module_by_value(__name__)

_NODES_PER_CHUNK = 100_000

# Every row is replicated to every chunk, so a forest trained on many rows is split into fewer, larger chunks.
_NODES_PER_LARGE_CHUNK = 250_000

# Blocks are not split below this size just to increase parallelism.
_MIN_BLOCK_ROWS = 4096

# Number of tree levels to traverse before dropping the rows that have reached a leaf.
_LEVELS_PER_STEP = 6

# The subset of Spark ML's saved forest node schema that is read here.
_SAVED_NODE_SCHEMA = """
    treeID int,
    nodeData struct<id: int, prediction: double, impurityStats: array<double>, rawCount: long, leftChild: int,
        rightChild: int, split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>>,
    first_tree int
"""


class TreeTable:
    """An append-only table of trees. Once added, a subforest no longer needs to be held in memory."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = allocate_unique_path(spark, "trees")
        self._sizes: list[tuple[int, int]] = []

    def add(self, first_tree_id: int, model: SubforestModel) -> None:
        """Save a subforest whose tree IDs start at ``first_tree_id``. Safe to call concurrently."""
        model.save(f"{self._folder}/first_tree={first_tree_id}")
        self._sizes.append((model.getNumTrees, model.totalNumNodes))

    def chunks(self, weight: Column, vote: Column) -> tuple[DataFrame, int]:
        """Return the nodes with their ``tree`` and ``chunk`` IDs, and the number of chunks.

        ``weight`` (a node's training weight) and ``vote`` (an array) are expressions over Spark ML's node fields.
        """
        reader = self._spark.read.schema(_SAVED_NODE_SCHEMA).option(
            "basePath", self._folder
        )
        saved_df = reader.parquet(f"{self._folder}/*/data").selectExpr(
            "first_tree + treeID AS tree", "nodeData.*"
        )
        tree_count, node_count = map(sum, zip(*self._sizes, strict=True))
        num_partitions = get_shuffle_partitions(saved_df)
        chunk_count = min(
            tree_count,
            num_partitions * math.ceil(node_count / _NODES_PER_CHUNK / num_partitions),
        )
        nodes_df = saved_df.select(
            (col("tree") % chunk_count).alias("chunk"),
            "tree",
            "id",
            col("leftChild").alias("left"),
            col("rightChild").alias("right"),
            col("split.featureIndex").alias("feature"),
            get("split.leftCategoriesOrThreshold", 0).alias("threshold"),
            col("rawCount").alias("rows"),
            weight.alias("weight"),
            vote.alias("vote"),
        )
        return nodes_df, chunk_count


def assign_chunks(nodes_df: DataFrame) -> tuple[DataFrame, int]:
    """Group consecutive trees into chunks. Return the nodes with a ``chunk`` column, and the number of chunks."""
    tree_sizes = np.array(
        [size for _, size in sorted(nodes_df.groupBy("tree").count().collect())]
    )
    max_chunks = math.ceil(tree_sizes.sum() / _NODES_PER_LARGE_CHUNK)
    used_ids, chunks = np.unique(
        (tree_sizes.cumsum() - tree_sizes) * max_chunks // tree_sizes.sum(),
        return_inverse=True,
    )
    return nodes_df.drop("gain").withColumn(
        "chunk", expr(f"array({', '.join(map(str, chunks))})[tree]")
    ), len(used_ids)


@dataclass(frozen=True)
class TreeArrays:
    """Whole trees as per-node arrays for use in a task. ``left`` and ``right`` are child indices, or -1 for a leaf."""

    tree: np.ndarray
    roots: np.ndarray
    left: np.ndarray
    right: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    rows: np.ndarray
    weight: np.ndarray
    vote: np.ndarray

    @classmethod
    def of(cls, nodes: pa.Table) -> TreeArrays:
        nodes = nodes.sort_by([("tree", "ascending"), ("id", "ascending")])
        arrays = {
            name: nodes[name].to_numpy()
            for name in ("tree", "feature", "threshold", "rows", "weight")
        }
        key_prefix = arrays["tree"].astype(np.int64) << 32
        node_ids = nodes["id"].to_numpy()
        for side in ("left", "right"):
            child_ids = nodes[side].to_numpy()
            arrays[side] = np.where(
                child_ids < 0,
                -1,
                np.searchsorted(key_prefix + node_ids, key_prefix + child_ids),
            )
        return cls(
            roots=np.flatnonzero(node_ids == 0), vote=as_matrix(nodes["vote"]), **arrays
        )

    def forks(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the feature, threshold and next-slot lookup arrays for tree traversal, indexed by slot.

        Node ``n`` uses slot ``2n`` for its right branch and ``2n + 1`` for its left. A leaf points to itself.
        """
        children = np.where(
            self.left < 0, np.arange(len(self.left)), [self.right, self.left]
        )
        return (
            self.feature.clip(0).astype(np.int64).repeat(2),
            self.threshold.repeat(2),
            2 * children.T.ravel(),
        )

    def splits_by_depth(self) -> Iterator[np.ndarray]:
        """Yield the indices of the internal nodes at each depth, starting from the roots."""
        level = self.roots
        while len(level := level[self.left[level] >= 0]):
            yield level
            level = np.concatenate([self.left[level], self.right[level]])


def find_leaves(
    split_arrays: tuple, roots: np.ndarray, points: np.ndarray
) -> np.ndarray:
    """Return the index of the leaf that each point reaches in each tree, with shape (roots, points)."""
    slot = 2 * roots.repeat(len(points))
    offset = np.tile(np.arange(len(points)) * points.shape[1], len(roots))
    (feature, threshold, next_slot), leaves, out_idx = (
        split_arrays,
        np.empty_like(slot),
        np.arange(len(slot)),
    )
    values = points.ravel()
    while len(slot):
        for _ in range(_LEVELS_PER_STEP):
            slot += take_unchecked(
                values, offset + take_unchecked(feature, slot)
            ) <= take_unchecked(threshold, slot)
            slot = take_unchecked(next_slot, slot)
        leaves[out_idx], active = slot >> 1, np.flatnonzero(
            take_unchecked(next_slot, slot) != slot
        )
        slot = take_unchecked(slot, active)
        offset = take_unchecked(offset, active)
        out_idx = take_unchecked(out_idx, active)
    return leaves.reshape(len(roots), len(points))


def meet(
    points: DataFrame,
    chunks: DataFrame,
    chunk_count: int,
    work: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    block_rows: int,
) -> DataFrame:
    """Apply ``work`` to every pair of a block of ``points`` (from ``Forest.points``) and a ``chunk``.

    A block may be empty.
    """
    row_count = points.count()
    num_cores = points.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(math.ceil(row_count / block_rows), 1)
    blocks_for_full_waves = (
        math.ceil(num_blocks * chunk_count / num_cores) * num_cores // chunk_count
    )
    num_blocks = max(
        num_blocks, min(blocks_for_full_waves, row_count // _MIN_BLOCK_ROWS)
    )
    num_cells = num_blocks * chunk_count
    block_id = pmod(xxhash64("_row"), lit(num_blocks))
    first_cell = col("chunk") * num_blocks
    rows_df = points.select(
        "_row",
        "_point",
        explode(sequence(block_id, lit(num_cells - 1), lit(num_blocks))).alias("cell"),
    )
    chunks_df = chunks.withColumn(
        "cell", explode(sequence(first_cell, first_cell + num_blocks - 1))
    )
    num_tasks = min(num_cells, max(4 * get_shuffle_partitions(points), num_cells // 4))
    return (
        deal(rows_df, "cell", num_tasks)
        .cogroup(deal(chunks_df, "cell", num_tasks))
        .applyInArrow(work, schema)
    )
