"""Compute ensemble votes from trees stored as a node table, optionally pruned by depth and node size."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, posexplode

from panelwright.models.tree_tables import TreeArrays, meet, find_leaves
from panelwright.operators.matrices import (
    as_matrix,
    pack_arrays,
    take_unchecked,
    unpack_arrays,
)
from panelwright.operators.partitioning import deal
from panelwright.session import register_module_by_value

register_module_by_value(__name__)

# Every tree is replicated to every block and scoring a row is cheap, so blocks are large.
VOTING_ROWS = 262_144

# Maximum number of nodes to broadcast, at about 100 bytes per node in each task. 240 trees of 12 levels always fit.
SHARED_NODES = 2_000_000

# Number of (tree, row) pairs traversed per batch.
_WALKS_PER_STEP = 8000

# Partial votes of one chunk for one candidate and row batch. ``stretch`` identifies the batch by its first ``_row``.
_TALLIES = "stretch long, candidate long, chunk long, voters long, data binary"
_TALLY_TYPES = pa.schema(
    dict.fromkeys(["stretch", "candidate", "chunk", "voters"], pa.int64())
    | {"data": pa.binary()}
)


class PruningSpec(NamedTuple):
    """The range of trained trees that a candidate model uses, and the limits at which they are pruned."""

    trees: range
    max_depth: int
    min_split: int


def compute_mean_votes(
    points: DataFrame,
    nodes_df: DataFrame,
    chunk_count: int,
    cuts: Sequence[PruningSpec],
    block_rows: int = VOTING_ROWS,
) -> DataFrame:
    """Return each row of ``Forest.points`` once per pruning spec, with the ``_mean_vote`` of that spec's trees.

    ``_candidate`` is the zero-based index of the spec in ``cuts``.
    """

    def score_block(block: pa.Table, chunk: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            list(_compute_partial_votes(block, chunk, cuts)), _TALLY_TYPES
        )

    partial_votes_df = meet(
        points,
        _packed(nodes_df, chunk_count),
        chunk_count,
        score_block,
        _TALLIES,
        block_rows,
    )
    schema = "_row long, _candidate int, _mean_vote array<double>"
    mean_votes_df = partial_votes_df.groupBy("stretch", "candidate").applyInArrow(
        _merge_partial_votes, schema
    )
    return mean_votes_df.join(points.drop("_point").hint("merge"), "_row").drop("_row")


def can_broadcast_forest(nodes_df: DataFrame, cuts: Sequence[PruningSpec]) -> bool:
    """Return whether the whole forest fits in each task, as :func:`compute_broadcast_votes` requires.

    Every 20 pruning specs need as much additional memory as the forest itself.
    """
    return nodes_df.count() * (1 + len(cuts) // 20) <= SHARED_NODES


def compute_broadcast_votes(
    rows: DataFrame,
    point: Column,
    nodes_df: DataFrame,
    chunk_count: int,
    cuts: Sequence[PruningSpec],
    vote_size: int,
) -> DataFrame:
    """Compute the same result as :func:`compute_mean_votes` by broadcasting the forest.

    ``rows`` is not shuffled and may be a streaming DataFrame.
    """
    packed_chunks = [
        bytes(data) for _, data in sorted(_packed(nodes_df, chunk_count).collect())
    ]
    broadcast_chunks = nodes_df.sparkSession.sparkContext.broadcast(packed_chunks)

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorers = []
        for points in map(as_matrix, filter(len, batches)):
            scorers = scorers or [
                _ChunkScorer(packed, cuts) for packed in broadcast_chunks.value
            ]
            totals = np.zeros((len(cuts), len(points), vote_size))
            tree_counts = np.zeros(len(cuts))
            for scorer in scorers:
                totals[scorer.present] += scorer.totals(points)
                tree_counts[scorer.present] += scorer.voters
            yield _average_votes(np.hstack(totals), tree_counts.repeat(vote_size))

    # Mark the UDF as nondeterministic, or Spark would re-evaluate it for each filter on its result.
    rows = rows.withColumn(
        "_votes", arrow_udf(score_batches, "array<double>").asNondeterministic()(point)
    )
    candidate_votes = array(
        *[
            F.slice("_votes", index * vote_size + 1, vote_size)
            for index in range(len(cuts))
        ]
    )
    return rows.select(
        "*", posexplode(candidate_votes).alias("_candidate", "_mean_vote")
    ).drop("_votes")


def _packed(nodes_df: DataFrame, chunk_count: int) -> DataFrame:
    """Return one row per ``chunk``, with its tree arrays serialised in ``data``."""

    def pack_chunk(chunk: pa.Table) -> pa.Table:
        return pa.table(
            {
                "chunk": chunk["chunk"][:1],
                "data": [pack_arrays(*vars(TreeArrays.of(chunk)).values())],
            }
        )

    return deal(nodes_df, "chunk", chunk_count).applyInArrow(
        pack_chunk, "chunk int, data binary"
    )


class _ChunkScorer:
    """Scores points against one serialised chunk within a task.

    ``present`` lists the candidates that have trees in the chunk, and ``voters`` counts the voting trees of each.
    """

    def __init__(self, packed: bytes, cuts: Sequence[PruningSpec]) -> None:
        trees = TreeArrays(*unpack_arrays(packed))
        tree_ids = trees.tree[trees.roots]
        levels = list(trees.splits_by_depth())
        is_selected = np.array(
            [
                (tree_ids >= cut.trees.start) & (tree_ids < cut.trees.stop)
                for cut in cuts
            ]
        )
        self.present = np.flatnonzero(is_selected.any(axis=1))
        # A tree with an empty bootstrap sample does not vote.
        self._voting = is_selected[self.present] & (trees.weight[trees.roots] > 0)
        self.voters = self._voting.sum(axis=1)
        self._stand_ins = [
            _stand_ins(trees, levels, cuts[candidate]) for candidate in self.present
        ]
        self._roots = trees.roots
        self._forks = trees.forks()
        self._vote = trees.vote

    def totals(self, points: np.ndarray) -> np.ndarray:
        """Sum the votes for each candidate in ``present`` and each point."""
        totals = np.zeros((len(self.present), len(points), self._vote.shape[1]))
        trees_per_batch = max(_WALKS_PER_STEP // len(points), 1)
        for start in range(0, len(self._roots), trees_per_batch):
            tree_slice = slice(start, start + trees_per_batch)
            leaves = find_leaves(self._forks, self._roots[tree_slice], points)
            for total, leaf_map, is_voting in zip(
                totals, self._stand_ins, self._voting[:, tree_slice], strict=True
            ):
                for tree_leaves in leaves[is_voting]:
                    total += take_unchecked(
                        self._vote, take_unchecked(leaf_map, tree_leaves)
                    )
        return totals


def _compute_partial_votes(
    block: pa.Table, chunk: pa.Table, cuts: Sequence[PruningSpec]
) -> Iterator[dict]:
    """Yield one chunk's partial votes for a block. Rows are sorted so that all chunks use the same row batches."""
    scorer = _ChunkScorer(chunk["data"][0].as_py(), cuts)
    block = block.sort_by("_row")
    for start in range(0, len(block), _WALKS_PER_STEP):
        batch = block[start : start + _WALKS_PER_STEP]
        row_id_deltas = np.diff(batch["_row"].to_numpy(), prepend=0)
        totals = scorer.totals(as_matrix(batch["_point"]))
        for candidate, tree_count, total in zip(
            scorer.present, scorer.voters, totals, strict=True
        ):
            record = (
                row_id_deltas[0],
                candidate,
                chunk["chunk"][0].as_py(),
                tree_count,
                pack_arrays(row_id_deltas, total),
            )
            yield dict(zip(_TALLY_TYPES.names, record, strict=True))


def _merge_partial_votes(tallies: pa.Table) -> pa.Table:
    """Compute one candidate's mean vote per row of a batch. Chunks are summed in order for deterministic rounding."""
    total = 0
    for index in np.argsort(tallies["chunk"].to_numpy()).tolist():
        row_id_deltas, chunk_total = unpack_arrays(tallies["data"][index].as_py())
        total = total + chunk_total
    candidate = np.full(len(row_id_deltas), tallies["candidate"][0].as_py(), np.int32)
    mean_vote = _average_votes(total, tallies["voters"].to_numpy().sum())
    return pa.table(
        {
            "_row": row_id_deltas.cumsum(),
            "_candidate": candidate,
            "_mean_vote": mean_vote,
        }
    )


def _average_votes(totals: np.ndarray, tree_counts: np.ndarray) -> pa.Array:
    """Divide each row of ``totals`` by ``tree_counts``. Return a list array with nulls where the count is zero."""
    means = pa.array(
        (totals / np.maximum(tree_counts, 1)).ravel(),
        mask=np.broadcast_to(tree_counts == 0, totals.shape).ravel(),
    )
    return pa.ListArray.from_arrays(
        np.arange(len(totals) + 1, dtype=np.int32) * totals.shape[1], means
    )


def _stand_ins(
    trees: TreeArrays, levels: Sequence[np.ndarray], cut: PruningSpec
) -> np.ndarray:
    """Map each pruned node to the ancestor that becomes its leaf, and every other node to itself."""
    leaf_map = np.arange(len(trees.left), dtype=np.int32)
    for depth, splits in enumerate(levels):
        # Descendants of a pruned split are deeper and have fewer rows, so they are pruned too and inherit its leaf.
        pruned_splits = splits[
            (trees.rows[splits] < cut.min_split) | (depth >= cut.max_depth)
        ]
        leaf_map[trees.left[pruned_splits]] = leaf_map[trees.right[pruned_splits]] = (
            leaf_map[pruned_splits]
        )
    return leaf_map
