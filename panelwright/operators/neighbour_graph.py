"""Refining an approximate k-nearest-neighbour graph with NN-descent (Dong et al., 2011).

Each row stores its nearest neighbours found so far. Each iteration runs a local join: every row acts as a pivot, and
the rows that list it as a neighbour are compared with it and with each other. The number of comparisons per row is
bounded, regardless of the number of rows and features.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_repeat,
    col,
    explode,
    lit,
    transform,
)

from panelwright.operators.matrices import matrix_to_list_array, as_matrix
from panelwright.operators.partitioning import deal, get_shuffle_partitions
from panelwright.session import materialize, register_module_by_value

register_module_by_value(__name__)

# Each neighbour list is padded with the row's own ID, at infinite distance.
_GRAPH_SCHEMA = (
    "_row long, _point array<double>, _others array<long>, _distances array<double>"
)
_EDGE_SCHEMA = "_row long, _other long, distance double"

_ROWS_PER_GROUP = 2500

# Candidates are compared in blocks of ``_RUN``, which also splits up the large candidate sets of high-degree pivots.
_RUN, _RUNS_PER_STEP = 96, 16

_PAIRS_PER_BATCH = 2048


def with_rotations(
    points_df: DataFrame, dimensions: int, num_rotations: int
) -> DataFrame:
    """Emit each row once per random rotation, with a zero-based ``_rotation`` index and the rotated ``_point``.

    Rotations preserve distances.
    """
    rotations = np.linalg.qr(
        np.random.default_rng(dimensions).normal(
            size=(num_rotations, dimensions, dimensions)
        )
    )[0]

    def rotate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for rotation_idx, rotation in enumerate(rotations):
                rotated_points = matrix_to_list_array(
                    np.einsum("pa,ab->pb", as_matrix(batch["_point"]), rotation)
                )
                rotated_batch = batch.drop_columns("_point").append_column(
                    "_point", rotated_points
                )
                yield rotated_batch.append_column(
                    "_rotation", pa.array(np.full(len(batch), rotation_idx))
                )

    schema = (
        points_df.drop("_point")
        .selectExpr("*", "array(0D) AS _point", "0L AS _rotation")
        .schema.toNullable()
    )
    return points_df.mapInArrow(rotate_batches, schema)


def iter_refined_graphs(
    points_df: DataFrame, links: DataFrame, row_count: int, k: int
) -> Iterator[DataFrame]:
    """Yield the graph after each iteration: each ``_row`` with its ``k`` nearest known ``_others`` and ``_distances``.

    ``points_df`` has consecutive ``_row`` IDs and a ``_point`` column. ``links`` holds the initial edges in three
    columns: source row, target row and distance. Rows in different connected components, such as two classes, are
    never compared.
    """
    num_groups = math.ceil(row_count / _ROWS_PER_GROUP)

    def partition_by_group(df: DataFrame) -> GroupedData:
        return deal(df, "_group", min(num_groups, get_shuffle_partitions(df)))

    def update_graph(graph: DataFrame, edges_df: DataFrame) -> DataFrame:
        grouped_graph, grouped_edges = (
            partition_by_group(df.withColumn("_group", col("_row") % num_groups))
            for df in (graph, edges_df)
        )
        return materialize(
            grouped_graph.cogroup(grouped_edges).applyInArrow(
                _merge_edges, _GRAPH_SCHEMA
            )
        )

    def propose_edges(graph: DataFrame, iteration: int) -> DataFrame:
        pivot_groups = transform(
            array_append("_others", col("_row")), lambda row_id: row_id % num_groups
        )
        candidates = partition_by_group(
            graph.withColumn("_group", explode(array_distinct(pivot_groups)))
        )
        return candidates.applyInArrow(
            lambda table: _find_candidate_edges(table, num_groups, iteration),
            _EDGE_SCHEMA,
        )

    empty_neighbours = {
        "_others": array_repeat("_row", k),
        "_distances": array_repeat(lit(math.inf), k),
    }
    graph = update_graph(
        points_df.select("_row", "_point").withColumns(empty_neighbours),
        links.toDF("_row", "_other", "distance"),
    )
    for iteration in itertools.count():
        graph = update_graph(graph, propose_edges(graph, iteration))
        yield graph


def _find_candidate_edges(table: pa.Table, num_groups: int, iteration: int) -> pa.Table:
    """Run the local join for this group's pivots, and return the new edges that would improve a neighbour list."""
    table = table.sort_by("_row")
    ids = table["_row"].to_numpy()
    points = as_matrix(table["_point"])
    neighbours = as_matrix(table["_others"])
    kth_distances = as_matrix(table["_distances"])[:, -1]
    pivot_matrix = np.column_stack(
        [ids, np.where(neighbours == ids[:, None], -1, neighbours)]
    )
    candidates, col_idx = np.nonzero(
        (pivot_matrix % num_groups == table["_group"][0].as_py()) & (pivot_matrix >= 0)
    )
    order = np.lexsort(
        [
            np.random.default_rng(iteration).permutation(len(candidates)),
            pivot_matrix[candidates, col_idx],
        ]
    )
    candidates, pivots = candidates[order], pivot_matrix[candidates, col_idx][order]
    # Centre points on their pivot's first candidate, so that squared distances from dot products stay accurate.
    centred = points[candidates] - points[candidates[np.searchsorted(pivots, pivots)]]

    blocks = np.resize(
        np.arange(len(candidates)), (math.ceil(len(candidates) / _RUN), _RUN)
    )
    pair_key_batches = []
    for batch in np.split(blocks, range(_RUNS_PER_STEP, len(blocks), _RUNS_PER_STEP)):
        sq_norms = np.square(centred[batch]).sum(axis=2)
        batch_candidates = candidates[batch]
        partial_sq_distances = -2 * centred[batch] @ centred[batch].transpose(0, 2, 1)
        partial_sq_distances += sq_norms[:, None]
        is_closer = (
            partial_sq_distances
            < (np.square(kth_distances[batch_candidates]) - sq_norms)[:, :, None]
        )
        src, dst = np.divmod(
            np.flatnonzero(
                is_closer & (pivots[batch][:, :, None] == pivots[batch][:, None])
            ),
            _RUN,
        )
        src, dst = batch_candidates.take(src), batch_candidates[src // _RUN, dst]
        is_new = (src != dst) & (neighbours.take(src, axis=0) != ids[dst, None]).all(
            axis=1
        )
        pair_key_batches.append(src[is_new] * len(ids) + dst[is_new])
    pair_keys = np.sort(np.concatenate(pair_key_batches))
    src, dst = np.divmod(pair_keys[np.diff(pair_keys, prepend=-1) > 0], len(ids))
    return pa.table(
        {"_row": ids[src], "_other": ids[dst], "distance": _distances(points, src, dst)}
    )


def _distances(points: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Compute the Euclidean distance for each pair of point indices, in batches that fit in the CPU cache."""
    sq_distances = np.empty(len(src))
    for start in range(0, len(src), _PAIRS_PER_BATCH):
        batch = slice(start, start + _PAIRS_PER_BATCH)
        diffs = points.take(src[batch], axis=0) - points.take(dst[batch], axis=0)
        sq_distances[batch] = np.einsum("pa,pa->p", diffs, diffs)
    return np.sqrt(sq_distances)


def _merge_edges(graph: pa.Table, links: pa.Table) -> pa.Table:
    """Merge new edges into the graph, deduplicating them and keeping each row's k nearest neighbours."""
    graph = graph.sort_by("_row")
    ids = graph["_row"].to_numpy()
    neighbours = as_matrix(graph["_others"])
    distances = as_matrix(graph["_distances"])
    k = neighbours.shape[1]
    src_idx = np.concatenate(
        [np.arange(len(ids)).repeat(k), np.searchsorted(ids, links["_row"].to_numpy())]
    )
    dst_ids = np.concatenate([neighbours.ravel(), links["_other"].to_numpy()])
    edge_distances = np.concatenate([distances.ravel(), links["distance"].to_numpy()])

    # One integer key per edge sorts several times faster than a multi-column key, and downcasting the row indices
    # enables radix sort.
    edge_keys = dst_ids * len(ids) + src_idx
    order = np.argsort(edge_keys)
    key_starts = np.flatnonzero(np.diff(edge_keys[order], prepend=-1))
    src_idx = src_idx[order[key_starts]]
    dst_ids = dst_ids[order[key_starts]]
    edge_distances = np.fmin.reduceat(edge_distances[order], key_starts)
    order = np.lexsort([edge_distances, src_idx.astype(np.min_scalar_type(len(ids)))])
    rank = np.arange(len(order)) - np.searchsorted(src_idx[order], src_idx[order])
    order, rank = order[rank < k], rank[rank < k]
    neighbours, distances = np.tile(ids[:, None], k), np.full(neighbours.shape, np.inf)
    neighbours[src_idx[order], rank], distances[src_idx[order], rank] = (
        dst_ids[order],
        edge_distances[order],
    )
    columns = [
        graph["_row"],
        graph["_point"],
        matrix_to_list_array(neighbours),
        matrix_to_list_array(distances),
    ]
    return pa.table(columns, ["_row", "_point", "_others", "_distances"])
