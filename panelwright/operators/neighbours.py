"""Per-class k-nearest-neighbour search that avoids comparing all pairs.

1. Rows with identical features are deduplicated down to a few, which become the dropped rows' neighbours at distance 0.
2. Each class is recursively partitioned into k-d tree cells of bounded size, splitting on the highest-variance feature.
3. Each row finds its nearest neighbours within its own cell. The farthest one defines its search radius.
4. Each row then visits the other cells that intersect that radius, and keeps the nearest neighbours overall.

This is exact, and cheap when a few features dominate, as a radius intersects only one or two cells. With many features of
similar variance it intersects most cells, and the cost becomes quadratic. A sample of query rows (*probes*) detects this
up front. Step 4 is then replaced by an approximate search: the cells of a few random rotations act as hash tables that
supply initial candidates, which are refined through neighbours of neighbours until they reach the target recall,
measured against an exact search for the probes.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    explode_outer,
    get,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
    zip_with,
)

from panelwright.functions.columns import as_column
from panelwright.functions.draws import random_uniform
from panelwright.operators.matrices import as_matrix
from panelwright.operators.neighbour_graph import iter_refined_graphs, with_rotations
from panelwright.operators.partitioning import (
    join_summary,
    broadcast_if_small,
    partition_for_compute,
)
from panelwright.operators.selection import first_per_group
from panelwright.operators.timeline import Timeline
from panelwright.session import materialize, register_module_by_value

register_module_by_value(__name__)

CELL_ROWS = 2048

# Maximum depth of the splits in one level, and the number of rows sampled per leaf cell to choose them.
_HALVINGS = 3
_SAMPLES_PER_CELL = 64

# Above this average number of cell visits per row, the approximate search is cheaper.
AFFORDABLE_VISITS = 32

RECALL = 0.95

# Number of probes in the largest class, enough to estimate its recall to within about 0.01.
_PROBES = 500

# Number of hash tables, candidates kept per requested neighbour, and iterations before falling back to exact search.
_ROTATIONS = 4
_GUESSES_PER_NEIGHBOUR = 4
_MAX_REFINEMENTS = 12

_CUT = pa.struct({"axis": pa.int32(), "value": pa.float64(), "tiebreak": pa.float64()})

# Sized so that one batch of distances fits in the CPU cache.
_PAIRS_PER_STEP = 65_536

# Extra candidates per shortlist, so that a few ties do not invalidate it.
_SPARE_RIVALS = 2


def neighbour_id_columns(ids: Sequence[str]) -> list[str]:
    """Return the names of the neighbour id columns."""
    return [f"neighbour_{name}" for name in ids]


def nearest_neighbours(
    rows: DataFrame,
    ids: Sequence[str],
    features: Sequence[str],
    label: str,
    count: int = 5,
    slack: float = 0.0,
    cell_rows: int = CELL_ROWS,
    exact: bool = False,
    wanted: Column | None = None,
    recall: float = RECALL,
    affordable_visits: int = AFFORDABLE_VISITS,
) -> DataFrame:
    """Pair each row with the ``count`` nearest other rows of its class, or with all others if there are fewer.

    Returns ``label``, the ``ids``, the neighbour's ids, their Euclidean ``distance`` and a 1-based ``neighbour_rank``,
    ordered by distance and then ids. Features must be finite, and ids unique and non-null. ``wanted`` is a predicate on
    the label and ids that selects the query rows; any row can still be returned as a neighbour.

    With ``exact``, the result matches a brute-force search regardless of cost. Otherwise, as long as cell visits stay
    within ``affordable_visits``, each neighbour is at most ``1 + slack`` times as far as the true neighbour of the same
    rank (Arya et al., 1998). Beyond that, the search is approximate and targets the given ``recall`` in each class.
    """
    points = rows.select(
        label,
        *ids,
        array(*map(as_column, features)).cast("array<double>").alias("_point"),
    )
    wanted = lit(True) if wanted is None else wanted
    slack, max_visits = (0.0, math.inf) if exact else (slack, affordable_visits)
    return _NeighbourSearch(
        list(ids),
        label,
        len(features),
        count,
        slack,
        cell_rows,
        wanted,
        recall,
        max_visits,
    ).run(points)


def nearest_points(
    queries: np.ndarray, points: np.ndarray, count: int, skip_own: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each query's nearest points, nearest first, breaking ties by lowest index.

    With ``skip_own``, the queries are the points themselves and self-matches are excluded.
    """
    count = min(count, len(points) - skip_own)
    indices = np.empty((len(queries), count), dtype=np.int64)
    distances = np.empty((len(queries), count))
    coordinates = np.ascontiguousarray(points.T)
    shortlist = _shortlist_candidates(queries, points, count + skip_own)
    has_shortlist = shortlist[:, 0] >= 0
    shortlisted = np.flatnonzero(has_shortlist)
    full_scan = np.flatnonzero(~has_shortlist)
    batches = [
        (batch, shortlist[batch])
        for batch in _batch_queries(shortlisted, shortlist.shape[1])
    ]
    for batch, candidates in batches + [
        (batch, np.arange(len(points))[None])
        for batch in _batch_queries(full_scan, len(points))
    ]:
        row_idx, (sq_dist, diff) = np.arange(len(batch)), np.zeros(
            (2, len(batch), candidates.shape[1])
        )
        with np.errstate(over="ignore"):
            for query_coords, point_coords in zip(queries[batch].T, coordinates):
                sq_dist += np.square(
                    np.subtract(
                        query_coords[:, None], point_coords.take(candidates), out=diff
                    ),
                    out=diff,
                )
        np.minimum(sq_dist, np.finfo(float).max, out=sq_dist)
        if skip_own:
            sq_dist[candidates == batch[:, None]] = np.inf
        candidates = np.broadcast_to(candidates, sq_dist.shape)
        for rank in range(count):
            best = sq_dist.argmin(axis=1)
            indices[batch, rank], distances[batch, rank] = candidates[
                row_idx, best
            ], np.sqrt(sq_dist[row_idx, best])
            sq_dist[row_idx, best] = np.inf
    return indices, distances


def _batch_queries(queries: np.ndarray, num_candidates: int) -> list[np.ndarray]:
    batch_size = max(_PAIRS_PER_STEP // max(num_candidates, 1), 1)
    return [
        queries[start : start + batch_size]
        for start in range(0, len(queries), batch_size)
    ]


def _shortlist_candidates(
    queries: np.ndarray, points: np.ndarray, count: int
) -> np.ndarray:
    """Return a few sorted indices per query that are guaranteed to include its ``count`` nearest points, or else -1.

    A matrix product ranks all points at once but introduces rounding error. A shortlist is therefore valid only if the
    nearest excluded point is farther than the ``count``-th nearest by more than the error bound.
    """
    shortlist_size = count + _SPARE_RIVALS
    shortlists = np.full((len(queries), shortlist_size), -1)
    if len(points) <= 4 * shortlist_size:
        return shortlists
    with np.errstate(over="ignore", invalid="ignore"):
        query_matrix, point_matrix = queries - points[0], points - points[0]
        sq_norms = np.square(point_matrix).sum(axis=1)
        # This overflows before any product does, which invalidates the shortlist.
        error_scale = (
            16
            * (points.shape[1] + 4)
            * (np.square(query_matrix).sum(axis=1) + sq_norms.max())
        )
        error_bound = error_scale * np.finfo(float).eps + np.finfo(float).tiny
        query_matrix, point_matrix = np.column_stack(
            [query_matrix, np.ones(len(query_matrix))]
        ), np.vstack([-2 * point_matrix.T, sq_norms])
        for batch in _batch_queries(np.arange(len(queries)), len(points)):
            scores, row_idx, nearest, min_scores = (
                query_matrix[batch] @ point_matrix,
                np.arange(len(batch)),
                [],
                [],
            )
            for _ in range(shortlist_size + 1):
                nearest.append(scores.argmin(axis=1))
                min_scores.append(scores[row_idx, nearest[-1]])
                scores[row_idx, nearest[-1]] = np.inf
            is_valid = (
                min_scores[-1] - min_scores[max(count - 1, 0)] > error_bound[batch]
            )
            shortlists[batch[is_valid]] = np.sort(nearest[:-1], axis=0).T[is_valid]
    return shortlists


def _sort_by_ids(cell: pa.Table, ids: list[str]) -> pa.Table:
    return cell.sort_by([(name, "ascending") for name in ids])


def _build_pair_table(
    own: pa.Table, neighbours: pa.Table, distances: np.ndarray, ids: list[str]
) -> pa.Table:
    for name, alias in zip(ids, neighbour_id_columns(ids)):
        own = own.append_column(alias, neighbours[name])
    return own.append_column("distance", pa.array(distances))


def _pair_with_nearest(
    queries: pa.Table, cell: pa.Table, ids: list[str], count: int
) -> pa.Table:
    """Return one row for each query and each of its nearest neighbours in the cell."""
    members = _sort_by_ids(cell, ids)
    indices = np.empty((len(queries), 0), dtype=np.int64)
    distances = np.empty(0)
    if len(queries) and len(members):
        indices, distances = nearest_points(
            as_matrix(queries["_point"]), as_matrix(members["_point"]), count
        )
    pairs = queries.take(np.arange(len(queries)).repeat(indices.shape[1]))
    return _build_pair_table(
        pairs, members.select(ids).take(indices.ravel()), distances.ravel(), ids
    )


def _find_intra_cell_pairs(cell: pa.Table, ids: list[str], count: int) -> pa.Table:
    """Find neighbour pairs within a cell. Only a row's last (farthest) pair keeps its point, for the cross-cell search.

    Only rows flagged ``_asks`` are queried. The rest are paired with themselves, so that they remain candidates for
    queries from other cells.
    """
    members = _sort_by_ids(cell, ids)
    points = as_matrix(members["_point"])
    is_query = members["_asks"].to_numpy()
    query_idx = np.flatnonzero(is_query)
    non_query_idx = np.flatnonzero(~is_query)
    indices, distances = nearest_points(points[query_idx], points, count + 1)
    is_neighbour = indices != query_idx[:, None]
    is_neighbour[:, -1] &= ~is_neighbour.all(axis=1)
    source_idx = np.append(query_idx.repeat(indices.shape[1] - 1), non_query_idx)
    neighbours = members.select(ids).take(
        np.append(indices[is_neighbour], non_query_idx)
    )
    point = (
        members["_point"]
        .cast(pa.list_(pa.float64()))
        .take(pa.array(source_idx, mask=np.diff(source_idx, append=-1) == 0))
    )
    pairs = (
        members.drop_columns(["_point", "_asks"])
        .take(source_idx)
        .append_column("_point", point)
    )
    return _build_pair_table(
        pairs,
        neighbours,
        np.append(distances[is_neighbour], np.zeros(len(non_query_idx))),
        ids,
    )


def _find_cross_cell_pairs(
    queries: pa.Table, cell: pa.Table, ids: list[str], count: int
) -> pa.Table:
    """Find the members of a cell that are closer to a query than the farthest neighbour in the query's own cell."""
    pairs = _pair_with_nearest(queries, cell, ids, count)
    is_closer = pairs["distance"].to_numpy() < pairs["_farthest"].to_numpy()
    return pairs.filter(is_closer).drop_columns(["_point", "_cell", "_farthest"])


def _build_kd_tree(
    sample: pa.Table, keys: list[str], samples_per_cell: int
) -> pa.Table:
    """Build a cell's tree of median splits. The root is node 1, and node ``n`` has children ``2n`` and ``2n + 1``."""
    points = as_matrix(sample["_point"])
    tiebreaks = sample["_tiebreak"].to_numpy()
    indices_by_node = {1: np.argsort(tiebreaks)}
    splits = [None] * 2**_HALVINGS
    for node in range(1, len(splits)):
        if len(indices := indices_by_node.get(node, ())) > samples_per_cell:
            with np.errstate(over="ignore", invalid="ignore"):
                axis = int(points[indices].var(axis=0).argmax())
            left, right = np.array_split(
                indices[np.lexsort([tiebreaks[indices], points[indices, axis]])], 2
            )
            splits[node] = axis, points[right[0], axis], tiebreaks[right[0]]
            indices_by_node |= {2 * node: left, 2 * node + 1: right}
    tree = (
        sample.select(keys)
        .slice(0, 1)
        .append_column("_cuts", pa.array([splits], pa.list_(_CUT)))
    )
    return tree.append_column(
        "_crowded", pa.array([len(sample) > len(splits) * samples_per_cell])
    )


@dataclass(frozen=True)
class _NeighbourSearch:
    """Parameters and stages of one search. Cells are numbered per class, with cell 1 covering the whole class."""

    ids: list[str]
    label: str
    dimensions: int
    count: int
    slack: float
    cell_rows: int
    wanted: Column
    recall: float
    affordable_visits: float

    def run(self, points: DataFrame) -> DataFrame:
        deduplicated = materialize(self._first_copies(points))
        class_stats = deduplicated.groupBy(self.label).agg(
            F.count("*").alias("size"), F.max("_copy").alias("copies")
        )
        max_class_size, max_duplicates = class_stats.agg(
            F.max("size"), F.max("copies")
        ).first()

        members = deduplicated.where(col("_copy") <= self.count + 1).drop("_copy")
        members = members.withColumns(
            {
                "_cell": lit(1).cast("long"),
                "_tiebreak": random_uniform(self.ids, "cell ties"),
            }
        )
        pairs = self._search(members, max_class_size or 0)
        if (max_duplicates or 0) > self.count + 1:
            pairs = pairs.unionByName(
                self._pairs_of_surplus_copies(points.where(self.wanted), deduplicated)
            )
        return pairs

    @property
    def _cell(self) -> list[str]:
        return [self.label, "_cell"]

    @property
    def _samples_per_cell(self) -> int:
        """Sample size per cell. A child cell gets at least half of it, which must give each row enough neighbours."""
        return max(min(_SAMPLES_PER_CELL, self.cell_rows), 2 * self.count + 2)

    def _first_copies(self, points: DataFrame) -> DataFrame:
        """Keep up to ``count + 2`` rows per point. ``_copy`` ranks them from 1, or is 0 if there are certainly fewer.

        Only hashes are shuffled to find the points that may reach this limit, and then only those points' rows.
        """
        dedup_keys = [self.label, "_point"]
        max_duplicates = self.count + 2
        hashed = points.withColumn("_site", xxhash64(*dedup_keys))
        frequent_hashes = broadcast_if_small(
            hashed.groupBy("_site")
            .count()
            .where(col("count") >= max_duplicates)
            .drop("count")
        )
        rare, frequent = (
            hashed.join(frequent_hashes, "_site", how).drop("_site")
            for how in ("left_anti", "left_semi")
        )
        ranked = first_per_group(
            frequent, dedup_keys, self.ids, max_duplicates, rank="_copy"
        )
        return rare.withColumn("_copy", lit(0)).unionByName(ranked)

    def _cut(self, members: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
        """Partition the rows into cells of bounded size. Return them along with the splits of each level."""
        levels, needs_split = [], True
        while needs_split:
            level, needs_split = self._plan_level(members)
            levels.append(level)
            members = self._descend(members, level)
        return members, levels

    def _plan_level(self, members: DataFrame) -> tuple[DataFrame, bool]:
        """Return the splits for every oversized cell, and whether any child cell may still be oversized."""
        keys = self._cell
        samples_per_cell = self._samples_per_cell
        random_value = random_uniform(self.ids, "cell sample")
        downsampled = members.where(random_value < samples_per_cell / self.cell_rows)
        sample = first_per_group(
            downsampled, keys, [random_value], 2**_HALVINGS * samples_per_cell + 1
        )
        null_splits = lit(None).cast(
            "array<struct<axis: int, value: double, tiebreak: double>>"
        )
        schema = sample.select(
            *keys, null_splits.alias("_cuts"), lit(False).alias("_crowded")
        ).schema.toNullable()
        level = sample.groupBy(*keys).applyInArrow(
            lambda rows: _build_kd_tree(rows, keys, samples_per_cell), schema
        )
        level = materialize(level.where(col("_cuts")[1].isNotNull()))
        cell_count, any_oversized = level.agg(F.count("*"), bool_or("_crowded")).first()
        return broadcast_if_small(level.drop("_crowded"), cell_count), bool(
            any_oversized
        )

    def _descend(self, members: DataFrame, level: DataFrame) -> DataFrame:
        """Assign each row to its child cell. The tiebreak allows a split within a run of equal values."""
        members = join_summary(members, level, self._cell).withColumn("_node", lit(1))
        split = get("_cuts", "_node")
        sort_key = struct(get("_point", split["axis"]), "_tiebreak")
        side = when(
            split.isNotNull(), sort_key >= struct(split["value"], split["tiebreak"])
        ).cast("int")
        for _ in range(_HALVINGS):
            members = members.withColumn("_side", side).withColumns(
                _child_cell_columns()
            )
        return members.drop("_cuts", "_node", "_side")

    def _visit(self, queries: DataFrame, level: DataFrame) -> DataFrame:
        """Replicate each query to the child cells within its search radius.

        ``_gaps`` holds its per-axis distances to the cell, and ``_away`` the sum of their squares.
        """
        queries = join_summary(queries, level, self._cell).withColumn("_node", lit(1))
        split = get("_cuts", "_node")
        gap = (split["value"] - get("_point", split["axis"])) * (2 * col("_side") - 1)
        prev_gap = get("_gaps", split["axis"])
        before = F.slice("_gaps", 1, split["axis"])
        after = F.slice("_gaps", split["axis"] + 2, self.dimensions)
        new_values = {
            "_gaps": concat(before, array(gap), after),
            "_away": col("_away") + gap * gap - prev_gap * prev_gap,
        }
        updates = {
            name: when(gap > prev_gap, value).otherwise(col(name))
            for name, value in new_values.items()
        }
        for _ in range(_HALVINGS):
            queries = queries.withColumn(
                "_side", explode_outer(when(split.isNotNull(), lit([0, 1])))
            )
            queries = queries.withColumns(updates | _child_cell_columns()).where(
                sqrt("_away") < col("_radius")
            )
        return queries.drop("_cuts", "_node", "_side")

    def _search(self, members: DataFrame, max_class_size: int) -> DataFrame:
        if max_class_size <= self.cell_rows:
            return self._ranked(self._at_home(members, self.wanted))
        partitioned, levels = self._cut(members)
        is_probe = random_uniform(self.ids, "probes") < _PROBES / max_class_size
        local_pairs = materialize(self._at_home(partitioned, self.wanted | is_probe))
        # Cells are at least about half full, which bounds the number of cells per class.
        if 2 * max_class_size / self.cell_rows > self.affordable_visits:
            visit_count = (
                replace(self, wanted=self.wanted & is_probe)
                ._visitors(local_pairs, levels)
                .count()
            )
            if visit_count > self.affordable_visits * members.where(is_probe).count():
                ground_truth = replace(self, wanted=is_probe, slack=0.0)._with_visits(
                    local_pairs, levels
                )
                if (refined := self._refined(members, ground_truth)) is not None:
                    return refined
        return self._with_visits(local_pairs, levels)

    def _at_home(self, members: DataFrame, is_query: Column) -> DataFrame:
        ids, count = self.ids, self.count
        members = members.select(
            *self._cell, *ids, "_point", is_query.eqNullSafe(True).alias("_asks")
        )
        neighbour_cols = [
            col(name).alias(alias)
            for name, alias in zip(ids, neighbour_id_columns(ids))
        ]
        schema = members.select(
            self.label,
            *ids,
            *neighbour_cols,
            lit(0.0).alias("distance"),
            "_point",
            "_cell",
        ).schema
        return self._by_cell(members).applyInArrow(
            lambda cell: _find_intra_cell_pairs(cell, ids, count), schema.toNullable()
        )

    def _ranked(self, pairs: DataFrame) -> DataFrame:
        pairs = pairs.where(self.wanted).drop("_point", "_cell")
        order_by = ["distance", *neighbour_id_columns(self.ids)]
        return first_per_group(
            pairs, self.ids, order_by, self.count, rank="neighbour_rank"
        )

    def _visitors(
        self, local_pairs: DataFrame, levels: Sequence[DataFrame]
    ) -> DataFrame:
        """Return each query row once for every other cell that intersects its search radius."""
        farthest_pairs = local_pairs.where(col("_point").isNotNull()).withColumnRenamed(
            "distance", "_farthest"
        )
        queries = (
            farthest_pairs.where(self.wanted)
            .withColumnRenamed("_cell", "_home")
            .withColumns(
                {
                    "_radius": col("_farthest") / (1 + self.slack),
                    "_cell": lit(1).cast("long"),
                    "_gaps": array_repeat(lit(0.0), self.dimensions),
                    "_away": lit(0.0),
                }
            )
        )
        for level in levels:
            queries = self._visit(queries, level).where(col("_cell") != col("_home"))
        return queries

    def _with_visits(
        self, local_pairs: DataFrame, levels: Sequence[DataFrame]
    ) -> DataFrame:
        ids = self.ids
        count = self.count
        member_cols = [*self._cell, *self.ids, "_point"]
        queries = self._visitors(local_pairs, levels).select(*member_cols, "_farthest")
        # Both sides derive from the same DataFrame, so re-alias one to avoid ambiguous column references.
        candidates = (
            local_pairs.where(col("_point").isNotNull())
            .select(member_cols)
            .toDF(*member_cols)
        )
        cogrouped = self._by_cell(queries).cogroup(self._by_cell(candidates))
        schema = local_pairs.drop("_point", "_cell").schema
        cross_pairs = cogrouped.applyInArrow(
            lambda cell_queries, cell: _find_cross_cell_pairs(
                cell_queries, cell, ids, count
            ),
            schema,
        )
        return self._ranked(
            local_pairs.unionByName(cross_pairs, allowMissingColumns=True)
        )

    def _refined(self, members: DataFrame, ground_truth: DataFrame) -> DataFrame | None:
        """Return approximate pairs once every class meets the target recall on ``ground_truth``, or else None."""
        row_count = members.count()
        members = members.drop("_cell")
        points = materialize(
            Timeline([], self.ids)
            .split_sized(members, row_count, row_count)
            .number(members, "_row")
        )
        rotated = with_rotations(
            partition_for_compute(points.drop(*self.ids), "_row"),
            self.dimensions,
            _ROTATIONS,
        )
        hash_search = replace(self, ids=["_row"])
        partitioned, _ = hash_search._cut(
            materialize(rotated.withColumn("_cell", _ROTATIONS + col("_rotation")))
        )
        candidates = hash_search._at_home(partitioned, lit(True)).select(
            "_row", *neighbour_id_columns(["_row"]), "distance"
        )

        probe_stats = ground_truth.groupBy(*self.ids).agg(
            F.max("distance").alias("_reach"), F.count("*").alias("_true")
        )
        probes = broadcast_if_small(
            probe_stats.join(points, self.ids).select(
                "_row", self.label, "_reach", "_true"
            )
        )
        hit_count = size(
            F.filter(
                "_distances", lambda distance: distance <= col("_reach") * (1 + 1e-9)
            )
        )
        recall = (F.sum(least(hit_count, "_true")) / F.sum("_true")).alias("recall")
        graphs = iter_refined_graphs(
            points, candidates, row_count, _GUESSES_PER_NEIGHBOUR * max(self.count, 5)
        )
        for graph in itertools.islice(graphs, _MAX_REFINEMENTS):
            recall_by_class = graph.join(probes, "_row").groupBy(self.label).agg(recall)
            if recall_by_class.where(col("recall") < self.recall).isEmpty():
                return self._ranked(self._spelled_out(graph, points))
        return None

    def _spelled_out(self, graph: DataFrame, points: DataFrame) -> DataFrame:
        """Convert each node's nearest edges to id pairs, recomputing distances to remove rounding error from rotation."""
        sources = graph.join(points.where(self.wanted).drop("_point"), "_row")
        edges = sources.withColumn(
            "_other", explode(F.slice("_others", 1, self.count))
        ).where("_other != _row")
        targets = points.select("_row", "_point", *self.ids).toDF(
            "_other", "_other_point", *neighbour_id_columns(self.ids)
        )
        squared_diffs = zip_with(
            "_point", "_other_point", lambda x, y: (x - y) * (x - y)
        )
        distance = sqrt(
            aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
        ).alias("distance")
        return edges.join(targets, "_other").select(
            self.label, *self.ids, *neighbour_id_columns(self.ids), distance
        )

    def _by_cell(self, rows: DataFrame) -> GroupedData:
        return partition_for_compute(rows, *self._cell).groupBy(*self._cell)

    def _pairs_of_surplus_copies(
        self, points: DataFrame, deduplicated: DataFrame
    ) -> DataFrame:
        """Pair each dropped duplicate with the first retained rows of the same point."""
        dedup_keys = [self.label, "_point"]
        retained_ids = col("_first_copies")
        frequent_points = (
            deduplicated.where(col("_copy") > 0)
            .groupBy(*dedup_keys)
            .agg(sort_array(collect_list(struct(*self.ids))).alias("_first_copies"))
            .where(size(retained_ids) > self.count + 1)
        )
        return (
            join_summary(
                points, broadcast_if_small(frequent_points), dedup_keys, "inner"
            )
            .where(struct(*self.ids) > retained_ids[self.count])
            .select(
                self.label,
                *self.ids,
                posexplode(F.slice(retained_ids, 1, self.count)).alias(
                    "_index", "_other"
                ),
            )
            .select(
                self.label,
                *self.ids,
                *[
                    col("_other")[name].alias(alias)
                    for name, alias in zip(self.ids, neighbour_id_columns(self.ids))
                ],
                lit(0.0).alias("distance"),
                (col("_index") + 1).alias("neighbour_rank"),
            )
        )


def _child_cell_columns() -> dict[str, Column]:
    """Return the cell and tree node numbers of the child on ``_side``. An unsplit cell keeps its current numbers."""
    return {
        name: coalesce(2 * col(name) + col("_side"), col(name))
        for name in ("_cell", "_node")
    }
