"""Exact top-k search by integer inner product, with MaxScore pruning (Turtle and Flood, 1995).

Each dimension is treated as a term whose posting list holds that component of every row. The corpus is hash-partitioned
into shards and the queries into blocks, both of bounded size. Each task searches one shard for one query block, and the
per-shard results are merged.

Each shard is split into row segments with their own per-term score bounds. Within a segment, a query scans only the
postings of its essential terms. It then probes the other terms, in descending order of their bounds, for rows that can
still reach its top k.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    floor,
    format_string,
    isnull,
    lit,
    pmod,
    raise_error,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from panelwright.functions.numbers import is_finite
from panelwright.llm.arrays import groups, concat_ranges, find_runs
from panelwright.llm.tables import store
from panelwright.operators.partitioning import partition_for_compute
from panelwright.session import register_module_by_value

register_module_by_value(__name__)

# Rows are scanned in segments that grow by a factor of four, up to a cap. Thresholds are raised after each segment.
_FIRST_STRETCH, _LONGEST_STRETCH = 128, 4096
_QUERY_BATCH_SIZE = 64

# A random-access probe costs far more than a sequential posting read. Terms are therefore non-essential only while
# their bounds sum to at most the threshold divided by this value, which leaves few rows to probe.
_THRESHOLD_DIVISOR = 2

# Vectors with a larger component may need arbitrary-precision Python integers. They are searched separately to avoid
# slowing down the rest.
_WIDE_COMPONENT_THRESHOLD = 1 << 18

_SMALLEST_LONG = -(1 << 63)
_LARGEST_LONG = (1 << 63) - 1
_HIT_COLUMNS = ("query_id", "vec_id", "score", "overflow")


def quantize(vector: Column, scale: int) -> Column:
    """Map each component to ``floor(scale * x)`` as a double of any magnitude. Non-finite values become null."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return when(F.abs(scaled) < 2.0**53, floor(scaled).cast("double")).when(
            is_finite(scaled), scaled
        )

    return transform(vector, quantize_component)


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    exclude_own_id: bool = True,
    shard_rows: int = 16_384,
    block_queries: int = 8_192,
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for up to ``k`` top-scoring rows per query.

    Both inputs need ``vec_id`` and ``vector``, an array of integer values of any numeric type, magnitude and length.
    Scores are exact, and the job fails only if a score in the result overflows a long. Ties are broken by the smaller
    id. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the smallest vector. Rows with a null id,
    vector or component are ignored. If either input is empty, the result is empty. ``shard_rows`` and ``block_queries``
    bound the memory used per task and do not affect the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    queries = store(_usable(queries), "search-queries")
    corpus = store(_usable(corpus), "search-corpus")
    bucket_counts = {
        "block": math.ceil(queries.count() / block_queries),
        "shard": math.ceil(corpus.count() / shard_rows),
    }

    def partition_and_replicate(df: DataFrame, hash_key: str, replica_key: str):
        df = df.withColumn(
            hash_key,
            pmod(xxhash64("vec_id"), lit(bucket_counts[hash_key] or 1)).cast("int"),
        )
        df = df.withColumn(
            replica_key,
            explode(sequence(lit(0), lit(max(bucket_counts[replica_key] - 1, 0)))),
        )
        return partition_for_compute(df, *bucket_counts).groupBy(*bucket_counts)

    cogrouped = partition_and_replicate(queries, "block", "shard").cogroup(
        partition_and_replicate(corpus, "shard", "block")
    )
    schema = ", ".join(f"{name} long" for name in _HIT_COLUMNS)
    hits = cogrouped.applyInArrow(
        lambda block, shard: _search_shard(block, shard, k, exclude_own_id), schema
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(
            desc("overflow"), desc("score"), "vec_id"
        )
    )
    overflow_error = raise_error(
        format_string(
            "The score of %d for query %d does not fit a long.", "vec_id", "query_id"
        )
    )
    score = (
        when(col("overflow") == 0, col("score"))
        .otherwise(overflow_error)
        .alias("score")
    )
    return (
        hits.withColumn("rank", rank)
        .where(col("rank") <= k)
        .select("query_id", "rank", "vec_id", score)
    )


def _usable(df: DataFrame) -> DataFrame:
    valid_vector = when(~exists("vector", isnull), col("vector"))
    return (
        df.groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(valid_vector).alias("vector"))
        .na.drop()
    )


def _split_by_width(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield sorted ids and a zero-padded matrix, separately for regular and wide (large-magnitude) vectors."""
    table = table.sort_by("vec_id")
    vectors = table["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    components = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=1)), components.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = components
    is_wide = (matrix.max(axis=1) > _WIDE_COMPONENT_THRESHOLD) | (
        matrix.min(axis=1) < -_WIDE_COMPONENT_THRESHOLD
    )
    for _, indices in groups(is_wide.astype(np.int8)):
        yield table["vec_id"].to_numpy()[indices], matrix[indices]


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, exclude_own_id: bool
) -> pa.Table:
    """Return each query's top hits in a shard. Scores that overflow a long are clipped; ``overflow`` holds the sign."""
    hit_batches = [np.empty((len(_HIT_COLUMNS), 0), np.int64)]
    for vec_ids, vectors in _split_by_width(shard):
        for query_ids, queries in _split_by_width(block):
            n_terms = min(queries.shape[1], vectors.shape[1])
            index = ShardIndex(vectors[:, :n_terms])
            for start in range(0, len(queries), _QUERY_BATCH_SIZE):
                query, row, score = index.search(
                    queries[start : start + _QUERY_BATCH_SIZE, :n_terms],
                    k + exclude_own_id,
                )
                clipped = score.clip(_SMALLEST_LONG, _LARGEST_LONG)
                hits = [
                    query_ids[start + query],
                    vec_ids[row],
                    clipped,
                    np.sign(score - clipped),
                ]
                hit_batches.append(
                    np.stack([column.astype(np.int64) for column in hits])
                )
    hits = np.concatenate(hit_batches, axis=1)
    return pa.table(
        list(hits[:, hits[0] != hits[1]] if exclude_own_id else hits),
        list(_HIT_COLUMNS),
    )


def _cast_values(values: np.ndarray, dtype: type) -> np.ndarray:
    return (
        np.frompyfunc(int, 1, 1)(values)
        if dtype is object
        else values.astype(dtype, order="C")
    )


class ShardIndex:
    """Segmented inverted index for one shard. ``postings_read`` counts the postings scanned or probed."""

    def __init__(self, vectors: np.ndarray):
        self.postings_read = 0
        self._vectors = vectors
        self._largest = int(np.abs(vectors, dtype=float).max())
        self._stretches: dict[type, list[tuple]] = {}

    def search(
        self, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, row index and score of each query's top ``k`` rows. Earlier rows win ties."""
        # No score or sum of bounds reaches this limit, so its negation is a sentinel for "fewer than k hits so far".
        score_limit = (
            2
            * queries.shape[1]
            * (self._largest + 1)
            * (int(np.abs(queries, dtype=float).max()) + 1)
        )
        dtype = (
            np.float32
            if score_limit < 2**23
            else np.float64 if score_limit < 2**52 else object
        )
        queries, threshold = _cast_values(queries, dtype), np.full(
            len(queries), -score_limit, dtype
        )

        top_hits = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, dtype)]
        for start, *segment in self._in_stretches(dtype):
            query, row, score = self._competitive(queries, threshold, *segment)
            query, row, score = map(
                np.concatenate, zip(top_hits, (query, start + row, score), strict=True)
            )
            order = np.argsort(-score, kind="stable")
            order = order[np.argsort(query[order], kind="stable")]
            offsets, lengths = find_runs(query[order])
            kth_idx = order[(offsets + k - 1)[lengths >= k]]
            top_idx = order[concat_ranges(offsets, np.minimum(lengths, k))]
            threshold[query[kth_idx]] = score[kth_idx]
            top_hits = [query[top_idx], row[top_idx], score[top_idx]]
        return (
            top_hits[0],
            top_hits[1],
            top_hits[2] if dtype is object else top_hits[2].astype(np.int64),
        )

    def _in_stretches(self, dtype: type) -> list[tuple]:
        """Return each segment's start row, postings by term, and per-term maximum and minimum (both including zero)."""
        if dtype not in self._stretches:
            segments = self._stretches.setdefault(dtype, [])
            start = 0
            while start < len(self._vectors):
                stop = start + min(max(3 * start, _FIRST_STRETCH), _LONGEST_STRETCH)
                postings = _cast_values(self._vectors[start:stop].T, dtype)
                segments.append(
                    (
                        start,
                        postings,
                        postings.max(axis=1, initial=0),
                        postings.min(axis=1, initial=0),
                    )
                )
                start = stop
        return self._stretches[dtype]

    def _competitive(
        self,
        queries: np.ndarray,
        threshold: np.ndarray,
        postings: np.ndarray,
        term_max: np.ndarray,
        term_min: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, row index and score of every hit in a segment that exceeds its query's threshold."""
        bounds = np.maximum(queries * term_max, queries * term_min)
        n_zero_terms = (queries == 0).sum(axis=1)
        terms = np.argsort(np.where(queries == 0, -1, bounds), axis=1)
        weights = np.take_along_axis(queries, terms, axis=1)
        all_queries = np.arange(len(queries))
        # Upper bound on the total score contribution of each query's n lowest-bound terms.
        cum_bounds = np.insert(
            np.take_along_axis(bounds, terms, axis=1).cumsum(axis=1), 0, 0, axis=1
        )
        n_pending = np.maximum(
            (cum_bounds[:, 1:] <= threshold[:, None] // _THRESHOLD_DIVISOR).sum(axis=1),
            n_zero_terms,
        )

        partial_scores = np.zeros((len(queries), postings.shape[1]), postings.dtype)
        for query in np.flatnonzero(n_pending < len(postings)):
            essential_postings = postings[terms[query, n_pending[query] :]]
            partial_scores[query] = (
                weights[query, n_pending[query] :] @ essential_postings
            )
            self.postings_read += essential_postings.size
        query, row = np.nonzero(
            partial_scores > (threshold - cum_bounds[all_queries, n_pending])[:, None]
        )
        score = partial_scores[query, row]
        while len(probe_idx := np.flatnonzero((n_pending > n_zero_terms)[query])):
            n_pending = np.maximum(n_pending - 1, n_zero_terms)
            next_term = query[probe_idx], n_pending[query[probe_idx]]
            score[probe_idx] += (
                weights[next_term] * postings[terms[next_term], row[probe_idx]]
            )
            self.postings_read += len(probe_idx)
            competitive = np.flatnonzero(
                score > (threshold - cum_bounds[all_queries, n_pending])[query]
            )
            query = query[competitive]
            row = row[competitive]
            score = score[competitive]
        return query, row, score
