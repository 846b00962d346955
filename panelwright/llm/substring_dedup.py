"""Exact substring deduplication using suffix arrays over shards of the corpus.

A *window* is a byte string of the minimum match length. Its *anchor* is the position inside it with the smallest hash
(its minimizer), so equal windows have equal anchors. Each text is split into overlapping *segments*, each a run of
windows sharing one anchor, and segments are assigned to a *bucket* by hashing the bytes at their anchor. All
occurrences of a window therefore land in the same bucket.

Single-segment buckets contain no duplicates and are dropped, and identical segments are deduplicated before any text
is shuffled. The distinct segments of a bucket are suffix-sorted, which makes equal windows adjacent. Oversized buckets
are split on a longer substring that equal windows must share, so task input size does not grow with the corpus.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    sequence,
    struct,
    substring,
    transform,
    xxhash64,
)

from panelwright.functions.columns import bind_once
from panelwright.llm.arrays import (
    to_binary_array,
    limit_batch_bytes,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    split_by_size,
)
from panelwright.llm.suffix_array import build_suffix_arrays
from panelwright.llm.tables import materialize_lookup_table, store, select_texts
from panelwright.operators.partitioning import partition_for_compute
from panelwright.session import register_module_by_value

register_module_by_value(__name__)

_BLOCK_BYTES = 2 << 20
_SCAN_BYTES = 1 << 16
_SORT_BYTES = 2 << 20

# Fraction of a window's positions that are anchor candidates. The remaining length sets the size of the bucket key.
_ANCHOR_FRACTION = 0.64
_SPLIT_FANOUT = 8

# A segment covers the byte range [start, end). ``start``, ``end`` and ``anchor`` are offsets within its document.
_SEGMENT_SCHEMA = (
    "bucket long, content long, doc_id long, start int, end int, anchor int"
)
_SPAN_COLUMNS = ("doc_id", "start", "end")


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 100, bucket_pieces: int = 16
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by start offset. Substrings are matched on the original UTF-8 input,
    may overlap, and never cross document boundaries. Returns one row per input row with ``doc_id``, ``n_bytes``, the
    merged ``removed`` spans as ``(start, end)`` and the ``kept`` bytes, which may be cut inside a multi-byte character.
    Duplicate rows count as one document and get identical results. Rows with a null id are excluded from matching and
    keep their full text. ``bucket_pieces`` limits how many segments are sorted together and does not affect the result.
    """
    if min_bytes < 1:
        raise ValueError("A repeat must be at least one byte long.")
    corpus = select_texts(docs).select(
        "doc_id", col("text").cast("binary").alias("data")
    )
    anchor_range = math.ceil(_ANCHOR_FRACTION * min_bytes)
    segments = corpus.where("doc_id IS NOT NULL").mapInArrow(
        lambda batches: _split_into_segments(batches, min_bytes, anchor_range),
        _SEGMENT_SCHEMA,
    )
    candidate_buckets = store(
        segments.groupBy("bucket").count().where("count > 1").select("bucket"),
        "shared-buckets",
    )
    segments = store(
        segments.join(candidate_buckets.hint("shuffle_hash"), "bucket", "left_semi"),
        "pieces",
    )

    distinct_segments, duplicate_spans = _deduplicate_segments(segments)
    distinct_segments = store(_with_segment_bytes(distinct_segments, corpus), "pieces")
    span_dfs, sortable_dfs = [duplicate_spans], []
    while (
        anchor_range > 1
        and not (
            oversized := distinct_segments.where(col("rivals") > bucket_pieces)
        ).isEmpty()
    ):
        sortable_dfs.append(distinct_segments.where(col("rivals") <= bucket_pieces))
        anchor_range = math.ceil(anchor_range / _SPLIT_FANOUT)
        distinct_segments, duplicate_spans = _deduplicate_segments(
            _split_buckets(oversized, min_bytes, anchor_range)
        )
        span_dfs.append(duplicate_spans)
    candidate_segments = functools.reduce(
        DataFrame.unionByName, sortable_dfs, distinct_segments
    )

    buckets = partition_for_compute(candidate_segments, "bucket").groupBy("bucket")
    buckets = buckets.agg(
        collect_list(struct("doc_id", "start", "data")).alias("pieces")
    ).select("pieces")
    matched_spans = buckets.mapInArrow(
        lambda batches: _search_buckets(batches, min_bytes),
        "doc_id long, start int, end int",
    )
    spans = functools.reduce(
        DataFrame.union, span_dfs, store(matched_spans, "repeats")
    ).groupBy("doc_id")
    spans = spans.agg(collect_list(struct("start", "end")).alias("spans"))
    return corpus.join(spans.hint("shuffle_hash"), "doc_id", "left").mapInArrow(
        _remove_spans,
        "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary",
    )


def _find_anchor_runs(
    data: np.ndarray, window_size: int, anchor_range: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and anchor of each run of windows sharing an anchor. Hash ties go to the leftmost position."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.ndarray(len(data), "<u8", padded, strides=(1,))
    word_mask = np.uint64(256 ** min(8, window_size - anchor_range + 1) - 1)
    starts, anchors = [], []
    for chunk_start in range(0, len(data) - window_size + 1, _SCAN_BYTES):
        hashes = (
            words[chunk_start : chunk_start + _SCAN_BYTES + anchor_range - 1]
            & word_mask
        ) * np.uint64(0x9E3779B97F4A7C15)
        rolling_min = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
        covered = 1
        while step := min(covered, anchor_range - covered):
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            covered = covered + step
        run_starts, _ = find_runs(rolling_min)
        starts.append(chunk_start + run_starts)
        anchors.append(
            chunk_start + (rolling_min[run_starts] & 0xFFFFFFFF).view(np.int64)
        )
    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors)
    run_starts, _ = find_runs(anchors)
    return starts[run_starts], anchors[run_starts]


def _split_into_segments(
    batches: Iterator[pa.RecordBatch], window_size: int, anchor_range: int
) -> Iterator[pa.RecordBatch]:
    for batch in limit_batch_bytes(batches, "data", _BLOCK_BYTES):
        data, offsets = flatten_bytes(batch["data"])
        if len(data) < window_size:
            continue
        run_starts, anchors = _find_anchor_runs(data, window_size, anchor_range)
        boundaries = np.sort(
            np.concatenate(
                [run_starts, offsets, np.maximum(offsets - window_size + 1, 0)]
            )
        )
        boundaries = boundaries[find_runs(boundaries)[0]]
        row_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        fits_in_doc = boundaries[:-1] + window_size <= offsets[row_indices + 1]
        row_indices = row_indices[fits_in_doc]
        starts = boundaries[:-1][fits_in_doc]
        ends = boundaries[1:][fits_in_doc] + window_size - 1
        anchors = anchors[np.searchsorted(run_starts, starts, "right") - 1]
        yield pa.record_batch(
            {
                "bucket": _hash_slices(
                    data, anchors, anchors + window_size - anchor_range + 1
                ),
                "content": _hash_slices(data, starts, ends),
                "doc_id": batch["doc_id"].take(row_indices),
                "start": (starts - offsets[row_indices]).astype(np.int32),
                "end": (ends - offsets[row_indices]).astype(np.int32),
                "anchor": (anchors - offsets[row_indices]).astype(np.int32),
            }
        )


def _hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    slices = map(data.tobytes().__getitem__, map(slice, starts.tolist(), ends.tolist()))
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, slices), np.uint64, len(starts)
    ).view(np.int64)


def _deduplicate_segments(segments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the first occurrence of each distinct segment, and the spans of all later occurrences.

    First occurrences are kept only for buckets with more than one distinct segment; ``rivals`` holds that count.
    """
    dedup_keys = ["bucket", "content"]
    occurrence = struct(
        *_SPAN_COLUMNS,
        *[
            name
            for name in segments.columns
            if name not in (*dedup_keys, *_SPAN_COLUMNS)
        ],
    )
    first_occurrences = segments.groupBy(*dedup_keys).agg(
        F.min(occurrence).alias("first"), count("*").alias("copies")
    )
    first_occurrences = store(
        first_occurrences.select(*dedup_keys, "first.*", "copies"), "distinct-pieces"
    )
    originals = first_occurrences.where("copies > 1").select(
        *dedup_keys, struct(*_SPAN_COLUMNS).alias("original")
    )
    duplicate_spans = (
        segments.join(originals, dedup_keys)
        .where(struct(*_SPAN_COLUMNS) != col("original"))
        .select(*_SPAN_COLUMNS)
    )
    bucket_counts = materialize_lookup_table(
        first_occurrences.groupBy("bucket")
        .agg(count("*").alias("rivals"))
        .where("rivals > 1"),
        "rivals",
    )
    return first_occurrences.drop("content", "copies").join(
        bucket_counts, "bucket"
    ), store(duplicate_spans, "repeats")


def _with_segment_bytes(segments: DataFrame, corpus: DataFrame) -> DataFrame:
    """Add each segment's bytes as ``data``. Segments are grouped by document so each document is joined only once."""

    def slice_segments(data: Column) -> Column:
        def attach_bytes(segment: Column) -> Column:
            return segment.withField(
                "data",
                substring(
                    data, segment["start"] + 1, segment["end"] - segment["start"]
                ),
            )

        return transform("pieces", attach_bytes)

    segments_by_doc = segments.groupBy("doc_id").agg(
        collect_list(struct(*segments.drop("doc_id").columns)).alias("pieces")
    )
    return corpus.join(segments_by_doc.hint("shuffle_hash"), "doc_id").select(
        "doc_id", inline(bind_once(col("data"), slice_segments))
    )


def _split_buckets(
    segments: DataFrame, window_size: int, anchor_range: int
) -> DataFrame:
    """Split segments into bands of ``anchor_range`` anchor offsets, bucketed by band and the bytes its windows share."""
    anchor = col("anchor")
    start = col("start")
    end = col("end")
    bands = sequence(
        ((anchor - end + window_size) / anchor_range).cast("int"),
        ((anchor - start) / anchor_range).cast("int"),
    )
    last_start = anchor - col("band") * anchor_range
    new_start = greatest(start, last_start - anchor_range + 1)
    new_end = least(end, last_start + window_size)
    data = substring("data", new_start - start + 1, new_end - new_start)
    return segments.withColumn("band", explode(bands)).select(
        xxhash64(
            "band",
            substring("data", last_start - start + 1, window_size - anchor_range + 1),
        ).alias("bucket"),
        xxhash64(data).alias("content"),
        "doc_id",
        new_start.alias("start"),
        new_end.alias("end"),
        "anchor",
        data.alias("data"),
    )


def _search_buckets(
    batches: Iterator[pa.RecordBatch], window_size: int
) -> Iterator[pa.RecordBatch]:
    """Pack whole buckets into equal-width lanes and search for duplicates, a bounded number of lanes at a time."""
    for batch in batches:
        buckets = batch["pieces"]
        segment_offsets = lengths_to_offsets(
            pc.binary_length(buckets.flatten().field("data")).to_numpy()
        )
        bucket_sizes = np.diff(
            segment_offsets[lengths_to_offsets(buckets.value_lengths().to_numpy())]
        )
        lane_width = bucket_sizes.max(initial=1)
        lanes = np.array(list(split_by_size(bucket_sizes, lane_width)))
        for lane_start, lane_stop in split_by_size(
            np.full(len(lanes), lane_width), _SORT_BYTES
        ):
            start = lanes[lane_start, 0]
            stop = lanes[lane_stop - 1, 1]
            lane_sizes = np.add.reduceat(
                bucket_sizes[:stop], lanes[lane_start:lane_stop, 0]
            )
            yield _find_duplicate_windows(
                buckets[start:stop].flatten(), lane_sizes, window_size
            )


def _find_duplicate_windows(
    segments: pa.StructArray, lane_sizes: np.ndarray, window_size: int
) -> pa.RecordBatch:
    """Return the spans of all but the earliest window in each run of equal windows in the suffix array."""
    data, offsets = flatten_bytes(segments.field("data"))
    doc_ids = segments.field("doc_id").to_numpy()
    starts = segments.field("start").to_numpy()
    lane_width = lane_sizes.max()
    lane_offsets = np.arange(len(lane_sizes)) * lane_width
    text = np.zeros(len(lane_offsets) * lane_width, np.uint8)
    positions = concat_ranges(lane_offsets, lane_sizes)
    text[positions] = data

    # Assign window ids in corpus order.
    corpus_order = np.lexsort([starts, doc_ids])
    window_counts = (np.diff(offsets) - window_size + 1)[corpus_order]
    window_docs = np.repeat(doc_ids[corpus_order], window_counts)
    window_starts = concat_ranges(starts[corpus_order], window_counts)
    window_id_by_position = np.full(len(text), -1, np.int32)
    window_id_by_position[
        concat_ranges(positions[offsets[corpus_order]], window_counts)
    ] = np.arange(len(window_docs))

    suffixes = (
        build_suffix_arrays(text.reshape(-1, lane_width)) + lane_offsets[:, None]
    ).ravel()
    suffixes = suffixes[window_id_by_position[suffixes] >= 0]
    windows = np.ndarray(
        len(text) - window_size + 1, f"S{window_size}", text, strides=(1,)
    )
    run_starts, run_lengths = find_runs(windows[suffixes])
    window_ids = window_id_by_position[suffixes]
    earliest_ids = np.repeat(np.minimum.reduceat(window_ids, run_starts), run_lengths)
    is_duplicate = (window_docs[window_ids] != window_docs[earliest_ids]) | (
        window_starts[window_ids] != window_starts[earliest_ids]
    )

    duplicate_ids = np.sort(window_ids[is_duplicate])
    run_starts, run_lengths = find_runs(
        window_docs[duplicate_ids],
        window_starts[duplicate_ids] - np.arange(len(duplicate_ids)),
    )
    span_starts = window_starts[duplicate_ids[run_starts]].astype(np.int32)
    span_ends = (span_starts + run_lengths + window_size - 1).astype(np.int32)
    return pa.record_batch(
        [window_docs[duplicate_ids[run_starts]], span_starts, span_ends],
        list(_SPAN_COLUMNS),
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each document's adjacent or overlapping spans and remove them from its bytes."""
    for batch in limit_batch_bytes(batches, "data", _BLOCK_BYTES):
        data, offsets = flatten_bytes(batch["data"])
        spans = batch["spans"].flatten()
        row_indices = np.repeat(
            np.arange(len(batch)),
            batch["spans"].value_lengths().fill_null(0).to_numpy(),
        )
        # Starts and ends can be sorted independently: a merged span ends once as many spans have ended as started.
        starts, ends = (
            np.sort(offsets[row_indices] + spans.field(name).to_numpy())
            for name in ("start", "end")
        )
        is_boundary = np.ones(len(row_indices) + 1, bool)
        is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (
            row_indices[1:] != row_indices[:-1]
        )
        row_indices, starts, ends = (
            row_indices[is_boundary[:-1]],
            starts[is_boundary[:-1]],
            ends[is_boundary[1:]],
        )

        interval_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
        )
        kept_bytes = data[
            np.repeat(np.arange(len(interval_lengths)) % 2 == 0, interval_lengths)
        ]
        span_counts = np.bincount(row_indices, minlength=len(batch))
        removed_spans = pa.StructArray.from_arrays(
            [starts - offsets[row_indices], ends - offsets[row_indices]],
            ["start", "end"],
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "removed": to_list_array(removed_spans, span_counts),
                "kept": to_binary_array(
                    kept_bytes,
                    offsets
                    - lengths_to_offsets(ends - starts)[
                        lengths_to_offsets(span_counts)
                    ],
                ),
            }
        )
