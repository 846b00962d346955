"""NumPy and Arrow helpers that run on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from panelwright.session import register_module_by_value

register_module_by_value(__name__)


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive ``(start, stop)`` ranges of total size at most ``limit``. Larger items get their own range."""
    cumulative_sizes = np.concatenate([[0], np.cumsum(sizes)])
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_sizes, cumulative_sizes[start] + limit, "right"
                )
            )
            - 1,
        )
        yield start, stop
        start = stop


def limit_batch_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Slice batches to at most ``max_bytes`` of a string or binary column. Larger rows get their own batch."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, stop in split_by_size(sizes, max_bytes):
            yield batch.slice(start, stop - start)
    pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    shifts = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return shifts + np.arange(len(shifts))


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    bounds = np.flatnonzero(is_boundary)
    return bounds[:-1], bounds[1:] - bounds[:-1]


def groups(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct label and the indices where it occurs, in ascending order."""
    order = np.argsort(
        labels.astype(np.min_scalar_type(labels.max(initial=0))), kind="stable"
    )
    for start, length in zip(*find_runs(labels[order]), strict=True):
        yield int(labels[order[start]]), order[start : start + length]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash each 64-bit integer to an unsigned 64-bit value with the SplitMix64 finalizer."""
    mixed = values.view(np.uint64)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets of its values."""
    values = values.cast(pa.large_binary())
    offsets = np.frombuffer(values.buffers()[1], np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(values.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Group consecutive values into an Arrow list array with the given list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on whitespace and return the flattened words and the word count of each text."""
    word_lists = pc.utf8_split_whitespace(texts)
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    return words.filter(is_word), np.diff(
        lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()]
    )


def pack_integers(values: np.ndarray) -> bytes:
    """Compress integers for a shuffle: split them into byte planes, drop unused high planes and apply Zstandard."""
    width = (
        8
        if values.min(initial=0) < 0
        else max((int(values.max(initial=0)).bit_length() + 7) // 8, 1)
    )
    planes = [(values >> 8 * byte).astype(np.uint8) for byte in range(width)]
    return bytes([width]) + zstandard.compress(np.concatenate(planes), 1)


def unpack(packed: bytes) -> np.ndarray:
    """Decompress the output of :func:`pack_integers` to 64-bit integers."""
    *low_planes, high_plane = np.frombuffer(
        zstandard.decompress(packed[1:]), np.uint8
    ).reshape(packed[0], -1)
    values = high_plane.astype(np.int64)
    for plane in reversed(low_planes):
        values <<= 8
        values |= plane
    return values
