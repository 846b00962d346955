"""Conversions between array or binary columns and NumPy arrays, for use inside Spark tasks."""

from __future__ import annotations

import io

import numpy as np
import pyarrow as pa

from panelwright.session import register_module_by_value

register_module_by_value(__name__)


def as_matrix(arrays: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix with one row per list."""
    combined = (
        arrays.combine_chunks() if isinstance(arrays, pa.ChunkedArray) else arrays
    )
    return combined.flatten().to_numpy().reshape(len(arrays), -1)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array. The inverse of :func:`as_matrix`."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values[indices]`` for indices known to be valid. Bounds checks would cost more than the lookup."""
    return values.take(indices, axis=0, mode="wrap")


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize arrays to one compressed blob, which Spark transfers far more cheaply than one row per element."""
    stream = io.BytesIO()
    for array in arrays:
        np.save(stream, array)
    return stream.tell().to_bytes(8) + pa.Codec("zstd", 1).compress(
        stream.getbuffer(), asbytes=True
    )


def unpack_arrays(packed: bytes) -> list[np.ndarray]:
    """Deserialize the arrays written by :func:`pack_arrays`."""
    uncompressed_size = int.from_bytes(packed[:8])
    arrays = []
    stream = io.BytesIO(
        pa.decompress(memoryview(packed)[8:], uncompressed_size, "zstd", asbytes=True)
    )
    while stream.tell() < uncompressed_size:
        arrays.append(np.load(stream))
    return arrays
