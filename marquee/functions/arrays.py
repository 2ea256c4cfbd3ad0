"""Conversions between Arrow columns and NumPy arrays."""

from collections.abc import Iterable
from io import BytesIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert an Arrow list column to a matrix with one row per list."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), dim)


def to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given sizes."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list column with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def explode_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Explode a list column into row indices and values, treating null lists as empty."""
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
    return np.repeat(np.arange(len(lists)), sizes), pc.list_flatten(lists).to_numpy()


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize arrays into one binary value to avoid per-element overhead in Spark."""
    buffer = BytesIO()
    for array in arrays:
        np.save(buffer, array)
    return buffer.getvalue()


def to_packed_column(rows: Iterable[Iterable[np.ndarray]]) -> pa.BinaryArray:
    """Build a binary column of each row's arrays in `pack_arrays` format, without extra copies."""
    buffer, row_offsets = BytesIO(), [0]
    for arrays in rows:
        for array in arrays:
            np.save(buffer, array)
        row_offsets.append(buffer.tell())
    offsets = pa.array(row_offsets, pa.int32()).buffers()[1]
    data = pa.py_buffer(buffer.getvalue())
    return pa.Array.from_buffers(
        pa.binary(), len(row_offsets) - 1, [None, offsets, data]
    )


def unpack(value: pa.BinaryScalar) -> list[np.ndarray]:
    """Deserialize the arrays written by `pack_arrays`."""
    buffer = pa.BufferReader(value.as_buffer())
    arrays = []
    while buffer.tell() < buffer.size():
        arrays.append(np.load(buffer))
    return arrays
