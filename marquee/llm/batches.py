"""Helpers for processing Arrow text batches as flat NumPy arrays, in chunks of a few megabytes."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from marquee.llm.documents import text_bytes

# A task's memory usage scales with this size or with its longest text, whichever is larger.
CHUNK_BYTES = 2 << 20

Batches = Iterator[pa.RecordBatch]

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about one chunk, unless the session already sets a batch size.

    With Spark's 64 MB default, every task holds several copies of a batch in the JVM and Python.
    The setting must stay in place because it is read at execution time. It does not affect results.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        # Leave headroom, since a batch includes the row that pushes it over the limit.
        spark.conf.set(_BATCH_BYTES_CONF, CHUNK_BYTES * 7 // 8)


def map_texts(
    func: Callable[[pa.Array], pa.Array], text: Column | str, return_type: str
) -> Column:
    """Apply `func` to text chunks in an Arrow UDF, passing texts as bytes and nulls as empty."""
    configure_arrow_batch_size(SparkSession.active())

    @arrow_udf(return_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[rows]) for rows in chunk_texts(texts)])

    return apply_in_chunks(text_bytes(text))


def chunk_texts(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices of about `CHUNK_BYTES` each, without splitting any text."""
    return chunk_by_size(pc.binary_length(texts).to_numpy(), CHUNK_BYTES)


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices with a total size of at most `limit`. Oversized rows get their own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def batch_by_size[T](
    items: Iterable[T], size: Callable[[T], int], limit: int
) -> Iterator[list[T]]:
    """Group a stream of items into size-limited batches, like `chunk_by_size`."""
    batch, total_size = [], 0
    for item in items:
        if batch and total_size + size(item) > limit:
            yield batch
            batch, total_size = [], 0
        batch.append(item)
        total_size += size(item)
    if batch:
        yield batch


def iter_rows(batches: Batches) -> Iterator[tuple]:
    """Yield rows as Python tuples, converting one small slice at a time."""
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, 256).columns)
            )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split bytes at the given offsets into a binary array; the inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand `[start, stop)` ranges into parallel arrays of range indices and values."""
    sizes = stops - starts
    range_idx = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts - sizes_to_offsets(sizes)[:-1])[range_idx],
    )
