"""Sum one large array per task using tree aggregation, which bounds the fan-in of each step."""

from collections.abc import Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

# Arrays are summed on the executors until at most this many elements remain to be collected.
MAX_FETCHED_ELEMENTS = 262_144

# Each task adds at most `FAN_IN` partial sums of one chunk (64 MB in total).
ELEMENTS_PER_PIECE = 65_536
FAN_IN = 128

PIECES = "part INT, pieces ARRAY<BINARY>"


def split_array(values: np.ndarray) -> list[bytes]:
    """Split an array into serialized chunks for the `pieces` column."""
    offsets = range(0, len(values), ELEMENTS_PER_PIECE)
    return [
        values[offset : offset + ELEMENTS_PER_PIECE].tobytes() for offset in offsets
    ]


def sum_partition_arrays(arrays: DataFrame, parts: int, size: int) -> np.ndarray:
    """Sum arrays of length `size` element-wise, given at most one per `part` in `range(parts)`."""
    chunks = arrays.selectExpr("part", "posexplode(pieces) AS (piece, sums)")
    num_chunks = ceil(size / ELEMENTS_PER_PIECE)
    while parts > 1 and parts * size > MAX_FETCHED_ELEMENTS:
        parts = ceil(parts / FAN_IN)
        chunks = _gathered(chunks, parts, num_chunks).mapInArrow(
            _sum_batches, chunks.schema
        )
    collected = chunks.toArrow()
    partial_sums = (
        collected.filter(collected["piece"].to_numpy() == i) for i in range(num_chunks)
    )
    return np.concatenate([_sum_buffers(rows["sums"]) for rows in partial_sums])


def _gathered(pieces: DataFrame, parts: int, count: int) -> DataFrame:
    """Merge adjacent parts into `parts` groups, with one partition per group and chunk."""
    merged = pieces.withColumn("part", expr(f"int(part DIV {FAN_IN})"))
    return merged.repartitionById(parts * count, col("part") * count + col("piece"))


def _sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if all_batches := list(batches):
        total = sum(_sum_buffers(batch["sums"]) for batch in all_batches)
        yield all_batches[0][:1].drop_columns("sums").append_column(
            "sums", [total.tobytes()]
        )


def _sum_buffers(buffers: Iterable[pa.Scalar]) -> np.ndarray:
    return sum(np.frombuffer(buffer.as_buffer()) for buffer in buffers)
