"""Distributed vector search over shards, each indexed by one task.

Vectors are hash-partitioned by id, so duplicate vectors do not cause skew. Each query searches one
shard first, then the remaining shards in rounds. Its current kth-best cost is passed to the next
round as a pruning bound. Queries start from different shards, which balances the load in every
round. A task holds one shard and one block of queries in memory at a time, and only one round's
shuffle data is kept on disk.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from math import ceil
from operator import itemgetter
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from marquee.functions.arrays import to_matrix
from marquee.llm.batches import Batches
from marquee.llm.best import TopKCandidates
from marquee.llm.steps import run_steps
from marquee.operators.ordering import top_per_group
from marquee.session import create_empty_df, get_parallelism
from marquee.sources.scratch import materialize

# Shard size limits. The minimum avoids creating tiny shards just to increase parallelism.
MAX_SHARD_ROWS = 65_536
MAX_SHARD_COMPONENTS = 4 << 20
MIN_SHARD_ROWS = 512

QUERY_BLOCK_ROWS = 512

# Each round replicates queries to match the vector count, with this minimum fan-out per query.
MIN_WAVE_SHARDS = 16

_NO_LIMIT = {"double": np.inf, "long": np.iinfo(np.int64).max}


class VectorIndex(Protocol):
    """Search index over the rows of a matrix."""

    def search(self, queries: np.ndarray, top_k: TopKCandidates) -> None:
        """Submit each query's candidate row indices to `top_k`."""


def filter_finite_vectors(df: DataFrame) -> DataFrame:
    """Return `id` and `vector` (doubles) for rows with an id and a non-empty, finite vector."""
    vectors = df.select(
        col("vec_id").cast("long").alias("id"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda x: F.abs(x) < float("inf"))
    return vectors.filter(isnotnull("id") & (size("vector") > 0) & is_finite)


@dataclass(frozen=True)
class ShardSearch:
    """Per-shard search for the `k` lowest-cost vectors. `cost_type` is the cost's SQL type."""

    build_index: Callable[[np.ndarray], VectorIndex]
    k: int
    cost_type: str

    def answer_all(self, batches: Batches) -> Batches:
        """For each vector dimension, index the shard's vectors and run the matching queries."""
        indexed_length = None
        for (length, is_query), group in groupby(
            _split_batches(batches), itemgetter(0)
        ):
            chunks = map(itemgetter(1), group)
            if not is_query:
                shard_table = pa.Table.from_batches(chunks)
                ids = shard_table["id"].to_numpy()
                indexed_length = length
                index = self.build_index(to_matrix(shard_table["vector"], length))
            elif length == indexed_length:
                for chunk in chunks:
                    for start in range(0, len(chunk), QUERY_BLOCK_ROWS):
                        yield self._answer(
                            chunk.slice(start, QUERY_BLOCK_ROWS), index, ids, length
                        )

    def _answer(
        self, queries: pa.RecordBatch, index: VectorIndex, ids: np.ndarray, length: int
    ) -> pa.RecordBatch:
        query_ids = queries["id"].to_numpy()
        pos = np.minimum(np.searchsorted(ids, query_ids), len(ids) - 1)
        limits = queries["limit"].fill_null(_NO_LIMIT[self.cost_type]).to_numpy()
        top_k = TopKCandidates(
            self.k, limits, own=np.where(ids[pos] == query_ids, pos, -1)
        )
        index.search(to_matrix(queries["vector"], length), top_k)
        rows, matches, costs = top_k.entries()
        return pa.record_batch(
            {"query_id": query_ids[rows], "vec_id": ids[matches], "cost": costs}
        )


def search_shards(
    vectors: DataFrame, queries: DataFrame, search: ShardSearch
) -> DataFrame:
    """Return each query's top-k matches as `query_id`, `rank`, `vec_id` and `cost`.

    Both inputs need `id` and `vector` columns.
    """
    if search.k < 1:
        raise ValueError("k must be at least 1")
    return run_steps(
        vectors.sparkSession, lambda: _search_in_rounds(vectors, queries, search)
    )


def plan_search_rounds(
    shards: int, vectors: int, queries: int
) -> list[tuple[int, int]]:
    """Return each round's (start, stop) shard offsets, relative to a query's initial shard."""
    fan_out = max(MIN_WAVE_SHARDS, vectors // max(queries, 1))
    return list(pairwise([0, *range(1, shards, fan_out), shards]))


def _search_in_rounds(
    vectors: DataFrame, queries: DataFrame, search: ShardSearch
) -> DataFrame:
    spark = vectors.sparkSession
    vectors = materialize(_deduplicate_by_id(vectors))
    queries = materialize(_deduplicate_by_id(queries))
    num_rows, components = vectors.agg(
        count("*"), zeroifnull(F.sum(size("vector")))
    ).first()
    shards = _shard_count(num_rows, components, get_parallelism(spark))

    top_k = create_empty_df(
        spark, f"query_id long, vec_id long, cost {search.cost_type}, rank int"
    )
    for start, stop in plan_search_rounds(shards, num_rows, queries.count()):
        limits = top_k.filter(col("rank") == search.k).selectExpr(
            "query_id AS id", "cost AS limit"
        )
        shard_offsets = explode(sequence(lit(start), lit(stop - 1)))
        probes = queries.join(limits, "id", "left").withColumn("step", shard_offsets)
        candidates = top_k.drop("rank").unionByName(
            _visit(vectors, probes, shards, search)
        )
        top_k = materialize(
            top_per_group(candidates, ["query_id"], ["cost", "vec_id"], search.k)
        )
    return top_k.select("query_id", "rank", "vec_id", "cost")


def _visit(
    vectors: DataFrame, probes: DataFrame, shards: int, search: ShardSearch
) -> DataFrame:
    """For each probe, search the shard at offset `step` for matches within its cost `limit`."""
    shard_id = (pmod(xxhash64("id"), lit(shards)) + col("step")) % shards
    return (
        vectors.withColumns({"step": lit(0), "asks": lit(0)})
        .unionByName(probes.withColumn("asks", lit(1)), allowMissingColumns=True)
        .repartitionById(shards, shard_id.cast("int"))
        .withColumn("length", size("vector"))
        .sortWithinPartitions("length", "asks", "id")
        .mapInArrow(
            search.answer_all, f"query_id long, vec_id long, cost {search.cost_type}"
        )
    )


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy("id").agg(F.min("vector").alias("vector"))


def _shard_count(num_rows: int, components: int, parallelism: int) -> int:
    target = min(parallelism, ceil(num_rows / MIN_SHARD_ROWS))
    return max(
        1,
        target,
        ceil(num_rows / MAX_SHARD_ROWS),
        ceil(components / MAX_SHARD_COMPONENTS),
    )


def _split_batches(
    batches: Batches,
) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    """Split batches wherever the vector dimension or row type (indexed vector or query) changes."""
    for batch in batches:
        group_keys = batch["length"].to_numpy() * 2 + batch["asks"].to_numpy()
        for start, stop in pairwise(
            np.flatnonzero(np.diff(group_keys, prepend=-1, append=-1))
        ):
            yield divmod(int(group_keys[start]), 2), batch[start:stop]
