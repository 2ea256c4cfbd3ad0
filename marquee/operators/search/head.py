"""Top-N search that starts with the head of the catalog: the movies with the largest vectors.

A dot product is bounded by the sum of the query's elements times the movie's *peak* (its maximum
element). Most queries are therefore resolved within the head, which is capped in size and
broadcast. Only queries whose top N could still include a tail movie fall through to the sharded
tail, which is built lazily.
"""

from collections.abc import Iterator
from contextvars import copy_context
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    collect_list,
    expr,
    floor,
    greatest,
    lit,
    log2,
)

from marquee.functions.best_products import MOVIE_BLOCK_SIZE, BOUND_TOLERANCE
from marquee.operators.joins import prefilter_by_keys
from marquee.operators.search.lists import (
    TOP_N_SCHEMA,
    QUERY_COLUMNS,
    entries,
    match,
    movies_to_numpy,
    with_score_threshold,
)
from marquee.operators.search.shards import Shards, with_geometry
from marquee.session import create_empty_df
from marquee.sources.scratch import materialize

# Maximum number of movie vectors to broadcast.
HEAD_SIZE = 16_384


class _HeadBoundary(NamedTuple):
    """The `in_head` predicate and tail bounds: tail movies have ID > `low_id`, peak <= `peak`."""

    in_head: Column
    low_id: int
    peak: float


class MovieSearch:
    """Top-N search over `count` non-negative movie vectors of dimension `length`."""

    def __init__(
        self, movies: DataFrame, length: int, count: int, head_size: int | None = None
    ):
        self._movies = movies
        self._length = length
        self._count = count
        head_size = min(head_size or HEAD_SIZE, HEAD_SIZE)
        self._edge = (
            _find_head_boundary(self._movies, head_size) if count > head_size else None
        )
        self._head = (
            self._movies.filter(self._edge.in_head) if self._edge else self._movies
        )
        if count:
            vectors = movies_to_numpy(self._head.toArrow(), length)
            self._head_vectors = movies.sparkSession.sparkContext.broadcast(vectors)
        self._shards: Shards | None = None
        self._context = copy_context()

    def best(self, queries: DataFrame, excluded: DataFrame) -> DataFrame:
        """Return each query's top-N entries, read from a materialized table.

        `excluded` holds distinct (`owner`, `movie_id`) pairs to omit from the results.
        """
        if not self._count:
            return entries(create_empty_df(queries.sparkSession, TOP_N_SCHEMA))
        top_n = self._search_head(
            queries.select(*QUERY_COLUMNS).filter("n > 0"), excluded
        )
        if self._edge is None:
            return entries(materialize(top_n.drop("features")))

        flagged = with_score_threshold(top_n).select(
            *top_n.columns, self._is_exact().alias("is_exact")
        )
        top_n = materialize(
            flagged.withColumn("features", expr("if(is_exact, NULL, features)"))
        )
        unresolved = top_n.filter("NOT is_exact").drop("is_exact")
        if unresolved.isEmpty():
            return entries(top_n)
        refined = self._tail().improve(unresolved, excluded)
        return entries(top_n.filter("is_exact")).unionByName(refined)

    def _tail(self) -> Shards:
        """Return the tail shards, materialized once in the scratch space active at construction."""
        if self._shards is None:
            tail_movies = with_geometry(
                self._movies.filter(~self._edge.in_head), self._length
            )
            self._shards = self._context.run(
                Shards, tail_movies, self._length, self._count
            )
        return self._shards

    def _search_head(self, queries: DataFrame, excluded: DataFrame) -> DataFrame:
        head_vectors = self._head_vectors

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return match(batches, *head_vectors.value)

        head_ids = broadcast(self._head.select("movie_id"))
        # Each owner has at most one row per head movie, and map-side aggregation would not help.
        seen = (
            prefilter_by_keys(excluded, queries, ["owner"])
            .join(head_ids, "movie_id", "left_semi")
            .repartition("owner")
            .groupBy("owner")
            .agg(collect_list("movie_id").alias("seen"))
        )
        return (
            queries.repartition("owner")
            .join(seen, "owner", "left")
            .mapInArrow(search, TOP_N_SCHEMA)
        )

    def _is_exact(self) -> Column:
        """Check that no tail movie can beat the score threshold, or tie it with a lower ID."""
        l1_norm = sum(col("features")[i] for i in range(self._length))
        upper_bound = l1_norm * (self._edge.peak * (1 + BOUND_TOLERANCE))
        wins_ties = col("floor_id") <= self._edge.low_id
        return (col("floor") > upper_bound) | (
            (col("floor") == upper_bound) & wins_ties
        )


def _find_head_boundary(movies: DataFrame, head_size: int) -> _HeadBoundary:
    """Select at most `head_size` movies, using a histogram of peaks to avoid a full sort.

    Ties are broken by lowest ID, so the head also includes the lowest IDs of the first bucket that
    does not fit, which may hold many duplicate vectors, and the lowest IDs overall, which fill
    results whose scores are zero.
    """
    num_tie_breakers = min(MOVIE_BLOCK_SIZE, head_size // 4)

    def get_id_cutoff(df: DataFrame) -> int:
        return (
            df.select("movie_id")
            .orderBy("movie_id")
            .take(num_tie_breakers)[-1]
            .movie_id
        )

    peak = array_max("features")
    # Sixteen buckets per power of two give about 33,000 buckets over the full range of a double.
    bucket = floor(16 * log2(greatest(peak, lit(1e-300))))
    histogram = movies.groupBy(bucket).agg(F.max(peak), F.count("*")).collect()
    buckets, max_peaks, counts = zip(*sorted(histogram, reverse=True))
    boundary_idx = sum(
        total <= head_size - 2 * num_tie_breakers for total in accumulate(counts)
    )

    low_id = get_id_cutoff(movies)
    on_boundary = bucket == buckets[boundary_idx]
    in_head = (
        (peak > max_peaks[boundary_idx])
        | (on_boundary & (col("movie_id") <= get_id_cutoff(movies.filter(on_boundary))))
        | (col("movie_id") <= low_id)
    )
    return _HeadBoundary(in_head, low_id, max_peaks[boundary_idx])
