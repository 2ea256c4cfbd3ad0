"""Sharded top-N search for catalogs of any size, routing each query only to candidate shards."""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    negate,
    spark_partition_id,
)

from marquee.functions.arrays import to_list_array, to_matrix, matrix_to_list_array
from marquee.functions.best_products import ScoreBounds
from marquee.functions.geometry import normalize_vectors, bucket_norms, z_order
from marquee.model import MOVIE_VECTORS_SCHEMA
from marquee.operators.joins import prefilter_by_keys, salted_join
from marquee.operators.ordering import first_n_per_group
from marquee.operators.search.lists import (
    TOP_N_SCHEMA,
    QUERY_COLUMNS,
    init_shortlists,
    entries,
    match,
    movies_to_numpy,
    with_score_threshold,
)
from marquee.session import get_parallelism
from marquee.sources.scratch import materialize

# The shard count is capped so the bounds fit in a broadcast. At the cap, shards grow past
# MAX_SHARD_SIZE instead.
MIN_SHARD_SIZE = 1024
MAX_SHARD_SIZE = 32_768
MAX_SHARDS = 32_768

# A shard that receives more queries than this is replicated across several tasks.
QUERIES_PER_TASK = 50_000


def with_geometry(movies: DataFrame, length: int) -> DataFrame:
    """Add `direction`, `norm` and the sort keys `band` (norm bucket) and `place` (Z-order)."""

    def add_geometry(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            directions, norms = normalize_vectors(to_matrix(batch["features"], length))
            new_columns = [
                matrix_to_list_array(directions),
                norms,
                bucket_norms(norms),
                z_order(directions),
            ]
            names = [*batch.column_names, "direction", "norm", "band", "place"]
            yield pa.record_batch([*batch.columns, *new_columns], names)

    geometry_schema = "direction ARRAY<DOUBLE>, norm DOUBLE, band BIGINT, place BIGINT"
    return movies.select("movie_id", "features").mapInArrow(
        add_geometry, f"{MOVIE_VECTORS_SCHEMA}, {geometry_schema}"
    )


class Shards:
    """Search index of up to `count` movies, stored in roughly equal shards of similar vectors.

    `movies` must have the columns added by `with_geometry`. A search may skip a movie that beats
    the last top-N entry by no more than `tolerance`.
    """

    def __init__(
        self, movies: DataFrame, length: int, count: int, tolerance: float = 0.0
    ):
        spark = movies.sparkSession
        target_size = min(
            max(ceil(count / get_parallelism(spark)), MIN_SHARD_SIZE), MAX_SHARD_SIZE
        )
        self._shards = max(1, min(ceil(count / target_size), MAX_SHARDS))
        partitioned = movies.repartitionByRange(
            self._shards, "band", "place", "movie_id"
        )
        self._movies = materialize(
            partitioned.withColumn("shard", spark_partition_id())
        )
        self._length, self._tolerance = length, tolerance
        # Broadcast plain arrays only, because executors unpickle them without this package.
        self._bounds = spark.sparkContext.broadcast(_bounds(self._movies, length))

    def neighbours(self, n: int) -> DataFrame:
        """Return the entries for each movie's top `n` neighbours, excluding the movie itself.

        Searching a movie's own shard first sets a threshold high enough to prune most other shards.
        """
        local_queries = self._movies.selectExpr(
            "movie_id AS owner",
            f"int({n}) AS n",
            "features",
            "array(movie_id) AS seen",
            "shard",
        )
        routed = self._route(self._search(local_queries))
        cross_shard = routed.withColumn("shards", array_remove("shards", col("shard")))
        return self._finish(cross_shard.drop("shard"), excluded=None)

    def improve(self, top_n: DataFrame, excluded: DataFrame) -> DataFrame:
        """Merge candidates from these shards into existing top-N lists and return the entries.

        (`owner`, `movie_id`) pairs in `excluded` are omitted. They are aggregated per shard, so
        even for an owner who has seen every movie, no row holds more than one shard's exclusions.
        """
        return self._finish(self._route(top_n), excluded)

    def _route(self, top_n: DataFrame) -> DataFrame:
        """Add each list's score threshold and the candidate `shards` whose bounds could beat it."""
        bounds = self._bounds
        length = self._length
        tolerance = self._tolerance

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            shard_ids, *bound_arrays = bounds.value
            for batch in batches:
                rows = [np.empty(0, np.int64)]
                shards = [shard_ids[:0]]
                shortlists = init_shortlists(batch, length, tolerance)
                for shard_idx, query_indices in shortlists.promising(
                    ScoreBounds(*bound_arrays)
                ):
                    rows.append(query_indices)
                    shards.append(np.full(len(query_indices), shard_ids[shard_idx]))
                rows = np.concatenate(rows)
                shards = np.concatenate(shards)
                sizes = np.bincount(rows, minlength=len(batch))
                yield batch.append_column(
                    "shards", to_list_array(shards[rows.argsort()], sizes)
                )

        top_n = with_score_threshold(top_n)
        return top_n.mapInArrow(route, f"{top_n.schema.toDDL()}, shards ARRAY<INT>")

    def _finish(self, routed: DataFrame, excluded: DataFrame | None) -> DataFrame:
        """Search each query's candidate `shards` and merge the results into its top-N entries."""
        routed = materialize(routed)
        unresolved = routed.filter("size(shards) > 0")
        [max_n] = unresolved.agg(F.max("n")).first()
        if max_n is None:
            return entries(routed)

        probes = unresolved.select(
            *QUERY_COLUMNS, "floor", "floor_id", explode("shards").alias("shard")
        )
        queries = probes
        seen = array().cast("array<bigint>")
        if excluded is not None:
            queries = probes.join(
                self._seen(excluded, unresolved), ["owner", "shard"], "left"
            )
            seen = coalesce("seen", seen)
        queries = queries.withColumn("seen", seen)
        candidates = entries(unresolved).unionByName(
            entries(self._search(queries, like=probes))
        )
        query_key = ["owner", "n"]
        order = [negate("score"), col("movie_id")]
        merged = first_n_per_group(
            candidates.drop("rank", "best_score"), query_key, order, max_n
        )
        merged = materialize(merged)
        best_scores = merged.filter("rank = 1").selectExpr(
            *query_key, "score AS best_score"
        )
        return entries(routed.filter("size(shards) = 0")).unionByName(
            merged.join(best_scores, query_key)
        )

    def _seen(self, excluded: DataFrame, top_n: DataFrame) -> DataFrame:
        """Aggregate the excluded movies of each owner in `top_n` into a `seen` array per shard."""
        owners = top_n.select("owner")
        exclusions = prefilter_by_keys(excluded, owners, ["owner"])
        exclusions = materialize(salted_join(exclusions, owners, "owner", "left_semi"))
        with_shard = salted_join(
            exclusions, self._movies.select("movie_id", "shard"), "movie_id"
        )
        return with_shard.groupBy("owner", "shard").agg(
            collect_set("movie_id").alias("seen")
        )

    def _search(
        self, shard_queries: DataFrame, like: DataFrame | None = None
    ) -> DataFrame:
        """Return each query's top-N list within its assigned `shard`.

        `like` is a cheaper DataFrame used to count the queries per shard.
        """
        length, tolerance = self._length, self._tolerance

        def search(queries: pa.Table, movies: pa.Table) -> pa.Table:
            results = match(
                queries.to_batches(), *movies_to_numpy(movies, length), tolerance
            )
            return pa.Table.from_batches(results).append_column(
                "shard", queries["shard"]
            )

        # Safe to broadcast: one row per shard, so at most `MAX_SHARDS` rows.
        query_counts = (
            (shard_queries if like is None else like).groupBy("shard").count()
        )
        replica_counts = broadcast(
            query_counts.selectExpr("shard", f"ceil(count / {QUERIES_PER_TASK}) copies")
        )
        num_partitions = max(self._shards, get_parallelism(shard_queries.sparkSession))

        def group_by_replica(df: DataFrame, replica_expr: str) -> GroupedData:
            # Re-alias the columns because the two sides of a cogroup must not share attributes.
            columns = [col(name).alias(name) for name in df.columns]
            with_replica = df.join(replica_counts, "shard").withColumn(
                "copy", expr(replica_expr)
            )
            keyed = with_replica.select(
                *columns, expr(f"int(copy * {self._shards} + shard) AS part")
            )
            return keyed.repartitionById(num_partitions, "part").groupBy("part")

        queries = group_by_replica(shard_queries, "pmod(xxhash64(owner, n), copies)")
        movies = self._movies.select("shard", "movie_id", "features")
        cogrouped = queries.cogroup(
            group_by_replica(movies, "explode(sequence(0, copies - 1))")
        )
        return cogrouped.applyInArrow(search, f"{TOP_N_SCHEMA}, shard INT")


def _bounds(movies: DataFrame, length: int) -> tuple[np.ndarray, ...]:
    """Return the shard IDs, followed by the fields of their `ScoreBounds`."""

    def aggregate_elementwise(agg_func: str, column: str) -> Column:
        elements = [expr(f"{agg_func}({column}[{i}])") for i in range(length)]
        return array(*elements).cast("array<double>")

    bounding_boxes = movies.groupBy("shard").agg(
        aggregate_elementwise("min", "direction").alias("low"),
        aggregate_elementwise("max", "direction").alias("high"),
        aggregate_elementwise("max", "features").alias("peak"),
        F.max("norm").alias("norm"),
        F.min("movie_id").alias("least_id"),
    )
    table = bounding_boxes.toArrow()
    vector_bounds = [to_matrix(table[name], length) for name in ("low", "high", "peak")]
    shard_ids, norms, min_ids = (
        table[name].to_numpy() for name in ("shard", "norm", "least_id")
    )
    return shard_ids, *vector_bounds, norms, min_ids
