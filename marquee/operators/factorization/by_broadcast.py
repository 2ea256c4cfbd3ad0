"""Sweeps that avoid shuffling the matrix when the movie vectors are small enough to broadcast.

Matrix entries are partitioned by user once and cached; the small catalog limits per-user skew. In
each sweep, a task receives the movie vectors, computes its user vectors and returns only their
partial sums per movie. When fitting from scratch, user vectors are derived from the entries and
movie vectors, so they are not stored and a lost task is simply rerun. When user vectors are
warm-started, each sweep materializes them.
"""

from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from marquee.functions.arrays import (
    pack_arrays,
    to_matrix,
    matrix_to_list_array,
    unpack,
)
from marquee.functions.least_squares import coordinate_descent, compute_weighted_sums
from marquee.operators.factorization.packed import (
    SHARD_SCHEMA,
    pack_shards,
    shard_id,
    unpack_shards,
)
from marquee.operators.factorization.sums import (
    PIECES,
    split_array,
    sum_partition_arrays,
)
from marquee.operators.factorization.sweep import SweepResources, Sweep, task_count
from marquee.sources.scratch import Workspace

_BLOCK_SCHEMA = "part INT, block BINARY"


class _Block(NamedTuple):
    """One partition's users and their nonzero matrix entries, in COO format."""

    user_ids: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    scores: np.ndarray

    @classmethod
    def of(cls, interactions: pa.Table, movie_ids: np.ndarray) -> Self:
        """Build a block from interaction rows."""
        user_ids, rows = np.unique(
            interactions["user_id"].to_numpy(), return_inverse=True
        )
        scores = interactions["interaction_score"].to_numpy()
        nonzero = np.flatnonzero(scores)
        columns = pc.index_in(
            interactions["movie_id"].take(nonzero), pa.array(movie_ids)
        ).to_numpy()
        return cls(user_ids, rows[nonzero].astype(np.int32), columns, scores[nonzero])

    def user_vectors(
        self, movies: np.ndarray, repeats: int, *shards: pa.Scalar
    ) -> np.ndarray:
        """Return updated user vectors, initialized from `shards` where present, else from zeros."""
        users = np.zeros((len(self.user_ids), movies.shape[1]))
        for ids, vectors in map(unpack, shards):
            _, block_indices, shard_indices = np.intersect1d(
                self.user_ids, ids, return_indices=True
            )
            users[block_indices] = vectors[shard_indices]
        targets = compute_weighted_sums(
            self.rows, len(users), self.columns, self.scores, movies
        )
        return coordinate_descent(users, targets, movies.T @ movies, repeats)

    def sums(self, users: np.ndarray, num_movies: int) -> list[bytes]:
        """Serialize the user Gram matrix, then each movie's score-weighted sum of user vectors."""
        targets = compute_weighted_sums(
            self.columns, num_movies, self.rows, self.scores, users
        )
        return split_array(np.vstack([users.T @ users, targets]).ravel())


class BroadcastSweeper:
    """A `Sweeper` that broadcasts movie vectors. The caller must check they are small enough."""

    def __init__(
        self, interactions: DataFrame, num_interactions: int, movie_ids: DataFrame
    ):
        self._spark = interactions.sparkSession
        self._movie_ids = np.sort(movie_ids.toArrow()["movie_id"].to_numpy())
        self._tasks = task_count(self._spark, num_interactions)
        self._leftovers = SweepResources()
        self._lasting = ExitStack()

        # Cache one binary row per task, which Spark returns without conversion.
        pack_block = partial(
            _pack_block, movie_ids=self._broadcast(self._movie_ids, self._lasting)
        )
        sharded = interactions.withColumn("part", shard_id("user_id", self._tasks))
        self._blocks = self._cached(
            self._by_part(sharded).mapInArrow(pack_block, _BLOCK_SCHEMA)
        )
        self._blocks_by_part: DataFrame | None = None

    def sweeps(
        self,
        movies: DataFrame,
        users: DataFrame | None,
        n_components: int,
        repeats: int,
    ) -> Iterator[Sweep]:
        """See `Sweeper`."""
        movie_vectors = to_matrix(
            movies.toArrow().sort_by("movie_id")["features"], n_components
        )
        shards = (
            None if users is None else pack_shards(users, n_components, self._tasks)
        )
        for cleanup in self._leftovers.series():
            update_kwargs = {
                "movies": self._broadcast(movie_vectors, cleanup),
                "repeats": repeats,
            }
            if users is None:
                partial_sums = self._blocks.mapInArrow(
                    partial(_compute_block_sums, **update_kwargs), PIECES
                )
                shards = self._blocks.mapInArrow(
                    partial(_compute_user_shards, **update_kwargs), SHARD_SCHEMA
                )
            else:
                partial_sums = shards = self._carried_on(
                    shards, cleanup, **update_kwargs
                )
            totals = sum_partition_arrays(
                partial_sums,
                self._tasks,
                (n_components + len(movie_vectors)) * n_components,
            )
            user_gram, targets = np.split(
                totals.reshape(-1, n_components), [n_components]
            )
            movie_vectors = coordinate_descent(
                movie_vectors, targets, user_gram, repeats
            )
            build_tables = partial(self._tables, shards, movie_vectors)
            yield Sweep(
                (movie_vectors * targets).sum(),
                user_gram,
                movie_vectors.T @ movie_vectors,
                build_tables,
            )

    def close(self) -> None:
        """Release the cached blocks and the vectors from the most recent sweeps."""
        self._leftovers.release()
        self._lasting.close()

    def _carried_on(
        self, shards: DataFrame, cleanup: ExitStack, movies: Broadcast, repeats: int
    ) -> DataFrame:
        """Run one warm-start update and materialize the user shards with their partial sums."""

        def update_partition(blocks: pa.Table, previous_shards: pa.Table) -> pa.Table:
            vectors, sum_chunks = [], []
            for block in map(_Block._make, map(unpack, blocks["block"])):
                users = block.user_vectors(
                    movies.value, repeats, *previous_shards["vectors"]
                )
                vectors.append(pack_arrays(block.user_ids, users))
                sum_chunks.append(block.sums(users, len(movies.value)))
            columns = pa.array(sum_chunks, pa.list_(pa.binary())), pa.array(
                vectors, pa.binary()
            )
            return pa.table([blocks["part"], *columns], ["part", "pieces", "vectors"])

        if self._blocks_by_part is None:
            self._blocks_by_part = self._cached(self._by_part(self._blocks.unpersist()))
        previous_shards = self._by_part(
            shards.select(col("part").alias("part"), "vectors")
        )
        cogrouped = self._blocks_by_part.groupBy("part").cogroup(
            previous_shards.groupBy("part")
        )
        workspace = Workspace(self._spark)
        cleanup.callback(workspace.discard)
        return workspace.materialize(
            cogrouped.applyInArrow(update_partition, f"{PIECES}, vectors BINARY")
        )

    def _tables(
        self, shards: DataFrame, movies: np.ndarray
    ) -> tuple[DataFrame, DataFrame]:
        table = pa.table(
            {"movie_id": self._movie_ids, "features": matrix_to_list_array(movies)}
        )
        return unpack_shards(shards, "user_id"), self._spark.createDataFrame(table)

    def _broadcast(self, values: np.ndarray, cleanup: ExitStack) -> Broadcast:
        broadcast = self._spark.sparkContext.broadcast(values)
        cleanup.callback(broadcast.destroy)
        return broadcast

    def _cached(self, df: DataFrame) -> DataFrame:
        self._lasting.callback(df.unpersist)
        return df.persist()

    def _by_part(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self._tasks, "part")


def _pack_block(
    batches: Iterator[pa.RecordBatch], movie_ids: Broadcast
) -> Iterator[pa.RecordBatch]:
    if partition_batches := list(batches):
        block = _Block.of(pa.Table.from_batches(partition_batches), movie_ids.value)
        yield pa.record_batch(
            {"part": partition_batches[0]["part"][:1], "block": [pack_arrays(*block)]}
        )


def _compute_block_sums(
    batches: Iterator[pa.RecordBatch], movies: Broadcast, repeats: int
) -> Iterator[pa.RecordBatch]:
    for partition_id, block in _iter_blocks(batches):
        sum_chunks = block.sums(
            block.user_vectors(movies.value, repeats), len(movies.value)
        )
        yield pa.record_batch({"part": partition_id, "pieces": [sum_chunks]})


def _compute_user_shards(
    batches: Iterator[pa.RecordBatch], movies: Broadcast, repeats: int
) -> Iterator[pa.RecordBatch]:
    for partition_id, block in _iter_blocks(batches):
        vectors = pack_arrays(block.user_ids, block.user_vectors(movies.value, repeats))
        yield pa.record_batch({"part": partition_id, "vectors": [vectors]})


def _iter_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, _Block]]:
    for batch in batches:
        for row_index, packed in enumerate(batch["block"]):
            yield batch["part"][row_index : row_index + 1], _Block(*unpack(packed))
