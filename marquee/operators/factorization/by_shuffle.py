"""Shuffle-based sweeps for catalogs of any size. Only vectors are shuffled; cells stay in place.

User and movie vectors are hash-partitioned into *shards*, and the cells into the same number of
cached *tiles*. To update one side, each tile receives the opposite side's vectors that its cells
reference, computes a weighted sum per id and sends these partial sums to the owning shards. Each
shard aggregates them, updates its vectors and records which tiles need them next. An id therefore
costs one vector per tile, regardless of how many cells it has.

The tiles form a grid: the user's shard determines a cell's row and the movie's shard its column, so
a tile only exchanges messages with the shards of one row and one column. A small grid has a single
column, which avoids replicating user vectors across tiles. The cells of very active users and very
popular movies would skew their row or column, so they are spread across the grid.

If every tile holds all the cells of its users, a fit neither shuffles nor stores user vectors: each
tile computes them from the movie vectors it receives and emits their weighted sums per movie.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import count, repeat
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, posexplode

from marquee.functions.arrays import (
    pack_arrays,
    to_packed_column,
    matrix_to_list_array,
    unpack,
)
from marquee.functions.least_squares import coordinate_descent, compute_weighted_sums
from marquee.functions.vectors import zero_vector
from marquee.model import USER_VECTORS_SCHEMA
from marquee.operators.factorization.packed import (
    SHARD_SCHEMA,
    pack_shards,
    shard_id,
    unpack_shards,
)
from marquee.operators.factorization.sweep import (
    SweepResources,
    Sweep,
    align_vectors,
    task_count,
)
from marquee.session import create_empty_df, release_shuffles
from marquee.sources.schemas import USER_MOVIE_KEY
from marquee.sources.scratch import Workspace, materialize

# Columns are added to keep the grid within this many rows, until it is square.
MAX_GRID_ROWS = 256

# Shuffle files from earlier sweeps are released each time this many cells have been processed.
CELLS_PER_RELEASE = 20_000_000

# Each table has one row per tile, shard or message. `part` is the tile or shard id, or the
# destination of a message.
_TILES = "part INT, scores BINARY, user_id BINARY, movie_id BINARY"
_UPDATED_SHARDS = f"{SHARD_SCHEMA}, routes BINARY, totals ARRAY<DOUBLE>"
_SHARDS_WITH_GRAM = f"{_UPDATED_SHARDS}, user_gram ARRAY<DOUBLE>"
_MESSAGES = "part INT, sender INT, contents BINARY"


class ShuffleSweeper:
    """A `Sweeper` that materializes the shards on every sweep, which truncates their lineage."""

    def __init__(self, cells: DataFrame, stored_cells: int):
        self._spark = cells.sparkSession
        num_tasks = task_count(self._spark, stored_cells)
        num_cols = min(ceil(num_tasks / MAX_GRID_ROWS), isqrt(num_tasks))
        num_rows = ceil(num_tasks / num_cols)
        self._parts = num_rows * num_cols
        self._leftovers = SweepResources()
        self._sweeps_per_release = ceil(CELLS_PER_RELEASE / max(stored_cells, 1))
        self._sweep_numbers = count(1)
        scored = expr("count_if(interaction_score != 0) > 0 AS scored")
        user_stats = materialize(
            cells.groupBy("user_id").agg(F.count("*").alias("busy"), scored)
        )
        self._user_ids = user_stats.select("user_id")
        self._users_in_no_tile = user_stats.filter("NOT scored").select("user_id")

        # A hot key has more than half the cells of an average grid row or column. That allows
        # fewer than two per row or column, so they are safe to broadcast.
        hot_users = user_stats.filter(col("busy") > stored_cells / num_rows / 2)
        self._users_are_whole = num_cols == 1 and hot_users.isEmpty()
        movie_stats = cells.groupBy("movie_id").agg(F.count("*").alias("popular"))
        hot_movies = movie_stats.filter(col("popular") > stored_cells / num_cols / 2)
        tile_expr = f"""
            CASE WHEN busy IS NOT NULL THEN movie_id_shard
                 WHEN popular IS NOT NULL THEN user_id_shard
                 ELSE user_id_shard - user_id_shard % {num_cols} + movie_id_shard % {num_cols} END
        """
        tiled_cells = (
            cells.filter("interaction_score != 0")
            .join(broadcast(hot_users), "user_id", "left")
            .join(broadcast(hot_movies), "movie_id", "left")
            .withColumns(
                {f"{key}_shard": shard_id(key, self._parts) for key in USER_MOVIE_KEY}
            )
            .withColumn("part", expr(tile_expr))
            .drop("busy", "popular")
        )
        tiles = self._by_part(tiled_cells).mapInArrow(_pack_tile, _TILES)
        self._tiles = self._by_part(tiles).persist()

    def sweeps(
        self, movies: DataFrame, users: DataFrame | None, length: int, repeats: int
    ) -> Iterator[Sweep]:
        """See `Sweeper`."""
        # Updating against empty shards builds the routing tables without changing any vector.
        empty = create_empty_df(self._spark, _UPDATED_SHARDS)
        zero_gram = np.zeros((length, length))
        movies = pack_shards(movies, length, self._parts)
        movies = materialize(
            self._update("movie_id", movies, empty, zero_gram, repeats)
        )
        if users is None and self._users_are_whole:
            return self._moving_movies(movies, length, repeats)
        return self._moving_both(movies, users, length, repeats)

    def close(self) -> None:
        """Unpersist the tiles and delete the shards of the most recent sweeps."""
        self._tiles.unpersist()
        self._leftovers.release()

    def _moving_movies(
        self, movies: DataFrame, length: int, repeats: int
    ) -> Iterator[Sweep]:
        """Yield sweeps that compute user vectors locally within each tile's task."""
        num_parts = self._parts
        movie_gram, _ = _compute_loss_terms(movies, length)

        def update_movie_shard(shard: pa.Table, messages: pa.Table) -> pa.Table:
            if not len(shard):
                return pa.table({})
            partial_grams = (gram for _, (_, _, gram) in _iter_by_sender(messages))
            gram = sum(partial_grams, np.zeros((length, length)))
            updated = _update_shard(shard, messages, gram, repeats)
            return updated.append_column("user_gram", pa.array([gram.ravel()]))

        def process_tiles(
            movies: DataFrame, gram: np.ndarray
        ) -> tuple[DataFrame, DataFrame]:
            def fit_users(tile: pa.Table, messages: pa.Table) -> pa.Table:
                users = matrix_to_list_array(
                    _fit_tile_users(tile, messages, gram, repeats)
                )
                return pa.table(
                    {"user_id": unpack(tile["user_id"][0])[0], "features": users}
                )

            def sum_by_movie(tile: pa.Table, messages: pa.Table) -> pa.Table:
                users = _fit_tile_users(tile, messages, gram, repeats)
                ids, shard_ids, sums = _compute_tile_sums(tile, "movie_id", users)
                # Every shard needs the users' Gram matrix, even one with none of the tile's movies.
                splits = np.searchsorted(shard_ids, range(1, num_parts))
                tile_gram = users.T @ users
                payloads = zip(
                    np.split(ids, splits), np.split(sums, splits), repeat(tile_gram)
                )
                return _to_message_table(
                    tile["part"][0], np.arange(num_parts, dtype=np.int32), payloads
                )

            map_tiles = partial(
                self._meet,
                self._tiles,
                movies.mapInArrow(_send_vectors_to_tiles, _MESSAGES),
            )
            return map_tiles(fit_users, USER_VECTORS_SCHEMA), map_tiles(
                sum_by_movie, _MESSAGES
            )

        unscored_users = self._users_in_no_tile.withColumn(
            "features", zero_vector(length)
        )

        def build_vector_tables(
            users: DataFrame, movies: DataFrame
        ) -> tuple[DataFrame, DataFrame]:
            return users.unionByName(unscored_users), unpack_shards(movies, "movie_id")

        # User vectors are derived from the previous sweep's movies, so retain one extra sweep.
        for cleanup in self._leftovers.series(kept=3):
            workspace = Workspace(self._spark)
            cleanup.callback(workspace.discard)
            users, sums = process_tiles(movies, movie_gram)
            shards = self._by_part(movies.select("part", "vectors"))
            movies = workspace.materialize(
                self._meet(shards, sums, update_movie_shard, _SHARDS_WITH_GRAM)
            )
            self._note_sweep()
            # Safe to collect: a single-column grid has at most `MAX_GRID_ROWS` shards.
            shard_stats = movies.select("totals", "user_gram").collect()
            totals = np.sum([shard.totals for shard in shard_stats], axis=0)
            movie_gram = totals[:-1].reshape(length, length)
            user_gram = np.reshape(shard_stats[0].user_gram, (length, length))
            yield Sweep(
                totals[-1],
                user_gram,
                movie_gram,
                partial(build_vector_tables, users, movies),
            )

    def _moving_both(
        self, movies: DataFrame, users: DataFrame | None, length: int, repeats: int
    ) -> Iterator[Sweep]:
        """Yield sweeps in which both user and movie vectors are sharded."""
        warm_start = users is not None
        users = align_vectors(self._user_ids, users, length)
        initial_users = materialize(pack_shards(users, length, self._parts))
        movie_gram, _ = _compute_loss_terms(movies, length)

        for cleanup in self._leftovers.series():
            workspace = Workspace(self._spark)
            cleanup.callback(workspace.discard)
            users = self._update("user_id", initial_users, movies, movie_gram, repeats)
            users = workspace.materialize(users)
            user_gram, _ = _compute_loss_terms(users, length)
            movies = self._update("movie_id", movies, users, user_gram, repeats)
            movies = workspace.materialize(movies)
            self._note_sweep()
            movie_gram, cross_term = _compute_loss_terms(movies, length)
            if warm_start:
                initial_users = users
            yield Sweep(
                cross_term,
                user_gram,
                movie_gram,
                partial(_to_vector_tables, users, movies),
            )

    def _note_sweep(self) -> None:
        if next(self._sweep_numbers) % self._sweeps_per_release == 0:
            release_shuffles(self._spark)

    def _update(
        self,
        key: str,
        start: DataFrame,
        fixed_shards: DataFrame,
        gram: np.ndarray,
        repeats: int,
    ) -> DataFrame:
        """Update the shards for `key`, given the opposite side's shards and Gram matrix."""

        def compute_partial_sums(tile: pa.Table, messages: pa.Table) -> pa.Table:
            if len(messages):
                ids, shard_ids, sums = _compute_tile_sums(
                    tile, key, _stack_received_vectors(messages)
                )
            else:
                ids, shard_ids, _ = unpack(tile[key][0])
                sums = np.zeros((len(ids), len(gram)))
            return _build_messages(tile["part"][0], shard_ids, ids, sums)

        def apply_update(shard: pa.Table, messages: pa.Table) -> pa.Table:
            return _update_shard(shard, messages, gram, repeats)

        sums = self._meet(
            self._tiles,
            fixed_shards.mapInArrow(_send_vectors_to_tiles, _MESSAGES),
            compute_partial_sums,
            _MESSAGES,
        )
        shards = self._by_part(start.select("part", "vectors"))
        return self._meet(shards, sums, apply_update, _UPDATED_SHARDS)

    def _meet(
        self,
        df: DataFrame,
        messages: DataFrame,
        func: Callable[..., pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup each tile or shard with its incoming messages and apply `func`."""
        cogrouped = df.groupBy("part").cogroup(self._by_part(messages).groupBy("part"))
        return cogrouped.applyInArrow(func, schema)

    def _by_part(self, df: DataFrame) -> DataFrame:
        """Put each `part` in its own partition; hash partitioning would cause collisions."""
        return df.repartitionById(self._parts, "part")


class _TileSide:
    """Builds the index of a tile's user or movie ids, numbering them as they first appear."""

    def __init__(self):
        self._ids = np.empty(0, np.int64)
        self._shards, self._numbers = np.empty((2, 0), np.int32)
        self._cells: list[np.ndarray] = []

    def add(self, ids: np.ndarray, shard_ids: np.ndarray) -> None:
        """Record the id and shard of each cell in a batch."""
        ids, first_idx, inverse, _ = np.unique_all(ids)
        pos = np.searchsorted(self._ids, ids)
        is_new = pos == np.searchsorted(self._ids, ids, side="right")
        self._numbers = np.insert(
            self._numbers, pos[is_new], len(self._ids) + np.arange(is_new.sum())
        )
        self._shards = np.insert(
            self._shards, pos[is_new], shard_ids[first_idx[is_new]]
        )
        self._ids = np.insert(self._ids, pos[is_new], ids[is_new])
        self._cells.append(self._numbers[np.searchsorted(self._ids, ids)][inverse])

    def arrays(self) -> tuple[np.ndarray, ...]:
        """Return the ids sorted by shard, their shards, and each cell's index into the ids."""
        order = np.argsort(self._shards, kind="stable")
        positions = np.argsort(self._numbers[order]).astype(np.int32)
        cell_indices = np.concatenate([positions[codes] for codes in self._cells])
        return self._ids[order], self._shards[order], cell_indices


def _pack_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack a partition's cells into a tile, compacting each batch so that it can be freed."""
    scores = []
    builders = {key: _TileSide() for key in USER_MOVIE_KEY}
    for batch in filter(len, batches):
        part = batch["part"][:1]
        scores.append(batch["interaction_score"].to_numpy().copy())
        for key in USER_MOVIE_KEY:
            builders[key].add(batch[key].to_numpy(), batch[f"{key}_shard"].to_numpy())
    if scores:
        scores = np.concatenate(scores)
        scores = to_packed_column([[scores]])
        tile = {
            key: to_packed_column([builders.pop(key).arrays()])
            for key in USER_MOVIE_KEY
        }
        yield pa.record_batch({"part": part, "scores": scores} | tile)


def _compute_tile_sums(
    tile: pa.Table, key: str, fixed_vectors: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the tile's ids for `key`, their shards, and their weighted sums of `fixed_vectors`."""
    [fixed_key] = set(USER_MOVIE_KEY) - {key}
    [scores] = unpack(tile["scores"][0])
    ids, shard_ids, own_idx = unpack(tile[key][0])
    fixed_idx = unpack(tile[fixed_key][0])[-1]
    return (
        ids,
        shard_ids,
        compute_weighted_sums(own_idx, len(ids), fixed_idx, scores, fixed_vectors),
    )


def _fit_tile_users(
    tile: pa.Table, messages: pa.Table, gram: np.ndarray, repeats: int
) -> np.ndarray:
    """Fit vectors, initialized to zero, for users whose cells are all in this tile."""
    _, _, targets = _compute_tile_sums(
        tile, "user_id", _stack_received_vectors(messages)
    )
    return coordinate_descent(
        np.broadcast_to(0.0, targets.shape), targets, gram, repeats
    )


def _update_shard(
    shard: pa.Table, messages: pa.Table, gram: np.ndarray, repeats: int
) -> pa.Table:
    """Update a shard from the partial sums sent by the tiles."""
    ids, vectors = unpack(shard["vectors"][0])
    targets = np.zeros_like(vectors)
    tile_ids = []
    indices = []
    for sender, (sent_ids, sums, *_) in _iter_by_sender(messages):
        indices.append(np.searchsorted(ids, sent_ids).astype(np.int32))
        tile_ids.append(np.full(len(sent_ids), sender))
        targets[indices[-1]] += sums
    vectors = coordinate_descent(vectors, targets, gram, repeats)
    routes = pack_arrays(
        *(
            np.concatenate([np.empty(0, np.int32), *chunks])
            for chunks in (tile_ids, indices)
        )
    )
    totals = np.append(vectors.T @ vectors, (vectors * targets).sum())
    columns = [shard["part"], [pack_arrays(ids, vectors)], [routes], [totals]]
    return pa.table(columns, ["part", "vectors", "routes", "totals"])


def _build_messages(
    sender: pa.Scalar, receivers: np.ndarray, *arrays: np.ndarray
) -> pa.Table:
    """Build one message per receiver with its slice of each array. `receivers` must be sorted."""
    part_ids, offsets, sizes = np.unique(
        receivers, return_index=True, return_counts=True
    )
    payloads = (
        [a[offset : offset + size] for a in arrays]
        for offset, size in zip(offsets, sizes)
    )
    return _to_message_table(sender, part_ids, payloads)


def _to_message_table(
    sender: pa.Scalar, part_ids: np.ndarray, payloads: Iterable[Iterable[np.ndarray]]
) -> pa.Table:
    columns = [part_ids, pa.repeat(sender, len(part_ids)), to_packed_column(payloads)]
    return pa.table(columns, ["part", "sender", "contents"])


def _iter_by_sender(messages: pa.Table) -> Iterator[tuple[np.int32, list[np.ndarray]]]:
    """Iterate over (sender, unpacked payload) pairs, sorted by sender."""
    senders = messages["sender"].to_numpy()
    return (
        (senders[row], unpack(messages["contents"][row])) for row in np.argsort(senders)
    )


def _stack_received_vectors(messages: pa.Table) -> np.ndarray:
    return np.vstack([vectors for _, [vectors] in _iter_by_sender(messages)])


def _send_vectors_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Send each shard's vectors to the tiles listed in its routing table."""
    for batch in batches:
        for part, packed, routes in zip(
            batch["part"], batch["vectors"], batch["routes"]
        ):
            (_, vectors), (tile_ids, indices) = unpack(packed), unpack(routes)
            yield from _build_messages(part, tile_ids, vectors[indices]).to_batches()


def _compute_loss_terms(shards: DataFrame, length: int) -> tuple[np.ndarray, float]:
    """Return one side's Gram matrix and the sum of score times prediction over all cells."""
    sums = shards.select(posexplode("totals")).groupBy("pos").sum("col").collect()
    *gram, cross_term = (total for _, total in sorted(sums))
    return np.reshape(gram, (length, length)), cross_term


def _to_vector_tables(
    users: DataFrame, movies: DataFrame
) -> tuple[DataFrame, DataFrame]:
    return unpack_shards(users, "user_id"), unpack_shards(movies, "movie_id")
