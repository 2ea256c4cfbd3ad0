"""Helpers to compute top-N lists within a task and explode them into rows."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marquee.functions.arrays import to_list_array, to_matrix, explode_lists
from marquee.functions.best_products import MovieBlockIndex, TopKMovies

QUERY_COLUMNS = ["owner", "n", "features"]
TOP_N_SCHEMA = "owner BIGINT, n INT, features ARRAY<DOUBLE>, movie_id ARRAY<BIGINT>, score ARRAY<DOUBLE>"

# Maximum number of top-N entries that a task processes at a time.
ENTRIES_PER_STEP = 100_000


def with_score_threshold(top_n: DataFrame) -> DataFrame:
    """Add the score (`floor`) and ID (`floor_id`) that a movie must beat to enter the top N.

    A list with fewer than `n` entries accepts any movie.
    """
    return top_n.selectExpr(
        "*",
        "coalesce(get(score, n - 1), -1) AS floor",
        "coalesce(get(movie_id, n - 1), 0) AS floor_id",
    )


def entries(top_n: DataFrame) -> DataFrame:
    """Explode top-N lists into one ranked row per entry."""
    explode_expr = "posexplode(arrays_zip(movie_id, score)) AS (position, entry)"
    return top_n.selectExpr(
        "owner", "n", "get(score, 0) AS best_score", explode_expr
    ).selectExpr(
        "owner",
        "n",
        "position + 1 AS rank",
        "entry.movie_id",
        "entry.score",
        "best_score",
    )


def movies_to_numpy(movies: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the movie IDs and feature matrix as NumPy arrays."""
    return movies["movie_id"].to_numpy(), to_matrix(movies["features"], length)


def init_shortlists(
    queries: pa.RecordBatch, length: int, tolerance: float
) -> TopKMovies:
    """Initialize a top-N list for each query, seeded with its score threshold if present."""
    top_n = TopKMovies(
        to_matrix(queries["features"], length), queries["n"].to_numpy(), tolerance
    )
    if "floor" in queries.schema.names:
        top_n.floor[:], top_n.floor_id[:] = queries["floor"], queries["floor_id"]
    return top_n


def match(
    batches: Iterable[pa.RecordBatch],
    ids: np.ndarray,
    vectors: np.ndarray,
    tolerance: float = 0.0,
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top N among the given movies, excluding those in its `seen` array."""
    index = MovieBlockIndex(ids, vectors)
    for batch in batches:
        chunk_ids = (
            np.minimum(batch["n"].to_numpy(), len(ids)).cumsum() // ENTRIES_PER_STEP
        )
        _, offsets, counts = np.unique(chunk_ids, return_index=True, return_counts=True)
        for queries in map(batch.slice, offsets, counts):
            top_n = init_shortlists(queries, vectors.shape[1], tolerance)
            index.improve(top_n, *explode_lists(queries["seen"]))
            row_indices, top_ids, scores = top_n.settle()
            sizes = np.bincount(row_indices, minlength=len(queries))
            yield (
                queries.select(QUERY_COLUMNS)
                .append_column("movie_id", to_list_array(top_ids, sizes))
                .append_column("score", to_list_array(scores, sizes))
            )
