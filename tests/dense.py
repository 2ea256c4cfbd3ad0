"""Dense NumPy reference implementations for validating the distributed model computations."""

from typing import NamedTuple

import numpy as np

from marquee.model import MOVIE_VECTORS_SCHEMA, USER_VECTORS_SCHEMA, Model
from marquee.queries.training_sql import INTERACTION_MATRIX
from tests.support import create_dataframe, sorted_rows, run_sql

CELLS_SCHEMA = "user_id BIGINT, movie_id BIGINT, interaction_score DOUBLE"


class DenseMatrix(NamedTuple):
    user_ids: list[int]
    movie_ids: list[int]
    scores: np.ndarray

    @classmethod
    def of(cls, cells):
        user_ids, movie_ids = (
            sorted({cell[axis] for cell in cells}) for axis in (0, 1)
        )
        scores = np.zeros((len(user_ids), len(movie_ids)))
        users, movies, values = zip(*cells)
        scores[np.searchsorted(user_ids, users), np.searchsorted(movie_ids, movies)] = (
            values
        )
        return cls(user_ids, movie_ids, scores)

    @classmethod
    def of_source(cls, source):
        cells = run_sql(source.folder, INTERACTION_MATRIX)
        return cls.of(sorted_rows(cells.drop_columns(["user_index", "movie_index"])))

    def best_explained(self, rank):
        """Return the squared-error reduction of the best unconstrained fit (SVD) of this rank."""
        return (np.linalg.svd(self.scores, compute_uv=False)[:rank] ** 2).sum()

    def factors(self, model):
        """Return user and movie factors aligned with this matrix, zero-filled for missing IDs."""
        zeros = [0.0] * model.n_components
        users = dict(model.users.collect())
        movies = dict(model.movies.collect())
        return (
            np.array([users.get(user_id, zeros) for user_id in self.user_ids]),
            np.array([movies.get(movie_id, zeros) for movie_id in self.movie_ids]),
        )


def sweep(scores, users, movies):
    """Run one in-place coordinate descent sweep on both factor matrices, using full residuals."""
    for factors, fixed, targets in ((users, movies, scores), (movies, users, scores.T)):
        for component in range(factors.shape[1]):
            if squared_norm := fixed[:, component] @ fixed[:, component]:
                step = (
                    (targets - factors @ fixed.T) @ fixed[:, component] / squared_norm
                )
                factors[:, component] = np.maximum(0, factors[:, component] + step)


def make_model(spark, users: dict, movies: dict, run_id=None) -> Model:
    def to_dataframe(schema, vectors):
        return create_dataframe(
            spark, schema, [(key, list(map(float, v))) for key, v in vectors.items()]
        )

    n_components = len(next(iter(movies.values())))
    tables = to_dataframe(USER_VECTORS_SCHEMA, users), to_dataframe(
        MOVIE_VECTORS_SCHEMA, movies
    )
    return Model(*tables, n_components, len(users), len(movies), run_id)


def brute_force_top_n(vector, movies: dict, seen_ids, n) -> list[tuple[int, float]]:
    """Return the top n unseen (movie ID, dot product) pairs, summing in component order."""
    scores = (np.array(list(movies.values())) * vector).cumsum(axis=1)[:, -1]
    candidates = [
        pair for pair in zip(movies, scores.tolist()) if pair[0] not in seen_ids
    ]
    return sorted(candidates, key=lambda pair: (-pair[1], pair[0]))[:n]
