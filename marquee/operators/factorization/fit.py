"""Fit a matrix factorization model from a random initialization or an existing model."""

import logging
from collections.abc import Iterator
from itertools import count, islice
from math import sqrt
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat

from marquee.functions.vectors import random_vector
from marquee.model import Model
from marquee.operators.factorization.by_broadcast import BroadcastSweeper
from marquee.operators.factorization.by_shuffle import ShuffleSweeper
from marquee.operators.factorization.sweep import Sweep, Sweeper, align_vectors
from marquee.operators.matrix import MAX_COMPONENTS, matrix_summary
from marquee.sources.scratch import materialize

logger = logging.getLogger(__name__)

# Broadcast movie vectors pass through the driver on every sweep, so they are limited to this many
# elements (1 MB). For larger catalogs, the vectors stay on the executors.
MAX_BROADCAST_ELEMENTS = 131_072

# Repeating the coordinate updates is cheap compared with a pass over the cells, and halves the
# number of passes.
UPDATES_PER_SWEEP = 6

# Number of sweeps to run before evaluating a candidate component.
TRIAL_SWEEPS = 3


class FitSettings(NamedTuple):
    """Training hyperparameters. If unset, `n_components` is derived from the matrix shape.

    A fit converges when a sweep's improvement is below `tolerance`, relative to both the squared
    error explained so far and the residual squared error.
    """

    n_components: int | None = None
    max_iter: int = 200
    tolerance: float = 1e-4
    seed: int = 42


class MatrixTooSmallError(ValueError):
    """Raised when there are too few users or movies for the requested number of components."""


class Factorizer:
    """Prepares a matrix once so that it can be reused across fits.

    Use it as a context manager and save models before exiting, as they depend on its cached data.
    """

    def __init__(self, cells: DataFrame, max_components: int = MAX_COMPONENTS):
        self.cells = materialize(cells)
        self.summary = matrix_summary(self.cells).first()
        self._movie_ids = self.cells.select("movie_id").distinct()
        self._most_components = max_components
        self._sweeper: Sweeper
        if self.summary.num_movies * (max_components + 1) <= MAX_BROADCAST_ELEMENTS:
            self._sweeper = BroadcastSweeper(
                self.cells, self.summary.stored_cells, self._movie_ids
            )
        else:
            self._sweeper = ShuffleSweeper(self.cells, self.summary.stored_cells)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._sweeper.close()

    @property
    def is_empty(self) -> bool:
        """Whether the matrix has no cells to train on."""
        return self.summary.stored_cells == 0

    def fit(self, settings: FitSettings = FitSettings()) -> Model:
        """Fit from random movie vectors, which depend only on the seed and the ids.

        Sweeps can converge to a local optimum where a component is zero, duplicates another, or
        models a small group of users while a larger group has none. After convergence, an extra
        random component is therefore tried on the residual. If it contributes more than an
        existing component, it replaces that component and the process repeats.
        """
        shape = self.summary.num_users, self.summary.num_movies
        length = settings.n_components or self.summary.n_components or 0
        if not 1 <= length < min(shape):
            raise MatrixTooSmallError(
                f"cannot train on {shape[0]} user(s) and {shape[1]} movie(s): n_components would be"
                f" {length}, but must be at least 1 and below both"
            )
        self._require_room(length)
        scale = sqrt(self.summary.total_score / (shape[0] * shape[1] * length))
        features = random_vector("movie_id", length, scale, settings.seed)
        initial_movies = self._movie_ids.withColumn("features", features)
        remaining_iters = iter(range(settings.max_iter))

        def run_sweeps(movies: DataFrame, length: int) -> Iterator[Sweep]:
            sweeps = self._sweeps(movies, None, length, UPDATES_PER_SWEEP)
            return (sweep for _, sweep in zip(remaining_iters, sweeps))

        best = self._settled(run_sweeps(initial_movies, length), settings.tolerance)
        for seed in count(settings.seed + 1):
            margin = settings.tolerance * best.explained
            if self._squared_error(best) <= margin:
                break
            extended = concat("features", random_vector("movie_id", 1, scale, seed))
            trial = run_sweeps(
                best.vectors()[1].withColumn("features", extended), length + 1
            )
            candidate_movies = _replace_weakest_component(
                list(islice(trial, TRIAL_SWEEPS)), margin
            )
            if candidate_movies is None:
                break
            candidate = self._settled(
                run_sweeps(candidate_movies, length), settings.tolerance
            )
            if candidate is None or candidate.explained <= best.explained + margin:
                break
            best = candidate
        return self._model(best, length)

    def refine(self, model: Model, sweeps: int) -> tuple[Model, list[float]]:
        """Warm-start from `model`; return the new model and the residual norm after each sweep.

        Ids missing from the model start from zeros. Ids missing from the matrix are dropped.
        """
        length = model.n_components
        self._require_room(length)
        movies = align_vectors(self._movie_ids, model.movies, length)
        history = list(islice(self._sweeps(movies, model.users, length, 1), sweeps))
        return self._model(history[-1], length), [
            sqrt(self._squared_error(s)) for s in history
        ]

    def aligned(self, model: Model) -> Model:
        """Align the model to this matrix's ids, giving the starting point of `refine`."""
        length = model.n_components
        users = align_vectors(
            self.cells.select("user_id").distinct(), model.users, length
        )
        movies = align_vectors(self._movie_ids, model.movies, length)
        return Model(
            users, movies, length, self.summary.num_users, self.summary.num_movies
        )

    def _require_room(self, length: int) -> None:
        if length > self._most_components:
            raise ValueError(f"prepared for at most {self._most_components} components")

    def _settled(self, sweeps: Iterator[Sweep], tolerance: float) -> Sweep | None:
        """Run sweeps until convergence and return the best one, or None if `sweeps` is empty."""
        best = next(sweeps, None)
        for sweep in sweeps:
            gain = sweep.explained - best.explained
            if gain > 0:
                best = sweep
            if gain <= tolerance * min(best.explained, self._squared_error(best)):
                break
        return best

    def _sweeps(
        self, movies: DataFrame, users: DataFrame | None, length: int, repeats: int
    ) -> Iterator[Sweep]:
        for step, sweep in enumerate(
            self._sweeper.sweeps(movies, users, length, repeats), 1
        ):
            logger.info(
                "Sweep %d leaves a squared error of %g",
                step,
                self._squared_error(sweep),
            )
            yield sweep

    def _squared_error(self, sweep: Sweep) -> float:
        return max(0.0, self.summary.total_squares - sweep.explained)

    def _model(self, sweep: Sweep, length: int) -> Model:
        return Model(
            *sweep.vectors(), length, self.summary.num_users, self.summary.num_movies
        )


def _replace_weakest_component(
    trial_sweeps: list[Sweep], margin: float
) -> DataFrame | None:
    """Return the trial's movie vectors without the least important component.

    Return None if the trial is empty or the candidate (last) component is within `margin` of the
    lowest importance.
    """
    if not trial_sweeps:
        return None
    importance = trial_sweeps[-1].worth()
    weakest = np.flatnonzero(importance <= importance.min() + margin)
    if weakest[-1] == len(importance) - 1:
        return None
    retained_features = [
        col("features")[i] for i in range(len(importance)) if i != weakest[0]
    ]
    return (
        trial_sweeps[-1].vectors()[1].withColumn("features", array(*retained_features))
    )
