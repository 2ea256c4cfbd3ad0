"""Types and helpers shared by the broadcast and shuffle sweepers."""

from collections import deque
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from math import ceil
from typing import NamedTuple, Protocol

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from marquee.functions.least_squares import solve_nnls
from marquee.functions.vectors import zero_vector

# Bounds on the number of cells per task.
MIN_CELLS_PER_TASK = 25_000
MAX_CELLS_PER_TASK = 2_000_000


class Sweep(NamedTuple):
    """The training state after a sweep.

    `overlap` is the cross term of the loss: the sum of score times prediction over all cells.
    `vectors` returns the user and movie DataFrames, and is only valid until two more sweeps of the
    same series have run.
    """

    overlap: float
    user_gram: np.ndarray
    movie_gram: np.ndarray
    vectors: Callable[[], tuple[DataFrame, DataFrame]]

    @property
    def explained(self) -> float:
        """The reduction in squared error relative to predicting all zeros."""
        return float(2 * self.overlap - (self.user_gram * self.movie_gram).sum())

    def worth(self) -> np.ndarray:
        """Return each component's importance: the squared norm of what the others cannot model."""
        by_movies = self.user_gram.diagonal() * _component_residuals(self.movie_gram)
        return np.minimum(
            by_movies, self.movie_gram.diagonal() * _component_residuals(self.user_gram)
        )


class Sweeper(Protocol):
    """Interface for running repeated sweeps over a partitioned matrix."""

    def sweeps(
        self, movies: DataFrame, users: DataFrame | None, length: int, repeats: int
    ) -> Iterator[Sweep]:
        """Yield sweeps indefinitely, updating each side's elements `repeats` times per sweep.

        `movies` holds an initial vector for every movie. If `users` is given, user vectors are
        initialized from it (zeros if missing) and carried over between sweeps. Otherwise they are
        reset to zeros on every sweep.
        """

    def close(self) -> None:
        """Release cluster memory and scratch files."""


class SweepResources:
    """Tracks cluster resources, retaining only those of the most recent sweeps in each series."""

    def __init__(self):
        self._series: list[deque[ExitStack]] = []

    def series(self, kept: int = 2) -> Iterator[ExitStack]:
        """Start a series and yield a cleanup stack per sweep, leaving the last `kept` open."""
        self._series.append(stacks := deque())
        while True:
            if len(stacks) == kept:
                stacks.popleft().close()
            stacks.append(ExitStack())
            yield stacks[-1]

    def release(self) -> None:
        """Release the resources of all sweeps."""
        while self._series:
            for stack in self._series.pop():
                stack.close()


def task_count(spark: SparkSession, stored_cells: int) -> int:
    """Return the number of tasks needed to use every core and fit each task's cells in memory."""
    num_cores = min(
        spark.sparkContext.defaultParallelism, ceil(stored_cells / MIN_CELLS_PER_TASK)
    )
    return max(1, num_cores, ceil(stored_cells / MAX_CELLS_PER_TASK))


def align_vectors(ids: DataFrame, vectors: DataFrame | None, length: int) -> DataFrame:
    """Return vectors for exactly the given ids, filling missing ones with zeros."""
    if vectors is None:
        return ids.withColumn("features", zero_vector(length))
    joined = ids.join(vectors, ids.columns, "left")
    return joined.withColumn("features", coalesce("features", zero_vector(length)))


def _component_residuals(gram: np.ndarray) -> np.ndarray:
    """Return each component's squared residual from a non-negative fit on the other components."""
    residuals = gram.diagonal().copy()
    for i, others in enumerate(~np.eye(len(gram), dtype=bool)):
        [weights] = solve_nnls(gram[[i]][:, others], gram[others][:, others])
        residuals[i] -= weights @ gram[i, others]
    return residuals
