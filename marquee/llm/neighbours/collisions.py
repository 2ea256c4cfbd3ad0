"""Approximate nearest neighbour search using query-aware LSH with collision counting.

Vectors are projected onto many random lines and sorted by projection. A vector collides with a
query on a line if it falls in a window centred on the query's projection, which is more likely for
nearby vectors. Widening the windows increases the search radius without rebuilding the index
("virtual rehashing"). Exact distances are computed only for vectors that reach the collision
threshold (Huang et al., "Query-aware locality-sensitive hashing for approximate nearest neighbor
search", 2015).
"""

from functools import partial
from math import comb, erf, sqrt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import exists

from marquee.llm.best import TopKCandidates
from marquee.llm.neighbours.shards import (
    ShardSearch,
    filter_finite_vectors,
    search_shards,
)

# Window half-width as a multiple of the search radius, and the radius growth factor.
HALF_WIDTH = 1.4
GROWTH = sqrt(2)

# Pad windows by this fraction of the query's L1 norm so rounding cannot exclude exact duplicates.
_ROUNDING_TOLERANCE = 1e-9


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    lines: int = 128,
    recall: float = 0.97,
    seed: int = 0,
) -> DataFrame:
    """Return the approximate `k` nearest neighbours as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. The score is the exact
    Euclidean distance, and ties go to the smaller id. A search ends only when its radius reaches
    the kth-best distance, so each true neighbour is found with probability at least `recall`,
    regardless of the data distribution. More `lines` (random projections) mean fewer false
    positives to verify.

    Each query searches all vectors of the same dimension, excluding its own id, and returns all of
    them if there are fewer than `k`. Rows are dropped if the id is null or the vector is null,
    empty, zero or has a null or non-finite component. Rows are deduplicated by id, keeping the
    vector that sorts first. Empty input returns no rows.
    """
    threshold = collision_threshold(lines, recall)
    build_index = partial(CollisionIndex, lines=lines, threshold=threshold, seed=seed)
    is_nonzero = exists("vector", lambda x: x != 0)
    valid_dfs = (
        filter_finite_vectors(df).filter(is_nonzero) for df in (vectors, queries)
    )
    matches_df = search_shards(*valid_dfs, ShardSearch(build_index, k, "double"))
    return matches_df.withColumnRenamed("cost", "score")


def collision_threshold(lines: int, recall: float) -> int:
    """Return the highest threshold that achieves `recall` for a vector at the search radius."""
    p, tail_prob = erf(HALF_WIDTH / sqrt(2)), 0.0
    for count in range(lines, 0, -1):
        tail_prob += comb(lines, count) * p**count * (1 - p) ** (lines - count)
        if tail_prob >= recall:
            return count
    raise ValueError(f"{lines} lines cannot give a recall of {recall}")


class CollisionIndex:
    """LSH index that sorts the rows of a matrix by each of several random projections."""

    def __init__(self, vectors: np.ndarray, lines: int, threshold: int, seed: int):
        self._vectors = vectors
        self._threshold = threshold
        self._lines = np.random.default_rng(seed).standard_normal(
            (lines, vectors.shape[1])
        )
        self._projections = self._lines @ vectors.T
        self._rows = [
            np.argsort(projection).astype(np.int32) for projection in self._projections
        ]
        self._projections.sort(axis=1)

    def search(self, queries: np.ndarray, top_k: TopKCandidates) -> None:
        """Widen each query's windows until its search radius reaches its kth-best distance."""
        num_vectors = len(self._vectors)
        centres = queries @ self._lines.T
        eps = _ROUNDING_TOLERANCE * np.abs(queries).sum(axis=1) + np.finfo(float).tiny
        low = self._places(centres)
        high = low.copy()
        collisions = np.zeros(
            (len(queries), num_vectors), np.min_scalar_type(len(self._lines))
        )
        radius = np.where(
            top_k.kth < np.inf, top_k.kth, self._first_radius(low, top_k.k) + eps
        )

        active = np.arange(len(queries))
        while len(active):
            offset = (HALF_WIDTH * radius + eps)[active, None]
            new_low, new_high = (
                self._places(centres[active] + sign * offset) for sign in (-1, 1)
            )
            for query, start, stop in zip(active, new_low, new_high):
                new_rows = self._between(start, low[query]) + self._between(
                    high[query], stop
                )
                candidates = self._count(collisions[query], np.concatenate(new_rows))
                if len(candidates):
                    distances = np.linalg.norm(
                        self._vectors[candidates] - queries[query], axis=1
                    )
                    top_k.offer(np.full(len(candidates), query), candidates, distances)
            low[active], high[active] = new_low, new_high
            has_unvisited = (new_high - new_low < num_vectors).any(axis=1)
            active = active[has_unvisited & (radius < top_k.kth)[active]]
            radius = np.minimum(radius * GROWTH, top_k.kth)

    def _places(self, values: np.ndarray) -> np.ndarray:
        """Return the insertion index of each query value in its line's sorted projections."""
        return np.stack(list(map(np.searchsorted, self._projections, values.T)), axis=1)

    def _first_radius(self, positions: np.ndarray, k: int) -> np.ndarray:
        """Estimate a radius at which a typical window has `k` vectors on each side of the query."""
        line_indices = np.arange(len(self._lines))
        last_idx = len(self._vectors) - 1
        upper = self._projections[line_indices, np.minimum(positions + k, last_idx)]
        lower = self._projections[line_indices, np.maximum(positions - k, 0)]
        return np.median(upper - lower, axis=1) / (2 * HALF_WIDTH)

    def _between(self, starts: np.ndarray, stops: np.ndarray) -> list[np.ndarray]:
        return [
            rows[a:b] for rows, a, b in zip(self._rows, starts.tolist(), stops.tolist())
        ]

    def _count(self, collisions: np.ndarray, new_rows: np.ndarray) -> np.ndarray:
        """Update collision counts in place and return the rows that just reached the threshold."""
        totals = collisions + np.bincount(new_rows, minlength=len(collisions))
        candidates = np.flatnonzero(
            (totals >= self._threshold) & (collisions < self._threshold)
        )
        collisions[:] = totals
        return candidates
