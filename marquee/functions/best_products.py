"""Per-task top-k inner product search for a batch of queries over a bounded set of movies.

Movies are split into blocks, and each block is scored only against queries whose top-k results it
could still improve. The same bounds determine which other shards Spark must search for a query.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from marquee.functions.geometry import normalize_vectors, bucket_norms, z_order

MOVIE_BLOCK_SIZE = 256

# Score queries in batches to bound memory, since all movies in a block may tie for every query.
QUERY_BATCH_SIZE = 512

# Relative margin on bounds and matrix products, so floating-point error never prunes a match.
BOUND_TOLERANCE = 1e-9


class ScoreBounds(NamedTuple):
    """Statistics used to compute an upper bound on the scores in each group of movies.

    `low` and `high` define the bounding box of the group's unit vectors, `peak` is the
    element-wise maximum of its vectors, and `norm` is their maximum norm.
    """

    low: np.ndarray
    high: np.ndarray
    peak: np.ndarray
    norm: np.ndarray
    least_id: np.ndarray


def _deterministic_dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise dot products in index order (unlike matmul), so equal vectors always tie."""
    products = left * right
    return products.cumsum(axis=1, out=products)[:, -1]


class TopKMovies:
    """Running top-k movies for each query, ordered by score descending and then by id.

    `floor` and `floor_id` are the score and id of the k-th result, which a new candidate must beat.
    """

    def __init__(self, queries: np.ndarray, k_per_query: np.ndarray, tolerance: float):
        self.queries = queries
        self.wanted = k_per_query
        self.tolerance = tolerance
        self.directions, self.norms = normalize_vectors(queries)
        self.floor = np.full(len(queries), -1.0)
        self.floor_id = np.zeros(len(queries), dtype=np.int64)
        self._entries = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        self._unsorted = 0

    def offer(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Add candidates, deferring the sort until enough are buffered."""
        qualifies = self._beats_floor(rows, scores, ids)
        self._entries.append((rows[qualifies], ids[qualifies], scores[qualifies]))
        self._unsorted += qualifies.sum()
        if self._unsorted > self.wanted.sum():
            self.settle()

    def settle(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Truncate to the top k per query and return the sorted query rows, ids and scores."""
        if self._unsorted:
            rows, ids, scores = map(np.concatenate, zip(*self._entries))
            order = np.lexsort((ids, -scores, rows))
            counts = np.bincount(rows)
            rank = np.arange(1, len(rows) + 1) - np.repeat(
                np.cumsum(counts) - counts, counts
            )
            k = self.wanted[rows[order]]
            top_k, kth = order[rank <= k], order[rank == k]
            self.floor[rows[kth]], self.floor_id[rows[kth]] = scores[kth], ids[kth]
            self._entries, self._unsorted = [
                (rows[top_k], ids[top_k], scores[top_k])
            ], 0
        return self._entries[0]

    def promising(self, bounds: ScoreBounds) -> Iterator[tuple[int, np.ndarray]]:
        """Yield movie groups by descending norm, each with the query rows it could improve."""
        order = np.argsort(-bounds.norm, kind="stable")
        min_remaining_ids = np.minimum.accumulate(bounds.least_id[order][::-1])[::-1]
        rows = np.arange(len(self.queries))
        for group, min_id in zip(order, min_remaining_ids):
            upper = self.norms[rows] * (bounds.norm[group] * (1 + BOUND_TOLERANCE))
            is_active = self._beats_floor(rows, upper - self.tolerance, min_id)
            rows, upper = rows[is_active], upper[is_active]
            if not len(rows):
                return
            directions = self.directions[rows]
            delta = directions - directions.clip(bounds.low[group], bounds.high[group])
            cosine_bound = 1 + BOUND_TOLERANCE - np.einsum("ij,ij->i", delta, delta) / 2
            upper *= np.minimum(cosine_bound, directions @ bounds.high[group])
            eligible = rows[
                self._beats_floor(rows, upper - self.tolerance, bounds.least_id[group])
            ]
            # This bound needs no tolerance, so it also prunes duplicate vectors that only tie.
            peak_bound = _deterministic_dot_products(
                self.queries[eligible], bounds.peak[group]
            )
            yield group, eligible[
                self._beats_floor(eligible, peak_bound, bounds.least_id[group])
            ]

    def _beats_floor(
        self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        threshold = self.floor[rows]
        return (scores > threshold) | (
            (scores == threshold) & (ids < self.floor_id[rows])
        )


class MovieBlockIndex:
    """Index of movie vectors, grouped into blocks of similar norm and direction."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        # Ties are broken by lowest id, so an all-zero query only needs the first block.
        cutoff_id = np.sort(ids)[:MOVIE_BLOCK_SIZE][-1]
        directions, norms = normalize_vectors(vectors)
        order = np.lexsort(
            (ids, z_order(directions), bucket_norms(norms), ids > cutoff_id)
        )
        self.ids = ids[order]
        self.vectors = vectors[order]
        self._by_id = np.argsort(self.ids)
        starts = np.arange(0, len(ids), MOVIE_BLOCK_SIZE)
        self._sums = np.add.reduceat(self.vectors, starts)
        self._bounds = ScoreBounds(
            low=np.minimum.reduceat(directions[order], starts),
            high=np.maximum.reduceat(directions[order], starts),
            peak=np.maximum.reduceat(self.vectors, starts),
            norm=np.maximum.reduceat(norms[order], starts),
            least_id=np.minimum.reduceat(self.ids, starts),
        )

    def improve(
        self, top_k: TopKMovies, seen_rows: np.ndarray, seen_ids: np.ndarray
    ) -> None:
        """Search this index and merge the matches into `top_k`.

        `seen_rows` and `seen_ids` are query-movie pairs to exclude. Each id must be in this index.
        """
        positions = self._by_id[np.searchsorted(self.ids, seen_ids, sorter=self._by_id)]
        order = np.argsort(positions)
        seen = seen_rows[order], positions[order]

        # Score each query's most promising block first to get a threshold that prunes most others.
        seed_blocks = (top_k.queries @ self._sums.T).argmax(axis=1)
        for block in np.unique(seed_blocks):
            self._match(top_k, block, np.flatnonzero(seed_blocks == block), *seen)
        top_k.settle()
        for block, rows in top_k.promising(self._bounds):
            self._match(top_k, block, rows[seed_blocks[rows] != block], *seen)

    def _match(
        self,
        top_k: TopKMovies,
        block: int,
        rows: np.ndarray,
        seen_rows: np.ndarray,
        seen_positions: np.ndarray,
    ) -> None:
        """Add a block's qualifying unseen movies to `top_k`, one batch of queries at a time."""
        start = block * MOVIE_BLOCK_SIZE
        in_block = slice(
            *np.searchsorted(seen_positions, [start, start + MOVIE_BLOCK_SIZE])
        )
        for offset in range(0, len(rows), QUERY_BATCH_SIZE):
            batch_rows = rows[offset : offset + QUERY_BATCH_SIZE]
            self._offer(
                top_k, start, batch_rows, seen_rows[in_block], seen_positions[in_block]
            )

    def _offer(
        self,
        top_k: TopKMovies,
        start: int,
        rows: np.ndarray,
        seen_rows: np.ndarray,
        seen_positions: np.ndarray,
    ) -> None:
        """Score queries against the block at `start`, which must contain all `seen_positions`."""
        scores = top_k.queries[rows] @ self.vectors[start : start + MOVIE_BLOCK_SIZE].T

        query_idx = np.searchsorted(rows, seen_rows).clip(max=len(rows) - 1)
        in_batch = rows[query_idx] == seen_rows
        scores[query_idx[in_batch], seen_positions[in_batch] - start] = -1

        # Queries that have no threshold yet use the block's k-th highest score.
        cutoffs = top_k.floor[rows]
        fillable = np.flatnonzero(
            (cutoffs < 0) & (top_k.wanted[rows] <= scores.shape[1])
        )
        sorted_scores = np.sort(scores[fillable], axis=1)
        cutoffs[fillable] = sorted_scores[
            np.arange(len(fillable)), -top_k.wanted[rows[fillable]]
        ]
        candidates = np.flatnonzero(
            scores >= cutoffs.clip(min=0)[:, None] * (1 - BOUND_TOLERANCE)
        )
        query_idx, offsets = np.divmod(candidates, scores.shape[1])

        rows, positions = rows[query_idx], start + offsets
        exact_scores = _deterministic_dot_products(
            top_k.queries[rows], self.vectors[positions]
        )
        top_k.offer(rows, self.ids[positions], exact_scores)
