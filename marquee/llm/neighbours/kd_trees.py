"""Exact top-k inner product search using one KD-tree per shard.

Components are quantized to integers first, so scores and ties do not depend on summation order.
Bounding boxes prune well when the data has low intrinsic dimensionality. Otherwise most leaves are
scanned; the result is exact either way.
"""

from math import ceil

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, col, floor, lit, transform

from marquee.llm.best import TopKCandidates
from marquee.llm.neighbours.shards import (
    ShardSearch,
    filter_finite_vectors,
    search_shards,
)

LEAF_ROWS = 128

# The inner product of two vectors fits in 64 bits if both squared norms are below this limit.
_MAX_SQUARED_LENGTH = 9.2e18

# Bounds are computed in floating point, so they are widened by this fraction to absorb rounding.
_ROUNDING_TOLERANCE = 1e-9


def top_inner_products(
    vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024
) -> DataFrame:
    """Return each query's `k` highest-scoring vectors as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. Each component x is
    quantized to floor(scale * x). The score is the integer inner product, and ties go to the
    smaller id.

    Each query searches all vectors of the same dimension, excluding its own id, and returns all of
    them if there are fewer than `k`. Rows are dropped if the id is null or the vector is null,
    empty, has a null or non-finite component, or has a scaled squared norm that would overflow
    64 bits. Zero vectors are kept. Rows are deduplicated by id, keeping the vector that sorts
    first. Empty input returns no rows.
    """
    quantized_dfs = (_quantize_vectors(df, scale) for df in (vectors, queries))
    matches_df = search_shards(*quantized_dfs, ShardSearch(KdTree, k, "long"))
    return matches_df.select(
        "query_id", "rank", "vec_id", (-col("cost")).alias("score")
    )


def _quantize_vectors(df: DataFrame, scale: int) -> DataFrame:
    norm_sq = (
        aggregate("vector", lit(0.0), lambda acc, x: acc + x * x) * float(scale) ** 2
    )
    scaled = transform("vector", lambda x: floor(x * scale))
    return (
        filter_finite_vectors(df)
        .filter(norm_sq < _MAX_SQUARED_LENGTH)
        .withColumn("vector", scaled)
    )


class KdTree:
    """Balanced KD-tree over the rows of an integer matrix. A row's cost is its negated score.

    Node 1 is the root, and node n has children 2n and 2n + 1. Each node is split at the median of
    its widest dimension and stores the minimum bounding box of its rows.
    """

    def __init__(self, vectors: np.ndarray):
        self._first_leaf = 1 << (ceil(len(vectors) / LEAF_ROWS) - 1).bit_length()
        self._low, self._high = np.zeros((2, 2 * self._first_leaf, vectors.shape[1]))
        self._rows = {1: np.arange(len(vectors))}
        for node in range(1, 2 * self._first_leaf):
            points = vectors[self._rows[node]]
            self._low[node], self._high[node] = points.min(axis=0), points.max(axis=0)
            if node < self._first_leaf:
                split_dim = np.argmax(self._high[node] - self._low[node])
                mid = len(points) // 2
                rows = self._rows.pop(node)[np.argpartition(points[:, split_dim], mid)]
                self._rows[2 * node], self._rows[2 * node + 1] = rows[:mid], rows[mid:]
        self._points = {leaf: vectors[rows] for leaf, rows in self._rows.items()}

    def search(self, queries: np.ndarray, top_k: TopKCandidates) -> None:
        """Run a best-first search per query until no remaining node can match its kth-best cost.

        Each row of `frontier` is one query's priority queue. All queries advance in lockstep.
        """
        frontier = np.full((len(queries), len(self._low)), np.inf)
        active = np.arange(len(queries))
        frontier[:, 1] = self._least_cost(queries, np.ones_like(active))
        while len(active):
            nodes = frontier[active].argmin(axis=1)
            within_bound = frontier[active, nodes] <= top_k.kth[active]
            active = active[within_bound]
            nodes = nodes[within_bound]
            frontier[active, nodes] = np.inf
            is_internal = nodes < self._first_leaf
            query_idx = active[is_internal]
            for children in (2 * nodes[is_internal], 2 * nodes[is_internal] + 1):
                frontier[query_idx, children] = self._least_cost(
                    queries[query_idx], children
                )
            if not is_internal.all():
                self._read_leaves(
                    queries, active[~is_internal], nodes[~is_internal], top_k
                )

    def _least_cost(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return a lower bound on each node's cost, using the best corner of its bounding box."""
        terms = np.maximum(queries * self._low[nodes], queries * self._high[nodes])
        return -terms.sum(axis=1) - _ROUNDING_TOLERANCE * np.abs(terms).sum(axis=1)

    def _read_leaves(
        self,
        queries: np.ndarray,
        query_idx: np.ndarray,
        leaves: np.ndarray,
        top_k: TopKCandidates,
    ) -> None:
        candidates = []
        for leaf in np.unique(leaves).tolist():
            leaf_query_idx = query_idx[leaves == leaf]
            costs = -(queries[leaf_query_idx] @ self._points[leaf].T)
            query, point = np.nonzero(costs <= top_k.kth[leaf_query_idx, None])
            candidates.append(
                (leaf_query_idx[query], self._rows[leaf][point], costs[query, point])
            )
        top_k.offer(*map(np.concatenate, zip(*candidates)))
