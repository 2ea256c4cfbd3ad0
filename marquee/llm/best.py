"""Running top-k candidates for a block of queries."""

import numpy as np

_EMPTY_SLOT = np.iinfo(np.int64).max


class TopKCandidates:
    """Track the `k` lowest-cost candidates per query, breaking ties by lowest candidate index.

    Self-matches, given by `own`, and candidates above the query's cost limit are excluded.
    """

    def __init__(self, k: int, max_costs: np.ndarray, own: np.ndarray):
        self._costs = np.repeat(max_costs[:, None], k, axis=1)
        self._candidates = np.full(self._costs.shape, _EMPTY_SLOT)
        self._own = own
        self.k = k

    @property
    def kth(self) -> np.ndarray:
        """The cost threshold for entering each query's top k."""
        return self._costs[:, -1]

    def offer(
        self, queries: np.ndarray, candidates: np.ndarray, costs: np.ndarray
    ) -> None:
        """Merge query-candidate pairs into the top k. Each pair must be passed at most once."""
        qualifies = (costs <= self.kth[queries]) & (candidates != self._own[queries])
        affected = np.unique(queries[qualifies])
        queries = np.concatenate([np.repeat(affected, self.k), queries[qualifies]])
        candidates = np.concatenate(
            [self._candidates[affected].ravel(), candidates[qualifies]]
        )
        costs = np.concatenate([self._costs[affected].ravel(), costs[qualifies]])
        order = np.lexsort((candidates, costs, queries))
        top_k = order[
            np.searchsorted(queries[order], affected)[:, None] + np.arange(self.k)
        ]
        self._candidates[affected], self._costs[affected] = (
            candidates[top_k],
            costs[top_k],
        )

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query indices, candidates and costs, sorted by query and then ascending cost."""
        is_filled = self._candidates != _EMPTY_SLOT
        return (
            np.nonzero(is_filled)[0],
            self._candidates[is_filled],
            self._costs[is_filled],
        )
