"""A block-max inverted index for exact top-k cosine similarity search.

Indexed vectors are split into blocks, and each term stores its maximum weight per block alongside
its postings. These maxima give an upper bound on the score of any vector in a block. A query scans
blocks in descending order of that bound and stops at the first that cannot reach its kth score
(based on Ding and Suel, "Faster top-k document retrieval using block-max indexes", 2011).
"""

import numpy as np

from marquee.llm.batches import chunk_by_size, expand_ranges
from marquee.llm.best import TopKCandidates
from marquee.llm.toxicity.terms import SparseRows

BLOCK_ROWS = 64

# Queries are batched so that each batch reads about this many block maxima or postings at a time.
MAX_ENTRIES = 1 << 20

# Added to upper bounds so that floating-point error cannot push a bound below an actual score.
_ROUNDING_TOLERANCE = 1e-12


class BlockMaxIndex:
    """An index of unit vectors with positive weights, so dot products are cosine similarities."""

    def __init__(self, vectors: SparseRows):
        row_idx = vectors.owners()
        # Cluster vectors into blocks by their highest-weighted term to tighten the bounds.
        nonempty = np.flatnonzero(np.diff(vectors.offsets))
        top_entries = np.lexsort((-vectors.weights, row_idx))[vectors.offsets[nonempty]]
        self._rows = nonempty[
            np.lexsort((vectors.weights[top_entries], vectors.terms[top_entries]))
        ]
        self._blocks = len(self._rows) // BLOCK_ROWS + 1
        row_positions = np.zeros(vectors.size, np.int64)
        row_positions[self._rows] = np.arange(len(self._rows))

        # A cell holds the postings of one term in one block.
        blocks, slots = np.divmod(row_positions[row_idx], BLOCK_ROWS)
        cells = vectors.terms * self._blocks + blocks
        order = np.argsort(cells, kind="stable")
        self._seats = slots[order].astype(np.uint16)
        self._weights = vectors.weights[order]
        self._cells, starts = np.unique(cells[order], return_index=True)
        self._maxima = np.maximum.reduceat(self._weights, starts)
        self._starts = np.r_[starts, len(order)]

    def nearest(
        self, queries: SparseRows, k: int, excluded_rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query indices, row indices and cosine similarities of each query's top `k` rows.

        Only rows that share a term with the query can match, and ties go to the lower row index.
        Each query skips the row given by its entry in `excluded_rows`.
        """
        top_k = TopKCandidates(k, np.zeros(queries.size), excluded_rows)
        sizes = np.diff(queries.offsets)
        nonempty = np.flatnonzero(sizes)
        for chunk in chunk_by_size(
            sizes[nonempty] * max(self._blocks, BLOCK_ROWS), MAX_ENTRIES
        ):
            self._search(queries, nonempty[chunk], top_k)
        query_ids, rows, costs = top_k.entries()
        return query_ids, rows, -costs

    def _search(
        self, queries: SparseRows, query_ids: np.ndarray, top_k: TopKCandidates
    ) -> None:
        bounds = self._bounds(queries, query_ids)
        active = np.arange(len(query_ids))
        for blocks in np.argsort(-bounds, axis=1).T:
            bound = bounds[active, blocks[active]]
            active = active[
                (bound > 0)
                & (bound + _ROUNDING_TOLERANCE >= -top_k.kth[query_ids[active]])
            ]
            if not len(active):
                break
            active_queries = query_ids[active]
            active_blocks = blocks[active]
            similarities = self._cosines(queries, active_queries, active_blocks)
            query_idx, slots = np.nonzero(similarities)
            rows = self._rows[active_blocks[query_idx] * BLOCK_ROWS + slots]
            top_k.offer(
                active_queries[query_idx], rows, -similarities[query_idx, slots]
            )

    def _bounds(self, queries: SparseRows, query_ids: np.ndarray) -> np.ndarray:
        """Return an upper bound on cosine similarity for each selected query and every block."""
        query_idx, entry_idx = expand_ranges(
            queries.offsets[query_ids], queries.offsets[query_ids + 1]
        )
        first_cells = queries.terms[entry_idx] * self._blocks
        term_idx, cell_idx = expand_ranges(
            *np.searchsorted(self._cells, [first_cells, first_cells + self._blocks])
        )
        bins = query_idx[term_idx] * self._blocks + self._cells[cell_idx] % self._blocks
        products = queries.weights[entry_idx[term_idx]] * self._maxima[cell_idx]
        return np.bincount(bins, products, len(query_ids) * self._blocks).reshape(
            len(query_ids), -1
        )

    def _cosines(
        self, queries: SparseRows, query_ids: np.ndarray, blocks: np.ndarray
    ) -> np.ndarray:
        """Return each selected query's cosine similarity to every row in its given block."""
        query_idx, entry_idx = expand_ranges(
            queries.offsets[query_ids], queries.offsets[query_ids + 1]
        )
        cells = queries.terms[entry_idx] * self._blocks + blocks[query_idx]
        term_idx, posting_idx = expand_ranges(
            *self._starts[np.searchsorted(self._cells, [cells, cells + 1])]
        )
        bins = query_idx[term_idx] * BLOCK_ROWS + self._seats[posting_idx]
        products = queries.weights[entry_idx[term_idx]] * self._weights[posting_idx]
        return np.bincount(bins, products, len(query_ids) * BLOCK_ROWS).reshape(
            len(query_ids), -1
        )
