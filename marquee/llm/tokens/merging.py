"""Apply BPE merges to words using a segment tree over the ranks of adjacent pairs.

Leaf i of a word's tree stores rank * width + i for the pair starting at position i, and each
internal node stores the minimum of its children. The root therefore identifies the leftmost pair
with the lowest rank. A merge updates three leaves and propagates each update to the root, so a word
of n bytes takes O(n log n) in the worst case.
"""

import numpy as np
import pandas as pd

from marquee.llm.batches import expand_ranges

# Sentinel for a position with no token.
EMPTY_SLOT = -1

# Words shorter than MAX_SHARED_WIDTH are merged in vectorized batches of SLAB_POSITIONS positions.
MAX_SHARED_WIDTH = 256
SLAB_POSITIONS = 1 << 16


class MergeRules:
    """BPE merge rules in rank order, given as (left, right, merged) token ids."""

    def __init__(self, rules: list[tuple[int, int, int]]):
        self._results = np.array([result for _, _, result in rules], np.int64)
        self._ranks = {
            left << 32 | right: rank for rank, (left, right, _) in enumerate(rules)
        }
        self._never = len(rules)
        self._pairs = pd.Index(list(self._ranks), dtype=np.int64)
        self._pair_ranks = np.array([*self._ranks.values(), self._never])

    def apply(self, tokens: np.ndarray, offsets: np.ndarray) -> None:
        """Merge each word delimited by `offsets` in place, marking freed positions `EMPTY_SLOT`."""
        starts = offsets[:-1]
        stops = offsets[1:]
        sizes = np.diff(offsets)
        for width in (1 << bits for bits in range(2, MAX_SHARED_WIDTH.bit_length())):
            word_indices = np.flatnonzero((width // 2 <= sizes) & (sizes < width))
            for batch_start in range(0, len(word_indices), SLAB_POSITIONS // width):
                batch = word_indices[
                    batch_start : batch_start + SLAB_POSITIONS // width
                ]
                row_idx, token_idx = expand_ranges(starts[batch], stops[batch])
                grid_idx = row_idx * width + token_idx - starts[batch][row_idx]
                grid = np.full(len(batch) * width, EMPTY_SLOT)
                grid[grid_idx] = tokens[token_idx]
                self._merge_side_by_side(grid, width)
                tokens[token_idx] = grid[grid_idx]
        for word_idx in np.flatnonzero(sizes >= MAX_SHARED_WIDTH):
            span = slice(starts[word_idx], stops[word_idx])
            tokens[span] = self._merge_alone(tokens[span].tolist())

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pair_ranks[self._pairs.get_indexer(left << 32 | right)]

    def _trees(self, grid: np.ndarray, width: int) -> np.ndarray:
        """Build a tree of 2 * width nodes per row, rooted at 1. Rows must end in `EMPTY_SLOT`."""
        trees = np.zeros((len(grid) // width, 2 * width), np.int64)
        ranks = self._rank(grid, np.roll(grid, -1)).reshape(-1, width)
        trees[:, width:] = ranks * width + np.arange(width)
        level = width
        while level := level // 2:
            children = trees[:, 2 * level : 4 * level]
            trees[:, level : 2 * level] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        return trees.ravel()

    def _merge_side_by_side(self, grid: np.ndarray, width: int) -> None:
        """Merge all words in the grid, applying one merge per word in each vectorized iteration."""
        trees = self._trees(grid, width)
        next_pos = np.arange(len(grid)) + 1
        prev_pos = np.arange(len(grid)) - 1
        prev_pos[::width] += width
        row_starts = np.arange(0, len(grid), width)
        while len(
            row_starts := row_starts[trees[2 * row_starts + 1] < self._never * width]
        ):
            rank, column = np.divmod(trees[2 * row_starts + 1], width)
            left = row_starts + column
            before, right = prev_pos[left], next_pos[left]
            after = next_pos[right]
            grid[left], grid[right] = self._results[rank], EMPTY_SLOT
            next_pos[left], prev_pos[after] = after, left
            for pos in (before, left, right):
                tree_starts = 2 * row_starts
                node = width + pos - row_starts
                rank = self._rank(grid[pos], grid.take(next_pos[pos], mode="wrap"))
                trees[tree_starts + node] = min_key = rank * width + pos - row_starts
                for _ in range(width.bit_length() - 1):
                    node, min_key = node >> 1, np.minimum(
                        min_key, trees[tree_starts + (node ^ 1)]
                    )
                    trees[tree_starts + node] = min_key

    def _merge_alone(self, word: list[int]) -> list[int]:
        """Merge one long word in a scalar loop, avoiding the cost of array operations per merge."""
        width = 1 << len(word).bit_length()
        tokens = word + [EMPTY_SLOT] * (width - len(word))
        tree = memoryview(self._trees(np.array(tokens), width))
        next_pos, prev_pos = (
            memoryview(np.roll(np.arange(width), shift)) for shift in (-1, 1)
        )
        while tree[1] < self._never * width:
            rank, left = divmod(tree[1], width)
            before, right = prev_pos[left], next_pos[left]
            after = next_pos[right]
            tokens[left], tokens[right] = int(self._results[rank]), EMPTY_SLOT
            next_pos[left], prev_pos[after] = after, left
            for pos in (before, left, right):
                pair = tokens[pos] << 32 | tokens[next_pos[pos]]
                node = width + pos
                min_key = self._ranks.get(pair, self._never) * width + pos
                while node and tree[node] != min_key:
                    tree[node] = min_key
                    node, min_key = node >> 1, min(min_key, tree[node ^ 1])
        return tokens[: len(word)]
