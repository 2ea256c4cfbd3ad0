"""Run-length compressed Burrows-Wheeler transform (BWT) index and matching statistics for passages.

The BWT of repetitive text has few runs, and the index stores only a few integers per run
(Gagie, Navarro and Prezza, "Fully functional suffix trees and optimal text searching in BWT-runs
bounded space", 2020). A suffix shares its longest common prefix (LCP) with the suffix directly
above or below it in sorted order. When LF-mapping steps one byte to the left, rows within a run
stay adjacent and their LCP grows by one. A row only gets a new neighbour at a run boundary, namely
the end of the nearest run of the same byte, so suffixes only need to be sampled at run boundaries.
"""

from collections.abc import Sequence

import numpy as np

from marquee.llm.batches import sliding_uint64, sizes_to_offsets

_SEPARATOR = 1


class RunLengthIndex:
    """An index of concatenated passages that start at `offsets`, each followed by a separator."""

    def __init__(self, passages: Sequence[bytes]):
        self.offsets = sizes_to_offsets([len(passage) + 1 for passage in passages])
        ends = self.offsets[1:] - 1
        data = np.frombuffer(b"\0".join([*passages, b""]), np.uint8)
        alphabet = np.cumsum(np.bincount(data) > 0, dtype=np.uint16) + _SEPARATOR
        symbols = alphabet[data]
        symbols[ends] = _SEPARATOR

        suffix_array = build_suffix_array(symbols)
        bwt = symbols[suffix_array - 1]
        self._end_rows = np.argsort(suffix_array[: len(passages)])
        self._first_rows = np.flatnonzero(np.r_[True, bwt[1:] != bwt[:-1]])
        self._lengths = np.diff(self._first_rows, append=len(bwt))
        self._run_numbers = _RunLookup(self._first_rows, len(bwt))
        run_heads = bwt[self._first_rows]
        first_samples = suffix_array[self._first_rows]
        last_samples = suffix_array[self._first_rows + self._lengths - 1]

        # LF-mapping sends each run to a contiguous block of rows starting at its target.
        by_symbol = np.argsort(run_heads, kind="stable")
        self._targets = np.empty_like(by_symbol)
        self._targets[by_symbol] = sizes_to_offsets(self._lengths[by_symbol])[:-1]

        same_symbol = run_heads[by_symbol[:-1]] == run_heads[by_symbol[1:]]
        upper = by_symbol[:-1][same_symbol]
        lower = by_symbol[1:][same_symbol]
        remaining_bytes = np.repeat(ends, np.diff(self.offsets)) - np.arange(len(data))
        lcp = 1 + _common_prefix_lengths(
            data, remaining_bytes, last_samples[upper], first_samples[lower]
        )
        self._match_above, self._match_below = np.zeros((2, self.runs), np.int32)
        self._match_above[lower] = self._match_below[upper] = lcp

    @property
    def runs(self) -> int:
        """The number of BWT runs, which dominates the size of the index."""
        return len(self._first_rows)

    def matching_statistics(self) -> np.ndarray:
        """Return the length of the longest substring at each position that also occurs elsewhere.

        All passages are traversed through the BWT in lockstep, from last byte to first.
        """
        sizes = np.diff(self.offsets) - 1
        longest_first = np.argsort(-sizes)
        rows = self._end_rows[longest_first]
        positions = self.offsets[longest_first + 1] - 1
        lcp_above = lcp_below = np.zeros(len(rows), np.int32)
        statistics = np.zeros(self.offsets[-1], np.int32)
        for num_active in np.searchsorted(
            -sizes[longest_first], -np.arange(sizes.max())
        ):
            rows = rows[:num_active]
            positions = positions[:num_active] - 1
            run = self._run_numbers.of(rows)
            run_offset = rows - self._first_rows[run]
            is_last = run_offset == self._lengths[run] - 1
            lcp_above = np.where(
                run_offset == 0, self._match_above[run], lcp_above[:num_active] + 1
            )
            lcp_below = np.where(
                is_last, self._match_below[run], lcp_below[:num_active] + 1
            )
            rows = self._targets[run] + run_offset
            statistics[positions] = np.maximum(lcp_above, lcp_below)
        return statistics


class _RunLookup:
    """Constant-time row-to-run lookup, using rank queries on a bit vector of run starts."""

    def __init__(self, first_rows: np.ndarray, num_rows: int):
        is_run_start = np.zeros(num_rows + -num_rows % 64, bool)
        is_run_start[first_rows] = True
        self._words = np.packbits(is_run_start).view(">u8").astype(np.uint64)
        self._before = sizes_to_offsets(np.bitwise_count(self._words)) - 1

    def of(self, rows: np.ndarray) -> np.ndarray:
        """Return the index of the run containing each row."""
        word_index = rows >> 6
        shift = (~rows & 63).view(np.uint64)
        return self._before[word_index] + np.bitwise_count(
            self._words[word_index] >> shift
        )


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling on tied suffixes. Symbols must be positive."""
    size = len(symbols)
    symbol_bits = int(symbols.max()).bit_length()
    index_bits = size.bit_length()
    prefix_length = (63 - index_bits) // symbol_bits
    padded = np.r_[symbols, np.zeros(prefix_length, symbols.dtype)]
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys = keys << symbol_bits | padded[offset : offset + size]

    suffix_array = np.empty(size, np.int64)
    ranks = np.zeros(size + 1, np.int32)
    rows = suffixes = np.arange(size)
    while len(rows):
        keys, suffixes = _sort_pairs(keys, suffixes, index_bits)
        is_boundary = np.r_[True, keys[1:] != keys[:-1], True]
        rank = np.maximum.accumulate(rows * is_boundary[:-1]) + 1
        suffix_array[rows], ranks[suffixes] = suffixes, rank
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        rows, suffixes = rows[tied], suffixes[tied]
        keys = rank[tied] << index_bits | ranks.take(
            suffixes + prefix_length, mode="clip"
        )
        prefix_length *= 2
    return suffix_array


def _sort_pairs(
    keys: np.ndarray, values: np.ndarray, value_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort pairs by key, packing each into an int64 if they fit, which is several times faster."""
    if int(keys.max()).bit_length() + value_bits > 63:
        order = np.argsort(keys)
        return keys[order], values[order]
    packed = np.sort(keys << value_bits | values)
    return packed >> value_bits, packed & ((1 << value_bits) - 1)


def _common_prefix_lengths(
    data: np.ndarray, remaining_bytes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each pair of positions, capped by their `remaining_bytes`."""
    words = sliding_uint64(data).copy()
    max_lengths = np.minimum(remaining_bytes[left], remaining_bytes[right])
    lengths = np.zeros(len(left), np.int64)
    active = np.arange(len(left))
    while len(active):
        matched_bytes = lengths[active]
        difference = (
            words[left[active] + matched_bytes] ^ words[right[active] + matched_bytes]
        )
        trailing_zeros = np.bitwise_count(~difference & (difference - np.uint64(1)))
        lengths[active] = matched_bytes + trailing_zeros // 8
        active = active[(difference == 0) & (matched_bytes + 8 < max_lengths[active])]
    return np.minimum(lengths, max_lengths)
