"""Content-defined anchors: short substrings that identical byte windows are guaranteed to share.

A window's anchor, or minimizer, is its fixed-length substring with the smallest hash. Adjacent
windows usually share an anchor, so a text can be represented by a small number of window ranges.
"""

from typing import NamedTuple

import numpy as np

from marquee.llm.batches import sliding_uint64, sizes_to_offsets

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_HALF = np.uint64(0xFFFFFFFF)


class AnchorRanges(NamedTuple):
    """Ranges of windows in a `text` that share an `anchor`, with start offsets in [first, stop).

    `times` is the number of positions at which the anchor is selected within the range.
    """

    text: np.ndarray
    first: np.ndarray
    stop: np.ndarray
    anchor: np.ndarray
    times: np.ndarray


def find_anchor_ranges(
    texts: list[bytes], window: int, anchor_bytes: int
) -> AnchorRanges:
    """Group consecutive windows into ranges by anchor. Texts must be at least `window` bytes."""
    offsets = sizes_to_offsets([len(text) for text in texts])
    hashes = _substring_hashes(np.frombuffer(b"".join(texts), np.uint8), anchor_bytes)
    packed_keys = hashes & ~_LOW_HALF | np.arange(len(hashes), dtype=np.uint64)
    minimizers = _sliding_minimum(packed_keys, window - anchor_bytes + 1)

    is_run_start = np.r_[True, minimizers[1:] != minimizers[:-1]]
    is_run_start[offsets[:-1]] = True
    start = np.flatnonzero(is_run_start)
    text = np.searchsorted(offsets, start, "right") - 1
    stop = np.minimum(np.r_[start[1:], len(minimizers)], offsets[text + 1] - window + 1)
    text, start, stop = [values[start < stop] for values in (text, start, stop)]
    anchor = hashes[minimizers[start] & _LOW_HALF].view(np.int64)

    edges = np.flatnonzero(
        np.r_[True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]), True]
    )
    first, last = edges[:-1], edges[1:] - 1
    offset = offsets[text[first]]
    return AnchorRanges(
        text[first],
        start[first] - offset,
        stop[last] - offset,
        anchor[first],
        np.diff(edges),
    )


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of `length` bytes by combining the hashes of shorter substrings."""
    hashed_len = min(length, 8)
    hashes = sliding_uint64(data)[: len(data) - hashed_len + 1] << np.uint64(
        64 - 8 * hashed_len
    )
    while hashed_len < length:
        step = min(hashed_len, length - hashed_len)
        hashes = _mix_hash(hashes[:-step]) + hashes[step:]
        hashed_len += step
    return _mix_hash(hashes)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    return (values ^ values >> np.uint64(29)) * _MULTIPLIER


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
