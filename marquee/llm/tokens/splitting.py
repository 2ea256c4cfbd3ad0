r"""Pre-tokenization: split text into the words that byte-level BPE encodes independently.

This is a vectorized equivalent of the standard pattern:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import numpy as np

from marquee.llm.characters import SPACE, is_continuation

# Suffixes that form a separate word together with a preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def find_word_boundaries(
    data: np.ndarray, classes: np.ndarray, forced_splits: np.ndarray
) -> np.ndarray:
    """Return a word boundary mask, including the end position. No word crosses `forced_splits`."""
    is_forced = np.zeros(len(data) + 1, bool)
    is_forced[forced_splits] = True
    is_boundary = is_forced.copy()
    is_boundary[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last whitespace character before a word. If it is a space, attach it to the word.
    is_space = classes == SPACE
    word_starts = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_forced[1:-1]) + 1
    last_space = word_starts - 1
    for _ in range(2):
        last_space -= is_continuation(data[last_space])
    is_boundary[last_space] = True
    is_boundary[word_starts[data[last_space] == ord(" ")]] = False

    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes[apostrophes + len(suffix) < len(data)]
        for offset, byte in enumerate(suffix, 1):
            matches = matches[
                (data[matches + offset] == byte) & ~is_forced[matches + offset]
            ]
        is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = False, True
    return is_boundary
