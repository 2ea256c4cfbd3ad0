"""Classify UTF-8 bytes as letters, numbers or whitespace, and split texts into words."""

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers

from marquee.llm.batches import split_at_offsets

SPACE, OTHER, LETTER, NUMBER = range(4)

_PATTERNS = {SPACE: r"\s", LETTER: r"\p{L}", NUMBER: r"\p{N}"}
_CODE_POINTS = 0x110000


@dataclass(frozen=True)
class CharacterClasses:
    """Lookup from code point to character class, stored as ranges that start at `firsts`."""

    firsts: np.ndarray
    classes: np.ndarray

    def of_bytes(self, data: np.ndarray) -> np.ndarray:
        """Return the class of the character that each byte belongs to."""
        byte_table = np.concatenate(
            [self._look_up(np.arange(128)), np.full(128, OTHER, np.uint8)]
        )
        classes = byte_table[data]
        lead_offsets = np.flatnonzero(data >= 0xC0)
        widths = 2 + (data[lead_offsets] >= 0xE0) + (data[lead_offsets] >= 0xF0)
        for width in (2, 3, 4):
            starts = lead_offsets[
                (widths == width) & (lead_offsets + width <= len(data))
            ]
            code_points = data[starts].astype(np.int64) & (0x7F >> width)
            for i in range(1, width):
                code_points = code_points << 6 | data[starts + i] & 0x3F
            classes[starts[:, None] + np.arange(width)] = self._look_up(code_points)[
                :, None
            ]
        return classes

    def _look_up(self, code_points: np.ndarray) -> np.ndarray:
        return self.classes[np.searchsorted(self.firsts, code_points, "right") - 1]


@cache
def character_classes() -> CharacterClasses:
    """Build the class lookup with `tokenizers`, whose Unicode version may differ from Python's."""
    code_points = np.r_[:0xD800, 0xE000:_CODE_POINTS].astype("<u4")
    all_chars = code_points.tobytes().decode("utf-32-le")
    table = np.full(_CODE_POINTS, OTHER, np.uint8)
    for char_class, pattern in _PATTERNS.items():
        matched_chars = normalizers.Replace(Regex(f"[^{pattern}]+"), "").normalize_str(
            all_chars
        )
        table[np.frombuffer(matched_chars.encode("utf-32-le"), "<u4")] = char_class
    range_starts = np.flatnonzero(np.r_[True, table[1:] != table[:-1]])
    return CharacterClasses(range_starts, table[range_starts])


def is_continuation(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of UTF-8 continuation bytes."""
    return data & 0xC0 == 0x80


def extract_words(
    data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the words (maximal runs of `word_mask` within a text) and each word's text index."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = word_mask[1:] != word_mask[:-1]
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    is_word = word_mask[bounds[:-1]]
    counts = np.diff(np.searchsorted(bounds[:-1][is_word], offsets))
    return split_at_offsets(data, bounds).filter(is_word), np.repeat(
        np.arange(len(counts)), counts
    )
