"""Tokenization and sparse vectorization of text.

A term is a word (a lower-cased run of letters and numbers) or its stem. Stemming lets examples
match word forms that none of them contains, in any language that inflects with suffixes.
"""

import sys
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marquee.functions.arrays import to_list_array
from marquee.llm.batches import flatten_bytes, sizes_to_offsets
from marquee.llm.characters import LETTER, NUMBER, CharacterClasses, extract_words

SPARSE_VECTOR_TYPE = "array<struct<term: long, weight: double>>"

# A stem is a word prefix of this length, followed by an asterisk.
STEM_LETTERS = 5

# IDF for out-of-vocabulary words, equivalent to a term found in a third of all documents.
OTHER_WORDS_IDF = 2.0


class SparseRows(NamedTuple):
    """Sparse vectors in CSR format, where `offsets` delimits each row's terms and weights."""

    offsets: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    @classmethod
    def from_arrow(cls, vectors: pa.Array) -> Self:
        """Build from an Arrow array of `SPARSE_VECTOR_TYPE`."""
        terms, weights = (field.to_numpy() for field in vectors.flatten().flatten())
        return cls(
            sizes_to_offsets(pc.list_value_length(vectors).to_numpy()), terms, weights
        )

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow array of `SPARSE_VECTOR_TYPE`."""
        entries = pa.StructArray.from_arrays(
            [self.terms, self.weights], ["term", "weight"]
        )
        return to_list_array(entries, np.diff(self.offsets))

    @property
    def size(self) -> int:
        """The number of vectors."""
        return len(self.offsets) - 1

    def owners(self) -> np.ndarray:
        """Return the row index of each entry."""
        return np.repeat(np.arange(self.size), np.diff(self.offsets))

    def tf_idf(self, idf: np.ndarray) -> Self:
        """Convert counts to L2-normalized TF-IDF vectors, weighting by (1 + log count) * idf.

        A text's out-of-vocabulary words are pooled into one term that matches no other text but
        contributes to the norm, so one incidental match gives a lower similarity than several.
        """
        in_vocab = self.terms < len(idf)
        row_indices = self.owners()
        weights = (1 + np.log(self.weights)) * np.append(idf, OTHER_WORDS_IDF)[
            self.terms
        ]
        normalized = (
            weights[in_vocab]
            / np.sqrt(np.bincount(row_indices, weights**2))[row_indices[in_vocab]]
        )
        return SparseRows(
            sizes_to_offsets(in_vocab)[self.offsets], self.terms[in_vocab], normalized
        )


@dataclass(frozen=True)
class Vocabulary:
    """The terms used as features when comparing texts."""

    terms: pa.Array
    characters: CharacterClasses

    def count(self, texts: pa.Array) -> SparseRows:
        """Count terms per text, mapping all out-of-vocabulary words to one extra term id."""
        tokens, text_indices = extract_terms(texts, self.characters)
        term_ids = pc.index_in(tokens, self.terms).fill_null(len(self.terms)).to_numpy()
        packed_keys, counts = np.unique(
            text_indices << 32 | term_ids, return_counts=True
        )
        offsets = np.searchsorted(packed_keys >> 32, np.arange(len(texts) + 1))
        return SparseRows(offsets, packed_keys & 0xFFFFFFFF, counts.astype(float))


def extract_terms(
    texts: pa.Array, characters: CharacterClasses
) -> tuple[pa.Array, np.ndarray]:
    """Return all terms and the index of each term's source text. Texts must be valid UTF-8."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts.cast(pa.large_string())))
    classes = characters.of_bytes(data)
    words, text_indices = extract_words(
        data, offsets, (classes == LETTER) | (classes == NUMBER)
    )
    word_strings = words.view(pa.large_string())
    has_stem = pc.utf8_length(word_strings).to_numpy() >= STEM_LETTERS
    stems = pc.utf8_replace_slice(
        word_strings.filter(has_stem), STEM_LETTERS, sys.maxsize, "*"
    )
    return (
        pa.concat_arrays([words, stems.view(words.type)]),
        np.r_[text_indices, text_indices[has_stem]],
    )
