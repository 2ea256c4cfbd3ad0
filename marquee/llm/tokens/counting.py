"""Count greedy longest-match WordPiece tokens in linear time, without materializing them.

The vocabulary is stored as a byte trie. When the next byte has no transition, a failure link points
to the node for the suffix left after popping the longest matching pieces. Each link stores the
number of pieces popped. No byte is read twice (Song et al., "Fast WordPiece tokenization", 2021).
"""

from collections import defaultdict, deque
from collections.abc import Iterable
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from marquee.llm.batches import flatten_bytes, map_texts
from marquee.llm.characters import (
    SPACE,
    CharacterClasses,
    character_classes,
    extract_words,
)
from marquee.llm.documents import with_struct_fields

# Trie roots for word-initial and continuation pieces, and the sentinel for a failed match.
_START, _INSIDE, _NOWHERE = 0, 1, -1

_COUNTS_SCHEMA = "n_words long, n_tokens long, n_unknown long"


class PieceAutomaton:
    """A trie of word-initial and continuation pieces, with failure links."""

    def __init__(self, initial_pieces: Iterable[str], continuations: Iterable[str]):
        self._edges: dict[int, int] = {}
        terminal_nodes = {self._insert(_START, piece) for piece in initial_pieces}
        terminal_nodes |= {self._insert(_INSIDE, piece) for piece in continuations}
        self._failure = [_NOWHERE] * (len(self._edges) + 2)
        self._popped = [0] * len(self._failure)
        self._link(terminal_nodes)

    @classmethod
    def from_word_pieces(cls, pieces: Iterable[str], prefix: str = "##") -> Self:
        """Build from a piece list, such as a `vocab.txt`, where `prefix` marks continuations."""
        pieces = set(pieces)
        continuations = {piece for piece in pieces if piece.startswith(prefix)}
        return cls(
            pieces - continuations,
            (piece.removeprefix(prefix) for piece in continuations),
        )

    @classmethod
    def from_sentencepiece(cls, path: str) -> Self:
        """Build from a SentencePiece model's normal pieces, where "▁" marks the start of a word.

        As in WordPiece vocabularies, any single character may also start a word.
        """
        model = SentencePieceProcessor(model_file=path)
        pieces = [
            model.id_to_piece(piece_id)
            for piece_id in range(len(model))
            if not (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_byte(piece_id)
            )
        ]
        continuations = [piece for piece in pieces if not piece.startswith("▁")]
        initial_pieces = [piece[1:] for piece in pieces if piece.startswith("▁")]
        return cls(
            initial_pieces + [piece for piece in continuations if len(piece) == 1],
            continuations,
        )

    def count(self, word: bytes) -> int:
        """Return the number of pieces in a word, or 0 if it cannot be fully tokenized."""
        get_child = self._edges.get
        failure = self._failure
        popped = self._popped
        node, num_pieces = _START, 0
        for byte in word:
            while (child := get_child(node << 8 | byte)) is None:
                node, num_pieces = failure[node], num_pieces + popped[node]
                if node == _NOWHERE:
                    return 0
            node = child
        while node not in (_INSIDE, _NOWHERE):
            node, num_pieces = failure[node], num_pieces + popped[node]
        return num_pieces if node == _INSIDE else 0

    def _insert(self, node: int, piece: str) -> int:
        for byte in piece.encode():
            node = self._edges.setdefault(node << 8 | byte, len(self._edges) + 2)
        return node

    def _link(self, terminal_nodes: set[int]) -> None:
        """Compute the failure links and their pop counts in breadth-first order."""
        children = defaultdict(list)
        for edge, child in self._edges.items():
            children[edge >> 8].append((edge & 0xFF, child))
        queue = deque([_START, _INSIDE])
        while queue:
            parent = queue.popleft()
            for byte, child in children[parent]:
                queue.append(child)
                link = (
                    (_INSIDE, 1)
                    if child in terminal_nodes
                    else self._fall_back(parent, byte)
                )
                self._failure[child], self._popped[child] = link

    def _fall_back(self, node: int, byte: int) -> tuple[int, int]:
        """Follow failure links until `byte` matches, and return the next node and the pop count."""
        num_pieces = 0
        while self._failure[node] != _NOWHERE:
            node, num_pieces = self._failure[node], num_pieces + self._popped[node]
            if (child := self._edges.get(node << 8 | byte)) is not None:
                return child, num_pieces
        return _NOWHERE, 0


def count_tokens(docs: DataFrame, vocabulary: PieceAutomaton) -> DataFrame:
    """Add `n_words`, `n_tokens` and `n_unknown` counts for the full `text`. Requires no shuffle.

    Words are split on Unicode whitespace and have no length limit. A word that cannot be tokenized
    counts as one token and is included in `n_unknown`. Null and empty texts get zero counts. Rows
    are counted independently, so ids and duplicates have no effect. Other columns pass through,
    and existing columns with the output names are replaced. Empty input returns no rows.
    """
    count_batch = partial(
        _count_texts, vocabulary=vocabulary, characters=character_classes()
    )
    return with_struct_fields(docs, map_texts(count_batch, "text", _COUNTS_SCHEMA))


def _count_texts(
    texts: pa.Array, vocabulary: PieceAutomaton, characters: CharacterClasses
) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    words, row_idx = extract_words(data, offsets, characters.of_bytes(data) != SPACE)
    encoded_words = words.dictionary_encode()
    counts = np.fromiter(
        map(vocabulary.count, encoded_words.dictionary.to_pylist()), np.int64
    )
    pieces_per_word = counts[encoded_words.indices.to_numpy()]
    weights = {
        "n_words": None,
        "n_tokens": np.maximum(pieces_per_word, 1),
        "n_unknown": pieces_per_word == 0,
    }
    totals = [
        np.bincount(row_idx, w, len(texts)).astype(np.int64) for w in weights.values()
    ]
    return pa.StructArray.from_arrays(totals, list(weights))
