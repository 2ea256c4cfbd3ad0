"""Byte-level BPE encoding and decoding, with the same results as the `tokenizers` library."""

import json
import re
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from marquee.functions.arrays import to_list_array
from marquee.llm.batches import (
    CHUNK_BYTES,
    chunk_by_size,
    split_at_offsets,
    flatten_bytes,
    map_texts,
    sizes_to_offsets,
)
from marquee.llm.characters import CharacterClasses, character_classes
from marquee.llm.documents import with_struct_fields
from marquee.llm.tokens.merging import EMPTY_SLOT, MergeRules
from marquee.llm.tokens.splitting import find_word_boundaries


@dataclass(frozen=True)
class BytePairCodec:
    """A byte-level BPE codec with byte-to-id and id-to-bytes lookups and merge rules."""

    byte_ids: np.ndarray
    merges: MergeRules
    spellings: pa.Array
    added_ids: dict[bytes, int]
    characters: CharacterClasses

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids. Each distinct word is encoded only once."""
        data, offsets = flatten_bytes(texts)
        added_spans = self._find_added(data, offsets)
        is_boundary = find_word_boundaries(
            data, self.characters.of_bytes(data), np.r_[offsets, added_spans.ravel()]
        )
        for start, stop in added_spans:
            is_boundary[start + 1 : stop] = False
        boundaries = np.flatnonzero(is_boundary)
        words = split_at_offsets(data, boundaries).dictionary_encode()
        encoded = self._encode_words(words.dictionary).take(words.indices)
        text_starts = encoded.offsets.take(np.searchsorted(boundaries, offsets))
        return pa.ListArray.from_arrays(text_starts, encoded.values)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        empty_token_id = len(self.spellings) - 1
        sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        texts = []
        for rows in chunk_by_size(sizes, CHUNK_BYTES // 4):
            ids = pc.list_flatten(id_lists[rows]).fill_null(empty_token_id).to_numpy()
            valid_ids = np.where(
                (ids >= 0) & (ids < empty_token_id), ids, empty_token_id
            )
            data, offsets = flatten_bytes(self.spellings.take(valid_ids))
            raw_texts = split_at_offsets(
                data, offsets[sizes_to_offsets(sizes[rows])]
            ).to_pylist()
            texts.append(
                pa.array(
                    [text.decode(errors="replace") for text in raw_texts], pa.string()
                )
            )
        return pa.concat_arrays(texts)

    def _find_added(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the (start, stop) span of each added token, using leftmost-longest matching."""
        alternatives = map(re.escape, sorted(self.added_ids, key=len, reverse=True))
        pattern = re.compile(b"|".join(alternatives) or b"(?!)")
        buffer = data.tobytes()
        text_bounds = pairwise(offsets.tolist())
        spans = [
            match.span()
            for bounds in text_bounds
            for match in pattern.finditer(buffer, *bounds)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = flatten_bytes(words)
        tokens = self.byte_ids[data]
        self.merges.apply(tokens, offsets)
        for word_idx in np.flatnonzero(
            pc.is_in(words, pa.array(list(self.added_ids), words.type))
        ):
            tokens[offsets[word_idx] : offsets[word_idx + 1]] = EMPTY_SLOT
            tokens[offsets[word_idx]] = self.added_ids[words[word_idx].as_py()]
        has_token = tokens != EMPTY_SLOT
        return to_list_array(
            tokens[has_token], np.diff(sizes_to_offsets(has_token)[offsets])
        )


def load_codec(path: str) -> BytePairCodec:
    """Load a codec from a `tokenizers` JSON file, ignoring its truncation and padding settings."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    _require_plain_byte_level(spec)
    vocab = spec["model"]["vocab"]
    char_to_byte = _byte_alphabet()
    rules = spec["model"]["merges"]
    pairs = (rule.split(" ") if isinstance(rule, str) else rule for rule in rules)
    added_ids = {
        token["content"].encode(): token["id"] for token in spec["added_tokens"]
    }
    id_to_bytes = {token_id: text for text, token_id in added_ids.items()}
    for token, token_id in vocab.items():
        if token_id not in id_to_bytes:
            id_to_bytes[token_id] = bytes(map(char_to_byte.get, token))
    return BytePairCodec(
        np.array(
            [vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
            np.int32,
        ),
        MergeRules(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        ),
        pa.array(
            [id_to_bytes.get(n, b"") for n in range(max(id_to_bytes) + 2)],
            pa.large_binary(),
        ),
        added_ids,
        character_classes(),
    )


def encode_texts(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add a `token_ids` column that encodes the full `text`. Requires no shuffle.

    Special tokens are not inserted, but any that appear in the text are mapped to their ids. Null
    and empty texts produce an empty list. Rows are encoded independently, so ids and duplicates
    have no effect. Other columns pass through, and an existing `token_ids` column is replaced.
    Empty input returns no rows.
    """

    def encode(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([codec.encode(texts)], ["token_ids"])

    return with_struct_fields(docs, map_texts(encode, "text", "token_ids array<int>"))


def decode_tokens(df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add a `decoded` column with the text decoded from `token_ids`, including special tokens.

    Null ids, unknown ids and null lists decode to an empty string. Invalid UTF-8, such as from a
    list truncated mid-character, is replaced with U+FFFD.
    """

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return codec.decode(id_lists)

    return df.withColumn("decoded", decode("token_ids"))


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes: visible Latin-1 as is, the rest from U+0100 upwards."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(n): b for n, b in enumerate(remapped, 256)
    }


def _require_plain_byte_level(spec: dict) -> None:
    """Reject options that would make `tokenizers` encode differently from this codec."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    is_supported = (
        (model["type"], pre_tokenizer.get("type"), spec["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(map(model.get, model_options))
        and not any(
            token[option] for token in spec["added_tokens"] for option in token_options
        )
    )
    if not is_supported:
        raise ValueError(
            "only plain byte-level BPE, without a normalizer, is supported"
        )
