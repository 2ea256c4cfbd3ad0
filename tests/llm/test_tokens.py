import os
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, pre_tokenizers

from marquee.llm import queries
from marquee.llm.tokens.bpe import decode_tokens, encode_texts, load_codec
from marquee.llm.tokens.counting import PieceAutomaton, count_tokens
from tests.llm.corpus import (
    SYLLABLES,
    TEXTS_SCHEMA,
    make_edge_case_texts,
    generate_text,
    read_rows,
)
from tests.support import assert_same_rows, create_dataframe

FRAGMENTS = [*" \n\t\r\x1c\x85\xa0　​'stmdSé1²٣!-字😀́\0", "  ", "re", "ve", "ll"]
FRAGMENTS += ["the", "ing", "aaaa", "<|endoftext|>", "<|endof", "text|>"]
EDGE_CASE_TEXTS = (
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text()
)
PIECES = st.sets(st.text("abé", min_size=1, max_size=4), max_size=12)


@pytest.fixture(scope="module")
def codec(byte_pair_path):
    return load_codec(byte_pair_path)


@pytest.fixture(scope="module")
def library(byte_pair_path):
    return Tokenizer.from_file(byte_pair_path)


def encode_with_reference(tokenizer, texts) -> list[list[int]]:
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def count_greedy_tokens(
    word: str,
    initial_pieces: set[str],
    continuation_pieces: set[str],
    max_piece_length: int,
) -> int:
    start = num_tokens = 0
    while start < len(word):
        ends = range(min(len(word), start + max_piece_length), start, -1)
        end = next(
            (
                end
                for end in ends
                if word[start:end] in (continuation_pieces if start else initial_pieces)
            ),
            None,
        )
        if end is None:
            return 0
        start, num_tokens = end, num_tokens + 1
    return num_tokens


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(EDGE_CASE_TEXTS, min_size=1, max_size=6))
def test_encoding_matches_reference_and_round_trips(codec, library, texts):
    encoded = codec.encode(pa.array(texts))
    assert encoded.to_pylist() == encode_with_reference(library, texts)
    assert codec.decode(encoded).to_pylist() == texts


def test_encoding_matches_reference_across_word_lengths_and_unicode_planes(
    codec, library
):
    long_word = generate_text(0, 900).replace(" ", "")
    texts = [
        word[:size]
        for word in (long_word, "=" * 5000)
        for size in [*range(300), 512, 5000]
    ]
    code_points = [cp for cp in range(0, 0x32400, 7) if not 0xD800 <= cp < 0xE000]
    texts.append("".join(f"a{chr(cp)}'s" for cp in code_points))
    assert codec.encode(pa.array(texts)).to_pylist() == encode_with_reference(
        library, texts
    )


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(90, 260) | st.integers(0, 51_000), max_size=12))
def test_decoding_arbitrary_ids_matches_reference(codec, library, token_ids):
    decoded = codec.decode(
        pa.array([token_ids, None, [None, -1]], pa.list_(pa.int32()))
    )
    assert decoded.to_pylist() == [
        library.decode(token_ids, skip_special_tokens=False),
        "",
        "",
    ]


def test_load_codec_rejects_unsupported_vocabulary(byte_pair_path):
    with pytest.raises(ValueError, match="plain byte-level"):
        load_codec(os.path.join(os.path.dirname(byte_pair_path), "word_bpe_49k.json"))


def test_encodes_and_decodes_edge_case_texts(spark, codec, library):
    doc_ids, texts = zip(*make_edge_case_texts())
    decoded_df = decode_tokens(
        encode_texts(
            create_dataframe(spark, TEXTS_SCHEMA, make_edge_case_texts()), codec
        ),
        codec,
    )
    expected = zip(
        doc_ids,
        texts,
        encode_with_reference(library, texts),
        (text or "" for text in texts),
    )
    assert_same_rows(decoded_df, list(expected))


def test_bpe_query_matches_reference_and_encodes_once(spark, corpus, library):
    doc_ids, texts = zip(*read_rows(corpus, "documents", "doc_id", "text"))
    expected = [
        (
            doc_id,
            len(token_ids),
            sha256(np.array(token_ids, "<u4")).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text, token_ids in zip(
            doc_ids, texts, encode_with_reference(library, texts)
        )
    ]
    digests_df = queries.byte_pair_digests(spark, corpus)
    assert (
        digests_df._jdf.queryExecution().executedPlan().toString().count("in_chunks(")
        == 1
    )
    assert_same_rows(digests_df, expected)


@settings(max_examples=400, deadline=None, database=None)
@given(PIECES, PIECES, st.lists(st.text("abé", min_size=1, max_size=9), max_size=8))
def test_automaton_counts_match_greedy_tokenization(
    initial_pieces, continuation_pieces, words
):
    initial_pieces, continuation_pieces = initial_pieces | {
        "a",
        "b",
    }, continuation_pieces | {"a"}
    automaton = PieceAutomaton(initial_pieces, continuation_pieces)
    expected = [
        count_greedy_tokens(word, initial_pieces, continuation_pieces, 4)
        for word in words
    ]
    assert [automaton.count(word.encode()) for word in words] == expected


def test_counts_tokens_in_edge_case_texts(spark):
    pieces = {*SYLLABLES, "kalo", "kalomi", "a", "aaa"}
    automaton = PieceAutomaton.from_word_pieces(
        [*pieces, *(f"##{piece}" for piece in pieces)]
    )
    expected = []
    for doc_id, text in make_edge_case_texts():
        counts = [
            count_greedy_tokens(word, pieces, pieces, 6)
            for word in (text or "").split()
        ]
        expected.append(
            (doc_id, len(counts), sum(counts) + counts.count(0), counts.count(0))
        )
    counts_df = count_tokens(
        create_dataframe(spark, TEXTS_SCHEMA, make_edge_case_texts()), automaton
    )
    assert_same_rows(counts_df.drop("text"), expected)


def test_token_counts_query_matches_reference_wordpiece(spark, corpus, word_piece_path):
    model = SentencePieceProcessor(model_file=word_piece_path)
    normal_pieces = [
        model.id_to_piece(n) for n in range(3, len(model)) if not model.is_byte(n)
    ]
    pieces = {piece[1:] if piece[0] == "▁" else f"\1{piece}" for piece in normal_pieces}
    pieces |= {piece for piece in normal_pieces if len(piece) == 1 and piece != "▁"}
    vocab = {piece: token_id for token_id, piece in enumerate(["\2", *pieces])}
    options = {"continuing_subword_prefix": "\1", "max_input_chars_per_word": 10**6}
    tokenizer = Tokenizer(models.WordPiece(vocab, unk_token="\2", **options))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()

    doc_ids, texts = zip(*read_rows(corpus, "documents", "doc_id", "text"))
    encoded = zip(doc_ids, texts, encode_with_reference(tokenizer, texts))
    expected = [
        (doc_id, len(text.split()), len(token_ids), token_ids.count(0))
        for doc_id, text, token_ids in encoded
    ]
    assert_same_rows(queries.token_counts(spark, corpus), expected)
