from collections import Counter
from hashlib import sha256
from itertools import compress
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marquee.llm import queries
from marquee.llm.documents import to_keyed_texts
from marquee.llm.repeats.anchors import find_anchor_ranges
from marquee.llm.repeats.passages import group_candidate_passages
from marquee.llm.repeats.run_index import RunLengthIndex
from marquee.llm.repeats.substrings import remove_repeated_substrings
from tests.llm.corpus import (
    TEXTS_SCHEMA,
    replace_random_words,
    make_edge_case_texts,
    generate_text,
    read_rows,
)
from tests.support import assert_same_rows, create_dataframe

FRAGMENTS = st.sampled_from([b"a", b"b", b"\0", b"\xff", b"abaababaab"])
PASSAGES = st.lists(
    st.lists(FRAGMENTS, min_size=1, max_size=12).map(b"".join), min_size=1
)


def brute_force_dedup_substrings(rows: list[tuple], window: int) -> list[tuple]:
    """Return each row's ID, removed spans and remaining bytes by counting every sliding window."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        t[i : i + window] for t in texts for i in range(len(t) - window + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = np.zeros(len(text), bool)
        for start in range(len(text) - window + 1):
            if counts[text[start : start + window]] > 1:
                duplicate_mask[start : start + window] = True
        spans = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        results.append(
            (
                doc_id,
                list(map(tuple, spans.tolist())),
                bytes(compress(text, ~duplicate_mask)),
            )
        )
    return results


def assert_matches_brute_force(spark, rows: list[tuple], window: int) -> None:
    deduped_rows = remove_repeated_substrings(
        create_dataframe(spark, TEXTS_SCHEMA, rows), window
    ).collect()
    actual = [
        (row.doc_id, list(map(tuple, row.removed)), bytes(row.kept))
        for row in deduped_rows
    ]
    assert_same_rows(actual, brute_force_dedup_substrings(rows, window))


@settings(max_examples=150, deadline=None, database=None)
@given(PASSAGES)
def test_matching_statistics_match_brute_force(passages):
    suffixes = [passage[i:] for passage in passages for i in range(len(passage) + 1)]
    sorted_suffixes = [b"", *sorted(suffixes), b""]
    match_lengths = {}
    for previous, current, following in zip(
        sorted_suffixes, sorted_suffixes[1:], sorted_suffixes[2:]
    ):
        match_lengths[current] = max(
            len(commonprefix([current, neighbor])) for neighbor in (previous, following)
        )
    statistics = RunLengthIndex(passages).matching_statistics()
    assert statistics.tolist() == [match_lengths[suffix] for suffix in suffixes]


def test_index_handles_oversized_input():
    random_bytes = np.random.default_rng(0).bytes(2_200_000)
    passages = [
        random_bytes[i : i + 2000] for i in range(0, len(random_bytes), 2000)
    ] + [random_bytes[100:400]]
    index = RunLengthIndex(passages)
    long_matches = np.flatnonzero(index.matching_statistics() >= 200)
    assert long_matches.tolist() == [
        *range(100, 201),
        *(index.offsets[-2] + range(101)),
    ]


def test_index_compresses_near_duplicates():
    text = generate_text(0, 300)
    index = RunLengthIndex(
        [replace_random_words(text, seed, 1).encode() for seed in range(50)]
    )
    assert index.runs < 2 * RunLengthIndex([text.encode()]).runs


@settings(max_examples=100, deadline=None, database=None)
@given(PASSAGES, st.integers(1, 20), st.integers(0, 12))
def test_ranges_cover_each_window_once_and_equal_windows_share_anchor(
    passages, anchor_bytes, extra_bytes
):
    window = anchor_bytes + extra_bytes
    texts = [passage * window for passage in passages]
    anchors, positions = {}, []
    for text_idx, first, stop, anchor, _ in zip(
        *find_anchor_ranges(texts, window, anchor_bytes)
    ):
        for start in range(first, stop):
            positions.append((text_idx, start))
            assert (
                anchors.setdefault(texts[text_idx][start : start + window], anchor)
                == anchor
            )
    assert positions == [
        (n, i) for n, t in enumerate(texts) for i in range(len(t) - window + 1)
    ]


def test_removes_repeated_substrings_from_small_example(spark):
    rows = [
        (1, "xxABCDEyy"),
        (2, "ABCDEzABCD"),
        (3, "qqqqqq"),
        (4, "rrrrr"),
        (5, "AB"),
        (6, "CDE"),
    ]
    deduped_df = remove_repeated_substrings(
        create_dataframe(spark, TEXTS_SCHEMA, rows), 5
    ).select("doc_id", "kept")
    expected = [
        (1, b"xxyy"),
        (2, b"zABCD"),
        (3, b""),
        (4, b"rrrrr"),
        (5, b"AB"),
        (6, b"CDE"),
    ]
    assert_same_rows(deduped_df, expected)


def test_edge_case_texts_match_brute_force(spark):
    assert_matches_brute_force(spark, make_edge_case_texts(), 200)


@pytest.fixture
def crowded_rows(shrink) -> list[tuple]:
    """Return skewed rows: near-duplicates, plus many texts sharing a passage or a shorter line."""
    limits = {"MAX_OCCURRENCES": 4, "MAX_VARIANTS": 8, "MAX_PASSAGE_WINDOWS": 30}
    shrink("llm.repeats.passages", SLICE_BYTES=150, REGION_BYTES=100, **limits)
    shrink("llm.repeats.substrings", INDEX_BYTES=3000)
    shared = [generate_text("passage", 12), generate_text("line", 5), "=" * 45]
    rows = [
        (n, f"{generate_text(n, 6)} {shared[n % 3]} {generate_text(n + 1000, 6)}")
        for n in range(240)
    ]
    return rows + [
        (300 + n, replace_random_words(generate_text(f"copy {n % 9}", 60), n, 2))
        for n in range(30)
    ]


def test_splitting_skewed_groups_preserves_results(spark, crowded_rows, tight_limits):
    assert_matches_brute_force(spark, crowded_rows, 40)


def test_frequent_passage_does_not_skew_group_sizes(spark, crowded_rows):
    passages_df = group_candidate_passages(
        to_keyed_texts(create_dataframe(spark, TEXTS_SCHEMA, crowded_rows)), 40
    )
    group_sizes = Counter(
        group for group, _ in passages_df.select("group", "bytes").distinct().collect()
    )
    assert max(group_sizes.values()) <= 20


def test_repeated_substrings_query_matches_brute_force(spark, data_root):
    folder = str(data_root / "sf0.001")
    rows = read_rows(folder, "documents", "doc_id", "text")
    expected = []
    for doc_id, spans, remaining in brute_force_dedup_substrings(rows, 200):
        num_removed = sum(stop - start for start, stop in spans)
        expected.append(
            (
                doc_id,
                len(remaining) + num_removed,
                num_removed,
                len(spans),
                sha256(remaining).hexdigest(),
            )
        )
    assert_same_rows(queries.repeated_substrings(spark, folder), expected)
