import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from marquee.llm import queries, simhash
from tests.llm.corpus import TEXTS_SCHEMA, make_edge_case_texts, read_rows
from tests.support import assert_same_rows, create_dataframe, sorted_rows


def fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def find_pairs_within_radius(fingerprints, radius: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def brute_force_simhash_clusters(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    distinct = {fp for _, fp in fingerprints}
    clusters = find_connected_components(
        distinct, find_pairs_within_radius(distinct, 4)
    )
    with_ids = [(doc_id, fp) for doc_id, fp in fingerprints if doc_id is not None]
    return [
        (
            doc_id,
            f"{fp:016x}",
            min(
                (
                    other_id
                    for other_id, other_fp in with_ids
                    if other_fp in clusters[fp]
                ),
                default=None,
            ),
        )
        for doc_id, fp in fingerprints
    ]


def test_simhash_query_matches_brute_force(spark, corpus):
    expected = brute_force_simhash_clusters(
        read_rows(corpus, "documents", "doc_id", "text")
    )
    assert_same_rows(queries.simhash_groups(spark, corpus), expected)


def test_edge_case_texts_match_brute_force(spark, tight_limits):
    clusters_df = simhash.near_duplicate_groups(
        create_dataframe(spark, TEXTS_SCHEMA, make_edge_case_texts())
    )
    assert_same_rows(clusters_df, brute_force_simhash_clusters(make_edge_case_texts()))


def test_deduplication_keeps_one_row_per_cluster(spark):
    rows = make_edge_case_texts()
    expected = {
        row
        for row, (doc_id, _, cluster_id) in zip(
            rows, brute_force_simhash_clusters(rows)
        )
        if doc_id == cluster_id
    }
    assert_same_rows(
        simhash.drop_near_duplicates(create_dataframe(spark, TEXTS_SCHEMA, rows)),
        list(expected),
    )


@pytest.mark.parametrize(("parts", "radius"), [(1, 4), (3, 4), (8, 4), (2, 1)])
def test_tiling_preserves_connected_components(
    spark, monkeypatch, shrink, parts, radius
):
    """Use chains that flip up to five bits per step, from all-zero, all-one and random hashes."""
    monkeypatch.setattr(simhash, "_parts_to_count", lambda *_: parts)
    shrink("llm.simhash", TILE_ROWS=16, MAX_HELD_LINKS=40)
    rng = np.random.default_rng(0)
    fingerprints = set()
    for fp in [0, 2**64 - 1, *rng.integers(0, 2**64, 18, np.uint64).tolist()]:
        for _ in range(30):
            fingerprints.add(fp - (fp >> 63 << 64))
            fp ^= sum(
                {1 << bit for bit in rng.integers(0, 64, rng.integers(1, 6)).tolist()}
            )
    df = create_dataframe(spark, "fingerprint BIGINT", [(fp,) for fp in fingerprints])
    edges = sorted_rows(simhash.find_spanning_edges(df, radius))
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, radius)
    )


def test_dense_cluster_avoids_all_pairs_expansion(spark):
    fingerprints = {1 << a | 1 << b for a in range(50) for b in range(50)}
    df = create_dataframe(spark, "fingerprint BIGINT", [(fp,) for fp in fingerprints])
    edges = sorted_rows(simhash.find_spanning_edges(df, 4))
    assert set(find_connected_components(fingerprints, edges).values()) == {
        frozenset(fingerprints)
    }
    assert len(edges) < 3 * len(fingerprints)
