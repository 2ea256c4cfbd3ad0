from math import dist, floor, inf, nan

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marquee.llm import queries
from marquee.llm.best import TopKCandidates
from marquee.llm.neighbours import shards
from marquee.llm.neighbours.collisions import (
    CollisionIndex,
    collision_threshold,
    nearest_neighbours,
)
from marquee.llm.neighbours.kd_trees import KdTree, top_inner_products
from tests.llm.corpus import read_rows
from tests.support import assert_same_rows, create_dataframe, sorted_rows

VECTORS_SCHEMA = (
    "vec_id BIGINT, embedding ARRAY<FLOAT>, vector STRING, shard STRING, score STRING"
)
INVALID_VECTORS = [
    (90, None),
    (91, []),
    (92, [1, None]),
    (93, [nan, 1]),
    (94, [1, -inf]),
    (None, [1, 1]),
]


def minus_product(a, b):
    return -sum(floor(1024 * x) * floor(1024 * y) for x, y in zip(a, b))


def brute_force_knn(vectors: dict, query_ids, cost_fn, k=10) -> list[tuple]:
    results = []
    for query_id in query_ids:
        query = vectors[query_id]
        candidates = {
            vec_id: vector
            for vec_id, vector in vectors.items()
            if len(vector) == len(query)
        }
        ranked = sorted(
            (cost_fn(query, vector), vec_id)
            for vec_id, vector in candidates.items()
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, cost)
            for rank, (cost, vec_id) in enumerate(ranked[:k], 1)
        ]
    return results


def negate_costs(rows: list[tuple]) -> list[tuple]:
    return [(*fields, -cost) for *fields, cost in rows]


class CountingShortlists(TopKCandidates):
    offered = 0

    def offer(self, queries, candidates, costs):
        self.offered += len(candidates)
        super().offer(queries, candidates, costs)


@settings(max_examples=40, deadline=None, database=None)
@given(
    st.integers(0, 2**32),
    st.integers(1, 1200),
    st.integers(1, 12),
    st.sampled_from([2, 10**8]),
)
def test_kd_tree_matches_brute_force(seed, num_vectors, dim, max_abs):
    vectors = np.random.default_rng(seed).integers(
        -max_abs, max_abs, (num_vectors, dim)
    )
    vectors[::3] = vectors[0]
    query_ids = np.arange(min(num_vectors, 15))
    top_k = TopKCandidates(
        7, np.full(len(query_ids), np.iinfo(np.int64).max), query_ids
    )
    KdTree(vectors).search(vectors[query_ids], top_k)
    result_query_ids, rows, _ = top_k.entries()
    for query_id in query_ids:
        expected = np.argsort(-(vectors @ vectors[query_id]), kind="stable")
        assert (
            rows[result_query_ids == query_id].tolist()
            == expected[expected != query_id][:7].tolist()
        )


def test_kd_tree_prunes_most_leaves_in_low_dimensions_and_all_with_a_tight_bound(
    monkeypatch,
):
    vectors = np.random.default_rng(0).integers(-1000, 1000, (32_768, 3))
    tree = KdTree(vectors)
    visited_leaves = []
    original = KdTree._read_leaves

    def spy_read_leaves(self, queries, query_ids, leaves, top_k):
        visited_leaves.extend(leaves)
        original(self, queries, query_ids, leaves, top_k)

    monkeypatch.setattr(KdTree, "_read_leaves", spy_read_leaves)
    tree.search(vectors[:20], TopKCandidates(10, np.full(20, -(10**7)), np.arange(20)))
    assert not visited_leaves
    tree.search(vectors[:20], TopKCandidates(10, np.full(20, 2**62), np.arange(20)))
    assert len(visited_leaves) < 0.05 * 20 * 256


def test_collision_index_has_high_recall_with_few_candidates():
    vectors = np.random.default_rng(1).standard_normal((20_000, 32))
    top_k = CountingShortlists(10, np.full(30, inf), np.arange(30))
    CollisionIndex(vectors, 128, collision_threshold(128, 0.97), seed=0).search(
        vectors[:30], top_k
    )
    actual = top_k.entries()[1].reshape(30, 10)
    expected = [
        np.argsort(np.linalg.norm(vectors - query, axis=1))[1:11]
        for query in vectors[:30]
    ]
    assert np.mean([np.isin(*pair) for pair in zip(expected, actual)]) >= 0.95
    assert top_k.offered < 0.2 * 30 * len(vectors)


def test_approximate_query_meets_recall_target_with_exact_distances(spark, data_root):
    folder = str(data_root / "sf0.1")
    vectors = dict(read_rows(folder, "embeddings", "vec_id", "embedding"))
    expected = brute_force_knn(
        vectors, sorted(vec_id for vec_id in vectors if vec_id % 100 == 0), dist
    )
    actual = sorted_rows(queries.approximate_neighbours(spark, folder))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)
    distances = [
        dist(vectors[query_id], vectors[vec_id]) for query_id, _, vec_id, _ in actual
    ]
    assert [row[3] for row in actual] == pytest.approx(distances, rel=1e-12)


def test_exact_query_matches_brute_force(spark, corpus):
    vectors = dict(read_rows(corpus, "embeddings", "vec_id", "embedding"))
    expected = brute_force_knn(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0], minus_product
    )
    assert_same_rows(queries.exact_top_matches(spark, corpus), negate_costs(expected))


def test_duplicate_vectors_break_ties_by_lowest_id_across_shards(spark, shrink):
    shrink("llm.neighbours.shards", MAX_SHARD_ROWS=100, QUERY_BLOCK_ROWS=4)
    points = np.random.default_rng(2).integers(1, 9, (600, 4)) / 8
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    df = create_dataframe(spark, VECTORS_SCHEMA, vectors.items())
    exact = top_inner_products(df, df.filter("vec_id < 20"))
    assert_same_rows(
        exact, negate_costs(brute_force_knn(vectors, range(20), minus_product))
    )
    duplicates = nearest_neighbours(df, df.filter("vec_id IN (0, 300)"))
    assert_same_rows(duplicates, brute_force_knn(vectors, [0, 300], dist))


@given(st.integers(1, 5000), st.integers(0, 10**9), st.integers(0, 10**9))
def test_search_rounds_visit_each_shard_once_with_bounded_replication(
    num_shards, num_vectors, num_queries
):
    rounds = [
        range(*bounds)
        for bounds in shards.plan_search_rounds(num_shards, num_vectors, num_queries)
    ]
    assert [step for steps in rounds for step in steps] == list(range(num_shards))
    assert max(map(len, rounds)) * num_queries <= max(
        num_vectors, shards.MIN_WAVE_SHARDS * num_queries
    )


def test_later_search_rounds_emit_fewer_candidates_without_losing_matches(
    spark, shrink, monkeypatch
):
    shrink("llm.neighbours.shards", MAX_SHARD_ROWS=50, MIN_WAVE_SHARDS=1)
    counts, original = [], shards._visit

    def spy_visit(*args):
        candidates = original(*args)
        counts.append(candidates.count())
        return candidates

    monkeypatch.setattr(shards, "_visit", spy_visit)
    vectors = dict(
        enumerate((np.random.default_rng(3).integers(-64, 64, (650, 4)) / 8).tolist())
    )
    df = create_dataframe(spark, VECTORS_SCHEMA, vectors.items())
    actual = top_inner_products(df, df.filter("vec_id < 160"))
    assert_same_rows(
        actual, negate_costs(brute_force_knn(vectors, range(160), minus_product))
    )
    assert len(counts) == 4 and counts[3] < counts[2] < counts[1] / 2


def test_handles_edge_case_vectors(spark):
    valid = {
        1: [1, 0],
        2: [0.5, -0.5],
        3: [0.5, -0.5],
        4: [-2, 8],
        5: [1, 2, 3],
        6: [3, 2, 1],
    }
    edge_cases = [
        (1, [1, 0]),
        (2, [7, 7]),
        (7, [0, 0]),
        (8, [2.0**100, 1]),
        (9, [4]),
        *INVALID_VECTORS,
    ]
    df = create_dataframe(spark, VECTORS_SCHEMA, [*valid.items(), *edge_cases])

    nonzero = valid | {8: [2.0**100, 1]}
    assert_same_rows(
        nearest_neighbours(df, df), brute_force_knn(nonzero, nonzero, dist)
    )
    bounded = valid | {7: [0, 0]}
    expected = negate_costs(brute_force_knn(bounded, bounded, minus_product))
    assert_same_rows(top_inner_products(df, df), expected)


@pytest.mark.parametrize("search", [nearest_neighbours, top_inner_products])
def test_empty_vector_table_returns_no_rows(spark, search):
    actual = search(
        create_dataframe(spark, VECTORS_SCHEMA, []),
        create_dataframe(spark, VECTORS_SCHEMA, [(1, [1.0])]),
    )
    assert (
        actual.columns == ["query_id", "rank", "vec_id", "score"] and actual.isEmpty()
    )
