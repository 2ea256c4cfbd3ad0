import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marquee.functions.best_products import MovieBlockIndex, TopKMovies
from marquee.operators import approximate
from marquee.operators.recommend import Recommender
from marquee.operators.search.shards import Shards
from marquee.queries import recommendations
from marquee.queries.recommendations_sql import (
    MOVIE_COSINE_SIMILARITIES,
    UNWATCHED_SCORES,
)
from tests.dense import brute_force_top_n, make_model
from tests.support import assert_same_rows, create_dataframe, sorted_rows, run_sql

PAIRS_SCHEMA = "user_id BIGINT, movie_id BIGINT"
SEARCH_MODULE = "marquee.operators.search"


def edge_case_vectors(rng, num_vectors, n_components):
    """Generate sparse vectors with widely varying norms; a third are duplicates and some are zero."""
    vectors = rng.random((num_vectors, n_components)) * (
        rng.random((num_vectors, n_components)) < 0.5
    )
    vectors *= rng.lognormal(0, 1.5, (num_vectors, 1))
    vectors[rng.random(num_vectors) < 1 / 3] = vectors[0]
    vectors[rng.random(num_vectors) < 0.05] = 0
    return vectors


@settings(max_examples=60, deadline=None, database=None)
@given(st.integers(0, 2**32), st.integers(1, 1500), st.integers(1, 10))
def test_pruned_search_matches_brute_force(seed, num_movies, n_components):
    rng = np.random.default_rng(seed)
    ids = rng.permutation(num_movies) * 7 - 100
    vectors = edge_case_vectors(rng, num_movies, n_components)
    order = np.argsort(-np.linalg.norm(vectors, axis=1))
    queries = edge_case_vectors(rng, 20, n_components)
    k_per_query = rng.choice([1, 5, 300, 2**31 - 1], len(queries))
    seen = rng.random((len(queries), num_movies)) < rng.choice(
        [0, 0.1, 0.99, 1], (20, 1)
    )

    top_k = TopKMovies(queries, k_per_query, tolerance=0)
    seen_rows, seen_columns = np.nonzero(seen)
    MovieBlockIndex(ids[order], vectors[order]).improve(
        top_k, seen_rows, ids[seen_columns]
    )
    rows, top_ids, scores = top_k.settle()

    movies = dict(zip(ids, vectors))
    for row, query in enumerate(queries):
        expected = brute_force_top_n(
            query, movies, set(ids[seen[row]]), k_per_query[row]
        )
        assert list(zip(top_ids[rows == row], scores[rows == row])) == expected


@pytest.mark.parametrize("head_size", [10_000, 300], ids=["all in the head", "sharded"])
def test_distributed_search_matches_brute_force(spark, monkeypatch, head_size):
    monkeypatch.setattr(f"{SEARCH_MODULE}.shards.MIN_SHARD_SIZE", 400)
    monkeypatch.setattr(f"{SEARCH_MODULE}.shards.QUERIES_PER_TASK", 25)
    monkeypatch.setattr(f"{SEARCH_MODULE}.lists.ENTRIES_PER_STEP", 500)
    rng = np.random.default_rng(3)
    users = dict(enumerate(edge_case_vectors(rng, 150, 4)))
    movies = dict(zip(rng.permutation(2500).tolist(), edge_case_vectors(rng, 2500, 4)))
    seen_fractions = rng.choice(
        [0, 0.01, 0.995, 1], len(users), p=[0.3, 0.5, 0.15, 0.05]
    )
    seen = {
        user: {m for m in movies if rng.random() < seen_fractions[user]}
        for user in users
    }
    requests = [(user, n) for user in users for n in (1, 5)] + [
        (7, 2**31 - 1),
        (8, 700),
        (999, 5),
    ]

    actual = Recommender(make_model(spark, users, movies), head_size).best_unseen(
        create_dataframe(
            spark,
            PAIRS_SCHEMA,
            [(1, -5), *((user, m) for user in users for m in seen[user])],
        ),
        create_dataframe(spark, "user_id BIGINT, n INT", requests),
    )

    expected = []
    for user, n in requests[:-1]:
        top_n = brute_force_top_n(users[user], movies, seen[user], n)
        expected += [
            (user, n, rank, *entry, top_n[0][1]) for rank, entry in enumerate(top_n, 1)
        ]
    assert_same_rows(actual, expected)


def test_search_prunes_shards_of_tied_duplicates(spark, monkeypatch):
    """Of eight shards, only the one with the lowest duplicate IDs and a mixed one need searching."""
    original_search = Shards._search
    probe_user_ids = []

    def search_spy(self, probes_df, like):
        probe_user_ids.extend(row.owner for row in probes_df.collect())
        return original_search(self, probes_df, like)

    monkeypatch.setattr(Shards, "_search", search_spy)
    monkeypatch.setattr(f"{SEARCH_MODULE}.shards.MIN_SHARD_SIZE", 100)
    movies = {key: [0.7, 0.3] if key >= 60 else [0.1, key / 600] for key in range(800)}
    model = make_model(spark, {1: [0.7, 0.3], 2: [0, 0.9]}, movies)
    recs_df = Recommender(model, head_size=40).best_unseen(
        create_dataframe(spark, PAIRS_SCHEMA, [(2, 60)]), 1
    )
    assert sorted_rows(recs_df.select("user_id", "movie_id")) == [(1, 60), (2, 61)]
    assert probe_user_ids.count(1) <= 2 and probe_user_ids.count(2) <= 2


def check_and_get_score_gaps(actual, ground_truth) -> list[float]:
    """Validate ranks, uniqueness and scores; return each score's gap below the exact top-5 cutoff."""
    true_scores = {
        (query_id, movie_id): score for query_id, _, movie_id, score in ground_truth
    }
    expected_ranks = sorted(
        (query_id, rank) for query_id, rank, _, _ in ground_truth if rank <= 5
    )
    cutoff_scores = {
        query_id: score
        for query_id, rank, _, score in sorted(ground_truth)
        if rank <= 5
    }
    assert [(query_id, rank) for query_id, rank, _, _ in actual] == expected_ranks
    assert len({(query_id, movie_id) for query_id, _, movie_id, _ in actual}) == len(
        actual
    )
    assert all(a[0] != b[0] or a[3] >= b[3] for a, b in zip(actual, actual[1:]))
    assert [row[3] for row in actual] == pytest.approx(
        [true_scores[r[0], r[2]] for r in actual]
    )
    return [cutoff_scores[query_id] - score for query_id, _, _, score in actual]


@pytest.mark.parametrize("data", ["sample", "odd"])
@pytest.mark.parametrize("shortlist", [4096, 200, 8])
def test_approx_recommendations_match_exact_scores(
    request, monkeypatch, data, shortlist
):
    source = request.getfixturevalue(data)
    monkeypatch.setattr(approximate, "SHORTLIST_SIZE", shortlist)
    actual = sorted_rows(
        recommendations.approx_recommendations(source.spark, source.folder)
    )
    gaps = check_and_get_score_gaps(
        actual, sorted_rows(run_sql(source.folder, UNWATCHED_SCORES))
    )
    assert max(gaps) <= 1e-12


@pytest.mark.parametrize("data", ["sample", "odd"])
@pytest.mark.parametrize("shard_size", [10_000, 3], ids=["one shard", "many shards"])
def test_approx_similar_movies_are_within_tolerance(
    request, monkeypatch, data, shard_size
):
    source = request.getfixturevalue(data)
    monkeypatch.setattr(f"{SEARCH_MODULE}.shards.MIN_SHARD_SIZE", shard_size)
    actual = sorted_rows(
        recommendations.approx_similar_movies(source.spark, source.folder)
    )
    assert (
        max(
            check_and_get_score_gaps(
                actual, sorted_rows(run_sql(source.folder, MOVIE_COSINE_SIMILARITIES))
            )
        )
        <= 0.01
    )


@pytest.mark.parametrize("ordinary_users", [9, 99])
def test_niche_user_gets_exact_results_regardless_of_user_count(spark, ordinary_users):
    """User 0 matches only five low-norm movies, which fall outside the candidate shortlist."""
    movies = {key: [10 + key / 100, 0] if key < 4995 else [0, 1] for key in range(5000)}
    users = dict.fromkeys(range(1, ordinary_users + 1), [1, 0]) | {0: [0, 1]}
    recs_df = approximate.recommend_from_candidates(
        make_model(spark, users, movies), create_dataframe(spark, PAIRS_SCHEMA, [])
    )
    niche_recs_df = recs_df.filter("user_id = 0").select("rank", "movie_id", "score")
    assert sorted_rows(niche_recs_df) == [
        (rank, 4994 + rank, 1.0) for rank in range(1, 6)
    ]


def test_similarity_is_scale_invariant(spark):
    movies = {1: [3e-200, 4e-200], 2: [3e200, 4e200], 3: [1, 0], 4: [0, 0]}
    catalog_df = create_dataframe(spark, "movie_id BIGINT", [(key,) for key in movies])
    similar_df = approximate.similar_movies(
        make_model(spark, {}, movies), catalog_df, n=1
    )
    assert_same_rows(
        similar_df.filter("movie_id < 3"), [(1, 1, 2, 1.0), (2, 1, 1, 1.0)]
    )
    assert similar_df.filter("movie_id = 3").first().similarity == pytest.approx(0.6)


@pytest.mark.parametrize(
    "query",
    [recommendations.approx_recommendations, recommendations.approx_similar_movies],
)
def test_results_are_empty_without_model(empty, query):
    assert query(empty.spark, empty.folder).isEmpty()
