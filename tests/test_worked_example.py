"""Check hand-computed results on a synthetic dataset of eight users and twenty movies."""

from collections import Counter

import pytest

from marquee.queries import catalog, dashboard, recommendations, training, warehouse
from tests.support import assert_same_rows, sorted_rows, write_source

# Genre -> {movie_id: IMDb rating}.
CATALOG = {
    "Sci-Fi": {6: 8.8, 7: 8.7, 11: 8.6, 15: 8.2, 16: 7.8},
    "Crime": {2: 9.2, 4: 8.9, 8: 8.7, 12: 8.5},
    "Action": {3: 9.0, 13: 8.5, 17: 8.0},
    "Drama": {1: 9.3, 5: 8.8, 14: 8.6},
    "Animation": {19: 8.5, 20: 8.3},
    "Romance": {18: 7.8},
    "Thriller": {9: 8.6},
    "War": {10: 8.6},
}

# User ID -> {movie_id: stars}. Every rated movie is also watched; 4+ stars counts as a like.
RATINGS = {
    1: {1: 5, 2: 5, 3: 5, 4: 4, 5: 4},
    2: {1: 5, 6: 5, 7: 4, 8: 4},
    3: {3: 5, 9: 4, 10: 5, 11: 5},
    4: {1: 5, 2: 5, 12: 3, 13: 4},
    5: {4: 5, 8: 4, 14: 5, 15: 3},
    6: {6: 5, 7: 5, 16: 3, 17: 4},
    7: {2: 4, 5: 5, 18: 3, 19: 4},
    8: {1: 5, 3: 4, 20: 5},
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    rating_rows = [
        (user_id, movie_id, stars)
        for user_id in RATINGS
        for movie_id, stars in RATINGS[user_id].items()
    ]
    source = write_source(
        spark,
        tmp_path_factory.mktemp("example"),
        users=[
            (user_id, f"user{user_id}", f"{user_id}@example.com") for user_id in RATINGS
        ],
        movies=[
            {
                "movie_id": movie_id,
                "title": f"Movie {movie_id}",
                "genre": genre,
                "imdb_rating": imdb_rating,
            }
            for genre, movies in CATALOG.items()
            for movie_id, imdb_rating in movies.items()
        ],
        watched_movies=[
            (watched_id, user_id, movie_id)
            for watched_id, (user_id, movie_id, _) in enumerate(rating_rows)
        ],
        ratings=[
            (rating_id, *rating, rating[2] >= 4)
            for rating_id, rating in enumerate(rating_rows)
        ],
        read_requests=[
            (0, "catalog"),
            *((user_id, "recommendations", user_id) for user_id in (1, 2, 8, 99)),
        ],
    )
    return lambda query: query(spark, source.folder)


def test_marts(run):
    users_df = run(warehouse.mart_users).select(
        "user_id", "total_movies_watched", "average_rating"
    )
    assert_same_rows(
        users_df.filter("user_id <= 3"), [(1, 5, 4.6), (2, 4, 4.5), (3, 4, 4.75)]
    )
    movies_df = run(warehouse.mart_movies).select(
        "movie_id", "total_ratings", "average_user_rating"
    )
    assert_same_rows(movies_df.filter("movie_id <= 2"), [(1, 4, 5.0), (2, 3, 14 / 3)])
    no_likes_df = run(warehouse.mart_ratings_aggregated).filter("like_percentage = 0")
    assert sorted_rows(no_likes_df.select("movie_id")) == [(12,), (15,), (16,), (18,)]
    scores = [
        row.interaction_score for row in run(warehouse.mart_user_movie_matrix).collect()
    ]
    assert Counter(round(score, 1) for score in scores) == {3.8: 17, 3.1: 11, 2.1: 4}


def test_dashboard(run):
    genres = [
        (rank, genre, len(CATALOG[genre])) for rank, genre in enumerate(CATALOG, 1)
    ]
    assert sorted_rows(run(dashboard.movies_by_genre)) == genres
    assert sorted_rows(run(dashboard.total_movies_watched)) == [(32,)]
    assert sorted_rows(run(dashboard.average_movies_watched)) == [(4.0,)]


def test_first_catalog_page(run):
    page = [
        movie_id
        for _, movie_id in sorted_rows(
            run(catalog.catalog_pages).select("rank", "movie_id")
        )
    ]
    assert page == [*range(1, 12), 14, 12, 13, 19, 20, 15, 17, 16, 18]


def test_training_rmse_is_comparable_to_dense_solver(run):
    [logged_run] = run(training.train_and_register_model).collect()
    assert (logged_run.matrix_shape, logged_run.n_components, logged_run.sparsity) == (
        "8x20",
        7,
        0.8,
    )
    # The lower bound holds for any rank-7 factorization, even without the non-negativity constraint.
    assert 0.2464 <= logged_run.rmse <= 0.33


def test_fallback_recommendations_without_model(run):
    rows = sorted_rows(
        run(recommendations.serve_recommendations).select("seq", "rank", "movie_id")
    )
    movies_by_user = {
        user_id: [movie_id for seq, _, movie_id in rows if seq == user_id]
        for user_id, _, _ in rows
    }
    assert movies_by_user == {
        1: [6, 10, 11, 14, 20],
        2: [10, 11, 14, 20, 2],
        8: [6, 10, 11, 14, 2],
        99: [1, 6, 10, 11, 14],
    }
