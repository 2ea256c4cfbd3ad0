import shutil
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col

from marquee.functions.ratings import exact_ratio
from marquee.operators.catalog import rating_history, watch_history
from marquee.operators.recommend import Recommender, build_user_requests
from marquee.operators.scoring import preview_recommendations
from marquee.plans.serving import publish_recommendations
from marquee.queries import recommendations, recommendations_sql
from marquee.queries.common import load_scored_pairs
from marquee.sources.model_store import ModelStore
from marquee.sources.tables import Tables
from tests.dense import DenseMatrix, make_model
from tests.odd_data import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    create_dataframe,
    sorted_rows,
    run_sql,
    write_source,
)


@pytest.fixture
def model(spark):
    """Model for users 1 to 3 whose top-scoring movie, 99, is no longer in the catalog."""
    return make_model(
        spark, dict.fromkeys([1, 2, 3], [1]), {99: [4], 13: [2], 11: [1], 10: [1]}
    )


def test_recommend_falls_back_when_model_has_no_results(small, model):
    users_df, movies_df, watched_df, ratings_df = Tables.of(small)
    requests_df = build_user_requests(users_df, 2).union(
        create_dataframe(small.spark, "user_id BIGINT, n INT", [(1, 1)])
    )
    recs_df = Recommender(model).recommend(
        requests_df, movies_df, ratings_df, watched_df
    )
    assert sorted_rows(
        recs_df.select("user_id", "n", "rank", "movie_id", "score", "source")
    ) == [
        (1, 1, 1, 12, 0.0, "fallback_sql"),
        (1, 2, 2, 13, 2.5, "ml_model_nmf"),
        (2, 2, 2, 11, 1.25, "ml_model_nmf"),
        (3, 2, 2, 13, 2.5, "ml_model_nmf"),
        (4, 2, 1, 10, 4.0, "fallback_sql"),
        (4, 2, 2, 11, 2.5, "fallback_sql"),
    ]


def test_ratings_are_not_required_when_model_covers_all_users(small, model):
    users_df, movies_df, watched_df, _ = Tables.of(small)
    requests_df = build_user_requests(users_df.filter("user_id < 4"))
    recs_df = Recommender(model).recommend(requests_df, movies_df, None, watched_df)
    assert {row.source for row in recs_df.collect()} == {"ml_model_nmf"}


def test_offline_recommendations_can_include_watched_unrated_movies(small, model):
    cells_df = load_scored_pairs(small.spark, small.folder)
    recs_df = Recommender(model).offline_lists(cells_df, 5)
    recommended_pairs_df = recs_df.filter("movie_id < 99").select("user_id", "movie_id")
    assert sorted_rows(recommended_pairs_df) == [(1, 13), (2, 11), (2, 13), (3, 13)]
    assert_same_rows(
        preview_recommendations(model, cells_df, users=2, n=5),
        recs_df.filter("user_id <= 2"),
    )


def test_histories_can_be_filtered_by_user(small):
    _, movies_df, watched_df, ratings_df = Tables.of(small)
    user_ids_df = create_dataframe(small.spark, "user_id BIGINT", [(2,), (2,), (4,)])
    assert [
        row[:3]
        for row in sorted_rows(watch_history(watched_df, movies_df, user_ids_df))
    ] == [
        (2, 1, 10),
        (2, 2, 13),
    ]
    assert [
        row[:3]
        for row in sorted_rows(rating_history(ratings_df, movies_df, user_ids_df))
    ] == [(2, 1, 10)]


def test_exact_ratio_distinguishes_means_beyond_float_precision(spark):
    count = 10**12
    totals = [(45 * votes + 1, votes) for votes in (count, count + 1)]
    totals.append((90 * count + 2, 2 * count))
    assert len({total / votes for total, votes in totals}) == 1
    totals_df = create_dataframe(spark, "total BIGINT, votes BIGINT", totals)
    first, second, third = totals_df.select(
        *exact_ratio(col("total"), col("votes"))
    ).collect()
    assert first == third > second


@pytest.mark.parametrize(
    "damage", ["no store", "no factors", "corrupt file", "mixed lengths"]
)
def test_unusable_model_triggers_fallback_for_all_users(odd, store, tmp_path, damage):
    folder = tmp_path / "models"
    tables = make_edge_case_tables(seed=1)
    if damage == "no factors":
        folder.mkdir()
        shutil.copy(Path(odd.folder, "training_runs.parquet"), folder)
    elif damage == "corrupt file":
        write_source(odd.spark, folder, **tables)
        # Deliberately corrupted for the test.
        (folder / "user_factors.parquet").write_text("not a Parquet file")
    elif damage == "mixed lengths":
        tables["movie_factors"].append((1234, "a", [1.0]))
        write_source(odd.spark, folder, **tables)

    recs_df = publish_recommendations(odd, ModelStore(odd.spark, str(folder)), store)
    expected_sql = (
        f"SELECT *, 'fallback_sql' FROM ({recommendations_sql.RECOMMEND_FALLBACK})"
    )
    assert_same_rows(recs_df, run_sql(odd.folder, expected_sql))


def test_recommendations_are_point_in_time_correct_for_hot_user(spark, tmp_path):
    rng = np.random.default_rng(0)
    start = datetime(2026, 1, 1)

    def random_timestamp():
        return start + timedelta(minutes=int(rng.integers(300)))

    source = write_source(
        spark,
        tmp_path,
        training_runs=[("run", None, "collaborative", "FINISHED", start)],
        user_factors=[(1, "run", [1.0])],
        movie_factors=[
            (movie, "run", [float(rng.integers(200))]) for movie in range(600)
        ],
        watch_requests=[(seq, 1, seq % 598, random_timestamp()) for seq in range(900)],
        read_requests=[
            (seq, "recommendations", 1, None, None, seq % 7, None, random_timestamp())
            for seq in range(700)
        ],
    )
    expected = run_sql(tmp_path, recommendations_sql.RECOMMEND_AT_REQUEST_TIME)
    assert_same_rows(
        recommendations.recommend_at_request_time(spark, source.folder), expected
    )


def test_retraining_personalizes_recommendations_for_active_users(odd):
    recs_df = recommendations.retrain_and_recommend(odd.spark, odd.folder)
    source_by_user = dict(recs_df.select("user_id", "source").distinct().collect())
    active_users = set(DenseMatrix.of_source(odd).user_ids)
    assert source_by_user.keys() == {row.user_id for row in odd.read("users").collect()}
    # User 1 gets the fallback, having already watched every movie that any other user has.
    fallback_users = {
        user for user in source_by_user if source_by_user[user] == "fallback_sql"
    }
    assert fallback_users == source_by_user.keys() - active_users | {1}
    assert recs_df.join(odd.read("watched_movies"), ["user_id", "movie_id"]).isEmpty()
