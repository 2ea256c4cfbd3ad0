from math import ceil, floor

import pytest
from marquee.operators.metrics import query_metrics
from marquee.queries import dashboard
from marquee.queries.common import live_marts
from marquee.queries.dashboard_sql import (
    EXACT_GENRE_AUDIENCE,
    INTERACTION_HEATMAP,
    SORTED_ACTIVITY_BY_STATE,
)
from tests.support import assert_matches, sorted_rows, run_sql, write_source


@pytest.fixture
def marts(small):
    return live_marts(small.spark, small.folder)


def test_query_metrics_filters_groups_and_limits(marts):
    metrics = ["sum_total_watches", "genre_count"]
    top_genre_df = query_metrics(marts, "mart_movies", metrics, ["genre"], limit=1)
    assert sorted_rows(top_genre_df) == [("Drama", 3, 3)]
    assert sorted_rows(
        query_metrics(marts, "mart_movies", metrics, where="imdb_rating < 8")
    ) == [(1, 1)]


@pytest.mark.parametrize(
    "active", [range(5), range(450, 455)], ids=["early names", "late names"]
)
def test_heatmap_matches_reference_with_and_without_fast_paths(spark, tmp_path, active):
    """Each active user has 500 rows but only 51 heatmap cells, as most movies share one title."""
    source = write_source(
        spark,
        tmp_path,
        users=[(user_id, f"user{user_id:03}") for user_id in range(500)],
        movies=[(movie_id, f"title{max(movie_id, 449)}") for movie_id in range(500)],
        watched_movies=[
            (user_id * 500 + movie_id, user_id, movie_id)
            for user_id in active
            for movie_id in range(500)
        ],
        ratings=[(user_id, user_id, 3, 4.5, True) for user_id in active],
    )
    assert_matches(dashboard.interaction_heatmap, INTERACTION_HEATMAP, source)


def test_query_metrics_rejects_metric_from_another_mart(marts):
    with pytest.raises(ValueError, match="user_count"):
        query_metrics(marts, "mart_users", ["genre_count"])


@pytest.mark.parametrize("data", ["sample", "odd", "empty"])
def test_approx_genre_audience_is_within_tolerance(request, data):
    source = request.getfixturevalue(data)
    estimated = sorted_rows(
        dashboard.approx_genre_audience(source.spark, source.folder)
    )
    exact = sorted_rows(run_sql(source.folder, EXACT_GENRE_AUDIENCE))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for (*_, estimate), (*_, exact_count) in zip(estimated, exact):
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


@pytest.mark.parametrize("data", ["sample", "odd", "empty"])
def test_approx_activity_quantiles_are_within_tolerance(request, data):
    source = request.getfixturevalue(data)
    estimated = sorted_rows(
        dashboard.approx_activity_quantiles(source.spark, source.folder)
    )
    exact = sorted_rows(run_sql(source.folder, SORTED_ACTIVITY_BY_STATE))
    for row, (expected_state, values) in zip(estimated, exact, strict=True):
        state, count, *estimates, max_value = row
        assert (state, count, max_value) == (expected_state, len(values), values[-1])
        for quantile, estimate in zip([0.5, 0.9, 0.99], estimates):
            min_rank = floor((quantile - 0.005) * count)
            max_rank = ceil((quantile + 0.005) * count)
            assert estimate in values[max(min_rank, 1) - 1 : max_rank]
