"""Check reports against hand-computed results on a small synthetic dataset.

The (user, movie) interaction scores are 3.8 (1, 10), 2.1 (1, 11), 2.8 (2, 10), 0 (2, 12),
1.7 (3, 11) and 0 (9, 10). Pair (3, 11) is not watched, and (3, 99) has no score. User 9 and
movie 99 do not exist.

The new model recommends 99, 12 for user 1; 11, 99 for user 2; and 11, 12, 99 for user 9. The old
model recommends 12, 13 for user 1. The fallback ranking is 10, 11, 12, 13.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from decimal import Decimal

import pytest

from marquee.queries.index import discover_queries
from tests.support import assert_same_rows, sorted_rows, write_source

MAY, JUNE, JULY = (datetime(2025, month, 1) for month in (5, 6, 7))

TABLES = {
    "users": [
        (1, "ann", "a@example.com", None, None, "Recife", "PE", "Brazil"),
        (2, "bo", "b@example.com", None, None, "Olinda", "PE", "Brazil"),
        (3, "cy", "c@example.com", None, None, None, None, "Brazil"),
    ],
    "movies": [
        (10, "Alpha", None, "Drama"),
        (11, "Alpha", None, "Crime"),
        (12, "Beta", None, "Drama"),
        (13, "Gamma", None, None),
    ],
    "watched_movies": [(1, 1, 10), (2, 1, 11), (3, 2, 10), (4, 2, 12), (5, 9, 10)],
    "ratings": [
        (1, 1, 10, 5, True),
        (2, 1, 11, 3, False),
        (3, 2, 10, 4, False),
        (4, 3, 11, 2, True),
        (5, 3, 99, None, None),
    ],
    "signup_requests": [
        (1, "ann", "x"),
        (2, "Ann", "x"),
        (2, "Ann", "x"),
        (3, None, None),
    ],
    "watch_requests": [
        (1, 1, 12),
        (1, 1, 12),
        (2, 1, 12),
        (3, 8, 10),
        (4, None, 10),
        (5, 2, 13),
    ],
    "rating_requests": [
        (1, 1, 10, 4.35),
        (2, 1, 10, 2.0),
        (3, 2, 98, 3.0),
        (4, 2, 11, 7.0),
    ],
    "delete_requests": [(1, 2, None), (2, None, 11)],
    "training_runs": [
        ("old", "May", "Collaborative", "FINISHED", MAY),
        (
            "new",
            "June",
            "Collaborative",
            "FINISHED",
            JUNE,
            None,
            {"rmse": 0.5, "mae": 0.25},
        ),
        ("bad", "July", "Collaborative", "FAILED", JULY),
        ("own", "July", "other", "FINISHED", JULY),
    ],
    "user_factors": [
        (1, "new", [1, 0]),
        (2, "new", [1, 2]),
        (9, "new", [0, 0]),
        (1, "old", [1]),
    ],
    "movie_factors": [
        (10, "new", [3, 0]),
        (11, "new", [0, 4]),
        (12, "new", [1, 1]),
        (99, "new", [2, 0]),
        (12, "old", [2]),
        (13, "old", [1]),
    ],
}

EXPECTED = {
    "cross_filter_by_genre": [
        ("Crime", 1, "Alpha", 2.5, 1),
        ("Drama", 1, "Alpha", 4.5, 4),
        ("Drama", 2, "Beta", None, 4),
    ],
    "cross_filter_by_title": [
        ("Alpha", "genres", 1, "Crime", 1.0),
        ("Alpha", "genres", 2, "Drama", 1.0),
        ("Alpha", "rating", 1, None, 3.5),
        ("Alpha", "watches", 1, None, 4.0),
        ("Alpha", "heatmap", 1, "ann", 2.95),
        ("Alpha", "heatmap", 2, "bo", 2.8),
        ("Alpha", "heatmap", 3, "cy", 1.7),
        ("Alpha", "heatmap", 4, None, 0.0),
    ],
    "headline_metrics": [(3, 4 / 3, 4, 5, 3.5, 10.4 / 6, 5, 3.5, 50.0)],
    "user_metrics_drilldown": [
        (1, "Brazil", None, None, 3, 4 / 3),
        (2, "Brazil", "PE", None, 2, 2.0),
        (2, "Brazil", None, None, 1, 0.0),
        (3, "Brazil", "PE", "Olinda", 1, 2.0),
        (3, "Brazil", "PE", "Recife", 1, 2.0),
        (3, "Brazil", None, None, 1, 0.0),
    ],
    "interaction_heatmap": [
        (1, "ann", "Alpha", 2.95, 1.0),
        (2, "bo", "Alpha", 2.8, 2.8 / 2.95),
        (3, "bo", "Beta", 0.0, 0.0),
        (4, "cy", "Alpha", 1.7, 1.7 / 2.95),
        (5, "cy", None, None, None),
        (6, None, "Alpha", 0.0, 0.0),
    ],
    "marts_with_zero_fill": [
        ("mart_users", 1, 2, 2, 4.0),
        ("mart_users", 2, 2, 1, 4.0),
        ("mart_users", 3, 1, 2, 2.0),
        ("mart_movies", 10, 3, 2, 4.5),
        ("mart_movies", 11, 1, 2, 2.5),
        ("mart_movies", 12, 1, 1, 0.0),
        ("mart_movies", 13, 1, 1, 0.0),
    ],
    "unique_violations": [
        ("username", "ann", 1, 1),
        ("email", "x", 0, 2),
        ("watch_pair", "1:12", 0, 2),
        ("rating_pair", "1:10", 1, 2),
    ],
    "orphan_rows": [
        ("watched_movies", 5, 9, 10, True, False),
        ("ratings", 5, 3, 99, False, True),
        ("watch_requests", 3, 8, 10, True, False),
        ("rating_requests", 3, 2, 98, False, True),
    ],
    "write_outcomes": [
        ("watch", 1, "inserted", None),
        ("watch", 2, "unchanged", None),
        ("watch", 3, "unknown_user", None),
        ("watch", 4, "missing_field", None),
        ("watch", 5, "inserted", None),
        ("rating", 1, "updated", Decimal("5.0")),
        ("rating", 2, "updated", Decimal("4.4")),
        ("rating", 3, "unknown_movie", None),
        ("rating", 4, "out_of_range", None),
    ],
    "matrix_changes": [
        (1, 10, "update", 1, 1, 3.8, 1.4),
        (1, 12, "insert", None, 1, None, 0.0),
        (2, 13, "insert", None, 1, None, 0.0),
    ],
    "user_mart_after_deletes": [(1, "ann", 1, 1, 5.0, 2), (3, "cy", 0, 1, None, 1)],
    "latest_finished_run": [
        ("Collaborative", "new", "June", JUNE, 0.5, 0.25, 3, 4, 2, True),
        ("other", "own", "July", JULY, None, None, 0, 0, None, False),
    ],
    "interaction_matrix": [
        (1, 10, 0, 0, 3.8),
        (1, 11, 0, 1, 2.1),
        (2, 10, 1, 0, 2.8),
        (2, 12, 1, 2, 0.0),
        (3, 11, 2, 1, 1.7),
        (9, 10, 3, 0, 0.0),
    ],
    "interaction_matrix_wide": [
        (*scores, *[None] * 7)
        for scores in [
            (1, 3.8, 2.1, 0.0),
            (2, 2.8, 0.0, 0.0),
            (3, 0.0, 1.7, 0.0),
            (9, 0, 0, 0),
        ]
    ],
    "model_staleness": [("user", 3, 3, 1, 1, 1, 0), ("movie", 4, 4, 1, 1, 0, 0)],
    "latent_feature_profiles": [
        (0, 1, 10, "Alpha", "Drama", 3.0, 1),
        (0, 2, 12, "Beta", "Drama", 1.0, 1),
        (1, 1, 11, "Alpha", "Crime", 4.0, 1),
        (1, 2, 12, "Beta", "Drama", 1.0, 1),
    ],
    "recommendation_exposure": [
        (10, "Alpha", 0, 0, None, 3),
        (11, "Alpha", 2, 2, 1.0, 1),
        (12, "Beta", 2, 0, 2.0, 1),
        (13, "Gamma", 0, 0, None, 0),
    ],
    "recommendation_churn": [(1, 1, 1, 1, 12, 99)],
    "recommendation_hit_rate": [
        ("ml_model_nmf", 2, 1, 1, 0.5),
        ("fallback_sql", 2, 2, 2, 1.0),
    ],
}


@pytest.fixture(scope="module")
def reports(spark, tmp_path_factory):
    """Run all reports concurrently and yield their futures, keyed by report name."""
    folder = write_source(spark, tmp_path_factory.mktemp("by_hand"), **TABLES).folder

    def run_report(name):
        return sorted_rows(discover_queries()[name](spark, folder))

    with ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(run_report, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(reports, name):
    assert_same_rows(reports[name].result(), EXPECTED[name])
