"""Check the physical plan properties that queries need to scale to large tables."""

import re

import pytest

from marquee.queries import (
    catalog,
    dashboard,
    recommendations,
    training,
    warehouse,
    writes,
)


@pytest.fixture
def plan_of(sample, capsys):
    def explain_query(query) -> str:
        query(sample.spark, sample.folder).explain("formatted")
        return capsys.readouterr().out

    return explain_query


def scanned_tables(plan: str) -> list[str]:
    return sorted(re.findall(r"Location: .*/(\w+)\.parquet\]", plan))


@pytest.mark.parametrize(
    ("query", "tables"),
    [
        (dashboard.movies_by_genre, ["movies"]),
        (dashboard.users_by_state, ["users"]),
        (dashboard.average_rating_by_title, ["movies", "ratings"]),
        (dashboard.user_metrics_drilldown, ["users", "watched_movies"]),
        (training.matrix_stats, ["ratings", "watched_movies"]),
        (
            warehouse.watched_interactions,
            ["movies", "ratings", "users", "watched_movies"],
        ),
    ],
)
def test_scans_only_required_tables_once_each(plan_of, query, tables):
    assert scanned_tables(plan_of(query)) == tables


def test_predicate_pushdown_and_column_pruning(plan_of):
    assert "EqualTo(endpoint,user)" in plan_of(catalog.lookup_users)
    assert "description" not in plan_of(catalog.rating_history)


@pytest.mark.parametrize(
    "query",
    [
        catalog.catalog_pages,
        catalog.watch_history,
        dashboard.headline_metrics,
        recommendations.predict_scores,
        recommendations.recommend_fallback,
        training.reconstruction_metrics,
        writes.orphan_rows,
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(plan_of, query):
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython|InArrow|InPandas", plan_of(query)
    )


def test_window_group_limit_is_applied_before_shuffle(plan_of):
    assert re.search(
        r"row_number\(\), 20, Partial", plan_of(dashboard.cross_filter_by_genre)
    )


def test_latest_run_filter_is_pushed_down_to_factor_scans(plan_of):
    plan = plan_of(training.latest_finished_run)
    assert len(re.findall(r"PushedFilters: .*(?:In|EqualTo)\(run_id", plan)) == 2


def test_headline_metrics_skip_name_lookup_joins(plan_of):
    plan = plan_of(dashboard.headline_metrics)
    assert scanned_tables(plan).count("users") == 1 and "title" not in plan


def test_rated_not_watched_uses_anti_join(plan_of):
    plan = plan_of(warehouse.rated_not_watched)
    assert "LeftAnti" in plan and "FullOuter" not in plan
