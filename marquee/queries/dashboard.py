"""Queries for dashboard charts, metrics, drill-downs and cross-filters."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import charts, estimates, metrics
from marquee.operators.marts import MART_NAMES
from marquee.plans.dashboard import publish_dashboard
from marquee.queries.common import live_marts, create_store, read, materialize_marts


def refresh_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all six charts and return the union of their rows."""
    mart_store = materialize_marts(spark, folder, *MART_NAMES)
    snapshot = publish_dashboard(mart_store, create_store(spark, "dashboard"))
    return charts.stack_charts({name: snapshot.read(name) for name in charts.CHARTS})


def movies_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 50 genres by movie count."""
    return charts.draw_chart(live_marts(spark, folder), "genres")


def average_rating_by_title(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 titles by mean rating, weighting movies with the same title equally."""
    return charts.draw_chart(live_marts(spark, folder), "best_titles")


def total_movies_watched(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dashboard's headline KPI: the total watch count for catalog movies."""
    return charts.draw_chart(live_marts(spark, folder), "watches").drop("rank")


def average_movies_watched(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean number of movies watched per user, including users with no watches."""
    return metrics.query_metrics(
        live_marts(spark, folder), "mart_users", ["avg_movies_watched"]
    )


def users_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 50 states by user count."""
    return charts.draw_chart(live_marts(spark, folder), "states")


def interaction_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first 100 username-title cells with mean scores normalized for the colour scale."""
    return charts.heatmap_without_mart(live_marts(spark, folder))


def aggregated_ratings_by_title(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 titles by rating count, with their mean rating and like percentage."""
    return charts.draw_chart(live_marts(spark, folder), "rated_titles")


def headline_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return all nine named metrics in a single row."""
    return metrics.overall_metrics(
        replace(live_marts(spark, folder), named_pairs=False)
    )


def user_metrics_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate user metrics at the country, state and city levels."""
    metric_names = ["user_count", "avg_movies_watched"]
    dimensions = ["country", "state", "city"]
    return metrics.drill_down(
        live_marts(spark, folder), "mart_users", metric_names, dimensions
    )


def movie_metrics_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate movie metrics by genre and release year for movies with an IMDb rating of 7 or more."""
    return metrics.query_metrics(
        live_marts(spark, folder),
        "mart_movies",
        ["genre_count", "sum_total_watches", "avg_user_rating"],
        by=["genre", "release_year"],
        where="imdb_rating >= 7",
    )


def cross_filter_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cross-filtered dashboard data for each selectable genre."""
    return charts.dashboard_per_genre(live_marts(spark, folder))


def cross_filter_by_title(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cross-filtered dashboard data for each selectable title."""
    marts = live_marts(spark, folder)
    titles = charts.pickable_titles(marts)
    return charts.dashboard_per_title(charts.marts_of_titles(marts, titles), titles)


def approx_genre_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct viewer count for each genre, per month and overall."""
    return estimates.genre_audience(*read(spark, folder, "watched_movies", "movies"))


def approx_activity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles of movies watched per user, grouped by state."""
    return estimates.activity_quantiles(live_marts(spark, folder).read("mart_users"))
