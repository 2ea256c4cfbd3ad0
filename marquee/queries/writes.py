"""Queries that validate write requests, apply them and propagate the changes to the marts."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marquee.operators.audits import find_orphans, find_duplicate_keys, union_with_label
from marquee.operators.merges import rating_outcomes, watch_outcomes
from marquee.operators.signups import validate_signups
from marquee.operators.validation import ROW_RULES, with_rejection_reason
from marquee.plans import increments, writes
from marquee.queries.common import (
    AS_OF,
    create_store,
    create_warehouse,
    read,
    materialize_marts,
)
from marquee.session import run_concurrently
from marquee.sources.schemas import USER_MOVIE_KEY
from marquee.sources.scratch import materialize, materialize_and_clean_up
from marquee.sources.store import Snapshot
from marquee.sources.tables import SERVICE_TABLES, ParquetSource


def validate_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return write requests that fail row-level validation, with the reason and failing column."""
    snapshot = writes.quarantine_invalid_requests(
        ParquetSource(spark, folder), create_store(spark, "screened")
    )
    columns = ["seq", "reason", "column_name"]
    quarantined = {
        feed: snapshot.read(f"{feed}_quarantined").select(columns) for feed in ROW_RULES
    }
    return union_with_label(quarantined, "feed")


def unique_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate usernames, emails and user-movie pairs in each table and its feed combined."""
    constraints = {
        "username": ("users", "signup_requests", ["username"]),
        "email": ("users", "signup_requests", ["email"]),
        "watch_pair": ("watched_movies", "watch_requests", USER_MOVIE_KEY),
        "rating_pair": ("ratings", "rating_requests", USER_MOVIE_KEY),
    }
    duplicates = {
        name: find_duplicate_keys(*read(spark, folder, table, feed), key)
        for name, (table, feed, key) in constraints.items()
    }
    return union_with_label(duplicates, "key_name")


def orphan_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Find watches, ratings and requests that reference a nonexistent user or movie."""
    names = ["watched_movies", "ratings", "watch_requests", "rating_requests"]
    row_keys = union_with_label(
        dict(zip(names, map(_select_row_keys, read(spark, folder, *names)))),
        "table_name",
    )
    return find_orphans(row_keys, *read(spark, folder, "users", "movies")).distinct()


def register_users(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all sign-up requests and return the users table."""
    return _run_write_job(spark, folder, writes.apply_signups, "signup_requests").read(
        "users"
    )


def record_watches(spark: SparkSession, folder: str) -> DataFrame:
    """Merge watch requests into the watch table, keeping the first watch per user-movie pair."""
    return _run_write_job(spark, folder, writes.apply_watches, "watch_requests").read(
        "watched_movies"
    )


def upsert_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the last valid rating request per user-movie pair and return the ratings table."""
    return _run_write_job(spark, folder, writes.apply_ratings, "rating_requests").read(
        "ratings"
    )


def cascade_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all delete requests and return the remaining row keys of the four service tables."""
    source = ParquetSource(spark, folder)
    snapshot = writes.apply_deletes(
        source, source.read("delete_requests"), create_store(spark, "tables")
    )
    return union_with_label(
        {name: _select_row_keys(snapshot.read(name)) for name in SERVICE_TABLES},
        "table_name",
    )


def signup_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sign-up's outcome and whether its username or email was already taken."""
    tables = read(spark, folder, "users", "signup_requests")
    columns = [
        "seq",
        "coalesce(reason, 'created') AS outcome",
        "username_taken",
        "email_taken",
    ]
    return materialize_and_clean_up(
        spark, lambda: validate_signups(*tables).selectExpr(*columns)
    )


def write_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outcome of each watch and rating request, with the previous rating if any."""
    users, movies, watched, ratings = read(spark, folder, *SERVICE_TABLES)

    def validate_feed(feed: str) -> DataFrame:
        [requests] = read(spark, folder, f"{feed}_requests")
        return materialize(
            with_rejection_reason(requests.distinct(), feed, users, movies)
        )

    watch_requests, rating_requests = run_concurrently(
        spark, validate_feed, ["watch", "rating"]
    )
    watch_results = watch_outcomes(watched, watch_requests).selectExpr(
        "*", "NULL AS previous_rating"
    )
    return union_with_label(
        {"watch": watch_results, "rating": rating_outcomes(ratings, rating_requests)},
        "feed",
    )


def matrix_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the interaction mart's change feed for all watch and rating requests."""
    source = ParquetSource(spark, folder)
    return increments.publish_matrix_changes(
        source, source, create_store(spark, "changes")
    )


def update_movie_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all watch and rating requests into a materialized movie mart and return its metrics."""
    source = ParquetSource(spark, folder)
    mart = increments.update_movie_mart(
        source, source, materialize_marts(spark, folder, "mart_movies")
    )
    return mart.select(
        "movie_id", "title", "total_watches", "total_ratings", "average_user_rating"
    )


def user_mart_after_deletes(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all delete requests and return each remaining user's metrics and deleted row count."""
    source = ParquetSource(spark, folder)
    requests = source.read("delete_requests")
    snapshot = increments.erase_from_user_mart(
        source, requests, create_store(spark, "analytics")
    )
    return (
        snapshot.read("mart_users")
        .select(
            "user_id",
            "username",
            "total_movies_watched",
            "total_ratings",
            "average_rating",
        )
        .join(snapshot.read("rows_lost"), "user_id", "left")
        .fillna(0, "lost_rows")
    )


def replay_all_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Replay all four write feeds to recover the service tables; return the rebuilt user mart."""
    source = ParquetSource(spark, folder)
    warehouse = create_warehouse(spark)
    writes.recover(source, source, create_store(spark, "tables"), warehouse, AS_OF)
    return warehouse.analytics.read("mart_users")


def _run_write_job(
    spark: SparkSession, folder: str, job: Callable[..., Snapshot], feed: str
) -> Snapshot:
    source = ParquetSource(spark, folder)
    return job(source, source.read(feed), create_store(spark, "tables"), AS_OF)


def _select_row_keys(table: DataFrame) -> DataFrame:
    """Select the first column as `row_id`, plus `user_id` and `movie_id` (null if absent)."""
    keys = [
        key if key in table.columns else f"bigint(NULL) AS {key}"
        for key in USER_MOVIE_KEY
    ]
    return table.selectExpr(f"{table.columns[0]} AS row_id", *keys)
