"""Queries for the service's read endpoints: profiles, catalog pages and histories."""

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import catalog
from marquee.queries.common import read


def lookup_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return the public profile for each lookup request that matches an existing user."""
    users, requests = read(spark, folder, "users", "read_requests")
    return catalog.with_user_profiles(
        users, catalog.get_deduplicated_requests("user", requests, "user_id")
    )


def lookup_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the public details for each lookup request that matches an existing movie."""
    movies, requests = read(spark, folder, "movies", "read_requests")
    return catalog.with_movie_details(
        movies, catalog.get_deduplicated_requests("movie", requests, "movie_id")
    )


def list_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return all public profiles, numbered in user ID order."""
    return catalog.numbered_users(*read(spark, folder, "users"))


def catalog_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the page of movies for each catalog request."""
    movies, requests = read(spark, folder, "movies", "read_requests")
    page_requests = catalog.get_deduplicated_requests(
        "catalog", requests, "genre", "page_limit", "page_offset"
    )
    return catalog.catalog_pages(movies, page_requests)


def watch_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's watched movies with their details, newest first."""
    return catalog.watch_history(*read(spark, folder, "watched_movies", "movies"))


def rating_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's ratings with title and genre, newest first."""
    return catalog.rating_history(*read(spark, folder, "ratings", "movies"))


def requested_watch_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Return the watch histories requested in the read feed, once per distinct user."""
    watched, movies, requests = read(
        spark, folder, "watched_movies", "movies", "read_requests"
    )
    requested_users = catalog.get_raw_requests("watched", requests, "user_id")
    return catalog.watch_history(watched, movies, requested_users)


def requested_rating_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rating histories requested in the read feed, once per distinct user."""
    ratings, movies, requests = read(
        spark, folder, "ratings", "movies", "read_requests"
    )
    requested_users = catalog.get_raw_requests("ratings", requests, "user_id")
    return catalog.rating_history(ratings, movies, requested_users)
