"""Queries that run each streaming job until it has processed all available feed data."""

from pyspark.sql import DataFrame, SparkSession

from marquee.queries.common import AS_OF, create_store
from marquee.sources.model_store import ModelStore
from marquee.sources.schemas import USER_DETAILS
from marquee.sources.tables import ParquetSource
from marquee.streaming.job import StreamJob
from marquee.streaming.marts import InteractionStream, RatingsMartStream
from marquee.streaming.monitors import (
    MostWatchedStream,
    RejectMonitorStream,
    WatchToRatingStream,
)
from marquee.streaming.serving import RecommendationStream
from marquee.streaming.tables import RatingStream, SignupStream, WatchStream


def stream_watches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the watch table after merging in the watch feed."""
    return _run_stream_job(WatchStream, spark, folder)


def stream_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ratings table after merging in the rating feed."""
    return _run_stream_job(RatingStream, spark, folder)


def stream_signups(spark: SparkSession, folder: str) -> DataFrame:
    """Return the users created from the sign-up feed, each with the `seq` of their request."""
    new_users = _run_stream_job(SignupStream, spark, folder).filter("seq IS NOT NULL")
    return new_users.select("seq", "user_id", *USER_DETAILS, "created_at")


def stream_ratings_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Return each movie's rating count, mean and likes after merging in the rating feed."""
    return _run_stream_job(RatingsMartStream, spark, folder)


def stream_interaction_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the interaction mart after merging in the watch and rating feeds."""
    return _run_stream_job(InteractionStream, spark, folder)


def stream_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the recommended movies for each request in the read feed."""
    model_store = ModelStore(spark, folder)
    return _run_stream_job(
        RecommendationStream, spark, folder, models=model_store
    ).drop("score")


def stream_most_watched(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily top ten movies by viewer count in the watch feed."""
    return _run_stream_job(MostWatchedStream, spark, folder)


def stream_reject_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Count rating requests by hour and validation result."""
    return _run_stream_job(RejectMonitorStream, spark, folder)


def stream_watch_to_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Left join each user-movie pair in the watch feed to its first rating in the next 24 hours."""
    return _run_stream_job(WatchToRatingStream, spark, folder)


def _run_stream_job(
    job: type[StreamJob], spark: SparkSession, folder: str, **kwargs: object
) -> DataFrame:
    source = ParquetSource(spark, folder)
    return job(
        source, source, create_store(spark, "stream"), AS_OF, **kwargs
    ).catch_up()
