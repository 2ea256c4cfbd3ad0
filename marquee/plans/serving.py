"""Serving jobs that recommend from the latest finished model, falling back to top-rated movies."""

from pyspark.sql import DataFrame

from marquee.operators.recommend import (
    DEFAULT_LIST_LENGTH,
    Recommender,
    build_user_requests,
    join_movie_details,
    get_distinct_recommendation_requests,
)
from marquee.sources.model_store import ModelStore
from marquee.sources.schemas import MOVIE_DETAILS
from marquee.sources.scratch import materialize_and_clean_up, scratch_space
from marquee.sources.store import TableStore
from marquee.sources.tables import Source, Tables


def publish_recommendations(
    source: Source, models: ModelStore, target: TableStore, n: int = DEFAULT_LIST_LENGTH
) -> DataFrame:
    """Overwrite the `recommendations` table with up to `n` movies per user."""
    users, movies, watched, ratings = Tables.of(source)
    with scratch_space(target.spark):
        recommender = Recommender(models.latest_if_readable())
        recommendations = recommender.recommend(
            build_user_requests(users, n), movies, ratings, watched
        )
        with_titles = join_movie_details(recommendations, movies, ["title"]).select(
            "user_id", "rank", "movie_id", "title", "score", "source"
        )
        return target.publish({"recommendations": with_titles}).read("recommendations")


def serve_requests(
    source: Source, models: ModelStore, read_requests: DataFrame
) -> DataFrame:
    """Return recommendations for each recommendation request, enriched with movie details."""
    movies, ratings, watched = map(source.read, ["movies", "ratings", "watched_movies"])
    requests = get_distinct_recommendation_requests(read_requests)

    def build_responses() -> DataFrame:
        recommender = Recommender(models.latest_if_readable())
        recommendations = recommender.answer(requests, movies, ratings, watched)
        return join_movie_details(recommendations, movies, MOVIE_DETAILS).select(
            "seq", "user_id", "rank", "movie_id", *MOVIE_DETAILS, "score", "source"
        )

    return materialize_and_clean_up(models.spark, build_responses)
