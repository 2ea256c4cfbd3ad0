"""Recommendation queries and model evaluation reports."""

from pyspark.sql import DataFrame, SparkSession

from marquee.model import Model
from marquee.operators import approximate, evaluation, fallback
from marquee.operators.interactions import positive_interactions
from marquee.operators.point_in_time import recommend_point_in_time
from marquee.operators.recommend import (
    DEFAULT_LIST_LENGTH,
    Recommender,
    build_user_requests,
    join_movie_details,
    get_distinct_recommendation_requests,
)
from marquee.operators.scoring import with_predictions
from marquee.plans.refresh import refresh
from marquee.plans.serving import publish_recommendations, serve_requests
from marquee.queries.common import (
    AS_OF,
    create_store,
    create_warehouse,
    read,
    load_serving_model,
)
from marquee.sources.model_store import ModelStore
from marquee.sources.schemas import USER_MOVIE_KEY
from marquee.sources.tables import SERVICE_TABLES, ParquetSource

# Number of recommendations displayed in the client UI.
SCREEN_LENGTH = 10


def recommend_all_users(spark: SparkSession, folder: str) -> DataFrame:
    """Publish five recommendations per user from the model, falling back to top-rated movies."""
    source = ParquetSource(spark, folder)
    model_store = ModelStore(spark, folder)
    return publish_recommendations(source, model_store, create_store(spark, "serving"))


def retrain_and_recommend(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily refresh, then publish five recommendations per user from the retrained model."""
    source = ParquetSource(spark, folder)
    warehouse = create_warehouse(spark)
    refresh(source, warehouse, AS_OF)
    return publish_recommendations(
        source, warehouse.models, create_store(spark, "serving")
    )


def serve_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the response to each recommendation request, including movie details."""
    source = ParquetSource(spark, folder)
    return serve_requests(
        source, ModelStore(spark, folder), source.read("read_requests")
    )


def recommend_at_request_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return point-in-time model recommendations using the watch history as of each request."""
    read_requests, *watch_tables = read(
        spark, folder, "read_requests", "watch_requests", "watched_movies"
    )
    requests = get_distinct_recommendation_requests(read_requests)
    return recommend_point_in_time(
        requests, *watch_tables, load_serving_model(spark, folder), AS_OF
    )


def recommend_from_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top `SCREEN_LENGTH` unwatched movies per model user, scored out of five."""
    watched, movies = read(spark, folder, "watched_movies", "movies")
    recommendations = Recommender(load_serving_model(spark, folder)).star_lists(
        watched, SCREEN_LENGTH
    )
    return join_movie_details(
        recommendations, movies, ["title", "genre", "release_year"]
    ).select(
        "user_id",
        "rank",
        "movie_id",
        "title",
        "genre",
        "release_year",
        "raw_score",
        "score",
    )


def recommend_offline(spark: SparkSession, folder: str) -> DataFrame:
    """Return each model user's top five movies, excluding those with a positive interaction score."""
    positive_pairs = positive_interactions(
        *read(spark, folder, "watched_movies", "ratings")
    )
    return Recommender(load_serving_model(spark, folder)).offline_lists(
        positive_pairs, DEFAULT_LIST_LENGTH
    )


def recommend_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five top-rated unwatched movies for each user."""
    users, movies, watched, ratings = read(spark, folder, *SERVICE_TABLES)
    recommendations = fallback.get_top_unwatched(
        build_user_requests(users), movies, ratings, watched
    )
    with_titles = join_movie_details(recommendations, movies, ["title"])
    return with_titles.select("user_id", "rank", "movie_id", "title", "score")


def best_rated_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the full catalog in the order used for fallback recommendations."""
    movies, ratings = read(spark, folder, "movies", "ratings")
    return fallback.rank_movies_by_rating(
        movies.select("movie_id", "title", "imdb_rating"), ratings
    )


def predict_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each distinct user-movie pair in the watch feed that the serving model covers."""
    [requests] = read(spark, folder, "watch_requests")
    pairs = requests.select(*USER_MOVIE_KEY).distinct()
    return with_predictions(pairs, load_serving_model(spark, folder), like=requests)


def approx_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each model user's top five unwatched movies, starting from a small candidate set."""
    [watched] = read(spark, folder, "watched_movies")
    recommendations = approximate.recommend_from_candidates(
        load_serving_model(spark, folder), watched
    )
    return recommendations.select("user_id", "rank", "movie_id", "score")


def approx_similar_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Return five similar movies for each movie, by cosine similarity of their factor vectors."""
    return approximate.similar_movies(
        load_serving_model(spark, folder), *read(spark, folder, "movies")
    )


def model_staleness(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how far the serving model's users and movies lag behind the live tables."""
    live_tables = read(spark, folder, "users", "movies", "watched_movies")
    return evaluation.compute_staleness(load_serving_model(spark, folder), *live_tables)


def recommendation_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Compare how often each movie appears in a user's top five with how often it is watched."""
    live_tables = read(spark, folder, "movies", "watched_movies")
    return evaluation.compute_exposure(load_serving_model(spark, folder), *live_tables)


def recommendation_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the change in each user's top five between the two latest finished runs."""
    model_store = ModelStore(spark, folder)
    run_ids = model_store.serving_run_ids(2)
    latest_model, previous_model = (
        map(model_store.load, run_ids)
        if len(run_ids) == 2
        else [Model.empty(spark)] * 2
    )
    return evaluation.compute_recommendation_churn(
        previous_model, latest_model, *read(spark, folder, "watched_movies")
    )


def recommendation_hit_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hit rates for model and fallback recommendations against subsequent watches."""
    tables = read(
        spark, folder, "watch_requests", "movies", "ratings", "watched_movies"
    )
    return evaluation.compute_hit_rates(load_serving_model(spark, folder), *tables)


def latent_feature_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten highest-weighted movies for each of the model's latent features."""
    [movies] = read(spark, folder, "movies")
    return evaluation.profile_components(load_serving_model(spark, folder), movies)
