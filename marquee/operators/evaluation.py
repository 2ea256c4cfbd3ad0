"""Model evaluation reports on staleness, diversity and recommendation quality."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, try_divide

from marquee.model import Model
from marquee.operators.audits import union_with_label
from marquee.operators.fallback import get_top_unwatched
from marquee.operators.joins import lookup_join, salted_join
from marquee.operators.ordering import top_per_group
from marquee.operators.recommend import (
    DEFAULT_LIST_LENGTH,
    FALLBACK_SOURCE,
    MODEL_SOURCE,
    Recommender,
    build_user_requests,
)
from marquee.operators.totals import count_watches
from marquee.session import run_concurrently
from marquee.sources.schemas import USER_MOVIE_KEY
from marquee.sources.scratch import materialize


def compute_staleness(
    model: Model, users: DataFrame, movies: DataFrame, watched: DataFrame
) -> DataFrame:
    """Count user and movie ids missing from the model (cold) or deleted since training (gone)."""

    def compare_ids(live_table: DataFrame, vectors: DataFrame, key: str) -> DataFrame:
        model_ids = vectors.selectExpr(key, "array_max(features) = 0 AS is_zero")
        return (
            live_table.selectExpr(key, "true AS is_live")
            .join(count_watches(watched, key), key, "left")
            .join(model_ids, key, "full")
            .selectExpr(
                "count(is_live) AS live_ids",
                "count(is_zero) AS model_ids",
                "count_if(is_zero IS NULL) AS cold_ids",
                "count_if(is_live IS NULL) AS gone_ids",
                "count_if(is_zero) AS zero_vectors",
                "zeroifnull(sum(if(is_zero IS NULL, total_watches, 0))) AS cold_watches",
            )
        )

    stats_by_side = {
        "user": compare_ids(users, model.users, "user_id"),
        "movie": compare_ids(movies, model.movies, "movie_id"),
    }
    return union_with_label(stats_by_side, "side")


def compute_exposure(
    model: Model, movies: DataFrame, watched: DataFrame, n: int = DEFAULT_LIST_LENGTH
) -> DataFrame:
    """Return recommendation counts, mean rank and watch count for each catalog movie."""
    recommendations = Recommender(model).best_unseen(watched, n)
    exposure = recommendations.groupBy("movie_id").agg(
        expr("count(*) AS times_recommended"),
        expr("count_if(rank = 1) AS times_first"),
        expr("avg(rank) AS mean_rank"),
    )
    return (
        movies.select("movie_id", "title")
        .join(exposure, "movie_id", "left")
        .join(count_watches(watched, "movie_id"), "movie_id", "left")
        .fillna(0, ["times_recommended", "times_first", "total_watches"])
    )


def compute_recommendation_churn(
    old_model: Model, new_model: Model, watched: DataFrame, n: int = DEFAULT_LIST_LENGTH
) -> DataFrame:
    """Compare old and new recommendations for each user present in both models."""

    def recommend(model: Model) -> DataFrame:
        return Recommender(model).best_unseen(watched, n)

    recommendations = dict(
        zip(
            ["old", "new"],
            run_concurrently(watched.sparkSession, recommend, [old_model, new_model]),
        )
    )
    changes = (
        union_with_label(recommendations, "model")
        .repartition("user_id")
        .groupBy(*USER_MOVIE_KEY)
        .agg(
            *(
                expr(f"max(if(model = '{name}', rank, NULL)) AS {name}")
                for name in recommendations
            )
        )
        .groupBy("user_id")
        .agg(
            expr("int(count_if(old IS NOT NULL AND new IS NOT NULL)) AS kept"),
            expr("int(count_if(old IS NULL)) AS added"),
            expr("int(count_if(new IS NULL)) AS dropped"),
            expr("max(if(old = 1, movie_id, NULL)) AS old_first"),
            expr("max(if(new = 1, movie_id, NULL)) AS new_first"),
        )
    )
    common_users = new_model.users.select("user_id").join(
        old_model.users, "user_id", "left_semi"
    )
    return common_users.join(changes, "user_id", "left").fillna(
        0, ["kept", "added", "dropped"]
    )


def with_hits(recommendations: DataFrame, later_watches: DataFrame) -> DataFrame:
    """Add `hit`: whether the user later watched the recommended movie."""
    hits = later_watches.selectExpr(*USER_MOVIE_KEY, "true AS hit")
    return recommendations.join(hits, USER_MOVIE_KEY, "left").selectExpr(
        *recommendations.columns, "hit IS NOT NULL AS hit"
    )


def compute_hit_rates(
    model: Model,
    watch_requests: DataFrame,
    movies: DataFrame,
    ratings: DataFrame,
    watched: DataFrame,
    n: int = DEFAULT_LIST_LENGTH,
) -> DataFrame:
    """Backtest the model and the fallback on the model's users who later watched a new movie."""
    requested_watches = watch_requests.select(*USER_MOVIE_KEY).distinct()
    new_watches = lookup_join(requested_watches, watched, USER_MOVIE_KEY, "left_anti")
    for key, dimension in zip(USER_MOVIE_KEY, (model.users, movies)):
        new_watches = salted_join(
            new_watches, dimension.select(key), key, "left_semi", watch_requests
        )
    new_watches = materialize(new_watches)
    user_requests = build_user_requests(new_watches, n).distinct()
    users_evaluated = user_requests.selectExpr("count(*)").scalar()

    def backtest(recommendations: DataFrame) -> DataFrame:
        hits = recommendations.join(new_watches, USER_MOVIE_KEY, "left_semi")
        return hits.selectExpr(
            "count(*) AS hits", "count(DISTINCT user_id) AS users_hit"
        )

    results = {
        MODEL_SOURCE: backtest(Recommender(model).best_unseen(watched, user_requests)),
        FALLBACK_SOURCE: backtest(
            get_top_unwatched(user_requests, movies, ratings, watched)
        ),
    }
    return (
        union_with_label(results, "source")
        .select("source", users_evaluated.alias("users_evaluated"), "hits", "users_hit")
        .withColumn("hit_rate", try_divide("users_hit", "users_evaluated"))
    )


def profile_components(model: Model, movies: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` catalog movies by weight for each latent factor.

    `dominant_users` counts the users whose largest weight is on that factor.
    """
    weights = (
        model.movies.join(movies.select("movie_id", "title", "genre"), "movie_id")
        .selectExpr(
            "movie_id", "title", "genre", "posexplode(features) AS (component, weight)"
        )
        .filter("weight > 0")
    )
    dominant_user_counts = (
        model.users.filter("array_max(features) > 0")
        .groupBy(
            expr("int(array_position(features, array_max(features)) - 1) AS component")
        )
        .count()
    )
    return (
        top_per_group(weights, ["component"], [desc("weight"), "movie_id"], n)
        .join(dominant_user_counts, "component", "left")
        .selectExpr(
            "component",
            "rank",
            "movie_id",
            "title",
            "genre",
            "weight",
            "zeroifnull(count) AS dominant_users",
        )
    )
