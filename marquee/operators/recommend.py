"""Generate batch recommendations for tables of users or requests.

`user_requests` holds distinct pairs of `user_id` and list length `n`. Requests with the same pair
share one recommendation list.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from marquee.functions.ratings import scale_to_stars
from marquee.model import Model
from marquee.operators.catalog import get_raw_requests
from marquee.operators.fallback import RankingCache, get_top_unwatched
from marquee.operators.joins import lookup_join, select_referenced_rows, salted_join
from marquee.operators.search.head import MovieSearch
from marquee.sources.scratch import materialize

DEFAULT_LIST_LENGTH = 5
REQUEST_KEY = ["user_id", "n"]

# Values of the `source` column, which tells clients how a list was generated.
MODEL_SOURCE = "ml_model_nmf"
FALLBACK_SOURCE = "fallback_sql"


def filter_recommendation_requests(read_requests: DataFrame) -> DataFrame:
    """Select `seq`, `user_id`, `n` and `ts` of valid recommendation requests, keeping duplicates."""
    list_length = coalesce("page_limit", lit(DEFAULT_LIST_LENGTH)).alias("n")
    raw_requests = get_raw_requests(
        "recommendations", read_requests, "user_id", list_length, "ts"
    )
    return raw_requests.filter("user_id IS NOT NULL AND n > 0")


def get_distinct_recommendation_requests(read_requests: DataFrame) -> DataFrame:
    """Deduplicate the output of `filter_recommendation_requests`."""
    return filter_recommendation_requests(read_requests).distinct()


def build_user_requests(users: DataFrame, n: int = DEFAULT_LIST_LENGTH) -> DataFrame:
    """Build one request for `n` recommendations per user."""
    return users.select("user_id", lit(n).alias("n"))


def join_movie_details(
    recommendations: DataFrame, movies: DataFrame, detail_cols: Sequence[str] = ()
) -> DataFrame:
    """Join `detail_cols` to recommendations, dropping movies that are no longer in the catalog.

    Most lists share the same few movies. Filtering the catalog to those first avoids shuffling the
    recommendations, even when the full catalog is far too large to broadcast.
    """
    movie_details = select_referenced_rows(
        movies.select("movie_id", *detail_cols), recommendations, "movie_id"
    )
    return salted_join(recommendations, movie_details, "movie_id").select(
        *recommendations.columns, *detail_cols
    )


class Recommender:
    """Generate recommendations from a model, reusing its movie search index across calls.

    Passing an integer as `user_requests`, where accepted, requests that many recommendations for
    every user in the model.
    """

    def __init__(self, model: Model, head_size: int | None = None):
        self.model = model
        self._search = MovieSearch(
            model.movies, model.n_components, model.num_movies, head_size
        )
        self._ranking = RankingCache()

    def best_unseen(self, seen: DataFrame, user_requests: DataFrame | int) -> DataFrame:
        """Return the top movies excluding `seen` pairs, with the raw dot product as `score`."""
        if isinstance(user_requests, int):
            queries = self.model.users.withColumn("n", lit(user_requests))
        else:
            queries = lookup_join(user_requests, self.model.users, ["user_id"], "inner")
        excluded = seen.selectExpr("user_id AS owner", "movie_id")
        recommendations = self._search.best(
            queries.withColumnRenamed("user_id", "owner"), excluded
        )
        return recommendations.withColumnRenamed("owner", "user_id")

    def offline_lists(
        self, cells: DataFrame, user_requests: DataFrame | int
    ) -> DataFrame:
        """Return offline recommendations with raw scores, excluding positive training pairs."""
        recommendations = self.best_unseen(
            cells.filter("interaction_score > 0"), user_requests
        )
        return recommendations.select("user_id", "rank", "movie_id", "score")

    def star_lists(
        self, watched: DataFrame, user_requests: DataFrame | int
    ) -> DataFrame:
        """Return the top unwatched movies, scaled so each list's highest score is five stars.

        Movies removed from the catalog still occupy their ranks; see `join_movie_details`.
        """
        stars = scale_to_stars(col("score"), col("best_score"))
        return self.best_unseen(watched, user_requests).select(
            *REQUEST_KEY,
            "rank",
            "movie_id",
            col("score").alias("raw_score"),
            stars.alias("score")
        )

    def recommend(
        self,
        user_requests: DataFrame,
        movies: DataFrame,
        ratings: DataFrame,
        watched: DataFrame,
    ) -> DataFrame:
        """Return recommendations (`rank`, `movie_id`, `score`, `source`) for each user request.

        Model results are filtered to movies still in the catalog. Requests with no results fall
        back to the top-rated unwatched movies. Partial lists are not padded.
        """
        personalized = join_movie_details(
            self.star_lists(watched, user_requests).drop("raw_score"), movies
        )
        unmatched = materialize(
            user_requests.join(
                personalized.select(*REQUEST_KEY).distinct(), REQUEST_KEY, "left_anti"
            )
        )
        personalized = personalized.withColumn("source", lit(MODEL_SOURCE))
        if unmatched.isEmpty():
            return personalized
        fallback = get_top_unwatched(unmatched, movies, ratings, watched, self._ranking)
        return personalized.unionByName(
            fallback.withColumn("source", lit(FALLBACK_SOURCE))
        )

    def answer(
        self,
        requests: DataFrame,
        movies: DataFrame,
        ratings: DataFrame,
        watched: DataFrame,
    ) -> DataFrame:
        """Return recommendations for each request from `get_distinct_recommendation_requests`.

        Each distinct (`user_id`, `n`) list is computed only once.
        """
        user_requests = materialize(requests.select(*REQUEST_KEY).distinct())
        responses = salted_join(
            requests,
            self.recommend(user_requests, movies, ratings, watched),
            REQUEST_KEY,
        )
        return responses.select("seq", "user_id", "rank", "movie_id", "score", "source")
