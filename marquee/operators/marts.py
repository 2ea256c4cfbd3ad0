"""Build the four data marts from the staging views.

Each fact table is aggregated before it is joined. Joining first would fan out to every combination
of a movie's watches and ratings.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, isnull, lit, when

from marquee.functions.times import timestamp_literal
from marquee.operators.interactions import interactions
from marquee.operators.joins import salted_join
from marquee.operators.totals import (
    mean_rating,
    rating_metrics,
    rating_totals,
    count_watches,
)
from marquee.sources.schemas import USER_MOVIE_KEY
from marquee.sources.tables import Source

MART_NAMES = (
    "mart_users",
    "mart_movies",
    "mart_ratings_aggregated",
    "mart_user_movie_matrix",
)


def with_activity(
    entities: DataFrame,
    watched: DataFrame,
    ratings: DataFrame,
    key: str,
    zero_fill: bool = False,
) -> DataFrame:
    """Add `total_watches`, `total_ratings` and `average_rating` to every user or movie.

    With no matching fact rows, the counts are 0 and the mean is null. `zero_fill` instead mimics
    warehouses that fill the unmatched side of a join with zeros, giving counts of 1 and a mean of 0.
    """
    default_count = lit(1 if zero_fill else 0)
    default_mean = lit(0.0 if zero_fill else None)
    metric_cols = {
        "total_watches": coalesce("total_watches", default_count),
        "total_ratings": coalesce("total_ratings", default_count),
        "average_rating": when(isnull("total_ratings"), default_mean).otherwise(
            mean_rating()
        ),
    }
    return (
        entities.join(count_watches(watched, key), key, "left")
        .join(rating_totals(ratings, key), key, "left")
        .withColumns(metric_cols)
        .select(*entities.columns, *metric_cols)
    )


def user_mart(
    users: DataFrame, watched: DataFrame, ratings: DataFrame, zero_fill: bool = False
) -> DataFrame:
    """Build one row per user with their watch count, rating count and average rating."""
    return with_activity(users, watched, ratings, "user_id", zero_fill).selectExpr(
        "user_id",
        "username",
        "city",
        "state",
        "country",
        "age",
        "total_watches AS total_movies_watched",
        "total_ratings",
        "average_rating",
        "created_at",
    )


def movie_mart(
    movies: DataFrame, watched: DataFrame, ratings: DataFrame, zero_fill: bool = False
) -> DataFrame:
    """Build one row per movie with its watch count, rating count and average user rating."""
    return with_activity(movies, watched, ratings, "movie_id", zero_fill).selectExpr(
        "movie_id",
        "title",
        "genre",
        "release_year",
        "director",
        "duration_minutes",
        "imdb_rating",
        "total_watches",
        "total_ratings",
        "average_rating AS average_user_rating",
        "created_at",
    )


def ratings_mart(ratings: DataFrame, movies: DataFrame, as_of: datetime) -> DataFrame:
    """Aggregate rating and like metrics per rated movie, including those missing from `movies`."""
    return (
        rating_totals(ratings, "movie_id")
        .join(movies.select("movie_id", "title"), "movie_id", "left")
        .select(
            "movie_id",
            "title",
            *rating_metrics(),
            timestamp_literal(as_of).alias("last_updated"),
        )
    )


def matrix_mart(
    watched: DataFrame, ratings: DataFrame, users: DataFrame, movies: DataFrame
) -> DataFrame:
    """Build one scored row per watched or rated pair. Unmatched ids get a null username or title."""
    pair_keys = watched.select(*USER_MOVIE_KEY).union(ratings.select(*USER_MOVIE_KEY))
    return with_names(interactions(watched, ratings), users, movies, like=pair_keys)


def with_names(
    pairs: DataFrame, users: DataFrame, movies: DataFrame, like: DataFrame
) -> DataFrame:
    """Join usernames and titles to interactions. `like` is a cheaper input to sample for skew."""
    for lookup in (
        users.select("user_id", "username"),
        movies.select("movie_id", "title"),
    ):
        pairs = salted_join(pairs, lookup, lookup.columns[0], "left", like=like)
    metric_cols = ["watched", "rating", "liked", "interaction_score"]
    return pairs.select("user_id", "username", "movie_id", "title", *metric_cols)


@dataclass(frozen=True)
class Marts:
    """A source that computes marts on demand from a staging layer.

    Spark does not know that ids are unique, so it cannot eliminate the username and title joins
    even when unused. Set `named_pairs=False` to omit them from the interaction mart.
    """

    staging: Source
    as_of: datetime
    zero_fill: bool = False
    named_pairs: bool = True

    def read(self, name: str) -> DataFrame:
        """Build the mart with the given name."""
        match name:
            case "mart_users":
                return user_mart(
                    *self._views("users", "watched_movies", "ratings"), self.zero_fill
                )
            case "mart_movies":
                views = self._views("movies", "watched_movies", "ratings")
                return movie_mart(*views, self.zero_fill)
            case "mart_ratings_aggregated":
                return ratings_mart(*self._views("ratings", "movies"), self.as_of)
            case "mart_user_movie_matrix" if not self.named_pairs:
                return interactions(*self._views("watched_movies", "ratings"))
            case "mart_user_movie_matrix":
                return matrix_mart(
                    *self._views("watched_movies", "ratings", "users", "movies")
                )
            case _:
                raise LookupError(f"unknown mart {name!r}; the marts are {MART_NAMES}")

    def _views(self, *tables: str) -> list[DataFrame]:
        return [self.staging.read(f"stg_{table}") for table in tables]
