"""The recommender's model: one non-negative vector per user and per movie."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from marquee.session import create_empty_df

USER_VECTORS_SCHEMA = "user_id BIGINT, features ARRAY<DOUBLE>"
MOVIE_VECTORS_SCHEMA = "movie_id BIGINT, features ARRAY<DOUBLE>"


@dataclass(frozen=True)
class Model:
    """User and movie factors, with their dimensions. Dot products predict interaction scores."""

    users: DataFrame
    movies: DataFrame
    n_components: int
    num_users: int
    num_movies: int
    run_id: str | None = None

    @classmethod
    def empty(cls, spark: SparkSession) -> Self:
        """Return an empty model, used as a placeholder when no model has been trained."""
        return cls(
            create_empty_df(spark, USER_VECTORS_SCHEMA),
            create_empty_df(spark, MOVIE_VECTORS_SCHEMA),
            0,
            0,
            0,
        )
