"""The staging layer: views of the raw tables that are exposed to analysts."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from marquee.operators.joins import salted_join
from marquee.sources.schemas import MOVIE_DETAILS, USER_MOVIE_KEY
from marquee.sources.tables import Source


class ViewDefinition(NamedTuple):
    """A staging view's raw source table and exposed columns."""

    table: str
    columns: list[str]


STAGING_VIEWS = {
    "stg_users": ViewDefinition(
        "users",
        ["user_id", "username", "city", "state", "country", "age", "created_at"],
    ),
    "stg_movies": ViewDefinition("movies", ["movie_id", *MOVIE_DETAILS, "created_at"]),
    "stg_watched_movies": ViewDefinition(
        "watched_movies", ["watched_id", *USER_MOVIE_KEY, "watched_at"]
    ),
    "stg_ratings": ViewDefinition(
        "ratings", ["rating_id", *USER_MOVIE_KEY, "rating", "liked", "rated_at"]
    ),
}


@dataclass(frozen=True)
class StagingViews:
    """The staging views over a raw layer."""

    raw: Source

    def read(self, name: str) -> DataFrame:
        """Read the view's columns, dropping rows with a null user or movie ID."""
        table, columns = STAGING_VIEWS[name]
        has_keys = " AND ".join(
            f"{key} IS NOT NULL" for key in USER_MOVIE_KEY if key in columns
        )
        return self.raw.read(table).select(*columns).filter(has_keys)


@dataclass(frozen=True)
class FilteredViews:
    """Views filtered to the users or movies in `ids`, a DataFrame with a single ID column.

    Spark cannot push a filter on names below the interaction mart's outer join. Building the mart
    from these views applies that predicate pushdown manually.
    """

    views: Source
    ids: DataFrame

    def read(self, name: str) -> DataFrame:
        """Read the view filtered to `ids`, or unfiltered if it lacks the ID column."""
        df, [key] = self.views.read(name), self.ids.columns
        return salted_join(df, self.ids, key, "left_semi") if key in df.columns else df
