"""Queries that load the warehouse, build its marts and read from them."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from marquee.operators.audits import union_with_label
from marquee.operators.interactions import unwatched_interactions
from marquee.operators.marts import MART_NAMES, with_names
from marquee.operators.staging import STAGING_VIEWS
from marquee.plans.analyst_sql import AnalystSession
from marquee.plans.refresh import refresh
from marquee.plans.warehouse import (
    Warehouse,
    build_marts,
    load_raw,
    register_relations,
    take_census,
)
from marquee.queries.common import (
    AS_OF,
    live_marts,
    create_warehouse,
    staging,
    materialize_marts,
)
from marquee.sources.tables import SERVICE_TABLES, ParquetSource

GENRE_TASTE_QUESTION = """
    SELECT u.state, m.genre,
           count(DISTINCT x.user_id) AS viewers,
           count_if(x.watched = 1) AS watches,
           count_if(x.liked = 1) AS likes,
           avg(x.interaction_score) AS avg_interaction
    FROM mart_user_movie_matrix x
    JOIN mart_users u ON u.user_id = x.user_id
    JOIN mart_movies m ON m.movie_id = x.movie_id
    GROUP BY u.state, m.genre
"""

MONTHLY_GENRE_QUESTION = """
    SELECT m.genre, year(r.rated_at) AS rated_year, month(r.rated_at) AS rated_month,
           count(*) AS ratings,
           avg(r.rating) AS average_rating,
           avg(m.average_user_rating) AS usual_rating
    FROM stg_ratings r
    JOIN mart_movies m ON m.movie_id = r.movie_id
    GROUP BY ALL
"""


def daily_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily refresh into a new warehouse and return the row count of each output table."""
    return refresh(ParquetSource(spark, folder), create_warehouse(spark), AS_OF)


def load_raw_users(spark: SparkSession, folder: str) -> DataFrame:
    """Load users into the raw layer, with emails hashed and names masked."""
    return _load_raw_table(spark, folder, "users")


def load_raw_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Load the movie catalog into the raw layer."""
    return _load_raw_table(spark, folder, "movies")


def load_raw_watched_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Load watches into the raw layer."""
    return _load_raw_table(spark, folder, "watched_movies")


def load_raw_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Load ratings into the raw layer."""
    return _load_raw_table(spark, folder, "ratings")


def stg_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return the users staging view, which excludes email and first and last names."""
    return staging(spark, folder).read("stg_users")


def stg_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the movies staging view."""
    return staging(spark, folder).read("stg_movies")


def stg_watched_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the watched movies staging view."""
    return staging(spark, folder).read("stg_watched_movies")


def stg_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ratings staging view, with `liked` encoded as 1 or 0."""
    return staging(spark, folder).read("stg_ratings")


def build_analytics_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the staging views and marts, then query each by name for row and column counts."""
    _build_warehouse(spark, folder)

    def get_relation_stats(name: str) -> DataFrame:
        return spark.sql(
            "SELECT :name AS relation_name, :kind AS kind, count(*) AS row_count,"
            f" :width AS column_count FROM {name}",
            {
                "name": name,
                "kind": "view" if name in STAGING_VIEWS else "table",
                "width": len(spark.table(name).columns),
            },
        )

    return reduce(
        DataFrame.union, map(get_relation_stats, [*STAGING_VIEWS, *MART_NAMES])
    )


def mart_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return every user with their watch count, rating count and mean rating."""
    return _materialize_mart(spark, folder, "mart_users")


def mart_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Return every movie with its watch count, rating count and mean user rating."""
    return _materialize_mart(spark, folder, "mart_movies")


def mart_ratings_aggregated(spark: SparkSession, folder: str) -> DataFrame:
    """Return each rated movie's rating count, mean rating, like count and like percentage."""
    return _materialize_mart(spark, folder, "mart_ratings_aggregated")


def mart_user_movie_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return every watched or rated user-movie pair with its interaction score for training."""
    return _materialize_mart(spark, folder, "mart_user_movie_matrix")


def watched_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return every watch with its username, title and interaction score (0 if unrated)."""
    return (
        live_marts(spark, folder).read("mart_user_movie_matrix").filter("watched = 1")
    )


def rated_not_watched(spark: SparkSession, folder: str) -> DataFrame:
    """Return ratings with no matching watch.

    These ratings are used in training, but the movie can still be recommended to the user.
    """
    views = staging(spark, folder)
    users, movies, watched, ratings = (
        views.read(f"stg_{name}") for name in SERVICE_TABLES
    )
    return with_names(
        unwatched_interactions(watched, ratings), users, movies, like=ratings
    )


def marts_with_zero_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Return user and movie metrics computed with unmatched join rows filled with zeros."""
    marts = live_marts(spark, folder, zero_fill=True)
    mart_columns = {
        "mart_users": [
            "user_id",
            "total_movies_watched",
            "total_ratings",
            "average_rating",
        ],
        "mart_movies": [
            "movie_id",
            "total_watches",
            "total_ratings",
            "average_user_rating",
        ],
    }
    aliases = ["id", "total_watches", "total_ratings", "average_rating"]
    metrics = {
        name: marts.read(name).select(cols).toDF(*aliases)
        for name, cols in mart_columns.items()
    }
    return union_with_label(metrics, "mart")


def table_census(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count of every table in every layer of a freshly loaded warehouse."""
    return take_census(ParquetSource(spark, folder), _build_warehouse(spark, folder))


def genre_taste_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate watches and likes by state and genre with a SQL join across three marts."""
    return adhoc_sql(spark, folder, GENRE_TASTE_QUESTION)


def adhoc_sql(
    spark: SparkSession, folder: str, statement: str = MONTHLY_GENRE_QUESTION
) -> DataFrame:
    """Run a read-only query on the views and marts. Defaults to monthly ratings by genre."""
    session = AnalystSession(spark)
    marts = materialize_marts(session.spark, folder, *MART_NAMES).snapshot()
    register_relations(staging(session.spark, folder), marts)
    return session.query(statement)


def _load_raw_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return load_raw(ParquetSource(spark, folder), create_warehouse(spark), [name]).read(
        name
    )


def _materialize_mart(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return materialize_marts(spark, folder, name).read(name)


def _build_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    warehouse = create_warehouse(spark)
    load_raw(ParquetSource(spark, folder), warehouse)
    build_marts(warehouse, AS_OF)
    return warehouse
