"""Additive aggregates behind the mart metrics, which can be updated incrementally.

The fact tables have one row per (user, movie), so a row count equals a distinct count of movies per
user or users per movie. Map-side aggregation can then reduce even a hot key to a single row per
task before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, zeroifnull

from marquee.functions.ratings import to_tenths


def count_watches(watched: DataFrame, key: str) -> DataFrame:
    """Count watches per user or movie."""
    return watched.groupBy(key).agg(expr("count(*) AS total_watches"))


def rating_increments(rating: Column, liked: Column) -> dict[str, Column]:
    """Return one rating row's contribution to each total. Nulls contribute zero."""
    return {
        "star_votes": rating.isNotNull().cast("int"),
        "star_tenths": zeroifnull(to_tenths(rating)),
        "like_votes": liked.isNotNull().cast("int"),
        "likes": zeroifnull(liked.cast("int")),
    }


def rating_totals(ratings: DataFrame, key: str) -> DataFrame:
    """Count ratings and sum their `rating_increments` per user or movie."""
    increments = rating_increments(col("rating"), col("liked"))
    sums = [F.sum(increment).alias(name) for name, increment in increments.items()]
    return ratings.groupBy(key).agg(expr("count(*) AS total_ratings"), *sums)


def mean_rating() -> Column:
    """Return the mean of the non-null ratings, or null if there are none."""
    return expr("try_divide(star_tenths, 10 * star_votes)")


def rating_metrics() -> list[Column]:
    """Return columns for the rating count, mean rating, like count and like percentage.

    The like metrics are null if every `liked` value is null.
    """
    likes_expr = "if(like_votes > 0, likes, NULL)"
    return [
        col("total_ratings"),
        mean_rating().alias("average_rating"),
        expr(f"{likes_expr} AS total_likes"),
        expr(f"{likes_expr} * 100D / total_ratings AS like_percentage"),
    ]
