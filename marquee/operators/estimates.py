"""Approximate aggregations for watch tables where exact ones are too expensive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from marquee.operators.joins import salted_join

# 2**13 HyperLogLog registers give distinct counts a standard error of about 1.1%.
SKETCH_BITS = 13

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def genre_audience(watched: DataFrame, movies: DataFrame) -> DataFrame:
    """Return exact watch counts and approximate distinct viewers per genre and period.

    HyperLogLog sketches are built once per month, then merged for the 'all' period.
    """
    genres = movies.select("movie_id", "genre").filter("genre IS NOT NULL")
    monthly_stats = (
        salted_join(watched, genres, "movie_id")
        .groupBy("genre", expr("trunc(date(watched_at), 'month') AS month"))
        .agg(
            expr("count(*) AS watches"),
            hll_sketch_agg("user_id", SKETCH_BITS).alias("users"),
        )
    )
    period_expr = "explode(array_compact(array('all', substring(string(month), 1, 7))))"
    return (
        monthly_stats.withColumn("period", expr(period_expr))
        .groupBy("genre", "period")
        .agg(
            F.sum("watches").alias("watches"),
            hll_sketch_estimate(hll_union_agg("users")).alias("viewers"),
        )
    )


def activity_quantiles(user_mart: DataFrame) -> DataFrame:
    """Return the approximate p50, p90 and p99 of movies watched per user, grouped by state."""
    quantiles = percentile_approx(
        "total_movies_watched", [0.5, 0.9, 0.99], QUANTILE_ACCURACY
    )
    return user_mart.groupBy("state").agg(
        expr("count(*) AS user_count"),
        *(quantiles[i].alias(name) for i, name in enumerate(["p50", "p90", "p99"])),
        F.max("total_movies_watched").alias("max_watched"),
    )
