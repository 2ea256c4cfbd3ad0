"""Queries over the training run history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, desc, expr, lit, lower, zeroifnull

from marquee.operators.ordering import top_per_group

# Serving loads its model from experiments whose lowercased name contains this keyword.
SERVING_KEYWORD = "collaborative"

# Maximum number of run IDs to push down as an IN filter on the factor table scans.
MAX_LISTED_RUNS = 10_000


def latest_run_order() -> list[Column]:
    """Return the sort order for runs: latest first, with ties broken by run ID."""
    return [desc("start_time"), asc("run_id")]


def get_finished_runs(runs: DataFrame) -> DataFrame:
    """Return finished runs, with `is_served` flagging those in a serving experiment."""
    is_served = lower("experiment").contains(SERVING_KEYWORD)
    return runs.filter("status = 'FINISHED'").withColumn("is_served", is_served)


def get_saved_factor_sizes(
    user_factors: DataFrame, movie_factors: DataFrame
) -> DataFrame:
    """Return the counts and dimension of the user and movie vectors actually saved per run."""
    users = user_factors.selectExpr(
        "run_id", "true AS is_user", "size(features) AS length"
    )
    movies = movie_factors.selectExpr(
        "run_id", "false AS is_user", "size(features) AS length"
    )
    return (
        users.unionByName(movies)
        .groupBy("run_id")
        .agg(
            expr("count_if(is_user) AS saved_users"),
            expr("count_if(NOT is_user) AS saved_movies"),
            expr("max(length) AS n_components"),
            expr("min(coalesce(length, -1)) <=> max(length) AS same_length"),
        )
    )


def get_latest_finished_runs(
    runs: DataFrame, user_factors: DataFrame, movie_factors: DataFrame
) -> DataFrame:
    """Return each experiment's latest finished run with its factor sizes and serving status."""
    finished = get_finished_runs(runs)
    serving_run = (
        finished.filter("is_served")
        .orderBy(*latest_run_order())
        .select("run_id")
        .limit(1)
    )
    latest = top_per_group(finished, ["experiment"], latest_run_order(), 1)
    run_ids = [run.run_id for run in latest.select("run_id").take(MAX_LISTED_RUNS + 1)]
    run_filter = (
        col("run_id").isin(run_ids) if len(run_ids) <= MAX_LISTED_RUNS else lit(True)
    )
    sizes = get_saved_factor_sizes(
        user_factors.filter(run_filter), movie_factors.filter(run_filter)
    )
    return latest.join(sizes, "run_id", "left").select(
        "experiment",
        "run_id",
        "run_name",
        "start_time",
        "metrics.rmse",
        "metrics.mae",
        zeroifnull("saved_users").alias("saved_users"),
        zeroifnull("saved_movies").alias("saved_movies"),
        "n_components",
        col("run_id").eqNullSafe(serving_run.scalar()).alias("serving"),
    )
