"""Queries for the training matrix, model training and model evaluation."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from marquee.model import Model
from marquee.operators import matrix
from marquee.operators.audits import union_with_label
from marquee.operators.factorization.fold_in import fold_in_users
from marquee.operators.interactions import positive_interactions
from marquee.operators.runs import get_latest_finished_runs
from marquee.operators.scoring import compute_reconstruction_errors
from marquee.plans.training import backtest, compare_model_sizes, train_model
from marquee.plans.warm_start import warm_start
from marquee.queries.common import (
    AS_OF,
    create_model_store,
    read,
    load_scored_pairs,
    load_serving_model,
)

HOLDOUT_FROM = datetime(2025, 12, 1)
COMPARED_SIZES = (2, 5, 10)


def interaction_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored cells of the training matrix with their row and column indices."""
    return matrix.with_axis_positions(_cells(spark, folder))


def interaction_matrix_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot each user's scores for the ten most popular movies into columns."""
    return matrix.pivot_top_movies(_cells(spark, folder), 10)


def matrix_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training matrix's shape and sparsity, and the derived number of components."""
    return matrix.matrix_summary(_cells(spark, folder)).drop(
        "total_score", "total_squares"
    )


def train_and_register_model(spark: SparkSession, folder: str) -> DataFrame:
    """Run the training job and return the logged run."""
    store = create_model_store(spark)
    train_model(load_scored_pairs(spark, folder), store, AS_OF)
    return store.runs().selectExpr(
        "run_name",
        "status",
        "params.algorithm",
        "params.init",
        "int(params.max_iter) AS max_iter",
        "int(params.n_components) AS n_components",
        "params.matrix_shape",
        "bigint(params.num_users) AS num_users",
        "bigint(params.num_movies) AS num_movies",
        "metrics.sparsity",
        "metrics.rmse",
        "metrics.mae",
        "metrics.reconstruction_error",
    )


def fit_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Run the training job and return the saved factor vectors, one row per element."""
    model = train_model(
        load_scored_pairs(spark, folder), create_model_store(spark), AS_OF
    )
    model = model or Model.empty(spark)
    explode_expr = "posexplode(features) AS (component, weight)"
    factors_by_side = {
        "user": model.users.selectExpr("user_id AS id", explode_expr),
        "movie": model.movies.selectExpr("movie_id AS id", explode_expr),
    }
    return union_with_label(factors_by_side, "side")


def warm_start_training(spark: SparkSession, folder: str) -> DataFrame:
    """Warm-start from the serving model for ten iterations and return the error after each."""
    initial_model = load_serving_model(spark, folder)
    return warm_start(
        initial_model,
        load_scored_pairs(spark, folder),
        create_model_store(spark),
        AS_OF,
    )


def fold_in_new_users(spark: SparkSession, folder: str) -> DataFrame:
    """Compute factor vectors for active users not in the serving model, one row per element."""
    facts = read(spark, folder, "watched_movies", "ratings")
    return fold_in_users(load_serving_model(spark, folder), *facts).selectExpr(
        "user_id", "posexplode(features) AS (component, weight)", "squared_error"
    )


def rank_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the fit of models with 2, 5 and 10 components."""
    pairs = load_scored_pairs(spark, folder)
    return compare_model_sizes(pairs, create_model_store(spark), AS_OF, COMPARED_SIZES)


def holdout_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Train on data before December 2025 and return recommendations, flagging later watches."""
    return backtest(*read(spark, folder, "watched_movies", "ratings"), HOLDOUT_FROM)


def latest_finished_run(spark: SparkSession, folder: str) -> DataFrame:
    """Return each experiment's latest finished run with its factor counts and serving status."""
    model_tables = read(spark, folder, "training_runs", "user_factors", "movie_factors")
    return get_latest_finished_runs(*model_tables)


def reconstruction_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the serving model's error against current scores, over all its users and movies."""
    model = load_serving_model(spark, folder)
    watched, ratings = read(spark, folder, "watched_movies", "ratings")
    cells = positive_interactions(watched, ratings)
    return compute_reconstruction_errors(cells, model, like=ratings).select(
        lit(model.run_id).cast("string").alias("run_id"),
        lit(model.num_users).cast("bigint").alias("num_users"),
        lit(model.num_movies).cast("bigint").alias("num_movies"),
        "*",
    )


def _cells(spark: SparkSession, folder: str) -> DataFrame:
    return matrix.matrix_cells(load_scored_pairs(spark, folder))
