"""Training jobs that fit, evaluate and save a model and log the run."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit

from marquee.functions.times import timestamp_literal
from marquee.model import Model
from marquee.operators.evaluation import with_hits
from marquee.operators.factorization.fit import Factorizer, FitSettings
from marquee.operators.interactions import interactions
from marquee.operators.matrix import MAX_COMPONENTS, matrix_cells
from marquee.operators.recommend import (
    DEFAULT_LIST_LENGTH,
    Recommender,
    build_user_requests,
)
from marquee.operators.scoring import (
    preview_recommendations,
    compute_reconstruction_errors,
)
from marquee.session import run_concurrently
from marquee.sources.model_store import ModelStore
from marquee.sources.scratch import materialize, materialize_and_clean_up, scratch_space

logger = logging.getLogger(__name__)

# Serving loads runs from the serving experiment and ignores sizing runs.
SERVING_EXPERIMENT = "collaborative-filtering"
SIZING_EXPERIMENT = "model-sizing"

NUM_PREVIEW_USERS = 3


def train_model(
    matrix_mart: DataFrame,
    store: ModelStore,
    as_of: datetime,
    settings: FitSettings = FitSettings(),
    experiment: str = SERVING_EXPERIMENT,
) -> Model | None:
    """Train and register a model on the interaction mart. Return None if it has no interactions."""
    cells = matrix_cells(matrix_mart)
    max_components = settings.n_components or MAX_COMPONENTS
    with scratch_space(store.spark), Factorizer(cells, max_components) as factorizer:
        if factorizer.is_empty:
            logger.warning("There are no interactions, so training is skipped")
            return None
        with store.logging_failure(experiment, as_of):
            fitted_model = factorizer.fit(settings)
        model = register_model(
            fitted_model,
            factorizer,
            store,
            experiment,
            as_of,
            "random",
            settings.max_iter,
        )
        preview = preview_recommendations(
            model, factorizer.cells, NUM_PREVIEW_USERS, DEFAULT_LIST_LENGTH
        )
        for row in sorted(preview.collect()):
            logger.info("Preview for user %d, rank %d: movie %d with score %.4f", *row)
        return model


def register_model(
    model: Model,
    factorizer: Factorizer,
    store: ModelStore,
    experiment: str,
    as_of: datetime,
    init: str,
    max_iter: int,
) -> Model:
    """Save a model and evaluate the saved factors. Log the run only after both steps succeed."""
    saved_model = store.save_factors(model)
    errors = compute_reconstruction_errors(factorizer.cells, saved_model).first()
    metrics = {
        "rmse": errors.rmse,
        "mae": errors.mae,
        "sparsity": factorizer.summary.sparsity,
        "reconstruction_error": errors.reconstruction_error,
    }
    store.log_run(saved_model, experiment, as_of, init, max_iter, metrics)
    return saved_model


def compare_model_sizes(
    matrix_mart: DataFrame, store: ModelStore, as_of: datetime, sizes: Sequence[int]
) -> DataFrame:
    """Concurrently fit and log one model per size the matrix supports, sharing the cached matrix."""
    spark = store.spark
    with scratch_space(spark), Factorizer(
        matrix_cells(matrix_mart), max(sizes)
    ) as factorizer:

        def fit_and_register(size: int) -> str:
            settings = FitSettings(n_components=size)
            run_args = SIZING_EXPERIMENT, as_of, "random", settings.max_iter
            with store.logging_failure(SIZING_EXPERIMENT, as_of):
                fitted_model = factorizer.fit(settings)
            return register_model(fitted_model, factorizer, store, *run_args).run_id

        min_dimension = min(factorizer.summary.num_users, factorizer.summary.num_movies)
        run_ids = run_concurrently(
            spark, fit_and_register, [size for size in sizes if size < min_dimension]
        )

    return (
        store.runs()
        .filter(col("run_id").isin(run_ids))
        .withColumn(
            "total_squares", lit(factorizer.summary.total_squares).cast("double")
        )
        .selectExpr(
            "int(params.n_components) AS n_components",
            "total_squares",
            "metrics.reconstruction_error",
            "metrics.rmse",
            "1 - try_divide(pow(metrics.reconstruction_error, 2), total_squares) AS explained",
        )
    )


def backtest(
    watched: DataFrame,
    ratings: DataFrame,
    cutoff: datetime,
    n: int = DEFAULT_LIST_LENGTH,
) -> DataFrame:
    """Train on interactions before `cutoff` and flag recommendations watched at or after it."""

    def filter_before_cutoff(df: DataFrame, timestamp_col: str) -> DataFrame:
        return df.filter(
            isnull(timestamp_col) | (col(timestamp_col) < timestamp_literal(cutoff))
        )

    spark = watched.sparkSession
    train = interactions(
        filter_before_cutoff(watched, "watched_at"),
        filter_before_cutoff(ratings, "rated_at"),
    )
    holdout = watched.filter(col("watched_at") >= timestamp_literal(cutoff))

    def fit_and_evaluate() -> DataFrame:
        with Factorizer(matrix_cells(train)) as factorizer:
            model = Model.empty(spark)
            if factorizer.summary.n_components:
                fitted_model = factorizer.fit()
                user_factors, movie_factors = run_concurrently(
                    spark, materialize, [fitted_model.users, fitted_model.movies]
                )
                model = replace(fitted_model, users=user_factors, movies=movie_factors)
        recommendations = Recommender(model).best_unseen(
            factorizer.cells, build_user_requests(holdout, n).distinct()
        )
        return with_hits(
            recommendations.select("user_id", "rank", "movie_id", "score"), holdout
        )

    return materialize_and_clean_up(spark, fit_and_evaluate)
