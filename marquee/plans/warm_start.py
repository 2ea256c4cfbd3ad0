"""Warm-start training: update the serving model with extra sweeps instead of a full retrain."""

from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame

from marquee.model import Model
from marquee.operators.factorization.fit import Factorizer
from marquee.operators.matrix import matrix_cells
from marquee.operators.scoring import compute_reconstruction_errors
from marquee.plans.training import SERVING_EXPERIMENT, register_model
from marquee.session import create_empty_df
from marquee.sources.model_store import ModelStore
from marquee.sources.scratch import scratch_space
from marquee.sources.store import Snapshot, TableStore

ERROR_HISTORY_SCHEMA = "sweep INT, reconstruction_error DOUBLE"


def warm_start(
    base_model: Model,
    matrix_mart: DataFrame,
    store: ModelStore,
    as_of: datetime,
    sweeps: int = 10,
    save_every: int = 5,
) -> DataFrame:
    """Refine a model on the current interactions and register the result as a new run.

    Returns the reconstruction error before the first sweep and after each one. Progress is
    checkpointed in the store, so retrying an interrupted call resumes from the last checkpoint
    and registers only one run.
    """
    spark = store.spark
    if not base_model.n_components:
        return create_empty_df(spark, ERROR_HISTORY_SCHEMA)
    checkpoint_store = TableStore(
        spark, f"{store.path}/warm_starts/{base_model.run_id}-{as_of:%Y%m%dT%H%M%S}"
    )
    init = f"warm start from {base_model.run_id}"

    with scratch_space(spark), Factorizer(
        matrix_cells(matrix_mart), base_model.n_components
    ) as factorizer:
        if factorizer.is_empty:
            return create_empty_df(spark, ERROR_HISTORY_SCHEMA)

        def restore_model(checkpoint: Snapshot) -> Model:
            shape = factorizer.summary.num_users, factorizer.summary.num_movies
            return Model(
                checkpoint.read("users"),
                checkpoint.read("movies"),
                base_model.n_components,
                *shape,
            )

        checkpoint = checkpoint_store.snapshot()
        if "errors" in checkpoint:
            model = restore_model(checkpoint)
            errors = [error for _, error in sorted(checkpoint.read("errors").collect())]
        else:
            model = base_model
            errors = [
                compute_reconstruction_errors(
                    factorizer.cells, factorizer.aligned(base_model)
                ).first()[-1]
            ]

        while len(errors) <= sweeps:
            model, new_errors = factorizer.refine(
                model, min(save_every, sweeps + 1 - len(errors))
            )
            errors += new_errors
            history = pa.table(
                {"sweep": range(len(errors)), "reconstruction_error": errors}
            )
            tables = {"users": model.users, "movies": model.movies}
            checkpoint = checkpoint_store.publish(
                tables
                | {"errors": spark.createDataFrame(history, ERROR_HISTORY_SCHEMA)}
            )
            model = restore_model(checkpoint)

        if not store.has_run(init, as_of, sweeps):
            register_model(
                model, factorizer, store, SERVING_EXPERIMENT, as_of, init, sweeps
            )
    return checkpoint.read("errors")
