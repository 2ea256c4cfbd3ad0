"""Storage for training run history and each run's model factors."""

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime
from time import time_ns
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from marquee.functions.times import timestamp_literal
from marquee.model import Model
from marquee.operators.runs import (
    get_finished_runs,
    latest_run_order,
    get_saved_factor_sizes,
)
from marquee.session import run_concurrently, create_empty_df
from marquee.sources.files import Folder
from marquee.sources.schemas import SCHEMAS
from marquee.sources.tables import ParquetSource

logger = logging.getLogger(__name__)

# Spark error classes for missing files, corrupt files and schema mismatches.
READ_ERROR_CLASSES = ("PATH_NOT_FOUND", "FAILED_READ_FILE")


class CorruptModelError(ValueError):
    """Raised when a run's saved factor vectors do not form a valid model."""


class ModelStore:
    """A directory with `training_runs`, `user_factors`, `movie_factors` and `model_metadata`.

    Each new run has its own partition in all four tables, so saving never modifies an earlier run.
    Its factors and metadata become visible only once the run history marks it as finished.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._last_loaded: Model | None = None

    def read(self, name: str) -> DataFrame:
        """Read a table. All tables except `training_runs` are filtered to finished runs."""
        if name == "training_runs":
            return self._files(name)
        df = self._files(name)
        return df.join(get_finished_runs(self.runs()), "run_id", "left_semi").select(
            df.columns
        )

    def unfinished_folders(self) -> list[str]:
        """List the partition paths of unfinished runs for a retention job to delete between runs."""
        run_id_by_path = {
            f"{self.path}/{name}.parquet/{entry}": entry.removeprefix("run_id=")
            for name in ("user_factors", "movie_factors", "model_metadata")
            for entry in Folder(self.spark, f"{self.path}/{name}.parquet").names()
            if entry.startswith("run_id=")
        }
        runs = get_finished_runs(self.runs()).filter(
            col("run_id").isin(set(run_id_by_path.values()))
        )
        finished_ids = {run.run_id for run in runs.select("run_id").collect()}
        return [
            path
            for path, run_id in run_id_by_path.items()
            if run_id not in finished_ids
        ]

    def runs(self) -> DataFrame:
        """Return the run history, or an empty DataFrame if no run has been logged."""
        if Folder(self.spark, self.path).has("training_runs.parquet"):
            return self.read("training_runs")
        return create_empty_df(self.spark, SCHEMAS["training_runs"])

    def has_run(self, init: str, as_of: datetime, max_iter: int) -> bool:
        """Return whether a finished run matches this init method, start time and `max_iter`."""
        params_match = (col("params.init") == init) & (
            col("params.max_iter") == str(max_iter)
        )
        runs = get_finished_runs(self.runs())
        return not runs.filter(
            params_match & (col("start_time") == timestamp_literal(as_of))
        ).isEmpty()

    def serving_run_ids(self, limit: int = 1) -> list[str]:
        """Return the IDs of the latest finished runs in the serving experiments, newest first."""
        runs = get_finished_runs(self.runs()).filter("is_served")
        latest_runs = runs.orderBy(*latest_run_order()).select("run_id").take(limit)
        return [run.run_id for run in latest_runs]

    def load(self, run_id: str) -> Model:
        """Load a run's factors, scanning them once to detect corruption at load time."""
        if self._last_loaded is not None and self._last_loaded.run_id == run_id:
            return self._last_loaded
        user_factors, movie_factors = self._factors(run_id)
        sizes = get_saved_factor_sizes(user_factors, movie_factors).first()
        if sizes is None:
            return replace(Model.empty(self.spark), run_id=run_id)
        if not sizes.same_length:
            raise CorruptModelError(f"the vectors of run {run_id} differ in length")
        self._last_loaded = model = Model(
            user_factors.drop("run_id"),
            movie_factors.drop("run_id"),
            sizes.n_components,
            sizes.saved_users,
            sizes.saved_movies,
            run_id,
        )
        return model

    def latest(self) -> Model:
        """Return the current serving model, or an empty model if no run has finished."""
        run_ids = self.serving_run_ids()
        return self.load(run_ids[0]) if run_ids else Model.empty(self.spark)

    def latest_if_readable(self) -> Model:
        """Like `latest`, but fall back to an empty model if the store is missing or corrupt."""
        try:
            return self.latest()
        except CorruptModelError as error:
            logger.warning("Serving without a model: %s", error)
        except (PySparkException, Py4JJavaError) as error:
            if not any(error_class in str(error) for error_class in READ_ERROR_CLASSES):
                raise
            logger.warning(
                "Serving without a model: %s is missing or unreadable", self.path
            )
        return Model.empty(self.spark)

    def save_factors(self, model: Model) -> Model:
        """Write the factors under a new run ID. They are not served until `log_run` is called."""
        run_id = _generate_run_id()
        factors = {"user_factors": model.users, "movie_factors": model.movies}
        run_concurrently(
            self.spark, lambda name: self._write(name, run_id, factors[name]), factors
        )
        user_factors, movie_factors = (
            df.drop("run_id") for df in self._factors(run_id)
        )
        return replace(model, users=user_factors, movies=movie_factors, run_id=run_id)

    def log_run(
        self,
        model: Model,
        experiment: str,
        as_of: datetime,
        init: str,
        max_iter: int,
        metrics: Mapping[str, float],
    ) -> None:
        """Write metadata for the saved factors, then mark the run FINISHED as the final step."""
        metadata = {
            "n_components": lit(model.n_components),
            "num_users": lit(model.num_users).cast("bigint"),
            "num_movies": lit(model.num_movies).cast("bigint"),
            "training_date": timestamp_literal(as_of),
            "rmse": lit(metrics["rmse"]),
            "mae": lit(metrics["mae"]),
        }
        params = {
            "n_components": model.n_components,
            "init": init,
            "max_iter": max_iter,
            "algorithm": "NMF",
            "matrix_shape": f"{model.num_users}x{model.num_movies}",
            "num_users": model.num_users,
            "num_movies": model.num_movies,
        }
        result_columns = {
            "params": struct(
                *(lit(str(value)).alias(name) for name, value in params.items())
            ),
            "metrics": struct(
                *(lit(value).alias(name) for name, value in metrics.items())
            ),
        }
        run_columns = (
            _run_history_columns(experiment, as_of, "FINISHED") | result_columns
        )
        self._write("model_metadata", model.run_id, self._one_row(metadata))
        self._write("training_runs", model.run_id, self._one_row(run_columns))

    @contextmanager
    def logging_failure(self, experiment: str, as_of: datetime) -> Iterator[None]:
        """Log a FAILED run and re-raise if the block raises an exception."""
        try:
            yield
        except Exception:
            run_columns = _run_history_columns(experiment, as_of, "FAILED")
            self._write("training_runs", _generate_run_id(), self._one_row(run_columns))
            raise

    def of_run(self, name: str, run_id: str) -> DataFrame:
        """Read one run's rows from a table, regardless of the run's status."""
        return self._files(name).filter(col("run_id") == run_id)

    def _files(self, name: str) -> DataFrame:
        return ParquetSource(self.spark, self.path).read(name)

    def _factors(self, run_id: str) -> tuple[DataFrame, DataFrame]:
        return self.of_run("user_factors", run_id), self.of_run("movie_factors", run_id)

    def _one_row(self, columns: dict[str, Column]) -> DataFrame:
        return self.spark.range(0, 1, 1, 1).withColumns(columns).drop("id")

    def _write(self, name: str, run_id: str, df: DataFrame) -> None:
        df.write.parquet(f"{self.path}/{name}.parquet/run_id={run_id}")


def _run_history_columns(
    experiment: str, as_of: datetime, status: str
) -> dict[str, Column]:
    return {
        "run_name": lit(f"training_{as_of:%Y%m%d_%H%M%S}"),
        "experiment": lit(experiment),
        "status": lit(status),
        "start_time": timestamp_literal(as_of),
    }


def _generate_run_id() -> str:
    """Generate an ID that decreases over time, as the lowest ID is served when start times tie."""
    return f"{2**64 - time_ns():016x}{uuid4().hex[-16:]}"
