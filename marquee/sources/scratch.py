"""Materialization of intermediate tables in the cluster's shared checkpoint directory.

Like a checkpoint, a materialized table truncates lineage and survives executor loss. It also gives
the optimizer accurate size statistics and enables column pruning in downstream reads.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from marquee.sources.files import Folder


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="marquee-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{_get_checkpoint_root(spark)}/marquee/{prefix}-{uuid4().hex}"


class Workspace:
    """A scratch directory for intermediate tables that are deleted together."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._path = new_scratch_path(spark, "scratch")

    def materialize(self, df: DataFrame) -> DataFrame:
        """Write `df` to Parquet and return a DataFrame backed by those files."""
        path = f"{self._path}/{uuid4().hex}"
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    @contextmanager
    def in_use(self) -> Iterator[None]:
        """Make the module-level `materialize` use this workspace within the block."""
        token = _current_workspace.set(self)
        try:
            yield
        finally:
            _current_workspace.reset(token)

    def discard(self) -> None:
        """Delete the workspace directory and its contents."""
        folder = Folder(self._spark, self._path)
        folder.file_system.delete(folder.location, True)


_current_workspace: ContextVar[Workspace | None] = ContextVar("workspace", default=None)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Delete tables materialized within the block on exit. Publish results before exiting."""
    workspace = Workspace(spark)
    try:
        with workspace.in_use():
            yield
    finally:
        workspace.discard()


def materialize(df: DataFrame) -> DataFrame:
    """Materialize `df`. The result is valid until the enclosing `scratch_space`, if any, exits."""
    return (_current_workspace.get() or Workspace(df.sparkSession)).materialize(df)


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute` and delete its intermediate tables."""
    outer_workspace = _current_workspace.get() or Workspace(spark)
    with scratch_space(spark):
        return outer_workspace.materialize(compute())
