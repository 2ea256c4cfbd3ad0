"""Test helpers for building small tables, comparing results and injecting failures."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from itertools import count
from math import isclose
from pathlib import Path
from threading import Event

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marquee.sources.schemas import SCHEMAS
from marquee.sources.tables import ParquetSource

AS_OF = datetime(2026, 1, 8)


def arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from dicts or tuples of the leading columns. Omitted fields are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        dict(row) if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    for field in arrow_schema:
        for record in records:
            if pa.types.is_decimal(field.type) and record.get(field.name) is not None:
                record[field.name] = Decimal(str(record[field.name]))
    return pa.Table.from_pylist(records, arrow_schema)


def create_dataframe(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from rows. `schema` is a DDL string or the name of a known table."""
    return spark.createDataFrame(arrow_table(schema, rows), SCHEMAS.get(schema, schema))


def write_source(spark: SparkSession, folder: Path, **tables) -> ParquetSource:
    """Write every source table as Parquet. Tables that are not provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return ParquetSource(spark, str(folder))


def run_sql(folder: Path | str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the tables of a source folder."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            if path.stem in SCHEMAS:
                files = path / "*.parquet" if path.is_dir() else path
                connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def sorted_rows(table: DataFrame | pa.Table | list) -> list[tuple]:
    """Return the rows as sorted tuples, rounding sort keys to ignore floating-point error."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = list(zip(*(column.to_pylist() for column in table.columns)))

    def sort_key(row: tuple) -> list:
        return [(v is None, round(v, 6) if isinstance(v, float) else v) for v in row]

    return sorted(map(tuple, table), key=sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, within floating-point tolerance."""
    actual = sorted_rows(actual)
    expected = sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or _rows_close(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches(query, sql: str, source: ParquetSource) -> None:
    """Assert that a query returns the same columns, types and rows as its DuckDB reference SQL."""
    actual = query(source.spark, source.folder).toArrow()
    expected = run_sql(source.folder, sql)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(actual, expected)


@contextmanager
def counting_jobs(spark: SparkSession):
    """Yield a list that, on exit, holds the number of Spark jobs started inside the block."""
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    job_counts = []
    jobs_before = scheduler.numTotalJobs()
    yield job_counts
    job_counts.append(scheduler.numTotalJobs() - jobs_before)


@contextmanager
def losing_shuffle_files(spark: SparkSession):
    """Simulate the loss of the worker and its shuffle files when a job starts a shuffle read.

    Yields a list that, on exit, holds the IDs of the stages that Spark retried. Each failure waits
    for the jobs affected by the previous one to finish, so no stage exhausts its retries.
    """
    sc = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    host = sc.env().blockManager().blockManagerId().host()
    stop_event = Event()
    affected_job_ids = set()
    stage_ids = set()
    retried_stage_ids = []

    def inject_worker_failures():
        while not stop_event.wait(0.005):
            jobs = list(
                filter(None, map(tracker.getJobInfo, tracker.getActiveJobsIds()))
            )
            active_job_ids = {job.jobId for job in jobs}
            if affected_job_ids.isdisjoint(active_job_ids) and any(
                len(job.stageIds) > 1 for job in jobs
            ):
                sc.dagScheduler().workerRemoved("worker", host, "lost by the test")
                affected_job_ids.update(active_job_ids)
                stage_ids.update(*(job.stageIds for job in jobs))

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_worker_failures)
        try:
            yield retried_stage_ids
        finally:
            stop_event.set()
        future.result()
    stage_infos = filter(None, map(tracker.getStageInfo, stage_ids))
    retried_stage_ids.extend(
        stage.stageId for stage in stage_infos if stage.currentAttemptId
    )


def assert_same_rows_after_recompute(spark: SparkSession, query, folder: str) -> None:
    """Assert that a query returns the same rows when some of its stages are recomputed."""
    expected = sorted_rows(query(spark, folder))
    with losing_shuffle_files(spark) as retried_stage_ids:
        actual = sorted_rows(query(spark, folder))
    assert retried_stage_ids and expected
    assert_same_rows(actual, expected)


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed mid-run."""


@contextmanager
def failing_on_call(monkeypatch, target, name: str, call: int = 1):
    """Patch a function to fail on the given call number and assert that the block raises."""
    original = getattr(target, name)
    call_counter = count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) == call:
            raise SimulatedJobFailure("stopped by the test")
        return original(*args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(target, name, fail_on_nth_call)
        yield


def _rows_close(actual_row: tuple, expected_row: tuple) -> bool:
    return all(
        (
            isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
            if type(a) is type(b) is float
            else a == b
        )
        for a, b in zip(actual_row, expected_row, strict=True)
    )
