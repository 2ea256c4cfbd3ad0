import os
from pathlib import Path

import pytest
from marquee.session import build_session
from marquee.sources.model_store import ModelStore
from marquee.sources.store import TableStore
from marquee.sources.tables import ParquetSource
from tests.limits import tightened
from tests.odd_data import make_edge_case_tables
from tests.support import write_source

# Large memory pages and checksum/_SUCCESS files would otherwise dominate thousands of tiny jobs.
TEST_SPARK_CONF = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.buffer.pageSize": "1m",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "marquee-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(scratch_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
            # Use a zone with DST to verify that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            # As on a cluster, tasks cannot import the package from the working directory.
            "spark.executorEnv.PYTHONSAFEPATH": "1",
            "spark.ui.showConsoleProgress": "false",
            **TEST_SPARK_CONF,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Root directory of the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(spark, data_root) -> ParquetSource:
    """Sample dataset with a few thousand users."""
    return ParquetSource(spark, str(data_root / "sf0.01"))


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory) -> ParquetSource:
    """Small edge-case dataset with nulls, ties, duplicates and unknown IDs."""
    return write_source(
        spark, tmp_path_factory.mktemp("odd"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def small(spark, tmp_path_factory) -> ParquetSource:
    """Synthetic dataset of four users and four movies, small enough to verify results by hand."""
    catalog = [(10, "Alpha", "Drama", 8), (11, "Alpha", "Crime", 7)]
    catalog += [(12, "Beta", "Drama", None), (13, "Gamma", "Drama", 8)]
    return write_source(
        spark,
        tmp_path_factory.mktemp("small"),
        users=[
            (user_id, f"user{user_id}", f"u{user_id}@example.com")
            for user_id in (1, 2, 3, 4)
        ],
        movies=[
            dict(zip(["movie_id", "title", "genre", "imdb_rating"], row))
            for row in catalog
        ],
        watched_movies=[(1, 1, 10), (2, 1, 11), (3, 2, 10), (4, 2, 13)],
        ratings=[
            (1, 1, 10, 5, True),
            (2, 1, 11, 3, False),
            (3, 2, 10, 4, False),
            (4, 3, 10, 3, False),
            (5, 3, 11, 2, True),
        ],
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> ParquetSource:
    """Dataset in which every table is empty."""
    return write_source(spark, tmp_path_factory.mktemp("empty"))


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def models(spark, tmp_path) -> ModelStore:
    return ModelStore(spark, str(tmp_path / "models"))


@pytest.fixture
def tight_limits(spark):
    with tightened(spark):
        yield


@pytest.fixture(params=["usual limits", "tight limits"])
def any_limits(request):
    """Run a test against both the small-input and large-input code paths."""
    if request.param == "tight limits":
        request.getfixturevalue("tight_limits")
