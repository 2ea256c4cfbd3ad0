"""Shared settings and inputs for the predefined queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from marquee.model import Model
from marquee.operators.interactions import interactions
from marquee.operators.marts import Marts
from marquee.operators.raw import RawTables
from marquee.operators.staging import StagingViews
from marquee.plans.warehouse import Warehouse
from marquee.sources.model_store import ModelStore
from marquee.sources.scratch import new_scratch_path
from marquee.sources.store import TableStore
from marquee.sources.tables import ParquetSource

# Use a fixed as-of timestamp so query results are reproducible.
AS_OF = datetime(2026, 1, 8)


def read(spark: SparkSession, folder: str, *table_names: str) -> list[DataFrame]:
    """Read the named Parquet tables from `folder`."""
    return [ParquetSource(spark, folder).read(name) for name in table_names]


def staging(spark: SparkSession, folder: str) -> StagingViews:
    """Build the staging views directly from the tables in `folder`."""
    return StagingViews(RawTables(ParquetSource(spark, folder)))


def live_marts(spark: SparkSession, folder: str, zero_fill: bool = False) -> Marts:
    """Build the marts lazily from the tables in `folder`. Spark computes only what is queried."""
    return Marts(staging(spark, folder), AS_OF, zero_fill)


def materialize_marts(spark: SparkSession, folder: str, *mart_names: str) -> TableStore:
    """Publish the named marts to a new table store and return it."""
    store = create_store(spark, "analytics")
    marts = live_marts(spark, folder)
    store.publish({name: marts.read(name) for name in mart_names})
    return store


def load_scored_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the interaction mart without usernames and titles."""
    return interactions(*read(spark, folder, "watched_movies", "ratings"))


def load_serving_model(spark: SparkSession, folder: str) -> Model:
    """Load the latest finished model from the model store in `folder`."""
    return ModelStore(spark, folder).latest()


def create_store(spark: SparkSession, label: str) -> TableStore:
    """Create an empty table store at a new scratch path."""
    return TableStore(spark, new_scratch_path(spark, label))


def create_model_store(spark: SparkSession) -> ModelStore:
    """Create an empty model store at a new scratch path."""
    return ModelStore(spark, new_scratch_path(spark, "models"))


def create_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse at a new scratch path."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))
