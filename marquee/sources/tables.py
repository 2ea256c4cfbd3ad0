"""Readers for the service's tables and request feeds."""

from dataclasses import dataclass
from typing import NamedTuple, Protocol, Self

from pyspark.sql import DataFrame, SparkSession

from marquee.sources.schemas import SCHEMAS


class Source(Protocol):
    """A batch source of named tables, such as files, a database or a warehouse layer."""

    def read(self, name: str) -> DataFrame:
        """Read the named table."""


class FeedSource(Protocol):
    """A streaming source of named request feeds, such as files or a message bus."""

    def stream(self, name: str) -> DataFrame:
        """Read the named feed as a stream with its declared schema."""


class Tables(NamedTuple):
    """The four tables that hold the state of the service."""

    users: DataFrame
    movies: DataFrame
    watched_movies: DataFrame
    ratings: DataFrame

    @classmethod
    def of(cls, source: Source) -> Self:
        """Read all four tables from a source."""
        return cls(*map(source.read, cls._fields))


SERVICE_TABLES = Tables._fields


@dataclass(frozen=True)
class ParquetSource:
    """A source with one Parquet file or directory per table, named `<name>.parquet`."""

    spark: SparkSession
    folder: str
    files_per_batch: int | None = None

    def read(self, name: str) -> DataFrame:
        """Read the full table, applying its declared schema if it has one."""
        reader = self.spark.read
        if name in SCHEMAS:
            reader = reader.schema(SCHEMAS[name])
        return reader.parquet(f"{self.folder}/{name}.parquet")

    def stream(self, name: str) -> DataFrame:
        """Read the feed as a file stream, with at most `files_per_batch` new files per trigger."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if self.files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # A plain path must be a directory, whereas a glob pattern also matches a single file.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")
