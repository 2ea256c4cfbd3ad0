"""Versioned Parquet storage with atomic multi-table commits.

Overwriting a Parquet directory deletes the old table before the new one is complete. Instead, each
write goes to a new directory, `<store>/<table>/<write id>`, and a JSON manifest written last,
`<store>/_versions/<number>.json`, lists the current directories. An interrupted job leaves the
previous version current, and a job can safely overwrite a table that it is reading. Concurrent
writers are not supported.
"""

import json
from collections.abc import Container, Iterable, Mapping
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from marquee.session import run_concurrently
from marquee.sources.files import Folder

# Tables that contain this column are partitioned by it on write.
BUCKET_COLUMN = "key_bucket"


@dataclass(frozen=True)
class Snapshot:
    """An immutable view of one store version, isolated from later writes."""

    spark: SparkSession
    path: str
    version: int = 0
    schemas: dict[str, str] = field(default_factory=dict)
    folders: dict[str, list[str]] = field(default_factory=dict)
    last_batch: int = -1
    notes: dict[str, int] = field(default_factory=dict)

    def __contains__(self, name: str) -> bool:
        return name in self.folders

    @property
    def names(self) -> list[str]:
        """The sorted table names in this snapshot."""
        return sorted(self.folders)

    def read(self, name: str, buckets: Container[int] | None = None) -> DataFrame:
        """Read a table, optionally pruned to the given `buckets`."""
        paths = [f"{self.path}/{folder}" for folder in self.folders_of(name, buckets)]
        return self.spark.read.schema(self.schemas[name]).parquet(*paths)

    def folders_of(self, name: str, buckets: Container[int] | None = None) -> list[str]:
        """List a table's data directories, optionally pruned to the given `buckets`."""
        if name not in self:
            raise LookupError(f"{self.path} holds no table {name!r}")
        folders = self.folders[name]
        return [
            f
            for f in folders
            if buckets is None or int(f.rpartition("=")[2]) in buckets
        ]


class TableStore:
    """A directory of versioned tables that are committed together atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._versions = Folder(spark, f"{path}/_versions")
        self._known_version = 0

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot, which is empty before the first write."""
        version = self._known_version = self._newest_version()
        manifest = (
            json.loads(self._versions.read_text(f"{version}.json")) if version else {}
        )
        return Snapshot(self.spark, self.path, version, **manifest)

    def read(self, name: str) -> DataFrame:
        """Read the latest version of a table."""
        return self.snapshot().read(name)

    def publish(
        self,
        tables: Mapping[str, DataFrame],
        append: bool = False,
        drop: Iterable[str] = (),
        batch: int | None = None,
        notes: Mapping[str, int] | None = None,
    ) -> Snapshot:
        """Write the tables concurrently, then commit them atomically.

        Tables of the same name are overwritten unless `append` is set. Other tables and directories
        are retained unless listed in `drop`. Streaming jobs pass their `batch` ID to detect replays,
        and `notes` as metadata to persist in this and subsequent versions.
        """
        previous = self.snapshot()

        def write_table(name: str) -> list[str]:
            folder = f"{name}/{previous.version + 1}-{uuid4().hex}"
            if BUCKET_COLUMN not in tables[name].columns:
                tables[name].write.parquet(f"{self.path}/{folder}")
                return [folder]
            tables[name].write.parquet(
                f"{self.path}/{folder}", partitionBy=BUCKET_COLUMN
            )
            entries = Folder(self.spark, f"{self.path}/{folder}").names()
            return [
                f"{folder}/{entry}"
                for entry in entries
                if entry.startswith(BUCKET_COLUMN)
            ]

        new_folders = dict(
            zip(tables, run_concurrently(self.spark, write_table, tables))
        )

        dropped = set(drop)
        retained_tables = sorted(previous.folders.keys() - dropped)
        schemas = {name: previous.schemas[name] for name in retained_tables}
        folders = {
            name: [f for f in previous.folders[name] if f not in dropped]
            for name in retained_tables
        }
        for name, df in tables.items():
            schemas[name] = df.drop(BUCKET_COLUMN).schema.toNullable().toDDL()
            folders[name] = [
                *(folders.get(name, []) if append else []),
                *new_folders[name],
            ]
        manifest = {
            "schemas": schemas,
            "folders": folders,
            "last_batch": previous.last_batch if batch is None else batch,
            "notes": {**previous.notes, **(notes or {})},
        }
        self._versions.create_text(
            f"{previous.version + 1}.json", json.dumps(manifest, indent=2)
        )
        return Snapshot(self.spark, self.path, previous.version + 1, **manifest)

    def superseded_folders(self) -> list[str]:
        """List directories from old versions and failed writes for a retention job to delete."""
        snapshot = self.snapshot()
        active_folders = {
            folder for folders in snapshot.folders.values() for folder in folders
        }
        active_bucket_parents = {
            folder.rpartition("/")[0]
            for folder in active_folders
            if BUCKET_COLUMN in folder
        }

        def list_children(folder: str) -> list[str]:
            names = Folder(self.spark, f"{self.path}/{folder}").names()
            return [f"{folder}/{name}" for name in names]

        tables = [
            name for name in Folder(self.spark, self.path).names() if name[0] != "_"
        ]
        write_dirs = [
            write_dir for table in tables for write_dir in list_children(table)
        ]
        return [
            f"{self.path}/{folder}"
            for write_dir in write_dirs
            if int(write_dir.split("/")[1].split("-")[0]) <= snapshot.version
            for folder in (
                list_children(write_dir)
                if write_dir in active_bucket_parents
                else [write_dir]
            )
            if folder not in active_folders
            and (folder == write_dir or BUCKET_COLUMN in folder)
        ]

    def _newest_version(self) -> int:
        """Find the latest version by exponential search, relying on contiguous version numbers."""
        version, stride = self._known_version, 1
        while stride:
            if self._versions.has(f"{version + stride}.json"):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        return version
