"""Merge-on-read tables whose update cost scales with the data each micro-batch affects."""

from dataclasses import dataclass
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from marquee.operators.joins import prefilter_by_keys
from marquee.operators.merges import overlay
from marquee.session import estimate_size_bytes, create_empty_df
from marquee.sources.scratch import materialize
from marquee.sources.store import BUCKET_COLUMN, Snapshot, TableStore

# Target bucket size for a base table. Buckets grow past it once MAX_BUCKETS is reached.
BUCKET_BYTES = 32 << 20
MAX_BUCKETS = 8192

# Every batch reads the pending changes, so compact them early once they reach both this size and
# this fraction of the base table.
EARLY_COMPACTION_BYTES = 64 << 20
EARLY_COMPACTION_RATIO = 0.1


@dataclass(frozen=True)
class LiveTable:
    """A table stored as `<name>_base` plus a changelog, `<name>_changes`, appended to per batch.

    Reads return the latest row per `key`. A table without a key is append-only. A large base table
    is hash-bucketed by `key`, or by `looked_up_by` if there is no key. Compaction records the
    maximum value of the `serial` column in the snapshot metadata.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    looked_up_by: tuple[str, ...] = ()
    serial: str | None = None

    @property
    def base_name(self) -> str:
        """The name of the table holding the rows as of the last compaction."""
        return f"{self.name}_base"

    @property
    def changes_name(self) -> str:
        """The name of the table holding the changes since the last compaction."""
        return f"{self.name}_changes"

    def conform(self, df: DataFrame) -> DataFrame:
        """Conform `df` to this table's schema, filling missing columns with nulls."""
        return df.to(create_empty_df(df.sparkSession, self.schema).schema)

    def read(self, snapshot: Snapshot, batch_df: DataFrame | None = None) -> DataFrame:
        """Read the current rows. If `batch_df` is given, rows outside its keys may be pruned."""
        if batch_df is None:
            return self._merged(snapshot)
        return self._merged(snapshot, self._buckets_of(batch_df, snapshot), batch_df)

    def unseen(self, batch_df: DataFrame, snapshot: Snapshot) -> DataFrame:
        """Deduplicate the batch, drop rows already in this table and materialize the result.

        The table's first column should increase over time so that old files can be skipped.
        """
        new_rows = batch_df.distinct()
        if self.base_name in snapshot or self.changes_name in snapshot:
            existing = self.read(snapshot)
            [lower_bound] = batch_df.agg(F.min(existing.columns[0])).first()
            recent_rows = prefilter_by_keys(
                existing.filter(col(existing.columns[0]) >= lower_bound),
                batch_df,
                existing.columns,
            )
            new_rows = new_rows.join(recent_rows, existing.columns, "left_anti")
        return materialize(new_rows)

    def pending_batches(self, snapshot: Snapshot) -> int:
        """Return the number of batches appended since the last compaction."""
        return len(snapshot.folders.get(self.changes_name, []))

    def greatest_id(self, snapshot: Snapshot) -> int:
        """Return the `serial` high-water mark, scanning only the changelog if one is recorded."""
        recorded_max = snapshot.notes.get(self._last_id_note)
        tables_to_scan = (
            [self.changes_name]
            if recorded_max is not None
            else [self.changes_name, self.base_name]
        )
        max_ids = [recorded_max]
        if id_dfs := [
            snapshot.read(name).select(self.serial)
            for name in tables_to_scan
            if name in snapshot
        ]:
            max_ids += reduce(DataFrame.union, id_dfs).agg(F.max(self.serial)).first()
        return max((value for value in max_ids if value is not None), default=0)

    def has_large_changes(self, snapshot: Snapshot) -> bool:
        """Return whether the changelog is large enough to compact regardless of batch count."""
        relative_threshold = (
            EARLY_COMPACTION_RATIO * self._bucket_count(snapshot) * BUCKET_BYTES
        )
        return estimate_size_bytes(snapshot.read(self.changes_name)) >= max(
            EARLY_COMPACTION_BYTES, relative_threshold
        )

    def has_outgrown_its_buckets(self, snapshot: Snapshot) -> bool:
        """Return whether the base table needs at least twice its current bucket count."""
        return self._buckets_needed(snapshot) >= 2 * self._bucket_count(snapshot)

    def compact(self, store: TableStore) -> None:
        """Merge the changelog into the affected buckets, rebucketing the base table if needed."""
        snapshot = store.snapshot()
        num_buckets = self._bucket_count(snapshot)
        affected_buckets = None
        if self.has_outgrown_its_buckets(snapshot):
            num_buckets = self._buckets_needed(snapshot)
        elif self._lookup:
            affected_buckets = self._buckets_of(
                snapshot.read(self.changes_name), snapshot
            )

        if self._lookup:
            df = self._merged(snapshot, affected_buckets)
            rewritten_folders = (
                snapshot.folders_of(self.base_name, affected_buckets)
                if self._has_base(snapshot)
                else []
            )
        else:
            df = snapshot.read(self.changes_name).drop("batch")
            rewritten_folders = []
        if num_buckets > 1:
            df = df.withColumn(BUCKET_COLUMN, self._bucket(num_buckets)).hint(
                "rebalance", BUCKET_COLUMN
            )
        metadata = {self._buckets_note: num_buckets}
        if self.serial:
            metadata[self._last_id_note] = self.greatest_id(snapshot)
        superseded = [self.changes_name, *rewritten_folders]
        store.publish(
            {self.base_name: df}, append=True, drop=superseded, notes=metadata
        )

    @property
    def _lookup(self) -> tuple[str, ...]:
        return self.key or self.looked_up_by

    @property
    def _buckets_note(self) -> str:
        return f"{self.name}.buckets"

    @property
    def _last_id_note(self) -> str:
        return f"{self.name}.last_id"

    def _has_base(self, snapshot: Snapshot) -> bool:
        return self.base_name in snapshot

    def _merged(
        self,
        snapshot: Snapshot,
        buckets: set[int] | None = None,
        batch_df: DataFrame | None = None,
    ) -> DataFrame:
        """Read the base table, optionally pruned to `buckets`, and apply the changelog."""

        def prefilter(df: DataFrame) -> DataFrame:
            return (
                df
                if batch_df is None
                else prefilter_by_keys(df, batch_df, self._lookup)
            )

        base = create_empty_df(snapshot.spark, self.schema)
        if self._has_base(snapshot):
            base = prefilter(snapshot.read(self.base_name, buckets))
        if self.changes_name not in snapshot:
            return base
        changes = prefilter(snapshot.read(self.changes_name))
        if not self.key:
            return base.unionByName(changes.drop("batch"))
        if self.pending_batches(snapshot) > 1:
            latest_batch_id = F.max("batch").over(Window.partitionBy(*self.key))
            changes = changes.withColumn("newest", latest_batch_id).filter(
                "batch = newest"
            )
        return overlay(base, changes, list(self.key))

    def _bucket_count(self, snapshot: Snapshot) -> int:
        return snapshot.notes.get(self._buckets_note, 1)

    def _buckets_needed(self, snapshot: Snapshot) -> int:
        table_names = [self.base_name, self.changes_name] if self._lookup else []
        size_bytes = sum(
            estimate_size_bytes(snapshot.read(name))
            for name in table_names
            if name in snapshot
        )
        return min(ceil(size_bytes / BUCKET_BYTES), MAX_BUCKETS)

    def _buckets_of(self, df: DataFrame, snapshot: Snapshot) -> set[int] | None:
        """Collect the bucket IDs for `df` (at most `MAX_BUCKETS`); None for an unbucketed base."""
        if (num_buckets := self._bucket_count(snapshot)) == 1:
            return None
        return {
            bucket
            for [bucket] in df.select(self._bucket(num_buckets)).distinct().collect()
        }

    def _bucket(self, num_buckets: int) -> Column:
        schema = StructType.fromDDL(self.schema)
        key_columns = (col(name).cast(schema[name].dataType) for name in self._lookup)
        return pmod(xxhash64(*key_columns), lit(num_buckets))


# Requests that a stream has already processed, used to deduplicate redeliveries.
PROCESSED_REQUESTS = LiveTable("handled", "seq BIGINT")
