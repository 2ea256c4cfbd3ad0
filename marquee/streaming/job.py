"""Base class for streaming jobs: startup, checkpoint recovery and exactly-once batch commits."""

from abc import ABC, abstractmethod
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from marquee.functions.times import utc_now
from marquee.sources.files import Folder
from marquee.sources.scratch import materialize, scratch_space
from marquee.sources.store import Snapshot, TableStore
from marquee.sources.tables import FeedSource, Source
from marquee.streaming.live_table import LiveTable

CHECKPOINT_DIR = "_checkpoint"

type Changes = dict[LiveTable, DataFrame]


@dataclass
class StreamJob(ABC):
    """A streaming job from `feeds` to the `target` store, which also holds its checkpoint.

    Each micro-batch's changes are committed atomically with its batch ID, so batches that Spark
    replays after a restart are detected and skipped. Missing request timestamps default to `as_of`,
    or to the batch's processing time if it is unset. Changes are compacted into the base table after
    `compact_after` batches, or sooner if they are large.
    """

    source: Source
    feeds: FeedSource
    target: TableStore
    as_of: datetime | None = None
    compact_after: int = 200

    @abstractmethod
    def stream(self) -> DataFrame:
        """Return the job's input as a streaming DataFrame."""

    @abstractmethod
    def changes(self, batch_df: DataFrame, snapshot: Snapshot) -> Changes:
        """Return the rows to append or upsert into each table for one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last committed batch."""

    def initial_tables(self) -> Changes:
        """Return the initial data for tables that do not start empty."""
        return {}

    def now(self) -> datetime:
        """Return the default timestamp for requests in the current batch that lack one."""
        return self.as_of or utc_now()

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start or resume the query with trigger interval `every`, or `availableNow` if unset."""
        snapshot = self.target.snapshot()
        if snapshot.last_batch >= 0 and not Folder(snapshot.spark, snapshot.path).has(
            CHECKPOINT_DIR
        ):
            raise FileNotFoundError(
                f"{snapshot.path} has lost its {CHECKPOINT_DIR}; use a new store"
            )
        if snapshot.version == 0 and (tables := self.initial_tables()):
            base_tables = {
                table.base_name: table.conform(df) for table, df in tables.items()
            }
            snapshot = self.target.publish(base_tables)
            for table in tables:
                if table.has_outgrown_its_buckets(snapshot):
                    table.compact(self.target)
        writer = self.stream().writeStream.foreachBatch(self._apply)
        writer = writer.trigger(
            **({"processingTime": every} if every else {"availableNow": True})
        )
        return writer.start(checkpointLocation=f"{snapshot.path}/{CHECKPOINT_DIR}")

    def catch_up(self) -> DataFrame:
        """Process all available input and return the result."""
        self.start().awaitTermination()
        return self.result()

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        snapshot = self.target.snapshot()
        if batch_id <= snapshot.last_batch:
            return
        with scratch_space(self.target.spark):
            # Materialize the batch: repeated reads are cheapest from columnar files of known size.
            changes = self.changes(materialize(batch_df), snapshot)
            batch_id_col = lit(batch_id).cast("bigint")
            change_tables = {
                table.changes_name: table.conform(df).withColumn("batch", batch_id_col)
                for table, df in changes.items()
            }
            snapshot = self.target.publish(change_tables, append=True, batch=batch_id)
        self._compact(changes, snapshot)

    def _compact(self, tables: Iterable[LiveTable], snapshot: Snapshot) -> None:
        for table in tables:
            is_due = table.pending_batches(snapshot) >= self.compact_after
            if is_due or table.has_large_changes(snapshot):
                table.compact(self.target)
