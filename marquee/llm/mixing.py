"""Mix sources to target weights using proportionate-fair (Pfair) scheduling.

Each source is shuffled and split into blocks. For a source with share w, block j (zero-based) is
released at slot floor(j / w) and is due before slot ceil((j + 1) / w). Each slot is assigned the
released block with the earliest deadline. This meets every deadline, so in any prefix of the mix
each source deviates from its share by less than one block (Baruah, Cohen, Plaxton and Varvel,
"Proportionate progress: a notion of fairness in resource allocation", 1996).

The schedule is computed in parallel over slot ranges. A slot's backlog (the number of released but
unscheduled blocks) depends only on the weights. Which blocks are pending depends on when the
backlog was last at each lower level. A first pass finds these backlog minima (`lows`), and a second
pass uses them to initialize each range. The total work is linear in the length of the mix,
regardless of how rare a source is.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from fractions import Fraction
from heapq import heapify, heappop, heappush
from math import ceil, inf, lcm

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    lead,
    least,
    lit,
    sequence,
    struct,
    xxhash64,
)

from marquee.llm.batches import Batches, iter_rows
from marquee.llm.documents import (
    DOC_KEY,
    to_keyed_docs,
    deduplicate_by_key,
    unpack_docs,
)
from marquee.llm.steps import run_steps
from marquee.operators.ordering import with_rank
from marquee.sources.scratch import materialize

BLOCK_DOCS = 8

# Every task holds a copy of the weights, so the number of sources is capped.
MAX_SOURCES = 100_000

SLOTS_PER_TASK = 100_000

type Weights = Mapping[str | None, float | Fraction]

# (slot, backlog) pairs. The backlog counts blocks released before the slot and still pending.
Backlogs = Iterable[tuple[int, int]]


def mix_sources(
    docs: DataFrame, weights: Weights, block_docs: int = BLOCK_DOCS, seed: int = 0
) -> DataFrame:
    """Return the documents selected by `schedule_mix` in mix order, with their original columns."""
    mixed_df = _assign_positions(docs, weights, block_docs, seed).filter(
        "position IS NOT NULL"
    )
    return unpack_docs(mixed_df.orderBy("position"))


def schedule_mix(
    docs: DataFrame, weights: Weights, block_docs: int = BLOCK_DOCS, seed: int = 0
) -> DataFrame:
    """Add each document's `block`, that block's `release`, `deadline` and `slot`, and `position`.

    `weights` maps values of the `source` column to relative weights. Documents are sampled without
    replacement, so the mix ends when an exhausted source would release its next block. The
    remaining documents (a random subset determined by `seed`) have null in all five columns, as do
    documents from sources without a positive weight. A source's last block may be partial, which
    leaves a gap in the positions.

    Null is treated as a regular source, and weighted sources with no documents are ignored. Rows
    are deduplicated by source, id and text; null ids and texts are allowed. Other columns pass
    through unless they share a name with an output column. Empty input returns no rows.
    """
    output_cols = ["block", "release", "deadline", "slot", "position"]
    positioned_df = _assign_positions(docs, weights, block_docs, seed)
    return unpack_docs(positioned_df, **{name: col(name) for name in output_cols})


def compute_capped_weights(
    docs: DataFrame, max_share: float = 0.1, block_docs: int = BLOCK_DOCS
) -> dict[str | None, int]:
    """Return each source's block count as its weight, capped at `max_share` of the input.

    With few sources, the cap is raised to twice the uniform share.
    """
    counts = _count_blocks_by_source(
        _key_with_source(docs).drop("doc").distinct(), block_docs
    )
    cap = ceil(sum(counts.values()) * max(max_share, 2 / max(len(counts), 1)))
    return {source: min(count, cap) for source, count in counts.items()}


class FairSchedule:
    """Pfair block schedule for sources with integer weights. Ties go to the lowest source index."""

    def __init__(self, weights: Iterable[int]):
        self._weights = list(weights)
        self._total = sum(self._weights)

    def release(self, source: int, block: int) -> int:
        """Return the earliest slot in which the block can be scheduled."""
        return block * self._total // self._weights[source]

    def deadline(self, source: int, block: int) -> int:
        """Return the block's deadline slot (exclusive)."""
        return -(-(block + 1) * self._total // self._weights[source])

    def lows(self, start: int, stop: int) -> Backlogs:
        """Yield (slot, backlog) at each new backlog minimum, scanning (start, stop] in reverse."""
        releases = Counter(
            self.release(source, block)
            for source, blocks in enumerate(
                map(range, self._released(start), self._released(stop))
            )
            for block in blocks
        )
        backlog = sum(self._released(stop)) - stop
        min_backlog = inf
        for slot in range(stop, start, -1):
            if backlog < min_backlog:
                yield slot, (min_backlog := backlog)
            backlog += 1 - releases[slot - 1]

    def between(
        self, start: int, stop: int, lows: Backlogs = ()
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (slot, source, block) for each slot in [start, stop).

        `lows` must include at least the backlog minima up to `start`.
        """
        blocks = self._scheduled(start, lows)
        release_heap = [
            (self.release(source, block), source) for source, block in enumerate(blocks)
        ]
        heapify(release_heap)
        ready_heap = []
        for slot in range(start, stop):
            while release_heap and release_heap[0][0] <= slot:
                _, source = heappop(release_heap)
                heappush(ready_heap, (self.deadline(source, blocks[source]), source))
            _, source = heappop(ready_heap)
            yield slot, source, blocks[source]
            blocks[source] += 1
            heappush(release_heap, (self.release(source, blocks[source]), source))

    def _released(self, num_slots: int) -> list[int]:
        """Count the blocks released per source in the first `num_slots` slots."""
        return [-(-num_slots * weight // self._total) for weight in self._weights]

    def _scheduled(self, num_slots: int, lows: Backlogs) -> list[int]:
        """Count the blocks scheduled per source in the first `num_slots` slots.

        Blocks that are due take priority over those that are not. A block that is not yet due has
        therefore been scheduled only if a backlog minimum since its release was too small to
        include both it and the pending blocks with later deadlines.
        """
        counts = self._released(num_slots)
        last_released = (
            (self.release(source, count - 1), self.deadline(source, count - 1), source)
            for source, count in enumerate(counts)
        )
        not_due = sorted(
            (block for block in last_released if block[1] > num_slots), reverse=True
        )
        pending = []
        for slot, backlog in sorted(lows):
            while not_due and not_due[-1][0] < slot:
                heappush(pending, not_due.pop()[1:])
            while len(pending) > backlog:
                heappop(pending)
        for _, source in pending:
            counts[source] -= 1
        return counts


def _key_with_source(docs: DataFrame) -> DataFrame:
    """Return keyed documents with `source` wrapped in a struct as a null-safe join key."""
    source = col("doc.source").cast("string")
    return to_keyed_docs(docs).withColumn("source", struct(source.alias("name")))


def _count_blocks_by_source(
    keys_df: DataFrame, block_docs: int
) -> dict[str | None, int]:
    if block_docs < 1:
        raise ValueError("a block needs at least one document")
    doc_counts = keys_df.groupBy("source.name").count().take(MAX_SOURCES + 1)
    if len(doc_counts) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources; group them before mixing")
    return {name: ceil(count / block_docs) for name, count in doc_counts}


def _assign_positions(
    docs: DataFrame, weights: Weights, block_docs: int, seed: int
) -> DataFrame:
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")
    spark = docs.sparkSession
    df = _key_with_source(docs)
    key_cols = [*DOC_KEY, "source"]

    def build_positions() -> DataFrame:
        keys_df = materialize(df.select(*key_cols).distinct())
        slots_df = _build_slots(
            spark, weights, _count_blocks_by_source(keys_df, block_docs)
        )
        random_order = [xxhash64(*DOC_KEY, lit(seed)), *DOC_KEY]
        return (
            with_rank(keys_df, random_order, ["source"])
            .withColumn("block", expr(f"(rank - 1) DIV {block_docs}"))
            .join(slots_df, ["source", "block"])
            .withColumn(
                "position", expr(f"slot * {block_docs} + (rank - 1) % {block_docs}")
            )
            .drop("rank")
        )

    return deduplicate_by_key(df, key_cols).join(
        run_steps(spark, build_positions), key_cols, "left"
    )


def _build_slots(
    spark: SparkSession, weights: Weights, counts: dict[str | None, int]
) -> DataFrame:
    """Return one row per slot in the mix, given each source's block count."""
    names = sorted(filter(weights.get, counts), key=lambda name: (name is None, name))
    shares = [Fraction(str(weights[name])) for name in names]
    scale = lcm(*(share.denominator for share in shares))
    schedule = FairSchedule(int(share * scale) for share in shares)
    num_slots = min(
        (schedule.release(i, counts[name]) for i, name in enumerate(names)), default=0
    )

    def fill_slots(batches: Batches) -> Batches:
        source_keys = pa.StructArray.from_arrays(
            [pa.array(names, pa.string())], ["name"]
        )
        for start, stop, lows in iter_rows(batches):
            slots, sources, blocks = zip(*schedule.between(start, stop, lows or ()))
            yield pa.record_batch(
                {
                    "source": source_keys.take(list(sources)),
                    "block": blocks,
                    "release": list(map(schedule.release, sources, blocks)),
                    "deadline": list(map(schedule.deadline, sources, blocks)),
                    "slot": slots,
                }
            )

    schema = "source struct<name: string>, block long, release long, deadline long, slot long"
    return materialize(
        _build_slot_ranges(spark, schedule, num_slots).mapInArrow(fill_slots, schema)
    )


def _build_slot_ranges(
    spark: SparkSession, schedule: FairSchedule, num_slots: int
) -> DataFrame:
    """Return one slot range per partition, with `start`, `stop` and the `lows` up to `start`."""
    size = SLOTS_PER_TASK
    tasks = max(1, ceil(num_slots / size))
    ranges = spark.range(0, num_slots, size, tasks).select(
        col("id").alias("start"), least(col("id") + size, lit(num_slots)).alias("stop")
    )

    def find_backlog_minima(batches: Batches) -> Batches:
        for start, stop in iter_rows(batches):
            slots, backlogs = zip(*schedule.lows(start, stop))
            yield pa.record_batch(
                {"stop": [stop] * len(slots), "slot": slots, "backlog": backlogs}
            )

    # Forward-fill each backlog minimum until a later range has one at the same level. Each range
    # receives at most one per level, and the number of levels is bounded by the number of sources.
    next_stop = lead("stop", default=num_slots).over(
        Window.partitionBy("backlog").orderBy("stop")
    )
    lows = (
        ranges.filter(col("stop") < num_slots)
        .mapInArrow(find_backlog_minima, "stop long, slot long, backlog long")
        .withColumn("replaced", next_stop)
        .withColumn("start", explode(sequence("stop", col("replaced") - 1, lit(size))))
        .groupBy("start")
        .agg(collect_list(array("slot", "backlog")).alias("lows"))
    )
    return ranges.join(lows, "start", "left").repartitionById(
        tasks, expr(f"int(start / {size})")
    )
