"""Partition a corpus into small groups of passages so that identical windows share a group.

Identical windows have the same anchor, so windows with a unique anchor are dropped and the rest are
routed by anchor. Each anchor is assigned to the `group` of one text region that contains it.
Neighbouring anchors usually select the same region, so near-duplicates are shuffled together as
long passages. A high-frequency anchor gets its own group, and if that group still has too many
distinct passages, they are split again using longer anchors. This always terminates: once the
anchor covers the whole window, all windows in a group are identical.

Each window belongs to at most one passage, so it cannot match itself. Anchors only determine
partitioning; a hash collision costs time but cannot cause a false positive.
"""

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    collect_set,
    floor,
    sort_array,
    struct,
    when,
    xxhash64,
)

from marquee.llm.batches import CHUNK_BYTES, Batches, batch_by_size, iter_rows
from marquee.llm.documents import DOC_KEY
from marquee.llm.repeats.anchors import find_anchor_ranges
from marquee.operators.joins import salted_join
from marquee.sources.scratch import materialize

# A region's group holds up to MAX_OCCURRENCES occurrences of each anchor in REGION_BYTES of text.
REGION_BYTES = 8192
MAX_OCCURRENCES = 64

# A single-anchor group is split again if it has more distinct passages than this.
MAX_VARIANTS = 1024

MAX_PASSAGE_WINDOWS = 2048

# Anchors are computed over text slices small enough to fit in the CPU cache.
SLICE_BYTES = 1 << 16

_ANCHOR_RANGE_SCHEMA = (
    "id long, digest long, anchor long, first int, stop int, times int"
)
_PASSAGE_SCHEMA = (
    "id long, digest long, start long, bytes binary, group long, crowded boolean"
)


class Passage(NamedTuple):
    """A document slice at byte offset `start`. If `crowded`, it is grouped by anchor, not region."""

    id: int
    digest: int
    start: int
    bytes: bytes
    group: int = 0
    crowded: bool = False

    def size(self) -> int:
        """Return the length in bytes."""
        return len(self.bytes)

    def part(self, first: int, stop: int, window: int, *group_fields: int) -> Self:
        """Return the sub-passage covering the windows that start in `[first, stop)`."""
        content = self.bytes[first : stop + window - 1]
        return Passage(self.id, self.digest, self.start + first, content, *group_fields)


def group_candidate_passages(texts: DataFrame, window: int) -> DataFrame:
    """Return each `Passage` of the `to_keyed_texts` output that may contain a repeated window."""
    anchor_bytes = max(1, window // 3)
    shared_ranges = materialize(_find_shared_ranges(texts, window, anchor_bytes))
    split_fn = partial(_extract_passages, window=window)
    passages = materialize(
        texts.join(shared_ranges, DOC_KEY).mapInArrow(split_fn, _PASSAGE_SCHEMA)
    )

    finalized = [passages.filter("NOT crowded")]
    skewed = passages.filter("crowded")
    while anchor_bytes < window:
        group_sizes = skewed.groupBy("group").agg(
            approx_count_distinct("bytes", 0.2).alias("size")
        )
        hot_keys = materialize(
            group_sizes.filter(col("size") > MAX_VARIANTS).select("group")
        )
        if hot_keys.isEmpty():
            break
        anchor_bytes = window - (window - anchor_bytes) // 4
        finalized.append(salted_join(skewed, hot_keys, "group", "left_anti"))
        split_fn = partial(
            _split_oversized_groups, window=window, anchor_bytes=anchor_bytes
        )
        oversized = salted_join(skewed, hot_keys, "group", "left_semi").select(
            *Passage._fields
        )
        skewed = materialize(oversized.mapInArrow(split_fn, _PASSAGE_SCHEMA))
    return reduce(DataFrame.unionByName, finalized, skewed).drop("crowded")


def _find_shared_ranges(texts: DataFrame, window: int, anchor_bytes: int) -> DataFrame:
    """Return each document's sorted ranges that have a repeated anchor, with their groups."""
    find_ranges = partial(_find_range_batches, window=window, anchor_bytes=anchor_bytes)
    ranges = materialize(texts.mapInArrow(find_ranges, _ANCHOR_RANGE_SCHEMA))
    region = xxhash64(*DOC_KEY, floor(col("first") / REGION_BYTES))
    is_frequent = col("times") > MAX_OCCURRENCES
    group = when(is_frequent, col("anchor")).otherwise(col("region"))
    shared_anchors = materialize(
        ranges.groupBy("anchor")
        .agg(F.sum("times").alias("times"), F.min(region).alias("region"))
        .filter("times > 1")
        .select("anchor", group.alias("group"), is_frequent.alias("crowded"))
    )
    sorted_ranges = sort_array(collect_set(struct("first", "stop", "group", "crowded")))
    return (
        salted_join(ranges, shared_anchors, "anchor")
        .groupBy(*DOC_KEY)
        .agg(sorted_ranges.alias("stretches"))
    )


def _find_range_batches(batches: Batches, window: int, anchor_bytes: int) -> Batches:
    slices = (
        Passage(*key, 0, text).part(first, first + SLICE_BYTES, window)
        for *key, text in iter_rows(batches)
        for first in range(0, len(text) - window + 1, SLICE_BYTES)
    )
    for batch in batch_by_size(slices, Passage.size, SLICE_BYTES):
        ranges = find_anchor_ranges(
            [passage.bytes for passage in batch], window, anchor_bytes
        )
        ids, digests, starts = np.array([passage[:3] for passage in batch])[
            ranges.text
        ].T
        yield pa.record_batch(
            {
                "id": ids,
                "digest": digests,
                "anchor": ranges.anchor,
                "first": (starts + ranges.first).astype(np.int32),
                "stop": (starts + ranges.stop).astype(np.int32),
                "times": ranges.times.astype(np.int32),
            }
        )


def _extract_passages(batches: Batches, window: int) -> Batches:
    def iter_passages() -> Iterator[Passage]:
        for *key, text, ranges in iter_rows(batches):
            document = Passage(*key, 0, text)
            for first, stop, *group_fields in _merge_adjacent_ranges(ranges):
                for start in range(first, stop, MAX_PASSAGE_WINDOWS):
                    end = min(stop, start + MAX_PASSAGE_WINDOWS)
                    yield document.part(start, end, window, *group_fields)

    return _to_record_batches(iter_passages())


def _merge_adjacent_ranges(ranges: list[dict]) -> list[list[int]]:
    """Merge contiguous ranges that are assigned to the same group."""
    merged = []
    for first, stop, *group_fields in map(dict.values, ranges):
        if merged and merged[-1][1:] == [first, *group_fields]:
            merged[-1][1] = stop
        else:
            merged.append([first, stop, *group_fields])
    return merged


def _split_oversized_groups(
    batches: Batches, window: int, anchor_bytes: int
) -> Batches:
    def iter_passages() -> Iterator[Passage]:
        for batch in batch_by_size(
            map(Passage._make, iter_rows(batches)), Passage.size, SLICE_BYTES
        ):
            ranges = find_anchor_ranges(
                [passage.bytes for passage in batch], window, anchor_bytes
            )
            for passage_index, first, stop, anchor, _ in np.transpose(ranges).tolist():
                yield batch[passage_index].part(first, stop, window, anchor, True)

    return _to_record_batches(iter_passages())


def _to_record_batches(passages: Iterator[Passage]) -> Batches:
    for batch in batch_by_size(passages, Passage.size, CHUNK_BYTES):
        yield pa.record_batch(
            [pa.array(column) for column in zip(*batch)], names=Passage._fields
        )
