"""Near-duplicate detection using SimHash and an exact, tiled comparison of fingerprints.

Distinct fingerprints are grouped into tiles by popcount. Two tiles are compared pairwise unless
their popcounts differ by more than the radius. The same pruning applies to fingerprint segments,
since the sum of per-segment popcount differences is a lower bound on the Hamming distance. Larger
inputs therefore use more segments and prune a larger share of tile pairs: about 43% with one
segment, 90% with four and 99% with eight. Pruning never drops a match. Each task emits a spanning
forest of its edges rather than all pairs in a group.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise, repeat
from math import comb, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_digest

from marquee.functions.graphs import label_components
from marquee.llm.batches import Batches, map_texts, batch_by_size
from marquee.llm.documents import (
    DOC_KEY,
    to_keyed_docs,
    deduplicate_by_key,
    unpack_docs,
)
from marquee.llm.steps import run_steps
from marquee.operators.components import connected_components
from marquee.operators.joins import salted_join
from marquee.session import get_parallelism
from marquee.sources.scratch import materialize

HASH_SEED = 42

# A cell groups fingerprints with equal segment popcounts and is split into tiles of about this size.
TILE_ROWS = 4096

# Add a segment only if the typical cell size and the neighbour count stay within these limits.
MIN_CELL_ROWS = 512
MAX_NEIGHBOUR_CELLS = 4096
MAX_PARTS = 8

# Maximum number of edges a task buffers before reducing them to a spanning forest.
MAX_HELD_LINKS = 500_000

# Cell ids have one digit per segment. The base is large enough that a borrow never gives a valid id.
_BASE = 129

# Fingerprints compared against a tile at a time, so that the XOR matrix fits in the CPU cache.
_STRIP_ROWS = 32


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (16 hex digits) and `component_id` for each input row.

    Documents are connected if their fingerprints differ in at most `radius` bits. `component_id` is
    the smallest id in the connected component. Text is split on ASCII whitespace, with A-Z
    lowercased. A text shorter than a shingle forms a single shingle. A null text or one with no
    words gets fingerprint zero and is matched normally. Null ids are matched normally but ignored
    when choosing `component_id`, which is null if all ids in the component are. Duplicate rows are
    preserved, other columns are ignored, and empty input returns no rows.
    """

    def build_groups() -> DataFrame:
        members = _assign_components(docs, shingle_words, radius)
        component_ids = materialize(
            members.groupBy("component").agg(F.min("doc_id").alias("component_id"))
        )
        fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
        labelled = salted_join(members, component_ids, "component")
        return labelled.select(
            "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
        )

    return run_steps(docs.sparkSession, build_groups)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep the row with the smallest id in each of the `near_duplicate_groups`, with all columns.

    Exactly one row is kept per group, even if its id is duplicated or null.
    """

    def select_keys_to_keep() -> DataFrame:
        groups = _assign_components(docs, shingle_words, radius).groupBy("component")
        return groups.agg(F.min(struct(*DOC_KEY)).alias("first")).select("first.*")

    keys_to_keep = run_steps(docs.sparkSession, select_keys_to_keep)
    return unpack_docs(
        deduplicate_by_key(to_keyed_docs(docs), DOC_KEY).join(keys_to_keep, DOC_KEY)
    )


def shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the XXH64 hash of each shingle: `shingle_words` lowercased words joined by spaces."""
    words = text.lower().split()
    shifted = (words[start:] for start in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    return np.frombuffer(
        b"".join(map(xxh64_digest, shingles, repeat(HASH_SEED))), ">i8"
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    majority_bits = np.empty((len(texts), 64), bool)
    for row, text in enumerate(texts.to_pylist()):
        bits = np.unpackbits(
            shingle_hashes(text, shingle_words).view(np.uint8)
        ).reshape(-1, 64)
        majority_bits[row] = bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2
    return pa.array(np.packbits(majority_bits).view(">i8").astype(np.int64))


def _assign_components(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """Return each row's key, `doc_id`, `fingerprint` and `component` (a member's fingerprint)."""
    if shingle_words < 1 or not 0 <= radius <= 64:
        raise ValueError("a shingle needs a word, and the radius must be from 0 to 64")
    fingerprint = map_texts(
        partial(_compute_fingerprints, shingle_words=shingle_words), "doc.text", "long"
    )
    fingerprints = materialize(
        to_keyed_docs(docs).select(
            *DOC_KEY, "doc.doc_id", fingerprint.alias("fingerprint")
        )
    )
    edges = find_spanning_edges(
        materialize(fingerprints.select("fingerprint").distinct()), radius
    )
    labels = connected_components(edges).toDF("fingerprint", "component")
    labelled = salted_join(fingerprints, labels, "fingerprint", "left")
    return materialize(
        labelled.withColumn("component", coalesce("component", "fingerprint"))
    )


def find_spanning_edges(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return edges (`a`, `b`) between distinct fingerprints.

    The edges form the same connected components as the full set of pairs within `radius`.
    """
    num_segments = _parts_to_count(fingerprints.count(), radius)
    with_cell = fingerprints.withColumn(
        "cell", _cell_id(col("fingerprint"), num_segments)
    )
    cells = materialize(
        with_cell.groupBy("cell").agg(ceil(count("*") / TILE_ROWS).alias("tiles"))
    )
    tiles = materialize(
        salted_join(with_cell, cells, "cell")
        .groupBy("cell", pmod(xxhash64("fingerprint"), col("tiles")).alias("tile"))
        .agg(collect_list("fingerprint").alias("hosts"))
    )

    # For each candidate tile pair, shuffle the tile that sorts first to the other's partition.
    cell_offsets = np.array(
        [
            offset
            for offset in _neighbour_cell_offsets(radius, num_segments)
            if offset >= 0
        ]
    )
    first_target_tile = when(col("step") == 0, col("tile")).otherwise(0)
    replicated_tiles = (
        tiles.withColumn("step", explode(lit(cell_offsets)))
        .withColumn("cell", col("cell") + col("step"))
        .join(cells, "cell")
        .withColumn("tile", explode(sequence(first_target_tile, col("tiles") - 1)))
        .select("cell", "tile", col("hosts").alias("guests"))
        .repartition(get_parallelism(fingerprints.sparkSession), "cell", "tile")
    )
    tile_pairs = replicated_tiles.join(tiles, ["cell", "tile"]).select(
        "guests", "hosts"
    )
    return tile_pairs.mapInArrow(
        partial(_compare_tiles, radius=radius), "a long, b long"
    ).distinct()


def _parts_to_count(num_fingerprints: int, radius: int) -> int:
    def is_within_limits(num_segments: int) -> bool:
        typical_cell_rows = num_fingerprints / (64 * pi / num_segments) ** (
            num_segments / 2
        )
        num_neighbours = sum(
            2**i * comb(num_segments, i) * comb(radius, i)
            for i in range(num_segments + 1)
        )
        return (
            typical_cell_rows >= MIN_CELL_ROWS and num_neighbours <= MAX_NEIGHBOUR_CELLS
        )

    return max(filter(is_within_limits, range(2, MAX_PARTS + 1)), default=1)


def _cell_id(fingerprint: Column, num_segments: int) -> Column:
    cell = lit(0).cast("long")
    for start, stop in pairwise(
        64 * i // num_segments for i in range(num_segments + 1)
    ):
        bits = shiftrightunsigned(shiftleft(fingerprint, start), 64 - (stop - start))
        cell = cell * _BASE + bit_count(bits)
    return cell


def _neighbour_cell_offsets(radius: int, num_segments: int) -> list[int]:
    """Return the cell id offsets that change the segment popcounts by at most `radius` in total."""
    if not num_segments:
        return [0]
    return [
        prefix * _BASE + delta
        for delta in range(-radius, radius + 1)
        for prefix in _neighbour_cell_offsets(radius - abs(delta), num_segments - 1)
    ]


def _compare_tiles(tile_pairs: Batches, radius: int) -> Batches:
    for buffered_edges in batch_by_size(
        _find_pairs_within_radius(tile_pairs, radius), len, MAX_HELD_LINKS
    ):
        nodes, roots = label_components(*np.concatenate(buffered_edges).T)
        yield pa.record_batch({"a": roots, "b": nodes}).filter(nodes != roots)


def _find_pairs_within_radius(tile_pairs: Batches, radius: int) -> Iterator[np.ndarray]:
    for batch in tile_pairs:
        for tile_pair in zip(batch["guests"], batch["hosts"]):
            left, right = (tile.values.to_numpy() for tile in tile_pair)
            for start in range(0, len(left), _STRIP_ROWS):
                left_chunk = left[start : start + _STRIP_ROWS]
                distances = np.bitwise_count(
                    (left_chunk[:, None] ^ right).view(np.uint64)
                )
                if distances.min() <= radius:
                    left_idx, right_idx = np.divmod(
                        np.flatnonzero(distances <= radius), len(right)
                    )
                    yield np.stack([left_chunk[left_idx], right[right_idx]], axis=1)
