"""Deduplicate runs of lines by winnowing over line hashes.

A window is the shortest run starting or ending at a line that meets the duplicate length threshold.
The minimum line hash in each window is its fingerprint, so identical windows always share one
(Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for document fingerprinting", 2003).
Each occurrence of a fingerprint is joined to its first occurrence, and the match is extended in
both directions across all windows that selected it. Matches of neighbouring fingerprints overlap to
cover runs of any length.

A common line may have different context at its first occurrence. Windows that the extension does
not cover are therefore compared with each other, and each is matched to its own first occurrence.
This keeps the result exact without an all-pairs join on the fingerprint.

Headers and footers are often below the length threshold. They are detected by document frequency
instead: a short line that appears in enough documents is treated as a single-line window.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate, batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    col,
    collect_set,
    count,
    inline,
    isnotnull,
    struct,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_128_digest

from marquee.llm.batches import Batches, iter_rows
from marquee.llm.documents import DOC_KEY, to_keyed_texts, unpack_docs
from marquee.llm.repeats.spans import Spans, remove_document_spans, gaps_between
from marquee.llm.steps import run_steps
from marquee.operators.joins import salted_join
from marquee.sources.scratch import materialize

_ROWS_PER_BATCH = 10_000

_LINE_FIELDS = {
    "id": pa.int64(),
    "digest": pa.int64(),
    "line": pa.int32(),
    "fingerprint": pa.binary(),
}

# `before` and `after` hold the hashes of the context lines, nearest first. Each entry in `windows`
# gives the number of lines that the window extends `up` and `down` from the fingerprint.
_FINGERPRINT_SCHEMA = pa.schema(
    {
        **_LINE_FIELDS,
        "before": pa.list_(pa.binary()),
        "after": pa.list_(pa.binary()),
        "windows": pa.list_(pa.struct({"up": pa.int32(), "down": pa.int32()})),
    }
)


def remove_repeated_lines(
    docs: DataFrame,
    min_lines: int = 3,
    min_bytes: int = 200,
    min_documents: int | None = None,
) -> DataFrame:
    """Remove duplicate runs of lines from `text`, keeping the first occurrence.

    A run qualifies if it has at least `min_lines` lines or `min_bytes` bytes, so repeated
    paragraphs are removed but short lines that recur by chance are kept. If `min_documents` is set,
    a line found in at least that many documents, such as a header or footer, qualifies regardless
    of length. Occurrences are ordered by document id, then by starting line. Lines are split on
    line feeds, stripped of surrounding whitespace and compared by a 128-bit hash. Blank lines are
    ignored when matching and removed only between removed lines. The added `removed` column lists
    the removed spans as zero-based line numbers, with `stop` exclusive.

    Null and empty texts are unchanged. Null ids sort last, and different texts with the same id are
    ordered by hash. Rows with the same id and text count as one document and get the same result.
    Other columns pass through, but an existing `removed` is replaced. Empty input returns no rows.
    """
    if min_lines < 1 or min_bytes < 1:
        raise ValueError("min_lines and min_bytes must be at least 1")
    if min_documents is not None and min_documents < 1:
        raise ValueError("min_documents must be at least 1")

    def find_duplicate_spans() -> DataFrame:
        winnow = partial(winnow_lines, min_lines=min_lines, min_bytes=min_bytes)
        duplicates = _find_duplicate_windows(
            _extract_lines(docs, winnow, _FINGERPRINT_SCHEMA)
        )
        if min_documents:
            short_lines = _extract_lines(
                docs,
                partial(_hash_short_lines, limit=min_bytes),
                pa.schema(_LINE_FIELDS),
            )
            duplicates = duplicates.unionByName(
                _find_duplicate_common_lines(short_lines, min_documents)
            )
        return duplicates.groupBy("place.id", "place.digest").agg(
            collect_set("span").alias("spans")
        )

    deduplicated = remove_document_spans(
        docs, run_steps(docs.sparkSession, find_duplicate_spans), _delete_runs
    )
    text = when(isnotnull("doc.text"), col("kept").cast("string"))
    return unpack_docs(deduplicated, text=text, removed=col("removed"))


def _extract_lines(
    docs: DataFrame, extract_fn: Callable[[bytes], Iterator[tuple]], schema: pa.Schema
) -> DataFrame:
    """Materialize the lines that `extract_fn` yields per text and add their location as `place`."""

    def extract_batches(batches: Batches) -> Batches:
        lines = (
            (*key, *fields)
            for *key, text in iter_rows(batches)
            for fields in extract_fn(text)
        )
        for rows in batched(lines, _ROWS_PER_BATCH):
            yield pa.record_batch(list(zip(*rows)), schema=schema)

    extracted = materialize(
        to_keyed_texts(docs).mapInArrow(extract_batches, from_arrow_schema(schema))
    )
    return extracted.withColumn("place", struct(*DOC_KEY, "line"))


def _find_duplicate_windows(fingerprints: DataFrame) -> DataFrame:
    """Return the `place` and `span`, in non-blank lines, of each window that occurred earlier."""
    first_occurrences = _find_first_occurrences(
        fingerprints, "fingerprint", struct("place", "before", "after")
    )
    windows = (
        salted_join(fingerprints, first_occurrences, "fingerprint")
        .where("place > first.place")
        .withColumns(
            {
                "same_up": _match_extension_length("before"),
                "same_down": _match_extension_length("after"),
            }
        )
        .select("*", inline("windows"))
    )
    hashes_sql = (
        "reverse(slice(before, 1, up)) || array(fingerprint) || slice(after, 1, down)"
    )
    windows = materialize(
        windows.selectExpr(
            "place",
            "struct(line - up AS start, line + down + 1 AS stop) AS span",
            f"if(up <= same_up AND down <= same_down, NULL, {hashes_sql}) AS unmatched",
        )
    )

    matched = windows.where("unmatched IS NULL")
    unmatched = windows.where("unmatched IS NOT NULL")
    rematched = salted_join(
        unmatched,
        _find_first_occurrences(unmatched, "unmatched", col("place")),
        "unmatched",
    )
    return matched.unionByName(rematched.where("place > first").drop("first")).drop(
        "unmatched"
    )


def _find_duplicate_common_lines(lines: DataFrame, min_documents: int) -> DataFrame:
    """Like `_find_duplicate_windows`, for lines found in at least `min_documents` documents."""
    doc_frequencies = (
        lines.groupBy("fingerprint", *DOC_KEY)
        .agg(F.min("line").alias("line"))
        .groupBy("fingerprint")
        .agg(
            F.min(struct(*DOC_KEY, "line")).alias("first"),
            count("*").alias("documents"),
        )
    )
    common_lines = materialize(
        doc_frequencies.where(col("documents") >= min_documents).drop("documents")
    )
    duplicates = salted_join(lines, common_lines, "fingerprint").where("place > first")
    return duplicates.selectExpr(
        "place", "struct(line AS start, line + 1 AS stop) AS span"
    )


def _find_first_occurrences(df: DataFrame, key: str, value: Column) -> DataFrame:
    """Return the minimum `value`, as `first`, for each key that occurs more than once."""
    key_stats = df.groupBy(key).agg(
        F.min(value).alias("first"), count("*").alias("times")
    )
    return materialize(key_stats.where("times > 1").drop("times"))


def _match_extension_length(context_col: str) -> Column:
    """Count the leading hashes in `context_col` that match the fingerprint's first occurrence."""
    matches = zip_with(
        context_col,
        col("first")[context_col],
        lambda current, first: current.eqNullSafe(first),
    )
    return array_position(array_append(matches, False), False) - 1


def _non_blank_lines(text: bytes) -> list[bytes]:
    return list(filter(None, map(bytes.strip, text.split(b"\n"))))


def _hash_short_lines(text: bytes, limit: int) -> Iterator[tuple]:
    """Yield the index and hash of each non-blank line shorter than `limit` bytes."""
    for index, line in enumerate(_non_blank_lines(text)):
        if len(line) < limit:
            yield index, xxh3_128_digest(line)


def winnow_lines(text: bytes, min_lines: int, min_bytes: int) -> Iterator[tuple]:
    """Yield each non-blank line whose hash is a window minimum, with its context and windows."""
    lines = _non_blank_lines(text)
    hashes = list(map(xxh3_128_digest, lines))
    windows_by_line = defaultdict(list)
    for start, stop in _find_minimal_windows(
        list(map(len, lines)), min_lines, min_bytes
    ):
        min_index = hashes.index(min(hashes[start:stop]), start)
        windows_by_line[min_index].append((min_index - start, stop - min_index - 1))
    for index, windows in windows_by_line.items():
        up, down = map(max, zip(*windows))
        yield index, hashes[index], hashes[index - up : index][::-1], hashes[
            index + 1 : index + 1 + down
        ], windows


def _find_minimal_windows(
    line_sizes: list[int], min_lines: int, min_bytes: int
) -> Spans:
    """Return the shortest qualifying runs that start or end at each line."""
    offsets = [0, *accumulate(line_sizes)]
    windows = set()
    for boundary, offset in enumerate(offsets):
        stop = min(boundary + min_lines, bisect_left(offsets, offset + min_bytes))
        start = max(boundary - min_lines, bisect_right(offsets, offset - min_bytes) - 1)
        windows.update([(boundary, stop), (start, boundary)])
    return sorted(
        (start, stop)
        for start, stop in windows
        if start >= 0 and stop <= len(line_sizes)
    )


def _delete_runs(text: bytes, spans: Spans) -> tuple[Spans, bytes]:
    lines = text.split(b"\n")
    non_blank_indices = [index for index, line in enumerate(lines) if line.strip()]
    runs = [
        (non_blank_indices[start], non_blank_indices[stop - 1] + 1)
        for start, stop in spans
    ]
    return runs, b"\n".join(line for gap in gaps_between(runs) for line in lines[gap])
