"""Exact deduplication of long substrings using run-length compressed suffix indexes.

Spark shuffles candidate duplicate passages into small groups. Each task indexes a few groups at a
time, computes their matching statistics and emits the spans of long matches. The spans are then
joined back to the source documents.
"""

from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, least, lit, xxhash64

from marquee.llm.batches import Batches, batch_by_size, iter_rows
from marquee.llm.documents import DOC_KEY, to_keyed_texts, unpack_docs
from marquee.llm.repeats.passages import group_candidate_passages
from marquee.llm.repeats.run_index import RunLengthIndex
from marquee.llm.repeats.spans import Spans, remove_document_spans, gaps_between
from marquee.llm.steps import run_steps
from marquee.operators.joins import salted_join
from marquee.session import get_parallelism
from marquee.sources.scratch import materialize

# Whole groups are batched into one index up to this size. Building the index takes about 100 bytes
# of memory per input byte.
INDEX_BYTES = 1 << 19


def remove_repeated_substrings(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Add `removed`, the repeated spans of each text, and `kept`, the remaining bytes.

    A byte is removed if it is part of a substring of `min_bytes` UTF-8 bytes that also occurs at
    another position in any text, including overlapping positions in the same text. All occurrences
    are removed, including the first. Spans are maximal, sorted byte ranges with `stop` exclusive.
    `kept` is binary because a span may end inside a multi-byte character.

    Each row is a separate document regardless of id, so duplicate rows count as repeated text. Null
    text is treated as empty. Other columns pass through, but existing `removed` and `kept` columns
    are replaced. Empty input returns no rows.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    doc_spans = run_steps(
        docs.sparkSession, lambda: _find_repeated_spans(to_keyed_texts(docs), min_bytes)
    )
    deduplicated = remove_document_spans(docs, doc_spans, _remove_spans)
    return unpack_docs(deduplicated, removed=col("removed"), kept=col("kept"))


def _find_repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return the repeated `spans`, which may overlap, for each document that has any."""
    passages = group_candidate_passages(texts, window).withColumn(
        "variant", xxhash64("bytes")
    )
    # Two copies are enough to detect a duplicate passage, so index at most two.
    variants = passages.groupBy("group", "variant", "bytes").agg(
        least(F.count("*"), lit(2))
    )
    find_matches = partial(_mark_long_matches, window=window)
    matches = materialize(
        variants.repartition(get_parallelism(texts.sparkSession), "group")
        .sortWithinPartitions("group")
        .mapInArrow(find_matches, "group long, variant long, first long, stop long")
    )
    passage_matches = salted_join(passages.drop("bytes"), matches, ["group", "variant"])
    span = expr("struct(start + first AS start, start + stop AS stop)")
    return passage_matches.groupBy(*DOC_KEY).agg(collect_set(span).alias("spans"))


def _mark_long_matches(variants: Batches, window: int) -> Batches:
    expanded_rows = (row for *row, count in iter_rows(variants) for _ in range(count))
    groups = (list(rows) for _, rows in groupby(expanded_rows, itemgetter(0)))
    for batch in batch_by_size(
        groups, lambda rows: sum(len(text) for *_, text in rows), INDEX_BYTES
    ):
        group_ids, variant_ids, texts = zip(*chain.from_iterable(batch))
        index = RunLengthIndex(texts)
        is_repeated = index.matching_statistics() >= window
        starts, stops = (
            np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
        )
        passage_indices = np.searchsorted(index.offsets, starts, "right") - 1
        yield pa.record_batch(
            {
                "group": np.take(group_ids, passage_indices),
                "variant": np.take(variant_ids, passage_indices),
                "first": starts - index.offsets[passage_indices],
                "stop": stops - index.offsets[passage_indices] + window - 1,
            }
        )


def _remove_spans(text: bytes, spans: Spans) -> tuple[Spans, bytes]:
    return spans, b"".join(text[gap] for gap in gaps_between(spans))
