"""Remove spans from documents. A span is a half-open interval `[start, stop)`."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from marquee.llm.batches import chunk_texts
from marquee.llm.documents import DOC_KEY, expand_struct_once, to_keyed_docs, text_bytes

Spans = list[tuple[int, int]]

_SPAN_TYPE = pa.struct({"start": pa.int64(), "stop": pa.int64()})
_REMOVAL_RESULT_TYPE = pa.struct({"removed": pa.list_(_SPAN_TYPE), "kept": pa.binary()})


def remove_document_spans(
    docs: DataFrame,
    doc_spans: DataFrame,
    remove_fn: Callable[[bytes, Spans], tuple[Spans, bytes]],
) -> DataFrame:
    """Return each row as `doc`, with the `removed` spans and `kept` bytes from `remove_fn`.

    `doc_spans` holds the `spans` for a subset of document keys. Overlapping spans are merged before
    they are passed to `remove_fn`.
    """

    def remove_from_text(text: bytes, spans: list[dict] | None) -> tuple[Spans, bytes]:
        return remove_fn(text, _merge_spans(spans)) if spans else ([], text)

    @arrow_udf(from_arrow_type(_REMOVAL_RESULT_TYPE))
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            pa.array(
                map(
                    remove_from_text, texts[chunk].to_pylist(), spans[chunk].to_pylist()
                ),
                _REMOVAL_RESULT_TYPE,
            )
            for chunk in chunk_texts(texts)
        )

    # Never broadcast the spans: they grow with the corpus and are far larger in memory than on disk.
    docs_with_spans = to_keyed_docs(docs).join(doc_spans.hint("merge"), DOC_KEY, "left")
    return docs_with_spans.select(
        "doc", expand_struct_once(remove_spans_udf(text_bytes("doc.text"), "spans"))
    )


def gaps_between(spans: Spans) -> list[slice]:
    """Return slices for the gaps before, between and after sorted spans."""
    starts = [start for start, _ in spans]
    stops = [stop for _, stop in spans]
    return list(map(slice, [0, *stops], [*starts, None]))


def _merge_spans(spans: list[dict]) -> Spans:
    merged = []
    for start, stop in sorted((span["start"], span["stop"]) for span in spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], stop))
        else:
            merged.append((start, stop))
    return merged
