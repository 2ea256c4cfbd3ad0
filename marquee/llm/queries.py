"""Predefined queries that run each operator with standard settings on a folder of tables.

The folder contains the `documents`, `embeddings` and `labels` Parquet tables. Vocabularies are read
from `tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment variable.
"""

import os
from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    octet_length,
    sha2,
    size,
    to_json,
    transform,
    zeroifnull,
)

from marquee.llm.mixing import compute_capped_weights, schedule_mix
from marquee.llm.neighbours.collisions import nearest_neighbours
from marquee.llm.neighbours.kd_trees import top_inner_products
from marquee.llm.repeats.lines import remove_repeated_lines
from marquee.llm.repeats.substrings import remove_repeated_substrings
from marquee.llm.secrets.rules import BASE_RULES
from marquee.llm.secrets.scanning import find_secrets
from marquee.llm.simhash import near_duplicate_groups
from marquee.llm.tokens.bpe import decode_tokens, encode_texts, load_codec
from marquee.llm.tokens.counting import PieceAutomaton, count_tokens
from marquee.llm.toxicity.fitting import fit_toxicity
from marquee.llm.toxicity.model import ToxicityModel, score_toxicity
from marquee.sources.tables import ParquetSource

BYTE_PAIR_FILE = "byte_bpe_50k.json"
WORD_PIECE_FILE = "piece_bpe_32k.model"

# Vectors whose id is a multiple of this value are used as search queries.
QUERY_STRIDE = 100

# Two consecutive lines rarely repeat by chance, nor does a single line across this many documents.
LINE_DEDUP_OPTIONS = {"min_lines": 2, "min_documents": 5}


def approximate_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return each query's ten approximate nearest neighbours with their Euclidean distances."""
    return nearest_neighbours(*_vectors_and_queries(spark, folder), k=10)


def exact_top_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten vectors with the highest integer inner product for each query."""
    return top_inner_products(*_vectors_and_queries(spark, folder), k=10, scale=1024)


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document substring deduplication stats and a hash of the remaining text.

    Only repeated substrings of at least 200 bytes are removed.
    """
    num_bytes = zeroifnull(octet_length("text")).cast("long")
    return remove_repeated_substrings(documents(spark, folder), min_bytes=200).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text with duplicate line runs removed, plus the removed run and line counts."""
    num_lines = expr(
        "aggregate(removed, 0L, (total, run) -> total + run.stop - run.start)"
    )
    return remove_repeated_lines(documents(spark, folder), **LINE_DEDUP_OPTIONS).select(
        "doc_id",
        size("removed").cast("long").alias("n_runs_removed"),
        num_lines.alias("n_lines_removed"),
        "text",
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash of four-word shingles and its group at Hamming radius 4."""
    return near_duplicate_groups(documents(spark, folder), shingle_words=4, radius=4)


def token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words, greedily matched word pieces and unknown words in each document."""
    vocabulary = PieceAutomaton.from_sentencepiece(
        _vocabulary_path(WORD_PIECE_FILE, tokenizer_dir)
    )
    counts_df = count_tokens(documents(spark, folder), vocabulary)
    return counts_df.select("doc_id", "n_words", "n_tokens", "n_unknown")


def byte_pair_digests(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and hashes of its token ids and decoded text."""
    return byte_pair_round_trip(documents(spark, folder), tokenizer_dir).drop(
        "token_ids"
    )


def byte_pair_round_trip(
    docs: DataFrame, tokenizer_dir: str | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Encode and decode `docs` with BPE.

    Returns the `byte_pair_digests` columns, `token_ids` and the columns listed in `keep`.
    """
    codec = load_codec(_vocabulary_path(BYTE_PAIR_FILE, tokenizer_dir))
    return decode_tokens(encode_texts(docs, codec), codec).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        arrow_udf(_id_digests, "string")("token_ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
        *keep,
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document counts and a hash of base-rule matches, plus the spans for all rules."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda match: match.kind.isin(*kinds))

    def format_spans(matches: Column) -> Column:
        spans = transform(
            matches, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(spans, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(documents(spark, folder)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score, with the contributing examples as JSON."""
    return score_toxicity(
        documents(spark, folder), toxicity_model(spark, folder)
    ).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        to_json("evidence").alias("evidence"),
    )


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Fit a toxicity model on the folder's labels, holding out 20% for evaluation."""
    labels = ParquetSource(spark, folder).read("labels")
    return fit_toxicity(documents(spark, folder), labels.filter(~_is_held_out()))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's mix position, if any, with weights capped so no source dominates."""
    docs = documents(spark, folder).select("doc_id", "source", "text")
    return schedule_mix(docs, compute_capped_weights(docs)).drop("text")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `documents` table from the folder."""
    return ParquetSource(spark, folder).read("documents")


def _vectors_and_queries(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    vectors = ParquetSource(spark, folder).read("embeddings")
    return vectors, vectors.filter(col("vec_id") % QUERY_STRIDE == 0)


def _vocabulary_path(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def _id_digests(id_lists: pa.Array) -> pa.Array:
    """Return the SHA-256 of each token id list, serialized as little-endian 32-bit integers."""
    packed = (ids.values.to_numpy().astype("<u4") for ids in id_lists)
    return pa.array([sha256(ids).hexdigest() for ids in packed], pa.string())
