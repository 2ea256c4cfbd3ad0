"""Convert raw documents to training tokens: filter, deduplicate, mix and encode.

Each stage takes the session, the previous stage's output and the input table directory.
Every stage except the last preserves its input columns. To run as a script:

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py TABLES TARGET
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from marquee.llm.documents import unpack_docs
from marquee.llm.mixing import compute_capped_weights, mix_sources
from marquee.llm.positions import with_stored_position
from marquee.llm.queries import (
    LINE_DEDUP_OPTIONS,
    byte_pair_round_trip,
    documents,
    toxicity_model,
)
from marquee.llm.repeats.lines import remove_repeated_lines
from marquee.llm.simhash import drop_near_duplicates
from marquee.llm.toxicity.model import drop_toxic
from marquee.session import build_session
from marquee.sources.scratch import Workspace, scratch_space


def reject_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents with toxicity probability above 0.5, using a model fit on the labelled data.

    Each row is scored on its text alone. Null and empty texts are treated as non-toxic.
    """
    return drop_toxic(docs, toxicity_model(spark, tables_dir))


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, tables_dir: str
) -> DataFrame:
    """Deduplicate line sequences, keeping the first occurrence, and drop documents left blank.

    `n_chars` is recomputed for modified texts. Texts that were already null or blank are kept.
    """
    packed_df = docs.select("doc_id", "text", struct("*").alias("doc"))
    deduped_df = remove_repeated_lines(packed_df, **LINE_DEDUP_OPTIONS)
    is_unchanged = size("removed") == 0
    n_chars = when(is_unchanged, col("doc.n_chars")).otherwise(length("text"))
    filtered_df = deduped_df.filter(is_unchanged | col("text").rlike(r"\S"))
    return unpack_docs(filtered_df, text=col("text"), n_chars=n_chars)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, tables_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each SimHash cluster. Texts with no words form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Interleave the sources evenly, downsampling dominant sources to their capped weights.

    Null is treated as a separate source, and duplicate rows count once.
    """
    return mix_sources(docs, compute_capped_weights(docs))


def encode_and_decode(
    spark: SparkSession, docs: DataFrame, tables_dir: str
) -> DataFrame:
    """Return each row's BPE token ids, with digests of the ids and of the decoded text.

    Null texts have no tokens. `position` is the row's index in the mix and sets the training order.
    """
    return byte_pair_round_trip(with_stored_position(docs), keep=["position"])


STAGES = [
    ("toxicity", reject_toxic),
    ("line_dedup", delete_repeated_lines),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", encode_and_decode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in `tables_dir`.

    Each stage is checkpointed as Parquet under `spark.checkpoint.dir`, so losing an executor does
    not recompute earlier stages. A checkpoint is deleted as soon as the next one is written.
    """
    docs = documents(spark, tables_dir)
    previous_workspace = Workspace(spark)
    for _, stage in STAGES:
        workspace = Workspace(spark)
        try:
            with scratch_space(spark):
                docs = workspace.materialize(stage(spark, docs, tables_dir))
        finally:
            previous_workspace.discard()
        previous_workspace = workspace
    return docs


def main() -> None:
    """Run the pipeline and write its result."""
    parser = ArgumentParser(description="Turn raw documents into training tokens.")
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("target", help="a new folder for the tokens")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.tables).write.parquet(args.target)


if __name__ == "__main__":
    main()
