"""Recover the row order of a stored table.

A sorted table is written to files whose names follow the sort order, but Spark reads the largest
files first. The order of a mix is therefore lost on read unless rows are numbered by file path and
row index.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, struct

from marquee.llm.documents import unpack_docs
from marquee.llm.steps import run_steps
from marquee.operators.joins import salted_join
from marquee.operators.ordering import with_running_total
from marquee.sources.scratch import materialize


def with_stored_position(df: DataFrame) -> DataFrame:
    """Add a zero-based `position` column that follows the write order of a Parquet table.

    Input that is not read directly from files is materialized first. Only one row per file is
    sorted. Duplicate rows get distinct positions, and filtered-out rows leave gaps. Other columns
    pass through, but an existing `position` column is replaced. Empty input returns no rows.
    """
    try:
        indexed_df = _with_file_position(df)
    except AnalysisException:
        indexed_df = _with_file_position(materialize(df))

    def compute_file_offsets() -> DataFrame:
        files_df = materialize(
            indexed_df.groupBy("file").agg((F.max("row") + 1).alias("size"))
        )
        # Sort by path length first, since part numbers exceed their zero padding from 100,000 on.
        return with_running_total(
            files_df, col("size"), [length("file"), "file"], [], "stop"
        )

    joined_df = salted_join(
        indexed_df, run_steps(df.sparkSession, compute_file_offsets), "file"
    )
    return unpack_docs(joined_df, position=col("stop") - col("size") + col("row"))


def _with_file_position(df: DataFrame) -> DataFrame:
    meta = df.metadataColumn("_metadata")
    return df.select(
        struct("*").alias("doc"),
        meta.file_path.alias("file"),
        meta.row_index.alias("row"),
    )
