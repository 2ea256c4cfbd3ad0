"""Helpers for keying documents and passing their columns through an operator unchanged.

Ids may be null or duplicated, so documents use a composite key of the id and a hash of the text.
Operators pack the input columns into a single struct to avoid name collisions with their own
intermediate columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, xxhash64

DOC_KEY = ["id", "digest"]

# Sentinel for null ids, so that they sort last.
MAX_ID = 2**63 - 1


def text_bytes(text: Column | str = "text") -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def to_keyed_docs(docs: DataFrame) -> DataFrame:
    """Return the `DOC_KEY` columns and the original row packed into a `doc` struct."""
    return docs.select(
        coalesce(col("doc_id").cast("long"), lit(MAX_ID)).alias("id"),
        xxhash64(text_bytes()).alias("digest"),
        struct("*").alias("doc"),
    )


def to_keyed_texts(docs: DataFrame) -> DataFrame:
    """Return the `DOC_KEY` columns and the UTF-8 encoded text as `bytes`."""
    return to_keyed_docs(docs).select(*DOC_KEY, text_bytes("doc.text").alias("bytes"))


def unpack_docs(df: DataFrame, /, **result_cols: Column) -> DataFrame:
    """Unpack the `doc` struct and add the result columns, replacing any with the same name."""
    field_names = df.schema["doc"].dataType.names
    columns = {name.lower(): col("doc")[name].alias(name) for name in field_names}
    columns |= {name: column.alias(name) for name, column in result_cols.items()}
    return df.select(*columns.values())


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add every field of a struct as a column, replacing any column of the same name."""
    expanded_df = docs.select(struct("*").alias("doc"), expand_struct_once(struct_col))
    return unpack_docs(
        expanded_df, **{name: col(name) for name in expanded_df.columns[1:]}
    )


def expand_struct_once(struct_col: Column) -> Column:
    """Expand a struct returned by a Python UDF into columns, evaluating the UDF only once.

    Spark would otherwise duplicate the call in every downstream filter or UDF that uses its result.
    """
    return inline(array(struct_col))


def deduplicate_by_key(keyed_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Deterministically keep one row per key from the output of `to_keyed_docs`.

    Duplicates are dropped map-side before the shuffle.
    """
    tiebreaker = col("doc").dropFields("text").cast("string")
    row_number = F.row_number().over(
        Window.partitionBy(*key_cols).orderBy("digest", tiebreaker)
    )
    return keyed_df.withColumn("copy", row_number).filter("copy = 1").drop("copy")
