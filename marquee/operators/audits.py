"""Data quality audits for key uniqueness, referential integrity and row counts."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, expr, lit

from marquee.operators.validation import flag_missing_parents


def find_duplicate_keys(
    table: DataFrame, requests: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return unique-key values that occur more than once across a table and its request feed."""
    stored_keys = table.selectExpr(*key_columns, "true AS stored")
    requested_keys = (
        requests.select("seq", *key_columns)
        .distinct()
        .selectExpr(*key_columns, "false AS stored")
    )
    return (
        stored_keys.unionByName(requested_keys)
        .dropna()
        .groupBy(*key_columns)
        .agg(
            expr("count_if(stored) AS stored_rows"),
            expr("count_if(NOT stored) AS requests"),
        )
        .filter("stored_rows + requests > 1")
        .select(
            concat_ws(":", *key_columns).alias("key_value"), "stored_rows", "requests"
        )
    )


def find_orphans(df: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Return rows that reference a nonexistent user or movie. Null foreign keys are ignored."""
    return flag_missing_parents(df, users, movies).filter(
        "user_missing OR movie_missing"
    )


def union_with_label(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union DataFrames with the same schema, prepending each one's name as `label_column`."""
    labelled_dfs = [
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)


def row_counts(layers: Mapping[str, Mapping[str, DataFrame]]) -> DataFrame:
    """Return the `row_count` of each table in each layer."""

    def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
        counts = {
            name: df.selectExpr("count(*) AS row_count") for name, df in tables.items()
        }
        return union_with_label(counts, "table_name")

    return union_with_label(
        {layer: count_rows(tables) for layer, tables in layers.items() if tables},
        "layer",
    )
