"""Join strategies for skewed keys and inputs of very different sizes.

Each returns the same result as a plain join. Size estimates and samples affect only the plan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from marquee.session import estimate_size_bytes, fits_broadcast, get_parallelism
from marquee.sources.schemas import USER_MOVIE_KEY
from marquee.sources.scratch import materialize

# Below this size, shuffling a table is cheaper than checking whether the shuffle can be avoided.
LARGE_TABLE_BYTES = 256 << 20

# Maximum number of key hashes (eight bytes each) to broadcast.
MAX_BROADCAST_KEYS = 4_000_000

# Sample fraction for skew detection, and the minimum sampled rows for a key to count as hot.
SAMPLED_SHARE = 0.01
MIN_SAMPLED_ROWS = 20

# Upper bound on both the number of salted keys and the number of salt buckets per key.
MAX_SALTS = 1024


def salted_join(
    df: DataFrame,
    other: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join that tolerates arbitrary key skew in `df`.

    If neither side is small enough to broadcast, hot keys are detected by sampling. Their rows are
    salted across tasks, and the matching rows in `other` are replicated for each salt. `like` is a
    cheaper DataFrame with a similar key distribution to sample instead of `df`.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(other) or fits_broadcast(df):
        return df.join(other, join_keys, how)

    num_salts = min(get_parallelism(df.sparkSession), MAX_SALTS)
    key_hash = _key_hash(df, join_keys)
    hot_keys = _find_frequent_values(
        df if like is None else like, key_hash, min_share=0.5 / num_salts
    )
    if not hot_keys:
        return df.join(other, join_keys, how)
    num_buckets = when(key_hash.isin(hot_keys), num_salts).otherwise(1)
    # The partition id separates exact duplicates. Unlike a random salt, this is stable on retry.
    id_cols = [name for name in ("seq", *USER_MOVIE_KEY) if name in df.columns]
    salted = df.withColumn(
        "_salt", pmod(F.hash(spark_partition_id(), *id_cols), num_buckets)
    )
    replicated = other.withColumn("_salt", explode(sequence(lit(0), num_buckets - 1)))
    return salted.join(replicated, [*join_keys, "_salt"], how).drop("_salt")


def prefilter_by_keys(
    table: DataFrame, batch: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Prefilter `table`, keeping at least every row whose join key occurs in `batch`.

    Spark cannot broadcast the preserved side of an outer or anti join, so looking up a few requests
    would shuffle the whole table. For a small batch, broadcast key hashes filter the table during
    the scan. Otherwise the table is returned unfiltered and the join shuffles it.
    """
    if (
        estimate_size_bytes(table) < LARGE_TABLE_BYTES
        or batch.count() > MAX_BROADCAST_KEYS
    ):
        return table
    key_hash = _key_hash(table, on)
    batch_hashes = broadcast(batch.select(key_hash.alias("_wanted")).distinct())
    return table.join(batch_hashes, key_hash == col("_wanted"), "left_semi")


def lookup_join(
    batch: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a batch to a large lookup table. The batch must not have skewed keys."""
    if estimate_size_bytes(table) >= LARGE_TABLE_BYTES:
        # Avoid recomputing the batch for the count, the key hashes and the join.
        batch = materialize(batch)
    return batch.join(prefilter_by_keys(table, batch, on), list(on), how)


def select_referenced_rows(table: DataFrame, df: DataFrame, key: str) -> DataFrame:
    """Prefilter `table` like `prefilter_by_keys`, for a `df` of any size with few distinct keys.

    The filtered result is materialized so Spark knows its size and can broadcast it if it fits.
    """
    if fits_broadcast(table):
        return table
    return materialize(table.join(df.select(key).distinct(), key, "left_semi"))


def flag_unknown(
    df: DataFrame,
    parents: DataFrame,
    key: str,
    flag_col: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add `flag_col` to mark orphan rows, whose `key` is non-null but missing from `parents`.

    Orphans are usually rare, so if the parent keys are too large to broadcast, only distinct keys
    are shuffled to find them. `like` is a cheaper DataFrame containing every key in `df`.
    """
    parent_keys = parents.select(key)
    key_source = df if like is None else like
    if fits_broadcast(parent_keys):
        joined = df.join(parent_keys.withColumn(flag_col, lit(False)), key, "left")
        flagged = joined.withColumn(flag_col, coalesce(flag_col, isnotnull(key)))
    else:
        child_keys = key_source.select(key).distinct()
        orphan_keys = materialize(
            child_keys.join(
                prefilter_by_keys(parent_keys, key_source, [key]), key, "left_anti"
            )
        )
        joined = salted_join(
            df, orphan_keys.withColumn(flag_col, lit(True)), key, "left", key_source
        )
        flagged = joined.fillna(False, flag_col)
    return flagged.select(*df.columns, flag_col)


def drop_unknown(
    df: DataFrame, parents: DataFrame, key: str, like: DataFrame | None = None
) -> DataFrame:
    """Keep only rows whose `key` exists in `parents`. See `flag_unknown` for the join strategy."""
    flagged = flag_unknown(df.filter(isnotnull(key)), parents, key, "_unknown", like)
    return flagged.filter("NOT _unknown").drop("_unknown")


def _key_hash(table: DataFrame, join_keys: Sequence[str]) -> Column:
    """Hash the join keys, cast to the types in `table` so both sides of a join hash identically."""
    return xxhash64(
        *(col(name).cast(table.schema[name].dataType) for name in join_keys)
    )


def _find_frequent_values(df: DataFrame, column: Column, min_share: float) -> list[int]:
    """Return the values that make up at least `min_share` of a sample. `column` must be non-null."""
    counts = (
        df.select(column.alias("value"))
        .sample(SAMPLED_SHARE, seed=0)
        .rollup("value")
        .count()
    )
    top_counts = dict(counts.orderBy(desc("count")).take(MAX_SALTS + 1))
    min_count = max(MIN_SAMPLED_ROWS, top_counts.pop(None, 0) * min_share)
    return [value for value, count in top_counts.items() if count >= min_count]
