"""Skew-resistant ranking and window operations that split large groups across tasks.

A plain window sorts each group in a single task, or the whole table if it is unpartitioned. These
operators use a small sample to detect skewed groups and choose boundaries that split them into
slices. The window then runs per slice, and a summary with one row per slice carries state across
the boundaries. Sampling affects only load balancing, never the result.

Except in `top` and `top_per_group`, sort keys are ascending with nulls first; negate a numeric key
to sort descending. Inputs are read more than once, so materialize any that are expensive to compute.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    expr,
    from_json,
    get,
    lag,
    lit,
    max_by,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from marquee.session import get_parallelism
from marquee.sources.scratch import materialize

SLICES_PER_TASK = 4
MAX_SLICES = 4096
SAMPLES_PER_SLICE = 20

# Largest window group limit that Spark pushes down before the shuffle.
MAX_PUSHED_LIMIT = 1000

# Longer ranges are split into chunks of this size and repartitioned before being exploded.
NUMBERS_PER_SPAN = 1024

_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

type Keys = Sequence[Column | str]


def top(df: DataFrame, order_by: Keys, limit: int) -> DataFrame:
    """Return the first `limit` rows with their `rank`. The limit is applied before the window."""
    top_rows = df.orderBy(*order_by).limit(limit)
    return top_rows.withColumn("rank", row_number().over(Window.orderBy(*order_by)))


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Keys, limit: int
) -> DataFrame:
    """Return the first `limit` rows per group with their `rank`. Small limits apply pre-shuffle."""
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= limit)


def first_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Keys, max_n: int
) -> DataFrame:
    """Return the first `n` rows per group, where `n` is a column that must not exceed `max_n`."""
    if max_n <= MAX_PUSHED_LIMIT:
        return top_per_group(df, group_cols, order_by, max_n).filter("rank <= n")
    ranked = with_rank(materialize(df), order_by, group_cols).filter("rank <= n")
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def with_rank(
    df: DataFrame,
    order_by: Keys,
    group_cols: Sequence[str] = (),
    name: str = "rank",
    like: DataFrame | None = None,
) -> DataFrame:
    """Add a one-based row number within each group, or globally if `group_cols` is empty.

    `like` is a cheaper DataFrame with a similar key distribution to sample instead of `df`.
    """
    return with_running_total(df, lit(1), order_by, group_cols, name, like)


def with_running_total(
    df: DataFrame,
    amount: Column,
    order_by: Keys,
    group_cols: Sequence[str],
    name: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add the cumulative sum of `amount` within each group, including the current row."""
    window = Window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    splits = SkewSplits.of(df if like is None else like, order_by, group_cols)
    if not splits.cuts:
        return df.withColumn(name, F.sum(amount).over(window.partitionBy(*group_cols)))

    carry_window = Window.partitionBy(*group_cols).orderBy("_slice")
    carry_expr = F.sum("_summary").over(carry_window) - F.col("_summary")
    local_expr = F.sum(amount).over(window.partitionBy(*group_cols, "_slice"))
    partials = splits.with_carry(df, local_expr, F.sum(amount), carry_expr)
    return partials.withColumn(name, F.col("_local") + zeroifnull("_carry")).drop(
        "_local", "_carry"
    )


def with_lag(
    df: DataFrame, value_col: str, order_by: Keys, group_cols: Sequence[str], name: str
) -> DataFrame:
    """Add the previous row's `value_col` within each group. The values must be non-null."""
    window = Window.orderBy(*order_by)
    splits = SkewSplits.of(df, order_by, group_cols)
    if not splits.cuts:
        return df.withColumn(name, lag(value_col).over(window.partitionBy(*group_cols)))

    carry_expr = lag("_summary").over(Window.partitionBy(*group_cols).orderBy("_slice"))
    local_expr = lag(value_col).over(window.partitionBy(*group_cols, "_slice"))
    partials = splits.with_carry(
        df, local_expr, max_by(value_col, struct(*order_by)), carry_expr
    )
    return partials.withColumn(name, coalesce("_local", "_carry")).drop(
        "_local", "_carry"
    )


def explode_range(df: DataFrame, start: str, end: str, name: str) -> DataFrame:
    """Explode each row into one row per integer from `start` to `end` inclusive, at any size."""
    chunks = (
        df.filter(f"{start} <= {end}")
        .withColumn(
            "_span", expr(f"explode(sequence({start}, {end}, {NUMBERS_PER_SPAN}))")
        )
        .repartition(get_parallelism(df.sparkSession))
    )
    explode_expr = (
        f"explode(sequence(_span, least(_span + {NUMBERS_PER_SPAN - 1}, {end})))"
    )
    return chunks.withColumn(name, expr(explode_expr)).drop("_span")


@dataclass(frozen=True)
class SkewSplits:
    """Hashes of skewed groups (`heavy`) and their slice boundaries as JSON sort keys (`cuts`)."""

    groups: Sequence[str]
    group_hash: Column
    key: Column
    heavy: list[int]
    cuts: list[str]

    @classmethod
    def of(cls, df: DataFrame, order_by: Keys, group_cols: Sequence[str]) -> Self:
        """Choose slice boundaries from a sample whose size is independent of the table size."""
        key_cols = [
            F.col(col) if isinstance(col, str) else col
            for col in [*group_cols, *order_by]
        ]
        sort_key = struct(*(col.alias(f"part{i}") for i, col in enumerate(key_cols)))
        group_hash = xxhash64(*group_cols) if group_cols else lit(0)
        keys = df.select(group_hash.alias("group"), sort_key.alias("key"))

        sample_size = (
            min(get_parallelism(df.sparkSession) * SLICES_PER_TASK, MAX_SLICES)
            * SAMPLES_PER_SLICE
        )
        sample = (
            keys.sample(sample_size / max(keys.count(), sample_size), seed=0)
            .orderBy("key")
            .limit(2 * sample_size)
            .select(
                "group", to_json("key", _MICROSECOND_TIMESTAMP_OPTIONS).alias("key")
            )
            .collect()
        )
        group_counts = Counter(row.group for row in sample)
        skewed_groups = {
            group for group, count in group_counts.items() if count > SAMPLES_PER_SLICE
        }
        skewed_keys = [row.key for row in sample if row.group in skewed_groups]
        boundaries = skewed_keys[SAMPLES_PER_SLICE::SAMPLES_PER_SLICE]
        return cls(group_cols, group_hash, sort_key, sorted(skewed_groups), boundaries)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add a `_slice` index that increases with the sort key in skewed groups, or -1 in others."""
        keyed = df.withColumns(
            {"_key": when(self._is_heavy(), self.key), "_slice": lit(0)}
        )
        boundaries_type = f"array<{keyed.schema['_key'].dataType.simpleString()}>"
        boundaries = from_json(
            lit(f"[{','.join(self.cuts)}]"),
            boundaries_type,
            _MICROSECOND_TIMESTAMP_OPTIONS,
        )
        # Count the boundaries at or below the key by binary search, unrolled to stay in codegen.
        for bit in reversed(range(len(self.cuts).bit_length())):
            reaches_boundary = F.col("_key") >= get(
                boundaries, F.col("_slice") + ((1 << bit) - 1)
            )
            step = when(reaches_boundary, 1 << bit).otherwise(0)
            keyed = keyed.withColumn("_slice", F.col("_slice") + step)
        return keyed.withColumn("_slice", expr("if(_key IS NULL, -1, _slice)")).drop(
            "_key"
        )

    def with_carry(
        self,
        df: DataFrame,
        local_expr: Column,
        summary_expr: Column,
        carry_expr: Column,
    ) -> DataFrame:
        """Add window results within each slice (`_local`) and across slice summaries (`_carry`).

        Only skewed groups get a `_summary`, so at most two rows per boundary are broadcast.
        """
        slice_key = struct(*self.groups, "_slice")
        carry_lookup = (
            self.assign(df.filter(self._is_heavy()))
            .groupBy(*self.groups, "_slice")
            .agg(summary_expr.alias("_summary"))
            .select(slice_key.alias("_place"), carry_expr.alias("_carry"))
        )
        return (
            self.assign(df)
            .withColumn("_local", local_expr)
            .join(broadcast(carry_lookup), slice_key == F.col("_place"), "left")
            .drop("_slice", "_place")
        )

    def _is_heavy(self) -> Column:
        return self.group_hash.isin(self.heavy)
