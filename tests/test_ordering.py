from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_first, lag, row_number

from marquee.functions.times import descending_time_key
from marquee.operators import ordering
from tests.support import assert_same_rows, create_dataframe

NUM_ROWS = 3000


@pytest.fixture(scope="module")
def skewed(spark):
    """Skewed rows with many tied timestamps: a third share a hot key and a third have a null key."""
    rng, start = Random(0), datetime(2025, 1, 1)
    times = [
        None,
        *[start] * 10,
        *(start + timedelta(microseconds=n) for n in range(20)),
    ]
    rows = [
        (n * n, rng.choice(["hot", None, f"g{n % 200}"]), rng.choice(times), n % 3)
        for n in range(NUM_ROWS)
    ]
    return create_dataframe(
        spark, "id BIGINT, team STRING, time TIMESTAMP_NTZ, amount INT", rows
    )


@pytest.fixture(params=[[], ["team"]], ids=["whole table", "per group"])
def groups(request):
    return request.param


def reference_window(partition_cols):
    return Window.partitionBy(*partition_cols).orderBy(desc_nulls_first("time"), "id")


def sort_keys():
    return [descending_time_key(col("time")), "id"]


def test_rank_matches_native_window(skewed, groups):
    expected = skewed.withColumn("rank", row_number().over(reference_window(groups)))
    assert_same_rows(ordering.with_rank(skewed, sort_keys(), groups), expected)


def test_running_total_matches_native_window(skewed, groups):
    expected = skewed.withColumn(
        "total", F.sum("amount").over(reference_window(groups))
    )
    actual = ordering.with_running_total(
        skewed, col("amount"), sort_keys(), groups, "total"
    )
    assert_same_rows(actual, expected)


def test_lag_matches_native_window(skewed, groups):
    expected = skewed.withColumn("before", lag("id").over(reference_window(groups)))
    assert_same_rows(
        ordering.with_lag(skewed, "id", sort_keys(), groups, "before"), expected
    )


def test_rank_is_unaffected_by_biased_sample(skewed, groups):
    actual = ordering.with_rank(
        skewed, sort_keys(), groups, like=skewed.filter("id < 90000")
    )
    assert_same_rows(actual, ordering.with_rank(skewed, sort_keys(), groups))


def test_skew_splits_limit_slice_size(skewed, groups):
    sliced_df = ordering.SkewSplits.of(skewed, sort_keys(), groups).assign(skewed)
    slice_counts_df = sliced_df.groupBy(*groups, "_slice").count()
    assert slice_counts_df.agg(F.max("count")).first()[0] < NUM_ROWS / 12


def test_explode_range_emits_every_value(spark):
    ranges = [(1, 1, 2500), (2, 5, 4), (3, 7, 7), (4, 1024, 1025)]
    ranges_df = create_dataframe(spark, "id INT, low BIGINT, high BIGINT", ranges)
    expected = [
        (key, low, high, n) for key, low, high in ranges for n in range(low, high + 1)
    ]
    assert_same_rows(
        ordering.explode_range(ranges_df, "low", "high", "number"), expected
    )
