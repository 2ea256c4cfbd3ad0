from random import Random

import pytest
from pyspark.sql.functions import col, spark_partition_id

from marquee.operators import joins
from marquee.sources.scratch import materialize
from tests.support import assert_same_rows, create_dataframe

NUM_ROWS = 3000


@pytest.fixture(scope="module")
def requests(spark):
    """Skewed requests: a third are for movie 7 and another third are duplicates of one row."""
    rng = Random(0)
    movie_ids = [*[7] * 200, *range(200), None]
    rows = [(seq, rng.choice(movie_ids)) for seq in range(NUM_ROWS * 2 // 3)] + [
        (-1, 8)
    ] * (NUM_ROWS // 3)
    rng.shuffle(rows)
    return create_dataframe(spark, "seq BIGINT, movie_id BIGINT", rows).repartition(8)


@pytest.fixture(scope="module")
def titles(spark):
    """Lookup table with missing movies, two rows for the hot key, and a narrower join key type."""
    rows = [
        (7, "again"),
        (None, "none"),
        *((key, f"title {key}") for key in range(5, 150)),
    ]
    return create_dataframe(spark, "movie_id INT, title STRING", rows)


@pytest.fixture
def fixed_partitions(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def max_partition_size(df) -> int:
    return max(size for _, size in df.groupBy(spark_partition_id()).count().collect())


@pytest.mark.usefixtures("tight_limits")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(requests, titles, how):
    salted_df = joins.salted_join(requests, titles, "movie_id", how)
    assert_same_rows(salted_df, requests.join(titles, "movie_id", how))


@pytest.mark.usefixtures("tight_limits", "fixed_partitions")
@pytest.mark.parametrize("movie", [7, 8], ids=["a hot movie", "a group of copies"])
def test_salting_spreads_hot_key_across_partitions(requests, titles, movie):
    hot_df = materialize(requests.filter(col("movie_id") == movie))
    assert (
        max_partition_size(hot_df.join(titles, "movie_id", "left_semi"))
        == hot_df.count()
    )
    assert (
        max_partition_size(joins.salted_join(hot_df, titles, "movie_id", "left_semi"))
        < hot_df.count() * 0.6
    )


@pytest.mark.usefixtures("any_limits")
def test_unknown_ids_are_flagged_but_nulls_are_not(requests, titles):
    movies_df = titles.filter("title LIKE 'title%'")
    expected = [
        (*row, row[1] is not None and not 5 <= row[1] < 150)
        for row in requests.collect()
    ]
    assert_same_rows(
        joins.flag_unknown(requests, movies_df, "movie_id", "unknown"), expected
    )
    matched_df = requests.filter("movie_id BETWEEN 5 AND 149")
    assert_same_rows(joins.drop_unknown(requests, movies_df, "movie_id"), matched_df)


@pytest.mark.usefixtures("tight_limits")
def test_prefilter_applies_only_within_broadcast_limit(requests, titles, monkeypatch):
    batch_df = requests.filter("movie_id IN (8, 9)")
    assert_same_rows(
        joins.prefilter_by_keys(titles, batch_df, ["movie_id"]),
        [(8, "title 8"), (9, "title 9")],
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 1)
    assert joins.prefilter_by_keys(titles, batch_df, ["movie_id"]) is titles
