import logging
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from marquee.operators.raw import normalize_types, mask_users
from marquee.operators.staging import StagingViews
from marquee.plans.refresh import refresh
from tests.support import create_dataframe, sorted_rows, write_source


def test_masks_user_pii(spark):
    # These user records are synthetic.
    users = [(1, "ann", "u1@example.com", "Ann", "Li"), (2, "b", "", "B", "")]
    users += [(3, "c", None, None, "Érico"), (4, "d", None, "😀😀", " é")]
    masked_df = mask_users(create_dataframe(spark, "users", users))
    assert [row[1:5] for row in sorted_rows(masked_df)] == [
        ("ann", "6228d577ed8b4c57", "A**", "L*"),
        ("b", "", "***", ""),
        ("c", None, None, "É****"),
        ("d", None, "😀*", " **"),
    ]


def test_timestamps_truncate_to_seconds_before_and_after_epoch(spark):
    expected_timestamps = [
        datetime(1969, 12, 31, 23, 59, 59),
        datetime(2025, 3, 9, 2, 30, 7),
    ]
    subsecond_rows = [(ts.replace(microsecond=999_999),) for ts in expected_timestamps]
    timestamps_df = create_dataframe(spark, "t TIMESTAMP_NTZ", subsecond_rows)
    assert sorted_rows(normalize_types(timestamps_df)) == [
        (ts,) for ts in expected_timestamps
    ]


def test_staging_drops_only_rows_with_null_keys(spark, tmp_path):
    ratings = [
        (1, 1, 1, 9.9),
        (1, 1, 1, 9.9),
        (2, None, 1, 3.0),
        (3, 1, None, 3.0),
        (None, 2, 2),
    ]
    raw = write_source(spark, tmp_path, ratings=ratings, users=[(None, "a"), (1, None)])
    assert [row[0] for row in sorted_rows(StagingViews(raw).read("stg_ratings"))] == [
        1,
        1,
        None,
    ]
    assert StagingViews(raw).read("stg_users").count() == 1
