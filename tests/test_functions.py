from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from itertools import product
from math import nextafter

import numpy as np
from pyspark.sql.functions import col

from marquee.functions.geometry import z_order
from marquee.functions.ratings import round_rating, to_stored_rating
from marquee.functions.times import truncate_to_hour
from tests.support import create_dataframe, sorted_rows


def test_rating_rounding_matches_decimal_half_up(spark):
    base_values = [thousandths / 1000 for thousandths in range(1000, 5001)]
    inputs = sorted(
        {value for x in base_values for value in (nextafter(x, 0), x, nextafter(x, 9))}
    )
    expected = [
        Decimal(repr(x)).quantize(Decimal("0.1"), ROUND_HALF_UP) for x in inputs
    ]

    ratings_df = create_dataframe(spark, "sent DOUBLE", [(x,) for x in inputs])
    rounded_df = ratings_df.select(
        "sent", to_stored_rating(col("sent")), round_rating(col("sent"))
    )
    assert sorted_rows(rounded_df) == list(zip(inputs, expected, map(float, expected)))


def test_truncate_to_hour_handles_pre_epoch_times_and_dst_gap(spark):
    hours = [datetime(1, 1, 1), datetime(1969, 12, 31, 23), datetime(2025, 3, 9, 2)]
    end_of_hour_rows = [
        (hour.replace(minute=59, second=59, microsecond=999_999),) for hour in hours
    ]
    times_df = create_dataframe(spark, "time TIMESTAMP_NTZ", end_of_hour_rows)
    assert sorted_rows(times_df.select(truncate_to_hour(col("time")))) == [
        (hour,) for hour in hours
    ]


def test_z_order_keeps_quadrants_contiguous():
    points = np.array(list(product([0.0, 0.3, 0.5, 1.0], repeat=2)))
    quadrants = [(y >= 0.5, x >= 0.5) for x, y in points[z_order(points).argsort()]]
    assert quadrants == sorted(quadrants)
