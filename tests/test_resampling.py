from datetime import datetime

import pytest
from pyspark.sql.functions import col

from sensorframe.operators.resampling import (
    compute_bucket_moments,
    merge_moments,
    aggregate_sensor_buckets,
    aggregate_sensor_buckets_by_width,
    to_timestamped_readings,
    add_channel_statistics,
)
from sensorframe.schemas import BUCKETS, CHANNELS, READINGS
from tests.helpers import assert_same_rows, values

MORNING_READINGS = [
    ("00:00:00", 60.0, 0.0, 1.0),
    ("00:05:00", 70.0, 10.0, 2.0),
    ("00:14:59", 95.0, 20.0, 3.0),
    ("00:15:00", 80.0, None, float("nan")),
    ("00:30:00", None, 5.0, 1.0),
    ("01:00:00", 70.0, 4.0, 2.0),
    ("01:01:00", 90.0, None, 4.0),
]


def make_timestamped_readings(spark, rows):
    return to_timestamped_readings(
        spark.createDataFrame([(1, 0, *row) for row in rows], READINGS)
    )


def test_buckets_are_half_open_and_require_heart_rate(spark):
    buckets = aggregate_sensor_buckets(
        make_timestamped_readings(spark, MORNING_READINGS)
    ).orderBy("datetime")
    assert values(buckets, "datetime") == [
        datetime(2020, 1, 1, *hour_minute) for hour_minute in ((0, 0), (0, 15), (1, 0))
    ]
    assert values(buckets, *CHANNELS) == [
        (75, pytest.approx(18.027756), 60, 95, 30, 10, 2),
        (80, 0, 80, 80, 0, None, None),
        (80, pytest.approx(14.142136), 70, 90, 4, 4, 3),
    ]


@pytest.mark.parametrize("minutes", [7, 0, -15, 2880, 2.5])
def test_rejects_bucket_width_that_does_not_divide_a_day(spark, minutes):
    with pytest.raises(ValueError, match="divides a day"):
        aggregate_sensor_buckets_by_width(
            make_timestamped_readings(spark, MORNING_READINGS), [60, minutes]
        )


def test_wider_bucket_includes_steps_with_missing_heart_rate(spark):
    hourly_buckets = aggregate_sensor_buckets_by_width(
        make_timestamped_readings(spark, MORNING_READINGS), [15, 60]
    ).filter("width_minutes = 60")
    assert values(hourly_buckets.orderBy("datetime"), "steps_sum") == [35, 4]


def test_merge_moments_is_numerically_stable_for_large_mean_and_small_variance(spark):
    readings = make_timestamped_readings(
        spark, [(f"00:0{i}:00", 1e9 + i / 8, float(i), None) for i in range(9)]
    )
    partials = [
        compute_bucket_moments(readings.filter(col("steps") % 3 == remainder))
        for remainder in range(3)
    ]
    merged_df = add_channel_statistics(
        merge_moments(partials[0].union(partials[1]).union(partials[2]))
    )
    assert_same_rows(
        merged_df.select(*BUCKETS.names), aggregate_sensor_buckets(readings)
    )
