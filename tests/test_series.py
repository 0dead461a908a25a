"""Test window features on unsegmented and segmented time series."""

import statistics

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from sensorframe.operators import windows
from sensorframe.operators.features import add_event_labels
from sensorframe.operators.sequences import make_sequences
from sensorframe.operators.series import SegmentedSeries, Series
from tests.helpers import create_df, values

SCHEMA = "user_key long, datetime long, hr_mean double, steps_sum double"
USER_AND_HEART_RATE = st.tuples(st.sampled_from([0, 0, 0, 1, 2]), st.integers(50, 56))
SIX_BUCKETS = [
    (60.0, 10.0),
    (60.0, 10.0),
    (90.0, 1.0),
    (60.0, 10.0),
    (70.0, 10.0),
    (80.0, 1.0),
]


def test_window_features_match_expected_values_and_ignore_other_users(spark):
    rows = [(1, i, *bucket) for i, bucket in enumerate(SIX_BUCKETS)] + [
        (0, i, 200.0, 500.0) for i in range(3)
    ]
    series = (
        Series.of(create_df(spark, rows, SCHEMA))
        .pipe(windows.add_first_differences, {"hr_diff": "hr_mean"})
        .pipe(windows.add_anomaly_flag)
        .pipe(windows.add_user_zscore)
        .pipe(add_event_labels)
    )
    actual = (
        series.table().filter("user_key = 1").orderBy("datetime").toArrow().to_pydict()
    )
    assert actual["hr_diff"] == [None, 0, 30, -30, 10, 10]
    assert actual["hr_rolling_mean"] == pytest.approx([60, 60, 70, 70, 73.333333, 70])
    assert actual["hr_rolling_std"] == pytest.approx(
        [None, 0, 17.320508, 17.320508, 15.275252, 10]
    )
    # The last bucket equals its anomaly threshold (70 + 10), so it is not flagged.
    assert actual["hr_anomaly"] == [0, 0, 1, 0, 0, 0]
    assert actual["hr_zscore"] == pytest.approx(
        [-0.790569, -0.790569, 1.581138, -0.790569, 0, 0.790569], abs=1e-6
    )
    assert actual["event_attack"] == [0, 0, 1, 0, 0, 0]
    assert actual["event_attack_window"] == [0, 0, 1, 1, 1, 1]
    assert not [name for name in actual if name.startswith("_")]


@pytest.mark.parametrize("session", ["spark", "cramped_spark"])
def test_sequences_take_history_context_and_target_from_consecutive_rows(
    request, session
):
    rows = [
        (length, i, float(i), float(i))
        for length in (21, 22, 23)
        for i in range(length)
    ]
    series = Series.of(create_df(request.getfixturevalue(session), rows, SCHEMA))
    samples = make_sequences(
        series, ["hr_mean"], ["steps_sum"], target="datetime"
    ).orderBy("user_key", "anchor_no")
    assert values(samples, "user_key", "anchor_no", "x_time", "x_env", "y") == [
        (22, 21, [[i] for i in range(20)], [20], 21),
        (23, 21, [[i] for i in range(20)], [20], 21),
        (23, 22, [[i] for i in range(1, 21)], [21], 22),
    ]


def test_only_long_series_are_segmented_and_window_partitions_are_bounded(
    cramped_spark,
):
    df = cramped_spark.range(300).selectExpr(
        "if(id < 290, 0, id) AS user_key", "id AS datetime"
    )
    assert not isinstance(Series.of(df.filter("user_key > 0")), SegmentedSeries)
    window_sizes = Series.of(df).slide(
        lambda w: {"held": count("*").over(w.rowsBetween(-999, 999))}, back=3, ahead=1
    )
    assert window_sizes.table().agg(count("*"), F.max("held")).first() == (
        300,
        17 + 3 + 1,
    )
    assert set(values(Series.of(df).long.rows, "user_key")) == {0}


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(st.lists(USER_AND_HEART_RATE, min_size=60, max_size=120), st.randoms())
def test_segmented_windows_match_python_reference_in_any_row_order(
    cramped_spark, buckets, rng
):
    rows = [(user, i, float(hr), 0.0) for i, (user, hr) in enumerate(buckets)]
    series = (
        Series.of(create_df(cramped_spark, rng.sample(rows, len(rows)), SCHEMA))
        .pipe(windows.add_rolling_mean, "long_mean", "hr_mean", 40)
        .pipe(windows.add_lag_features, {"long_mean": "long_mean"}, [19])
        .pipe(windows.add_user_baseline)
        .pipe(windows.add_expanding_zscore)
        .numbered("position")
    )
    actual = {row.datetime: row for row in series.table().collect()}
    assert len(actual) == len(rows)
    for user, timestamp, _, _ in rows:
        user_hr = [row[2] for row in rows if row[0] == user]
        hr_history = [row[2] for row in rows[: timestamp + 1] if row[0] == user]
        expected = {
            "position": len(hr_history),
            "long_mean_lag_19": (
                statistics.mean(hr_history[:-19][-40:])
                if len(hr_history) > 19
                else None
            ),
            "hr_user_mean": statistics.mean(user_hr),
            "baseline_std": (
                statistics.stdev(hr_history) if len(hr_history) > 1 else None
            ),
        }
        assert {name: actual[timestamp][name] for name in expected} == pytest.approx(
            expected
        )


def test_expanding_zscore_is_exactly_zero_for_constant_readings(spark):
    series = Series.of(create_df(spark, [(1, i, 72.1, 0.0) for i in range(30)], SCHEMA))
    assert (
        values(
            windows.add_expanding_zscore(series).table().orderBy("datetime"),
            "hr_zscore",
        )
        == [None] + [0.0] * 29
    )
