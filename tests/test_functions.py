from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit

from sensorframe.functions import arithmetic, clock, flags, parsing
from sensorframe.operators.labels import add_symptom_label
from sensorframe.operators.profiling import reading_status
from tests.helpers import create_df, values


def evaluate(spark, expression, schema, rows):
    return values(
        create_df(spark, rows, schema).select(expression.alias("result")), "result"
    )


def test_time_string_is_parsed_as_offset_from_midnight(spark):
    cases = {
        (0, "00:00:00"): datetime(2020, 1, 1),
        (0, " 9:05:07  "): datetime(2020, 1, 1, 9, 5, 7),
        (0, "24:10:00"): datetime(2020, 1, 2, 0, 10),
        (67, "02:30:00"): datetime(2020, 3, 8, 2, 30),
        (-7305, "23:59:59"): datetime(2000, 1, 1, 23, 59, 59),
        (0, "10:60:00"): None,
        (0, "10:00:00\n"): None,
        (0, "100:00:00"): None,
        (0, None): None,
        (None, "10:00:00"): None,
        (2**31 - 1, "10:00:00"): None,
    }
    timestamp = clock.timestamp_from_offset("day", "clock")
    assert evaluate(spark, timestamp, "day int, clock string", list(cases)) == list(
        cases.values()
    )


def test_day_of_year_is_one_based_and_wraps_at_year_end(spark):
    days = [(0,), (365,), (366,), (-1,)]
    timestamp = clock.timestamp_from_offset("day", lit("23:30:00"))
    assert evaluate(spark, clock.day_key(timestamp), "day int", days) == [
        1,
        366,
        1,
        365,
    ]
    assert evaluate(spark, clock.day_key(timestamp, "offset"), "day int", days) == [
        0,
        365,
        366,
        -1,
    ]
    with pytest.raises(ValueError, match="mode"):
        clock.day_key(timestamp, "week")


def test_daytime_runs_from_6am_to_6pm(spark):
    timestamps = [(datetime(2020, 3, 8, hour, 59),) for hour in (5, 6, 17, 18)]
    assert evaluate(
        spark,
        clock.day_period_features("at")["is_night"],
        "at timestamp_ntz",
        timestamps,
    ) == [1, 0, 0, 1]


def test_timestamps_parse_with_space_or_t_separator(spark):
    rows = [("2020-03-08 02:30:00",), ("2020-03-08T02:30:00.000",), ("soon",)]
    expected = [datetime(2020, 3, 8, 2, 30)] * 2 + [None]
    assert (
        evaluate(spark, clock.parse_timestamp("text"), "text string", rows) == expected
    )


def test_flags_use_exclusive_thresholds_and_are_never_null(spark):
    peaks = [(90.0, 80.0), (90.1, 80.0), (None, 80.0)]
    assert evaluate(
        spark, flags.spike_flag("peak", "mean"), "peak double, mean double", peaks
    ) == [0, 1, 0]
    assert evaluate(
        spark, flags.event_flag("z"), "z double", [(1.3,), (1.31,), (-5.0,), (None,)]
    ) == [0, 1, 0, 0]


def test_nan_is_treated_as_missing_and_sets_no_flag(spark):
    nan_rows = [(float("nan"),)]
    for flag in (
        flags.event_flag("x"),
        flags.spike_flag("x", lit(1.0)),
        flags.apply_threshold("x", 0.5),
    ):
        assert evaluate(spark, flag, "x double", nan_rows) == [0]
    assert evaluate(
        spark, flags.to_boolean("x", missing=False), "x double", nan_rows
    ) == [False]


def test_out_of_range_day_offset_is_reported_as_bad_date(spark):
    rows = [(1, day, "10:00:00", 60.0) for day in (700_000, 700_001, -(2**31))]
    statuses = evaluate(
        spark, reading_status(), "user_key long, date int, time string, hr double", rows
    )
    assert statuses == ["ok", "bad_date", "bad_date"]


def test_to_boolean_maps_nonzero_and_missing_values_to_true(spark):
    answers = [(0.0,), (2.0,), (None,), (float("nan"),)]
    assert evaluate(spark, flags.to_boolean("answer"), "answer double", answers) == [
        False,
        True,
        True,
        True,
    ]


def test_missing_symptom_counts_as_present_by_default(spark):
    rows = [
        (False, False, False, 1.0),
        (False, False, False, 2.0),
        (False, True, False, 0.0),
        (None, False, False, 0.0),
        (False, False, False, None),
        (False, False, False, float("nan")),
    ]
    entries = create_df(
        spark, rows, "night boolean, day boolean, limited boolean, puffs double"
    )
    columns = (["night", "day", "limited"], "puffs")
    assert values(add_symptom_label(entries, *columns), "asthma_attack") == [
        0,
        1,
        1,
        1,
        0,
        0,
    ]
    assert values(
        add_symptom_label(entries, *columns, missing=False), "asthma_attack"
    ) == [0, 1, 1, 0, 0, 0]


def test_smoothed_ratio_returns_null_on_division_by_zero(spark):
    ratio = arithmetic.smoothed_ratio("a", "b")
    assert evaluate(spark, ratio, "a double, b double", [(6.0, 2.0), (6.0, -1.0)]) == [
        2.0,
        None,
    ]


def test_flatten_features_puts_oldest_step_first_and_context_last(spark):
    sample = ([[1.0, 2.0], [3.0, 4.0]], [9.0])
    schema = "x_time array<array<double>>, x_env array<double>"
    assert evaluate(spark, arithmetic.flatten_features(), schema, [sample]) == [
        [1.0, 2.0, 3.0, 4.0, 9.0]
    ]


def test_parse_decimal_accepts_only_finite_ascii_decimals(spark):
    cases = {
        "72": 72.0,
        "-.5": -0.5,
        "1.E2": 100.0,
        "1e999": None,
        "inf": None,
        "1d": None,
        ".": None,
        "７": None,
    }
    rows = [(text,) for text in cases]
    assert evaluate(
        spark, parsing.parse_decimal(col("text")), "text string", rows
    ) == list(cases.values())
