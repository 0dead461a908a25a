import numpy as np
import pytest

from sensorframe.operators.sketches import (
    estimate_active_users,
    approx_quantiles_by_key,
)
from sensorframe.plans import ingest
from tests.helpers import run_sql

VALID_HR_READINGS_SQL = "SELECT user_key, date, hr FROM watch_readings WHERE user_key IS NOT NULL AND NOT isnan(hr)"


def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, awkward_study
):
    readings = run_sql(VALID_HR_READINGS_SQL, awkward_study).to_pandas()
    estimates = ingest.estimate_hr_quantiles(spark, awkward_study).collect()
    assert {row.user_key for row in estimates} == set(readings.user_key)
    for row in estimates:
        user_hr = readings.hr[readings.user_key == row.user_key].to_numpy()
        assert row.n_values == len(user_hr)
        for q, estimate in ((0.05, row.hr_p05), (0.5, row.hr_p50), (0.95, row.hr_p95)):
            assert estimate in user_hr
            assert np.sum(user_hr < estimate) <= (q + 0.01) * len(user_hr) + 1
            assert np.sum(user_hr <= estimate) >= (q - 0.01) * len(user_hr) - 1


def test_hot_key_quantiles_stay_accurate_after_merging_many_sketches(spark):
    df = spark.range(0, 300_000, 1, 60).selectExpr("0 AS key", "double(id) AS value")
    row = approx_quantiles_by_key(
        df, "key", "value", {"low": 0.05, "high": 0.95}
    ).first()
    assert (row.low, row.high) == pytest.approx((15_000, 285_000), abs=600)


def test_active_user_counts_are_exact_for_small_cohort(spark, awkward_study):
    readings = run_sql(
        f"{VALID_HR_READINGS_SQL} AND date IS NOT NULL", awkward_study
    ).to_pandas()
    expected = {
        (
            day,
            len(day_pdf),
            day_pdf.user_key.nunique(),
            readings[readings.date.between(day - 6, day)].user_key.nunique(),
        )
        for day, day_pdf in readings.groupby("date")
    }
    assert (
        set(map(tuple, ingest.estimate_active_wearers(spark, awkward_study).collect()))
        == expected
    )


def test_active_user_counts_are_within_tolerance_for_large_cohort_and_ignore_duplicates(
    spark,
):
    df = spark.range(400_000).selectExpr("id AS user_key", "int(id % 10) AS date")
    counts, counts_with_duplicates = (
        estimate_active_users(input_df).orderBy("date").collect()
        for input_df in (df, df.union(df).repartition(3))
    )
    for row, row_with_duplicates in zip(counts, counts_with_duplicates, strict=True):
        assert (row.users_day, row.users_week) == pytest.approx(
            (40_000, 40_000 * min(row.date + 1, 7)), rel=0.04
        )
        assert (row_with_duplicates.users_day, row_with_duplicates.users_week) == (
            row.users_day,
            row.users_week,
        )
