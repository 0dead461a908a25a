"""Group consecutive rows into episodes and sessions (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, make_dt_interval

from sensorframe.functions.flags import to_flag
from sensorframe.operators.resampling import resample
from sensorframe.operators.series import Series


def aggregate_episodes(events: Series) -> DataFrame:
    """Return one row per run of consecutive event-window buckets, with its time range, counts and peak values.

    The running count of buckets outside an event window is constant within a run, so it serves as the run ID.
    """
    runs = events.running_sums({"run": 1 - col("event_attack_window")}).table()
    summary = (
        runs.filter(col("event_attack_window") == 1)
        .groupBy(events.key, "run")
        .agg(
            F.min("datetime").alias("first_bucket"),
            F.max("datetime").alias("last_bucket"),
            count("*").alias("n_buckets"),
            F.sum("event_attack").alias("n_events"),
            F.max("hr_mean").alias("peak_hr"),
            F.max("hr_zscore").alias("peak_zscore"),
        )
    )
    return summary.drop("run")


def compute_wear_intervals(readings: DataFrame, gap_minutes: int) -> DataFrame:
    """Pre-aggregate timestamped heart rate readings into intervals with no internal gap over ``gap_minutes``."""
    aggregates = {
        "first_reading": F.min("_moment"),
        "last_reading": F.max("_moment"),
        "n_readings": count("*"),
        "hr_total": F.sum("hr"),
    }
    hr_readings = readings.filter(col("hr").isNotNull()).withColumn(
        "_moment", col("datetime")
    )
    return resample(hr_readings, aggregates, gap_minutes).drop("datetime")


def merge_intervals(
    intervals: DataFrame, gap_minutes: int, keys: Sequence[str] = ("user_key",)
) -> DataFrame:
    """Merge intervals that overlap or are at most ``gap_minutes`` apart.

    Each ``keys`` group is a single window partition, so its size must be bounded.
    """
    window = Window.partitionBy(*keys).orderBy("first_reading")
    max_previous_end = F.max("last_reading").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = to_flag(
        col("first_reading")
        > max_previous_end + make_dt_interval(mins=lit(gap_minutes))
    )
    with_session_ids = intervals.withColumn("_break", is_new_session).withColumn(
        "_session", F.sum("_break").over(window)
    )
    merged = with_session_ids.groupBy(*keys, "_session").agg(
        F.min("first_reading").alias("first_reading"),
        F.max("last_reading").alias("last_reading"),
        F.sum("n_readings").alias("n_readings"),
        F.sum("hr_total").alias("hr_total"),
    )
    return merged.drop("_session")
