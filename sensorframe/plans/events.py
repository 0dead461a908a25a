"""Jobs that detect heart-rate events and resting anomalies using only watch data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, expr, inline

from sensorframe.functions.clock import day_key, day_period_features
from sensorframe.functions.flags import spike_flag
from sensorframe.operators import windows
from sensorframe.operators.features import add_event_labels
from sensorframe.operators.runs import aggregate_episodes
from sensorframe.operators.series import Series
from sensorframe.plans.inputs import StudyInputs
from sensorframe.schemas import BUCKET_KEY

_EVENT_COLUMNS = ("hr_zscore", "event_attack", "event_attack_window")


def _load_zscore_series(spark: SparkSession, data_dir: str) -> Series:
    return windows.add_user_zscore(
        StudyInputs(spark, data_dir).bucket_series("hr_mean")
    )


def _load_anomaly_series(spark: SparkSession, data_dir: str, *further: str) -> Series:
    return windows.add_anomaly_flag(
        StudyInputs(spark, data_dir).bucket_series("hr_mean", "steps_sum", *further)
    )


def detect_heart_rate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag heart rates that are unusually high for the user, both per bucket and over a trailing 12-bucket window."""
    return (
        add_event_labels(_load_zscore_series(spark, data_dir))
        .table()
        .select(*BUCKET_KEY, "hr_mean", *_EVENT_COLUMNS)
    )


def detect_point_in_time_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect heart-rate events against an expanding per-user baseline, so later data never changes an earlier label."""
    event_series = (
        StudyInputs(spark, data_dir)
        .bucket_series("hr_mean")
        .pipe(windows.add_expanding_zscore)
        .pipe(add_event_labels)
    )
    return event_series.table().select(
        *BUCKET_KEY, "baseline_mean", "baseline_std", *_EVENT_COLUMNS
    )


def build_event_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping event windows into episodes, each with its first and last bucket, size and peak."""
    return aggregate_episodes(add_event_labels(_load_zscore_series(spark, data_dir)))


def sweep_event_thresholds(
    spark: SparkSession,
    data_dir: str,
    cuts_in_tenths: tuple[int, ...] = (10, 13, 16, 20),
    window_sizes: tuple[int, ...] = (4, 12, 24),
) -> DataFrame:
    """Count events and positive targets for each combination of z-score threshold and window size.

    A window contains an event if and only if its maximum z-score exceeds the threshold, so one rolling maximum per
    window size covers all thresholds.
    """
    rolling_max_series = _load_zscore_series(spark, data_dir).slide(
        lambda window: {
            f"peak_{n}": F.max("hr_zscore").over(window.rowsBetween(1 - n, 0))
            for n in window_sizes
        },
        back=max(window_sizes) - 1,
    )
    param_grid = [(threshold, n) for threshold in cuts_in_tenths for n in window_sizes]
    per_user_df = (
        rolling_max_series.table()
        .groupBy("user_key")
        .agg(
            count("*").alias("buckets"),
            *[
                expr(f"count_if(hr_zscore > {threshold} / 10) AS events_{threshold}")
                for threshold in cuts_in_tenths
            ],
            *[
                expr(
                    f"count_if(peak_{n} > {threshold} / 10) AS positive_{threshold}_{n}"
                )
                for threshold, n in param_grid
            ],
        )
    )
    result_exprs = [
        f"struct({threshold} AS cut_tenths, {n} AS window_rows, coalesce(sum(events_{threshold}), 0) AS n_events,"
        f" coalesce(sum(positive_{threshold}_{n}), 0) AS n_positive, count_if(events_{threshold} > 0) AS n_users,"
        f" try_divide(sum(positive_{threshold}_{n}), sum(buckets)) AS positive_rate)"
        for threshold, n in param_grid
    ]
    return per_user_df.agg(array(*map(expr, result_exprs)).alias("outcomes")).select(
        inline("outcomes")
    )


def build_daily_user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate wear time, heart rate, steps, spikes and day/night resting anomalies per user and calendar day."""
    anomaly_series = (
        _load_anomaly_series(spark, data_dir, "hr_max")
        .with_columns(day_period_features("datetime"))
        .pipe(windows.add_day_night_anomalies)
    )
    return (
        anomaly_series.table()
        .groupBy("user_key", day_key("datetime", "offset").alias("date"))
        .agg(
            count("*").alias("n_buckets"),
            avg("hr_mean").alias("hr_mean"),
            F.max("hr_max").alias("hr_max"),
            F.sum("steps_sum").alias("steps_sum"),
            F.sum(spike_flag("hr_max", "hr_mean")).alias("n_spikes"),
            F.sum("day_anomaly").alias("n_day_anomalies"),
            F.sum("night_anomaly").alias("n_night_anomalies"),
        )
    )


def build_hourly_anomaly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average heart rate, steps and anomaly rate by hour of day, weighting users equally regardless of wear time."""
    buckets_df = (
        _load_anomaly_series(spark, data_dir)
        .table()
        .withColumns(day_period_features("datetime"))
    )
    mean_exprs = [
        avg(name).alias(name) for name in ("hr_mean", "steps_sum", "anomaly_rate")
    ]
    per_user_df = (
        buckets_df.withColumnRenamed("hr_anomaly", "anomaly_rate")
        .groupBy("user_key", "hour", "is_night")
        .agg(count("*").alias("n_buckets"), *mean_exprs)
    )
    count_exprs = [F.sum("n_buckets").alias("n_buckets"), count("*").alias("n_users")]
    return per_user_df.groupBy("hour", "is_night").agg(*count_exprs, *mean_exprs)


def compare_time_and_row_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare anomaly counts over 1- and 3-hour windows with 4- and 12-row windows, which can span wear-time gaps."""
    window_rows = {"count_4_rows": 4, "count_12_rows": 12}
    window_minutes = {"count_1h": 60, "count_3h": 180}
    count_series = (
        _load_anomaly_series(spark, data_dir)
        .pipe(windows.add_rolling_counts, "hr_anomaly", window_rows)
        .pipe(windows.add_time_window_counts, "hr_anomaly", window_minutes)
    )
    return count_series.table().select(
        *BUCKET_KEY, "hr_anomaly", *window_rows, *window_minutes
    )
