"""Jobs that run individual data preparation steps in isolation.

The feature table combines dozens of steps and then fills every missing value with 0. To help debug a feature value,
these jobs return a single step's output alongside its inputs, with missing values preserved.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, count, count_distinct

from sensorframe.functions import arithmetic, clock, flags
from sensorframe.functions.columns import alias_columns
from sensorframe.operators import cleaning, joins, profiling, splits, windows
from sensorframe.operators.features import INTERACTION_FEATURES
from sensorframe.operators.labels import add_symptom_label
from sensorframe.operators.resampling import (
    aggregate_sensor_buckets,
    to_timestamped_readings,
)
from sensorframe.operators.series import Series
from sensorframe.operators.watch_lines import get_valid_readings, parse_lines
from sensorframe.plans.inputs import StudyInputs
from sensorframe.plans.stages import Stages
from sensorframe.schemas import (
    BUCKET_KEY,
    BUCKETS,
    CONTEXT_COLUMNS,
    ENVIRONMENT,
    FEATURE_KEY,
    FEATURE_ORDER,
    LONG,
    MEASURES,
    STRING,
    SYMPTOMS,
    build_schema,
)
from sensorframe.sources.csv_tables import read_csv, write_csv
from sensorframe.sources.output import OutputWriter


def export_questionnaire(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the questionnaire to CSV, including free text, and read it back."""
    return OutputWriter.at(spark, out_dir).csv(
        "daily_questionnaire.csv", StudyInputs(spark, data_dir).questionnaire
    )


def export_environment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the environment table to CSV and read it back by header and declared schema, as a downstream job would."""
    path = OutputWriter.at(spark, out_dir).path("daily_environment.csv")
    write_csv(StudyInputs(spark, data_dir).environment, path)
    return read_csv(spark, path, ENVIRONMENT)


def summarise_export_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files and lines for each header layout in the watch exports."""
    lines_by_layout = (
        StudyInputs(spark, data_dir)
        .export_lines()
        .groupBy(array_join("header", ",").alias("layout"))
    )
    return lines_by_layout.agg(
        count_distinct("file_id").alias("n_files"), count("line").alias("n_lines")
    )


def union_all_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the synced readings and uploaded exports by column name. Each source has columns the other lacks."""
    inputs = StudyInputs(spark, data_dir)
    return cleaning.union_by_name(
        inputs.readings,
        get_valid_readings(parse_lines(inputs.lines())).drop("datetime"),
    )


def compute_stage_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the readings, buckets and feature tables."""
    inputs = StudyInputs(spark, data_dir)
    tables = {
        "readings": inputs.readings,
        "buckets": inputs.stored_buckets,
        "features": inputs.features,
    }
    return cleaning.union_with_source_column(
        "stage", {stage: profiling.get_table_shape(df) for stage, df in tables.items()}
    )


def get_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct users with at least one reading."""
    return profiling.get_distinct_keys(StudyInputs(spark, data_dir).readings)


def parse_reading_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's day offset and time string with the parsed timestamp, or null if invalid."""
    timestamp = clock.timestamp_from_offset("date", "time").alias("datetime")
    return StudyInputs(spark, data_dir).readings.select(
        "user_key", "date", "time", timestamp
    )


def filter_readings_with_heart_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw readings that have both a user key and a heart rate."""
    return cleaning.drop_missing(
        StudyInputs(spark, data_dir).readings, ["user_key", "hr"]
    )


def sort_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid readings sorted by user and time."""
    return cleaning.sort_by_key_and_time(
        to_timestamped_readings(StudyInputs(spark, data_dir).readings).select(
            *BUCKET_KEY, *MEASURES
        )
    )


def get_custom_train_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw readings of the training users in the caller-supplied split assignment."""
    inputs = StudyInputs(spark, data_dir)
    return splits.filter_by_split(inputs.readings, inputs.given_splits, "train")


def resample_to_width(
    spark: SparkSession, data_dir: str, minutes: int = 30
) -> DataFrame:
    """Resample the readings into buckets of a custom width instead of the standard 15 minutes."""
    return aggregate_sensor_buckets(
        to_timestamped_readings(StudyInputs(spark, data_dir).readings), minutes
    )


def preview_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five buckets, ordered by user and time."""
    return profiling.preview(StudyInputs(spark, data_dir).buckets, BUCKET_KEY)


def parse_stored_bucket_timestamps(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the timestamp strings in the bucket CSV export alongside their parsed values."""
    stages = Stages(spark, data_dir, out_dir)
    stages.buckets.exported()
    raw_df = read_csv(
        spark, stages.out.path("buckets"), build_schema(user_key=LONG, datetime=STRING)
    )
    parsed_timestamp = clock.parse_timestamp("datetime").alias("parsed")
    return raw_df.select("user_key", col("datetime").alias("written"), parsed_timestamp)


def compute_bucket_day_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bucket's two possible join keys for the daily tables: day of year and day offset."""
    day_keys = {
        mode: clock.day_key("datetime", mode) for mode in ("day_of_year", "offset")
    }
    return StudyInputs(spark, data_dir).buckets.select(
        *BUCKET_KEY, *alias_columns(day_keys)
    )


def flag_day_night(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bucket's hour with its night and day flags."""
    return StudyInputs(spark, data_dir).buckets.select(
        *BUCKET_KEY, *alias_columns(clock.day_period_features("datetime"))
    )


def flag_heart_rate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag buckets whose maximum heart rate is more than 10 bpm above their mean."""
    spike_flag = flags.spike_flag("hr_max", "hr_mean").alias("hr_spike")
    return StudyInputs(spark, data_dir).buckets.select(
        *BUCKET_KEY, "hr_mean", "hr_max", spike_flag
    )


def compute_heart_rate_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bucket's heart rate range (maximum minus minimum)."""
    hr_range = arithmetic.value_range("hr_max", "hr_min").alias("hr_range")
    return StudyInputs(spark, data_dir).buckets.select(
        *BUCKET_KEY, "hr_min", "hr_max", hr_range
    )


def compute_activity_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute smoothed ratios of steps to heart rate mean and std, and the heart rate coefficient of variation."""
    return StudyInputs(spark, data_dir).buckets.select(
        *BUCKET_KEY,
        arithmetic.smoothed_ratio("steps_sum", "hr_mean").alias("activity_level"),
        arithmetic.smoothed_ratio("hr_std", "hr_mean").alias("hr_cv"),
        arithmetic.smoothed_ratio("steps_sum", "hr_std").alias("steps_intensity"),
    )


def compute_bucket_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in heart rate and steps since each user's previous bucket."""
    series = StudyInputs(spark, data_dir).bucket_series("hr_mean", "steps_sum")
    return windows.add_first_differences(
        series, {"hr_diff": "hr_mean", "steps_diff": "steps_sum"}
    ).table()


def compute_bucket_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute heart rate and steps lagged by one, two and four buckets."""
    series = StudyInputs(spark, data_dir).bucket_series("hr_mean", "steps_sum")
    return windows.add_lag_features(
        series, {"hr_mean": "hr_mean", "steps": "steps_sum"}
    ).table()


def compute_rolling_hr_mean(
    spark: SparkSession, data_dir: str, n: int = 3
) -> DataFrame:
    """Compute the rolling mean of heart rate over each user's last ``n`` buckets."""
    series = StudyInputs(spark, data_dir).bucket_series("hr_mean")
    return windows.add_rolling_mean(series, "hr_rolling_mean", "hr_mean", n).table()


def compute_rolling_hr_std(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Compute the rolling standard deviation of heart rate over each user's last ``n`` buckets."""
    series = StudyInputs(spark, data_dir).bucket_series("hr_mean")
    return windows.add_rolling_std(series, "hr_rolling_std", "hr_mean", n).table()


def _load_anomaly_series(spark: SparkSession, data_dir: str) -> Series:
    return windows.add_anomaly_flag(
        StudyInputs(spark, data_dir).bucket_series("hr_mean", "steps_sum")
    )


def flag_resting_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag buckets where heart rate exceeds its rolling threshold while steps decrease."""
    return (
        _load_anomaly_series(spark, data_dir)
        .table()
        .select(*BUCKET_KEY, "hr_mean", "steps_sum", "hr_limit", "hr_anomaly")
    )


def flag_day_night_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the anomaly flag into separate night and day flags."""
    series = windows.add_day_night_anomalies(
        _load_anomaly_series(spark, data_dir).with_columns(
            clock.day_period_features("datetime")
        )
    )
    return series.table().select(*BUCKET_KEY, "night_anomaly", "day_anomaly")


def count_recent_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's anomalies over rolling windows of 4 and 12 buckets."""
    window_sizes = {"anomaly_count_1h": 4, "anomaly_count_3h": 12}
    return (
        windows.add_rolling_counts(
            _load_anomaly_series(spark, data_dir), "hr_anomaly", window_sizes
        )
        .table()
        .select(*BUCKET_KEY, *window_sizes)
    )


def compute_bucket_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bucket's heart rate with the mean and standard deviation over the user's full history."""
    return windows.add_user_baseline(
        StudyInputs(spark, data_dir).bucket_series("hr_mean")
    ).table()


def compute_bucket_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bucket's heart rate z-score relative to the user's baseline."""
    zscore_series = windows.add_user_zscore(
        StudyInputs(spark, data_dir).bucket_series("hr_mean")
    )
    return zscore_series.table().select(*BUCKET_KEY, "hr_mean", "hr_zscore")


def flag_bucket_events(
    spark: SparkSession, data_dir: str, threshold: float = 1.3
) -> DataFrame:
    """Flag buckets whose heart rate z-score exceeds ``threshold``."""
    return compute_bucket_zscores(spark, data_dir).withColumn(
        "event_attack", flags.event_flag("hr_zscore", threshold)
    )


def compute_bucket_targets(
    spark: SparkSession, data_dir: str, threshold: float = 1.3, n: int = 12
) -> DataFrame:
    """Compute the target: whether any of the user's last ``n`` buckets has a z-score above ``threshold``."""
    zscore_series = windows.add_user_zscore(
        StudyInputs(spark, data_dir).bucket_series("hr_mean")
    )
    event_series = zscore_series.with_columns(
        {"event": flags.event_flag("hr_zscore", threshold)}
    )
    return (
        windows.add_event_window(event_series, "target", "event", n)
        .table()
        .select(*BUCKET_KEY, "target")
    )


def join_buckets_with_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the buckets to the environment table on user and day of year, without deriving any features."""
    inputs = StudyInputs(spark, data_dir)
    return joins.join_daily_context(inputs.buckets, inputs.environment).select(
        *BUCKETS.names, "env_id", *CONTEXT_COLUMNS
    )


def count_missing_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per model input after the environment join. The models receive these as zeros."""
    return profiling.count_missing_values(join_buckets_with_context(spark, data_dir))


def fill_missing_environment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing environment measures with 0, matching what the models receive."""
    return cleaning.fill_missing(
        StudyInputs(spark, data_dir).environment, 0, CONTEXT_COLUMNS
    )


def compute_exposure_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute interaction features by multiplying the heart rate z-score by PM2.5, humidity and temperature."""
    inputs = StudyInputs(spark, data_dir)
    series = Series.of(
        joins.join_daily_context(inputs.stored_buckets, inputs.environment),
        order=FEATURE_ORDER,
    )
    interactions = arithmetic.interaction_features("hr_zscore", INTERACTION_FEATURES)
    return (
        windows.add_user_zscore(series)
        .table()
        .select(*FEATURE_KEY, *alias_columns(interactions))
    )


def fill_missing_symptom_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three symptom answers with missing values filled as true, matching the labelling logic."""
    answer_exprs = {name: flags.to_boolean(name) for name in SYMPTOMS}
    return StudyInputs(spark, data_dir).questionnaire.select(
        "entry_id", *alias_columns(answer_exprs)
    )


def compute_symptom_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of yes and no answers for each symptom question."""
    answers_df = StudyInputs(spark, data_dir).questionnaire.unpivot(
        [], list(SYMPTOMS), "question", "answer"
    )
    return profiling.compute_class_distribution(answers_df, "answer", ["question"])


def label_reported_attacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the attack labels, treating missing answers as false."""
    labelled_df = add_symptom_label(
        StudyInputs(spark, data_dir).questionnaire, missing=False
    )
    return labelled_df.select("entry_id", "user_key", "date", "asthma_attack")


def join_buckets_with_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the buckets to labels on user and day of year. Rows the labelled table would drop get null labels."""
    inputs = StudyInputs(spark, data_dir)
    buckets_df = inputs.buckets.withColumn("date", clock.day_key("datetime"))
    labelled_df = joins.join_labels(buckets_df, inputs.labels, keep_unlabelled=True)
    return labelled_df.select(*BUCKET_KEY, "entry_id", "asthma_attack")


def split_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign questionnaire respondents to a 70/15/15 train/val/test split, whether or not they have watch data."""
    return splits.assign_splits(StudyInputs(spark, data_dir).questionnaire)
