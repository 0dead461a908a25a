"""Jobs that build the resampled sensor buckets, labels and feature tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sensorframe.functions.columns import to_column
from sensorframe.operators.cleaning import fill_missing, union_by_name
from sensorframe.operators.joins import join_daily_context
from sensorframe.operators.resampling import (
    aggregate_sensor_buckets_by_width,
    to_timestamped_readings,
)
from sensorframe.plans.inputs import StudyInputs
from sensorframe.plans.stages import Stages
from sensorframe.schemas import (
    CHANNELS,
    CONTEXT_COLUMNS,
    DAY_KEY,
    FEATURE_KEY,
    FEATURES,
    LABELLED_FEATURES,
)


def resample_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write per-user heart-rate, step and intensity statistics for each 15-minute bucket with a heart-rate reading."""
    return Stages(spark, data_dir, out_dir).buckets.exported()


def resample_several_widths(
    spark: SparkSession, data_dir: str, widths: tuple[int, ...] = (5, 60, 360, 1440)
) -> DataFrame:
    """Resample readings to several bucket widths, in minutes, in a single pass. Each width must divide a day evenly."""
    return aggregate_sensor_buckets_by_width(
        to_timestamped_readings(StudyInputs(spark, data_dir).readings), widths
    )


def label_symptom_days(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write an attack label for each questionnaire entry. A missing symptom answer defaults to yes."""
    return Stages(spark, data_dir, out_dir).labels.exported()


def build_feature_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day_mode: str = "day_of_year",
) -> DataFrame:
    """Write the buckets with daily environment data and all derived features, including the heart-rate target."""
    return (
        Stages(spark, data_dir, out_dir, day_mode)
        .features.exported()
        .select(*FEATURES.names)
    )


def build_labelled_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one row per feature row and questionnaire label, joined on user and day. Unlabelled days are dropped."""
    return (
        Stages(spark, data_dir, out_dir)
        .labelled.exported()
        .select(*LABELLED_FEATURES.names)
    )


def build_same_day_feature_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write feature and labelled tables that join each bucket to same-day environment and symptom data.

    Returns the labelled rows, plus the feature rows of unlabelled days with ``entry_id`` set to 0. The symptom jobs
    read these tables with ``day_mode="offset"``.
    """
    stages = Stages(spark, data_dir, out_dir, day_mode="offset")
    unlabelled_df = stages.features.exported().join(
        stages.labels.rows, list(DAY_KEY), "left_anti"
    )
    combined_df = union_by_name(
        stages.labelled.exported(), unlabelled_df.withColumn("entry_id", lit(0))
    )
    return combined_df.select(*LABELLED_FEATURES.names)


def join_same_day_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join buckets to same-day environment data on day offset. ``env_id`` is 0 for unmatched buckets.

    The feature table joins on day of year, which matches readings to the next day's environment data and resets every
    January.
    """
    inputs = StudyInputs(spark, data_dir)
    joined_df = fill_missing(
        join_daily_context(inputs.buckets, inputs.environment, day_mode="offset"),
        0,
        ["env_id"],
    )
    leading_cols = [*FEATURE_KEY, "date", *CHANNELS, *CONTEXT_COLUMNS]
    return joined_df.select(
        *leading_cols,
        *[to_column(name) for name in joined_df.columns if name not in leading_cols]
    )
