"""Resample irregular readings into fixed-width time buckets. Every step pre-aggregates before shuffling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    inline,
    lit,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    var_pop,
)

from sensorframe.functions.arithmetic import ratio_or_zero
from sensorframe.functions.clock import MINUTES_PER_DAY, timestamp_from_offset
from sensorframe.functions.columns import alias_columns
from sensorframe.operators.cleaning import (
    add_columns_with_pushdown_barrier,
    drop_missing,
    fill_missing,
    nan_to_null,
)
from sensorframe.schemas import (
    BUCKET_KEY,
    DOUBLE,
    LONG,
    MEASURES,
    TIMESTAMP,
    build_schema,
)

BUCKET_MINUTES = 15

# Partial aggregates needed to merge new readings into an existing bucket.
# hr_scatter is the sum of squared deviations from the bucket mean.
MOMENTS_SCHEMA = build_schema(
    user_key=LONG,
    datetime=TIMESTAMP,
    n_readings=LONG,
    hr_count=LONG,
    hr_total=DOUBLE,
    hr_scatter=DOUBLE,
    hr_min=DOUBLE,
    hr_max=DOUBLE,
    steps_count=LONG,
    steps_total=DOUBLE,
    intensity_count=LONG,
    intensity_total=DOUBLE,
)
_ADDITIVE_COLUMNS = (
    "n_readings",
    "hr_count",
    "hr_total",
    "steps_count",
    "steps_total",
    "intensity_count",
    "intensity_total",
)


def bucket_start(moment: str, minutes: int) -> Column:
    """Return the start of the tumbling window that contains the timestamp in column ``moment``.

    Raises ``ValueError`` unless ``minutes`` is a positive integer that divides a day, so no bucket spans midnight.
    """
    if not isinstance(minutes, int) or minutes < 1 or MINUTES_PER_DAY % minutes:
        raise ValueError(
            f"A bucket width must be a whole number of minutes that divides a day, not {minutes!r}"
        )
    return F.window(moment, f"{minutes} minutes")["start"]


def to_timestamped_readings(readings: DataFrame) -> DataFrame:
    """Derive ``datetime``, drop readings without a user or a valid timestamp, and replace NaN with null."""
    filtered = readings.drop("datetime").filter(
        col("user_key").isNotNull() & col("date").isNotNull()
    )
    timestamped = add_columns_with_pushdown_barrier(
        filtered, {"datetime": timestamp_from_offset("date", "time")}
    )
    return nan_to_null(timestamped.filter(col("datetime").isNotNull()))


def resample(
    df: DataFrame,
    aggregates: dict[str, Column],
    minutes: int = BUCKET_MINUTES,
    key: str = "user_key",
    moment: str = "datetime",
) -> DataFrame:
    """Aggregate by key and half-open time bucket, labelled by its start time. Empty buckets are omitted."""
    bucketed = df.filter(col(key).isNotNull()).withColumn(
        moment, bucket_start(moment, minutes)
    )
    return bucketed.groupBy(key, moment).agg(*alias_columns(aggregates))


def _channel_aggregates() -> dict[str, Column]:
    return {
        "hr_mean": avg("hr"),
        "hr_std": stddev_samp("hr"),
        "hr_min": F.min("hr"),
        "hr_max": F.max("hr"),
        "steps_sum": F.sum("steps"),
        "steps_mean": avg("steps"),
        "intensity_mean": avg("intensity"),
    }


def _clean_buckets(buckets: DataFrame) -> DataFrame:
    return fill_missing(drop_missing(buckets, ["hr_mean"]), 0, ["hr_std", "steps_sum"])


def aggregate_sensor_buckets(
    readings: DataFrame, minutes: int = BUCKET_MINUTES
) -> DataFrame:
    """Aggregate timestamped readings into the seven channel statistics, dropping buckets with no heart rate."""
    return _clean_buckets(resample(readings, _channel_aggregates(), minutes))


def aggregate_sensor_buckets_by_width(
    readings: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Aggregate readings at several bucket widths, identified by ``width_minutes``, in one scan and one shuffle."""
    bucket_starts = [
        struct(
            lit(minutes).alias("width_minutes"),
            col(f"_start_{minutes}").alias("datetime"),
        )
        for minutes in sorted(set(widths))
    ]
    for minutes in set(widths):
        readings = readings.withColumn(
            f"_start_{minutes}", bucket_start("datetime", minutes)
        )
    exploded = readings.select("user_key", *MEASURES, inline(array(*bucket_starts)))
    return _clean_buckets(
        exploded.groupBy("width_minutes", *BUCKET_KEY).agg(
            *alias_columns(_channel_aggregates())
        )
    )


def compute_bucket_moments(
    readings: DataFrame, minutes: int = BUCKET_MINUTES, max_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate timestamped readings into mergeable moments and the maximum of each of ``max_cols`` per bucket.

    Buckets with no heart rate are included.
    """
    moments = {
        "n_readings": count("*"),
        "hr_count": count("hr"),
        "hr_total": F.sum("hr"),
        "hr_scatter": var_pop("hr") * count("hr"),
        "hr_min": F.min("hr"),
        "hr_max": F.max("hr"),
        "steps_count": count("steps"),
        "steps_total": F.sum("steps"),
        "intensity_count": count("intensity"),
        "intensity_total": F.sum("intensity"),
    }
    return resample(
        readings, moments | {name: F.max(name) for name in max_cols}, minutes
    )


def pooled_squared_deviations(
    count_col: str, sum_col: str, squared_deviations_col: str, keys: Sequence[str]
) -> Column:
    """Return a partial aggregate's contribution to the sum of squared deviations from its ``keys`` group's mean.

    Unlike subtracting raw sums of squares, this is numerically stable when the variance is small relative to the mean.
    """
    window = Window.partitionBy(*keys)
    mean_delta = try_divide(sum_col, count_col) - try_divide(
        F.sum(sum_col).over(window), F.sum(count_col).over(window)
    )
    return col(squared_deviations_col) + col(count_col) * F.pow(mean_delta, 2)


def merge_moments(
    partials: DataFrame, keys: Sequence[str] = BUCKET_KEY, max_cols: Sequence[str] = ()
) -> DataFrame:
    """Merge partial moments into one row per ``keys`` group. Each group is expected to have only a few rows."""
    pooled = partials.withColumn(
        "hr_scatter",
        pooled_squared_deviations("hr_count", "hr_total", "hr_scatter", keys),
    )
    return pooled.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in (*_ADDITIVE_COLUMNS, "hr_scatter")],
        F.min("hr_min").alias("hr_min"),
        *[F.max(name).alias(name) for name in ("hr_max", *max_cols)],
    )


def add_channel_statistics(moments: DataFrame) -> DataFrame:
    """Derive the seven channel statistics from bucket moments, dropping buckets with no heart rate."""
    return moments.filter(col("hr_count") > 0).withColumns(
        {
            "hr_mean": try_divide("hr_total", "hr_count"),
            "hr_std": sqrt(ratio_or_zero("hr_scatter", col("hr_count") - 1)),
            "steps_sum": coalesce("steps_total", lit(0.0)),
            "steps_mean": try_divide("steps_total", "steps_count"),
            "intensity_mean": try_divide("intensity_total", "intensity_count"),
        }
    )
