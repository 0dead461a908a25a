"""Feature engineering: trends, anomalies, baselines, lags, interactions and the heart-rate event target."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from sensorframe.functions.arithmetic import (
    interaction_features,
    smoothed_ratio,
    value_range,
)
from sensorframe.functions.clock import day_period_features
from sensorframe.functions.columns import quote_identifier
from sensorframe.functions.flags import event_flag, spike_flag
from sensorframe.operators import windows
from sensorframe.operators.cleaning import fill_missing
from sensorframe.operators.joins import (
    join_daily_context,
    count_rows_after_context_join,
)
from sensorframe.operators.series import Series
from sensorframe.schemas import FEATURE_ORDER, FEATURES, build_schema

# Maps each interaction feature to the context column that is multiplied by the heart-rate z-score.
INTERACTION_FEATURES = {
    "pm25_hr": "pm2_5",
    "humidity_hr": "humidity",
    "temp_hr": "temperature",
}


def add_event_labels(series: Series, threshold: float = 1.3, n: int = 12) -> Series:
    """Turn ``hr_zscore`` into ``event_attack`` and the training target, ``event_attack_window``."""
    flagged_series = series.with_columns(
        {"event_attack": event_flag("hr_zscore", threshold)}
    )
    return windows.add_event_window(
        flagged_series, "event_attack_window", "event_attack", n
    )


def derive_features(series: Series) -> Series:
    """Add the 31 derived columns to buckets already joined with their daily context. Missing values are not filled."""
    bucket_features = {
        "hr_spike": spike_flag("hr_max", "hr_mean"),
        "activity_level": smoothed_ratio("steps_sum", "hr_mean"),
        "hr_range": value_range("hr_max", "hr_min"),
        "hr_cv": smoothed_ratio("hr_std", "hr_mean"),
        "steps_intensity": smoothed_ratio("steps_sum", "hr_std"),
    }
    return (
        series.pipe(windows.add_user_zscore)
        .pipe(
            windows.add_first_differences,
            {"hr_diff": "hr_mean", "steps_diff": "steps_sum"},
        )
        .pipe(windows.add_lag_features, {"hr_mean": "hr_mean", "steps": "steps_sum"})
        .pipe(windows.add_anomaly_flag)
        .pipe(add_event_labels)
        .pipe(
            windows.add_rolling_counts,
            "hr_anomaly",
            {"anomaly_count_1h": 4, "anomaly_count_3h": 12},
        )
        .with_columns(
            day_period_features("datetime")
            | bucket_features
            | interaction_features("hr_zscore", INTERACTION_FEATURES)
        )
        .pipe(windows.add_day_night_anomalies)
    )


def get_feature_schema(environment: DataFrame) -> StructType:
    """Return the feature table schema, including any extra columns from ``environment``."""
    return build_schema(
        FEATURES,
        StructType(
            [field for field in environment.schema if field.name not in FEATURES.names]
        ),
    )


def create_feature_table(
    buckets: DataFrame, environment: DataFrame, day_mode: str = "day_of_year"
) -> DataFrame:
    """Join environment data to stored buckets and derive all features. Extra environment columns come last.

    Missing numeric values are filled with 0 only at the end, so imputed zeros never affect window frames or comparisons.
    """
    joined_df = join_daily_context(buckets, environment, day_mode)
    row_counts_df = count_rows_after_context_join(buckets, environment, day_mode)
    features_df = derive_features(
        Series.of(joined_df, order=FEATURE_ORDER, sizes=row_counts_df)
    ).table()
    return fill_missing(
        features_df.select(
            *map(quote_identifier, get_feature_schema(environment).names)
        )
    )
