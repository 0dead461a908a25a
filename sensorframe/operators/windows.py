"""Window features over a time series. Frames end at the current row and are row-based unless stated otherwise.

Mapping arguments are keyed by output column name.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    greatest,
    lit,
    min_by,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
)

from sensorframe.functions.arithmetic import interaction_features, zscore
from sensorframe.functions.clock import seconds_since
from sensorframe.functions.flags import exceeds_with_tolerance, to_flag
from sensorframe.operators.series import Series


def _add_rolling_aggregate(
    series: Series, name: str, agg_expr: Column, n: int, data_type: str
) -> Series:
    if n < 1:
        raise ValueError(f"A frame needs at least one row, not {n}")
    return series.slide(
        lambda window: {
            name: agg_expr.over(window.rowsBetween(1 - n, 0)).cast(data_type)
        },
        back=n - 1,
    )


def add_first_differences(series: Series, columns: Mapping[str, str]) -> Series:
    """Add each column's difference from the previous row, which is null for the first row."""
    return series.slide(
        lambda window: {
            name: col(source_col) - F.lag(source_col).over(window)
            for name, source_col in columns.items()
        },
        back=1,
    )


def add_lag_features(
    series: Series, columns: Mapping[str, str], lags: Sequence[int] = (1, 2, 4)
) -> Series:
    """Add ``<name>_lag_<k>`` columns with the value from k rows earlier, or null if there is no such row."""
    lag_exprs = {
        f"{name}_lag_{k}": F.lag(source_col, k)
        for k in lags
        for name, source_col in columns.items()
    }
    return series.slide(
        lambda window: {name: lag.over(window) for name, lag in lag_exprs.items()},
        back=max(lags),
    )


def add_rolling_mean(series: Series, name: str, value: str, n: int = 3) -> Series:
    """Add the rolling mean of the last ``n`` rows, allowing partial windows."""
    return _add_rolling_aggregate(series, name, avg(value), n, "double")


def add_rolling_std(series: Series, name: str, value: str, n: int = 3) -> Series:
    """Add the rolling sample standard deviation of the last ``n`` rows, which is null for the first row."""
    return _add_rolling_aggregate(series, name, stddev_samp(value), n, "double")


def add_rolling_counts(
    series: Series, flag_column: str, sizes: Mapping[str, int]
) -> Series:
    """Add a rolling count of flagged rows for each window size."""
    for name, n in sizes.items():
        series = _add_rolling_aggregate(series, name, F.sum(flag_column), n, "int")
    return series


def add_time_window_counts(
    series: Series,
    flag_column: str,
    minutes: Mapping[str, int],
    bucket_minutes: int = 15,
) -> Series:
    """Add counts of flagged rows over trailing time windows of the given ``minutes``, excluding the window start.

    Assumes at most one row per ``bucket_minutes``.
    """

    def build_count_exprs(window: WindowSpec) -> dict[str, Column]:
        time_window = window.orderBy("_second")
        frames = {
            name: time_window.rangeBetween(1 - 60 * duration, 0)
            for name, duration in minutes.items()
        }
        return {
            name: F.sum(flag_column).over(frame).cast("int")
            for name, frame in frames.items()
        }

    series_with_seconds = series.with_columns(
        {"_second": seconds_since(series.order[0])}
    )
    return series_with_seconds.slide(
        build_count_exprs, back=max(minutes.values()) // bucket_minutes
    )


def add_event_window(
    series: Series, name: str, flag_column: str, n: int = 12
) -> Series:
    """Add a column that is 1 if the flag is set in any of the last ``n`` rows."""
    return _add_rolling_aggregate(series, name, F.max(flag_column), n, "int")


def add_user_baseline(
    series: Series, value: str = "hr_mean", prefix: str = "hr"
) -> Series:
    """Add the full-series mean and sample standard deviation as ``<prefix>_user_mean`` and ``<prefix>_user_std``."""
    return series.totals(
        {f"{prefix}_user_mean": avg(value), f"{prefix}_user_std": stddev_samp(value)}
    )


def add_user_zscore(
    series: Series, value: str = "hr_mean", prefix: str = "hr", eps: float = 1e-5
) -> Series:
    """Add the user baseline and ``<prefix>_zscore`` relative to it. The z-score is null for a single-row series."""
    zscore_expr = zscore(value, f"{prefix}_user_mean", f"{prefix}_user_std", eps)
    return add_user_baseline(series, value, prefix).with_columns(
        {f"{prefix}_zscore": zscore_expr}
    )


def add_expanding_zscore(
    series: Series, value: str = "hr_mean", prefix: str = "hr", eps: float = 1e-5
) -> Series:
    """Add ``baseline_mean``, ``baseline_std`` and ``<prefix>_zscore`` over an expanding window.

    The window includes the current row. Running sums use offsets from the first value, which keeps them small and
    makes them exactly zero for a stuck sensor.
    """
    delta = col(value) - col("_origin")
    running_count = col("_count")
    running_sum = col("_sum")
    variance = try_divide(
        greatest(col("_squares") - running_sum * running_sum / running_count, lit(0.0)),
        running_count - 1,
    )
    return (
        series.totals({"_origin": min_by(value, struct(*series.order))})
        .running_sums({"_count": lit(1), "_sum": delta, "_squares": delta * delta})
        .with_columns(
            {
                "baseline_mean": col("_origin") + running_sum / running_count,
                "baseline_std": sqrt(variance),
            }
        )
        .with_columns(
            {
                f"{prefix}_zscore": zscore(
                    delta, running_sum / running_count, "baseline_std", eps
                )
            }
        )
    )


def add_anomaly_flag(
    series: Series,
    signal: str = "hr_mean",
    activity: str = "steps_sum",
    n: int = 3,
    prefix: str = "hr",
) -> Series:
    """Flag increases in the signal that are not explained by activity.

    Adds ``<prefix>_rolling_mean`` and ``<prefix>_rolling_std`` over ``n`` rows and their sum, ``<prefix>_limit``.
    ``<prefix>_anomaly`` is 1 where the signal exceeds that limit while activity is below its own rolling mean.
    """
    mean_col = f"{prefix}_rolling_mean"
    std_col = f"{prefix}_rolling_std"
    limit_col = f"{prefix}_limit"
    is_anomaly = exceeds_with_tolerance(signal, limit_col) & exceeds_with_tolerance(
        "_usual_activity", activity
    )
    return (
        series.pipe(add_rolling_mean, mean_col, signal, n)
        .pipe(add_rolling_std, std_col, signal, n)
        .pipe(add_rolling_mean, "_usual_activity", activity, n)
        .with_columns({limit_col: col(mean_col) + col(std_col)})
        .with_columns({f"{prefix}_anomaly": to_flag(is_anomaly)})
    )


def add_day_night_anomalies(series: Series, flag_column: str = "hr_anomaly") -> Series:
    """Add ``night_anomaly`` and ``day_anomaly``, the interactions of the flag with ``is_night`` and ``is_day``."""
    return series.with_columns(
        interaction_features(
            flag_column, {"night_anomaly": "is_night", "day_anomaly": "is_day"}
        )
    )
