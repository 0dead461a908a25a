"""Row-wise arithmetic on measurements and samples."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, flatten, lit, nanvl, try_divide

from sensorframe.functions.columns import ColumnOrName, to_column


def measured(value: ColumnOrName) -> Column:
    """Replace NaN with null. Spark orders NaN above every number and propagates it through sums."""
    return nanvl(to_column(value), lit(None))


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator``, or 0 if the result is undefined."""
    return coalesce(try_divide(to_column(numerator), to_column(denominator)), lit(0.0))


def smoothed_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, offset: float = 1
) -> Column:
    """Return ``numerator / (denominator + offset)``, or null if the adjusted denominator is zero."""
    return try_divide(to_column(numerator), to_column(denominator) + offset)


def zscore(
    value: ColumnOrName, mean: ColumnOrName, stddev: ColumnOrName, eps: float = 1e-5
) -> Column:
    """Compute the z-score of a value. ``eps`` avoids division by zero for a constant series."""
    return smoothed_ratio(to_column(value) - to_column(mean), stddev, eps)


def value_range(high: ColumnOrName, low: ColumnOrName) -> Column:
    """Return the difference between a bucket's maximum and minimum."""
    return to_column(high) - to_column(low)


def interaction_features(
    signal: ColumnOrName, factors: Mapping[str, ColumnOrName]
) -> dict[str, Column]:
    """Multiply ``signal`` by each factor, returning a mapping with the same keys for ``withColumns``."""
    return {
        name: to_column(factor) * to_column(signal) for name, factor in factors.items()
    }


def flatten_features(
    x_time: ColumnOrName = "x_time", x_env: ColumnOrName = "x_env"
) -> Column:
    """Flatten a sample into one array: its time steps, oldest first, followed by its context features."""
    return concat(flatten(to_column(x_time)), to_column(x_env))
