"""Binary (0/1) flags. A comparison with a missing value (null or NaN) never sets a flag."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from sensorframe.functions.arithmetic import measured
from sensorframe.functions.columns import ColumnOrName, to_column

# Sensor values often equal a threshold exactly, where floating-point error alone would decide a strict comparison.
FLOAT_TOLERANCE = 1e-9


def to_flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def exceeds_with_tolerance(value: ColumnOrName, threshold: ColumnOrName) -> Column:
    """Check whether ``value`` exceeds ``threshold`` by more than ``FLOAT_TOLERANCE``."""
    return measured(value) > to_column(threshold) + FLOAT_TOLERANCE


def to_boolean(value: ColumnOrName, missing: bool = True) -> Column:
    """Convert a boolean or numeric value to boolean. Non-zero is true; null and NaN default to ``missing``."""
    return coalesce(measured(to_column(value).cast("double")) != 0, lit(missing))


def spike_flag(peak: ColumnOrName, mean: ColumnOrName, margin: float = 10) -> Column:
    """Flag buckets whose peak exceeds their mean by more than ``margin``."""
    return to_flag(exceeds_with_tolerance(peak, to_column(mean) + margin))


def event_flag(zscore: ColumnOrName, threshold: float = 1.3) -> Column:
    """Flag z-scores above ``threshold``. Unusually low values are not events."""
    return to_flag(measured(zscore) > threshold)


def apply_threshold(score: ColumnOrName, threshold: Column | float) -> Column:
    """Return the predicted class: 1 if the score is strictly above the threshold, otherwise 0."""
    return to_flag(measured(score) > threshold)
