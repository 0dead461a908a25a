"""Time helpers, independent of the session time zone. Devices report a day offset and a time of day."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    datediff,
    dayofyear,
    expr,
    lit,
    substring,
    substring_index,
    trim,
    when,
)

from sensorframe.functions.columns import ColumnOrName, to_column
from sensorframe.functions.flags import to_flag

DEFAULT_BASE_DATE = "2020-01-01"
MINUTES_PER_DAY = 24 * 60
SECONDS_PER_DAY = 60 * MINUTES_PER_DAY

_CLOCK_PATTERN = r"\A *[0-9]{1,2}:[0-5][0-9]:[0-5][0-9] *\z"
# Larger day offsets can fall outside the four-digit year range that timestamps can be written in.
_MAX_DAY_OFFSET = 700_000


def _midnight(date: str) -> Column:
    return lit(date).cast("timestamp_ntz")


def is_valid_clock_time(text: ColumnOrName) -> Column:
    """Check that the text matches H:MM:SS or HH:MM:SS, ignoring surrounding spaces. Hours may exceed 23."""
    return to_column(text).rlike(_CLOCK_PATTERN)


def is_valid_day_offset(day_offset: ColumnOrName) -> Column:
    """Check that a day offset is within the supported timestamp range."""
    return to_column(day_offset).between(-_MAX_DAY_OFFSET, _MAX_DAY_OFFSET)


def timestamp_from_seconds(
    seconds: Column, base_date: str = DEFAULT_BASE_DATE
) -> Column:
    """Convert whole seconds since midnight on ``base_date`` to a timestamp."""
    return _midnight(base_date) + expr("INTERVAL 1 SECOND") * seconds


def seconds_since(moment: ColumnOrName, base_date: str = DEFAULT_BASE_DATE) -> Column:
    """Convert a timestamp to whole seconds since midnight on ``base_date``."""
    return (to_column(moment) - _midnight(base_date)).cast("long")


def microseconds_since(
    moment: ColumnOrName, base_date: str = DEFAULT_BASE_DATE
) -> Column:
    """Convert a timestamp to microseconds since midnight on ``base_date``."""
    return call_function(
        "div", to_column(moment) - _midnight(base_date), expr("INTERVAL 1 MICROSECOND")
    )


def timestamp_from_offset(
    day_offset: ColumnOrName,
    clock_time: ColumnOrName,
    base_date: str = DEFAULT_BASE_DATE,
) -> Column:
    """Add ``day_offset`` days and ``clock_time`` (as a duration) to ``base_date``. Return null if either is invalid."""
    day_offset = to_column(day_offset)
    text = trim(to_column(clock_time))
    hours = substring_index(text, ":", 1).try_cast("long")
    minutes = substring(text, -5, 2).try_cast("long")
    seconds = substring(text, -2, 2).try_cast("long")
    elapsed = (
        day_offset.cast("long") * SECONDS_PER_DAY
        + hours * 3600
        + minutes * 60
        + seconds
    )
    return when(
        is_valid_day_offset(day_offset) & is_valid_clock_time(clock_time),
        timestamp_from_seconds(elapsed, base_date),
    )


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO date-time string as a timestamp without time zone. Return null if it is invalid."""
    return to_column(text).try_cast("timestamp_ntz")


def day_key(
    moment: ColumnOrName, mode: str = "day_of_year", base_date: str = DEFAULT_BASE_DATE
) -> Column:
    """Derive the join key for the daily tables from a timestamp.

    ``offset`` counts days from ``base_date``, matching the raw tables. ``day_of_year`` is the study's established key:
    it is one greater than the offset and resets each January.
    """
    if mode == "day_of_year":
        return dayofyear(to_column(moment))
    if mode == "offset":
        return datediff(to_column(moment), lit(base_date).cast("date"))
    raise ValueError(f"mode must be 'day_of_year' or 'offset', not {mode!r}")


def day_period_features(
    moment: ColumnOrName, day_start: int = 6, day_end: int = 18
) -> dict[str, Column]:
    """Build ``hour``, ``is_night`` and ``is_day`` for ``withColumns``. Daytime is ``day_start <= hour < day_end``."""
    hour = F.hour(to_column(moment))
    is_daytime = hour.between(day_start, day_end - 1)
    return {
        "hour": hour,
        "is_night": to_flag(~is_daytime),
        "is_day": to_flag(is_daytime),
    }
