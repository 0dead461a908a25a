"""Derive asthma attack labels from the daily questionnaire."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, struct

from sensorframe.functions.arithmetic import measured
from sensorframe.functions.flags import to_flag, to_boolean
from sensorframe.operators.cleaning import drop_missing
from sensorframe.schemas import DAY_KEY, INHALER_COLUMN, SYMPTOMS


def attack_flag(
    symptom_cols: Sequence[str] = SYMPTOMS,
    puffs_col: str = INHALER_COLUMN,
    min_puffs: float = 2,
    missing: bool = True,
) -> Column:
    """Return 1 if any symptom is reported or the relief inhaler was used at least ``min_puffs`` times.

    Unanswered symptom questions default to ``missing``. A missing inhaler count never sets the flag.
    """
    symptom_flags = [to_boolean(name, missing) for name in symptom_cols]
    return to_flag(reduce(or_, symptom_flags, measured(puffs_col) >= min_puffs))


def add_symptom_label(
    entries: DataFrame,
    symptom_cols: Sequence[str] = SYMPTOMS,
    puffs_col: str = INHALER_COLUMN,
    min_puffs: float = 2,
    missing: bool = True,
) -> DataFrame:
    """Add ``asthma_attack`` to every questionnaire entry."""
    return entries.withColumn(
        "asthma_attack", attack_flag(symptom_cols, puffs_col, min_puffs, missing)
    )


def get_max_label_per_day(labels: DataFrame) -> DataFrame:
    """Aggregate to one label per user and day, which is positive if any of that day's entries is positive."""
    return (
        drop_missing(labels, DAY_KEY)
        .groupBy(*DAY_KEY)
        .agg(F.max("asthma_attack").alias("asthma_attack"))
    )


def get_latest_per_day(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Return the latest row per user and day, ordered by ``order_cols``, which must not have ties."""
    value_struct = struct(*[name for name in df.columns if name not in DAY_KEY])
    latest_df = (
        drop_missing(df, DAY_KEY)
        .groupBy(*DAY_KEY)
        .agg(max_by(value_struct, struct(*order_cols)).alias("_row"))
    )
    return latest_df.select(*DAY_KEY, "_row.*")
