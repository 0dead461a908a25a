"""Projection, missing values, ordering and union."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, struct

from sensorframe.functions.arithmetic import measured
from sensorframe.functions.columns import to_column, alias_columns, quote_identifier
from sensorframe.schemas import CHANNELS, CONTEXT_COLUMNS, FEATURE_KEY


def get_float_columns(rows: DataFrame) -> list[str]:
    """Return the names of the float and double columns, which can hold NaN."""
    return [name for name, dtype in rows.dtypes if dtype in ("double", "float")]


def nan_to_null(rows: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns."""
    return rows.withColumns({name: measured(name) for name in get_float_columns(rows)})


def drop_missing(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the rows in which any of ``columns`` is null or NaN."""
    return rows.dropna(subset=[quote_identifier(name) for name in columns])


def fill_missing(
    rows: DataFrame, value: float = 0, columns: Sequence[str] | None = None
) -> DataFrame:
    """Fill null and NaN in the given numeric columns (all by default). String and boolean columns are unchanged."""
    return rows.fillna(
        value,
        subset=(
            None if columns is None else [quote_identifier(name) for name in columns]
        ),
    )


def select_model_columns(
    features: DataFrame,
    channels: Sequence[str] = CHANNELS,
    context: Sequence[str] = CONTEXT_COLUMNS,
    target: str = "event_attack_window",
    keep: Sequence[str] = FEATURE_KEY,
) -> DataFrame:
    """Select the key, sensor channel, context and target columns from a feature table."""
    return features.select(*keep, *channels, *context, target)


def sort_by_key_and_time(
    rows: DataFrame, key: str = "user_key", moment: str = "datetime"
) -> DataFrame:
    """Sort by key and timestamp, nulls last. Intended for exports: no operator requires sorted input."""
    return rows.orderBy(
        to_column(key).asc_nulls_last(), to_column(moment).asc_nulls_last()
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source_column(
    source_col: str, tables: Mapping[object, DataFrame]
) -> DataFrame:
    """Union DataFrames, recording each one's key in ``tables`` in a leading ``source_col`` column."""
    return union_by_name(
        *[df.select(lit(key).alias(source_col), "*") for key, df in tables.items()]
    )


def add_columns_with_pushdown_barrier(
    rows: DataFrame, columns: dict[str, Column]
) -> DataFrame:
    """Add expensive columns without letting downstream filters re-evaluate them.

    Predicate pushdown through a projection duplicates every expression that the filter references. Filters on a
    generator's output cannot be pushed down, so emitting the columns from one evaluates them only once per row.
    """
    return rows.select("*", inline(array(struct(*alias_columns(columns)))))
