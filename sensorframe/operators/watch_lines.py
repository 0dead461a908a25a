"""Parse and profile the raw watch export lines loaded by ``sources.shards``."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_position,
    arrays_overlap,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    split,
    struct,
    when,
)
from pyspark.sql.types import StructType

from sensorframe.functions.clock import is_valid_clock_time, timestamp_from_offset
from sensorframe.functions.columns import unique_column_name, alias_columns
from sensorframe.functions.parsing import (
    clean_field,
    parse_boolean,
    parse_decimal,
    parse_integer,
)
from sensorframe.operators.cleaning import add_columns_with_pushdown_barrier
from sensorframe.schemas import COMBINED_READINGS, MEASURES, READINGS
from sensorframe.sources.csv_tables import require_columns


def _split_fields(lines_df: DataFrame) -> DataFrame:
    return add_columns_with_pushdown_barrier(lines_df, {"fields": split("line", ",")})


def _get_field(name: str) -> Column:
    return clean_field(get("fields", (array_position("header", name) - 1).cast("int")))


def collect_header_names(lines_df: DataFrame) -> set[str]:
    """Collect the distinct header names of all files. A first line with no ``READINGS`` column is ignored as data."""
    headers_df = lines_df.filter(col("line").isNull() | (col("place.row") == 0))
    names_df = headers_df.filter(arrays_overlap("header", lit(READINGS.names))).select(
        explode("header")
    )
    return {row[0] for row in names_df.distinct().collect()}


def validate_required_columns(header_names: Iterable[str]) -> None:
    """Raise an error if ``header_names`` is missing a column required for resampling."""
    required_schema = StructType(
        [READINGS[name] for name in ("user_key", "date", "time", "hr")]
    )
    require_columns(header_names, required_schema, "Every watch export")


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line into typed ``READINGS`` columns and add a rejection ``reason``, which is null for valid lines.

    The reason is ``extra_fields`` or the name of the first column with a malformed value. Missing values are allowed.
    """
    raw_df = _split_fields(lines_df.filter(col("line").isNotNull())).withColumns(
        {f"_{name}": _get_field(name) for name in READINGS.names}
    )
    typed_df = raw_df.withColumns(
        {
            "user_key": parse_integer(col("_user_key"), "bigint"),
            "date": parse_integer(col("_date"), "int"),
            "time": when(is_valid_clock_time("_time"), col("_time")),
            **{name: parse_decimal(col(f"_{name}")) for name in MEASURES},
        }
    )
    reason = when(size("fields") > size("header"), "extra_fields")
    for name in READINGS.names:
        reason = reason.when(col(f"_{name}").isNotNull() & col(name).isNull(), name)
    return add_columns_with_pushdown_barrier(typed_df, {"reason": reason}).drop(
        *[f"_{name}" for name in READINGS.names]
    )


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the raw malformed lines with their source file and rejection reason."""
    return parsed_df.filter(col("reason").isNotNull()).select(
        "file_id", "file_name", "line", "reason"
    )


def get_valid_readings(
    parsed_df: DataFrame, extra_columns: dict[str, Column] | None = None
) -> DataFrame:
    """Return the valid lines as timestamped readings, followed by any columns from ``extra_column_exprs``."""
    timestamp = timestamp_from_offset("date", "time").alias("datetime")
    return parsed_df.filter(col("reason").isNull()).select(
        "file_id", *READINGS.names, timestamp, *alias_columns(extra_columns or {})
    )


def extra_column_exprs(header_names: Iterable[str]) -> dict[str, Column]:
    """Build a string column expression for each header name that is not in the ``READINGS`` schema."""
    columns: dict[str, Column] = {}
    for name in sorted(set(header_names) - set(READINGS.names)):
        columns[unique_column_name(name, [*COMBINED_READINGS.names, *columns])] = (
            _get_field(name)
        )
    return columns


def profile_file_columns(lines_df: DataFrame) -> DataFrame:
    """Return one row per file and column with the file's ``n_rows`` and the column's ``n_values`` and narrowest type.

    Lines with more fields than their header are excluded because their values cannot be mapped to columns.
    """
    checked_df = _split_fields(lines_df).withColumn(
        "_fits", col("line").isNotNull() & (size("fields") <= size("header"))
    )
    exploded_df = checked_df.select(
        "file_id",
        "fields",
        "_fits",
        posexplode("header").alias("_index", "column_name"),
    )
    values_df = exploded_df.withColumn(
        "_value", when(col("_fits"), clean_field(get("fields", "_index")))
    )
    value = col("_value")
    n_values = count("_value")
    inferred_type = (
        when(n_values == 0, "empty")
        .when(count(parse_integer(value)) == n_values, "bigint")
        .when(count(parse_decimal(value)) == n_values, "double")
        .when(count(parse_boolean(value)) == n_values, "boolean")
        .otherwise("string")
    )
    return values_df.groupBy(
        "file_id", (col("_index") + 1).alias("position"), "column_name"
    ).agg(
        inferred_type.alias("inferred_type"),
        n_values.alias("n_values"),
        count_if("_fits").alias("n_rows"),
    )


def aggregate_column_profiles(profiles_df: DataFrame) -> DataFrame:
    """Aggregate ``profile_file_columns`` output by column name. If a file lacks a column, its rows count as missing."""
    n_rows = profiles_df.filter(col("position") == 1).agg(F.sum("n_rows")).scalar()
    totals_df = profiles_df.groupBy("column_name").agg(
        count("*").alias("n_files"), F.sum("n_values").alias("_values")
    )
    n_missing = n_rows - col("_values")
    return totals_df.select(
        "column_name", "n_files", n_rows.alias("n_rows"), n_missing.alias("n_missing")
    )


def file_heads(lines_df: DataFrame, n: int = 5) -> DataFrame:
    """Return one row per file with its header as ``columns`` and its first ``n`` raw data lines as ``first_rows``."""
    is_data_row = col("line").isNotNull() & (size("fields") <= size("header"))
    rows_df = (
        _split_fields(lines_df)
        .withColumn("line", when(is_data_row, col("line")))
        .drop("fields")
    )
    rank = row_number().over(
        Window.partitionBy("file_id").orderBy(col("line").isNull(), "place")
    )
    first_rows_df = rows_df.withColumn("_rank", rank).filter(col("_rank") <= n)
    return first_rows_df.groupBy(
        "file_id", "file_name", col("header").alias("columns")
    ).agg(
        array_compact(sort_array(collect_list(struct("_rank", "line")))["line"]).alias(
            "first_rows"
        )
    )
