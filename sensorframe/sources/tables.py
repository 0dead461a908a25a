"""Read a study's raw tables and enforce their declared schemas."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from sensorframe.functions.columns import to_column, quote_identifier
from sensorframe.functions.parsing import (
    NULL_VALUES,
    clean_field,
    parse_boolean,
    parse_decimal,
    parse_integer,
)
from sensorframe.operators.skew import running_sums
from sensorframe.schemas import (
    BOOLEAN,
    DOUBLE,
    INT,
    LONG,
    STRING,
    TIMESTAMP,
    build_schema,
)
from sensorframe.sources import files
from sensorframe.sources.csv_tables import require_columns, read_csv_as_strings
from sensorframe.sources.scratch import materialize

# These columns only hold a row's position in an export, so they can be generated when a CSV file omits them.
_ROW_ID_COLUMNS = ("env_id", "entry_id")
_ARRIVAL_TIME_SCHEMA = build_schema(synced_at=TIMESTAMP, submitted_at=TIMESTAMP)


def resolve_table_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return the table's path in ``folder``, preferring ``<name>.parquet`` over ``<name>.csv``."""
    for path in (f"{folder}/{name}.parquet", f"{folder}/{name}.csv"):
        if files.exists(spark, path):
            return path
    raise FileNotFoundError(f"{folder} holds neither {name}.parquet nor {name}.csv")


def table_exists(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether the table exists in ``folder`` as Parquet or CSV."""
    return any(
        files.exists(spark, f"{folder}/{name}.{extension}")
        for extension in ("parquet", "csv")
    )


def read_table(
    spark: SparkSession, folder: str, name: str, schema: StructType
) -> DataFrame:
    """Read a table from ``folder``. Columns in ``schema`` are required and cast; extra columns pass through."""
    path = resolve_table_path(spark, folder, name)
    if path.endswith(".csv"):
        return read_external_csv(spark, path, schema)
    return enforce_schema(spark.read.parquet(path), schema, path)


def enforce_schema(df: DataFrame, schema: StructType, source: str) -> DataFrame:
    """Cast columns to their declared types, raising an error if any are missing from ``df``."""
    require_columns(df.columns, schema, source)
    mismatched_fields = [
        field for field in schema if df.schema[field.name].dataType != field.dataType
    ]
    return df.withColumns(
        {
            field.name: to_column(field.name).cast(field.dataType)
            for field in mismatched_fields
        }
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from driver-side rows that can be read without a Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer prunes from any query plan."""
    nulls = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {quote_identifier(field.name)}"
        for field in schema
    ]
    return spark.range(1).selectExpr(*nulls).limit(0)


def read_external_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an externally exported CSV file, or a folder of part files whose layouts may differ.

    Missing-value markers become null in every column, as do values that cannot be cast to their declared type.
    Other strings are unchanged. If the table's row ID column is missing, IDs are generated in file and line order.
    """
    raw_df = read_csv_as_strings(spark, path, schema.names)
    missing_id_columns = [
        name
        for name in _ROW_ID_COLUMNS
        if name in schema.names and name not in raw_df.columns
    ]
    require_columns(raw_df.columns + missing_id_columns, schema, path)
    dtypes = {field.name: field.dataType for field in (*_ARRIVAL_TIME_SCHEMA, *schema)}
    columns = raw_df.drop("_split").columns
    df = raw_df.withColumns(
        {
            name: _cast_from_string(to_column(name), dtypes.get(name, STRING))
            for name in columns
        }
    )
    for name in missing_id_columns:
        indexed_df = materialize(
            df.withColumn("_row", monotonically_increasing_id()), "export"
        )
        df = running_sums(indexed_df, [], "_split", ["_row"], {name: lit(1)}).drop(
            "_row", f"{name}_total"
        )
    return df.drop("_split")


def _cast_from_string(column: Column, dtype: DataType) -> Column:
    if dtype == STRING:
        return when(~column.isin(*NULL_VALUES), column)
    cleaned = clean_field(column)
    if dtype == DOUBLE:
        return parse_decimal(cleaned)
    if dtype == BOOLEAN:
        return coalesce(parse_boolean(cleaned), parse_decimal(cleaned) != 0)
    if dtype in (INT, LONG):
        # Exporters write integers as floats (e.g. 12.0) when the column contains a missing value.
        return parse_integer(
            regexp_replace(cleaned, r"\.0+\z", ""), dtype.simpleString()
        )
    return cleaned.try_cast(dtype)
