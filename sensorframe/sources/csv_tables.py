"""Write CSV tables with headers that round-trip exactly, and read CSV produced by other tools.

Spark matches columns across files by position, and can split a file only if it has no multiline values. The reader
therefore first scans the raw lines to detect each part file's layout, then reads files with the same layout together.
"""

import csv
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_sort,
    col,
    collect_list,
    collect_set,
    count,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_replace,
    struct,
    trim,
    when,
)
from pyspark.sql.types import DataType, StructField, StructType

from sensorframe.functions.columns import to_column, unique_column_name
from sensorframe.functions.parsing import (
    clean_field,
    parse_boolean,
    parse_decimal,
    parse_integer,
)
from sensorframe.schemas import BOOLEAN, DATE, DOUBLE, INT, LONG, STRING, TIMESTAMP
from sensorframe.session import get_csv_compression
from sensorframe.sources import files

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_FAST_GZIP_OPTIONS = {"zlib.compress.level": "THREE"}
_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}"


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


class _CsvLayout(NamedTuple):
    names: list[str]
    has_line_breaks: bool
    paths: list[str]


def require_columns(
    actual_cols: Iterable[str], schema: StructType, source: str
) -> None:
    """Raise ``MissingColumnsError`` if the source is missing any column in ``schema``."""
    missing_cols = [name for name in schema.names if name not in set(actual_cols)]
    if missing_cols:
        raise MissingColumnsError(
            f"{source} lacks the required columns: {', '.join(missing_cols)}"
        )


def write_csv(rows: DataFrame, path: str, **options: str) -> None:
    """Overwrite the table at ``path``. Each task writes a part file with its own header, preserving row order."""
    rows.write.mode("overwrite").options(
        **_CSV_OPTIONS, **options, timestampNTZFormat=_TIMESTAMP_FORMAT
    ).csv(path)


def write_compressed_csv(rows: DataFrame, path: str) -> None:
    """Overwrite the table at ``path`` using the session's CSV compression codec (gzip by default)."""
    write_csv(
        rows,
        path,
        compression=get_csv_compression(rows.sparkSession),
        **_FAST_GZIP_OPTIONS,
    )


def write_and_reload_csv(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` and return the reloaded DataFrame."""
    write_csv(rows, path)
    return read_csv(rows.sparkSession, path, rows.schema)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a CSV file or a directory of part files into typed columns. Values that cannot be cast raise an error.

    If ``schema`` is given, its columns are required and any others are read as strings. Otherwise, types are inferred
    in an extra pass; time-of-day values remain strings. In non-string columns, ``NA`` and ``null`` are read as null.
    """
    raw_df = read_csv_as_strings(spark, path, schema.names if schema else ()).drop(
        "_split"
    )
    schema = schema or _infer_schema(raw_df)
    require_columns(raw_df.columns, schema, path)
    return raw_df.withColumns(
        {field.name: _typed(to_column(field.name), field.dataType) for field in schema}
    )


def read_csv_as_strings(
    spark: SparkSession, path: str, expected_cols: Iterable[str] = ()
) -> DataFrame:
    """Read all columns as strings, matched by name, and add ``_split``: each row's file path and split offset.

    Part files may differ in columns, column order, quoting, line endings and byte order marks. If ``expected_cols``
    is given, a header that contains none of them raises ``MissingColumnsError``.
    """
    expected_cols, dfs = list(expected_cols), []
    for layout in _discover_layouts(spark, path):
        if expected_cols and not set(expected_cols) & set(layout.names):
            raise MissingColumnsError(
                f"The header of {layout.paths[0]} names none of: {', '.join(expected_cols)}"
            )
        dfs.append(_read_layout(spark, layout))
    if not dfs:
        return _read_layout(spark, _CsvLayout(expected_cols, False, [path]))
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _discover_layouts(spark: SparkSession, path: str) -> Iterator[_CsvLayout]:
    lines_df = spark.read.text(path, recursiveFileLookup=True).filter(
        trim("value") != ""
    )
    lines_df = lines_df.select(
        "_metadata.file_path", "_metadata.file_block_start", "value"
    )
    lines_df = lines_df.withColumn("row", monotonically_increasing_id())
    # An odd number of quotes on a line indicates a multiline value.
    has_unbalanced_quotes = col("value").contains('"') & (
        regexp_count("value", lit('"')) % 2 == 1
    )
    files_df = lines_df.groupBy("file_path").agg(
        F.min(struct("file_block_start", "row", "value"))["value"].alias("header"),
        array_contains(collect_set(has_unbalanced_quotes), True).alias(
            "has_line_breaks"
        ),
    )
    layouts_df = files_df.groupBy("header", "has_line_breaks").agg(
        array_sort(collect_list("file_path")).alias("paths")
    )
    for header, has_line_breaks, paths in sorted(
        layouts_df.collect(), key=lambda layout: layout.paths[0]
    ):
        names: list[str] = []
        for name in next(
            csv.reader(
                [header.removeprefix("\N{BYTE ORDER MARK}")], skipinitialspace=True
            )
        ):
            names.append(unique_column_name(name.strip(" "), names))
        yield _CsvLayout(names, has_line_breaks, [unquote(uri) for uri in paths])


def _read_layout(spark: SparkSession, layout: _CsvLayout) -> DataFrame:
    # Use a null sentinel that never occurs in the data to distinguish quoted empty strings from empty fields.
    reader = spark.read.options(**_CSV_OPTIONS, nullValue="\0")
    if layout.has_line_breaks:
        # With any other separator the parser would rewrite the line breaks inside values.
        reader = reader.options(multiLine=True, lineSep="\n")
    schema = StructType([StructField(name, STRING) for name in layout.names])
    df = reader.csv([files.escape_glob(path) for path in layout.paths], schema)
    df = df.withColumn(
        "_split", struct("_metadata.file_path", "_metadata.file_block_start")
    )
    if not layout.has_line_breaks:
        return df
    last_col = to_column(layout.names[-1])
    return df.withColumn(
        layout.names[-1], when(last_col != "\r", regexp_replace(last_col, r"\r\z", ""))
    )


def _typed(column: Column, data_type: DataType) -> Column:
    if data_type == STRING:
        return column
    return (
        when(lit(data_type == DOUBLE) & (column == "NaN"), column)
        .otherwise(clean_field(column))
        .cast(data_type)
    )


def _infer_schema(raw_df: DataFrame) -> StructType:
    """Infer each column's type as the first candidate that parses all of its non-null values."""

    def build_candidate_casts(column: Column) -> dict[DataType, Column]:
        return {
            INT: parse_integer(column, "int"),
            LONG: parse_integer(column),
            DOUBLE: parse_decimal(column),
            BOOLEAN: parse_boolean(column),
            DATE: when(column.rlike(_ISO_DATE_PATTERN + r"\z"), column.try_cast(DATE)),
            TIMESTAMP: when(
                column.rlike(_ISO_DATE_PATTERN), column.try_cast(TIMESTAMP)
            ),
        }

    def infer_type(column: Column) -> Column:
        type_expr = when(count(column) == 0, STRING.simpleString())
        for data_type, parsed in build_candidate_casts(column).items():
            type_expr = type_expr.when(
                count(parsed) == count(column), data_type.simpleString()
            )
        return type_expr.otherwise(STRING.simpleString())

    ddl_types = (
        raw_df.select(
            [infer_type(clean_field(to_column(name))) for name in raw_df.columns]
        ).first()
        or ()
    )
    return StructType(
        [
            StructField(n, DataType.fromDDL(ddl))
            for n, ddl in zip(raw_df.columns, ddl_types, strict=True)
        ]
    )
