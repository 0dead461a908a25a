"""Helpers for document tables, which have an integer ``doc_id`` and a ``text``. Both may be null or non-unique."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, struct, xxhash64

from sensorframe.functions.columns import to_column
from sensorframe.llm.bloom import build_bloom_filter
from sensorframe.llm.runtime import stored


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def text_hash() -> Column:
    """Return a hash of the text, used to distinguish rows with a duplicate or null ``doc_id``."""
    return xxhash64(text_or_empty())


def select_text_columns(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Select only ``doc_id``, a non-null ``text`` and ``extra_columns``, so other column names cannot collide."""
    extras = [column.alias(name) for name, column in extra_columns.items()]
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().alias("text"),
        *extras
    )


def row_to_struct(df: DataFrame) -> Column:
    """Wrap all columns in a single struct to avoid name collisions."""
    return struct(*map(to_column, df.columns))


def expand_struct(
    df: DataFrame, struct_col: str, extra_columns: dict[str, Column]
) -> DataFrame:
    """Select the fields of ``struct_col`` followed by ``extra_columns``, which replace fields of the same name."""
    fields = [
        field
        for field in df.schema[struct_col].dataType.names
        if field.lower() not in extra_columns
    ]
    field_columns = [col(struct_col)[field].alias(field) for field in fields]
    return df.select(
        *field_columns,
        *[column.alias(field) for field, column in extra_columns.items()]
    )


def apply_dedup_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` for each (``doc_id``, ``text_key``) marked as ``kept``.

    ``decisions`` must cover every row. Most rows are neither dropped nor duplicated, and these bypass the shuffle.
    """
    keys = decisions.groupBy(struct("doc_id", "text_key").alias("key"))
    keys = keys.agg(bool_or("kept").alias("kept"), count("*").alias("n_rows"))
    affected_keys = stored(keys.filter("n_rows > 1 OR NOT kept"), "affected")
    maybe_affected = build_bloom_filter(affected_keys, "key")(col("key"))

    key = struct(
        col("doc_id").cast("long").alias("doc_id"), text_hash().alias("text_key")
    )
    keyed_docs = docs.select(key.alias("key"), row_to_struct(docs).alias("row"))
    tiebreakers = [
        col("row")[name].cast("string").asc_nulls_last()
        for name in docs.columns
        if name != "text"
    ]
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(*tiebreakers))
    deduplicated = (
        keyed_docs.filter(maybe_affected)
        .withColumn("copy", row_number)
        .filter("copy = 1")
    )
    survivors = deduplicated.join(affected_keys.filter("NOT kept"), "key", "left_anti")
    return (
        keyed_docs.filter(~maybe_affected)
        .select("row.*")
        .union(survivors.select("row.*"))
    )
