"""Helpers for referencing, quoting and naming columns."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def to_column(value: ColumnOrName) -> Column:
    """Resolve a string to the top-level column with that exact name. Return a Column unchanged."""
    return col(quote_identifier(value)) if isinstance(value, str) else value


def alias_columns(columns: dict[str, Column]) -> list[Column]:
    """Alias each column in the mapping to its key."""
    return [value.alias(name) for name, value in columns.items()]


def unique_column_name(name: str, existing_names: Iterable[str]) -> str:
    """Prefix ``name`` until it is non-empty and has no case-insensitive collision with ``existing_names``."""
    reserved_names = {"", *(existing.lower() for existing in existing_names)}
    while name.lower() in reserved_names:
        name = f"further_{name}"
    return name
