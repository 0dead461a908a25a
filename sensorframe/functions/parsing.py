"""Strict parsers for CSV fields. Invalid input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import trim, when

# Strings that represent a missing value in study exports.
NULL_VALUES = ("", "NA", "NaN", "null")

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def clean_field(field: Column) -> Column:
    """Trim surrounding spaces and convert any of ``NULL_VALUES`` to null."""
    text = trim(field)
    return when(~text.isin(*NULL_VALUES), text)


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse optionally signed ASCII digits as the integer type ``data_type``. Return null on overflow."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal with an optional exponent. A plain cast would also accept ``inf``, ``1d`` or ``0x1p3``."""
    value = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value)


def parse_boolean(text: Column) -> Column:
    """Parse ``true`` or ``false``, ignoring case."""
    return when(text.rlike(r"\A(?i:true|false)\z"), text.try_cast("boolean"))
