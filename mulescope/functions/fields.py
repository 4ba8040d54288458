"""Strict parsing of raw text into typed values, with no trimming or inference."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_CSV_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_CSV_RECORD_PATTERN = rf"\A(?:{_CSV_FIELD_PATTERN})(?:,(?:{_CSV_FIELD_PATTERN}))*+\z"


def parse_integer(text: Column, data_type: str = "int") -> Column:
    """Parse optionally signed ASCII digits. Return null if malformed or out of range."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal with optional sign and exponent. Return null if malformed or not finite."""
    value = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value)


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes. Return null if the quoting is malformed.

    ``from_csv`` is unsuitable: it needs one schema for all rows and silently repairs bad quoting.
    """
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD_PATTERN}),")
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_CSV_RECORD_PATTERN), quoted_fields
    )


def unquote(field: Column) -> Column:
    """Unquote and unescape a field from ``split_csv_line``. Return null if it is empty."""
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )
