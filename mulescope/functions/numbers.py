"""Numeric expressions with explicit handling of null, NaN and division by zero."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_as_null(column: str) -> Column:
    """Replace NaN with null so that aggregates skip it."""
    return F.expr(f"nanvl(`{column}`, double(NULL))")


def missing_as_zero(column: str) -> Column:
    """Cast the column to double, replacing null and NaN with 0."""
    return F.expr(zero_fill_sql(column))


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either value is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def formulas_to_columns(formulas: Mapping[str, str]) -> list[Column]:
    """Convert a mapping of names to SQL expressions into aliased columns."""
    return [F.expr(f"{formula} AS `{name}`") for name, formula in formulas.items()]


def double_literal(value: float) -> str:
    """Build an exact SQL literal for a double, including infinity and NaN."""
    return f"double('{float(value)!r}')"


def zero_fill_sql(column: str) -> str:
    """Build SQL that casts the column to double and replaces null and NaN with 0."""
    return f"coalesce(nanvl(double(`{column}`), 0D), 0D)"


def record(formulas: Mapping[str, str]) -> str:
    """Build SQL for a struct from a mapping of field names to SQL expressions."""
    fields = [f"{formula} AS `{name}`" for name, formula in formulas.items()]
    return f"struct({', '.join(fields)})"


def struct_array_sql(rows: Iterable[Mapping[str, str]]) -> str:
    """Build SQL for an array with one struct per mapping, for use with ``inline``."""
    return f"array({', '.join(map(record, rows))})"
