"""Helpers for comparing results regardless of row order."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def run_duckdb_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Query the Parquet files in ``data_dir`` with DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    columns, rows = run_duckdb_sql(sql, data_dir)
    assert result.columns == columns
    assert_same_rows(result, rows)


def assert_same_rows(actual: DataFrame | list, expected: DataFrame | list) -> None:
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    assert len(actual) == len(expected)
    for row, expected_row in zip(actual, expected):
        diffs = [
            pair
            for pair in zip(row, expected_row, strict=True)
            if not _values_match(*pair)
        ]
        assert not diffs, f"{diffs} in {row}"


def _sorted_rows(rows: DataFrame | list) -> list[tuple]:
    """Sort rows by non-float values first, so floating-point error does not reorder them."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            "float" if isinstance(value, float) else repr(value) for value in row
        ]
        return exact_key, [
            math.inf if math.isnan(v) else v for v in row if isinstance(v, float)
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return type(a) is type(b) and a == b
