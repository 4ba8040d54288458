"""Read and write CSV tables, resolving columns by header name and preserving IDs and numbers."""

import csv
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mulescope import files
from mulescope.functions.fields import (
    parse_decimal,
    parse_integer,
    split_csv_line,
    unquote,
)
from mulescope.plans.ordering import row_numbers

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads both an empty field and "" as null unless nullValue is set to another string.
_NULL_SENTINEL = "\x00null\x00"
# Using a Unicode noncharacter as the separator makes Spark read each line as a single field.
_NO_SEPARATOR = chr(0xFDD0)


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a directory of CSV files with headers, replacing any previous output at ``path``."""
    with files.replacing(df.sparkSession, path) as staging_path:
        df.write.options(**_CSV_OPTIONS).partitionBy(*partition_by).csv(staging_path)


def read_written_csv(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read ``write_csv`` output. Non-partition ``columns`` must be listed in written order."""
    schema = ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())
    reader = _csv_reader(spark).options(multiLine=True, lineSep="\n", mode="FAILFAST")
    return reader.schema(schema).csv(path).select(*columns)


def read_csv_text(
    spark: SparkSession, path: str, numbered: bool = False, keep_empty: bool = False
) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header, as string columns.

    Each record must be a single line, which keeps large files splittable. A line with malformed
    quoting or a different field count from the header fails the job, whichever columns are used.
    Blank lines are skipped. Empty fields are null, as is ``""`` unless ``keep_empty`` is set.
    With ``numbered``, a ``row_no`` column is added if missing, ordered by file name and then line.
    """
    if not files.exists(spark, path):
        raise FileNotFoundError(path)
    # Spark's parser would repair malformed lines, so use it only to validate and skip the headers.
    lines = _csv_reader(spark).options(sep=_NO_SEPARATOR, quote="").csv(path)
    header = "".join(lines.columns)
    names = next(csv.reader([header]))
    lines = lines.withColumnRenamed(header, "line")
    if not names:
        return lines
    if numbered and "row_no" not in names:
        lines = _with_row_numbers(lines)

    error_prefix = F.lit(
        f"a line of {path} has broken quoting or not {len(names)} fields: "
    )
    error = F.raise_error(F.concat(error_prefix, F.left("line", F.lit(200))))
    # explode ensures each line is split only once; validating in a filter survives column pruning.
    records = lines.select(
        "*", F.explode(F.array(split_csv_line(F.col("line")))).alias("fields")
    )
    valid_df = records.filter(
        F.when(F.array_size("fields") == len(names), True).otherwise(error)
    )

    def parse_field(position: int) -> Column:
        field = F.get("fields", position)
        return (
            F.when(field == '""', "").otherwise(unquote(field))
            if keep_empty
            else unquote(field)
        )

    columns = [parse_field(position).alias(name) for position, name in enumerate(names)]
    return valid_df.select(*columns, *lines.columns[1:])


def apply_schema(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select columns by name and cast them to their declared types.

    A missing column raises immediately. When parsing strings, a malformed integer fails the job
    that reads it, while a malformed decimal becomes null.
    """
    dtypes = dict(df.dtypes)
    missing = [name for name in columns if name not in dtypes]
    if missing:
        raise ValueError(f"missing columns {missing}; found {list(dtypes)}")
    if all(dtypes[name] == dtype for name, dtype in columns.items()):
        return df.selectExpr(*columns)
    return df.select(
        *[_cast_column(name, dtypes[name], dtype) for name, dtype in columns.items()]
    )


def _with_row_numbers(df: DataFrame) -> DataFrame:
    sort_keys = {
        "_file": F.col("_metadata.file_path"),
        "_block": F.col("_metadata.file_block_start"),
        "_line": F.monotonically_increasing_id(),
    }
    return row_numbers(df.withColumns(sort_keys), list(sort_keys), "row_no").drop(
        *sort_keys
    )


def _csv_reader(spark: SparkSession):
    return spark.read.options(
        enforceSchema=False, nullValue=_NULL_SENTINEL, **_CSV_OPTIONS
    )


def _cast_column(name: str, source_type: str, target_type: str) -> Column:
    column = F.col(name)
    if source_type != "string" or target_type == "string":
        return column.cast(target_type).alias(name)
    if target_type == "double":
        return parse_decimal(column).alias(name)
    error = F.raise_error(F.concat(F.lit(f"{name} is not an integer: "), column))
    return F.when(
        column != "", F.coalesce(parse_integer(column, target_type), error)
    ).alias(name)
