"""Parse and validate delivered ledger files, which may differ in column layout or be malformed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mulescope.functions.fields import (
    parse_decimal,
    parse_integer,
    split_csv_line,
    unquote,
)
from mulescope.functions.numbers import formulas_to_columns
from mulescope.plans.scratch import materialize, materialize_unless_small
from mulescope.plans.sizes import repartition_across_cores
from mulescope.plans.skew import lookup_join
from mulescope.schemas import LEDGER

ACCEPTED = "accepted"
EMPTY = "empty"
REJECTION_REASONS = ("header", "shape", "day")

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a directory's files as rows of ``file_name``, ``line_no`` (1-based) and ``line_text``.

    Large files are split into blocks across tasks. A first scan counts the lines in each block, so
    the second can assign line numbers from per-block offsets without sorting the lines.
    """
    lines = spark.read.text(folder).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("id"),
        F.col("value").alias("line_text"),
    )
    blocks = lines.groupBy("file_name", "block").agg(
        *formulas_to_columns({"n": "count(*)", "last": "max(id)"})
    )
    offset_expr = "sum(n) OVER (PARTITION BY file_name ORDER BY block) - last AS shift"
    offsets = materialize(blocks.selectExpr("file_name", "block", offset_expr))
    joined_df = lines.join(offsets, ["file_name", "block"])
    return joined_df.selectExpr("file_name", "id + shift AS line_no", "line_text")


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each line using its file's header, adding the ledger columns and a ``status``.

    The status is null for the header, otherwise 'empty', 'accepted' or the first rejection reason:
    'header' (a ledger column is missing or duplicated), 'shape' (malformed quoting or a different
    field count from the header) or 'day' (neither empty nor a 32-bit integer). Only rejected lines
    retain their raw text.
    """
    layouts = materialize_unless_small(_parse_headers(lines))
    joined_df = lookup_join(repartition_across_cores(lines), layouts, "file_name")
    records = joined_df.withColumn("fields", split_csv_line(F.col("line_text")))
    raw_cols = {
        name: unquote(F.get("fields", F.col("places")[i]))
        for i, name in enumerate(LEDGER)
    }
    day = parse_integer(F.col("txn_date"))
    status = (
        F.when(F.col("line_no") == F.col("header_line_no"), None)
        .when(F.col("line_text") == "", EMPTY)
        .when(F.col("places").isNull(), "header")
        .when(~F.array_size("fields").eqNullSafe(F.col("width")), "shape")
        .when(F.col("txn_date").isNotNull() & day.isNull(), "day")
        .otherwise(ACCEPTED)
    )
    typed_cols = {
        "status": status,
        "txn_date": day,
        "txn_amt": parse_decimal(F.col("txn_amt")),
    }
    validated_df = records.withColumns(raw_cols).withColumns(typed_cols)
    rejected_text = F.when(
        F.col("status").isin(*REJECTION_REASONS), F.col("line_text")
    ).alias("line_text")
    return validated_df.select("file_name", "line_no", rejected_text, "status", *LEDGER)


def get_accepted_transfers(validated_df: DataFrame) -> DataFrame:
    """Return the accepted transfers with their source file name and line number."""
    return validated_df.filter(F.col("status") == ACCEPTED).select(
        "file_name", "line_no", *LEDGER
    )


def rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines to quarantine, each with its rejection reason."""
    return validated_df.filter(F.col("status").isin(*REJECTION_REASONS)).select(
        "file_name", "line_no", "line_text", F.col("status").alias("reason")
    )


def audit_files(validated_df: DataFrame) -> DataFrame:
    """Count each file's lines by status and sum its accepted amounts as a control total."""
    metrics = {
        "data_lines": "count(status)",
        "empty_lines": f"count_if(status = '{EMPTY}')",
        **{
            f"rejected_{reason}": f"count_if(status = '{reason}')"
            for reason in REJECTION_REASONS
        },
        "accepted": f"count_if(status = '{ACCEPTED}')",
        "missing_amounts": f"count_if(status = '{ACCEPTED}' AND txn_amt IS NULL)",
        "total_amt": f"coalesce(sum(if(status = '{ACCEPTED}', txn_amt, NULL)), 0D)",
    }
    return validated_df.groupBy("file_name").agg(*formulas_to_columns(metrics))


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return each file's header line number, field count and ledger column positions.

    The positions are null unless every ledger column appears exactly once.
    """
    headers = lines.groupBy("file_name").agg(
        F.min("line_no").alias("header_line_no"),
        F.min_by("line_text", "line_no").alias("header"),
    )
    header = F.regexp_replace("header", rf"\A{_BYTE_ORDER_MARK}", "")
    required = F.lit(list(LEDGER))

    def appears_once(column: Column) -> Column:
        return F.array_size(F.filter("names", lambda name: name == column)) == 1

    positions = F.transform(
        required, lambda col: F.array_position("names", col).cast("int") - 1
    )
    return headers.withColumn(
        "names", F.transform(split_csv_line(header), unquote)
    ).select(
        "file_name",
        "header_line_no",
        F.array_size("names").alias("width"),
        F.when(F.forall(required, appears_once), positions).alias("places"),
    )
