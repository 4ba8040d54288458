"""The stored ledger, partitioned by day, with quarantine tables and a log of loaded files."""

from pyspark.sql import DataFrame

from mulescope.functions.numbers import formulas_to_columns, zero_fill_sql
from mulescope.plans.scratch import materialize, materialize_counted
from mulescope.plans.sizes import is_broadcastable
from mulescope.plans.skew import lookup_join
from mulescope.schemas import LEDGER
from mulescope.sources import deliveries
from mulescope.sources.store import Store, Transaction

TRANSFERS = "ledger"
REJECTED_LINES = "rejected_lines"
REJECTED_TRANSFERS = "rejected_transfers"
LOADED_FILES = "loaded_files"

# Number of recent segments that triggers their compaction into one.
MAX_SEGMENTS = 16

_COMPACTED_SEGMENTS = "settled_ledger_segments"


def append_transfers(transaction: Transaction, transfers: DataFrame) -> None:
    """Append transfers to their daily partitions, keeping ``file_name`` if present.

    Late-arriving transfers add small files to old partitions, so recent segments are compacted once
    enough accumulate. Each row is rewritten at most once, and the initial load is never rewritten.
    """
    store = transaction.store
    compacted_count = store.note(_COMPACTED_SEGMENTS, 1)
    if len(store.segments(TRANSFERS)) >= compacted_count + MAX_SEGMENTS:
        _write_partitioned_by_day(
            transaction, transaction.take_back(TRANSFERS, compacted_count)
        )
        transaction.set_note(_COMPACTED_SEGMENTS, compacted_count + 1)
    source_expr = (
        "file_name" if "file_name" in transfers.columns else "string(NULL) AS file_name"
    )
    _write_partitioned_by_day(transaction, transfers.selectExpr(*LEDGER, source_expr))


def get_unloaded_lines(store: Store, lines: DataFrame) -> DataFrame | None:
    """Return the lines from files not yet loaded, or None if every file is already loaded."""
    if not store.has(LOADED_FILES):
        return lines
    incoming_files = lines.select("file_name").distinct()
    unloaded_files = incoming_files.join(
        store.read(LOADED_FILES), "file_name", "left_anti"
    )
    new_files, count = materialize_counted(unloaded_files)
    return lookup_join(lines, new_files, "file_name", "left_semi") if count else None


def ingest_delivery(transaction: Transaction, lines: DataFrame) -> DataFrame:
    """Record the files as loaded, quarantine rejected lines, and return the accepted transfers."""
    validated_df = materialize(deliveries.validate_lines(lines))
    audit = deliveries.audit_files(validated_df)
    rejected = deliveries.rejected_lines(validated_df)
    transaction.meanwhile(lambda: transaction.append(LOADED_FILES, audit))
    transaction.meanwhile(lambda: transaction.append(REJECTED_LINES, rejected))
    return deliveries.get_accepted_transfers(validated_df)


def compute_daily_totals(store: Store) -> DataFrame:
    """Return each ledger day's transfer count, count from delivered files, and total amount."""
    totals = {
        "transfers": "count(*)",
        "added_transfers": "count(file_name)",
        "total_amt": f"sum({zero_fill_sql('txn_amt')})",
    }
    return store.read(TRANSFERS).groupBy("txn_date").agg(*formulas_to_columns(totals))


def _write_partitioned_by_day(transaction: Transaction, rows: DataFrame) -> None:
    """Append rows partitioned by day, rebalancing to limit small files and split skewed days.

    Rebalancing would coalesce a small batch into one task, so it is repartitioned across the cores.
    """
    if is_broadcastable(rows):
        rows = rows.repartition(
            rows.sparkSession.sparkContext.defaultParallelism, "txn_date"
        )
    else:
        rows = rows.hint("rebalance", "txn_date")
    transaction.append(TRANSFERS, rows, ["txn_date"])
