"""Ingest delivered ledger files."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from mulescope.jobs.outcome import JobResult
from mulescope.plans.scratch import materialize
from mulescope.sources import deliveries, ledger_store
from mulescope.sources.inputs import InputTables
from mulescope.sources.outputs import write_parquet
from mulescope.sources.store import Store

TRANSFERS = "transfers.parquet"
QUARANTINE = "quarantine.parquet"


def read_files(spark: SparkSession, input_dir: str, output_dir: str) -> JobResult:
    """Parse delivered files into typed transfers and quarantine invalid lines."""
    validated_lines = materialize(
        deliveries.validate_lines(InputTables(spark, input_dir).delivered_lines)
    )
    transfers = deliveries.get_accepted_transfers(validated_lines)
    write_parquet(transfers, f"{output_dir}/{TRANSFERS}")
    write_parquet(
        deliveries.rejected_lines(validated_lines), f"{output_dir}/{QUARANTINE}"
    )
    status_counts = (
        validated_lines.filter(F.col("status").isNotNull()).groupBy("status").count()
    )
    return JobResult(transfers, {"lines": dict(status_counts.collect())})


def append_files(spark: SparkSession, input_dir: str, output_dir: str) -> JobResult:
    """Append each delivered file exactly once to the ledger stored in the output directory."""
    inputs = InputTables(spark, input_dir)
    store = Store(spark, output_dir)
    changed = ingest_new_files(store, inputs)
    return JobResult(
        ledger_store.compute_daily_totals(store),
        {"version": store.version, "changed": changed},
    )


def ingest_new_files(store: Store, inputs: InputTables) -> bool:
    """Ingest files not yet loaded into the store and return whether there were any.

    A new store is initialized from the input ledger. Transfers, quarantined lines and the log of
    loaded files are committed atomically, so an interrupted load is safe to retry.
    """
    if not store.has(ledger_store.TRANSFERS):
        with store.transaction() as transaction:
            ledger_store.append_transfers(transaction, inputs.ledger)
    lines = ledger_store.get_unloaded_lines(store, inputs.delivered_lines)
    if lines is None:
        return False
    with store.transaction() as transaction:
        ledger_store.append_transfers(
            transaction, ledger_store.ingest_delivery(transaction, lines)
        )
    return True
