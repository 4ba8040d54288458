"""Queries that load and validate the ledger and account lists, and derive transfer legs."""

from pyspark.sql import DataFrame, SparkSession

from mulescope.jobs import loading
from mulescope.operators import cohorts, legs, quality
from mulescope.queries.running import create_temp_store, run_job_in_temp_dir
from mulescope.sources import deliveries, ledger_store
from mulescope.sources.inputs import InputTables

_LEG_COLUMNS = (
    "side",
    "counterparty",
    "txn_amt",
    "txn_date",
    "txn_hour",
    "channel_type",
    "is_night",
    "is_other_bank",
    "is_unk",
    "is_late",
)


def read_ledger_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivered files into typed transfers, quarantining malformed lines."""
    return run_job_in_temp_dir(loading.read_files, spark, data_dir)


def ledger_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and rejected lines per delivered file, for reconciliation with the sender."""
    return deliveries.audit_files(
        deliveries.validate_lines(InputTables(spark, data_dir).delivered_lines)
    )


def rejected_ledger_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return malformed lines with their rejection reason, so the sender can correct them."""
    validated_lines = deliveries.validate_lines(
        InputTables(spark, data_dir).delivered_lines
    )
    return deliveries.rejected_lines(validated_lines)


def append_ledger_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the files twice to simulate redelivery and return the stored ledger's daily totals."""
    inputs = InputTables(spark, data_dir)
    store = create_temp_store(spark)
    loading.ingest_new_files(store, inputs)
    loading.ingest_new_files(store, inputs)
    return ledger_store.compute_daily_totals(store)


def ledger_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transfers that fail each of the ten data quality checks."""
    return quality.build_quality_report(InputTables(spark, data_dir).ledger)


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the sizes of the ledger, both account lists and the resulting training set."""
    inputs = InputTables(spark, data_dir)
    return quality.summarize_dataset(inputs.ledger, inputs.alerts, inputs.predict)


def alert_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alerted account's cutoff date, taken from its last alert record."""
    return cohorts.get_alert_cutoffs(InputTables(spark, data_dir).alerts).drop("row_no")


def list_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which cohort accounts will be missing from a one-class submission, and why."""
    inputs = InputTables(spark, data_dir)
    return cohorts.compute_list_coverage(inputs.ledger, inputs.alerts, inputs.predict)


def account_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every account's legs with flag columns; the last-week flag is computed per side."""
    keyed_legs = legs.key_legs_by_account(InputTables(spark, data_dir).ledger)
    return legs.add_time_flags(keyed_legs, within="side").selectExpr(
        "account", *_LEG_COLUMNS
    )


def cohort_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort account's legs with flag columns.

    The alert cohort includes only legs strictly before each account's cutoff date.
    """
    inputs = InputTables(spark, data_dir)
    members = cohorts.union_cohorts(inputs.alerts, inputs.predict)
    flagged_legs = legs.add_time_flags(
        cohorts.get_member_legs(inputs.ledger, members).divided(), "cohort"
    )
    return flagged_legs.selectExpr("cohort", "account AS acct", *_LEG_COLUMNS)
