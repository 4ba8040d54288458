"""Incrementally refresh stored profile tables and backfill historical snapshots."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mulescope.jobs.outcome import JobResult
from mulescope.operators import directional, pooled
from mulescope.operators.cohorts import (
    union_cohorts,
    get_member_legs,
    get_snapshot_members,
)
from mulescope.operators.incremental import upsert_legs
from mulescope.operators.legs import salted_legs
from mulescope.operators.tallies import ProfileSpec
from mulescope.plans.skew import SaltedRows
from mulescope.sources import ledger_store
from mulescope.sources.inputs import InputTables
from mulescope.sources.outputs import replace_partitions
from mulescope.sources.store import Store, Transaction

PROFILES = "profiles"
SNAPSHOTS = "snapshots.parquet"
SNAPSHOT_CUTOFFS = (31, 61, 91, 121)


def refresh_directional(
    spark: SparkSession, input_dir: str, output_dir: str
) -> JobResult:
    """Merge delivered files into the directional profiles stored in the output directory."""
    return _refresh_profiles(
        InputTables(spark, input_dir), output_dir, directional.definition(), salted_legs
    )


def refresh_pooled(spark: SparkSession, input_dir: str, output_dir: str) -> JobResult:
    """Merge delivered files into the pooled profiles stored in the output directory.

    A late-arriving transfer dated before an alert updates that account's history. The account
    lists must not change after the store is initialized.
    """
    inputs = InputTables(spark, input_dir)
    members = union_cohorts(inputs.alerts, inputs.predict)
    spec = pooled.definition(["cohort", "account"])
    result = _refresh_profiles(
        inputs, output_dir, spec, lambda ledger: get_member_legs(ledger, members)
    )
    return result._replace(rows=result.rows.withColumnRenamed("account", "acct"))


def backfill_snapshots(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    cutoff_dates: Sequence[int] = SNAPSHOT_CUTOFFS,
) -> JobResult:
    """Write pooled profile snapshots of the prediction cohort from data before each cutoff date.

    All snapshots are computed in one ledger scan. Partitions for other dates are left unchanged.
    """
    inputs = InputTables(spark, input_dir)
    ledger = inputs.ledger.filter(F.col("txn_date") < max(cutoff_dates))
    profiles = pooled.pooled_profile(
        ledger, get_snapshot_members(inputs.predict, cutoff_dates)
    )
    snapshots = replace_partitions(
        profiles, f"{output_dir}/{SNAPSHOTS}", "cutoff_date", cutoff_dates
    )
    return JobResult(snapshots, {"cutoff_dates": list(cutoff_dates)})


def _refresh_profiles(
    inputs: InputTables,
    output_dir: str,
    spec: ProfileSpec,
    get_legs: Callable[[DataFrame], SaltedRows],
) -> JobResult:
    """Initialize the store from the ledger if needed, then upsert profiles affected by new files.

    The returned ``change`` column shows how the latest refresh affected each row.
    """
    store = Store(inputs.spark, output_dir)
    keys = list(spec.keys)
    if not store.has(PROFILES):
        with store.transaction() as transaction:
            initial_profiles = upsert_legs(transaction, spec, get_legs(inputs.ledger))
            _upsert_profiles(transaction, initial_profiles, keys, "'kept'")

    lines = ledger_store.get_unloaded_lines(store, inputs.delivered_lines)
    if lines is not None:
        with store.transaction() as transaction:
            transfers = ledger_store.ingest_delivery(transaction, lines)
            affected_profiles = upsert_legs(transaction, spec, get_legs(transfers))
            _upsert_profiles(
                transaction,
                affected_profiles,
                keys,
                "if(is_new, 'inserted', 'updated')",
            )

    change_sql = f"if(version = {store.version}, change, 'kept') AS change"
    profiles = store.read(PROFILES).selectExpr(*keys, change_sql, *spec.features)
    return JobResult(profiles, {"version": store.version, "changed": lines is not None})


def _upsert_profiles(
    transaction: Transaction, profiles: DataFrame, keys: list[str], change_sql: str
) -> None:
    versioned_profiles = profiles.selectExpr(
        "*", f"{change_sql} AS change", f"{transaction.version} AS version"
    )
    transaction.upsert_clustered(PROFILES, versioned_profiles.drop("is_new"), keys)
