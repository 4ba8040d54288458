"""Queries that replay a table through a streaming job in batches and return the final output."""

from pyspark.sql import DataFrame, SparkSession

from mulescope.models.one_class import (
    DEFAULT_LEVEL,
    OneClassDetector,
    build_alert_profiles,
)
from mulescope.queries.running import empty_on_insufficient_data, create_temp_store
from mulescope.schemas import LEDGER
from mulescope.sources import ledger_store
from mulescope.sources.inputs import InputTables
from mulescope.streaming import monitors
from mulescope.streaming.arrivals import replay
from mulescope.streaming.sink import run_available_now


def stream_ledger_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored and quarantined transfers with their ``status``."""
    store = create_temp_store(spark)
    run_available_now(
        monitors.store_ledger(replay(InputTables(spark, data_dir).ledger), store)
    )
    stored = store.read(ledger_store.TRANSFERS).selectExpr(
        "'stored' AS status", *LEDGER
    )
    rejected = store.read(ledger_store.REJECTED_TRANSFERS).withColumnRenamed(
        "reason", "status"
    )
    return stored.unionByName(rejected)


def stream_account_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's running transfer counts, totals and amount dispersion."""
    store = create_temp_store(spark)
    run_available_now(
        monitors.track_flows(replay(InputTables(spark, data_dir).ledger), store)
    )
    return store.read(monitors.FLOWS)


def stream_same_day_pass_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which an account had both incoming and outgoing transfers.

    Transfers are matched regardless of how far apart they arrive in the stream.
    """
    store = create_temp_store(spark)
    run_available_now(
        monitors.track_same_day_matches(
            replay(InputTables(spark, data_dir).ledger), store
        )
    )
    return store.read(monitors.MATCHES)


def stream_alert_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last alert record for each alerted account."""
    store = create_temp_store(spark)
    run_available_now(
        monitors.track_cutoffs(replay(InputTables(spark, data_dir).alerts), store)
    )
    return store.read(monitors.CUTOFFS)


def stream_directional_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest directional profile for each account."""
    store = create_temp_store(spark)
    run_available_now(
        monitors.track_directional_profiles(
            replay(InputTables(spark, data_dir).ledger), store
        )
    )
    return store.read(monitors.DIRECTIONAL_PROFILES)


def stream_pooled_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest pooled profile for each cohort account."""
    inputs = InputTables(spark, data_dir)
    store = create_temp_store(spark)
    transfers = replay(inputs.ledger)
    run_available_now(
        monitors.track_pooled_profiles(transfers, store, inputs.alerts, inputs.predict)
    )
    return store.read(monitors.POOLED_PROFILES)


def stream_post_alert_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerted accounts' transfer legs on or after their cutoff date."""
    inputs = InputTables(spark, data_dir)
    store = create_temp_store(spark)
    run_available_now(
        monitors.watch_reported_accounts(replay(inputs.ledger), store, inputs.alerts)
    )
    return store.read(monitors.POST_ALERT_LEGS)


@empty_on_insufficient_data(
    "acct string, total_transactions bigint, score double, threshold double, label int"
)
def stream_one_class_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predict cohort's latest one-class scores, using a detector saved beforehand."""
    inputs = InputTables(spark, data_dir)
    model_store = create_temp_store(spark)
    store = create_temp_store(spark)
    alert_profiles = build_alert_profiles(inputs.ledger, inputs.alerts)
    with model_store.transaction() as transaction:
        OneClassDetector.fit(alert_profiles, [DEFAULT_LEVEL]).save(transaction)
    transfers = replay(inputs.ledger)
    detector = OneClassDetector.load(model_store)
    run_available_now(
        monitors.track_one_class_scores(transfers, store, inputs.predict, detector)
    )
    return store.read(monitors.SCORES)
