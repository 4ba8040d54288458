"""Run a streaming job over Parquet files arriving in an input directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from mulescope import schemas
from mulescope.jobs import one_class
from mulescope.jobs.outcome import JobResult
from mulescope.models.one_class import OneClassDetector
from mulescope.sources import ledger_store
from mulescope.sources.inputs import InputTables
from mulescope.sources.store import Store
from mulescope.streaming import monitors
from mulescope.streaming.arrivals import read_parquet_stream
from mulescope.streaming.sink import run_available_now


def _read_transfer_stream(inputs: InputTables) -> DataFrame:
    folder = f"{inputs.folder}/{schemas.LEDGER_TABLE}.parquet"
    return read_parquet_stream(inputs.spark, folder, schemas.LEDGER)


def _make_transfer_monitor(
    monitor: Callable[[DataFrame, Store], DataStreamWriter],
) -> Callable:
    return lambda inputs, store: monitor(_read_transfer_stream(inputs), store)


def _monitor_cutoffs(inputs: InputTables, store: Store) -> DataStreamWriter:
    folder = f"{inputs.folder}/{schemas.ALERT_TABLE}.parquet"
    return monitors.track_cutoffs(
        read_parquet_stream(inputs.spark, folder, schemas.ALERTS), store
    )


def _monitor_pooled_profiles(inputs: InputTables, store: Store) -> DataStreamWriter:
    return monitors.track_pooled_profiles(
        _read_transfer_stream(inputs), store, inputs.alerts, inputs.predict
    )


def _monitor_one_class_scores(inputs: InputTables, store: Store) -> DataStreamWriter:
    detector = OneClassDetector.load(
        Store(inputs.spark, f"{inputs.folder}/{one_class.MODEL}")
    )
    return monitors.track_one_class_scores(
        _read_transfer_stream(inputs), store, inputs.predict, detector
    )


def _monitor_post_alert_legs(inputs: InputTables, store: Store) -> DataStreamWriter:
    return monitors.watch_reported_accounts(
        _read_transfer_stream(inputs), store, inputs.alerts
    )


# Maps each output table name to the function that builds its stream writer.
MONITORS = {
    ledger_store.TRANSFERS: _make_transfer_monitor(monitors.store_ledger),
    monitors.FLOWS: _make_transfer_monitor(monitors.track_flows),
    monitors.MATCHES: _make_transfer_monitor(monitors.track_same_day_matches),
    monitors.DIRECTIONAL_PROFILES: _make_transfer_monitor(
        monitors.track_directional_profiles
    ),
    monitors.POOLED_PROFILES: _monitor_pooled_profiles,
    monitors.CUTOFFS: _monitor_cutoffs,
    monitors.SCORES: _monitor_one_class_scores,
    monitors.POST_ALERT_LEGS: _monitor_post_alert_legs,
}


def watch(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    table: str,
    every: str | None = None,
    keep_versions: int | None = None,
) -> JobResult:
    """Update one table from incoming files, resuming where the previous run stopped.

    Stops after processing all available data, unless ``every`` sets a trigger interval. For scores,
    the input directory must also contain the detector saved by the one-class job. With
    ``keep_versions=N``, files written by this run are deleted once the last N versions no longer
    reference them.
    """
    store = Store(spark, f"{output_dir}/{table}", keep_versions)
    writer = MONITORS[table](InputTables(spark, input_dir), store)
    if every is None:
        run_available_now(writer)
    else:
        writer.trigger(processingTime=every).start().awaitTermination()
    return JobResult(store.read(table), {"batches": store.version})
