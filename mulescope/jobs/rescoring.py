"""Incrementally update predictions with a fixed model as ledger files are delivered.

One store holds the model, ledger, profiles and predictions. Each delivery updates the last three
in a single commit, so they stay consistent after an interruption and redelivering a file is a
no-op. Only the accounts affected by a delivery are reprofiled and rescored.
"""

from pyspark.sql import DataFrame, SparkSession

from mulescope.jobs import prediction
from mulescope.jobs.outcome import JobResult
from mulescope.jobs.profiles import PROFILES
from mulescope.models.boosting import PRESETS, Booster
from mulescope.models.experiments import Presets
from mulescope.operators import directional
from mulescope.operators.cohorts import get_listed_accounts
from mulescope.operators.incremental import upsert_legs
from mulescope.operators.legs import salted_legs
from mulescope.sources import ledger_store
from mulescope.sources.csv_tables import write_csv
from mulescope.sources.inputs import InputTables
from mulescope.sources.outputs import write_submission
from mulescope.sources.store import Store, Transaction

STATE = "state"
PREDICTIONS = "predictions"
LABEL_HISTORY = "label_history"
LABEL_CHANGES = "label_changes.csv"

_STORED_COLUMNS = (
    "account",
    "new_legs",
    "total_transactions",
    "old_score",
    "old_label",
    "score",
    "label",
)
_LABEL_CHANGE_SQL = "CASE label - old_label WHEN 1 THEN 'flagged' WHEN -1 THEN 'cleared' ELSE 'same' END"


def run(
    spark: SparkSession, input_dir: str, output_dir: str, presets: Presets = PRESETS
) -> JobResult:
    """Ingest delivered files, rescore the affected accounts and report label changes.

    The first run initializes the store from the input ledger, the prediction accounts and the model
    in the output directory, training one if none exists. Later runs need only the delivered files.
    ``old_score`` and ``old_label`` keep their initial values. The stored ``label_history`` table
    records every label change with the version that made it.
    """
    inputs = InputTables(spark, input_dir)
    store = Store(spark, f"{output_dir}/{STATE}")
    if store.note("booster") is None:
        _copy_model(store, inputs, output_dir, presets)
    if not store.has(PREDICTIONS):
        _initialize_store(store, inputs)
    lines = ledger_store.get_unloaded_lines(store, inputs.delivered_lines)
    if lines is not None:
        _rescore(store, lines)

    # Both files depend only on the latest commit, so a rerun recovers from a post-commit failure.
    predictions = store.read(PREDICTIONS).selectExpr(
        "account AS acct", *_STORED_COLUMNS[1:], f"{_LABEL_CHANGE_SQL} change"
    )
    write_submission(predictions, f"{output_dir}/{prediction.SUBMISSION}")
    write_csv(predictions.filter("change != 'same'"), f"{output_dir}/{LABEL_CHANGES}")
    change_counts = dict(sorted(predictions.groupBy("change").count().collect()))
    return JobResult(
        predictions,
        {"version": store.version, "changed": lines is not None, **change_counts},
    )


def _copy_model(
    store: Store, inputs: InputTables, output_dir: str, presets: Presets
) -> None:
    """Copy the model into the store to isolate it from later retraining in the same directory."""
    model_store = Store(inputs.spark, f"{output_dir}/{prediction.MODEL}")
    if not model_store.version:
        prediction.retrain(model_store, inputs, presets=presets)
    with store.transaction() as transaction:
        Booster.load(model_store).save(transaction)
        transaction.set_note("threshold", model_store.note("threshold"))


def _initialize_store(store: Store, inputs: InputTables) -> None:
    predict_accounts = get_listed_accounts(inputs.predict)
    with store.transaction() as transaction:
        profiles = _add_transfers(transaction, inputs.ledger).join(
            predict_accounts, "account", "left_semi"
        )
        predictions = predict_accounts.join(
            prediction.classify(store, profiles), "account", "left"
        )
        predictions = predictions.fillna(0, ["total_transactions", "label"]).selectExpr(
            "*", "0L AS new_legs", "score AS old_score", "label AS old_label"
        )
        transaction.upsert(
            PREDICTIONS, predictions.select(*_STORED_COLUMNS), ["account"]
        )


def _rescore(store: Store, lines: DataFrame) -> None:
    with store.transaction() as transaction:
        affected_profiles = _add_transfers(
            transaction, ledger_store.ingest_delivery(transaction, lines)
        )
        previous_predictions = store.lookup(PREDICTIONS, affected_profiles).selectExpr(
            "account",
            "total_transactions - new_legs AS old_legs",
            "old_score",
            "old_label",
            "label AS last_label",
        )
        rescored = prediction.classify(
            store, affected_profiles.join(previous_predictions, "account")
        )
        updates = rescored.selectExpr("*", "total_transactions - old_legs AS new_legs")
        transaction.upsert(PREDICTIONS, updates.select(*_STORED_COLUMNS), ["account"])
        label_changes = (
            transaction.last_written(PREDICTIONS)
            .join(previous_predictions.select("account", "last_label"), "account")
            .filter("label != last_label")
            .selectExpr(
                f"{transaction.version} AS version", "account", "score", "label"
            )
        )
        transaction.append(LABEL_HISTORY, label_changes)


def _add_transfers(transaction: Transaction, transfers: DataFrame) -> DataFrame:
    """Append transfers to the ledger, then upsert and return the affected profiles."""
    transaction.meanwhile(lambda: ledger_store.append_transfers(transaction, transfers))
    affected_profiles = upsert_legs(
        transaction, directional.definition(), salted_legs(transfers)
    )
    return transaction.upsert_clustered(
        PROFILES, affected_profiles.drop("is_new"), ["account"]
    )
