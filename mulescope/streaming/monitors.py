"""Tables maintained incrementally from a stream of transfers or alerts.

Each function returns a stream writer for a store. None sets a watermark: transfers can arrive
months late and must still be included, so the tables always match a batch run over the same data.

Running aggregates use Spark's state store. Profiles need exact counterparty sets, which for a hub
account would not fit in a single state value, so their state is kept in store tables instead.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from mulescope.functions.numbers import nan_as_null
from mulescope.models.one_class import DEFAULT_LEVEL, OneClassDetector
from mulescope.operators import cohorts, directional, pass_through, pooled
from mulescope.operators.incremental import upsert_legs
from mulescope.operators.legs import is_usable, salted_legs, to_legs
from mulescope.plans.scratch import materialize
from mulescope.plans.skew import lookup_join
from mulescope.sources import ledger_store
from mulescope.sources.store import Store, Transaction
from mulescope.streaming.sink import create_store_writer

FLOWS = "flows"
MATCHES = "same_day_matches"
CUTOFFS = "cutoffs"
DIRECTIONAL_PROFILES = "directional_profiles"
POOLED_PROFILES = "pooled_profiles"
SCORES = "scores"
POST_ALERT_LEGS = "post_alert_legs"


def store_ledger(transfers: DataFrame, store: Store) -> DataStreamWriter:
    """Append transfers to the ledger by day, quarantining those with a null day or invalid time."""

    def write_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        ledger_store.append_transfers(transaction, batch_df.filter(is_usable()))
        reason = "if(txn_date IS NULL, 'null_day', 'invalid_time') AS reason"
        rejected = batch_df.filter(~is_usable()).selectExpr(reason, "*")
        transaction.append(ledger_store.REJECTED_TRANSFERS, rejected)

    return create_store_writer(
        transfers.withColumn("txn_amt", nan_as_null("txn_amt")), store, write_batch
    )


def track_flows(transfers: DataFrame, store: Store) -> DataStreamWriter:
    """Maintain each account's transfer counts, amount totals and amount dispersion."""
    return _upsert(
        directional.compute_account_flows(transfers), store, FLOWS, ["account"]
    )


def track_same_day_matches(transfers: DataFrame, store: Store) -> DataStreamWriter:
    """Maintain counts for each account and day with both an inbound and an outbound transfer."""
    matches = pass_through.same_day_matches(
        pass_through.compute_daily_counts(transfers)
    )
    return _upsert(matches, store, MATCHES, ["account", "txn_date"])


def track_cutoffs(alerts: DataFrame, store: Store) -> DataStreamWriter:
    """Maintain the latest alert for each reported account, regardless of arrival order."""
    return _upsert(cohorts.get_alert_cutoffs(alerts), store, CUTOFFS, ["acct"])


def track_directional_profiles(transfers: DataFrame, store: Store) -> DataStreamWriter:
    """Maintain the 31 directional features for every account."""
    profile = directional.definition()

    def write_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        updates = upsert_legs(transaction, profile, salted_legs(batch_df))
        transaction.upsert_clustered(
            DIRECTIONAL_PROFILES, updates.drop("is_new"), ["account"]
        )

    return create_store_writer(transfers, store, write_batch)


def track_pooled_profiles(
    transfers: DataFrame, store: Store, alerts: DataFrame, predict: DataFrame
) -> DataStreamWriter:
    """Maintain the 30 pooled features for accounts in the static alert and prediction lists."""
    members = materialize(cohorts.union_cohorts(alerts, predict))

    def write_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        updates = _update_pooled_profiles(transaction, batch_df, members)
        transaction.upsert(POOLED_PROFILES, updates, ["cohort", "acct"])

    return create_store_writer(transfers, store, write_batch)


def track_one_class_scores(
    transfers: DataFrame,
    store: Store,
    predict: DataFrame,
    detector: OneClassDetector,
    level: int = DEFAULT_LEVEL,
) -> DataStreamWriter:
    """Rescore accounts in ``predict`` with a fixed detector when their pooled profiles change."""
    members = materialize(cohorts.get_predict_members(predict))

    def write_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        scored_df = detector.flag(
            _update_pooled_profiles(transaction, batch_df, members), level
        )
        scores = scored_df.select(
            "acct", "total_transactions", "score", "threshold", "label"
        )
        transaction.upsert(SCORES, scores, ["acct"])

    return create_store_writer(transfers, store, write_batch)


def watch_reported_accounts(
    transfers: DataFrame, store: Store, alerts: DataFrame
) -> DataStreamWriter:
    """Append each reported account's transfer legs dated on or after its cutoff."""
    cutoffs = materialize(cohorts.get_account_cutoffs(alerts))

    def write_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        reported_legs = lookup_join(
            to_legs(batch_df), cutoffs, "account", selective=True
        )
        matches = reported_legs.filter("txn_date >= cutoff")
        leg_cols = ["side", "counterparty", "txn_date", "txn_time", "txn_amt"]
        legs = matches.selectExpr(
            "account AS acct", *leg_cols, "txn_date - cutoff AS days_after"
        )
        transaction.append(POST_ALERT_LEGS, legs)

    return create_store_writer(transfers, store, write_batch)


def _upsert(
    updates: DataFrame, store: Store, table: str, keys: list[str]
) -> DataStreamWriter:
    def write_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        transaction.upsert(table, batch_df, keys)

    return create_store_writer(updates, store, write_batch)


def _update_pooled_profiles(
    transaction: Transaction, batch_df: DataFrame, members: DataFrame
) -> DataFrame:
    profile = pooled.definition(["cohort", "account"])
    updates = upsert_legs(
        transaction, profile, cohorts.get_member_legs(batch_df, members)
    )
    return updates.drop("is_new").withColumnRenamed("account", "acct")
