"""Aggregations over each account's direct counterparties."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mulescope.functions.numbers import missing_as_zero, formulas_to_columns
from mulescope.operators.cohorts import get_listed_accounts
from mulescope.operators.legs import to_legs
from mulescope.plans.skew import lookup_join


def filter_inter_account_transfers(ledger: DataFrame) -> DataFrame:
    """Drop self-transfers and transfers with a null sender or recipient."""
    return ledger.filter("from_acct != to_acct")


def mark_alerts(accounts: DataFrame, alerts: DataFrame) -> DataFrame:
    """Add a 0/1 ``is_alert`` flag to a table with one row per ``account``."""
    alerted = get_listed_accounts(alerts).withColumn("is_alert", F.lit(1))
    return accounts.join(alerted, "account", "left").fillna(0, ["is_alert"])


def aggregate_counterparty_pairs(ledger: DataFrame) -> DataFrame:
    """Aggregate incoming and outgoing transfers per account and counterparty.

    Each pair is aggregated once and then mirrored, which shuffles half as much as aggregating legs.
    """
    transfers = filter_inter_account_transfers(ledger).select(
        F.least("from_acct", "to_acct").alias("low"),
        F.greatest("from_acct", "to_acct").alias("high"),
        F.expr("from_acct < to_acct AS upward"),
        missing_as_zero("txn_amt").alias("amount"),
        "txn_date",
    )
    pair_exprs = {
        "ups": "count_if(upward)",
        "downs": "count_if(NOT upward)",
        "up_amount": "sum(if(upward, amount, 0D))",
        "down_amount": "sum(if(upward, 0D, amount))",
        "first_date": "min(txn_date)",
        "last_date": "max(txn_date)",
    }
    pairs = transfers.groupBy("low", "high").agg(*formulas_to_columns(pair_exprs))
    mirror_expr = """stack(2,
        low, high, ups, downs, up_amount, down_amount,
        high, low, downs, ups, down_amount, up_amount
    ) AS (account, counterparty, out_txn_count, in_txn_count, outflow, inflow)"""
    return pairs.selectExpr(mirror_expr, "first_date", "last_date")


def compute_alert_exposure(ledger: DataFrame, alerts: DataFrame) -> DataFrame:
    """Count each account's alerted counterparties and sum the amounts exchanged with them."""
    alerted = get_listed_accounts(alerts).selectExpr(
        "account AS counterparty", "true AS alerted"
    )
    legs = to_legs(filter_inter_account_transfers(ledger))
    amount_exprs = {
        "sent": "sum(if(alerted AND is_out, txn_amt, NULL))",
        "received": "sum(if(alerted AND NOT is_out, txn_amt, NULL))",
    }
    pairs = (
        lookup_join(legs, alerted, "counterparty", "left")
        .groupBy("account", "counterparty", "alerted")
        .agg(*formulas_to_columns(amount_exprs))
    )
    exposure_exprs = {
        "counterparties": "count(*)",
        "alerted_counterparties": "count(alerted)",
        "alerted_share": "count(alerted) / count(*)",
        "sent_to_alerted": "coalesce(sum(sent), 0D)",
        "received_from_alerted": "coalesce(sum(received), 0D)",
    }
    accounts = pairs.groupBy("account").agg(*formulas_to_columns(exposure_exprs))
    return mark_alerts(accounts, alerts).select("account", "is_alert", *exposure_exprs)
