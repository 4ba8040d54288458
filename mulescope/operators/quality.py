"""Data quality checks and summary counts to review before profiling a dataset."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mulescope.functions.clock import is_valid_time
from mulescope.functions.numbers import formulas_to_columns, nan_as_null, ratio_or_zero
from mulescope.operators.cohorts import merge_account_lists
from mulescope.operators.legs import is_usable, get_ledger_accounts
from mulescope.schemas import LEDGER


def build_quality_report(ledger: DataFrame) -> DataFrame:
    """Return the count and share of transfers that fail each data quality check."""
    failure_conditions = {
        "null_sender": F.col("from_acct").isNull(),
        "null_receiver": F.col("to_acct").isNull(),
        "null_day": F.col("txn_date").isNull(),
        "null_channel": F.col("channel_type").isNull(),
        "missing_amount": nan_as_null("txn_amt").isNull(),
        "negative_amount": F.col("txn_amt") < 0,
        "invalid_time": ~is_valid_time("txn_time"),
        "pooled_dropped": ~is_usable(),
        "self_transfer": F.col("from_acct") == F.col("to_acct"),
    }
    row_count = F.col("count")
    failure_counts = {
        name: F.when(condition, row_count)
        for name, condition in failure_conditions.items()
    }
    failure_counts["repeated"] = row_count - 1
    agg_exprs = [
        F.coalesce(F.sum(count), F.lit(0)).alias(name)
        for name, count in failure_counts.items()
    ]
    totals = (
        ledger.groupBy(*LEDGER)
        .count()
        .agg(F.sum(row_count).alias("all_transfers"), *agg_exprs)
    )
    return totals.unpivot(
        "all_transfers", list(failure_counts), "check_name", "transfers"
    ).select(
        "check_name",
        "transfers",
        ratio_or_zero("transfers", "all_transfers").alias("share"),
    )


def summarize_dataset(
    ledger: DataFrame, alerts: DataFrame, predict_accounts: DataFrame
) -> DataFrame:
    """Return one row with counts of transfers, accounts, listed accounts and training positives."""
    transfers = ledger.select(is_usable().alias("usable"))
    accounts = (
        get_ledger_accounts(ledger)
        .withColumn("in_ledger", F.lit(True))
        .join(merge_account_lists(alerts, predict_accounts), "account", "full")
    )
    in_training = "in_ledger AND is_predict IS NOT TRUE"
    count_exprs = {
        "transfers": "count(usable)",
        "usable_transfers": "count_if(usable)",
        "accounts": "count(in_ledger)",
        "alert_accounts": "count_if(is_alert)",
        "predict_accounts": "count_if(is_predict)",
        "train_accounts": f"count_if({in_training})",
        "train_positives": f"count_if({in_training} AND is_alert)",
        "test_accounts": "count_if(in_ledger AND is_predict)",
    }
    summary = transfers.unionByName(accounts, allowMissingColumns=True).agg(
        *formulas_to_columns(count_exprs)
    )
    return summary.withColumn(
        "positive_rate", F.try_divide("train_positives", "train_accounts")
    )
