"""Build cohorts from account lists and select each member's point-in-time history.

A *members* table has an ``account``, a ``horizon`` (an exclusive upper bound on leg dates) and a
column that distinguishes multiple memberships of the same account, such as ``cohort``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mulescope.functions.clock import is_valid_time
from mulescope.functions.numbers import formulas_to_columns
from mulescope.operators.legs import is_usable, salted_legs, to_legs
from mulescope.plans.skew import SaltedRows, lookup_join
from mulescope.rules import DEFAULT_RULES, LedgerRules

ALERT = "alert"
PREDICT = "predict"

# Days are 32-bit integers, so this sentinel is greater than any valid day.
_NO_HORIZON = 2**31


def get_listed_accounts(account_list: DataFrame) -> DataFrame:
    """Return the distinct non-null accounts in a list as an ``account`` column."""
    return (
        account_list.filter("acct IS NOT NULL").selectExpr("acct AS account").distinct()
    )


def get_alert_cutoffs(alerts: DataFrame) -> DataFrame:
    """Return each account's last alert row, whose date is its cutoff. Supports streaming input."""
    last_alert_exprs = {
        "row_no": "max(row_no)",
        "event_date": "max_by(event_date, row_no)",
        "alert_rows": "count(*)",
    }
    return (
        alerts.filter("acct IS NOT NULL")
        .groupBy("acct")
        .agg(*formulas_to_columns(last_alert_exprs))
    )


def get_account_cutoffs(alerts: DataFrame) -> DataFrame:
    """Return each alerted ``account`` and its nullable ``cutoff``, for joining to legs."""
    return get_alert_cutoffs(alerts).selectExpr(
        "acct AS account", "bigint(event_date) AS cutoff"
    )


def merge_account_lists(alerts: DataFrame, predict: DataFrame) -> DataFrame:
    """Return each ``account`` on either list, with ``is_alert``, ``is_predict`` and ``cutoff``."""
    entries = alerts.unionByName(predict, allowMissingColumns=True).filter(
        "acct IS NOT NULL"
    )
    membership_exprs = {
        "is_alert": "any(row_no IS NOT NULL)",
        "is_predict": "any(row_no IS NULL)",
        "cutoff": "bigint(max_by(event_date, row_no))",
    }
    return entries.groupBy(F.col("acct").alias("account")).agg(
        *formulas_to_columns(membership_exprs)
    )


def get_alert_members(alerts: DataFrame) -> DataFrame:
    """Return alerted accounts with their cutoff as the horizon. A null cutoff excludes all legs."""
    return get_account_cutoffs(alerts).selectExpr(
        f"'{ALERT}' AS cohort", "account", "cutoff AS horizon"
    )


def get_predict_members(predict: DataFrame) -> DataFrame:
    """Return the accounts to score, with a horizon that includes their full history."""
    return get_listed_accounts(predict).selectExpr(
        f"'{PREDICT}' AS cohort", "account", f"{_NO_HORIZON} AS horizon"
    )


def union_cohorts(alerts: DataFrame, predict: DataFrame) -> DataFrame:
    """Union the alert and predict cohorts. An account on both lists appears once per cohort."""
    return get_alert_members(alerts).unionByName(get_predict_members(predict))


def get_snapshot_members(
    account_list: DataFrame, cutoff_dates: Sequence[int]
) -> DataFrame:
    """Return one row per listed account and ``cutoff_date``, with that date as the horizon."""
    cutoff_date = F.explode(F.lit(sorted(set(cutoff_dates)))).alias("cutoff_date")
    members = get_listed_accounts(account_list).select("account", cutoff_date)
    return members.withColumn("horizon", F.col("cutoff_date"))


def get_member_legs(
    ledger: DataFrame, members: DataFrame, rules: LedgerRules = DEFAULT_RULES
) -> SaltedRows:
    """Return each membership's legs that are dated before its horizon and have a valid time."""
    legs = salted_legs(ledger, rules, among=members).join(members)
    return legs.transform(lambda df: df.filter(_is_visible()).drop("horizon"))


def compute_list_coverage(
    ledger: DataFrame, alerts: DataFrame, predict: DataFrame
) -> DataFrame:
    """Report whether each listed account gets a pooled profile, and the reason if it does not."""
    members = merge_account_lists(alerts, predict).selectExpr(
        "account",
        "is_alert AND is_predict AS on_both_lists",
        f"stack(2, '{ALERT}', is_alert, cutoff, '{PREDICT}', is_predict, {_NO_HORIZON})"
        " AS (cohort, is_member, horizon)",
    )
    members = members.filter("is_member")
    legs = lookup_join(to_legs(ledger), members, "account", selective=True)
    counts = (
        legs.unionByName(members, allowMissingColumns=True)
        .groupBy("cohort", F.col("account").alias("acct"), "horizon", "on_both_lists")
        .agg(
            F.count("side").alias("legs"),
            F.count_if(is_usable()).alias("parseable_legs"),
            F.count_if(_is_visible()).alias("usable_legs"),
        )
    )
    status = (
        F.when(F.col("legs") == 0, "no_transfers")
        .when(F.col("parseable_legs") == 0, "unparseable")
        .when(F.col("horizon").isNull(), "no_cutoff")
        .when(F.col("usable_legs") == 0, "nothing_before_cutoff")
        .otherwise("profiled")
    )
    return counts.select(
        "cohort", "acct", "legs", "usable_legs", status.alias("status"), "on_both_lists"
    )


def _is_visible() -> Column:
    """Check that a leg is dated before the horizon and has a valid time.

    This must be a single predicate, or Spark would also parse the times of unlisted accounts.
    """
    return F.when(F.expr("txn_date < horizon"), is_valid_time("txn_time"))
