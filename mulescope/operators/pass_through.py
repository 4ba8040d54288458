"""Pass-through account indicators: same-day matches, short payment delays and activity bursts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mulescope.functions.clock import SECONDS_PER_DAY, second_of_day
from mulescope.functions.numbers import formulas_to_columns
from mulescope.operators.cohorts import get_account_cutoffs
from mulescope.operators.legs import is_usable, key_legs_by_account, to_legs
from mulescope.rules import DEFAULT_RULES, LedgerRules

_DAILY_COUNTS = {"daily_out": "count_if(is_out)", "daily_in": "count_if(NOT is_out)"}


def compute_daily_counts(ledger: DataFrame) -> DataFrame:
    """Count payments and receipts per account and day. Supports a streaming ledger."""
    dated_legs = to_legs(ledger).filter("txn_date IS NOT NULL")
    return dated_legs.groupBy("account", "txn_date").agg(
        *formulas_to_columns(_DAILY_COUNTS)
    )


def same_day_matches(daily_counts: DataFrame) -> DataFrame:
    """Filter the output of ``compute_daily_counts`` to days with both payments and receipts.

    ``matched`` is the smaller of the two counts.
    """
    return daily_counts.withColumn("matched", F.least("daily_out", "daily_in")).filter(
        "matched > 0"
    )


def build_review_list(
    ledger: DataFrame, alerts: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each day's top accounts by same-day matches, excluding those already alerted.

    Spark keeps only each task's ``top_n`` rows per day before the ranking shuffle.
    """
    matches = same_day_matches(compute_daily_counts(ledger))
    candidates = matches.join(get_account_cutoffs(alerts), "account", "left").filter(
        "cutoff IS NULL OR cutoff > txn_date"
    )
    rank_window = Window.partitionBy("txn_date").orderBy(
        F.desc("matched"), F.desc("daily_in"), "account"
    )
    ranked_df = candidates.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= top_n
    )
    return ranked_df.selectExpr(
        "txn_date",
        "rank",
        "account",
        "daily_out",
        "daily_in",
        "matched",
        "cutoff IS NOT NULL AS alerted_later",
    )


def compute_rolling_week_activity(
    ledger: DataFrame, rules: LedgerRules = DEFAULT_RULES
) -> DataFrame:
    """Compare trailing-week activity with cumulative activity for each account and active day.

    The windows run over daily totals, so even a hub account contributes only one row per day.
    """
    history_window = Window.partitionBy("account").orderBy("day")
    week_window = history_window.rangeBetween(1 - rules.late_days, 0)
    agg_exprs = {
        "legs": "count(*)",
        "inflow": "coalesce(sum(if(is_out, NULL, txn_amt)), 0D)",
        "outflow": "coalesce(sum(if(is_out, txn_amt, NULL)), 0D)",
    }

    def compute_rolling_totals(legs: DataFrame) -> DataFrame:
        daily_totals = (
            legs.filter("txn_date IS NOT NULL")
            .groupBy("account", "txn_date")
            .agg(*formulas_to_columns(agg_exprs))
        )
        return daily_totals.selectExpr("*", "bigint(txn_date) AS day").select(
            "account",
            "txn_date",
            F.sum("legs").over(week_window).alias("week_legs"),
            F.sum("inflow").over(week_window).alias("week_inflow"),
            F.sum("outflow").over(week_window).alias("week_outflow"),
            F.sum("legs").over(history_window).alias("legs_to_date"),
        )

    rolling_totals = key_legs_by_account(ledger).aggregate(compute_rolling_totals)
    return rolling_totals.selectExpr("*", "week_legs / legs_to_date AS late_ratio")


def compute_payment_delays(ledger: DataFrame) -> DataFrame:
    """Count each account's receipts followed by a payment within 24 hours, and average the delay.

    Self-transfers and legs without a date or a valid time are excluded. Each receipt looks ahead
    within its day's partition, which also includes the next day's payments. Legs are pre-aggregated
    by second, so a window holds at most one row per second for two days, even for a hot key.
    """
    time_exprs = {
        "day": "bigint(txn_date) - days_back",
        "moment": f"second + days_back * {SECONDS_PER_DAY}",
    }
    direction_aggs = {"received": "count_if(NOT is_out)", "paid": "any(is_out)"}
    lookahead_window = Window.partitionBy("account", "day").orderBy(F.desc("moment"))
    delay = F.expr("min(if(paid, moment, NULL))").over(lookahead_window) - F.col(
        "moment"
    )
    followed_receipts = f"if(delay <= {SECONDS_PER_DAY}, received, 0)"
    summary_aggs = {
        "receipts": "sum(received)",
        "followed": f"sum({followed_receipts})",
        "followed_ratio": f"sum({followed_receipts}) / (sum(received) + 1)",
        "avg_delay_seconds": f"try_divide(sum({followed_receipts} * delay), sum({followed_receipts}))",
    }

    def summarize_delays(legs: DataFrame) -> DataFrame:
        return (
            legs.filter(is_usable() & F.expr("NOT account <=> counterparty"))
            .withColumn("second", second_of_day("txn_time"))
            .selectExpr("*", "explode(if(is_out, array(0, 1), array(0))) AS days_back")
            .groupBy("account", *formulas_to_columns(time_exprs))
            .agg(*formulas_to_columns(direction_aggs))
            .withColumn("delay", delay)
            .filter("received > 0")
            .groupBy("account")
            .agg(*formulas_to_columns(summary_aggs))
        )

    return key_legs_by_account(ledger).aggregate(summarize_delays)
