"""Split each transfer into two legs: 'out' for the sender and 'in' for the recipient."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mulescope.functions.clock import hour_of_day, is_valid_time
from mulescope.functions.numbers import flag, nan_as_null
from mulescope.plans.skew import KeyedRows, SaltedRows
from mulescope.rules import DEFAULT_RULES, LedgerRules


def is_usable() -> Column:
    """Check that a transfer or leg has a date and a valid time, as the pooled profile requires."""
    return F.col("txn_date").isNotNull() & is_valid_time("txn_time")


def to_legs(ledger: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Convert transfers to legs, dropping legs with a null account."""
    return explode_legs(ledger, rules).filter("account IS NOT NULL")


def explode_legs(ledger: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Explode each transfer into two legs in a single scan, keeping legs with a null account.

    A self-transfer produces both legs for the same account. NaN amounts become null.
    """
    counterparty_type = F.expr("if(is_out, to_acct_type, from_acct_type)")
    return ledger.selectExpr("*", "explode(array(true, false)) AS is_out").select(
        F.expr("if(is_out, from_acct, to_acct) AS account"),
        F.expr("if(is_out, 'out', 'in') AS side"),
        F.expr("if(is_out, to_acct, from_acct) AS counterparty"),
        nan_as_null("txn_amt").alias("txn_amt"),
        "txn_date",
        "txn_time",
        "channel_type",
        "is_out",
        flag(counterparty_type.isin(*rules.other_bank_types)).alias("is_other_bank"),
        flag(F.col("channel_type") == rules.unknown_channel).alias("is_unk"),
    )


def salted_legs(
    ledger: DataFrame,
    rules: LedgerRules = DEFAULT_RULES,
    among: DataFrame | None = None,
) -> SaltedRows:
    """Return the ledger's legs with hub accounts salted; ``among`` lists the accounts of interest."""
    return SaltedRows.of(to_legs(ledger, rules), "account", among)


def key_legs_by_account(
    ledger: DataFrame, rules: LedgerRules = DEFAULT_RULES
) -> KeyedRows:
    """Key the ledger's legs by account, splitting out hub accounts (hot keys)."""
    return KeyedRows.split(to_legs(ledger, rules), "account")


def get_ledger_accounts(ledger: DataFrame) -> DataFrame:
    """Return the distinct non-null senders and recipients as an ``account`` column."""
    accounts = ledger.selectExpr("explode(array(from_acct, to_acct)) AS account")
    return accounts.filter("account IS NOT NULL").distinct()


def add_time_flags(
    legs: KeyedRows, within: str, rules: LedgerRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``txn_hour``, ``is_night`` and ``is_late``.

    A leg is late if it falls in the last ``rules.late_days`` days of its (account, ``within``) group.
    """
    with_last_day = legs.with_totals(
        {"last_day": F.expr("max(bigint(txn_date))")}, [within]
    )
    flagged = with_last_day.withColumn("txn_hour", hour_of_day("txn_time")).selectExpr(
        "*",
        f"if({rules.at_night}, 1, 0) AS is_night",
        f"if(txn_date > last_day - {rules.late_days}, 1, 0) AS is_late",
    )
    return flagged.drop("last_day")
