"""The directional profile: outgoing and incoming legs are aggregated separately, then combined.

It covers an account's full history, drops no transfers, treats missing amounts as 0 and has no nulls.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mulescope.functions.numbers import formulas_to_columns, struct_array_sql
from mulescope.operators import tallies
from mulescope.operators.legs import salted_legs, to_legs
from mulescope.operators.tallies import (
    BOTH_SIDES,
    COUNTERPARTY,
    DAY,
    HOUR,
    SIDES,
    ProfileSpec,
)
from mulescope.operators.totals import AMOUNT_STD, AggregateSpec
from mulescope.rules import DEFAULT_RULES, LedgerRules
from mulescope.schemas import DIRECTIONAL_FEATURES

_FACETS = (DAY, HOUR, COUNTERPARTY)
_SENT_AMOUNT = "if(is_out, coalesce(txn_amt, 0D), NULL)"

_FLOWS = {
    "out_txn_count": "out_count",
    "in_txn_count": "in_count",
    "total_transactions": "legs",
    "total_outflow": "out_sum",
    "total_inflow": "in_sum",
    "avg_out_amt": "out_sum / greatest(out_count, 1)",
    "avg_in_amt": "in_sum / greatest(in_count, 1)",
    "std_out_amt": "coalesce(sent_std, 0D)",
    "min_out_amt": "coalesce(sent_min, 0D)",
    "max_out_amt": "coalesce(sent_max, 0D)",
    "net_flow": "in_sum - out_sum",
    # Reversals can bring the denominator to 0, within floating-point rounding error.
    "turnover_ratio": "if(abs(in_sum + 1) < 1e-10, 0D, out_sum / (in_sum + 1))",
}

_COUNTERPARTIES = {
    "unique_recipients": "out_partners",
    "unique_senders": "in_partners",
    "total_counterparties": "out_partners + in_partners",
    "counterparty_concentration": "partner_legs / (out_partners + in_partners + 1)",
}

_QUICK_TRANSFERS = {
    "quick_count": "matched",
    "in_txn_count": "in_count",
    "quick_transfer_ratio": "matched / (in_count + 1)",
}


def _activity_exprs(corrected: bool) -> dict[str, str]:
    if corrected:
        first_date = "coalesce(least(out_first, in_first), 0)"
        last_date = "coalesce(greatest(out_last, in_last), 0)"
        active_days = "greatest(all_days, 1)"
    else:
        first_date = "least(coalesce(out_first, 0), coalesce(in_first, 0))"
        last_date = "greatest(coalesce(out_last, 0), coalesce(in_last, 0))"
        active_days = "greatest(out_days, 1)"
    days_span = f"bigint({last_date}) - {first_date} + 1"
    return {
        "first_date": first_date,
        "last_date": last_date,
        "days_span": days_span,
        "total_active_days": active_days,
        "txn_frequency": f"legs / ({days_span} + 1)",
        "avg_daily_inflow": f"in_sum / ({active_days} + 1)",
        "avg_daily_outflow": f"out_sum / ({active_days} + 1)",
    }


def _behaviour_exprs(side: str) -> dict[str, str]:
    """Return one side's ratio and hour entropy expressions; all are 0 if it has no legs."""
    count = f"greatest({side}_count, 1)"
    return {
        "night_txn_ratio": f"{side}_night_count / {count}",
        "other_bank_ratio": f"{side}_other_bank_count / {count}",
        "unk_channel_ratio": f"{side}_unknown_count / {count}",
        "late_txn_ratio": f"{side}_late_count / {count}",
        "time_entropy": f"{side}_entropy",
    }


def _features(corrected: bool) -> dict[str, str]:
    activity = _activity_exprs(corrected)
    outgoing = _behaviour_exprs("out")
    incoming = _behaviour_exprs("in")
    num_sides = "(int(out_count > 0) + int(in_count > 0))"
    means = {
        name: f"({outgoing[name]} + {incoming[name]}) / {num_sides}"
        for name in outgoing
    }
    intensities = {
        "cross_bank_intensity": f"{means['other_bank_ratio']} * legs / 100",
        "late_activity_intensity": (
            f"{means['late_txn_ratio']} * legs / ({activity['total_active_days']} + 1)"
        ),
    }
    formulas = (
        _FLOWS | _COUNTERPARTIES | _QUICK_TRANSFERS | activity | means | intensities
    )
    return {name: formulas[name] for name in DIRECTIONAL_FEATURES}


def _terms(rules: LedgerRules) -> dict[str, AggregateSpec]:
    terms = {
        "partner_legs": tallies.total(BOTH_SIDES, COUNTERPARTY),
        "out_days": tallies.distinct(DAY, "out_legs"),
        "all_days": tallies.distinct(DAY, BOTH_SIDES),
        "matched": tallies.sum_where(
            "least(out_legs, in_legs)", "txn_date IS NOT NULL"
        ),
    }
    for side in SIDES:
        count_col = f"{side}_legs"
        terms[f"{side}_count"] = tallies.total(count_col)
        terms[f"{side}_partners"] = tallies.distinct(COUNTERPARTY, count_col)
        terms |= tallies.day_terms(side, count_col, rules.late_days)
        terms |= tallies.hour_terms(side, count_col, rules.at_night)
    return terms


def _statistic_exprs(rules: LedgerRules) -> dict[str, str]:
    statistics = {
        "legs": "out_count + in_count",
        "sent_std": AMOUNT_STD,
        "sent_min": "amount_min",
        "sent_max": "amount_max",
    }
    for side in SIDES:
        statistics[f"{side}_late_count"] = tallies.late_legs_expr(side, rules.late_days)
        statistics[f"{side}_entropy"] = tallies.hour_entropy_expr(side)
    return statistics


def definition(
    corrected: bool = False, rules: LedgerRules = DEFAULT_RULES
) -> ProfileSpec:
    """Build the profile spec for the 31 directional features.

    By default, a side with no dated legs counts as day 0, so a one-sided account starts on day 0,
    and only days with an outgoing transfer are active. Models trained on such tables depend on this.
    ``corrected`` uses the actual first and last day, and counts active days on both sides.
    """
    formulas = _terms(rules), _statistic_exprs(rules), _features(corrected)
    return ProfileSpec(["account"], _FACETS, _SENT_AMOUNT, *formulas)


def directional_profile(
    ledger: DataFrame, corrected: bool = False, rules: LedgerRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the 31 directional features for every account in the ledger."""
    return definition(corrected, rules).of(salted_legs(ledger, rules))


def compute_account_flows(ledger: DataFrame) -> DataFrame:
    """Compute each account's transfer counts and amount statistics. Supports streaming input."""
    statistics = {
        "legs": "count(*)",
        "out_count": "count_if(is_out)",
        "in_count": "count_if(NOT is_out)",
        "out_sum": "coalesce(sum(if(is_out, txn_amt, NULL)), 0D)",
        "in_sum": "coalesce(sum(if(is_out, NULL, txn_amt)), 0D)",
        "sent_std": f"stddev_samp({_SENT_AMOUNT})",
        "sent_min": f"min({_SENT_AMOUNT})",
        "sent_max": f"max({_SENT_AMOUNT})",
    }
    totals = to_legs(ledger).groupBy("account").agg(*formulas_to_columns(statistics))
    return totals.select("account", *formulas_to_columns(_FLOWS))


def compute_account_activity(ledger: DataFrame, corrected: bool = False) -> DataFrame:
    """Compute each account's date span, active days, transfer frequency and daily flows."""
    spec = replace(definition(), features=_activity_exprs(corrected), facets=[DAY])
    return spec.of(salted_legs(ledger))


def count_account_counterparties(ledger: DataFrame) -> DataFrame:
    """Compute exact distinct counts of each account's recipients and senders, including itself."""
    spec = replace(definition(), features=_COUNTERPARTIES, facets=[COUNTERPARTY])
    return spec.of(salted_legs(ledger))


def count_quick_transfers(ledger: DataFrame) -> DataFrame:
    """Count each account's incoming transfers matched by an outgoing transfer on the same day."""
    spec = replace(definition(), features=_QUICK_TRANSFERS, facets=[DAY])
    return spec.of(salted_legs(ledger))


def compute_side_behaviour(
    ledger: DataFrame, rules: LedgerRules = DEFAULT_RULES
) -> DataFrame:
    """Compute ratios and hour entropy per account and non-empty side, without averaging sides."""
    sides = struct_array_sql(
        {"side": f"'{side}'", "legs": f"{side}_count", **_behaviour_exprs(side)}
        for side in SIDES
    )
    spec = replace(
        definition(rules=rules), features={"sides": sides}, facets=[DAY, HOUR]
    )
    accounts = spec.of(salted_legs(ledger, rules))
    return accounts.select("account", F.inline("sides")).filter("legs > 0")
