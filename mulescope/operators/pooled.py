"""Pooled profile: point-in-time account features over incoming and outgoing legs combined.

Only legs with a date and a valid time are used. Missing amounts are skipped, so amount statistics
can be null. Eleven feature names also appear in the directional profile with different definitions.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mulescope.operators import tallies
from mulescope.operators.cohorts import get_member_legs
from mulescope.operators.legs import is_usable, salted_legs
from mulescope.operators.tallies import (
    BOTH_SIDES,
    CHANNEL,
    COUNTERPARTY,
    DAY,
    HOUR,
    ProfileSpec,
)
from mulescope.operators.totals import AMOUNT_MEAN, AMOUNT_STD, AggregateSpec
from mulescope.rules import DEFAULT_RULES, LedgerRules
from mulescope.schemas import POOLED_FEATURES


class FeatureGroup(NamedTuple):
    """A set of related features and the facets (grouping dimensions) they require."""

    facets: Sequence[str]
    features: Mapping[str, str]


AMOUNTS = FeatureGroup(
    [DAY],
    {
        "total_transactions": "legs",
        "total_inflow": "in_sum",
        "total_outflow": "out_sum",
        "avg_transaction_amt": AMOUNT_MEAN,
        "min_transaction_amt": "amount_min",
        "max_transaction_amt": "amount_max",
        "std_transaction_amt": f"if(legs = 1, 0D, {AMOUNT_STD})",
        "net_flow": "in_sum - out_sum",
        "turnover_ratio": "try_divide(out_sum, in_sum + 1e-6)",
    },
)

ACTIVITY = FeatureGroup(
    [DAY],
    {
        "active_days": "days",
        "first_txn_date": "all_first",
        "last_txn_date": "all_last",
        "days_span": "span",
        "late_transaction_count": "late",
        "late_transaction_ratio": "late / legs",
        "late_activity_intensity": "late / (days + 1e-6)",
        "txn_frequency": "legs / (span + 1e-6)",
        "avg_daily_inflow": "in_sum / (days + 1e-6)",
        "avg_daily_outflow": "out_sum / (days + 1e-6)",
    },
)

COUNTERPARTIES = FeatureGroup(
    [DAY, COUNTERPARTY],
    {
        "unique_counterparty_count": "partners",
        "counterparty_concentration": "legs / (partners + 1)",
        "other_bank_count": "other_bank",
        "other_bank_ratio": "other_bank / legs",
        "cross_bank_intensity": "other_bank / legs * partners",
    },
)

HOURS_AND_CHANNELS = FeatureGroup(
    [DAY, HOUR, CHANNEL],
    {
        "night_transaction_count": "all_night_count",
        "night_transaction_ratio": "all_night_count / legs",
        # Using log2(p + 1e-10) instead of log2(p) lowers the entropy by 1e-10 / ln(2) per hour.
        "time_entropy": "entropy - hours * 1e-10 / ln(2)",
        "channel_diversity": "channels",
        "unk_channel_ratio": "unknown_channel / legs",
    },
)

VOLATILITY = FeatureGroup(
    [DAY],
    {
        "active_days": "days",
        "measured_days": "spread_days",
        "txn_amt_std_by_day": "if(days = 1, 0D, try_divide(day_spreads, spread_days))",
    },
)

_FEATURE_EXPRS = {
    name: expr
    for group in (AMOUNTS, ACTIVITY, COUNTERPARTIES, HOURS_AND_CHANNELS, VOLATILITY)
    for name, expr in group.features.items()
}

ALL_FEATURES = FeatureGroup(
    tallies.FACETS, {name: _FEATURE_EXPRS[name] for name in POOLED_FEATURES}
)


def _terms(rules: LedgerRules) -> dict[str, AggregateSpec]:
    return {
        "legs": tallies.total(BOTH_SIDES),
        "days": tallies.distinct(DAY, BOTH_SIDES),
        "spread_days": tallies.sum_where("1L", "amounts > 1"),
        "day_spreads": tallies.sum_where(AMOUNT_STD, "amounts > 1"),
        "partners": tallies.sum_where("1L", "counterparty != account"),
        "hours": tallies.distinct(HOUR, BOTH_SIDES),
        "channels": tallies.distinct(CHANNEL, BOTH_SIDES),
        **tallies.day_terms("all", BOTH_SIDES, rules.late_days),
        **tallies.hour_terms("all", BOTH_SIDES, rules.at_night),
    }


def _statistic_exprs(rules: LedgerRules) -> dict[str, str]:
    return {
        "span": "bigint(all_last) - all_first + 1",
        "late": tallies.late_legs_expr("all", rules.late_days),
        "other_bank": "out_other_bank_count + in_other_bank_count",
        "entropy": tallies.hour_entropy_expr("all"),
        "unknown_channel": "out_unknown_count + in_unknown_count",
    }


def definition(
    keys: Sequence[str],
    group: FeatureGroup = ALL_FEATURES,
    rules: LedgerRules = DEFAULT_RULES,
) -> ProfileSpec:
    """Build the spec for all 30 pooled features, or one feature group, keyed by ``keys``."""
    return ProfileSpec(
        keys,
        group.facets,
        "txn_amt",
        _terms(rules),
        _statistic_exprs(rules),
        group.features,
    )


def pooled_profile(
    ledger: DataFrame,
    members: DataFrame | None = None,
    group: FeatureGroup = ALL_FEATURES,
    day_range: tuple[int, int] | None = None,
    rules: LedgerRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute one feature row per cohort membership with a visible leg, keyed by ``acct``.

    Without ``members``, every account is profiled over its full history. ``day_range`` filters
    transfers to an inclusive date range.
    """
    if day_range is not None:
        ledger = ledger.filter(F.col("txn_date").between(*day_range))
    if members is None:
        keys = ["account"]
        legs = salted_legs(ledger.filter(is_usable()), rules)
    else:
        keys = [name for name in members.columns if name != "horizon"]
        legs = get_member_legs(ledger, members, rules)
    return definition(keys, group, rules).of(legs).withColumnRenamed("account", "acct")
