"""Test the directional and pooled profiles on small ledgers with hand-computed results."""

import statistics

import pytest

from mulescope.operators import cohorts
from mulescope.operators.directional import directional_profile
from mulescope.operators.pooled import pooled_profile
from mulescope.rules import LedgerRules
from mulescope.schemas import ALERTS, LEDGER, LEDGER_TABLE, PREDICT
from tests.compare import assert_same_rows
from tests.tables import make_df, make_edge_case_tables, make_transfer

# Covers both night window boundaries, a leg exactly a week before the last, a transfer on the
# cutoff day, a self-transfer, send-only and receive-only accounts, a null amount and channel,
# an unparseable time and a day number above 31.
TRANSFERS = [
    ("S", "02", "A", "01", 100.0, 3, "09:00:00", "01"),
    ("A", "01", "B", "01", 60.0, 3, "22:00:00", "UNK"),
    ("A", "01", "R", "02", 30.0, 3, "05:59:59", "02"),
    ("B", "01", "A", "01", None, 4, "21:59:59", None),
    ("A", "01", "A", "01", 10.0, 10, "06:00:00", "01"),
    ("A", "01", "R", "02", 50.0, 11, "bad", "01"),
    ("B", "01", "R", "02", 20.0, 40, "12:00:00", "UNK"),
]

# Values for accounts A, B, R and S, in that order.
EXPECTED_DIRECTIONAL = {
    "total_transactions": (7, 3, 3, 1),
    "total_inflow": (110, 60, 100, 0),
    "total_outflow": (150, 20, 0, 100),
    "avg_out_amt": (37.5, 10, 0, 100),
    "avg_in_amt": (36.666667, 60, 33.333333, 0),
    "std_out_amt": (22.173558, 14.142136, 0, 0),
    "min_out_amt": (10, 0, 0, 100),
    "max_out_amt": (60, 20, 0, 100),
    "net_flow": (-40, 40, 100, -100),
    "turnover_ratio": (1.351351, 0.327869, 0, 100),
    "days_span": (9, 38, 41, 4),
    "total_active_days": (3, 2, 1, 1),
    "txn_frequency": (0.7, 0.076923, 0.071429, 0.2),
    "first_date": (3, 3, 0, 0),
    "last_date": (11, 40, 40, 3),
    "late_txn_ratio": (0.583333, 0.75, 0.333333, 1),
    "unique_recipients": (3, 2, 0, 1),
    "unique_senders": (3, 1, 2, 0),
    "total_counterparties": (6, 3, 2, 1),
    "counterparty_concentration": (1, 0.75, 1, 0.5),
    "night_txn_ratio": (0.25, 0.5, 0.333333, 0),
    "time_entropy": (1.584963, 0.5, 1, 0),
    "other_bank_ratio": (0.416667, 0.25, 0, 0),
    "unk_channel_ratio": (0.125, 0.75, 0.333333, 0),
    "quick_transfer_ratio": (0.5, 0, 0, 0),
    "cross_bank_intensity": (0.029167, 0.0075, 0, 0),
    "late_activity_intensity": (1.020833, 0.75, 0.5, 0.5),
    "avg_daily_inflow": (27.5, 20, 50, 0),
    "avg_daily_outflow": (37.5, 6.666667, 0, 50),
    "out_txn_count": (4, 2, 0, 1),
    "in_txn_count": (3, 1, 3, 0),
}

# Values for A before its day 10 cutoff, A's full history and R's full history, in that order.
EXPECTED_POOLED = {
    "total_transactions": (4, 6, 2),
    "total_inflow": (100, 110, 50),
    "total_outflow": (90, 100, 0),
    "avg_transaction_amt": (63.333333, 42, 25),
    "min_transaction_amt": (30, 10, 20),
    "max_transaction_amt": (100, 100, 30),
    "std_transaction_amt": (35.118846, 38.340579, 7.071068),
    "active_days": (2, 3, 2),
    "first_txn_date": (3, 3, 3),
    "last_txn_date": (4, 10, 40),
    "days_span": (2, 8, 38),
    "late_transaction_count": (4, 3, 1),
    "late_transaction_ratio": (1, 0.5, 0.5),
    "net_flow": (10, 10, 50),
    "turnover_ratio": (0.9, 0.909091, 0),
    "unique_counterparty_count": (3, 3, 2),
    "counterparty_concentration": (1, 1.5, 0.666667),
    "other_bank_count": (2, 2, 0),
    "other_bank_ratio": (0.5, 0.333333, 0),
    "night_transaction_count": (2, 2, 1),
    "night_transaction_ratio": (0.5, 0.333333, 0.5),
    "time_entropy": (2, 2.251629, 1),
    "channel_diversity": (3, 3, 2),
    "unk_channel_ratio": (0.25, 0.166667, 0.5),
    "cross_bank_intensity": (1.5, 1, 0),
    "late_activity_intensity": (1.999999, 1, 0.5),
    "txn_frequency": (1.999999, 0.75, 0.052632),
    "avg_daily_inflow": (49.999975, 36.666654, 24.999988),
    "avg_daily_outflow": (44.999978, 33.333322, 0),
    "txn_amt_std_by_day": (35.118846, 17.559423, None),
}


@pytest.fixture
def ledger(spark):
    return make_df(spark, LEDGER, TRANSFERS)


@pytest.fixture
def members(spark):
    alerts = make_df(spark, ALERTS, [(1, "A", 10), (2, "S", 3)])
    return cohorts.union_cohorts(
        alerts, make_df(spark, PREDICT, [("A",), ("R",), ("GHOST",)])
    )


def assert_features(rows, expected):
    for feature, values in expected.items():
        assert tuple(row[feature] for row in rows) == pytest.approx(
            values, abs=1e-6
        ), feature


def test_directional_features(ledger):
    profile = directional_profile(ledger)
    assert profile.columns == ["account", *EXPECTED_DIRECTIONAL]
    assert_features(sorted(profile.collect()), EXPECTED_DIRECTIONAL)


def test_pooled_features(ledger, members):
    profile = pooled_profile(ledger, members)
    rows = sorted(profile.collect())
    assert profile.columns == ["cohort", "acct", *EXPECTED_POOLED]
    assert [row[:2] for row in rows] == [
        ("alert", "A"),
        ("predict", "A"),
        ("predict", "R"),
    ]
    assert_features(rows, EXPECTED_POOLED)


def test_alert_profile_ignores_transfers_on_or_after_cutoff(spark, ledger, members):
    post_cutoff = make_df(
        spark, LEDGER, [make_transfer("A", "Z", 1e6, day) for day in (10, 11, 99)]
    )
    alert_members = members.filter("cohort = 'alert'")
    expected = pooled_profile(ledger, alert_members)
    assert_same_rows(pooled_profile(ledger.union(post_cutoff), alert_members), expected)


@pytest.mark.parametrize("profile", [directional_profile, pooled_profile])
def test_salting_hot_keys_does_not_change_features(spark, request, profile):
    duplicates = [
        make_transfer("hub", "other hub", cents / 100) for cents in (1, 1, 2, 7)
    ] * 30
    ledger = make_df(
        spark, LEDGER, make_edge_case_tables()[LEDGER_TABLE] + duplicates
    ).repartition(6)
    unsalted_rows = profile(ledger).collect()
    request.getfixturevalue("as_if_large")
    assert_same_rows(profile(ledger), unsalted_rows)


def test_directional_profile_applies_custom_rules(ledger):
    rules = LedgerRules(
        21, 0, other_bank_types=("01",), unknown_channel="02", late_days=30
    )
    receiver_rows = (
        directional_profile(ledger, rules=rules).filter("account = 'R'").collect()
    )
    expected = {
        "night_txn_ratio": (0,),
        "other_bank_ratio": (1,),
        "unk_channel_ratio": (1 / 3,),
        "late_txn_ratio": (2 / 3,),
    }
    assert_features(receiver_rows, expected)


def test_stddev_is_numerically_stable_for_large_nearly_equal_amounts(spark):
    amounts = {
        "close": [1e9 + cents / 100 for cents in range(30)],
        "same": [1e12 + 0.1] * 30,
    }
    transfers = [
        make_transfer(account, "bank", amount, day=i * i % 7)
        for account, values in amounts.items()
        for i, amount in enumerate(values)
    ]
    profile = directional_profile(make_df(spark, LEDGER, transfers))
    stddev_by_account = dict(profile.select("account", "std_out_amt").collect())
    assert stddev_by_account["close"] == pytest.approx(
        statistics.stdev(amounts["close"]), abs=1e-6
    )
    assert stddev_by_account["same"] == 0


def test_turnover_is_zero_for_inflow_of_minus_one_despite_rounding_error(spark):
    transfers = [make_transfer("X", "A", amount) for amount in (100.1, 200.2, -301.3)]
    profile = directional_profile(
        make_df(spark, LEDGER, [*transfers, make_transfer("A", "X")])
    )
    assert profile.filter("account = 'A'").first().turnover_ratio == 0
