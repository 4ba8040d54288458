"""Test queries on a small synthetic dataset against hand-computed results."""

import math

import pytest

from mulescope.queries import directional, evaluation, ledger, network
from mulescope.schemas import DIRECTIONAL_FEATURES
from tests.compare import assert_same_rows
from tests.tables import write_tables

# "m" receives money from "v", forwards it to "c" at another bank, and is reported on day 10.
TRANSFERS = [
    ("v", "01", "m", "01", 100.0, 1, "23:00:00", "UNK"),
    ("v", "01", "m", "01", 100.0, 1, "23:00:00", "UNK"),
    ("m", "01", "c", "02", 150.0, 2, "1:00:00", "01"),
    ("v", "01", "m", "01", 40.0, 9, "12:00:00", "01"),
    ("m", "01", "c", "2", math.nan, 9, "11:00:00", None),
    ("m", "01", "m", "01", -5.0, 10, "12:00:00", "01"),
    (None, "01", "u", "01", 7.0, None, "24:00:00", "01"),
]
ALERTS = [(1, "m", 3), (2, "m", 10), (3, "c", None), (4, "ghost", 5), (5, None, 5)]
PREDICT = [("c",), ("c",), ("u",), (None,)]

# Maps each account to (label, net_flow, days_span). All other features are 0.
LABELLED = {
    "p": (1, 9.0, 1.0),
    "q": (1, 2.0, 4.0),
    "r": (0, 5.0, None),
    "s": (0, math.nan, 1.0),
}
RANKING = [
    (1, "leaf_capped", "days_span", 1.0),
    (2, "depthwise", "net_flow", 0.1),
    (3, "depthwise", "days_span", 0.9),
]

# Maps each query to (columns to compare, filter condition, expected rows).
CASES = {
    ledger.account_legs: (
        "side counterparty txn_amt txn_hour is_night is_other_bank is_unk is_late",
        "account IN ('m', 'u')",
        [
            *[("in", "v", 100.0, 23, 1, 0, 1, 0)] * 2,
            ("out", "c", 150.0, 1, 1, 1, 0, 0),
            ("in", "v", 40.0, 12, 0, 0, 0, 1),
            ("out", "c", None, 11, 0, 1, 0, 1),
            ("out", "m", -5.0, 12, 0, 0, 0, 1),
            ("in", "m", -5.0, 12, 0, 0, 0, 1),
            ("in", None, 7.0, None, 0, 0, 0, 0),
        ],
    ),
    ledger.cohort_legs: (
        "cohort acct side txn_date is_late",
        "true",
        [
            *[("alert", "m", "in", 1, 0)] * 2,
            ("alert", "m", "out", 2, 0),
            ("alert", "m", "in", 9, 1),
            ("alert", "m", "out", 9, 1),
            ("predict", "c", "in", 2, 0),
            ("predict", "c", "in", 9, 1),
        ],
    ),
    ledger.list_coverage: (
        "*",
        "true",
        [
            ("alert", "m", 7, 5, "profiled", False),
            ("alert", "c", 2, 0, "no_cutoff", True),
            ("alert", "ghost", 0, 0, "no_transfers", False),
            ("predict", "c", 2, 2, "profiled", True),
            ("predict", "u", 1, 0, "unparseable", False),
        ],
    ),
    # No transfer is missing a receiver; every other data quality issue occurs exactly once.
    ledger.ledger_quality_report: (
        "transfers share",
        "true",
        [(0, 0.0), *[(1, 1 / 7)] * 9],
    ),
    ledger.dataset_summary: ("*", "true", [(7, 6, 4, 3, 2, 2, 1, 2, 0.5)]),
    directional.timed_pass_through: (
        "*",
        "true",
        [("m", 3, 2, 0.5, 7200.0), ("c", 2, 0, 0.0, None)],
    ),
    directional.rolling_week_activity: (
        "*",
        "account = 'm'",
        [
            ("m", 1, 2, 200.0, 0.0, 2, 1.0),
            ("m", 2, 3, 200.0, 150.0, 3, 1.0),
            ("m", 9, 2, 40.0, 0.0, 5, 0.4),
            ("m", 10, 4, 35.0, -5.0, 7, 4 / 7),
        ],
    ),
    directional.top_pass_through_accounts: ("*", "true", [(9, 1, "m", 1, 1, 1, True)]),
    directional.training_set_before_alert: (
        "account label total_transactions total_inflow total_outflow last_date unique_recipients",
        "true",
        [("m", 1, 5, 240.0, 150.0, 9, 1), ("v", 0, 3, 0.0, 240.0, 9, 1)],
    ),
    directional.directional_profile_corrected: (
        "account first_date last_date days_span total_active_days txn_frequency avg_daily_inflow",
        "account != 'v'",
        [
            ("m", 1, 10, 10, 4, 7 / 11, 47.0),
            ("c", 2, 9, 8, 2, 2 / 9, 50.0),
            ("u", 0, 0, 1, 1, 0.5, 3.5),
        ],
    ),
    directional.alert_feature_contrast: (
        "label accounts mean p25 p50 p75",
        "feature = 'net_flow'",
        [(1, 1, *[90.0] * 4), (0, 1, *[-240.0] * 4)],
    ),
    directional.feature_drift: (
        "feature earlier_mean earlier_std current_mean shift",
        "feature IN ('net_flow', 'in_txn_count')",
        [
            ("net_flow", 4.0, 11.5**0.5, 1.75, -2.25 / 11.5**0.5),
            ("in_txn_count", 0.0, 0.0, 1.75, 1.75),
        ],
    ),
    network.counterparty_pairs: (
        "*",
        "true",
        [
            ("v", "m", 3, 0, 240.0, 0.0, 1, 9),
            ("m", "v", 0, 3, 0.0, 240.0, 1, 9),
            ("m", "c", 2, 0, 150.0, 0.0, 2, 9),
            ("c", "m", 0, 2, 0.0, 150.0, 2, 9),
        ],
    ),
    network.alert_exposure: (
        "*",
        "true",
        [
            ("v", 0, 1, 1, 1.0, 240.0, 0.0),
            ("m", 1, 2, 1, 0.5, 150.0, 0.0),
            ("c", 1, 1, 1, 1.0, 0.0, 150.0),
        ],
    ),
    evaluation.selection_matrix: (
        "*",
        "label = 0",
        [
            ("r", 0, ["net_flow", "days_span"], [5.0, 0.0]),
            ("s", 0, ["net_flow", "days_span"], [0.0, 1.0]),
        ],
    ),
    # Accounts p, q, r and s score 6/8, 2/8, 4/8, 0 by net_flow, and 2/8, 6/8, 0, 2/8 by days_span.
    evaluation.baseline_prefix_sweep: (
        "model n_features auc best_threshold precision recall f1 is_best",
        "true",
        [
            ("depthwise", 1, 0.75, 0.1, 2 / 3, 1.0, 0.8, False),
            ("depthwise", 2, 1.0, 0.3, 1.0, 1.0, 1.0, True),
            ("leaf_capped", 1, 0.875, 0.1, 2 / 3, 1.0, 0.8, True),
        ],
    ),
    evaluation.comparison_curves: (
        "n_features depthwise_auc leaf_capped_auc depthwise_best leaf_capped_best",
        "true",
        [(1, 0.75, 0.875, False, True), (2, 1.0, None, True, False)],
    ),
    # The ranks are 4, 2, 3, 1 by net_flow, and 2.5, 4, 1, 2.5 by days_span.
    evaluation.feature_correlations: (
        "*",
        "pearson IS NOT NULL OR spearman IS NOT NULL",
        [("days_span", "net_flow", -7 / (46 * 9) ** 0.5, -1.5 / (5 * 4.5) ** 0.5)],
    ),
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    defaults = dict.fromkeys(DIRECTIONAL_FEATURES, 0.0)
    labelled_rows = [
        (
            account,
            label,
            *(defaults | {"net_flow": net_flow, "days_span": days_span}).values(),
        )
        for account, (label, net_flow, days_span) in LABELLED.items()
    ]
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        acct_transaction=TRANSFERS,
        acct_alert=ALERTS,
        acct_predict=PREDICT,
        train_features=labelled_rows,
        feature_ranking=RANKING,
    )


@pytest.mark.parametrize("query", CASES)
def test_query_matches_hand_computed_result(spark, data_dir, query):
    columns, condition, expected = CASES[query]
    assert_same_rows(
        query(spark, data_dir).filter(condition).select(columns.split()), expected
    )


def test_infinite_value_gives_null_pearson_but_valid_spearman(spark, tmp_path):
    first_two_features = [(1, 1e300), (2, 0), (3, 0), (math.inf, -1e300)]
    rows = [
        (str(n), 0, *values, *[n] * 29) for n, values in enumerate(first_two_features)
    ]
    result_df = evaluation.feature_correlations(
        spark, write_tables(tmp_path, train_features=rows)
    )
    correlations = {
        row.feature_b: row[2:]
        for row in result_df.filter("feature_a = 'net_flow'").collect()
    }
    assert correlations["total_transactions"] == (None, pytest.approx(1))
    assert correlations["total_inflow"] == pytest.approx((-3 / 10**0.5, -3 / 10**0.5))
