"""Test that each sketch estimate is within its stated error bound of the exact result."""

import numpy as np
import pandas as pd
import pytest

from mulescope.operators import sketches
from mulescope.queries import estimates
from mulescope.queries.evaluation_sql import FEATURE_AUC
from mulescope.queries.ledger_sql import LEGS
from tests.compare import assert_same_rows, run_duckdb_sql
from tests.tables import make_labelled_rows, write_tables

EXACT_COUNTERPARTIES = f"""
SELECT account, count(*), count(DISTINCT counterparty) FILTER (side = 'out'),
    count(DISTINCT counterparty) FILTER (side = 'in'),
    count(DISTINCT counterparty) FILTER (counterparty != account)
FROM ({LEGS}) GROUP BY account
"""


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, samples, odd_dir):
    return str(samples / "sf0.1") if request.param == "sample" else odd_dir


def test_approx_counterparty_counts_are_within_tolerance(spark, data_dir):
    exact = sorted(run_duckdb_sql(EXACT_COUNTERPARTIES, data_dir)[1])
    estimated = sorted(estimates.approx_counterparty_counts(spark, data_dir).collect())
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    np.testing.assert_allclose(
        [row[2:] for row in estimated], [row[2:] for row in exact], rtol=0.04
    )


def test_finds_hubs_when_account_count_exceeds_sketch_capacity(spark):
    ledger = spark.range(0, 300_000, numPartitions=3).selectExpr(
        "if(id % 250 = 0, 'over', if(id % 501 = 1, 'under', concat('s', id))) AS from_acct",
        "if(id % 3 = 0, 'hub', concat('r', id)) AS to_acct",
        *[
            f"'01' AS {name}"
            for name in ("from_acct_type", "to_acct_type", "channel_type")
        ],
        "'12:00:00' AS txn_time",
        "1D AS txn_amt",
        "1 AS txn_date",
    )
    hubs = sketches.find_hub_accounts(ledger).collect()
    assert {row.total_legs for row in hubs} == {600_000}
    leg_counts = {row.account: row.legs for row in hubs}
    assert leg_counts == pytest.approx({"hub": 100_000, "over": 1_200}, abs=300)


def test_approx_thresholds_are_within_rank_tolerance(spark, data_dir):
    features_pdf = pd.read_parquet(f"{data_dir}/train_features.parquet").fillna(0)
    estimated = estimates.approx_contamination_thresholds(spark, data_dir).collect()
    assert len(estimated) == 31 * 5
    for feature, level, num_accounts, threshold in estimated:
        rank = (1 - int(level) / 100) * num_accounts
        tolerance = 0.0005 * num_accounts + 1
        assert num_accounts == len(features_pdf)
        assert (features_pdf[feature] < threshold).sum() <= rank + tolerance
        assert (features_pdf[feature] <= threshold).sum() >= rank - tolerance


def test_approx_auc_is_within_tolerance(spark, data_dir):
    exact = sorted(run_duckdb_sql(FEATURE_AUC, data_dir)[1])
    estimated = sorted(estimates.approx_feature_auc(spark, data_dir).collect())
    assert_same_rows([row[:3] for row in estimated], [row[:3] for row in exact])
    assert [row.auc for row in estimated] == pytest.approx(
        [row[3] for row in exact], abs=0.003
    )


@pytest.mark.parametrize("positives", [0, 9])
def test_approx_auc_is_null_for_single_class(spark, tmp_path, positives):
    data_dir = write_tables(tmp_path, train_features=make_labelled_rows(9, positives))
    estimated = estimates.approx_feature_auc(spark, data_dir).collect()
    assert [tuple(row[1:]) for row in estimated] == [
        (positives, 9 - positives, None)
    ] * 31
