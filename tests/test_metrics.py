import random

import numpy as np
import pytest

from mulescope.operators import metrics
from tests.tables import make_df

SCORED_SCHEMA = {"fit": "string", "label": "int", "score": "double"}
RESULTS_SCHEMA = {"model": "string", "n_features": "int", "f1": "double"}


def test_evaluate_returns_auc_and_best_threshold(spark):
    cases = {
        "mixed": [(1, 0.92), (1, 0.62), (0, 0.62), (1, 0.33), (0, 0.22), (0, 0.04)],
        "low": [(1, 0.09), (0, 0.01)],
        "on the grid": [(1, 0.15), (0, 0.1)],
        "apart": [(1, 0.9), (0, 0.3)],
        "one class": [(0, 0.7)],
    }
    scored_df = make_df(
        spark,
        SCORED_SCHEMA,
        [(name, *row) for name, rows in cases.items() for row in rows],
    )
    actual = {
        row.fit: tuple(row[1:])
        for row in metrics.evaluate(scored_df, ["fit"]).collect()
    }
    assert actual["mixed"] == pytest.approx((5 / 6, 0.25, 0.75, 1, 6 / 7))
    assert actual["low"] == (1, 0.5, 0, 0, 0)
    assert actual["on the grid"] == (1, 0.15, 1, 1, 1)
    assert actual["apart"] == (1, 0.35, 1, 1, 1)
    assert actual["one class"] == (None, 0.5, 0, 0, 0)


def test_auc_across_partitions_matches_pairwise_calculation(spark, uncoalesced):
    rng = random.Random(0)
    rows = [("all", i % 2, round(rng.gauss(i % 2), 1)) for i in range(1500)]
    scores = np.array([score for *_, score in rows])
    expected = (np.sign(scores[1::2, None] - scores[::2]).mean() + 1) / 2
    actual = metrics.compute_roc_auc(
        make_df(spark, SCORED_SCHEMA, rows), ["fit"]
    ).first()
    assert actual.auc == pytest.approx(expected)
