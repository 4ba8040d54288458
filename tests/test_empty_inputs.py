"""Tests that queries return their usual schema on empty or insufficient input."""

import pytest

from mulescope.queries import (
    evaluation,
    ledger,
    pooled,
)
from tests.tables import make_labelled_rows, write_tables


def test_contamination_sweep_reports_thresholds_with_no_rows_to_score(spark, tmp_path):
    data_dir = write_tables(tmp_path, train_features=make_labelled_rows(4, 4))
    rows = evaluation.contamination_sweep(spark, data_dir).collect()
    assert [tuple(row[4:]) for row in rows] == [(0, 0, None)] * 31 * 5
