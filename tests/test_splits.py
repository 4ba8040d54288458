import math
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mulescope.operators.splits import (
    ClassCounts,
    assign_stratified_folds,
    stratified_split,
)
from tests.tables import make_df


def accounts(spark, count: int, positives: int):
    rows = [(f"{i:05d}", int(i < positives)) for i in range(count)]
    return make_df(spark, {"account": "string", "label": "int"}, rows)


def held_out(df, **options) -> set:
    return set(stratified_split(df, **options).filter("split = 'validation'").collect())


@settings(database=None)
@given(st.integers(0, 10**12), st.integers(1, 10**12))
def test_holdout_counts_preserve_class_proportions(positives, negatives):
    total = positives + negatives
    holdout = ClassCounts(positives, negatives).held_out()
    assert sum(holdout) == math.ceil(Fraction(total, 5))
    assert holdout.positives == math.floor(
        Fraction(sum(holdout) * positives, total) + Fraction(1, 2)
    )
    assert holdout.positives <= positives and holdout.negatives <= negatives


@pytest.mark.parametrize(
    ("count", "positives", "expected"),
    [(100, 10, {1: 2, 0: 18}), (8, 2, {1: 1, 0: 1}), (1001, 0, {0: 201}), (0, 0, {})],
)
def test_split_holds_out_exact_class_counts(spark, count, positives, expected):
    assert (
        Counter(row.label for row in held_out(accounts(spark, count, positives)))
        == expected
    )


def test_split_depends_on_seed_but_not_row_order(spark):
    df = accounts(spark, 5000, 500)
    validation_rows = held_out(df)
    assert (
        held_out(df.orderBy("account", ascending=False).repartition(5))
        == validation_rows
    )
    assert 150 < len(held_out(df, seed=7) & validation_rows) < 250
    quintile_counts = Counter(int(row.account) // 1000 for row in validation_rows)
    assert all(160 < count < 240 for count in quintile_counts.values())


def test_folds_are_balanced_within_each_class(spark):
    folds_df = assign_stratified_folds(accounts(spark, 103, 12))
    fold_sizes = Counter((row.label, row.fold) for row in folds_df.collect())
    assert [fold_sizes[1, fold] for fold in range(1, 6)] == [3, 3, 2, 2, 2]
    assert [fold_sizes[0, fold] for fold in range(1, 6)] == [19, 18, 18, 18, 18]
