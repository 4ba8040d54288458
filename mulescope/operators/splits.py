"""Stratified random splits of labelled accounts with exact per-class counts.

Assignment is deterministic for a given seed and set of accounts and labels, regardless of row
order or partitioning.
"""

from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mulescope.functions.numbers import formulas_to_columns
from mulescope.operators.metrics import CLASS_COUNTS
from mulescope.plans.literals import create_small_table
from mulescope.plans.ordering import seeded_hash, rank_by_hash

TRAIN = "train"
VALIDATION = "validation"
SEED = 42
VALIDATION_PERCENT = 20


class ClassCounts(NamedTuple):
    """Counts of positive (label 1) and negative (any other label) accounts."""

    positives: int
    negatives: int

    @classmethod
    def of(cls, labelled_df: DataFrame) -> Self:
        """Count the positive and negative rows in a DataFrame."""
        return cls(*labelled_df.agg(*formulas_to_columns(CLASS_COUNTS)).first())

    @property
    def positive_weight(self) -> float:
        """The positive-class training weight that gives both classes equal total weight."""
        return self.negatives / (self.positives + 1e-10)

    def held_out(self, percent: int = VALIDATION_PERCENT) -> Self:
        """Return the class counts for a stratified holdout of ``percent``% of rows, rounded up."""
        row_count = self.positives + self.negatives
        holdout_size = -(-row_count * percent // 100)
        positives = (
            (2 * holdout_size * self.positives + row_count) // (2 * row_count)
            if row_count
            else 0
        )
        return type(self)(positives, holdout_size - positives)

    def without(self, subset: Self) -> Self:
        """Return the class counts that remain after subtracting ``subset``."""
        return type(self)(
            self.positives - subset.positives, self.negatives - subset.negatives
        )


def stratified_split(
    labelled_df: DataFrame,
    key: str = "account",
    percent: int = VALIDATION_PERCENT,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split``: 'validation' for an exact share of each class, and 'train' for the rest.

    Only the keys are ranked, to find each class's holdout boundary. The full table is not shuffled:
    each row compares its own hash with the boundary hash.
    """
    holdout_counts = ClassCounts.of(labelled_df).held_out(percent)
    key_hash = seeded_hash(key, seed)
    ranked_df = _rank_within_class(labelled_df.select(key, "label"), key, seed)
    boundaries = ranked_df.filter(
        f"before + 1 = if(_positive, {holdout_counts.positives}, {holdout_counts.negatives})"
    )
    is_holdout = F.lit(False)
    for is_positive, boundary_hash, boundary_key in boundaries.select(
        "_positive", key_hash, key
    ).collect():
        within_boundary = (key_hash < boundary_hash) | (
            (key_hash == boundary_hash) & (F.col(key) <= boundary_key)
        )
        is_holdout |= (_is_positive() == is_positive) & within_boundary
    return labelled_df.withColumn(
        "split", F.when(is_holdout, VALIDATION).otherwise(TRAIN)
    )


def assign_stratified_folds(
    labelled_df: DataFrame, key: str = "account", num_folds: int = 5, seed: int = SEED
) -> DataFrame:
    """Add a 1-based ``fold`` column; within each class, fold sizes differ by at most one."""
    fold_expr = f"int(before % {num_folds}) + 1 AS fold"
    return _rank_within_class(labelled_df, key, seed).selectExpr(
        *labelled_df.columns, fold_expr
    )


def compute_class_balance(
    labelled_df: DataFrame, percent: int = VALIDATION_PERCENT
) -> DataFrame:
    """Return the size and class balance of the full table and each ``stratified_split`` subset."""
    total_counts = ClassCounts.of(labelled_df)
    validation_counts = total_counts.held_out(percent)
    train_counts = total_counts.without(validation_counts)
    splits_df = create_small_table(
        labelled_df.sparkSession,
        [
            ("all", *total_counts, None),
            (TRAIN, *train_counts, train_counts.positive_weight),
            (VALIDATION, *validation_counts, None),
        ],
        "split string, positives bigint, negatives bigint, positive_weight double",
    )
    return splits_df.selectExpr(
        "split",
        "positives + negatives AS accounts",
        f"try_divide(positives + negatives, {sum(total_counts)}) AS share",
        "positives",
        "negatives",
        "try_divide(positives, positives + negatives) AS positive_rate",
        "positive_weight",
    )


def _is_positive() -> Column:
    return F.expr("label <=> 1")


def _rank_within_class(labelled_df: DataFrame, key: str, seed: int) -> DataFrame:
    flagged_df = labelled_df.withColumn("_positive", _is_positive())
    return rank_by_hash(flagged_df, ["_positive"], key, seed)
