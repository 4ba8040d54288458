"""One-class detection, trained on reported accounts with no negative examples."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mulescope.functions.numbers import struct_array_sql
from mulescope.models.isolation_forest import (
    DEFAULT_FOREST,
    ForestSettings,
    IsolationForest,
)
from mulescope.operators.cohorts import get_alert_members, get_listed_accounts
from mulescope.operators.contamination import (
    LEVELS,
    flag_at_levels,
    level_tag,
    score_thresholds,
)
from mulescope.operators.metrics import precision_recall_f1_exprs, compute_roc_auc
from mulescope.operators.pooled import pooled_profile
from mulescope.operators.splits import TRAIN, stratified_split
from mulescope.plans.ordering import row_numbers
from mulescope.plans.scratch import materialize
from mulescope.schemas import POOLED_FEATURES
from mulescope.sources.store import Store, Transaction

DEFAULT_LEVEL = 25


@dataclass(frozen=True)
class OneClassDetector:
    """An isolation forest with a score threshold for each contamination level.

    It is fitted on the pooled profiles of reported accounts, so inliers resemble reported accounts
    and outliers do *not*.
    """

    forest: IsolationForest
    thresholds: dict[int, float]

    @classmethod
    def fit(
        cls,
        profiles_df: DataFrame,
        levels: Sequence[int] = LEVELS,
        settings: ForestSettings = DEFAULT_FOREST,
    ) -> Self:
        """Fit on materialized profiles of reported accounts. All levels share one forest."""
        forest = IsolationForest.fit(profiles_df, POOLED_FEATURES, settings=settings)
        scores_df = materialize(forest.score(profiles_df).select("score"))
        return cls(forest, score_thresholds(scores_df, levels))

    @classmethod
    def load(cls, store: Store) -> Self:
        """Load the most recently saved detector from a store."""
        return cls(IsolationForest.load(store), dict(store.note("thresholds")))

    def save(self, transaction: Transaction) -> None:
        """Write the forest, its scaler and the thresholds."""
        self.forest.save(transaction)
        transaction.set_note("thresholds", list(self.thresholds.items()))

    def flag(
        self, profiles_df: DataFrame, level: int, inliers: bool = False
    ) -> DataFrame:
        """Add ``score``, plus the ``threshold`` and ``label`` for one contamination level."""
        return flag_at_levels(
            self.forest.score(profiles_df), {level: self.thresholds[level]}, inliers
        )


def build_alert_profiles(ledger_df: DataFrame, alerts_df: DataFrame) -> DataFrame:
    """Build and materialize the pooled profile of each reported account as of its cutoff."""
    return materialize(
        pooled_profile(ledger_df, get_alert_members(alerts_df)).drop("cohort")
    )


def build_unreported_profiles(ledger_df: DataFrame, alerts_df: DataFrame) -> DataFrame:
    """Build pooled profiles for all accounts that were never reported."""
    reported_df = get_listed_accounts(alerts_df).withColumnRenamed("account", "acct")
    return pooled_profile(ledger_df).join(reported_df, "acct", "left_anti")


def screen_accounts(
    ledger_df: DataFrame, alerts_df: DataFrame, level: int = DEFAULT_LEVEL
) -> DataFrame:
    """Rank all unreported accounts by similarity to reported accounts, most similar first."""
    detector = OneClassDetector.fit(build_alert_profiles(ledger_df, alerts_df), [level])
    flagged_df = detector.flag(
        build_unreported_profiles(ledger_df, alerts_df), level, inliers=True
    )
    scores_df = materialize(
        flagged_df.selectExpr("acct", "score", "threshold", "label AS like_alert")
    )
    return row_numbers(scores_df, ["score", "acct"], "rank")


def backtest(
    ledger_df: DataFrame, alerts_df: DataFrame, levels: Sequence[int] = LEVELS
) -> DataFrame:
    """Evaluate each level on a 20% holdout of reported accounts plus all unreported accounts.

    Return two rows per level: one for flagging outliers and one for flagging inliers.
    """
    reported_df = build_alert_profiles(ledger_df, alerts_df).withColumn(
        "label", F.lit(1)
    )
    split_df = stratified_split(reported_df, key="acct")
    is_train = F.col("split") == TRAIN
    detector = OneClassDetector.fit(split_df.filter(is_train), levels)
    unreported_df = build_unreported_profiles(ledger_df, alerts_df).withColumn(
        "label", F.lit(0)
    )
    test_df = split_df.filter(~is_train).drop("split").unionByName(unreported_df)
    # Outliers score strictly above the threshold, which is equivalent to >= the next larger double.
    min_outlier_scores = [
        math.nextafter(detector.thresholds[level], math.inf) for level in levels
    ]
    metrics_sql = struct_array_sql(
        row
        for i, level in enumerate(levels)
        for row in _iter_flag_metric_exprs(level, i)
    )
    return compute_roc_auc(
        detector.forest.score(test_df), [], min_outlier_scores
    ).selectExpr(f"inline({metrics_sql})")


def _iter_flag_metric_exprs(level: int, sweep_index: int) -> Iterator[dict[str, str]]:
    outlier_tp = f"sweep[{sweep_index}].tp"
    outlier_fp = f"sweep[{sweep_index}].fp"
    exprs_by_flag = {
        "outlier": (outlier_tp, outlier_fp, "auc"),
        "inlier": (
            f"(positives - {outlier_tp})",
            f"(negatives - {outlier_fp})",
            "1 - auc",
        ),
    }
    for flag, (tp, fp, auc) in exprs_by_flag.items():
        yield {
            "level": f"'{level_tag(level)}'",
            "flag": f"'{flag}'",
            "positives": "positives",
            "negatives": "negatives",
            "tp": tp,
            "fp": fp,
            **precision_recall_f1_exprs(tp, fp, "positives"),
            "auc": auc,
        }
