"""Binary classification metrics for scores that separate alerted accounts from the rest.

The input has a ``score``, a ``label`` (1 is positive; null labels are ignored) and low-cardinality
grouping columns that identify each set of scores, such as the feature or model.

A *sweep* is an array with one entry per threshold: the counts ``tp``, ``fp`` and ``fn`` and the
precision, recall and F1 of flagging ``score >= threshold``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mulescope.functions.numbers import double_literal, formulas_to_columns, record
from mulescope.plans.ordering import assign_range_slices

THRESHOLDS = tuple(percent / 100 for percent in range(10, 100, 5))
DEFAULT_THRESHOLD = 0.5

CLASS_COUNTS = {"positives": "count_if(label = 1)", "negatives": "count_if(label != 1)"}

_CLASS_SUMS = {name: f"sum({name})" for name in CLASS_COUNTS}

# Select the sweep entry with the highest F1, breaking ties by lowest threshold. Fall back to the
# default threshold if no F1 is above 0.
_BEST_THRESHOLD_EXPR = f"""aggregate(
    sweep,
    sweep[0],
    (best, next) -> if(next.f1 > best.f1, next, best),
    best -> if(best.f1 > 0, best, sweep[{THRESHOLDS.index(DEFAULT_THRESHOLD)}])
)"""


def precision_recall_f1_exprs(tp: str, fp: str, positives: str) -> dict[str, str]:
    """Build SQL expressions for precision, recall and F1; a zero denominator yields 0."""
    return {
        "precision": f"{tp} / greatest({tp} + {fp}, 1)",
        "recall": f"{tp} / greatest({positives}, 1)",
        "f1": f"2 * {tp} / greatest({tp} + {fp} + {positives}, 1)",
    }


def compute_roc_auc(
    scores_df: DataFrame, group_cols: Sequence[str], thresholds: Sequence[float] = ()
) -> DataFrame:
    """Compute each group's class counts, exact ``auc`` and, if thresholds are given, ``sweep``.

    AUC is null when only one class is present. Tied scores are aggregated first. Pairs are then
    counted within and between slices of the score range, so no task sorts an entire group.
    """
    score_counts = scores_df.groupBy(*group_cols, "score").agg(
        *formulas_to_columns(CLASS_COUNTS)
    )
    sliced_df = assign_range_slices(
        score_counts, [*group_cols, "score"], "slice"
    ).withColumn("band", _threshold_bucket(thresholds))
    bucket_cols = ["slice", "band"]
    bucket_counts = (
        sliced_df.withColumn(
            "below", _count_negatives_below([*group_cols, *bucket_cols], ["score"])
        )
        .groupBy(*group_cols, *bucket_cols)
        .agg(
            *formulas_to_columns(
                _CLASS_SUMS | {"wins": "sum(positives * (below + negatives / 2))"}
            )
        )
    )
    pair_count = "double(sum(positives)) * sum(negatives)"
    agg_exprs = _CLASS_SUMS | {
        "auc": f"try_divide(sum(wins + positives * double(below)), {pair_count})"
    }
    cumulative_df = bucket_counts.withColumn(
        "below", _count_negatives_below(group_cols, bucket_cols)
    )
    return _aggregate_threshold_sweep(cumulative_df, group_cols, agg_exprs, thresholds)


def compute_threshold_metrics(
    scores_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return a row per group for each of the 18 thresholds, with ``is_best`` marking the best."""
    bucket_counts = scores_df.groupBy(
        *group_cols, _threshold_bucket(THRESHOLDS).alias("band")
    ).agg(*formulas_to_columns(CLASS_COUNTS))
    sweep_df = _aggregate_threshold_sweep(
        bucket_counts, group_cols, _CLASS_SUMS, THRESHOLDS
    )
    metrics_df = sweep_df.selectExpr(
        *group_cols, f"{_BEST_THRESHOLD_EXPR} AS best", "inline(sweep)"
    )
    return metrics_df.selectExpr("*", "threshold = best.threshold AS is_best").drop(
        "best"
    )


def evaluate(scores_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each group's ``auc`` and its ``best_threshold`` with precision, recall and F1."""
    sweep_df = compute_roc_auc(scores_df, group_cols, THRESHOLDS).selectExpr(
        "*", f"{_BEST_THRESHOLD_EXPR} AS best"
    )
    metric_cols = ["best.precision", "best.recall", "best.f1"]
    return sweep_df.selectExpr(
        *group_cols, "auc", "best.threshold AS best_threshold", *metric_cols
    )


def _threshold_bucket(thresholds: Sequence[float]) -> Column:
    """Return the highest threshold at or below the score, or null if there is none."""
    bucket_expr = "double(NULL)"
    for threshold in map(double_literal, sorted(thresholds)):
        bucket_expr = f"if(score >= {threshold}, {threshold}, {bucket_expr})"
    return F.expr(bucket_expr)


def _count_negatives_below(
    partition_cols: Sequence[str], order_cols: Sequence[str]
) -> Column:
    window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    return F.sum("negatives").over(window) - F.col("negatives")


def _aggregate_threshold_sweep(
    bucket_counts: DataFrame,
    group_cols: Sequence[str],
    agg_exprs: dict[str, str],
    thresholds: Sequence[float],
) -> DataFrame:
    """Aggregate bucketed class counts per group, adding a ``sweep`` if thresholds are given.

    Each group has only about one bucket per threshold and slice.
    """
    if not thresholds:
        return bucket_counts.groupBy(*group_cols).agg(*formulas_to_columns(agg_exprs))
    tp, fp = (
        f"aggregate(bands, 0L, (flagged, b) -> flagged + if(b.band >= threshold, b.{name}, 0))"
        for name in CLASS_COUNTS
    )
    metric_exprs = {
        "threshold": "threshold",
        "tp": tp,
        "fp": fp,
        "fn": f"positives - {tp}",
    }
    metric_exprs |= precision_recall_f1_exprs(tp, fp, "positives")
    threshold_literals = ", ".join(map(double_literal, thresholds))
    sweep_aggs = agg_exprs | {
        "bands": "collect_list(struct(band, positives, negatives))"
    }
    sweep_expr = f"transform(array({threshold_literals}), threshold -> {record(metric_exprs)}) AS sweep"
    return (
        bucket_counts.groupBy(*group_cols)
        .agg(*formulas_to_columns(sweep_aggs))
        .selectExpr(*group_cols, *agg_exprs, sweep_expr)
    )
