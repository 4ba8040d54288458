"""Walk-forward backtesting: train as of each past cutoff and evaluate on the following days."""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mulescope.errors import NotEnoughData
from mulescope.functions.numbers import formulas_to_columns
from mulescope.jobs.outcome import JobResult
from mulescope.jobs.profiles import SNAPSHOT_CUTOFFS
from mulescope.models.boosted_trees import BoostingSettings
from mulescope.models.boosting import PRESETS, FitSpec, fit_boosters
from mulescope.operators import directional
from mulescope.operators.legs import salted_legs
from mulescope.operators.metrics import CLASS_COUNTS, THRESHOLDS, compute_roc_auc
from mulescope.operators.splits import ClassCounts
from mulescope.operators.tallies import with_hours
from mulescope.plans.scratch import materialize
from mulescope.schemas import DEPTHWISE, DIRECTIONAL_FEATURES
from mulescope.sources.csv_tables import write_csv
from mulescope.sources.inputs import InputTables
from mulescope.sources.outputs import write_parquet

SCORES = "backtest_scores.parquet"
METRICS = "backtest_metrics.csv"


def walk_forward(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    cutoff_dates: Sequence[int] = SNAPSHOT_CUTOFFS,
    horizon_days: int = 30,
    settings: BoostingSettings = PRESETS[DEPTHWISE],
) -> JobResult:
    """Train a model as of each cutoff date and predict which accounts are reported next.

    To prevent leakage, each model trains only on earlier snapshots whose horizon has elapsed, so
    data from the cutoff onward cannot affect its scores. Cutoffs missing a training class are skipped.
    """
    inputs = InputTables(spark, input_dir)
    snapshots = materialize(
        _build_labelled_snapshots(
            inputs.ledger, inputs.alerts, cutoff_dates, horizon_days
        )
    )
    class_counts = (
        snapshots.groupBy("cutoff_date")
        .agg(*formulas_to_columns(CLASS_COUNTS))
        .collect()
    )

    def get_train_counts(day: int) -> ClassCounts:
        train_counts = [
            row for row in class_counts if row.cutoff_date <= day - horizon_days
        ]
        return ClassCounts(
            *[sum(row[name] for row in train_counts) for name in ClassCounts._fields]
        )

    days = [day for day in sorted(set(cutoff_dates)) if all(get_train_counts(day))]
    if not days:
        raise NotEnoughData("no cutoff day has earlier accounts of both classes")
    fit_specs = [
        FitSpec(settings, DIRECTIONAL_FEATURES, f"cutoff_date <= {d - horizon_days}")
        for d in days
    ]
    scored_dfs = [
        booster.score(snapshots.filter(F.col("cutoff_date") == day)).selectExpr(
            "cutoff_date",
            "account",
            "total_transactions",
            "label",
            "score",
            f"{sum(get_train_counts(day))}L AS train_rows",
            f"{get_train_counts(day).positives}L AS train_positives",
        )
        for day, booster in zip(days, fit_boosters(snapshots, fit_specs), strict=True)
    ]
    write_parquet(reduce(DataFrame.union, scored_dfs), f"{output_dir}/{SCORES}")
    scores = spark.read.parquet(f"{output_dir}/{SCORES}")

    metrics = materialize(compute_roc_auc(scores, ["cutoff_date"], THRESHOLDS))
    threshold_metrics = metrics.selectExpr(
        "cutoff_date", "auc", "inline(sweep)"
    ).coalesce(1)
    sorted_metrics = threshold_metrics.sortWithinPartitions("cutoff_date", "threshold")
    write_csv(sorted_metrics, f"{output_dir}/{METRICS}")
    report = [row.asDict(recursive=True) for row in sorted(metrics.collect())]
    return JobResult(scores, {"cutoffs": report})


def _build_labelled_snapshots(
    ledger: DataFrame, alerts: DataFrame, cutoff_dates: Sequence[int], horizon_days: int
) -> DataFrame:
    """Profile the accounts unreported at each cutoff, labelled 1 if reported within the horizon."""
    spec = replace(directional.definition(), keys=["cutoff_date", "account"])
    days = sorted(set(cutoff_dates))
    legs = salted_legs(ledger.filter(F.col("txn_date") < days[-1])).transform(
        with_hours
    )
    # Shuffle each leg only once, sizing partitions for the explode by cutoff date that follows.
    shuffled = replace(legs, size=legs.size * len(days)).shuffled()
    exploded = shuffled.withColumn("cutoff_date", F.explode(F.lit(days)))
    profiles = spec.describe(spec.totals(exploded.filter("txn_date < cutoff_date")))
    first_alerts = alerts.groupBy(F.col("acct").alias("account")).agg(
        F.min("event_date").alias("day")
    )
    return (
        profiles.join(first_alerts, "account", "left")
        .filter("day IS NULL OR day >= cutoff_date")
        .withColumn(
            "label", F.expr(f"if(day < bigint(cutoff_date) + {horizon_days}, 1, 0)")
        )
        .drop("day")
    )
