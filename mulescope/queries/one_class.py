"""Queries for the end-to-end one-class detection pipeline and its individual stages."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mulescope.jobs import one_class as job
from mulescope.jobs import sensitivity
from mulescope.models import one_class
from mulescope.models.isolation_forest import NODE_SCHEMA, IsolationForest
from mulescope.models.scaling import FeatureScaler
from mulescope.operators.cohorts import ALERT, PREDICT
from mulescope.operators.contamination import flag_summary
from mulescope.plans.scratch import materialize
from mulescope.queries.pooled import pooled_profile
from mulescope.queries.running import (
    empty_on_insufficient_data,
    create_temp_store,
    run_job_in_temp_dir,
)
from mulescope.schemas import POOLED_FEATURES
from mulescope.sources.inputs import InputTables

_LABELS_SCHEMA = "acct string, level string, contamination double, score double, threshold double, label int"


@empty_on_insufficient_data(f"cohort string, {_LABELS_SCHEMA}")
def detect_one_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each cohort account at five contamination levels.

    Label 1 marks an outlier relative to the alerted accounts.
    """
    return run_job_in_temp_dir(job.run, spark, data_dir)


@empty_on_insufficient_data(_LABELS_SCHEMA)
def detect_like_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every account in the predict cohort, including those with no history.

    Label 1 marks an inlier, i.e. an account similar to the alerted accounts.
    """
    labels = run_job_in_temp_dir(
        partial(job.run, flag_inliers=True, keep_missing=True), spark, data_dir
    )
    return labels.filter(F.col("cohort") == PREDICT).drop("cohort")


def one_class_flag_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flagged accounts per cohort and contamination level to estimate review workload."""
    return flag_summary(
        detect_one_class(spark, data_dir), ["cohort", "level", "threshold"]
    )


def standardize_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert both cohorts' pooled features to z-scores with a scaler fit on the alert cohort."""
    profiles = materialize(pooled_profile(spark, data_dir))
    scaler = FeatureScaler.fit(
        profiles.filter(F.col("cohort") == ALERT), POOLED_FEATURES
    )
    return scaler.apply(profiles).filter(F.lit(scaler.rows > 0))


@empty_on_insufficient_data(NODE_SCHEMA)
def isolation_forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isolation forest on alerted accounts, save and reload it, and return its nodes."""
    inputs = InputTables(spark, data_dir)
    store = create_temp_store(spark)
    profiles = one_class.build_alert_profiles(inputs.ledger, inputs.alerts)
    with store.transaction() as transaction:
        IsolationForest.fit(profiles, POOLED_FEATURES).save(transaction)
    return IsolationForest.load(store).node_table(spark)


@empty_on_insufficient_data(
    "cohort string, acct string, path_length double, score double"
)
def isolation_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort account's anomaly score with a forest fit on alerted accounts."""
    profiles = materialize(pooled_profile(spark, data_dir))
    forest = IsolationForest.fit(
        profiles.filter(F.col("cohort") == ALERT), POOLED_FEATURES
    )
    return forest.score(profiles).select("cohort", "acct", "path_length", "score")


@empty_on_insufficient_data(
    "acct string, score double, threshold double, like_alert int, rank bigint"
)
def screen_all_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all non-alerted accounts by similarity to the alerted accounts."""
    inputs = InputTables(spark, data_dir)
    return one_class.screen_accounts(inputs.ledger, inputs.alerts)


@empty_on_insufficient_data(
    "level string, flag string, positives bigint, negatives bigint, tp bigint, fp bigint, "
    "precision double, recall double, f1 double, auc double"
)
def one_class_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate outlier and inlier flagging against held-out alerts at each contamination level."""
    inputs = InputTables(spark, data_dir)
    return one_class.backtest(inputs.ledger, inputs.alerts)


@empty_on_insufficient_data(
    "n_trees int, seed int, level string, contamination double, threshold double, scored bigint, "
    "flagged bigint, gained bigint, lost bigint, correlation double"
)
def one_class_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count label changes across tree counts and seeds at seven contamination levels."""
    return run_job_in_temp_dir(sensitivity.run, spark, data_dir)
