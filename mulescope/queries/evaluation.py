"""Queries that evaluate the labelled table and feature rankings without training a model."""

from pyspark.sql import DataFrame, SparkSession

from mulescope.jobs import selection as jobs
from mulescope.models import experiments
from mulescope.operators import contamination, correlations, metrics, selection, splits
from mulescope.operators.feature_tables import (
    build_feature_matrix,
    unpivot_feature_scores,
)
from mulescope.queries.running import run_job_in_temp_dir
from mulescope.schemas import DIRECTIONAL_FEATURES, SHARE_FEATURES
from mulescope.sources.inputs import InputTables


def feature_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every prefix (top-k features) of each model's cleaned ranking."""
    return selection.feature_prefixes(InputTables(spark, data_dir).rankings)


def selection_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled table with only the features ranked by either model."""
    inputs = InputTables(spark, data_dir)
    features = selection.feature_union(selection.fetch_rankings(inputs.rankings))
    return build_feature_matrix(inputs.labelled, features)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the labelled accounts to a stratified 80/20 train/validation split."""
    return splits.stratified_split(
        InputTables(spark, data_dir).labelled.select("account", "label")
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class balance and positive class weight, overall and for each split."""
    return splits.compute_class_balance(InputTables(spark, data_dir).labelled)


def feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each individual feature."""
    scores = unpivot_feature_scores(
        InputTables(spark, data_dir).labelled, DIRECTIONAL_FEATURES
    )
    return metrics.compute_roc_auc(scores, ["feature"])


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise linear and rank correlations to identify redundant features."""
    return correlations.compute_feature_correlations(
        InputTables(spark, data_dir).labelled, DIRECTIONAL_FEATURES
    )


def threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 for each share feature at 18 thresholds."""
    scores = unpivot_feature_scores(
        InputTables(spark, data_dir).labelled, SHARE_FEATURES
    )
    return metrics.compute_threshold_metrics(scores, ["feature"])


def contamination_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-alerted accounts each feature flags at alerted accounts' upper percentiles."""
    return contamination.feature_sweep(
        InputTables(spark, data_dir).labelled, DIRECTIONAL_FEATURES
    )


def baseline_prefix_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the untrained percentile baseline on every prefix and read back the metrics CSV."""
    return run_job_in_temp_dir(jobs.sweep_baseline, spark, data_dir)


def comparison_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the baseline metrics of both rankings by number of features."""
    return selection.comparison_curves(_run_baseline_sweep(spark, data_dir))


def best_feature_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the numbered features of each ranking's best baseline prefix, with winner and margin."""
    return selection.best_features(
        selection.mark_winner(_run_baseline_sweep(spark, data_dir))
    )


def _run_baseline_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = InputTables(spark, data_dir)
    return experiments.sweep_baseline(
        inputs.labelled, selection.fetch_rankings(inputs.rankings)
    )
