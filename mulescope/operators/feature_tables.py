"""Reshape and compare tables with one row per account and one column per feature."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mulescope.functions.numbers import missing_as_zero, formulas_to_columns
from mulescope.plans.ordering import compute_exact_percentiles, add_running_totals
from mulescope.plans.scratch import materialize
from mulescope.plans.skew import KeyedRows


def feature_values(
    df: DataFrame, features: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot features to rows of ``id_cols``, ``feature`` and ``value``; missing values become 0."""
    stack_args = ", ".join(f"'{name}', double(`{name}`)" for name in features)
    stacked = df.selectExpr(
        *id_cols, f"stack({len(features)}, {stack_args}) AS (feature, value)"
    )
    return stacked.withColumn("value", missing_as_zero("value"))


def rank_feature_values(
    df: DataFrame, features: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Unpivot features and add per-feature row counts: ``before``, ``ties`` and ``total``."""
    long_df = feature_values(df, features, id_cols)
    value_counts = long_df.groupBy("feature", "value").agg(F.count("*").alias("ties"))
    ranks = materialize(
        add_running_totals(value_counts, ["feature"], ["value"], F.col("ties"))
    )

    # Common values, such as 0, are hot keys that skew this join.
    value_key = F.xxhash64("feature", F.col("value") + 0.0)
    ranked = KeyedRows.split(
        long_df.withColumn("value_key", value_key), "value_key"
    ).join(ranks.withColumn("value_key", value_key), also_on=["feature", "value"])
    return ranked.rows()


def add_feature_placeholders(long_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add one otherwise null row per feature, so that even an empty table has a group for each."""
    names = ", ".join(f"('{name}')" for name in features)
    placeholders = long_df.sparkSession.sql(
        f"SELECT * FROM VALUES {names} AS blanks(feature)"
    )
    return long_df.unionByName(placeholders.coalesce(1), allowMissingColumns=True)


def unpivot_feature_scores(labelled: DataFrame, features: Sequence[str]) -> DataFrame:
    """Unpivot to ``feature``, ``score`` and ``label`` for univariate feature evaluation."""
    scores = feature_values(labelled, features, ["label"]).withColumnRenamed(
        "value", "score"
    )
    return add_feature_placeholders(scores, features)


def build_feature_matrix(labelled: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each account's label and arrays of feature names and values; missing values become 0."""
    return labelled.select(
        "account",
        "label",
        F.lit(list(features)).cast("array<string>").alias("features"),
        F.array(*map(missing_as_zero, features))
        .cast("array<double>")
        .alias("feature_values"),
    )


def summarize_features_by_label(
    labelled: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute the mean and exact quartiles of each feature per label.

    The values become shuffle keys, so pass a materialized table: a floating-point sum recomputed
    after executor loss may differ in its least significant bits.
    """
    values = feature_values(labelled, features, ["label"])
    quartiles = compute_exact_percentiles(values, ["feature", "label"], [25, 50, 75])
    return quartiles.withColumnRenamed("count", "accounts")


def compute_feature_drift(
    baseline: DataFrame, current: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute the shift in each feature's mean, in baseline standard deviations."""
    combined = (
        feature_values(baseline, features)
        .withColumnRenamed("value", "earlier")
        .unionByName(feature_values(current, features), allowMissingColumns=True)
    )
    scale = "if(min(earlier) = max(earlier), 1D, stddev_pop(earlier))"
    drift_exprs = {
        "earlier_mean": "avg(earlier)",
        "earlier_std": "stddev_pop(earlier)",
        "current_mean": "avg(value)",
        "current_std": "stddev_pop(value)",
        "shift": f"try_divide(avg(value) - avg(earlier), {scale})",
    }
    return (
        add_feature_placeholders(combined, features)
        .groupBy("feature")
        .agg(*formulas_to_columns(drift_exprs))
    )
