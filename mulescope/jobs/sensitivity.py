"""Measure the sensitivity of one-class labels to the number of trees and the random seed."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mulescope.functions.numbers import formulas_to_columns, struct_array_sql
from mulescope.jobs.outcome import JobResult
from mulescope.models.isolation_forest import ForestSettings, IsolationForest
from mulescope.operators.cohorts import ALERT, PREDICT, union_cohorts
from mulescope.operators.contamination import level_thresholds
from mulescope.operators.pooled import pooled_profile
from mulescope.plans.scratch import materialize
from mulescope.schemas import POOLED_FEATURES
from mulescope.sources.csv_tables import write_csv
from mulescope.sources.inputs import InputTables

SUBMISSIONS = "submissions_by_forest.csv"

_FOREST_KEYS = ["n_trees", "seed"]


def run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    levels: Sequence[int] = (10, 15, 20, 25, 30, 35, 40),
    trees: Sequence[int] = (42, 100, 200),
    seeds: Sequence[int] = (100, 101, 102),
) -> JobResult:
    """Label the prediction cohort with each forest size and seed, and compare the labels.

    The baseline uses the first size and the first seed. ``gained`` counts accounts flagged by a
    forest but not by the baseline, and ``lost`` counts the reverse.
    """
    inputs = InputTables(spark, input_dir)
    members = union_cohorts(inputs.alerts, inputs.predict)
    profiles = materialize(pooled_profile(inputs.ledger, members))
    scores = materialize(
        _score_by_forest(
            profiles, list(dict.fromkeys(trees)), list(dict.fromkeys(seeds))
        )
    )

    train_scores = scores.filter(F.col("cohort") == ALERT).withColumnRenamed(
        "score", "value"
    )
    forest_thresholds = materialize(
        level_thresholds(train_scores, _FOREST_KEYS, levels)
    )
    baseline = forest_thresholds.filter(f"n_trees = {trees[0]} AND seed = {seeds[0]}")
    # One row per forest and contamination level.
    thresholds = forest_thresholds.join(
        baseline.selectExpr("level", "threshold AS base_threshold"), "level"
    )
    labels = (
        scores.filter(F.col("cohort") == PREDICT)
        .join(F.broadcast(thresholds), _FOREST_KEYS)
        .withColumn("label", F.expr("int(score > threshold)"))
        .withColumn("in_base", F.expr("base_score > base_threshold"))
    )
    group_keys = [*_FOREST_KEYS, "level"]
    write_csv(
        labels.select(*group_keys, "acct", "label"),
        f"{output_dir}/{SUBMISSIONS}",
        group_keys,
    )

    has_variance_sql = "min(score) < max(score) AND min(base_score) < max(base_score)"
    pearson_sql = (
        "covar_pop(score, base_score) / (stddev_pop(score) * stddev_pop(base_score))"
    )
    comparison_aggs = {
        "scored": "count(score)",
        "flagged": "count_if(label = 1)",
        "gained": "count_if(label = 1 AND NOT in_base)",
        "lost": "count_if(label = 0 AND in_base)",
        "correlation": f"if({has_variance_sql}, greatest(least({pearson_sql}, 1D), -1D), NULL)",
    }
    all_levels = labels.unionByName(forest_thresholds, allowMissingColumns=True)
    grouped = all_levels.groupBy(*group_keys, "contamination", "threshold")
    result = materialize(grouped.agg(*formulas_to_columns(comparison_aggs)))
    summary_aggs = {
        "most_changed": "max(gained + lost)",
        "least_correlation": "min(correlation)",
    }
    return JobResult(
        result, result.agg(*formulas_to_columns(summary_aggs)).first().asDict()
    )


def _score_by_forest(
    profiles: DataFrame, tree_counts: list[int], seeds: list[int]
) -> DataFrame:
    """Score every profile with each forest, adding the first forest's score as ``base_score``.

    A smaller forest is a prefix of a larger one with the same seed, so one fit per seed is enough.
    """
    train_profiles = profiles.filter(F.col("cohort") == ALERT)
    scored = profiles
    for seed in seeds:
        settings = ForestSettings(trees=max(tree_counts), seed=seed)
        full_forest = IsolationForest.fit(
            train_profiles, POOLED_FEATURES, settings=settings
        )
        for n_trees in tree_counts:
            score = full_forest.first_trees(n_trees).score_column()
            scored = scored.withColumn(f"score_{n_trees}_{seed}", score)
    forest_scores_sql = struct_array_sql(
        {
            "n_trees": f"int({n_trees})",
            "seed": f"int({seed})",
            "score": f"score_{n_trees}_{seed}",
        }
        for n_trees, seed in product(tree_counts, seeds)
    )
    base_score_sql = f"score_{tree_counts[0]}_{seeds[0]} AS base_score"
    return scored.selectExpr(
        "cohort", "acct", base_score_sql, f"inline({forest_scores_sql})"
    )
