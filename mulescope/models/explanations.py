"""Per-feature explanations of account scores."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mulescope.functions.numbers import (
    double_literal,
    formulas_to_columns,
    struct_array_sql,
)
from mulescope.models.boosting import Booster
from mulescope.operators.feature_tables import feature_values
from mulescope.plans.ordering import compute_exact_percentiles
from mulescope.plans.scratch import materialize


def compute_feature_effects(
    booster: Booster, profiles_df: DataFrame, labelled_df: DataFrame
) -> DataFrame:
    """Compute the drop in each account's score when one feature at a time is set to its baseline.

    The baseline (``typical_value``) is the exact median over unreported accounts in
    ``labelled_df``. ``rank`` orders each account's features by descending ``effect``, then by name.
    """
    unreported_df = feature_values(
        labelled_df.filter("NOT label <=> 1"), booster.features
    )
    medians = (
        compute_exact_percentiles(unreported_df, ["feature"], [50])
        .select("feature", "p50")
        .collect()
    )
    baselines_sql = struct_array_sql(
        {
            "feature": f"'{name}'",
            "feature_value": f"double({name})",
            "typical_value": double_literal(median),
        }
        for name, median in medians
    )
    output_cols = ["account", "feature", "feature_value", "typical_value", "score"]
    ablation_exprs = {
        name: f"if(feature = '{name}', typical_value, {name})"
        for name in booster.features
    }
    # Materialize first: two scoring UDFs in one plan would keep two Python workers alive per task.
    variants_df = materialize(booster.score(profiles_df)).selectExpr(
        "*", f"inline({baselines_sql})"
    )
    rescored_df = booster.score(
        variants_df.select(*output_cols, *formulas_to_columns(ablation_exprs)),
        "score_if_typical",
    )
    rank_window = Window.partitionBy("account").orderBy(F.desc("effect"), "feature")
    effects_df = rescored_df.selectExpr(
        *output_cols, "score - score_if_typical AS effect"
    )
    return effects_df.withColumn("rank", F.row_number().over(rank_window))
