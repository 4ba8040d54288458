"""Single-pass approximations with documented error, for when exact results are too expensive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mulescope.functions.numbers import formulas_to_columns
from mulescope.operators.contamination import LEVELS, level_tag
from mulescope.operators.feature_tables import feature_values, unpivot_feature_scores
from mulescope.operators.legs import key_legs_by_account, to_legs
from mulescope.operators.metrics import CLASS_COUNTS
from mulescope.plans.scratch import materialize

# Quantile sketches have a relative rank error of at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000
_QUANTILES_PER_CLASS = 500

_HLL_LOG2_REGISTERS = 13

_LEG_GROUPS = 1_024
_TOP_ACCOUNTS_PER_GROUP = 4_000
_TRACKED_ACCOUNTS_PER_GROUP = 10_000


def estimate_counterparty_counts(ledger: DataFrame) -> DataFrame:
    """Estimate each account's distinct recipients, senders and counterparties with HyperLogLog.

    The counterparty count excludes the account itself. Small counts are exact and large ones have
    a standard error near 1%. For a hub account, each task shuffles a few kilobytes rather than the
    full set of counterparties.
    """

    def build_hll_count_expr(condition: str) -> str:
        hashed_id = f"if({condition} AND counterparty IS NOT NULL, xxhash64(counterparty), NULL)"
        return (
            f"hll_sketch_estimate(hll_sketch_agg({hashed_id}, {_HLL_LOG2_REGISTERS}))"
        )

    count_exprs = {
        "legs": "count(*)",
        "unique_recipients": build_hll_count_expr("is_out"),
        "unique_senders": build_hll_count_expr("NOT is_out"),
        "unique_counterparty_count": build_hll_count_expr("counterparty != account"),
    }
    legs = key_legs_by_account(ledger)
    return legs.aggregate(
        lambda df: df.groupBy("account").agg(*formulas_to_columns(count_exprs))
    )


def find_hub_accounts(ledger: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Find heavy hitters: accounts whose estimated share of all legs is at least ``min_share``.

    The error is below 0.05% of all legs: 0.022% from the frequent-items sketches and 0.025% from
    keeping only each sketch's top accounts. Only the sketches are shuffled.
    """
    top_k_expr = f"approx_top_k(account, {_TOP_ACCOUNTS_PER_GROUP}, {_TRACKED_ACCOUNTS_PER_GROUP})"
    top_k_df = materialize(
        to_legs(ledger)
        .withColumn("leg_group", F.spark_partition_id() % _LEG_GROUPS)
        .groupBy("leg_group")
        .agg(*formulas_to_columns({"legs": "count(*)", "top": top_k_expr}))
    )
    total_legs = top_k_df.agg(F.sum("legs")).scalar()
    return (
        top_k_df.select(F.inline("top"))
        .groupBy(F.col("item").alias("account"))
        .agg(F.sum("count").alias("legs"))
        .withColumn("total_legs", total_legs)
        .filter(F.col("legs") >= min_share * F.col("total_legs"))
    )


def estimate_thresholds(
    df: DataFrame, features: Sequence[str], levels: Sequence[int] = LEVELS
) -> DataFrame:
    """For each feature and level, estimate the value exceeded by that percentage of rows.

    The rank error is at most 0.05% of the row count.
    """
    quantiles = [1 - level / 100 for level in levels]
    values_df = feature_values(df, features)
    quantiles_df = values_df.groupBy("feature").agg(
        F.count("*").alias("accounts"),
        F.percentile_approx("value", quantiles, _QUANTILE_ACCURACY).alias("threshold"),
        F.lit([level_tag(level) for level in levels]).alias("level"),
    )
    thresholds_df = quantiles_df.select(
        "feature", "accounts", F.inline(F.arrays_zip("level", "threshold"))
    )
    return thresholds_df.select("feature", "level", "accounts", "threshold")


def estimate_auc(labelled_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Estimate each feature's ROC AUC to within 0.003.

    Each class is approximated by 500 quantiles, which shifts its CDF by at most 0.0015 at any
    point, including ties. The estimate is the exact AUC of these 1,000 values.
    """
    num_quantiles = _QUANTILES_PER_CLASS
    midpoints = ", ".join(f"{(i + 0.5) / num_quantiles}D" for i in range(num_quantiles))
    quantiles_expr = (
        f"percentile_approx(score, array({midpoints}), {_QUANTILE_ACCURACY})"
    )
    class_quantiles = (
        unpivot_feature_scores(labelled_df, features)
        .groupBy("feature", F.col("label") == 1)
        .agg(*formulas_to_columns(CLASS_COUNTS | {"quantiles": quantiles_expr}))
        .select("feature", *CLASS_COUNTS, F.explode_outer("quantiles").alias("score"))
    )
    negative_count = F.count_if(F.col("negatives") > 0)
    score_window = Window.partitionBy("feature").orderBy("score")
    negatives_below = (
        negative_count.over(score_window)
        - negative_count.over(score_window.rangeBetween(0, 0)) / 2
    )
    agg_exprs = {
        "positives": "max(positives)",
        "negatives": "max(negatives)",
        "auc": f"if(max(negatives) > 0, avg(if(positives > 0, beaten, NULL)) / {num_quantiles}, NULL)",
    }
    return (
        class_quantiles.withColumn("beaten", negatives_below)
        .groupBy("feature")
        .agg(*formulas_to_columns(agg_exprs))
    )
