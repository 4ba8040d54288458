"""Baseline for evaluating trained models: an account's mean percentile across selected features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from mulescope.functions.numbers import formulas_to_columns
from mulescope.operators.feature_tables import rank_feature_values


def compute_percentile_scores(
    labelled: DataFrame, feature_sets: Sequence[Sequence[str]]
) -> DataFrame:
    """Return ``label``, the feature set index ``fit`` and ``score`` per account and feature set.

    An account's rank for a feature is the number of accounts with a smaller value. Ranks are
    summed as integers, so equal sums give exactly equal scores.
    """
    features = sorted({name for names in feature_sets for name in names})
    ranked = rank_feature_values(labelled, features, ["account", "label"])
    rank_exprs = {
        name: f"max(if(feature = '{name}', before, NULL))" for name in features
    }
    accounts = ranked.groupBy("account", "label", "total").agg(
        *formulas_to_columns(rank_exprs)
    )
    scores = [
        f"({' + '.join(names)}) / ({len(names)} * total)" for names in feature_sets
    ]
    return accounts.selectExpr(
        "label", f"posexplode(array({', '.join(scores)})) AS (fit, score)"
    )
