"""Pairwise feature correlations, for identifying redundant features."""

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mulescope.functions.numbers import formulas_to_columns
from mulescope.operators.feature_tables import rank_feature_values
from mulescope.plans.literals import create_small_table
from mulescope.plans.scratch import materialize

_SCHEMA = "feature_a string, feature_b string, pearson double, spearman double"
_MEASURES = {"value": "value", "rank": "before + (ties + 1) / 2"}


def compute_feature_correlations(
    labelled: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute Pearson and Spearman correlations for each feature pair, with missing values as 0.

    Ranks are exact, and ties get their average rank. Both correlations are null if a feature is
    constant. Pearson is also null if a feature has an infinite value.
    """
    pivot_exprs = {
        f"{measure}_{name}": f"max(if(feature = '{name}', {formula}, NULL))"
        for measure, formula in _MEASURES.items()
        for name in features
    }
    by_account = rank_feature_values(labelled, features, ["account"]).groupBy("account")
    correlations = _compute_pearson_correlations(
        materialize(by_account.agg(*formulas_to_columns(pivot_exprs)).drop("account"))
    )
    rows = [
        (
            a,
            b,
            *[
                correlations.get((f"{measure}_{a}", f"{measure}_{b}"))
                for measure in _MEASURES
            ],
        )
        for a, b in combinations(sorted(features), 2)
    ]
    return create_small_table(labelled.sparkSession, rows, _SCHEMA)


def _compute_pearson_correlations(df: DataFrame) -> dict[tuple[str, str], float]:
    """Compute Pearson correlations of all finite, non-constant columns from one covariance matrix.

    Columns are min-max scaled to [0, 1] first, so that their products cannot overflow.
    """
    half_bound_exprs = {
        name: f"array(min({name}) / 2, max({name}) / 2)" for name in df.columns
    }
    scaled = {
        name: (F.col(name) / 2 - low) / (high - low)
        for name, (low, high) in df.agg(*formulas_to_columns(half_bound_exprs))
        .first()
        .asDict()
        .items()
        if low != high and math.isfinite(high - low)
    }
    if len(scaled) < 2:
        return {}
    vectors = df.select(array_to_vector(F.array(*scaled.values())).alias("vector"))
    matrix = (
        Correlation.corr(vectors, "vector").first()[0].toArray().clip(-1, 1).tolist()
    )
    return {
        (a, b): value for a, row in zip(scaled, matrix) for b, value in zip(scaled, row)
    }
