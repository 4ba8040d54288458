"""Standardize features using one cohort's mean and population standard deviation."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame

from mulescope.functions.numbers import (
    double_literal,
    formulas_to_columns,
    zero_fill_sql,
)
from mulescope.operators.feature_tables import feature_values

# A standard deviation this small relative to the mean is rounding error in a constant feature.
_NOISE_TOLERANCE = 1e-11


@dataclass(frozen=True)
class FeatureScaler:
    """A z-score scaler holding each feature's mean and standard deviation over ``rows`` accounts.

    Unlike Spark ML's scaler, it divides constant features by 1, which preserves other accounts'
    distance from that constant.
    """

    rows: int
    means: dict[str, float]
    deviations: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> Self:
        """Fit the scaler, treating missing values as 0. Empty input gives an identity scaler."""
        agg_exprs = {
            "rows": "count(*)",
            "mean": "avg(value)",
            "deviation": "stddev_pop(value)",
        }
        stats = (
            feature_values(df, features)
            .groupBy("feature")
            .agg(*formulas_to_columns(agg_exprs))
            .collect()
        )
        means = dict.fromkeys(features, 0.0)
        stddevs = dict.fromkeys(features, 1.0)
        for feature, _, mean, stddev in stats:
            means[feature] = mean
            if stddev > _NOISE_TOLERANCE * max(1.0, abs(mean)):
                stddevs[feature] = stddev
        return cls(stats[0].rows if stats else 0, means, stddevs)

    @property
    def features(self) -> list[str]:
        """The feature names, in the order passed to ``fit``."""
        return list(self.means)

    def columns(self) -> list[Column]:
        """Return a z-score column named after each feature, filling missing values with 0 first."""
        return formulas_to_columns({name: self._score(name) for name in self.features})

    def apply(self, df: DataFrame) -> DataFrame:
        """Select the non-feature columns, followed by the standardized features."""
        passthrough_cols = [name for name in df.columns if name not in self.means]
        return df.select(*passthrough_cols, *self.columns())

    def _score(self, name: str) -> str:
        mean = double_literal(self.means[name])
        stddev = double_literal(self.deviations[name])
        return f"({zero_fill_sql(name)} - {mean}) / {stddev}"
