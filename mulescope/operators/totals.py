"""Mergeable aggregates: partial results over disjoint sets of legs combine into the full result.

This allows a hub account's legs to be aggregated across tasks, and a stored profile to be updated
incrementally without rereading old transfers. All expressions are SQL strings.
"""

from collections.abc import Mapping
from typing import NamedTuple

AMOUNT_MEAN = "try_divide(amount_sum, amounts)"
AMOUNT_STD = "if(amounts > 1, sqrt(amount_squares / (amounts - 1)), NULL)"


class MergeRule(NamedTuple):
    """SQL templates that merge column ``{0}`` across rows, or between structs ``a`` and ``b``."""

    pooled: str
    added: str


class AggregateSpec(NamedTuple):
    """An aggregate's initial expression and the rule for merging its partial results."""

    formula: str
    merge: MergeRule


def filter_aggregate(agg_expr: str, condition: str) -> str:
    """Add a ``FILTER`` clause that restricts an aggregate to rows matching ``condition``."""
    return f"{agg_expr} FILTER (WHERE {condition})"


def get_initial_exprs(specs: Mapping[str, AggregateSpec]) -> dict[str, str]:
    """Return the initial expression of each aggregate."""
    return {name: spec.formula for name, spec in specs.items()}


def pooled(specs: Mapping[str, AggregateSpec]) -> dict[str, str]:
    """Return expressions that merge each aggregate's partial results across a group of rows."""
    return {name: spec.merge.pooled.format(name) for name, spec in specs.items()}


def added(specs: Mapping[str, AggregateSpec]) -> dict[str, str]:
    """Return expressions that merge each aggregate between structs ``a`` (nullable) and ``b``."""
    return {name: spec.merge.added.format(name) for name, spec in specs.items()}


def _build_squared_deviations_rule() -> MergeRule:
    """Build the merge rule for sums of squared deviations.

    Requires the amount count, sum, min and max columns. The between-group term, the sum of
    n * (m - M)^2, uses two covariances for numerical stability. Spark updates those around running
    means, whereas subtracting sums of squares causes catastrophic cancellation for large, nearly
    equal amounts.
    """
    row_count, sum_covariance, count_covariance = (
        filter_aggregate(agg_expr, "amounts > 0")
        for agg_expr in (
            "count(*)",
            f"covar_pop(amount_sum, {AMOUNT_MEAN})",
            f"covar_pop(amounts, {AMOUNT_MEAN})",
        )
    )
    mean = "try_divide(sum(amount_sum), sum(amounts))"
    between_group_term = (
        f"greatest({row_count} * ({sum_covariance} - {mean} * {count_covariance}), 0D)"
    )
    mean_delta = (
        "try_divide(a.amount_sum, a.amounts) - try_divide(b.amount_sum, b.amounts)"
    )
    pairwise_term = f"try_divide(pow({mean_delta}, 2) * a.amounts * b.amounts, a.amounts + b.amounts)"
    all_amounts_equal = (
        "least(a.amount_min, b.amount_min) = greatest(a.amount_max, b.amount_max)"
    )
    return MergeRule(
        f"if(min(amount_min) = max(amount_max), 0D, {SUM.pooled} + {between_group_term})",
        f"if({all_amounts_equal}, 0D, {SUM.added} + coalesce({pairwise_term}, 0D))",
    )


SUM = MergeRule("sum({0})", "coalesce(a.{0} + b.{0}, a.{0}, b.{0})")
MIN = MergeRule("min({0})", "least(a.{0}, b.{0})")
MAX = MergeRule("max({0})", "greatest(a.{0}, b.{0})")
SQUARED_DEVIATIONS = _build_squared_deviations_rule()
