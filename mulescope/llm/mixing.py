"""Data mixing with soft domain labels: fit sampling rates to each domain's target token share.

A classifier assigns each document a posterior over domains, so one document can contribute to
several. The expected token count for domain ``d`` is the sum of ``rate * tokens * posterior[d]``.
Projected gradient descent fits the rates to the targets by least squares, starting from uniform
rates to keep adjustments minimal. Each iteration runs one aggregation over a narrow DataFrame.

Only built-in Spark functions are used. Tokens are whitespace-delimited.
"""

import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mulescope.functions.numbers import double_literal
from mulescope.llm.sampling import MAX_LABELS, sample_per_label
from mulescope.plans.scratch import materialize
from mulescope.plans.sizes import repartition_across_cores
from mulescope.plans.skew import sparse_match_join, lookup_join

_log = logging.getLogger(__name__)

_NUM_BUCKETS = 2**16
# Limits the broadcast weights table to 32 MB.
_MAX_BROADCAST_DOMAINS = 64
_SMOOTHING = 0.5
_CHECKPOINT_INTERVAL = 8
# Nonmonotone line search: accept a step if its error is at most the max of this many recent errors.
_ERROR_HISTORY_SIZE = 5
# Leave headroom in the default budget because soft memberships are never fully separable.
_HEADROOM = 0.98


@dataclass(frozen=True, eq=False)
class DomainClassifier:
    """Naive Bayes over hashed words. ``weights`` has one row per hash bucket, up to 65,536."""

    log_priors: dict[str, float]
    weights: DataFrame

    @classmethod
    def fit(
        cls,
        labeled_df: DataFrame,
        domain_col: str,
        rows_per_domain: int = 5_000,
        max_labels: int = MAX_LABELS,
    ) -> Self:
        """Fit on word counts in ``text``, sampling about ``rows_per_domain`` rows per domain."""
        texts_df = labeled_df.select(
            "doc_id", "text", F.col(domain_col).cast("string").alias("label")
        )
        sample_df, label_counts = sample_per_label(
            texts_df, rows_per_domain, max_labels
        )
        count_exprs = [F.count_if(F.col("label") == label) for label in label_counts]
        counts_df = materialize(
            _words(repartition_across_cores(sample_df), "label")
            .filter("bucket IS NOT NULL")
            .groupBy("bucket")
            .agg(F.count("*").alias("all"), *_alias_by_position(count_exprs, "seen"))
        )
        count_cols = counts_df.columns[2:]
        totals = counts_df.agg(F.count("*"), *map(F.sum, count_cols)).first()
        weights = [
            F.log(
                (F.col(column) + _SMOOTHING)
                / ((total or 0) + _SMOOTHING * max(totals[0], 1))
            )
            for column, total in zip(count_cols, totals[1:], strict=True)
        ]
        log_priors = {
            label: math.log(n / sum(label_counts.values()))
            for label, n in label_counts.items()
        }
        return cls(
            log_priors,
            counts_df.select("bucket", *_alias_by_position(weights, "weight")),
        )

    def memberships(self, docs_df: DataFrame) -> DataFrame:
        """Return the ``tokens`` count and posteriors (``shares``, in domain order) per ``doc_id``."""
        words_df = _words(
            repartition_across_cores(docs_df.select("doc_id", "text")), "doc_id"
        )
        if len(self.log_priors) <= _MAX_BROADCAST_DOMAINS:
            weighted_df = words_df.join(F.broadcast(self.weights), "bucket", "left")
        else:
            weighted_df = lookup_join(words_df, self.weights, "bucket", "left")
        sum_exprs = [
            f"coalesce(sum(weight_{position}), 0D) + {double_literal(log_prior)}"
            for position, log_prior in enumerate(self.log_priors.values())
        ]
        scores_expr = f"array({', '.join(sum_exprs)})::array<double>"
        # Wrap values in explode(array(...)) so Spark evaluates them once instead of once per domain.
        return (
            weighted_df.groupBy("doc_id")
            .agg(F.count("bucket").alias("tokens"), F.expr(f"{scores_expr} AS scores"))
            .selectExpr("*", "explode(array(array_max(scores))) AS top")
            .selectExpr(
                "doc_id",
                "tokens",
                "transform(scores, score -> exp(score - top)) AS odds",
            )
            .selectExpr(
                "*", "explode(array(aggregate(odds, 0D, (a, b) -> a + b))) AS total"
            )
            .selectExpr(
                "doc_id", "tokens", "transform(odds, odd -> odd / total) AS shares"
            )
        )


def compute_mixing_rates(
    docs_df: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    token_budget: float | None = None,
    max_rate: float = 4.0,
    tolerance: float = 1e-4,
    max_steps: int = 60,
    seed: int = 0,
) -> DataFrame:
    """Return ``tokens``, domain ``posteriors``, sampling ``rate`` and ``copies`` per ``doc_id``.

    ``token_budget`` is split into domain targets in proportion to ``weights``. It defaults to the
    corpus token count, reduced if a rare domain would otherwise need a rate above ``max_rate``.
    Domains without a weight get a target of 0, and weighted domains with less than one expected
    token in the corpus are excluded. If the targets cannot be met within ``tolerance`` (a fraction
    of the budget), the closest rates found are returned. Every row includes ``largest_miss``, the
    maximum absolute error across targets, in tokens. ``copies`` is the rate after stochastic
    rounding based on a hash of the ID.

    Identical texts get identical rates. Null or blank text has no tokens and a rate of 0. Rows with
    the same ID, including null, are treated as one document. Empty input returns no rows, and other
    columns are ignored.
    """
    if max_rate <= 0 or any(weight < 0 for weight in weights.values()):
        raise ValueError("weights may not be negative, and max_rate must be positive")
    domains = list(classifier.log_priors)
    memberships_df = materialize(classifier.memberships(docs_df))
    domain_sizes = _compute_rate_metrics(
        memberships_df.selectExpr("*", "1D AS rate", "1D AS last"), len(domains)
    ).totals

    target_mix = [
        weights.get(name, 0) * (size >= 1) for name, size in zip(domains, domain_sizes)
    ]
    target_mix = [weight / (sum(target_mix) or 1) for weight in target_mix]
    if token_budget is None:
        limits = [
            max_rate * size / share
            for size, share in zip(domain_sizes, target_mix)
            if share
        ]
        token_budget = min(
            [sum(domain_sizes), *[_HEADROOM * limit for limit in limits]]
        )
    solver = _LeastSquaresSolver(
        domain_sizes, [token_budget * share for share in target_mix], max_rate
    )
    rates_df, max_abs_error = solver.solve(
        memberships_df, tolerance * token_budget, max_steps
    )

    rate = F.when(F.col("tokens") > 0, F.col("rate")).otherwise(0.0)
    uniform_draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 12) / 2**52
    posteriors = F.map_from_arrays(F.lit(domains), "shares")
    return rates_df.select(
        "doc_id",
        "tokens",
        posteriors.cast("map<string, double>").alias("posteriors"),
        rate.alias("rate"),
        (F.floor(rate) + (uniform_draw < rate % 1).cast("int"))
        .cast("int")
        .alias("copies"),
        F.lit(float(max_abs_error)).alias("largest_miss"),
    )


def resample(docs_df: DataFrame, rates_df: DataFrame) -> DataFrame:
    """Repeat each row by the ``copies`` count for its ``doc_id``, preserving all columns."""
    # Wrap the join key in a struct to make the join null-safe.
    join_key = F.struct("doc_id").alias("key")
    copies_df = materialize(rates_df.filter("copies != 1").select(join_key, "copies"))
    return (
        sparse_match_join(
            docs_df.select(join_key, F.struct("*").alias("row")),
            copies_df,
            "key",
            "left",
        )
        .select(
            "row", F.explode(F.array_repeat(F.lit(0), F.coalesce("copies", F.lit(1))))
        )
        .select("row.*")
    )


class _RateMetrics(NamedTuple):
    """Expected tokens per domain and the token-weighted squared norm of the last rate update."""

    totals: list[float]
    movement: float


@dataclass(frozen=True)
class _LeastSquaresSolver:
    """Minimize the sum of ``(expected - target)^2 / domain size`` over rates in ``[0, max_rate]``.

    With distances between rates weighted by token count, a step size of 1 guarantees descent.
    Larger steps use the Barzilai-Borwein rule, as in the spectral projected gradient method.
    """

    supplies: list[float]
    targets: list[float]
    max_rate: float

    def solve(
        self, memberships_df: DataFrame, tolerance: float, max_steps: int
    ) -> tuple[DataFrame, float]:
        """Return the input with a fitted ``rate`` column, and the max absolute error in tokens."""
        initial_rate = min(sum(self.targets) / (sum(self.supplies) or 1), self.max_rate)
        rates_df = memberships_df.withColumn("rate", F.lit(float(initial_rate)))
        totals = [initial_rate * size for size in self.supplies]
        errors = [self._distance(totals, self.targets)]
        step_size = 1.0
        for _ in range(max_steps):
            if self._largest_miss(totals) <= tolerance:
                break
            trial_df = self._step(rates_df, totals, step_size)
            metrics = _compute_rate_metrics(trial_df, len(totals))
            error = self._distance(metrics.totals, self.targets)
            if step_size > 1 and error > max(errors[-_ERROR_HISTORY_SIZE:]):
                step_size = max(step_size / 4, 1.0)
                continue
            curvature = self._distance(metrics.totals, totals)
            errors.append(error)
            rates_df = (
                trial_df
                if len(errors) % _CHECKPOINT_INTERVAL
                else materialize(trial_df)
            )
            totals = metrics.totals
            if curvature <= 1e-12 * error:
                break
            step_size = max(metrics.movement / curvature, 1.0)
        if self._largest_miss(totals) > tolerance:
            _log.warning(
                "the mix expects %s tokens for the targets %s", totals, self.targets
            )
        return rates_df, self._largest_miss(totals)

    def _step(
        self, rates_df: DataFrame, totals: list[float], step_size: float
    ) -> DataFrame:
        residuals = ", ".join(
            double_literal((total - target) / max(size, 1))
            for total, target, size in zip(totals, self.targets, self.supplies)
        )
        terms = (
            f"zip_with(shares, array({residuals}), (share, excess) -> share * excess)"
        )
        gradient = F.expr(f"aggregate({terms}, 0D, (a, b) -> a + b)")
        updated_rate = F.col("rate") - step_size * gradient
        clipped_rate = F.least(
            F.greatest(updated_rate, F.lit(0.0)), F.lit(self.max_rate)
        )
        return rates_df.withColumns({"last": F.col("rate"), "rate": clipped_rate})

    def _distance(self, left: list[float], right: list[float]) -> float:
        return sum(
            (a - b) ** 2 / max(size, 1)
            for a, b, size in zip(left, right, self.supplies)
        )

    def _largest_miss(self, totals: list[float]) -> float:
        return max(
            (abs(total - target) for total, target in zip(totals, self.targets)),
            default=0,
        )


def _compute_rate_metrics(rates_df: DataFrame, num_domains: int) -> _RateMetrics:
    terms = [
        f"tokens * rate * shares[{domain_idx}]" for domain_idx in range(num_domains)
    ]
    terms.append("tokens * pow(rate - last, 2)")
    *totals, step_norm_sq = rates_df.selectExpr(
        *[f"coalesce(sum({term}), 0D)" for term in terms]
    ).first()
    return _RateMetrics(totals, step_norm_sq)


def _words(df: DataFrame, key_col: str) -> DataFrame:
    """Return a hash ``bucket`` per word. Null or empty words get a null bucket, so no row is lost."""
    word = F.explode_outer(F.split(F.lower(F.col("text").cast("string")), r"\s")).alias(
        "word"
    )
    bucket = F.when(F.col("word") != "", F.pmod(F.hash("word"), F.lit(_NUM_BUCKETS)))
    return df.select(key_col, word).select(key_col, bucket.alias("bucket"))


def _alias_by_position(columns: list[Column], prefix: str) -> list[Column]:
    return [
        column.alias(f"{prefix}_{position}") for position, column in enumerate(columns)
    ]
