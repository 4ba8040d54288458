"""Document quality scoring with hierarchical empirical Bayes.

A logistic regression on text features gives each document a log likelihood ratio. The prior comes
from its site: the fraction of good documents under its path is shrunk towards that of the rest of
its host, which is in turn shrunk towards the corpus mean. Shrinkage strength at each level is
estimated from the corpus by the method of moments: less between-group variance, more shrinkage.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mulescope.llm.hierarchy import (
    elementwise_sum,
    aggregate_finest_level,
    with_level_sums,
)
from mulescope.llm.sampling import sample_bottom_k
from mulescope.llm.tasks import map_texts
from mulescope.llm.text_arrays import (
    RaggedArray,
    build_byte_lookup,
    matrix_to_ragged,
    hash_byte_runs,
    shingles,
)
from mulescope.plans.scratch import materialize

_PROSE_PUNCTUATION = ".,'\"-()?:;"
_OTHER_PUNCTUATION = "".join(
    char for char in string.punctuation if char not in _PROSE_PUNCTUATION
)
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    _PROSE_PUNCTUATION,
    _OTHER_PUNCTUATION,
)

_NEWTON_STEPS = 30
_RIDGE_PENALTY = 1.0
_SITE_LEVELS = ("host", "path")
# Minimum and maximum pseudo-count given to a parent group's mean.
_SHRINKAGE_BOUNDS = (2.0, 1e6)
_MIN_FRACTION = 1e-6


@dataclass(frozen=True, eq=False)
class QualityModel:
    """Logistic regression over ``extract_text_features``, with the training set's base log odds."""

    weights: np.ndarray
    intercept: float
    base_log_odds: float

    @classmethod
    def fit(cls, docs: DataFrame, labels: DataFrame, sample_rows: int = 30_000) -> Self:
        """Fit on at most ``sample_rows`` documents whose ``quality`` in ``labels`` is 0 or 1.

        If either class is missing, the model gives every text a log likelihood ratio of zero.
        """
        valid_labels = labels.filter("quality IN (0, 1)").select("doc_id", "quality")
        texts = docs.selectExpr("doc_id", "string(text) AS text").filter("text != ''")
        matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        examples = texts.join(
            F.broadcast(sample_bottom_k(matched_labels, "doc_id", sample_rows)),
            "doc_id",
        )
        labelled_features = map_texts(
            examples, _extract_feature_lists, "x array<double>"
        )
        sample = sample_bottom_k(labelled_features, "doc_id", sample_rows).toArrow()
        feature_count = extract_text_features(pa.array([""])).shape[1]
        features = (
            sample["x"].combine_chunks().flatten().to_numpy().reshape(-1, feature_count)
        )
        return cls(*_fit_logistic_regression(features, sample["quality"].to_numpy()))


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Extract length and ratio features that separate prose from lists, symbols and repetition."""
    text_bytes = RaggedArray.of_binary(texts)
    data = text_bytes.values
    is_non_whitespace = ~build_byte_lookup(string.whitespace).take(data)
    words, word_lengths = hash_byte_runs(text_bytes, is_non_whitespace)
    lines, _ = hash_byte_runs(text_bytes, data != ord("\n"))
    word_count = np.maximum(words.lengths, 1)
    byte_count = np.maximum(text_bytes.lengths, 1)

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), text_bytes.offsets))

    class_masks = [build_byte_lookup(chars).take(data) for chars in _BYTE_CLASSES]
    is_word_boundary = np.append(~is_non_whitespace, True)
    is_word_boundary[text_bytes.offsets] = True
    ratios = [
        *[count_per_text(mask) / byte_count for mask in class_masks],
        *[
            count_per_text(mask & is_word_boundary[1:]) / word_count
            for mask in class_masks
        ],
        words.sums(word_lengths == 1, np.int64) / word_count,
        words.sums(word_lengths > 20, np.int64) / word_count,
        words.lengths / byte_count,
        lines.lengths / byte_count,
        *map(_duplicate_fraction, (words, shingles(words, 3), lines)),
    ]
    log_length = np.log1p(words.lengths)
    return np.column_stack(
        [log_length, 1 / word_count, *ratios, *np.sqrt(ratios), *ratios * log_length]
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    keys: Sequence[str] = ("doc_id",),
    host: str | None = None,
    path: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Return each row's keys, ``text_quality``, ``site_prior``, ``quality`` and ``accepted``.

    ``host`` and ``path`` optionally name the columns holding a row's site and site section. The
    three scores are the probability that a document is good given its full ``text`` only, the
    site's other rows only, and both. A row is accepted if ``quality >= threshold``.

    A null or empty host gets the corpus prior, and a null path is treated as the site root. Null or
    blank text has quality 0 and does not affect the site prior. Duplicate rows and null keys are
    preserved, empty input produces empty output, and other columns are ignored.
    """
    keyed_docs = docs.select(
        F.struct(*keys).alias("key"),
        _text_or_empty(host).alias("host"),
        F.xxhash64(_text_or_empty(host), _text_or_empty(path)).alias("path"),
        F.col("text").cast("string").alias("text"),
    )
    score_batch = partial(
        _compute_log_likelihood_ratios,
        model.weights,
        model.intercept - model.base_log_odds,
    )
    scored = materialize(
        map_texts(keyed_docs, score_batch, "evidence double")
        .withColumn("own", _sigmoid(F.col("evidence") + model.base_log_odds))
        .withColumn("vote", F.expr("array(double(own IS NOT NULL), coalesce(own, 0D))"))
    )
    moments = scored.agg(F.avg("own"), F.var_pop("own")).first()
    corpus_mean, variance = (moment or 0.0 for moment in moments)
    path_totals = aggregate_finest_level(scored, _SITE_LEVELS, "vote", 2)
    host_pseudo_count, path_pseudo_count = _estimate_shrinkage(
        path_totals.filter("host != ''"), corpus_mean, variance
    )

    def shrink_mean(
        sums_col: str,
        excluded_col: str,
        prior_mean: Column,
        pseudo_count: Column | float,
    ) -> Column:
        count, score_sum = (F.col(sums_col)[i] - F.col(excluded_col)[i] for i in (0, 1))
        return (score_sum + pseudo_count * prior_mean) / (count + pseudo_count)

    host_mean = shrink_mean(
        "host_sums", "path_sums", F.lit(corpus_mean), host_pseudo_count
    )
    # An uncertain host mean gets a smaller pseudo-count when used as the prior for its paths.
    host_effective_count = (
        F.col("host_sums")[0] - F.col("path_sums")[0] + host_pseudo_count
    )
    path_mean = shrink_mean(
        "path_sums",
        "vote",
        host_mean,
        1 / (1 / path_pseudo_count + 1 / host_effective_count),
    )
    prior = F.when(F.col("host") != "", path_mean).otherwise(corpus_mean)
    with_prior = with_level_sums(scored, path_totals, _SITE_LEVELS, 2).withColumn(
        "prior",
        F.least(F.greatest(prior, F.lit(_MIN_FRACTION)), F.lit(1 - _MIN_FRACTION)),
    )
    quality = F.coalesce(
        _sigmoid(F.expr("evidence + ln(prior / (1 - prior))")), F.lit(0.0)
    )
    return with_prior.select(
        "key.*",
        F.coalesce("own", F.lit(0.0)).alias("text_quality"),
        F.col("prior").alias("site_prior"),
        quality.alias("quality"),
        (quality >= threshold).alias("accepted"),
    )


def _extract_feature_lists(texts: pa.Array) -> list:
    return [matrix_to_ragged(extract_text_features(texts)).to_lists()]


def _compute_log_likelihood_ratios(
    weights: np.ndarray, offset: float, texts: pa.Array
) -> list:
    """Return each text's log likelihood ratio of good to bad, or null if it has no words."""
    features = extract_text_features(texts)
    return [pa.array(features @ weights + offset, mask=features[:, 0] == 0)]


def _duplicate_fraction(hashes: RaggedArray) -> np.ndarray:
    """Return the fraction of values per row that are repeats. Row indices must fit in 24 bits."""
    packed_keys = np.sort(
        hashes.row_numbers().view(np.uint64) << 40 | hashes.values >> 24
    )
    duplicate_row_indices = packed_keys[1:][packed_keys[1:] == packed_keys[:-1]] >> 40
    counts = np.bincount(
        duplicate_row_indices.view(np.int64), minlength=len(hashes.lengths)
    )
    return counts / np.maximum(hashes.lengths, 1)


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, float, float]:
    """Fit a logistic regression on standardised features using Newton's method.

    The ridge penalty keeps the weights finite on linearly separable data.
    """
    base_log_odds = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if len(set(labels)) < 2:
        return np.zeros(features.shape[1]), base_log_odds, base_log_odds
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), 0.01)
    design = np.column_stack([(features - mean) / std, np.ones(len(labels))])

    def loss(weights: np.ndarray) -> float:
        margins = (design @ weights) * (2 * labels - 1)
        return np.logaddexp(0, -margins).sum() + _RIDGE_PENALTY * weights @ weights / 2

    coefs = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(design @ coefs / 2)) / 2
        hessian = (design.T * (probs * (1 - probs))) @ design + _RIDGE_PENALTY * np.eye(
            len(coefs)
        )
        step = np.linalg.solve(
            hessian, design.T @ (labels - probs) - _RIDGE_PENALTY * coefs
        )
        coefs = min(
            (coefs + step * step_size for step_size in (1, 0.5, 0.25, 0.05)), key=loss
        )
        if np.abs(step).max() < 1e-6:
            break
    weights = coefs[:-1] / std
    return weights, float(coefs[-1] - mean @ weights), base_log_odds


def _estimate_shrinkage(
    path_totals: DataFrame, corpus_mean: float, variance: float
) -> list[float]:
    """Estimate the pseudo-counts that shrink hosts towards the corpus and paths towards their host.

    Each is the ratio of within-group to between-group variance from a nested ANOVA. ``variance`` is
    the variance of all document scores.
    """
    size = F.col("sums")[0]
    squared_deviation = F.pow(F.col("sums")[1] - corpus_mean * F.col("sums")[0], 2)
    host_totals = (
        path_totals.filter(size > 0)
        .groupBy("host")
        .agg(
            elementwise_sum("sums", 2).alias("sums"),
            F.count("*").alias("paths"),
            F.sum(squared_deviation / size).alias("path_squares"),
            F.sum(size * size).alias("path_pairs"),
        )
    )
    totals = host_totals.agg(
        F.sum(size).alias("rows"),
        F.count("*").alias("hosts"),
        F.sum("paths").alias("paths"),
        F.sum(squared_deviation / size).alias("host_squares"),
        F.sum("path_squares").alias("path_squares"),
        F.sum(size * size).alias("host_pairs"),
        F.sum("path_pairs").alias("path_pairs"),
        F.sum(F.col("path_pairs") / size).alias("path_overlap"),
    ).first()
    lower_bound, upper_bound = _SHRINKAGE_BOUNDS
    if not totals.hosts or totals.rows <= totals.paths:
        return [upper_bound, upper_bound]

    def estimate_variance(sum_squares: float, divisor: float) -> float:
        return max(sum_squares, 0.0) / divisor if divisor > 1e-9 else 0.0

    within_var = estimate_variance(
        totals.rows * variance - totals.path_squares, totals.rows - totals.paths
    )
    between_path_var = estimate_variance(
        totals.path_squares
        - totals.host_squares
        - (totals.paths - totals.hosts) * within_var,
        totals.rows - totals.path_overlap,
    )
    path_contribution = (
        totals.path_overlap - totals.path_pairs / totals.rows
    ) * between_path_var
    between_host_var = estimate_variance(
        totals.host_squares - (totals.hosts - 1) * within_var - path_contribution,
        totals.rows - totals.host_pairs / totals.rows,
    )
    return [
        (
            min(max(within_var / between_var, lower_bound), upper_bound)
            if between_var
            else upper_bound
        )
        for between_var in (between_host_var, between_path_var)
    ]


def _text_or_empty(column: str | None) -> Column:
    return (
        F.lit("")
        if column is None
        else F.coalesce(F.col(column).cast("string"), F.lit(""))
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
