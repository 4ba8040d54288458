"""Language identification by Bayesian fusion of text and page metadata.

    P(language | page)  ~  P(text | language) * P(declared | language) * P(language | site)

The text likelihood comes from a naive Bayes model of byte trigrams. The other two factors are
estimated from the corpus itself, by summing the text-only predictions:

* per declared language, which measures how reliable the markup is;
* per host, domain and domain suffix. Each level is smoothed towards its parent, and the suffix
  towards the corpus distribution and its country's language. Each level excludes the rows of the
  level below, so no text is counted twice or contributes to its own site counts.
"""

import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mulescope.llm.hierarchy import (
    elementwise_sum,
    aggregate_finest_level,
    with_level_sums,
)
from mulescope.llm.sampling import MAX_LABELS, sample_per_label
from mulescope.llm.tasks import map_texts, split_text_batches
from mulescope.llm.text_arrays import (
    RaggedArray,
    build_byte_lookup,
    to_lowercase_bytes,
    matrix_to_ragged,
)
from mulescope.plans.literals import create_small_table
from mulescope.plans.scratch import materialize
from mulescope.plans.sizes import repartition_across_cores

# The ISO 639 code for a language that cannot be determined.
UNDETERMINED = "und"

# Country-code TLDs, grouped by each country's primary language.
COUNTRY_SUFFIXES = {
    "de": ("at", "de", "li"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr", "mc"),
    "it": ("it",),
    "ja": ("jp",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}

_BUCKET_BITS = 17
_NUM_BUCKETS = 2**_BUCKET_BITS
_NGRAM_BYTES = 3
# Fraction of each language's trigrams assumed to be names, codes and other noise.
_NOISE = 0.05
# Priors: declared-language accuracy, its pseudo-count in rows, and the country language's weight.
_TRUE_DECLARATIONS = 0.8
_DECLARATION_ROWS = 20
_COUNTRY_SHARE = 0.7

_SITE_LEVELS = ("suffix", "domain", "host")
_DOMAIN_PATTERN = r"([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[a-z][^.]*))$"


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Per-language trigram log-likelihood ratios relative to random bytes."""

    languages: tuple[str, ...]
    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        rows_per_language: int = 10_000,
        max_labels: int = MAX_LABELS,
    ) -> Self:
        """Fit on the ``text`` trigrams of about ``rows_per_language`` sampled rows per ``lang``.

        The model uses half a megabyte per language in every task.
        """
        texts = labelled.selectExpr(
            "doc_id", "string(lang) AS label", "string(text) AS text"
        )
        training_texts = texts.filter(texts.label != UNDETERMINED)
        sample, label_counts = sample_per_label(
            training_texts, rows_per_language, max_labels
        )
        languages = tuple(label_counts)

        def count_trigrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            histogram = np.zeros(len(languages) * _NUM_BUCKETS, np.int64)
            for batch in split_text_batches(batches):
                trigrams = _hash_trigrams(batch["text"])
                lang_idx = pc.index_in(batch["label"], pa.array(languages)).to_numpy()
                np.add.at(
                    histogram,
                    np.repeat(lang_idx * _NUM_BUCKETS, trigrams.lengths)
                    + trigrams.values,
                    1,
                )
            yield pa.record_batch(
                {"cell": np.flatnonzero(histogram), "seen": histogram[histogram > 0]}
            )

        partial_counts = repartition_across_cores(sample).mapInArrow(
            count_trigrams, "cell long, seen long"
        )
        cells = (
            partial_counts.groupBy("cell").agg(F.sum("seen").alias("seen")).toArrow()
        )
        counts = np.zeros((len(languages), _NUM_BUCKETS))
        counts.flat[cells["cell"].to_numpy()] = cells["seen"].to_numpy()
        counts[:, 0] = 0
        frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        log_ratios = np.log((1 - _NOISE) * _NUM_BUCKETS * frequencies + _NOISE)
        log_ratios[:, 0] = 0
        # Overlapping trigrams count every byte three times.
        return cls(languages, (log_ratios / _NGRAM_BYTES).astype(np.float32))


def identify_languages(
    df: DataFrame,
    model: LanguageModel,
    keys: Sequence[str] = ("doc_id",),
    host: str | None = None,
    declared: str | None = None,
    min_confidence: float = 0.5,
    smoothing_rows: float = 10.0,
) -> DataFrame:
    """Return each row's keys with ``lang``, ``confidence``, ``text_lang`` and ``accepted``.

    ``host`` and ``declared`` optionally name the host and declared-language columns; null or empty
    values are ignored. A site's own rows outweigh the parent prior once there are at least
    ``smoothing_rows`` of them. ``text_lang`` is predicted from the full ``text`` alone, and ties
    are broken alphabetically. A row is accepted if its language is one of the model's and its
    confidence is at least ``min_confidence``.

    Text that is null or has no letters is labelled ``und`` with confidence 0. Text that matches no
    language is also ``und``. Duplicate rows and null keys are preserved, empty input returns no
    rows, and other columns are ignored.
    """
    labels = [*model.languages, UNDETERMINED]
    inputs = df.select(
        F.struct(*keys).alias("key"),
        _lower_or_empty(host).alias("host"),
        F.array_position(F.lit(labels), _lower_or_empty(declared)).alias("declared"),
        F.col("text").cast("string").alias("text"),
    )
    text_probs = _softmax(F.col("scores"))
    zeros = F.array_repeat(F.lit(0.0), len(labels))
    score_batch = partial(_compute_log_likelihoods, model.log_ratios)
    evidence = materialize(
        map_texts(
            inputs, score_batch, "has_letters boolean, scores array<double>"
        ).withColumns(
            {
                "votes": F.when(F.col("has_letters"), text_probs).otherwise(zeros),
                "domain": F.regexp_extract("host", _DOMAIN_PATTERN, 1),
                "suffix": F.regexp_extract("host", r"\.([a-z][^.]*)$", 1),
            }
        )
    )
    corpus_prior, declared_likelihoods = _fit_declared_language_model(
        evidence, len(labels)
    )
    host_sums = aggregate_finest_level(evidence, _SITE_LEVELS, "votes", len(labels))
    enriched = with_level_sums(evidence, host_sums, _SITE_LEVELS, len(labels))

    metadata_scores = F.zip_with(
        _estimate_site_prior(labels, corpus_prior, smoothing_rows),
        "markup",
        lambda a, b: F.log(a * b),
    )
    posteriors = _softmax(F.zip_with("scores", metadata_scores, lambda a, b: a + b))

    def predict_label(scores: Column) -> Column:
        position = F.array_position(scores, F.array_max(scores)).cast("int")
        return F.when(
            F.col("has_letters"), F.get(F.lit(labels), position - 1)
        ).otherwise(labels[-1])

    # Use a generator so the posteriors are evaluated once, however often a filter references them.
    scored = enriched.join(F.broadcast(declared_likelihoods), "declared").select(
        "key",
        "has_letters",
        "scores",
        F.explode(F.array(posteriors)).alias("posteriors"),
    )
    lang = predict_label(F.col("posteriors"))
    confidence = F.when(F.col("has_letters"), F.array_max("posteriors")).otherwise(0.0)
    return scored.select(
        "key.*",
        lang.alias("lang"),
        confidence.alias("confidence"),
        predict_label(F.col("scores")).alias("text_lang"),
        ((lang != UNDETERMINED) & (confidence >= min_confidence)).alias("accepted"),
    )


def _compute_log_likelihoods(log_ratios: np.ndarray, texts: pa.Array) -> list:
    """Return whether each text has letters, and its log-likelihood per language (``und`` last)."""
    trigrams = _hash_trigrams(texts)
    scores = np.zeros((len(texts), len(log_ratios) + 1))
    for lang_idx, ratios in enumerate(log_ratios):
        scores[:, lang_idx] = trigrams.sums(ratios.take(trigrams.values), np.float32)
    return [
        trigrams.sums(trigrams.values > 0, bool),
        matrix_to_ragged(scores).to_lists(),
    ]


def _hash_trigrams(texts: pa.Array) -> RaggedArray:
    """Hash the trigram centred on each letter byte to a bucket; all other bytes map to 0."""
    characters = to_lowercase_bytes(texts, r"[^\x00-\x7f\pL\pM]")
    is_letter = build_byte_lookup(string.ascii_lowercase, beyond_ascii=True).take(
        characters.values
    )
    letters = (characters.values * is_letter).astype(np.uint32)
    prev_bytes, next_bytes = np.zeros((2, len(letters) + 1), np.uint32)
    prev_bytes[1:], next_bytes[:-1] = letters << 16, letters << 8
    prev_bytes[characters.offsets] = next_bytes[characters.offsets] = 0
    hashes = (prev_bytes[:-1] | next_bytes[1:] | letters) * 0x9E3779B1
    buckets = np.maximum(hashes >> (32 - _BUCKET_BITS), 1) * is_letter
    return RaggedArray(buckets.astype(np.int64), characters.offsets)


def _lower_or_empty(column: str | None) -> Column:
    return (
        F.lit("") if column is None else F.coalesce(F.lower(F.trim(column)), F.lit(""))
    )


def _softmax(scores: Column) -> Column:
    def exponentiate(logits: Column) -> Column:
        return _evaluate_once(
            F.array_max(logits),
            lambda max_logit: F.transform(logits, lambda x: F.exp(x - max_logit)),
        )

    return _normalise(_evaluate_once(scores, exponentiate))


def _normalise(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        sum_expr = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
        return _evaluate_once(
            sum_expr, lambda total: F.transform(values, lambda x: x / total)
        )

    return _evaluate_once(weights, divide_by_sum)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once; Spark would recompute it in lambdas."""
    return F.transform(F.array(value), func)[0]


def _fit_declared_language_model(
    evidence: DataFrame, num_labels: int
) -> tuple[np.ndarray, DataFrame]:
    """Estimate the corpus language prior, and P(declared | language) per ``declared`` position.

    Position 0 means the declared language is missing or unknown, and favours no language.
    """
    votes = np.zeros((num_labels + 1, num_labels))
    for position, sums in (
        evidence.groupBy("declared").agg(elementwise_sum("votes", num_labels)).collect()
    ):
        votes[position] = sums
    prior = (
        _TRUE_DECLARATIONS * np.eye(num_labels) + (1 - _TRUE_DECLARATIONS) / num_labels
    )
    smoothed_counts = votes[1:] + _DECLARATION_ROWS * prior
    likelihoods = [
        [1.0] * num_labels,
        *(smoothed_counts / smoothed_counts.sum(axis=0)).tolist(),
    ]
    schema = "declared long, markup array<double>"
    totals = votes.sum(axis=0) + 1
    return totals / totals.sum(), create_small_table(
        evidence.sparkSession, enumerate(likelihoods), schema
    )


def _estimate_site_prior(
    labels: list[str], corpus_prior: np.ndarray, smoothing_rows: float
) -> Column:
    """Estimate P(language | site) by hierarchical smoothing from the suffix down to the host."""
    prior = F.lit(corpus_prior.tolist())
    for lang_idx, label in enumerate(labels):
        if label in COUNTRY_SUFFIXES:
            country_prior = (1 - _COUNTRY_SHARE) * corpus_prior
            country_prior[lang_idx] += _COUNTRY_SHARE
            in_country = F.col("suffix").isin(*COUNTRY_SUFFIXES[label])
            prior = F.when(in_country, F.lit(country_prior.tolist())).otherwise(prior)

    def update_prior(parent_prior: Column, level: str, child_sums: str) -> Column:
        is_known = (F.col(level) != "").cast("double")
        sibling_counts = F.zip_with(
            f"{level}_sums", child_sums, lambda a, b: F.abs(a - b) * is_known
        )
        return _normalise(
            F.zip_with(
                sibling_counts,
                parent_prior,
                lambda count, p: count + smoothing_rows * p,
            )
        )

    for level, child_sums in zip(
        _SITE_LEVELS, ("domain_sums", "host_sums", "votes"), strict=True
    ):
        prior = update_prior(prior, level, child_sums)
    return prior
