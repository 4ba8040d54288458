"""PII detection using gradient-boosted trees over candidate spans.

Candidate generators produce overlapping spans, boosted trees score each one on its format and
context, and isotonic regression on held-out examples calibrates the scores per PII kind. A span is
redacted when the expected cost of a false negative is at least that of a false positive. Strictly
matched base spans are always redacted. The model is shipped with the tasks, so there is no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mulescope.functions.numbers import formulas_to_columns, record
from mulescope.llm.pii_candidates import (
    PREFILTER_PATTERN,
    FEATURE_NAMES,
    PII_KINDS,
    Span,
    find_base_spans,
    find_candidate_spans,
    features,
)
from mulescope.llm.tasks import map_texts
from mulescope.models.boosted_trees import (
    BoostingSettings,
    add_tree_predictions,
    probability,
)
from mulescope.models.boosting import Booster, FitSpec, fit_boosters
from mulescope.plans.literals import parse_arrow_schema
from mulescope.plans.scratch import materialize
from mulescope.sources.store import Store, Transaction

DEFAULT_BOOSTING_SETTINGS = BoostingSettings(trees=40, learning_rate=0.3, max_depth=6)

_SPANS_SCHEMA = "spans array<struct<kind string, start long, end long, probability double, is_base boolean>>"
_SCORE_BINS = 50
_CANDIDATE_BATCH_SIZE = 8192


class PiiFinding(NamedTuple):
    """A span to redact. A base span has probability 1."""

    kind: str
    start: int
    end: int
    probability: float = 1.0
    is_base: bool = True


@dataclass(frozen=True, eq=False)
class PiiModel:
    """Boosted ``trees`` and per-kind calibration curves from ascending scores to probabilities."""

    trees: np.ndarray
    curves: Mapping[str, np.ndarray]

    def find(self, texts: Sequence[str], threshold: float) -> list[list[PiiFinding]]:
        """Return the base spans and selected candidate spans for each text."""
        accepted = [[] for _ in texts]
        candidates = (
            (row, span)
            for row, text in enumerate(texts)
            for span in find_candidate_spans(text)
        )
        for batch in batched(candidates, _CANDIDATE_BATCH_SIZE):
            feature_matrix = np.array(
                [[*features(texts[row], span).values()] for row, span in batch], "f4"
            )
            scores = probability(
                add_tree_predictions(
                    np.zeros(len(batch)), self.trees, feature_matrix.T.copy()
                )
            )
            probs_by_kind = {
                kind: np.interp(scores, *curve) for kind, curve in self.curves.items()
            }
            for i, (row, span) in enumerate(batch):
                if (prob := probs_by_kind[span.kind].item(i)) >= threshold:
                    accepted[row].append(PiiFinding(*span, prob, is_base=False))
        return list(map(_select_findings, texts, accepted))


def fit_pii_model(
    annotated: DataFrame, settings: BoostingSettings = DEFAULT_BOOSTING_SETTINGS
) -> PiiModel:
    """Train on ``text`` and ground-truth ``spans``, holding out 25% of texts for calibration.

    A candidate is positive if its ``kind``, ``start`` and ``end`` all match a ground-truth span.
    """
    candidates = materialize(_build_labelled_candidates(annotated))
    [booster] = fit_boosters(
        candidates, [FitSpec(settings, FEATURE_NAMES, "NOT is_held_out")]
    )
    bin_totals = (
        booster.score(candidates.filter("is_held_out"))
        .groupBy("kind", F.floor(F.col("score") * _SCORE_BINS))
        .agg(F.sum("score"), F.sum("label"), F.count("*"))
    )
    bins_by_kind = defaultdict(list)
    for kind, _, *sums in sorted(bin_totals.collect()):
        bins_by_kind[kind].append(sums)
    return PiiModel(
        booster.trees,
        {kind: fit_isotonic_curve(bins_by_kind[kind]) for kind in PII_KINDS},
    )


def save_pii_model(model: PiiModel, transaction: Transaction) -> None:
    """Save the trees and calibration curves so that later batches are redacted consistently."""
    Booster(list(FEATURE_NAMES), model.trees, gains=[], seconds=0.0).save(transaction)
    curves = {kind: curve.tolist() for kind, curve in model.curves.items()}
    transaction.set_note("calibration", curves)


def load_pii_model(store: Store) -> PiiModel:
    """Load the latest saved model, raising ``ValueError`` if it was trained on other features."""
    booster = Booster.load(store)
    if tuple(booster.features) != FEATURE_NAMES:
        raise ValueError(f"the model in {store.root} was fitted on other features")
    curves = store.note("calibration")
    return PiiModel(booster.trees, {kind: np.array(curves[kind]) for kind in PII_KINDS})


def detect_pii(
    docs: DataFrame, model: PiiModel, miss_cost: float = 2.0, redact: bool = False
) -> DataFrame:
    """Return each ``doc_id`` with the PII ``spans`` in its full ``text``, sorted by start and kind.

    ``miss_cost`` is the cost of a false negative relative to a false positive. Overlapping
    candidates are resolved by highest probability, then longest span, then earliest start.
    Candidates fully covered by base spans are dropped. ``redact`` adds a ``redacted`` column in
    which each span is replaced with ``[KIND]``.

    Null text is treated as empty. Duplicate rows and null ids are preserved, empty input produces
    empty output, and other columns are ignored.
    """
    span_type = parse_arrow_schema(_SPANS_SCHEMA).field("spans").type

    def detect_batch(texts: pa.Array) -> list[pa.Array]:
        texts = pc.fill_null(texts, "")
        matched_indices = pc.indices_nonzero(
            pc.match_substring_regex(texts, PREFILTER_PATTERN)
        )
        findings = model.find(
            texts.take(matched_indices).to_pylist(), 1 / (1 + miss_cost)
        )
        findings_by_row = dict(zip(matched_indices.to_pylist(), findings, strict=True))
        spans = [findings_by_row.get(row, []) for row in range(len(texts))]
        redacted = (
            [pa.array(map(_redact_spans, texts.to_pylist(), spans), texts.type)]
            if redact
            else []
        )
        return [pa.array(spans, span_type), *redacted]

    schema = f"{_SPANS_SCHEMA}, redacted string" if redact else _SPANS_SCHEMA
    return map_texts(
        docs.selectExpr("doc_id", "string(text) AS text"), detect_batch, schema
    )


def evaluate_pii_model(
    annotated: DataFrame, model: PiiModel, miss_cost: float = 2.0
) -> DataFrame:
    """Compute metrics per ``kind`` against the ground-truth ``spans`` of each ``text``.

    ``hits`` counts exact matches on kind, start and end between ``expected`` and ``found`` spans.
    ``precision`` and ``recall`` are null when their denominator is zero. ``leaked`` counts expected
    spans with at least one character that is not covered by a detected span of any kind.

    Null spans are ignored, and spans are deduplicated within each text. Duplicate rows all count,
    and kinds with no spans are omitted. Only partial aggregates are shuffled.
    """
    # Pass the ground-truth spans through as doc_id to avoid a join.
    docs = annotated.selectExpr("spans AS doc_id", "text")
    span_struct = record(
        {"kind": "s.kind", "start": "bigint(s.start)", "end": "bigint(s.end)"}
    )
    normalise_template = f"array_distinct(coalesce(transform(array_compact({{}}), s -> {span_struct}), array()))"
    predictions = detect_pii(docs, model, miss_cost).selectExpr(
        f"{normalise_template.format('doc_id')} AS truth",
        f"{normalise_template.format('spans')} AS chosen",
    )
    # Detected spans are sorted by start, so one pass finds where contiguous coverage ends.
    coverage_end = "aggregate(chosen, span.start, (n, s) -> if(s.start <= n, greatest(n, s.end), n))"
    span_outcomes = predictions.selectExpr(
        "*", "explode(array_union(truth, chosen)) AS span"
    ).selectExpr(
        "span.kind",
        "array_contains(truth, span) AS is_true",
        "array_contains(chosen, span) AS is_chosen",
        f"{coverage_end} < span.end AS is_exposed",
    )
    counts = {
        "expected": "count_if(is_true)",
        "found": "count_if(is_chosen)",
        "hits": "count_if(is_true AND is_chosen)",
        "leaked": "count_if(is_exposed)",
    }
    metrics = {
        "precision": "try_divide(hits, found)",
        "recall": "try_divide(hits, expected)",
    }
    return (
        span_outcomes.groupBy("kind")
        .agg(*formulas_to_columns(counts))
        .select("*", *formulas_to_columns(metrics))
    )


def fit_isotonic_curve(bins: Sequence[Sequence[float]]) -> np.ndarray:
    """Fit a monotonic curve of mean scores and positive rates using pool adjacent violators.

    ``bins`` holds (score sum, positive count, row count) in ascending score order. A negative at
    score 0 and a positive at score 1 are added, so a kind with no examples gets the identity curve.
    """
    pools = []
    for sums in np.array([(0, 0, 1), *bins, (1, 1, 1)], float):
        while pools and pools[-1][1] * sums[2] > sums[1] * pools[-1][2]:
            sums = sums + pools.pop()
        pools.append(sums)
    return np.array([pool[:2] / pool[2] for pool in pools]).T


def _build_labelled_candidates(annotated: DataFrame) -> DataFrame:
    feature_fields = ", ".join(f"`{name}` float" for name in FEATURE_NAMES)
    schema = f"kind string, label int, is_held_out boolean, {feature_fields}"
    arrow_schema = parse_arrow_schema(schema)

    def extract_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for text in batch.to_pylist()
            for row in _generate_candidate_rows(**text)
        )
        for chunk in batched(rows, _CANDIDATE_BATCH_SIZE):
            yield pa.record_batch(
                list(map(list, zip(*chunk, strict=True))), schema=arrow_schema
            )

    texts = annotated.selectExpr(
        "text", "spans", "pmod(xxhash64(text), 4) = 0 AS is_held_out"
    )
    return texts.filter("text IS NOT NULL").mapInArrow(extract_candidates, schema)


def _generate_candidate_rows(
    text: str, spans: list[dict] | None, is_held_out: bool
) -> Iterator[tuple]:
    true_spans = {Span(*map(span.get, Span._fields)) for span in spans or () if span}
    for span in find_candidate_spans(text):
        yield span.kind, int(span in true_spans), is_held_out, *map(
            float, features(text, span).values()
        )


def _select_findings(text: str, accepted: list[PiiFinding]) -> list[PiiFinding]:
    selected = [PiiFinding(*span) for span in find_base_spans(text)]
    base_mask, candidate_mask = np.zeros((2, len(text)), bool)
    for span in selected:
        base_mask[span.start : span.end] = True
    for span in sorted(
        accepted, key=lambda s: (-s.probability, s.start - s.end, _place(s))
    ):
        if not (
            base_mask[span.start : span.end].all()
            or candidate_mask[span.start : span.end].any()
        ):
            candidate_mask[span.start : span.end] = True
            selected.append(span)
    return sorted(selected, key=_place)


def _place(span: PiiFinding) -> tuple[int, int]:
    return span.start, PII_KINDS.index(span.kind)


def _redact_spans(text: str, spans: list[PiiFinding]) -> str:
    """Replace spans with ``[KIND]``, merging overlapping spans under the first one's kind."""
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
