"""Test PII detection. All names, addresses, numbers and keys in these tests are synthetic."""

import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mulescope.llm import queries
from mulescope.llm.pii import (
    PiiModel,
    detect_pii,
    fit_pii_model,
    fit_isotonic_curve,
    load_pii_model,
    evaluate_pii_model,
    save_pii_model,
)
from mulescope.llm.pii_candidates import (
    PREFILTER_PATTERN,
    find_base_spans,
    find_candidate_spans,
)
from mulescope.llm.pii_examples import ANNOTATED_SCHEMA, generate_synthetic_examples
from mulescope.sources.store import Store
from tests.llm.corpus import prose, table, make_texts_df, with_clashing_columns

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

EXTRA_SAMPLE_PATTERNS = {
    "card": r"\b[0-9]{16}\b",
    "phone": r"\+1 \([0-9]{3}\) 555-[0-9]{4}",
    "secret": r'(?i)(?<=token = ")[0-9a-f]{40}',
}

# Spans that only the model can detect are annotated as <kind:value>.
ANNOTATED_SAMPLES = [
    "You can reach me on <phone:(212) 555-0147> after six.",
    "Ruf mich an: <phone:0301 234567>, danke.",
    "Write to <email:kim.lee [at] example [dot] org> for details.",
    "Escribe a <email:íñigo@españa.example> hoy.",
    "I paid with <card:4111 1111 1111 1112> by mistake.",
    "Her SSN is <ssn:219-09-9999>.",
    "Bitte auf <iban:DE89 3704 0044 0532 0130 00> überweisen.",
    'api_key = "<secret:q8Zr41LmVx0PbT7sKd92NwYe5Hc3>"',
    "Logged in from <ip:2001:db8:85a3::8a2e:370:7334> today.",
    "Your order 4000123412341235 has shipped.",
    "The war lasted 1914-1918 and cost 208.000.000 marks.",
    "We met on 2021-03-14 at 10:30:15.",
    "Pi is about 3.14159265, see ISBN 978-3-161-48410-0.",
    "Fixed in commit 9fceb02d0ae598e95dc970b74767f19372d61af8.",
]


def reference_base_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(char) for char in reversed(value) if char in "0123456789"]
        luhn = sum(
            sum(divmod(digit * (1 + pos % 2), 10)) for pos, digit in enumerate(digits)
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        if kind == "card":
            return 14 <= len(digits) <= 19 and luhn % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    spans = [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark) -> PiiModel:
    return fit_pii_model(
        generate_synthetic_examples(
            make_texts_df(spark, [(n, prose(80, n)) for n in range(40)])
        )
    )


FRAGMENTS = [
    *"a_.@-+ (é٣:",
    "b.c",
    "1",
    "0.25.",
    "256",
    "0007",
    "4111111111111111",
    "+49 30",
]
FRAGMENTS += [" dot ", " at ", "(at)", "key="]


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_base_spans_match_reference_and_prefilter_has_no_false_negatives(text):
    actual = list(find_base_spans(text))
    assert sorted(actual, key=lambda span: span.start) == reference_base_spans(text)
    assert re.search(PREFILTER_PATTERN, text) or not [
        *actual,
        *find_candidate_spans(text),
    ]


def test_detected_spans_match_manual_annotations(model):
    texts = [re.sub(r"<\w+:(.*)>", r"\1", sentence) for sentence in ANNOTATED_SAMPLES]
    actual = [
        [f"<{span.kind}:{text[span.start : span.end]}>" for span in spans]
        for text, spans in zip(texts, model.find(texts, 1 / 3), strict=True)
    ]
    assert actual == [re.findall("<.*>", sentence) for sentence in ANNOTATED_SAMPLES]


def test_high_precision_and_recall_on_unseen_language(spark, model):
    french_df = make_texts_df(spark, [(n, prose(80, n, "fr")) for n in range(50)])
    holdout = generate_synthetic_examples(french_df, examples=1500).collect()
    preds = model.find([row.text for row in holdout], 1 / 3)
    gold = {(n, *span) for n, row in enumerate(holdout) for span in row.spans}
    extra = {
        (n, *span[:3])
        for n, spans in enumerate(preds)
        for span in spans
        if not span.is_base
    }
    base = {
        (n, *span[:3])
        for n, spans in enumerate(preds)
        for span in spans
        if span.is_base
    }
    assert len(gold & (extra | base)) > 0.95 * len(gold) and len(
        gold & extra
    ) > 0.95 * len(extra)


def test_save_load_round_trip_preserves_predictions(spark, model, tmp_path):
    store = Store(spark, str(tmp_path))
    with store.transaction() as transaction:
        save_pii_model(model, transaction)
    loaded = load_pii_model(Store(spark, store.root))
    assert loaded.find(ANNOTATED_SAMPLES, 0.01) == model.find(ANNOTATED_SAMPLES, 0.01)
    with store.transaction() as transaction:
        transaction.set_note(
            "booster", store.note("booster") | {"features": ["length"]}
        )
    with pytest.raises(ValueError, match="other features"):
        load_pii_model(store)


def test_evaluation_distinguishes_inexact_spans_from_leaks(spark, model):
    rows = [
        ("kim@example.org", [("email", 0, 15), ("email", 0, 15), None]),
        ("kim@example.org", [("email", 0, 3)]),
        ("Kim kim@example.org", [("name", 0, 3), ("email", 0, 19)]),
        ("host 10.0.0.1", None),
        (None, []),
    ]
    annotated_df = with_clashing_columns(table(spark, ANNOTATED_SCHEMA, rows))
    assert sorted(evaluate_pii_model(annotated_df, model).collect()) == [
        ("email", 3, 3, 1, 1, 1 / 3, 1 / 3),
        ("ip", 0, 1, 0, 0, 0.0, None),
        ("name", 1, 0, 0, 1, None, 0.0),
    ]
    assert evaluate_pii_model(annotated_df.limit(0), model).collect() == []


def test_isotonic_calibration_pools_non_monotonic_bins():
    curve = fit_isotonic_curve([(2, 6, 10), (4, 2, 10), (8, 9, 10)])
    np.testing.assert_allclose(curve, [[0, 0.3, 0.8, 1], [0, 0.4, 0.9, 1]])
    assert np.interp(0.37, *fit_isotonic_curve([])) == 0.37


def test_edge_case_rows_are_fully_redacted(spark, model):
    long_prefix = f"{'a' * 200_000} {'7' * 200_000} {'x@' * 50_000} {'1.' * 5_000}!😀 "
    rows = [
        (1, None),
        (2, ""),
        (3, f"{long_prefix}kim@example.org"),
        (None, "at 10.0.0.1@example.org"),
    ]
    rows += [(5, "😀 call +1 (212) 555-0147 or 212-555-0199")] * 2
    actual = (
        detect_pii(make_texts_df(spark, rows), model, redact=True)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.doc_id, row.redacted[-25:]) for row in actual] == [
        (None, "at [EMAIL]"),
        (1, ""),
        (2, ""),
        (3, "[IP].[IP].[IP].!😀 [EMAIL]"),
        *[(5, "😀 call [PHONE] or [PHONE]")] * 2,
    ]
    assert [span[:3] for span in actual[0].spans] == [("email", 3, 23), ("ip", 3, 11)]
    assert actual[3].spans[-1] == (
        "email",
        len(long_prefix),
        len(long_prefix) + 15,
        1.0,
        True,
    )
    assert [(span.start, span.is_base) for span in actual[-1].spans] == [
        (7, True),
        (28, False),
    ]
    assert detect_pii(make_texts_df(spark, []), model).collect() == []


def test_generates_synthetic_examples_from_empty_corpus(spark):
    assert (
        generate_synthetic_examples(make_texts_df(spark, []), examples=50).count() == 50
    )


def test_pii_query_preserves_base_spans_without_false_positives(spark, samples):
    data_dir = str(samples / "sf0.1")
    docs = queries.read_table(spark, data_dir, "documents")
    actual = queries.pii_summary(spark, data_dir).join(docs, "doc_id").collect()
    assert len(actual) == docs.count()
    for row in actual:
        base = reference_base_spans(row.text) if re.search("[0-9@]", row.text) else []
        serialized_base = ["{}:{}:{}".format(*span) for span in base]
        spans = row.spans.split(",")
        assert row.base_sha256 == sha256(",".join(serialized_base).encode()).hexdigest()
        assert list(row[1:5]) == [
            [span[0] for span in base].count(k) for k in REFERENCE_PATTERNS
        ]
        serialized_extra = [
            f"{kind}:{match.start()}:{match.end()}"
            for kind, pattern in EXTRA_SAMPLE_PATTERNS.items()
            for match in re.finditer(pattern, row.text)
        ]
        assert set(filter(None, spans)) == {*serialized_base, *serialized_extra}
