"""Test domain mixing by recomputing expected token counts per domain from the output rows."""

from collections import Counter

import numpy as np
import pytest

from mulescope.llm import queries
from mulescope.llm.mixing import DomainClassifier, compute_mixing_rates, resample
from tests.llm.corpus import table, make_texts_df


@pytest.fixture(scope="module")
def classifier(spark):
    """Fit on sources that each only slightly favor one word, so memberships stay soft."""
    examples = {
        "news": "a a a b c",
        "wiki": "a b b b c",
        "chat": "a b c c c",
        None: "a",
    }
    rows = [
        (n, " ".join([text] * 20), name)
        for n, (name, text) in enumerate(examples.items())
    ]
    train_df = table(spark, "doc_id long, text string, source string", rows)
    return DomainClassifier.fit(train_df, "source")


@pytest.fixture(scope="module")
def docs(spark):
    texts = [
        "a",
        "a a",
        "a a a a",
        "a a b",
        "a c",
        "b b b",
        "a a a c",
        "c c c",
        "b c c",
        "a a a",
    ]
    return make_texts_df(spark, enumerate(texts * 100))


def expected_tokens(rows: list) -> dict[str, float]:
    return {
        domain: sum(row.rate * row.tokens * row.posteriors[domain] for row in rows)
        for domain in rows[0].posteriors
    }


def test_rates_meet_token_targets_with_soft_memberships(docs, classifier):
    weights = {"news": 1, "wiki": 1, "chat": 2, "absent": 9}
    rows = compute_mixing_rates(docs, classifier, weights, token_budget=2000).collect()
    assert next(row.posteriors for row in rows if row.doc_id == 0) == pytest.approx(
        {"news": 0.6, "wiki": 0.2, "chat": 0.2}, abs=0.01
    )
    assert expected_tokens(rows) == pytest.approx(
        {"news": 500, "wiki": 500, "chat": 1000}, abs=0.2
    )
    assert min(row.rate for row in rows) >= 0 and 1 < max(row.rate for row in rows) <= 4
    assert all(abs(row.copies - row.rate) < 1 for row in rows)
    assert sum(row.copies * row.tokens for row in rows) == pytest.approx(2000, rel=0.06)


def test_posteriors_and_rates_match_closed_form_solution(docs, classifier):
    # Training counts of a, b and c in chat, news and wiki, with additive smoothing of 0.5.
    word_probs = (np.array([[20, 20, 60], [60, 20, 20], [20, 60, 20]]) + 0.5) / 101.5
    counts = np.array(
        [[row.text.count(word) for word in "abc"] for row in sorted(docs.collect())]
    )
    likelihood = np.exp(counts @ np.log(word_probs).T)
    tokens = counts.sum(axis=1)
    probs = likelihood / likelihood.sum(axis=1, keepdims=True)
    targets = np.array([800, 1400, 600])
    # Meet the targets with the smallest token-weighted deviation from uniform rates.
    rates = 1 + probs @ np.linalg.solve(
        (probs.T * tokens) @ probs, targets - tokens @ probs
    )

    weights = dict(zip(["chat", "news", "wiki"], targets.tolist(), strict=True))
    rows = sorted(
        compute_mixing_rates(docs, classifier, weights, tolerance=1e-8).collect()
    )
    np.testing.assert_allclose(
        [[*map(row.posteriors.get, weights)] for row in rows], probs
    )
    np.testing.assert_allclose([row.rate for row in rows], rates, atol=1e-6)
    assert len({row.rate for row in rows}) == 10 and probs.max(axis=1).min() < 0.5


def test_mixing_supports_hundreds_of_sources(spark):
    rows = [
        (n, f"w{n % 300} x{n % 300} y{n % 300} " * 9, f"s{n % 300}") for n in range(600)
    ]
    docs = table(spark, "doc_id long, text string, source string", rows)
    weights = {f"s{n}": 27 * (1 + n % 3) for n in range(300)}
    rates = compute_mixing_rates(
        docs, DomainClassifier.fit(docs, "source"), weights
    ).collect()
    assert expected_tokens(rates) == pytest.approx(weights, abs=0.1)
    with pytest.raises(ValueError, match="raise max_labels"):
        DomainClassifier.fit(docs, "source", max_labels=299)


def test_infeasible_targets_return_closest_mix_and_warn(docs, classifier, caplog):
    rows = compute_mixing_rates(
        docs, classifier, {"chat": 1}, token_budget=300, max_rate=2
    ).collect()
    errors = [
        abs(count - 300 * (name == "chat"))
        for name, count in expected_tokens(rows).items()
    ]
    assert "for the targets" in caplog.text and rows[0].largest_miss == pytest.approx(
        max(errors)
    )
    assert {row.doc_id % 10 for row in rows if row.rate > 0.01} == {7}


def test_rates_and_resampling_handle_edge_case_rows(spark, classifier):
    rows = [
        (1, None),
        (2, " \t"),
        (3, "a B"),
        (3, "a B"),
        (None, "c"),
        (5, "b " * 200_000),
    ]
    input_df = make_texts_df(spark, [*rows, (6, "unseen")])
    rates = compute_mixing_rates(
        input_df, classifier, {"wiki": 1}, token_budget=400_000
    )
    actual = {row.doc_id: row for row in rates.collect()}
    tokens = {doc_id: row.tokens for doc_id, row in actual.items()}
    assert tokens == {1: 0, 2: 0, 3: 4, None: 1, 5: 200_000, 6: 1}
    assert actual[1].rate == actual[2].rate == 0 and actual[5].rate == pytest.approx(
        2, abs=1e-3
    )
    sampled_df = resample(input_df, rates)
    assert sampled_df.columns == input_df.columns
    expected_copies = {
        i: row.copies * (1 + (i == 3)) for i, row in actual.items() if row.copies
    }
    assert Counter(row.doc_id for row in sampled_df.collect()) == expected_copies


def test_empty_input_returns_no_rows_and_empty_training_set_yields_zero_copies(
    spark, classifier
):
    assert (
        compute_mixing_rates(
            make_texts_df(spark, []), classifier, {"news": 1}
        ).collect()
        == []
    )
    empty_classifier = DomainClassifier.fit(make_texts_df(spark, []), "label")
    rates = compute_mixing_rates(
        make_texts_df(spark, [(1, "a")]), empty_classifier, {"news": 1}
    )
    assert rates.collect() == [(1, 1, {}, 0, 0, 0)]


def test_mix_query_meets_weights_without_python_udfs(
    spark, samples, docs, classifier, capsys
):
    data_dir = str(samples / "sf0.01")
    rates = queries.domain_mix(spark, data_dir)
    rows = rates.join(
        queries.read_table(spark, data_dir, "documents"), "doc_id"
    ).collect()
    total_tokens = sum(len(row.text.split()) for row in rows)
    shares = {
        domain: tokens / total_tokens
        for domain, tokens in expected_tokens(rows).items()
    }
    assert len(rows) == 1000 and shares == pytest.approx(queries.MIX_WEIGHTS, abs=2e-4)
    assert sum(row.posteriors[row.lang] for row in rows) > 970
    for df in (classifier.memberships(docs), resample(docs, rates)):
        df.explain()
    assert not any(map(capsys.readouterr().out.count, ("Python", "Pandas", "InArrow")))
