"""Test the quality classifier on held-out labels and its site priors on sites of known quality."""

import random

import numpy as np
import pytest

from mulescope.llm import queries
from mulescope.llm.quality import QualityModel, score_quality
from tests.llm.corpus import junk, prose, table, make_texts_df, with_clashing_columns

LABELS_SCHEMA = "doc_id long, quality int"
PAGES_SCHEMA = "doc_id string, text string, site string, section string"


@pytest.fixture(scope="module")
def model(spark):
    docs = [(n, (prose if n % 2 else junk)(20 + n, n)) for n in range(200)] + [
        (500, None)
    ]
    labels = [(n, n % 2) for n in range(200)] + [
        (500, 1),
        (501, 0),
        (None, 1),
        (3, None),
    ]
    return QualityModel.fit(
        make_texts_df(spark, docs), table(spark, LABELS_SCHEMA, labels)
    )


def score(spark, model, rows) -> list:
    pages_df = with_clashing_columns(table(spark, PAGES_SCHEMA, rows))
    return score_quality(pages_df, model, host="site", path="section").collect()


def site(host: str, path: str, num_pages: int, good_fraction: float) -> list[tuple]:
    rng = random.Random(host + path)
    generators = [
        prose if rng.random() < good_fraction else junk for _ in range(num_pages)
    ]
    return [
        ("", generate(40, seed), host, path) for seed, generate in enumerate(generators)
    ]


def test_priors_track_large_sites_and_shrink_for_sparse_sites(
    spark, model, as_if_large
):
    rows = site("good", "/a/", 300, 0.95) + site("good", "/spam/", 40, 0.05)
    rows += (
        site("bad", "/a/", 60, 0.05)
        + site("bad", "/b/", 60, 0.05)
        + site("tiny", "/a/", 1, 0)
    )
    rows += site("fine", "/a/", 60, 0.9) + site("fine", "/b/", 60, 0.9)
    site_keys = [
        "good /a/",
        "good /spam/",
        "bad /a/",
        "bad /new/",
        "tiny /a/",
        "new /a/",
        " /a/",
    ]
    probes = [(key, prose(40, 0), *key.split(" ")) for key in site_keys]
    actual = {row.doc_id: row for row in score(spark, model, rows + probes)}
    prior = {key: actual[key].site_prior for key in site_keys}
    baseline = prior[" /a/"]
    assert baseline == pytest.approx(0.69, abs=0.04) and prior[
        "new /a/"
    ] == pytest.approx(baseline)
    assert prior["good /a/"] > 0.9 and max(prior["good /spam/"], prior["bad /a/"]) < 0.2
    assert prior["bad /new/"] < prior["tiny /a/"] < baseline

    def to_odds(probability: float) -> float:
        return probability / (1 - probability)

    likelihood_ratios = [
        to_odds(actual[key].quality) / to_odds(prior[key]) for key in site_keys
    ]
    assert likelihood_ratios == pytest.approx([likelihood_ratios[0]] * len(site_keys))


def reference_priors(
    scores: np.ndarray, hosts: np.ndarray, paths: np.ndarray
) -> np.ndarray:
    """Compute leave-one-out priors, estimating variance components by the method of moments."""
    same_row = np.eye(len(scores))
    same_host = (hosts[:, None] == hosts) * 1.0
    levels = [
        np.ones_like(same_row),
        same_host,
        same_host * (paths[:, None] == paths),
        same_row,
    ]
    means = [level / level.sum(axis=1) for level in levels]
    projections = [finer - coarser for coarser, finer in zip(means, means[1:])]
    expectations = [[np.trace(p @ level) for level in levels[1:]] for p in projections]
    *between, within = np.linalg.solve(
        expectations, [scores @ p @ scores for p in projections]
    )
    host_pseudocount, path_pseudocount = np.maximum(within / np.array(between), 2)
    host_mask = levels[1] - levels[2]
    path_mask = levels[2] - same_row
    host_precision = host_mask.sum(axis=1) + host_pseudocount
    host_prior = (
        host_mask @ scores + host_pseudocount * scores.mean()
    ) / host_precision
    weight = 1 / (1 / path_pseudocount + 1 / host_precision)
    return (path_mask @ scores + weight * host_prior) / (path_mask.sum(axis=1) + weight)


def test_posteriors_match_reference_implementation(spark, model):
    weak_model = QualityModel(model.weights / 10, model.intercept / 10, 0.0)
    rng, rows = random.Random(0), []
    for host, path in [(host, path) for host in range(8) for path in "abc"]:
        rows += site(
            str(host), path, rng.randint(1, 15), host / 7 + rng.uniform(-0.4, 0.4)
        )
        rows.append(("", f"{prose(25, 1)} {junk(8, 0)}", str(host), path))
    actual = sorted(
        score(spark, weak_model, [(f"{n:03d}", *r[1:]) for n, r in enumerate(rows)])
    )
    scores = np.array([row.text_quality for row in actual])
    priors = reference_priors(scores, *np.array(rows).T[2:])
    posteriors = scores * priors / (scores * priors + (1 - scores) * (1 - priors))
    np.testing.assert_allclose(
        [row[2:4] for row in actual], np.transpose([priors, posteriors])
    )
    assert (
        [row.accepted for row in actual]
        == list(posteriors >= 0.5)
        != list(scores >= 0.5)
    )


def test_score_equal_to_threshold_is_accepted(spark, model):
    [row] = score(
        spark, QualityModel(0 * model.weights, 0.0, 0.0), [("a", "text", "h", "/")]
    )
    assert (row.quality, row.accepted) == (0.5, True)


def test_priors_shrink_strongly_when_sites_differ_only_by_noise(spark, model):
    rows = [row for i in range(60) for row in site(f"host{i}", "/", 10, 0.5)]
    priors = [row.site_prior for row in score(spark, model, rows)]
    assert max(priors) - min(priors) < 0.25


def test_scoring_handles_edge_case_rows(spark, model):
    noisy_text = f"{prose(200, 0)} {junk(60_000, 0)}"
    texts = {
        "null": None,
        "empty": "",
        "blank": " \n",
        "spoilt": noisy_text,
        None: prose(50, 1),
    }
    rows = [(doc_id, text, None, None) for doc_id, text in texts.items()]
    actual = score(spark, model, rows * 2)
    assert len(actual) == 10 and [row.doc_id for row in actual if row.accepted] == [
        None,
        None,
    ]
    assert {
        row.quality for row in actual if row.doc_id in ("null", "empty", "blank")
    } == {0}
    assert score(spark, model, []) == []


@pytest.mark.parametrize("labels", [[], [(0, 1)]])
def test_model_trained_without_both_classes_accepts_low_quality_text(spark, labels):
    neutral_model = QualityModel.fit(
        make_texts_df(spark, [(0, "text")]), table(spark, LABELS_SCHEMA, labels)
    )
    assert [
        row.accepted
        for row in score(spark, neutral_model, [("a", junk(9, 0), "h", None)])
    ] == [True]


def test_predicts_held_out_labels(spark, samples):
    data_dir = str(samples / "sf0.1")
    docs, labels = (
        queries.read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    fitted_model = QualityModel.fit(docs, labels.where("doc_id % 2 = 0"))
    holdout_df = labels.where("doc_id % 2 = 1").selectExpr(
        "doc_id", "quality = 1 AS is_good"
    )
    actual = (
        score_quality(docs, fitted_model, host="source")
        .join(holdout_df, "doc_id")
        .toPandas()
    )
    assert actual.accepted[actual.is_good].mean() > 0.98
    assert actual.accepted[~actual.is_good].mean() < 0.1


def test_quality_query_scores_every_document_and_page(spark, samples):
    actual = queries.quality_scores(spark, str(samples / "sf0.01")).toPandas()
    assert (actual.doc_id.nunique(), actual.page_id.nunique(), len(actual)) == (
        1000,
        250,
        1250,
    )
    assert actual.groupby(actual.doc_id.isna()).accepted.mean().between(0.7, 0.95).all()
