"""Tests for whitening against covariances computed with arbitrary-precision integers."""

import math
from fractions import Fraction

import numpy as np
import pytest

from mulescope.llm import queries
from mulescope.llm.whitening import Whitening
from mulescope.sources.store import Store
from tests.llm.corpus import table, with_clashing_columns


def embeddings(spark, rows):
    return with_clashing_columns(
        table(spark, "vec_id long, embedding array<double>", rows)
    )


def brute_force(vectors: list[list[float]]) -> tuple[np.ndarray, np.ndarray]:
    """Quantize n vectors and return the centered points (scaled by n) and the exact covariance."""
    points = np.array(
        [[math.floor(1024 * c) + 100_000 for c in row] for row in vectors], object
    )
    centered = len(points) * points - points.sum(axis=0)
    return centered, (centered.T @ centered * Fraction(1, len(points) ** 3)).astype(
        float
    )


@pytest.mark.parametrize(("spread", "shift"), [(1, 0), (0.01, 1e12), (1e11, -3e14)])
def test_polarization_identity_gives_exact_covariance_at_any_scale(
    spark, spread, shift
):
    rng = np.random.default_rng(0)
    vectors = (
        rng.normal(size=(200, 5)) @ rng.normal(size=(5, 5)) * spread + shift
    ).tolist()
    df = embeddings(spark, enumerate(vectors)).repartition(3)
    model = Whitening.fit(df)
    centered, covariance = brute_force(vectors)
    assert (model.covariance == covariance).all()

    actual = sorted(model.transform(df).collect())
    assert [row.deviation for row in actual] == list((centered**2).sum(axis=1))
    whitened = np.array([row.whitened for row in actual])
    np.testing.assert_allclose(np.cov(whitened.T, bias=True), np.eye(5), atol=1e-9)


def test_handles_edge_case_rows_and_zero_variance_components(spark):
    valid_rows = [
        (1, [1.0, 0.0, 5.0]),
        (1, [1.0, 0.0, 5.0]),
        (None, [0.0, 2.0, 5.0]),
        (4, [3.0]),
    ]
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (9, [1e300]),
    ]
    df = embeddings(spark, valid_rows + invalid_rows)
    model = Whitening.fit(df)
    padded = [vector + [0.0] * (3 - len(vector)) for _, vector in valid_rows]
    assert model.count == 4 and (model.covariance == brute_force(padded)[1]).all()
    assert len(model.variances) == 2 and sum(model.explained) == pytest.approx(1)
    whitened_df = model.transform(df)
    assert [row.vec_id for row in whitened_df.collect()] == [1, 1, None, 4]
    assert model.identity_error(whitened_df) < 1e-12
    assert model.identity_error(whitened_df.where("vec_id = 1")) == pytest.approx(1)


def test_equal_variances_produce_orthonormal_axes(spark):
    corners = [[x, y] for x in (-1.0, 1.0) for y in (-1.0, 1.0)]
    model = Whitening.fit(df := embeddings(spark, enumerate(corners)))
    assert (
        model.explained == [0.5, 0.5]
        and model.identity_error(model.transform(df)) < 1e-12
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [])], [(1, [0.5, 2.0])]])
def test_query_returns_no_rows_for_zero_variance_input(spark, tmp_path, rows):
    embeddings(spark, rows).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert queries.whitened_components(spark, str(tmp_path)).collect() == []


def test_query_projects_onto_leading_eigenvectors(spark, samples):
    input_dir = str(samples / "sf0.01")
    input_rows = sorted(queries.read_table(spark, input_dir, "embeddings").collect())
    centered, covariance = brute_force([row.embedding for row in input_rows])
    variances, eigenvectors = (
        np.flip(arr, -1)[..., :8] for arr in np.linalg.eigh(covariance)
    )
    expected = (
        centered.astype(float) / len(input_rows) @ eigenvectors / np.sqrt(variances)
    )

    df = queries.whitened_components(spark, input_dir)
    assert (
        " ".join(dict(df.dtypes).values())
        == "bigint int bigint bigint double double double"
    )
    actual = df.orderBy("vec_id", "component").toPandas()
    whitened = actual.whitened.to_numpy().reshape(-1, 8)
    np.testing.assert_allclose(
        whitened * np.sign(whitened[0] * expected[0]), expected, atol=1e-9
    )
    np.testing.assert_allclose(actual.explained[:8], variances / np.trace(covariance))
    assert list(actual.deviation[::8]) == list((centered**2).sum(axis=1))
    assert set(actual.n) == {len(input_rows)} and actual.identity_error.max() < 1e-12


@pytest.mark.parametrize("count", [0, 1, 40])
def test_loaded_model_matches_original_on_new_vectors(spark, tmp_path, count):
    vectors = (np.random.default_rng(1).normal(size=(50, 4)) * 1e6 + 5e15).tolist()
    model = Whitening.fit(embeddings(spark, enumerate(vectors[:count])), components=3)
    with Store(spark, str(tmp_path)).transaction() as transaction:
        model.save(transaction)
    loaded = Whitening.load(Store(spark, str(tmp_path)))
    assert (loaded.sums, loaded.explained) == (model.sums, model.explained)
    holdout_df = embeddings(spark, enumerate(vectors[40:]))
    actual, expected = (
        whitener.transform(holdout_df).collect() for whitener in (loaded, model)
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    np.testing.assert_allclose(
        [row[2] for row in actual], [row[2] for row in expected], atol=1e-14
    )
