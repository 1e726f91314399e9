"""Whitening against a plain eigendecomposition of the covariance, on made-up vectors."""

import numpy as np
import pytest

from climatlas.llm.whitening import bidiagonalise, complete_vectors, fit_whitening, identity_error, whiten

SCHEMA = "id long, vector array<double>, whitened_by string, n int"


def fitted(spark, x, components=8):
    rows = spark.createDataFrame([(i, [float(v) for v in r], "x", 1) for i, r in enumerate(x)], SCHEMA).repartition(3)
    rows = complete_vectors(rows, "vector")
    fit = fit_whitening(rows, "vector", components)
    found = whiten(rows, "vector", fit).orderBy("id").collect()
    return fit, np.array([r.whitened for r in found]), identity_error(rows, "vector", fit)


def test_whitened_rows_equal_those_of_the_covariance(spark):
    draw = np.random.default_rng(1)
    x = np.floor(draw.standard_normal((400, 12)) @ np.diag(np.linspace(5, 1, 12)) @ draw.standard_normal((12, 12)) * 100) + 1e6
    x[50:90] = x[50]
    fit, found, error = fitted(spark, x)
    variances, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - x.mean(axis=0)) @ directions[:, ::-1][:, :8] / np.sqrt(variances[::-1][:8])
    assert np.allclose(fit.explained, variances[::-1][:8] / variances.sum(), rtol=1e-10)
    assert np.allclose(found * np.sign((found * expected).sum(axis=0)), expected, atol=1e-8) and error < 1e-9


def test_fewer_directions_than_components(spark):
    """Two directions with equal variance in five dimensions, one row that repeats, one vector alone."""
    x = np.zeros((40, 5))
    x[:10, 0], x[10:20, 0], x[20:30, 2], x[30:, 2] = 1, -1, 1, -1
    fit, found, error = fitted(spark, x)
    assert np.allclose(fit.explained, [0.5, 0.5]) and found.shape == (40, 2) and error < 1e-12
    fit, found, error = fitted(spark, x[:3])
    assert found.size == 0 and fit.n == 3 and error == 0


def test_unusable_vectors_are_left_out(spark):
    rows = [(1, [1.0, 2.0]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]), (6, [1.0]), (7, []),
            (None, [3.0, 2.0]), (1, [1.0, 2.0])]
    kept = complete_vectors(spark.createDataFrame(rows, "id long, vector array<double>"), "vector")
    assert sorted((r.id or 0) for r in kept.collect()) == [0, 1, 1]
    none = complete_vectors(kept.where("false"), "vector")
    assert none.count() == 0 and fit_whitening(none, "vector") is None


@pytest.mark.parametrize("shape", [(60, 30), (10, 30)])
def test_bidiagonalisation_of_a_small_matrix(shape):
    x = np.random.default_rng(2).standard_normal(shape)
    x[:, 3] = 0

    def visit(directions):
        sides = x @ directions
        return np.r_[sides.T @ sides[:, -1], x.T @ sides[:, -1]]

    values, vectors = bidiagonalise(visit, shape[1], float(np.linalg.norm(x)), 4)
    _, expected, right = np.linalg.svd(x)
    assert np.allclose(values, expected[:4]) and np.allclose(np.abs((vectors * right[:4]).sum(axis=1)), 1)
