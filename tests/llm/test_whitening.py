"""Whitened vectors against a dense eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest

from wordmill.llm.whitening import Whitener, leading_eigenpairs


@pytest.mark.parametrize("size, wanted", [(5, 9), (60, 20), (300, 4)])
def test_eigenpairs_have_double_precision(size, wanted):
    rng = np.random.default_rng(2)
    basis = np.linalg.qr(rng.standard_normal((size, size)))[0]
    matrix = (basis * np.linspace(1, 50, size)) @ basis.T
    values, vectors = leading_eigenpairs(lambda x: matrix @ x, size, wanted)
    np.testing.assert_allclose(values, np.linspace(1, 50, size)[::-1][:wanted], rtol=1e-12)
    assert np.linalg.norm(matrix @ vectors - vectors * values, axis=0).max() < 1e-10


def test_whitened_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((300, 12)) * np.linspace(1, 9, 12) + 1e6
    odd = [(-1, None), (-2, []), (-3, [float("nan")] * 12), (-4, [None] * 12)]
    rows = [*((i, v.tolist()) for i, v in enumerate(vectors)), *odd]
    df = spark.createDataFrame(rows, "id long, embedding array<double>").selectExpr("*", "1 as whitened")
    fitted = Whitener.fit(df, components=5)
    found = {r.id: r.whitened for r in fitted.transform(df).collect()}
    white = np.array([found[i] for i in range(300)])
    centred = vectors - vectors.mean(axis=0)
    values, basis = np.linalg.eigh(centred.T @ centred / 300)
    want = centred @ basis[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    np.testing.assert_allclose(np.abs(white), np.abs(want), atol=1e-8)
    assert fitted.n == 300 and fitted.identity_error < 1e-10
    assert all(found[i] is None for i, _ in odd)


def test_tables_without_variance(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "id long, embedding array<double>")
    for df in (same, same.limit(0)):
        fitted = Whitener.fit(df)
        assert len(fitted.values) == 0 and all(r.whitened == [] for r in fitted.transform(df).collect())
