"""Whitened vectors against a dense eigendecomposition."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketframe.llm import whitening


@pytest.mark.parametrize("spectrum", [lambda k: 1 / (1 + k), lambda k: 1 - k / 1000, lambda k: 1 / (1 + k // 2), lambda k: (k < 5) * 1.0])
def test_leading_eigenvectors(spectrum):
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((120, 120)))[0]
    values = 1e4 * spectrum(np.arange(120))
    matrix = turn * values @ turn.T
    found, vectors = whitening.leading_eigenvectors(lambda p: matrix @ p, 120, 8)
    assert np.allclose(found, values[:8], atol=1e-9)
    assert np.linalg.norm(matrix @ vectors - vectors * found, axis=0).max() < 1e-10
    assert np.allclose(vectors.T @ vectors, np.eye(8), atol=1e-13)


def test_whitened_vectors_match_a_dense_decomposition(spark):
    x = np.floor(np.random.default_rng(2).standard_normal((300, 12)) * np.arange(20, 32)) + 100_000
    rows = [(k, [float(c) for c in v], "w") for k, v in enumerate(x)]
    odd = [(900, None, "w"), (901, [None] * 12, "w"), (902, [float("nan")] * 12, "w"), (903, [float("-inf")] + [0.0] * 11, "w"), (904, [1.0], "w"), (905, [], "w")]
    table = spark.createDataFrame(rows + odd, "id long, v array<double>, whitened string").repartition(3)
    vectors = whitening.complete_vectors(table, "v")
    fitted = whitening.fit(vectors, "v", 4)
    values, turned = np.linalg.eigh(np.cov(x.T, bias=True))
    assert fitted.count == 300 and np.array_equal(fitted.sums, x.sum(axis=0)) and fitted.identity_error < 1e-12
    assert np.allclose(fitted.eigenvalues, values[::-1][:4]) and fitted.total_variance == pytest.approx(values.sum())
    want = (x - x.mean(axis=0)) @ turned[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = {r.row.id: r.whitened for r in whitening.whiten(vectors, "v", fitted).collect()}
    got = np.array([got[k] for k in range(300)])
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-9)


def test_vectors_without_enough_directions(spark):
    same = spark.createDataFrame([(1, [3, 4])] * 5, "id long, v array<int>")
    for rows, count, found in ((same, 5, 0), (same.limit(0), 0, 0), (same.union(spark.createDataFrame([(2, [3, 9])], same.schema)), 6, 1)):
        fitted = whitening.fit(whitening.complete_vectors(rows, "v"), "v")
        assert (fitted.count, len(fitted.eigenvalues)) == (count, found)
        out = whitening.whiten(rows, "v", fitted)
        assert out.where(F.size("whitened") == found).count() == count
