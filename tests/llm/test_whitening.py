"""Whitening against numpy's own eigendecomposition, on random vectors."""

import numpy as np
import pytest

from siteselect.llm.whitening import Spectrum, secular_roots, whiten

VECTORS = "vec_id long, x array<double>, whitened string"


def test_roots_lie_between_the_poles():
    random = np.random.default_rng(3)
    for _ in range(50):
        poles, weights = np.sort(random.random(9)), random.random(9) ** 8
        near, off = secular_roots(poles, weights)
        wanted = np.linalg.eigvalsh(np.diag(poles) + np.sqrt(np.outer(weights, weights)))
        assert np.allclose(poles[near] + off, wanted, atol=1e-12)


def test_spectra_follow_the_scatter():
    random = np.random.default_rng(4)
    for trial in range(60):
        rows = random.normal(size=(random.integers(2, 40), random.integers(1, 10))).round(trial % 3)
        rows = np.repeat(rows, 1 + trial % 2, axis=0)  # repeated vectors
        whole, parts = Spectrum.empty(rows.shape[1]), [Spectrum.empty(rows.shape[1]) for _ in range(2)]
        for i, row in enumerate(rows):
            whole.add(row)
            parts[i % 2].add(row)
        scatter = (rows - rows.mean(0)).T @ (rows - rows.mean(0))
        for s in (whole, parts[0].merge(parts[1])):
            assert np.allclose(s.basis @ np.diag(s.values) @ s.basis.T, scatter, atol=1e-9)
            assert np.allclose(s.basis.T @ s.basis, np.eye(rows.shape[1]), atol=1e-12)


def test_whitened_vectors_equal_numpy(spark):
    random = np.random.default_rng(5)
    rows = random.normal(size=(400, 6)) * [9, 7, 5, 3, 2, 1] @ np.linalg.qr(random.normal(size=(6, 6)))[0] + 1e5
    # Made up: vectors that can't be used, and a column whose name clashes with a result.
    odd = [(-1, None, "a"), (-2, [], "b"), (-3, [1.0, None, 0.0, 0.0, 0.0, 0.0], "c"), (-4, [float("nan")] * 6, "d"), (-5, [float("inf")] * 6, "e")]
    table = spark.createDataFrame([(i, r.tolist(), "") for i, r in enumerate(rows)] + odd, VECTORS).drop("whitened").repartition(5)
    got = sorted(whiten(table, "x", components=3).collect())
    assert [r["vec_id"] for r in got] == list(range(400))
    values, vectors = np.linalg.eigh(np.cov(rows.T, bias=True))
    wanted = (rows - rows.mean(0)) @ vectors[:, :-4:-1] / np.sqrt(values[:-4:-1])
    found = np.array([r["whitened"] for r in got])
    assert np.allclose(found * np.sign((found * wanted).sum(0)), wanted, atol=1e-9)
    assert np.allclose(got[0]["explained"], values[:-4:-1] / values.sum()) and got[0]["identity_error"] < 1e-10


def test_few_and_flat_vectors(spark):
    def found(rows):
        return whiten(spark.createDataFrame(rows, VECTORS).drop("whitened"), "x").collect()

    assert found([]) == []
    assert [r["whitened"] for r in found([(1, [2.0, 3.0], ""), (1, [2.0, 3.0], "")])] == [[], []]
    line = found([(i, [float(i), 2.0 * i, 7.0], "") for i in range(5)])
    assert all(len(r["whitened"]) == 1 for r in line) and abs(line[0]["explained"][0] - 1) < 1e-12
    with pytest.raises(Exception, match="different lengths"):
        found([(1, [1.0], ""), (2, [1.0, 2.0], "")])
