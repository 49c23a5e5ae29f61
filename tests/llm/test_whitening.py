"""Whitening against numpy's own eigendecomposition."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from access_audit.llm.whitening import Spectrum, fit_whitening, identity_error, usable_vectors, whiten


def _scatter(s):
    return s.vectors @ np.diag(s.values) @ s.vectors.T


@pytest.mark.parametrize("kind", ["random", "repeated", "flat", "wide range"])
def test_rank_one_updates_keep_the_exact_spectrum(kind):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(90, 12))
    if kind == "repeated":
        x[30:] = x[:1]
    elif kind == "flat":
        x[:, 5:] = 3.0
    elif kind == "wide range":
        x *= 10.0 ** np.arange(-6, 6)
    one, other = Spectrum.empty(12), Spectrum.empty(12)
    one.add_vectors(x[:1])
    one.add_vectors(x[1:40])
    other.add_vectors(x[40:])
    one.merge(Spectrum.from_bytes(other.to_bytes()))
    expected = np.cov(x.T, bias=True) * len(x)
    assert one.n == 90 and np.allclose(one.mean, x.mean(axis=0))
    assert np.allclose(one.vectors.T @ one.vectors, np.eye(12), atol=1e-12)
    assert np.allclose(_scatter(one), expected, atol=1e-12 * np.abs(expected).max())
    assert np.allclose(np.sort(one.values), np.linalg.eigvalsh(expected), atol=1e-12 * np.abs(expected).max())


def test_whitened_vectors_have_unit_covariance(spark):
    rng = np.random.default_rng(2)
    x = (rng.normal(size=(3000, 10)) @ rng.normal(size=(10, 10)) + 50).round(3)
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "id long, v array<double>").repartition(40)
    model = fit_whitening(rows, "v", components=4)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    assert np.allclose(model.variances, values[:-5:-1], rtol=1e-10)
    assert np.allclose(np.abs(np.sum(model.components * vectors.T[:-5:-1], axis=1)), 1, atol=1e-9)
    got = np.array([r.whitened for r in whiten(rows, "v", model).collect()])
    assert np.allclose(np.cov(got.T, bias=True), np.eye(4), atol=1e-9)
    assert identity_error(rows, "v", model) < 1e-9


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [3.0, 2.0]), (3, None), (4, []), (5, [nan, 1.0]), (6, [inf, 1.0]), (7, [None, 1.0]), (8, [1.0]), (None, [5.0, 2.0])]
    frame = spark.createDataFrame(rows, "id long, v array<float>").withColumn("whitened", F.lit("clash"))
    usable = usable_vectors(frame, "v")
    assert sorted(str(r.id) for r in usable.collect()) == ["1", "1", "2", "None"]
    model = fit_whitening(usable, "v")
    got = sorted(whiten(usable, "v", model).collect(), key=lambda r: r.v[0])
    assert abs(got[0].whitened[0]) == pytest.approx(1.5 / 2.75**0.5)
    assert all(r.whitened[1] == 0 for r in got)  # the second number never varies
    assert fit_whitening(usable_vectors(frame.limit(0), "v"), "v") is None
    one = usable.where("id = 2")
    assert whiten(one, "v", fit_whitening(one, "v")).first().whitened == [0, 0]
