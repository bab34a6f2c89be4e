"""Whitening against numpy's own eigenvectors, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from paddock.llm.whitening import eigenvectors, fit_whitening, whiten

SCHEMA = "vec_id long, embedding array<{}>, whitened string, vector string"


def symmetric(values, seed=3):
    turn = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))[0]
    return turn * np.array(values, float) @ turn.T


@pytest.mark.parametrize("values", [
    [5.0], [2, 2, 2, 2], [0, 0, 0], [1, 1, 1, 7], [1, -1], [0, 0, 0, 0, 3], [*range(60)], [2.0 ** -i for i in range(40)],
    [1e9, 1, 1, 1e-6], [4, 4 + 1e-9, 4 - 1e-9, 9], [-3, 3, 0, 0]])
def test_eigenvectors(values):
    a = symmetric(values)
    found = eigenvectors(a)
    assert np.allclose(found.T @ found, np.eye(len(a)), atol=1e-12)
    assert np.allclose(found.T @ a @ found, np.diag(sorted(values, reverse=True)), atol=1e-13 * len(a) * max(1, np.abs(a).max()))


def test_already_diagonal():
    assert np.allclose(np.abs(eigenvectors(np.diag([1.0, 5.0, 3.0]))), np.eye(3)[:, [1, 2, 0]])


@pytest.mark.parametrize("kind", ["long", "double"])
def test_equals_plain_whitening(spark, kind):
    draw = np.random.default_rng(5)
    x = np.floor(draw.standard_normal((400, 12)) @ draw.standard_normal((12, 12)) * 20) + 1_000_000
    x = np.vstack([x, x[:30]])
    cast = int if kind == "long" else float
    odd = [(1000, None, "", ""), (1001, [None] * 12, "", ""), (1002, [], "", ""), (1003, [cast(1)] * 3, "", "")]
    if kind == "double":
        odd += [(1004, [float("nan")] * 12, "", ""), (1005, [float("inf")] + [0.0] * 11, "", "")]
    rows = spark.createDataFrame([(i, [*map(cast, v)], "x", "y") for i, v in enumerate(x)] + odd, SCHEMA.format(kind)).repartition(4)
    model = fit_whitening(rows, components=5)
    centred = x - x.mean(axis=0)
    covariance = centred.T @ centred / len(x)
    variances, vectors = np.linalg.eigh(covariance)
    want = centred @ vectors[:, :-6:-1] / np.sqrt(variances[:-6:-1])
    assert (model.n, list(model.sums)) == (430, x.sum(axis=0).tolist())
    assert np.allclose(model.explained, variances[:-6:-1] / variances.sum(), rtol=1e-10)
    got = {r.vec_id: r.whitened for r in whiten(rows, model, "vec_id").collect()}
    assert sorted(got) == list(range(430))
    found = np.array([got[i] for i in range(430)])
    assert np.allclose(found * np.sign((found * want).sum(axis=0)), want, atol=1e-9)
    assert model.identity_error < 1e-10


def test_without_variance_or_vectors(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0], "", "") for i in range(5)], SCHEMA.format("double"))
    model = fit_whitening(same)
    assert [r.whitened for r in whiten(same, model, "vec_id").collect()] == [[]] * 5
    none = same.where("vec_id < 0")
    assert fit_whitening(none) is None and whiten(none, None, "vec_id").collect() == []
    flat = spark.createDataFrame([(i, [float(i), 2.0 * i, 7.0], "", "") for i in range(9)], SCHEMA.format("double"))
    model = fit_whitening(flat)
    assert len(model.variances) == 1 and model.identity_error < 1e-12
