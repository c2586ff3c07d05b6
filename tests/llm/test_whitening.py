"""Whitening against a dense eigenvalue solver. All vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest

from netwatch.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n int, component string"  # two column names clash


def frame(spark, rows):
    return spark.createDataFrame([(i, v, 1, "c") for i, v in rows], SCHEMA)


@pytest.mark.parametrize("spread", [
    np.linspace(3, 1, 12), np.ones(12), 10.0 ** -np.arange(12), [5, 5, 5, 1, 1, 0, 0, 0, 0, 0, 0, 0], [1] + [0] * 11, np.zeros(12)])
def test_solver_equals_dense_one(spread):
    rng = np.random.default_rng(1)
    for turned in (True, False):
        left, right = (np.linalg.qr(rng.normal(size=(12, 12)))[0] if turned else np.eye(12) for _ in range(2))
        matrix = np.linalg.qr(left @ np.diag(spread) @ right, mode="r")
        values, vectors = whitening.principal_components(matrix, 8)
        want = np.linalg.svd(matrix, compute_uv=False)[:8]
        np.testing.assert_allclose(np.sqrt(values), want[:len(values)], rtol=1e-12, atol=1e-15 * max(want[0], 1))
        assert (want[len(values):] <= 1e-14 * max(want[0], 1)).all()
        np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-9)
        np.testing.assert_allclose(np.linalg.norm(matrix @ vectors, axis=0), np.sqrt(values), rtol=1e-6, atol=1e-12)


def test_every_vector_against_plain_covariance(spark):
    rng = np.random.default_rng(2)
    whole = (rng.normal(size=(300, 10)) @ rng.normal(size=(10, 10))).astype(np.float32)
    whole[7] = whole[8]
    odd = [None, [], [1.0] * 9, [1.0] * 9 + [None], [float("nan")] + [0.0] * 9, [float("inf")] * 10, [1e30] * 10]
    rows = [(None if i == 5 else i, v.tolist()) for i, v in enumerate(whole)] + [(1000 + i, v) for i, v in enumerate(odd)]
    got = whitening.whiten(frame(spark, rows).repartition(5)).collect()
    x = np.floor(whole.astype(float) * 1024).astype(np.int64) + 100_000
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 300)
    values, vectors = values[::-1][:8], vectors[:, ::-1][:, :8]
    want = centred @ vectors / np.sqrt(values)
    white = np.zeros((300, 8))
    for r in got:
        row = 5 if r["vec_id"] is None else r["vec_id"]
        white[row, r["component"] - 1] = r["whitened"]
        assert r["n"] == 300 and int(r["deviation"]) == sum((300 * int(v) - int(s)) ** 2 for v, s in zip(x[row], x.sum(axis=0), strict=True))
        assert abs(r["explained"] - values[r["component"] - 1] / centred.var(axis=0).sum()) < 1e-12 and r["identity_error"] < 1e-12
    assert len(got) == 2400
    np.testing.assert_allclose(white * np.sign((white * want).sum(axis=0)), want, atol=1e-9)


def test_nothing_to_whiten(spark):
    for rows in ([], [(1, None)], [(1, [1.0, 2.0])], [(i, [1.0, 2.0]) for i in range(3)]):
        assert whitening.whiten(frame(spark, rows)).count() == 0


def test_deviations_beyond_64_bits():
    centre = whitening.Centre(2**45, np.array([100, 100]), np.array([1, 0]))
    steps = np.array([[101, 100], [100_000, 100]])
    want = [sum((2**45 * (v - 100) - r) ** 2 for v, r in zip(row, (1, 0), strict=True)) for row in steps.tolist()]
    assert [int(v) for v in centre.deviations(steps).to_pylist()] == want
    assert centre.deviations(steps * 1_000_000).to_pylist() == [None, None]
