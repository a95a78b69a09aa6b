"""Whitened embeddings against NumPy's eigenvectors of the whole covariance."""

from __future__ import annotations

import numpy as np
import pytest

from scorecraft.llm.whitening import principal_components, whitened_vectors

SCHEMA = "vec_id bigint, embedding array<float>, component string, n int"


def test_equals_numpy_and_leaves_out_unusable_vectors(spark):
    rng = np.random.default_rng(3)
    good = (rng.standard_normal((400, 12)) * np.linspace(2, 0.5, 12)).astype(np.float32)
    rows = [(i, [float(v) for v in row], "x", 1) for i, row in enumerate(good)]
    nan, missing = [float("nan")] + [0.5] * 11, [None] + [0.5] * 11
    odd = [(-1, None, "x", 1), (-2, [], "x", 1), (-3, nan, "x", 1), (-4, missing, "x", 1), (-5, [0.1] * 5, "x", 1), (-6, [float("inf")] * 12, "x", 1)]
    out = whitened_vectors(spark.createDataFrame(rows + odd, SCHEMA).repartition(3), wanted=5).collect()
    x = np.floor(64 * good.astype(float)).astype(np.int64) + 1_000_000
    deviations = len(x) * x - x.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov((deviations / len(x)).T, bias=True))
    whitened = deviations / len(x) @ vectors[:, :-6:-1] / np.sqrt(values[:-6:-1])
    assert sorted((r.vec_id, r.component) for r in out) == [(i, c) for i in range(400) for c in range(1, 6)]
    assert {r.n for r in out} == {400}
    assert {r.vec_id: int(r.deviation) for r in out} == dict(enumerate((deviations ** 2).sum(axis=1).tolist()))
    signs = {r.component: np.sign(r.whitened * whitened[0, r.component - 1]) for r in out if r.vec_id == 0}
    assert max(abs(r.whitened * signs[r.component] - whitened[r.vec_id, r.component - 1]) for r in out) < 1e-9
    assert {r.component: r.explained for r in out} == pytest.approx({c: values[-c] / values.sum() for c in range(1, 6)})
    assert {r.identity_error for r in out}.pop() < 1e-12


def test_many_dimensions_converge_with_restarts():
    x = np.random.default_rng(1).standard_normal((900, 250)) * np.linspace(2, 1, 250)
    x -= x.mean(axis=0)
    vectors, values = principal_components(lambda w: x.T @ (x @ w) / len(x), 250, 4)
    expected = np.linalg.eigvalsh(x.T @ x / len(x))[:-5:-1]
    assert values == pytest.approx(expected, rel=1e-12)
    assert np.abs(x.T @ (x @ vectors) / len(x) - vectors * values).max() < 1e-12 * values[0]


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0], "x", 1)], [(1, [1.0, 2.0], "x", 1)] * 3, [(1, None, "x", 1)]])
def test_vectors_without_differences_have_no_components(spark, rows):
    assert whitened_vectors(spark.createDataFrame(rows, SCHEMA)).collect() == []


def test_flat_directions_are_left_out(spark):
    rows = [(i, [float(i), 1.0, -float(i)], "x", 1) for i in range(6)]
    out = whitened_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.component, r.explained) for r in out] == [(1, pytest.approx(1.0))] * 6


def test_deviations_beyond_64_bits_are_exact(spark):
    rows = [(i, [1e9 * i, -1e9], "x", 1) for i in range(3)]
    out = whitened_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    x = [int(64 * float(np.float32(1e9 * i))) for i in range(3)]
    assert {r.vec_id: int(r.deviation) for r in out} == {i: (3 * x[i] - sum(x)) ** 2 for i in range(3)}
