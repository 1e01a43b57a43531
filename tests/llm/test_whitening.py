"""Whitening against a dense eigenvalue solution, on vectors made up for the tests."""

import numpy as np
import pytest

from forumlens.llm import whitening


def table(spark, vectors):
    rows = [(i, v, "x", None) for i, v in vectors]
    return spark.createDataFrame(rows, "vec_id long, vector array<float>, x string, at string")


def test_eigenpairs_of_a_large_matrix_with_close_eigenvalues():
    rng = np.random.default_rng(3)
    size, count = 300, 16
    turn, _ = np.linalg.qr(rng.standard_normal((size, size)))
    values = np.concatenate([[5.0, 5.0, 4.999], np.linspace(4, 1, 17), np.linspace(0.9, 0, size - 20)])
    matrix = (turn * values) @ turn.T
    found, vectors = whitening.leading_eigenpairs(lambda block: matrix @ block, size, count)
    assert np.allclose(found, values[:count], rtol=1e-13)
    assert np.linalg.norm(matrix @ vectors - vectors * found, axis=0).max() < 1e-12
    assert np.abs(vectors.T @ vectors - np.eye(count)).max() < 1e-12


def test_minres_solves_each_column():
    rng = np.random.default_rng(4)
    matrix = rng.standard_normal((12, 12))
    matrix, shifts = matrix + matrix.T, np.array([0.1, 3.0, -2.0])
    right = rng.standard_normal((12, 3))
    found = whitening.minres(lambda block: matrix @ block - block * shifts, right, 12)
    for i, shift in enumerate(shifts):
        assert np.allclose((matrix - shift * np.eye(12)) @ found[:, i], right[:, i], atol=1e-8)


def test_whitening_equals_the_dense_solution(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.standard_normal((300, 20)) * np.linspace(2, 0.2, 20)).astype(np.float32)
    odd = [(901, None), (902, [float("nan")] * 20), (903, [None] * 20), (904, [float("inf")] * 20), (905, []), (906, [1.0])]
    copies = [(i, vectors[0].tolist()) for i in (7, 7, None, 800)]
    df = table(spark, [*((i, v.tolist()) for i, v in enumerate(vectors)), *odd, *copies]).repartition(5)
    fitted = whitening.fit_whitening(df)
    rows = whitening.whiten(df, fitted).toPandas()
    x = np.floor(64 * vectors.astype(float)).astype(int) + 1_000_000
    n, sums = len(x), x.sum(0)
    values, turn = np.linalg.eigh(np.cov(x.T, bias=True))
    assert fitted.n == n and (fitted.sums == sums).all() and len(rows) == 304
    assert np.allclose(fitted.explained, values[::-1][:16] / values.sum(), rtol=1e-12) and fitted.identity_error < 1e-10
    expected = np.abs((x - sums / n) @ turn[:, ::-1][:, :16] / np.sqrt(values[::-1][:16]))
    first = rows[rows.vec_id.notna() & (rows.vec_id < 300) & (rows.vec_id != 7)].sort_values("vec_id")
    kept = first.vec_id.astype(int).to_numpy()
    assert np.allclose(np.abs(np.stack(first.whitened)), expected[kept], atol=1e-9)
    assert (first.deviation.to_numpy() == ((n * x - sums) ** 2).sum(1)[kept]).all()
    assert rows.vec_id.isna().sum() == 1 and (rows.vec_id == 7).sum() == 3


@pytest.mark.parametrize("vectors", [[], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_vectors_without_variance_have_no_component(spark, vectors):
    df = table(spark, vectors)
    rows = whitening.whiten(df, whitening.fit_whitening(df)).collect()
    assert all(r.whitened == [] and r.deviation == 0 for r in rows) and len(rows) == (2 if len(vectors) == 2 else 0)


def test_flat_directions_have_no_component(spark):
    df = table(spark, [(i, [float(i), 3.0, float(-i)]) for i in range(9)])
    assert len(whitening.fit_whitening(df).values) == 1
