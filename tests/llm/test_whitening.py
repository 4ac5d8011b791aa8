import math

import numpy as np
import pytest

from fornada.llm import singular, whitening

VECTORS = "vec_id long, embedding array<float>, label int, sums long, component string"


def _table(spark, vectors):
    return spark.createDataFrame([(i, v, 0, 1, "extra") for i, v in enumerate(vectors)], VECTORS)


def _rotation(size, seed):
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))[0]


@pytest.mark.parametrize("values", [
    [3.0], [2.0, 1.0], [5, 5, 5, 3, 3, 2, 1, 1], [7, 4, 1e-3, 1e-9, 0, 0], [1, 1 + 1e-9, 1 - 1e-9, 0.5], [0.0, 0.0],
    list(np.linspace(1, 2, 40)),
])
def test_singular_vectors_equal_a_dense_solver(values):
    size = len(values)
    square = _rotation(size, 1) @ np.diag(values) @ _rotation(size, 2)
    found, vectors = singular.largest(square, 4)
    want = np.sort(values)[::-1][:4]
    assert len(found) == min(4, sum(v > 1e-12 for v in values))
    assert np.allclose(found, want[: len(found)], rtol=1e-13)
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
    assert np.allclose(square.T @ square @ vectors, vectors * found**2, atol=1e-12 * max(1, *values) ** 2)


def test_small_singular_values_keep_their_digits():
    # graded entries: the smallest value is 1e-12 of the largest
    diagonal, above = 10.0 ** -np.arange(13), np.zeros(12)
    found = singular.squared_singular_values(diagonal, above + 1e-30)
    assert np.allclose(np.sqrt(found), diagonal, rtol=1e-13)


def test_whitening_equals_a_dense_eigensolver(spark, monkeypatch):
    monkeypatch.setattr(whitening, "FACTORS", 2)
    values = np.random.default_rng(5).standard_normal((300, 12)) * np.linspace(1, 3, 12) + 5
    odd = [None, [], [1.0] * 11 + [None], [math.nan] + [1.0] * 11, [math.inf] + [1.0] * 11]
    vectors = values.astype(np.float32).tolist()
    rows = whitening.whiten(_table(spark, [*vectors, vectors[0], *odd]).repartition(7), 5).collect()
    whole = np.floor(1024 * np.float64(np.float32([*vectors, vectors[0]]))).astype(int) + 100_000
    count = len(whole)
    covariance = np.cov(whole.T, bias=True)
    spread, directions = np.linalg.eigh(covariance)
    assert sorted((r.vec_id, r.component) for r in rows) == [(i, c) for i in range(count) for c in range(1, 6)]
    for c in range(1, 6):
        white = np.array([r.whitened for r in sorted(rows, key=lambda r: r.vec_id) if r.component == c])
        want = (whole - whole.mean(0)) @ directions[:, -c] / np.sqrt(spread[-c])
        assert np.allclose(white * np.sign(white @ want), want, atol=1e-9)
        assert all(math.isclose(r.explained, spread[-c] / spread.sum(), rel_tol=1e-10) for r in rows if r.component == c)
    deviation = ((count * whole - whole.sum(0)) ** 2).sum(1)
    assert all(r.n == count and r.deviation == deviation[r.vec_id] and r.identity_error < 1e-10 for r in rows)


def test_few_and_equal_vectors(spark):
    assert whitening.whiten(_table(spark, [])).count() == 0
    assert whitening.whiten(_table(spark, [None, []])).count() == 0
    assert whitening.whiten(_table(spark, [[1.0, 2.0]] * 3)).count() == 0
    rows = whitening.whiten(_table(spark, [[0.0, 0.0, 1.0], [1.0, 0.0, 1.0], [2.0, 0.0, 1.0]])).collect()
    assert sorted(round(abs(r.whitened), 6) for r in rows) == [0.0, 1.224745, 1.224745]


def test_deviations_beyond_a_long():
    far = np.array([[2**40, 3], [1, 2]])
    assert whitening._squares(far) == [2**80 + 9, 5]


def test_vectors_of_different_lengths_are_refused(spark):
    with pytest.raises(Exception, match="vectors of"):
        whitening.whiten(_table(spark, [[1.0, 2.0], [1.0]]).coalesce(1))
