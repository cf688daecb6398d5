"""Whitening against a dense eigenvalue solver and exact sums."""

from fractions import Fraction

import numpy as np

from farebox.llm import whitening


def whole(spark, rows):
    return spark.createDataFrame([(i, x, 1) for i, x in rows], "vec_id BIGINT, x ARRAY<BIGINT>, n INT")


def test_factor_and_rotation_give_the_eigenvectors():
    rng = np.random.default_rng(0)
    for size, rank in ((1, 1), (7, 7), (24, 24), (12, 5)):
        points = rng.normal(size=(size, rank)) * 10.0 ** -np.arange(rank)[None, :].clip(0, 5)
        scatter = points @ points.T
        factor = whitening.pivoted_cholesky(scatter)
        assert factor.shape == (size, rank) and np.allclose(factor @ factor.T, scatter, atol=1e-13 * scatter.max())
        turned = whitening.orthogonal_columns(factor)
        values, vectors = np.linalg.eigh(scatter)
        assert np.allclose((turned**2).sum(axis=0), values[::-1][:rank], rtol=1e-9, atol=1e-14 * scatter.max())
        axes = turned / np.sqrt((turned**2).sum(axis=0))
        assert np.allclose(axes.T @ axes, np.eye(rank), atol=1e-12)
        assert np.allclose(np.abs((axes * vectors[:, ::-1][:, :rank]).sum(axis=0)), 1, atol=1e-9)
    assert whitening.pivoted_cholesky(np.zeros((3, 3))).shape == (3, 0)


def test_components_equal_those_of_a_dense_solver(spark):
    rng = np.random.default_rng(1)
    x = np.floor(rng.normal(size=(400, 20)) @ rng.normal(size=(20, 20)) * 9).astype(int) + 1_000_000
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    got = whitening.whiten(whole(spark, rows + [(1000 + i, rows[3][1]) for i in range(500)])).collect()
    n, sums = 400, x.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(x.T - sums[:, None] / n, bias=True))
    want = (x - sums / n) @ vectors[:, ::-1][:, :16] / np.sqrt(values[::-1][:16])
    table = np.zeros((400, 16))
    for r in got:
        own = x[r.vec_id if r.vec_id < 1000 else 3]
        assert r.n == n and r.deviation == ((n * own - sums) ** 2).sum() and r.identity_error < 1e-10
        assert abs(r.explained - values[::-1][r.component - 1] / values.sum()) < 1e-10
        table[r.vec_id if r.vec_id < 1000 else 3, r.component - 1] = r.whitened
    assert len(got) == 900 * 16
    assert np.allclose(table * np.sign(table[0]), want * np.sign(want[0]), atol=1e-9)


def test_odd_vectors(spark):
    rows = [(1, [1.5, 0.0], 1), (2, [None, 1.0], 1), (3, None, 1), (4, [float("nan")], 1), (None, [-1.5, 0.01], 1), (5, [float("-inf")], 1), (6, [1.5], 1)]
    vectors = whitening.quantise(spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<FLOAT>, x INT"), 2)
    assert sorted(vectors.collect(), key=str) == [(1, [3, 0]), (6, [3]), (None, [-3, 0])]
    got = whitening.whiten(vectors).collect()  # [3] and [3, 0] are two vectors
    assert {(r.vec_id, r.component, r.n, r.deviation) for r in got} == {(1, 1, 3, 36), (6, 1, 3, 36), (None, 1, 3, 144)}
    assert all(abs(r.explained - 1) < 1e-12 for r in got)
    assert whitening.whiten(whole(spark, [(1, [5, 5]), (2, [5, 5])])).count() == 0
    assert whitening.whiten(whole(spark, [])).count() == 0


def test_deviations_beyond_64_bits_are_exact_or_null(spark):
    large = 2**52
    rows = [(0, [large, 0]), (1, [-large, 1]), (2, [large - 1, 5]), (3, [2**29, 0]), (4, [1, 2])]
    got = {r.vec_id: r for r in whitening.whiten(whole(spark, rows)).collect() if r.component == 1}
    sums = [sum(x[k] for _, x in rows) for k in range(2)]
    for i, x in rows:
        exact = sum((5 * v - s) ** 2 for v, s in zip(x, sums))
        assert got[i].deviation == (exact if exact < 2**63 else None)
    first = [Fraction(5 * x[0] - sums[0], 5) for _, x in rows]
    spread = float(sum(v * v for v in first) / 5) ** 0.5
    assert all(abs(abs(got[i].whitened) - abs(float(v)) / spread) < 1e-9 for i, v in enumerate(first))
