"""Whitened vectors against numpy's eigenvectors, and the laws that hold for any input."""

from __future__ import annotations

import numpy as np
import pytest

from sessionlake.llm.jobs import quantised
from sessionlake.llm.whitening import orthogonal_columns, pivoted_cholesky, whiten

SCHEMA = "vec_id long, embedding array<bigint>, x int, n string"


def frame(spark, vectors):
    return spark.createDataFrame([(k, v, 1, "n") for k, v in vectors], SCHEMA).repartition(3)


def test_components_equal_eigenvectors(spark):
    rng = np.random.default_rng(2)
    x = (rng.normal(size=(60, 7)) * [90, 50, 30, 20, 9, 5, 3] @ np.linalg.qr(rng.normal(size=(7, 7)))[0]).astype(int) + 1_000_000
    rows = [(k, v.tolist()) for k, v in enumerate(x)]
    out = whiten(frame(spark, [*rows, *rows[:9], (None, rows[0][1]), (99, None)]), components=5).toPandas()
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(0)
    values, axes = np.linalg.eigh(np.cov(((n * fit - total) / n).T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    assert len(out) == 5 * (60 + 9 + 1) and set(out.n) == {n}
    assert out.identity_error.max() < 1e-9
    for k in range(5):
        own = out[out.component == k + 1]
        once = own.dropna(subset="vec_id").drop_duplicates("vec_id").set_index("vec_id").loc[range(60)]
        want = (n * x - total) / n @ axes[:, k] / np.sqrt(values[k])
        assert np.allclose(once.whitened, want * np.sign(want[0] * once.whitened.iloc[0]), atol=1e-8)
        assert np.allclose(own.explained, values[k] / values.sum(), rtol=1e-9)
        assert (once.deviation == ((n * x - total) ** 2).sum(1)).all()


def test_lengths_are_whitened_apart_and_need_variance(spark):
    rows = [(1, [1, 5]), (2, [3, 5]), (3, [1, 5]), (4, [7]), (5, [9]), (6, [2, 2, 2]), (7, [])]
    out = sorted((r.vec_id, r.component, r.n, round(r.whitened, 9)) for r in whiten(frame(spark, rows)).collect())
    assert out == [(1, 1, 2, -1.0), (2, 1, 2, 1.0), (3, 1, 2, -1.0), (4, 1, 2, -1.0), (5, 1, 2, 1.0)]
    assert whiten(frame(spark, [])).collect() == []


def test_deviations_beyond_a_long_are_null(spark):
    out = whiten(frame(spark, [(1, [-(10**10)]), (2, [10**10]), (3, [0])])).collect()
    assert sorted((r.vec_id, r.deviation) for r in out) == [(1, None), (2, None), (3, 0)]


@pytest.mark.parametrize("rank", [1, 4, 9])
def test_factor_gives_the_matrix_back(rank):
    half = np.random.default_rng(rank).normal(size=(9, rank))
    factor = pivoted_cholesky(half @ half.T)
    turned = orthogonal_columns(factor)
    assert factor.shape == turned.shape == (9, rank)
    assert np.allclose(turned @ turned.T, half @ half.T)
    products = turned.T @ turned
    assert np.allclose(products, np.diag(products.diagonal()), atol=1e-12) and (np.diff(products.diagonal()) <= 0).all()


def test_unusable_vectors_become_null(spark):
    rows = [([0.5, -0.01],), (None,), ([1.0, None],), ([float("nan")],), ([float("-inf")],), ([],)]
    got = spark.createDataFrame(rows, "v array<float>").select(quantised("v").alias("q")).collect()
    assert [r.q for r in got] == [[1_000_032, 999_999], None, None, None, None, []]
