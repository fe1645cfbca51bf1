"""Whitening against numpy on the same grid values."""

import numpy as np
import pytest

from heatcube.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, deviation string, n long"


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, "clash", None) for i, v in enumerate(vectors)], SCHEMA)


@pytest.mark.parametrize("reach", [1, 40, 1 << 47])
def test_shared_bits_give_exact_products(reach):
    values = np.random.default_rng(1).integers(-reach, reach, (300, 5))
    assert (whitening.cross_products(values) == values.astype(object).T @ values.astype(object)).all()


def test_whitened_vectors_equal_numpy(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(200, 3)) @ [[1, 0.5, 0], [0, 1, 0.2], [0, 0, 0.3]]).astype(np.float32)
    odd = [None, [1.0, None, 2.0], [float("nan"), 1.0, 1.0], [float("inf"), 1.0, 1.0], [1.0], []]
    copies = [vectors[0].tolist()] * 50
    found, fitted, error = whitening.whiten(frame(spark, vectors.tolist() + copies + odd), components=2)
    rows = found.orderBy("vec_id").collect()
    assert [r["vec_id"] for r in rows] == list(range(250)) and found.columns == ["vec_id", "embedding", "n", "deviation", "whitened"]

    values = np.floor(vectors.astype(float) * 64).astype(int) + 1_000_000
    distinct = np.unique(values, axis=0)
    count, sums = len(distinct), distinct.sum(axis=0)
    variances, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    expected = np.abs((values - sums / count) @ axes[:, ::-1] / np.sqrt(variances[::-1]))[:, :2]
    assert fitted.count == count and error < 1e-9
    assert np.allclose(np.abs([r["whitened"] for r in rows[:200]]), expected)
    assert [r["deviation"] for r in rows[:200]] == ((count * values - sums) ** 2).sum(axis=1).tolist()
    assert {tuple(r["whitened"]) for r in rows[200:]} == {tuple(rows[0]["whitened"])}


def test_vectors_without_variance_and_huge_entries(spark):
    same, _, error = whitening.whiten(frame(spark, [[1.0, 2.0]] * 3))
    assert [(r["deviation"], r["whitened"]) for r in same.collect()] == [(0, [None, None])] * 3 and error == 0
    huge, _, error = whitening.whiten(frame(spark, [[1e30, 0.0], [-1e30, 1.0], [0.0, 0.5]]))
    assert [r["deviation"] for r in huge.orderBy("vec_id").collect()] == [None, None, 0] and error < 1e-4


@pytest.mark.parametrize("vectors", [[], [None, []]])
def test_no_usable_vectors(spark, vectors):
    assert whitening.whiten(frame(spark, vectors))[0].count() == 0
