"""Whitened vectors against numpy on all rows at once, and exact sums against whole numbers."""

from __future__ import annotations

import numpy as np
import pytest

from hypemeter.llm.whitening import covariances, fit_whitening, whiten

SCHEMA = "vec_id long, vector array<long>, deviation string"


def _table(spark, vectors: list):
    return spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def matrix():
    rng = np.random.default_rng(4)
    return (rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6)) * 30).astype(np.int64) + 1_000_000


def test_equals_numpy(spark, matrix):
    rows = matrix.tolist()
    table = _table(spark, [*rows, *rows[:3], *[rows[0]] * 900, None, [], [1, 2]])
    model = fit_whitening(table, components=4)
    distinct = np.unique(matrix, axis=0)
    assert (model.n, model.sums) == (len(distinct), distinct.sum(axis=0).tolist())
    wanted = np.cov(distinct.T, bias=True)
    values, vectors = np.linalg.eigh(wanted)
    assert np.allclose(model.variances, values[::-1][:4])
    assert np.allclose(model.explained, values[::-1][:4] / np.trace(wanted))
    assert model.identity_error < 1e-9
    found = whiten(table, model).collect()
    assert len(found) == len(rows) + 903
    mean = distinct.mean(axis=0)
    for r in found:
        plain = (np.array(r.vector) - mean) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
        assert np.allclose(np.abs(r.whitened), np.abs(plain))
        assert r.deviation == sum((model.n * x - s) ** 2 for x, s in zip(r.vector, model.sums))


def test_covariances_are_exact_far_from_zero(spark, matrix):
    small = np.unique(matrix, axis=0) - 1_000_000
    far = small + 2**50
    table = _table(spark, far.tolist())
    found = covariances(table, 6, len(far), [int(s) for s in far.astype(object).sum(axis=0)])
    assert np.allclose(found, np.cov(small.T, bias=True), rtol=1e-12, atol=1e-9)


def test_flat_dimensions_large_numbers_and_empty_table(spark):
    model = fit_whitening(_table(spark, [[5, 1, 7], [5, 2, 7], [5, 3, 7]]))
    assert model.variances[0] > 0 and not model.variances[1:].any()
    (row,) = whiten(_table(spark, [[5, 2, 7]]), model).collect()
    assert row.whitened[0] == pytest.approx(0) and row.whitened[1:] == [None, None]
    wide = [[2**40, 0], [-(2**40), 1]]
    model = fit_whitening(_table(spark, wide))
    assert model.identity_error < 1e-9
    assert {r.deviation for r in whiten(_table(spark, wide), model).collect()} == {None}
    single = fit_whitening(_table(spark, [[1, 2]]))
    assert single.n == 1 and not single.variances.any()
    empty = _table(spark, [[1]]).limit(0)
    assert fit_whitening(empty) is None
    assert whiten(empty, None).count() == 0
