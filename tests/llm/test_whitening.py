"""Whitened vectors against exact sums and numpy's eigenvectors."""

from __future__ import annotations

import numpy as np

from paysentry.llm import whitening


def test_equal_to_the_covariance_of_distinct_vectors(spark, monkeypatch):
    monkeypatch.setattr(whitening, "FAN_IN", 3)
    draw = np.random.default_rng(2)
    x = np.floor(draw.normal(0, 30, (900, 6)) @ draw.normal(size=(6, 6))).astype(int) + 1_000_000
    x[:, 5] = 7  # no variance
    x[400:700] = x[0]  # a third of all rows are equal
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(5, x[5].tolist()), (-1, None)]
    frame = spark.createDataFrame(rows, "vec_id long, terms array<long>").repartition(10)
    found = whitening.whiten(spark, frame, components=4).toPandas()
    assert len(found) == 901 * 4

    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    variance, axes = np.linalg.eigh(centred.T @ centred / n)
    assert (found.n == n).all()
    assert found.identity_error.max() < 1e-9
    for k in range(1, 5):
        mine = found[found.component == k].drop_duplicates("vec_id").sort_values("vec_id")
        usual = (x - sums / n) @ axes[:, -k] / np.sqrt(variance[-k])
        assert np.allclose(np.abs(mine.whitened), np.abs(usual), atol=1e-9)
        assert np.allclose(mine.explained, variance[-k] / variance.sum(), rtol=1e-9)
        assert [int(d) for d in mine.deviation] == [sum((n * int(v) - int(s)) ** 2 for v, s in zip(row, sums)) for row in x]


def test_large_numbers_and_little_data(spark):
    frame = spark.createDataFrame([(1, [10**15, 3]), (2, [0, 5]), (3, [0, 5])], "vec_id long, terms array<long>")
    found = whitening.whiten(spark, frame).collect()
    assert sorted((r.vec_id, r.component, round(abs(r.whitened), 9)) for r in found) == [(1, 1, 1), (2, 1, 1), (3, 1, 1)]
    assert {int(r.deviation) for r in found} == {10**30 + 4}
    assert whitening.whiten(spark, frame.where("vec_id > 1")).count() == 0
    assert whitening.whiten(spark, frame.limit(0)).count() == 0
