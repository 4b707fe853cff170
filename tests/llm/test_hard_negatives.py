"""Mined negatives against scores of all rows with all anchors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from paysentry.llm import hard_negatives as mining


def by_hand(rows, is_anchor, positives, negatives):
    out = []
    for a, label, x in rows:
        if not is_anchor(a):
            continue
        scored = sorted((-int(np.dot(x, y)), b, other) for b, other, y in rows if b != a)
        for minus, p, _ in [s for s in scored if s[2] == label][:positives]:
            near = [(s, b) for s, b, other in scored if other != label and 30 * -minus <= 100 * -s <= 90 * -minus]
            out += [(a, p, k + 1, b, -minus, -s) for k, (s, b) in enumerate(near[:negatives])]
    return sorted(out)


@pytest.mark.parametrize("dims", [1, 2, 9])
def test_equal_to_all_scores(spark, monkeypatch, dims):
    monkeypatch.setattr(mining, "ANCHOR_BLOCK", 20)
    monkeypatch.setattr(mining, "ROW_BLOCK", 150)
    draw = np.random.default_rng(dims)
    centres = draw.normal(0, 20, (6, dims))
    terms = np.floor(centres[draw.integers(6, size=600)] + draw.normal(0, 8, (600, dims))).astype(int)
    terms[300:420] = terms[0]  # many equal rows, and so many equal scores
    terms[420:425] = 0
    rows = [(i * 3 - 50, int(draw.integers(3)), terms[i].tolist()) for i in range(600)]
    odd = [(5001, None, terms[0].tolist()), (5002, 1, None), (None, 1, terms[0].tolist())]
    frame = spark.createDataFrame(rows + odd, "vec_id long, label int, terms array<long>")
    found = mining.hard_negatives(spark, frame, F.col("vec_id") % 10 == 0, positives=4, negatives=7)
    usual = by_hand(rows, lambda i: i % 10 == 0, 4, 7)
    assert len(usual) > 500
    assert sorted(map(tuple, found.collect())) == usual


def test_visits_end_early_on_separate_groups():
    draw = np.random.default_rng(1)
    centres = draw.normal(0, 1000, (16, 8))
    terms = np.floor(np.repeat(centres, 400, axis=0) + draw.normal(0, 5, (6400, 8))).astype(np.int64)
    halves = terms[:, :4].astype(float), terms[:, 4:].astype(float)
    index = mining.MultiIndex(terms, tuple(mining.codebook(half) for half in halves))
    seen, top = 0, None
    for at, scores, bound in index.visit(terms[0]):
        seen, top = seen + len(at), max(scores.max(), top or scores.max())
        if top > bound:
            break
    assert top == (terms @ terms[0]).max()
    assert seen < 3000


def test_no_rows(spark):
    empty = spark.createDataFrame([], "vec_id long, label int, terms array<long>")
    assert mining.hard_negatives(spark, empty, F.lit(True)).count() == 0
    one = spark.createDataFrame([(1, 1, [3, 4])], "vec_id long, label int, terms array<long>")
    assert mining.hard_negatives(spark, one, F.lit(True)).count() == 0
