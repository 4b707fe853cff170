"""Counts in sliding windows: right at every edge, and with attempts sent over the network once."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from paysentry.operators.velocity import sliding_counts
from paysentry.sources.tables import TRANSACTIONS_SCHEMA

# Made-up attempts of two cards around midnight: repeated rows, equal times, an hour and a day apart to the second.
START = datetime(2024, 3, 1, 23, 30)
ATTEMPTS = [
    (card, user, START + timedelta(seconds=seconds))
    for card, user, seconds in [
        ("a", 1, 0), ("a", 1, 0), ("a", 2, 0), ("a", 1, 3600), ("a", None, 3601), ("a", 2, 86_400), ("a", 3, 86_401),
        ("a", 1, 90_000), ("a", 1, 400_000), ("b", 5, 10), ("b", 5, 86_409), ("b", None, 86_410), (None, 5, 20),
    ]
]


def attempts(spark):
    rows = [(i, u, t, 1.0, "fail" if i % 2 else "success", None, c, None, None, None, None, None) for i, (c, u, t) in enumerate(ATTEMPTS)]
    return spark.createDataFrame(rows, TRANSACTIONS_SCHEMA)


def counts(spark, with_moment, keep=None):
    windows = {"1h": 3600, "24h": 86_400}
    return sliding_counts(attempts(spark), "card_mask_hash", {"users": "id_user"}, windows, with_moment, keep)


@pytest.mark.parametrize("with_moment", [True, False])
def test_counts_match_a_look_at_every_pair(spark, with_moment):
    def expected(card, time):
        out = []
        for length in (3600, 86_400):
            ages = [((time - t).total_seconds(), i, u) for i, (c, u, t) in enumerate(ATTEMPTS) if c == card]
            seen = [(i, u) for age, i, u in ages if (0 <= age < length if with_moment else 0 < age <= length)]
            out += [len(seen), sum(i % 2 for i, _ in seen), len({u for _, u in seen} - {None})]
        return (card, time, *out)

    want = sorted({expected(c, t) for c, _, t in ATTEMPTS if c})
    assert sorted(tuple(r) for r in counts(spark, with_moment).collect()) == want
    kept = counts(spark, with_moment, ["id_tr"]).collect()
    assert sorted((r["id_tr"], *[v for k, v in r.asDict().items() if k != "id_tr"]) for r in kept) == [
        (i, *expected(c, t)) for i, (c, _, t) in enumerate(ATTEMPTS) if c
    ]


def test_attempts_are_shuffled_once(spark, capsys):
    counts(spark, True).explain()
    assert capsys.readouterr().out.count("Exchange") == 1
