"""Features of attempts and their export: right for busy and other users, without needless work."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

from paysentry.operators.transaction_features import HISTORY_COLUMNS, attempt_history, users_per_card
from paysentry.sources.tables import TRANSACTIONS_SCHEMA


def test_history_of_busy_and_other_users_with_card_counts(spark):
    # Made-up attempts: user 1 has 2,000 of them and is cut by time, users 2 to 4 have three each.
    start = datetime(2024, 1, 1)
    owners = [1] * 2000 + [2, 3, 4] * 3 + [None]
    rows = [
        (i, u, None if i % 50 == 7 else start + timedelta(seconds=37 * i), 1.0, "fail" if i % 3 else "success", None, f"c{i % 5}", None, None, None, None, None)
        for i, u in enumerate(owners)
    ]
    attempts = spark.createDataFrame(rows, TRANSACTIONS_SCHEMA)
    expected, seen = {}, {}
    for r in sorted(rows, key=lambda r: (r[2] is None, r[2] or start, r[0])):
        earlier = seen.setdefault(r[1], [])
        gap = (r[2] - earlier[-1][2]).total_seconds() if earlier and r[2] else -1.0
        history = (gap, len(earlier) + 1, sum(e[4] == "fail" for e in earlier), 0) if r[1] else (-1.0, None, None, None)
        expected[r[0]] = (*history, len({o[1] for o in rows if o[6] == r[6]} - {None}))
        earlier.append(r)
    found = attempt_history(attempts, cards=users_per_card(attempts)).select("id_tr", *HISTORY_COLUMNS, "users_per_card")
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == expected
