"""Velocity windows, fraud rings, risk profiles and CSV jobs."""

from __future__ import annotations

import os
import shutil

import duckdb
import pytest

from paysentry.operators.cards import fraud_rings
from paysentry.plans import analytics, analytics_sql, features, features_sql
from paysentry.sources.tables import TRANSACTIONS_SCHEMA, USERS_SCHEMA, input_fingerprint
from tests.conftest import data_root
from tests.oracle import assert_same_rows

CASES = [
    (analytics.card_velocity_windows, analytics_sql.CARD_VELOCITY_WINDOWS_SQL),
    (analytics.user_velocity_windows, analytics_sql.USER_VELOCITY_WINDOWS_SQL),
    (features.user_attempt_risk_profile, features_sql.USER_ATTEMPT_RISK_PROFILE_SQL),
]


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference(spark, job, reference, folder):
    data_dir = os.path.join(data_root(), folder)
    assert assert_same_rows(job(spark, data_dir), data_dir, reference) > 0


def test_rings_leave_placeholder_cards_out(spark):
    # Made-up attempts: users 1-2-3 in a chain of cards, 4 alone, and a card that all 60 users have.
    pairs = [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (3, "b"), (4, "c"), (None, "a"), (5, None)] + [(u, "all") for u in range(1, 61)]
    rows = [(i, u, None, 1.0, "fail", None, c, None, None, None, None, None) for i, (u, c) in enumerate(pairs)]
    users = [(1, None, None, None, None, None, 1), (2, None, None, None, None, None, 0)]
    got = fraud_rings(spark, spark.createDataFrame(users, USERS_SCHEMA), spark.createDataFrame(rows, TRANSACTIONS_SCHEMA))
    assert [tuple(r) for r in got.collect()] == [(1, 3, 1, 1, 1, 50.0, 2, 5, None, None)]


def test_fingerprint_follows_the_files(spark, sf0001, scratch_dir):
    folder = os.path.join(scratch_dir, "growing", "train_users.parquet")
    os.makedirs(folder)
    source = os.path.join(sf0001, "train_users.parquet")
    shutil.copy(source, os.path.join(folder, "part-0.parquet"))
    first = input_fingerprint(spark, os.path.dirname(folder), ["train_users"])
    assert first == input_fingerprint(spark, os.path.dirname(folder), ["train_users"])
    shutil.copy(source, os.path.join(folder, "part-1.parquet"))
    assert first != input_fingerprint(spark, os.path.dirname(folder), ["train_users"])
