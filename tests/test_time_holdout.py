"""Evaluation on the latest registrations, and jobs whose inputs are empty or replaced."""

from __future__ import annotations

import os
import shutil

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from paysentry.operators import evaluation
from paysentry.plans import feed, models
from paysentry.plans.feed_sql import USER_FEATURES_INCREMENTAL_SQL
from paysentry.sources.tables import read_users
from tests.oracle import assert_same_rows


@pytest.fixture
def data_dir(sf0001, tmp_path):
    for table in ("train_users", "train_transactions", "transaction_feed"):
        shutil.copyfile(os.path.join(sf0001, f"{table}.parquet"), tmp_path / f"{table}.parquet")
    return str(tmp_path)


def test_first_of_the_latest_users(spark, sf0001):
    users = read_users(spark, sf0001)
    rows = sorted(tuple(r) for r in users.where("timestamp_reg is not null").select("timestamp_reg", "id_user").collect())
    for share in (1, 2, 5, len(rows)):
        assert evaluation.latest_share(users, share) == rows[len(rows) - len(rows) // share]
    assert evaluation.latest_share(users, len(rows) + 1) is None
    same = users.withColumn("timestamp_reg", F.lit("2024-01-05 10:00:00").cast("timestamp_ntz"))
    assert evaluation.latest_share(same)[1] == sorted(r.id_user for r in users.collect())[users.count() - users.count() // 5]


def test_sweep_of_no_scores(spark):
    none = spark.createDataFrame([], "is_fraud int, score double")
    rows = evaluation.threshold_sweep(none).orderBy("i").collect()
    assert [(r.i, r.tp, r.fp, r.fn, r.f1) for r in rows] == [(i, 0, 0, 0, 0.0) for i in range(40)]


def test_refresh_after_the_feed_was_replaced(spark, data_dir):
    feed.user_features_incremental(spark, data_dir)
    path = os.path.join(data_dir, "transaction_feed.parquet")
    pq.write_table(pq.read_table(path).slice(0, 20), path)
    assert assert_same_rows(feed.user_features_incremental(spark, data_dir), data_dir, USER_FEATURES_INCREMENTAL_SQL) > 0
