"""Feed parsing, validation, latest versions and merging."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest
from paysentry.plans import feed as q
from paysentry.plans import feed_sql as sql
from paysentry.sources import store
from paysentry.sources.tables import FEED_SCHEMA
from tests.conftest import data_root
from tests.oracle import assert_same_rows

CASES = [
    (q.feed_typed_scan, sql.FEED_TYPED_SCAN_SQL),
    (q.feed_strict_timestamp_failures, sql.FEED_STRICT_TIMESTAMP_FAILURES_SQL),
    (q.feed_quarantine, sql.FEED_QUARANTINE_SQL),
    (q.feed_quarantine_summary, sql.FEED_QUARANTINE_SUMMARY_SQL),
    (q.feed_latest_versions, sql.FEED_LATEST_VERSIONS_SQL),
    (q.transactions_upsert_from_feed, sql.TRANSACTIONS_UPSERT_FROM_FEED_SQL),
    (q.user_features_incremental, sql.USER_FEATURES_INCREMENTAL_SQL),
    (q.feed_ingest_checkpointed, sql.FEED_INGEST_CHECKPOINTED_SQL),
    (q.transactions_dedup, sql.TRANSACTIONS_DEDUP_SQL),
]


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feed_job_matches_reference(spark, job, reference, folder):
    data_dir = os.path.join(data_root(), folder)
    assert assert_same_rows(job(spark, data_dir), data_dir, reference) > 0


def _feed_rows(spark, rows):
    """Feed rows made up for the test, with defaults for the fields a case leaves out."""
    full = []
    for i, r in enumerate(rows):
        base = {
            "seq_no": i + 1,
            "batch_id": r.get("batch_id", 0),
            "ingest_ts": r.get("ingest_ts", datetime(2024, 8, 1, 0, i % 60)),
            "id_tr": "1",
            "id_user": "7",
            "timestamp_tr": "2024-08-03 10:00:00",
            "amount": "1.5",
        }
        base.update(r)
        full.append(tuple(base.get(f.name) for f in FEED_SCHEMA.fields))
    return spark.createDataFrame(full, FEED_SCHEMA)


def test_quarantine_partitions_rows(spark, sf001):
    data_dir = sf001
    bad = {r["seq_no"] for r in q.feed_quarantine(spark, data_dir).collect()}
    from paysentry.workspace import job_dir

    valid = store.read_current(spark, job_dir(spark, data_dir, "feed_valid"))
    good = {r["seq_no"] for r in valid.select("seq_no").collect()}
    total = {r["seq_no"] for r in q.feed_typed_scan(spark, data_dir).select("seq_no").collect()}
    assert not bad & good
    assert bad | good == total
