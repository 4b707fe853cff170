"""Feature jobs against their reference SQL on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from paysentry.plans import features as q
from paysentry.plans import features_sql as sql
from tests.oracle import assert_same_rows

CASES = [
    (q.user_aggregates, sql.USER_AGGREGATES_SQL),
    (q.user_first_touch, sql.USER_FIRST_TOUCH_SQL),
    (q.user_feature_tables, sql.USER_FEATURE_TABLES_SQL),
    (q.first_transaction_per_user, sql.FIRST_TRANSACTION_PER_USER_SQL),
    (q.txn_identity_geo_features, sql.TXN_IDENTITY_GEO_FEATURES_SQL),
    (q.txn_time_amount_features, sql.TXN_TIME_AMOUNT_FEATURES_SQL),
    (q.txn_history_features, sql.TXN_HISTORY_FEATURES_SQL),
    (q.transaction_feature_table, sql.TRANSACTION_FEATURE_TABLE_SQL),
    (q.attempt_features_csv_export, sql.ATTEMPT_FEATURES_CSV_EXPORT_SQL),
]


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feature_job_matches_reference(spark, job, reference, folder):
    import os

    from tests.conftest import data_root

    data_dir = os.path.join(data_root(), folder)
    n = assert_same_rows(job(spark, data_dir), data_dir, reference)
    assert n > 0


def test_csv_round_trip_matches_feature_table(spark, odd):
    from paysentry.plans import features_sql

    assert assert_same_rows(q.feature_csv_round_trip(spark, odd), odd, features_sql.TRAIN_FEATURE_TABLE_SQL) > 0


def test_encode_features_matches_reference(spark, sf001):
    from paysentry.plans import models, models_sql

    assert assert_same_rows(models.encode_features(spark, sf001), sf001, models_sql.ENCODE_FEATURES_SQL) > 0
