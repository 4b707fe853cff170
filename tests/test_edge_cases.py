"""Hand-built edge cases: four users and eight attempts with known feature values.

The rows are made up for the test.  User 1 is ordinary with an ``approved`` attempt;
user 2 has a time tie, a missing time, attempts before registration and repeated CVV
errors; user 3 is nearly all null; user 4 has no attempts; attempt 8 has no user.
"""

from __future__ import annotations

from datetime import datetime

import pytest

from paysentry.operators import evaluation, transaction_features as tf, user_features as uf
from paysentry.sources.tables import TRANSACTIONS_SCHEMA, USERS_SCHEMA

T0 = datetime


@pytest.fixture(scope="module")
def users(spark):
    rows = [
        (1, T0(2024, 1, 1, 10), "ann.lee7@mail.example", "f", "US", "organic", 0),
        (2, T0(2024, 1, 1, 10), "x9981@temp.example", "m", "UA", "ads", 1),
        (3, T0(2024, 1, 2), None, None, None, "ads", 0),
        (4, T0(2024, 1, 3), "bob", "m", "DE", "organic", 0),
    ]
    return spark.createDataFrame(rows, USERS_SCHEMA)


@pytest.fixture(scope="module")
def attempts(spark):
    rows = [
        (1, 1, T0(2024, 1, 1, 10, 30), 10.0, "success", None, "A", "Ann Lee", "US", "US", "debit", "init"),
        (2, 1, T0(2024, 1, 2, 10, 30, 1, 500000), 20.5, "approved", None, "A", "Ann Lee", "US", "US", "debit", "recurring"),
        (3, 2, T0(2024, 1, 1, 9, 58), 1.0, "fail", "CVV error", "A", "Valued Customer", "US", "NG", "PREPAID", "init"),
        (4, 2, T0(2024, 1, 1, 9, 58), 1.5, "fail", "antifraud", "B", None, "GB", "GB", "virtual", "init"),
        (5, 2, T0(2024, 1, 1, 10, 1), 2.0, "fail", "cvv error", "C", "X Y", "UA", "UA", "credit", "init"),
        (6, 2, None, 5.5, "pending", None, None, "X Y", "UA", "UA", "credit", "init"),
        (7, 3, T0(2024, 1, 2, 0, 1), None, None, None, None, None, None, None, None, None),
        (8, 9, T0(2024, 1, 5), 3.0, "success", None, "B", "Zed", "FR", "FR", "debit", "init"),
    ]
    return spark.createDataFrame(rows, TRANSACTIONS_SCHEMA)


def test_user_features(users, attempts):
    got = {r["id_user"]: r.asDict() for r in uf.user_feature_table(users, attempts, "train").collect()}
    expected = {
        "trans_count": [2, 4, 1, 0],
        "total_amount": [30.5, 10.0, 0.0, 0.0],
        "mean_amount": [15.25, 2.5, 0.0, 0.0],
        "fail_count": [0, 3, 0, 0],
        "success_count": [1, 0, 0, 0],
        "unique_cards": [1, 3, 0, 0],
        "unique_pay_countries": [1, 3, 0, 0],
        "unique_error_groups": [0, 3, 0, 0],
        "success_rate": [0.5, 0.0, 0.0, 0.0],
        "mins_to_first_trans": [30.0, -2.0, 1.0, 0.0],
        "activity_duration_mins": [1440.025, 3.0, 0.0, 0.0],
        "match_reg_pay": [1, 0, 0, 0],
        "match_reg_card": [1, 0, 0, 0],
        "match_pay_card": [1, 0, 0, 0],
        "total_geo_mismatch": [0, 1, 1, 0],
        "card_type": ["debit", "PREPAID", "unknown", "unknown"],
        "transaction_type": ["init", "init", "unknown", "unknown"],
    }
    assert sorted(got) == [1, 2, 3, 4]
    for col, values in expected.items():
        assert [got[u][col] for u in (1, 2, 3, 4)] == pytest.approx(values) if isinstance(values[0], float) else [
            got[u][col] for u in (1, 2, 3, 4)
        ] == values, col


def test_attempt_features(users, attempts):
    rows = tf.transaction_feature_table(users, attempts, "train").collect()
    got = {r["id_tr"]: r.asDict() for r in rows}
    assert len(rows) == 8
    expected = {
        "is_reg_pay_mismatch": [0, 0, 1, 1, 0, 0, 1, 1],
        "is_card_pay_mismatch": [0, 0, 1, 0, 0, 0, 1, 0],
        "is_reg_card_mismatch": [0, 0, 1, 1, 0, 0, 1, 1],
        "geo_mismatch_score": [0, 0, 3, 2, 0, 0, 3, 2],
        "email_domain": ["mail.example", "mail.example"] + ["temp.example"] * 4 + [None, None],
        "email_digits_count": [1, 1, 4, 4, 4, 4, 0, 0],
        "name_in_email": [1, 1, 0, 0, 1, 1, 0, 0],
        "is_suspicious_cardholder": [0, 0, 1, 1, 0, 0, 1, 0],
        "users_per_card": [2, 2, 2, 2, 1, None, None, 2],
        "is_prepaid_card": [0, 0, 1, 1, 0, 0, 0, 0],
        "mins_since_reg": [30.0, 1470.025, -2.0, -2.0, 1.0, None, 1.0, None],
        "seconds_since_last_trans": [-1.0, 86401.5, -1.0, 0.0, 180.0, -1.0, -1.0, -1.0],
        "trans_hour": [10, 10, 9, 9, 10, None, 0, 0],
        "trans_day_of_week": [0, 1, 0, 0, 0, None, 1, 4],
        "is_micro_payment": [0, 0, 1, 1, 0, 0, 0, 0],
        "is_round_amount": [1, 0, 1, 0, 1, 0, 0, 1],
        "user_trans_sequence": [1, 2, 1, 2, 3, 4, 1, 1],
        "cumulative_fails_before": [0, 0, 0, 1, 2, 3, 0, 0],
        "has_cvv_error_history": [0, 0, 0, 1, 0, 1, 0, 0],
    }
    for col, values in expected.items():
        assert [got[i][col] for i in range(1, 9)] == values, col
    ratios = [got[i]["amount_vs_user_avg"] for i in range(1, 9)]
    want = [0.655695, 1.344174, 0.39984, 0.59976, 0.79968, 2.19912, None, 0.999667]
    for g, w in zip(ratios, want):
        assert (g is None and w is None) or round(g, 6) == pytest.approx(w)


def test_history_uses_small_buckets_the_same(users, attempts):
    """A one-second bucket cuts histories into many chunks; results must not change."""
    coarse = {r["id_tr"]: tuple(r) for r in tf.txn_history_features(attempts, bucket_seconds=86400 * 30).collect()}
    fine = {r["id_tr"]: tuple(r) for r in tf.txn_history_features(attempts, bucket_seconds=1).collect()}
    assert coarse == fine


def test_evaluation_fixture(spark):
    scored = spark.createDataFrame(
        [(1, 0.95), (1, 0.61), (0, 0.55), (1, 0.35), (0, 0.35), (0, 0.21), (0, 0.05), (0, 0.05)],
        "is_fraud int, score double",
    )
    assert evaluation.roc_auc(scored).first()["auc"] == pytest.approx(0.9)
    best = evaluation.best_threshold(evaluation.threshold_sweep(scored)).first()
    assert best["i"] == 23 and best["f1"] == pytest.approx(0.8)
    m = evaluation.classification_metrics(scored, best["threshold"]).first()
    assert (m["tp"], m["fp"], m["fn"]) == (2, 0, 1)
    assert m["precision"] == 1.0 and m["recall"] == pytest.approx(2 / 3)


def test_no_positive_labels_falls_back(spark):
    scored = spark.createDataFrame([(0, 0.9), (0, 0.1)], "is_fraud int, score double")
    best = evaluation.best_threshold(evaluation.threshold_sweep(scored)).first()
    assert (best["i"], best["threshold"], best["f1"]) == (None, 0.5, 0.0)
    assert evaluation.roc_auc(scored).first()["auc"] is None


def test_folds_are_stratified_and_stable(spark):
    users = spark.range(0, 997).selectExpr("id AS id_user", "CAST(id % 13 = 0 AS INT) AS is_fraud")
    a = {r["id_user"]: r["fold"] for r in evaluation.stratified_folds(users).collect()}
    b = {r["id_user"]: r["fold"] for r in evaluation.stratified_folds(users.repartition(7).orderBy("is_fraud")).collect()}
    assert a == b
    for label in (0, 1):
        sizes = [sum(1 for u, f in a.items() if f == k and (u % 13 == 0) == bool(label)) for k in range(5)]
        assert max(sizes) - min(sizes) <= 1
    other = {r["id_user"]: r["fold"] for r in evaluation.stratified_folds(users, seed=7).collect()}
    assert other != a


def test_sample_is_exact_size_and_seeded(spark):
    users = spark.range(0, 500).selectExpr("id AS id_user")
    s1 = [r["id_user"] for r in evaluation.seeded_sample(users, n=100).collect()]
    s2 = [r["id_user"] for r in evaluation.seeded_sample(users.repartition(5), n=100).collect()]
    assert len(set(s1)) == 100 and sorted(s1) == sorted(s2)
    assert evaluation.seeded_sample(users, n=1000).count() == 500
