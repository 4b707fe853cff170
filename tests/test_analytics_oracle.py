"""Card, profiling and evaluation jobs against their reference SQL."""

from __future__ import annotations

import os

import pytest

from paysentry.plans import analytics as q
from paysentry.plans import analytics_sql as sql
from tests.conftest import data_root
from tests.oracle import assert_same_rows, duck

CASES = [
    (q.card_user_counts, sql.CARD_USER_COUNTS_SQL),
    (q.top_shared_cards, sql.TOP_SHARED_CARDS_SQL),
    (q.card_fraud_exposure, sql.CARD_FRAUD_EXPOSURE_SQL),
    (q.class_distribution, sql.CLASS_DISTRIBUTION_SQL),
    (q.class_weights, sql.CLASS_WEIGHTS_SQL),
    (q.table_profile, sql.TABLE_PROFILE_SQL),
    (q.box_stats_by_class, sql.BOX_STATS_BY_CLASS_SQL),
    (q.fraud_rate_by_category, sql.FRAUD_RATE_BY_CATEGORY_SQL),
    (q.correlation_matrix, sql.CORRELATION_MATRIX_SQL),
    (q.top_label_correlations, sql.TOP_LABEL_CORRELATIONS_SQL),
    (q.preview_rows, sql.PREVIEW_ROWS_SQL),
    (q.fraud_rate_by_email_domain, sql.FRAUD_RATE_BY_EMAIL_DOMAIN_SQL),
    (q.fraud_rate_by_hour, sql.FRAUD_RATE_BY_HOUR_SQL),
    (q.decline_reason_profile, sql.DECLINE_REASON_PROFILE_SQL),
    (q.geo_mismatch_profile, sql.GEO_MISMATCH_PROFILE_SQL),
    (q.amount_pattern_rates, sql.AMOUNT_PATTERN_RATES_SQL),
    (q.daily_activity_summary, sql.DAILY_ACTIVITY_SUMMARY_SQL),
    (q.train_test_category_drift, sql.TRAIN_TEST_CATEGORY_DRIFT_SQL),
    (q.user_key_integrity, sql.USER_KEY_INTEGRITY_SQL),
    (q.roc_auc, sql.ROC_AUC_SQL),
    (q.threshold_sweep, sql.THRESHOLD_SWEEP_SQL),
    (q.best_threshold, sql.BEST_THRESHOLD_SQL),
    (q.classification_metrics, sql.CLASSIFICATION_METRICS_SQL),
    (q.apply_threshold, sql.APPLY_THRESHOLD_SQL),
    (q.stratified_folds, sql.STRATIFIED_FOLDS_SQL),
    (q.seeded_sample, sql.SEEDED_SAMPLE_SQL),
]


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference(spark, job, reference, folder):
    data_dir = os.path.join(data_root(), folder)
    assert assert_same_rows(job(spark, data_dir), data_dir, reference) > 0


def test_approximate_counts_within_bounds(spark, sf001):
    exact = {r["card_mask_hash"]: r["users"] for r in q.card_user_counts(spark, sf001).collect()}
    for r in q.approx_users_per_card(spark, sf001).collect():
        e = exact[r["card_mask_hash"]]
        assert abs(r["users_approx"] - e) <= (1 if e < 20 else 0.05 * e)
    from paysentry.plans import features

    exact_u = {r["id_user"]: r for r in features.user_aggregates(spark, sf001).collect()}
    for r in q.approx_user_distinct_counts(spark, sf001).collect():
        e = exact_u[r["id_user"]]
        assert r["trans_count"] == e["trans_count"]
        for c in ("unique_cards", "unique_pay_countries", "unique_error_groups"):
            assert abs(r[c] - e[c]) <= max(1, 0.05 * e[c])


def test_binned_auc_close_to_exact(spark, sf001):
    exact = q.roc_auc(spark, sf001).first()
    binned = q.roc_auc_binned(spark, sf001).first()
    assert abs(exact["auc"] - binned["auc"]) <= 0.005
    assert (exact["n_pos"], exact["n_neg"]) == (binned["n_pos"], binned["n_neg"])


def test_approx_box_stats_rank_bounds(spark, sf001):
    import bisect

    import numpy as np

    from paysentry.plans.features import train_feature_table

    ft = train_feature_table(spark, sf001).toPandas()
    logged = {"log1p_total_amount": "total_amount", "log1p_mins_to_first_trans": "mins_to_first_trans",
              "log1p_activity_duration_mins": "activity_duration_mins"}
    exact = {(r["feature"], r["is_fraud"]): r for r in q.box_stats_by_class(spark, sf001).collect()}
    for r in q.approx_box_stats_by_class(spark, sf001).collect():
        part = ft[ft["is_fraud"] == r["is_fraud"]]
        if r["feature"] in logged:
            x = part[logged[r["feature"]]].astype(float)
            values = np.log1p(x[x > -1]).to_numpy()
        else:
            values = part[r["feature"]].astype(float).to_numpy()
        values = np.sort(values)
        n = len(values)
        assert r["n"] == n == exact[(r["feature"], r["is_fraud"])]["n"]
        for p, col in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            v = r[col]
            lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
            assert hi > lo, f"{col} is not a value of the group"
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_components_match_union_find(spark, sf001):
    got = {r["id_user"]: r for r in q.card_user_components(spark, sf001).collect()}
    users = duck(sf001, "SELECT DISTINCT id_user FROM train_transactions WHERE id_user IS NOT NULL")
    pairs = duck(
        sf001,
        "SELECT DISTINCT id_user, card_mask_hash FROM train_transactions "
        "WHERE id_user IS NOT NULL AND card_mask_hash IS NOT NULL",
    )
    parent = {int(u): int(u) for u in users["id_user"]}

    def find(u):
        while parent[u] != u:
            parent[u] = parent[parent[u]]
            u = parent[u]
        return u

    first_user = {}
    for u, c in zip(pairs["id_user"], pairs["card_mask_hash"]):
        u = int(u)
        if c in first_user:
            a, b = find(u), find(first_user[c])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first_user[c] = u
    members: dict[int, list[int]] = {}
    for u in parent:
        members.setdefault(find(u), []).append(u)
    cards_of: dict[int, set] = {}
    for u, c in zip(pairs["id_user"], pairs["card_mask_hash"]):
        cards_of.setdefault(find(int(u)), set()).add(c)
    assert set(got) == set(parent)
    for root, us in members.items():
        for u in us:
            r = got[u]
            assert r["component"] == min(us)
            assert r["component_size"] == len(us)
            assert r["cards"] == len(cards_of.get(root, ()))
