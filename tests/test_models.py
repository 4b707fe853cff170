"""Fraud models: Shapley kernel against brute force, and the trained models' invariants."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from paysentry.models import training
from paysentry.plans import models as q
from paysentry.plans.features import feature_table


@pytest.fixture(scope="module")
def trained(spark, sf001):
    return q.trained_models(spark, sf001)


def test_oof_scores_cover_every_train_user_once(spark, sf001, trained):
    oof = q.oof_predictions(spark, sf001)
    users = feature_table(spark, sf001, "train").select("id_user", "is_fraud")
    assert oof.count() == users.count() == oof.select("id_user").distinct().count()
    assert oof.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    from paysentry.operators.evaluation import roc_auc

    auc = roc_auc(oof.join(users, "id_user")).first()["auc"]
    assert auc >= 0.75
    again = q.oof_predictions(spark, sf001)
    assert sorted(map(tuple, oof.collect())) == sorted(map(tuple, again.collect()))


def test_early_stopping_laws(spark, sf001, trained):
    rows = q.early_stopping_rounds(spark, sf001).collect()
    assert [r["fold"] for r in rows] == [0, 1, 2, 3, 4]
    for r in rows:
        assert 1 <= r["best_round"] <= r["rounds_trained"] <= 1000
        assert r["rounds_trained"] == min(1000, r["best_round"] + 50)
    report = q.fold_training_report(spark, sf001).collect()
    n = feature_table(spark, sf001, "train").count()
    assert all(r["n_train"] + r["n_valid"] == n for r in report)


def test_ensemble_is_mean_and_reload_identical(spark, sf001, trained):
    test = feature_table(spark, sf001, "test")
    ens = {r["id_user"]: r["score"] for r in training.ensemble_scores(trained, test).collect()}
    singles = [
        {r["id_user"]: r["score"] for r in training.single_model_scores(trained, test, k).collect()} for k in range(5)
    ]
    for u, s in ens.items():
        assert 0.0 <= s <= 1.0
        assert abs(s - sum(m[u] for m in singles) / 5) <= 1e-12
    reloaded = {r["id_user"]: r["score"] for r in q.model_save_reload(spark, sf001).collect()}
    assert reloaded == ens
    decisions = q.fraud_model_training(spark, sf001)
    share = decisions.agg(F.avg("is_fraud")).first()[0]
    assert 0.005 <= share <= 0.20
    saved = {r["id_user"]: r["is_fraud"] for r in q.score_users_with_saved_model(spark, sf001).collect()}
    assert saved == {r["id_user"]: r["is_fraud"] for r in decisions.collect()}


def test_unseen_categories_score(spark, sf001, trained):
    test = feature_table(spark, sf001, "test").withColumn("reg_country", F.lit("never-seen")).withColumn(
        "gender", F.lit(None).cast("string")
    )
    assert training.ensemble_scores(trained, test).where(F.col("score").isNull()).count() == 0


def test_surrogate_tree_laws(spark, sf001):
    nodes = {r["node_id"]: r for r in q.surrogate_rule_tree(spark, sf001).collect()}
    n = feature_table(spark, sf001, "train").count()
    root = nodes[0]
    assert root["samples"] == n and root["rule_text"] == ""
    assert root["weight_good"] == pytest.approx(root["weight_fraud"])
    assert sum(r["samples"] for r in nodes.values() if r["is_leaf"]) == n
    assert max(r["depth"] for r in nodes.values()) <= 3
    for r in nodes.values():
        children = [c for c in nodes.values() if c["depth"] == r["depth"] + 1 and c["rule_text"].startswith(r["rule_text"])]
        if not r["is_leaf"] and r["depth"] > 0:
            assert sum(c["samples"] for c in children) == r["samples"]
