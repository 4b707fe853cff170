"""Model jobs: training, scoring, saved artifacts and their reports.

Training is the expensive step, so a committed training run over the same train files
and settings is reused by every job below; ``fraud_model_training`` with
``retrain=True`` always starts a new run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.models import encoding as enc
from paysentry.models import training as tr
from paysentry.models.boosting import BoostingParams
from paysentry.operators import evaluation, score_reports
from paysentry.operators.user_features import user_feature_table
from paysentry.plans.features import export_csv, feature_table, user_features_from_csv
from paysentry.scratch import Scratch
from paysentry.sources import csv, store
from paysentry.sources.tables import input_fingerprint, read_transactions, read_users
from paysentry.workspace import application_id, dataset_tag, job_dir

DEFAULT_PARAMS = BoostingParams()
# Bump when training or the saved layout changes, so older runs are not reused.
TRAINING_FORMAT = 3


def models_dir(spark: SparkSession, data_dir: str) -> str:
    return job_dir(spark, data_dir, "fraud_models")


def _settings(spark: SparkSession, data_dir: str) -> dict:
    files = input_fingerprint(spark, data_dir, ["train_users", "train_transactions"])
    return {"data": dataset_tag(data_dir), "files": files, "format": TRAINING_FORMAT}


# Loaded runs per (application, models folder, settings): loading reads every fold's
# node table, so jobs of one application share the loaded artifacts.
_LOADED: dict[tuple[str, str, str], tr.FraudModels] = {}


def trained_models(
    spark: SparkSession, data_dir: str, params: BoostingParams = DEFAULT_PARAMS, retrain: bool = False
) -> tr.FraudModels:
    """The fraud models for this data folder: the newest matching committed run, or a
    new training run when there is none (or ``retrain``)."""
    import json

    root = models_dir(spark, data_dir)
    data = _settings(spark, data_dir)
    settings = {"params": params.as_dict(), **data}
    key = (application_id(spark), root, json.dumps(settings, sort_keys=True))
    if not retrain:
        if key in _LOADED:
            return _LOADED[key]
        found = tr.latest_models(spark, root, settings)
        if found is not None:
            _LOADED[key] = found
            return found
    run_dir = tr.train_fraud_models(
        spark, feature_table(spark, data_dir, "train"), feature_table(spark, data_dir, "test"), root, params, data
    )
    fm = tr.load_run(spark, run_dir)
    fm.settings = settings
    _LOADED[key] = fm
    return fm


def time_holdout_evaluation(spark: SparkSession, data_dir: str, params: BoostingParams = DEFAULT_PARAMS) -> DataFrame:
    """Train on earlier registrations, and measure on the latest fifth of them: one row with the
    cutoff, the sizes, the ROC-AUC and the decisions' quality at the training users' threshold.

    Training users are seen as they were at the cutoff, the first held-out registration: no later
    attempt enters their features.  Encoding, folds, class weight and threshold come from them
    alone, so this is what a model trained at the cutoff would have reached afterwards.
    """
    users = read_users(spark, data_dir).where("timestamp_reg is not null")
    attempts = read_transactions(spark, data_dir)
    first = evaluation.latest_share(users)
    cutoff = F.lit(first[0] if first else None).cast("timestamp_ntz")
    held = (F.struct("timestamp_reg", "id_user") >= F.struct(cutoff, F.lit(first[1] if first else None).cast("long"))) if first else F.lit(False)
    before = attempts.where(F.col("timestamp_tr") < cutoff)
    scratch = Scratch(spark)
    train = scratch.save(user_feature_table(users.where(~held), before, "train"))
    holdout = scratch.save(user_feature_table(users.where(held), attempts, "train"))
    if first and not train.isEmpty():
        root = job_dir(spark, data_dir, "holdout_models")
        settings = _settings(spark, data_dir)
        models = tr.latest_models(spark, root, {"params": params.as_dict(), **settings})
        models = models or tr.load_run(spark, tr.train_fraud_models(spark, train, holdout, root, params, settings))
        scores, threshold = tr.ensemble_scores(models, holdout), models.threshold
    else:
        scores, threshold = holdout.select("id_user", F.lit(0.0).alias("score")), evaluation.FALLBACK_THRESHOLD
    scored = scratch.save(scores.join(holdout.select("id_user", "is_fraud"), "id_user"))
    ranked = evaluation.roc_auc(scored).first()
    return evaluation.classification_metrics(scored, threshold).select(
        cutoff.alias("cutoff"),
        F.lit(train.count()).cast("long").alias("n_train"),
        F.lit(holdout.count()).cast("long").alias("n_holdout"),
        F.lit(ranked["n_pos"]).cast("long").alias("pos_holdout"),
        F.lit(ranked["auc"]).cast("double").alias("auc"),
        "threshold",
        *("tp", "fp", "fn", "tn", "precision", "recall", "f1"),
    )


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category indices of both splits, with the encoding fitted on train users."""
    train = feature_table(spark, data_dir, "train")
    test = feature_table(spark, data_dir, "test")
    encoder = enc.fit_encoder(train)
    return enc.encoded_indices(encoder, train).unionByName(enc.encoded_indices(encoder, test))


def fraud_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train (or reuse) the five fold models, publish the out-of-fold report and the
    test decisions, and return the decisions (id_user, is_fraud)."""
    fm = trained_models(spark, data_dir)
    report = evaluation.classification_metrics(tr.oof_scores(spark, fm), fm.threshold)
    store.publish(report, job_dir(spark, data_dir, "oof_report"))
    scores = tr.ensemble_scores(fm, feature_table(spark, data_dir, "test"))
    decisions = evaluation.apply_threshold(scores, fm.threshold).select("id_user", "is_fraud")
    path = store.publish(decisions, job_dir(spark, data_dir, "fraud_decisions"))
    return spark.read.parquet(path)


def early_stopping_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    fm = trained_models(spark, data_dir)
    return fm.folds.select("fold", "best_round", "rounds_trained", "valid_auc").orderBy("fold")


def fold_training_report(spark: SparkSession, data_dir: str) -> DataFrame:
    fm = trained_models(spark, data_dir)
    return fm.folds.select("fold", "n_train", "n_valid", "pos_valid", "train_auc", "valid_auc").orderBy("fold")


def oof_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    fm = trained_models(spark, data_dir)
    return tr.oof_scores(spark, fm).select("id_user", "fold", "score")


def oof_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threshold tuned on the out-of-fold scores and the F1, precision and recall there."""
    fm = trained_models(spark, data_dir)
    oof = tr.oof_scores(spark, fm)
    best = evaluation.best_threshold(evaluation.threshold_sweep(oof)).first()
    return evaluation.classification_metrics(oof, float(best["threshold"]))


def ensemble_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    fm = trained_models(spark, data_dir)
    return tr.ensemble_scores(fm, feature_table(spark, data_dir, "test"))


def model_save_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the saved artifacts in a separate session and score test users."""
    fm = trained_models(spark, data_dir)
    other = spark.newSession()
    reloaded = tr.load_run(other, fm.run_dir)
    return tr.ensemble_scores(reloaded, feature_table(other, data_dir, "test"))


def score_users_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score test users with the saved models and threshold; publish the decisions."""
    fm = trained_models(spark, data_dir)
    scores = tr.ensemble_scores(fm, feature_table(spark, data_dir, "test"))
    decided = evaluation.apply_threshold(scores, fm.threshold)
    path = store.publish(decided, job_dir(spark, data_dir, "saved_model_decisions"))
    return spark.read.parquet(path).select("id_user", "score", "is_fraud")


def score_gains_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much confirmed fraud each tenth of the train users holds, by out-of-fold score."""
    return score_reports.score_gains(spark, tr.oof_scores(spark, trained_models(spark, data_dir)))


def decision_drift_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per registration day, the share of test users that the saved models flag, and their scores."""
    return score_reports.decision_drift(read_users(spark, data_dir, "test"), score_users_with_saved_model(spark, data_dir))


def score_users_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide on test users that arrive as raw CSV files; export and return (id_user, is_fraud)."""
    fm = trained_models(spark, data_dir)
    arrived = user_features_from_csv(spark, data_dir).where("split = 'test'")
    decided = evaluation.apply_threshold(tr.ensemble_scores(fm, arrived), fm.threshold).select("id_user", "is_fraud")
    return csv.read_csv_typed(spark, export_csv(decided, data_dir, "results"), decided.schema)


def _sampled_train_features(spark: SparkSession, data_dir: str) -> DataFrame:
    sample = evaluation.seeded_sample(read_users(spark, data_dir), n=10000, seed=42)
    return feature_table(spark, data_dir, "train").join(sample, "id_user", "left_semi")


def attribution_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree Shapley attributions of the last fold's model for the seeded sample."""
    from paysentry.models import explain

    fm = trained_models(spark, data_dir)
    return explain.attribution_values(spark, fm, _sampled_train_features(spark, data_dir))


def top_attribution_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the saved models, publish the sample's attribution table and rank the five
    features with the largest mean absolute attribution."""
    from paysentry.models import explain

    fm = tr.load_run(spark.newSession(), trained_models(spark, data_dir).run_dir)
    attributions = explain.attribution_values(spark, fm, _sampled_train_features(spark, data_dir))
    path = store.publish(attributions, job_dir(spark, data_dir, "attributions"))
    return explain.top_features(spark.read.parquet(path), 5)


def surrogate_rule_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """A depth-3 class-balanced decision tree on five user features, as rules."""
    from paysentry.models import explain
    from paysentry.sources.store import new_version

    path = job_dir(spark, data_dir, "surrogate_tree", f"model={new_version()}")
    return explain.surrogate_rules(spark, feature_table(spark, data_dir, "train"), path)
