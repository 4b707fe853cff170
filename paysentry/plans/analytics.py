"""Card, profiling and evaluation jobs over a data folder of raw payment tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.operators import activity_days, cards, evaluation, profiling, velocity
from paysentry.plans.features import feature_table, train_feature_table
from paysentry.sources import store
from paysentry.sources.tables import SPLITS, input_fingerprint, read_transactions, read_users
from paysentry.workspace import job_dir

# ---------------------------------------------------------------- cards


def card_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users, attempts and first/last time per card token of the train attempts."""
    return cards.card_user_counts(read_transactions(spark, data_dir))


def fraud_ring_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rings of train users linked by shared cards, and how much confirmed fraud each holds."""
    return cards.fraud_rings(spark, read_users(spark, data_dir), read_transactions(spark, data_dir))


def card_velocity_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts on a card: its attempts, failures and users in the last hour and day, per split."""
    parts = [
        velocity.card_velocity(read_transactions(spark, data_dir, split)).select(F.lit(split).alias("split"), "*") for split in SPLITS
    ]
    return parts[0].unionByName(parts[1])


def user_velocity_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each attempt's recent past: the user's attempts and cards in the ten minutes and the day before."""
    parts = [
        velocity.user_velocity(read_transactions(spark, data_dir, split)).select(F.lit(split).alias("split"), "*") for split in SPLITS
    ]
    return parts[0].unionByName(parts[1])


def top_shared_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return cards.top_shared_cards(read_transactions(spark, data_dir), 20)


def card_fraud_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return cards.card_fraud_exposure(read_users(spark, data_dir), read_transactions(spark, data_dir))


def approx_users_per_card(spark: SparkSession, data_dir: str) -> DataFrame:
    return cards.approx_users_per_card(read_transactions(spark, data_dir))


def approx_user_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cards.approx_user_distinct_counts(read_transactions(spark, data_dir))


def kept_activity_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved daily summaries of the train attempts, made first where these files have none."""
    table = job_dir(spark, data_dir, "activity_days", f"input-{input_fingerprint(spark, data_dir, ['train_transactions'])}")
    if store.current_path(spark, table) is None:
        store.publish(activity_days.daily_activity(read_transactions(spark, data_dir)), table)
    return store.read_current(spark, table)


def user_distinct_counts_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's attempts and distinct cards, countries and error groups per month and quarter,
    from the daily summaries alone."""
    return activity_days.calendar_counts(kept_activity_days(spark, data_dir))


def card_user_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return cards.card_user_components(spark, read_transactions(spark, data_dir))


# ---------------------------------------------------------------- profiles


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.table_profile(train_feature_table(spark, data_dir))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.class_distribution(read_users(spark, data_dir))


def box_stats_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.box_stats(train_feature_table(spark, data_dir))


def approx_box_stats_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.box_stats(train_feature_table(spark, data_dir), approximate=True)


def fraud_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.fraud_rate_by_category(train_feature_table(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.correlation_matrix(train_feature_table(spark, data_dir).drop("split"))


def top_label_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.top_label_correlations(correlation_matrix(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_feature_table(spark, data_dir).orderBy("id_user").limit(5)


def fraud_rate_by_email_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.fraud_rate_by_email_domain(read_users(spark, data_dir))


def fraud_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.fraud_rate_by_hour(read_users(spark, data_dir), read_transactions(spark, data_dir))


def decline_reason_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.decline_reason_profile(read_users(spark, data_dir), read_transactions(spark, data_dir))


def geo_mismatch_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.geo_mismatch_profile(read_users(spark, data_dir), read_transactions(spark, data_dir))


def amount_pattern_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.amount_pattern_rates(read_users(spark, data_dir), read_transactions(spark, data_dir))


def daily_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.daily_activity_summary({s: read_transactions(spark, data_dir, s) for s in SPLITS})


def train_test_category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.category_drift(feature_table(spark, data_dir, "train"), feature_table(spark, data_dir, "test"))


def user_key_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [
        profiling.key_integrity(read_users(spark, data_dir, s), read_transactions(spark, data_dir, s), s)
        for s in SPLITS
    ]
    return parts[0].unionByName(parts[1])


def training_data_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One long table profiling the train user feature table.

    Columns: section, feature, category, metric, value.  Sections: ``shape`` and
    ``columns`` (non-null counts), ``class_balance``, ``box`` (quartiles, whiskers,
    outliers per label), ``fraud_rate`` (per category value) and ``label_correlation``.
    """
    ft = train_feature_table(spark, data_dir)

    def rows(df: DataFrame, section: str, feature, category, metrics: list[str]) -> DataFrame:
        return df.select(
            F.lit(section).alias("section"),
            feature.cast("string").alias("feature"),
            category.cast("string").alias("category"),
            F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])).alias("m"),
        ).select("section", "feature", "category", "m.metric", "m.value")

    prof = profiling.table_profile(ft)
    parts = [
        rows(prof.limit(1), "shape", F.lit(None), F.lit(None), ["n_rows", "n_columns"]),
        rows(prof, "columns", F.col("column_name"), F.col("column_type"), ["non_null"]),
        rows(profiling.class_distribution(ft), "class_balance", F.lit("is_fraud"), F.col("is_fraud"), ["n", "pct"]),
        rows(
            profiling.box_stats(ft),
            "box",
            F.col("feature"),
            F.col("is_fraud"),
            ["n", "q1", "median", "q3", "low", "high", "n_outliers"],
        ),
        rows(
            profiling.fraud_rate_by_category(ft), "fraud_rate", F.col("feature"), F.col("category_value"), ["n", "fraud_pct", "rank"]
        ),
        rows(
            profiling.top_label_correlations(profiling.correlation_matrix(ft.drop("split")), k=None),
            "label_correlation",
            F.col("feature"),
            F.lit(None),
            ["corr", "rank"],
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- evaluation


def scored_train_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train users with the stand-in score computed from their features."""
    return train_feature_table(spark, data_dir).select(
        "id_user", "is_fraud", evaluation.stand_in_score().alias("score")
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.class_weights(read_users(spark, data_dir))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.stratified_folds(read_users(spark, data_dir), k=5, seed=42)


def seeded_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.seeded_sample(read_users(spark, data_dir), n=10000, seed=42)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.roc_auc(scored_train_users(spark, data_dir))


def roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.roc_auc_binned(scored_train_users(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.threshold_sweep(scored_train_users(spark, data_dir))


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.best_threshold(threshold_sweep(spark, data_dir))


def tuned_threshold(spark: SparkSession, data_dir: str) -> float:
    """The stand-in score's best threshold on train users (one aggregated row)."""
    return float(best_threshold(spark, data_dir).first()["threshold"])


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tuned_threshold(spark, data_dir)
    return evaluation.classification_metrics(scored_train_users(spark, data_dir), t)


def apply_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide fraud for test users from the stand-in score at the train-tuned threshold,
    publish the decisions table and return it with the scores."""
    t = tuned_threshold(spark, data_dir)
    test = feature_table(spark, data_dir, "test").select("id_user", evaluation.stand_in_score().alias("score"))
    decided = evaluation.apply_threshold(test, t)
    path = store.publish(decided, job_dir(spark, data_dir, "stand_in_decisions"))
    return spark.read.parquet(path).select("id_user", "score", "is_fraud")
