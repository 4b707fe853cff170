"""Per-user payment features.

``user_activity`` computes every per-user aggregate in a single ``groupBy`` over the
attempts (counts, sums, distinct counts, activity bounds and the first attempt), so the
attempt table is scanned and shuffled once.  All aggregates are partial-aggregation
friendly: a user with a huge share of attempts is pre-aggregated on every map task
before the shuffle, and the distinct counts are planned by Spark as a shuffle on
(user, value) pairs, so no single task receives all of a heavy user's rows.

The first attempt is taken with ``min_by`` over the key (time with missing times last,
then attempt id), which keeps the whole row without sorting each user's history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysentry.functions.columns import (
    FAIL_STATUS,
    SUCCESS_STATUS,
    UNKNOWN_CATEGORY,
    first_attempt_order,
    flag,
    minutes_between,
    nan_to_null,
    same_country,
)

AGGREGATE_COLUMNS = [
    "trans_count",
    "total_amount",
    "mean_amount",
    "fail_count",
    "success_count",
    "unique_cards",
    "unique_pay_countries",
    "unique_error_groups",
    "success_rate",
]
FIRST_TOUCH_COLUMNS = [
    "mins_to_first_trans",
    "activity_duration_mins",
    "match_reg_pay",
    "match_reg_card",
    "match_pay_card",
    "total_geo_mismatch",
    "card_type",
    "transaction_type",
]
NUMERIC_FEATURES = AGGREGATE_COLUMNS + FIRST_TOUCH_COLUMNS[:6]
CATEGORY_FEATURES = ["card_type", "transaction_type"]
USER_COLUMNS = ["id_user", "timestamp_reg", "email", "gender", "reg_country", "traffic_type", "is_fraud"]
FEATURE_TABLE_COLUMNS = USER_COLUMNS + ["split"] + AGGREGATE_COLUMNS + FIRST_TOUCH_COLUMNS


def user_activity(transactions: DataFrame) -> DataFrame:
    """One row per non-null ``id_user``: all aggregates plus raw first-touch inputs.

    Columns: the nine aggregate features, ``first_trans_time``, ``last_trans_time`` and
    ``first_attempt`` (a struct of the first attempt's countries and categories).
    """
    amount = nan_to_null("amount")
    first = F.struct("card_country", "payment_country", "card_type", "transaction_type")
    known = transactions.where(F.col("id_user").isNotNull())
    # Fixed-width buffers only, so Spark can hash-aggregate (and pre-aggregate) them.
    totals = known.groupBy("id_user").agg(
        F.count(F.lit(1)).alias("trans_count"),
        F.coalesce(F.sum(amount), F.lit(0.0)).alias("total_amount"),
        F.avg(amount).alias("mean_amount"),
        F.count_if(F.col("status") == F.lit(FAIL_STATUS)).alias("fail_count"),
        F.count_if(F.col("status") == F.lit(SUCCESS_STATUS)).alias("success_count"),
        F.count_distinct("card_mask_hash").alias("unique_cards"),
        F.count_distinct("payment_country").alias("unique_pay_countries"),
        F.count_distinct("error_group").alias("unique_error_groups"),
        F.min("timestamp_tr").alias("first_trans_time"),
        F.max("timestamp_tr").alias("last_trans_time"),
    )
    # The first attempt keeps text values, so it is its own (sort-based) aggregation.
    firsts = known.groupBy("id_user").agg(F.min_by(first, first_attempt_order()).alias("first_attempt"))
    agg = totals.join(firsts, "id_user")
    return agg.withColumn(
        "success_rate",
        F.col("success_count") / F.greatest(F.col("trans_count"), F.lit(1)),
    )


def first_touch_columns(reg_time: str = "timestamp_reg", reg_country: str = "reg_country") -> list:
    """First-touch features from ``user_activity`` output joined to the user's row."""
    fa = F.col("first_attempt")
    m_rp = same_country(reg_country, fa["payment_country"])
    m_rc = same_country(reg_country, fa["card_country"])
    m_pc = same_country(fa["payment_country"], fa["card_country"])
    return [
        minutes_between(reg_time, "first_trans_time").alias("mins_to_first_trans"),
        minutes_between("first_trans_time", "last_trans_time").alias("activity_duration_mins"),
        m_rp.alias("match_reg_pay"),
        m_rc.alias("match_reg_card"),
        m_pc.alias("match_pay_card"),
        flag((m_rp + m_rc + m_pc) == F.lit(0)).alias("total_geo_mismatch"),
        fa["card_type"].alias("card_type"),
        fa["transaction_type"].alias("transaction_type"),
    ]


def user_aggregates(transactions: DataFrame) -> DataFrame:
    """Nine counts, sums and rates per user id found in the attempts."""
    return user_activity(transactions).select("id_user", *AGGREGATE_COLUMNS)


def user_first_touch(users: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per user id found in the attempts: time to first attempt, activity span and
    country agreement on the first attempt (registration country from ``users``)."""
    act = user_activity(transactions)
    reg = users.select("id_user", "timestamp_reg", "reg_country")
    return act.join(reg, "id_user", "left").select("id_user", *first_touch_columns())


def user_feature_table(users: DataFrame, transactions: DataFrame, split: str) -> DataFrame:
    """Users with their 17 payment features; users without attempts are kept.

    Attempts whose user is missing or unknown are ignored.  Missing numeric features
    become 0 and missing categories ``unknown``; the users' own columns are unchanged.
    """
    act = user_activity(transactions)
    joined = users.join(act, "id_user", "left")
    has_activity = F.col("trans_count").isNotNull()
    features = []
    for c in first_touch_columns():
        features.append(c)
    out = joined.select(
        *[F.col(c) for c in USER_COLUMNS],
        F.lit(split).alias("split"),
        *[F.col(c) for c in AGGREGATE_COLUMNS],
        *features,
        has_activity.alias("_has_activity"),
    )
    # Geo flags describe the first attempt; a user without attempts has none.
    geo = ["match_reg_pay", "match_reg_card", "match_pay_card", "total_geo_mismatch"]
    out = out.select(
        *[
            (F.when(F.col("_has_activity"), F.col(c)).otherwise(F.lit(0)).alias(c) if c in geo else F.col(c))
            for c in out.columns
            if c != "_has_activity"
        ]
    )
    fill_numeric = {c: 0 for c in NUMERIC_FEATURES}
    out = out.fillna(fill_numeric).fillna({c: UNKNOWN_CATEGORY for c in CATEGORY_FEATURES})
    return out.select(*FEATURE_TABLE_COLUMNS).withColumn(
        "is_fraud", F.col("is_fraud").cast("int")
    ).select(*FEATURE_TABLE_COLUMNS)
