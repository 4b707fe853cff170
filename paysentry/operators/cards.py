"""Card-sharing analytics: who uses which card token, and rings of users linked by cards.

A placeholder token can cover a tenth of all attempts, so every per-card result is an
aggregation (partially pre-aggregated on the map side) rather than a window, and
distinct user counts are planned as a shuffle on (card, user) pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysentry.operators.activity_days import COUNTED, distinct_sketch
from paysentry.operators.components import connected_components
from paysentry.operators.skew import salted_lookup
from paysentry.scratch import Scratch


def card_user_counts(transactions: DataFrame) -> DataFrame:
    """Per non-null card token: distinct users, attempts, first and last attempt time."""
    return (
        transactions.where(F.col("card_mask_hash").isNotNull())
        .groupBy("card_mask_hash")
        .agg(
            F.count_distinct("id_user").alias("users"),
            F.count(F.lit(1)).alias("attempts"),
            F.min("timestamp_tr").alias("first_seen"),
            F.max("timestamp_tr").alias("last_seen"),
        )
    )


def top_shared_cards(transactions: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` tokens with most distinct users (then attempts, then token)."""
    top = card_user_counts(transactions).orderBy(
        F.desc("users"), F.desc("attempts"), F.asc("card_mask_hash")
    ).limit(k)
    rank = F.row_number().over(
        Window.orderBy(F.desc("users"), F.desc("attempts"), F.asc("card_mask_hash"))
    )
    return top.select(rank.alias("rank"), "card_mask_hash", "users", "attempts")


def card_fraud_exposure(users: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per card token: distinct fraudsters, honest users and unknown users among its users."""
    pairs = (
        transactions.where(F.col("card_mask_hash").isNotNull())
        .select("card_mask_hash", "id_user")
        .distinct()
    )
    labelled = salted_lookup(pairs, users.select("id_user", "is_fraud"), "id_user", "left")
    known = F.col("id_user").isNotNull()
    out = labelled.groupBy("card_mask_hash").agg(
        F.count_if(known & (F.col("is_fraud") == 1)).alias("fraud_users"),
        F.count_if(known & (F.col("is_fraud") == 0)).alias("good_users"),
        F.count_if(known & F.col("is_fraud").isNull()).alias("unknown_users"),
    )
    return out.withColumn(
        "fraud_share",
        F.try_divide(
            F.col("fraud_users").cast("double"), (F.col("fraud_users") + F.col("good_users")).cast("double")
        ),
    )


def approx_users_per_card(transactions: DataFrame) -> DataFrame:
    """Estimated distinct users per card.  A card with few users takes a few bytes, the busiest
    one at most 16 KB."""
    return (
        transactions.where(F.col("card_mask_hash").isNotNull())
        .groupBy("card_mask_hash")
        .agg(
            F.hll_sketch_estimate(distinct_sketch(F.col("id_user").cast("string"))).alias("users_approx"),
            F.count(F.lit(1)).alias("attempts"),
        )
    )


def approx_user_distinct_counts(transactions: DataFrame) -> DataFrame:
    """Per user: exact attempts, and estimated distinct cards, payment countries and error
    groups, in memory that grows with a user's values up to a fixed bound."""
    return (
        transactions.where(F.col("id_user").isNotNull())
        .groupBy("id_user")
        .agg(
            F.count(F.lit(1)).alias("trans_count"),
            *[F.hll_sketch_estimate(distinct_sketch(column)).alias(name) for name, column in COUNTED.items()],
        )
    )


def card_user_components(spark: SparkSession, transactions: DataFrame) -> DataFrame:
    """Rings of users linked by shared cards: per user the ring's smallest user id, its size
    and its number of cards.  Users without a card stay alone.

    Every user of a card is linked to the card's smallest user, so a card that millions share
    costs one link per user.  A ring's cards are counted through these smallest users.
    """
    scratch = Scratch(spark)
    known = transactions.where(F.col("id_user").isNotNull())
    pairs = scratch.save(known.where(F.col("card_mask_hash").isNotNull()).select("card_mask_hash", "id_user").distinct())
    first = scratch.save(pairs.groupBy("card_mask_hash").agg(F.min("id_user").alias("first")))
    links = salted_lookup(pairs, first, "card_mask_hash", "inner").select("id_user", "first").distinct()
    rings = connected_components(spark, links).withColumnRenamed("node", "id_user")
    users = known.select("id_user").distinct().join(rings, "id_user", "left")
    labels = scratch.save(users.select("id_user", F.coalesce("component", "id_user").alias("component")))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    per_first = first.groupBy(F.col("first").alias("id_user")).agg(F.count(F.lit(1)).alias("n"))
    cards = per_first.join(labels, "id_user").groupBy("component").agg(F.sum("n").alias("cards"))
    totals = sizes.join(cards, "component", "left")
    return salted_lookup(labels, totals, "component", "inner").select(
        "id_user", "component", "component_size", F.coalesce("cards", F.lit(0)).cast("bigint").alias("cards")
    )


def fraud_rings(spark: SparkSession, users: DataFrame, transactions: DataFrame, most_users: int = 50) -> DataFrame:
    """Groups of two or more users linked by cards they share, with the confirmed fraud in each.

    A card with more than ``most_users`` users is a placeholder for a missing card number and
    links nobody.
    """
    scratch = Scratch(spark)
    known = transactions.where(F.col("id_user").isNotNull() & F.col("card_mask_hash").isNotNull())
    pairs = scratch.save(
        known.groupBy("card_mask_hash", "id_user").agg(
            F.count(F.lit(1)).alias("attempts"), F.min("timestamp_tr").alias("first_seen"), F.max("timestamp_tr").alias("last_seen")
        )
    )
    cards = scratch.save(
        pairs.groupBy("card_mask_hash")
        .agg(F.min("id_user").alias("first"), F.count(F.lit(1)).alias("users"))
        .where(F.col("users") <= most_users)
        .drop("users")
    )
    kept = scratch.save(salted_lookup(pairs, cards, "card_mask_hash", "inner"))
    rings = connected_components(spark, kept.select("id_user", "first")).select(
        F.col("node").alias("id_user"), F.col("component").alias("ring_id")
    )
    activity = kept.groupBy("id_user").agg(
        F.sum("attempts").alias("attempts"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")
    )
    # All users of a card are in one ring, so a card counts with its smallest user.
    owned = cards.groupBy(F.col("first").alias("id_user")).agg(F.count(F.lit(1)).alias("cards"))
    members = rings.join(activity, "id_user").join(owned, "id_user", "left").join(users.select("id_user", "is_fraud"), "id_user", "left")
    report = members.groupBy("ring_id").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("is_fraud") == 1).alias("fraud_users"),
        F.count_if(F.col("is_fraud") == 0).alias("good_users"),
        F.count_if(F.col("is_fraud").isNull()).alias("unknown_users"),
        F.coalesce(F.sum("cards"), F.lit(0)).alias("cards"),
        F.sum("attempts").alias("attempts"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    percent = F.try_divide(F.lit(100.0) * F.col("fraud_users"), F.col("fraud_users") + F.col("good_users"))
    return report.select(
        "ring_id", "users", "fraud_users", "good_users", "unknown_users", percent.alias("fraud_pct"), "cards", "attempts", "first_seen", "last_seen"
    )
