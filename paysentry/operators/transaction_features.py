"""Per-attempt risk features.

The history features (gap since the previous attempt, position, earlier failures and
earlier CVV errors) are running values over each user's attempts in time order.  A
plain ``Window.partitionBy("id_user")`` would send all attempts of one user to one
task, and an automated check account can own a large share of all attempts.  Instead
the history is computed as a two-level scan:

1. Each user's attempts are cut into chunks by a time bucket (``bucket_seconds``;
   attempts without a time go to trailing chunks cut by attempt id).  Running values
   are computed inside each (user, chunk) with an ordinary window.
2. Per-chunk totals (a small table: at most one row per user and bucket) are turned
   into exclusive prefix sums per user with a second window, then joined back on the
   chunk key and added.

Only the busiest users are cut by time; all attempts of any other user are one chunk, which
keeps the table of chunks small.

Both shuffles are keyed by (user, chunk), so a heavy user is spread over as many tasks
as it has chunks.  User-level values (the user's mean amount and the user's own
columns) ride along on the chunk table, so no row-level join on ``id_user`` alone is
needed either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysentry.functions.columns import (
    AVERAGE_SMOOTHING,
    MICRO_PAYMENT_LIMIT,
    UNKNOWN_TEXT,
    country_mismatch,
    email_domain,
    flag,
    is_cvv_error,
    is_failed_attempt,
    is_prepaid_card,
    is_suspicious_holder,
    micros_between,
    minutes_between,
    name_in_email,
    nan_to_null,
    seconds_between,
    unicode_digit_count,
)
from paysentry.operators.skew import hot_keys, salted_lookup
from paysentry.sources.tables import TRANSACTION_COLUMNS

HISTORY_COLUMNS = [
    "seconds_since_last_trans",
    "user_trans_sequence",
    "cumulative_fails_before",
    "has_cvv_error_history",
]
IDENTITY_GEO_COLUMNS = [
    "is_reg_pay_mismatch",
    "is_card_pay_mismatch",
    "is_reg_card_mismatch",
    "geo_mismatch_score",
    "email_domain",
    "email_digits_count",
    "name_in_email",
    "is_suspicious_cardholder",
]
TIME_AMOUNT_COLUMNS = [
    "mins_since_reg",
    "trans_hour",
    "trans_day_of_week",
    "is_micro_payment",
    "is_round_amount",
    "amount_vs_user_avg",
]
USER_ATTRIBUTE_COLUMNS = ["timestamp_reg", "email", "gender", "reg_country", "traffic_type", "is_fraud"]
FILLED_TEXT_COLUMNS = ["card_holder", "email", "card_type", "status", "error_group"]
FEATURE_TABLE_COLUMNS = (
    ["split"]
    + TRANSACTION_COLUMNS
    + USER_ATTRIBUTE_COLUMNS
    + IDENTITY_GEO_COLUMNS[:8]
    + ["users_per_card", "is_prepaid_card"]
    + ["mins_since_reg", "seconds_since_last_trans", "trans_hour", "trans_day_of_week"]
    + ["is_micro_payment", "is_round_amount", "amount_vs_user_avg"]
    + ["user_trans_sequence", "cumulative_fails_before", "has_cvv_error_history"]
)



def _epoch():
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")

CHUNK_KEYS = ["id_user", "_c_untimed", "_c_bucket"]
# Attempts without a time are chunked by ranges of this many attempt ids.
_UNTIMED_ID_RANGE = 1 << 20


def with_chunks(transactions: DataFrame, bucket_seconds: int) -> DataFrame:
    """Attempts with the keys of their chunk and the values that the history counts."""
    ts = F.col("timestamp_tr")
    bucket_micros = float(bucket_seconds) * 1e6
    return transactions.withColumns(
        {
            "_fail": is_failed_attempt("status"),
            "_cvv": is_cvv_error("error_group"),
            "_amt": nan_to_null("amount"),
            "_c_untimed": ts.isNull(),
            "_c_bucket": F.when(
                ts.isNotNull(), F.floor(micros_between(_epoch(), ts) / F.lit(bucket_micros))
            ).otherwise(F.coalesce(F.floor(F.col("id_tr") / F.lit(float(_UNTIMED_ID_RANGE))), F.lit(-1))),
        }
    )


def history_in_chunks(keyed: DataFrame) -> DataFrame:
    """Chunked attempts with their running values since the start of their chunk."""
    order = [F.col("timestamp_tr").asc_nulls_last(), F.col("id_tr").asc()]
    in_chunk = Window.partitionBy(*CHUNK_KEYS).orderBy(*order)
    running = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return keyed.select(
        "*",
        F.row_number().over(in_chunk).alias("_l_seq"),
        (F.sum("_fail").over(running) - F.col("_fail")).alias("_l_fails"),
        (F.sum("_cvv").over(running) - F.col("_cvv")).alias("_l_cvv"),
        F.lag("timestamp_tr").over(in_chunk).alias("_l_prev"),
    )


def chunk_totals(keyed: DataFrame) -> DataFrame:
    """What each chunk adds to the history of the chunks after it."""
    return keyed.groupBy(*CHUNK_KEYS).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("_fail").alias("_f"),
        F.sum("_cvv").alias("_c"),
        F.max("timestamp_tr").alias("_last"),
        F.sum("_amt").alias("_sa"),
        F.count("_amt").alias("_ca"),
    )


def history_before_chunks(totals: DataFrame) -> DataFrame:
    """Per chunk, the user's history up to its start, and the user's mean amount."""
    by_chunk = Window.partitionBy("id_user").orderBy("_c_untimed", "_c_bucket")
    before = by_chunk.rowsBetween(Window.unboundedPreceding, -1)
    whole_user = Window.partitionBy("id_user")
    return totals.select(
        *CHUNK_KEYS,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_o_seq"),
        F.coalesce(F.sum("_f").over(before), F.lit(0)).alias("_o_fails"),
        F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_o_cvv"),
        F.lag("_last").over(by_chunk).alias("_o_prev"),
        F.try_divide(F.sum("_sa").over(whole_user), F.sum("_ca").over(whole_user)).alias(
            "user_mean_amount"
        ),
    )


def history_columns() -> list[Column]:
    """The four ``HISTORY_COLUMNS`` of attempts that carry both parts of their history."""
    prev = F.when(F.col("_l_seq") == 1, F.col("_o_prev")).otherwise(F.col("_l_prev"))
    cvv_before = F.col("_o_cvv") + F.col("_l_cvv")
    return [
        F.coalesce(seconds_between(prev, F.col("timestamp_tr")), F.lit(-1.0)).alias(
            "seconds_since_last_trans"
        ),
        (F.col("_o_seq") + F.col("_l_seq")).cast("int").alias("user_trans_sequence"),
        (F.col("_o_fails") + F.col("_l_fails")).cast("bigint").alias("cumulative_fails_before"),
        ((F.lit(1) - F.col("_cvv")) * flag(cvv_before > F.lit(0))).cast("int").alias(
            "has_cvv_error_history"
        ),
    ]


def no_history_columns() -> list[Column]:
    """The ``HISTORY_COLUMNS`` of attempts without a user."""
    return [
        F.lit(-1.0).alias("seconds_since_last_trans"),
        F.lit(None).cast("int").alias("user_trans_sequence"),
        F.lit(None).cast("bigint").alias("cumulative_fails_before"),
        F.lit(None).cast("int").alias("has_cvv_error_history"),
    ]


def attempt_history(
    transactions: DataFrame,
    users: DataFrame | None = None,
    bucket_seconds: int = 60,
    cards: DataFrame | None = None,
) -> DataFrame:
    """Attempts with the four history features and the user's mean amount.

    Ordering within a user: time ascending with missing times last, then ``id_tr``.
    Rows without a user get -1 for the gap and null for the other history values.
    When ``users`` is given, its attribute columns are attached (null for unknown users), and
    with ``cards``, its value for the attempt's card.  Cards come first, while rows are narrow.

    Output: the input columns, that of ``cards``, the four ``HISTORY_COLUMNS``, ``user_mean_amount`` and,
    with ``users``, the ``USER_ATTRIBUTE_COLUMNS``.
    """
    # At most a few hundred ids.  Both uses of the chunks must see the same ones.
    busy = [r["id_user"] for r in hot_keys(transactions, "id_user").collect()]

    def in_chunks(df: DataFrame) -> DataFrame:
        cut = F.col("id_user").isin(busy)
        chunked = with_chunks(df, bucket_seconds)
        return chunked.withColumns(
            {"_c_untimed": F.col("_c_untimed") & cut, "_c_bucket": F.when(cut, F.col("_c_bucket")).otherwise(F.lit(0))}
        )

    before = history_before_chunks(chunk_totals(in_chunks(transactions.where(F.col("id_user").isNotNull()))))
    rows = transactions if cards is None else salted_lookup(transactions, cards, "card_mask_hash", "left")
    src_cols = rows.columns
    data = in_chunks(rows)
    keyed = data.where(F.col("id_user").isNotNull())
    user_cols: list[str] = []
    if users is not None:
        user_cols = USER_ATTRIBUTE_COLUMNS
        before = before.join(users.select("id_user", *user_cols), "id_user", "left")
    with_user = history_in_chunks(keyed).join(before, CHUNK_KEYS, "left").select(
        *src_cols, *history_columns(), "user_mean_amount", *user_cols
    )
    no_user = data.where(F.col("id_user").isNull()).select(
        *src_cols,
        *no_history_columns(),
        F.lit(None).cast("double").alias("user_mean_amount"),
        *[F.lit(None).cast(users.schema[c].dataType).alias(c) for c in user_cols],
    )
    return with_user.unionByName(no_user)


def users_per_card(transactions: DataFrame) -> DataFrame:
    """Distinct non-null users per non-null card token (a shuffle on (card, user))."""
    return (
        transactions.where(F.col("card_mask_hash").isNotNull())
        .groupBy("card_mask_hash")
        .agg(F.count_distinct("id_user").alias("users_per_card"))
    )


def fill_unknown_text(df: DataFrame, columns: list[str] = FILLED_TEXT_COLUMNS) -> DataFrame:
    present = [c for c in columns if c in df.columns]
    return df.fillna(UNKNOWN_TEXT, subset=present)


def identity_geo_columns() -> list:
    """Geo mismatch flags and identity signals; expects filled text columns."""
    rp = country_mismatch("reg_country", "payment_country")
    cp = country_mismatch("card_country", "payment_country")
    rc = country_mismatch("reg_country", "card_country")
    return [
        rp.alias("is_reg_pay_mismatch"),
        cp.alias("is_card_pay_mismatch"),
        rc.alias("is_reg_card_mismatch"),
        (rp + cp + rc).alias("geo_mismatch_score"),
        email_domain("email").alias("email_domain"),
        unicode_digit_count("email").alias("email_digits_count"),
        name_in_email("card_holder", "email").alias("name_in_email"),
        is_suspicious_holder("card_holder").alias("is_suspicious_cardholder"),
    ]


def time_amount_columns(user_mean: str = "user_mean_amount") -> list:
    """Time-of-attempt and amount-shape features; expects ``amount`` with NaN as null."""
    ts = F.col("timestamp_tr")
    amt = F.col("amount")
    return [
        minutes_between("timestamp_reg", "timestamp_tr").alias("mins_since_reg"),
        F.hour(ts).alias("trans_hour"),
        F.weekday(ts).alias("trans_day_of_week"),
        flag(amt < F.lit(MICRO_PAYMENT_LIMIT)).alias("is_micro_payment"),
        flag((amt % F.lit(1.0)) == F.lit(0.0)).alias("is_round_amount"),
        F.when(
            F.col("id_user").isNotNull(),
            F.try_divide(amt, F.col(user_mean) + F.lit(AVERAGE_SMOOTHING)),
        ).alias("amount_vs_user_avg"),
    ]


def join_users(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Each attempt with its user's attribute columns (null when the user is unknown)."""
    return salted_lookup(transactions, users.select("id_user", *USER_ATTRIBUTE_COLUMNS), "id_user", "left")


def txn_identity_geo_features(users: DataFrame, transactions: DataFrame) -> DataFrame:
    df = fill_unknown_text(join_users(transactions, users), ["email", "card_holder", "card_type"])
    return df.select(
        "id_tr", "id_user", *identity_geo_columns(), is_prepaid_card("card_type").alias("is_prepaid_card")
    )


def txn_time_amount_features(users: DataFrame, transactions: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    hist = attempt_history(
        transactions.select("id_tr", "id_user", "timestamp_tr", "amount", "status", "error_group"),
        users.select("id_user", *USER_ATTRIBUTE_COLUMNS),
        bucket_seconds,
    ).withColumn("amount", nan_to_null("amount"))
    return hist.select("id_tr", "id_user", *time_amount_columns())


def txn_history_features(transactions: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    hist = attempt_history(
        transactions.select("id_tr", "id_user", "timestamp_tr", "status", "error_group", "amount"),
        None,
        bucket_seconds,
    )
    return hist.select("id_tr", "id_user", *HISTORY_COLUMNS)


def transaction_feature_table(
    users: DataFrame, transactions: DataFrame, split: str, bucket_seconds: int = 60
) -> DataFrame:
    """Every attempt of one split with its user's columns and the twenty features."""
    df = attempt_history(transactions, users, bucket_seconds, users_per_card(transactions))
    df = df.withColumn("amount", nan_to_null("amount"))
    df = fill_unknown_text(df)
    df = df.select(
        "*",
        *identity_geo_columns(),
        is_prepaid_card("card_type").alias("is_prepaid_card"),
        *time_amount_columns(),
        F.lit(split).alias("split"),
    )
    return df.select(*FEATURE_TABLE_COLUMNS)


def sort_user_time(attempts: DataFrame) -> DataFrame:
    """Attempts by user, time, attempt and place in the user's history, nulls last.

    The rows are split into ranges of all four columns, so one user's attempts may fill any
    number of tasks and files.  Only for ordered output such as an export; the feature jobs never
    need a global sort.
    """
    keys = ("id_user", "timestamp_tr", "id_tr", "user_trans_sequence")
    return attempts.orderBy(*(F.col(key).asc_nulls_last() for key in keys))


def user_risk_profile(users: DataFrame, attempts: DataFrame, split: str) -> DataFrame:
    """One row per user of a split from the rows of :func:`transaction_feature_table`: shares of
    risky attempts, the largest card sharing and amount, and the shortest gap (-1 without one)."""
    gap = F.col("seconds_since_last_trans")
    shares = {
        "geo_mismatch_mean": "geo_mismatch_score",
        "name_in_email_share": "name_in_email",
        "suspicious_holder_share": "is_suspicious_cardholder",
        "prepaid_share": "is_prepaid_card",
        "micro_share": "is_micro_payment",
        "round_share": "is_round_amount",
    }
    profile = attempts.groupBy("id_user").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.sum(is_failed_attempt("status")).alias("failed_attempts"),
        *[F.avg(column).alias(name) for name, column in shares.items()],
        F.max("users_per_card").alias("users_per_card_max"),
        F.max("amount_vs_user_avg").alias("amount_vs_user_avg_max"),
        F.max("has_cvv_error_history").alias("cvv_history"),
        F.min(F.when(gap != -1, gap)).alias("min_gap_seconds"),
    )
    joined = users.select(F.lit(split).alias("split"), "id_user").join(profile, "id_user", "left")
    return joined.fillna({"min_gap_seconds": -1.0}).fillna(0).select("split", *profile.columns)
