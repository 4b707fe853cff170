"""Reference SQL (DuckDB dialect) stating what the feature jobs return.

Each constant reads the raw tables as views named after them and is used by the test
suite to check the Spark jobs row for row.  They are written for clarity, not speed.
"""

_AMOUNT = "CASE WHEN isnan(amount) THEN NULL ELSE amount END"
# White-space characters (the Unicode White_Space property) for splitting a name.
_WS = r"\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"

USER_AGGREGATES_SQL = f"""
SELECT id_user,
       count(*) AS trans_count,
       coalesce(sum({_AMOUNT}), 0.0) AS total_amount,
       avg({_AMOUNT}) AS mean_amount,
       count(*) FILTER (WHERE status = 'fail') AS fail_count,
       count(*) FILTER (WHERE status = 'success') AS success_count,
       count(DISTINCT card_mask_hash) AS unique_cards,
       count(DISTINCT payment_country) AS unique_pay_countries,
       count(DISTINCT error_group) AS unique_error_groups,
       (count(*) FILTER (WHERE status = 'success'))::DOUBLE / greatest(count(*), 1) AS success_rate
FROM train_transactions
WHERE id_user IS NOT NULL
GROUP BY id_user
"""


def _first_touch(users: str, tx: str) -> str:
    return f"""
    t AS (SELECT * FROM {tx} WHERE id_user IS NOT NULL),
    bounds AS (SELECT id_user, min(timestamp_tr) AS first_t, max(timestamp_tr) AS last_t
               FROM t GROUP BY id_user),
    ranked AS (SELECT id_user, card_country, payment_country, card_type, transaction_type,
                      row_number() OVER (PARTITION BY id_user
                                         ORDER BY timestamp_tr ASC NULLS LAST, id_tr ASC) AS rn
               FROM t),
    fa AS (SELECT * FROM ranked WHERE rn = 1),
    ft AS (
      SELECT b.id_user,
             (epoch_us(b.first_t) - epoch_us(u.timestamp_reg))::DOUBLE / 6e7 AS mins_to_first_trans,
             (epoch_us(b.last_t) - epoch_us(b.first_t))::DOUBLE / 6e7 AS activity_duration_mins,
             CASE WHEN u.reg_country = fa.payment_country THEN 1 ELSE 0 END AS match_reg_pay,
             CASE WHEN u.reg_country = fa.card_country THEN 1 ELSE 0 END AS match_reg_card,
             CASE WHEN fa.payment_country = fa.card_country THEN 1 ELSE 0 END AS match_pay_card,
             fa.card_type, fa.transaction_type
      FROM bounds b JOIN fa USING (id_user) LEFT JOIN {users} u USING (id_user)
    )"""


USER_FIRST_TOUCH_SQL = f"""
WITH {_first_touch("train_users", "train_transactions")}
SELECT id_user, mins_to_first_trans, activity_duration_mins,
       match_reg_pay, match_reg_card, match_pay_card,
       CASE WHEN match_reg_pay + match_reg_card + match_pay_card = 0 THEN 1 ELSE 0 END AS total_geo_mismatch,
       card_type, transaction_type
FROM ft
"""


def _feature_table(split: str) -> str:
    users = f"{split}_users"
    tx = f"{split}_transactions"
    label = "u.is_fraud" if split == "train" else "NULL::INTEGER"
    return f"""
    (WITH {_first_touch(users, tx)},
    agg AS (
      SELECT id_user, count(*) AS trans_count,
             coalesce(sum({_AMOUNT}), 0.0) AS total_amount, avg({_AMOUNT}) AS mean_amount,
             count(*) FILTER (WHERE status = 'fail') AS fail_count,
             count(*) FILTER (WHERE status = 'success') AS success_count,
             count(DISTINCT card_mask_hash) AS unique_cards,
             count(DISTINCT payment_country) AS unique_pay_countries,
             count(DISTINCT error_group) AS unique_error_groups
      FROM t GROUP BY id_user)
    SELECT u.id_user, u.timestamp_reg, u.email, u.gender, u.reg_country, u.traffic_type,
           {label} AS is_fraud, '{split}' AS split,
           coalesce(a.trans_count, 0) AS trans_count,
           coalesce(a.total_amount, 0.0) AS total_amount,
           coalesce(a.mean_amount, 0.0) AS mean_amount,
           coalesce(a.fail_count, 0) AS fail_count,
           coalesce(a.success_count, 0) AS success_count,
           coalesce(a.unique_cards, 0) AS unique_cards,
           coalesce(a.unique_pay_countries, 0) AS unique_pay_countries,
           coalesce(a.unique_error_groups, 0) AS unique_error_groups,
           coalesce(a.success_count::DOUBLE / greatest(a.trans_count, 1), 0.0) AS success_rate,
           coalesce(f.mins_to_first_trans, 0.0) AS mins_to_first_trans,
           coalesce(f.activity_duration_mins, 0.0) AS activity_duration_mins,
           coalesce(f.match_reg_pay, 0) AS match_reg_pay,
           coalesce(f.match_reg_card, 0) AS match_reg_card,
           coalesce(f.match_pay_card, 0) AS match_pay_card,
           CASE WHEN f.id_user IS NOT NULL
                 AND f.match_reg_pay + f.match_reg_card + f.match_pay_card = 0 THEN 1 ELSE 0 END
             AS total_geo_mismatch,
           coalesce(f.card_type, 'unknown') AS card_type,
           coalesce(f.transaction_type, 'unknown') AS transaction_type
    FROM {users} u LEFT JOIN agg a USING (id_user) LEFT JOIN ft f USING (id_user))"""


TRAIN_FEATURE_TABLE_SQL = _feature_table("train")
TEST_FEATURE_TABLE_SQL = _feature_table("test")
USER_FEATURE_TABLES_SQL = f"SELECT * FROM {TRAIN_FEATURE_TABLE_SQL} UNION ALL SELECT * FROM {TEST_FEATURE_TABLE_SQL}"

FIRST_TRANSACTION_PER_USER_SQL = """
SELECT id_tr, id_user, timestamp_tr, amount, status, error_group, card_mask_hash, card_holder,
       card_country, payment_country, card_type, transaction_type
FROM (SELECT *, row_number() OVER (PARTITION BY id_user
                                   ORDER BY timestamp_tr ASC NULLS LAST, id_tr ASC) AS rn
      FROM train_transactions WHERE id_user IS NOT NULL)
WHERE rn = 1
"""


def _identity_geo(prefix: str = "") -> str:
    """Identity and geo features over columns already filled with 'UNKNOWN'."""
    return rf"""
    CASE WHEN reg_country = payment_country THEN 0 ELSE 1 END AS is_reg_pay_mismatch,
    CASE WHEN card_country = payment_country THEN 0 ELSE 1 END AS is_card_pay_mismatch,
    CASE WHEN reg_country = card_country THEN 0 ELSE 1 END AS is_reg_card_mismatch,
    (CASE WHEN reg_country = payment_country THEN 0 ELSE 1 END
     + CASE WHEN card_country = payment_country THEN 0 ELSE 1 END
     + CASE WHEN reg_country = card_country THEN 0 ELSE 1 END) AS geo_mismatch_score,
    CASE WHEN strpos(email, '@') = 0 THEN NULL ELSE split_part(email, '@', 2) END AS email_domain,
    length(regexp_replace(email, '[^\p{{Nd}}]', '', 'g'))::INTEGER AS email_digits_count,
    CASE WHEN card_holder <> 'UNKNOWN' AND email <> 'UNKNOWN'
          AND regexp_extract(card_holder, '[^{_WS}]+', 0) <> ''
          AND contains(lower(email), lower(regexp_extract(card_holder, '[^{_WS}]+', 0)))
         THEN 1 ELSE 0 END AS name_in_email,
    CASE WHEN upper(card_holder) IN ('UNKNOWN', 'VALUED CUSTOMER', 'CARDHOLDER', 'NO NAME')
         THEN 1 ELSE 0 END AS is_suspicious_cardholder"""


TXN_IDENTITY_GEO_FEATURES_SQL = f"""
WITH j AS (
  SELECT t.id_tr, t.id_user, t.card_country, t.payment_country, u.reg_country,
         coalesce(u.email, 'UNKNOWN') AS email,
         coalesce(t.card_holder, 'UNKNOWN') AS card_holder,
         coalesce(t.card_type, 'UNKNOWN') AS card_type
  FROM train_transactions t LEFT JOIN train_users u USING (id_user))
SELECT id_tr, id_user, {_identity_geo()},
       CASE WHEN lower(card_type) IN ('prepaid', 'virtual') THEN 1 ELSE 0 END AS is_prepaid_card
FROM j
"""


def _history(tx: str) -> str:
    return f"""
    h AS (
      SELECT *,
        CASE WHEN id_user IS NULL THEN -1.0
             ELSE coalesce((epoch_us(timestamp_tr) - epoch_us(lag(timestamp_tr) OVER w))::DOUBLE / 1e6, -1.0)
        END AS seconds_since_last_trans,
        CASE WHEN id_user IS NOT NULL THEN (row_number() OVER w)::INTEGER END AS user_trans_sequence,
        CASE WHEN id_user IS NOT NULL THEN (sum(f) OVER r - f)::BIGINT END AS cumulative_fails_before,
        CASE WHEN id_user IS NOT NULL THEN (max(c) OVER r - c)::INTEGER END AS has_cvv_error_history,
        CASE WHEN id_user IS NOT NULL THEN avg(amt) OVER (PARTITION BY id_user) END AS user_mean
      FROM (SELECT *, CASE WHEN lower(status) IN ('success', 'approved') THEN 0 ELSE 1 END AS f,
                      CASE WHEN contains(lower(error_group), 'cvv') THEN 1 ELSE 0 END AS c,
                      {_AMOUNT} AS amt
            FROM {tx})
      WINDOW w AS (PARTITION BY id_user ORDER BY timestamp_tr ASC NULLS LAST, id_tr ASC),
             r AS (PARTITION BY id_user ORDER BY timestamp_tr ASC NULLS LAST, id_tr ASC
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))"""


TXN_HISTORY_FEATURES_SQL = f"""
WITH {_history("train_transactions")}
SELECT id_tr, id_user, seconds_since_last_trans, user_trans_sequence,
       cumulative_fails_before, has_cvv_error_history
FROM h
"""

_TIME_AMOUNT = """
    (epoch_us(timestamp_tr) - epoch_us(timestamp_reg))::DOUBLE / 6e7 AS mins_since_reg,
    hour(timestamp_tr)::INTEGER AS trans_hour,
    (isodow(timestamp_tr) - 1)::INTEGER AS trans_day_of_week,
    CASE WHEN amt < 2.0 THEN 1 ELSE 0 END AS is_micro_payment,
    CASE WHEN fmod(amt, 1.0) = 0 THEN 1 ELSE 0 END AS is_round_amount,
    CASE WHEN user_mean + 0.001 <> 0 THEN amt / (user_mean + 0.001) END AS amount_vs_user_avg"""

TXN_TIME_AMOUNT_FEATURES_SQL = f"""
WITH {_history("train_transactions")}
SELECT h.id_tr, h.id_user, {_TIME_AMOUNT}
FROM h LEFT JOIN train_users u USING (id_user)
"""


def _attempt_table(split: str) -> str:
    users = f"{split}_users"
    tx = f"{split}_transactions"
    label = "u.is_fraud" if split == "train" else "NULL::INTEGER"
    return f"""
    (WITH {_history(tx)},
    cards AS (SELECT card_mask_hash, count(DISTINCT id_user) AS users_per_card
              FROM {tx} WHERE card_mask_hash IS NOT NULL GROUP BY card_mask_hash),
    j AS (
      SELECT h.id_tr, h.id_user, h.timestamp_tr, h.amt AS amount,
             coalesce(h.status, 'UNKNOWN') AS status,
             coalesce(h.error_group, 'UNKNOWN') AS error_group,
             h.card_mask_hash, coalesce(h.card_holder, 'UNKNOWN') AS card_holder,
             h.card_country, h.payment_country, coalesce(h.card_type, 'UNKNOWN') AS card_type,
             h.transaction_type, u.timestamp_reg, coalesce(u.email, 'UNKNOWN') AS email,
             u.gender, u.reg_country, u.traffic_type, {label} AS is_fraud,
             h.amt, h.user_mean, c.users_per_card, h.seconds_since_last_trans,
             h.user_trans_sequence, h.cumulative_fails_before, h.has_cvv_error_history
      FROM h LEFT JOIN {users} u USING (id_user) LEFT JOIN cards c USING (card_mask_hash))
    SELECT '{split}' AS split, id_tr, id_user, timestamp_tr, amount, status, error_group,
           card_mask_hash, card_holder, card_country, payment_country, card_type,
           transaction_type, timestamp_reg, email, gender, reg_country, traffic_type, is_fraud,
           {_identity_geo()},
           users_per_card,
           CASE WHEN lower(card_type) IN ('prepaid', 'virtual') THEN 1 ELSE 0 END AS is_prepaid_card,
           (epoch_us(timestamp_tr) - epoch_us(timestamp_reg))::DOUBLE / 6e7 AS mins_since_reg,
           seconds_since_last_trans,
           hour(timestamp_tr)::INTEGER AS trans_hour,
           (isodow(timestamp_tr) - 1)::INTEGER AS trans_day_of_week,
           CASE WHEN amt < 2.0 THEN 1 ELSE 0 END AS is_micro_payment,
           CASE WHEN fmod(amt, 1.0) = 0 THEN 1 ELSE 0 END AS is_round_amount,
           CASE WHEN user_mean + 0.001 <> 0 THEN amt / (user_mean + 0.001) END AS amount_vs_user_avg,
           user_trans_sequence, cumulative_fails_before, has_cvv_error_history
    FROM j)"""


TRANSACTION_FEATURE_TABLE_SQL = (
    f"SELECT * FROM {_attempt_table('train')} UNION ALL SELECT * FROM {_attempt_table('test')}"
)


def _risk_profile(split: str) -> str:
    return f"""(
SELECT '{split}' AS split, u.id_user, count(a.id_tr) AS attempts,
       count(a.id_tr) FILTER (WHERE coalesce(lower(a.status), '') NOT IN ('success', 'approved')) AS failed_attempts,
       coalesce(avg(geo_mismatch_score), 0) AS geo_mismatch_mean, coalesce(avg(name_in_email), 0) AS name_in_email_share,
       coalesce(avg(is_suspicious_cardholder), 0) AS suspicious_holder_share, coalesce(avg(is_prepaid_card), 0) AS prepaid_share,
       coalesce(avg(is_micro_payment), 0) AS micro_share, coalesce(avg(is_round_amount), 0) AS round_share,
       coalesce(max(users_per_card), 0) AS users_per_card_max, coalesce(max(amount_vs_user_avg), 0) AS amount_vs_user_avg_max,
       coalesce(max(has_cvv_error_history), 0) AS cvv_history,
       coalesce(min(seconds_since_last_trans) FILTER (WHERE seconds_since_last_trans <> -1), -1) AS min_gap_seconds
FROM {split}_users u LEFT JOIN {_attempt_table(split)} a ON a.id_user = u.id_user
GROUP BY u.id_user)"""


USER_ATTEMPT_RISK_PROFILE_SQL = f"SELECT * FROM {_risk_profile('train')} UNION ALL SELECT * FROM {_risk_profile('test')}"

#: The exported columns; an empty text cannot be told from a missing one in CSV.
_EXPORTED_TEXT = (
    "status error_group card_mask_hash card_holder card_country payment_country card_type transaction_type "
    "email gender reg_country traffic_type email_domain"
).split()
ATTEMPT_FEATURES_CSV_EXPORT_SQL = f"""
    SELECT split, row_number() OVER (
        PARTITION BY split
        ORDER BY id_user NULLS LAST, timestamp_tr NULLS LAST, id_tr NULLS LAST, user_trans_sequence NULLS LAST
    ) AS row_no, * EXCLUDE (split) REPLACE ({", ".join(f"nullif({c}, '') AS {c}" for c in _EXPORTED_TEXT)})
    FROM ({TRANSACTION_FEATURE_TABLE_SQL})"""
