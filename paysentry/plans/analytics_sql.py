"""Reference SQL (DuckDB dialect) for the card, profiling and evaluation jobs."""

from paysentry.plans.features_sql import TEST_FEATURE_TABLE_SQL, TRAIN_FEATURE_TABLE_SQL

_AMOUNT = "CASE WHEN isnan(amount) THEN NULL ELSE amount END"

CARD_USER_COUNTS_SQL = """
SELECT card_mask_hash, count(DISTINCT id_user) AS users, count(*) AS attempts,
       min(timestamp_tr) AS first_seen, max(timestamp_tr) AS last_seen
FROM train_transactions WHERE card_mask_hash IS NOT NULL GROUP BY card_mask_hash
"""

TOP_SHARED_CARDS_SQL = f"""
SELECT (row_number() OVER (ORDER BY users DESC, attempts DESC, card_mask_hash ASC))::INTEGER AS rank,
       card_mask_hash, users, attempts
FROM ({CARD_USER_COUNTS_SQL})
ORDER BY users DESC, attempts DESC, card_mask_hash ASC LIMIT 20
"""

CARD_FRAUD_EXPOSURE_SQL = """
WITH pairs AS (SELECT DISTINCT card_mask_hash, id_user FROM train_transactions
               WHERE card_mask_hash IS NOT NULL),
c AS (
  SELECT p.card_mask_hash,
         count(*) FILTER (WHERE p.id_user IS NOT NULL AND u.is_fraud = 1) AS fraud_users,
         count(*) FILTER (WHERE p.id_user IS NOT NULL AND u.is_fraud = 0) AS good_users,
         count(*) FILTER (WHERE p.id_user IS NOT NULL AND u.id_user IS NULL) AS unknown_users
  FROM pairs p LEFT JOIN train_users u USING (id_user) GROUP BY p.card_mask_hash)
SELECT *, CASE WHEN fraud_users + good_users > 0
               THEN fraud_users::DOUBLE / (fraud_users + good_users) END AS fraud_share
FROM c
"""

CLASS_DISTRIBUTION_SQL = """
SELECT is_fraud, count(*) AS n, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM train_users GROUP BY is_fraud
"""

CLASS_WEIGHTS_SQL = """
WITH c AS (SELECT is_fraud, count(*) AS n FROM train_users GROUP BY is_fraud)
SELECT is_fraud, n, (sum(n) OVER ())::DOUBLE / (2.0 * n) AS balanced_weight,
       CASE WHEN sum(n) FILTER (WHERE is_fraud = 1) OVER () > 0
            THEN (sum(n) FILTER (WHERE is_fraud = 0) OVER ())::DOUBLE
                 / (sum(n) FILTER (WHERE is_fraud = 1) OVER ()) END AS scale_pos_weight
FROM c
"""

TABLE_PROFILE_SQL = f"""
WITH t AS (SELECT * FROM {TRAIN_FEATURE_TABLE_SQL}),
cols AS (SELECT * FROM (VALUES
  ('id_user', 'bigint'), ('timestamp_reg', 'timestamp_ntz'), ('email', 'string'),
  ('gender', 'string'), ('reg_country', 'string'), ('traffic_type', 'string'),
  ('is_fraud', 'int'), ('split', 'string'), ('trans_count', 'bigint'),
  ('total_amount', 'double'), ('mean_amount', 'double'), ('fail_count', 'bigint'),
  ('success_count', 'bigint'), ('unique_cards', 'bigint'), ('unique_pay_countries', 'bigint'),
  ('unique_error_groups', 'bigint'), ('success_rate', 'double'), ('mins_to_first_trans', 'double'),
  ('activity_duration_mins', 'double'), ('match_reg_pay', 'int'), ('match_reg_card', 'int'),
  ('match_pay_card', 'int'), ('total_geo_mismatch', 'int'), ('card_type', 'string'),
  ('transaction_type', 'string')) v(column_name, column_type)),
nn AS (UNPIVOT (SELECT count(id_user) AS id_user, count(timestamp_reg) AS timestamp_reg,
          count(email) AS email, count(gender) AS gender, count(reg_country) AS reg_country,
          count(traffic_type) AS traffic_type, count(is_fraud) AS is_fraud, count(split) AS split,
          count(trans_count) AS trans_count, count(total_amount) AS total_amount,
          count(mean_amount) AS mean_amount, count(fail_count) AS fail_count,
          count(success_count) AS success_count, count(unique_cards) AS unique_cards,
          count(unique_pay_countries) AS unique_pay_countries,
          count(unique_error_groups) AS unique_error_groups, count(success_rate) AS success_rate,
          count(mins_to_first_trans) AS mins_to_first_trans,
          count(activity_duration_mins) AS activity_duration_mins,
          count(match_reg_pay) AS match_reg_pay, count(match_reg_card) AS match_reg_card,
          count(match_pay_card) AS match_pay_card, count(total_geo_mismatch) AS total_geo_mismatch,
          count(card_type) AS card_type, count(transaction_type) AS transaction_type FROM t)
      ON COLUMNS(*) INTO NAME column_name VALUE non_null)
SELECT c.column_name, c.column_type, nn.non_null, (SELECT count(*) FROM t) AS n_rows,
       25 AS n_columns
FROM cols c JOIN nn USING (column_name)
"""


def _box(approx: bool = False) -> str:
    return f"""
WITH t AS (SELECT * FROM {TRAIN_FEATURE_TABLE_SQL}),
long AS (
  SELECT 'log1p_total_amount' AS feature, is_fraud, CASE WHEN total_amount > -1 THEN ln(1 + total_amount) END AS v FROM t
  UNION ALL SELECT 'log1p_mins_to_first_trans', is_fraud, CASE WHEN mins_to_first_trans > -1 THEN ln(1 + mins_to_first_trans) END FROM t
  UNION ALL SELECT 'log1p_activity_duration_mins', is_fraud, CASE WHEN activity_duration_mins > -1 THEN ln(1 + activity_duration_mins) END FROM t
  UNION ALL SELECT 'fail_count', is_fraud, fail_count::DOUBLE FROM t
  UNION ALL SELECT 'unique_cards', is_fraud, unique_cards::DOUBLE FROM t),
q AS (SELECT feature, is_fraud, count(v) AS n,
             quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
      FROM long WHERE v IS NOT NULL GROUP BY feature, is_fraud)
SELECT q.feature, q.is_fraud, q.n, q.q1, q.median, q.q3,
       min(l.v) FILTER (WHERE l.v BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1)) AS low,
       max(l.v) FILTER (WHERE l.v BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1)) AS high,
       count(*) FILTER (WHERE NOT (l.v BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1))) AS n_outliers
FROM q JOIN long l ON l.feature = q.feature AND l.is_fraud = q.is_fraud AND l.v IS NOT NULL
GROUP BY q.feature, q.is_fraud, q.n, q.q1, q.median, q.q3
"""


BOX_STATS_BY_CLASS_SQL = _box()

FRAUD_RATE_BY_CATEGORY_SQL = f"""
WITH t AS (SELECT * FROM {TRAIN_FEATURE_TABLE_SQL}),
long AS (
  SELECT 'card_type' AS feature, card_type AS category_value, is_fraud FROM t
  UNION ALL SELECT 'transaction_type', transaction_type, is_fraud FROM t
  UNION ALL SELECT 'match_reg_pay', match_reg_pay::VARCHAR, is_fraud FROM t
  UNION ALL SELECT 'total_geo_mismatch', total_geo_mismatch::VARCHAR, is_fraud FROM t),
r AS (SELECT feature, category_value, count(*) AS n, 100.0 * avg(is_fraud) AS fraud_pct
      FROM long WHERE category_value IS NOT NULL GROUP BY feature, category_value)
SELECT feature, category_value, n, fraud_pct,
       (row_number() OVER (PARTITION BY feature ORDER BY fraud_pct DESC, category_value ASC))::INTEGER AS rank
FROM r
"""

_CORR_COLUMNS = [
    "is_fraud", "trans_count", "total_amount", "mean_amount", "fail_count", "success_count",
    "unique_cards", "unique_pay_countries", "unique_error_groups", "success_rate",
    "mins_to_first_trans", "activity_duration_mins", "match_reg_pay", "match_reg_card",
    "match_pay_card", "total_geo_mismatch",
]


def _corr_pairs() -> str:
    parts = []
    for a in _CORR_COLUMNS:
        for b in _CORR_COLUMNS:
            parts.append(
                f"SELECT '{a}' AS col_a, '{b}' AS col_b, "
                f"CASE WHEN regr_count({b}, {a}) >= 2 AND regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 "
                f"THEN {'1.0' if a == b else f'regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a}))'} END AS corr FROM t"
            )
    return "\n UNION ALL ".join(parts)


CORRELATION_MATRIX_SQL = f"WITH t AS (SELECT * FROM {TRAIN_FEATURE_TABLE_SQL})\n{_corr_pairs()}"

TOP_LABEL_CORRELATIONS_SQL = f"""
SELECT (row_number() OVER (ORDER BY corr DESC NULLS LAST, col_b ASC))::INTEGER AS rank,
       col_b AS feature, corr
FROM ({CORRELATION_MATRIX_SQL}) WHERE col_a = 'is_fraud' AND col_b <> 'is_fraud'
ORDER BY corr DESC NULLS LAST, col_b ASC LIMIT 10
"""

PREVIEW_ROWS_SQL = f"SELECT * FROM {TRAIN_FEATURE_TABLE_SQL} ORDER BY id_user LIMIT 5"

FRAUD_RATE_BY_EMAIL_DOMAIN_SQL = r"""
WITH d AS (SELECT is_fraud,
                  CASE WHEN strpos(email, '@') = 0 THEN NULL
                       ELSE nullif(lower(regexp_replace(split_part(email, '@', 2), '^\s+|\s+$', '', 'g')), '') END
                    AS email_domain
           FROM train_users)
SELECT email_domain, count(*) AS users, count(*) FILTER (WHERE is_fraud = 1) AS fraud_users,
       100.0 * (count(*) FILTER (WHERE is_fraud = 1)) / count(*) AS fraud_pct
FROM d GROUP BY email_domain
"""

FRAUD_RATE_BY_HOUR_SQL = """
SELECT hour(t.timestamp_tr)::INTEGER AS tx_hour, count(*) AS attempts,
       count(*) FILTER (WHERE u.is_fraud = 1) AS fraud_attempts,
       100.0 * (count(*) FILTER (WHERE u.is_fraud = 1)) / count(*) AS fraud_pct,
       100.0 * (count(*) FILTER (WHERE t.status = 'fail')) / count(*) AS fail_pct
FROM train_transactions t JOIN train_users u USING (id_user)
WHERE t.timestamp_tr IS NOT NULL GROUP BY 1
"""

DECLINE_REASON_PROFILE_SQL = r"""
WITH a AS (SELECT lower(regexp_replace(error_group, '^\s+|\s+$', '', 'g')) AS reason, t.id_user, u.is_fraud
           FROM train_transactions t LEFT JOIN train_users u USING (id_user)
           WHERE error_group IS NOT NULL)
SELECT reason, count(*) AS attempts, count(DISTINCT id_user) AS users,
       count(DISTINCT id_user) FILTER (WHERE is_fraud = 1) AS fraud_users,
       CASE WHEN contains(reason, 'cvv') THEN 1 ELSE 0 END AS is_cvv
FROM a GROUP BY reason
"""

GEO_MISMATCH_PROFILE_SQL = """
WITH a AS (SELECT u.is_fraud,
                  (CASE WHEN u.reg_country = t.payment_country THEN 0 ELSE 1 END
                   + CASE WHEN t.card_country = t.payment_country THEN 0 ELSE 1 END
                   + CASE WHEN u.reg_country = t.card_country THEN 0 ELSE 1 END) AS geo_mismatch_score
           FROM train_transactions t JOIN train_users u USING (id_user))
SELECT geo_mismatch_score::INTEGER AS geo_mismatch_score, count(*) AS attempts,
       count(*) FILTER (WHERE is_fraud = 1) AS fraud_attempts,
       100.0 * (count(*) FILTER (WHERE is_fraud = 1)) / count(*) AS fraud_pct
FROM a GROUP BY 1
"""

AMOUNT_PATTERN_RATES_SQL = f"""
WITH a AS (SELECT u.is_fraud, {_AMOUNT} AS amt
           FROM train_transactions t JOIN train_users u USING (id_user))
SELECT is_fraud, count(*) AS attempts,
       100.0 * (count(*) FILTER (WHERE amt < 2.0)) / count(*) AS micro_pct,
       100.0 * (count(*) FILTER (WHERE fmod(amt, 1.0) = 0)) / count(*) AS round_pct,
       100.0 * (count(*) FILTER (WHERE amt IS NULL)) / count(*) AS null_pct
FROM a GROUP BY is_fraud
"""

DAILY_ACTIVITY_SUMMARY_SQL = f"""
SELECT split, tx_date, count(*) AS attempts, count(*) FILTER (WHERE status = 'fail') AS fails,
       count(DISTINCT id_user) AS users, coalesce(sum(amt), 0.0) AS amount_sum
FROM (SELECT 'train' AS split, timestamp_tr::DATE AS tx_date, status, id_user, {_AMOUNT} AS amt
      FROM train_transactions WHERE timestamp_tr IS NOT NULL
      UNION ALL
      SELECT 'test', timestamp_tr::DATE, status, id_user, {_AMOUNT}
      FROM test_transactions WHERE timestamp_tr IS NOT NULL)
GROUP BY split, tx_date
"""

TRAIN_TEST_CATEGORY_DRIFT_SQL = f"""
WITH b AS (SELECT 'train' AS split, gender, reg_country, traffic_type, card_type, transaction_type
           FROM {TRAIN_FEATURE_TABLE_SQL}
           UNION ALL
           SELECT 'test', gender, reg_country, traffic_type, card_type, transaction_type
           FROM {TEST_FEATURE_TABLE_SQL}),
long AS (SELECT split, 'gender' AS feature, gender AS category_value FROM b
         UNION ALL SELECT split, 'reg_country', reg_country FROM b
         UNION ALL SELECT split, 'traffic_type', traffic_type FROM b
         UNION ALL SELECT split, 'card_type', card_type FROM b
         UNION ALL SELECT split, 'transaction_type', transaction_type FROM b),
c AS (SELECT feature, category_value, count(*) FILTER (WHERE split = 'train') AS train_n,
             count(*) FILTER (WHERE split = 'test') AS test_n
      FROM long GROUP BY feature, category_value)
SELECT feature, category_value, train_n, test_n,
       100.0 * train_n / sum(train_n) OVER (PARTITION BY feature) AS train_pct,
       100.0 * test_n / sum(test_n) OVER (PARTITION BY feature) AS test_pct,
       CASE WHEN category_value IS NOT NULL AND train_n = 0 THEN 1 ELSE 0 END AS unseen_in_train
FROM c
"""


def _integrity(split: str) -> str:
    u = f"{split}_users"
    t = f"{split}_transactions"
    return f"""
SELECT '{split}' AS split, 'duplicate_user_id' AS check_name,
       coalesce((SELECT sum(k) FROM (SELECT count(*) AS k FROM {u} GROUP BY id_user) WHERE k > 1), 0)::BIGINT AS n_rows
UNION ALL SELECT '{split}', 'null_user', (SELECT count(*) FROM {t} WHERE id_user IS NULL)
UNION ALL SELECT '{split}', 'unknown_user',
       (SELECT count(*) FROM {t} WHERE id_user IS NOT NULL AND id_user NOT IN (SELECT id_user FROM {u}))
UNION ALL SELECT '{split}', 'null_time', (SELECT count(*) FROM {t} WHERE timestamp_tr IS NULL)
UNION ALL SELECT '{split}', 'repeated_row',
       (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t}))
UNION ALL SELECT '{split}', 'before_registration',
       (SELECT count(*) FROM {t} x JOIN (SELECT DISTINCT ON (id_user) id_user, timestamp_reg FROM {u}) y
        USING (id_user) WHERE x.timestamp_tr < y.timestamp_reg)"""


USER_KEY_INTEGRITY_SQL = _integrity("train") + "\nUNION ALL" + _integrity("test")

_SCORED = f"""scored AS (SELECT id_user, is_fraud,
        ((fail_count + unique_cards)::DOUBLE / (fail_count + unique_cards + 10.0)) AS score
      FROM {TRAIN_FEATURE_TABLE_SQL})"""

ROC_AUC_SQL = f"""
WITH {_SCORED},
pairs AS (SELECT p.score AS ps, n.score AS ns FROM scored p, scored n WHERE p.is_fraud = 1 AND n.is_fraud = 0)
SELECT CASE WHEN (SELECT count(*) FROM scored WHERE is_fraud = 1) > 0
             AND (SELECT count(*) FROM scored WHERE is_fraud = 0) > 0
            THEN (SELECT sum(CASE WHEN ps > ns THEN 1.0 WHEN ps = ns THEN 0.5 ELSE 0 END) FROM pairs)
                 / ((SELECT count(*) FROM scored WHERE is_fraud = 1) * (SELECT count(*) FROM scored WHERE is_fraud = 0))
       END AS auc,
       (SELECT count(*) FROM scored WHERE is_fraud = 1) AS n_pos,
       (SELECT count(*) FROM scored WHERE is_fraud = 0) AS n_neg
"""

THRESHOLD_SWEEP_SQL = f"""
WITH {_SCORED},
grid AS (SELECT i::INTEGER AS i, 0.1::DOUBLE + i * ((0.1::DOUBLE + 0.02::DOUBLE) - 0.1::DOUBLE) AS threshold
         FROM range(40) r(i)),
c AS (SELECT g.i, g.threshold,
             count(*) FILTER (WHERE s.score >= g.threshold AND s.is_fraud = 1) AS tp,
             count(*) FILTER (WHERE s.score >= g.threshold AND s.is_fraud = 0) AS fp,
             count(*) FILTER (WHERE s.score < g.threshold AND s.is_fraud = 1) AS fn
      FROM grid g, scored s GROUP BY g.i, g.threshold)
SELECT i, threshold, tp, fp, fn,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1
FROM c
"""

BEST_THRESHOLD_SQL = f"""
WITH s AS ({THRESHOLD_SWEEP_SQL}),
b AS (SELECT i, threshold, f1 FROM s ORDER BY f1 DESC, i ASC LIMIT 1)
SELECT CASE WHEN f1 > 0 THEN i END AS i, CASE WHEN f1 > 0 THEN threshold ELSE 0.5 END AS threshold,
       CASE WHEN f1 > 0 THEN f1 ELSE 0.0 END AS f1
FROM b
"""

CLASSIFICATION_METRICS_SQL = f"""
WITH {_SCORED}, b AS ({BEST_THRESHOLD_SQL}),
c AS (SELECT b.threshold,
             count(*) FILTER (WHERE s.score >= b.threshold AND s.is_fraud = 1) AS tp,
             count(*) FILTER (WHERE s.score >= b.threshold AND s.is_fraud = 0) AS fp,
             count(*) FILTER (WHERE s.score < b.threshold AND s.is_fraud = 1) AS fn,
             count(*) FILTER (WHERE s.score < b.threshold AND s.is_fraud = 0) AS tn
      FROM scored s, b GROUP BY b.threshold)
SELECT threshold, tp, fp, fn, tn,
       CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) ELSE 0.0 END AS precision,
       CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) ELSE 0.0 END AS recall,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1
FROM c
"""

APPLY_THRESHOLD_SQL = f"""
WITH b AS ({BEST_THRESHOLD_SQL}),
t AS (SELECT id_user, ((fail_count + unique_cards)::DOUBLE / (fail_count + unique_cards + 10.0)) AS score
      FROM {TEST_FEATURE_TABLE_SQL})
SELECT t.id_user, t.score, CASE WHEN t.score >= b.threshold THEN 1 ELSE 0 END AS is_fraud
FROM t, b
"""

STRATIFIED_FOLDS_SQL = """
WITH h AS (SELECT id_user, is_fraud, md5('42:' || id_user::VARCHAR) AS h FROM train_users)
SELECT id_user, is_fraud,
       ((row_number() OVER (PARTITION BY is_fraud ORDER BY h, id_user) - 1) % 5)::INTEGER AS fold
FROM h
"""

SEEDED_SAMPLE_SQL = """
SELECT id_user FROM train_users ORDER BY md5('42:' || id_user::VARCHAR), id_user LIMIT 10000
"""

_FAILED = "CASE WHEN lower(status) IN ('success', 'approved') THEN 0 ELSE 1 END"


def _card_velocity(split: str) -> str:
    def window(name: str, length: str) -> str:
        return f"{name} AS (PARTITION BY card_mask_hash ORDER BY timestamp_tr RANGE BETWEEN INTERVAL '{length}' PRECEDING AND CURRENT ROW)"

    return f"""(
SELECT DISTINCT '{split}' AS split, card_mask_hash, timestamp_tr AS window_end,
       count(*) OVER h AS attempts_1h, CAST(sum({_FAILED}) OVER h AS BIGINT) AS fails_1h, count(DISTINCT id_user) OVER h AS users_1h,
       count(*) OVER d AS attempts_24h, CAST(sum({_FAILED}) OVER d AS BIGINT) AS fails_24h, count(DISTINCT id_user) OVER d AS users_24h
FROM {split}_transactions
WHERE card_mask_hash IS NOT NULL AND timestamp_tr IS NOT NULL
WINDOW {window("h", "59 minutes 59.999999 seconds")}, {window("d", "23 hours 59 minutes 59.999999 seconds")})"""


def _user_velocity(split: str) -> str:
    def window(name: str, length: str) -> str:
        frame = f"RANGE BETWEEN INTERVAL '{length}' PRECEDING AND INTERVAL '1 microsecond' PRECEDING"
        return f"{name} AS (PARTITION BY id_user ORDER BY timestamp_tr {frame})"

    columns = ["count(*) OVER m", "count(DISTINCT card_mask_hash) OVER m", "count(*) OVER d", "count(DISTINCT card_mask_hash) OVER d"]
    names = ["attempts_10m", "cards_10m", "attempts_24h", "cards_24h"]
    known = "id_user IS NOT NULL AND timestamp_tr IS NOT NULL"
    return f"""(
SELECT '{split}' AS split, id_tr, id_user, timestamp_tr, {", ".join(f"{c} AS {n}" for c, n in zip(columns, names))}
FROM {split}_transactions WHERE {known}
WINDOW {window("m", "10 minutes")}, {window("d", "24 hours")}
UNION ALL
SELECT '{split}', id_tr, id_user, timestamp_tr, NULL, NULL, NULL, NULL FROM {split}_transactions WHERE NOT ({known}))"""


CARD_VELOCITY_WINDOWS_SQL = f"SELECT * FROM {_card_velocity('train')} UNION ALL SELECT * FROM {_card_velocity('test')}"
USER_VELOCITY_WINDOWS_SQL = f"SELECT * FROM {_user_velocity('train')} UNION ALL SELECT * FROM {_user_velocity('test')}"
