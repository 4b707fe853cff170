"""Reference SQL (DuckDB dialect) for the feed jobs."""

from paysentry.plans.features_sql import TRAIN_FEATURE_TABLE_SQL


def _clean(c: str) -> str:
    t = rf"regexp_replace({c}, '^\s+|\s+$', '', 'g')"
    return f"CASE WHEN {t} IN ('', 'NA', 'N/A', 'null', 'NaN') THEN NULL ELSE {t} END"


_TS = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2})(:[0-9]{2}(\.[0-9]{1,6})?)?(Z|[+-][0-9]{2}:[0-9]{2})?$"
_TEXT = ["status", "error_group", "card_mask_hash", "card_holder", "card_country", "payment_country",
         "card_type", "transaction_type"]

_CLEANED = ", ".join(
    [f"{_clean(c)} AS {c}" for c in ["id_tr", "id_user", "timestamp_tr", "amount"] + _TEXT]
    + ["timestamp_tr AS raw_ts", "amount AS raw_amount"]
)

FEED_TYPED_SCAN_SQL = rf"""
WITH c AS (SELECT seq_no, batch_id, ingest_ts, {_CLEANED} FROM transaction_feed),
p AS (
  SELECT *,
    CASE WHEN regexp_matches(timestamp_tr, '{_TS}') THEN
      TRY_CAST(regexp_extract(timestamp_tr, '{_TS}', 1) || ' ' || regexp_extract(timestamp_tr, '{_TS}', 2)
               || CASE WHEN regexp_extract(timestamp_tr, '{_TS}', 3) = '' THEN ':00'
                       ELSE regexp_extract(timestamp_tr, '{_TS}', 3) END AS TIMESTAMP)
      - to_minutes(CASE WHEN regexp_extract(timestamp_tr, '{_TS}', 5) IN ('', 'Z') THEN 0
                   ELSE (CASE WHEN substr(regexp_extract(timestamp_tr, '{_TS}', 5), 1, 1) = '-' THEN -1 ELSE 1 END)
                        * (substr(regexp_extract(timestamp_tr, '{_TS}', 5), 2, 2)::INTEGER * 60
                           + substr(regexp_extract(timestamp_tr, '{_TS}', 5), 5, 2)::INTEGER) END)
    END AS ts
  FROM c)
SELECT seq_no, batch_id, ingest_ts,
       CASE WHEN regexp_matches(id_tr, '^[+-]?[0-9]+$') THEN TRY_CAST(id_tr AS BIGINT) END AS id_tr,
       CASE WHEN regexp_matches(id_user, '^[+-]?[0-9]+$') THEN TRY_CAST(id_user AS BIGINT) END AS id_user,
       ts AS timestamp_tr,
       CASE WHEN regexp_matches(amount, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
            THEN TRY_CAST(amount AS DOUBLE) END AS amount,
       {", ".join(_TEXT)}
FROM p
"""

FEED_STRICT_TIMESTAMP_FAILURES_SQL = f"""
SELECT f.seq_no, f.timestamp_tr AS raw
FROM transaction_feed f JOIN ({FEED_TYPED_SCAN_SQL}) t USING (seq_no)
WHERE {_clean("f.timestamp_tr")} IS NOT NULL AND t.timestamp_tr IS NULL
"""

FEED_QUARANTINE_SQL = f"""
WITH t AS ({FEED_TYPED_SCAN_SQL})
SELECT t.seq_no, r.reason
FROM t JOIN transaction_feed f USING (seq_no),
     LATERAL (SELECT 'bad_id_tr' AS reason WHERE t.id_tr IS NULL
              UNION ALL SELECT 'missing_user' WHERE t.id_user IS NULL
              UNION ALL SELECT 'bad_timestamp' WHERE {_clean("f.timestamp_tr")} IS NOT NULL AND t.timestamp_tr IS NULL
              UNION ALL SELECT 'bad_amount' WHERE {_clean("f.amount")} IS NOT NULL AND t.amount IS NULL) r
"""

FEED_LATEST_VERSIONS_SQL = f"""
SELECT id_tr, seq_no, batch_id, ingest_ts, id_user, timestamp_tr, amount, status, error_group,
       card_mask_hash, card_holder, card_country, payment_country, card_type, transaction_type
FROM (SELECT *, row_number() OVER (PARTITION BY id_tr ORDER BY ingest_ts DESC, seq_no DESC) AS rn
      FROM ({FEED_TYPED_SCAN_SQL}) WHERE id_tr IS NOT NULL)
WHERE rn = 1
"""

_TX_COLUMNS = ("id_tr, id_user, timestamp_tr, amount, status, error_group, card_mask_hash, card_holder, "
               "card_country, payment_country, card_type, transaction_type")

TRANSACTIONS_UPSERT_FROM_FEED_SQL = f"""
WITH l AS ({FEED_LATEST_VERSIONS_SQL})
SELECT {_TX_COLUMNS} FROM train_transactions WHERE id_tr NOT IN (SELECT id_tr FROM l)
UNION ALL
SELECT {_TX_COLUMNS} FROM l
"""

FEED_INGEST_CHECKPOINTED_SQL = TRANSACTIONS_UPSERT_FROM_FEED_SQL

TRANSACTIONS_DEDUP_SQL = "SELECT DISTINCT * FROM train_transactions"

USER_FEATURES_INCREMENTAL_SQL = TRAIN_FEATURE_TABLE_SQL.replace(
    "train_transactions", f"({TRANSACTIONS_UPSERT_FROM_FEED_SQL})"
)

FEED_QUARANTINE_SUMMARY_SQL = f"""
WITH q AS ({FEED_QUARANTINE_SQL}),
b AS (SELECT batch_id, count(*) AS batch_rows FROM transaction_feed GROUP BY batch_id),
c AS (SELECT f.batch_id, q.reason, count(*) AS rows
      FROM q JOIN transaction_feed f USING (seq_no) GROUP BY f.batch_id, q.reason)
SELECT c.batch_id, c.reason, c.rows, b.batch_rows, 100.0 * c.rows / b.batch_rows AS pct
FROM c JOIN b USING (batch_id)
"""
