"""Reference SQL (DuckDB dialect) for the streaming jobs: each stream's final result
equals a batch computation over the whole input."""

from paysentry.plans.analytics_sql import CARD_USER_COUNTS_SQL
from paysentry.plans.feed_sql import FEED_LATEST_VERSIONS_SQL
from paysentry.plans.features_sql import TXN_HISTORY_FEATURES_SQL, USER_AGGREGATES_SQL, USER_FIRST_TOUCH_SQL

CARD_SHARING_STREAM_SQL = CARD_USER_COUNTS_SQL
FEED_DEDUP_STREAM_SQL = FEED_LATEST_VERSIONS_SQL
TRANSACTION_FEATURES_STREAM_SQL = TXN_HISTORY_FEATURES_SQL

HOURLY_FAILURE_COUNTS_STREAM_SQL = f"""
SELECT id_user, time_bucket(INTERVAL '1 hour', timestamp_tr) AS window_start, count(*) AS attempts,
       count(*) FILTER (WHERE lower(status) = 'fail') AS fails
FROM ({FEED_LATEST_VERSIONS_SQL})
WHERE id_user IS NOT NULL AND timestamp_tr IS NOT NULL GROUP BY 1, 2
"""

USER_FEATURES_STREAM_SQL = f"""
SELECT a.*, f.* EXCLUDE (id_user)
FROM ({USER_AGGREGATES_SQL}) a JOIN ({USER_FIRST_TOUCH_SQL}) f USING (id_user)
"""
