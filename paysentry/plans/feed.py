"""Feed jobs: typed scan, validation, latest versions and merging into the attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.operators import feed as ops
from paysentry.sources import feed as src
from paysentry.sources import store
from paysentry.sources.tables import TRANSACTION_COLUMNS, read_feed, read_transactions, read_users
from paysentry.workspace import job_dir


def feed_typed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw feed as typed payment attempts; unreadable values become null."""
    return src.typed_feed(read_feed(spark, data_dir))


def feed_strict_timestamp_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows whose attempt time a strict load rejects."""
    return src.timestamp_failures(read_feed(spark, data_dir))


def load_feed_strict(spark: SparkSession, data_dir: str, table_dir: str) -> str:
    """Publish the typed feed only if every attempt time is readable.

    Raises when any row has an unreadable time; the table then keeps its previous
    version, since nothing is committed.
    """
    return store.publish(src.strict_typed_feed(read_feed(spark, data_dir)), table_dir)


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the valid typed feed rows and the quarantined raw rows with their reasons;
    return one row per (quarantined seq_no, reason)."""
    checked = src.feed_with_checks(read_feed(spark, data_dir))
    valid = checked.where(F.size("reasons") == 0).select(*src.TYPED_COLUMNS)
    bad = checked.where(F.size("reasons") > 0).select("seq_no", "batch_id", "ingest_ts", "raw.*", "reasons")
    store.publish(valid, job_dir(spark, data_dir, "feed_valid"))
    path = store.publish(bad, job_dir(spark, data_dir, "feed_quarantine"))
    return spark.read.parquet(path).select("seq_no", F.explode("reasons").alias("reason"))


def feed_quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival batch and validation reason: feed rows quarantined for it, the batch's
    rows, and their share in percent -- a landing-quality monitor for the feed."""
    checked = src.feed_with_checks(read_feed(spark, data_dir))
    per_batch = checked.groupBy("batch_id").agg(F.count(F.lit(1)).alias("batch_rows"))
    reasons = checked.select("batch_id", F.explode("reasons").alias("reason"))
    counts = reasons.groupBy("batch_id", "reason").agg(F.count(F.lit(1)).alias("rows"))
    # One row per arrival batch: a table bounded by the feed's time span.
    return counts.join(F.broadcast(per_batch), "batch_id").select(
        "batch_id", "reason", "rows", "batch_rows", (F.lit(100.0) * F.col("rows") / F.col("batch_rows")).alias("pct")
    )


def feed_latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.latest_versions(feed_typed_scan(spark, data_dir))


def merged_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train attempts with the feed's latest versions merged in (lazy)."""
    return ops.upsert(read_transactions(spark, data_dir), feed_latest_versions(spark, data_dir))


def transactions_upsert_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the train attempts and publish the result as the new version
    of the attempts table (readers see either the old or the new table)."""
    path = store.publish(merged_transactions(spark, data_dir), job_dir(spark, data_dir, "attempts"))
    return spark.read.parquet(path).select(*TRANSACTION_COLUMNS)


def user_features_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the train user feature table for the users the feed touched.

    The refresh starts from the published table of the attempts alone, never from an earlier
    refresh, so rows that have left the feed since leave no trace.
    """
    from paysentry.plans.features import feature_table, published_features_dir

    previous = store.read_current(spark, published_features_dir(spark, data_dir, "train"))
    if previous is None:
        previous = feature_table(spark, data_dir, "train")
    base = read_transactions(spark, data_dir)
    latest = feed_latest_versions(spark, data_dir)
    merged = ops.upsert(base, latest)
    touched = ops.touched_users(base, latest)
    fresh = ops.refresh_user_features(previous, read_users(spark, data_dir), merged, touched)
    path = store.publish(fresh, job_dir(spark, data_dir, "user_features_refreshed"))
    return spark.read.parquet(path)


def feed_ingest_checkpointed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed batch by batch with a commit log; resumes where a run stopped."""
    state = job_dir(spark, data_dir, "feed_ingest")
    return ops.ingest_in_batches(
        spark, read_transactions(spark, data_dir), feed_typed_scan(spark, data_dir), state, batches_per_step=72
    )


def transactions_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train attempts with exact repeated rows removed (nulls and NaN compare equal)."""
    return read_transactions(spark, data_dir).dropDuplicates()
