"""Feature jobs over a data folder of raw payment tables.

Each function takes a ``SparkSession`` and the folder holding ``train_users``,
``test_users``, ``train_transactions``, ``test_transactions`` (and the feed), and returns
a DataFrame.  Jobs that publish a table write it under the session's shared folder
(see :mod:`paysentry.workspace`) and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.functions.columns import nan_to_null
from paysentry.operators import transaction_features as tf
from paysentry.operators import user_features as uf
from paysentry.sources import csv, store
from paysentry.sources.tables import SPLITS, TEST_USERS_SCHEMA, TRANSACTIONS_SCHEMA, USERS_SCHEMA, input_fingerprint, read_transactions, read_users
from paysentry.workspace import job_dir


def feature_table(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    """Users of one split with their 17 payment features (lazy, nothing written)."""
    return uf.user_feature_table(
        read_users(spark, data_dir, split), read_transactions(spark, data_dir, split), split
    )


def train_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_table(spark, data_dir, "train")


def user_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine counts, sums and rates per user of the train attempts."""
    return uf.user_aggregates(read_transactions(spark, data_dir, "train"))


def user_first_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time to first attempt, activity span and first-attempt country agreement."""
    return uf.user_first_touch(
        read_users(spark, data_dir, "train"), read_transactions(spark, data_dir, "train")
    )


def published_features_dir(spark: SparkSession, data_dir: str, split: str) -> str:
    """Folder of the published user feature table of a split, one for each state of its input files."""
    state = input_fingerprint(spark, data_dir, [f"{split}_users", f"{split}_transactions"])
    return job_dir(spark, data_dir, "user_features", split, f"input-{state}")


def user_feature_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the train and test user feature tables; return both."""
    out = []
    for split in SPLITS:
        path = store.publish(feature_table(spark, data_dir, split), published_features_dir(spark, data_dir, split))
        out.append(spark.read.parquet(path))
    return out[0].unionByName(out[1])


def first_transaction_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's first attempt, whole: time ascending with missing times last, then id."""
    from paysentry.functions.columns import first_attempt_order

    tx = read_transactions(spark, data_dir, "train")
    cols = [c for c in tx.columns]
    first = (
        tx.where(F.col("id_user").isNotNull())
        .groupBy("id_user")
        .agg(F.min_by(F.struct(*cols), first_attempt_order()).alias("row"))
    )
    return first.select(*[F.col("row")[c].alias(c) for c in cols])


def txn_identity_geo_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return tf.txn_identity_geo_features(
        read_users(spark, data_dir, "train"), read_transactions(spark, data_dir, "train")
    )


def txn_time_amount_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return tf.txn_time_amount_features(
        read_users(spark, data_dir, "train"), read_transactions(spark, data_dir, "train")
    )


def txn_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return tf.txn_history_features(read_transactions(spark, data_dir, "train"))


def attempt_feature_table(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    return tf.transaction_feature_table(
        read_users(spark, data_dir, split), read_transactions(spark, data_dir, split), split
    )


def transaction_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the per-attempt feature table of both splits; return it."""

    def write(path: str) -> None:
        # Each split goes to its own folder as it is; one write for both would sort all rows by split.
        for split in SPLITS:
            attempt_feature_table(spark, data_dir, split).drop("split").write.parquet(f"{path}/split={split}")

    path = store.commit_version(spark, job_dir(spark, data_dir, "attempt_features"), write)
    return spark.read.parquet(path).select(*tf.FEATURE_TABLE_COLUMNS)


def user_attempt_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The attempts' risk features rolled up to one row per user of both splits."""
    parts = [
        tf.user_risk_profile(read_users(spark, data_dir, split), attempt_feature_table(spark, data_dir, split), split)
        for split in SPLITS
    ]
    return parts[0].unionByName(parts[1])


def export_csv(df: DataFrame, data_dir: str, name: str) -> str:
    """Write a CSV folder with a header as the current version of an export; return its path."""
    table = job_dir(df.sparkSession, data_dir, "csv_export", name)
    return store.commit_version(df.sparkSession, table, lambda path: csv.write_csv(df, path))


def current_csv(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """Folder of an export's newest complete version, or None if there is none."""
    return store.current_path(spark, job_dir(spark, data_dir, "csv_export", name))


def attempt_features_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every attempt with its risk features as CSV, one folder per split, sorted by user
    and time over all files; return what the exports hold, with each row's place in ``row_no``."""
    out = []
    for split in SPLITS:
        table = attempt_feature_table(spark, data_dir, split)
        numbers = [f.name for f in table.schema.fields if f.dataType.typeName() == "double"]
        table = tf.sort_user_time(table.withColumns({name: nan_to_null(name) for name in numbers}))
        path = export_csv(table, data_dir, f"{split}_attempt_features")
        # Only empty fields are missing in this export; text such as 'NA' is data.
        out.append(csv.read_csv_numbered(spark, path, table.schema, null_tokens=[""]))
    columns = [name for name in tf.FEATURE_TABLE_COLUMNS if name != "split"]
    return out[0].unionByName(out[1]).select("split", "row_no", *columns)


def feature_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the train user feature table as a CSV folder with a header and read it
    back with the table's declared schema."""
    table = feature_table(spark, data_dir, "train")
    # Only empty fields are missing in this export; text such as 'NA' is data.
    return csv.read_csv_typed(spark, export_csv(table, data_dir, "train_features"), table.schema, null_tokens=[""])


def feature_csv_inferred_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the train user feature table as CSV and report the type that each column's text has."""
    return csv.inferred_types(spark, export_csv(feature_table(spark, data_dir, "train"), data_dir, "train_features"))


def user_features_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """User feature tables of both splits built from raw CSV files, and exported as CSV.

    The raw files are written from the data folder's tables first; then only they are read.
    """
    out = []
    for split in SPLITS:
        users_schema = USERS_SCHEMA if split == "train" else TEST_USERS_SCHEMA
        users = read_users(spark, data_dir, split).select(*users_schema.names)
        users_path = export_csv(users, data_dir, f"{split}_users")
        attempts_path = export_csv(read_transactions(spark, data_dir, split), data_dir, f"{split}_transactions")
        table = uf.user_feature_table(
            csv.read_csv_typed(spark, users_path, users_schema).withColumns(
                {} if split == "train" else {"is_fraud": F.lit(None).cast("int")}
            ),
            csv.read_csv_typed(spark, attempts_path, TRANSACTIONS_SCHEMA),
            split,
        )
        out.append(csv.read_csv_typed(spark, export_csv(table, data_dir, f"{split}_features"), table.schema, null_tokens=[""]))
    return out[0].unionByName(out[1])
