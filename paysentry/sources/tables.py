"""Declared schemas and readers for the raw payment tables.

Tables are read with an explicit schema, never inferred, so a drifting export fails
loudly instead of silently changing types.  Timestamps are wall-clock times without a
zone (``timestamp_ntz``), which keeps every result independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

USERS_SCHEMA = T.StructType(
    [
        T.StructField("id_user", T.LongType()),
        T.StructField("timestamp_reg", T.TimestampNTZType()),
        T.StructField("email", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("reg_country", T.StringType()),
        T.StructField("traffic_type", T.StringType()),
        T.StructField("is_fraud", T.IntegerType()),
    ]
)

# Test users carry no label.
TEST_USERS_SCHEMA = T.StructType([f for f in USERS_SCHEMA.fields if f.name != "is_fraud"])

TRANSACTIONS_SCHEMA = T.StructType(
    [
        T.StructField("id_tr", T.LongType()),
        T.StructField("id_user", T.LongType()),
        T.StructField("timestamp_tr", T.TimestampNTZType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("error_group", T.StringType()),
        T.StructField("card_mask_hash", T.StringType()),
        T.StructField("card_holder", T.StringType()),
        T.StructField("card_country", T.StringType()),
        T.StructField("payment_country", T.StringType()),
        T.StructField("card_type", T.StringType()),
        T.StructField("transaction_type", T.StringType()),
    ]
)

TRANSACTION_COLUMNS = [f.name for f in TRANSACTIONS_SCHEMA.fields]

# The raw feed: everything but the arrival bookkeeping is text.
FEED_TEXT_COLUMNS = [
    "id_tr",
    "id_user",
    "timestamp_tr",
    "amount",
    "status",
    "error_group",
    "card_mask_hash",
    "card_holder",
    "card_country",
    "payment_country",
    "card_type",
    "transaction_type",
]
FEED_SCHEMA = T.StructType(
    [
        T.StructField("seq_no", T.LongType()),
        T.StructField("batch_id", T.IntegerType()),
        T.StructField("ingest_ts", T.TimestampNTZType()),
    ]
    + [T.StructField(c, T.StringType()) for c in FEED_TEXT_COLUMNS]
)

SPLITS = ("train", "test")


def table_path(data_dir: str, name: str) -> str:
    """Location of one table in a data folder of ``<name>.parquet`` files."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_users(spark: SparkSession, data_dir: str, split: str = "train") -> DataFrame:
    """``train_users`` or ``test_users``; test users get a null ``is_fraud``."""
    if split == "train":
        return read_table(spark, data_dir, "train_users", USERS_SCHEMA)
    df = read_table(spark, data_dir, f"{split}_users", TEST_USERS_SCHEMA)
    return df.withColumn("is_fraud", F.lit(None).cast("int"))


def read_transactions(spark: SparkSession, data_dir: str, split: str = "train") -> DataFrame:
    return read_table(spark, data_dir, f"{split}_transactions", TRANSACTIONS_SCHEMA)


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transaction_feed", FEED_SCHEMA)


def input_fingerprint(spark: SparkSession, data_dir: str, names: list[str]) -> str:
    """A short text that changes when a file of these tables is added, removed or rewritten.

    Only names, sizes and times of the files are read, never their contents.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load([table_path(data_dir, n) for n in names])
    mark = F.xxhash64("path", "length", F.unix_micros("modificationTime"))
    found = files.agg(F.bit_xor(mark).alias("mark"), F.count(F.lit(1)).alias("files")).first()
    return f"{(found['mark'] or 0) & (2**64 - 1):016x}-{found['files']}"
