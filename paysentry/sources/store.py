"""Versioned tables, in Parquet or as CSV exports, that are replaced atomically.

A table folder holds immutable versions and a commit log::

    <table>/data/version=<v>/part-*
    <table>/commits/version=<v>/part-*.json

A writer first writes a new data version, then a one-row commit record.  Readers use
the newest committed version, so a job that stops half-way leaves the previous table
in place, and a re-run simply commits a newer version.  Nothing is ever deleted; old
versions can be expired by the operator's retention policy.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from paysentry.workspace import nothing_there

_COMMIT_SCHEMA = T.StructType(
    [T.StructField("version", T.StringType()), T.StructField("rows", T.LongType())]
)


def new_version() -> str:
    """A version id that sorts by creation time."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def publish(df: DataFrame, table_dir: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the new current version of the table; return its data path."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return commit_version(df.sparkSession, table_dir, writer.parquet)


def commit_version(spark: SparkSession, table_dir: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill the folder of a new version, then make it the current one."""
    version = new_version()
    path = f"{table_dir}/data/version={version}"
    write(path)
    spark.createDataFrame([(version, -1)], _COMMIT_SCHEMA).coalesce(1).write.mode(
        "errorifexists"
    ).json(f"{table_dir}/commits/version={version}")
    return path


def committed_versions(spark: SparkSession, table_dir: str) -> list[str]:
    """All committed versions, oldest first."""
    try:
        log = spark.read.schema(_COMMIT_SCHEMA).json(f"{table_dir}/commits/version=*")
        return sorted(r["version"] for r in log.select("version").collect())
    except AnalysisException as error:
        if not nothing_there(error):
            raise
        return []


def current_path(spark: SparkSession, table_dir: str) -> str | None:
    """Data path of the newest committed version, or None."""
    versions = committed_versions(spark, table_dir)
    return f"{table_dir}/data/version={versions[-1]}" if versions else None


def read_current(spark: SparkSession, table_dir: str, schema: T.StructType | None = None):
    """The newest committed version of a table, or None when there is none."""
    path = current_path(spark, table_dir)
    if path is None:
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
