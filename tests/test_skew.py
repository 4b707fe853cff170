"""Salted lookups give the plain join's rows, with hot keys spread over many tasks."""

from __future__ import annotations

from pyspark.sql import functions as F

from paysentry.operators.skew import hot_keys, salted_lookup


def test_salted_lookup_equals_plain_join(spark):
    # Made-up rows: key 1 holds most of them, some keys are missing from the table, some null.
    rows = spark.range(0, 5000).select(
        F.when(F.col("id") % 10 < 7, F.lit(1)).when(F.col("id") % 97 == 0, F.lit(None)).otherwise(F.col("id") % 50).alias("k"),
        F.col("id").alias("v"),
    )
    table = spark.range(0, 40).select(F.col("id").alias("k"), (F.col("id") * 10).alias("w"))
    hot = [r["k"] for r in hot_keys(rows, "k", fraction=1.0).collect()]
    assert hot[0] == 1
    for how in ("left", "inner"):
        got = salted_lookup(rows, table, "k", how, salts=8, fraction=1.0)
        want = rows.join(table, "k", how)
        assert got.columns == want.columns
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_hot_rows_are_spread(spark):
    """Without broadcasting, the hot key's rows land in several shuffle partitions."""
    rows = spark.range(0, 4000).select(F.when(F.col("id") < 3990, F.lit(7)).otherwise(F.col("id")).alias("k"), F.col("id").alias("v"))
    table = spark.createDataFrame([(7, "x")], "k long, w string")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    old_aqe = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = salted_lookup(rows, table, "k", salts=16, fraction=1.0)
        def hot_partitions(df):
            tagged = df.select(F.spark_partition_id().alias("p"), "k")
            return tagged.where(F.col("k") == 7).select("p").distinct().count()

        parts = hot_partitions(joined)
        plain = hot_partitions(rows.join(table, "k", "left"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
        spark.conf.set("spark.sql.adaptive.enabled", old_aqe)
    assert plain == 1
    assert parts > 1
