"""Lookup joins that stay balanced when one key holds a large share of the rows.

Attempts are joined to per-user and per-card tables, and a single automated account or
placeholder card can own a third of all attempts.  In a sort-merge join all rows of a
key meet in one task.  ``salted_lookup`` finds the hot keys from a small seeded sample
(at most ``max_hot_keys`` of them, so the broadcast list has a fixed bound), spreads
each hot key's rows over ``salts`` sub-keys by a hash of the row, and replicates only
the hot keys' lookup rows once per sub-key.  Other keys join as usual.  Which keys are
treated as hot never changes the result, only how the work is split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HOT = "_hot_key"
_SALT = "_salt"


def hot_keys(rows: DataFrame, key: str, max_hot_keys: int = 256, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """The most frequent keys of a seeded sample: at most ``max_hot_keys`` rows."""
    return (
        rows.select(key)
        .where(F.col(key).isNotNull())
        .sample(fraction=fraction, seed=seed)
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .orderBy(F.desc("_n"), F.asc(key))
        .limit(max_hot_keys)
        .select(key, F.lit(True).alias(_HOT))
    )


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "left",
    salts: int = 64,
    max_hot_keys: int = 256,
    fraction: float = 0.01,
    hot: DataFrame | None = None,
) -> DataFrame:
    """``rows.join(table, key, how)`` for a ``table`` with at most one row per key, with
    the rows of hot keys spread over ``salts`` tasks.  ``hot`` may pass a key list from
    :func:`hot_keys` computed once for repeated joins."""
    if how not in ("left", "inner"):
        raise ValueError("salted_lookup supports left and inner joins")
    hot = F.broadcast(hot if hot is not None else hot_keys(rows, key, max_hot_keys, fraction))
    salt = F.when(
        F.col(_HOT), F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns]), F.lit(salts))
    ).otherwise(F.lit(0))
    salted_rows = rows.join(hot, key, "left").withColumn(_SALT, salt.cast("int")).drop(_HOT)
    fan_out = F.when(F.col(_HOT), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    salted_table = table.join(hot, key, "left").withColumn(_SALT, F.explode(fan_out)).drop(_HOT)
    return salted_rows.join(salted_table, [key, _SALT], how).drop(_SALT)
