"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet files."""

from __future__ import annotations

import math
import os
from datetime import date, datetime

import duckdb
import pandas as pd

TABLES = ["train_users", "test_users", "train_transactions", "test_transactions", "transaction_feed"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v, digits: int):
    if v is None or v is pd.NaT:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (0, "")
        return (1, round(v, digits))
    if isinstance(v, (pd.Timestamp, datetime)):
        return (2, pd.Timestamp(v).value)
    if isinstance(v, date):
        return (2, pd.Timestamp(v).value)
    if isinstance(v, (bool,)):
        return (1, int(v))
    if isinstance(v, int):
        return (1, float(v))
    try:
        import numpy as np

        if isinstance(v, np.generic):
            return _norm(v.item(), digits)
    except ImportError:
        pass
    return (3, str(v))


def _rows(df: pd.DataFrame, cols: list[str], digits: int) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(v, (list, tuple)) and pd.isna(v)) else v, digits) for v in rec))
    return sorted(out)


def _close(a, b, rel: float) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == 1:
        x, y = a[1], b[1]
        return abs(x - y) <= rel * max(1.0, abs(x), abs(y))
    return a == b


def assert_same_rows(spark_df, data_dir: str, sql: str, digits: int = 6, rel: float = 1e-9) -> int:
    """Assert that the Spark DataFrame and the SQL give the same multiset of rows."""
    got = spark_df.toPandas()
    want = duck(data_dir, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    cols = list(got.columns)
    g = _rows(got, cols, digits)
    w = _rows(want, cols, digits)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    bad = [(x, y) for x, y in zip(g, w) if not all(_close(p, q, rel * 10 ** 3) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
    return len(g)
