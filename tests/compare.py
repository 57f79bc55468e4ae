"""Multiset comparison of Spark rows with DuckDB rows over the same landing tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb


def duck_over(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of(records) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in records)


def differences(spark_df, con, sql: str) -> tuple[Counter, Counter]:
    a = rows_of(spark_df.collect())
    b = rows_of(con.execute(sql).fetchall())
    return a - b, b - a
