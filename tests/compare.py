"""Helpers to compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import collections
import datetime
import decimal
import math

import duckdb

TABLES = ["registry_rows", "shard_files", "key_files", "key_texts", "load_requests"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows_of(records) -> collections.Counter:
    return collections.Counter(tuple(_norm(x) for x in r) for r in records)


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def diff(spark_df, folder: str, sql: str, limit: int = 5) -> str | None:
    """None when equal; otherwise a short description of the differences."""
    cols, drows = duck(folder, sql)
    srows = spark_df.collect()
    if list(spark_df.columns) != cols:
        return f"columns differ: spark {spark_df.columns} duck {cols}"
    a, b = rows_of(srows), rows_of(drows)
    if a == b:
        return None
    only_s = list((a - b).elements())[:limit]
    only_d = list((b - a).elements())[:limit]
    return (f"spark {sum(a.values())} rows, duck {sum(b.values())} rows; "
            f"only spark {only_s}; only duck {only_d}")
