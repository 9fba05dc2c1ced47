"""Multiset comparison of a Spark result with a DuckDB statement."""

import collections
import datetime
import decimal
import math

import duckdb

TABLES = ("wire_messages", "hot_session_messages", "clickstream_flat", "clickstream_nested")


def duckdb_for(base_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, 6)
    if isinstance(v, int):
        return v
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df):
    return [tuple(norm(x) for x in r) for r in df.collect()], list(df.columns)


def duck_rows(con, sql):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [tuple(norm(x) for x in r) for r in cur.fetchall()], cols


def diff(df, con, sql, limit=5):
    """None when equal as multisets with equal column names, else a message."""
    s_rows, s_cols = spark_rows(df)
    d_rows, d_cols = duck_rows(con, sql)
    if s_cols != d_cols:
        return f"columns differ: spark {s_cols} duckdb {d_cols}"
    a, b = collections.Counter(s_rows), collections.Counter(d_rows)
    if a == b:
        return None
    only_s = list((a - b).elements())[:limit]
    only_d = list((b - a).elements())[:limit]
    return f"rows differ: spark {len(s_rows)} duckdb {len(d_rows)}\n  only spark: {only_s}\n  only duckdb: {only_d}"
