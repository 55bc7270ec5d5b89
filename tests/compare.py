"""Helpers to compare a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime
import decimal
import os

import duckdb

TABLES = ("customers", "store_orders", "order_items", "products", "campaigns", "order_changes",
          "campaign_touches")


def duckdb_connection(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_reference(data_dir: str, sql: str):
    con = duckdb_connection(data_dir)
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def norm_value(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize()
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    return v


def norm_rows(rows):
    return [tuple(norm_value(v) for v in r) for r in rows]


def multiset(rows):
    return sorted(norm_rows(rows), key=repr)


def diff_summary(a, b, limit=5):
    sa, sb = multiset(a), multiset(b)
    only_a = [r for r in sa if r not in sb][:limit]
    only_b = [r for r in sb if r not in sa][:limit]
    return f"spark-only={only_a} reference-only={only_b} (|spark|={len(a)}, |reference|={len(b)})"
