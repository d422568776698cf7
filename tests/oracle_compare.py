"""Run a query on Spark and its DuckDB statement on the same Parquet tables
and compare the results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

from autolien.sources.tables import TABLE_NAMES

SQL_DIR = os.path.join(os.path.dirname(__file__), "..", "autolien", "plans", "sql")


def sql_text(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as f:
        return f.read()


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    for t in TABLE_NAMES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.date() if v.time() == dt.time(0) else v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _bag(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(spark_df, root: str, sql: str, limit_diff: int = 5):
    """Return (ok, message).  Column names must match in order."""
    s_cols = spark_df.columns
    s_rows = [tuple(r) for r in spark_df.collect()]
    d_cols, d_rows = duckdb_rows(root, sql)
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return False, f"columns differ: spark={s_cols} duckdb={d_cols}"
    a, b = _bag(s_rows), _bag(d_rows)
    if a == b:
        return True, f"{sum(a.values())} rows equal"
    only_s = list((a - b).elements())[:limit_diff]
    only_d = list((b - a).elements())[:limit_diff]
    return False, (f"spark rows={sum(a.values())} duckdb rows={sum(b.values())}\n"
                   f"only in spark: {only_s}\nonly in duckdb: {only_d}")
