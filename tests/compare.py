"""Row-set comparison of a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ["borrowers", "card_txns", "quarter_snapshots", "loan_accounts", "scenario_changes",
          "api_requests", "generated_replies", "peer_averages", "encoding_docs", "model_trees"]


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t)}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, Decimal):
        return ("num", float(v))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, (int, float)):
        return ("num", float(v))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    return ("val", v)


def _close(a, b) -> bool:
    if a[0] == "num" and b[0] == "num":
        x, y = a[1], b[1]
        if math.isnan(x) and math.isnan(y):
            return True
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    if a[0] == "list" and b[0] == "list":
        return len(a[1]) == len(b[1]) and all(_close(p, q) for p, q in zip(a[1], b[1]))
    return a == b


def _key(row):
    return tuple((x[0], str(x[1])) for x in row)


def assert_same_rows(spark_df, root: str, sql: str) -> int:
    cols, expected = duckdb_rows(root, sql)
    got = [tuple(r[c] for c in cols) for r in spark_df.select(*cols).collect()]
    exp_n = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    got_n = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    assert len(got_n) == len(exp_n), f"row count {len(got_n)} != {len(exp_n)}"
    for g, e in zip(got_n, exp_n):
        assert all(_close(a, b) for a, b in zip(g, e)), f"{g} != {e}"
    return len(got_n)
