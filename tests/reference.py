"""Helpers that compare a Spark result with a DuckDB reference query over the same landed tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["observations", "fetch_batches", "series_catalog", "business_cycles", "examples", "questions", "messages"]


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, 6)
        return 0.0 if r == 0 else r
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def compare(spark_df, root: str, sql: str) -> tuple[bool, str]:
    """Multiset comparison of rows, by the Spark column order (reference columns matched by name)."""
    cols, ref = duckdb_rows(root, sql)
    names = spark_df.columns
    lower = [c.lower() for c in cols]
    missing = [c for c in names if c.lower() not in lower]
    if missing:
        return False, f"reference lacks columns {missing}"
    idx = [lower.index(c.lower()) for c in names]
    ref_rows = [tuple(r[i] for i in idx) for r in ref]
    got = normalized(spark_df.collect())
    want = normalized(ref_rows)
    if got == want:
        return True, f"{sum(got.values())} rows equal"
    extra = list((got - want).items())[:3]
    lack = list((want - got).items())[:3]
    return False, (f"spark {sum(got.values())} rows, reference {sum(want.values())}; "
                   f"only in spark: {extra}; only in reference: {lack}")
