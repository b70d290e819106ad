"""Run a DuckDB statement over the Parquet tables of a folder and compare with a DataFrame."""

from __future__ import annotations

import datetime
import math
import os
from decimal import Decimal

TABLES = [
    "ticks", "bars", "payloads", "service_logs", "samples", "health_snapshots",
    "bench_runs", "allowlist", "hosts", "deployments",
]


def duckdb_rows(sql: str, table_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(table_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, digits)
    if isinstance(v, Decimal):
        return round(float(v), digits)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    return v


def assert_same(df, sql: str, table_dir: str):
    cols, rows = duckdb_rows(sql, table_dir)
    assert df.columns == cols
    got = sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)
    want = sorted((tuple(norm(x) for x in r) for r in rows), key=repr)
    assert len(got) == len(want)
    assert got == want
