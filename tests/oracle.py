"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return float(f"{value:.9g}")
    if isinstance(value, Decimal):
        return float(f"{float(value):.9g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if hasattr(value, "asDict"):
        return {k: _norm(v) for k, v in value.asDict().items()}
    if isinstance(value, dict):
        return {k: _norm(v) for k, v in value.items()}
    if isinstance(value, (list, tuple)):
        return [_norm(v) for v in value]
    return value


def _key(row):
    return repr(row)


def spark_rows(df) -> list:
    """Collect with timestamps rendered in UTC (the session zone is UTC)."""
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def duck_rows(con, sql: str, columns: list[str]) -> list:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()), key=_key)


def assert_same(df, con, sql: str) -> None:
    got = spark_rows(df)
    want = duck_rows(con, sql, df.columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"first difference:\n spark {a}\n duckdb {b}"
