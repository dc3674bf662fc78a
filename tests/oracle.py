"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as _dt
import glob
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with one view per Parquet table of ``tables_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm_value(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return float(f"{float(v):.12g}") if v == v else "nan"
    if isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def norm_rows(rows) -> Counter:
    return Counter(tuple(norm_value(v) for v in r) for r in rows)


def compare(df, con: duckdb.DuckDBPyConnection, sql: str) -> tuple[bool, str]:
    """Order-insensitive comparison of rows and column names; returns (ok, explanation)."""
    rel = con.sql(sql)
    expected_cols = [c.lower() for c in rel.columns]
    got_cols = [c.lower() for c in df.columns]
    expected = norm_rows(rel.fetchall())
    got = norm_rows([tuple(r) for r in df.collect()])
    if got_cols != expected_cols:
        return False, f"columns {got_cols} != {expected_cols}"
    if got != expected:
        missing = list((expected - got).elements())[:3]
        extra = list((got - expected).elements())[:3]
        return False, (
            f"rows: spark {sum(got.values())}, duckdb {sum(expected.values())}; "
            f"missing {missing}; extra {extra}"
        )
    return True, f"{sum(got.values())} rows"
