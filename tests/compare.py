"""Order-insensitive comparison of a Spark DataFrame with a DuckDB query over the same tables."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["payments", "sensor_readings", "offset_ledger", "commit_log", "extract_jobs", "archive_ledger", "gateway_readings"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, pd.Timestamp) or hasattr(v, "tzinfo") and hasattr(v, "timestamp"):
        ts = pd.Timestamp(v)
        ts = ts.tz_localize("UTC") if ts.tzinfo is None else ts.tz_convert("UTC")
        return ts.value // 1000
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    try:
        import decimal
        if isinstance(v, decimal.Decimal):
            return str(v.normalize())
    except Exception:
        pass
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    data = [tuple(_norm(r[c]) for c in cols) for r in df.collect()]
    return cols, sorted(data, key=repr)


def compare(df, con: duckdb.DuckDBPyConnection, sql: str) -> tuple[bool, str]:
    cols, got = spark_rows(df)
    ref = con.execute(sql).fetchall()
    names = [d[0] for d in con.description]
    if names != cols:
        return False, f"columns differ: spark {cols} vs sql {names}"
    want = sorted([tuple(_norm(x) for x in r) for r in ref], key=repr)
    if len(got) != len(want):
        return False, f"row counts differ: spark {len(got)} vs sql {len(want)}"
    for a, b in zip(got, want):
        if a != b:
            return False, f"first difference:\n spark {a}\n sql   {b}"
    return True, f"{len(got)} rows equal"
