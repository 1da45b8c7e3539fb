"""Parallel reads of a live SQL table in disjoint time slices.

``spark.read.jdbc`` with ``predicates`` opens one connection per predicate, each a Spark task, and
the database evaluates the time filter itself. The slices split ``[lo, hi)`` evenly; the first
slice also takes everything before ``lo``, the last everything from ``hi`` on, and one more slice
takes NULL times, so together they read every row exactly once. (``lowerBound``/``upperBound``
of the column-partitioned JDBC read only set the stride and do not filter.)
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.grid import MICROS, from_micros, to_micros


def quote_identifier(name: str, quote: str = '"') -> str:
    """Quote a column or table name so it is never spliced into SQL as text."""
    return quote + name.replace(quote, quote * 2) + quote


def slice_bounds(lo, hi, slices: int) -> list[dt.datetime]:
    """``slices + 1`` boundaries from ``lo`` to ``hi``, cut down to whole seconds."""
    a, b = to_micros(lo), to_micros(hi)
    if slices < 1 or b <= a:
        raise ValueError("need at least one slice over a non-empty range")
    return [from_micros((a + (b - a) * i // slices) // MICROS * MICROS) for i in range(slices + 1)]


def time_slice_predicates(time_col: str, lo, hi, slices: int, quote: str = '"') -> list[str]:
    """Disjoint SQL predicates that together cover every row, NULL times included.

    Times are JDBC escapes, which each driver turns into its database's own syntax.
    """
    col = quote_identifier(time_col, quote)
    cuts = [f"{{ts '{b.strftime('%Y-%m-%d %H:%M:%S')}'}}" for b in slice_bounds(lo, hi, slices)]
    preds = []
    for i in range(slices):
        parts = []
        if i > 0:
            parts.append(f"{col} >= {cuts[i]}")
        if i < slices - 1:
            parts.append(f"{col} < {cuts[i + 1]}")
        preds.append(" AND ".join(parts) if parts else f"{col} IS NOT NULL")
    preds.append(f"{col} IS NULL")
    return preds


def read_jdbc_time_sliced(spark: SparkSession, url: str, table: str, time_col: str, lo, hi, slices: int,
                          properties: dict | None = None, quote: str = '"') -> DataFrame:
    """Every row of a JDBC table, read by ``slices + 1`` parallel tasks with pushed time filters."""
    return spark.read.jdbc(url, table, predicates=time_slice_predicates(time_col, lo, hi, slices, quote),
                           properties=properties or {})


def read_time_sliced(df: DataFrame, time_col: str, lo, hi, slices: int) -> DataFrame:
    """The same disjoint slicing over a file table: each slice is its own scan with a pushed filter."""
    ts = F.col(f"`{time_col}`")
    cuts = slice_bounds(lo, hi, slices)
    parts = []
    for i in range(slices):
        cond = ts.isNotNull()
        if i > 0:
            cond = cond & (ts >= F.lit(cuts[i]))
        if i < slices - 1:
            cond = cond & (ts < F.lit(cuts[i + 1]))
        parts.append(df.where(cond))
    parts.append(df.where(ts.isNull()))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
