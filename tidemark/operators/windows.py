"""Assign rows to the windows of a grid: one output row per (row, window) pair.

Tumbling (``J == L``), sliding (``J < L``) and gapped (``J > L``) windows are one expression: the
covering window ids ``k_lo .. k_hi`` come from integer arithmetic on the timestamp and are
exploded. ``F.window`` is not used because it is half-open and rejects ``J > L``.

Every call also filters the raw time column with literal bounds, so the scan's pushed filters
(Parquet row groups, a JDBC ``WHERE``) skip data outside the due windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.grid import WindowGrid, from_micros, micros_of


def time_filter(df: DataFrame, time_col: str, lo, hi) -> DataFrame:
    """Keep rows with ``lo <= time_col <= hi`` (datetimes); NULL times never match."""
    dtype = df.schema[time_col].dataType
    lo_c, hi_c = F.lit(lo), F.lit(hi)
    if isinstance(dtype, T.TimestampNTZType):
        lo_c, hi_c = (F.lit(x.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz") for x in (lo, hi))
    ts = F.col(f"`{time_col}`")
    return df.where(ts.isNotNull() & (ts >= lo_c) & (ts <= hi_c))


def assign_windows(df: DataFrame, time_col: str, grid: WindowGrid, first=0, last=None,
                   *, n_due: int | None = None, span: tuple[int, int] | None = None,
                   bounds_cols: bool = True) -> DataFrame:
    """Explode each row into the windows ``first .. last`` (ints or per-row columns) that hold it.

    ``span`` gives the smallest and largest window any row may take, for the pushed-down time
    filter; it defaults to ``first .. last`` when those are ints. Rows with a NULL time fall in no
    window. Adds ``window_id`` and, with ``bounds_cols``, ``window_start`` and ``window_end``.
    """
    if last is None:
        if n_due is None:
            raise ValueError("give last or n_due")
        last = n_due - 1
    if span is None:
        if isinstance(first, Column) or isinstance(last, Column):
            raise ValueError("span is required when first or last is a column")
        span = (int(first), int(last))
    lo_k, hi_k = max(0, span[0]), span[1]
    if hi_k < lo_k:
        out = df.where(F.lit(False)).withColumn("window_id", F.lit(None).cast("long"))
    else:
        lo, hi = grid.time_span(lo_k, hi_k)
        rows = time_filter(df, time_col, lo, hi)
        us = micros_of(F.col(f"`{time_col}`"), df.schema[time_col].dataType)
        k_lo, k_hi = grid.covering_windows(us, first, last)
        out = (rows.withColumn("_k_lo", k_lo).withColumn("_k_hi", k_hi)
               .where(F.col("_k_lo") <= F.col("_k_hi"))
               .withColumn("window_id", F.explode(F.sequence("_k_lo", "_k_hi")))
               .drop("_k_lo", "_k_hi"))
    if bounds_cols:
        out = (out.withColumn("window_start", grid.window_start_col(F.col("window_id")))
               .withColumn("window_end", grid.window_end_col(F.col("window_id"))))
    return out


def due_window_grid(spark, grid: WindowGrid, first: int, last: int) -> DataFrame:
    """One row per window ``first .. last`` with its bounds (the grid itself, no data)."""
    ids = spark.range(first, max(first, last + 1)).withColumnRenamed("id", "window_id")
    return (ids.withColumn("window_start", grid.window_start_col(F.col("window_id")))
            .withColumn("window_end", grid.window_end_col(F.col("window_id"))))


def _tag_window(group: str):
    """Element function for ``transform``: a window id tagged with its consumer group."""
    def tag(k):
        return F.struct(F.lit(group).alias("g"), k.alias("k"))
    return tag


def group_windows(df: DataFrame, time_col: str, grids: dict, spans: dict, bounds: dict | None = None,
                  group_col: str = "group_name", window_col: str = "window_id") -> DataFrame:
    """Explode each row into the windows of several grids at once, adding ``group_name, window_id``.

    ``spans[g]`` is the ``(first, last)`` window range of group ``g``; ``bounds[g]``, when given,
    is a pair of per-row columns that replaces it (for tables that continue from different
    windows). One scan serves every group; the pushed-down filter covers the union of the spans.
    """
    live = {g: s for g, s in spans.items() if s[1] >= s[0]}
    if not live:
        return (df.where(F.lit(False)).withColumn(group_col, F.lit(None).cast("string"))
                .withColumn(window_col, F.lit(None).cast("long")))
    lo = min(grids[g].window_start_us(max(0, s[0])) for g, s in live.items())
    hi = max(grids[g].window_end_us(s[1]) for g, s in live.items())
    rows = time_filter(df, time_col, from_micros(lo), from_micros(hi))
    us = micros_of(F.col(f"`{time_col}`"), df.schema[time_col].dataType)
    parts = []
    for g in live:
        first, last = (bounds or {}).get(g, (F.lit(spans[g][0]), F.lit(spans[g][1])))
        k_lo, k_hi = grids[g].covering_windows(us, first, last)
        seq = F.transform(F.sequence(k_lo, k_hi), _tag_window(g))
        # greatest/least skip NULLs, so a table with no range in this group must be excluded here.
        takes = first.isNotNull() & last.isNotNull() & (k_lo <= k_hi)
        parts.append(F.when(takes, seq).otherwise(F.array().cast("array<struct<g:string,k:bigint>>")))
    return (rows.withColumn("_gk", F.explode(F.concat(*parts)))
            .withColumn(group_col, F.col("_gk.g")).withColumn(window_col, F.col("_gk.k")).drop("_gk"))
