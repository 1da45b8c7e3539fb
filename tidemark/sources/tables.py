"""Source tables.

A *source* is a DataFrame of rows with a time column, optional key columns (the tie-break after
time), and the name of the table each row belongs to. One DataFrame may hold a whole fleet of
source tables (for example one payments table per store database), so a single Spark job exports
all of them, partitioned by table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.grid import from_micros, start_from_epoch_ms
from tidemark.operators.windows import time_filter


@dataclass(frozen=True)
class Source:
    """Rows to export, their time column, tie-break keys and per-row table name."""

    rows: DataFrame
    time_col: str
    key_cols: tuple[str, ...] = ()
    table_name: Column = field(default=None)
    payload_cols: tuple[str, ...] | None = None

    def name_col(self) -> Column:
        return self.table_name if self.table_name is not None else F.lit("table")

    def payload(self) -> list[str]:
        return list(self.payload_cols) if self.payload_cols is not None else list(self.rows.columns)


def row_number(rows: DataFrame) -> Column:
    """A number of each row that is the same whenever the table is read: its place in its file, where Spark knows it.

    Other sources, such as JDBC, are numbered as they are read.
    """
    hidden = rows._jdf.queryExecution().analyzed().metadataOutput()
    if any("row_index" in hidden.apply(i).dataType().simpleString() for i in range(hidden.size())):
        return F.xxhash64("_metadata.file_path", "_metadata.row_index")
    return F.monotonically_increasing_id()


def per_database_tables(rows: DataFrame, db_col: str, suffix: str) -> Column:
    """Table name ``<database><suffix>`` for rows that land from many source databases."""
    return F.concat(F.col(db_col), F.lit(suffix))


def split_key_columns(text: str | None) -> tuple[str, ...]:
    """Key columns from a comma-separated option; NULL or blank means none."""
    if text is None:
        return ()
    return tuple(k.strip() for k in str(text).split(",") if k.strip())


def time_range_scan(rows: DataFrame, time_col: str, lo_ms: int, hi_ms: int) -> DataFrame:
    """Rows with ``lo <= time <= hi``; bounds are epoch milliseconds cut down to whole seconds.

    Both ends are included and a NULL time never matches. The bounds are typed literals, so the
    filter reaches the scan (Parquet row-group statistics, or the ``WHERE`` of a JDBC query).
    """
    lo = from_micros(start_from_epoch_ms(lo_ms))
    hi = from_micros(start_from_epoch_ms(hi_ms))
    return time_filter(rows, time_col, lo, hi)
