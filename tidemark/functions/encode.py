"""Rows to JSON messages and back.

A message is one source row as a JSON object in a string column ``values``: one key per non-NULL
column in column order, timestamps as ``yyyy-MM-dd HH:mm:ss.SSSSSS`` in UTC, dates as
``yyyy-MM-dd``, decimals with their scale kept, binary as base64, non-finite doubles as the strings
``"NaN"`` / ``"Infinity"``, nested structs as objects without their NULL fields and arrays as arrays.
Encoding and decoding are JVM-side ``to_json`` / ``from_json`` calls, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

JSON_OPTIONS = {
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    "timeZone": "UTC",
    "ignoreNullFields": "true",
}


def check_unique_columns(df: DataFrame) -> None:
    """Messages are keyed by column name, so a schema with a repeated name is refused."""
    dup = [c for c, n in Counter(df.columns).items() if n > 1]
    if dup:
        raise ValueError(f"duplicate column names cannot be encoded: {dup}")


def json_of(columns: list[str]) -> Column:
    """JSON object text of the given columns, leaving out NULLs."""
    return json_text(row_of(columns))


def row_of(columns: list[str]) -> Column:
    """The given columns as one struct, which ``json_text`` encodes later."""
    return F.struct(*[F.col(f"`{c}`") for c in columns])


def json_text(row: Column) -> Column:
    return F.to_json(row, JSON_OPTIONS)


def rows_to_json(df: DataFrame, columns: list[str] | None = None, name: str = "values") -> DataFrame:
    """One JSON object per row in a single column ``values`` (any schema; columns found at run time)."""
    check_unique_columns(df)
    cols = list(columns) if columns is not None else df.columns
    return df.select(json_of(cols).alias(name))


def with_values(df: DataFrame, columns: list[str], name: str = "values") -> DataFrame:
    """Add the JSON payload of ``columns`` to ``df`` as column ``values``."""
    return df.withColumn(name, json_of(columns))


def decode_values(df: DataFrame, schema: T.StructType, values_col: str = "values",
                  keep: list[str] | None = None) -> DataFrame:
    """Parse JSON payloads back into typed columns; a key absent from the payload is NULL."""
    keep = keep or []
    parsed = F.from_json(F.col(values_col), schema, JSON_OPTIONS).alias("_row")
    return df.select(*keep, parsed).select(*keep, "_row.*")
