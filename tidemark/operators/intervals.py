"""Offset intervals: look up which ledger record holds an offset, and list the offsets of ranges.

Ledger records are half-open offset intervals ``(start_offset, end_offset]``. A lookup is a range
join; to avoid comparing every offset with every record of its group, both sides get an
``offset div B`` bucket key: a record is exploded over the buckets it touches, an offset has one.
Listing the offsets of a range explodes in two steps (chunks, then offsets in a chunk) with a
shuffle between them, so one very large window is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.grid import floor_div

LOOKUP_BUCKET = 1 << 16
EXPLODE_CHUNK = 1 << 20


def lookup_offsets(points: DataFrame, records: DataFrame, key_cols: list[str], point_col: str,
                   record_cols: list[str], bucket: int = LOOKUP_BUCKET) -> DataFrame:
    """Left-join each point to records of the same key with ``start_offset < point <= end_offset``.

    Empty records never match. A point matching no record keeps NULL record columns.
    """
    recs = (records.where(F.col("end_offset") > F.col("start_offset"))
            .withColumn("_b", F.explode(F.sequence(floor_div(F.col("start_offset") + 1, bucket),
                                                   floor_div(F.col("end_offset"), bucket))))
            .select(*key_cols, "_b", F.col("start_offset").alias("_lo"),
                    F.col("end_offset").alias("_hi"), *record_cols))
    pts = points.withColumn("_b", floor_div(F.col(point_col), bucket))
    cond = [pts[k].eqNullSafe(recs[k]) for k in key_cols] + [
        pts["_b"] == recs["_b"], pts[point_col] > recs["_lo"], pts[point_col] <= recs["_hi"]]
    joined = pts.alias("p").join(recs.alias("r"), cond, "left")
    return joined.select(*[F.col(f"p.{c}") for c in points.columns],
                         *[F.col(f"r.{c}") for c in record_cols])


def explode_range(ranges: DataFrame, lo_col: str, hi_col: str, name: str = "offset",
                  chunk: int = EXPLODE_CHUNK) -> DataFrame:
    """One row per offset ``o`` with ``lo < o <= hi`` for every input row (other columns kept)."""
    chunks = (ranges.where(F.col(hi_col) > F.col(lo_col))
              .withColumn("_c", F.explode(F.sequence(F.lit(0).cast("long"),
                                                     floor_div(F.col(hi_col) - F.col(lo_col) - 1, chunk))))
              .withColumn("_from", F.col(lo_col) + 1 + F.col("_c") * chunk)
              .withColumn("_to", F.least(F.col(hi_col), F.col("_from") + chunk - 1)))
    # Spread the chunks over tasks before expanding them into offsets.
    spread = chunks.repartition(F.col("_from"))
    return (spread.withColumn(name, F.explode(F.sequence("_from", "_to")))
            .drop("_c", "_from", "_to"))


def merged_ranges(ranges: DataFrame, key_cols: list[str]) -> DataFrame:
    """Ranges ``(start_offset, end_offset]`` with those that overlap or touch joined into one; empty ones go."""
    w = Window.partitionBy(*key_cols).orderBy("start_offset", "end_offset")
    reach = F.max("end_offset").over(w.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.when(F.col("start_offset") <= reach, 0).otherwise(1)
    return (ranges.where(F.col("end_offset") > F.col("start_offset")).select(*key_cols, "start_offset", "end_offset")
            .withColumn("_apart", apart).withColumn("_part", F.sum("_apart").over(w))
            .groupBy(*key_cols, "_part").agg(F.min("start_offset").alias("start_offset"), F.max("end_offset").alias("end_offset"))
            .drop("_part"))


def uncovered_ranges(records: DataFrame, bounds: DataFrame, key_cols: list[str]) -> DataFrame:
    """Offset ranges ``(lo, hi]`` inside each key's ``(range_lo, range_hi]`` that no record covers.

    ``records`` has ``start_offset, end_offset`` per key; ``bounds`` has ``range_lo, range_hi``.
    Runs on the ledger (one row per window), not on messages.
    """
    recs = (records.where(F.col("end_offset") > F.col("start_offset"))
            .select(*key_cols, "start_offset", "end_offset"))
    inside = (recs.join(bounds, key_cols)
              .where((F.col("end_offset") > F.col("range_lo")) & (F.col("start_offset") < F.col("range_hi")))
              .select(*key_cols, F.greatest("start_offset", "range_lo").alias("s"),
                      F.least("end_offset", "range_hi").alias("e")))
    w = Window.partitionBy(*key_cols).orderBy("s", "e")
    reach = (inside.withColumn("_prev_reach", F.max("e").over(w.rowsBetween(Window.unboundedPreceding, -1))))
    holes_mid = (reach.join(bounds, key_cols)
                 .withColumn("_lo", F.coalesce(F.col("_prev_reach"), F.col("range_lo")))
                 .where(F.col("s") > F.col("_lo"))
                 .select(*key_cols, F.col("_lo").alias("lo"), F.col("s").alias("hi")))
    last = inside.groupBy(*key_cols).agg(F.max("e").alias("_reach"))
    holes_end = (bounds.join(last, key_cols, "left")
                 .withColumn("lo", F.coalesce(F.col("_reach"), F.col("range_lo")))
                 .where(F.col("range_hi") > F.col("lo"))
                 .select(*key_cols, "lo", F.col("range_hi").alias("hi")))
    return holes_mid.unionByName(holes_end)
