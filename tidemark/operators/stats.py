"""Skew-safe statistics: exact quantiles and top-k per group.

Exact quantiles rank values with the same range-partitioned numbering as message offsets, so a
group holding a third of all rows is still spread over many tasks. Top-k runs in two stages: the
top k within (group, salt bucket), then the top k of those per group.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.offsets import number_messages

TOP_K_SALT_BUCKETS = 64


def exact_quantiles(df: DataFrame, group_cols: list[str], value_col: str, qs: list[str]) -> DataFrame:
    """Per group and quantile ``q`` (given as decimal text, e.g. ``"0.99"``): the smallest value with
    at least ``q`` of the group's rows at or below it. Returns ``group_cols, q, value, rows``."""
    vals = df.select(*group_cols, value_col).where(F.col(value_col).isNotNull())
    numbered = number_messages(vals, group_cols, [value_col], payload_col=None)
    counts = numbered.window_counts().withColumnRenamed("row_count", "rows").persist()
    ranked = numbered.with_offsets(counts.withColumn("start_offset", F.lit(0)), name="_rank")
    targets = None
    for q in qs:
        f = Fraction(q)
        t = counts.select(*group_cols, "rows", F.lit(q).alias("q"),
                          F.greatest(F.lit(1), F.call_function("div", F.col("rows") * f.numerator
                                                               + (f.denominator - 1), F.lit(f.denominator)))
                          .cast("long").alias("_rank"))
        targets = t if targets is None else targets.unionByName(t)
    picked = ranked.join(targets, group_cols + ["_rank"])
    return picked.select(*group_cols, "q", F.col(value_col).alias("value"), "rows")


def values_at_rank(df: DataFrame, group_cols: list[str], value_col: str, rank_of) -> DataFrame:
    """Per group, the value at a 1-based rank in ascending order; ``rank_of(rows)`` gives the rank
    from the group's row count. Returns ``group_cols, value, rows``."""
    vals = df.select(*group_cols, value_col).where(F.col(value_col).isNotNull())
    numbered = number_messages(vals, group_cols, [value_col], payload_col=None)
    counts = numbered.window_counts().withColumnRenamed("row_count", "rows").persist()
    ranked = numbered.with_offsets(counts.withColumn("start_offset", F.lit(0)), name="_rank")
    targets = counts.select(*group_cols, "rows", rank_of(F.col("rows")).cast("long").alias("_rank"))
    picked = ranked.join(targets, group_cols + ["_rank"])
    return picked.select(*group_cols, F.col(value_col).alias("value"), "rows")


def top_k(df: DataFrame, group_cols: list[str], order: list[Column], k: int, salt_cols: list[str],
          rank_name: str = "rank", buckets: int = TOP_K_SALT_BUCKETS) -> DataFrame:
    """The first ``k`` rows of each group by ``order`` (which must be a total order), ranked 1..k."""
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_cols), F.lit(buckets)))
    first = (salted.withColumn("_r", F.row_number().over(
        Window.partitionBy(*group_cols, "_salt").orderBy(*order))).where(F.col("_r") <= k)
             .drop("_r", "_salt"))
    return (first.withColumn(rank_name, F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order)))
            .where(F.col(rank_name) <= k))
