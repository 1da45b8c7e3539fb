"""How late rows arrive, to choose the delay a source table needs.

A row's arrival lag is ``inserted_at - created_at`` in seconds. A window is read at its end plus
the delay, so a row whose lag carries it past that point is missed by the export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.grid import micros_of
from tidemark.operators.stats import exact_quantiles, values_at_rank
from tidemark.plans.extract import ledger_only
from tidemark.plans.fleet import AS_OF, EXPORT_GRID, payments, fleet_source

DEFAULT_DELAY_S = 300


def lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """``source_db, lag_s`` for rows with a ``created_at``."""
    rows = payments(spark, data_dir).where(F.col("created_at").isNotNull())
    lag = (micros_of(F.col("inserted_at")) - micros_of(F.col("created_at"))) / F.lit(1e6)
    return rows.select("source_db", lag.alias("lag_s"))


def arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per database: rows, exact p50/p99/max lag, and the share later than the default delay."""
    lg = lags(spark, data_dir).persist()
    q = exact_quantiles(lg, ["source_db"], "lag_s", ["0.5", "0.99"])
    piv = q.groupBy("source_db").agg(
        F.max(F.when(F.col("q") == "0.5", F.col("value"))).alias("p50_lag_s"),
        F.max(F.when(F.col("q") == "0.99", F.col("value"))).alias("p99_lag_s"))
    agg = lg.groupBy("source_db").agg(
        F.count(F.lit(1)).alias("rows"), F.max("lag_s").alias("max_lag_s"),
        F.avg(F.when(F.col("lag_s") > DEFAULT_DELAY_S, 1.0).otherwise(0.0)).alias("late_share"))
    return agg.join(piv, "source_db").select("source_db", "rows", "p50_lag_s", "p99_lag_s", "max_lag_s",
                                             "late_share")


def approx_arrival_lag_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per database: exact row count and sketch-based lag quantiles (rank error about 1/accuracy)."""
    qs = [0.5, 0.9, 0.99, 0.999]
    agg = lags(spark, data_dir).groupBy("source_db").agg(
        F.count(F.lit(1)).alias("rows"), F.percentile_approx("lag_s", qs, accuracy).alias("_q"))
    names = ["q50_s", "q90_s", "q99_s", "q999_s"]
    return agg.select("source_db", "rows", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def delay_recommendation(spark: SparkSession, data_dir: str, max_late_per_mille: int = 1) -> DataFrame:
    """Smallest whole-minute delay with at most ``max_late_per_mille``/1000 of rows arriving too late.

    A row's first window is the earliest one ending at or after ``created_at`` on the hourly
    closed export grid; it is late under delay D when ``inserted_at > window_end + D``. With ``n``
    rows and ``m = floor(n * per_mille / 1000)`` allowed late rows, the delay must cover the wait
    at rank ``n - m``: ``D = ceil(wait / 60)``. That rank is picked exactly with the range-partitioned
    numbering (no group is gathered in one task), then the late share is counted at ``D``.
    """
    g = EXPORT_GRID
    rows = payments(spark, data_dir).where(F.col("created_at").isNotNull())
    k_lo, _ = g.window_range(micros_of(F.col("created_at")))
    end_us = F.lit(g.start_us + g.size_us) + F.greatest(k_lo, F.lit(0)) * F.lit(g.jump_us)
    wait = rows.select("source_db", ((micros_of(F.col("inserted_at")) - end_us) / F.lit(1e6)).alias("wait_s")).persist()
    allowed = lambda n: F.call_function("div", n * max_late_per_mille, F.lit(1000))
    at = values_at_rank(wait, ["source_db"], "wait_s", lambda n: n - allowed(n))
    pick = at.select("source_db", F.greatest(F.ceil(F.col("value") / 60.0), F.lit(0)).cast("long").alias("delay_min"))
    share = (wait.join(pick, "source_db").groupBy("source_db", "delay_min").agg(
        F.avg(F.when(F.col("wait_s") > F.col("delay_min") * 60, 1.0).otherwise(0.0)).alias("late_share")))
    return share.select("source_db", "delay_min", "late_share")


def window_volume_forecast(spark: SparkSession, data_dir: str, history_days: int = 7) -> DataFrame:
    """Expected messages per hourly export window per database and hour of day.

    Learns from every due window (empty ones count as zero): the mean and an upper (p95) level of
    messages per window for each hour of the day, weighting the last ``history_days`` days by
    themselves as the recent level. ``suggested_partitions`` sizes a run at 100,000 messages per
    task from the p95 level.
    """
    led = ledger_only(fleet_source(payments(spark, data_dir)), EXPORT_GRID, AS_OF, "export")
    last_start = EXPORT_GRID.window_start(EXPORT_GRID.due_windows(AS_OF) - 1)
    recent_from = F.lit(last_start) - F.expr(f"INTERVAL {history_days * 86400} SECONDS")
    hour = F.pmod(F.call_function("div", F.unix_micros("window_start"), F.lit(3_600_000_000)), F.lit(24))
    per = led.select(F.regexp_replace("table_name", r"\.dbo\.payments$", "").alias("source_db"),
                     hour.cast("int").alias("hour_of_day"), "window_start", "row_count")
    out = per.groupBy("source_db", "hour_of_day").agg(
        F.count(F.lit(1)).alias("windows"),
        F.avg("row_count").alias("mean_messages"),
        F.avg(F.when(F.col("window_start") >= recent_from, F.col("row_count"))).alias("recent_mean_messages"),
        F.percentile_approx("row_count", 0.95, 1000).cast("long").alias("p95_messages"),
        F.max("row_count").alias("max_messages"))
    return out.withColumn("suggested_partitions",
                          F.greatest(F.lit(1), F.ceil(F.col("p95_messages") / 100_000)).cast("long"))
