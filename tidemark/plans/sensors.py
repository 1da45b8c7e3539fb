"""Device readings as a second source: a single table with nested and non-finite values.

``sensor_readings`` is exported as the source table ``sensor_readings`` with ``read_at`` as the
window column and ``reading_id`` as the key. Its payloads carry a nested ``location`` object, a
``tags`` array and doubles that may be NaN or infinite (encoded as the strings "NaN"/"Infinity").
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.grid import WindowGrid
from tidemark.operators.windows import assign_windows, due_window_grid
from tidemark.plans.extract import export, window_counts
from tidemark.plans.options import job_config
from tidemark.sources.tables import Source

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 11, 1, tzinfo=UTC)
LIVE_GRID = WindowGrid.of("2026-10-01", 60, 60, 300, "closed")
HOURLY_GRID = WindowGrid.of("2026-10-01", 3600, 3600, 300, "closed")
TABLE = "sensor_readings"


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/sensor_readings.parquet")


def sensor_source(rows: DataFrame) -> Source:
    return Source(rows, "read_at", ("reading_id",), F.lit(TABLE))


def delay_gate(spark: SparkSession, data_dir: str,
               as_of=dt.datetime(2026, 10, 15, 12, 0, tzinfo=UTC), grid: WindowGrid = LIVE_GRID) -> DataFrame:
    """Windows released at the clock ``as_of`` (end + delay passed), with message counts, empty included."""
    n = grid.due_windows(as_of)
    counts = window_counts(sensor_source(readings(spark, data_dir)), grid, 0, n - 1).drop("table_name")
    return (due_window_grid(spark, grid, 0, n - 1).join(counts, "window_id", "left")
            .select("window_id", "window_start", "window_end",
                    F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("messages")))


def dense_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings numbered 0, 1, 2, ... by hourly window, then time, then reading id."""
    run = export(sensor_source(readings(spark, data_dir)), HOURLY_GRID, AS_OF, "hourly",
                 carry=("reading_id",))
    return run.messages.select("offset", "window_id", "reading_id")


def sensor_backfill_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly half-open windows from the configured millisecond start, as numbered JSON messages."""
    cfg = job_config(spark.read.parquet(f"{data_dir}/extract_jobs.parquet"), "sensor-hourly")
    run = export(sensor_source(readings(spark, data_dir)), cfg.grid, AS_OF, cfg.group_name)
    return run.messages.select("offset", "window_id", "values")


def late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gateway readings that arrived after their one-minute window was released, once for each window they missed."""
    rows = spark.read.parquet(f"{data_dir}/gateway_readings.parquet")
    framed = assign_windows(rows, "read_at", LIVE_GRID, 0, LIVE_GRID.due_windows(AS_OF) - 1)
    released = F.col("window_end") + F.expr(f"INTERVAL {LIVE_GRID.delay_s} SECONDS")
    return framed.withColumn("released_at", released).where("arrived_at > released_at").select(
        "reading_id", "window_id", "device_id", "read_at", "arrived_at", "released_at")
