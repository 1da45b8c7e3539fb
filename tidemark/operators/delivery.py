"""Delivery of numbered messages: chunks, topic records, global order, merges and file sinks.

Messages are ``table_name, group_name, offset, window_id, values`` rows. A topic record carries the
payload as ``value`` and nothing else (no key, no headers); delivery is at least once, so the
receiving side removes duplicates by ``(table_name, offset)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.grid import WindowGrid, floor_div
from tidemark.session import path_exists


def chunk(messages: DataFrame, rows_per_chunk: int, start: int = -1) -> DataFrame:
    """Cut a batch ``(start, ...]`` into consecutive chunks of ``rows_per_chunk`` messages.

    ``chunk_id = (offset - start - 1) div rows_per_chunk``; the last chunk may be short. The
    result is range-partitioned by chunk, so each chunk is written by one task in offset order.
    """
    if rows_per_chunk <= 0:
        raise ValueError("chunk size must be positive")
    out = messages.withColumn("chunk_id", floor_div(F.col("offset") - F.lit(start + 1), rows_per_chunk))
    return out.repartitionByRange("table_name", "chunk_id").sortWithinPartitions("table_name", "offset")


def topic_records(messages: DataFrame, topic: str) -> DataFrame:
    """Records for a Kafka-style sink: the payload is renamed from ``values`` to ``value``."""
    return messages.withColumn("topic", F.lit(topic)).withColumnRenamed("values", "value")


def write_topic(records: DataFrame, bootstrap_servers: str, topic: str | None = None) -> None:
    """Write records to Kafka (needs the Spark Kafka connector on the classpath)."""
    w = records.select("value", *(["topic"] if topic is None else [])).write.format("kafka") \
        .option("kafka.bootstrap.servers", bootstrap_servers)
    if topic is not None:
        w = w.option("topic", topic)
    w.save()


def global_positions(messages: DataFrame, single_writer: bool = False, in_order: bool = False) -> DataFrame:
    """Rank every message from 0 over all tables, ordered by table then offset.

    Offsets are dense from 0 per table, so a message's position is the number of messages in the
    tables before it plus its offset: a running sum over the per-table counts (one row per table),
    with no sort of the messages themselves. The result is range-partitioned by position, so
    partitions are ordered and each is sorted; ``single_writer`` instead delivers the whole stream
    through one task, for a sink that needs one totally ordered writer. Numbered messages of one consumer group lie in
    this order already; with ``in_order`` they stay where they are and aren't shuffled again.
    """
    sizes = messages.groupBy("table_name").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("table_name").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.withColumn("_base", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    out = messages.join(F.broadcast(bases) if in_order else bases, "table_name")
    out = out.withColumn("position", (F.col("_base") + F.col("offset")).cast("long")).drop("_base")
    if single_writer:
        return out.repartition(1).sortWithinPartitions("position")
    if in_order:
        return out
    return out.repartitionByRange("position").sortWithinPartitions("position")


def merge_first_wins(held: DataFrame, replayed: DataFrame, key: list[str]) -> DataFrame:
    """Held messages plus replayed ones whose key is not held; a held key keeps its payload."""
    return held.unionByName(replayed.join(held.select(*key), key, "left_anti"))


def write_window_files(messages: DataFrame, grid: WindowGrid, path: str) -> None:
    """Write messages to a folder partitioned by table and day.

    Rewriting a window (a retry, a replay) replaces its rows instead of adding copies: the days being written are
    overwritten, together with what the folder already holds for their other windows. The messages keep their
    partitioning: numbered messages are range-partitioned in offset order, so each task writes a
    few contiguous days and a hot day is spread over several tasks instead of one.
    """
    out = messages.withColumn("day", grid.window_day_col(F.col("window_id")))
    if path_exists(messages.sparkSession, path):
        written = out.select("table_name", "day", "window_id").distinct().persist()
        held = messages.sparkSession.read.schema(out.schema).parquet(path).select(*out.columns)
        out = out.unionByName(held.join(written.select("table_name", "day").distinct(), ["table_name", "day"], "left_semi")
                              .join(written, ["table_name", "window_id"], "left_anti"))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("table_name", "day").parquet(path))


def reconcile(delivered: DataFrame, expected: DataFrame) -> DataFrame:
    """Compare delivered records (``table_name, offset, value``) with the expected messages.

    One row per (table, offset) with a problem: ``missing`` (no copy), ``mismatch`` (a copy whose
    payload differs) or ``duplicate`` (more than one copy); ``copies`` counts delivered copies.
    """
    got = delivered.groupBy("table_name", "offset").agg(
        F.count(F.lit(1)).alias("copies"), F.collect_set("value").alias("_payloads"))
    exp = expected.select("table_name", "offset", F.col("values").alias("_expected"))
    j = exp.join(got, ["table_name", "offset"], "full_outer")
    copies = F.coalesce(F.col("copies"), F.lit(0)).cast("long")
    mismatch = F.col("_expected").isNull() | (F.size(F.array_remove("_payloads", F.col("_expected"))) > 0)
    problem = (F.when(copies == 0, "missing").when(mismatch, "mismatch")
               .when(copies > 1, "duplicate"))
    return (j.withColumn("problem", problem).withColumn("copies", copies)
            .where(F.col("problem").isNotNull()).select("table_name", "offset", "problem", "copies"))


def dedup_delivered(records: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Keep one copy of each delivered record per ``(table_name, offset)`` (batch or stream)."""
    return records.dropDuplicates(key or ["table_name", "offset"])
