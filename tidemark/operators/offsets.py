"""Dense offsets: number messages 0, 1, 2, ... per table and group, by window, then a sort order.

A window may hold a third of all rows, and one exact row may be repeated that often, so a
``row_number()`` partitioned by window (one task per window) is not used. Instead:

1. Messages are range-partitioned on the sort order and sorted within partitions. Range bounds come
   from sampling, so hot windows and hot timestamps split over many tasks. The last part of the key is
   a number of each source row, so copies of one row split too. This is the only shuffle of payloads.
2. ``monotonically_increasing_id`` then gives each message its partition and its position in that
   partition. A small table of per-(partition, window) counts, with a running sum over partitions,
   turns positions into ranks within each window.

Jobs that read the same rows on different grids share one sorted copy (``number_in_windows``): rows are copied into
windows where they lie, and only counts per partition and window are shuffled.

The sorted rows are persisted so the counts and the offsets come from the same read; recomputing
a lost block gives the same rows, since copies of a row may swap places without changing the result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.encode import json_text

# Column with a source row that is to become the payload. It is encoded once, after the shuffle.
UNENCODED = "_unencoded"
# Share of all messages from which those that are equal in all but their payload may be split over tasks.
SPLIT_SHARE = 0.001
# Column with a number of each source row, which splits copies of one row over tasks.
ROW = "_row"
# Characters of the payload that join the range-partitioning key. The bound keeps the sample of keys
# that Spark gathers on the driver small. Longer payloads that are equal so far stay in one task.
RANGE_KEY_PAYLOAD_CHARS = 1000
# Partition bases are broadcast up to this many rows (about 100 bytes each), else Spark chooses the join.
MAX_BROADCAST_BASES = 500_000
_LOCAL_BITS = 33
_LOCAL_MASK = (1 << _LOCAL_BITS) - 1


@dataclass
class Numbered:
    """Messages sorted and positioned, ready to take offsets from per-window start offsets."""

    rows: DataFrame
    blocks: DataFrame
    group_cols: list[str]

    def release(self) -> None:
        """Drop the cached rows once the messages have been written."""
        self.rows.unpersist()
        self.blocks.unpersist()

    def window_counts(self) -> DataFrame:
        """Messages per group (table, consumer group, window), copies included."""
        return self.blocks.groupBy(*self.group_cols).agg(F.sum("_n").alias("row_count"))

    def with_offsets(self, start_offsets: DataFrame, name: str = "offset") -> DataFrame:
        """Give each message ``start_offset + rank`` (rank from 1 within its group).

        ``start_offsets`` has the group columns and ``start_offset``; groups missing from it lose
        their messages (an inner join), which callers use to keep only recorded windows.
        """
        return self._numbered(self.blocks, self.group_cols, start_offsets, name)

    def with_running_offsets(self, bases: DataFrame, keys: list[str], name: str = "offset") -> DataFrame:
        """Number all messages of each ``keys`` group in one run from ``start_offset + 1``, over window bounds.

        ``keys`` are the first of the group columns. The bases are then one row per partition and table, not per window.
        """
        blocks = self.blocks.groupBy("_pid", *keys).agg(F.sum("_n").alias("_n"), F.min("_first").alias("_first"))
        return self._numbered(blocks, keys, bases, name)

    def _numbered(self, blocks: DataFrame, keys: list[str], start_offsets: DataFrame, name: str) -> DataFrame:
        before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
        base = (blocks.join(start_offsets.select(*keys, "start_offset"), keys)
                .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
                .select("_pid", *keys, (F.col("start_offset") + F.col("_before") - F.col("_first") + F.lit(1)).alias("_base")))
        if blocks.count() <= MAX_BROADCAST_BASES:
            base = F.broadcast(base)
        out = self.rows.join(base, ["_pid", *keys])
        return out.withColumn(name, (F.col("_base") + F.col("_local")).cast("long")).drop("_pid", "_local", "_base")


def number_messages(msgs: DataFrame, group_cols: list[str], order_cols: list[str],
                    payload_col: str | None = "values") -> Numbered:
    """Sort messages by ``group_cols + order_cols`` (payload last as the final tie-break).

    ``msgs`` should hold only the columns that the caller needs downstream, and may hold ``ROW``, a number of each
    source row that stays the same if the source is read again; without it, Spark numbers the rows as it reads them.
    Instead of the payload it may hold ``UNENCODED``, the row to encode as JSON. Spark reads its input twice, to sample
    and to shuffle it, so rows that are encoded afterwards are encoded once instead of twice.
    """
    if ROW not in msgs.columns:
        msgs = msgs.withColumn(ROW, F.monotonically_increasing_id())
    order = [F.col(f"`{c}`") for c in [*group_cols, *(c for c in order_cols if c != payload_col)]]
    range_key, full_order = [*order, F.col(ROW)], order
    if payload_col:
        late = UNENCODED in msgs.columns
        payload = json_text(F.col(UNENCODED)) if late else F.col(f"`{payload_col}`")
        whole = F.length(payload) <= RANGE_KEY_PAYLOAD_CHARS
        ties = [F.substring(payload, 1, RANGE_KEY_PAYLOAD_CHARS), F.when(whole, F.col(ROW))]
        if late:
            # Few messages are equal in all but their payload; they stay together, and only frequent ones need it here.
            frequent = _frequent(msgs, order)
            ties = [F.when(F.xxhash64(*order).isin(frequent), t) for t in ties] if frequent else []
        range_key = [*order, *ties]
        full_order = [*order, F.col(f"`{payload_col}`")]
    shuffled = msgs.repartitionByRange(*range_key)
    if payload_col and late:
        shuffled = shuffled.withColumn(payload_col, payload).drop(UNENCODED)
    ordered = shuffled.sortWithinPartitions(*full_order).drop(ROW)
    rows = (ordered.withColumn("_rid", F.monotonically_increasing_id())
            .withColumn("_pid", F.shiftright(F.col("_rid"), _LOCAL_BITS))
            .withColumn("_local", F.col("_rid").bitwiseAND(F.lit(_LOCAL_MASK)))
            .drop("_rid")
            .persist(StorageLevel.MEMORY_AND_DISK))
    blocks = (rows.groupBy("_pid", *group_cols)
              .agg(F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first"))
              .persist())
    return Numbered(rows, blocks, list(group_cols))


def _frequent(msgs: DataFrame, order: list[Column]) -> list[int]:
    """Hashes of the sort keys that more than SPLIT_SHARE of all messages have, and perhaps of some others."""
    return msgs.select(F.xxhash64(*order).alias("key")).freqItems(["key"], SPLIT_SHARE).first()[0] or []


def number_in_windows(framed: DataFrame) -> tuple[DataFrame, Numbered]:
    """Number messages 0, 1, 2, ... per table and window from rows that ``number_messages`` has sorted per table.

    ``framed`` has the sorted rows copied into windows, in the partitions where they lie: ``table_name, window_id, _pid, _local``
    and the payload. Returns the messages with their ``offset``, and what counts them per ``table_name, window_id``.
    """
    blocks = framed.groupBy("_pid", "table_name", "window_id").agg(F.count(F.lit(1)).alias("_n")).persist()
    before = lambda keys, order: F.coalesce(F.sum("_n").over(
        Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # A message's offset is its place in the partition plus a shift. The shift grows only at windows that other partitions
    # hold too, so each partition and table needs a few of them, however many windows there are.
    shifts = (blocks.withColumn("_shift", before(["table_name"], ["window_id", "_pid"]) - before(["_pid"], ["table_name", "window_id"]))
              .groupBy("_pid", "table_name", "_shift").agg(F.min("window_id").alias("_from"))
              .groupBy("_pid", "table_name").agg(F.collect_list(F.struct("_from", "_shift")).alias("_shifts")))
    placed = (framed.sortWithinPartitions("table_name", "window_id", "_local")
              .withColumn("_place", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOCAL_MASK))))
    shift = F.expr("array_max(transform(filter(_shifts, s -> s._from <= window_id), s -> s._shift))")
    messages = (placed.join(F.broadcast(shifts), ["_pid", "table_name"]).withColumn("offset", (F.col("_place") + shift).cast("long"))
                .drop("_pid", "_local", "_place", "_shifts"))
    return messages, Numbered(framed, blocks, ["table_name", "window_id"])
