"""Stored progress: ledger, commit log, delivered ranges and staged batches as append-only Parquet tables.

Ledger and commit log are laid out as ``group_name=<group>``, so every progress query prunes to its own consumer
group, and each group appends through its own write path. An append is a few files ordered by table, however many
tables there are. Folders of the older layout, with one folder for each table, are still read.

A run stages a batch's messages first, then appends its ledger records, delivers the stored messages, and
last appends what it delivered. After a crash the staged messages go out as they were first read. Delivered
offsets are kept as ranges, so a window that could not be sent stays visible behind later deliveries; the
commit log holds the highest delivered offset, and a commit below the stored position is refused.

Staged folders are not needed once their batch is delivered; ``delivered_batches`` lists those that may expire.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import progress as prog
from tidemark.operators.intervals import merged_ranges
from tidemark.operators.ledger import LEDGER_COLUMNS
from tidemark.operators.progress import KEY, committed_positions, resume_points
from tidemark.session import path_exists

LEDGER_SCHEMA = ("table_name string, group_name string, window_id long, window_start timestamp, "
                 "window_end timestamp, start_offset long, end_offset long, row_count long, "
                 "written_at timestamp")
COMMIT_SCHEMA = ("table_name string, group_name string, commit_seq long, batch_start_offset long, "
                 "committed_offset long, committed_at timestamp")

CHANGED_SCHEMA = ("table_name string, group_name string, window_id long, start_offset long, end_offset long, "
                  "row_count long, current_count long, reported_at timestamp")
DELIVERED_SCHEMA = "table_name string, group_name string, start_offset long, end_offset long"
BATCH_SCHEMA = ("group_name string, batch long, first_window long, last_window long, path string, state string, "
                "written_at timestamp")
GRID_SCHEMA = ("table_name string, group_name string, first_window long, origin_us long, size_s long, jump_s long, "
               "delay_s long, bounds string")


@dataclass(frozen=True)
class StagedBatch:
    """A batch of windows whose messages are stored as they were first read."""

    group_name: str
    number: int
    first_window: int
    last_window: int
    path: str


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


class ProgressStore:
    """Ledger and commit log of one deployment, under a root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.ledger_path = f"{self.root}/ledger_records"
        self.commits_path = f"{self.root}/commit_records"
        self.changed_path = f"{self.root}/changed_windows"
        self.delivered_path = f"{self.root}/delivered_ranges"
        self.batches_path = f"{self.root}/batches"
        self.grids_path = f"{self.root}/grids"

    def ledger(self) -> DataFrame:
        return self._records(self.ledger_path, f"{self.root}/ledger", LEDGER_SCHEMA)

    def commits(self) -> DataFrame:
        return self._records(self.commits_path, f"{self.root}/commits", COMMIT_SCHEMA)

    def _records(self, path: str, older: str, schema: str) -> DataFrame:
        found = read_or_empty(self.spark, path, schema)
        if path_exists(self.spark, older):
            found = found.unionByName(self.spark.read.schema(schema).parquet(older))
        return found

    def is_new(self) -> bool:
        """Whether no ledger was stored here yet."""
        return not any(path_exists(self.spark, p) for p in (self.ledger_path, f"{self.root}/ledger"))

    def resume_points(self) -> DataFrame:
        """Where each table and group continues, fixed at this moment.

        Writing to a folder makes Spark recompute cached plans that read it, so the points are
        checkpointed: a run that appends ledger records later keeps the progress it started from.
        """
        return resume_points(self.ledger()).checkpoint()

    def seed(self, ledger: DataFrame | None = None, commits: DataFrame | None = None) -> "ProgressStore":
        """Start from existing progress tables (for example ones written by an earlier deployment)."""
        if ledger is not None:
            self._write(ledger.select(*LEDGER_COLUMNS, "written_at"), self.ledger_path)
        if commits is not None:
            self._write(commits.select(*COMMIT_SCHEMA_COLUMNS), self.commits_path)
            upto = committed_positions(commits).select(*KEY, F.lit(-1).cast("long").alias("start_offset"), F.col("committed").alias("end_offset"))
            self._append_ranges(upto)
        return self

    def append_ledger(self, records: DataFrame) -> None:
        """Append the ledger records of a run, stamped with the time they were written."""
        out = records.select(*LEDGER_COLUMNS).withColumn("written_at", F.current_timestamp())
        self._write(out, self.ledger_path)

    # ---- staged batches --------------------------------------------------------------------------
    def _batches(self, group_name: str) -> DataFrame:
        return read_or_empty(self.spark, self.batches_path, BATCH_SCHEMA).where(F.col("group_name") == group_name)

    def _note_batch(self, batch: StagedBatch, state: str) -> None:
        row = [(batch.group_name, batch.number, batch.first_window, batch.last_window, batch.path, state)]
        self.spark.createDataFrame(row, BATCH_SCHEMA.rsplit(", ", 1)[0]).withColumn("written_at", F.current_timestamp()) \
            .coalesce(1).write.mode("append").parquet(self.batches_path)

    def stage(self, group_name: str, first: int, last: int, messages: DataFrame, records: DataFrame) -> StagedBatch:
        """Store the messages and ledger records of windows ``first .. last``; the note written last makes them count."""
        number = self._batches(group_name).agg(F.max("batch")).first()[0]
        batch = StagedBatch(group_name, 0 if number is None else number + 1, first, last, f"{self.root}/staged/{uuid.uuid4().hex}")
        messages.write.parquet(f"{batch.path}/messages")
        records.write.parquet(f"{batch.path}/ledger")
        self._note_batch(batch, "staged")
        return batch

    def open_batches(self, group_name: str) -> list[StagedBatch]:
        """Staged batches that have not been delivered, oldest first."""
        rows = self._batches(group_name).groupBy("batch", "first_window", "last_window", "path").agg(
            F.max(F.col("state") == "delivered").alias("done")).where("NOT done").orderBy("batch").collect()
        return [StagedBatch(group_name, r["batch"], r["first_window"], r["last_window"], r["path"]) for r in rows]

    def next_window(self, group_name: str) -> int:
        """The window after the last staged one; 0 if none was staged."""
        last = self._batches(group_name).agg(F.max("last_window")).first()[0]
        return 0 if last is None else last + 1

    def delivered_batches(self, group_name: str) -> DataFrame:
        """Batches that were delivered; their staged folders (``path``) are no longer needed."""
        return self._batches(group_name).where("state = 'delivered'").drop("state")

    def deliver(self, batch: StagedBatch, sink) -> None:
        """Record, send and commit a staged batch. A rerun repeats only what the last try did not finish."""
        read = self.spark.read
        records = read.parquet(f"{batch.path}/ledger")
        known = self.ledger().where(F.col("group_name") == batch.group_name).select(*KEY, "window_id")
        self.append_ledger(records.join(known, [*KEY, "window_id"], "left_anti"))
        sink(read.parquet(f"{batch.path}/messages"), batch.number)
        self.append_delivered(records)
        self._note_batch(batch, "delivered")

    # ---- delivered ranges ------------------------------------------------------------------------
    def _append_ranges(self, ranges: DataFrame) -> None:
        merged_ranges(ranges, KEY).write.mode("append").parquet(self.delivered_path)

    def append_delivered(self, ranges: DataFrame) -> None:
        """Store offsets ``(start_offset, end_offset]`` as delivered, and commit the highest of each table and group."""
        self._append_ranges(ranges)
        self.append_commits(ranges.groupBy(*KEY).agg(F.max("end_offset").alias("committed_offset"))
                            .join(committed_positions(self.commits()), KEY, "left")
                            .select(*KEY, F.greatest("committed_offset", "committed").alias("committed_offset")))

    def delivered(self) -> DataFrame:
        """Delivered offsets as the fewest ranges ``(start_offset, end_offset]`` per table and group."""
        return merged_ranges(read_or_empty(self.spark, self.delivered_path, DELIVERED_SCHEMA), KEY)

    def pending(self) -> DataFrame:
        """Recorded offsets ``(lo, hi]`` that were never delivered, refused windows behind later deliveries included."""
        return prog.undelivered_ranges(self.ledger(), self.delivered())

    def lag(self) -> DataFrame:
        """Undelivered messages and windows per table and group."""
        return prog.range_lag(self.ledger(), self.delivered())

    # ---- grid versions ---------------------------------------------------------------------------
    def append_grids(self, versions: DataFrame) -> None:
        """Store the grid that each table and group follows from ``first_window`` on, which begins at ``origin_us``."""
        versions.write.mode("append").parquet(self.grids_path)

    def grids(self) -> DataFrame:
        """The newest grid version of each table and group whose grid was changed."""
        rest = [c.split()[0] for c in GRID_SCHEMA.split(", ")][2:]
        return (read_or_empty(self.spark, self.grids_path, GRID_SCHEMA).groupBy(*KEY)
                .agg(F.max_by(F.struct(*rest), "first_window").alias("v")).select(*KEY, "v.*"))

    def report_changed(self, windows: DataFrame) -> None:
        """List recorded, undelivered windows whose rows changed, so that their offsets no longer fit."""
        if not windows.isEmpty():
            windows.withColumn("reported_at", F.current_timestamp()).write.mode("append").parquet(self.changed_path)

    def changed_windows(self) -> DataFrame:
        """The windows reported as changed; each needs a decision on how its messages are to be sent."""
        return read_or_empty(self.spark, self.changed_path, CHANGED_SCHEMA)

    def append_commits(self, delivered: DataFrame) -> None:
        """Commit each (table, group)'s newest delivered offset; going back is an error.

        ``delivered`` has ``table_name, group_name, committed_offset``. Repeating the stored
        position is allowed (a retried commit).
        """
        stored = self.commits()
        pos = committed_positions(stored)
        seq = stored.groupBy(*KEY).agg(F.max("commit_seq").alias("_seq"))
        new = (delivered.groupBy(*KEY).agg(F.max("committed_offset").alias("committed_offset"))
               .join(pos, KEY, "left").join(seq, KEY, "left")).persist()
        bad = new.where(F.col("committed_offset") < F.col("committed")).limit(5).collect()
        if bad:
            raise ValueError("commit below the stored position for "
                             + ", ".join(f"{r['table_name']}/{r['group_name']}" for r in bad))
        out = new.select(
            *KEY, (F.coalesce(F.col("_seq"), F.lit(-1)) + 1).cast("long").alias("commit_seq"),
            F.coalesce(F.col("committed"), F.lit(-1)).cast("long").alias("batch_start_offset"),
            F.col("committed_offset").cast("long"), F.current_timestamp().alias("committed_at"))
        self._write(out, self.commits_path)
        new.unpersist()

    def _write(self, df: DataFrame, path: str) -> None:
        """Append under ``group_name=<group>``, one write per consumer group.

        Each group writes below its own folder, so streams of different groups can append at the
        same time without sharing a job's temporary output folder; readers still see both columns.
        """
        df = df.persist()
        groups = [r[0] for r in df.select("group_name").distinct().collect()]
        if not all(g is not None and re.fullmatch(r"[A-Za-z0-9_.-]+", g) for g in groups):
            df.repartition("table_name").sortWithinPartitions("table_name").write.mode("append").partitionBy("group_name").parquet(path)
        else:
            for g in groups:
                (df.where(F.col("group_name") == g).drop("group_name").repartition("table_name").sortWithinPartitions("table_name")
                 .write.mode("append").parquet(f"{path}/group_name={g}"))
        df.unpersist()


COMMIT_SCHEMA_COLUMNS = ["table_name", "group_name", "commit_seq", "batch_start_offset",
                         "committed_offset", "committed_at"]
