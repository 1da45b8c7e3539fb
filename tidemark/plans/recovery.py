"""Jobs over stored progress: lag, integrity, lookups, replay, resume and incremental runs.

They read the fleet's ledger (``offset_ledger``) and commit log (``commit_log``) next to the source
tables. Ledger rows repeated identically (retried writes) count once everywhere.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.encode import json_of
from tidemark.functions.grid import WindowGrid
from tidemark.operators import progress as prog
from tidemark.operators.intervals import uncovered_ranges
from tidemark.operators.ledger import KEY, LEDGER_COLUMNS
from tidemark.operators.offsets import ROW, number_messages
from tidemark.operators.windows import group_windows
from tidemark.plans.extract import MESSAGE_COLUMNS, export_groups, ledger_only, window_counts
from tidemark.plans.fleet import (AS_OF, EXPORT_GRID, GROUP_GRIDS, fleet_source, group_grids, payments,
                                  table)
from tidemark.plans.regrid import change_grid, continue_on_grid
from tidemark.plans.replay import redeliver, replay_groups
from tidemark.plans.state import ProgressStore
from tidemark.session import fresh_state_dir, path_exists
from tidemark.sources.tables import per_database_tables, row_number

ARCHIVE_GRID = WindowGrid.of("2026-10-01", 3600, 3600, 96 * 3600)
RUN_AS_OF = dt.datetime(2026, 11, 1, 6, 0, tzinfo=dt.timezone.utc)


def ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "offset_ledger")


def commits(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "commit_log")


# ---- progress queries --------------------------------------------------------------------------
def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return prog.consumer_lag(ledger(spark, data_dir), commits(spark, data_dir))


def fleet_progress_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    last_due = prog.last_due_windows(spark, GROUP_GRIDS, AS_OF)
    return prog.fleet_progress(ledger(spark, data_dir).dropDuplicates(),
                               commits(spark, data_dir).dropDuplicates(), last_due)


def latest_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    return prog.latest_progress(ledger(spark, data_dir), commits(spark, data_dir))


def commit_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    return prog.commit_progress(commits(spark, data_dir))


def commit_regression_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return prog.commit_regressions(commits(spark, data_dir), ledger(spark, data_dir).dropDuplicates())


def ledger_compaction(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Collapse retried ledger writes and rewrite the ledger as a new, compacted table."""
    path = f"{state_dir or fresh_state_dir(spark, 'compact')}/ledger"
    compacted = prog.compact_ledger(ledger(spark, data_dir))
    compacted.repartition(*KEY).sortWithinPartitions(*KEY, "window_id").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*LEDGER_COLUMNS, "written_at")


def ledger_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return prog.ledger_issues(ledger(spark, data_dir))


def grid_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return prog.grid_consistency(ledger(spark, data_dir))


def offset_to_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return prog.offset_windows(commits(spark, data_dir), ledger(spark, data_dir))


def pending_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return prog.pending_offsets(ledger(spark, data_dir), commits(spark, data_dir))


# ---- rows against recorded windows -------------------------------------------------------------
def _rows_in_records(spark: SparkSession, data_dir: str, grids: dict[str, WindowGrid]) -> DataFrame:
    """(payments row, ledger record) pairs where the row lies in the record's window.

    One scan assigns every row to the windows of all groups; the (size-checked) ledger is then
    joined on table, group and window, and the row is checked against the record's own bounds.
    """
    rows = payments(spark, data_dir)
    named = rows.select(per_database_tables(rows, "source_db", ".dbo.payments").alias("table_name"),
                        "payment_id", "created_at", "inserted_at")
    led = ledger(spark, data_dir).dropDuplicates().persist()
    spans = {g: (0, -1) for g in grids}
    for r in led.groupBy("group_name").agg(F.max("window_id").alias("hi")).collect():
        if r["group_name"] in grids:
            spans[r["group_name"]] = (0, int(r["hi"]))
    framed = group_windows(named, "created_at", grids, spans)
    recs = led.select(*KEY, "window_id", "window_start", "window_end", "written_at")
    half_open = [g for g, grid in grids.items() if grid.bounds == "half_open"]
    inside_end = F.when(F.col("group_name").isin(half_open), F.col("created_at") < F.col("window_end")) \
        .otherwise(F.col("created_at") <= F.col("window_end"))
    return (framed.join(recs, KEY + ["window_id"])
            .where((F.col("created_at") >= F.col("window_start")) & inside_end))


def late_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that arrived after their window was read, so no recorded message holds them."""
    pairs = _rows_in_records(spark, data_dir, GROUP_GRIDS)
    return pairs.where(F.col("inserted_at") > F.col("written_at")).select(
        *KEY, "window_id", "payment_id", "created_at", "inserted_at", "written_at")


def missed_rows_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table and group: rows missed by arriving late, windows hit, and the missed share."""
    late = (_rows_in_records(spark, data_dir, GROUP_GRIDS)
            .where(F.col("inserted_at") > F.col("written_at"))
            .groupBy(*KEY, "window_id").agg(F.count(F.lit(1)).alias("_missed")))
    led = ledger(spark, data_dir).dropDuplicates()
    per = (led.join(late, KEY + ["window_id"], "left").groupBy(*KEY).agg(
        F.coalesce(F.sum("_missed"), F.lit(0)).cast("long").alias("missed"),
        F.count("_missed").alias("windows_hit"), F.sum("row_count").alias("_recorded")))
    total = F.col("_recorded") + F.col("missed")
    return per.select(*KEY, "missed", "windows_hit",
                      F.when(total > 0, F.col("missed") / total).otherwise(F.lit(0.0)).alias("share"))


def replay_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded windows whose row count differs from what the source holds for them now."""
    rows = payments(spark, data_dir)
    named = rows.select(per_database_tables(rows, "source_db", ".dbo.payments").alias("table_name"), "created_at")
    led = ledger(spark, data_dir).dropDuplicates().persist()
    spans = {g: (0, -1) for g in GROUP_GRIDS}
    for r in led.groupBy("group_name").agg(F.min("window_id").alias("lo"), F.max("window_id").alias("hi")).collect():
        if r["group_name"] in GROUP_GRIDS:
            spans[r["group_name"]] = (int(r["lo"]), int(r["hi"]))
    counts = (group_windows(named, "created_at", GROUP_GRIDS, spans)
              .groupBy(*KEY, "window_id").agg(F.count(F.lit(1)).alias("current_count")))
    out = (led.where(F.col("group_name").isin(list(GROUP_GRIDS))).join(counts, KEY + ["window_id"], "left")
           .withColumn("current_count", F.coalesce(F.col("current_count"), F.lit(0)).cast("long")))
    return out.where(F.col("current_count") != F.col("row_count")).select(
        *KEY, "window_id", "row_count", "current_count")


# ---- replay and recovery -----------------------------------------------------------------------
def _pending_records(led: DataFrame, pos: DataFrame) -> DataFrame:
    return (led.join(pos, KEY, "left")
            .withColumn("committed", F.coalesce(F.col("committed"), F.lit(-1)).cast("long"))
            .where(F.col("end_offset") > F.col("committed")))


def _check_covered(led: DataFrame, bounds: DataFrame) -> None:
    holes = uncovered_ranges(led, bounds, KEY).limit(3).collect()
    if holes:
        where = ", ".join(f"{h['table_name']}/{h['group_name']} ({h['lo']}, {h['hi']}]" for h in holes)
        raise ValueError(f"offsets not covered by any ledger window: {where}")


def recover_pending(spark: SparkSession, data_dir: str, grids: dict[str, WindowGrid],
                    state_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Redeliver each group's uncommitted messages with their original offsets.

    Returns the messages above each group's committed offset and the windows refused because
    their rows changed; an offset that no ledger window covers is an error.
    """
    source = fleet_source(payments(spark, data_dir))
    led = ledger(spark, data_dir).dropDuplicates().persist()
    pos = prog.committed_positions(commits(spark, data_dir))
    pending = _pending_records(led.where(F.col("group_name").isin(list(grids))), pos).persist()
    bounds = (led.groupBy(*KEY).agg(F.max("end_offset").alias("range_hi")).join(pos, KEY, "left")
              .select(*KEY, F.coalesce(F.col("committed"), F.lit(-1)).alias("range_lo"), "range_hi")
              .where(F.col("group_name").isin(list(grids))))
    _check_covered(led, bounds)
    r = replay_groups(source, grids, pending)
    msgs, changed = r.messages, r.changed
    msgs = (msgs.join(pending.select(*KEY, "committed").distinct(), KEY)
            .where(F.col("offset") > F.col("committed")).select(*MESSAGE_COLUMNS))
    if state_dir:
        changed.write.mode("append").parquet(f"{state_dir}/changed_windows")
    return msgs, changed


def replay_offsets(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """The export group's uncommitted range re-read from the source with its original offsets."""
    grid = group_grids(spark, data_dir)["export"]
    msgs, _ = recover_pending(spark, data_dir, {"export": grid},
                              state_dir or fresh_state_dir(spark, "replay"))
    return msgs


def crash_recovery(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """After a stop between delivery and commit: every group's uncommitted messages, as first sent."""
    msgs, _ = recover_pending(spark, data_dir, group_grids(spark, data_dir),
                              state_dir or fresh_state_dir(spark, "recovery"))
    return msgs


def resume_extract(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                   as_of=RUN_AS_OF) -> DataFrame:
    """Continue each stored (table, group) after its newest record: new windows and offsets."""
    grids = group_grids(spark, data_dir)
    store = ProgressStore(spark, state_dir or fresh_state_dir(spark, "resume"))
    store.seed(ledger=ledger(spark, data_dir).dropDuplicates())
    source = fleet_source(payments(spark, data_dir))
    run = export_groups(source, grids, as_of, progress=store.resume_points(), only_progress=True)
    store.append_ledger(run.ledger)
    return run.messages


def check_grids(stored: DataFrame, grids: dict[str, WindowGrid]) -> DataFrame:
    """(table, group) pairs whose stored ledger does not lie on the configured grid."""
    rows = [(g, gr.size_s, gr.jump_s, gr.start_us) for g, gr in grids.items()]
    want = stored.sparkSession.createDataFrame(rows, "group_name string, _size long, _jump long, _start long")
    found = prog.grid_consistency(stored).join(want, "group_name")
    differs = (~F.col("consistent") | (F.col("size_s") != F.col("_size"))
               | (F.col("jump_s").isNotNull() & (F.col("jump_s") != F.col("_jump")))
               | (F.col("start").isNotNull() & (F.unix_micros("start") != F.col("_start"))))
    return found.where(differs).select(*KEY)


def incremental_extract(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                        as_of=RUN_AS_OF) -> DataFrame:
    """One scheduled run per table and group: replay undelivered windows, then read new due ones.

    A new state folder starts from the stored progress; a later run on it continues from its own. The run refuses
    groups whose stored grid differs from their configuration, reports changed windows, appends ledger records for
    new windows, delivers, and only then appends what it delivered. Returns the messages of this run.
    """
    grids = group_grids(spark, data_dir)
    state_dir = state_dir or fresh_state_dir(spark, "incremental")
    store = ProgressStore(spark, state_dir)
    if store.is_new():
        store.seed(ledger=ledger(spark, data_dir).dropDuplicates(), commits=commits(spark, data_dir).dropDuplicates())
    refused = check_grids(store.ledger(), grids).limit(5).collect()
    if refused:
        raise ValueError("stored ledger lies on another grid for "
                         + ", ".join(f"{r['table_name']}/{r['group_name']}" for r in refused))
    bounds = (store.ledger().groupBy(*KEY).agg(F.max("end_offset").alias("range_hi")).join(prog.committed_positions(store.commits()), KEY, "left")
              .select(*KEY, F.coalesce(F.col("committed"), F.lit(-1)).alias("range_lo"), "range_hi"))
    _check_covered(store.ledger(), bounds)
    source, delivered = fleet_source(payments(spark, data_dir)), f"{state_dir}/delivered/{uuid.uuid4().hex}"
    redeliver(store, source, grids, lambda messages: messages.write.parquet(f"{delivered}/part=replayed"))
    run = export_groups(source, grids, as_of, progress=store.resume_points(), only_progress=True)
    store.append_ledger(run.ledger)
    run.messages.write.parquet(f"{delivered}/part=new")
    store.append_delivered(run.ledger)
    return spark.read.schema(run.messages.schema).parquet(delivered).select(*MESSAGE_COLUMNS)


# ---- the archive group -------------------------------------------------------------------------
def archive_store(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> ProgressStore:
    """The archive group's progress, whose records hold the commit position too."""
    records = table(spark, data_dir, "archive_ledger").dropDuplicates()
    commits = records.groupBy(*KEY).agg(F.max("last_committed").alias("committed_offset"), F.max("written_at").alias("committed_at")).select(
        *KEY, F.lit(0).cast("long").alias("commit_seq"), F.lit(-1).cast("long").alias("batch_start_offset"), "committed_offset", "committed_at")
    return ProgressStore(spark, state_dir or fresh_state_dir(spark, "archive")).seed(records, commits)


def replay_with_matching_counts(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """The archive group's uncommitted messages with their original offsets; changed windows are only reported."""
    store = archive_store(spark, data_dir, state_dir)
    path = f"{store.root}/delivered"
    redeliver(store, fleet_source(payments(spark, data_dir)), {"archive": ARCHIVE_GRID}, lambda messages: messages.write.parquet(path))
    return spark.read.parquet(path).select(*KEY, "window_id", "offset", "values")


def delivered_ranges(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Which of the archive group's offsets are delivered once all that can be replayed has been sent."""
    store = archive_store(spark, data_dir, state_dir)
    redeliver(store, fleet_source(payments(spark, data_dir)), {"archive": ARCHIVE_GRID},
              lambda messages: messages.write.parquet(f"{store.root}/delivered"))
    return prog.delivery_states(store.ledger(), store.delivered())


def change_group_grid(spark: SparkSession, data_dir: str, state_dir: str | None = None, as_of=AS_OF) -> DataFrame:
    """The archive group moved to windows of 15 minutes, five minutes behind: its new messages."""
    store = archive_store(spark, data_dir, state_dir)
    grid = WindowGrid(0, 900, 900, 300)
    change_grid(store, "archive", grid)
    path = f"{store.root}/delivered"
    continue_on_grid(store, fleet_source(payments(spark, data_dir)), "archive", grid, as_of, lambda messages: messages.write.parquet(path))
    return spark.read.parquet(path)


# ---- rows that no window caught ----------------------------------------------------------------
def lost_rows(rows: DataFrame, records: DataFrame, grids: dict[str, WindowGrid]) -> DataFrame:
    """Rows that a group never got: each was missing from all recorded windows that hold it, at the time they were read.

    ``rows`` has ``table_name``, ``created_at`` and ``inserted_at``. Returns them with ``group_name``, once per group.
    The verdict is reached on times and row numbers alone; other columns join the few lost rows afterwards.
    """
    numbered = rows.withColumn(ROW, row_number(rows))
    spans = {r["group_name"]: (0, r["hi"]) for r in records.groupBy("group_name").agg(F.max("window_id").alias("hi")).collect() if r["group_name"] in grids}
    identity = ["table_name", "created_at", "inserted_at", ROW]
    read = records.select(*KEY, "window_id", "written_at").groupBy(*KEY, "window_id").agg(F.max("written_at").alias("written_at"))
    lost = (group_windows(numbered.select(*identity), "created_at", grids, spans).join(read, [*KEY, "window_id"])
            .groupBy(*identity, "group_name").agg(F.max("written_at").alias("_read")).where("inserted_at > _read").drop("_read"))
    return numbered.join(lost, identity)


def lost_row_delivery(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Payments that arrived after all their windows were read, as messages with a number series of their own.

    The regular ledger and commits stay as they are.
    """
    rows = payments(spark, data_dir)
    named = rows.withColumn("table_name", per_database_tables(rows, "source_db", ".dbo.payments"))
    found = lost_rows(named, ledger(spark, data_dir), GROUP_GRIDS)
    msgs = found.select(*KEY, "created_at", "payment_id", ROW, json_of(rows.columns).alias("values"))
    numbered = number_messages(msgs, KEY, ["created_at", "payment_id", "values"])
    start = numbered.window_counts().select(*KEY, F.lit(-1).cast("long").alias("start_offset"))
    path = f"{state_dir or fresh_state_dir(spark, 'lost')}/lost_rows"
    numbered.with_offsets(start).select(*KEY, "offset", "payment_id", "values").write.parquet(path)
    numbered.release()
    return spark.read.parquet(path)


def ledger_upsert(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Merge a fresh export run's ledger into the stored one; stored records win, conflicts reported."""
    state_dir = state_dir or fresh_state_dir(spark, "upsert")
    new = ledger_only(fleet_source(payments(spark, data_dir)), EXPORT_GRID, AS_OF, "export")
    versions = f"{state_dir}/ledger_versions"
    if path_exists(spark, versions):
        latest = spark.read.parquet(versions).orderBy(F.desc("written_at")).first()["path"]
        stored = spark.read.schema(new.select(*LEDGER_COLUMNS).schema).parquet(latest).select(*LEDGER_COLUMNS)
    else:
        stored = ledger(spark, data_dir).dropDuplicates().select(*LEDGER_COLUMNS)
    k = KEY + ["window_id"]
    vals = [c for c in LEDGER_COLUMNS if c not in k]
    s = stored.select(*k, F.struct(*vals).alias("_s"))
    n = new.select(*k, F.struct(*vals).alias("_n"))
    j = s.join(n, k, "full_outer").persist()
    conflicts = j.where(F.col("_s").isNotNull() & F.col("_n").isNotNull() & (F.col("_s") != F.col("_n")))
    conflicts.select(*k, F.col("_s").alias("stored"), F.col("_n").alias("new")) \
        .write.mode("overwrite").parquet(f"{state_dir}/ledger_conflicts")
    merged = j.select(*k, F.coalesce("_s", "_n").alias("_r")).select(*k, *[F.col(f"_r.{c}") for c in vals])
    # Each merge writes a version of its own; the record in ledger_versions publishes it in one step.
    version = f"{state_dir}/ledger/{uuid.uuid4().hex}"
    merged.repartition(*KEY).sortWithinPartitions(*KEY, "window_id").write.parquet(version)
    spark.range(1).select(F.lit(version).alias("path"), F.current_timestamp().alias("written_at")) \
        .coalesce(1).write.mode("append").parquet(f"{state_dir}/ledger_versions")
    return spark.read.schema(merged.schema).parquet(version).select(*LEDGER_COLUMNS)


def repair_gaps(led: DataFrame, current: DataFrame, grids: dict[str, WindowGrid]) -> DataFrame:
    """Rebuild lost ledger records from their neighbours and the source.

    For each window missing between two recorded ones, its offset range is implied by the records
    around the gap (``end_offset`` before it, ``start_offset`` after it); ``row_count`` is what the
    source holds for it now. A record is ``repairable`` when the gap is one window wide and the
    current count fills the implied range exactly; otherwise the gap needs a replay by hand.
    """
    w = Window.partitionBy(*KEY).orderBy("window_id")
    nxt = (led.select(*KEY, "window_id", "start_offset", "end_offset")
           .withColumn("_next_id", F.lead("window_id").over(w))
           .withColumn("_next_start", F.lead("start_offset").over(w))
           .where(F.col("_next_id") - F.col("window_id") > 1))
    gaps = (nxt.withColumn("gap_id", F.explode(F.sequence(F.col("window_id") + 1, F.col("_next_id") - 1)))
            .select(*KEY, F.col("gap_id").alias("window_id"), F.col("end_offset").alias("start_offset"),
                    F.col("_next_start").alias("end_offset"),
                    (F.col("_next_id") - F.col("window_id") - 1).alias("_width")))
    bounds = None
    for group, grid in grids.items():
        b = (gaps.where(F.col("group_name") == group)
             .withColumn("window_start", grid.window_start_col(F.col("window_id")))
             .withColumn("window_end", grid.window_end_col(F.col("window_id"))))
        bounds = b if bounds is None else bounds.unionByName(b)
    out = bounds.join(current, KEY + ["window_id"], "left").withColumn(
        "row_count", F.coalesce(F.col("current_count"), F.lit(0)).cast("long"))
    return out.select(*KEY, "window_id", "window_start", "window_end", "start_offset", "end_offset", "row_count",
                      ((F.col("_width") == 1) & (F.col("row_count") == F.col("end_offset") - F.col("start_offset")))
                      .alias("repairable"))


def ledger_gap_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lost records of the stored ledger, rebuilt where the source and the neighbours agree."""
    led = ledger(spark, data_dir).dropDuplicates().persist()
    source = fleet_source(payments(spark, data_dir))
    current = None
    for group, grid in GROUP_GRIDS.items():
        recs = led.where(F.col("group_name") == group)
        top = recs.agg(F.max("window_id")).first()[0]
        if top is None:
            continue
        c = (window_counts(source, grid, 0, int(top)).withColumn("group_name", F.lit(group))
             .withColumnRenamed("row_count", "current_count"))
        current = c if current is None else current.unionByName(c)
    return repair_gaps(led, current, GROUP_GRIDS)
