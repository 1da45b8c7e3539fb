"""The store-payments fleet: one payments table per store database, exported by consumer groups.

Payments land from many point-of-sale databases into one table with a ``source_db`` column; each
database's rows form the logical source table ``<source_db>.dbo.payments``, exported with
``created_at`` as the window column and ``payment_id`` as the tie-break key. Three consumer groups
read the fleet on their own grids:

* ``export``: hourly tumbling windows, closed bounds, 5 minutes behind, from 2026-10-01;
* ``audit``: two-hour windows every hour (sliding), closed, 30 minutes behind, from 2026-10-08;
* ``sampler``: ten-minute half-open windows every hour (gapped), 5 minutes behind, from 2026-10-01.

Each function here is one job: it takes the folder holding the fleet's tables (and, for jobs that
write, a state folder) and returns the job's result as a DataFrame.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.encode import decode_values, rows_to_json
from tidemark.functions.grid import WindowGrid, micros_of
from tidemark.operators.delivery import chunk, global_positions, topic_records, write_window_files
from tidemark.operators.delivery import merge_first_wins as merge
from tidemark.operators.ledger import KEY, LEDGER_COLUMNS
from tidemark.operators.stats import top_k
from tidemark.operators.windows import assign_windows
from tidemark.plans.extract import export, export_groups, ledger_only, window_counts
from tidemark.plans.options import job_config, job_configs
from tidemark.plans.replay import replay_windows
from tidemark.plans.state import ProgressStore
from tidemark.sources.jdbc import read_time_sliced
from tidemark.session import fresh_state_dir
from tidemark.sources.tables import Source, per_database_tables, time_range_scan

AS_OF = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)
EXPORT_GRID = WindowGrid.of("2026-10-01", 3600, 3600, 300, "closed")
AUDIT_GRID = WindowGrid.of("2026-10-08", 7200, 3600, 1800, "closed")
SAMPLER_GRID = WindowGrid.of("2026-10-01", 600, 3600, 300, "half_open")
GROUP_GRIDS = {"export": EXPORT_GRID, "audit": AUDIT_GRID, "sampler": SAMPLER_GRID}
GROUP_JOBS = {"export": "pay-export", "audit": "pay-audit", "sampler": "pay-sampler"}
TABLE_SUFFIX = ".dbo.payments"
TOPIC = "payments-json"


def payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/payments.parquet")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fleet_source(rows: DataFrame) -> Source:
    """Each store database's payments as its own source table."""
    return Source(rows, "created_at", ("payment_id",), per_database_tables(rows, "source_db", TABLE_SUFFIX))


def whole_table_source(rows: DataFrame) -> Source:
    """The whole payments table as one source."""
    return Source(rows, "created_at", ("payment_id",), F.lit("payments"))


def group_grids(spark: SparkSession, data_dir: str) -> dict[str, WindowGrid]:
    """Grids of the three consumer groups, as configured in the extract jobs table."""
    cfg = job_configs(table(spark, data_dir, "extract_jobs"), list(GROUP_JOBS.values()))
    return {g: cfg[name].grid for g, name in GROUP_JOBS.items()}


def export_messages(spark: SparkSession, data_dir: str, as_of=AS_OF):
    """The export group's fresh run over the whole fleet (messages and ledger)."""
    return export(fleet_source(payments(spark, data_dir)), EXPORT_GRID, as_of, "export")


# ---- windows -------------------------------------------------------------------------------
def _window_pairs(spark: SparkSession, data_dir: str, grid: WindowGrid) -> DataFrame:
    rows = payments(spark, data_dir).select("payment_id", "source_db", "created_at")
    return assign_windows(rows, "created_at", grid, 0, grid.due_windows(AS_OF) - 1).select(
        "payment_id", "source_db", "created_at", "window_id", "window_start", "window_end")


def tumbling_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly back-to-back closed windows: a row exactly on an hour is in two windows."""
    return _window_pairs(spark, data_dir, EXPORT_GRID)


def sliding_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-hour windows starting every hour: one output row per covering window."""
    return _window_pairs(spark, data_dir, AUDIT_GRID)


def gapped_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-minute half-open windows every hour: rows between windows are never emitted."""
    return _window_pairs(spark, data_dir, SAMPLER_GRID)


# ---- scans and encoding ----------------------------------------------------------------------
def sql_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row and column of the payments source, columns discovered from the table."""
    return payments(spark, data_dir)


def time_range(spark: SparkSession, data_dir: str, lo_ms: int = 1790899200555,
               hi_ms: int = 1790985599999) -> DataFrame:
    """Payments with ``lo <= created_at <= hi``, bounds in epoch ms cut to whole seconds."""
    return time_range_scan(payments(spark, data_dir), "created_at", lo_ms, hi_ms)


def payments_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payments row as one JSON object in column ``values``."""
    return rows_to_json(payments(spark, data_dir))


def null_timestamp_quarantine(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Rows without a ``created_at`` (no window can emit them), written to a quarantine table."""
    state_dir = state_dir or fresh_state_dir(spark, "quarantine")
    path = f"{state_dir}/quarantine/payments"
    payments(spark, data_dir).where(F.col("created_at").isNull()).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def duplicate_source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows repeated exactly (NULL equal to NULL), with how many copies each has."""
    rows = payments(spark, data_dir)
    return (rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2).select("payment_id", "source_db", "created_at", "copies"))


# ---- the export group and its deliveries ------------------------------------------------------
def window_ledger(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Ledger of a fresh export run, one record per table and due window, appended to the ledger."""
    ledger = ledger_only(fleet_source(payments(spark, data_dir)), EXPORT_GRID, AS_OF, "export")
    store = ProgressStore(spark, state_dir or fresh_state_dir(spark, "ledger"))
    store.append_ledger(ledger)
    return store.ledger().select(*LEDGER_COLUMNS)


def offset_range(spark: SparkSession, data_dir: str, start: int = 999, end: int | None = 1999) -> DataFrame:
    """Export messages with ``start < offset <= end`` per table; only overlapping windows are read."""
    source = fleet_source(payments(spark, data_dir))
    ledger = ledger_only(source, EXPORT_GRID, AS_OF, "export").persist()
    hit = ledger.where((F.col("end_offset") > start) & (F.col("row_count") > 0))
    if end is not None:
        hit = hit.where(F.col("start_offset") < end)
    msgs = replay_windows(source, EXPORT_GRID, "export", hit).messages
    msgs = msgs.where(F.col("offset") > start)
    return msgs.where(F.col("offset") <= end) if end is not None else msgs


def chunk_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export batch ``(-1, newest]`` cut into consecutive chunks of the job's ``chunk_rows``."""
    n = job_config(table(spark, data_dir, "extract_jobs"), "pay-export").chunk_rows
    msgs = export_messages(spark, data_dir).messages
    return chunk(msgs, n, start=-1).select("table_name", "offset", "chunk_id")


def kafka_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records of the export: one record per message, value only."""
    return topic_records(export_messages(spark, data_dir).messages, TOPIC).select("topic", "value")


def ordered_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export messages in delivery order with a global position (table, then offset)."""
    return global_positions(export_messages(spark, data_dir).messages, in_order=True).select(
        "position", "table_name", "offset", "values")


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export payloads parsed back into typed payments rows."""
    rows = payments(spark, data_dir)
    msgs = export_messages(spark, data_dir).messages
    return decode_values(msgs, rows.schema, keep=["table_name", "offset"])


def backfill(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """The audit group from a past start: every due window at once; ledger appended."""
    store = ProgressStore(spark, state_dir or fresh_state_dir(spark, "backfill"))
    run = export(fleet_source(payments(spark, data_dir)), AUDIT_GRID, AS_OF, "audit")
    store.append_ledger(run.ledger)
    return run.messages


def consumer_groups(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Export, audit and sampler over the same tables, each with its own grid, offsets and progress.

    The three groups share one scan and one numbering pass; ledger records and commits are
    appended per table and group (the store is partitioned by both). Messages are delivered to the
    state folder after the ledger is written and before anything is committed.
    """
    state_dir = state_dir or fresh_state_dir(spark, "groups")
    store = ProgressStore(spark, state_dir)
    run = export_groups(fleet_source(payments(spark, data_dir)), group_grids(spark, data_dir), AS_OF)
    store.append_ledger(run.ledger)
    delivered = f"{state_dir}/delivered/{uuid.uuid4().hex}"
    run.messages.write.parquet(delivered)
    store.append_commits(run.ledger.groupBy(*KEY).agg(F.max("end_offset").alias("committed_offset")))
    return spark.read.schema(run.messages.schema).parquet(delivered)


def split_run_equivalence(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                          first_as_of=dt.datetime(2026, 10, 15, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Two runs with an advancing clock, the second resuming from the first run's ledger."""
    store = ProgressStore(spark, state_dir or fresh_state_dir(spark, "split"))
    source = fleet_source(payments(spark, data_dir))
    one = export(source, EXPORT_GRID, first_as_of, "export")
    store.append_ledger(one.ledger)
    two = export(source, EXPORT_GRID, AS_OF, "export", progress=store.resume_points())
    store.append_ledger(two.ledger)
    return one.messages.unionByName(two.messages)


def merge_first_wins(spark: SparkSession, data_dir: str,
                     held_arrived_by=dt.datetime(2026, 10, 10, tzinfo=dt.timezone.utc),
                     replay_last_window: int = 300) -> DataFrame:
    """Merge replayed messages into held ones; an offset already held keeps its payload.

    Held: the export as it read the table when only rows inserted by ``held_arrived_by`` had
    landed. Replayed: the export over the whole table for windows ``0 .. replay_last_window``.
    """
    rows = payments(spark, data_dir)
    held = export(fleet_source(rows.where(F.col("inserted_at") <= F.lit(held_arrived_by))),
                  EXPORT_GRID, AS_OF, "export").messages
    replayed = export(fleet_source(rows), EXPORT_GRID, AS_OF, "export",
                      max_windows=replay_last_window + 1).messages
    return merge(held, replayed, ["table_name", "offset"])


def file_sink_export(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Export messages written to a Parquet folder by table and day; rewriting a window replaces it."""
    path = f"{state_dir or fresh_state_dir(spark, 'files')}/messages"
    msgs = export_messages(spark, data_dir).messages
    write_window_files(msgs, EXPORT_GRID, path)
    # The folder names carry table, day and window; without a schema Spark would guess their types.
    schema = msgs.select("table_name", EXPORT_GRID.window_day_col(F.col("window_id")).alias("day"), "offset", "window_id", "values").schema
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def replay_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every window of a fresh export run from its ledger record and compare.

    One row per recorded window, empty ones included: its messages, and whether the replay gave
    the same offsets with the same payloads.
    """
    source = fleet_source(payments(spark, data_dir))
    run = export(source, EXPORT_GRID, AS_OF, "export")
    again = replay_windows(source, EXPORT_GRID, "export", run.ledger).messages
    # Digests stand for the payloads, so that the comparison doesn't shuffle every message twice more.
    digest = F.unhex(F.sha2("values", 256))
    a = run.messages.select(*KEY, "window_id", "offset", digest.alias("_a"))
    b = again.select(*KEY, F.col("window_id").alias("_w2"), "offset", digest.alias("_b"))
    j = a.join(b, KEY + ["offset"], "full_outer").withColumn("window_id", F.coalesce("window_id", "_w2"))
    same = F.col("_a").isNotNull() & F.col("_b").isNotNull() & (F.col("_a") == F.col("_b"))
    per = (j.groupBy("table_name", "window_id").agg(
        F.count("_a").alias("_n"), F.count(F.lit(1)).alias("_pairs"),
        F.sum(F.when(same, 1).otherwise(0)).alias("_same")))
    return (run.ledger.select("table_name", "window_id").join(per, ["table_name", "window_id"], "left")
            .select("table_name", "window_id", F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("messages"),
                    F.coalesce(F.col("_same") == F.col("_pairs"), F.lit(True)).alias("equal")))


def capped_catch_up(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                    windows_per_run: int = 24) -> DataFrame:
    """Catch up a backlog in runs of at most ``windows_per_run`` windows until none is left.

    Each run continues from the stored ledger, appends its ledger records, delivers its messages
    and then appends its commits. Returns per table and run the first and last window and the
    number of messages.
    """
    root = state_dir or fresh_state_dir(spark, "catchup")
    store = ProgressStore(spark, root)
    source = fleet_source(payments(spark, data_dir))
    tables = source.rows.select(source.name_col().alias("table_name")).distinct().persist()
    run_no = 0
    while True:
        progress = store.resume_points() if run_no else None
        run = export(source, EXPORT_GRID, AS_OF, "export", progress=progress,
                     max_windows=windows_per_run, tables=tables)
        if run.windows[0] > run.windows[1]:
            break
        store.append_ledger(run.ledger)
        run.messages.write.mode("append").parquet(f"{root}/delivered")
        store.append_commits(run.ledger.groupBy(*KEY).agg(F.max("end_offset").alias("committed_offset")))
        run.release()
        run_no += 1
    led = store.ledger()
    first = led.groupBy("table_name").agg(F.min("window_id").alias("_w0"))
    runs = (led.join(first, "table_name")
            .withColumn("run", F.call_function("div", F.col("window_id") - F.col("_w0"), F.lit(windows_per_run))))
    return runs.groupBy("table_name", "run").agg(
        F.min("window_id").alias("first_window"), F.max("window_id").alias("last_window"),
        F.sum("row_count").cast("long").alias("messages")).select(
        "table_name", F.col("run").cast("long"), "first_window", "last_window", "messages")


# ---- per-window statistics --------------------------------------------------------------------
def top_busiest_windows(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` (table, window) pairs of the export with most messages."""
    counts = window_counts(fleet_source(payments(spark, data_dir)), EXPORT_GRID, 0,
                           EXPORT_GRID.due_windows(AS_OF) - 1)
    top = counts.orderBy(F.desc("row_count"), "table_name", "window_id").limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.desc("row_count"), "table_name", "window_id"))
                      .cast("int").alias("rank"), "table_name", "window_id",
                      F.col("row_count").alias("messages"))


def approx_distinct_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and distinct paying accounts per table and export window.

    Rows are first counted per account, so every window, hot or not, is counted exactly and in the same way,
    and no task gathers the rows of a window or of an account.
    """
    rows = payments(spark, data_dir)
    named = rows.select(per_database_tables(rows, "source_db", TABLE_SUFFIX).alias("table_name"),
                        "created_at", "account_id")
    framed = assign_windows(named, "created_at", EXPORT_GRID, 0, EXPORT_GRID.due_windows(AS_OF) - 1,
                            bounds_cols=False)
    keys = ["table_name", "window_id"]
    return (framed.groupBy(*keys, "account_id").agg(F.count(F.lit(1)).alias("_rows"))
            .groupBy(*keys).agg(F.sum("_rows").alias("messages"), F.count("account_id").alias("accounts")))


def boundary_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows exactly on a shared bound of two due closed windows, which are emitted twice."""
    rows = payments(spark, data_dir)
    n = EXPORT_GRID.due_windows(AS_OF)
    d = micros_of(F.col("created_at")) - F.lit(EXPORT_GRID.start_us)
    on_bound = (F.pmod(d, F.lit(EXPORT_GRID.jump_us)) == 0)
    k = F.call_function("div", d, F.lit(EXPORT_GRID.jump_us))
    lo, hi = EXPORT_GRID.window_start(1), EXPORT_GRID.window_start(n - 1)
    sel = rows.where(F.col("created_at").between(F.lit(lo), F.lit(hi))).where(on_bound & (k >= 1) & (k <= n - 1))
    return (sel.groupBy(per_database_tables(rows, "source_db", TABLE_SUFFIX).alias("table_name"),
                        F.col("created_at").alias("bound"))
            .agg(F.count(F.lit(1)).alias("rows")))


def tie_order_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export windows holding rows equal in time and key but different elsewhere."""
    rows = payments(spark, data_dir)
    named = rows.withColumn("table_name", per_database_tables(rows, "source_db", TABLE_SUFFIX))
    framed = assign_windows(named, "created_at", EXPORT_GRID, 0, EXPORT_GRID.due_windows(AS_OF) - 1,
                            bounds_cols=False)
    versions = framed.groupBy("table_name", "window_id", *rows.columns).agg(F.lit(1).alias("_one"))
    tied = (versions.groupBy("table_name", "window_id", "created_at", "payment_id").count()
            .where(F.col("count") >= 2))
    return tied.groupBy("table_name", "window_id").agg(F.count(F.lit(1)).alias("tied_groups"))


def top_accounts_per_window(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` accounts with most messages in each hourly window of the whole table."""
    rows = payments(spark, data_dir).select("created_at", "account_id")
    framed = assign_windows(rows, "created_at", EXPORT_GRID, 0, EXPORT_GRID.due_windows(AS_OF) - 1,
                            bounds_cols=False)
    per = framed.groupBy("window_id", "account_id").agg(F.count(F.lit(1)).alias("messages")).persist()
    totals = per.groupBy("window_id").agg(F.sum("messages").alias("_total"))
    ranked = top_k(per.where(F.col("account_id").isNotNull()), ["window_id"],
                   [F.desc("messages"), F.asc("account_id")], k, ["account_id"])
    return (ranked.join(totals, "window_id")
            .select("window_id", F.col("rank").cast("int"), "account_id", "messages",
                    (F.col("messages") / F.col("_total")).alias("share")))


def jdbc_time_sliced_scan(spark: SparkSession, data_dir: str, slices: int = 8) -> DataFrame:
    """The payments table read in disjoint time slices (plus a NULL-time slice), each a task with
    its own pushed-down filter. Over JDBC the same predicates go to ``read_jdbc_time_sliced``."""
    rows = payments(spark, data_dir)
    span = rows.agg(F.min("created_at").alias("lo"), F.max("created_at").alias("hi")) \
        .select(F.unix_micros("lo").alias("lo"), F.unix_micros("hi").alias("hi")).first()
    if span["lo"] is None:
        return rows
    return read_time_sliced(rows, "created_at", span["lo"], span["hi"] + 1, slices)


def hot_window_report(spark: SparkSession, data_dir: str, factor: float = 3.0) -> DataFrame:
    """Export windows holding at least ``factor`` times their table's mean messages per due window:
    the windows that would dominate one task, found before a run is planned."""
    led = ledger_only(fleet_source(payments(spark, data_dir)), EXPORT_GRID, AS_OF, "export")
    per_table = Window.partitionBy("table_name")
    return (led.withColumn("_mean", F.avg("row_count").over(per_table))
            .where(F.col("row_count") >= F.col("_mean") * factor)
            .select("table_name", "window_id", "window_start", F.col("row_count").alias("messages"),
                    (F.col("row_count") / F.col("_mean")).alias("times_mean")))
