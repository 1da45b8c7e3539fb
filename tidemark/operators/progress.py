"""Progress bookkeeping over the ledger and the commit log.

The ledger has one record per window read for a (table, consumer group); the commit log has one
row per delivered batch with the highest committed offset. Both are append-only and may hold
identical repeated rows from retried writes, which count once. All queries here group by
``(table_name, group_name)`` and run on these metadata tables, never on messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.grid import WindowGrid
from tidemark.operators.intervals import explode_range, lookup_offsets, merged_ranges, uncovered_ranges

KEY = ["table_name", "group_name"]


def committed_positions(commits: DataFrame) -> DataFrame:
    """Highest committed offset per table and group (a commit that went back never lowers it)."""
    return commits.groupBy(*KEY).agg(F.max("committed_offset").alias("committed"))


def commit_progress(commits: DataFrame) -> DataFrame:
    """Committed offset, commit count and regressions (commits below an earlier maximum) per group."""
    c = commits.dropDuplicates()
    earlier = Window.partitionBy(*KEY).orderBy("commit_seq").rowsBetween(Window.unboundedPreceding, -1)
    flagged = c.withColumn("_prev_max", F.max("committed_offset").over(earlier))
    return (flagged.groupBy(*KEY).agg(
        F.max("committed_offset").alias("committed_offset"),
        F.countDistinct("commit_seq").alias("commits"),
        F.sum(F.when(F.col("committed_offset") < F.col("_prev_max"), 1).otherwise(0)).cast("long")
        .alias("regressions"))
        .withColumn("status", F.when(F.col("regressions") > 0, "error").otherwise("ok")))


def commit_regressions(commits: DataFrame, ledger: DataFrame) -> DataFrame:
    """Commits that go below an earlier commit, or beyond the group's recorded messages."""
    c = commits.dropDuplicates()
    earlier = Window.partitionBy(*KEY).orderBy("commit_seq").rowsBetween(Window.unboundedPreceding, -1)
    c = c.withColumn("previous_max", F.coalesce(F.max("committed_offset").over(earlier), F.lit(-1)).cast("long"))
    top = ledger.groupBy(*KEY).agg(F.max("end_offset").alias("_top"))
    c = c.join(top, KEY, "left")
    regression = (c.where(F.col("committed_offset") < F.col("previous_max"))
                  .withColumn("issue", F.lit("regression")))
    beyond = (c.where(F.when(F.col("_top").isNull(), F.col("committed_offset") >= 0)
                      .otherwise(F.col("committed_offset") > F.col("_top")))
              .withColumn("issue", F.lit("beyond_ledger")))
    cols = [*KEY, "commit_seq", "committed_offset", "previous_max", "issue"]
    return regression.select(*cols).unionByName(beyond.select(*cols)).dropDuplicates()


def latest_progress(ledger: DataFrame, commits: DataFrame) -> DataFrame:
    """Newest ledger record, commit position and next window per table and group, with defaults."""
    newest = (ledger.dropDuplicates().groupBy(*KEY).agg(
        F.max_by(F.struct("window_id", "window_end", "end_offset"), "window_id").alias("_r")))
    groups = ledger.select(*KEY).unionByName(commits.select(*KEY)).distinct()
    return (groups.join(newest, KEY, "left").join(committed_positions(commits), KEY, "left")
            .select(*KEY, F.col("_r.window_id").alias("window_id"),
                    F.col("_r.window_end").alias("window_end"),
                    F.coalesce(F.col("_r.end_offset"), F.lit(-1)).cast("long").alias("end_offset"),
                    F.coalesce(F.col("committed"), F.lit(-1)).cast("long").alias("committed_offset"),
                    F.coalesce(F.col("_r.window_id") + 1, F.lit(0)).cast("long").alias("next_window_id")))


def resume_points(ledger: DataFrame) -> DataFrame:
    """Where each table and group continues: the window after its newest record, offsets after it."""
    newest = ledger.groupBy(*KEY).agg(
        F.max_by(F.struct("window_id", "end_offset"), "window_id").alias("_r"))
    return newest.select(*KEY, (F.col("_r.window_id") + 1).cast("long").alias("next_window_id"),
                         F.col("_r.end_offset").cast("long").alias("end_offset"))


def consumer_lag(ledger: DataFrame, commits: DataFrame) -> DataFrame:
    """Recorded but uncommitted messages and windows per group, and the oldest pending window."""
    led = ledger.dropDuplicates()
    pos = committed_positions(commits.dropDuplicates())
    joined = led.join(pos, KEY, "left").withColumn("committed", F.coalesce(F.col("committed"), F.lit(-1)))
    pending = (F.col("end_offset") > F.col("committed")) & (F.col("row_count") > 0)
    return (joined.groupBy(*KEY).agg(
        F.max("end_offset").alias("end_offset"),
        F.first("committed").cast("long").alias("committed"),
        F.sum(F.when(pending, 1).otherwise(0)).cast("long").alias("pending_windows"),
        F.min(F.when(pending, F.col("window_start"))).alias("oldest_pending_start"))
        .withColumn("lag_messages", F.greatest(F.col("end_offset") - F.col("committed"), F.lit(0)).cast("long"))
        .select(*KEY, "end_offset", "committed", "lag_messages", "pending_windows", "oldest_pending_start"))


def fleet_progress(ledger: DataFrame, commits: DataFrame, last_due: DataFrame) -> DataFrame:
    """Per consumer group: tables, tables caught up to the last due window, stalled, pending messages.

    ``last_due`` has ``group_name, last_window`` (the largest due window of the group's grid).
    """
    per_table = (ledger.groupBy(*KEY).agg(F.max("window_id").alias("_top_w"), F.max("end_offset").alias("_top_o"))
                 .join(committed_positions(commits), KEY, "left")
                 .join(last_due, "group_name", "left"))
    caught = F.col("_top_w") == F.col("last_window")
    pend = F.greatest(F.col("_top_o") - F.coalesce(F.col("committed"), F.lit(-1)), F.lit(0))
    return (per_table.groupBy("group_name").agg(
        F.countDistinct("table_name").alias("tables"),
        F.sum(F.when(caught, 1).otherwise(0)).cast("long").alias("caught_up"),
        F.sum(F.when(caught, 0).otherwise(1)).cast("long").alias("stalled"),
        F.sum(pend).cast("long").alias("pending_messages")))


def last_due_windows(spark, grids: dict[str, WindowGrid], as_of) -> DataFrame:
    """``group_name, last_window`` for each named grid at the clock ``as_of``."""
    rows = [(g, grid.due_windows(as_of) - 1) for g, grid in grids.items()]
    return spark.createDataFrame(rows, "group_name string, last_window long")


def compact_ledger(ledger: DataFrame) -> DataFrame:
    """One record per table, group and window: retried identical writes collapse; gaps stay gaps."""
    return ledger.dropDuplicates()


def ledger_issues(ledger: DataFrame) -> DataFrame:
    """Repeated, missing, misnumbered and miscounted window records per table and group."""
    out_cols = [*KEY, "window_id", "issue"]
    dup = (ledger.groupBy(*KEY, "window_id").count().where(F.col("count") > 1)
           .withColumn("issue", F.lit("duplicate")).select(*out_cols))
    led = ledger.dropDuplicates()
    ids = led.select(*KEY, "window_id").distinct()
    w = Window.partitionBy(*KEY).orderBy("window_id")
    prev_id = F.lag("window_id").over(w)
    gaps = (ids.withColumn("_prev", F.coalesce(prev_id, F.lit(-1)))
            .where(F.col("window_id") - F.col("_prev") > 1)
            .withColumn("window_id", F.explode(F.sequence(F.col("_prev") + 1, F.col("window_id") - 1)))
            .withColumn("issue", F.lit("gap")).select(*out_cols))
    prev = led.select(*KEY, (F.col("window_id") + 1).alias("window_id"), F.col("end_offset").alias("_prev_end"))
    brk = (led.join(prev, KEY + ["window_id"], "left")
           .where(F.when(F.col("window_id") == 0, F.col("start_offset") != -1)
                  .otherwise(F.col("_prev_end").isNotNull() & (F.col("start_offset") != F.col("_prev_end"))))
           .withColumn("issue", F.lit("offset_break")).select(*out_cols))
    cnt = (led.where(F.col("row_count") != F.col("end_offset") - F.col("start_offset"))
           .withColumn("issue", F.lit("count_mismatch")).select(*out_cols))
    return dup.unionByName(gaps).unionByName(brk).unionByName(cnt).dropDuplicates()


def grid_consistency(ledger: DataFrame) -> DataFrame:
    """Whether each group's records lie on one grid: single size, jump and start."""
    led = ledger.dropDuplicates([*KEY, "window_id", "window_start", "window_end"])
    w = Window.partitionBy(*KEY).orderBy("window_id")
    start_us, end_us = F.unix_micros("window_start"), F.unix_micros("window_end")
    steps = (led.withColumn("_size", (end_us - start_us) / 1e6)
             .withColumn("_steps", F.col("window_id") - F.lag("window_id").over(w))
             .withColumn("_clash", F.coalesce(F.col("_steps") == 0, F.lit(False)))
             .withColumn("_jump", F.try_divide((start_us - F.lag(start_us).over(w)) / 1e6, F.col("_steps"))))
    per = steps.groupBy(*KEY).agg(
        F.countDistinct("_size").alias("_n_size"), F.min("_size").alias("_size"),
        F.countDistinct("_jump").alias("_n_jump"), F.min("_jump").alias("_jump"), F.max("_clash").alias("_clash"))
    one_jump = (F.col("_n_jump") == 1) & (F.col("_jump") == F.floor("_jump"))
    starts = (steps.join(per.select(*KEY, "_n_jump", F.col("_jump").alias("_j")), KEY)
              .withColumn("_start", F.when(F.col("_n_jump") == 1,
                                           start_us - F.col("window_id") * (F.col("_j") * 1e6).cast("long")))
              .groupBy(*KEY).agg(F.countDistinct("_start").alias("_n_start"), F.min("_start").alias("_start")))
    out = per.join(starts, KEY)
    size_ok = (F.col("_n_size") == 1) & (F.col("_size") == F.floor("_size"))
    single_window = F.col("_n_jump") == 0
    # Two records of one window with different bounds can't both be on the grid.
    consistent = ~F.col("_clash") & size_ok & (single_window | (one_jump & (F.col("_n_start") == 1)))
    return out.select(
        *KEY,
        F.when(size_ok, F.col("_size").cast("long")).alias("size_s"),
        F.when(one_jump, F.col("_jump").cast("long")).alias("jump_s"),
        F.when(one_jump & (F.col("_n_start") == 1), F.timestamp_micros(F.col("_start"))).alias("start"),
        consistent.alias("consistent"))


def offset_windows(commits: DataFrame, ledger: DataFrame) -> DataFrame:
    """The ledger window that produced each committed offset (NULL when none covers it)."""
    pts = (commits.where(F.col("committed_offset") >= 0)
           .select(*KEY, F.col("committed_offset").alias("offset")).distinct())
    recs = ledger.dropDuplicates().select(*KEY, "start_offset", "end_offset", "window_id",
                                          "window_start", "window_end")
    return lookup_offsets(pts, recs, KEY, "offset", ["window_id", "window_start", "window_end"])


def pending_offsets(ledger: DataFrame, commits: DataFrame) -> DataFrame:
    """Every recorded offset above the committed one, with the window holding it (NULL if lost)."""
    led = ledger.dropDuplicates()
    pos = committed_positions(commits)
    bounds = (led.groupBy(*KEY).agg(F.max("end_offset").alias("range_hi"))
              .join(pos, KEY, "left")
              .select(*KEY, F.coalesce(F.col("committed"), F.lit(-1)).alias("range_lo"), "range_hi"))
    # Each offset goes to the first record (by start, then window) that holds it.
    w = Window.partitionBy(*KEY).orderBy("start_offset", "window_id")
    recs = (led.where(F.col("end_offset") > F.col("start_offset"))
            .withColumn("_reach", F.max("end_offset").over(w.rowsBetween(Window.unboundedPreceding, -1)))
            .join(bounds, KEY)
            .withColumn("_lo", F.greatest("start_offset", "range_lo", F.coalesce("_reach", F.lit(-1))))
            .withColumn("_hi", F.least("end_offset", "range_hi"))
            .select(*KEY, "window_id", "_lo", "_hi"))
    covered = explode_range(recs, "_lo", "_hi").select(*KEY, "offset", "window_id")
    holes = uncovered_ranges(led, bounds, KEY)
    lost = (explode_range(holes.select(*KEY, "lo", "hi"), "lo", "hi")
            .select(*KEY, "offset", F.lit(None).cast("long").alias("window_id")))
    return covered.unionByName(lost)


def undelivered_ranges(ledger: DataFrame, delivered: DataFrame) -> DataFrame:
    """Recorded offsets ``(lo, hi]`` of each table and group that no delivered range covers, wherever they lie."""
    bounds = ledger.groupBy(*KEY).agg(F.max("end_offset").alias("range_hi")).withColumn("range_lo", F.lit(-1).cast("long"))
    return merged_ranges(uncovered_ranges(delivered, bounds, KEY).select(
        *KEY, F.col("lo").alias("start_offset"), F.col("hi").alias("end_offset")), KEY).withColumnsRenamed(
        {"start_offset": "lo", "end_offset": "hi"})


def delivery_states(ledger: DataFrame, delivered: DataFrame) -> DataFrame:
    """Every recorded offset in runs of the same state: ``first_offset, last_offset`` (inclusive) and ``delivered``."""
    done = merged_ranges(delivered, KEY).select(*KEY, F.col("start_offset").alias("lo"), F.col("end_offset").alias("hi"), F.lit(True).alias("delivered"))
    states = done.unionByName(undelivered_ranges(ledger, delivered).withColumn("delivered", F.lit(False)))
    return states.select(*KEY, (F.col("lo") + 1).alias("first_offset"), F.col("hi").alias("last_offset"), "delivered")


def range_lag(ledger: DataFrame, delivered: DataFrame) -> DataFrame:
    """Undelivered messages per table and group, those behind later deliveries among them, and the oldest window that holds one."""
    holes = undelivered_ranges(ledger, delivered)
    windows = ledger.where("row_count > 0").select(*KEY, "window_start", "start_offset", "end_offset").distinct()
    oldest = (windows.join(holes, KEY).where("end_offset > lo AND start_offset < hi").groupBy(*KEY)
              .agg(F.countDistinct("window_start").alias("pending_windows"), F.min("window_start").alias("oldest_pending_start")))
    lag = holes.groupBy(*KEY).agg(F.sum(F.col("hi") - F.col("lo")).alias("lag_messages"))
    return (ledger.select(*KEY).distinct().join(lag, KEY, "left").join(oldest, KEY, "left")
            .select(*KEY, F.coalesce("lag_messages", F.lit(0)).cast("long").alias("lag_messages"),
                    F.coalesce("pending_windows", F.lit(0)).cast("long").alias("pending_windows"), "oldest_pending_start"))
