"""Ledger and commit bookkeeping, lookups, replay and delivery on small made-up progress tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.functions.grid import WindowGrid
from tidemark.operators import progress as prog
from tidemark.operators.delivery import chunk, dedup_delivered, merge_first_wins, reconcile
from tidemark.plans.state import ProgressStore
from test_grid import S
from test_offsets import run_edges

LEDGER = "table_name string, group_name string, window_id long, window_start timestamp, window_end timestamp, " \
         "start_offset long, end_offset long, row_count long, written_at timestamp"
COMMITS = "table_name string, group_name string, commit_seq long, batch_start_offset long, " \
          "committed_offset long, committed_at timestamp"


def ledger_of(spark, records):
    rows = [("t", "g", k, S + dt.timedelta(minutes=k), S + dt.timedelta(minutes=k + 1), s, e, e - s, S)
            for k, s, e in records]
    return spark.createDataFrame(rows, LEDGER)


def commits_of(spark, offsets, table="t", group="g"):
    rows, prev = [], -1
    for i, o in enumerate(offsets):
        rows.append((table, group, i, prev, o, S + dt.timedelta(seconds=i)))
        prev = o
    return spark.createDataFrame(rows, COMMITS)


# Ledger of five one-minute windows: (window_id, start_offset, end_offset); window 2 is empty.
FIVE_WINDOWS = [(0, -1, 3), (1, 3, 6), (2, 6, 6), (3, 6, 8), (4, 8, 9)]


def test_offset_lookup_never_matches_an_empty_window(spark):
    led = ledger_of(spark, FIVE_WINDOWS)
    got = prog.offset_windows(commits_of(spark, [3, 6, 7]), led).orderBy("offset").collect()
    assert [(r["offset"], r["window_id"]) for r in got] == [(3, 0), (6, 1), (7, 3)]


def test_commit_progress_flags_regressions(spark):
    out = prog.commit_progress(commits_of(spark, [4, 4, 3])).first()
    assert (out["committed_offset"], out["commits"], out["regressions"], out["status"]) == (4, 3, 1, "error")
    issues = prog.commit_regressions(commits_of(spark, [4, 4, 3, 12]), ledger_of(spark, FIVE_WINDOWS)).collect()
    assert sorted((r["commit_seq"], r["issue"]) for r in issues) == [(2, "regression"), (3, "beyond_ledger")]


def test_pending_offsets_after_commit(spark):
    got = prog.pending_offsets(ledger_of(spark, FIVE_WINDOWS), commits_of(spark, [4, 4, 3])).orderBy("offset").collect()
    assert [(r["offset"], r["window_id"]) for r in got] == [(5, 1), (6, 1), (7, 3), (8, 3), (9, 4)]


def test_pending_offsets_of_a_lost_record_have_no_window(spark):
    led = ledger_of(spark, [r for r in FIVE_WINDOWS if r[0] != 1])
    got = prog.pending_offsets(led, commits_of(spark, [2])).orderBy("offset").collect()
    assert [(r["offset"], r["window_id"]) for r in got] == [(3, 0), (4, None), (5, None), (6, None),
                                                           (7, 3), (8, 3), (9, 4)]


def test_ledger_issues(spark):
    recs = [(0, -1, 3), (1, 3, 6), (1, 3, 6), (3, 5, 8), (4, 8, 9)]
    led = ledger_of(spark, recs).unionByName(
        ledger_of(spark, [(5, 9, 12)]).withColumn("row_count", F.lit(2).cast("long")))
    got = sorted((r["window_id"], r["issue"]) for r in prog.ledger_issues(led).collect())
    assert got == [(1, "duplicate"), (2, "gap"), (5, "count_mismatch")]


def test_latest_progress_defaults_for_a_new_group(spark):
    led = ledger_of(spark, FIVE_WINDOWS)
    com = commits_of(spark, [4]).unionByName(commits_of(spark, [-1], group="new"))
    got = {r["group_name"]: r for r in prog.latest_progress(led, com).collect()}
    assert (got["g"]["window_id"], got["g"]["end_offset"], got["g"]["next_window_id"]) == (4, 9, 5)
    assert (got["new"]["window_id"], got["new"]["end_offset"], got["new"]["next_window_id"]) == (None, -1, 0)


def test_grid_consistency(spark):
    ok = prog.grid_consistency(ledger_of(spark, FIVE_WINDOWS)).first()
    assert (ok["size_s"], ok["jump_s"], ok["consistent"]) == (60, 60, True)
    bad = ledger_of(spark, FIVE_WINDOWS).withColumn(
        "window_start", F.when(F.col("window_id") == 4, F.col("window_start") + F.expr("INTERVAL 7 SECONDS"))
        .otherwise(F.col("window_start")))
    assert prog.grid_consistency(bad).first()["consistent"] is False


def test_chunks_merge_reconcile_and_dedup(spark):
    msgs = run_edges(spark).messages
    sizes = sorted(r["count"] for r in chunk(msgs, 4).groupBy("chunk_id").count().collect())
    assert sizes == [2, 4, 4]
    held = spark.createDataFrame([("t", 3, "a")], "table_name string, offset long, values string")
    rep = spark.createDataFrame([("t", 3, "b"), ("t", 4, "c")], "table_name string, offset long, values string")
    assert sorted(tuple(r) for r in merge_first_wins(held, rep, ["table_name", "offset"]).collect()) == [
        ("t", 3, "a"), ("t", 4, "c")]
    delivered = (msgs.where("offset != 2").unionByName(msgs.where("offset = 5"))
                 .withColumnRenamed("values", "value"))
    probs = sorted((r["offset"], r["problem"], r["copies"]) for r in reconcile(delivered, msgs).collect())
    assert probs == [(2, "missing", 0), (5, "duplicate", 2)]
    assert dedup_delivered(delivered).count() == 9


def test_store_refuses_a_commit_below_the_stored_position(spark, scratch):
    store = ProgressStore(spark, scratch)
    pos = spark.createDataFrame([("t", "g", 5)], "table_name string, group_name string, committed_offset long")
    store.append_commits(pos)
    store.append_commits(pos)
    with pytest.raises(ValueError):
        store.append_commits(pos.withColumn("committed_offset", F.lit(4).cast("long")))
    assert [r["commit_seq"] for r in store.commits().orderBy("commit_seq").collect()] == [0, 1]


def test_gap_repair_rebuilds_a_lost_record(spark):
    from tidemark.plans.recovery import repair_gaps
    led = ledger_of(spark, [r for r in FIVE_WINDOWS if r[0] != 1])
    cur = spark.createDataFrame([("t", "g", 1, 3), ("t", "g", 2, 0)],
                                "table_name string, group_name string, window_id long, current_count long")
    got = repair_gaps(led, cur, {"g": WindowGrid.of(S, 60, 60, 0)}).collect()
    assert [(r["window_id"], r["start_offset"], r["end_offset"], r["row_count"], r["repairable"]) for r in got] == [
        (1, 3, 6, 3, True)]


def test_ordered_delivery_positions_follow_table_then_offset(spark):
    from tidemark.operators.delivery import global_positions
    rows = [("b", 0, "x"), ("a", 1, "y"), ("a", 0, "z"), ("b", 1, "w")]
    msgs = spark.createDataFrame(rows, "table_name string, offset long, values string")
    for single in (False, True):
        out = global_positions(msgs, single_writer=single)
        got = [(r["position"], r["table_name"], r["offset"]) for r in out.collect()]
        assert got == [(0, "a", 0), (1, "a", 1), (2, "b", 0), (3, "b", 1)]
    assert global_positions(msgs, single_writer=True).rdd.getNumPartitions() == 1


def test_numbered_messages_are_delivered_in_order_without_another_shuffle(spark, sf_small):
    from tidemark.plans.fleet import ordered_delivery
    out = ordered_delivery(spark, sf_small)
    rows = out.select("position", "table_name", "offset").collect()
    assert [r[0] for r in rows] == list(range(len(rows))) and rows == sorted(rows, key=lambda r: (r[1], r[2]))
    assert "rangepartitioning(position" not in out._jdf.queryExecution().toString()


def test_lookup_and_explosion_across_bucket_and_chunk_edges(spark):
    from tidemark.operators.intervals import explode_range, lookup_offsets
    recs = ledger_of(spark, [(0, -1, 9), (1, 9, 9), (2, 9, 23), (3, 23, 24)])
    pts = spark.createDataFrame([("t", "g", o) for o in range(-1, 26)], "table_name string, group_name string, o long")
    got = {r["o"]: r["window_id"] for r in lookup_offsets(pts, recs, ["table_name", "group_name"], "o",
                                                          ["window_id"], bucket=4).collect()}
    want = {o: (0 if 0 <= o <= 9 else 2 if 10 <= o <= 23 else 3 if o == 24 else None) for o in range(-1, 26)}
    assert got == want
    ranges = spark.createDataFrame([("t", 2, 9), ("u", -1, 0), ("v", 5, 5)], "k string, lo long, hi long")
    offs = sorted((r["k"], r["offset"]) for r in explode_range(ranges, "lo", "hi", chunk=3).collect())
    assert offs == [("t", o) for o in range(3, 10)] + [("u", 0)]
