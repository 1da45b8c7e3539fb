"""Delivered ranges, grid changes, lost rows, configured runs, the replica and duplicate removal."""

import datetime as dt
import glob
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tidemark.functions.grid import WindowGrid
from tidemark.operators import progress as prog
from tidemark.plans import recovery
from tidemark.plans.regrid import change_grid, continue_on_grid
from tidemark.plans.state import ProgressStore
from tidemark.sources.tables import Source
from tidemark.streaming.delivery import add_offsets, dedup_stream
from tidemark.streaming.replica import Replica

LEDGER = "table_name string, group_name string, window_id long, window_start timestamp, window_end timestamp, start_offset long, end_offset long, row_count long"


def at(hour, minute=0):
    return dt.datetime(2026, 10, 1, hour, minute, tzinfo=dt.timezone.utc)


def hourly(*ends):
    """Ledger rows of hourly windows with these end offsets."""
    starts = [-1, *ends]
    return [("t", "g", k, at(k), at(k + 1), starts[k], end, end - starts[k]) for k, end in enumerate(ends)]


def test_undelivered_window_stays_visible_behind_later_deliveries(spark, scratch):
    store = ProgressStore(spark, scratch).seed(ledger=spark.createDataFrame(hourly(4, 7, 7, 9), LEDGER).withColumn("written_at", F.current_timestamp()))
    ranges = "table_name string, group_name string, start_offset long, end_offset long"
    for lo, hi in ((-1, 3), (7, 9), (2, 4)):
        store.append_delivered(spark.createDataFrame([("t", "g", lo, hi)], ranges))
    assert [tuple(r) for r in store.pending().collect()] == [("t", "g", 4, 7)]
    assert [tuple(r) for r in store.lag().collect()] == [("t", "g", 3, 1, at(1).replace(tzinfo=None))]
    states = prog.delivery_states(store.ledger(), store.delivered()).orderBy("first_offset").collect()
    assert [tuple(r)[2:] for r in states] == [(0, 4, True), (5, 7, False), (8, 9, True)]
    store.append_delivered(spark.createDataFrame([("t", "g", 4, 7)], ranges))
    assert store.pending().count() == 0 and store.lag().first()["lag_messages"] == 0


def test_second_incremental_run_repeats_nothing(spark, sf_small, scratch):
    first = recovery.incremental_extract(spark, sf_small, scratch).collect()
    later = recovery.incremental_extract(spark, sf_small, scratch, as_of=recovery.RUN_AS_OF + dt.timedelta(hours=1)).collect()
    keys = [tuple(r)[:3] for r in first + later]
    assert first and len(keys) == len(set(keys))
    store = ProgressStore(spark, scratch)
    assert store.pending().count() == 0


def test_changed_grid_is_kept_and_others_are_refused(spark, scratch):
    rows = [(1, at(1, 30)), (2, at(2)), (3, at(2, 10)), (4, at(2, 15)), (5, at(3, 5))]
    source = Source(spark.createDataFrame(rows, "id long, ts timestamp"), "ts", ("id",), F.lit("t"))
    store = ProgressStore(spark, scratch).seed(ledger=spark.createDataFrame(hourly(4, 6), LEDGER).withColumn("written_at", F.current_timestamp()))
    quarter, sent = WindowGrid(0, 900, 900, 300), []

    def sink(messages):
        sent.append(sorted((r["window_id"], r["offset"], r["values"][6]) for r in messages.collect()))

    with pytest.raises(ValueError, match="was not moved"):
        continue_on_grid(store, source, "g", quarter, at(3), sink)
    change_grid(store, "g", quarter)
    continue_on_grid(store, source, "g", quarter, at(2, 40), sink)
    with pytest.raises(ValueError, match="was not moved"):
        continue_on_grid(store, source, "g", WindowGrid(0, 1800, 1800, 300), at(4), sink)
    continue_on_grid(store, source, "g", quarter, at(3, 20), sink)
    # Rows on a shared bound are in both windows, as ever; row 2 lies on the old grid's last bound.
    assert sent == [[(2, 7, "2"), (2, 8, "3"), (2, 9, "4"), (3, 10, "4")], [(6, 11, "5")]]
    new = store.ledger().where("window_id > 1").orderBy("window_id").collect()
    assert [(r["window_id"], r["row_count"]) for r in new] == [(2, 3), (3, 1), (4, 0), (5, 0), (6, 1)]
    assert new[-1]["window_start"] == at(3).replace(tzinfo=None) and new[-1]["window_end"] == at(3, 15).replace(tzinfo=None)


def test_row_caught_by_one_of_two_windows_is_not_lost(spark):
    # Made-up rows: both lie in windows 0 and 1; the first arrived before the later window was read.
    rows = spark.createDataFrame([("t", at(1, 30), at(3), "caught"), ("t", at(1, 30), at(6), "lost"), ("t", at(1, 30), at(6), "lost")],
                                 "table_name string, created_at timestamp, inserted_at timestamp, note string")
    records = spark.createDataFrame([("t", "g", 0, at(2, 5)), ("t", "g", 1, at(5))], "table_name string, group_name string, window_id long, written_at timestamp")
    grids = {"g": WindowGrid.of("2026-10-01", 7200, 3600)}
    assert [r["note"] for r in recovery.lost_rows(rows, records, grids).collect()] == ["lost", "lost"]


def test_replica_ignores_order_and_repeats(spark, scratch):
    from pyspark.sql.types import StructType

    columns = StructType.fromJson(spark.createDataFrame([], "id long, at timestamp, note string").schema.jsonValue())
    records = [("t", i, f'{{"id":{i % 7},"at":"2026-10-01 0{i % 3}:00:00.000000"' + (f',"note":"{i}"' if i % 4 else "") + "}") for i in range(40)]
    records += [("t", 40, '{"id":3}'), ("u", 0, '{"id":3,"note":"u"}')]
    want = {}
    for table, offset, value in records:
        key, age = (table, value.split('"id":')[1][0]), (value[15:30] if '"at"' in value else "", offset)
        want[key] = max(want.get(key, ((), ())), (age, (offset, value.split('"note":"')[1][:-2] if "note" in value else None)))
    for seed in (1, 2):
        mixed = records + records[::3]
        random.Random(seed).shuffle(mixed)
        copy = Replica(spark, f"{scratch}/copy{seed}", columns, "id", "at", buckets=3)
        for part in (mixed[:20], mixed[20:21], mixed[21:]):
            copy.merge(spark.createDataFrame(part, "table_name string, offset long, value string"))
        assert {(r["table_name"], str(r["id"])): (r["offset"], r["note"]) for r in copy.rows().collect()} == {k: v[1] for k, v in want.items()}


def test_replica_shuffles_its_rows_once_and_hot_keys_hardly(spark, scratch):
    copy = Replica(spark, scratch, spark.createDataFrame([], "id long, at timestamp").schema, "id", "at")
    rows = spark.range(0, 4000, 1, 1).selectExpr("'t' AS table_name", "id AS offset", "if(id % 2 = 0, 0, id) AS id", "timestamp_seconds(id) AS at",
                                                 "cast(id % 2 as int) AS bucket")
    plan = copy._latest(rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "hashpartitioning(bucket" in plan
    left = rows.mapInArrow(copy._drop_older, rows.schema)
    assert left.count() == 2001 and left.where("id = 0").first()["offset"] == 3998


def test_seen_offsets_stay_a_few_ranges():
    draw, seen, sizes = np.random.default_rng(3), set(), []
    first = last = np.zeros(0, np.int64)
    for batch in range(60):
        offsets = np.unique(draw.integers(max(0, batch * 50 - 100), batch * 50 + 50, 400))
        first, last, new = add_offsets(first, last, offsets)
        assert set(offsets[new].tolist()) == set(offsets.tolist()) - seen
        seen |= set(offsets.tolist())
        assert sum(last - first + 1) == len(seen) and (first[1:] > last[:-1] + 1).all()
        sizes.append(len(first))
    assert max(sizes[30:]) <= 25 and len(seen) > 2900


def test_duplicates_of_earlier_batches_are_dropped(spark, scratch):
    schema = "table_name string, offset long, value string"
    for start in range(0, 90, 30):
        rows = [(t, o, f"{t}{o}") for t in "ab" for o in range(max(0, start - 20), start + 30) for _ in range(1 + o % 2)]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
        got = dedup_stream(spark, f"{scratch}/topic", f"{scratch}/out", f"{scratch}/checkpoint", files_per_batch=1)
        assert sorted(map(tuple, got.collect())) == [(t, o, f"{t}{o}") for t in "ab" for o in range(start + 30)]
    assert glob.glob(f"{scratch}/checkpoint/state/*")
