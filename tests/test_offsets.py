"""Dense offsets and the ledger: fixture windows, copies, ties and independence from partitioning."""

import datetime as dt

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from tidemark.functions.grid import WindowGrid
from tidemark.plans.extract import export
from tidemark.sources.tables import Source
from test_grid import S, edge_rows


def run_edges(spark, rows=None, size=60, jump=60, bounds="closed"):
    rows = rows if rows is not None else edge_rows(spark)
    grid = WindowGrid.of(S, size, jump, 0, bounds)
    return export(Source(rows, "ts", ("id",), F.lit("t")), grid, S + dt.timedelta(seconds=size + 4 * jump), "g")


def test_offsets_follow_window_then_time(spark):
    run = run_edges(spark)
    msgs = run.messages.orderBy("offset").collect()
    ids = [int(r["values"].split('"id":')[1].split(",")[0]) for r in msgs]
    assert [r["offset"] for r in msgs] == list(range(10))
    assert ids == [2, 3, 4, 5, 5, 6, 7, 8, 10, 10]


def test_ledger_tiles_offsets_with_empty_windows(spark):
    led = run_edges(spark).ledger.orderBy("window_id").collect()
    assert [(r["window_id"], r["start_offset"], r["end_offset"], r["row_count"]) for r in led] == [
        (0, -1, 3, 4), (1, 3, 6, 3), (2, 6, 6, 0), (3, 6, 8, 2), (4, 8, 9, 1)]


def test_exact_copies_get_their_own_offsets(spark):
    # Made-up table: one row repeated many times next to a few distinct rows.
    rows = [(1, S + dt.timedelta(seconds=10))] * 50 + [(2, S + dt.timedelta(seconds=5)), (3, S + dt.timedelta(seconds=10))]
    df = spark.createDataFrame(rows, "id long, ts timestamp")
    msgs = run_edges(spark, df).messages.orderBy("offset").collect()
    assert [r["offset"] for r in msgs] == list(range(52))
    assert '"id":2' in msgs[0]["values"]
    assert all('"id":1' in r["values"] for r in msgs[1:51])
    assert '"id":3' in msgs[51]["values"]


def test_ties_on_time_and_key_are_ordered_by_payload(spark):
    # Made-up rows tied on time and key, different elsewhere.
    t = S + dt.timedelta(seconds=1)
    df = spark.createDataFrame([(1, t, "b"), (1, t, "a"), (1, t, "c")], "id long, ts timestamp, note string")
    msgs = run_edges(spark, df).messages.orderBy("offset").collect()
    assert [r["values"].split('"note":"')[1][0] for r in msgs] == ["a", "b", "c"]


times = st.lists(st.tuples(st.integers(0, 5), st.integers(-30, 330)), min_size=1, max_size=40)


@settings(max_examples=8, deadline=None)
@given(times)
def test_offsets_are_dense_and_independent_of_partitioning(spark, rows):
    data = [(k, S + dt.timedelta(seconds=s)) for k, s in rows]
    df = spark.createDataFrame(data, "id long, ts timestamp")
    a = run_edges(spark, df.repartition(1)).messages.select("offset", "values").collect()
    b = run_edges(spark, df.repartition(7)).messages.select("offset", "values").collect()
    assert sorted(a) == sorted(b)
    assert sorted(r["offset"] for r in a) == list(range(len(a)))


def test_split_run_equals_unbroken_run(spark):
    from tidemark.operators.progress import resume_points
    grid = WindowGrid.of(S, 60, 60, 0)
    src = Source(edge_rows(spark), "ts", ("id",), F.lit("t"))
    whole = export(src, grid, S + dt.timedelta(seconds=300), "g").messages.collect()
    one = export(src, grid, S + dt.timedelta(seconds=120), "g")
    two = export(src, grid, S + dt.timedelta(seconds=300), "g", progress=resume_points(one.ledger))
    split = one.messages.unionByName(two.messages).collect()
    assert sorted(whole) == sorted(split)


def test_resume_continues_after_newest_window_not_its_end(spark):
    # With two-minute windows every minute, window 2 starts at 120 s, not at window 1's end (180 s).
    from tidemark.operators.progress import resume_points
    grid = WindowGrid.of(S, 120, 60, 0)
    src = Source(edge_rows(spark), "ts", ("id",), F.lit("t"))
    first = export(src, grid, S + dt.timedelta(seconds=180), "g", max_windows=2)
    nxt = export(src, grid, S + dt.timedelta(seconds=400), "g", progress=resume_points(first.ledger))
    row = nxt.ledger.orderBy("window_id").first()
    assert row["window_id"] == 2
    assert row["window_start"].replace(tzinfo=None) == dt.datetime(2024, 1, 1, 0, 2)


def test_groups_in_one_pass_equal_separate_runs(spark):
    from tidemark.plans.extract import export_groups
    grids = {"a": WindowGrid.of(S, 60, 60, 0), "b": WindowGrid.of(S, 120, 60, 0), "c": WindowGrid.of(S, 30, 60, 0, "half_open")}
    src = Source(edge_rows(spark), "ts", ("id",), F.lit("t"))
    as_of = S + dt.timedelta(seconds=400)
    together = export_groups(src, grids, as_of)
    apart_msgs, apart_led = [], []
    for g, grid in grids.items():
        r = export(src, grid, as_of, g)
        apart_msgs += r.messages.collect()
        apart_led += r.ledger.collect()
    assert sorted(together.messages.collect()) == sorted(apart_msgs)
    assert sorted(together.ledger.collect()) == sorted(apart_led)


@settings(max_examples=6, deadline=None)
@given(times)
def test_ledger_tiles_the_offsets(spark, rows):
    data = [(k, S + dt.timedelta(seconds=s)) for k, s in rows]
    run = run_edges(spark, spark.createDataFrame(data, "id long, ts timestamp"), size=120, jump=60)
    led = sorted((r["window_id"], r["start_offset"], r["end_offset"], r["row_count"]) for r in run.ledger.collect())
    assert [w for w, *_ in led] == list(range(len(led)))
    prev = -1
    for _, start, end, n in led:
        assert start == prev and end - start == n
        prev = end
    per_window = {}
    for r in run.messages.collect():
        per_window[r["window_id"]] = per_window.get(r["window_id"], 0) + 1
        assert next(s for w, s, e, _ in led if w == r["window_id"]) < r["offset"] <= \
            next(e for w, s, e, _ in led if w == r["window_id"])
    assert all(per_window.get(w, 0) == n for w, _, _, n in led)


def test_copies_of_one_row_spread_over_tasks(spark, scratch):
    # Made-up table: half of all rows are copies of one row.
    same = spark.range(100_000).select(F.lit(7).cast("long").alias("id"))
    rows = same.union(spark.range(100_000).select((F.col("id") + 10).alias("id"))).withColumn("ts", F.lit(S) + F.expr("INTERVAL 1 SECOND"))
    rows.write.parquet(f"{scratch}/rows")
    run = run_edges(spark, spark.read.parquet(f"{scratch}/rows"))
    per_task = [r["count"] for r in run.numbered.rows.groupBy("_pid").count().collect()]
    assert len(per_task) == 4 and max(per_task) < 80_000
    got = run.messages.agg(F.count("*"), F.countDistinct("offset"), F.max("offset"), F.sum(F.when(F.col("values").contains('"id":7,'), F.col("offset")))).first()
    assert tuple(got) == (200_000, 200_000, 199_999, 99_999 * 100_000 // 2)


def test_rows_are_encoded_once_after_the_shuffle(spark, scratch):
    edge_rows(spark).write.parquet(f"{scratch}/rows")
    run = run_edges(spark, spark.read.parquet(f"{scratch}/rows"))
    plan = run.numbered.rows._jdf.queryExecution().optimizedPlan().toString()
    # A plan shows the last step first.
    after, _, before = plan.split("Initial Plan")[-1].partition("Exchange rangepartitioning")
    assert "StructsToJson" in after and "FileScan" in before and "StructsToJson" not in before.partition("\n")[2]


@pytest.mark.parametrize("share", [0.9, 0.001])
def test_rows_equal_in_time_and_key_are_ordered_by_payload(spark, scratch, monkeypatch, share):
    # Made-up table: a third of the rows have one time and key, and differ in a column that isn't a key.
    monkeypatch.setattr("tidemark.operators.offsets.SPLIT_SHARE", share)
    rows = spark.range(3000).select(F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id") + 10).alias("id"), F.lit(S).alias("ts"),
                                    F.lpad((F.col("id") * 7919 % 3000).cast("string"), 4, "0").alias("note"))
    rows.write.parquet(f"{scratch}/rows")
    got = run_edges(spark, spark.read.parquet(f"{scratch}/rows")).messages.orderBy("offset").collect()
    same = [r["values"] for r in got if '"id":7,' in r["values"]]
    assert [r["offset"] for r in got] == list(range(3000)) and len(same) == 1000 and same == sorted(same)
    assert got[0]["values"] == same[0] and got[999]["values"] == same[-1]
