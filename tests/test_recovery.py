"""Crash and rerun behaviour of the delivery protocol (ledger, then sink, then commit)."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from tidemark.functions.grid import WindowGrid
from tidemark.operators.delivery import write_window_files
from tidemark.plans.fleet import replay_verification
from tidemark.plans.state import ProgressStore

GRID = WindowGrid.of("2026-10-01", 3600, 3600, 300)


def test_rewriting_a_window_replaces_its_rows(spark, scratch):
    rows = [("t", "g", i, i // 3, f"v{i}") for i in range(9)]
    msgs = spark.createDataFrame(rows, "table_name string, group_name string, offset long, window_id long, values string")
    path = f"{scratch}/files"
    write_window_files(msgs, GRID, path)
    write_window_files(msgs.where("window_id = 1"), GRID, path)
    out = spark.read.parquet(path)
    assert out.count() == 9
    assert out.select("day").distinct().count() == 1


def test_progress_in_one_folder_for_each_table_is_still_read(spark, scratch):
    older = spark.createDataFrame([("a", "g", 0, -1, 7), ("b", "g", 0, -1, 9)],
                                  "table_name string, group_name string, commit_seq long, batch_start_offset long, committed_offset long")
    older.withColumn("committed_at", F.current_timestamp()).write.partitionBy("group_name", "table_name").parquet(f"{scratch}/commits")
    store = ProgressStore(spark, scratch)
    store.append_commits(spark.createDataFrame([("a", "g", 8)], "table_name string, group_name string, committed_offset long"))
    assert sorted(map(tuple, store.commits().select("table_name", "commit_seq", "committed_offset").collect())) == [("a", 0, 7), ("a", 1, 8), ("b", 0, 9)]


def test_replay_is_compared_by_digests_not_payloads(spark, sf_small):
    found = replay_verification(spark, sf_small)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("unhex(sha2(") == 2
    assert found.where("equal").count() == found.count() > 0
