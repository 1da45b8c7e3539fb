"""Cases that once ended a job, changed a type or lost a record."""

import datetime as dt

from pyspark.sql import functions as F

from tidemark.functions.grid import micros_of
from tidemark.operators.progress import grid_consistency
from tidemark.operators.windows import time_filter
from tidemark.plans import fleet, recovery
from tidemark.plans.state import ProgressStore

UTC = dt.timezone.utc


def test_file_sink_keeps_types(spark, sf_small, scratch):
    got = fleet.file_sink_export(spark, sf_small, scratch)
    assert dict(got.dtypes)["window_id"] == "bigint" and got.count() == fleet.export_messages(spark, sf_small).messages.count()


def test_clashing_records_of_a_window_are_reported(spark):
    at = lambda h: dt.datetime(2026, 10, 1, h, tzinfo=UTC)
    rows = [("t", "g", 0, at(0), at(1)), ("t", "g", 0, at(0), at(2)), ("t", "g", 1, at(1), at(2))]
    df = spark.createDataFrame(rows, "table_name string, group_name string, window_id long, window_start timestamp, window_end timestamp")
    assert [r.consistent for r in grid_consistency(df).collect()] == [False]


def test_second_ledger_merge_builds_on_the_first(spark, sf_small, scratch):
    first = recovery.ledger_upsert(spark, sf_small, scratch)
    rows = sorted(map(tuple, first.collect()))
    assert sorted(map(tuple, recovery.ledger_upsert(spark, sf_small, scratch).collect())) == rows
    assert spark.read.parquet(f"{scratch}/ledger_versions").count() == 2
    # A version is a few files ordered by table, not folders for each table and group.
    assert not any("=" in path for path in spark.read.parquet(spark.read.parquet(f"{scratch}/ledger_versions").first()["path"]).inputFiles())


def test_groups_commit_what_was_delivered(spark, sf_small, scratch):
    sent = fleet.consumer_groups(spark, sf_small, scratch).groupBy("table_name", "group_name").agg(F.max("offset").alias("o"))
    committed = ProgressStore(spark, scratch).commits().where("committed_offset >= 0").select("table_name", "group_name", "committed_offset")
    assert sorted(map(tuple, sent.collect())) == sorted(map(tuple, committed.collect()))


def test_times_without_zone_count_as_utc(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("select timestamp_ntz'2026-10-01 00:30:00.000123' as t")
        assert df.select(micros_of(F.col("t"), df.schema["t"].dataType)).first()[0] == 1790814600000123
        lo = dt.datetime(2026, 10, 1, 0, 0, tzinfo=UTC)
        assert time_filter(df, "t", lo, lo + dt.timedelta(hours=1)).count() == 1
        assert time_filter(df, "t", lo + dt.timedelta(hours=1), lo + dt.timedelta(hours=9)).count() == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
