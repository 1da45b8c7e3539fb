"""Window grid arithmetic: membership, due windows and option checks on small made-up tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.functions.grid import WindowGrid, parse_duration, start_from_epoch_ms
from tidemark.operators.windows import assign_windows

S = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
# Seconds after S for ids 1..10 (id 9 has no time).
OFFSETS = [-1, 0, 30, 30, 60, 60.5, 119.999999, 200, None, 240]


def edge_rows(spark):
    rows = [(i + 1, None if o is None else S + dt.timedelta(seconds=o)) for i, o in enumerate(OFFSETS)]
    return spark.createDataFrame(rows, "id long, ts timestamp")


CASES = [
    (60, 60, "closed", [[2, 3, 4, 5], [5, 6, 7], [], [8, 10], [10]], 10),
    (60, 60, "half_open", [[2, 3, 4], [5, 6, 7], [], [8], [10]], 8),
    (120, 60, "closed", [[2, 3, 4, 5, 6, 7], [5, 6, 7], [8, 10], [8, 10], [10]], 14),
    (120, 60, "half_open", [[2, 3, 4, 5, 6, 7], [5, 6, 7], [8], [8, 10], [10]], 13),
    (30, 60, "closed", [[2, 3, 4], [5, 6], [], [8], [10]], 7),
    (30, 60, "half_open", [[2], [5, 6], [], [8], [10]], 5),
]


@pytest.mark.parametrize("size,jump,bounds,expected,total", CASES)
def test_window_membership(spark, size, jump, bounds, expected, total):
    grid = WindowGrid.of(S, size, jump, 0, bounds)
    out = assign_windows(edge_rows(spark), "ts", grid, 0, 4).collect()
    got = [sorted(r["id"] for r in out if r["window_id"] == k) for k in range(5)]
    assert got == expected
    assert len(out) == total
    assert all(r["id"] not in (1, 9) for r in out)


def test_window_bounds_columns(spark):
    grid = WindowGrid.of(S, 60, 60, 0)
    out = assign_windows(edge_rows(spark), "ts", grid, 0, 4).where("window_id = 3").first()
    assert out["window_start"].replace(tzinfo=None) == dt.datetime(2024, 1, 1, 0, 3)
    assert out["window_end"].replace(tzinfo=None) == dt.datetime(2024, 1, 1, 0, 4)


@pytest.mark.parametrize("after,due", [(119, 0), (120, 1), (179.999, 1), (180, 2), (360, 5)])
def test_due_windows(after, due):
    grid = WindowGrid.of(S, 60, 60, 60)
    assert grid.due_windows(S + dt.timedelta(seconds=after)) == due


def test_start_is_cut_to_whole_seconds():
    us = start_from_epoch_ms(1555555555555)
    assert WindowGrid(us, 60, 60).window_start(0).replace(tzinfo=None) == dt.datetime(2019, 4, 18, 2, 45, 55)


@pytest.mark.parametrize("bad", [-1])
def test_negative_start_is_an_error(bad):
    with pytest.raises(ValueError):
        start_from_epoch_ms(bad)


def test_zero_jump_and_unknown_units_are_errors():
    with pytest.raises(ValueError):
        WindowGrid.of(S, 60, 0)
    with pytest.raises(ValueError):
        parse_duration("1 day")
    with pytest.raises(ValueError):
        parse_duration("1.5 minutes")
    with pytest.raises(ValueError):
        parse_duration("60")
    assert parse_duration("  5 MINUTES ") == 300
    assert parse_duration("1 hour") == 3600


def test_negative_time_before_start_is_in_no_window(spark):
    grid = WindowGrid.of(S, 60, 60, 0, "closed")
    out = assign_windows(edge_rows(spark), "ts", grid, 0, 4)
    assert out.where(F.col("id") == 1).count() == 0


def test_time_filter_reaches_the_scan(spark, scratch):
    path = f"{scratch}/edge"
    edge_rows(spark).write.parquet(path)
    grid = WindowGrid.of(S, 60, 60, 0)
    plan = assign_windows(spark.read.parquet(path), "ts", grid, 0, 4)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts," in plan
