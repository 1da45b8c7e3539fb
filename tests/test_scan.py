"""Scans: time slices read every row exactly once, and bounds are cut to whole seconds."""

import datetime as dt

import pytest

from tidemark.plans import fleet
from tidemark.sources.jdbc import time_slice_predicates
from tidemark.sources.tables import time_range_scan


def test_sliced_read_equals_one_read(spark, sf_small):
    whole = sorted(map(tuple, fleet.sql_table_scan(spark, sf_small).collect()), key=repr)
    sliced = sorted(map(tuple, fleet.jdbc_time_sliced_scan(spark, sf_small, slices=5).collect()), key=repr)
    assert sliced == whole
    assert any(r[2] is None for r in whole)


def test_slice_predicates_are_disjoint_and_quoted():
    preds = time_slice_predicates('created"at', dt.datetime(2026, 10, 1), dt.datetime(2026, 10, 3), 2)
    assert preds == [
        "\"created\"\"at\" < {ts '2026-10-02 00:00:00'}",
        "\"created\"\"at\" >= {ts '2026-10-02 00:00:00'}",
        "\"created\"\"at\" IS NULL"]


def test_time_range_bounds_and_errors(spark, sf_small):
    rows = fleet.payments(spark, sf_small)
    got = time_range_scan(rows, "created_at", 1790899200555, 1790985599999)
    lo, hi = dt.datetime(2026, 10, 2), dt.datetime(2026, 10, 2, 23, 59, 59)
    assert all(lo <= r["created_at"].replace(tzinfo=None) <= hi for r in got.collect())
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at," in plan
    with pytest.raises(ValueError):
        time_range_scan(rows, "created_at", -5, 10)
