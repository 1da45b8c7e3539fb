"""Sketch-based answers checked against brute force over the same rows."""

import os

import duckdb
import pytest

from tidemark.plans import arrival, fleet


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def lags(sf):
    return duckdb.sql(f"SELECT source_db, (epoch_us(inserted_at) - epoch_us(created_at)) / 1e6 AS lag "
                      f"FROM '{sf}/payments.parquet' WHERE created_at IS NOT NULL").df()


def test_lag_quantiles_are_within_one_percent_of_rank(spark, sf):
    got = {r["source_db"]: r for r in arrival.approx_arrival_lag_quantiles(spark, sf).collect()}
    for db, grp in lags(sf).groupby("source_db"):
        vals = sorted(grp["lag"])
        n = len(vals)
        assert got[db]["rows"] == n
        for q, col in [(0.5, "q50_s"), (0.9, "q90_s"), (0.99, "q99_s"), (0.999, "q999_s")]:
            v = got[db][col]
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_distinct_accounts_are_close_and_exact_when_small(spark, sf):
    got = {(r["table_name"], r["window_id"]): r["accounts"]
           for r in fleet.approx_distinct_accounts(spark, sf).collect()}
    exact = duckdb.sql(
        f"SELECT source_db || '.dbo.payments' AS t, k, count(DISTINCT account_id) AS n FROM '{sf}/payments.parquet' "
        "JOIN range(743) r(k) ON created_at BETWEEN TIMESTAMPTZ '2026-10-01 00:00:00+00' + to_seconds(k * 3600) "
        "AND TIMESTAMPTZ '2026-10-01 00:00:00+00' + to_seconds(k * 3600 + 3600) GROUP BY ALL").fetchall()
    assert len(exact) == len(got)
    close = 0
    for t, k, n in exact:
        if n < 100:
            assert got[(t, k)] == n
        close += abs(got[(t, k)] - n) <= 0.03 * max(n, 1)
    assert close >= 0.95 * len(exact)


def test_delay_recommendation_is_within_a_minute(spark, sf):
    got = {r["source_db"]: r for r in arrival.delay_recommendation(spark, sf).collect()}
    rows = duckdb.sql(
        f"SELECT source_db, (epoch_us(inserted_at) - epoch_us(TIMESTAMPTZ '2026-10-01 00:00:00+00' + "
        f"to_seconds(3600 * (greatest(0, ceil((epoch(created_at) - epoch(TIMESTAMPTZ '2026-10-01 00:00:00+00') - 3600) "
        f"/ 3600))::BIGINT) + 3600))) / 1e6 AS wait FROM '{sf}/payments.parquet' WHERE created_at IS NOT NULL").df()
    for db, grp in rows.groupby("source_db"):
        waits = list(grp["wait"])
        best = next(d for d in range(0, 100000) if sum(w > 60 * d for w in waits) <= 0.001 * len(waits))
        assert abs(got[db]["delay_min"] - best) <= 1
        share = sum(w > 60 * got[db]["delay_min"] for w in waits) / len(waits)
        assert got[db]["late_share"] == pytest.approx(share)


WINDOW_COUNTS = (
    "SELECT d.source_db, k, hour(TIMESTAMPTZ '2026-10-01 00:00:00+00' + to_seconds(k * 3600)) AS h, "
    "count(p.created_at) AS n FROM (SELECT DISTINCT source_db FROM '{sf}/payments.parquet') d CROSS JOIN range(743) r(k) "
    "LEFT JOIN '{sf}/payments.parquet' p ON p.source_db = d.source_db AND p.created_at BETWEEN "
    "TIMESTAMPTZ '2026-10-01 00:00:00+00' + to_seconds(k * 3600) AND TIMESTAMPTZ '2026-10-01 00:00:00+00' + "
    "to_seconds(k * 3600 + 3600) GROUP BY ALL")


def test_volume_forecast_means_match_brute_force(spark, sf):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    want = {(db, h): (w, m, mx) for db, h, w, m, mx in con.execute(
        f"SELECT source_db, h, count(*), avg(n), max(n) FROM ({WINDOW_COUNTS.format(sf=sf)}) GROUP BY ALL").fetchall()}
    got = arrival.window_volume_forecast(spark, sf).collect()
    assert len(got) == len(want)
    for r in got:
        w, m, mx = want[(r["source_db"], r["hour_of_day"])]
        assert (r["windows"], r["max_messages"]) == (w, mx)
        assert r["mean_messages"] == pytest.approx(m)
        assert r["p95_messages"] <= r["max_messages"]


def test_hot_windows_match_brute_force(spark, sf):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    want = con.execute(
        f"SELECT source_db || '.dbo.payments', k, n FROM (SELECT *, avg(n) OVER (PARTITION BY source_db) AS m "
        f"FROM ({WINDOW_COUNTS.format(sf=sf)})) WHERE n >= 2 * m").fetchall()
    got = fleet.hot_window_report(spark, sf, factor=2.0).collect()
    assert sorted((r["table_name"], r["window_id"], r["messages"]) for r in got) == sorted(want)
    assert len(want) > 0
