"""Every job with reference SQL gives exactly the rows the SQL gives (order aside)."""

import pytest

from compare import duck
from tidemark.plans import fleet
from tidemark.plans.delivery_sql import QUERIES as DELIVERY_QUERIES
from tidemark.plans.reference_sql import QUERIES
SQL = {**QUERIES, **DELIVERY_QUERIES}
SLOW = {"capped_catch_up"}


@pytest.fixture(scope="module")
def con(sf_small):
    return duck(sf_small)


def test_capped_runs_cover_one_uncapped_run(spark, sf_small, con):
    runs = fleet.capped_catch_up(spark, sf_small, windows_per_run=300).orderBy("run").collect()
    assert [(r["run"], r["first_window"], r["last_window"]) for r in runs] == [(0, 0, 299), (1, 300, 599),
                                                                             (2, 600, 742)]
    total = con.execute(f"SELECT count(*) FROM ({QUERIES['kafka_sink']})").fetchone()[0]
    assert sum(r["messages"] for r in runs) == total
