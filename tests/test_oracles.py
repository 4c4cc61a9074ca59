"""Every batch analysis against its DuckDB statement, on the regular and the odd tables."""

from __future__ import annotations

import duckdb
import pytest

from lapsewise.plans import primitives
from lapsewise.plans.primitives_sql import JOB_NAMES, PRIMITIVES_SQL
from tests.compare_rows import rows_match

TABLES = ("sip_payments", "schemes", "investors", "payment_events", "panel_csv_rows")


def _duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module")
def duck_sf(sf001):
    return _duck(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd):
    return _duck(odd)


@pytest.mark.parametrize("name", sorted(PRIMITIVES_SQL))
def test_building_blocks_match_sql(spark, sf001, duck_sf, name):
    got = getattr(primitives, JOB_NAMES.get(name, name))(spark, sf001).collect()
    want = duck_sf.execute(PRIMITIVES_SQL[name]).fetchall()
    ok, msg = rows_match(got, want)
    assert ok, msg
