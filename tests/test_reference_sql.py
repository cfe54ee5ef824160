"""Each query with reference SQL is compared with DuckDB over the same sf0.01 tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest

from haulkpi.plans import jobs
from haulkpi.sql import oracle_queries
from tests.conftest import REPLAY

TABLES = ["bronze_events", "api_pages", "sync_state", "entity_config", "schema_snapshots", "unit_factors",
          "kpi_targets"]
# Job parameters the reference SQL pins beyond the run settings.
JOB_OPTIONS = {"ar_history": {"first_date": dt.date(2026, 2, 1), "last_date": dt.date(2026, 6, 28)}}


def _order_key(row):
    """Sort key with doubles coarsened, so float noise cannot reorder rows."""
    return tuple((v is None, f"{v:.3f}" if isinstance(v, float) else str(v)) for v in row)


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=_order_key)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_query_matches_reference_sql(spark, sf001, duck, name):
    cur = duck.execute(oracle_queries()[name])
    columns = [d[0] for d in cur.description]
    expected = _sorted(cur.fetchall())
    df = getattr(jobs, name)(spark, sf001, REPLAY, **JOB_OPTIONS.get(name, {}))
    assert df.columns == columns
    got = _sorted(df.collect())
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert all(_same(x, y) for x, y in zip(g, e)), (g, e)
