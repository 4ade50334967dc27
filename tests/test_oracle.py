"""Each query with reference SQL equals that SQL run by DuckDB over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from compare import assert_same
from tidewatch.plans import build, jobs
from tidewatch.plans import sql as reference

SPARK_SIDE = {"silver_build": jobs.silver_layer, "gold_build": jobs.gold_layer,
              "stored_status_board": build.stored_status_board}
ORDERED_LIMITS = {"worst_service", "latest_health", "worst_service_summary"}


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in ("log_records", "channel_status", "service_catalog"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(folder, table)}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", reference.available())
def test_query_equals_reference_sql(spark, folder, name):
    con = _duck(folder)
    cur = con.execute(reference.statement(name))
    cols = [d[0] for d in cur.description]
    want = [dict(zip(cols, row)) for row in cur.fetchall()]
    df = SPARK_SIDE.get(name, getattr(jobs, name, None))(spark, folder)
    assert list(df.columns) == cols
    assert_same(df, want)
