"""Every query with reference SQL gives DuckDB's rows over the same tables."""

from __future__ import annotations

import decimal
import math

import duckdb
import pytest

from reelstar import jobs
from reelstar.plans.reference_sql import QUERIES
from reelstar.schemas import SOURCE_TABLES

BATCH = [name for name in QUERIES if hasattr(jobs, name)]


def norm(v):
    if isinstance(v, float):
        return ("f", float(f"{v:.12g}")) if not math.isnan(v) else ("nan",)
    if isinstance(v, decimal.Decimal):
        return ("d", v.normalize())
    return (type(v).__name__, v)


def canon(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    folder = str(data_dir / request.param)
    con = duckdb.connect()
    for t in (*SOURCE_TABLES, *jobs.ARRIVAL_LOGS):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", BATCH)
def test_query_matches_reference_sql(spark, tables, name):
    folder, con = tables
    df = getattr(jobs, name)(spark, folder)
    rel = con.sql(QUERIES[name])
    assert df.columns == rel.columns
    assert canon(df.collect()) == canon(rel.fetchall())


def test_ordered_reports_keep_their_order(spark, tables):
    folder, con = tables
    for name in ("revenue_by_day", "revenue_by_film", "customer_analysis", "category_performance",
                 "top20_films", "filter_values"):
        got = [tuple(norm(v) for v in r) for r in getattr(jobs, name)(spark, folder).collect()]
        want = [tuple(norm(v) for v in r) for r in con.sql(QUERIES[name]).fetchall()]
        assert got == want, name
