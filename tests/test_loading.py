"""Warehouse loads: all-or-nothing, restartable, refreshable; snapshots and table jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

import rental_fixture
from reelstar.plans import loading
from reelstar.schemas import WAREHOUSE_TABLES
from reelstar.sources import SchemaMismatch, Warehouse, conform, new_load, read_sources


class Stop(Exception):
    pass


def stop_after(n):
    seen = []

    def hook(table):
        seen.append(table)
        if len(seen) == n:
            raise Stop(table)

    return hook


def contents(warehouse):
    return {name: sorted(tuple(r) for r in df.collect()) for name, df in warehouse.tables().items()}


@pytest.fixture(scope="module")
def uninterrupted(spark, tmp_path_factory):
    from reelstar.session import scratch_folder

    warehouse = Warehouse(spark, scratch_folder(spark, "uninterrupted"))
    loading.build_star(spark, rental_fixture.sources(spark), warehouse)
    return contents(warehouse)


def test_uninterrupted_load_writes_everything(uninterrupted):
    assert {k: len(v) for k, v in uninterrupted.items()} == {
        "dim_date": 4, "dim_film": 3, "dim_store": 2, "dim_client": 3, "fact_rental": 5,
    }


@pytest.mark.parametrize("stopped_after", [1, 3, 5])
def test_resume_after_a_stop_ends_as_one_run(spark, scratch, uninterrupted, stopped_after):
    src = rental_fixture.sources(spark)
    warehouse = Warehouse(spark, scratch)
    with pytest.raises(Stop):
        loading.build_star(spark, src, warehouse, on_recorded=stop_after(stopped_after))
    # Nothing of the stopped load is visible before it is finished.
    assert set(warehouse.row_counts().values()) == {0}
    loading.resume_star_build(spark, src, warehouse)
    assert contents(warehouse) == uninterrupted
    again = loading.resume_star_build(spark, src, warehouse).collect()
    assert contents(warehouse) == uninterrupted
    assert {r.table_name: r.rows for r in again} == {k: len(v) for k, v in uninterrupted.items()}


def test_resume_of_an_empty_warehouse_is_a_full_load(spark, scratch, uninterrupted):
    warehouse = Warehouse(spark, scratch)
    loading.resume_star_build(spark, rental_fixture.sources(spark), warehouse)
    assert contents(warehouse) == uninterrupted


def test_full_refresh_replaces_earlier_rows(spark, scratch, uninterrupted):
    src = rental_fixture.sources(spark)
    warehouse = Warehouse(spark, scratch)
    loading.build_star(spark, src, warehouse)
    rows = loading.full_refresh_star(spark, src, warehouse).collect()
    assert contents(warehouse) == uninterrupted
    assert [r.table_name for r in rows] == list(WAREHOUSE_TABLES)


def test_full_refresh_with_a_failing_check_leaves_empty_tables(spark, scratch):
    bad = {"film_category": rental_fixture.rows()["film_category"] + [(1, 2)]}
    warehouse = Warehouse(spark, scratch)
    loading.build_star(spark, rental_fixture.sources(spark), warehouse)
    rows = loading.full_refresh_star(spark, rental_fixture.sources(spark, bad), warehouse).collect()
    assert {r.rows for r in rows} == {0}
    assert warehouse.tables()["fact_rental"].schema.fieldNames()[0] == "rental_key"


def test_fact_load_refuses_a_second_load(spark, scratch):
    src = rental_fixture.sources(spark)
    warehouse = Warehouse(spark, scratch)
    first = loading.load_fact_rental(spark, src, warehouse)
    second = loading.load_fact_rental(spark, src, warehouse)
    assert first.loaded and not second.loaded
    assert warehouse.row_counts()["fact_rental"] == 5


def test_stage_source_snapshots_counts_rows(spark, scratch):
    folder = rental_fixture.write_folder(spark, f"{scratch}/src")
    out = loading.stage_source_snapshots(spark, read_sources(spark, folder), f"{scratch}/snap")
    counts = {r.table_name: r.rows for r in out.collect()}
    assert counts["payment"] == 7 and counts["rental"] == 6 and len(counts) == 11


def test_schema_check_refuses_lossy_or_missing_columns(spark):
    df = spark.createDataFrame([("1", "x")], StructType([StructField("country_id", StringType()),
                                                          StructField("country", StringType())]))
    with pytest.raises(SchemaMismatch):
        conform(df, read_schema("country"), "country")
    with pytest.raises(SchemaMismatch):
        conform(df.drop("country"), read_schema("country"), "country")


def read_schema(table):
    from reelstar.schemas import SOURCE_SCHEMAS

    return SOURCE_SCHEMAS[table]


def test_table_jobs_stage_check_and_load(spark, scratch):
    src = rental_fixture.sources(spark)
    warehouse = Warehouse(spark, f"{scratch}/wh")
    for job in loading.dimension_jobs():
        out = loading.run_table_job(spark, job, src, warehouse, f"{scratch}/{job.table_name}").first()
        assert out.loaded
    counts = warehouse.row_counts()
    assert counts["dim_date"] == 4 and counts["dim_client"] == 3


def test_dashboard_refresh_writes_six_reports(spark, scratch):
    star = loading.warehouse_star(_loaded(spark, scratch))
    out = {r.report_name: r.rows for r in loading.dashboard_refresh(spark, star, f"{scratch}/dash").collect()}
    assert out == {"kpis": 1, "revenue_by_day": 3, "revenue_by_store": 2, "top20_films": 3,
                   "customer_analysis": 2, "category_performance": 2}


def _loaded(spark, scratch):
    warehouse = Warehouse(spark, f"{scratch}/wh")
    loading.build_star(spark, rental_fixture.sources(spark), warehouse)
    return warehouse


def test_rental_snapshot_merges(spark, scratch):
    src = rental_fixture.sources(spark)
    snap = loading.RentalSnapshot(spark, scratch)
    assert snap.merge(src["rental"]) == 6
    assert snap.merge(src["rental"]) == 0
    assert snap.read().count() == 6
    changed = src["rental"].where("rental_id = 2").withColumn("customer_id", F.lit(None).cast("long"))
    snap.merge(changed.withColumn("last_update", F.col("last_update") + F.expr("INTERVAL 1 DAY")))
    before = sorted(tuple(r) for r in snap.read().collect())
    assert snap.fold() == 6
    assert sorted(tuple(r) for r in snap.read().collect()) == before
    assert len(snap.store.loads().of(snap.TABLE)) == 1


def test_resume_commits_what_was_checked_though_the_sources_moved_on(spark, scratch, uninterrupted):
    warehouse = Warehouse(spark, scratch)
    with pytest.raises(Stop):
        loading.build_star(spark, rental_fixture.sources(spark), warehouse, on_recorded=stop_after(4))
    rows = rental_fixture.rows()["rental"]
    earlier = [(rows[0][0], rental_fixture.ts("2001-01-01"), *rows[0][2:]), *rows[1:]]
    loading.resume_star_build(spark, rental_fixture.sources(spark, {"rental": earlier}), warehouse)
    assert contents(warehouse) == uninterrupted


@pytest.mark.parametrize("other", ["fact", "table"])
def test_resume_after_another_load_stopped(spark, scratch, uninterrupted, other):
    """Only star loads are taken up: rows that another job left behind don't count."""
    src = rental_fixture.sources(spark)
    warehouse = Warehouse(spark, scratch)
    name = new_load(other)
    warehouse.write(name, "dim_date", src["rental"].limit(0).selectExpr(
        "0L AS date_key", "DATE'2000-01-01' AS full_date", "1 AS rental_month", "1 AS rental_week"))
    warehouse.record(name, {"dim_date": 0}, complete=False)
    loading.resume_star_build(spark, src, warehouse)
    assert contents(warehouse) == uninterrupted
