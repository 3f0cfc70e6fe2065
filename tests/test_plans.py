"""Physical plans stay on the JVM, prune columns, and keep the fact spread out."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelstar import jobs
from reelstar.operators import number_large
from reelstar.plans import star as builds
from reelstar.sources import read_sources

PLANNED = ["kpis", "revenue_by_store", "customer_analysis", "category_performance",
           "top20_films", "filter_values", "dropped_fact_rows", "extract_paid_rentals"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_in_plans(spark, data_dir, name):
    text = plan_of(getattr(jobs, name)(spark, str(data_dir / "sf0.001")))
    for node in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert node not in text


def test_payment_scan_reads_only_needed_columns(spark, data_dir):
    text = plan_of(jobs.kpis(spark, str(data_dir / "sf0.001")))
    scans = [line for line in text.splitlines() if "payment.parquet" in line]
    assert scans and all("payment_date" not in s and "customer_id" not in s for s in scans)
    assert all("IsNotNull(rental_id)" in s for s in scans)


def test_versions_are_settled_with_partial_aggregation(spark, data_dir):
    text = plan_of(jobs.extract_paid_rentals(spark, str(data_dir / "sf0.001")))
    assert "partial_max" in text and "partial_max_by" in text


@pytest.mark.parametrize(
    "name",
    ["reconcile_report_totals", "category_share", "filter_values", "customer_analysis",
     "top10_customer_cities", "check_foreign_keys", "check_lengths", "check_not_null"],
)
def test_no_pairwise_joins(spark, data_dir, name):
    text = plan_of(getattr(jobs, name)(spark, str(data_dir / "sf0.001")))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_fact_numbering_is_range_partitioned(spark, data_dir, scratch):
    s = read_sources(spark, str(data_dir / "sf0.001"), builds.FACT_SOURCES)
    keyed = builds.with_date_keys(
        builds.fact_rows(s["rental"], s["inventory"], s["payment"]), builds.build_dim_date(s["rental"])
    )
    number_large(keyed, [F.col("rental_id"), F.col("payment_id")], "k", scratch, 4)
    staged = spark.read.parquet(scratch)
    parts = staged.select(F.shiftright("_slot", 33).alias("p")).distinct().count()
    assert parts > 1
