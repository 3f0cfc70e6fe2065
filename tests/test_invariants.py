"""Results do not depend on partitioning, and report revenue reconciles."""

from __future__ import annotations

import pytest

from reelstar.plans import dashboard, reports
from reelstar.plans import star as builds
from reelstar.sources import read_sources

REPORTS = [
    reports.kpis,
    reports.revenue_by_day,
    reports.revenue_by_store,
    reports.revenue_by_film,
    reports.customer_analysis,
    reports.category_performance,
    reports.category_share,
    dashboard.top20_films,
    dashboard.filter_values,
]


@pytest.fixture(scope="module")
def sources(spark, data_dir):
    return read_sources(spark, str(data_dir / "sf0.001"))


@pytest.mark.parametrize("report", REPORTS, ids=lambda f: f.__name__)
def test_no_result_changes_under_repartition(sources, report):
    base = [tuple(r) for r in report(builds.star_for_reports(sources)).collect()]
    for n in (1, 7):
        moved = {t: df.repartition(n) for t, df in sources.items()}
        assert [tuple(r) for r in report(builds.star_for_reports(moved)).collect()] == base


def test_revenue_by_day_always_reconciles(sources):
    rows = {r.report_name: r for r in reports.reconcile_report_totals(builds.star_for_reports(sources)).collect()}
    assert rows["revenue_by_day"].difference == 0
