"""Approximate distinct counts stay within 5% and leave every exact column alone."""

from __future__ import annotations

import pytest

from reelstar import jobs


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def folder(request, data_dir):
    return str(data_dir / request.param)


def within(estimate, exact, tolerance=0.05):
    return abs(estimate - exact) <= tolerance * exact


def test_approx_kpis(spark, folder):
    exact = jobs.kpis(spark, folder).first()
    approx = jobs.approx_kpis(spark, folder).first()
    assert approx.total_rentals == exact.total_rentals
    assert approx.total_revenue == exact.total_revenue
    assert approx.avg_rental_amount == exact.avg_rental_amount
    for c in ("unique_customers", "unique_films", "unique_stores"):
        assert within(approx[c], exact[c]), c


def test_approx_customer_analysis(spark, folder):
    exact = jobs.customer_analysis(spark, folder).collect()
    approx = jobs.approx_customer_analysis(spark, folder).collect()
    assert [(r.city, r.state, r.country, r.customer_revenue, r.avg_customer_value) for r in approx] == [
        (r.city, r.state, r.country, r.customer_revenue, r.avg_customer_value) for r in exact
    ]
    assert all(within(a.customer_count, e.customer_count) for a, e in zip(approx, exact))
