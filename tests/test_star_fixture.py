"""The star and the reports over the hand-sized fixture, row by row."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from pyspark.errors import AnalysisException

import rental_fixture
from reelstar.plans import dashboard, reports
from reelstar.plans import star as builds

d = dt.date


@pytest.fixture(scope="module")
def src(spark):
    return rental_fixture.sources(spark)


@pytest.fixture(scope="module")
def star(src):
    return builds.star_for_reports(src)


def values(df):
    return [tuple(r) for r in df.collect()]


def test_dim_date(src):
    assert values(builds.build_dim_date(src["rental"]).orderBy("date_key")) == [
        (1, d(2005, 1, 1), 1, 53),
        (2, d(2005, 5, 30), 5, 22),
        (3, d(2005, 7, 4), 7, 27),
        (4, d(2006, 5, 2), 5, 18),
    ]


def test_dim_film(src):
    built = builds.build_dim_film(src["film"], src["film_category"], src["category"])
    assert sorted(values(built), key=lambda r: r[0]) == [
        (1, "ALPHA", "a", 90, "Action"),
        (2, "ALPHA", "b", 90, "Action"),
        (3, "GAMMA", "c", None, "Drama"),
    ]


def test_dim_store(src):
    built = builds.build_dim_store(src["store"], src["address"], src["city"], src["country"])
    assert sorted(values(built)) == [
        (1, "1 Elm St", "Alder", "East", "Northland"),
        (2, "2 Oak St", "Birch", "West", "Southland"),
    ]


def test_dim_client(src):
    built = builds.build_dim_client(src["renter"], src["address"], src["city"], src["country"])
    assert sorted(values(built)) == [
        (1, 1, "Ana Ray", "ana@example.org", "Alder", "East", "Northland"),
        (2, 1, None, "bo@example.org", "Alder", "East", "Northland"),
        (3, 2, "Cy Lee", "cy@example.org", "Birch", "West", "Southland"),
    ]


def test_fact_rental(src, scratch):
    dim_date = builds.build_dim_date(src["rental"])
    fact = builds.build_fact_rental(src["rental"], src["inventory"], src["payment"], dim_date, scratch)
    assert values(fact.orderBy("rental_key")) == [
        (1, 1, 1, 1, 2, D("2.00")),
        (2, 1, 1, 1, 2, D("3.00")),
        (3, 2, 2, 2, 1, D("4.00")),
        (4, 3, 3, 2, 2, D("0.00")),
        (5, 1, 2, 2, 4, D("1.00")),
    ]


def test_kpis(star):
    assert values(reports.kpis(star)) == [(5, D("10.00"), 2.0, 3, 3, 2)]


def test_revenue_by_day(star):
    assert values(reports.revenue_by_day(star)) == [
        (1, d(2005, 1, 1), D("4.00"), 1),
        (5, d(2005, 5, 30), D("5.00"), 3),
        (5, d(2006, 5, 2), D("1.00"), 1),
    ]


def test_revenue_by_store_breaks_ties_by_store_key(star):
    assert values(reports.revenue_by_store(star)) == [
        ("Alder", "East", "Northland", D("5.00"), 2),
        ("Birch", "West", "Southland", D("5.00"), 3),
    ]


def test_revenue_by_film_keeps_rows_that_look_alike(star):
    assert values(reports.revenue_by_film(star)) == [
        ("ALPHA", "Action", 90, D("5.00"), 2),
        ("ALPHA", "Action", 90, D("5.00"), 2),
        ("GAMMA", "Drama", None, D("0.00"), 1),
    ]


def test_customer_analysis(star):
    assert values(reports.customer_analysis(star)) == [
        ("Alder", "East", "Northland", 2, D("10.00"), 2.5),
        ("Birch", "West", "Southland", 1, D("0.00"), 0.0),
    ]


def test_category_performance(star):
    assert values(reports.category_performance(star)) == [
        ("Action", 4, D("10.00"), 2.5),
        ("Drama", 1, D("0.00"), 0.0),
    ]


def test_rentals_by_month(star):
    assert values(reports.rentals_by_month(star)) == [(1, 1), (5, 4)]


def test_category_share(star):
    assert values(reports.category_share(star)) == [
        ("Action", D("10.00"), 1.0),
        ("Drama", D("0.00"), 0.0),
    ]


def test_reconcile_totals_agree(star):
    rows = values(reports.reconcile_report_totals(star))
    assert len(rows) == 5
    assert all(r[3] == D("0.00") for r in rows)


def test_filter_values_order(star):
    assert values(dashboard.filter_values(star)) == [
        ("category", "Action", 1),
        ("category", "Drama", 2),
        ("country", "Northland", 1),
        ("country", "Southland", 2),
    ]


def test_country_filter_uses_customer_country(star):
    stores = values(dashboard.stores_in_country(star, "Southland"))
    customers = values(dashboard.customers_in_country(star, "Southland"))
    assert stores == [("Birch", "West", "Southland", D("5.00"), 3)]
    assert [r[4] for r in customers] == [D("0.00")]
    assert values(dashboard.stores_in_country(star, "Nowhere")) == []


def test_format_kpis(star):
    assert values(dashboard.format_kpis(star)) == [("$10.00", "5", "$2.00", "3")]


def test_extract_and_audit(src):
    from reelstar.plans import checks

    extract = builds.extract_paid_rentals(src["rental"], src["inventory"], src["payment"])
    assert extract.count() == 5
    paid = builds.paid_rentals(src["rental"], src["inventory"], src["payment"])
    assert values(checks.row_audit(paid)) == [(5, 5, 0)]


def test_dropped_rows_account_for_every_payment(src):
    from reelstar.plans import checks

    dropped = checks.dropped_fact_rows(src["rental"], src["inventory"], src["payment"])
    assert sorted(values(dropped), key=lambda r: r[0]) == [(6, 6, "no_copy"), (7, None, "no_rental")]
    kept = builds.fact_rows(src["rental"], src["inventory"], src["payment"]).select("payment_id")
    assert kept.count() + dropped.count() == src["payment"].count()
    assert kept.join(dropped, "payment_id").count() == 0


def test_a_film_in_two_categories_of_one_name_keeps_two_rows(spark):
    tables = rental_fixture.rows()
    src = rental_fixture.sources(
        spark,
        {"category": [*tables["category"], (3, "Action")], "film_category": [*tables["film_category"], (1, 3)]},
    )
    plain = reports.revenue_by_film(builds.star_for_reports(rental_fixture.sources(spark))).collect()
    doubled = reports.revenue_by_film(builds.star_for_reports(src)).collect()
    assert len(doubled) == len(plain) + 1 and set(doubled) == set(plain)


def test_customer_retention(star):
    january, may, later = d(2005, 1, 1), d(2005, 5, 1), d(2006, 5, 1)
    # Customer 1 rents in May 2005 and May 2006, customer 3 in May 2005 only
    # (the July rental is unpaid), customer 2 in January.
    assert sorted(values(reports.customer_retention(star))) == [
        (january, january, 1, 1, D("4.00"), 1.0),
        (may, may, 2, 2, D("5.00"), 1.0),
        (may, later, 2, 1, D("1.00"), 0.5),
    ]


def test_warehouse_sql(star):
    assert sorted(values(reports.run_warehouse_sql(star.tables()))) == [
        ("Northland", "Action", 2, D("5.00"), 1),
        ("Southland", "Action", 2, D("5.00"), 2),
        ("Southland", "Drama", 1, D("0.00"), 1),
    ]
    own = "SELECT c.full_name, d.full_date FROM fact_rental f JOIN dim_client c USING (customer_key) JOIN dim_date d USING (date_key) WHERE amount = 4"
    assert [r[1] for r in values(reports.run_warehouse_sql(star.tables(), own))] == [d(2005, 1, 1)]
    with pytest.raises(AnalysisException):
        reports.run_warehouse_sql(star.tables(), "SELECT no_such_column FROM dim_date")
