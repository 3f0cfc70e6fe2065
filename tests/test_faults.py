"""Each injected fault is reported by the check that owns it, and refuses the load."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

import rental_fixture
from reelstar.plans import checks, dashboard, loading, reports
from reelstar.plans import star as builds
from reelstar.sources import Warehouse


def with_rows(table, transform):
    return {table: [transform(r) for r in rental_fixture.rows()[table]]}


def star_of(spark, changes):
    return builds.star_for_reports(rental_fixture.sources(spark, changes))


def test_film_in_two_categories_repeats_its_key(spark, scratch):
    changes = {"film_category": rental_fixture.rows()["film_category"] + [(1, 2)]}
    src = rental_fixture.sources(spark, changes)
    built = builds.build_dimensions(src)
    problems = checks.check_primary_keys(built).collect()
    assert [tuple(r) for r in problems] == [("dim_film", 1, "repeated", 2)]
    result = loading.build_star(spark, src, Warehouse(spark, scratch))
    assert {r.loaded for r in result.collect()} == {False}
    assert Warehouse(spark, scratch).row_counts() == dict.fromkeys(Warehouse(spark, scratch).schemas, 0)


def test_null_customer_is_dropped_and_audited(spark):
    changes = with_rows("rental", lambda r: (r[0], r[1], r[2], None, r[4], r[5]) if r[0] == 2 else r)
    src = rental_fixture.sources(spark, changes)
    paid = builds.paid_rentals(src["rental"], src["inventory"], src["payment"])
    assert [tuple(r) for r in checks.row_audit(paid).collect()] == [(5, 4, 1)]


def test_unknown_customer_survives_and_fails_foreign_key(spark):
    changes = with_rows("rental", lambda r: (r[0], r[1], r[2], 4, r[4], r[5]) if r[0] == 2 else r)
    star = star_of(spark, changes)
    assert star.fact.count() == 5
    dims = {k: v for k, v in star.tables().items() if k != "fact_rental"}
    assert [tuple(r) for r in checks.check_foreign_keys(star.fact, dims).collect()] == [
        ("customer_key", 4, 1)
    ]


def test_missing_day_in_date_dimension_drops_its_facts(spark):
    src = rental_fixture.sources(spark)
    dim_date = builds.build_dim_date(src["rental"]).where("full_date <> DATE'2005-05-30'")
    facts = builds.with_date_keys(
        builds.fact_rows(src["rental"], src["inventory"], src["payment"]), dim_date
    )
    assert facts.count() == 2


def test_null_rental_date_fails_not_null(spark):
    changes = with_rows("rental", lambda r: (r[0], None, *r[2:]) if r[0] == 5 else r)
    tables = star_of(spark, changes).tables()
    got = sorted(tuple(r) for r in checks.check_not_null(tables).collect())
    assert got == [
        ("dim_date", "full_date", 1),
        ("dim_date", "rental_month", 1),
        ("dim_date", "rental_week", 1),
    ]


def test_null_email_and_null_amount_fail_not_null(spark):
    changes = with_rows("renter", lambda r: (*r[:4], None, r[5]) if r[0] == 1 else r)
    changes.update(with_rows("payment", lambda r: (r[0], r[1], None, r[3]) if r[1] == 2 else r))
    tables = star_of(spark, changes).tables()
    got = sorted(tuple(r) for r in checks.check_not_null(tables).collect())
    assert got == [("dim_client", "email", 1), ("fact_rental", "amount", 1)]


@pytest.mark.parametrize("length, reported", [(50, False), (51, True)])
def test_address_length_limit(spark, length, reported):
    changes = with_rows("address", lambda r: (r[0], "x" * length, *r[2:]) if r[0] == 100 else r)
    dims = builds.build_dimensions(rental_fixture.sources(spark, changes))
    got = [tuple(r) for r in checks.check_lengths(dims).collect()]
    assert got == ([("dim_store", "address", 1, 51)] if reported else [])


def test_email_whitespace_is_stripped(spark):
    # A made-up email wrapped in a tab and a no-break space.
    changes = with_rows("renter", lambda r: (*r[:4], "\t Ana@Example.ORG　", r[5]) if r[0] == 1 else r)
    src = rental_fixture.sources(spark, changes)
    client = builds.build_dim_client(src["renter"], src["address"], src["city"], src["country"])
    assert client.where("customer_key = 1").first().email == "ana@example.org"


def test_second_load_is_refused_and_changes_nothing(spark, scratch):
    src = rental_fixture.sources(spark)
    warehouse = Warehouse(spark, scratch)
    first = loading.build_star(spark, src, warehouse).collect()
    assert {r.loaded for r in first} == {True}
    before = warehouse.row_counts()
    second = loading.build_star(spark, src, warehouse).collect()
    assert {r.loaded for r in second} == {False}
    assert warehouse.row_counts() == before
    pk = checks.check_primary_keys(
        builds.build_dimensions(src), warehouse.tables()
    ).where("problem = 'already_loaded'")
    assert pk.count() == 4 + 3 + 2 + 3


def test_empty_payments(spark):
    star = star_of(spark, {"payment": []})
    assert [tuple(r) for r in reports.kpis(star).collect()] == [(0, None, None, 0, 0, 0)]
    for report in (reports.revenue_by_day, reports.revenue_by_store, reports.revenue_by_film,
                   reports.customer_analysis, reports.category_performance):
        assert report(star).count() == 0
    assert star.dim_date.count() == 4


def test_category_filter_runs_after_the_global_cut(spark):
    films = rental_fixture.rows()["film"] + [(100 + i, f"HIT{i}", "h", 80) for i in range(20)]
    bridge = rental_fixture.rows()["film_category"] + [(100 + i, 1) for i in range(20)]
    inventory = rental_fixture.rows()["inventory"] + [(1000 + i, 100 + i, 1) for i in range(20)]
    t = dt.datetime(2005, 6, 1)
    rentals = rental_fixture.rows()["rental"] + [(500 + i, t, 1000 + i, 1, None, t) for i in range(20)]
    payments = rental_fixture.rows()["payment"] + [(900 + i, 500 + i, D("6.00"), t) for i in range(20)]
    star = star_of(spark, {"film": films, "film_category": bridge, "inventory": inventory,
                           "rental": rentals, "payment": payments})
    assert dashboard.top10_films(star, "Drama").count() == 0
    assert "Drama" in [r.category for r in reports.category_performance(star).collect()]
    assert dashboard.top20_films(star).count() == 20
    assert dashboard.top10_films(star).count() == 10


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_payment_is_either_a_fact_or_quarantined(spark, data_dir, scale):
    from reelstar.sources import read_sources

    s = read_sources(spark, str(data_dir / scale), builds.FACT_SOURCES)
    kept = builds.fact_rows(s["rental"], s["inventory"], s["payment"]).select("payment_id")
    dropped = checks.dropped_fact_rows(s["rental"], s["inventory"], s["payment"]).select("payment_id")
    both = kept.unionByName(dropped)
    assert both.count() == s["payment"].count()
    assert both.distinct().count() == s["payment"].select("payment_id").distinct().count()
    assert kept.join(dropped, "payment_id").isEmpty()
