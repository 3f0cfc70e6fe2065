"""Stock-outs, revenue as it was reported, and the published wide table, over hand-made rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from rental_fixture import T0, sources, ts
from reelstar.plans import history, publishing, star


def test_stock_outs(spark):
    """Ten days in all. Both copies of film 1 are out on days 2 to 4 and, since one
    is never returned, on the last two."""
    day = lambda n: dt.datetime(2020, 1, 1) + dt.timedelta(days=n)
    rentals = [
        (1, day(0), 11, 1, day(4), T0),
        (2, day(2), 12, 1, day(6), T0),
        (3, day(8), 11, 1, day(30), T0),
        (4, day(7), 12, 1, None, T0),
        (5, day(1), 13, 1, day(9), T0),  # rented again on day 3, so it was back by then
        (6, day(3), 13, 1, day(2), T0),  # returned before it began
        (7, day(10), 99, 1, None, T0),  # unknown copy
        (8, None, 12, 1, None, T0),
    ]
    s = sources(spark, {"rental": rentals, "inventory": [(11, 1, 1), (12, 1, 1), (13, 2, 1), (14, 3, 1)]})
    rows = {r.film_id: (r.copies, r.out_share, r.sold_out_share) for r in history.film_stock_outs(s["rental"], s["inventory"]).collect()}
    assert rows == {1: (2, pytest.approx(13 / 20), pytest.approx(0.4)), 2: (1, pytest.approx(0.2), pytest.approx(0.2)), 3: (1, 0, 0)}
    empty = history.film_stock_outs(s["rental"].limit(0), s["inventory"]).collect()
    assert [(r.out_share, r.sold_out_share) for r in empty] == [(None, None)] * 3


def test_revenue_as_reported(spark):
    """A payment lands two months late, and a newer version moves a rental to another month."""
    rentals = [
        (1, ts("2020-01-05 10:00:00"), 11, 1, None, ts("2020-01-05 11:00:00")),
        (1, ts("2020-02-01 10:00:00"), 11, 1, None, ts("2020-02-01 11:00:00")),
        (2, ts("2020-01-06 10:00:00"), 12, 2, None, ts("2020-01-06 11:00:00")),
    ]
    payments = [(1, 1, Decimal("2.00"), ts("2020-01-05 12:00:00")), (2, 2, Decimal("3.00"), ts("2020-01-06 12:00:00"))]
    s = sources(spark, {"rental": rentals, "payment": payments})
    rental_log = spark.createDataFrame([(1, rentals[1][5], ts("2020-02-01 12:00:00"))], "rental_id long, last_update timestamp_ntz, arrived_at timestamp_ntz")
    payment_log = spark.createDataFrame([(2, ts("2020-03-01 00:00:00"))], "payment_id long, arrived_at timestamp_ntz")
    found = history.revenue_as_reported(s["rental"], s["inventory"], s["payment"], rental_log, payment_log)
    assert sorted((str(r.report_date)[:7], str(r.rental_month)[:7], float(r.revenue), r.rentals, float(r.revenue_change)) for r in found.collect()) == [
        ("2020-02", "2020-01", 2, 1, 2), ("2020-03", "2020-02", 2, 1, 2),
        ("2020-04", "2020-01", 3, 1, 3), ("2020-04", "2020-02", 2, 1, 0),
    ]


def test_publishing_again_replaces_the_wide_table(spark, scratch):
    s = sources(spark, {"film_category": [(1, 2), (1, 1), (3, 2)]})
    tables = star.build_dimensions(s)
    facts = star.with_date_keys(star.fact_rows(s["rental"], s["inventory"], s["payment"]), tables["dim_date"])
    tables["fact_rental"] = star.number_facts(facts, f"{scratch}/facts")
    first = publishing.publish_wide_rentals(tables, f"{scratch}/wide").collect()
    again = publishing.publish_wide_rentals(tables, f"{scratch}/wide")
    assert sorted(again.collect()) == sorted(first) and len(first) == tables["fact_rental"].count() == 5
    rows = {r.rental_key: r for r in first}
    assert rows[1].categories == ["Action", "Drama"] and rows[1].store_city == "Alder"
    assert rows[3].title is None and rows[3].categories is None and rows[3].customer_city == "Alder"
    plan = again.where("rental_month = DATE'2005-05-01'")
    assert plan.count() == 3
    assert "PartitionFilters: [isnotnull(rental_month" in plan._jdf.queryExecution().toString()
