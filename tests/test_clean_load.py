"""Every built row is loaded or set aside, and what is loaded breaks no rule."""

from __future__ import annotations

import pytest

import rental_fixture
from reelstar.plans import checks, loading
from reelstar.plans.clean import load_clean_star
from reelstar.sources import Warehouse, read_sources


def problems(warehouse: Warehouse) -> list[int]:
    tables = warehouse.tables()
    dimensions = {name: df for name, df in tables.items() if name != "fact_rental"}
    found = [
        checks.check_primary_keys(tables), checks.check_not_null(tables), checks.check_lengths(tables),
        checks.check_foreign_keys(tables["fact_rental"], dimensions),
    ]
    return [df.count() for df in found]


def test_faulty_rows_are_set_aside_with_their_first_reason(spark, scratch):
    rows = rental_fixture.rows()
    changes = {
        # Film 1 is in two categories; film 2 has no description and a long title.
        "film_category": rows["film_category"] + [(1, 2)],
        "film": [(2, "T" * 201, None, 90) if r[0] == 2 else r for r in rows["film"]],
        "address": [(200, "x" * 51, *r[2:]) if r[0] == 200 else r for r in rows["address"]],
        "renter": [(*r[:4], None, r[5]) if r[0] == 2 else r for r in rows["renter"]],
        # Payment 4 has no amount, and its store and client are set aside too.
        "payment": [(r[0], r[1], None, r[3]) if r[0] == 4 else r for r in rows["payment"]],
    }
    warehouse = Warehouse(spark, f"{scratch}/warehouse")
    aside = load_clean_star(spark, rental_fixture.sources(spark, changes), warehouse, f"{scratch}/aside").collect()
    assert sorted(tuple(r) for r in aside) == [
        ("dim_client", 2, "missing_value"), ("dim_film", 1, "repeated_key"), ("dim_film", 1, "repeated_key"),
        ("dim_film", 2, "missing_value"), ("dim_store", 2, "too_long"),
        ("fact_rental", 1, "unknown_key"), ("fact_rental", 2, "unknown_key"), ("fact_rental", 3, "unknown_key"),
        ("fact_rental", 4, "missing_value"), ("fact_rental", 5, "unknown_key"),
    ]
    assert warehouse.row_counts() == {"dim_date": 4, "dim_film": 1, "dim_store": 1, "dim_client": 2, "fact_rental": 0}
    assert problems(warehouse) == [0, 0, 0, 0]
    with pytest.raises(ValueError, match="already holds rows"):
        load_clean_star(spark, rental_fixture.sources(spark), warehouse, f"{scratch}/again")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_loaded_and_set_aside_rows_are_the_whole_build(spark, scratch, data_dir, scale):
    sources = read_sources(spark, str(data_dir / scale))
    warehouse = Warehouse(spark, f"{scratch}/warehouse")
    aside = load_clean_star(spark, sources, warehouse, f"{scratch}/aside")
    assert problems(warehouse) == [0, 0, 0, 0]
    built = loading.build_staged_star(spark, sources, Warehouse(spark, f"{scratch}/other"), "whole")
    counts = {r.table_name: r["count"] for r in aside.groupBy("table_name").count().collect()}
    for name, rows in warehouse.row_counts().items():
        assert rows + counts.get(name, 0) == built.rows[name]
        kept = warehouse.read(name)
        assert kept.exceptAll(built.tables[name]).isEmpty()
        keys = aside.where(aside.table_name == name).select("key_value")
        assert kept.join(keys, kept[kept.columns[0]] == keys.key_value, "left_semi").isEmpty()
