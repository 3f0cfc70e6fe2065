"""Incremental dimensions equal the full build after every run, however rows come in."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import rental_fixture
from reelstar.plans.dimensions import KEYS, IncrementalDimensions, list_dimension_rows
from reelstar.plans.star import build_dimensions
from reelstar.schemas import SOURCE_SCHEMAS

T0 = dt.datetime(2007, 1, 1)
TABLES = (*KEYS, "rental")


def frames(spark, rows: dict[str, list[tuple]]):
    """Source DataFrames of the given rows, each with its last_update at the end."""
    schema = lambda t: SOURCE_SCHEMAS[t] if t == "rental" else StructType([*SOURCE_SCHEMAS[t].fields, *StructType.fromDDL("last_update TIMESTAMP_NTZ").fields])
    return {t: spark.createDataFrame(r, schema(t)) for t, r in rows.items()}


def dated(day: int = 0) -> dict[str, list[tuple]]:
    rows = rental_fixture.rows()
    return {t: rows[t] if t == "rental" else [(*r, T0 + dt.timedelta(day)) for r in rows[t]] for t in TABLES}


def newest(rows: dict[str, list[tuple]]) -> dict[str, list[tuple]]:
    """The latest version of each row, worked out in plain Python."""
    found = {"rental": rows.get("rental", [])}
    for table, keys in KEYS.items():
        versions = {}
        for r in sorted(rows.get(table, []), key=lambda r: r[-1]):
            versions[r[: len(keys)]] = r
        found[table] = list(versions.values())
    return found


def contents(dims) -> dict[str, list]:
    return {name: sorted(map(repr, map(tuple, df.collect()))) for name, df in dims.items()}


def test_late_changes_reach_every_row_that_depends_on_them(spark, scratch):
    load, held = IncrementalDimensions(spark, scratch, fold_every=4), {t: [] for t in TABLES}
    day = lambda n: T0 + dt.timedelta(n)
    first = dated()
    missing = {"city": first["city"][:1], "category": first["category"][1:]}  # the others come later
    batches = [
        {**first, **missing},
        {"city": first["city"], "category": first["category"]},
        {"country": [(1, "Newland", day(2)), (9, "Farland", day(1))]},  # and a city's country turns up
        {"country": [(1, "Oldland", day(1))], "address": [(100, "9 Elm St", None, 20, day(1))]},  # one is outdated
        {"address": [(200, "2 Oak St", "West", 77, day(1))], "category": [(1, "Acting", day(1))]},  # to no city
        {"film_category": [(3, 1, day(1))], "film": [(4, "OMEGA", "d", 1, day(1))]},
        {"rental": [(9, dt.datetime(2001, 1, 1), 1, 1, None, T0), (9, None, 1, 1, None, T0)]},
        first,  # again
    ]
    for batch in batches:
        load.run(frames(spark, batch))
        for table, rows in batch.items():
            held[table] += rows
        assert contents(load.dimensions()) == contents(build_dimensions(frames(spark, newest(held))))
    shown = {(r.table_name, r.key_value): r for r in list_dimension_rows(load.dimensions()).collect()}
    assert shown["dim_store", 1].country == "Southland" and ("dim_store", 2) not in shown
    assert shown["dim_client", 2].country == "Newland" and shown["dim_film", 1].category == "Acting"


@pytest.mark.parametrize("seed", [1])
def test_any_split_and_order_and_a_stop(spark, scratch, monkeypatch, seed):
    shuffled = random.Random(seed)
    newer = dated(5)
    newer["store"] = [(1, 200, T0 + dt.timedelta(5))]
    rows = [(t, r) for source in (dated(), newer) for t in TABLES for r in source[t]]
    shuffled.shuffle(rows)
    load = IncrementalDimensions(spark, scratch)
    for start in range(0, len(rows), 30):
        batch: dict[str, list] = {}
        for table, row in rows[start : start + 30]:
            batch.setdefault(table, []).append(row)
        if start == 30:
            with monkeypatch.context() as stopping:
                stopping.setattr(load.tables, "record", lambda *a, **k: 1 / 0)
                with pytest.raises(ZeroDivisionError):
                    load.run(frames(spark, batch))
        load.run(frames(spark, batch))
    held: dict[str, list] = {}
    for table, row in rows:
        held.setdefault(table, []).append(row)
    assert contents(load.dimensions()) == contents(build_dimensions(frames(spark, newest(held))))
    assert load.dimensions()["dim_date"].agg(F.max("date_key")).first()[0] == 4
