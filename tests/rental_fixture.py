"""A hand-sized set of source tables with known results.

All rows are made up for the tests. The cases it covers: a city without a
country, a renter whose address chain breaks, dirty emails, a null last
name, one title on two films, a null film length, a film without category,
an ISO week 53 day, May in two years, an unpaid rental, a rental whose copy
is missing, a rental paid twice, a zero payment and a payment with no rental.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from reelstar.schemas import SOURCE_SCHEMAS

T0 = dt.datetime(2007, 1, 1)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def rows() -> dict[str, list[tuple]]:
    return {
        "country": [(1, "Northland"), (2, "Southland")],
        "city": [(10, "Alder", 1), (20, "Birch", 2), (30, "Cedar", 9)],
        "address": [
            (100, "1 Elm St", "East", 10),
            (200, "2 Oak St", "West", 20),
            (300, "3 Ash St", "East", 10),
            (400, "4 Fir St", "Far", 30),
        ],
        "store": [(1, 100), (2, 200)],
        "renter": [
            (1, 1, "Ana", "Ray", " ANA@Example.org ", 100),
            (2, 1, "Bo", None, "bo@example.org", 300),
            (3, 2, "Cy", "Lee", "CY@EXAMPLE.ORG", 200),
            (4, 2, "Di", "Fox", "di@example.org", 400),
        ],
        "film": [
            (1, "ALPHA", "a", 90),
            (2, "ALPHA", "b", 90),
            (3, "GAMMA", "c", None),
            (4, "DELTA", "d", 70),
        ],
        "category": [(1, "Action"), (2, "Drama")],
        "film_category": [(1, 1), (2, 1), (3, 2)],
        "inventory": [(11, 1, 1), (12, 2, 2), (13, 3, 2)],
        "rental": [
            (1, ts("2005-05-30 23:59:59"), 11, 1, None, T0),
            (2, ts("2005-01-01 00:00:00"), 12, 2, None, T0),
            (3, ts("2005-05-30 08:00:00"), 13, 3, None, T0),
            (4, ts("2006-05-02 12:00:00"), 12, 1, None, T0),
            (5, ts("2005-07-04 09:00:00"), 11, 3, None, T0),
            (6, ts("2005-05-30 10:00:00"), 99, 1, None, T0),
        ],
        "payment": [
            (1, 1, Decimal("2.00"), T0),
            (2, 1, Decimal("3.00"), T0),
            (3, 2, Decimal("4.00"), T0),
            (4, 3, Decimal("0.00"), T0),
            (5, 4, Decimal("1.00"), T0),
            (6, 6, Decimal("7.00"), T0),
            (7, None, Decimal("9.00"), T0),
        ],
    }


def sources(spark: SparkSession, changes: dict[str, list[tuple]] | None = None) -> dict[str, DataFrame]:
    """The fixture as source DataFrames, with whole tables replaced by ``changes``."""
    data = rows()
    data.update(changes or {})
    return {t: spark.createDataFrame(data[t], SOURCE_SCHEMAS[t]) for t in SOURCE_SCHEMAS}


def write_folder(spark: SparkSession, folder: str, changes: dict | None = None) -> str:
    """Write the fixture as a folder of ``<table>.parquet`` extracts."""
    for name, df in sources(spark, changes).items():
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
