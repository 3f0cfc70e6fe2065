"""Laws of the generic operators: numbering and version settling."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from reelstar.operators import latest_versions, merge_latest, number_large, number_small


def test_number_large_equals_global_row_number(spark, scratch):
    rng = random.Random(7)
    rows = [(rng.randrange(500), rng.choice([None, 1, 2, 3])) for _ in range(3000)]
    rows += [(10**12 + 5, None)] * 3  # identical rows tie and get consecutive keys
    df = spark.createDataFrame(rows, "k bigint, a int")
    order = [F.col("k").asc_nulls_first(), F.col("a").asc_nulls_first()]
    for parts in (1, 3, 16):
        got = number_large(df, order, "key", f"{scratch}/{parts}", parts)
        expected = df.withColumn("key", F.row_number().over(Window.orderBy(*order)).cast("long"))
        assert got.select("k", "a", "key").exceptAll(expected.select("k", "a", "key")).isEmpty()
        keys = got.agg(F.min("key"), F.max("key"), F.count_distinct("key")).first()
        assert tuple(keys) == (1, len(rows), len(rows))


def test_number_large_of_nothing(spark, scratch):
    df = spark.createDataFrame([], "k bigint")
    assert number_large(df, [F.col("k")], "key", scratch).count() == 0


def test_number_small(spark):
    df = spark.createDataFrame([(3,), (None,), (1,)], "d int")
    got = number_small(df, [F.col("d").asc_nulls_last()], "key").orderBy("key").collect()
    assert [(r.d, r.key) for r in got] == [(1, 1), (3, 2), (None, 3)]


def _versions(spark, rows):
    return spark.createDataFrame(rows, "id bigint, v timestamp_ntz, x string")


def test_latest_versions_keeps_values_of_the_newest_row(spark):
    t = dt.datetime(2024, 1, 1)
    later = t + dt.timedelta(days=3)
    rows = [(1, t, "old"), (1, later, None), (1, later, None), (2, t, "only")]
    got = sorted(tuple(r) for r in latest_versions(_versions(spark, rows), "id", "v").collect())
    assert got == [(1, later, None), (2, t, "only")]


def test_merge_is_order_free_and_idempotent(spark):
    rng = random.Random(3)
    base = dt.datetime(2024, 1, 1)
    rows = [(rng.randrange(40), base + dt.timedelta(hours=rng.randrange(100)), None) for _ in range(300)]
    rows = [(i, v, f"{i}@{v.isoformat()}") for i, v, _ in rows]
    whole = latest_versions(_versions(spark, rows), "id", "v")
    rng.shuffle(rows)
    snapshot = _versions(spark, [])
    for start in range(0, len(rows), 70):
        batch = _versions(spark, rows[start : start + 70])
        snapshot = merge_latest(snapshot, batch, "id", "v")
        snapshot = merge_latest(snapshot, batch, "id", "v")
    assert snapshot.exceptAll(whole).isEmpty() and whole.exceptAll(snapshot).isEmpty()
