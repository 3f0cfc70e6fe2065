"""Scalar expressions against the Python behaviour they must reproduce."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelstar import functions as rf


def one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).first().r


def test_whitespace_set_is_pythons():
    assert set(rf.WHITESPACE) == {chr(c) for c in range(0x110000) if chr(c).isspace()}


@pytest.mark.parametrize(
    "raw",
    [" a@b.c ", "\tA@B.C\n", " x@y.z　", "  MÉ@X.Y\x1c", "a b@c", None],
)
def test_clean_email_matches_python(spark, raw):
    # Made-up addresses with assorted whitespace.
    expected = None if raw is None else raw.strip().lower()
    assert one(spark, rf.clean_email, raw) == expected


def test_full_name_is_null_when_a_part_is(spark):
    df = spark.createDataFrame([("A", "B"), ("A", None), (None, "B")], "f string, l string")
    assert [r.n for r in df.select(rf.full_name("f", "l").alias("n")).collect()] == ["A B", None, None]


@pytest.mark.parametrize(
    "day",
    [dt.date(2005, 1, 1), dt.date(2021, 1, 3), dt.date(2024, 12, 30), dt.date(2023, 1, 1),
     dt.date(2026, 12, 31), dt.date(2020, 2, 29)],
)
def test_iso_week_and_month(spark, day):
    assert one(spark, rf.iso_week, day, "date") == day.isocalendar().week
    assert one(spark, rf.month_number, day, "date") == day.month


@pytest.mark.parametrize("x", [0.125, 0.135, 2.675, 1234.5, -3.005, 0.0, 1e9 + 0.125, 4.594293587174349])
def test_plain_money_text_rounds_like_python(spark, x):
    assert one(spark, rf.plain_money_text, x, "double") == "$" + format(x, ".2f")


def test_money_and_count_text(spark):
    from decimal import Decimal

    assert one(spark, rf.money_text, Decimal("1234.50"), "decimal(22,2)") == "$1,234.50"
    assert one(spark, rf.money_text, Decimal("-1234567.05"), "decimal(22,2)") == "$-1,234,567.05"
    assert one(spark, rf.money_text, None, "decimal(22,2)") is None
    assert one(spark, rf.count_text, 1234, "bigint") == "1,234"
    assert one(spark, rf.count_text, 0, "bigint") == "0"


def test_mean_of_is_null_without_amounts(spark):
    df = spark.createDataFrame([(None, 0)], "s decimal(22,2), n bigint")
    assert df.select(rf.mean_of(F.col("s"), F.col("n")).alias("m")).first().m is None
