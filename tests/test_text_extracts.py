"""Typed tables from text extracts: exact values back, and refusals before any write."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from reelstar.sources import SchemaMismatch
from reelstar.sources.text_extracts import BadValues, load_text_extracts, profile_columns

COLUMNS = "id BIGINT, name STRING, price DECIMAL(5,2), sold TIMESTAMP_NTZ, day DATE, active BOOLEAN, tags ARRAY<STRING>"
HEADER = "id,name,price,sold,day,active,tags\n"


def load(spark, tmp_path, text: str, **options):
    """Load a made-up extract of items, given as text."""
    (tmp_path / "item.csv").write_bytes(text.encode())
    declared = {"item": StructType.fromDDL(COLUMNS)}
    return load_text_extracts(spark, {"item": str(tmp_path / "item.csv")}, str(tmp_path / "typed"), declared, **options)["item"]


def test_values_come_back_unchanged(spark, tmp_path):
    text = HEADER + (
        '1,"  two\nlines\r\nand ""quotes"", commas ",1.50,2024-03-31 02:30:00.000001,2024-02-29,true,"[""b"",""a"",null]"\n'
        '1,"",-0.10,2024-03-31T02:30:00,,false,[]\n'
        "1,,,,,,\n"
        '"2","\\N",7,"2024-03-31 02:30:00",,,\n'
        "2,é 漢 \U0001f600\\,3.000,,,,\n"
    )
    rows = sorted(map(tuple, load(spark, tmp_path, text).collect()), key=repr)
    at = dt.datetime(2024, 3, 31, 2, 30)
    assert rows == sorted(
        [
            (1, '  two\nlines\r\nand "quotes", commas ', Decimal("1.50"), at.replace(microsecond=1), dt.date(2024, 2, 29), True, ["b", "a", None]),
            (1, "", Decimal("-0.10"), at, None, False, []),
            (1, None, None, None, None, None, None),
            (2, "\\N", Decimal("7.00"), at, None, None, None),
            (2, "é 漢 \U0001f600\\", Decimal("3.00"), None, None, None, None),
        ],
        key=repr,
    )


@pytest.mark.parametrize(
    "row, column",
    [
        ("x,,,,,,", "id"), ("1.5,,,,,,", "id"), ("99999999999999999999,,,,,,", "id"), ('"",,,,,,', "id"),
        ("1,,1.999,,,,", "price"), ("1,,1000.00,,,,", "price"), ("1,,,2024-02-30 00:00:00,,,", "sold"),
        ("1,,,2024-03-31 02:30:00Z,,,", "sold"), ("1,,,31.03.2024,,,", "sold"), ("1,,,,2024-13-01,,", "day"),
        ("1,,,,,maybe,", "active"), ('1,,,,,,"[""a"""', "tags"),
    ],
)
def test_one_bad_value_stops_the_job_before_any_write(spark, tmp_path, row, column):
    with pytest.raises(BadValues, match=f"item.{column}: 1 values"):
        load(spark, tmp_path, HEADER + "1,,,,,,\n" + row + "\n")
    assert not os.path.exists(tmp_path / "typed")


def test_missing_columns_and_short_lines_stop_the_job(spark, tmp_path):
    with pytest.raises(SchemaMismatch, match="item.price"):
        load(spark, tmp_path, HEADER.replace("price", "cost") + "1,,,,,,\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        load(spark, tmp_path, HEADER + "1,short\n")
    assert not os.path.exists(tmp_path / "typed")


def test_extra_columns_and_other_orders_are_kept(spark, tmp_path):
    text = "note,tags,active,day,sold,price,name,id\nhello,,,,,2,,5\n"
    row = load(spark, tmp_path, text, breaks_in_values=False).first()
    assert (row.note, row.price, row.id) == ("hello", Decimal("2.00"), 5)


def test_profile_counts_rows_filled_rows_and_values(spark):
    table = spark.createDataFrame([(1, "a"), (1, "A"), (2, None), (2, "")], "id long, name string")
    rows = sorted(map(tuple, profile_columns({"t": table}).collect()))
    assert rows == [("t", "id", 4, 4, 2), ("t", "name", 4, 3, 3)]


def test_a_profile_moves_one_column_at_a_time(spark):
    table = spark.createDataFrame([(1, "a"), (2, "b")], "id long, name string")
    plan = profile_columns({"t": table})._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" not in plan  # which holds a copy of the whole row for each column
    assert profile_columns({"t": table.limit(0)}).where("rows = 0 AND filled_rows = 0 AND distinct_values = 0").count() == 2
