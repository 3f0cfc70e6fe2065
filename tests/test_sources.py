"""Source reads: declared columns are checked and widened; nothing else changes."""

from __future__ import annotations

import pytest
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from reelstar.sources import SchemaMismatch, read_source, read_sources
from reelstar.sources.tables import widens_losslessly


@pytest.mark.parametrize(
    "found, declared, ok",
    [
        (LongType(), LongType(), True),
        (IntegerType(), LongType(), True),
        (ShortType(), LongType(), True),
        (LongType(), IntegerType(), False),
        (DecimalType(5, 2), DecimalType(12, 2), True),
        (DecimalType(12, 2), DecimalType(12, 2), True),
        (DecimalType(13, 2), DecimalType(12, 2), False),
        (DecimalType(6, 3), DecimalType(12, 2), False),
        (IntegerType(), DecimalType(12, 2), True),
        (LongType(), DecimalType(12, 2), False),
        (DoubleType(), DecimalType(12, 2), False),
        (StringType(), LongType(), False),
        (TimestampNTZType(), TimestampNTZType(), True),
        (TimestampType(), TimestampNTZType(), False),
    ],
)
def test_lossless_widening(found, declared, ok):
    assert widens_losslessly(found, declared) is ok


def test_payment_amount_is_widened_and_extra_columns_kept(spark, data_dir):
    df = read_source(spark, str(data_dir / "sf0.001" / "payment.parquet"), "payment")
    types = dict(df.dtypes)
    assert types["amount"] == "decimal(12,2)"
    assert types["payment_id"] == "bigint"
    assert "payment_date" in types
    assert df.count() == spark.read.parquet(str(data_dir / "sf0.001" / "payment.parquet")).count()


def test_repeated_rows_are_kept(spark, data_dir):
    folder = str(data_dir / "odd")
    rental = read_sources(spark, folder, ("rental",))["rental"]
    raw = spark.read.parquet(f"{folder}/rental.parquet")
    assert rental.count() == raw.count()
    assert rental.distinct().count() < rental.count()


def test_a_lossy_source_fails_before_any_write(spark, scratch):
    bad = spark.createDataFrame([(1.5, "x")], "country_id double, country string")
    bad.write.parquet(f"{scratch}/country.parquet")
    with pytest.raises(SchemaMismatch, match="country_id"):
        read_sources(spark, scratch, ("country",))
