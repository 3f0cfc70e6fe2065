"""Generated keys: number rows 1..N in a given order with no gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SLOT_BITS = 33  # monotonically_increasing_id keeps the row's position in its low 33 bits
ROWS_PER_PARTITION = 2_000_000


def partitions_for(spark, rows: int | None) -> int:
    """Range partitions for ``rows`` rows: about two million rows per task, so
    each sort fits in memory at any data size. Without a row count, the
    session's shuffle partitions."""
    if rows is None:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(1, -(-rows // ROWS_PER_PARTITION))


def number_small(df: DataFrame, order: list[Column], key: str) -> DataFrame:
    """Number a table of bounded size 1..N with one ordered window.

    A window without partitions runs in a single task, so use this only for
    tables whose size has a fixed bound (for example one row per calendar day).
    """
    return df.withColumn(key, F.row_number().over(Window.orderBy(*order)).cast("long"))


def number_large(
    df: DataFrame,
    order: list[Column],
    key: str,
    stage_path: str,
    partitions: int | None = None,
) -> DataFrame:
    """Number any number of rows 1..N in ``order``, gap-free, in parallel.

    The rows are range-partitioned and sorted on ``order``, so partition i
    holds the i-th slice of the order; each row records its partition and its
    position there. That layout is written once to ``stage_path`` (which cuts
    the lineage, so the positions can never change under a task retry). The
    per-partition row counts form a table with one row per partition; their
    running sum gives each partition's offset, and key = offset + position + 1.
    Rows that tie on ``order`` must be identical apart from the key.
    """
    spark = df.sparkSession
    n = partitions or partitions_for(spark, None)
    (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_slot", F.monotonically_increasing_id())
        .write.parquet(stage_path)
    )
    staged = spark.read.parquet(stage_path)
    part = F.shiftright("_slot", _SLOT_BITS)
    position = F.col("_slot").bitwiseAND(F.lit((1 << _SLOT_BITS) - 1))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        staged.groupBy(part.alias("_part"))
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
        .select("_part", "_offset")
    )
    # One offset row per range partition: at most ``n`` rows, so broadcasting is safe.
    return (
        staged.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(key, (F.col("_offset") + position + 1).cast("long"))
        .drop("_part", "_offset", "_slot")
    )
