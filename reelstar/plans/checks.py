"""Integrity checks of built warehouse rows, and accounting of the fact build.

A Parquet warehouse enforces no keys, so each rule the warehouse declares
(see :mod:`reelstar.schemas`) is an operator returning the violating rows;
an empty result means the rule holds. The checks are generic over the table
specs and read each table once.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from reelstar.plans.star import current_rentals, keep_condition
from reelstar.schemas import FOREIGN_KEYS, WAREHOUSE, TableSpec

PRIMARY_KEY_PROBLEMS = StructType(
    [
        StructField("table_name", StringType()),
        StructField("key_value", LongType()),
        StructField("problem", StringType()),
        StructField("rows", LongType()),
    ]
)
NULL_PROBLEMS = StructType(
    [
        StructField("table_name", StringType()),
        StructField("column_name", StringType()),
        StructField("null_rows", LongType()),
    ]
)
FOREIGN_KEY_PROBLEMS = StructType(
    [
        StructField("key_column", StringType()),
        StructField("key_value", LongType()),
        StructField("fact_rows", LongType()),
    ]
)
LENGTH_PROBLEMS = StructType(
    [
        StructField("table_name", StringType()),
        StructField("column_name", StringType()),
        StructField("key_value", LongType()),
        StructField("char_length", IntegerType()),
    ]
)


def _union_all(parts: list[DataFrame], schema: StructType, spark: SparkSession) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _specs(built: Mapping[str, DataFrame], specs: Mapping[str, TableSpec]):
    return [(specs[name], df) for name, df in built.items() if name in specs]


def check_primary_keys(
    built: Mapping[str, DataFrame],
    loaded: Mapping[str, DataFrame] | None = None,
    specs: Mapping[str, TableSpec] = WAREHOUSE,
) -> DataFrame:
    """Key values that are null, repeated in the batch, or already in the target.

    One grouped count per table gives every problem kind at once; the target
    is consulted with a semi-join on distinct keys only.
    """
    spark = next(iter(built.values())).sparkSession
    parts = []
    for spec, df in _specs(built, specs):
        counts = df.groupBy(F.col(spec.key).alias("key_value")).agg(
            F.count(F.lit(1)).alias("rows")
        )
        name = F.lit(spec.name).alias("table_name")
        parts.append(
            counts.where(F.col("key_value").isNull()).select(
                name, "key_value", F.lit("null").alias("problem"), "rows"
            )
        )
        parts.append(
            counts.where(F.col("key_value").isNotNull() & (F.col("rows") > 1)).select(
                name, "key_value", F.lit("repeated").alias("problem"), "rows"
            )
        )
        if loaded is not None and spec.name in loaded:
            target = loaded[spec.name].select(F.col(spec.key).alias("key_value"))
            parts.append(
                counts.join(target, "key_value", "left_semi").select(
                    name, "key_value", F.lit("already_loaded").alias("problem"), "rows"
                )
            )
    return _union_all(parts, PRIMARY_KEY_PROBLEMS, spark)


def check_not_null(
    built: Mapping[str, DataFrame], specs: Mapping[str, TableSpec] = WAREHOUSE
) -> DataFrame:
    """Required columns holding nulls, with their number of null rows (one pass per table)."""
    spark = next(iter(built.values())).sparkSession
    parts = []
    for spec, df in _specs(built, specs):
        if not spec.required:
            continue
        counts = df.agg(
            *[F.count_if(F.col(c).isNull()).alias(c) for c in spec.required]
        )
        stacked = counts.select(
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows"))
                        for c in spec.required
                    ]
                )
            ).alias("c")
        )
        parts.append(
            stacked.where(F.col("c.null_rows") > 0).select(
                F.lit(spec.name).alias("table_name"), "c.column_name", "c.null_rows"
            )
        )
    return _union_all(parts, NULL_PROBLEMS, spark)


def check_foreign_keys(
    fact: DataFrame,
    dims: Mapping[str, DataFrame],
    foreign_keys: Mapping[str, tuple[str, str]] = FOREIGN_KEYS,
) -> DataFrame:
    """Fact key values with no row in their dimension, and how many fact rows carry each.

    The fact is first reduced to distinct key values with counts (partial
    aggregation), so the anti-join touches one row per key, not per fact row.
    """
    parts = []
    for column, (dim_name, dim_key) in foreign_keys.items():
        if dim_name not in dims:
            continue
        per_value = (
            fact.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("key_value"))
            .agg(F.count(F.lit(1)).alias("fact_rows"))
        )
        known = dims[dim_name].select(F.col(dim_key).alias("key_value"))
        parts.append(
            per_value.join(known, "key_value", "left_anti").select(
                F.lit(column).alias("key_column"), "key_value", "fact_rows"
            )
        )
    return _union_all(parts, FOREIGN_KEY_PROBLEMS, fact.sparkSession)


def check_lengths(
    built: Mapping[str, DataFrame], specs: Mapping[str, TableSpec] = WAREHOUSE
) -> DataFrame:
    """Strings longer than their declared limit, counted in Unicode code points."""
    spark = next(iter(built.values())).sparkSession
    parts = []
    for spec, df in _specs(built, specs):
        if not spec.max_chars:
            continue
        over = F.array(
            *[
                F.when(
                    F.char_length(c) > limit,
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.char_length(c).cast("int").alias("char_length"),
                    ),
                )
                for c, limit in spec.max_chars.items()
            ]
        )
        parts.append(
            df.select(F.col(spec.key).alias("key_value"), F.explode(over).alias("c"))
            .where(F.col("c").isNotNull())
            .select(
                F.lit(spec.name).alias("table_name"),
                "c.column_name",
                "key_value",
                "c.char_length",
            )
        )
    return _union_all(parts, LENGTH_PROBLEMS, spark)


def row_audit(extract: DataFrame) -> DataFrame:
    """Rows extracted (payments with a current rental and copy), kept and dropped."""
    return extract.agg(
        F.count(F.lit(1)).alias("rows_extracted"),
        F.count_if(keep_condition()).alias("rows_kept"),
    ).select(
        "rows_extracted",
        "rows_kept",
        (F.col("rows_extracted") - F.col("rows_kept")).alias("rows_dropped"),
    )


def dropped_fact_rows(rental: DataFrame, inventory: DataFrame, payment: DataFrame) -> DataFrame:
    """Every payment that yields no fact row, with the first reason that applies.

    Rows whose join key is null cannot match, so they are classified before
    the join instead of passing through it: null keys would all hash to one
    shuffle partition and make a hot task.
    """
    payments = payment.select("payment_id", "rental_id")
    current = current_rentals(rental).select(
        "rental_id",
        "inventory_id",
        "customer_id",
        "rental_date",
        F.lit(True).alias("_rented"),
    )
    copies = inventory.select("inventory_id", "film_id", "store_id", F.lit(True).alias("_copy"))
    rented = payments.where(F.col("rental_id").isNotNull()).join(current, "rental_id", "left")
    copy_known = F.col("_rented") & F.col("inventory_id").isNotNull()
    with_copy = rented.where(copy_known).join(copies, "inventory_id", "left")
    without_copy = rented.where(~F.coalesce(copy_known, F.lit(False)))
    reason_before_copy = F.when(F.col("_rented").isNull(), "no_rental").otherwise("no_copy")
    reason_after_copy = F.when(F.col("_copy").isNull(), "no_copy").when(
        ~keep_condition(), "missing_key"
    )
    return (
        payments.where(F.col("rental_id").isNull())
        .select("payment_id", "rental_id", F.lit("no_rental").alias("reason"))
        .unionByName(
            without_copy.select("payment_id", "rental_id", reason_before_copy.alias("reason"))
        )
        .unionByName(
            with_copy.select("payment_id", "rental_id", reason_after_copy.alias("reason")).where(
                F.col("reason").isNotNull()
            )
        )
    )
