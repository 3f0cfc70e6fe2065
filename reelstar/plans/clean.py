"""Load the warehouse although some rows break its rules.

:func:`reelstar.plans.loading.build_star` refuses everything if one row is bad.
Here each built row goes one of two ways: into its table, or to the rows set
aside, with the first reason that applies. Rows keep the values and keys that
the builds gave them, so both parts together are the whole build.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar.plans.loading import build_staged_star
from reelstar.schemas import FOREIGN_KEYS, WAREHOUSE, TableSpec
from reelstar.sources import Warehouse, new_load, write_snapshot


def _any(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions, F.lit(False))


def with_reason(df: DataFrame, spec: TableSpec, dimensions: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """``df`` with the first rule of ``spec`` that each row breaks, or null.

    In this order: ``repeated_key``, ``missing_value`` (a required column or the
    key is null), ``too_long``, and, for facts, given the ``dimensions``,
    ``unknown_key``. Repeated and unknown keys are found among the distinct ones
    first, so a key that a large share of the rows carry is no hot spot.
    """
    key = F.col(spec.key)
    reasons = [
        (_any([F.col(c).isNull() for c in (spec.key, *spec.required)]), "missing_value"),
        (_any([F.char_length(c) > limit for c, limit in spec.max_chars.items()]), "too_long"),
    ]
    if dimensions is None:
        repeated = df.where(key.isNotNull()).groupBy(spec.key).count().where("count > 1")
        df = df.join(repeated.select(spec.key, F.lit(True).alias("_repeated")), spec.key, "left")
        reasons.insert(0, (F.col("_repeated").isNotNull(), "repeated_key"))
    else:
        # The keys of facts are generated 1..N and can't repeat.
        for column, (name, dimension_key) in FOREIGN_KEYS.items():
            known = dimensions[name].select(F.col(dimension_key).alias(column))
            unknown = df.select(column).distinct().join(known, column, "left_anti")
            df = df.join(unknown.withColumn(f"_no_{column}", F.lit(True)), column, "left")
        reasons.append((_any([F.col(f"_no_{c}").isNotNull() for c in FOREIGN_KEYS]), "unknown_key"))
    return df.select(*spec.columns, F.coalesce(*[F.when(broken, reason) for broken, reason in reasons]).alias("reason"))


def load_clean_star(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    warehouse: Warehouse,
    aside: str,
    partitions: int | None = None,
) -> DataFrame:
    """Load every valid row into the empty ``warehouse``; write the others to ``aside``.

    Returns the rows set aside: table_name, key_value and reason. The dimensions
    are loaded before the fact, which is checked against the rows they kept. All
    five tables become readable together, once the rows set aside are written.
    """
    if any(warehouse.row_counts().values()):
        raise ValueError("the warehouse already holds rows")
    built = build_staged_star(spark, sources, warehouse, new_load("built"), partitions).tables
    load, rows, kept, others = new_load("clean"), {}, {}, []
    for name, spec in WAREHOUSE.items():
        judged = with_reason(built[name], spec, kept if name == "fact_rental" else None)
        rows[name] = warehouse.write(load, name, judged.where("reason IS NULL"))
        kept[name] = warehouse.read_load(load, name)
        others.append(
            judged.where("reason IS NOT NULL").select(F.lit(name).alias("table_name"), F.col(spec.key).alias("key_value"), "reason")
        )
    all_others = reduce(DataFrame.unionByName, others)
    write_snapshot(all_others, aside)
    warehouse.record(load, rows)
    return spark.read.schema(all_others.schema).parquet(aside)
