"""The warehouse as one wide table for analysts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelstar.sources.warehouse import LoadedTables, new_load

TABLE = "wide_rentals"
PLACE = ("city", "state", "country")
COLUMNS = (
    "rental_key long, full_date date, amount decimal(12,2), film_key long, title string, categories array<string>, "
    "store_key long, store_city string, store_state string, store_country string, "
    "customer_key long, customer_city string, customer_state string, customer_country string"
)


def wide_rentals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every fact once, with its day, film and places; null where a dimension lacks its key."""
    films = tables["dim_film"].groupBy("film_key").agg(
        F.min("title").alias("title"), F.sort_array(F.collect_set("category")).alias("categories")
    )
    place = lambda table, key, label: tables[table].select(key, *(F.col(c).alias(f"{label}_{c}") for c in PLACE))
    days = tables["dim_date"].select("date_key", "full_date")  # a row a day at most
    return (
        tables["fact_rental"].join(F.broadcast(days), "date_key", "left")
        .join(films, "film_key", "left")
        .join(place("dim_store", "store_key", "store"), "store_key", "left")
        .join(place("dim_client", "customer_key", "customer"), "customer_key", "left")
        .select(*StructType.fromDDL(COLUMNS).names)
    )


def publish_wide_rentals(tables: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Write the wide table under ``root`` in place of the one published before, and read it.

    Each calendar month (``rental_month``, its first day) lies in folders of its
    own. Readers see the earlier table until the new one is complete.
    """
    spark = tables["fact_rental"].sparkSession
    published = LoadedTables(spark, root, {TABLE: StructType.fromDDL(f"{COLUMNS}, rental_month date")})
    load = new_load("wide")
    monthly = wide_rentals(tables).withColumn("rental_month", F.trunc("full_date", "month"))
    # Spark deals a month to as many files as its size asks for.
    monthly.hint("rebalance", "rental_month").write.partitionBy("rental_month").parquet(published.path(load, TABLE))
    published.record(load, {TABLE: published.read_load(load, TABLE).count()}, replaces=True)
    return published.read(TABLE)
