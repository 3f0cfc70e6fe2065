"""The dashboard's six reports over the star, plus their derived views.

Every report first aggregates the fact by the dimension key it needs (a
partial, map-side aggregation, so a renter or store holding a large share of
all rows never makes a hot task), and only then joins the much smaller
per-key result to the dimension. The result is the same as joining first and
grouping after, including when a dimension repeats a key, because the second
grouping runs over (key, attributes).

Money sums are exact decimals; means are ``sum / count`` of the non-null
amounts as doubles. Revenue sorts put nulls last and break ties by the group
key, so every cut below is deterministic.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstar.functions import mean_of
from reelstar.plans.star import Star

REVENUE = "decimal(22,2)"


def _per_key(fact: DataFrame, key: str) -> DataFrame:
    """Fact totals per dimension key: revenue, non-null amounts and rows."""
    return fact.groupBy(key).agg(
        F.sum("amount").alias("_revenue"),
        F.count("amount").alias("_amounts"),
        F.count(F.lit(1)).alias("_rows"),
    )


def kpis(star: Star) -> DataFrame:
    """One row: rentals, revenue, mean payment and distinct customers, films, stores."""
    return star.fact.agg(
        F.count(F.lit(1)).alias("total_rentals"),
        F.sum("amount").cast(REVENUE).alias("total_revenue"),
        F.count("amount").alias("_amounts"),
        F.count_distinct("customer_key").alias("unique_customers"),
        F.count_distinct("film_key").alias("unique_films"),
        F.count_distinct("store_key").alias("unique_stores"),
    ).select(
        "total_rentals",
        "total_revenue",
        mean_of(F.col("total_revenue"), F.col("_amounts")).alias("avg_rental_amount"),
        "unique_customers",
        "unique_films",
        "unique_stores",
    )


def approx_kpis(star: Star, rsd: float = 0.01) -> DataFrame:
    """As :func:`kpis`, with HyperLogLog++ estimates of the three distinct counts.

    One pass with fixed-size sketches per task: no Expand of the fact and no
    shuffle of distinct keys. ``rsd`` is the relative standard deviation.
    """
    return star.fact.agg(
        F.count(F.lit(1)).alias("total_rentals"),
        F.sum("amount").cast(REVENUE).alias("total_revenue"),
        F.count("amount").alias("_amounts"),
        F.approx_count_distinct("customer_key", rsd).alias("unique_customers"),
        F.approx_count_distinct("film_key", rsd).alias("unique_films"),
        F.approx_count_distinct("store_key", rsd).alias("unique_stores"),
    ).select(
        "total_rentals",
        "total_revenue",
        mean_of(F.col("total_revenue"), F.col("_amounts")).alias("avg_rental_amount"),
        "unique_customers",
        "unique_films",
        "unique_stores",
    )


def _daily(star: Star) -> DataFrame:
    return (
        _per_key(star.fact, "date_key")
        .join(star.dim_date, "date_key")
        .groupBy("rental_month", "full_date")
        .agg(
            F.sum("_revenue").cast(REVENUE).alias("monthly_revenue"),
            F.sum("_rows").alias("monthly_rentals"),
        )
    )


def revenue_by_day(star: Star) -> DataFrame:
    """Revenue and rentals per rental day (the month number has no year), by date."""
    return _daily(star).orderBy("full_date").select(
        "rental_month", "full_date", "monthly_revenue", "monthly_rentals"
    )


def rentals_by_month(star: Star) -> DataFrame:
    """Fact rows per month number with all years merged, by month."""
    return (
        _per_key(star.fact, "date_key")
        .join(star.dim_date, "date_key")
        .groupBy("rental_month")
        .agg(F.sum("_rows").alias("monthly_rentals"))
        .orderBy("rental_month")
    )


def revenue_by_store_keyed(star: Star) -> DataFrame:
    """Store revenue rows with the hidden store_key, highest revenue first."""
    return (
        _per_key(star.fact, "store_key")
        .join(star.dim_store, "store_key")
        .groupBy("store_key", "city", "state", "country")
        .agg(
            F.sum("_revenue").cast(REVENUE).alias("store_revenue"),
            F.sum("_rows").alias("store_rentals"),
        )
        .orderBy(F.col("store_revenue").desc_nulls_last(), "store_key")
    )


STORE_COLUMNS = ["city", "state", "country", "store_revenue", "store_rentals"]


def revenue_by_store(star: Star) -> DataFrame:
    """Revenue and rentals per store with its location, highest revenue first."""
    return revenue_by_store_keyed(star).select(*STORE_COLUMNS)


def revenue_by_film_keyed(star: Star) -> DataFrame:
    """Film revenue rows with the hidden film_key, highest revenue first."""
    return (
        _per_key(star.fact, "film_key")
        .join(star.dim_film, "film_key")
        .select(
            "film_key",
            "title",
            "category",
            "length",
            F.col("_revenue").cast(REVENUE).alias("film_revenue"),
            F.col("_rows").alias("rental_count"),
        )
        .orderBy(F.col("film_revenue").desc_nulls_last(), "film_key", "category")
    )


FILM_COLUMNS = ["title", "category", "length", "film_revenue", "rental_count"]


def revenue_by_film(star: Star) -> DataFrame:
    """Revenue and rentals per film row of the film dimension, uncut."""
    return revenue_by_film_keyed(star).select(*FILM_COLUMNS)


def _customer_locations(star: Star, distinct_count) -> DataFrame:
    return (
        _per_key(star.fact, "customer_key")
        .join(star.dim_client, "customer_key")
        .groupBy("city", "state", "country")
        .agg(
            distinct_count(F.col("customer_key")).alias("customer_count"),
            F.sum("_revenue").cast(REVENUE).alias("customer_revenue"),
            F.sum("_amounts").alias("_amounts"),
        )
        .select(
            "city",
            "state",
            "country",
            "customer_count",
            "customer_revenue",
            mean_of(F.col("customer_revenue"), F.col("_amounts")).alias("avg_customer_value"),
        )
        .orderBy(F.col("customer_revenue").desc_nulls_last(), "city", "state", "country")
    )


def customer_analysis(star: Star) -> DataFrame:
    """Customers, revenue and mean payment per home location, highest revenue first."""
    return _customer_locations(star, F.count_distinct)


def approx_customer_analysis(star: Star, lg_registers: int = 14) -> DataFrame:
    """As :func:`customer_analysis`, with an estimated customer count per location.

    The sketch counts small locations exactly and large ones within about 1%.
    """
    return _customer_locations(
        star, lambda c: F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_registers))
    )


def category_performance(star: Star) -> DataFrame:
    """Rentals, revenue and mean payment per category name, highest revenue first."""
    return (
        _per_key(star.fact, "film_key")
        .join(star.dim_film, "film_key")
        .groupBy("category")
        .agg(
            F.sum("_rows").alias("rental_count"),
            F.sum("_revenue").cast(REVENUE).alias("category_revenue"),
            F.sum("_amounts").alias("_amounts"),
        )
        .select(
            "category",
            "rental_count",
            "category_revenue",
            mean_of(F.col("category_revenue"), F.col("_amounts")).alias("avg_rental_price"),
        )
        .orderBy(F.col("category_revenue").desc_nulls_last(), "category")
    )


def category_share(star: Star) -> DataFrame:
    """Each category's fraction of the summed category revenue.

    The total is a window over the per-category result, one row per category.
    """
    perf = category_performance(star)
    total = F.sum("category_revenue").over(Window.partitionBy())
    return perf.select(
        "category",
        "category_revenue",
        F.try_divide(F.col("category_revenue").cast("double"), total.cast("double")).alias(
            "share"
        ),
    ).orderBy(F.col("category_revenue").desc_nulls_last(), "category")


def store_daily_revenue(star: Star) -> DataFrame:
    """Revenue and rentals per store and rental day, for a store trend chart.

    The fact is aggregated by (store_key, date_key) first; store_key stays in
    the output because two stores may share a city.
    """
    per_day = star.fact.groupBy("store_key", "date_key").agg(
        F.sum("amount").alias("_revenue"), F.count(F.lit(1)).alias("_rows")
    )
    return (
        per_day.join(star.dim_date.select("date_key", "full_date"), "date_key")
        .join(star.dim_store.select("store_key", "city", "country"), "store_key")
        .groupBy("store_key", "city", "country", "full_date")
        .agg(
            F.sum("_revenue").cast(REVENUE).alias("store_revenue"),
            F.sum("_rows").alias("store_rentals"),
        )
        .orderBy("full_date", "store_key", "city", "country")
    )


def customer_lifetime_value(star: Star) -> DataFrame:
    """Payments, revenue and first and last rental day per customer, best first.

    Date keys follow dates, so the first and last days are the rows of the
    smallest and largest date_key of each customer's facts.
    """
    per_customer = star.fact.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("amount").cast(REVENUE).alias("revenue"),
        F.min("date_key").alias("_first"),
        F.max("date_key").alias("_last"),
    )
    days = star.dim_date.select("date_key", "full_date")
    return (
        per_customer.join(star.dim_client.select("customer_key", "full_name", "city", "country"), "customer_key")
        .join(days.withColumnsRenamed({"date_key": "_first", "full_date": "first_rental_day"}), "_first")
        .join(days.withColumnsRenamed({"date_key": "_last", "full_date": "last_rental_day"}), "_last")
        .select(
            "customer_key",
            "full_name",
            "city",
            "country",
            "payments",
            "revenue",
            "first_rental_day",
            "last_rental_day",
        )
        .orderBy(F.col("revenue").desc_nulls_last(), "customer_key")
    )


def customer_retention(star: Star) -> DataFrame:
    """Customers who rent again, by month of their first rental and month of activity.

    A customer's cohort is the month of their earliest fact row. Only the rows
    per customer and month are regrouped by customer, never the fact itself.
    """
    months = star.dim_date.select("date_key", F.trunc("full_date", "month").alias("active_month"))
    active = (
        star.fact.join(months, "date_key")
        .groupBy("customer_key", "active_month")
        .agg(F.sum("amount").alias("_revenue"))
        .withColumn("cohort_month", F.min("active_month").over(Window.partitionBy("customer_key")))
    )
    # In its first month every customer of a cohort is active.
    cohort = F.max(F.when(F.col("active_month") == F.col("cohort_month"), F.col("active_customers"))).over(
        Window.partitionBy("cohort_month")
    )
    return (
        active.groupBy("cohort_month", "active_month")
        .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("_revenue").cast(REVENUE).alias("revenue"))
        .withColumn("cohort_customers", cohort)
        .select(
            "cohort_month",
            "active_month",
            "cohort_customers",
            "active_customers",
            "revenue",
            (F.col("active_customers") / F.col("cohort_customers")).alias("retention"),
        )
    )


CATEGORIES_BY_COUNTRY = """
SELECT s.country, f.category, count(*) AS rentals,
       CAST(sum(r.amount) AS DECIMAL(22,2)) AS revenue,
       count(DISTINCT r.customer_key) AS customers
FROM fact_rental r
JOIN dim_store s ON r.store_key = s.store_key
JOIN dim_film f ON r.film_key = f.film_key
GROUP BY s.country, f.category
"""


def run_warehouse_sql(tables: Mapping[str, DataFrame], statement: str = CATEGORIES_BY_COUNTRY) -> DataFrame:
    """The result of a SQL query that may name any of ``tables``.

    They become temporary views of their session, in place of views that had
    the same names. By default: rentals, revenue and customers of each film
    category in each store country.
    """
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
        spark = table.sparkSession
    return spark.sql(statement)


REPORTS_WITH_REVENUE = {
    "revenue_by_day": (revenue_by_day, "monthly_revenue"),
    "revenue_by_store": (revenue_by_store, "store_revenue"),
    "revenue_by_film": (revenue_by_film, "film_revenue"),
    "customer_analysis": (customer_analysis, "customer_revenue"),
    "category_performance": (category_performance, "category_revenue"),
}


def reconcile_report_totals(star: Star) -> DataFrame:
    """Each revenue report's total beside the headline total, with the difference."""
    parts = [
        report(star).agg(F.sum(column).cast(REVENUE).alias("report_revenue")).select(
            F.lit(name).alias("report_name"), "report_revenue"
        )
        for name, (report, column) in REPORTS_WITH_REVENUE.items()
    ]
    headline = kpis(star).select(
        F.lit(None).cast("string").alias("report_name"),
        F.col("total_revenue").alias("report_revenue"),
    )
    rows = headline
    for part in parts:
        rows = rows.unionByName(part)
    # Six rows in all: the headline total is spread to the others by a window.
    kpi = F.max(F.when(F.col("report_name").isNull(), F.col("report_revenue"))).over(
        Window.partitionBy()
    )
    return (
        rows.withColumn("kpi_revenue", kpi)
        .where(F.col("report_name").isNotNull())
        .select(
            "report_name",
            "report_revenue",
            "kpi_revenue",
            (
                F.coalesce("report_revenue", F.lit(0).cast(REVENUE))
                - F.coalesce("kpi_revenue", F.lit(0).cast(REVENUE))
            )
            .cast("decimal(23,2)")
            .alias("difference"),
        )
    )
