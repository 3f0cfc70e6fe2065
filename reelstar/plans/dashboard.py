"""What the dashboard shows: filtered and cut views of the reports.

Filters apply to report results, exactly as the dashboard applies them:
the film category filter runs after the global top-20 cut, and the country
chosen from store countries filters customers by their own country. ``None``
means "no filter". Cuts order by revenue and then by the hidden key, and the
key is dropped only after the last cut, so the rows shown are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstar.functions import count_text, money_text, plain_money_text
from reelstar.plans.reports import (
    FILM_COLUMNS,
    STORE_COLUMNS,
    category_performance,
    customer_analysis,
    kpis,
    revenue_by_film_keyed,
    revenue_by_store_keyed,
)
from reelstar.plans.star import Star

def _store_order():
    return [F.col("store_revenue").desc_nulls_last(), F.col("store_key")]


def _film_order():
    return [F.col("film_revenue").desc_nulls_last(), F.col("film_key"), F.col("category")]


def _customer_order():
    return [F.col("customer_revenue").desc_nulls_last(), "city", "state", "country"]


def _equal_or_all(column: str, value: str | None):
    return F.lit(True) if value is None else F.col(column) == F.lit(value)


def stores_in_country(star: Star, country: str | None = None) -> DataFrame:
    """Store revenue rows whose country equals ``country`` exactly; all if None."""
    return (
        revenue_by_store_keyed(star)
        .where(_equal_or_all("country", country))
        .orderBy(*_store_order())
        .select(*STORE_COLUMNS)
    )


def top10_stores(star: Star, country: str | None = None, n: int = 10) -> DataFrame:
    """The ``n`` highest-revenue stores of the country filter."""
    return (
        revenue_by_store_keyed(star)
        .where(_equal_or_all("country", country))
        .orderBy(*_store_order())
        .limit(n)
        .orderBy(*_store_order())
        .select(*STORE_COLUMNS)
    )


def store_map_points(star: Star, country: str | None = None) -> DataFrame:
    """One map point per store row of the country filter; points are not summed."""
    return (
        revenue_by_store_keyed(star)
        .where(_equal_or_all("country", country))
        .orderBy(*_store_order())
        .select("country", "city", "store_revenue")
    )


def top_store_revenue_by_city(star: Star, country: str | None = None, n: int = 10) -> DataFrame:
    """Store revenue of the top stores summed per city label, as the bars stack it."""
    return (
        top10_stores(star, country, n)
        .groupBy("city")
        .agg(F.sum("store_revenue").cast("decimal(22,2)").alias("store_revenue"))
    )


def _top_films_ranked(star: Star, top: int) -> DataFrame:
    """The global top ``top`` film rows with their rank 1..top (at most ``top`` rows)."""
    cut = revenue_by_film_keyed(star).orderBy(*_film_order()).limit(top)
    return cut.withColumn("_rank", F.row_number().over(Window.orderBy(*_film_order())))


def top20_films(star: Star, top: int = 20) -> DataFrame:
    """The ``top`` highest-revenue rows of the film report, in its order."""
    return _top_films_ranked(star, top).orderBy("_rank").select(*FILM_COLUMNS)


def films_in_category(star: Star, category: str | None = None, top: int = 20) -> DataFrame:
    """Rows of the global top films whose category equals ``category``; all if None.

    This is not the category's own top list: it may be short or empty.
    """
    return (
        _top_films_ranked(star, top)
        .where(_equal_or_all("category", category))
        .orderBy("_rank")
        .select(*FILM_COLUMNS)
    )


def top10_films(
    star: Star, category: str | None = None, n: int = 10, top: int = 20
) -> DataFrame:
    """The first ``n`` rows of :func:`films_in_category`."""
    return (
        _top_films_ranked(star, top)
        .where(_equal_or_all("category", category))
        .orderBy("_rank")
        .limit(n)
        .orderBy("_rank")
        .select(*FILM_COLUMNS)
    )


def top_film_revenue_by_title(
    star: Star, category: str | None = None, n: int = 10, top: int = 20
) -> DataFrame:
    """Film revenue of the shown films summed per title label."""
    return (
        top10_films(star, category, n, top)
        .groupBy("title")
        .agg(F.sum("film_revenue").cast("decimal(22,2)").alias("film_revenue"))
    )


def customers_in_country(star: Star, country: str | None = None) -> DataFrame:
    """Customer locations whose own country equals ``country``; all if None."""
    return (
        customer_analysis(star).where(_equal_or_all("country", country)).orderBy(*_customer_order())
    )


def top10_customer_cities(star: Star, country: str | None = None, n: int = 10) -> DataFrame:
    """The ``n`` customer locations with the highest revenue in the country filter."""
    return customers_in_country(star, country).limit(n).orderBy(*_customer_order())


def customer_segment_points(star: Star, country: str | None = None) -> DataFrame:
    """One scatter point per customer location of the country filter."""
    return customers_in_country(star, country).select(
        "city", "customer_count", "customer_revenue", "avg_customer_value"
    )


def top_customer_value_by_city(star: Star, country: str | None = None, n: int = 10) -> DataFrame:
    """Mean payment of the top customer locations summed per city label."""
    return (
        top10_customer_cities(star, country, n)
        .groupBy("city")
        .agg(F.sum("avg_customer_value").alias("avg_customer_value"))
    )


def filter_values(star: Star) -> DataFrame:
    """Options of the category and store-country filters, in the dashboard's order.

    Categories follow the category report. A country's place is that of its
    first store row in the store report, i.e. its best store by revenue (ties
    by store key); that is a grouped minimum, so no store-level sort is needed.
    """
    categories = category_performance(star).select(
        F.lit("category").alias("kind"),
        F.col("category").alias("value"),
        F.row_number()
        .over(Window.orderBy(F.col("category_revenue").desc_nulls_last(), "category"))
        .cast("int")
        .alias("position"),
    )
    stores = revenue_by_store_keyed(star)
    first_row = F.struct(
        F.col("store_revenue").isNull().alias("no_revenue"),
        (-F.col("store_revenue")).alias("neg_revenue"),
        F.col("store_key").alias("store_key"),
    )
    countries = (
        stores.groupBy("country")
        .agg(F.min(first_row).alias("_first"))
        .select(
            F.lit("country").alias("kind"),
            F.col("country").alias("value"),
            F.row_number().over(Window.orderBy("_first")).cast("int").alias("position"),
        )
    )
    return categories.unionByName(countries).orderBy("kind", "position")


def format_kpis(star: Star) -> DataFrame:
    """Display strings of the four headline tiles."""
    return kpis(star).select(
        money_text("total_revenue").alias("total_revenue"),
        count_text("total_rentals").alias("total_rentals"),
        plain_money_text("avg_rental_amount").alias("avg_rental_amount"),
        count_text("unique_customers").alias("unique_customers"),
    )
