"""Build the star schema: four dimensions and the rental fact.

Every builder is a lazy plan from source DataFrames to a warehouse-shaped
DataFrame. Joins are plain equi-joins (null never matches), so Catalyst adds
``IS NOT NULL`` filters below them and prunes each scan to the columns used.
Small fixed tables (city, country, category) fall under Spark's size-checked
broadcast threshold by themselves; tables that grow with the data (address,
renter, film, inventory, rental, payment) are never forced into a broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstar.functions import clean_email, day_of, full_name, iso_week, month_number
from reelstar.operators import latest_versions, number_large, number_small
from reelstar.schemas import WAREHOUSE

GEOGRAPHY_COLUMNS = ["address_id", "address", "district", "city_id", "city", "country_id", "country"]
EXTRACT_COLUMNS = [
    "rental_id",
    "rental_date",
    "customer_id",
    "inventory_id",
    "film_id",
    "store_id",
    "amount",
]


def flatten_geography(address: DataFrame, city: DataFrame, country: DataFrame) -> DataFrame:
    """Each address with its city and country names; a broken link drops the address."""
    return (
        address.select("address_id", "address", "district", "city_id")
        .join(city.select("city_id", "city", "country_id"), "city_id")
        .join(country.select("country_id", "country"), "country_id")
        .select(*GEOGRAPHY_COLUMNS)
    )


def build_dim_store(
    store: DataFrame, address: DataFrame, city: DataFrame, country: DataFrame
) -> DataFrame:
    """Stores with street address, city, state (the district) and country, unchanged."""
    geo = flatten_geography(address, city, country)
    return store.select("store_id", "address_id").join(geo, "address_id").select(
        F.col("store_id").alias("store_key"),
        "address",
        "city",
        F.col("district").alias("state"),
        "country",
    )


def build_dim_client(
    renter: DataFrame, address: DataFrame, city: DataFrame, country: DataFrame
) -> DataFrame:
    """Renters with full name, cleaned email, home store and home location."""
    geo = flatten_geography(address, city, country)
    return (
        renter.select("customer_id", "store_id", "first_name", "last_name", "email", "address_id")
        .join(geo, "address_id")
        .select(
            F.col("customer_id").alias("customer_key"),
            "store_id",
            full_name("first_name", "last_name").alias("full_name"),
            clean_email("email").alias("email"),
            "city",
            F.col("district").alias("state"),
            "country",
        )
    )


def build_dim_film(film: DataFrame, film_category: DataFrame, category: DataFrame) -> DataFrame:
    """One row per film-category pair that links a film to a category.

    A film without a category has no row; a film in two categories has two rows
    with the same key, which the primary-key check then refuses.
    """
    return (
        film_category.select("film_id", "category_id")
        .join(film.select("film_id", "title", "description", "length"), "film_id")
        .join(category.select("category_id", "name"), "category_id")
        .select(
            F.col("film_id").alias("film_key"),
            "title",
            "description",
            "length",
            F.col("name").alias("category"),
        )
    )


def rental_days(rental: DataFrame) -> DataFrame:
    """Distinct calendar days of rental_date over every rental row and version."""
    return rental.select(day_of("rental_date").alias("full_date")).distinct()


def date_dimension(days: DataFrame) -> DataFrame:
    """Rows of the date dimension for distinct days, keyed 1..N in date order; a null day gets N+1.

    There is at most one row per calendar day, a bound that does not grow with
    the data, so the keys come from a single ordered window.
    """
    return number_small(days, [F.col("full_date").asc_nulls_last()], "date_key").select(
        "date_key",
        "full_date",
        month_number("full_date").alias("rental_month"),
        iso_week("full_date").alias("rental_week"),
    )


def build_dim_date(rental: DataFrame) -> DataFrame:
    """One row per rental day (see :func:`date_dimension`)."""
    return date_dimension(rental_days(rental))


def current_rentals(rental: DataFrame) -> DataFrame:
    """The latest version (greatest last_update) of each rental."""
    return latest_versions(
        rental.select(
            "rental_id", "rental_date", "inventory_id", "customer_id", "return_date", "last_update"
        ),
        "rental_id",
        "last_update",
    )


def paid_rentals(rental: DataFrame, inventory: DataFrame, payment: DataFrame) -> DataFrame:
    """Each payment with its current rental and the rented copy's film and store.

    Inner joins: unpaid rentals vanish and a rental paid twice gives two rows.
    Keeps payment_id so later steps can account for every payment.
    """
    current = latest_versions(
        rental.select("rental_id", "rental_date", "customer_id", "inventory_id", "last_update"),
        "rental_id",
        "last_update",
    ).drop("last_update")
    return (
        payment.select("payment_id", "rental_id", "amount")
        .join(current, "rental_id")
        .join(inventory.select("inventory_id", "film_id", "store_id"), "inventory_id")
        .select("payment_id", *EXTRACT_COLUMNS)
    )


def extract_paid_rentals(rental: DataFrame, inventory: DataFrame, payment: DataFrame) -> DataFrame:
    """The fact build's source extract, with all values unchanged and no row dropped."""
    return paid_rentals(rental, inventory, payment).select(*EXTRACT_COLUMNS)


def keep_condition():
    """True for extract rows whose customer, film, store and rental day are known."""
    return (
        F.col("customer_id").isNotNull()
        & F.col("film_id").isNotNull()
        & F.col("store_id").isNotNull()
        & F.col("rental_date").isNotNull()
    )


def fact_rows(rental: DataFrame, inventory: DataFrame, payment: DataFrame) -> DataFrame:
    """Paid rentals whose customer, film, store and rental day are all known.

    Carries payment_id and rental_id (the numbering order) and full_date (the
    date lookup) instead of the generated keys, so reports can use it without
    numbering.
    """
    return kept_fact_rows(paid_rentals(rental, inventory, payment))


def kept_fact_rows(paid: DataFrame) -> DataFrame:
    """The fact rows of an extract of paid rentals (see :func:`paid_rentals`)."""
    return paid.where(keep_condition()).select(
        "payment_id",
        "rental_id",
        F.col("customer_id").alias("customer_key"),
        F.col("film_id").alias("film_key"),
        F.col("store_id").alias("store_key"),
        day_of("rental_date").alias("full_date"),
        "amount",
    )


def with_date_keys(facts: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Look up each fact row's date_key by its rental day.

    dim_date holds at most one row per calendar day (at most ~3.65 million
    rows for every representable date, a few thousand in practice), so it is
    always small enough to broadcast and the fact is never shuffled for this.
    """
    return facts.join(F.broadcast(dim_date.select("date_key", "full_date")), "full_date")


def number_facts(keyed_facts: DataFrame, stage_path: str, partitions: int | None = None) -> DataFrame:
    """Give fact rows rental_key 1..N ordered by rental_id, then amount (nulls first).

    payment_id breaks the remaining ties. Rows tied on rental_id and amount are
    identical apart from their key, so this changes no result, but it makes
    every sort key distinct: a rental holding a large share of all payments
    is then split over several range partitions instead of one task.
    """
    numbered = number_large(
        keyed_facts.select(
            "payment_id", "rental_id", "customer_key", "film_key", "store_key", "date_key", "amount"
        ),
        [
            F.col("rental_id").asc_nulls_first(),
            F.col("amount").asc_nulls_first(),
            F.col("payment_id").asc_nulls_first(),
        ],
        "rental_key",
        stage_path,
        partitions,
    )
    return numbered.select(*WAREHOUSE["fact_rental"].columns)


def build_fact_rental(
    rental: DataFrame,
    inventory: DataFrame,
    payment: DataFrame,
    dim_date: DataFrame,
    stage_path: str,
    partitions: int | None = None,
) -> DataFrame:
    """The rental fact: one keyed row per payment of a current, fully keyed rental."""
    return number_facts(
        with_date_keys(fact_rows(rental, inventory, payment), dim_date), stage_path, partitions
    )


@dataclass
class Star:
    """The four dimensions and the fact rows that reports read.

    ``fact`` needs customer_key, film_key, store_key, date_key and amount;
    rental_key is optional, since no report depends on it.
    """

    dim_date: DataFrame
    dim_film: DataFrame
    dim_store: DataFrame
    dim_client: DataFrame
    fact: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_date": self.dim_date,
            "dim_film": self.dim_film,
            "dim_store": self.dim_store,
            "dim_client": self.dim_client,
            "fact_rental": self.fact,
        }


FACT_SOURCES = ("rental", "inventory", "payment")

# The source tables each dimension is built from.
DIMENSION_SOURCES: dict[str, tuple[str, ...]] = {
    "dim_date": ("rental",),
    "dim_film": ("film", "film_category", "category"),
    "dim_store": ("store", "address", "city", "country"),
    "dim_client": ("renter", "address", "city", "country"),
}


def build_dimensions(
    sources: Mapping[str, DataFrame], names: tuple[str, ...] = tuple(DIMENSION_SOURCES)
) -> dict[str, DataFrame]:
    """The named dimensions (all four by default) over one set of sources."""
    s = sources
    builders = {
        "dim_date": lambda: build_dim_date(s["rental"]),
        "dim_film": lambda: build_dim_film(s["film"], s["film_category"], s["category"]),
        "dim_store": lambda: build_dim_store(s["store"], s["address"], s["city"], s["country"]),
        "dim_client": lambda: build_dim_client(s["renter"], s["address"], s["city"], s["country"]),
    }
    return {name: builders[name]() for name in names}


def star_for_reports(
    sources: Mapping[str, DataFrame], dimensions: tuple[str, ...] = tuple(DIMENSION_SOURCES)
) -> Star:
    """Lazy dimensions and unnumbered fact rows for reports over sources.

    Only the named dimensions are built (the date dimension always is, since
    fact rows get their date keys from it); the others are left as None.
    """
    dims = build_dimensions(sources, tuple(dict.fromkeys(("dim_date", *dimensions))))
    facts = with_date_keys(
        fact_rows(sources["rental"], sources["inventory"], sources["payment"]), dims["dim_date"]
    )
    return Star(
        dim_date=dims["dim_date"],
        dim_film=dims.get("dim_film"),
        dim_store=dims.get("dim_store"),
        dim_client=dims.get("dim_client"),
        fact=facts,
    )


def sources_for(dimensions: tuple[str, ...]) -> tuple[str, ...]:
    """The source tables needed for the fact rows and the named dimensions."""
    names = list(FACT_SOURCES)
    for dim in dimensions:
        names.extend(DIMENSION_SOURCES[dim])
    return tuple(dict.fromkeys(names))
