"""Declared schemas of the source tables and of the star-schema warehouse.

Source schemas list the columns the builds read, with the types they are read
as. Warehouse specs carry each table's schema together with its integrity
rules (primary key, required columns, character limits) as plain data, so the
checks in :mod:`reelstar.plans.checks` are generic over them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
TEXT = StringType()
WALL_CLOCK = TimestampNTZType()
MONEY = DecimalType(12, 2)


def _struct(*cols: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


# Columns each source table must provide, with the type it is read as.
SOURCE_SCHEMAS: dict[str, StructType] = {
    "country": _struct(("country_id", ID), ("country", TEXT)),
    "city": _struct(("city_id", ID), ("city", TEXT), ("country_id", ID)),
    "address": _struct(
        ("address_id", ID), ("address", TEXT), ("district", TEXT), ("city_id", ID)
    ),
    "store": _struct(("store_id", ID), ("address_id", ID)),
    "renter": _struct(
        ("customer_id", ID),
        ("store_id", ID),
        ("first_name", TEXT),
        ("last_name", TEXT),
        ("email", TEXT),
        ("address_id", ID),
    ),
    "film": _struct(
        ("film_id", ID), ("title", TEXT), ("description", TEXT), ("length", IntegerType())
    ),
    "category": _struct(("category_id", ID), ("name", TEXT)),
    "film_category": _struct(("film_id", ID), ("category_id", ID)),
    "inventory": _struct(("inventory_id", ID), ("film_id", ID), ("store_id", ID)),
    "rental": _struct(
        ("rental_id", ID),
        ("rental_date", WALL_CLOCK),
        ("inventory_id", ID),
        ("customer_id", ID),
        ("return_date", WALL_CLOCK),
        ("last_update", WALL_CLOCK),
    ),
    "payment": _struct(
        ("payment_id", ID),
        ("rental_id", ID),
        ("amount", MONEY),
        ("last_update", WALL_CLOCK),
    ),
}

SOURCE_TABLES: tuple[str, ...] = tuple(SOURCE_SCHEMAS)

# Extra columns that are typed when present but not required.
OPTIONAL_SOURCE_COLUMNS: dict[str, dict[str, DataType]] = {
    "renter": {"active": BooleanType(), "create_date": WALL_CLOCK},
    "payment": {"customer_id": ID, "payment_date": WALL_CLOCK},
}


YEAR_OR_COUNT = IntegerType()
UPDATED = ("last_update", WALL_CLOCK)

# All columns of the source tables with their own types, for extracts that carry none.
EXTRACT_COLUMNS: dict[str, StructType] = {
    "country": _struct(("country_id", ID), ("country", TEXT), UPDATED),
    "city": _struct(("city_id", ID), ("city", TEXT), ("country_id", ID), UPDATED),
    "address": _struct(
        ("address_id", ID),
        ("address", TEXT),
        ("address2", TEXT),
        ("district", TEXT),
        ("city_id", ID),
        ("postal_code", TEXT),
        ("phone", TEXT),
        UPDATED,
    ),
    "store": _struct(("store_id", ID), ("address_id", ID), UPDATED),
    "renter": _struct(
        ("customer_id", ID),
        ("store_id", ID),
        ("first_name", TEXT),
        ("last_name", TEXT),
        ("email", TEXT),
        ("address_id", ID),
        ("active", BooleanType()),
        ("create_date", WALL_CLOCK),
        UPDATED,
    ),
    "film": _struct(
        ("film_id", ID),
        ("title", TEXT),
        ("description", TEXT),
        ("release_year", YEAR_OR_COUNT),
        ("rental_duration", YEAR_OR_COUNT),
        ("rental_rate", DecimalType(4, 2)),
        ("length", YEAR_OR_COUNT),
        ("replacement_cost", DecimalType(5, 2)),
        ("rating", TEXT),
        ("special_features", ArrayType(TEXT)),
        UPDATED,
    ),
    "category": _struct(("category_id", ID), ("name", TEXT), UPDATED),
    "film_category": _struct(("film_id", ID), ("category_id", ID), UPDATED),
    "inventory": _struct(("inventory_id", ID), ("film_id", ID), ("store_id", ID), UPDATED),
    "rental": SOURCE_SCHEMAS["rental"],
    "payment": _struct(
        ("payment_id", ID),
        ("customer_id", ID),
        ("rental_id", ID),
        ("amount", DecimalType(5, 2)),
        ("payment_date", WALL_CLOCK),
        UPDATED,
    ),
}


@dataclass(frozen=True)
class TableSpec:
    """Schema and integrity rules of one warehouse table."""

    name: str
    schema: StructType
    key: str
    required: tuple[str, ...] = ()
    max_chars: dict[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


DIM_DATE = TableSpec(
    "dim_date",
    _struct(
        ("date_key", ID),
        ("full_date", DateType()),
        ("rental_month", IntegerType()),
        ("rental_week", IntegerType()),
    ),
    key="date_key",
    required=("full_date", "rental_month", "rental_week"),
)

DIM_FILM = TableSpec(
    "dim_film",
    _struct(
        ("film_key", ID),
        ("title", TEXT),
        ("description", TEXT),
        ("length", IntegerType()),
        ("category", TEXT),
    ),
    key="film_key",
    required=("title", "description"),
    max_chars={"title": 200, "category": 50},
)

DIM_STORE = TableSpec(
    "dim_store",
    _struct(
        ("store_key", ID), ("address", TEXT), ("city", TEXT), ("state", TEXT), ("country", TEXT)
    ),
    key="store_key",
    required=("address", "city", "state", "country"),
    max_chars={"address": 50, "city": 50, "state": 50, "country": 50},
)

DIM_CLIENT = TableSpec(
    "dim_client",
    _struct(
        ("customer_key", ID),
        ("store_id", ID),
        ("full_name", TEXT),
        ("email", TEXT),
        ("city", TEXT),
        ("state", TEXT),
        ("country", TEXT),
    ),
    key="customer_key",
    required=("email",),
    max_chars={"full_name": 100, "email": 100, "city": 50, "state": 50, "country": 50},
)

FACT_RENTAL = TableSpec(
    "fact_rental",
    _struct(
        ("rental_key", ID),
        ("customer_key", ID),
        ("film_key", ID),
        ("store_key", ID),
        ("date_key", ID),
        ("amount", MONEY),
    ),
    key="rental_key",
    required=("amount",),
)

# Load order: the four dimensions before the fact that refers to them.
WAREHOUSE: dict[str, TableSpec] = {
    spec.name: spec for spec in (DIM_DATE, DIM_FILM, DIM_STORE, DIM_CLIENT, FACT_RENTAL)
}
WAREHOUSE_TABLES: tuple[str, ...] = tuple(WAREHOUSE)

# Fact column -> (dimension table, dimension key).
FOREIGN_KEYS: dict[str, tuple[str, str]] = {
    "customer_key": ("dim_client", "customer_key"),
    "film_key": ("dim_film", "film_key"),
    "store_key": ("dim_store", "store_key"),
    "date_key": ("dim_date", "date_key"),
}
