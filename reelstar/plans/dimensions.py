"""Keep the four dimensions current from new and changed source rows.

A dimension row draws on several source tables: a client on a renter, an
address, a city and a country. Each run takes the source rows that are new or
changed, follows them to the dimension rows that depend on them, and builds only
those again, from the latest version of all rows handed over so far. So a city
that is renamed, or that arrives after its addresses, reaches every store and
client there, and the dimensions always equal a full build.

Every run is one load (:class:`reelstar.sources.LoadedTables`): the source
versions it took and the dimension rows it rebuilt become readable together. A
run that stops changes nothing and is simply repeated; handing over rows again
that are already held changes nothing either.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelstar.plans.star import build_dimensions, date_dimension, rental_days
from reelstar.schemas import SOURCE_SCHEMAS, WAREHOUSE
from reelstar.sources import LoadedTables, Loads, new_load
from reelstar.sources.tables import run_concurrently

# Source tables whose rows are kept, with what identifies a row.
KEYS: dict[str, list[str]] = {
    "country": ["country_id"],
    "city": ["city_id"],
    "address": ["address_id"],
    "store": ["store_id"],
    "renter": ["customer_id"],
    "film": ["film_id"],
    "category": ["category_id"],
    "film_category": ["film_id", "category_id"],
}
# Dimensions built from them, with the source table that gives each row its key.
OWNERS = {"dim_film": "film", "dim_store": "store", "dim_client": "renter"}


def _extended(schema: StructType, columns: str) -> StructType:
    return StructType([*schema.fields, *StructType.fromDDL(columns).fields])


def newest(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The row with the greatest last_update for each of ``keys``. Should several
    share it, the greatest in all other columns, so that order never matters."""
    rest = ["last_update", *[c for c in rows.columns if c not in (*keys, "last_update")]]
    latest = rows.groupBy(*keys).agg(F.max(F.struct(*rest)).alias("_row"))
    return latest.select(*keys, "_row.*").select(*rows.columns)


class IncrementalDimensions:
    """The dimensions under ``root``, and the source rows they are built from.

    After every ``fold_every`` loads (None: never) they are folded into one.
    """

    def __init__(self, spark: SparkSession, root: str, fold_every: int | None = 50):
        sources = {t: _extended(SOURCE_SCHEMAS[t], "last_update TIMESTAMP_NTZ") for t in KEYS}
        built = {d: _extended(WAREHOUSE[d].schema, "built_in LONG, present BOOLEAN") for d in OWNERS}
        days = {"rental_days": StructType.fromDDL("full_date DATE")}
        self.tables = LoadedTables(spark, root, {**sources, **built, **days})
        self.fold_every = fold_every

    def _built(self, name: str, loads: Loads) -> DataFrame:
        """The rows of each key's last build."""
        last = F.max("built_in").over(Window.partitionBy(WAREHOUSE[name].key))
        rows = self.tables.read(name, loads).withColumn("_last", last)
        return rows.where((F.col("built_in") == F.col("_last")) & F.col("present")).drop("_last")

    def dimensions(self) -> dict[str, DataFrame]:
        """The four dimensions as a full build over all rows so far would give them."""
        loads = self.tables.loads()
        days = self.tables.read("rental_days", loads).distinct()
        dims = {name: self._built(name, loads).select(*WAREHOUSE[name].columns) for name in OWNERS}
        return {"dim_date": date_dimension(days), **dims}

    def run(self, changes: Mapping[str, DataFrame]) -> None:
        """Take new and changed rows of any of the source tables.

        Of a row's versions the one with the greatest last_update counts,
        whenever it comes. Every row of ``rental`` counts for its day.
        """
        t, loads, load = self.tables, self.tables.loads(), new_load("run")
        built_in = loads.last_note().get("runs", 0) + 1
        written: dict[str, int] = {}

        def take(table: str) -> None:
            """Write the rows that are newer than those held."""
            keys, columns = KEYS[table], t.schemas[table].fieldNames()
            version = F.struct("last_update", *[c for c in columns if c not in (*keys, "last_update")])
            held = newest(t.read(table, loads), keys).select(*keys, version.alias("_held"))
            given = newest(changes[table].select(*columns), keys).withColumn("_given", version)
            newer = given.join(held, keys, "left").where("_held IS NULL OR _given > _held")
            written[table] = t.write(load, table, newer.select(*columns))

        def take_days() -> None:
            written["rental_days"] = t.write(load, "rental_days", rental_days(changes["rental"]))

        tasks = {table: (lambda table=table: take(table)) for table in KEYS if table in changes}
        run_concurrently({**tasks, **({"days": take_days} if "rental" in changes else {})})

        changed = {table: t.read_load(load, table) for table in tasks if written[table]}
        current = {
            table: newest(t.read(table, loads).unionByName(changed[table]) if table in changed else t.read(table, loads), keys)
            for table, keys in KEYS.items()
        }

        def rebuild(name: str, ids: DataFrame) -> None:
            """Build the dimension rows of ``ids`` again; one without a row is marked as gone."""
            owner, key = OWNERS[name], WAREHOUSE[name].key
            narrowed = current[owner].join(ids, KEYS[owner], "left_semi")
            built = build_dimensions({**current, owner: narrowed}, (name,))[name].withColumn("present", F.lit(True))
            rows = ids.withColumnRenamed(KEYS[owner][0], key).join(built, key, "left")
            rows = rows.withColumn("present", F.coalesce("present", F.lit(False))).withColumn("built_in", F.lit(built_in))
            written[name] = t.write(load, name, rows)

        affected = {name: _affected(owner, changed, current) for name, owner in OWNERS.items()}
        run_concurrently({n: (lambda n=n, ids=ids: rebuild(n, ids)) for n, ids in affected.items() if ids is not None})
        t.record(load, written, note={"runs": built_in})
        if self.fold_every and len(loads.complete) + 1 >= self.fold_every:
            self.fold()

    def fold(self) -> None:
        """Replace all loads by one that holds only what is current."""
        t, loads, load = self.tables, self.tables.loads(), new_load("fold")
        rows = {table: newest(t.read(table, loads), keys) for table, keys in KEYS.items()}
        rows |= {name: self._built(name, loads) for name in OWNERS}
        rows["rental_days"] = t.read("rental_days", loads).distinct()
        written = run_concurrently({n: (lambda n=n, df=df: t.write(load, n, df)) for n, df in rows.items()})
        t.record(load, written, replaces=True, note=loads.last_note())


def _affected(owner: str, changed: Mapping[str, DataFrame], current: Mapping[str, DataFrame]) -> DataFrame | None:
    """Ids of the ``owner`` rows that draw on a changed row; None if none can.

    A change travels from table to table: from a country to its cities, to their
    addresses, to the stores and renters there.
    """
    # Each table with the one that refers to it, and the column that both share.
    if owner == "film":
        steps = [("category", "film_category", "category_id"), ("film_category", "film", "film_id")]
    else:
        steps = [("country", "city", "country_id"), ("city", "address", "city_id"), ("address", owner, "address_id")]
    reached = changed.get(steps[0][0])
    for _, table, shared in steps:
        found = [changed[table]] if table in changed else []
        if reached is not None:
            found.append(current[table].join(reached.select(shared), shared, "left_semi").select(*current[table].columns))
        reached = reduce(DataFrame.unionByName, found) if found else None
    return None if reached is None else reached.select(*KEYS[owner]).distinct()


def list_dimension_rows(dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """All dimension rows in one list, with what tells them apart to a reader."""
    shown = {
        "dim_date": {"full_date": "full_date"},
        "dim_film": {"name": "title", "category": "category"},
        "dim_store": {"name": "address", "city": "city", "state": "state", "country": "country"},
        "dim_client": {"name": "full_name", "city": "city", "state": "state", "country": "country"},
    }
    columns = {"full_date": "date", **dict.fromkeys(("name", "category", "city", "state", "country"), "string")}
    return reduce(
        DataFrame.unionByName,
        [
            dimensions[name].select(
                F.lit(name).alias("table_name"),
                F.col(WAREHOUSE[name].key).alias("key_value"),
                *[(F.col(given[c]) if c in given else F.lit(None).cast(kind)).alias(c) for c, kind in columns.items()],
            )
            for name, given in shown.items()
        ],
    )
