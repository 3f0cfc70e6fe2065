"""Warehouse loads: the whole star, a full refresh, a restart, and single-table jobs.

A star load follows one protocol:

1. snapshot the eleven sources (raw staging), so every build reads one
   consistent copy;
2. build the five tables and write each once, as the load's partition
   (transformed staging), reading it back so checks and load see the same rows;
3. run the key, not-null, foreign-key and length checks on all five;
4. only if all pass, record the dimensions, then the fact, and complete the
   load. Until then no reader sees any of it.

A load is recorded only after all its tables are written and checked, so one
that stops while recording can be completed later as it is.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from reelstar.operators import latest_versions, partitions_for
from reelstar.plans import checks
from reelstar.plans.reports import (
    category_performance,
    customer_analysis,
    kpis,
    revenue_by_day,
    revenue_by_store,
)
from reelstar.plans.dashboard import top20_films
from reelstar.plans.star import (
    Star,
    build_dimensions,
    build_dim_client,
    build_dim_date,
    build_dim_film,
    build_dim_store,
    keep_condition,
    kept_fact_rows,
    number_facts,
    paid_rentals,
    with_date_keys,
)
from reelstar.schemas import SOURCE_SCHEMAS, WAREHOUSE, WAREHOUSE_TABLES
from reelstar.sources.tables import run_concurrently, stage_sources, write_snapshot
from reelstar.sources.warehouse import LoadedTables, Warehouse, new_load

log = logging.getLogger(__name__)

STAR_LOAD = "star"  # what the names of whole-star loads begin with

LOAD_RESULT = StructType(
    [
        StructField("table_name", StringType()),
        StructField("built_rows", LongType()),
        StructField("loaded", BooleanType()),
    ]
)
TABLE_ROWS = StructType([StructField("table_name", StringType()), StructField("rows", LongType())])


@dataclass
class BuiltStar:
    """The five tables of one load, staged and read back, with their row counts."""

    load: str
    tables: dict[str, DataFrame]
    rows: dict[str, int]
    audit: dict[str, int]


def _stage(df: DataFrame, path: str) -> tuple[DataFrame, int]:
    rows = write_snapshot(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path), rows


def stage_fact_extract(
    rental: DataFrame, inventory: DataFrame, payment: DataFrame, path: str
) -> tuple[DataFrame, dict[str, int]]:
    """Write the fact job's raw extract once and audit it during that write.

    The extract (payments joined to current rentals and copies) is the
    expensive part of the fact build; staging it lets the audit and the fact
    read the same rows without joining twice. The row audit (rows extracted,
    kept, dropped for missing keys) is observed while the rows are written.
    """
    seen = Observation()
    paid = paid_rentals(rental, inventory, payment)
    paid.observe(
        seen,
        F.count(F.lit(1)).alias("rows_extracted"),
        F.count_if(keep_condition()).alias("rows_kept"),
    ).write.parquet(path)
    metrics = seen.get
    audit = {
        "rows_extracted": int(metrics["rows_extracted"]),
        "rows_kept": int(metrics["rows_kept"]),
    }
    audit["rows_dropped"] = audit["rows_extracted"] - audit["rows_kept"]
    if audit["rows_dropped"]:
        log.warning(
            "fact build dropped %d of %d rows for missing keys",
            audit["rows_dropped"],
            audit["rows_extracted"],
        )
    return paid.sparkSession.read.schema(paid.schema).parquet(path), audit


def build_staged_star(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    warehouse: Warehouse,
    load: str,
    partitions: int | None = None,
) -> BuiltStar:
    """Snapshot the sources, then build and stage the five tables of one load."""
    staging = f"{warehouse.root}/_staging/{load}"
    raw, _ = stage_sources(spark, sources, f"{staging}/raw")
    built = {
        "dim_date": build_dim_date(raw["rental"]),
        "dim_film": build_dim_film(raw["film"], raw["film_category"], raw["category"]),
        "dim_store": build_dim_store(raw["store"], raw["address"], raw["city"], raw["country"]),
        "dim_client": build_dim_client(raw["renter"], raw["address"], raw["city"], raw["country"]),
    }
    tables, rows = {}, {}

    def stage_table(name: str, df: DataFrame) -> None:
        rows[name] = warehouse.write(load, name, df)
        tables[name] = warehouse.read_load(load, name)

    # The fact's extract needs no dimension, so it is staged alongside them.
    tasks = {name: (lambda n=name, d=df: stage_table(n, d)) for name, df in built.items()}
    tasks["extract"] = lambda: stage_fact_extract(
        raw["rental"], raw["inventory"], raw["payment"], f"{staging}/fact_extract"
    )
    extract, audit = run_concurrently(tasks)["extract"]
    keyed = with_date_keys(kept_fact_rows(extract), tables["dim_date"])
    n = partitions or partitions_for(spark, audit["rows_kept"])
    stage_table("fact_rental", number_facts(keyed, f"{staging}/fact_order", n))
    return BuiltStar(load, tables, rows, audit)


def star_problems(star: BuiltStar, loaded: Mapping[str, DataFrame] | None) -> dict[str, DataFrame]:
    """The four checks over a built star; every result must be empty to load."""
    dims = {k: v for k, v in star.tables.items() if k != "fact_rental"}
    return {
        "primary_keys": checks.check_primary_keys(star.tables, loaded),
        "not_null": checks.check_not_null(star.tables),
        "foreign_keys": checks.check_foreign_keys(star.tables["fact_rental"], dims),
        "lengths": checks.check_lengths(star.tables),
    }


def _passes(problems: Mapping[str, DataFrame]) -> bool:
    """True when every check result is empty; the checks run concurrently."""
    empty = run_concurrently({name: df.isEmpty for name, df in problems.items()})
    for name, ok in empty.items():
        if not ok:
            log.warning("check %s failed; the load is refused", name)
    return all(empty.values())


def _record(
    warehouse: Warehouse,
    load: str,
    rows: Mapping[str, int],
    on_recorded: Callable[[str], None] | None = None,
) -> None:
    """Record a load's tables, dimensions first, then complete it."""
    for name in WAREHOUSE_TABLES:
        if name in rows:
            warehouse.record(load, {name: rows[name]}, complete=False)
            if on_recorded is not None:
                on_recorded(name)
    warehouse.record(load, {})


def build_star(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    warehouse: Warehouse,
    on_recorded: Callable[[str], None] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Build, check and load the whole star; all five tables load or none does.

    Returns one row per table: rows built, and whether the load went through.
    ``on_recorded`` is called after each table is recorded (for monitoring).
    """
    star = build_staged_star(spark, sources, warehouse, new_load(STAR_LOAD), partitions)
    loaded = _passes(star_problems(star, warehouse.tables()))
    if loaded:
        _record(warehouse, star.load, star.rows, on_recorded)
    return spark.createDataFrame(
        [(name, star.rows[name], loaded) for name in WAREHOUSE_TABLES], LOAD_RESULT
    )


@dataclass
class FactLoad:
    """Outcome of a fact load: the staged fact rows, the row audit and whether it loaded."""

    rows: DataFrame
    audit: dict[str, int]
    loaded: bool


def load_fact_rental(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    warehouse: Warehouse,
    partitions: int | None = None,
) -> FactLoad:
    """Settle the rental extract, key and number the fact, check it, then append it.

    The row audit is logged; amounts must be present; the four keys must exist
    in the dimensions built from the same sources; and rental keys already in
    the warehouse's fact refuse the load, so a second load of the same rows
    never doubles the table.
    """
    load = new_load("fact")
    staging = f"{warehouse.root}/_staging/{load}"
    dims = build_dimensions(sources)
    dim_date, _ = _stage(dims["dim_date"], f"{staging}/dim_date")
    dims["dim_date"] = dim_date
    extract, audit = stage_fact_extract(
        sources["rental"], sources["inventory"], sources["payment"], f"{staging}/extract"
    )
    keyed = with_date_keys(kept_fact_rows(extract), dim_date)
    n = partitions or partitions_for(spark, audit["rows_kept"])
    rows = warehouse.write(load, "fact_rental", number_facts(keyed, f"{staging}/fact_order", n))
    fact = warehouse.read_load(load, "fact_rental")
    built = {"fact_rental": fact}
    problems = {
        "primary_keys": checks.check_primary_keys(
            built, {"fact_rental": warehouse.read("fact_rental")}
        ),
        "not_null": checks.check_not_null(built),
        "foreign_keys": checks.check_foreign_keys(fact, dims),
    }
    loaded = _passes(problems)
    if loaded:
        warehouse.record(load, {"fact_rental": rows})
    return FactLoad(fact, audit, loaded)


def _table_rows(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    counts = warehouse.row_counts()
    return spark.createDataFrame([(name, counts[name]) for name in WAREHOUSE_TABLES], TABLE_ROWS)


def full_refresh_star(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    warehouse: Warehouse,
    partitions: int | None = None,
) -> DataFrame:
    """Reset the five tables, then load the star; rows each table holds afterwards."""
    warehouse.clear()
    build_star(spark, sources, warehouse, partitions=partitions)
    return _table_rows(spark, warehouse)


def resume_star_build(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    warehouse: Warehouse,
    on_recorded: Callable[[str], None] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Finish a stopped star load so the warehouse ends as one whole run leaves it.

    A star load that stopped while its tables were recorded had written and
    checked them all: it is completed as it is, whatever has happened to the
    sources since, unless another load has put the same keys in meanwhile. A
    loaded warehouse is left as it is; an empty one gets a full load. Running it
    again changes nothing.
    """
    loads = warehouse.loads()
    if loads.stopped is not None and loads.stopped.startswith(STAR_LOAD):
        built = {name: warehouse.read_load(loads.stopped, name) for name in WAREHOUSE_TABLES}
        if _passes({"primary_keys": checks.check_primary_keys(built, warehouse.tables(loads))}):
            left = {n: df.count() for n, df in built.items() if (loads.stopped, n) not in loads.rows}
            _record(warehouse, loads.stopped, left, on_recorded)
    elif not any(warehouse.row_counts().values()):
        build_star(spark, sources, warehouse, on_recorded=on_recorded, partitions=partitions)
    return _table_rows(spark, warehouse)


def stage_source_snapshots(
    spark: SparkSession, sources: Mapping[str, DataFrame], folder: str
) -> DataFrame:
    """Write each declared source as a raw Parquet snapshot; rows read and written."""
    _, counts = stage_sources(spark, sources, folder)
    return spark.createDataFrame(
        [(name, counts[name]) for name in sources], TABLE_ROWS
    )


@dataclass
class TableJob:
    """A user's table job: an extract over the sources and a transform of its rows."""

    table_name: str
    extract: Callable[[Mapping[str, DataFrame]], DataFrame]
    transform: Callable[[DataFrame], DataFrame]


TABLE_JOB_RESULT = StructType(
    [
        StructField("table_name", StringType()),
        StructField("raw_rows", LongType()),
        StructField("transformed_rows", LongType()),
        StructField("loaded", BooleanType()),
    ]
)


@dataclass
class TableJobRun:
    """Outcome of one table job: its summary row and the transformed rows."""

    summary: DataFrame
    rows: DataFrame
    loaded: bool


def run_table_job(
    spark: SparkSession,
    job: TableJob,
    sources: Mapping[str, DataFrame],
    target: LoadedTables,
    staging: str,
) -> DataFrame:
    """Extract, stage raw, transform, stage transformed, check, then load one table.

    The table's declared rules (key, required columns, lengths) are checked
    when it is one of the warehouse tables; a violation refuses the load.
    Returns one row: table, raw rows, transformed rows, loaded.
    """
    return execute_table_job(spark, job, sources, target, staging).summary


def execute_table_job(
    spark: SparkSession,
    job: TableJob,
    sources: Mapping[str, DataFrame],
    target: LoadedTables,
    staging: str,
) -> TableJobRun:
    """As :func:`run_table_job`, also returning the staged transformed rows."""
    raw, raw_rows = _stage(job.extract(sources), f"{staging}/raw")
    done, rows = _stage(job.transform(raw), f"{staging}/transformed")
    loaded = True
    if job.table_name in WAREHOUSE:
        built = {job.table_name: done}
        problems = {
            "primary_keys": checks.check_primary_keys(
                built, {job.table_name: target.read(job.table_name)}
            ),
            "not_null": checks.check_not_null(built),
            "lengths": checks.check_lengths(built),
        }
        loaded = _passes(problems)
    if loaded:
        target.append(job.table_name, done, job.table_name)
    summary = spark.createDataFrame([(job.table_name, raw_rows, rows, loaded)], TABLE_JOB_RESULT)
    return TableJobRun(summary, done, loaded)


def dimension_jobs() -> list[TableJob]:
    """The four dimension builds written as extract/transform table jobs."""

    def store_extract(s):
        return build_dim_store(s["store"], s["address"], s["city"], s["country"])

    def client_extract(s):
        return build_dim_client(s["renter"], s["address"], s["city"], s["country"])

    def film_extract(s):
        return build_dim_film(s["film"], s["film_category"], s["category"])

    def date_extract(s):
        return s["rental"].select("rental_date")

    return [
        TableJob("dim_date", date_extract, build_dim_date),
        TableJob("dim_film", film_extract, lambda df: df),
        TableJob("dim_store", store_extract, lambda df: df),
        TableJob("dim_client", client_extract, lambda df: df),
    ]


DASHBOARD_REPORTS: dict[str, Callable[[Star], DataFrame]] = {
    "kpis": kpis,
    "revenue_by_day": revenue_by_day,
    "revenue_by_store": revenue_by_store,
    "top20_films": top20_films,
    "customer_analysis": customer_analysis,
    "category_performance": category_performance,
}

REFRESH_RESULT = StructType(
    [
        StructField("report_name", StringType()),
        StructField("rows", LongType()),
        StructField("path", StringType()),
    ]
)


def warehouse_star(warehouse: Warehouse) -> Star:
    """The committed warehouse tables as a :class:`Star` for reports."""
    t = warehouse.tables()
    return Star(
        dim_date=t["dim_date"],
        dim_film=t["dim_film"],
        dim_store=t["dim_store"],
        dim_client=t["dim_client"],
        fact=t["fact_rental"],
    )


def stage_star(star: Star, folder: str) -> Star:
    """Write the star's tables once (concurrently) and return readers of them.

    Reports that share one star then scan these copies instead of each
    recomputing the fact extract and its joins.
    """
    spark = star.fact.sparkSession
    tables = {name: df for name, df in star.tables().items() if df is not None}
    paths = {name: f"{folder.rstrip('/')}/{name}" for name in tables}
    run_concurrently({n: (lambda n=n: write_snapshot(tables[n], paths[n])) for n in tables})
    read = {n: spark.read.schema(tables[n].schema).parquet(paths[n]) for n in tables}
    return Star(
        dim_date=read.get("dim_date"),
        dim_film=read.get("dim_film"),
        dim_store=read.get("dim_store"),
        dim_client=read.get("dim_client"),
        fact=read["fact_rental"],
    )


def dashboard_refresh(spark: SparkSession, star: Star, folder: str) -> DataFrame:
    """Compute the six dashboard reports once and write each for the dashboard to read.

    The reports run as concurrent jobs over the same star; give them a staged
    star (:func:`stage_star`) or the loaded warehouse so the fact is read, not
    rebuilt, by each.
    """
    paths = {name: f"{folder.rstrip('/')}/{name}" for name in DASHBOARD_REPORTS}
    rows = run_concurrently(
        {
            name: (lambda name=name, report=report: write_snapshot(report(star), paths[name]))
            for name, report in DASHBOARD_REPORTS.items()
        }
    )
    return spark.createDataFrame(
        [(name, rows[name], paths[name]) for name in DASHBOARD_REPORTS], REFRESH_RESULT
    )


RENTAL_COLUMNS = SOURCE_SCHEMAS["rental"].fieldNames()


class RentalSnapshot:
    """Current state of each rental, kept from a stream or series of change batches.

    Each merge appends only the versions that are newer than what the snapshot
    holds (new rental ids, or a later last_update); reading resolves the latest
    version per rental_id. So an older or repeated version never overwrites a
    newer one, merging a batch twice changes nothing, and no merge rewrites
    the whole table. Once ``fold_every`` loads have piled up they are folded
    into one holding the latest version of each rental.
    """

    TABLE = "rental_snapshot"

    def __init__(self, spark: SparkSession, root: str, fold_every: int | None = 50):
        self.store = LoadedTables(spark, root, {self.TABLE: SOURCE_SCHEMAS["rental"]})
        self.fold_every = fold_every

    def read(self) -> DataFrame:
        return latest_versions(self.store.read(self.TABLE), "rental_id", "last_update")

    def fold(self) -> int:
        """Replace the loads so far by one holding the latest version of each rental."""
        load = new_load("fold")
        rows = self.store.write(load, self.TABLE, self.read())
        self.store.record(load, {self.TABLE: rows}, replaces=True)
        return rows

    def merge(self, changes: DataFrame) -> int:
        """Upsert ``changes``; returns how many rentals were new or changed."""
        loads = self.store.loads()
        incoming = latest_versions(changes.select(*RENTAL_COLUMNS), "rental_id", "last_update")
        held = latest_versions(
            self.store.read(self.TABLE, loads).select("rental_id", "last_update"),
            "rental_id",
            "last_update",
        ).withColumnRenamed("last_update", "_held")
        newer = incoming.join(held, "rental_id", "left").where(
            F.col("_held").isNull() | (F.col("last_update") > F.col("_held"))
        )
        rows = self.store.append(self.TABLE, newer.select(*RENTAL_COLUMNS), "merge")
        if self.fold_every and len(loads.complete) + 1 >= self.fold_every:
            self.fold()
        return rows


def upsert_rental_snapshot(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge a rental change extract into a current-state table: latest version wins."""
    return latest_versions(
        current.select(*RENTAL_COLUMNS).unionByName(changes.select(*RENTAL_COLUMNS)),
        "rental_id",
        "last_update",
    )
