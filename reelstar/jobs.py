"""Ready-to-run jobs: each takes a Spark session and a folder of source extracts.

The folder holds one Parquet file per source table (``<table>.parquet``).
Every job reads the whole of the tables it needs and returns a DataFrame;
jobs that write (warehouse loads, snapshots, streams) keep their tables in a
fresh folder under the session's ``spark.checkpoint.dir`` and return what
they loaded. Filter parameters default to ``None``, meaning no filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar import streaming
from reelstar.plans import checks, clean, dashboard, dimensions, history, incremental, loading, publishing, reports
from reelstar.plans.incremental import IncrementalFactLoad
from reelstar.plans import star as builds
from reelstar.schemas import SOURCE_TABLES
from reelstar.session import scratch_folder
from reelstar.sources import Warehouse, read_sources, source_path

_FACT_SOURCES = ("rental", "inventory", "payment")
ARRIVAL_LOGS = ("rental_arrival", "payment_arrival")


def _sources(spark: SparkSession, source_dir: str, tables=SOURCE_TABLES) -> dict[str, DataFrame]:
    return read_sources(spark, source_dir, tables)


def _star(spark: SparkSession, source_dir: str, *dimensions: str) -> builds.Star:
    """The fact rows and the named dimensions (all four if none is named),
    reading only the source tables they need."""
    dims = dimensions or tuple(builds.DIMENSION_SOURCES)
    sources = _sources(spark, source_dir, builds.sources_for(dims))
    return builds.star_for_reports(sources, dims)


def _arrival_logs(spark: SparkSession, source_dir: str) -> list[DataFrame]:
    return [spark.read.parquet(source_path(source_dir, t)) for t in ARRIVAL_LOGS]


def _fact_only_star(spark: SparkSession, source_dir: str) -> builds.Star:
    """The fact rows with the date dimension only."""
    return _star(spark, source_dir, "dim_date")


# Reports ---------------------------------------------------------------------


def kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline figures of the rental fact."""
    return reports.kpis(_fact_only_star(spark, source_dir))


def approx_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline figures with estimated distinct counts."""
    return reports.approx_kpis(_fact_only_star(spark, source_dir))


def format_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Display strings of the headline tiles."""
    return dashboard.format_kpis(_fact_only_star(spark, source_dir))


def revenue_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and rentals per rental day."""
    return reports.revenue_by_day(_fact_only_star(spark, source_dir))


def rentals_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rentals per month number, years merged."""
    return reports.rentals_by_month(_fact_only_star(spark, source_dir))


def revenue_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and rentals per store."""
    return reports.revenue_by_store(_star(spark, source_dir, "dim_store"))


def revenue_by_film(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and rentals per film row, uncut."""
    return reports.revenue_by_film(_star(spark, source_dir, "dim_film"))


def customer_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers, revenue and mean payment per home location."""
    return reports.customer_analysis(_star(spark, source_dir, "dim_client"))


def approx_customer_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer geography with estimated customer counts."""
    return reports.approx_customer_analysis(_star(spark, source_dir, "dim_client"))


def category_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rentals, revenue and mean payment per category."""
    return reports.category_performance(_star(spark, source_dir, "dim_film"))


def category_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each category's share of category revenue."""
    return reports.category_share(_star(spark, source_dir, "dim_film"))


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Returning customers by month of first rental and month of activity."""
    return reports.customer_retention(_fact_only_star(spark, source_dir))


def run_warehouse_sql(
    spark: SparkSession, source_dir: str, statement: str = reports.CATEGORIES_BY_COUNTRY
) -> DataFrame:
    """A SQL query over the five warehouse tables by name; by default, what
    each film category earns in each store country."""
    return reports.run_warehouse_sql(_built_tables(spark, source_dir), statement)


def film_stock_outs(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of the time each store had no copy of a film left."""
    s = _sources(spark, source_dir, ("rental", "inventory"))
    return history.film_stock_outs(s["rental"], s["inventory"])


def revenue_as_reported(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each month's revenue as every later first-of-month report showed it."""
    s = _sources(spark, source_dir, _FACT_SOURCES)
    return history.revenue_as_reported(*(s[t] for t in _FACT_SOURCES), *_arrival_logs(spark, source_dir))


def publish_wide_rentals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every rental fact with its film and places, published by month as one wide table."""
    published = publishing.publish_wide_rentals(_built_tables(spark, source_dir), scratch_folder(spark, "published"))
    return published.drop("rental_month")


def store_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and rentals per store and rental day."""
    return reports.store_daily_revenue(_star(spark, source_dir, "dim_store"))


def customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments, revenue and first and last rental day per customer."""
    return reports.customer_lifetime_value(_star(spark, source_dir, "dim_client"))


def reconcile_report_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report totals against the headline revenue."""
    return reports.reconcile_report_totals(_star(spark, source_dir))


# Dashboard views -------------------------------------------------------------


def top20_films(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty highest-revenue film rows."""
    return dashboard.top20_films(_star(spark, source_dir, "dim_film"))


def films_in_category(spark: SparkSession, source_dir: str, category: str | None = None) -> DataFrame:
    """Top-twenty film rows of one category."""
    return dashboard.films_in_category(_star(spark, source_dir, "dim_film"), category)


def top10_films(spark: SparkSession, source_dir: str, category: str | None = None) -> DataFrame:
    """Up to ten film rows of the category filter."""
    return dashboard.top10_films(_star(spark, source_dir, "dim_film"), category)


def top_film_revenue_by_title(
    spark: SparkSession, source_dir: str, category: str | None = None
) -> DataFrame:
    """Revenue of the shown films per title label."""
    return dashboard.top_film_revenue_by_title(_star(spark, source_dir, "dim_film"), category)


def stores_in_country(spark: SparkSession, source_dir: str, country: str | None = None) -> DataFrame:
    """Store revenue rows of one country."""
    return dashboard.stores_in_country(_star(spark, source_dir, "dim_store"), country)


def top10_stores(spark: SparkSession, source_dir: str, country: str | None = None) -> DataFrame:
    """The ten highest-revenue stores of the country filter."""
    return dashboard.top10_stores(_star(spark, source_dir, "dim_store"), country)


def store_map_points(spark: SparkSession, source_dir: str, country: str | None = None) -> DataFrame:
    """Map points of the stores of the country filter."""
    return dashboard.store_map_points(_star(spark, source_dir, "dim_store"), country)


def top_store_revenue_by_city(
    spark: SparkSession, source_dir: str, country: str | None = None
) -> DataFrame:
    """Revenue of the top stores per city label."""
    return dashboard.top_store_revenue_by_city(_star(spark, source_dir, "dim_store"), country)


def customers_in_country(
    spark: SparkSession, source_dir: str, country: str | None = None
) -> DataFrame:
    """Customer locations of one country."""
    return dashboard.customers_in_country(_star(spark, source_dir, "dim_client"), country)


def top10_customer_cities(
    spark: SparkSession, source_dir: str, country: str | None = None
) -> DataFrame:
    """The ten customer locations with the highest revenue."""
    return dashboard.top10_customer_cities(_star(spark, source_dir, "dim_client"), country)


def customer_segment_points(
    spark: SparkSession, source_dir: str, country: str | None = None
) -> DataFrame:
    """Scatter points of the customer locations of the country filter."""
    return dashboard.customer_segment_points(_star(spark, source_dir, "dim_client"), country)


def top_customer_value_by_city(
    spark: SparkSession, source_dir: str, country: str | None = None
) -> DataFrame:
    """Mean payment of the top customer locations per city label."""
    return dashboard.top_customer_value_by_city(_star(spark, source_dir, "dim_client"), country)


def filter_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Options of the category and country filters."""
    return dashboard.filter_values(_star(spark, source_dir, "dim_film", "dim_store"))


# Builds and checks -----------------------------------------------------------


def flatten_geography(spark: SparkSession, source_dir: str) -> DataFrame:
    """Addresses with their city and country names."""
    s = _sources(spark, source_dir, ("address", "city", "country"))
    return builds.flatten_geography(s["address"], s["city"], s["country"])


def extract_paid_rentals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments joined to their current rental and the rented copy."""
    s = _sources(spark, source_dir, _FACT_SOURCES)
    return builds.extract_paid_rentals(s["rental"], s["inventory"], s["payment"])


def row_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows extracted, kept and dropped by the fact build."""
    s = _sources(spark, source_dir, _FACT_SOURCES)
    return checks.row_audit(builds.paid_rentals(s["rental"], s["inventory"], s["payment"]))


def dropped_fact_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments left out of the fact, with the reason; also written as a table."""
    s = _sources(spark, source_dir, _FACT_SOURCES)
    dropped = checks.dropped_fact_rows(s["rental"], s["inventory"], s["payment"])
    path = scratch_folder(spark, "dropped_fact_rows")
    dropped.write.parquet(path)
    return spark.read.schema(dropped.schema).parquet(path)


def _dimension_job(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    job = next(j for j in loading.dimension_jobs() if j.table_name == name)
    root = scratch_folder(spark, name)
    sources = _sources(spark, source_dir, builds.DIMENSION_SOURCES[name])
    run = loading.execute_table_job(
        spark, job, sources, Warehouse(spark, f"{root}/warehouse"), f"{root}/staging"
    )
    return run.rows


def build_dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """The date dimension, checked and written."""
    return _dimension_job(spark, source_dir, "dim_date")


def build_dim_film(spark: SparkSession, source_dir: str) -> DataFrame:
    """The film dimension, checked and (if its keys are unique) written."""
    return _dimension_job(spark, source_dir, "dim_film")


def build_dim_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """The store dimension, checked and written."""
    return _dimension_job(spark, source_dir, "dim_store")


def build_dim_client(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension, checked and written."""
    return _dimension_job(spark, source_dir, "dim_client")


def build_fact_rental(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rental fact, numbered, checked and appended to a fresh fact table."""
    root = scratch_folder(spark, "fact_rental")
    return loading.load_fact_rental(spark, _sources(spark, source_dir), Warehouse(spark, root)).rows


def _built_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    s = _sources(spark, source_dir)
    tables = builds.build_dimensions(s)
    keyed = builds.with_date_keys(
        builds.fact_rows(s["rental"], s["inventory"], s["payment"]), tables["dim_date"]
    )
    tables["fact_rental"] = builds.number_facts(keyed, scratch_folder(spark, "fact_order"))
    return tables


def check_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key problems of the five builds against an empty warehouse."""
    return checks.check_primary_keys(_built_tables(spark, source_dir))


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Required columns with nulls in the five builds."""
    s = _sources(spark, source_dir)
    tables = builds.star_for_reports(s).tables()
    return checks.check_not_null(tables)


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact keys missing from their dimensions."""
    star = _star(spark, source_dir)
    dims = {k: v for k, v in star.tables().items() if k != "fact_rental"}
    return checks.check_foreign_keys(star.fact, dims)


def check_lengths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Built strings over their character limits (the dimensions with text limits)."""
    limited = ("dim_film", "dim_store", "dim_client")
    tables = sorted({t for d in limited for t in builds.DIMENSION_SOURCES[d]})
    s = _sources(spark, source_dir, tuple(tables))
    return checks.check_lengths(builds.build_dimensions(s, limited))


# Loads -----------------------------------------------------------------------


def stage_source_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw snapshots of the eleven sources, with rows written per table."""
    return loading.stage_source_snapshots(
        spark, _sources(spark, source_dir), scratch_folder(spark, "snapshots")
    )


def build_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole warehouse load into a fresh warehouse."""
    warehouse = Warehouse(spark, scratch_folder(spark, "warehouse"))
    return loading.build_star(spark, _sources(spark, source_dir), warehouse)


def full_refresh_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reset the warehouse tables, then load the star from the sources."""
    warehouse = Warehouse(spark, scratch_folder(spark, "warehouse"))
    return loading.full_refresh_star(spark, _sources(spark, source_dir), warehouse)


def resume_star_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Finish the star load into a fresh warehouse (a full load when nothing is pending)."""
    warehouse = Warehouse(spark, scratch_folder(spark, "warehouse"))
    return loading.resume_star_build(spark, _sources(spark, source_dir), warehouse)


def run_table_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each dimension as a table job through raw and transformed staging."""
    root = scratch_folder(spark, "table_jobs")
    sources = _sources(spark, source_dir)
    warehouse = Warehouse(spark, f"{root}/warehouse")
    out = None
    for job in loading.dimension_jobs():
        summary = loading.run_table_job(
            spark, job, sources, warehouse, f"{root}/staging/{job.table_name}"
        )
        out = summary if out is None else out.unionByName(summary)
    return out


def dashboard_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The six dashboard reports computed once over a staged star and written."""
    root = scratch_folder(spark, "dashboard")
    star = loading.stage_star(_star(spark, source_dir), f"{root}/star")
    return loading.dashboard_refresh(spark, star, f"{root}/reports")


def load_clean_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the valid rows of all five tables; the rows set aside, with the reason."""
    root = scratch_folder(spark, "clean_star")
    warehouse = Warehouse(spark, f"{root}/warehouse")
    return clean.load_clean_star(spark, _sources(spark, source_dir), warehouse, f"{root}/set_aside")


def incremental_dimension_load(spark: SparkSession, source_dir: str, runs: int = 3) -> DataFrame:
    """Bring the dimensions up to date in ``runs`` runs; their rows afterwards.

    Each run is handed the source rows last updated in one of as many equal
    steps of time.
    """
    s = _sources(spark, source_dir, (*dimensions.KEYS, "rental"))
    load = dimensions.IncrementalDimensions(spark, scratch_folder(spark, "incremental_dimensions"))
    first, last = s["rental"].agg(F.min("last_update"), F.max("last_update")).first()
    cuts = [first + (last - first) / runs * i for i in range(1, runs)] if first is not None else []
    step = sum((F.coalesce(F.col("last_update") > F.lit(str(cut)).cast("timestamp_ntz"), F.lit(False)).cast("int") for cut in cuts), F.lit(0))
    for i in range(len(cuts) + 1):
        load.run({table: df.where(step == i) for table, df in s.items()})
    return dimensions.list_dimension_rows(load.dimensions())


def upsert_rental_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current-state rental table merged from the change extract."""
    rental = _sources(spark, source_dir, ("rental",))["rental"]
    snapshot = loading.RentalSnapshot(spark, scratch_folder(spark, "rental_snapshot"))
    snapshot.merge(rental)
    return snapshot.read()


def incremental_fact_load(spark: SparkSession, source_dir: str, runs: int = 4) -> DataFrame:
    """Load the fact as a backlog in ``runs`` runs split by arrival time, then read it.

    The cut points are equal steps of time between the first and the last
    arrival of a payment; the last run takes everything left.
    """
    s = _sources(spark, source_dir, _FACT_SOURCES)
    rental_log, payment_log = _arrival_logs(spark, source_dir)
    root = scratch_folder(spark, "incremental_fact")
    rental = incremental.land(
        s["rental"].select(*incremental.RENTAL_COLUMNS), rental_log, incremental.RENTAL_VERSION, f"{root}/landed/rental"
    )
    payment = incremental.land(
        s["payment"].select(*incremental.PAYMENT_COLUMNS), payment_log, ["payment_id"], f"{root}/landed/payment"
    )
    load = IncrementalFactLoad(spark, f"{root}/state")
    span = payment_log.agg(F.min("arrived_at").alias("lo"), F.max("arrived_at").alias("hi")).first()
    cuts: list[str | None] = []
    if span.lo is not None:
        step = (span.hi - span.lo) / runs
        cuts = [str(span.lo + step * i) for i in range(1, runs)]
    for up_to in [*cuts, None]:
        load.run(rental, payment, s["inventory"], up_to=up_to)
    return load.fact()


# Streams ---------------------------------------------------------------------


def stream_rental_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current-state rental table kept from the change extract read as a stream."""
    root = scratch_folder(spark, "stream_rental_snapshot")
    return streaming.stream_rental_snapshot(spark, source_path(source_dir, "rental"), root)


def _fact_stream(spark: SparkSession, source_dir: str) -> IncrementalFactLoad:
    return streaming.stream_fact_load(
        spark,
        source_path(source_dir, "rental"),
        source_path(source_dir, "payment"),
        _sources(spark, source_dir, ("inventory",))["inventory"],
        scratch_folder(spark, "stream_fact"),
    )


def stream_fact_rental(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rental fact kept current from streams of rentals and payments."""
    return _fact_stream(spark, source_dir).fact()


def stream_revenue_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue and rentals kept current from the same streams."""
    return _fact_stream(spark, source_dir).revenue_by_day()


def stream_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline figures kept current from the same streams."""
    return _fact_stream(spark, source_dir).kpis()
