"""Load the rental fact incrementally: each run adds only what is new.

A run takes the rental versions and payments that arrived since the last one.
When a row arrived is told by an arrival log, kept by whoever lands the extracts;
its own last_update may be weeks older, so that says nothing about whether a run
has seen it. Rows missing from the log count as arrived at their last_update.

A run keeps its own copies of the rental versions and payments it has taken, and
resolves the *affected* payments: the new payments, plus the earlier payments
whose rental received a new version in this run. Each affected payment is
resolved against the current (latest) version of its rental and gets a fact
entry: present with its keys and amount when its rental, copy, customer, film,
store and day are known, or absent when a newer rental version invalidated an
earlier row. A payment whose rental has not arrived yet gets no entry; it is
resolved in the run in which its rental arrives. The fact is the latest entry of
each payment that is present, so after any runs that together cover the input it
equals the full build, whatever order versions and payments arrived in.

Running totals are kept as signed changes: when an entry replaces an
earlier one, the earlier values are subtracted and the new ones added. Per
day, overall, and per customer, film and store key, these deltas give daily
revenue, the headline totals and exact distinct counts without rescanning
the fact.

A run writes all its tables as one load (:class:`reelstar.sources.LoadedTables`),
and notes with it up to when it has read. A run that stops before its load is
complete leaves nothing that is read, so the next run starts again from the same
point and no payment is ever counted twice. Applying the same rows again, as a
restarted stream may, changes no result.

Keys are bound when the fact is read: date keys from the days recorded so
far (1..N in date order, as in the full build) and rental keys 1..N ordered
by rental_id, amount and payment_id, so a late day or a retracted row never
leaves a stored key wrong or a gap in the numbering.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    LongType,
    StructField,
    StructType,
)

from reelstar.functions import day_of, mean_of
from reelstar.operators import latest_versions, number_large
from reelstar.plans.star import date_dimension, keep_condition
from reelstar.schemas import MONEY, SOURCE_SCHEMAS, WAREHOUSE
from reelstar.sources.tables import run_concurrently, write_snapshot
from reelstar.sources.warehouse import LoadedTables, Loads, new_load

WALL_CLOCK = SOURCE_SCHEMAS["rental"]["last_update"].dataType
PAYMENT_COLUMNS = ["payment_id", "rental_id", "amount", "last_update"]
RENTAL_COLUMNS = SOURCE_SCHEMAS["rental"].fieldNames()
RENTAL_VERSION = ["rental_id", "last_update"]
KINDS = ("customer", "film", "store")
REVENUE = DecimalType(22, 2)


def _struct(*cols) -> StructType:
    return StructType([StructField(n, t) for n, t in cols])


# What a fact entry adds to the totals, and takes off them when it is replaced.
FACT_VALUES = (
    ("customer_key", LongType()),
    ("film_key", LongType()),
    ("store_key", LongType()),
    ("full_date", DateType()),
    ("amount", MONEY),
)

STATE_TABLES: dict[str, StructType] = {
    "rental_versions": _struct(
        *[(f.name, f.dataType) for f in SOURCE_SCHEMAS["rental"].fields], ("arrived_at", WALL_CLOCK)
    ),
    "payments": _struct(
        ("payment_id", LongType()),
        ("rental_id", LongType()),
        ("amount", MONEY),
        ("last_update", WALL_CLOCK),
        ("arrived_at", WALL_CLOCK),
    ),
    "fact_entries": _struct(
        ("payment_id", LongType()),
        ("rental_id", LongType()),
        ("load_seq", LongType()),
        ("present", BooleanType()),
        ("customer_key", LongType()),
        ("film_key", LongType()),
        ("store_key", LongType()),
        ("full_date", DateType()),
        ("amount", MONEY),
        ("replaced", _struct(*FACT_VALUES)),
    ),
    "rental_days": _struct(("full_date", DateType())),
    "daily_changes": _struct(
        ("full_date", DateType()),
        ("revenue", REVENUE),
        ("amounts", LongType()),
        ("rentals", LongType()),
    ),
    "total_changes": _struct(
        ("revenue", REVENUE),
        ("amounts", LongType()),
        ("rentals", LongType()),
    ),
    **{f"{kind}_key_changes": _struct(("key", LongType()), ("rows", LongType())) for kind in KINDS},
}


def with_arrivals(
    rows: DataFrame, log: DataFrame | None, keys: list[str], since: Column | None = None
) -> DataFrame:
    """``rows`` with ``arrived_at``: the log's time for their ``keys``, or their
    last_update if it has none. ``since`` leaves out what arrived before.

    Only the log's recent part is read then. Rows that have ``arrived_at`` keep it.
    """
    rows = rows.where(F.col("last_update").isNotNull())
    if "arrived_at" in rows.columns:
        timed = rows
    elif log is None:
        timed = rows.withColumn("arrived_at", F.col("last_update"))
    else:
        recent = log if since is None else log.where(F.col("arrived_at") >= since)
        logged = recent.groupBy(*keys).agg(F.min("arrived_at").alias("_logged"))
        timed = rows.join(logged, keys, "left").select(
            *rows.columns, F.coalesce("_logged", "last_update").alias("arrived_at")
        )
    return timed if since is None else timed.where(F.col("arrived_at") >= since)


def _latest(rows: DataFrame, key: str, version: str) -> DataFrame:
    """The latest version of each ``key`` in a table where few rows share one.

    The rows are moved as they are: summed up beforehand they would hardly be
    fewer, but twice as wide, as each value then travels with its version.
    """
    return latest_versions(rows.repartition(key), key, version)


def _sharing(rows: DataFrame, key: str, *others: DataFrame) -> DataFrame:
    """The ``rows`` whose ``key`` also occurs in one of ``others``.

    For finding the few earlier rows that new ones concern. Only the new keys are
    held, each task its share of them, and the earlier rows pass by unsorted.
    """
    keys = others[0].select(key)
    for other in others[1:]:
        keys = keys.unionByName(other.select(key))
    return rows.join(keys.hint("shuffle_hash"), key, "left_semi")


def land(rows: DataFrame, log: DataFrame | None, keys: list[str], path: str) -> DataFrame:
    """``rows`` with their ``arrived_at``, looked up once and written to ``path``.

    For rows that several runs go through: each run would otherwise match all
    of them with the log again to find the few that are new.
    """
    landed = with_arrivals(rows, log, keys)
    write_snapshot(landed, path)
    return rows.sparkSession.read.schema(landed.schema).parquet(path)


class IncrementalFactLoad:
    """State and steps of an incrementally loaded rental fact under ``root``.

    After every ``fold_every`` loads (None: never) they are folded into one, so
    frequent small loads such as stream micro-batches do not leave readers with
    thousands of partitions.
    """

    def __init__(self, spark: SparkSession, root: str, fold_every: int | None = 50):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = LoadedTables(spark, self.root, STATE_TABLES)
        self.fold_every = fold_every

    # Reading ---------------------------------------------------------------

    def dim_date(self, loads: Loads | None = None) -> DataFrame:
        """The date dimension of the days recorded so far, keyed 1..N in date order."""
        return date_dimension(self.tables.read("rental_days", loads))

    def current_entries(self, loads: Loads | None = None) -> DataFrame:
        """The latest entry of each payment that is present: the fact rows, unkeyed."""
        entries = self.tables.read("fact_entries", loads).drop("replaced")
        return _latest(entries, "payment_id", "load_seq").where(F.col("present"))

    def fact(self) -> DataFrame:
        """The fact rows with date keys and rental keys 1..N.

        Rental keys follow rental_id, amount and payment_id, as in the full
        build; numbering writes one ordered copy under the load's folder.
        """
        loads = self.tables.loads()
        # One row per recorded calendar day: bounded, so safe to broadcast.
        dim_date = F.broadcast(self.dim_date(loads).select("date_key", "full_date"))
        keyed = self.current_entries(loads).join(dim_date, "full_date")
        numbered = number_large(
            keyed.select(
                "payment_id", "rental_id", "customer_key", "film_key", "store_key", "date_key", "amount"
            ),
            [
                F.col("rental_id").asc_nulls_first(),
                F.col("amount").asc_nulls_first(),
                F.col("payment_id").asc_nulls_first(),
            ],
            "rental_key",
            f"{self.root}/_reads/{uuid.uuid4().hex[:12]}",
        )
        return numbered.select(*WAREHOUSE["fact_rental"].columns)

    def revenue_by_day(self) -> DataFrame:
        """Daily revenue and rentals, summed from the per-load daily changes."""
        loads = self.tables.loads()
        days = (
            self.tables.read("daily_changes", loads)
            .groupBy("full_date")
            .agg(
                F.sum("revenue").alias("revenue"),
                F.sum("amounts").alias("amounts"),
                F.sum("rentals").alias("monthly_rentals"),
            )
            .where(F.col("monthly_rentals") > 0)
        )
        return (
            days.join(F.broadcast(self.dim_date(loads)), "full_date")
            .select(
                "rental_month",
                "full_date",
                F.when(F.col("amounts") > 0, F.col("revenue"))
                .cast("decimal(22,2)")
                .alias("monthly_revenue"),
                "monthly_rentals",
            )
            .orderBy("full_date")
        )

    def kpis(self) -> DataFrame:
        """Headline figures from the running totals and the per-key row counts."""
        loads = self.tables.loads()
        totals = self.tables.read("total_changes", loads).agg(
            F.coalesce(F.sum("rentals"), F.lit(0)).cast("long").alias("total_rentals"),
            F.sum("revenue").alias("_revenue"),
            F.coalesce(F.sum("amounts"), F.lit(0)).alias("_amounts"),
        )
        parts = [totals] + [
            self.tables.read(f"{kind}_key_changes", loads)
            .groupBy("key")
            .agg(F.sum("rows").alias("rows"))
            .agg(F.count_if(F.col("rows") > 0).alias(f"unique_{kind}s"))
            for kind in KINDS
        ]
        # Four one-row parts, each filling its own columns, folded into one row.
        row = parts[0]
        for part in parts[1:]:
            row = row.unionByName(part, allowMissingColumns=True)
        names = ("total_rentals", "_revenue", "_amounts") + tuple(f"unique_{k}s" for k in KINDS)
        row = row.agg(*[F.max(c).alias(c) for c in names])
        revenue = F.when(F.col("_amounts") > 0, F.col("_revenue")).cast("decimal(22,2)")
        return row.select(
            "total_rentals",
            revenue.alias("total_revenue"),
            mean_of(revenue, F.col("_amounts")).alias("avg_rental_amount"),
            *[
                F.coalesce(F.col(f"unique_{k}s"), F.lit(0)).cast("long").alias(f"unique_{k}s")
                for k in KINDS
            ],
        )

    # Upkeep ----------------------------------------------------------------

    def fold(self) -> None:
        """Replace all loads by one that keeps only what reads use.

        Rentals and payments keep their latest version, fact entries the latest
        of each payment, and the change tables their sums per key; every read
        gives the same answer before and after.
        """

        def summed(keys, cols):
            def reduce(df):
                grouped = df.groupBy(*keys) if keys else df
                return grouped.agg(*[F.sum(c).alias(c) for c in cols])

            return reduce

        reducers = {
            "rental_versions": lambda df: latest_versions(df, "rental_id", "last_update"),
            "payments": lambda df: latest_versions(df, "payment_id", "last_update"),
            # What an entry replaced is in the sums by now.
            "fact_entries": lambda df: _latest(df.drop("replaced"), "payment_id", "load_seq").withColumn(
                "replaced", F.lit(None)
            ),
            "rental_days": lambda df: df.distinct(),
            "daily_changes": summed(["full_date"], ["revenue", "amounts", "rentals"]),
            "total_changes": summed([], ["revenue", "amounts", "rentals"]),
            **{
                f"{kind}_key_changes": lambda df: summed(["key"], ["rows"])(df).where("rows <> 0")
                for kind in KINDS
            },
        }
        loads, load = self.tables.loads(), new_load("fold")
        rows = {
            table: self.tables.write(load, table, reduce(self.tables.read(table, loads)))
            for table, reduce in reducers.items()
        }
        self.tables.record(load, rows, replaces=True, note=loads.last_note())

    # Loading ---------------------------------------------------------------

    def run(
        self,
        rental: DataFrame,
        payment: DataFrame,
        inventory: DataFrame,
        rental_arrival: DataFrame | None = None,
        payment_arrival: DataFrame | None = None,
        up_to: str | None = None,
    ) -> None:
        """Load what arrived in ``rental`` and ``payment`` since the last run.

        The arrival logs hold ``arrived_at`` by rental_id and last_update, and by
        payment_id; rows that have been through :func:`land` need none. ``up_to``
        (a timestamp string) takes only what arrived until then, for loading a
        backlog in several runs.
        """
        loads = self.tables.loads()
        note = loads.last_note()

        def arrived(rows: DataFrame, log: DataFrame | None, keys: list[str], table: str) -> DataFrame:
            reached = note.get(table)
            if reached is None:
                new = with_arrivals(rows, log, keys)
            else:
                # More rows may land at the very time up to which the last run
                # read: take that time again, but not the rows already taken.
                since = F.lit(reached).cast("timestamp_ntz")
                held = self.tables.read(table, loads).where(F.col("arrived_at") == since)
                ids = list(dict.fromkeys([*keys, "last_update"]))
                recent = with_arrivals(rows, log, keys, since)
                tied = recent.where(F.col("arrived_at") == since).join(held.select(*ids), ids, "left_anti")
                new = recent.where(F.col("arrived_at") > since).unionByName(tied)
            return new if up_to is None else new.where(F.col("arrived_at") <= F.lit(up_to).cast("timestamp_ntz"))

        def columns(rows: DataFrame, names: list[str]) -> DataFrame:
            return rows.select(*names, *[c for c in rows.columns if c == "arrived_at"])

        self.apply(
            arrived(columns(rental, RENTAL_COLUMNS), rental_arrival, RENTAL_VERSION, "rental_versions"),
            arrived(columns(payment, PAYMENT_COLUMNS), payment_arrival, ["payment_id"], "payments"),
            inventory,
            loads,
        )

    def _kept(self, rows: DataFrame, name: str) -> DataFrame:
        """``rows``, written for the steps of one load that read them again."""
        path = f"{self.root}/_reads/{name}"
        write_snapshot(rows, path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def apply(
        self,
        new_rentals: DataFrame,
        new_payments: DataFrame,
        inventory: DataFrame,
        loads: Loads | None = None,
    ) -> None:
        """Take the given rental versions and payments, with their ``arrived_at``, as one load."""
        t = self.tables
        loads = loads or t.loads()
        note = loads.last_note()
        seq = note.get("seq", 0) + 1
        load = new_load("run")
        written: dict[str, int] = {}

        def write(table: str, df: DataFrame) -> DataFrame:
            written[table] = t.write(load, table, df)
            return t.read_load(load, table)

        taken = run_concurrently(
            {
                "rental_versions": lambda: write("rental_versions", new_rentals),
                "payments": lambda: write("payments", new_payments),
            }
        )
        arrived, paid = taken["rental_versions"], taken["payments"]

        # Payments to resolve: the new ones, and the earlier ones whose rental changed.
        # Those are written, as they also tell which earlier entries to look up.
        changed = _sharing(t.read("payments", loads).drop("arrived_at"), "rental_id", arrived)
        earlier = self._kept(changed, load) if loads.of("payments") else changed
        affected = _latest(
            earlier.unionByName(paid.drop("arrived_at")), "payment_id", "last_update"
        ).drop("last_update")
        version_cols = ["rental_id", "rental_date", "customer_id", "inventory_id", "last_update"]
        current = _latest(
            _sharing(t.read("rental_versions", loads).select(*version_cols), "rental_id", arrived, paid)
            .unionByName(arrived.select(*version_cols)),
            "rental_id",
            "last_update",
        ).drop("last_update")
        copies = inventory.select(
            F.col("inventory_id").alias("_copy_id"), "film_id", "store_id", F.lit(True).alias("_copy")
        )
        # Payments whose rental is yet to come have no copy to look for. Dealt out by
        # that null they would all meet in one task, so each goes by its own id.
        copy_id = F.coalesce("inventory_id", -F.col("payment_id"))
        value_cols = [name for name, _ in FACT_VALUES]
        before = (
            _latest(
                _sharing(
                    t.read("fact_entries", loads).select("payment_id", "load_seq", "present", *value_cols),
                    "payment_id",
                    earlier,
                    paid,
                ),
                "payment_id",
                "load_seq",
            )
            .where(F.col("present"))
            .select("payment_id", F.struct(*value_cols).alias("replaced"))
        )
        resolved = (
            affected.join(before, "payment_id", "left")
            # A payment without a known rental gets an absent entry, which takes
            # an earlier one off if the payment was moved.
            .join(current, "rental_id", "left")
            .join(copies, (copy_id == F.col("_copy_id")) & F.col("inventory_id").isNotNull(), "left")
        )
        present = F.coalesce(F.col("_copy"), F.lit(False)) & keep_condition()
        entries = write(
            "fact_entries",
            resolved.select(
                "payment_id",
                "rental_id",
                F.lit(seq).cast("long").alias("load_seq"),
                present.alias("present"),
                F.when(present, F.col("customer_id")).alias("customer_key"),
                F.when(present, F.col("film_id")).alias("film_key"),
                F.when(present, F.col("store_id")).alias("store_key"),
                F.when(present, day_of("rental_date")).alias("full_date"),
                F.when(present, F.col("amount")).alias("amount"),
                "replaced",
            ),
        )

        # Signed changes: the earlier present entry of each resolved payment
        # comes off, its new present entry goes on.
        changes = (
            entries.where(F.col("replaced").isNotNull())
            .select("replaced.*", F.lit(-1).alias("sign"))
            .unionByName(entries.where(F.col("present")).select(*value_cols, F.lit(1).alias("sign")))
        )
        sums = [
            F.sum((F.col("sign") * F.col("amount")).cast(REVENUE)).alias("revenue"),
            F.sum(F.col("sign") * F.col("amount").isNotNull().cast("long")).alias("amounts"),
            F.sum(F.col("sign").cast("long")).alias("rentals"),
        ]
        new_days = (
            arrived.select(day_of("rental_date").alias("full_date"))
            .where(F.col("full_date").isNotNull())
            .distinct()
            .join(t.read("rental_days", loads), "full_date", "left_anti")
        )

        def key_changes(kind: str) -> DataFrame:
            rows = changes.groupBy(F.col(f"{kind}_key").alias("key")).agg(sums[-1].alias("rows"))
            return rows.where(F.col("rows") != 0)

        def day_and_total_changes() -> None:
            days = write("daily_changes", changes.groupBy("full_date").agg(*sums))
            write("total_changes", days.agg(*[F.sum(c).alias(c) for c in ("revenue", "amounts", "rentals")]))

        reached = {"rental_versions": arrived, "payments": paid}
        done = run_concurrently(
            {
                "changes": day_and_total_changes,
                "rental_days": lambda: write("rental_days", new_days),
                **{k: (lambda k=k: write(f"{k}_key_changes", key_changes(k))) for k in KINDS},
                **{
                    table: (lambda rows=rows: rows.agg(F.max("arrived_at")).first()[0])
                    for table, rows in reached.items()
                },
            }
        )
        for table in reached:
            if (at := done[table]) is not None:
                note[table] = max(str(at), note.get(table, ""))
        t.record(load, written, note={**note, "seq": seq})
        if self.fold_every and len(loads.complete) + 1 >= self.fold_every:
            self.fold()
