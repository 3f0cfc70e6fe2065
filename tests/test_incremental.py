"""Incremental and streamed fact loads end where the full build ends."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

import rental_fixture
from reelstar.plans import reports
from reelstar.plans import star as builds
from reelstar.plans.incremental import RENTAL_VERSION, IncrementalFactLoad, land
from reelstar.plans.loading import RentalSnapshot
from reelstar.schemas import SOURCE_SCHEMAS
from reelstar.sources import LoadedTables, read_sources
from reelstar.streaming import stream_fact_load, stream_rental_snapshot
from reelstar.streaming.rentals import BACKLOG_BATCHES

COLS = ["customer_key", "film_key", "store_key", "date_key", "amount"]


def staggered(spark):
    """The fixture with last_update spread over time; one payment arrives before its rental."""
    rows = rental_fixture.rows()
    base = dt.datetime(2007, 1, 1)
    rentals = [(*r[:5], base + dt.timedelta(days=i)) for i, r in enumerate(rows["rental"])]
    rentals.append((1, rows["rental"][0][1], 11, 1, dt.datetime(2007, 3, 1), base + dt.timedelta(days=30)))
    # Later versions that change what a loaded payment becomes: rental 2 loses
    # its customer (its payment leaves the fact), rental 3 moves to another day.
    rentals.append((2, rows["rental"][1][1], 12, None, None, base + dt.timedelta(days=31)))
    rentals.append((3, dt.datetime(2005, 6, 1, 8), 13, 3, None, base + dt.timedelta(days=32)))
    payments = [(r[0], r[1], r[2], base + dt.timedelta(days=i)) for i, r in enumerate(rows["payment"])]
    payments[-2] = (6, 4, D("1.00"), base)  # paid on day 0, rental 4 arrives on day 3
    payments = [p for p in payments if p[0] != 5]
    return rental_fixture.sources(spark, {"rental": rentals, "payment": payments})


def batch_fact(src):
    star = builds.star_for_reports(src)
    return star.fact.select(*COLS)


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_runs_in_slices_equal_the_full_build(spark, scratch):
    src = staggered(spark)
    load = IncrementalFactLoad(spark, scratch)
    for up_to in ["2007-01-02", "2007-01-03 12:00:00", "2007-01-05", "2007-02-01 12:00:00", None]:
        load.run(src["rental"], src["payment"], src["inventory"], up_to=up_to)
    fact = load.fact()
    assert same(fact.select(*COLS), batch_fact(src))
    keys = fact.agg(F.min("rental_key"), F.max("rental_key"), F.count_distinct("rental_key")).first()
    assert tuple(keys) == (1, 4, 4)
    assert same(load.revenue_by_day(), reports.revenue_by_day(builds.star_for_reports(src)))
    assert same(load.kpis(), reports.kpis(builds.star_for_reports(src)))


def test_scheduled_folding_changes_no_answer(spark, scratch):
    src = staggered(spark)
    load = IncrementalFactLoad(spark, scratch, fold_every=2)
    for up_to in ["2007-01-02", "2007-01-03 12:00:00", "2007-01-05", None]:
        load.run(src["rental"], src["payment"], src["inventory"], up_to=up_to)
    assert len(load.tables.loads().complete) <= 2
    assert same(load.fact().select(*COLS), batch_fact(src))
    assert same(load.kpis(), reports.kpis(builds.star_for_reports(src)))


def test_folding_changes_no_answer(spark, scratch):
    src = staggered(spark)
    load = IncrementalFactLoad(spark, scratch)
    for up_to in ["2007-01-02", "2007-01-04"]:
        load.run(src["rental"], src["payment"], src["inventory"], up_to=up_to)
    load.fold()
    for up_to in ["2007-02-01 12:00:00", None]:
        load.run(src["rental"], src["payment"], src["inventory"], up_to=up_to)
    load.fold()
    assert len(load.tables.loads().complete) == 1
    star = builds.star_for_reports(src)
    assert same(load.fact().select(*COLS), batch_fact(src))
    assert same(load.revenue_by_day(), reports.revenue_by_day(star))
    assert same(load.kpis(), reports.kpis(star))


def test_a_run_stopped_before_commit_loads_nothing_twice(spark, scratch, monkeypatch):
    src = staggered(spark)
    load = IncrementalFactLoad(spark, scratch)
    load.run(src["rental"], src["payment"], src["inventory"], up_to="2007-01-03")

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    monkeypatch.setattr(load.tables, "record", stop)
    with pytest.raises(RuntimeError):
        load.run(src["rental"], src["payment"], src["inventory"])
    monkeypatch.undo()
    load.run(src["rental"], src["payment"], src["inventory"])
    load.run(src["rental"], src["payment"], src["inventory"])
    assert same(load.fact().select(*COLS), batch_fact(src))


def _landing(spark, df, folder, pieces):
    """Write ``df`` as ``pieces`` files, one after another, into a landing folder."""
    rows = df.collect()
    size = max(1, -(-len(rows) // pieces))
    for start in range(0, len(rows), size):
        spark.createDataFrame(rows[start : start + size], df.schema).coalesce(1).write.mode(
            "append"
        ).parquet(folder)
    return folder


def test_streams_end_equal_to_the_batch(spark, scratch):
    src = staggered(spark)
    payments_first = src["payment"].orderBy("payment_id")
    rentals = _landing(spark, src["rental"].orderBy(F.col("last_update").desc()), f"{scratch}/r", 3)
    payments = _landing(spark, payments_first, f"{scratch}/p", 3)
    load = stream_fact_load(spark, rentals, payments, src["inventory"], f"{scratch}/run")
    assert same(load.fact().select(*COLS), batch_fact(src))
    star = builds.star_for_reports(src)
    assert same(load.revenue_by_day(), reports.revenue_by_day(star))
    assert same(load.kpis(), reports.kpis(star))
    # A restart over the same landing folders replays nothing.
    again = stream_fact_load(spark, rentals, payments, src["inventory"], f"{scratch}/run")
    assert again.fact().count() == 4

    snapshot = stream_rental_snapshot(spark, rentals, f"{scratch}/snap")
    current = builds.current_rentals(src["rental"]).select(*SOURCE_SCHEMAS["rental"].fieldNames())
    assert same(snapshot, current)


def test_payments_tied_with_the_watermark_may_arrive_later(spark, scratch):
    src = rental_fixture.sources(spark)  # every row carries the same last_update
    load = IncrementalFactLoad(spark, scratch)
    load.run(src["rental"], src["payment"].where("payment_id <= 2"), src["inventory"])
    load.run(src["rental"], src["payment"], src["inventory"])
    assert same(load.fact().select(*COLS), batch_fact(src))


def test_a_payment_moved_to_no_rental_leaves_the_fact(spark, scratch):
    src = rental_fixture.sources(spark)
    load = IncrementalFactLoad(spark, scratch)
    load.run(src["rental"], src["payment"], src["inventory"])
    first = F.col("payment_id") == 1
    later = F.when(first, F.lit("2007-02-01").cast("timestamp_ntz")).otherwise(F.col("last_update"))
    moved = src["payment"].withColumn("last_update", later).withColumn(
        "rental_id", F.when(~first, F.col("rental_id"))
    )
    load.run(src["rental"], moved.where(first), src["inventory"])
    full = batch_fact({**src, "payment": src["payment"].where(~first)})
    assert load.fact().count() == full.count()


def arrival_logs(spark, src, days_late):
    """Logs in which the given rows land days late, and payment 3 is missing."""
    late = F.create_map(*[F.lit(x) for pair in days_late.items() for x in pair])

    def at(kind, key):
        days = F.coalesce(late[F.concat(F.lit(kind), F.col(key))], F.lit(0))
        return (F.col("last_update") + F.make_dt_interval(days, F.lit(1))).alias("arrived_at")

    rentals = src["rental"].select("rental_id", "last_update", at("r", "rental_id")).distinct()
    payments = src["payment"].where("payment_id <> 3").select("payment_id", at("p", "payment_id"))
    return rentals, payments


def test_a_row_with_an_old_last_update_that_lands_late_is_loaded(spark, scratch):
    src = staggered(spark)
    logs = arrival_logs(spark, src, {"p2": 60, "r3": 50, "r1": 5})
    load = IncrementalFactLoad(spark, scratch)
    counts = []
    for up_to in ["2007-01-04", "2007-01-20", "2007-02-25", None]:
        load.run(src["rental"], src["payment"], src["inventory"], *logs, up_to=up_to)
        # After every run the fact is that of the rows that have arrived.
        cut = F.lit(up_to or "2100-01-01").cast("timestamp_ntz")
        arrived = {
            "rental": src["rental"].join(logs[0].where(F.col("arrived_at") <= cut), ["rental_id", "last_update"], "left_semi"),
            "payment": src["payment"].join(logs[1].where(F.col("arrived_at") > cut), "payment_id", "left_anti")
            .where((F.col("payment_id") != 3) | (F.col("last_update") <= cut)),
        }
        assert same(load.fact().select(*COLS), batch_fact({**src, **arrived}))
        counts.append(load.fact().count())
    assert counts[-1] == 4 and counts[0] < counts[-1]


def test_a_stream_that_stops_goes_on_where_it_was(spark, scratch, monkeypatch):
    src = staggered(spark)
    rentals = _landing(spark, src["rental"], f"{scratch}/r", 3)
    payments = _landing(spark, src["payment"], f"{scratch}/p", 3)
    record, calls = LoadedTables.record, []

    def stop_twice(self, *args, **kwargs):
        calls.append(1)
        if len(calls) == 2:  # nothing of the micro-batch is loaded yet
            raise RuntimeError("stopped")
        record(self, *args, **kwargs)
        if len(calls) == 4:  # loaded, but not yet noted in the stream's checkpoint
            raise RuntimeError("stopped")

    monkeypatch.setattr(LoadedTables, "record", stop_twice)
    for _ in range(2):
        with pytest.raises(StreamingQueryException):
            stream_fact_load(spark, rentals, payments, src["inventory"], f"{scratch}/run")
    load = stream_fact_load(spark, rentals, payments, src["inventory"], f"{scratch}/run")
    star = builds.star_for_reports(src)
    assert same(load.fact().select(*COLS), batch_fact(src))
    assert same(load.revenue_by_day(), reports.revenue_by_day(star))
    assert same(load.kpis(), reports.kpis(star))


def test_streams_read_the_source_files_where_they_lie(spark, scratch, data_dir):
    folder = str(data_dir / "sf0.001")
    src = read_sources(spark, folder)
    load = stream_fact_load(spark, f"{folder}/rental.parquet", f"{folder}/payment.parquet", src["inventory"], scratch)
    assert same(load.fact().select(*COLS), batch_fact(src))


def test_a_backlog_of_many_files_takes_few_micro_batches(spark, scratch):
    src = staggered(spark)
    rentals = _landing(spark, src["rental"], f"{scratch}/r", 9)
    payments = _landing(spark, src["payment"], f"{scratch}/p", 5)
    assert len(spark.read.parquet(rentals).inputFiles()) > BACKLOG_BATCHES
    load = stream_fact_load(spark, rentals, payments, src["inventory"], f"{scratch}/run")
    assert 1 < len(load.tables.loads().complete) <= BACKLOG_BATCHES
    star = builds.star_for_reports(src)
    assert same(load.fact().select(*COLS), batch_fact(src))
    assert same(load.kpis(), reports.kpis(star))
    assert same(load.revenue_by_day(), reports.revenue_by_day(star))


def test_a_snapshot_of_many_files_takes_few_merges(spark, scratch):
    src = staggered(spark)
    rentals = _landing(spark, src["rental"].orderBy(F.col("last_update").desc()), f"{scratch}/r", 9)
    snapshot = stream_rental_snapshot(spark, rentals, f"{scratch}/run")
    assert same(snapshot, builds.current_rentals(src["rental"]).select(*SOURCE_SCHEMAS["rental"].fieldNames()))
    merges = RentalSnapshot(spark, f"{scratch}/run/snapshot").store.loads().complete
    assert 1 < len(merges) <= BACKLOG_BATCHES


def test_runs_over_landed_rows_need_no_log(spark, scratch):
    src = staggered(spark)
    logs = arrival_logs(spark, src, {"p2": 60, "r3": 50, "r1": 5})
    rental = land(src["rental"], logs[0], RENTAL_VERSION, f"{scratch}/rental")
    payment = land(src["payment"], logs[1], ["payment_id"], f"{scratch}/payment")
    landed, logged = (IncrementalFactLoad(spark, f"{scratch}/{name}") for name in ("landed", "logged"))
    for up_to in ["2007-01-20", None]:
        landed.run(rental, payment, src["inventory"], up_to=up_to)
        logged.run(src["rental"], src["payment"], src["inventory"], *logs, up_to=up_to)
        assert same(landed.fact(), logged.fact())
    assert same(landed.fact().select(*COLS), batch_fact(src))


def test_payments_ahead_of_their_rentals_are_spread_over_tasks(spark, scratch):
    src = rental_fixture.sources(spark)
    day = F.lit("2007-01-01").cast("timestamp_ntz")
    early = spark.range(1, 401).select(
        F.col("id").alias("payment_id"),
        (F.col("id") + 1000).alias("rental_id"),
        F.lit(D("1.00")).cast("decimal(12,2)").alias("amount"),
        day.alias("last_update"),
    )
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    load = IncrementalFactLoad(spark, scratch)
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        load.run(src["rental"], early, src["inventory"])
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    written = load.tables.read("fact_entries").groupBy(F.input_file_name()).count()
    assert written.agg(F.sum("count"), F.max("count") < 200).first()[:] == (400, True)
    assert load.fact().isEmpty()
