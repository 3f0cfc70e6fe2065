"""Structured Streaming jobs over the rental and payment files as they land.

A table is read where it lies, be it one file or a folder to which files are
added. Files are picked up in arrival order, ``max_files`` per micro-batch. A
micro-batch is compared with all that came before it, so by default a backlog is
taken in a few large ones (``BACKLOG_BATCHES``), however many files it has: the
work then grows with the data, not with its square. Each micro-batch is merged through ``foreachBatch`` into tables that grow by whole
loads (:class:`reelstar.sources.LoadedTables`):

* the rental change stream is upserted into a current-state snapshot
  (latest last_update wins; late or repeated versions never overwrite newer);
* the combined rental and payment streams drive the incremental fact load:
  a payment whose rental has not arrived yet is held back until it does,
  whichever side comes first, and nothing is dropped for lateness. Daily
  totals, headline totals and distinct keys are updated in the same load.

Spark's checkpoint records which files each micro-batch read. A restart
therefore repeats at most the last micro-batch, and applying the same rows again
changes no result, so nothing is counted twice. No state is kept in the
streaming engine's memory: held-back payments and rental versions live in the
tables, so waiting for a late rental costs storage, not executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar.plans.incremental import PAYMENT_COLUMNS, RENTAL_COLUMNS, IncrementalFactLoad
from reelstar.plans.loading import RentalSnapshot
from reelstar.schemas import SOURCE_SCHEMAS
from reelstar.sources.tables import conform


# Micro-batches for the files that are there when a stream starts.
BACKLOG_BATCHES = 4


def change_stream(spark: SparkSession, path: str, table: str, max_files: int | None = None) -> DataFrame:
    """A stream of the Parquet file or files of one source table, conformed to its schema.

    The file schema is taken from the files already there (only their
    footers are read), then checked and cast like a batch read. Without
    ``max_files``, they are split into ``BACKLOG_BATCHES`` micro-batches.
    """
    there = spark.read.parquet(path)
    schema = there.schema
    if max_files is None:
        max_files = max(1, -(-len(there.inputFiles()) // BACKLOG_BATCHES))
    # Streams refuse the plain path of a file, but take a pattern that only it fits.
    folder, name = path.rstrip("/").rsplit("/", 1)
    stream = (
        spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(f"{folder}/{{{name}}}")
    )
    return conform(stream, SOURCE_SCHEMAS[table], table)


def stream_rental_snapshot(
    spark: SparkSession, rental_path: str, root: str, max_files: int | None = None
) -> DataFrame:
    """Stream the rental changes into a current-state snapshot; return the snapshot."""
    snapshot = RentalSnapshot(spark, f"{root}/snapshot")

    def merge(batch: DataFrame, batch_id: int) -> None:
        snapshot.merge(batch)

    query = (
        change_stream(spark, rental_path, "rental", max_files)
        .select(*RENTAL_COLUMNS)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return snapshot.read()


def stream_fact_load(
    spark: SparkSession,
    rental_path: str,
    payment_path: str,
    inventory: DataFrame,
    root: str,
    max_files: int | None = None,
) -> IncrementalFactLoad:
    """Stream rentals and payments into the fact until all their files are read.

    Returns the load, whose fact, daily totals and headline figures are current.
    """
    load = IncrementalFactLoad(spark, f"{root}/state")
    rentals = change_stream(spark, rental_path, "rental", max_files).select(
        F.lit("rental").alias("kind"), *RENTAL_COLUMNS
    )
    payments = change_stream(spark, payment_path, "payment", max_files).select(
        F.lit("payment").alias("kind"),
        *[c for c in PAYMENT_COLUMNS if c != "last_update"],
        F.col("last_update").alias("payment_update"),
    )
    arrivals = rentals.unionByName(payments, allowMissingColumns=True)

    def apply(batch: DataFrame, batch_id: int) -> None:
        new_rentals = batch.where(F.col("kind") == "rental").select(
            *RENTAL_COLUMNS, F.col("last_update").alias("arrived_at")
        )
        new_payments = batch.where(F.col("kind") == "payment").select(
            *[c for c in PAYMENT_COLUMNS if c != "last_update"],
            F.col("payment_update").alias("last_update"),
            F.col("payment_update").alias("arrived_at"),
        )
        load.apply(new_rentals, new_payments, inventory)

    query = (
        arrivals.writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return load
