"""Mixing sources to target weights along a curriculum that changes over time.

Each source has a weight at the start and at the end of training; its weight
moves in a straight line between them. The integral of that line is the
source's share of all words. Cumulating the line gives the demand for the
source's words up to any moment; inverting that curve gives every document the
moment at which its words fall due. Sorting by that moment is the mix.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAX_SOURCES = 100_000
ROWS_PER_BUCKET = 2_000


@dataclass(frozen=True)
class Schedule:
    """A source's weight at the start and at the end of training."""

    start: float
    end: float

    @property
    def weight(self) -> float:
        return (self.start + self.end) / 2


def targets(sizes: dict, weights: dict, total: float, max_repeats: float) -> dict:
    """Words to take from each source: ``total`` shared by weight, none above
    ``max_repeats`` times its size; what is cut off is shared again by weight
    among the others. A source without words or weight gets nothing."""
    shares = dict.fromkeys(sizes, 0.0)
    open_sources = {s for s in sizes if sizes[s] > 0 and weights[s] > 0}
    left = total
    while open_sources:
        unit = left / math.fsum(weights[s] for s in open_sources)
        full = {s for s in open_sources if unit * weights[s] >= max_repeats * sizes[s]}
        for s in full or open_sources:
            shares[s] = float(max_repeats * sizes[s]) if full else unit * weights[s]
        if not full:
            break
        left -= math.fsum(shares[s] for s in full)
        open_sources -= full
    return shares


def mix_sources(
    documents: DataFrame,
    schedules,
    total_share: float = 1.5,
    max_repeats: int = 2,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Add to each document how much of it the mix takes, and when.

    ``documents`` needs ``source``, ``size`` (words, not null) and ``draw``, a
    number or text that puts a source's documents in an order unrelated to
    their content. ``schedules`` maps the list of sources (code-point order,
    null last) to one ``Schedule`` each. Added columns:

    - ``source_size``, ``target``: words the source has, and words to take;
    - ``taken``: words taken of this document, repeats counted. Documents are
      taken in order of ``draw`` until the target is met, then again from the
      first; the document at the end of the share gives only the words that
      are still wanted, so a source's taken words equal its target rounded;
    - ``positions``: the moments in [0, 1) at which its copies fall due, empty
      if it is not taken.

    Rows that tie on ``draw`` and ``size`` are interchangeable. An empty
    table gives an empty result; a null source is a source of its own.
    Input columns named like an added one are replaced.
    """
    spark = documents.sparkSession
    documents = documents.drop("source_size", "target", "taken", "positions")
    buckets = max(1, documents.count() // rows_per_bucket)
    # A source may hold a third of all rows. Its order is therefore cut into
    # buckets: sums for each bucket give where it begins, and only the rows of
    # one bucket meet in one task.
    cut = documents.withColumn("_bucket", F.pmod(F.xxhash64("draw"), F.lit(buckets)))
    sums = cut.groupBy("source", "_bucket").agg(F.sum("size").alias("_words"))
    totals = sums.groupBy("source").agg(F.sum("_words").alias("n")).limit(MAX_SOURCES + 1).collect()
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources: their targets are set in one place")
    sizes = {r["source"]: r["n"] for r in sorted(totals, key=lambda r: (r["source"] is None, r["source"] or ""))}
    plan = dict(zip(sizes, schedules(list(sizes)), strict=True))
    wanted = targets(sizes, {s: p.weight for s, p in plan.items()}, total_share * sum(sizes.values()), max_repeats)
    table = spark.createDataFrame(
        [(s, sizes[s], wanted[s], float(plan[s].start), float(plan[s].end)) for s in sizes],
        "source string, source_size long, target double, _from double, _to double",
    )

    before = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    begins = sums.select(
        F.col("source").alias("_source"), F.col("_bucket").alias("_b"), F.coalesce(F.sum("_words").over(before), F.lit(0)).alias("_begin")
    )
    inside = Window.partitionBy("source", "_bucket").orderBy("draw", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        cut.withColumn("_before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(begins, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_bucket") == F.col("_b")))
        .drop("_source", "_b")
    )
    # One row for each source, MAX_SOURCES at most: small enough to broadcast.
    placed = placed.join(
        F.broadcast(table.withColumnRenamed("source", "_source")), F.col("source").eqNullSafe(F.col("_source"))
    )
    starts = F.transform(
        F.sequence(F.lit(0), F.lit(max_repeats - 1)), lambda k: k * F.col("source_size") + F.col("_begin") + F.col("_before")
    )
    room = lambda start: F.greatest(F.lit(0).cast("long"), F.least(F.col("size"), F.round("target").cast("long") - start))
    due = F.filter(starts, lambda start: room(start) > 0)
    return (
        placed.withColumn("taken", F.aggregate(starts, F.lit(0).cast("long"), lambda n, start: n + room(start)))
        .withColumn("positions", F.transform(due, lambda start: _moment(start / F.col("target"))))
        .drop("_source", "_bucket", "_begin", "_before", "_from", "_to")
    )


def _moment(share):
    """When a source has met this share of its demand: the inverse of the
    integral of a weight that moves from ``_from`` to ``_to``."""
    a, b = F.col("_from"), F.col("_to")
    area = share * (a + b) / 2
    root = F.sqrt(F.greatest(F.lit(0.0), a * a + 2 * (b - a) * area))
    return F.when(area > 0, 2 * area / (a + root)).otherwise(F.lit(0.0))


def in_order(mixed: DataFrame) -> DataFrame:
    """One row for each copy, range-sorted by its moment (column ``position``)."""
    return mixed.withColumn("position", F.explode("positions")).drop("positions").orderBy("position", "draw")
