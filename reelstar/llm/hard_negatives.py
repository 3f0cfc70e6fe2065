"""Mine hard negatives: rows of another label that score just below a positive.

Every anchor is scored against every row, but few scores can matter. Anchors and
rows meet in blocks of bounded size, and each pair of blocks passes on only its
best positives and, once the positives of the whole table are known, the best
negatives within reach of each. Every such pair becomes one key: anchor, falling
score, positive before negative, and id. Sorting the keys on the way through a
shuffle brings each anchor's pairs together in the order in which they count, so
one pass over the keys finds the negatives: a positive opens a window of scores,
and the next rows of another label within it are its negatives. No task ever
holds an anchor's pairs, only its open windows.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstar.llm.vectors import matrix
from reelstar.session import scratch_folder
from reelstar.sources import write_snapshot

ROWS_PER_BLOCK = 8_192
ANCHORS_PER_BLOCK = 2_048
#: Anchor, falling score, whether the labels differ, id: as bytes that sort like the numbers.
KEY = struct.Struct(">QQ?Q")
_SIGN = 1 << 63


def pack_key(anchor: int, score: int, differs: bool, id: int) -> bytes:
    return KEY.pack(anchor + _SIGN, _SIGN - 1 - score, differs, id + _SIGN)


def unpack_key(key: bytes) -> tuple[int, int, bool, int]:
    anchor, score, differs, id = KEY.unpack(key)
    return anchor - _SIGN, _SIGN - 1 - score, differs, id - _SIGN


def inner_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-numbered vectors; in floating point, which
    is faster, where every sum stays a whole number below 2^53."""
    largest = max(1.0, np.abs(anchors.astype(float)).max(initial=0)) * max(1.0, np.abs(rows.astype(float)).max(initial=0)) * rows.shape[1]
    if largest >= 2.0**62:
        raise ValueError("the vectors' components are too large for 64-bit scores")
    if largest < 2.0**53:
        return (anchors.astype(float) @ rows.T.astype(float)).astype(np.int64)
    return anchors @ rows.T


def _blocks(anchors: pa.Table, rows: pa.Table) -> Iterator[tuple[dict, np.ndarray, np.ndarray, np.ndarray]]:
    """For each anchor: the anchor, and ids, scores and sameness of label of the
    block's other rows, best score first, then by id."""
    if not (anchors.num_rows and rows.num_rows):
        return
    rows = rows.sort_by("id")
    ids, labels = rows.column("id").to_numpy(), rows.column("label").to_numpy()
    vectors = lambda table: matrix(table.column("x").combine_chunks(), np.int64)
    for anchor, scores in zip(anchors.drop_columns("x").to_pylist(), inner_products(vectors(anchors), vectors(rows)), strict=True):
        order = np.argsort(-scores, kind="stable")
        order = order[ids[order] != anchor["id"]]
        yield anchor, ids[order], scores[order], labels[order] == anchor["label"]


def _best_positives(count: int):
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = [np.empty((0, 3), np.int64)]
        for anchor, ids, scores, same in _blocks(anchors, rows):
            best = np.flatnonzero(same)[:count]
            found.append(np.column_stack([np.full(len(best), anchor["id"]), ids[best], scores[best]]))
        found = np.concatenate(found)
        return pa.table([pa.array(c) for c in found.T], names=["anchor_id", "id", "score"])

    return run


def _best_negatives(count: int, low: int, high: int):
    """Keys of the best ``count`` rows in each positive's window."""

    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        keys: list[bytes] = []
        for anchor, ids, scores, same in _blocks(anchors, rows):
            others = np.flatnonzero(~same)
            falling = -scores[others]
            chosen: set[int] = set()
            for positive in anchor["positive_scores"]:
                # The window's ends, rounded inwards, as falling scores.
                first, last = -(high * positive // 100), (-low * positive) // 100
                a, b = np.searchsorted(falling, first, "left"), np.searchsorted(falling, last, "right")
                chosen.update(others[a : min(b, a + count)].tolist())
            keys += [pack_key(anchor["id"], int(scores[i]), True, int(ids[i])) for i in chosen]
        return pa.table({"key": pa.array(keys, pa.binary())})

    return run


def _open_windows(positives: int, negatives: int, low: int, high: int):
    """Negatives of each positive, from keys in their order."""

    def run(keys: Iterator[tuple[bytes, None]]) -> Iterator[tuple[int, int, int, int, int, int]]:
        current, windows = None, []
        for key, _ in keys:
            anchor, score, differs, id = unpack_key(key)
            if anchor != current:
                current, windows = anchor, []
            if not differs:
                if len(windows) < positives:
                    windows.append([id, score, 0])
                continue
            for window in windows:
                positive, best, taken = window
                if taken < negatives and low * best <= 100 * score <= high * best:
                    window[2] += 1
                    yield anchor, positive, taken + 1, id, best, score

    return run


def mine(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
) -> DataFrame:
    """The hardest ``negatives`` of each anchor's best ``positives``.

    ``rows`` has ``id``, ``label`` and ``x``, a vector of whole numbers; other
    columns are ignored. ``is_anchor`` is a condition on them. A row's score is
    its inner product with the anchor; higher ones come first, then smaller ids.
    Positives are other rows of the anchor's label. A negative has another label
    and scores from ``low`` to ``high`` percent of its positive. The result has
    anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score.

    Rows with a null take no part. Of rows that share an id one counts, that of
    the smallest label and vector. An anchor without positives, or a positive
    without negatives, has no row. All vectors must have one length.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark, "negatives")
    one = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("x").isNotNull())
    one = one.withColumn("_anchor", F.coalesce(is_anchor, F.lit(False))).groupBy(F.col("id").cast("long").alias("id"))
    one = one.agg(F.min(F.struct(F.col("label").cast("long").alias("label"), "x", "_anchor")).alias("row")).select("id", "row.*")
    row_blocks = -(-write_snapshot(one, f"{path}/rows") // ROWS_PER_BLOCK) or 1
    stored = spark.read.parquet(f"{path}/rows")
    anchors = spark.read.parquet(f"{path}/rows").where("_anchor").drop("_anchor")
    anchor_blocks = -(-anchors.count() // ANCHORS_PER_BLOCK) or 1

    def meet(left: DataFrame):
        """Each block of anchors beside each block of rows."""

        def spread(df: DataFrame, own: str, blocks: int, other: str, others: int):
            numbers = F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))
            own_block = F.pmod(F.xxhash64("id"), F.lit(blocks))
            return df.withColumn(own, own_block).withColumn(other, F.explode(numbers)).groupBy("_a", "_r")

        others = stored.drop("_anchor")
        return spread(left, "_a", anchor_blocks, "_r", row_blocks).cogroup(spread(others, "_r", row_blocks, "_a", anchor_blocks))

    near = meet(anchors).applyInArrow(_best_positives(positives), "anchor_id long, id long, score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    near.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= positives).drop("_place").write.parquet(f"{path}/positives")
    best = spark.read.parquet(f"{path}/positives")

    scores = best.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("score").alias("positive_scores"))
    far = meet(anchors.join(scores, "id")).applyInArrow(_best_negatives(negatives, low, high), "key binary")
    keys = best.rdd.map(lambda r: (pack_key(r["anchor_id"], r["score"], False, r["id"]), None)).union(far.rdd.map(lambda r: (bytes(r["key"]), None)))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = keys.repartitionAndSortWithinPartitions(parts, lambda key: zlib.crc32(key[:8]))
    return spark.createDataFrame(
        ordered.mapPartitions(_open_windows(positives, negatives, low, high)),
        "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long",
    )
