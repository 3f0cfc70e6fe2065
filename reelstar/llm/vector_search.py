"""Nearest neighbours by largest inner product, through a permutation index.

Every vector is represented by the order of the pivots nearest to it. Vectors
that are close see the pivots in nearly the same order. Each block of vectors
keeps an inverted file for each pivot with the vectors that rank it; a query
reads the files of its own pivots, which add up to the footrule distance
between its order and theirs, and the best of them are ranked again by the
exact inner product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 8_192
QUERIES_PER_BLOCK = 2_048


def usable(vectors: DataFrame, id: str, vector: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of the rows that take part: no null id or
    component, all finite, not all zero. An id that occurs twice counts once,
    with the smaller vector."""
    v = F.col(vector).cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        vectors.select(F.col(id).cast("long").alias("id"), v.alias("vector"))
        .where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
        .groupBy("id").agg(F.min("vector").alias("vector"))
    )


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = np.concatenate([c.values.to_numpy()[c.offsets[0].as_py() : c.offsets[-1].as_py()] for c in column.chunks])
    return flat.reshape(len(column), -1)


def orders(vectors: np.ndarray, pivots: np.ndarray, length: int) -> np.ndarray:
    """The ``length`` pivots nearest to each vector, nearest first."""
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :length]


def _search(pivots: np.ndarray, length: int, share: float, least: int, k: int):
    def run(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
        if queries.num_rows and rows.num_rows:
            rows = rows.sort_by("id")  # equals are then kept in order of their id
            ids, vectors = rows.column("id").to_numpy(), _matrix(rows.column("vector"))
            seen = orders(vectors, pivots, length)
            files = [np.nonzero(seen == p) for p in range(len(pivots))]  # rows and places
            asked = _matrix(queries.column("vector"))
            count = max(least, int(share * len(ids)))
            for id, query, near in zip(queries.column("id").to_pylist(), asked, orders(asked, pivots, length), strict=True):
                # A pivot missing from an order stands at its end; what a vector
                # saves against missing them all is its footrule distance, reversed.
                saved = np.zeros(len(ids), np.int32)
                for place, pivot in enumerate(near):
                    at, places = files[pivot]
                    saved[at] += length - place - np.abs(places - place)
                saved[np.searchsorted(ids, id, "left") : np.searchsorted(ids, id, "right")] = -1
                best = np.argsort((length * length - saved).astype(np.uint16), kind="stable")[: count + 1]
                best = np.sort(best[saved[best] >= 0])
                scores = (vectors[best] * query).sum(1)
                top = np.argsort(-scores, kind="stable")[:k]
                found["query_id"].append(np.full(len(top), id))
                found["vec_id"].append(ids[best[top]])
                found["score"].append(scores[top])
        join = lambda name, kind: pa.array(np.concatenate([np.empty(0, kind), *found[name]]).astype(kind))
        return pa.table({"query_id": join("query_id", np.int64), "vec_id": join("vec_id", np.int64), "score": join("score", np.float64)})

    return run


def nearest(
    vectors: DataFrame, is_query, k: int = 20, id: str = "vec_id", vector: str = "embedding",
    pivots: int = 256, length: int = 48, share: float = 0.4, least: int = 1_000,
) -> DataFrame:
    """The ``k`` nearest found of each query: query_id, rank (from 1), vec_id, score.

    ``is_query`` is a condition on ``id``. Candidates are all rows but the
    query's own; ties go to the smaller id. ``pivots`` vectors, a fixed sample,
    order all others; each query ranks again the ``share`` of each block
    closest by footrule distance, ``least`` at least, so small tables are
    searched exactly. All vectors must have one length. Without usable vectors
    the result is empty.

    Queries and vectors meet in blocks of bounded size, at random, so vectors
    that are alike or equal do not gather in one task.
    """
    rows = usable(vectors, id, vector)
    chosen = rows.orderBy(F.xxhash64("id"), "id").limit(pivots).collect()
    sample = np.array([r["vector"] for r in chosen]) if chosen else np.empty((0, 1))
    sample = sample / np.maximum(np.linalg.norm(sample, axis=1, keepdims=True), 1e-300)
    queries = rows.where(is_query(F.col("id")))
    row_blocks = -(-vectors.count() // ROWS_PER_BLOCK) or 1
    query_blocks = -(-vectors.where(is_query(F.col(id))).count() // QUERIES_PER_BLOCK) or 1

    spread = lambda df, own, blocks, other, others: df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(blocks))).withColumn(
        other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long")))
    )
    left = spread(queries, "query_block", query_blocks, "row_block", row_blocks).groupBy("query_block", "row_block")
    right = spread(rows, "row_block", row_blocks, "query_block", query_blocks).groupBy("query_block", "row_block")
    length = min(length, len(sample))
    found = left.cogroup(right).applyInArrow(_search(sample, length, share, least, k), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
