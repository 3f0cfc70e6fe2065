"""Whiten embeddings: principal components of equal variance, from exact sums.

The components are whole numbers (see :func:`reelstar.llm.vectors.fixed_point`),
so their covariance can be computed without any rounding. Each dimension is
shifted to start at 0 and cut into bit planes; a plane of 64 rows is one machine
word. How often two planes are both set is the number of bits set in their AND,
and these counts, weighted by the planes' powers of two, are the cross-products
of the dimensions. They are centred as whole numbers, and only the finished
covariance becomes floating-point, for its eigenvectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstar.llm.text import with_columns
from reelstar.llm.vectors import matrix

ROWS_AT_ONCE = 8_192


@dataclass
class Whitening:
    """What whitening needs of the vectors it was fitted to.

    ``rows``: how many there are; ``sums``: exact sum of each dimension;
    ``components``: a unit eigenvector of the covariance in each row, by falling
    eigenvalue; ``variances``: all eigenvalues.
    """

    rows: int
    sums: list[int]
    covariance: np.ndarray
    components: np.ndarray
    variances: np.ndarray

    def scales(self) -> np.ndarray:
        """Deviation along each component; nan where the vectors don't vary, up
        to rounding, so that nothing is divided by it."""
        least = np.finfo(float).eps * len(self.sums) * self.variances.max(initial=0)
        return np.sqrt(np.where(self.variances > least, self.variances, np.nan))

    def explained(self) -> np.ndarray:
        """Each component's share of the total variance; nan if there is none."""
        total = np.trace(self.covariance)
        return self.variances / total if total > 0 else np.full(len(self.variances), np.nan)

    def identity_error(self, components: int) -> float:
        """Largest entry, in size, of the whitened vectors' covariance less the
        identity, over the leading ``components`` that vary; nan without any."""
        scaled = self.components[:components] / self.scales()[:components, None]
        scaled = scaled[~np.isnan(scaled).any(1)]
        error = np.abs(scaled @ self.covariance @ scaled.T - np.eye(len(scaled)))
        return float(error.max()) if error.size else float("nan")


def _count_shared_bits(lows: np.ndarray, bits: np.ndarray):
    """How many rows hold both bits of a pair, summed by the dimensions and the
    weight of the pair. A last dimension of ones counts the single bits too."""
    dimension, shift = np.repeat(np.arange(len(bits)), bits), np.concatenate([np.arange(b) for b in bits])
    size, weights = len(bits), 2 * int(bits.max()) - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size, weights), np.int64)
        for batch in batches:
            values = matrix(batch.column(0), np.int64)
            for start in range(0, len(values), ROWS_AT_ONCE):
                rows = values[start : start + ROWS_AT_ONCE]
                rows = np.column_stack([rows, np.ones(len(rows), np.int64)])
                shifted = (rows - lows).view(np.uint64)  # right even where the difference passes 2^63
                planes = (shifted[:, dimension] >> shift.astype(np.uint64) & np.uint64(1)).astype(bool)
                planes = np.pad(planes, ((0, -len(rows) % 64), (0, 0)))
                words = np.ascontiguousarray(np.packbits(planes, axis=0).T).view(np.uint64)
                for p in range(len(words)):
                    shared = np.bitwise_count(words[p] & words[p:]).sum(1, np.int64)
                    # Two bits of one dimension meet in both orders.
                    shared[1:][dimension[p + 1 :] == dimension[p]] *= 2
                    total[dimension[p], dimension[p:], shift[p] + shift[p:]] += shared
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.ravel()[cells])], names=["cell", "rows"])

    return run


def fit(vectors: DataFrame, vector: str) -> Whitening | None:
    """Fit to the distinct vectors in column ``vector`` (whole numbers).

    Null vectors take no part; without any other there is no fit (None). All
    vectors must have one length. A vector that occurs many times is reduced to
    one before it is shuffled. What reaches the driver are sums for each pair of
    dimensions, however many vectors there are.
    """
    given = vectors.select(F.col(vector).alias("x")).where("x IS NOT NULL")
    ranges = given.select(F.posexplode("x")).groupBy("pos").agg(F.min("col"), F.max("col"), F.count("col")).orderBy("pos").collect()
    if not ranges:
        return None
    if len({r[3] for r in ranges}) > 1:
        raise ValueError("the vectors have different lengths")
    lows = [int(r[1]) for r in ranges]
    bits = np.array([max(1, (int(r[2]) - int(r[1])).bit_length()) for r in ranges] + [1])
    size, weights = len(bits), 2 * int(bits.max()) - 1
    counted = given.distinct().mapInArrow(_count_shared_bits(np.array([*lows, 0], np.int64), bits), "cell long, rows long")
    products = [[0] * size for _ in range(size)]
    for cell, rows in counted.groupBy("cell").agg(F.sum("rows")).collect():
        i, j, weight = cell // (size * weights), cell // weights % size, cell % weights
        products[i][j] += rows << weight  # Python's numbers never overflow
    n, totals = products[-1][-1], [row[-1] for row in products[:-1]]
    covariance = np.array(
        [[(n * products[min(i, j)][max(i, j)] - totals[i] * totals[j]) / n**2 for j in range(size - 1)] for i in range(size - 1)]
    )
    variances, components = np.linalg.eigh(covariance)
    return Whitening(n, [t + n * low for t, low in zip(totals, lows, strict=True)], covariance, components.T[::-1].copy(), variances[::-1].copy())


def transform(vectors: DataFrame, fitted: Whitening, vector: str, components: int = 4) -> DataFrame:
    """``vectors`` with ``whitened``, their place along the leading components in
    units of its deviation, and ``deviation``.

    The deviation is the exact sum over the dimensions of (n x - S)^2, with the
    fit's number of vectors n and sums S; null if it doesn't fit into 64 bits.
    A component along which the vectors don't vary gives null. Rows with a null
    vector get nulls. Input columns with the new names are replaced.
    """
    names = [c for c in vectors.columns if c not in ("whitened", "deviation")]
    n, scaled = fitted.rows, (fitted.components / fitted.scales()[:, None])[:components]
    means = np.array([s / n for s in fitted.sums])
    wrapped = np.array([(s + 2**63) % 2**64 - 2**63 for s in fitted.sums], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(vector)
            held = np.flatnonzero(column.is_valid().to_numpy(zero_copy_only=False))
            x = matrix(column.take(pa.array(held)), np.int64) if len(held) else np.empty((0, len(means)), np.int64)
            away = x - means
            # 64-bit sums wrap around, and so are right whenever the result fits.
            exact = ((x * np.int64(n) - wrapped) ** 2).sum(1)
            fits = ((away * n) ** 2).sum(1) < 2.0**63 * (1 - 1e-9)
            places = away @ scaled.T
            at = np.full(batch.num_rows, -1)
            at[held] = np.arange(len(held))
            take = pa.array(at, mask=at < 0)
            flat = pa.array(places.ravel(), mask=np.isnan(places.ravel()))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(held) + 1) * places.shape[1], pa.int32()), flat)
            yield pa.RecordBatch.from_arrays(
                [*batch.select(names).columns, lists.take(take), pa.array(exact, mask=~fits).take(take)], names=[*names, "whitened", "deviation"]
            )

    kept = vectors.select(*names)
    return kept.mapInArrow(run, with_columns(kept.schema, {"whitened": "array<double>", "deviation": "long"}))
