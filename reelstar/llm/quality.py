"""Quality rules whose thresholds adapt to each language and source.

A fixed cutoff that suits prose in one language throws away clean tables in
another source. Here every document is measured once, a mergeable quantile
sketch of each measure is kept for each language and source, and a document
fails if it lies far outside what is usual where it comes from. Pairs with few
documents fall back to the merged sketches of their language, then of all.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstar.llm.text import slices, with_columns
from reelstar.session import scratch_folder

WINDOW = 8
SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_stutters")

#: Measure -> (expression, least width of the usual range). A document fails
#: beyond the upper quartile by ``reach`` times the distance between quartiles,
#: which counts as this width at least.
MEASURES = {
    "symbol_share": ("n_symbols / word_chars", 0.01),
    "upper_share": ("n_upper / word_chars", 0.03),
    "dup_line_share": ("n_dup_lines / n_lines", 0.1),
    "repeat_share": ("n_repeat_words / n_words", 0.05),
    "stutter_share": ("n_stutters / n_words", 0.05),
    "word_length": ("word_chars / n_words", 1.0),
}


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a window of ``window`` words found twice or more.

    Ranks of runs of 1, 2, 4 and 8 words: a run's rank comes from the ranks of
    its two halves, so equal ranks mean equal runs, with no hashing.
    """
    n = len(words) - window + 1
    if n < 2:
        return 0
    seen: dict[bytes, int] = {}
    ranks = np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, len(words))
    if len(seen) == len(words):
        return 0
    half = 1
    while half < window:
        pairs = ranks[:-half] * (ranks.max() + 1) + ranks[half:]
        _, ranks, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        half *= 2
    edges = np.zeros(len(words) + 1, np.int64)
    found = np.flatnonzero(counts[ranks] > 1)
    np.add.at(edges, found, 1)
    np.add.at(edges, found + window, -1)
    return int(np.count_nonzero(np.cumsum(edges)[:-1]))


def measure(text: bytes | None) -> tuple[int, ...]:
    """The values named in ``COUNTS`` for one text; all 0 for null."""
    if not text:
        return (0,) * len(COUNTS)
    words = text.split()
    seen: set[bytes] = set()
    lines = copies = 0
    for line in text.split(b"\n"):
        if line.split(None, 1):
            lines += 1
            copies += line in seen
            seen.add(line)
    codes = np.frombuffer(text, np.uint8)
    blank = np.count_nonzero((codes == 32) | ((codes >= 9) & (codes <= 13)))
    inner = np.count_nonzero((codes & 0xC0) == 0x80)  # second and later bytes of a character
    return (
        len(words), len(codes) - blank - inner, sum(text.count(bytes([s])) for s in SYMBOLS), copies,
        repeated_words(words), lines, int(np.count_nonzero((codes >= 65) & (codes <= 90))),
        sum(map(eq, words, words[1:])),
    )


def measure_documents(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with the columns of ``COUNTS`` in place of the text."""
    kept = documents.select(*(c for c in documents.columns if c != text and c not in COUNTS), F.col(text).cast("binary").alias("_text"))
    schema = with_columns(kept.drop("_text").schema, dict.fromkeys(COUNTS, "long"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text"):
                rows = [measure(t) for t in part.column("_text").to_pylist()]
                arrays = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *arrays], names=schema.names)

    return kept.mapInArrow(run, schema)


def thresholds(measured: DataFrame, reach: float, min_rows: int) -> DataFrame:
    """Upper and lower bounds of each measure for each language and source."""
    values = [F.expr(f"double({sql})").alias(name) for name, (sql, _) in MEASURES.items()]
    wordy = measured.where("n_words > 0").select("lang", "source", *values)
    sketch = lambda merge: [
        (F.kll_merge_agg_double if merge else F.kll_sketch_agg_double)(name).alias(name) for name in MEASURES
    ]
    by_pair = wordy.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n"), *sketch(False))
    by_lang = by_pair.groupBy("lang").agg(F.sum("n").alias("n"), *sketch(True))
    overall = by_lang.agg(F.sum("n").alias("n"), *sketch(True))

    def bounds() -> Column:
        found = []
        for name, (_, least) in MEASURES.items():
            low, high = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.25, 0.75))
            width = reach * F.greatest(high - low, F.lit(least))
            found += [(low - width).alias(f"low_{name}"), (high + width).alias(f"high_{name}")]
        return F.when(F.col("n") >= min_rows, F.struct(*found))

    pair = by_pair.select("lang", "source", bounds().alias("_pair"))
    lang = by_lang.select(F.col("lang").alias("_lang"), bounds().alias("_by_lang"))
    # The sketches of all documents serve whatever their number.
    every = overall.withColumn("n", F.lit(min_rows)).select(F.lit(1).alias("_one"), bounds().alias("_all"))
    return (
        pair.join(lang, F.col("lang").eqNullSafe(F.col("_lang")), "left")
        .withColumn("_one", F.lit(1))
        .join(F.broadcast(every), "_one")
        .select("lang", "source", F.coalesce("_pair", "_by_lang", "_all").alias("bounds"))
    )


def judge_documents(documents: DataFrame, text: str = "text", reach: float = 4.0, min_rows: int = 200) -> DataFrame:
    """``documents`` without the text, with the columns of ``COUNTS`` and

    - ``base_failed``: fewer than 20 words, or over 30% of them repeated;
    - ``failed_on``: the measures of ``MEASURES`` outside the usual range of the
      document's language and source;
    - ``kept``: neither applies.

    ``documents`` has ``lang`` and ``source``; null is a value of its own. A
    null or wordless text fails the base rule. Rows are kept one for one.
    """
    path = scratch_folder(documents.sparkSession, "quality")
    measure_documents(documents, text).write.parquet(path)
    measured = documents.sparkSession.read.parquet(path)
    usual = thresholds(measured, reach, min_rows).select(
        F.col("lang").alias("_lang"), F.col("source").alias("_source"), "bounds"
    )
    joined = measured.join(
        usual, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left"
    )
    outside = [
        F.when(~F.expr(sql).between(F.col(f"bounds.low_{name}"), F.col(f"bounds.high_{name}")), F.lit(name))
        for name, (sql, _) in MEASURES.items()
    ]
    failed = F.expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words")
    return (
        joined.withColumn("base_failed", failed)
        .withColumn("failed_on", F.when(F.col("n_words") > 0, F.array_compact(F.array(*outside))).otherwise(F.array().cast("array<string>")))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_on") == 0))
        .drop("_lang", "_source", "bounds")
    )
