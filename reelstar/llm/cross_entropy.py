"""Scoring documents by cross-entropy difference.

Two bigram models of the same form, one of target documents and one of the
whole corpus, share one vocabulary: every word of either. A document's score is
its loss per word under the target model less its loss under the corpus model:
the lower, the more it reads like the target and unlike the rest.

Both models are counts of words and word pairs, which grow with the corpus and
so stay spread over the cluster. Documents are scored in blocks. A block asks
once for the counts of each distinct word and pair it holds, so even the most
frequent pair is asked for once a block, not once an occurrence.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstar.llm.near_duplicates import mix
from reelstar.llm.text import slices, with_columns
from reelstar.session import scratch_folder

BLOCK_CHARS = 20_000_000
#: Words of the corpus for each range of keys, so that a range stays the same
#: size, and in one task, however many words there are.
WORDS_PER_RANGE = 500_000
ADDED = {"n_words": "long", "target_loss": "double", "background_loss": "double", "score": "double"}
_PRIME = np.uint64(0x9E3779B97F4A7C15)
_ONE = np.uint64(1)


def _pack(numbers: np.ndarray) -> bytes:
    """Compressed bytes of an array; most counts are small, so this is a fraction of it."""
    return numbers.nbytes.to_bytes(8, "little") + pa.Codec("zstd").compress(numbers.tobytes(), asbytes=True)


def _unpack(data: list[bytes], kind: type) -> np.ndarray:
    """The arrays packed in ``data``, one after another."""
    unpack = pa.Codec("zstd").decompress
    return np.frombuffer(b"".join(unpack(x[8:], int.from_bytes(x[:8], "little"), asbytes=True) for x in data), kind)


class Numbers(dict):
    """Word -> its number in order of first appearance."""

    def __missing__(self, word: bytes) -> int:
        self[word] = value = len(self)
        return value

    def of(self, text: str | None) -> np.ndarray:
        words = text.lower().encode().split() if text else []
        return np.fromiter(map(self.__getitem__, words), np.int32, len(words))

    def hashes(self) -> np.ndarray:
        return np.fromiter(map(xxhash.xxh3_64_intdigest, self), np.uint64, len(self))


def _ends(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """First and second word of every pair of neighbours."""
    none = np.empty(0, np.int32)
    return np.concatenate([none, *(t[:-1] for t in texts)]), np.concatenate([none, *(t[1:] for t in texts)])


def _pair_keys(hashes: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(hashes[first] * _PRIME + hashes[second]) & ~_ONE


def _word_keys(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of words as the first and as the second of a pair. Only the latter
    are odd, so they count the vocabulary."""
    return mix(hashes + _ONE) & ~_ONE, mix(hashes + _PRIME) | _ONE


def _number_words(names: list[str]):
    """Texts as word numbers, in blocks; each block's last row holds the hashes
    of its words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, rows, texts, chars, blocks = Numbers(), [], [], 0, 0

        def block() -> pa.RecordBatch:
            table = pa.Table.from_batches(rows).combine_chunks()
            at = (TaskContext.get().partitionId() << 24) + blocks
            columns = [
                *(c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in table.columns),
                pa.array([at] * len(texts), pa.int64()), pa.array(texts, pa.binary()),
                pa.array([*[None] * (len(texts) - 1), numbers.hashes().tobytes()], pa.binary()),
            ]
            return pa.RecordBatch.from_arrays(columns, names=[*names, "_block", "_words", "_hashes"])

        for batch in batches:
            for part in slices(batch, "_text"):
                for value in part.column("_text").to_pylist():
                    texts.append(numbers.of(value).tobytes())
                    chars += len(value or "")
                rows.append(part.select(names))
                if chars >= BLOCK_CHARS:
                    yield block()
                    numbers, rows, texts, chars, blocks = Numbers(), [], [], 0, blocks + 1
        if texts:
            yield block()

    return run


def _store(documents: DataFrame, names: list[str], models: dict[str, Column], text: str) -> DataFrame:
    """Blocks of ``documents`` as word numbers, with the models each row counts for."""
    spark = documents.sparkSession
    marks = [condition.alias(f"_{model}") for model, condition in models.items()]
    read = documents.select(*names, *marks, F.col(text).alias("_text"))
    schema = with_columns(read.drop("_text").schema, {"_block": "long", "_words": "binary", "_hashes": "binary"})
    # Stored in buckets by block, so that a block's documents are together
    # whenever they are read, and only keys and counts are shuffled.
    table, path = f"numbered_{uuid.uuid4().hex}", scratch_folder(spark, "entropy")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = read.mapInArrow(_number_words(read.drop("_text").columns), schema)
    numbered.write.bucketBy(parts, "_block").option("path", path).option("compression", "zstd").saveAsTable(table)
    return spark.table(table)


def _open(documents: pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
    """A block's texts as word numbers, and the hashes of its words."""
    hashes = next(x for x in documents.column("_hashes").to_pylist() if x is not None)
    return [np.frombuffer(x, np.int32) for x in documents.column("_words").to_pylist()], np.frombuffer(hashes, np.uint64)


def _count_block(ranges: int):
    """The keys of a block's words and pairs in order, cut into equal ranges,
    with how often each occurs in the rows that count for either model."""

    def run(documents: pa.Table) -> pa.Table:
        texts, hashes = _open(documents)
        first, second = _ends(texts)
        pairs, place = np.unique(_pair_keys(hashes, first, second), return_inverse=True)
        keys = np.concatenate([pairs, *_word_keys(hashes)])
        order = np.argsort(keys, kind="stable")
        keys, lengths = keys[order], [max(len(t) - 1, 0) for t in texts]
        starts = np.arange(ranges, dtype=np.uint64) * np.uint64(2**64 // ranges - (ranges == 1))
        cuts = np.append(np.searchsorted(keys, starts), len(keys))
        lists = {"keys": pa.array([keys[a:b].tobytes() for a, b in pairwise(cuts)], pa.binary())}
        for name in ("target", "background"):
            used = np.repeat(np.array(documents.column(f"_{name}").to_pylist(), bool), lengths)
            counted = [np.bincount(x[used], minlength=n) for x, n in ((place, len(pairs)), (first, len(hashes)), (second, len(hashes)))]
            counts = np.concatenate(counted)[order].astype(np.int32)
            lists[name] = pa.array([_pack(counts[a:b]) for a, b in pairwise(cuts)], pa.binary())
        block = documents.column("_block")[0].as_py()
        return pa.table({"block": pa.array([block] * ranges, pa.int64()), "bucket": pa.array(range(ranges), pa.int32()), **lists})

    return run


def _mark_block(ranges: int, key: str):
    """As ``_count_block``, for a block whose target rows are listed by ``key``."""
    count = _count_block(ranges)

    def run(documents: pa.Table, target: pa.Table) -> pa.Table:
        marked = pc.is_in(documents.column(key), target.column(key).combine_chunks())
        return count(documents.append_column("_target", marked))

    return run


def _count(stored: DataFrame, ranges: int, target: DataFrame | None = None) -> DataFrame:
    """Lists of each block's keys and counts. ``target`` lists the target rows by
    a column of theirs, if they aren't marked."""
    schema = "block long, bucket int, keys binary, target binary, background binary"
    columns = ["_block", "_words", "_hashes", "_background"]
    if target is None:
        return stored.select(*columns, "_target").groupBy("_block").applyInArrow(_count_block(ranges), schema)
    (key,) = target.columns
    # Named anew, since Spark can't tell a table's columns from its own in a join with itself.
    marked = stored.select("_block", key).join(target.distinct(), key).select("_block", key).toDF("_block", key)
    return stored.select(*columns, key).groupBy("_block").cogroup(marked.groupBy("_block")).applyInArrow(_mark_block(ranges, key), schema)


def _ranges(stored: DataFrame) -> int:
    words = stored.agg(F.sum(F.octet_length("_words"))).first()[0] or 0
    return 1 + words // 4 // WORDS_PER_RANGE


def _add_up(lists: pa.Table) -> pa.Table:
    """Counts of a range of keys over all blocks, for each block in the order of
    its keys, with the range's share of the vocabulary and of either model's pairs."""
    keys = [np.frombuffer(x, np.uint64) for x in lists.column("keys").to_pylist()]
    known, place = np.unique(np.concatenate(keys), return_inverse=True)
    ends = np.cumsum([0, *map(len, keys)])
    asked = [i for i, block in enumerate(lists.column("block").to_pylist()) if block is not None]
    totals, found = [], {}
    for name in ("target", "background"):
        counts = _unpack(lists.column(name).to_pylist(), np.int32)
        totals.append(np.bincount(place, counts, len(known)).astype(np.int64))
        found[name] = pa.array([_pack(totals[-1][place[ends[i] : ends[i + 1]]]) for i in asked], pa.binary())
    seconds = np.array(totals)[:, (known & _ONE) == 1]
    sizes = [int(seconds.any(0).sum()), *map(int, seconds.sum(1))]
    kept = lists.take(pa.array(asked, pa.int64()))
    return pa.table({"_block": kept.column("block"), "bucket": kept.column("bucket"), **found, "sizes": pa.array([sizes] * len(asked), pa.list_(pa.int64()))})


def _losses(pair: np.ndarray, first: np.ndarray, second: np.ndarray, total: int, words: int, weight: float = 200.0) -> np.ndarray:
    """-log P(second | first): pair counts, drawn towards the single counts by
    ``weight`` occurrences. Words that never follow another share one place."""
    single = (second + 1) / (total + words + 1)
    return -np.log((pair + weight * single) / (first + weight))


def _score_block(names: list[str]):
    def run(documents: pa.Table, counts: pa.Table) -> pa.Table:
        texts, hashes = _open(documents)
        first, second = _ends(texts)
        pairs, place = np.unique(_pair_keys(hashes, first, second), return_inverse=True)
        order = np.argsort(np.concatenate([pairs, *_word_keys(hashes)]), kind="stable")
        counts = counts.sort_by("bucket")
        words, *totals = np.sum(counts.column("sizes").to_pylist(), 0)
        ends = np.cumsum([0, *(max(len(t) - 1, 0) for t in texts)])
        means = []
        for name, total in zip(("target", "background"), totals, strict=True):
            n = np.empty(len(order), np.int64)
            n[order] = _unpack(counts.column(name).to_pylist(), np.int64)
            pair, one, two = np.split(n, [len(pairs), len(pairs) + len(hashes)])
            loss = _losses(pair[place], one[first], two[second], total, words)
            means.append([float(loss[a:b].mean()) if b > a else None for a, b in zip(ends, ends[1:])])
        score = [None if a is None else a - b for a, b in zip(*means, strict=True)]
        result = documents.select(names)
        for name, values in zip(ADDED, ([len(t) for t in texts], *means, score), strict=True):
            result = result.append_column(name, pa.array(values, pa.int64() if name == "n_words" else pa.float64()))
        return result

    return run


@dataclass
class Models:
    """Both models, as lists of keys and counts in ``ranges`` ranges of keys."""

    lists: DataFrame
    ranges: int


def _score(stored: DataFrame, lists: DataFrame, names: list[str]) -> DataFrame:
    found = lists.groupBy("bucket").applyInArrow(
        _add_up, "_block long, bucket int, target binary, background binary, sizes array<long>"
    )
    return stored.groupBy("_block").cogroup(found.groupBy("_block")).applyInArrow(
        _score_block(names), with_columns(stored.select(names).schema, ADDED)
    )


def _kept(documents: DataFrame, text: str) -> list[str]:
    return [c for c in documents.columns if c not in (text, *ADDED)]


def train(documents: DataFrame, target: DataFrame, text: str = "text") -> Models:
    """Both models, from all words and pairs of ``documents`` and ``target``.
    Where either is empty its model is uniform."""
    both = documents.select(text, F.lit(False).alias("_t")).union(target.select(text, F.lit(True)))
    stored = _store(both, [], {"target": F.col("_t"), "background": ~F.col("_t")}, text)
    ranges = _ranges(stored)
    return Models(_count(stored, ranges).withColumn("block", F.lit(None).cast("long")), ranges)


def score(documents: DataFrame, models: Models, text: str = "text") -> DataFrame:
    """``documents`` without the text, with ``n_words``, the mean losses
    ``target_loss`` and ``background_loss``, and their difference ``score``.

    Losses are null for texts of fewer than two words, null texts included.
    Rows are kept one for one; input columns named like an added one are replaced.
    """
    names = _kept(documents, text)
    stored = _store(documents, names, {"target": F.lit(False), "background": F.lit(False)}, text)
    return _score(stored, _count(stored, models.ranges).union(models.lists), names)


def score_corpus(documents: DataFrame, target: Column | DataFrame, text: str = "text") -> DataFrame:
    """``score`` of the very documents that the models are trained on; reads and
    sends everything once.

    ``target`` tells which of them are the target: a condition, or a table with
    one column of theirs that lists them. The table is joined to the documents'
    ids alone, never to their texts.
    """
    names = _kept(documents, text)
    if isinstance(target, Column):
        marks, listed = {"target": F.coalesce(target, F.lit(False))}, None
    else:
        marks, listed = {}, target
    stored = _store(documents, names, {**marks, "background": F.lit(True)}, text)
    return _score(stored, _count(stored, _ranges(stored), listed), names)
