"""Pack documents into training sequences of a fixed length with little padding.

What fits together depends only on lengths, so the packing is planned on the
histogram of lengths, whose size never grows with the corpus:

1. all patterns of one to three lengths that fill a sequence exactly are
   listed;
2. non-negative least squares finds how often to repeat each pattern so that
   together they use up the histogram;
3. the repeats are rounded without using any length more often than it occurs,
   and what is left is packed best-fit, longest first. A fifth of the repeats is
   held back, so that what is left is a mix of all lengths, which packs well.

Every piece of a document is then numbered among those of its length, and its
number says which repeat of which pattern it belongs to.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelstar.llm.byte_bpe import Numbers, expand, splitter
from reelstar.llm.text import slices, with_columns
from reelstar.operators import number_large
from reelstar.session import scratch_folder

#: A place where a text can be cut without changing its tokens: before a space
#: that follows a visible character and leads a word.
SEAM = re.compile(r"(?<=\S) (?=[A-Za-z])")
PART_CHARS = 1_000_000


def parts(text: str, chars: int = PART_CHARS) -> list[str]:
    """Cut a text into parts of about ``chars`` characters whose tokens, one
    after another, are those of the text."""
    found, start = [], 0
    while len(text) - start > chars and (seam := SEAM.search(text, start + chars)):
        found.append(text[start : seam.start()])
        start = seam.start()
    return [*found, text[start:]]


class WordIds:
    """Token ids of texts, by words: each word is encoded once.

    Holds about ``limit`` words and then starts afresh, so memory stays bounded
    however many words it reads.
    """

    def __init__(self, vocabulary: str, limit: int = 1_000_000):
        # Spark keeps every core busy with a task; more threads would only compete.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True  # their spelling in a text is ordinary text
        self.split, self.limit = splitter(), limit
        self.forget()

    def forget(self) -> None:
        self.numbers = Numbers()
        self.ids, self.lengths = np.empty(0, "<u4"), np.empty(0, np.int64)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.numbers) > self.limit:
            self.forget()
        number = self.numbers.__getitem__
        found = []
        for text in texts:
            words = (self.split(part) for part in parts(text))
            found.append(np.concatenate([np.fromiter(map(number, x), np.int32, len(x)) for x in words]))
        added = list(islice(self.numbers, len(self.lengths), None))
        encoded = [x.ids for x in self.tokenizer.encode_batch_fast(added, add_special_tokens=False)]
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(encoded), "<u4")])
        self.lengths = np.concatenate([self.lengths, np.fromiter(map(len, encoded), np.int64, len(encoded))])
        starts = np.cumsum(self.lengths) - self.lengths
        return [expand(x, self.ids, starts, self.lengths) for x in found]


@lru_cache(maxsize=1)
def known_words(vocabulary: str) -> WordIds:
    """The words that this process has met; Spark gives it one task after another."""
    return WordIds(vocabulary)


def _cut(vocabulary: str, names: list[str], capacity: int, end: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, last = known_words(vocabulary), np.array([end], "<u4")
        for batch in batches:
            for rows in slices(batch, "_text"):
                row, piece, start, length, checksum, ids = [], [], [], [], [], []
                for i, tokens in enumerate(words.encode([x or "" for x in rows.column("_text").to_pylist()])):
                    tokens = np.concatenate([tokens, last])
                    cuts = [0, *range(len(tokens) % capacity or capacity, len(tokens) + 1, capacity)]
                    for k, (a, b) in enumerate(pairwise(cuts)):
                        row.append(i), piece.append(k), start.append(a), length.append(b - a)
                        ids.append(tokens[a:b])
                        checksum.append(zlib.crc32(tokens[a:b].tobytes()))
                ends = pa.array(np.cumsum([0, *length]), pa.int32())
                lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids).astype(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [*rows.select(names).take(pa.array(row, pa.int64())).columns, pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(checksum, pa.int64()), lists],
                    names=[*names, *PIECE],
                )

    return run


PIECE = {"piece": "int", "start": "long", "length": "long", "ids_crc32": "long", "ids": "array<int>"}


def cut_documents(documents: DataFrame, vocabulary: str, text: str = "text", capacity: int = 1024, end: int = 2) -> DataFrame:
    """Token ids of every document, ``end`` included, in pieces of at most ``capacity``.

    ``vocabulary`` is the content of a tokenizer's JSON file. The result has
    one row per piece: the document's other columns, ``piece`` (from 0),
    ``start`` (ids of the document before it), ``length``, ``ids_crc32`` (of
    the ids as little-endian 32-bit numbers) and ``ids``. Only a document
    longer than ``capacity`` is cut, and only its first piece may then be
    shorter. A null text counts as empty and gives one piece that holds
    ``end``. Input columns with the names of new ones are replaced; repeated
    rows are separate documents.
    """
    names = [c for c in documents.columns if c not in (text, *PIECE)]
    kept = documents.select(*names, F.col(text).alias("_text"))
    return kept.mapInArrow(_cut(vocabulary, names, capacity, end), with_columns(kept.drop("_text").schema, PIECE))


# Planning, on the histogram of lengths ---------------------------------------


def exact_patterns(histogram: np.ndarray) -> np.ndarray:
    """All ways to fill a sequence exactly with one to three of the lengths that
    occur; ``histogram[l]`` counts length l, and the last one is a full
    sequence. One row per pattern, longest first, 0 where it has fewer than three."""
    full = len(histogram) - 1
    occurs = histogram > 0
    a, b = np.meshgrid(np.arange(full + 1), np.arange(full + 1), indexing="ij")
    c = full - a - b
    fits = (a >= b) & (b >= c) & (c >= 0) & (a > 0)
    a, b, c = a[fits], b[fits], c[fits]
    usable = np.all([occurs[x] | (x == 0) for x in (a, b, c)], axis=0)
    return np.stack([a, b, c], axis=1)[usable]


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray, steps: int = 400) -> np.ndarray:
    """Non-negative least squares: repeats r for which the patterns' lengths come
    closest to the histogram. Each step scales every repeat by the ratio of what
    the histogram asks of its lengths to what the repeats give them, which
    lowers the error and never makes a repeat negative."""
    size = len(histogram)
    want = np.where(np.arange(size) > 0, histogram, 0).astype(float)
    used = patterns > 0
    asked = (want[patterns] * used).sum(1)
    repeats = np.ones(len(patterns))
    for _ in range(steps):
        given = sum(np.bincount(patterns[:, k], repeats * used[:, k], size) for k in range(patterns.shape[1]))
        repeats *= asked / np.maximum((given[patterns] * used).sum(1), 1e-300)
    return repeats


def round_repeats(patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray) -> tuple[list, np.ndarray]:
    """Whole repeats that never use a length more often than it occurs, as
    (lengths, repeats), and the histogram of what is left. The fractions that
    rounding takes from one pattern pass on to the next ones."""
    left, plan, owed = histogram.copy(), [], 0.0
    for lengths, wanted in zip(patterns.tolist(), repeats.tolist(), strict=True):
        owed += wanted
        lengths = [x for x in lengths if x]
        count = min(int(owed), *(int(left[x]) // lengths.count(x) for x in lengths))
        if count > 0:
            owed -= count
            plan.append((lengths, count))
            for x in lengths:
                left[x] -= count
        owed = min(owed, 1.0)
    return plan, left


def best_fit(histogram: np.ndarray) -> list[tuple[list[int], int]]:
    """Pack a histogram longest first, each length into the fullest sequences
    that have room for it. Sequences that hold the same lengths are handled as
    one group, so the work depends on the number of lengths, not of documents."""
    full = len(histogram) - 1
    open_: list[list[tuple[list[int], int]]] = [[] for _ in range(full + 1)]  # by room left
    open_[full] = [([], int(histogram.sum()))]
    for length in range(full, 0, -1):
        todo, room = int(histogram[length]), length
        while todo:
            while not open_[room]:
                room += 1
            lengths, count = open_[room].pop()
            fit = room // length
            whole = min(count, todo // fit)
            if whole:
                open_[room - fit * length].append((lengths + [length] * fit, whole))
            elif todo < fit:
                whole, fit = 1, todo
                open_[room - fit * length].append((lengths + [length] * fit, 1))
            todo -= whole * fit
            if count > whole:
                open_[room].append((lengths, count - whole))
    return [group for groups in open_ for group in groups if group[0]]


def plan_sequences(histogram: np.ndarray, share: float = 0.8) -> list[tuple[list[int], int]]:
    """Sequences that hold every length as often as it occurs: (lengths, repeats).
    ``share`` of the fitted repeats is used; the rest is left to best fit."""
    patterns = exact_patterns(histogram)
    plan, left = round_repeats(patterns, share * fit_repeats(patterns, histogram), histogram)
    return plan + best_fit(left)


def _places(histogram: np.ndarray, plan: list[tuple[list[int], int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where pieces go by their number in order of length: from each first
    number on, the sequence of that number and the offset of all in the run."""
    following = np.cumsum(histogram) - histogram  # next number to give out, by length
    runs, sequence = [], 0
    for lengths, count in plan:
        offset = 0
        for length in lengths:
            runs.append((following[length], sequence, offset))
            following[length] += count
            offset += length
        sequence += count
    firsts, sequences, offsets = np.array(sorted(runs), np.int64).reshape(-1, 3).T
    return firsts, sequences, offsets


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """``pieces`` with the ``sequence_id`` of each and its ``offset`` there.

    ``length`` holds each piece's length, from 1 to ``capacity``; all other
    columns pass through, such as the ids. In each sequence the pieces follow
    one another from offset 0 without gaps. Input columns named like the new
    ones are replaced. Without pieces the result is empty. Pieces of one length
    are numbered in parallel, so one length may hold any share of them.
    """
    spark = pieces.sparkSession
    path = scratch_folder(spark, "packing")
    pieces.drop("sequence_id", "offset").write.parquet(f"{path}/pieces")  # read twice
    stored = spark.read.parquet(f"{path}/pieces")
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in stored.groupBy("length").count().collect():  # a row per length
        if length is None or not 0 < length <= capacity:
            raise ValueError(f"a piece has length {length}; it must be from 1 to {capacity}")
        histogram[length] = count
    firsts, sequences, offsets = _places(histogram, plan_sequences(histogram))
    columns = stored.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = batch.column("_number").to_numpy() - 1
            run = np.searchsorted(firsts, number, "right") - 1
            added = [pa.array(sequences[run] + number - firsts[run]), pa.array(offsets[run])]
            rows = batch.select(columns)
            yield pa.RecordBatch.from_arrays([*rows.columns, *added], names=[*rows.schema.names, "sequence_id", "offset"])

    number_by = stored.withColumn("_row", F.monotonically_increasing_id())
    numbered = number_large(number_by, [F.col("length"), F.col("_row")], "_number", f"{path}/numbered")
    schema = with_columns(stored.schema, {"sequence_id": "long", "offset": "long"})
    return numbered.select(*columns, "_number").mapInArrow(place, schema)
