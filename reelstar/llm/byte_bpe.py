"""Byte-level BPE encoding and decoding of a corpus.

The same words fill every text, so each distinct word is encoded once for the
whole corpus rather than at each occurrence:

1. every task splits its documents into words, numbers the distinct words of a
   block of documents, and keeps each document as its words' numbers in order;
2. the blocks' word lists are shuffled by a hash of the word, so that all
   copies of a word meet in one task, which encodes it once;
3. the ids go back to the blocks that asked for them, and the numbers are
   replaced by ids in their order.

Decoding looks each id up in the table of the tokens' bytes.
"""

from __future__ import annotations

import base64
import re
import sys
import unicodedata
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from reelstar.llm.text import slices, with_columns
from reelstar.session import scratch_folder

#: How the vocabulary's texts are split into words before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same split in terms of the standard library's faster expressions. It
#: differs on numerals that are no decimal digits and on four control
#: characters; texts with any of those take the expression above.
PLAIN_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"
BLOCK_CHARS = 48_000_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes -> rank, from a file with a base64 token and a rank on each
    line. The vocabulary's size bounds it (tens of thousands of tokens)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


def splitter():
    """Function from a text to its words."""
    odd = {c for c in map(chr, range(128, sys.maxunicode + 1)) if unicodedata.category(c) in ("Nl", "No")}
    plain, full = re.compile(PLAIN_SPLIT).findall, regex.compile(SPLIT).findall

    def split(text: str) -> list[str]:
        differs = any(c in text for c in "\x1c\x1d\x1e\x1f") or not (text.isascii() or odd.isdisjoint(text))
        return full(text) if differs else plain(text)

    return split


def expand(keys: np.ndarray, values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Replace each key by its run of values: those of key k are
    ``values[starts[k] : starts[k] + lengths[k]]``."""
    runs = lengths[keys]
    ends = np.cumsum(runs)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.arange(total) + np.repeat(starts[keys] - ends + runs, runs)]


class Numbers(dict):
    """Word -> its number, in order of first appearance."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


def _number_words(buckets: int, names: list[str], block_chars: int):
    """Documents as numbers of words; a block's last row holds its words, dealt
    into buckets by their hash, and the bucket of each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, pack, blocks = splitter(), pa.Codec("zstd").compress, 0
        rows, places, numbers, chars = [], [], Numbers(), 0

        def block() -> pa.RecordBatch:
            lists: list[list[bytes]] = [[] for _ in range(buckets)]
            dealt = np.empty(len(numbers), np.uint16)
            for i, word in enumerate(map(str.encode, numbers)):
                dealt[i] = b = zlib.crc32(word) % buckets
                lists[b].append(word)
            table = pa.Table.from_batches(rows).combine_chunks()
            last = [None] * (table.num_rows - 1)
            at = (TaskContext.get().partitionId() << 24) + blocks
            columns = [
                *(c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in table.columns),
                pa.array([at] * table.num_rows, pa.int64()), pa.array(places, pa.binary()),
                pa.array([*last, pack(dealt.tobytes(), asbytes=True)], pa.binary()),
                pa.array([*last, len(numbers)], pa.int32()), pa.array([*last, lists], pa.list_(pa.list_(pa.binary()))),
            ]
            return pa.RecordBatch.from_arrays(columns, names=[*names, "_block", "_places", "_dealt", "_n", "_words"])

        for batch in batches:
            for part in slices(batch, "_text"):
                for text in part.column("_text").to_pylist():
                    words = split(text) if text else []
                    found = np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))
                    places.append(len(found).to_bytes(8, "little") + pack(found.tobytes(), asbytes=True))
                    chars += len(text or "")
                rows.append(part.select(names))
                if chars >= block_chars:
                    yield block()
                    rows, places, numbers, chars, blocks = [], [], Numbers(), 0, blocks + 1
        if rows:
            yield block()

    return run


def _encode_words(ranks: dict[bytes, int]):
    """Ids of the words of each list. Lists arrive sorted by bucket, and all
    copies of a word lie in one bucket, so each distinct word is encoded once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})._encode_single_piece
        known: dict[bytes, list[int]] = {}
        bucket = None
        for batch in batches:
            ids, counts = [], []
            for at, words in zip(batch.column("_bucket").to_pylist(), batch.column("_list").to_pylist(), strict=True):
                if at != bucket:
                    known, bucket = {}, at
                for word in words:
                    if word not in known:
                        known[word] = encode(word)
                found = [known[w] for w in words]
                counts.append([len(x) for x in found])
                ids.append([i for x in found for i in x])
            yield pa.RecordBatch.from_arrays(
                [batch.column("_block"), batch.column("_bucket"), pa.array(counts, pa.list_(pa.int32())), pa.array(ids, pa.list_(pa.int32()))],
                names=["_block", "_bucket", "_counts", "_ids"],
            )

    return run


def _number_ids(names: list[str]):
    """Put the ids of a block's words in the place of their numbers."""

    def run(documents: pa.Table, encoded: pa.Table) -> pa.Table:
        unpack = lambda data, kind, n: np.frombuffer(pa.Codec("zstd").decompress(data, n * np.dtype(kind).itemsize, asbytes=True), kind) if n else np.empty(0, kind)
        encoded = encoded.sort_by("_bucket")
        flat = lambda name: np.concatenate([np.empty(0, np.int32), *(x.values.to_numpy() for x in encoded.column(name))])
        counts, ids = flat("_counts"), flat("_ids")
        dealt, n = next((x for x in zip(documents.column("_dealt").to_pylist(), documents.column("_n").to_pylist(), strict=True) if x[1] is not None))
        order = np.argsort(unpack(dealt, np.uint16, n), kind="stable")
        lengths, starts = np.empty(n, np.int64), np.empty(n, np.int64)
        lengths[order], starts[order] = counts, np.cumsum(counts) - counts
        found = [
            expand(unpack(x[8:], np.int32, int.from_bytes(x[:8], "little")), ids, starts, lengths)
            for x in documents.column("_places").to_pylist()
        ]
        ends = np.cumsum([0, *map(len, found)])
        column = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(found), pa.int32()))
        return documents.select(names).append_column("ids", column)

    return run


def encode(documents: DataFrame, ranks: dict[bytes, int], text: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``documents`` without the text, with ``ids``: its token ids in order.

    A null or empty text has no ids. No special tokens are recognised: their
    spelling in a text is ordinary text. Rows are kept one for one, and an
    input column named ``ids`` is replaced.
    """
    spark = documents.sparkSession
    buckets = min(60_000, max(int(spark.conf.get("spark.sql.shuffle.partitions")), 64))
    names = [c for c in documents.columns if c not in (text, "ids")]
    kept = documents.select(*names, F.col(text).alias("_text"))
    schema = kept.drop("_text").schema
    numbered = kept.mapInArrow(
        _number_words(buckets, names, block_chars),
        with_columns(schema, {"_block": "long", "_places": "binary", "_dealt": "binary", "_n": "int", "_words": "array<array<binary>>"}),
    )
    # Stored in buckets by block: the last step then reads each block's
    # documents where its ids arrive, and only word lists and ids are shuffled.
    table = f"numbered_{uuid.uuid4().hex}"
    path = scratch_folder(spark, "bpe")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered.write.bucketBy(parts, "_block").option("path", path).option("compression", "zstd").saveAsTable(table)
    stored = spark.table(table)

    lists = stored.where("_n IS NOT NULL").select("_block", F.posexplode("_words").alias("_bucket", "_list"))
    encoded = (
        lists.repartition(parts, "_bucket").sortWithinPartitions("_bucket")
        .mapInArrow(_encode_words(ranks), "_block long, _bucket int, _counts array<int>, _ids array<int>")
    )
    result = StructType([*schema.fields, *StructType().add("ids", ArrayType(IntegerType())).fields])
    return (
        stored.drop("_words").groupBy("_block").cogroup(encoded.groupBy("_block")).applyInArrow(_number_ids(names), result)
    )


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with ``decoded``: the bytes of its ``ids``, joined."""
    tokens = sorted(ranks, key=ranks.get)
    lengths = np.zeros(max(ranks.values(), default=-1) + 1, np.int64)
    lengths[[ranks[t] for t in tokens]] = [len(t) for t in tokens]
    starts = np.cumsum(lengths) - lengths
    values = np.frombuffer(b"".join(tokens), np.uint8)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [b"" if x.values is None else expand(x.values.to_numpy(), values, starts, lengths).tobytes() for x in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], names=[*batch.schema.names, "decoded"])

    return encoded.mapInArrow(run, with_columns(encoded.schema, {"decoded": "binary"}))
