"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: A word: a run of characters other than space, tab, line feed, vertical tab,
#: form feed and carriage return. ``bytes.split()`` splits on the same six.
WORD = r"[^\x20\x09-\x0D]+"


def count_words(text: Column) -> Column:
    """Number of words in a text; 0 if it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


class WordHashes(dict):
    """Word -> 64-bit hash, computed once for each distinct word a task meets.

    Holds ``limit`` words at most and then starts afresh, so a task's memory
    stays bounded however many words it reads.
    """

    def __init__(self, limit: int = 500_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def slices(batch: pa.RecordBatch, column: str, chars: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts add up to about ``chars``
    characters, so that the arrays a task builds from them stay small. A single
    longer text is a run of its own."""
    start = size = 0
    for row, length in enumerate(pc.binary_length(batch.column(column)).to_pylist()):
        size += length or 0
        if size >= chars:
            yield batch.slice(start, row + 1 - start)
            start, size = row + 1, 0
    if start < batch.num_rows:
        yield batch.slice(start)


def with_columns(schema: StructType, added: dict[str, str]) -> StructType:
    """A new schema with further columns, given as name -> type."""
    return StructType([*schema.fields, *StructType.fromDDL(", ".join(f"{n} {t}" for n, t in added.items())).fields])
