"""Tables that grow by whole loads: Parquet folders partitioned by load.

A load writes its partition of each table under a name of its own, then says in
the small table ``loads`` which tables it wrote. Readers take the partitions of
complete loads only, so a load that stops part-way changes nothing that can be
read, and the next one starts from the same state. A load may replace everything
before it; that is how tables are emptied, refreshed and folded into one
partition. No file is ever changed or deleted. One writer at a time is assumed.
"""

from __future__ import annotations

import json
import os
import time
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import urlparse

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelstar.schemas import WAREHOUSE, TableSpec
from reelstar.sources.tables import write_snapshot

# One row per table of a load, and one without a table that completes it.
LOADS = "written_at long, load string, table_name string, rows long, replaces boolean, note string"


def new_load(label: str = "load") -> str:
    """A name that no load has had."""
    return f"{label}-{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"


@dataclass
class Loads:
    """The complete loads that count, oldest first, and the last one left incomplete."""

    complete: list[str] = field(default_factory=list)
    rows: dict[tuple[str, str], int] = field(default_factory=dict)
    notes: dict[str, dict] = field(default_factory=dict)
    stopped: str | None = None

    def of(self, table: str) -> list[str]:
        return [load for load in self.complete if (load, table) in self.rows]

    def count(self, table: str) -> int:
        return sum(self.rows[load, table] for load in self.of(table))

    def last_note(self) -> dict:
        return self.notes[self.complete[-1]] if self.complete else {}


class LoadedTables:
    """The named tables under ``root``, each with its schema."""

    def __init__(self, spark: SparkSession, root: str, schemas: Mapping[str, StructType]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = dict(schemas)

    def loads(self) -> Loads:
        """What the table of loads says; it has a few rows per load, whatever the data size."""
        local = urlparse(self.root)
        if local.scheme in ("", "file") and not os.path.exists(f"{local.path}/loads"):
            return Loads()  # as below, but without Spark logging an error
        try:
            rows = self.spark.read.schema(LOADS).json(f"{self.root}/loads").orderBy("written_at").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return Loads()  # nothing was loaded yet
        found = Loads()
        for row in rows:
            if row.table_name is not None:
                found.rows[row.load, row.table_name] = row.rows
                found.stopped = row.load
                continue
            found.complete = [] if row.replaces else found.complete
            found.complete.append(row.load)
            found.notes[row.load] = json.loads(row.note)
            found.stopped = None if row.replaces or row.load == found.stopped else found.stopped
        return found

    def path(self, load: str, table: str) -> str:
        return f"{self.root}/{table}/load={load}"

    def read(self, table: str, loads: Loads | None = None) -> DataFrame:
        """The rows of ``table`` in all complete loads, or in the given ones."""
        names = (loads or self.loads()).of(table)
        if not names:
            # The limit tells Spark that there are no rows, so it leaves out joins with them.
            return self.spark.createDataFrame([], self.schemas[table]).limit(0)
        return self.spark.read.schema(self.schemas[table]).parquet(*[self.path(load, table) for load in names])

    def read_load(self, load: str, table: str) -> DataFrame:
        """The rows that one load wrote to ``table``, complete or not."""
        return self.spark.read.schema(self.schemas[table]).parquet(self.path(load, table))

    def write(self, load: str, table: str, df: DataFrame) -> int:
        """Write a load's rows of one table, matching columns by name; returns their number."""
        typed = df.select(*[F.col(f.name).cast(f.dataType) for f in self.schemas[table].fields])
        return write_snapshot(typed, self.path(load, table))

    def record(self, load: str, rows: Mapping[str, int], complete: bool = True, replaces: bool = False, note: dict | None = None) -> None:
        """Say which tables a load has written, and whether that completes it."""
        now = time.time_ns()
        entries = [(now + i, load, table, count, None, None) for i, (table, count) in enumerate(rows.items())]
        if complete:
            entries.append((now + len(entries), load, None, None, replaces, json.dumps(note or {})))
        # As literals, the few rows need no Python worker, which takes longer to start than they to write.
        literals = F.array(*[F.struct(*map(F.lit, entry)).cast(f"struct<{LOADS}>") for entry in entries])
        self.spark.range(1).select(F.inline(literals)).coalesce(1).write.mode("append").json(f"{self.root}/loads")

    def append(self, table: str, df: DataFrame, label: str = "load") -> int:
        """Add rows to one table as a load of their own."""
        load = new_load(label)
        rows = self.write(load, table, df)
        self.record(load, {table: rows})
        return rows

    def clear(self) -> None:
        """Make every table empty, with its schema."""
        self.record(new_load("empty"), {}, replaces=True)


class Warehouse(LoadedTables):
    """The five star tables, with their declared schemas."""

    def __init__(self, spark: SparkSession, root: str, specs: Mapping[str, TableSpec] = WAREHOUSE):
        super().__init__(spark, root, {name: spec.schema for name, spec in specs.items()})

    def tables(self, loads: Loads | None = None) -> dict[str, DataFrame]:
        loads = loads or self.loads()
        return {name: self.read(name, loads) for name in self.schemas}

    def row_counts(self) -> dict[str, int]:
        loads = self.loads()
        return {name: loads.count(name) for name in self.schemas}
