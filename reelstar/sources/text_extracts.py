"""Take source tables from delimited text extracts into typed tables.

An extract is a CSV file, or a folder of them, in UTF-8 with a header line.
Fields may be quoted, and a quote within one is doubled. An empty field is null;
a quoted empty one is the empty string. Timestamps are wall-clock times such as
``2024-05-01 18:30:00.250000``, lists are JSON.

Text says nothing about types, so every value is checked against its column's
declared type, in all extracts, before any table is written.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    StringType,
    StructType,
    TimestampNTZType,
)

from reelstar.schemas import EXTRACT_COLUMNS
from reelstar.sources.tables import SchemaMismatch, run_concurrently, source_path, write_snapshot

DAY = r"\d{4}-\d\d-\d\d"


class BadValues(ValueError):
    """Values of a text extract do not parse as their columns' types."""


def read_text(spark: SparkSession, path: str, breaks_in_values: bool = True) -> DataFrame:
    """An extract's fields as strings, named by its header.

    With ``breaks_in_values`` a quoted value may hold line breaks. A file is then
    read by one task, so a large table should come in many files; without, Spark
    splits files as usual. A line with too few or too many fields, or a file with
    another header than the first, stops the job.
    """
    # Spark's reader makes null of an empty string too, unless that is read as
    # another word. No value equals one that was never used before.
    empty = f"empty-{uuid.uuid4().hex}"
    reader = (
        spark.read.option("header", True)
        .option("multiLine", breaks_in_values)
        .option("escape", '"')
        .option("emptyValue", empty)
        .option("mode", "FAILFAST")
    )
    header = StructType([f for f in reader.csv(path).schema.fields])
    fields = reader.schema(header).option("enforceSchema", False).csv(path)
    return fields.select(*[F.when(F.col(f"`{c}`") == empty, "").otherwise(F.col(f"`{c}`")).alias(c) for c in fields.columns])


def parse(text: Column, kind: DataType) -> Column:
    """``text`` as a value of type ``kind``; null if it is no exact spelling of one."""
    if isinstance(kind, StringType):
        return text
    if isinstance(kind, ArrayType):
        return F.from_json(text, kind)
    exact = {
        DecimalType: lambda: rf"^\s*[+-]?\d+(\.\d{{0,{kind.scale}}}0*)?\s*$",  # further digits would be rounded
        DateType: lambda: rf"^{DAY}$",
        TimestampNTZType: lambda: rf"^{DAY}[ T]\d\d:\d\d:\d\d(\.\d{{1,6}})?$",  # no zone, which would be ignored
    }.get(type(kind))
    value = text.try_cast(kind)
    return F.when(text.rlike(exact()), value) if exact else value


def bad_values(extract: DataFrame, declared: StructType) -> list[str]:
    """A line for each column with values that don't parse, with one of them."""
    typed = [f for f in declared.fields if not isinstance(f.dataType, StringType)]
    fails = {f.name: F.col(f.name).isNotNull() & parse(F.col(f.name), f.dataType).isNull() for f in typed}
    found = extract.agg(
        # The plain strings are read too, so that every line is checked for its number of fields.
        F.count(F.struct(*extract.columns)),
        *[F.struct(F.count_if(bad).alias("rows"), F.min(F.when(bad, F.col(c))).alias("one")).alias(c) for c, bad in fails.items()],
    ).first()
    return [
        f"{f.name}: {found[f.name].rows} values are no {f.dataType.simpleString()}, such as {found[f.name].one!r}"
        for f in typed
        if found[f.name].rows
    ]


def load_text_extracts(
    spark: SparkSession,
    extracts: Mapping[str, str],
    folder: str,
    declared: Mapping[str, StructType] = EXTRACT_COLUMNS,
    breaks_in_values: bool = True,
) -> dict[str, DataFrame]:
    """Write each extract as a typed table under ``folder`` and return the tables.

    ``extracts`` gives the path of each table's extract. Afterwards ``folder``
    can be read like any folder of source tables. A missing column or a value
    that doesn't parse fails the job, naming all such columns of all extracts,
    before anything is written. Columns that are not declared stay text.
    """
    texts = {table: read_text(spark, path, breaks_in_values) for table, path in extracts.items()}
    missing = [f"{t}.{c}" for t, df in texts.items() for c in declared[t].fieldNames() if c not in df.columns]
    if missing:
        raise SchemaMismatch(f"missing from the extracts: {', '.join(missing)}")
    problems = run_concurrently({t: (lambda t=t: bad_values(texts[t], declared[t])) for t in texts})
    lines = [f"{table}.{line}" for table, found in problems.items() for line in found]
    if lines:
        raise BadValues("; ".join(lines))

    def write(table: str) -> int:
        types = {f.name: f.dataType for f in declared[table].fields}
        columns = [parse(F.col(c), types.get(c, StringType())).alias(c) for c in texts[table].columns]
        return write_snapshot(texts[table].select(*columns), source_path(folder, table))

    run_concurrently({t: (lambda t=t: write(t)) for t in texts})
    return {t: spark.read.parquet(source_path(folder, t)) for t in texts}


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """For each table and column: rows, filled rows and number of different values.

    Each column is grouped by itself, so a task holds the values of one column
    at a time, and only these are moved.
    """
    profiles = None
    for table, df in tables.items():
        for column in df.columns:
            value = F.col(f"`{column}`")
            values = df.groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("rows"))
            profile = values.agg(
                F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
                F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("rows"))), F.lit(0)).alias("filled_rows"),
                F.count("value").alias("distinct_values"),
            ).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "*")
            profiles = profile if profiles is None else profiles.unionByName(profile)
    return profiles
