"""Read source tables with declared schemas, and write raw snapshots of them.

A declared column must exist and be readable as its declared type without
loss (same type, a wider integer or a wider decimal). Anything else fails the
read before a single row is written. Columns beyond the declaration pass
through unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StructType,
)

from reelstar.schemas import OPTIONAL_SOURCE_COLUMNS, SOURCE_SCHEMAS, SOURCE_TABLES


class SchemaMismatch(ValueError):
    """A source lacks a declared column or holds it in a type that would lose data."""


_INTEGRAL_DIGITS = {ByteType: 3, ShortType: 5, IntegerType: 10, LongType: 19}
_INTEGRAL_RANK = {ByteType: 1, ShortType: 2, IntegerType: 3, LongType: 4}


def widens_losslessly(found: DataType, declared: DataType) -> bool:
    """True when every value of ``found`` is representable in ``declared``."""
    if found == declared:
        return True
    f, d = type(found), type(declared)
    if f in _INTEGRAL_RANK and d in _INTEGRAL_RANK:
        return _INTEGRAL_RANK[f] <= _INTEGRAL_RANK[d]
    if isinstance(declared, DecimalType):
        if isinstance(found, DecimalType):
            return (
                found.scale <= declared.scale
                and found.precision - found.scale <= declared.precision - declared.scale
            )
        if f in _INTEGRAL_DIGITS:
            return _INTEGRAL_DIGITS[f] <= declared.precision - declared.scale
    return False


def conform(df: DataFrame, declared: StructType, table: str = "source") -> DataFrame:
    """Check ``df`` against ``declared`` and cast declared columns to their types."""
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for fld in declared.fields:
        if fld.name not in found:
            problems.append(f"{table}.{fld.name} is missing")
        elif not widens_losslessly(found[fld.name], fld.dataType):
            problems.append(
                f"{table}.{fld.name} is {found[fld.name].simpleString()}, "
                f"declared {fld.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch("; ".join(problems))
    optional = OPTIONAL_SOURCE_COLUMNS.get(table, {})
    casts = {f.name: F.col(f.name).cast(f.dataType) for f in declared.fields}
    for name, dtype in optional.items():
        if name in found and widens_losslessly(found[name], dtype):
            casts[name] = F.col(name).cast(dtype)
    return df.withColumns(casts)


def read_source(
    spark: SparkSession, path: str, table: str, fmt: str = "parquet"
) -> DataFrame:
    """Read one source table from files and conform it to its declared schema."""
    return conform(spark.read.format(fmt).load(path), SOURCE_SCHEMAS[table], table)


def read_jdbc_source(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read one source table over JDBC, in parallel ranges of ``partition_column``.

    Zone-less timestamps stay zone-less (``preferTimestampNTZ``), so days are
    cut from the store's wall-clock time.
    """
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("preferTimestampNTZ", "true")
        .options(**dict(properties or {}))
    )
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return conform(reader.load(), SOURCE_SCHEMAS[table], table)


def read_jdbc_query(
    spark: SparkSession,
    url: str,
    query: str,
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read the result of a query that the database evaluates (for example a join).

    The query is passed as a derived table, so Spark can still split it into
    parallel ranges of ``partition_column``; the result is not conformed to a
    source schema, since its columns are the query's own.
    """
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", f"({query}) AS extract")
        .option("preferTimestampNTZ", "true")
        .options(**dict(properties or {}))
    )
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return reader.load()


def source_path(folder: str, table: str) -> str:
    """Where a folder of source extracts keeps ``table``: ``<folder>/<table>.parquet``."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_sources(
    spark: SparkSession,
    folder: str,
    tables: tuple[str, ...] = SOURCE_TABLES,
    fmt: str = "parquet",
) -> dict[str, DataFrame]:
    """Read the named source tables of one extract folder, each conformed."""
    return {t: read_source(spark, source_path(folder, t), t, fmt) for t in tables}


def write_snapshot(df: DataFrame, path: str) -> int:
    """Write ``df`` as a Parquet snapshot folder and return its row count.

    The count is observed during the write itself, so the rows are not read twice.
    """
    seen = Observation()
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(path)
    return int(seen.get["rows"])


def run_concurrently(tasks: Mapping[str, Callable[[], object]], workers: int = 8) -> dict:
    """Run independent Spark actions from several threads, so their jobs share the
    cluster instead of queueing one after another; returns each task's result."""
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(tasks)))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def stage_sources(
    spark: SparkSession, sources: Mapping[str, DataFrame], folder: str
) -> tuple[dict[str, DataFrame], dict[str, int]]:
    """Snapshot each source under ``folder`` and return readers of the snapshots.

    Later steps read the snapshots, so every build of one run sees the same rows
    even if the operational source changes meanwhile.
    """
    paths = {table: f"{folder.rstrip('/')}/{table}" for table in sources}
    counts = run_concurrently(
        {t: (lambda t=t: write_snapshot(sources[t], paths[t])) for t in sources}
    )
    staged = {t: spark.read.schema(df.schema).parquet(paths[t]) for t, df in sources.items()}
    return staged, {t: counts[t] for t in sources}
