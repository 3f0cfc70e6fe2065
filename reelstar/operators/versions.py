"""Settle a change extract to the latest version of each key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_versions(df: DataFrame, key: str, version: str) -> DataFrame:
    """One row per ``key``: the values of the row with the greatest ``version``.

    Written as a grouped ``max_by`` per column rather than a ranking window, so
    each task collapses its own repeats before the shuffle (partial
    aggregation) and no task ever sorts a whole key group. Rows that share a
    key and a version must be identical; then any of them is the answer.
    Values are kept as they are, nulls included.
    """
    others = [c for c in df.columns if c not in (key, version)]
    return df.groupBy(key).agg(
        F.max(version).alias(version),
        *[F.max_by(c, version).alias(c) for c in others],
    ).select(*df.columns)


def merge_latest(current: DataFrame, changes: DataFrame, key: str, version: str) -> DataFrame:
    """Upsert ``changes`` into ``current``: new keys are inserted, and a key takes
    the newer of its two versions. An older version never replaces a newer one,
    and merging the same changes twice changes nothing."""
    return latest_versions(
        current.unionByName(changes.select(*current.columns)), key, version
    )
