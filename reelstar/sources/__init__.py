"""Reading sources, writing snapshots, and the warehouse tables."""

from reelstar.sources.tables import (
    SchemaMismatch,
    conform,
    read_jdbc_query,
    read_jdbc_source,
    read_source,
    read_sources,
    source_path,
    stage_sources,
    write_snapshot,
)
from reelstar.sources.warehouse import LoadedTables, Loads, Warehouse, new_load

__all__ = [
    "LoadedTables",
    "Loads",
    "SchemaMismatch",
    "Warehouse",
    "conform",
    "new_load",
    "read_jdbc_query",
    "read_jdbc_source",
    "read_source",
    "read_sources",
    "source_path",
    "stage_sources",
    "write_snapshot",
]
