"""Readers and writers for the input relations."""

from courtcast.sources.tables import (
    PUBLISHED_FILES,
    RELATIONS,
    SCHEMAS,
    Tables,
    open_tables,
    read_csv,
    read_parquet,
    select_declared,
    write_csv,
)

__all__ = [
    "PUBLISHED_FILES",
    "RELATIONS",
    "SCHEMAS",
    "Tables",
    "open_tables",
    "read_csv",
    "read_parquet",
    "select_declared",
    "write_csv",
]
