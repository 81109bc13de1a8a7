"""Declared input schemas, checked table loading and curated-table writes."""

from stagewise.sources.schemas import RAW_SCHEMAS
from stagewise.sources.tables import RawTables, read_table

__all__ = ["RAW_SCHEMAS", "RawTables", "read_table"]
