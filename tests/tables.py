"""Build small raw tables for tests from dicts; unspecified columns are NULL.
All names, ids and texts in tests are made up for the tests."""

from __future__ import annotations

import datetime as dt

from stagewise.sources.schemas import RAW_SCHEMAS
from stagewise.sources.tables import RawTables


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def frame(spark, name: str, rows: list[dict]):
    schema = RAW_SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def tables(spark, **rows) -> RawTables:
    """RawTables where every raw table exists; the given ones hold rows."""
    return RawTables.from_frames(spark, {name: frame(spark, name, rows.get(name, [])) for name in RAW_SCHEMAS})
