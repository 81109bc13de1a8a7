"""Helpers comparing a Spark result with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pandas as pd

from stagewise.sources.schemas import RAW_TABLE_NAMES


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLE_NAMES:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return _norm(v.item())
    if v is pd.NaT:
        return None
    return v


def rows_of_pandas(pdf: pd.DataFrame, columns: list[str]) -> Counter:
    pdf = pdf[columns].astype(object).where(pd.notnull(pdf[columns]), None)
    return Counter(tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None))


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def assert_matches_sql(df, sql: str, root: str) -> None:
    """The Spark result equals the SQL result as a bag of rows, by column name."""
    expected_pdf = duck(root).sql(sql).df()
    assert list(expected_pdf.columns) == df.columns, (list(expected_pdf.columns), df.columns)
    got = spark_rows(df)
    want = rows_of_pandas(expected_pdf, df.columns)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}")
