"""Relational operators: top-1 per key, soft-delete filters, tagged unions,
audit columns and a bucketed band join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _top_one(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
             payload: Sequence[str], pick) -> DataFrame:
    order_cols = _cols(order)
    fields = [c.alias(f"__o{i}") for i, c in enumerate(order_cols)]
    fields += [F.col(p).alias(p) for p in payload]
    best = pick(F.struct(*fields)).alias("__best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"__best.{p}").alias(p) for p in payload])


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                  payload: Sequence[str]) -> DataFrame:
    """One row per key: the row that sorts first by ``order`` (ascending, NULLs
    first, field by field), projected to ``keys + payload``.

    Expressed as ``min(struct(order..., payload...))`` in a ``groupBy``, so Spark
    runs a partial aggregation before the shuffle: a hot key sends one row per
    map task to its reducer, not all of its rows. NULL keys form one group.
    Append enough order columns to make the choice deterministic.
    """
    return _top_one(df, keys, order, payload, F.min)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                 payload: Sequence[str]) -> DataFrame:
    """One row per key: the row that sorts last by ``order`` (descending, NULLs
    last). Same partial-aggregation plan as :func:`first_per_key`."""
    return _top_one(df, keys, order, payload, F.max)


def keep_live(df: DataFrame, flag: str) -> DataFrame:
    """Rows whose soft-delete flag is 0 (integer) or false (boolean); NULL drops."""
    dtype = df.schema[flag].dataType.simpleString()
    if dtype == "boolean":
        return df.where(F.col(flag) == F.lit(False))
    return df.where(F.col(flag) == F.lit(0))


def union_tagged(frames: Mapping[str, DataFrame], tag_col: str = "source") -> DataFrame:
    """Stack frames by column name, tag each row with its origin and pad missing
    columns with typed NULLs. Duplicates are kept (a bag union)."""
    out = None
    for tag, df in frames.items():
        tagged = df.withColumn(tag_col, F.lit(tag))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


def audit_columns(df: DataFrame, actor: str, as_of: Column) -> DataFrame:
    """Append created/updated time and author columns for a written table."""
    return df.withColumns({
        "bq_created_dt": as_of,
        "bq_updated_dt": as_of,
        "bq_created_by": F.lit(actor),
        "bq_updated_by": F.lit(actor),
    })


def _epoch_day(ts: Column) -> Column:
    return F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date"))


def band_join(left: DataFrame, right: DataFrame, on: Sequence[tuple[str, str]],
              left_time: str, right_time: str, days_before: int, days_after: int,
              condition: Column | None = None) -> DataFrame:
    """Inner equi-join on ``on`` plus a time band: keeps pairs whose right time
    falls on a calendar day from ``days_before`` days before to ``days_after``
    days after the left time's day, then applies the exact ``condition``.

    The band is turned into extra equality keys: right rows fall into day
    buckets one band wide, each left row is copied into the at most two
    buckets its band overlaps, and the join hashes on (keys, bucket). A hot
    key therefore pairs only rows that are close in time instead of all of
    its rows, and every pair within the band is still produced exactly once.
    ``condition`` must imply the band; it may be narrower.
    """
    width = days_before + days_after + 1
    lday = _epoch_day(F.col(left_time))
    lo = F.floor((lday - F.lit(days_before)) / F.lit(width)).cast("bigint")
    hi = F.floor((lday + F.lit(days_after)) / F.lit(width)).cast("bigint")
    left_b = left.withColumn("__band", F.explode(F.array_distinct(F.array(lo, hi))))
    right_b = right.withColumn(
        "__band", F.floor(_epoch_day(F.col(right_time)) / F.lit(width)).cast("bigint"))
    cond = left_b["__band"] == right_b["__band"]
    for lc, rc in on:
        cond = cond & (left_b[lc] == right_b[rc])
    joined = left_b.join(right_b, cond, "inner")
    if condition is not None:
        joined = joined.where(condition)
    return joined.drop(left_b["__band"]).drop(right_b["__band"])
