"""Running sums and row numbers per key that survive a hot key.

A window ``partitionBy(key).orderBy(t)`` sends every row of a key to one task.
When one key can hold a large share of all rows, that task becomes the job.
These operators split each key's timeline into calendar buckets:

1. inside each (key, bucket) a window computes the running value;
2. a ``groupBy`` gives each (key, bucket) its total (partially aggregated);
3. a window over the small per-bucket totals gives the sum of all earlier
   buckets of the key;
4. the two are added.

A hot key is then spread over as many tasks as it has buckets, and the only
per-key window runs over one row per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucket(ts: Column, unit: str) -> Column:
    if unit in ("year", "quarter", "month", "week"):
        return F.trunc(F.to_date(ts), unit)
    if unit == "day":
        return F.to_date(ts)
    raise ValueError(f"unknown bucket unit {unit}")


def bucketed_running_sum(df: DataFrame, keys: Sequence[str], time_col: str,
                         order: Sequence[Column | str], value: Column | str,
                         out_col: str, unit: str = "month", keys_not_null: bool = False) -> DataFrame:
    """Add ``out_col``: the sum of ``value`` over the key's rows up to and
    including this row in ``(time_col, *order)`` order. NULL keys form one
    group. ``time_col`` must not be NULL; ``order`` must make the order total.

    With ``keys_not_null`` the final join uses plain equality, so it reuses
    the (key, bucket) partitioning of the running sums instead of shuffling
    them again.
    """
    val = F.col(value) if isinstance(value, str) else value
    order_cols = [F.col(time_col)] + [F.col(c) if isinstance(c, str) else c for c in order]
    b = "__bucket"
    part = [*keys, b]
    staged = df.withColumn(b, _bucket(F.col(time_col), unit)).withColumn("__v", val)
    within = Window.partitionBy(*part).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    staged = staged.withColumn("__within", F.sum("__v").over(within))

    totals = staged.groupBy(*part).agg(F.sum("__v").alias("__total"))
    before = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*[F.col(k).alias(f"__t_{k}") for k in part],
                           F.coalesce(F.sum("__total").over(before), F.lit(0)).alias("__prior"))

    cond = None
    for k in part:
        term = (F.col(k) == F.col(f"__t_{k}")) if keys_not_null else F.col(k).eqNullSafe(F.col(f"__t_{k}"))
        cond = term if cond is None else (cond & term)
    joined = staged.join(totals, cond, "inner")
    out = joined.select(*[F.col(c) for c in df.columns],
                        (F.col("__prior") + F.col("__within")).alias(out_col))
    return out


def bucketed_row_number(df: DataFrame, keys: Sequence[str], time_col: str,
                        order: Sequence[Column | str], out_col: str,
                        unit: str = "month", keys_not_null: bool = False) -> DataFrame:
    """Add ``out_col``: the 1-based position of the row among its key's rows
    ordered by ``(time_col, *order)``. Equal to ``row_number()`` over that
    window, computed without sending a whole key to one task."""
    out = bucketed_running_sum(df, keys, time_col, order, F.lit(1).cast("bigint"), out_col, unit, keys_not_null)
    return out.withColumn(out_col, F.col(out_col).cast("bigint"))


def bucketed_neighbour(df: DataFrame, keys: Sequence[str], time_col: str, tiebreak: Sequence[str],
                       carry: Sequence[str], out_col: str, direction: str = "previous",
                       unit: str = "month", keys_not_null: bool = False,
                       bucket_col: str | None = None) -> DataFrame:
    """Add ``out_col``: a struct of ``carry`` columns from the previous (or
    next) row of the same key in ``(time_col, *tiebreak)`` order, ascending
    with NULLs first; NULL for the key's first (or last) row.

    Equal to ``lag``/``lead`` of that struct over a key window, computed per
    (key, calendar bucket): inside a bucket the neighbour comes from a window;
    a bucket's first (or last) row takes the last (or first) row of the
    nearest non-empty earlier (or later) bucket, found by a window over one
    summary row per bucket. A key with very many rows is spread over as many
    tasks as it has buckets. ``bucket_col`` keeps the bucket in the output,
    so a following operator keyed on (key, bucket, ...) can reuse the
    partitioning instead of shuffling again.
    """
    if direction not in ("previous", "next"):
        raise ValueError(direction)
    b = "__nb_bucket"
    part = [*keys, b]
    order = [time_col, *tiebreak]
    carried = F.struct(*[F.col(c).alias(c) for c in carry])
    staged = df.withColumn(b, _bucket(F.col(time_col), unit))
    w = Window.partitionBy(*part).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    step = F.lag if direction == "previous" else F.lead
    staged = staged.withColumn("__nb_within", step(carried, 1).over(w))

    edge = F.max if direction == "previous" else F.min
    ordered = [F.col(c).alias(f"o{i}") for i, c in enumerate(order)]
    payload = [F.col(c).alias(f"c{i}") for i, c in enumerate(carry)]
    summary = staged.groupBy(*part).agg(edge(F.struct(*ordered, *payload)).alias("__nb_edge"))
    wb = Window.partitionBy(*keys).orderBy(F.col(b))
    summary = summary.select(
        *[F.col(k).alias(f"__nb_{k}") for k in part],
        step(F.struct(*[F.col(f"__nb_edge.c{i}").alias(c) for i, c in enumerate(carry)]), 1).over(wb)
        .alias("__nb_across"))

    cond = None
    for k in part:
        term = (F.col(k) == F.col(f"__nb_{k}")) if keys_not_null else F.col(k).eqNullSafe(F.col(f"__nb_{k}"))
        cond = term if cond is None else (cond & term)
    joined = staged.join(summary, cond, "inner")
    extra = [F.col(b).alias(bucket_col)] if bucket_col else []
    return joined.select(*[F.col(c) for c in df.columns], *extra,
                         F.when(F.col("__nb_within").isNotNull(), F.col("__nb_within"))
                         .otherwise(F.col("__nb_across")).alias(out_col))
