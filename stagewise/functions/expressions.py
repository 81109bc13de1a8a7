"""Scalar expressions used across the models.

Every function returns a ``Column`` built from Spark built-ins, so it stays in
whole-stage code generation and is evaluated once per row inside the JVM.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def label_map(col: Column | str, mapping: Mapping[str, str], default: str | None,
              on_null: str | None = None) -> Column:
    """Exact, case-sensitive mapping of text to labels.

    ``on_null`` is the label for a NULL input; ``default`` for any other
    unlisted value (``None`` gives NULL).
    """
    c = _col(col)
    expr = F.when(c.isNull(), F.lit(on_null))
    for key, value in mapping.items():
        expr = expr.when(c == F.lit(key), F.lit(value))
    return expr.otherwise(F.lit(default))


def least_strict(*cols: Column | str) -> Column:
    """Smallest value, or NULL as soon as any input is NULL."""
    cs = [_col(c) for c in cols]
    present = cs[0].isNotNull()
    for c in cs[1:]:
        present = present & c.isNotNull()
    return F.when(present, F.least(*cs))


def greatest_strict(*cols: Column | str) -> Column:
    """Largest value, or NULL as soon as any input is NULL."""
    cs = [_col(c) for c in cols]
    present = cs[0].isNotNull()
    for c in cs[1:]:
        present = present & c.isNotNull()
    return F.when(present, F.greatest(*cs))


def earliest_present(*cols: Column | str) -> Column:
    """Smallest of the non-NULL inputs; NULL only when all are NULL."""
    return F.least(*[_col(c) for c in cols])


def first_digit_run_id(col: Column | str) -> Column:
    """The first maximal run of ASCII digits anywhere in the text, as a 64-bit id.

    NULL when the text is NULL, holds no digit, or the run overflows 64 bits.
    """
    digits = F.regexp_extract(_col(col), r"([0-9]+)", 1)
    return F.nullif(digits, F.lit("")).try_cast("bigint")


def strict_long(col: Column | str) -> Column:
    """Text to 64-bit integer; text that is not an integer fails the job
    (whatever the session's ANSI setting), NULL stays NULL."""
    c = _col(col)
    parsed = c.try_cast("bigint")
    return F.when(c.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit("not a 64-bit integer: "), c)).cast("bigint")).otherwise(parsed)


def elapsed_days(end: Column | str, start: Column | str) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("DAY", _col(start), _col(end))


def within_days_flag(event: Column | str, origin: Column | str, days: int) -> Column:
    """1 when ``event`` is fewer than ``days + 1`` whole days after ``origin``
    (earlier events count); 0 otherwise, including when either is NULL."""
    return F.when(elapsed_days(event, origin) <= F.lit(days), F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def as_flag(condition: Column) -> Column:
    """A 64-bit 0/1 flag; a NULL condition gives 0."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def month_start(ts: Column | str) -> Column:
    """First day of the UTC calendar month, as a DATE."""
    return F.trunc(F.to_date(_col(ts)), "month")


def quarter_start(ts: Column | str) -> Column:
    """First day of the UTC calendar quarter, as a DATE."""
    return F.trunc(F.to_date(_col(ts)), "quarter")


def lower_contains_any(col: Column | str, needles: tuple[str, ...]) -> Column:
    """Whether the Unicode lower-cased text contains any of the needles."""
    low = F.lower(_col(col))
    cond = None
    for n in needles:
        term = low.contains(F.lit(n))
        cond = term if cond is None else (cond | term)
    return cond
