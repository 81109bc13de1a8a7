"""Column-level building blocks, all built-in Spark expressions (no UDFs)."""

from stagewise.functions.expressions import (
    as_flag,
    earliest_present,
    elapsed_days,
    first_digit_run_id,
    greatest_strict,
    label_map,
    least_strict,
    month_start,
    quarter_start,
    strict_long,
    within_days_flag,
)

__all__ = [
    "as_flag",
    "earliest_present",
    "elapsed_days",
    "first_digit_run_id",
    "greatest_strict",
    "label_map",
    "least_strict",
    "month_start",
    "quarter_start",
    "strict_long",
    "within_days_flag",
]
