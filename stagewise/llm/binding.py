"""Naming a value inside an expression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bound(value: Column, expression: Callable[[Column], Column]) -> Column:
    """``expression`` of ``value``, which is computed once per row however often
    the expression names it."""
    return F.transform(F.array(value), expression)[0]
