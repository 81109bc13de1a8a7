"""Bounds on memory: what is broadcast, and what a Python task gets at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a few numbers take up to 70 bytes each once hashed, so some tens of megabytes at most.
MOST_BROADCAST_ROWS = 500_000
BATCH_BYTES = "1m"


def small_side(table: DataFrame, most: int = MOST_BROADCAST_ROWS) -> DataFrame:
    """``table``, a written table of narrow rows, marked for broadcast if it has at
    most ``most`` rows. A larger one is joined by a shuffle as usual."""
    return F.broadcast(table) if table.count() <= most else table


def in_small_batches(table: DataFrame) -> DataFrame:
    """``table``, after its session was set to hand Python tasks a megabyte at a time.
    By default a batch is 10,000 rows of up to 64 MB, which whole texts fill."""
    table.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return table
