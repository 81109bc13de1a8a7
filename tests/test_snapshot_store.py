"""Merging batches into a stored snapshot."""

import tempfile

import pytest

from stagewise.sources.snapshot_store import merge_first_per_key

COLUMNS = "id string, created long, note string"


def merge(spark, path, rows):
    stored = merge_first_per_key(spark, path, spark.createDataFrame(rows, COLUMNS), "id", ["created"], buckets=4)
    return sorted(tuple(row) for row in stored.collect())


def test_empty_first_batch_then_rows_then_replay(spark):
    path = tempfile.mkdtemp(prefix="store-") + "/t"
    assert merge(spark, path, []) == []
    first = [("a", 2, "x"), ("b", 1, None), ("c", 5, "z")]
    assert merge(spark, path, first) == first
    want = [("a", 1, "y"), ("b", 1, None), ("c", 5, "z")]
    assert merge(spark, path, [("a", 1, "y")]) == want
    assert merge(spark, path, first) == want
    assert merge(spark, path, []) == want


def test_unreadable_store_is_not_taken_for_a_new_one(spark):
    with pytest.raises(Exception, match="nosuchscheme"):
        merge(spark, "nosuchscheme:///store", [("a", 1, "y")])
