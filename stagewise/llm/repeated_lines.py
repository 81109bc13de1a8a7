"""Removal of lines that many documents share, kept up to date as documents come and go.

An index holds, for every distinct line, the exact number of documents that have it. Lines
that enough documents have are also in cuckoo filters, one for each first byte of the line's
hash, which answer for a fraction of the table's size. Adding or deleting documents
changes the counts, and only lines that cross the limit enter or leave their filter. So
deleting what was added brings back the index, and with it every line, as it was before.

Filters can take a rare line for a frequent one. The index knows all lines, so it lists
those few, and the answer is exact for every document that was added.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewise.llm.sizes import in_small_batches
from stagewise.llm.words import byte_table
from stagewise.session import materialize
from stagewise.sources.curated import publish, read_published

LOWER = byte_table(lambda c: True)
BLANKS = b" \t\n\v\f\r"
LEAST_DOCUMENTS = 10
# A filter's bucket holds four marks; a new one is sized to be 80 % full at most.
BUCKET_MARKS, FULLEST = 4, 0.8
# Marks pushed on before a filter counts as full and is built anew from the exact table.
MOST_MOVES = 500
SPREAD = 0x5BD1E995
# Filters beyond this size are not sent to the tasks; lines are then joined with the exact table.
MOST_FILTER_BYTES = 64 << 20
KEY_BYTES = 16


def line_keys(text: bytes | None) -> list[bytes | None]:
    """A hash per line of the text, equal for lines that differ only in outer white space
    and the case of A-Z; None for blank lines."""
    stripped = [line.strip(BLANKS) for line in (text or b"").translate(LOWER).split(b"\n")]
    return [xxhash.xxh3_128_digest(line) if line else None for line in stripped]


def marks_and_places(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A mark (never 0, which means a free slot) and a bucket number, not yet cut to size."""
    return np.maximum(keys[:, 1], 1).astype(np.int64), keys[:, 2].astype(np.int64)


def as_numbers(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(keys), np.uint32).reshape(-1, KEY_BYTES // 4)


class CuckooFilter:
    """Marks of keys, each in one of two buckets; either bucket follows from the other."""

    def __init__(self, slots: np.ndarray):
        self.slots = slots.reshape(-1, BUCKET_MARKS)
        self.mask = len(self.slots) - 1

    @classmethod
    def of(cls, keys: list[bytes]) -> CuckooFilter:
        size = 1
        while True:
            if size * BUCKET_MARKS * FULLEST >= len(keys):
                made = cls(np.zeros(size * BUCKET_MARKS, np.uint32))
                if made.add(keys):
                    return made
            size *= 2

    def add(self, keys: list[bytes]) -> bool:
        """False if one of them finds no place. The filter must then be built anew."""
        marks, places = marks_and_places(as_numbers(keys))
        return all(self.put(mark, place & self.mask) for mark, place in zip(marks.tolist(), places.tolist()))

    def put(self, mark: int, place: int) -> bool:
        for move in range(MOST_MOVES):
            for place in (place, self.other(mark, place)):
                free = np.flatnonzero(self.slots[place] == 0)
                if len(free):
                    self.slots[place, free[0]] = mark
                    return True
            pushed = int(self.slots[place, move % BUCKET_MARKS])
            self.slots[place, move % BUCKET_MARKS] = mark
            mark, place = pushed, self.other(pushed, place)
        return False

    def remove(self, keys: list[bytes]) -> None:
        marks, places = marks_and_places(as_numbers(keys))
        for mark, place in zip(marks.tolist(), places.tolist()):
            for at in (place & self.mask, self.other(mark, place & self.mask)):
                held = np.flatnonzero(self.slots[at] == mark)
                if len(held):
                    self.slots[at, held[0]] = 0
                    break

    def other(self, mark: int, place: int) -> int:
        return place ^ (mark * SPREAD & self.mask)


class FilterSet:
    """All filters side by side, asked about many lines at once, and the rare lines they
    would take for frequent ones."""

    def __init__(self, filters: dict[int, bytes], false_hits: list[bytes]):
        parts = [np.frombuffer(slots, np.uint32).reshape(-1, BUCKET_MARKS) for slots in filters.values()]
        empty = np.zeros((1, BUCKET_MARKS), np.uint32)
        self.slots = np.concatenate([empty, *parts])
        self.start, self.mask = np.zeros(256, np.int64), np.zeros(256, np.int64)
        shards, sizes = list(filters), np.array([len(part) for part in parts], np.int64)
        self.start[shards] = 1 + sizes.cumsum() - sizes
        self.mask[shards] = sizes - 1
        self.false_hits = frozenset(false_hits)

    def have(self, keys: list[bytes]) -> np.ndarray:
        if not keys:
            return np.zeros(0, bool)
        numbers = as_numbers(keys)
        marks, places = marks_and_places(numbers)
        shards = numbers.view(np.uint8)[:, 0]
        mask, start = self.mask[shards], self.start[shards]
        places &= mask
        hits = np.zeros(len(keys), bool)
        for at in (places, places ^ (marks * SPREAD & mask)):
            hits |= (self.slots[start + at] == marks[:, None]).any(1)
        for i in np.flatnonzero(hits):
            hits[i] = keys[i] not in self.false_hits
        return hits


@dataclass(frozen=True)
class LineIndex:
    """``counts``: line, n (documents that have it). ``filters``: shard, slots.
    ``false_hits``: the rare lines that the filters take for frequent ones."""

    counts: DataFrame
    filters: DataFrame
    false_hits: DataFrame
    least_documents: int = LEAST_DOCUMENTS

    def publish(self, path: str) -> None:
        """Store the index as three versioned tables, to go on with in a later run."""
        for part in ("counts", "filters", "false_hits"):
            publish(getattr(self, part), f"{path}/{part}")


def read_index(spark: SparkSession, path: str, least_documents: int = LEAST_DOCUMENTS) -> LineIndex:
    """An index stored by ``publish``; the limit must be the one it was built with."""
    return LineIndex(*[read_published(spark, f"{path}/{part}") for part in ("counts", "filters", "false_hits")],
                     least_documents)


def document_lines(documents: DataFrame) -> DataFrame:
    """line, n: how many of the documents have each line; partial counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter()
            for text in batch.column(0).to_pylist():
                found.update(set(line_keys(text)))
            found.pop(None, None)
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(
                list(found.values()), pa.int64())], ["line", "n"])

    return in_small_batches(documents).select(F.col("text").cast("binary")).mapInArrow(count, "line binary, n long")


def shard(line: str = "line") -> Column:
    return F.conv(F.hex(F.substring(line, 1, 1)), 16, 10).cast("int")


def revised(_, changes: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
    """A shard's filter after its changes; null slots if it has no more room."""
    number = (changes if len(changes) else stored)["shard"].iloc[0]
    frequent = changes["frequent"].astype(bool)
    added = list(changes["line"][frequent])
    if not len(stored):
        slots = CuckooFilter.of(added).slots
    else:
        held = CuckooFilter(np.frombuffer(stored["slots"].iloc[0], np.uint32).copy())
        held.remove(list(changes["line"][~frequent]))
        slots = held.slots if held.add(added) else None
    return pd.DataFrame({"shard": [number], "slots": [None if slots is None else slots.tobytes()]})


def rebuilt(lines: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"shard": lines["shard"][:1], "slots": [CuckooFilter.of(list(lines["line"])).slots.tobytes()]})


def changed(index: LineIndex, documents: DataFrame, sign: int) -> LineIndex:
    spark, least = documents.sparkSession, index.least_documents
    change = document_lines(documents).select("line", F.lit(0).cast("long").alias("before"), (F.col("n") * sign).alias("n"))
    counts = materialize(index.counts.select("line", F.col("n").alias("before"), "n").union(change).groupBy("line").agg(
        F.sum("before").alias("before"), F.sum("n").alias("n")), "line-counts")
    crossed = counts.where((F.col("before") >= least) != (F.col("n") >= least)).select(
        shard().alias("shard"), "line", (F.col("n") >= least).alias("frequent"))
    filters = materialize(crossed.groupBy("shard").cogroup(index.filters.groupBy("shard")).applyInPandas(
        revised, "shard int, slots binary"), "line-filters")
    counts = counts.where("n > 0").select("line", "n")
    full = [row.shard for row in filters.where("slots is null").collect()]
    if full:
        lines = counts.where(F.col("n") >= least).select(shard().alias("shard"), "line").where(F.col("shard").isin(full))
        filters = materialize(filters.where("slots is not null").union(
            lines.groupBy("shard").applyInPandas(rebuilt, "shard int, slots binary")), "line-filters")
    index = LineIndex(counts, filters, spark.createDataFrame([], "line binary"), least)
    held = filter_set(index, MOST_FILTER_BYTES)
    if held is None:
        return index

    def taken(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(held.value.have(batch.column(0).to_pylist())))

    rare = counts.where(F.col("n") < least).select("line")
    return LineIndex(counts, filters, materialize(rare.mapInArrow(taken, "line binary"), "false-hits"), least)


def filter_set(index: LineIndex, most_bytes: int):
    """The filters as a broadcast value; None if they are larger than ``most_bytes``."""
    size = index.filters.agg(F.sum(F.length("slots"))).first()[0] or 0
    if size + index.false_hits.count() * KEY_BYTES > most_bytes:
        return None
    filters = {row.shard: bytes(row.slots) for row in index.filters.collect()}
    return index.filters.sparkSession.sparkContext.broadcast(
        FilterSet(filters, [bytes(row.line) for row in index.false_hits.collect()]))


def new_index(spark: SparkSession, least_documents: int = LEAST_DOCUMENTS) -> LineIndex:
    """An index without documents."""
    empty = spark.createDataFrame([], "line binary, n long")
    return LineIndex(empty, spark.createDataFrame([], "shard int, slots binary"), empty.select("line"), least_documents)


def add_documents(index: LineIndex, documents: DataFrame) -> LineIndex:
    """The index with these documents. Each row counts as a document, repeated ones too."""
    return changed(index, documents, 1)


def delete_documents(index: LineIndex, documents: DataFrame) -> LineIndex:
    """The index without these documents, which must have been added before."""
    return changed(index, documents, -1)


def without_lines(texts: list[bytes | None], frequent: Callable[[list[int], list[bytes]], np.ndarray]) -> pa.Array:
    """Each text without the lines that ``frequent`` finds among (text number, key)."""
    keys = [line_keys(text) for text in texts]
    owners = [(i, at) for i, own in enumerate(keys) for at, key in enumerate(own) if key]
    hits = frequent([i for i, _ in owners], [keys[i][at] for i, at in owners])
    dropped: dict[int, set[int]] = {}
    for hit in np.flatnonzero(hits):
        i, at = owners[hit]
        dropped.setdefault(i, set()).add(at)
    kept = [b"\n".join(line for at, line in enumerate(text.split(b"\n")) if at not in dropped[i])
            if i in dropped else text or b"" for i, text in enumerate(texts)]
    return pa.StructArray.from_arrays([
        pa.array(kept, pa.binary()), pa.array([len(own) for own in keys], pa.int64()),
        pa.array([len(dropped.get(i, ())) for i in range(len(keys))], pa.int64())], ["text", "n_lines", "n_dropped"])


CLEANED = "text binary, n_lines long, n_dropped long"


def drop_frequent_lines(index: LineIndex, documents: DataFrame, most_bytes: int = MOST_FILTER_BYTES) -> DataFrame:
    """doc_id, text without frequent lines, n_lines (before) and n_dropped of every document.

    All documents must be in the index. Blank lines are never dropped. A null or empty text is one
    blank line. Repeated rows and rows without an id are cleaned like others; an empty
    table gives no rows. Other columns are not read.
    """
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    held = filter_set(index, min(most_bytes, MOST_FILTER_BYTES))
    if held is not None:
        @F.arrow_udf(CLEANED)
        def cleaned(texts: pa.Array) -> pa.Array:
            return without_lines(texts.to_pylist(), lambda _, keys: held.value.have(keys))

        return documents.select("doc_id", cleaned("text").alias("cleaned")).select("doc_id", *cleaned_columns())

    @F.arrow_udf("array<binary>")
    def keys_of(texts: pa.Array) -> pa.Array:
        return pa.array([list(set(line_keys(text)) - {None}) for text in texts.to_pylist()], pa.list_(pa.binary()))

    @F.arrow_udf(CLEANED)
    def cleaned_by_join(texts: pa.Array, frequent: pa.Array) -> pa.Array:
        sets = [set(keys or ()) for keys in frequent.to_pylist()]
        return without_lines(texts.to_pylist(), lambda owners, keys: np.array(
            [key in sets[i] for i, key in zip(owners, keys)], bool))

    # What a text loses depends on the text alone, so copies share one row of the join.
    keyed = documents.withColumn("copy", F.md5("text"))
    lines = keyed.select("copy", F.explode(keys_of("text")).alias("line"))
    frequent = index.counts.where(F.col("n") >= index.least_documents).select("line")
    found = lines.join(frequent, "line").groupBy("copy").agg(F.collect_set("line").alias("frequent"))
    return keyed.join(found, "copy", "left").select(
        "doc_id", cleaned_by_join("text", "frequent").alias("cleaned")).select("doc_id", *cleaned_columns())


def cleaned_columns() -> list[Column]:
    return [F.col("cleaned.text").cast("string").alias("text"), F.col("cleaned.n_lines"), F.col("cleaned.n_dropped")]


def lines_dropped(spark: SparkSession, root: str) -> DataFrame:
    """How many lines each document has and loses, and a checksum of what stays."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    cleaned = drop_frequent_lines(add_documents(new_index(spark), documents), documents)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
