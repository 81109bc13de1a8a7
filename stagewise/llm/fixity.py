"""Fixity audit of web archive replicas by hash trees.

Each record's digest belongs to a range of byte offsets in its archive file. Ranges
form a tree: a range's hash covers the hashes of the 64 ranges in it. Replicas
with equal roots are equal; under unequal roots only unequal branches are followed,
down to the records that were changed, lost or added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagewise.session import materialize

RANGE_BYTES = 1 << 16
BRANCHES = 64
PAGES_PER_ARCHIVE = 1000


def warc_record(url: Column, html: Column) -> Column:
    """The page as a WARC resource record."""
    body = F.coalesce(html, F.lit(""))
    return F.concat(F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")),
                    F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"),
                    F.lit("\r\n\r\n"), body, F.lit("\r\n\r\n"))


def archived_records(pages: DataFrame) -> DataFrame:
    """(archive, start, digest) of pages written one after another into archives
    of at most a thousand page ids. Only digests and lengths are shuffled."""
    record = warc_record(F.col("url"), F.col("html"))
    hashed = pages.select(
        F.floor(F.coalesce("page_id", F.lit(-1)) / PAGES_PER_ARCHIVE).cast("long").alias("archive"), "page_id",
        F.sha2(record, 256).alias("digest"), F.octet_length(record).cast("long").alias("length"))
    before = Window.partitionBy("archive").orderBy("page_id", "digest").rowsBetween(Window.unboundedPreceding, -1)
    return hashed.select("archive", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("start"), "digest")


def joint_hash(children: list[str]) -> Column:
    """Hash of a group's children in their order, each replica on its own."""
    listed = F.sort_array(F.collect_list(F.struct(*children)))
    return F.sha2(F.to_json(listed), 256)


def tree_levels(records: DataFrame, depth: int) -> list[DataFrame]:
    """(archive, range, hash) of each level, the leaves' ranges first."""
    level = records.groupBy("archive", F.floor(F.col("start") / RANGE_BYTES).alias("range")).agg(
        joint_hash(["start", "digest"]).alias("hash"))
    levels = [materialize(level, "tree-level")]
    for _ in range(depth):
        levels.append(levels[-1].groupBy("archive", F.floor(F.col("range") / BRANCHES).alias("above")).agg(
            joint_hash(["range", "hash"]).alias("hash")).withColumnRenamed("above", "range"))
    return levels


def differing(one: DataFrame, other: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Keys whose values differ or stand on one side only, with both values."""
    return one.withColumnRenamed(value, "first").join(
        other.withColumnRenamed(value, "second"), keys, "full").where("not first <=> second")


def audit(first: DataFrame, second: DataFrame) -> DataFrame:
    """Where two replicas differ: archive, start, problem, and both digests.

    Replicas are rows (archive, start, digest). The problem is seen from the first:
    a record is 'changed', 'lost' (missing in the second) or 'added'. Equal
    replicas, also empty ones, give no row. A null digest counts as a value of
    its own; rows repeated in both replicas are equal, and rows repeated in only
    one are 'repeated'.
    """
    sides = [materialize(side.select("archive", "start", F.coalesce("digest", F.lit("null")).alias("digest")),
                         "records") for side in (first, second)]
    furthest = sides[0].unionAll(sides[1]).agg(F.max("start")).first()[0] or 0
    depth, span = 0, RANGE_BYTES
    while span <= furthest:
        depth, span = depth + 1, span * BRANCHES
    trees = [tree_levels(side, depth) for side in sides]
    suspects = None
    for level in range(depth, -1, -1):
        nodes = [tree[level] for tree in trees]
        if suspects is not None:
            above = suspects.withColumnRenamed("range", "above")
            nodes = [node.withColumn("above", F.floor(F.col("range") / BRANCHES)).join(
                above, ["archive", "above"], "left_semi").drop("above") for node in nodes]
        suspects = materialize(differing(*nodes, ["archive", "range"], "hash").select("archive", "range"), "suspects")
    at_fault = [side.withColumn("range", F.floor(F.col("start") / RANGE_BYTES)).join(
        suspects, ["archive", "range"], "left_semi").groupBy("archive", "start").agg(
            F.array_join(F.array_sort(F.collect_list("digest")), ",").alias("digest")) for side in sides]
    problem = (F.when(F.col("second").isNull(), "lost").when(F.col("first").isNull(), "added")
               .when(F.split("first", ",")[0] == F.split("second", ",")[0], "repeated").otherwise("changed"))
    return differing(*at_fault, ["archive", "start"], "digest").select(
        "archive", "start", problem.alias("problem"), F.col("first").alias("first_digest"),
        F.col("second").alias("second_digest"))
