"""What conversations share: a trie of their common beginnings, with totals per subtree.

A node is a distinct sequence of first turns. Totals of a subtree need every node's ancestors,
and a long conversation has very many. So depths are cut into bands of fixed height:

1. Each node adds its values to its ancestors within its band only, 16 at most.
2. The first nodes of the bands form a trie of their own, a 16th as deep. It is summed up in
   the same way, band by band, until one band is left.
3. The complete totals of those nodes go to all nodes above them in the band before.

A conversation of a million turns takes five rounds, and no node is copied more than 32 times
in any of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagewise.session import materialize

BAND = 16
# Neighbouring ids that are joined into one text before an end's members are hashed.
IDS_TOGETHER = 4096
TURN_WORDS = r"[^ \t\n\x0B\f\r]+"


def prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """conv_id, depth, node, parent, words and ``last`` of every beginning of every conversation.

    A node is named by two 64-bit hashes: each turn has a hash with its place, and all of a
    beginning's are combined by exclusive or. So a node's parent follows from its own row."""
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    said = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    placed = said.select("conv_id", "turn", "role", "text", F.row_number().over(order).cast("long").alias("depth"))
    hashed = placed.select(
        "conv_id", "depth", F.regexp_count("text", F.lit(TURN_WORDS)).cast("long").alias("words"),
        F.xxhash64("depth", "role", "text").alias("one"), F.xxhash64("text", "role", "depth").alias("two"))
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    node = lambda one, two: F.struct(one.alias("one"), two.alias("two"))
    one, two = F.bit_xor("one").over(so_far), F.bit_xor("two").over(so_far)
    chained = hashed.select("conv_id", "depth", "words", "one", "two", one.alias("all_one"), two.alias("all_two")).select(
        "conv_id", "depth", node(F.col("all_one"), F.col("all_two")).alias("node"),
        node(F.col("all_one").bitwiseXOR(F.col("one")), F.col("all_two").bitwiseXOR(F.col("two"))).alias("parent"), "words")
    zero = F.lit(0).cast("long")
    return chained.union(conversations.select(
        "conv_id", zero, node(zero, zero), F.lit(None).cast("struct<one: long, two: long>"), zero))


def ends_hash(ends: DataFrame) -> DataFrame:
    """node, ends_sha256: hash of the ascending, comma-joined ids of the conversations that end there.

    Ids are joined in groups of neighbours first, so a node where very many end
    is a short stream of texts for the task that hashes it."""
    together = ends.groupBy("node", F.floor(F.col("conv_id") / IDS_TOGETHER).alias("part")).agg(
        F.array_join(F.array_sort(F.collect_set("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        done = lambda: pa.RecordBatch.from_arrays(
            [pa.array([node[0]]), pa.array([node[1]]), pa.array([state.hexdigest()])], ["one", "two", "ends_sha256"])
        for batch in batches:
            for one, two, ids in zip(*(column.to_pylist() for column in batch.columns)):
                if node != (one, two):
                    if node:
                        yield done()
                    node, state = (one, two), hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
        if node:
            yield done()

    in_order = together.repartition("node").sortWithinPartitions("node", "part").select("node.one", "node.two", "ids")
    return in_order.mapInArrow(digest, "one long, two long, ends_sha256 string").select(
        F.struct("one", "two").alias("node"), "ends_sha256")


def summed(values: list[str]) -> list[Column]:
    return [F.sum(value).alias(value) for value in values]


def subtree_totals(nodes: DataFrame, paths: DataFrame, values: list[str], deepest: int) -> DataFrame:
    """node and the sums of ``values`` over its subtree, itself included.

    ``nodes``: node, conv_id (any conversation through it), depth and the values; ``paths``:
    conv_id, depth, node of all those conversations. Both are written tables."""
    band = F.floor(F.col("depth") / BAND)
    chains = materialize(paths.groupBy("conv_id", band.alias("band")).agg(F.transform(F.array_sort(
        F.collect_list(F.struct("depth", "node"))), lambda step: step.node).alias("chain")), "band-chains")
    above = F.slice("chain", F.lit(1), (F.col("depth") % BAND + 1).cast("int"))
    within = nodes.withColumn("band", band).join(chains, ["conv_id", "band"]).select(
        F.explode(above).alias("node"), *values).groupBy("node").agg(*summed(values))
    if deepest < BAND:
        return within
    within = materialize(within, "band-totals")
    first = F.col("depth") % BAND == 0
    up = (F.col("depth") / BAND).cast("long").alias("depth")
    heads = materialize(nodes.where(first).select("node", "conv_id", up).join(within, "node"), "band-heads")
    complete = materialize(subtree_totals(heads, paths.where(first).select("conv_id", up, "node"), values,
                                          deepest // BAND), "complete-totals")
    passed_up = heads.where("depth > 0").select("node", "conv_id", (F.col("depth") - 1).alias("band")).join(
        complete, "node").drop("node").join(chains, ["conv_id", "band"]).select(F.explode("chain").alias("node"), *values)
    return within.union(passed_up).groupBy("node").agg(*summed(values))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for every node of the trie of conversations.

    ``turns`` has conv_id, turn, role and text; ``conversations`` has the conv_id of all
    conversations, for those without turns. Columns: conv_id (the smallest of the node's members),
    depth, parent_conv_id (null for the root), n_convs (members), n_children, n_leaves (in its
    subtree), saved_tokens (words that need not be read again if each node is read once) and
    ends_sha256 (hash of the ids of the conversations that end here).

    Turns go by ``turn``, null first, then by role and text; a null role or text is empty. Rows without
    a conv_id are left out. Repeated rows are turns of their own. Without conversations there
    are no nodes. Other columns are not read.
    """
    turns = turns.where("conv_id is not null").withColumn("conv_id", F.col("conv_id").cast("long"))
    known = turns.select("conv_id") if conversations is None else conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long"))
    paths = materialize(prefixes(turns, known.distinct()), "conversation-prefixes")
    nodes = materialize(paths.groupBy("node").agg(
        F.first("depth").alias("depth"), F.first("parent").alias("parent"), F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"), F.first("words").alias("words")), "trie-nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children"))
    placed = materialize(nodes.join(children, "node", "left").select(
        "node", "depth", "conv_id", "parent", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.col("n_children").isNull().cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")), "trie-nodes")
    deepest = placed.agg(F.max("depth")).first()[0] or 0
    totals = subtree_totals(placed.select("node", "conv_id", "depth", "n_leaves", "saved_tokens"),
                            paths.select("conv_id", "depth", "node"), ["n_leaves", "saved_tokens"], deepest)
    last = paths.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return placed.drop("n_leaves", "saved_tokens").join(totals, "node").join(ends_hash(last), "node", "left").join(
        parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
