"""Near-duplicate documents by compressed MinHash registers.

1. Each text becomes its set of distinct five-word shingles. Texts with equal sets
   are one class from here on, so thousands of exact copies cost one row.
2. A class keeps the smallest of its shingles' hashes under each of 128
   hash functions, stored as leading-zero count and ten mantissa bits.
3. Registers are banded. Classes that share a band are candidates, but a bucket
   never becomes all its pairs: its members are held against a few pivots.
4. Pairs whose registers, corrected for chance collisions, agree too rarely are
   left out; the rest are confirmed on their full sets.
5. Confirmed links merge components. Buckets that still hold several components
   get new pivots until a turn links nothing more. No pair is tried twice.
6. What pivots missed is found by an exact join on rare shingles: every pair of
   different components that can be similar enough is tried.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from stagewise.llm.sizes import in_small_batches, small_side
from stagewise.llm.words import WordHashes, byte_table, split_words
from stagewise.session import materialize

WORD = byte_table(lambda c: c not in " \t\n\v\f\r")
SHINGLE_WORDS = 5
REGISTERS, BAND = 128, 4
BANDS = REGISTERS // BAND
MANTISSA_BITS = 10
LEAST_PERCENT = 75
# Five standard deviations below 75 % for 128 registers.
LEAST_ESTIMATE = 0.55
# The star of each group, its stragglers, and one more draw that may find nothing.
LEAST_TURNS = 3
# Texts with the same shingle that one task holds against each other.
BLOCK_TEXTS = 500
# Texts whose full sets a task holds at once.
TEXTS_AT_A_TIME = 500
# Words whose hash a task remembers.
WORDS_KEPT = 50_000
ROW = "__row"

random = np.random.default_rng(20240229)
MASKS = random.integers(0, 2**64, REGISTERS, np.uint64)[:, None]
FACTORS = (random.integers(0, 2**63, REGISTERS, np.uint64) * np.uint64(2) + np.uint64(1))[:, None]
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def shingle_set(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles; of the whole sequence if it
    has fewer than five words; nothing without words."""
    words = hashes.of(split_words(text, WORD))
    if not len(words):
        return words
    count = max(1, len(words) - SHINGLE_WORDS + 1)
    shingles = np.full(count, min(len(words), SHINGLE_WORDS), np.uint64)
    for k in range(min(SHINGLE_WORDS, len(words))):
        shingles = (shingles ^ words[k:k + count]) * MIX[k]
        shingles ^= shingles >> np.uint64(31)
    return np.unique(shingles)


def registers(shingles: np.ndarray) -> bytes:
    """Per hash function the smallest value, as leading zeros and mantissa."""
    least = np.full(REGISTERS, np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), 512):
        mixed = (shingles[None, start:start + 512] ^ MASKS) * FACTORS
        least = np.minimum(least, (mixed ^ (mixed >> np.uint64(32))).min(1))
    fraction, exponent = np.frexp(least.astype(np.float64))
    mantissa = ((fraction * 2 - 1) * (1 << MANTISSA_BITS)).astype(np.uint16)
    return (((64 - exponent).astype(np.uint16) << MANTISSA_BITS) | mantissa).tobytes()


def set_key(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles.tobytes())


def signatures(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set_key (equal for equal sets only) and registers."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes(WORDS_KEPT)
        for batch in batches:
            signed = []
            for text in batch["text"]:
                shingles = shingle_set(text, hashes)
                signed.append((len(shingles), set_key(shingles), registers(shingles)) if len(shingles) else (0, None, None))
            yield pd.DataFrame(signed, columns=["n_shingles", "set_key", "registers"]).assign(
                doc_id=batch["doc_id"].to_numpy())[["doc_id", "n_shingles", "set_key", "registers"]]

    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        sign, "doc_id long, n_shingles long, set_key binary, registers binary")


def full_sets(documents: DataFrame) -> DataFrame:
    """set_key and all shingles, a row for each document."""

    def shingle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes(WORDS_KEPT)
        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_A_TIME):
                sets = [shingle_set(text, hashes) for text in batch["text"][start:start + TEXTS_AT_A_TIME]]
                yield pd.DataFrame({"set_key": [set_key(s) for s in sets], "shingles": [s.view(np.int64) for s in sets]})

    return documents.select("text").mapInPandas(shingle, "set_key binary, shingles array<long>")


@F.pandas_udf(DoubleType())
def estimated_similarity(a: pd.Series, b: pd.Series, size_a: pd.Series, size_b: pd.Series) -> pd.Series:
    """Share of equal registers, less what chance makes equal between sets of
    these sizes: both smallest hashes have z leading zeros and equal mantissas."""
    if not len(a):
        return pd.Series(dtype=float)
    one, other = (np.frombuffer(b"".join(s), np.uint16).reshape(len(s), -1) for s in (a, b))
    zeros = 0.5 ** np.arange(1 << 6)[None, :]
    chance = 1.0
    for size in (size_a, size_b):
        n = size.to_numpy(float)[:, None]
        chance = chance * (np.exp(-n * zeros / 2) - np.exp(-n * zeros))
    chance = chance.sum(1) / (1 << MANTISSA_BITS)
    return pd.Series(((one == other).mean(1) - chance) / (1 - chance))


def shared_buckets(classes: DataFrame) -> DataFrame:
    """(bucket, id) of every band value that at least two classes have."""
    bands = classes.select("id", F.explode(F.array(*[
        F.xxhash64(F.lit(band), F.substring("registers", band * BAND * 2 + 1, BAND * 2))
        for band in range(BANDS)])).alias("bucket"))
    shared = bands.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    return bands.join(shared, "bucket")


def with_room(members: DataFrame, found: DataFrame, sets: DataFrame) -> DataFrame:
    """The members that can have a near copy, with n_shingles and ``common``: how many of
    their shingles any other candidate has.

    No intersection is larger than that, so a text with over a quarter of its own
    shingles is linked with nothing, however often chance puts it in a group's buckets."""
    single = sets.select("id", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(
        F.count("*").alias("n"), F.min("id").alias("id")).where("n = 1")
    own = single.groupBy("id").agg(F.count("*").alias("own"))
    common = F.col("n_shingles") - F.coalesce("own", F.lit(0))
    room = found.select("id", "n_shingles").join(own, "id", "left").select(
        "id", "n_shingles", common.alias("common")).where(F.col("common") * 100 >= F.col("n_shingles") * LEAST_PERCENT)
    return members.join(small_side(materialize(room, "room")), "id")


def pivot_pairs(members: DataFrame, labels: DataFrame, turn: int) -> DataFrame:
    """Each member with one or two of its bucket's members, where their components
    differ and the sizes leave room for enough common shingles.

    First comes the member with the smallest share of own shingles. It is the same in most
    buckets of a group and closest to all others, so a group of copies becomes a star.
    For what is not linked then, two components are drawn per bucket: a
    straggler comes up as often as all linked copies together."""
    placed = members.join(labels, "id")
    central = -F.col("common") / F.col("n_shingles")
    order = [central] if turn == 0 else [F.xxhash64("component", "bucket", F.lit(turn)),
                                         central if turn == 1 else F.xxhash64("id", F.lit(turn))]
    drawn = F.struct(*[key.alias(f"order_{i}") for i, key in enumerate(order)],
                     "id", "component", "n_shingles", "common")
    pivots = placed.groupBy("bucket").agg(F.min(drawn).alias("first"), F.max(drawn).alias("last"),
                                          (F.min("component") < F.max("component")).alias("open"))
    pivot = F.explode(F.array("first", "last")) if turn else F.col("first")
    room = F.least("common", "pivot.common") * (100 + LEAST_PERCENT) >= (
        F.col("n_shingles") + F.col("pivot.n_shingles")) * LEAST_PERCENT
    return placed.join(pivots.where("open").select("bucket", pivot.alias("pivot")), "bucket").where(
        room & (F.col("component") != F.col("pivot.component"))).select(
        F.least("id", "pivot.id").alias("a"), F.greatest("id", "pivot.id").alias("b")).distinct()


def confirmed(pairs: DataFrame, classes: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs, a written table, that are similar enough: by estimate first, then by full sets."""
    side = lambda name: classes.select(F.col("id").alias(name), F.col("registers").alias(f"registers_{name}"),
                                       F.col("n_shingles").alias(f"size_{name}"))
    likely = pairs.join(side("a"), "a").join(side("b"), "b").where(
        estimated_similarity("registers_a", "registers_b", "size_a", "size_b") >= LEAST_ESTIMATE)
    likely = materialize(likely.select("a", "b", "size_a", "size_b"), "likely-pairs")
    both = F.size(F.array_intersect("shingles_a", "shingles_b"))
    full = lambda name: sets.select(F.col("id").alias(name), F.col("shingles").alias(f"shingles_{name}")).join(
        small_side(likely.select(name).distinct()), name, "left_semi")
    return likely.join(full("a"), "a").join(full("b"), "b").where(
        both * 100 >= (F.col("size_a") + F.col("size_b") - both) * LEAST_PERCENT).select("a", "b")


def open_texts(texts: DataFrame) -> DataFrame:
    """The texts that can still be linked with another component, each with its shingles
    that another component has too, the rarest first.

    ``texts`` has id, component, n_shingles and shingles. Dropped texts leave fewer
    shingles in common, so this is repeated until all that are left have enough. Shingles are
    many times the texts, so they meet in a shuffle and never pass through the driver."""
    before, count = None, texts.count()
    while count != before:
        spread = materialize(texts.select("component", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(
            F.count("*").alias("n"), F.min("component").alias("least"), F.max("component").alias("most")).where(
            "least < most").select("shingle", "n"), "spread-shingles")
        rows = texts.select("id", "component", "n_shingles", F.explode("shingles").alias("shingle"))
        ranked = rows.join(spread, "shingle").groupBy("id", "component", "n_shingles").agg(
            F.array_sort(F.collect_list(F.struct("n", "shingle"))).alias("ranked"))
        texts = materialize(ranked.where(F.size("ranked") * 100 >= F.col("n_shingles") * LEAST_PERCENT).withColumn(
            "shingles", F.col("ranked.shingle")), "open-texts")
        before, count = count, texts.count()
    return texts


def remaining_pairs(texts: DataFrame) -> DataFrame:
    """All pairs of different components that can be similar enough, from ``open_texts``.

    Two similar texts have at least 75 % of either's shingles in common. So the rarest
    one they share has that many behind it in both, and only shingles with enough behind
    them are joined. The texts of a frequent shingle are split into blocks, and each
    two blocks meet in a task of their own."""
    behind = F.size("ranked") - F.col("place")
    rare = texts.select("id", "component", "n_shingles", "ranked", F.posexplode("ranked").alias("place", "one")).where(
        behind * 100 >= F.col("n_shingles") * LEAST_PERCENT).select(
        "id", "component", "n_shingles", behind.alias("behind"), "one.shingle",
        F.ceil(F.col("one.n") / BLOCK_TEXTS).alias("blocks"))
    own, other = F.pmod(F.xxhash64("id"), F.col("blocks")), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    side = lambda name, first, second: rare.select(
        "shingle", own.alias(first), other.alias(second), F.struct("id", "component", "n_shingles", "behind").alias(name))
    a, b = F.col("a"), F.col("b")
    return side("a", "block_a", "block_b").join(side("b", "block_b", "block_a"), ["shingle", "block_a", "block_b"]).where(
        (a.id < b.id) & (a.component != b.component) & (F.least(a.behind, b.behind) * (100 + LEAST_PERCENT) >= (
            a.n_shingles + b.n_shingles) * LEAST_PERCENT)).select(a.id.alias("a"), b.id.alias("b")).distinct()


def merge_components(labels: DataFrame, links: DataFrame, turn: int) -> DataFrame:
    """Join the components that ``links`` connect.

    Every component moves to the first of its neighbours, in the order in which
    this turn's pivots were drawn: a star of copies falls into its pivot at once."""
    rank = lambda name: F.struct(F.xxhash64(name, F.lit(turn)), F.col(name).alias("component"))
    while True:
        ends = links.join(labels.toDF("a", "from"), "a").join(labels.toDF("b", "to"), "b").where("from != to")
        both_ways = F.array(F.struct("from", "to"), F.struct(F.col("to").alias("from"), F.col("from").alias("to")))
        moves = materialize(ends.select(F.inline(both_ways)).groupBy("from").agg(F.min(rank("to")).alias("best")).select(
            F.col("from").alias("component"), F.least("best", rank("from")).component.alias("to")), "moves")
        if moves.isEmpty():
            return labels
        labels = materialize(labels.join(small_side(moves), "component", "left").select(
            "id", F.coalesce("to", "component").alias("component")), "component-labels")


def components(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every document.

    Documents with at least 75 % of their shingles in common are linked;
    a component's id is its smallest doc_id, and that document is kept. Texts
    that are null or have no word are linked with nothing, and so are
    rows without an id, which keep a null component and count as kept. Repeated
    rows share a component. Other columns are not read.
    """
    signed = materialize(signatures(in_small_batches(documents)), "signatures")
    classes = materialize(signed.where("doc_id is not null and n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("first_doc"), F.first("n_shingles").alias("n_shingles"),
        F.first("registers").alias("registers")).withColumn("id", F.monotonically_increasing_id()), "classes")
    members = materialize(shared_buckets(classes), "shared-buckets")
    found = materialize(classes.join(members.select("id").distinct(), "id", "left_semi"), "candidates")
    wanted = documents.join(small_side(found.select(F.col("first_doc").alias("doc_id"))), "doc_id", "left_semi")
    sets = materialize(full_sets(wanted).join(small_side(found.select("set_key", "id")), "set_key").dropDuplicates(
        ["id"]).select("id", "shingles"), "full-sets")
    labels = materialize(found.select("id", F.col("id").alias("component")), "component-labels")
    members = materialize(with_room(members, found, sets), "members")
    tried, turn, linked = None, 0, True
    while linked or turn < LEAST_TURNS:
        pairs = pivot_pairs(members, labels, turn)
        pairs = materialize(pairs.join(tried, ["a", "b"], "left_anti") if tried else pairs, "pairs")
        tried = tried.union(pairs) if tried else pairs
        links = materialize(confirmed(pairs, found, sets), "links")
        if linked := not links.isEmpty():
            labels = merge_components(labels, links, turn)
        turn += 1
    texts = sets.join(small_side(materialize(members.select("id", "n_shingles").distinct().join(
        labels, "id"), "roomy-texts")), "id")
    pairs = materialize(remaining_pairs(open_texts(texts)).join(tried, ["a", "b"], "left_anti"), "pairs")
    labels = merge_components(labels, materialize(confirmed(pairs, found, sets), "links"), turn)
    placed = classes.select("set_key", "id", "first_doc").join(labels, "id", "left").withColumn(
        "component", F.coalesce("component", "id"))
    least = placed.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    keyed = placed.join(least, "component").select("set_key", "component_id")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return signed.join(keyed, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """One document of each group of near copies, with its columns unchanged: the one with the
    smallest doc_id, and of rows that share it the first.

    Groups are found among rows, so of exactly repeated rows one stays, and different texts
    stay even if they share an id. Rows without an id come last in their group."""
    numbered = materialize(documents.withColumn(ROW, F.monotonically_increasing_id()), "numbered-documents")
    groups = materialize(components(numbered.select(F.col(ROW).alias("doc_id"), "text")).select(
        F.col("doc_id").alias(ROW), "component_id").where("component_id is not null"), "near-copies")
    several = groups.groupBy("component_id").count().where("count > 1").select("component_id")
    members = groups.join(several, "component_id").join(numbered.select(ROW, "doc_id"), ROW)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW))[ROW]
    repeats = materialize(members.join(members.groupBy("component_id").agg(first.alias("first")), "component_id").where(
        F.col(ROW) != F.col("first")).select(ROW), "repeats")
    return numbered.join(small_side(repeats), ROW, "left_anti").select(documents.columns)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of near copies and whether it is the one to keep."""
    return components(spark.read.parquet(f"{root}/documents.parquet"))
