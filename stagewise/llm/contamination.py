"""Benchmark passages inside training documents, also with some words changed.

Spaced seeds hash a few words of each window and skip fixed positions, so a
changed word that falls on a skipped place doesn't hide the passage. Seeds that a
document and a benchmark item share give the place where the item would lie;
there the words are compared one by one. All of it is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewise.llm.binding import bound
from stagewise.llm.sizes import small_side
from stagewise.session import materialize

# Positions that count in each window; the words between them may differ. Wherever a quarter
# of an item's words was changed, one of these still finds it (tested for all placements).
SEEDS = ((0, 2, 3, 4), (0, 1, 2, 5), (0, 1, 4, 6))
SHORTEST_SPAN = 1 + min(seed[-1] for seed in SEEDS)
# An overlap counts if this share of the words is equal in a stretch of the item
# this long (all of it, if it is shorter). Items under eight words must stand word for word.
STRETCH_WORDS = 20
LEAST_EQUAL = 0.75
WHOLE_UNDER = 8
# Places with their items' words, of some hundred bytes each.
MOST_BROADCAST_PLACES = 100_000


def words(text: Column) -> Column:
    """Lower-case words of letters and digits; none for a null text."""
    split = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.filter(split, lambda word: word != "")


def seed_rows(texts: DataFrame, key: str) -> DataFrame:
    """(key, place, seed) of all windows of all texts, a row for each seed.

    Shifted copies of the word hashes, zipped, give each window its words as
    columns, so the seeds are plain compiled expressions."""
    hashed = texts.select(key, F.transform(words(F.col("text")), lambda word: F.xxhash64(word)).alias("hashed"))
    used = sorted({k for seed in SEEDS for k in seed})
    windows = F.size("hashed") - SHORTEST_SPAN + 1
    zipped = F.arrays_zip(F.sequence(F.lit(0), windows - 1).alias("place"), *[
        F.slice("hashed", k + 1, windows).alias(f"word{k}") for k in used])
    rows = hashed.where(F.size("hashed") >= SHORTEST_SPAN).select(
        key, F.inline(zipped).alias("place", *[f"word{k}" for k in used]))
    # Longer seeds end before the text does; their last word is missing there.
    return rows.select(key, "place", F.explode(F.array(*[
        F.when(F.col(f"word{seed[-1]}").isNotNull(), F.xxhash64(F.lit(number), *[f"word{k}" for k in seed]))
        for number, seed in enumerate(SEEDS)])).alias("seed")).where("seed is not null")


def places(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(text_key, item_id, start): where an item would begin in a text that
    shares a seed with it. start is negative if the item's head is missing."""
    known = small_side(materialize(seed_rows(benchmark, "item_id").distinct(), "benchmark-seeds"))
    texts = documents.select(F.xxhash64("text").alias("text_key"), "text")
    return seed_rows(texts, "text_key").join(known.withColumnRenamed("place", "item_place"), "seed").select(
        "text_key", "item_id", (F.col("place") - F.col("item_place")).alias("start")).distinct()


def best_stretch(document: Column, item: Column, start: Column) -> Column:
    """Largest share of equal words in any stretch of the item laid at ``start``."""
    matches = F.transform(item, lambda word, i: F.when(
        (start + i >= 0) & (F.get(document, start + i) == word), 1).otherwise(0))
    length = F.least(F.size(item), F.lit(STRETCH_WORDS))
    total = lambda part: F.aggregate(part, F.lit(0), lambda a, b: a + b)
    return bound(matches, lambda equal: F.array_max(F.transform(
        F.sequence(F.lit(0), F.size(item) - length), lambda i: total(F.slice(equal, i + 1, length))))) / length


def overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Column ``row`` (the whole document) and ``found``: the items it holds,
    each with its place (in words) and the share of equal words; else null.

    Upper case and punctuation don't count. Items under five words are too
    short to tell and are found nowhere; null texts hold and are nothing.
    Places belong to a text, so rows that repeat a text or have no id share them.
    """
    items = benchmark.select("item_id", words(F.col("text")).alias("item")).where(F.size("item") >= SHORTEST_SPAN)
    found = small_side(materialize(places(documents, benchmark.where("text is not null")).join(items, "item_id").groupBy(
        "text_key").agg(F.collect_list(F.struct("item_id", "start", "item")).alias("places")), "benchmark-places"),
        MOST_BROADCAST_PLACES)
    rows = documents.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_key"))
    compared = bound(words(F.col("row.text")), lambda split: F.transform("places", lambda p: F.struct(
        p["item_id"].alias("item_id"), p["start"].cast("long").alias("start"),
        best_stretch(split, p["item"], p["start"]).alias("equal"), F.size(p["item"]).alias("n_words"))))
    enough = lambda p: p["equal"] >= F.when(p["n_words"] < WHOLE_UNDER, 1.0).otherwise(LEAST_EQUAL)
    return rows.join(found, "text_key", "left").select("row", F.when(
        F.col("places").isNotNull(), F.filter(compared, enough)).alias("found"))


def contaminated() -> Column:
    return F.coalesce(F.size("found") > 0, F.lit(False))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with their columns unchanged."""
    return overlaps(documents, benchmark).where(~contaminated()).select("row.*")


def benchmark_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Every document, whether it holds benchmark items, and which ones where."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    found = overlaps(documents, spark.read.parquet(f"{root}/benchmark.parquet"))
    ids = F.array_sort(F.array_distinct("found.item_id"))
    return found.select("row.doc_id", contaminated().alias("contaminated"),
                        F.when(contaminated(), ids).alias("item_ids"),
                        F.when(contaminated(), F.col("found")).alias("overlaps"))
