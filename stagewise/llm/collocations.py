"""Phrases whose words come together more often than apart, per language.

Every frequent pair leads a window of up to four words, filled up with blanks where it ends.
Only these longest windows are counted. Spark's ROLLUP then sums them over their last
words, which gives the count of every shorter phrase without counting it apart.

Windows end early where no phrase that matters can go on: a phrase is no more frequent than
any shorter one in it. A first pass counts words and pairs, a second one triples whose pairs
are both frequent. Filters of fixed size hold the frequent ones. If one takes a rare phrase
for a frequent one, a window stays longer than it needs to; no count changes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagewise.llm.sizes import in_small_batches
from stagewise.llm.words import WordHashes, byte_table
from stagewise.session import materialize

LONGEST, LEAST_COUNT, PER_LANGUAGE = 4, 30, 2000
LEAST_COVER_PERCENT = 80
SCORE_UNITS = 2_000_000
# A byte that UTF-8 never uses marks the end of a piece.
END = b"\xff"
ENDS = b".,;:!?\n\v\f\r"
TABLE = bytes(END[0] if code in ENDS else byte for code, byte in enumerate(byte_table(lambda c: c != "\t")))
END_HASH = np.uint64(xxhash.xxh64_intdigest(END))
# What one task holds: text and word hashes.
SLICE_BYTES = 4 << 20
WORDS_KEPT = 100_000
# Pairs and triples are told apart by 40 bits before the windows; a filter has 2^27 bits, 16 MB.
KEY_BITS, FILTER_BITS = 40, 27
FILTER_MASK = (1 << FILTER_BITS) - 1
BITMAP_BITS = 32_768
SPREAD = np.uint64(0x9E3779B97F4A7C15)
PARTS = 64
WORD_COLUMNS = [f"word_{i + 1}" for i in range(LONGEST)]


def slices(texts: list[bytes]) -> Iterator[list[bytes]]:
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size >= SLICE_BYTES:
            yield part
            part, size = [], 0
    if part:
        yield part


def sliced_words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """Languages with their words, a slice at a time; END closes every piece."""
    for batch in batches:
        by_language = defaultdict(list)
        for language, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            by_language[language].append(text)
        for language, texts in by_language.items():
            for part in slices(texts):
                yield language, END.join([*part, b""]).translate(TABLE).replace(END, b" " + END + b" ").split()


def phrase_keys(hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """A key for each ``length`` words in a row, and whether they are in one piece."""
    count = max(0, len(hashes) - length + 1)
    mixed = hashes[:count]
    inside = mixed != END_HASH
    for ahead in range(1, length):
        word = hashes[ahead:ahead + count]
        mixed = (mixed ^ (mixed >> np.uint64(29))) * SPREAD + word
        inside = inside & (word != END_HASH)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * SPREAD
    return (mixed >> np.uint64(64 - KEY_BITS)).astype(np.int64), inside


def words_and_pairs(texts: DataFrame) -> DataFrame:
    """lang, word, key, n: counts of each language's words (with their hash as key), of all its
    words together (without a word), and of pairs in any language (without a lang)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes(WORDS_KEPT)
        for language, words in sliced_words(batches):
            hashes = known.of(words)
            distinct, first, times = np.unique(hashes, return_index=True, return_counts=True)
            real = distinct != END_HASH
            distinct, first, times = distinct[real], first[real], times[real]
            keys, inside = phrase_keys(hashes, 2)
            pairs, pair_times = np.unique(keys[inside], return_counts=True)
            none = [None] * len(pairs)
            yield pa.RecordBatch.from_arrays([
                pa.array([language] * (len(distinct) + 1) + none, pa.string()),
                pa.array([*map(words.__getitem__, first.tolist()), None, *none], pa.binary()),
                pa.array(np.concatenate([distinct.view(np.int64), [0], pairs])),
                pa.array(np.concatenate([times, [times.sum()], pair_times]).astype(np.int64))], ["lang", "word", "key", "n"])

    return texts.mapInArrow(count, "lang string, word binary, key long, n long")


def likely_triples(texts: DataFrame, pairs: Broadcast) -> DataFrame:
    """key, n: counts of three words in a row of which both pairs are frequent."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes(WORDS_KEPT)
        for _, words in sliced_words(batches):
            hashes = known.of(words)
            frequent = frequent_starts(hashes, pairs.value, 2)
            keys, _ = phrase_keys(hashes, 3)
            triples, times = np.unique(keys[(frequent[:-1] & frequent[1:])[:len(keys)]], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(triples), pa.array(times)], ["key", "n"])

    return texts.mapInArrow(count, "key long, n long")


def frequent_filter(common: DataFrame) -> Broadcast:
    """A bit for each key, as bytes of a fixed number however many there are."""
    bit = F.col("key").bitwiseAND(F.lit(FILTER_MASK)) + 1
    rows = common.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect()
    bitmap = np.zeros(((1 << FILTER_BITS) // BITMAP_BITS, BITMAP_BITS // 8), np.uint8)
    for row in rows:
        bitmap[row.part - 1] = np.frombuffer(row.bits, np.uint8)
    return common.sparkSession.sparkContext.broadcast(bitmap.reshape(-1))


def in_filter(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    bit = keys & FILTER_MASK
    return (bitmap[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)


def frequent_starts(hashes: np.ndarray, bitmap: np.ndarray, length: int) -> np.ndarray:
    """For each word, whether a frequent phrase of ``length`` words starts there."""
    keys, inside = phrase_keys(hashes, length)
    starts = np.zeros(len(hashes), bool)
    starts[:len(keys)] = inside & in_filter(bitmap, keys)
    return starts


def windows_of(hashes: np.ndarray, pairs: np.ndarray, triples: np.ndarray) -> np.ndarray:
    """Four columns: the two words of a frequent pair and up to two that follow them, else 0."""
    # The last word is always an END, so a window never runs past the slice.
    two = frequent_starts(hashes, pairs, 2)
    three = two & frequent_starts(hashes, triples, 3)
    four = three & np.roll(three, -1)
    return np.stack([np.where(goes_on, np.roll(hashes, -ahead), np.uint64(0))[two]
                     for ahead, goes_on in enumerate([two, two, three, four])])


def added_up(windows: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct windows with their summed counts."""
    mixed = np.zeros(windows.shape[1], np.uint64)
    for column in windows:
        mixed = (mixed ^ (mixed >> np.uint64(31))) * SPREAD + column
    order = np.argsort(mixed)
    starts = np.flatnonzero(np.append(True, np.diff(mixed[order]) != 0)[:len(order)])
    return windows[:, order[starts]], np.add.reduceat(times[order], starts) if len(starts) else times


def longest_windows(texts: DataFrame, pairs: Broadcast, triples: Broadcast) -> DataFrame:
    """lang, the hashes of two words and of up to two that follow them (else 0), and n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes(WORDS_KEPT)
        for language, words in sliced_words(batches):
            windows = windows_of(known.of(words), pairs.value, triples.value)
            windows, times = added_up(windows, np.ones(windows.shape[1], np.int64))
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(times), pa.string()), *[
                pa.array(column.view(np.int64)) for column in windows], pa.array(times)], ["lang", *WORD_COLUMNS, "n"])

    return texts.mapInArrow(count, "lang string, " + ", ".join(f"{c} long" for c in WORD_COLUMNS) + ", n long")


def phrase_counts(windows: DataFrame) -> DataFrame:
    """lang, words (hashes), n of every phrase of several words with enough occurrences."""
    words = F.array(*WORD_COLUMNS)
    length = F.greatest(LONGEST - F.bit_count(F.col("rolled")), F.lit(0))
    # Equal windows are added up first, so that ROLLUP multiplies distinct ones only.
    distinct = windows.groupBy("lang", *WORD_COLUMNS).agg(F.sum("n").alias("n"))
    return distinct.rollup("lang", *WORD_COLUMNS).agg(F.sum("n").alias("n"), F.grouping_id().alias("rolled")).where(
        F.col("lang").isNotNull()).select("lang", F.slice(words, 1, length).alias("words"), "n").where(
        (F.size("words") > 1) & (F.col("n") >= LEAST_COUNT) & (F.try_element_at("words", F.lit(-1)) != 0))


def scored(phrases: DataFrame) -> DataFrame:
    """Each phrase of several words with the counts of the two parts of its weakest cut."""
    several = phrases.where(F.size("words") > 1)
    cuts = several.select("lang", "words", F.col("n").alias("a"), F.explode(
        F.sequence(F.lit(1), F.size("words") - 1)).alias("cut")).select(
        "*", F.slice("words", F.lit(1), F.col("cut")).alias("first"),
        F.slice("words", F.col("cut") + 1, F.size("words")).alias("rest"))
    part = lambda name, count: phrases.select("lang", F.col("words").alias(name), F.col("n").alias(count))
    score = F.expr(f"cast(a as decimal(20, 0)) * {SCORE_UNITS} div (cast(l as decimal(20, 0)) + r)")
    counted = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
    return counted.groupBy("lang", "words", "a").agg(
        F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest")).select(
        "lang", "words", "a", "weakest.l", "weakest.r", "weakest.score")


def covered(phrases: DataFrame) -> DataFrame:
    """lang, words and the count of the most frequent longer phrase around them."""
    longer = phrases.where(F.size("words") > 2).select("lang", "n", "words", F.explode(
        F.sequence(F.lit(2), F.size("words") - 1)).alias("length"))
    inner = longer.select("lang", "n", "words", "length", F.explode(
        F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)).alias("start"))
    return inner.groupBy("lang", F.slice("words", F.col("start"), F.col("length")).alias("words")).agg(
        F.max("n").alias("around"))


def spelled(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """The phrases with their text."""
    letters = phrases.select("lang", "words", F.posexplode("words").alias("place", "key")).join(words, ["lang", "key"])
    texts = letters.groupBy("lang", "words").agg(F.array_join(F.transform(F.array_sort(F.collect_list(
        F.struct("place", "word"))), lambda w: w.word), " ").alias("phrase"))
    return phrases.join(texts, ["lang", "words"])


def collocations(documents: DataFrame, per_language: int = PER_LANGUAGE) -> DataFrame:
    """The ``per_language`` best phrases of two to four words in each language.

    Columns: lang, rank, phrase, a (its count), l and r (the counts of its two parts), n (all
    words of the language) and score (0 to 1,000,000: how seldom the parts occur apart, at the
    cut where they do most). Phrases that mostly occur inside a longer one are left out.

    A null lang is ``und``; null and empty texts have no words; repeated rows count each time.
    Languages without a frequent phrase, and empty tables, give no rows. Other columns are
    not read. Words are told apart by 64-bit hashes.
    """
    texts = in_small_batches(documents).select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce(
        F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    enough = F.col("n") >= LEAST_COUNT
    common = materialize(words_and_pairs(texts).groupBy("lang", "word", "key").agg(F.sum("n").alias("n")).where(
        enough), "common-words")
    words = common.where("word is not null").select("lang", "key", F.col("word").cast("string").alias("word"), "n")
    pairs = frequent_filter(common.where("lang is null"))
    triples = frequent_filter(materialize(likely_triples(texts, pairs).groupBy("key").agg(F.sum("n").alias("n")).where(
        enough), "common-triples"))
    several = phrase_counts(longest_windows(texts, pairs, triples))
    phrases = materialize(several.union(words.select("lang", F.array("key").alias("words"), "n")), "phrases")
    free = scored(phrases).join(covered(phrases), ["lang", "words"], "left").where(
        F.coalesce(F.col("around").cast("decimal(20, 0)") * 100 < F.col("a").cast("decimal(20, 0)") * LEAST_COVER_PERCENT,
                   F.lit(True)))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # A language's best are among the best of its parts, so no task ranks a whole language.
    part = F.pmod(F.xxhash64("phrase"), F.lit(PARTS))
    best = spelled(free, words.drop("n")).withColumn("place", F.row_number().over(
        Window.partitionBy("lang", part).orderBy(*order))).where(F.col("place") <= per_language)
    totals = common.where("lang is not null and word is null").select("lang", F.col("n").alias("total"))
    return best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(
        F.col("rank") <= per_language).join(F.broadcast(totals), "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest phrases of each language in the documents."""
    return collocations(spark.read.parquet(f"{root}/documents.parquet"))
