"""Text quality without hand labels.

Heuristic labellers each look for one kind of junk and vote bad or stay silent. Expectation
maximisation over the counts of their vote patterns estimates how accurate each
one is, and so how likely each pattern is to be good. These posteriors train
a linear scorer over hashed word shapes, which then scores every document, also
those on which the labellers are silent or split.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import log2

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, ByteType, StringType, StructField, StructType

from stagewise.llm.sizes import in_small_batches
from stagewise.session import materialize

BAD, SILENT = 1, 0
LABELLERS = ("repetition", "few_words", "top_word", "symbols", "odd_words", "capitals", "shouting",
             "word_length", "lines")
# The scorer is fitted on at most about this many documents; everything else covers all.
TRAINING_ROWS = 20_000
HASHED_FEATURES = 1 << 12
ROUNDS = 100
# Words whose shape a task remembers.
SHAPES_KEPT = 50_000
SIGNS = StructType([StructField("votes", ArrayType(ByteType())), StructField("terms", ArrayType(StringType()))])
# One character per kind: letters keep their case, digits and marks are kinds of their own.
PUNCTUATION = set(".,;:'\"!?()-")


def shape(word: str) -> str:
    """The word's outline with runs shortened: 'Word,' is 'Xx,' and '12' is '0'."""
    out = ""
    for c in word:
        kind = "X" if c.isupper() else "x" if c.isalpha() else "0" if c.isdigit() else c
        if not out.endswith(kind):
            out += kind
        if len(out) == 8:
            break
    return out


class Shapes(dict):
    """Shape of each word seen, forgotten when it holds too many."""

    def __missing__(self, word: str) -> str:
        if len(self) >= SHAPES_KEPT:
            self.clear()
        value = self[word] = shape(word)
        return value


def signs(text: str | None, shapes: dict[str, str]) -> tuple[list[int], list[str]]:
    """The labellers' votes and the scorer's features of one text.

    Features are word shapes and a few measures of the whole text, each with
    the power of two that its share of the words comes to."""
    words = (text or "").split()
    if not words:
        return [BAD] * len(LABELLERS), ["empty"]
    n, counted = len(words), Counter(words)
    outlines: Counter[str] = Counter()
    letters = capitals = marks = shouts = 0
    for word, times in counted.items():
        outlines[shapes[word]] += times
    for outline, times in outlines.items():
        marks += times * any(c not in PUNCTUATION and not c.isalnum() for c in outline)
        capitals += times * (outline.startswith("X") and "x" not in outline)
        shouts += times * ("!" in outline)
        letters += times * ("x" in outline or "X" in outline)
    plain = sum(t for o, t in outlines.items() if o.strip("".join(PUNCTUATION)) in ("x", "Xx", "X"))
    repeated = sum(a == b for a, b in zip(words, words[1:], strict=False)) / n
    top = counted.most_common(1)[0][1] / n if n >= 20 else 0
    lines = [line for line in text.splitlines() if len(line) > 40]
    again = 1 - len(set(lines)) / len(lines) if lines else 0
    length = (len(text) - n) / n
    votes = [repeated > 0.2, n >= 50 and len(counted) < n / 10, top > 0.3, marks / n > 0.2,
             n >= 20 and plain / n < 0.7, n >= 5 and capitals > letters / 2,
             shouts / n > 0.3, not 2 < length < 15, again > 0.5]
    measures = {**outlines, "repeated": repeated * n, "top": top * n, "again": again * n}
    terms = [f"{name} {round(log2(times / n))}" for name, times in measures.items() if times * 100 > n]
    return [BAD if found else SILENT for found in votes], terms


@F.pandas_udf(SIGNS)
def text_signs(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    shapes = Shapes()
    for batch in texts:
        yield pd.DataFrame([signs(text, shapes) for text in batch], columns=["votes", "terms"])


def estimate_accuracies(patterns: np.ndarray, counts: np.ndarray, rounds: int = ROUNDS
                        ) -> tuple[np.ndarray, np.ndarray]:
    """Expectation maximisation for one hidden good/bad class behind the votes.

    Returns the probability of good for each pattern, and for each labeller the
    share of its votes that hit bad documents. It starts from the number of bad
    votes, so the two classes can't change places.
    """
    voted = (patterns == BAD).astype(float)
    good = 0.5 ** (2 * voted.sum(1)) * 0.95
    for _ in range(rounds):
        log_odds = np.zeros(len(patterns))
        for weight, sign in ((counts * good, 1), (counts * (1 - good), -1)):
            total = weight.sum() + 2
            chance = (voted.T @ weight + (0.02 if sign > 0 else 1)) / total
            log_odds += sign * (voted @ np.log(chance) + (1 - voted) @ np.log(1 - chance) + np.log(total))
        good = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    return good, (voted.T @ (counts * (1 - good))) / np.maximum(1, voted.T @ counts)


@dataclass
class QualityModel:
    accuracies: dict[str, float]
    scorer: LogisticRegressionModel | None

    def score(self, signs_column: str, documents: DataFrame) -> DataFrame:
        """Add the probability of good text as column ``score``."""
        if self.scorer is None:
            return documents.withColumn("score", F.lit(1.0))
        hashed = hashing().transform(documents.withColumn("terms", F.col(signs_column).terms))
        return self.scorer.transform(hashed).withColumn(
            "score", vector_to_array("probability")[1]).drop(
            "terms", "hashed", "rawPrediction", "probability", "prediction")


def hashing() -> HashingTF:
    return HashingTF(inputCol="terms", outputCol="hashed", numFeatures=HASHED_FEATURES, binary=True)


def fit_quality(texts: DataFrame, training_rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit on a column ``text``. Vote patterns are counted over all rows."""
    counted = texts.select(text_signs("text").votes.alias("votes")).groupBy("votes").count().toPandas()
    if counted.empty:
        return QualityModel({}, None)
    good, right = estimate_accuracies(np.array(counted["votes"].tolist()), counted["count"].to_numpy(float))
    accuracies = dict(zip(LABELLERS, right.tolist(), strict=True))
    if good.min() > 0.5 or good.max() < 0.5:
        return QualityModel(accuracies, None)
    posterior = texts.sparkSession.createDataFrame(
        [([int(v) for v in votes], float(p)) for votes, p in zip(counted["votes"], good, strict=True)],
        "votes array<tinyint>, good double")
    share = min(1.0, training_rows / int(counted["count"].sum()))
    sample = texts.sample(share, seed=7).select(text_signs("text").alias("signs")).select("signs.*")
    labelled = materialize(sample.join(F.broadcast(posterior), "votes").select(
        "terms", (F.col("good") > 0.5).cast("double").alias("label"),
        F.abs(F.col("good") * 2 - 1).alias("weight")), "training-sample")
    fitted = LogisticRegression(featuresCol="hashed", weightCol="weight", maxIter=30, regParam=1e-3,
                                ).fit(hashing().transform(labelled))
    return QualityModel(accuracies, fitted)


def scored(documents: DataFrame) -> DataFrame:
    """Columns ``row`` (the whole input row), ``signs`` and ``score``."""
    model = fit_quality(in_small_batches(documents).select("text"))
    return model.score("signs", documents.select(
        F.struct("*").alias("row"), text_signs("text").alias("signs")))


def is_good() -> Column:
    return F.col("score") >= 0.5


def keep_good(documents: DataFrame) -> DataFrame:
    """The documents that the scorer finds good, with their columns unchanged.

    Null, empty and blank texts are rejected. Equal texts get equal
    scores. If no document looks bad (or the table is empty), all texts with
    words are kept.
    """
    return scored(documents).where(is_good() & has_words()).select("row.*")


def has_words() -> Column:
    return F.coalesce(F.col("row.text").rlike(r"\S"), F.lit(False))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability of being good text, the decision, and the
    labellers' votes behind it."""
    return scored(spark.read.parquet(f"{root}/documents.parquet")).select(
        "row.doc_id", "score", (is_good() & has_words()).alias("kept"),
        F.map_from_arrays(F.array(*map(F.lit, LABELLERS)), "signs.votes").alias("votes"))
