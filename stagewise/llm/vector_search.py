"""Exact nearest vectors by inner product, searched block of dimensions by block.

Vectors are packed in blocks with one row per dimension. For each query, partial
scores grow by some dimensions at a time. What the rest can still add is at
most the product of both rests' lengths, so candidates whose upper bound is
under the k-th best lower bound leave, and the survivors are compacted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagewise.session import materialize

QUERIES_PER_BLOCK = 2048
DIMENSIONS_AT_A_TIME = 16
STEPS_PER_UNIT = 256
BLOCK_COLUMNS = "n long, ids binary, vectors binary"


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) of vectors without null or non-finite components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return vectors.where(F.col("vec_id").isNotNull() & finite).select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))


def packed(batch: pd.DataFrame) -> pd.DataFrame:
    """One block: whole-number vectors side by side, short ones filled with zeros."""
    matrix = np.zeros((max((len(v) for v in batch["embedding"]), default=0), len(batch)))
    for at, vector in enumerate(batch["embedding"]):
        matrix[:len(vector), at] = np.floor(STEPS_PER_UNIT * np.asarray(vector, float))
    return pd.DataFrame({"n": [len(batch)], "ids": [batch["vec_id"].to_numpy(np.int64).tobytes()],
                         "vectors": [matrix.tobytes()]})


def candidate_blocks(vectors: DataFrame) -> DataFrame:
    """Blocks of vectors as they lie in the table; nothing is shuffled."""
    return vectors.mapInPandas(lambda batches: (packed(b) for b in batches if len(b)), BLOCK_COLUMNS)


def query_blocks(queries: DataFrame) -> DataFrame:
    blocks = -(-max(1, queries.count()) // QUERIES_PER_BLOCK)
    dealt = queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
    return dealt.groupBy("block").applyInPandas(packed, BLOCK_COLUMNS)


def unpacked(n: int, ids: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(ids, np.int64), np.frombuffer(vectors).reshape(-1, n)


def rest_lengths(matrix: np.ndarray, step: int) -> np.ndarray:
    """Length of each vector's part from every multiple of ``step`` on."""
    squares = np.add.reduceat(matrix**2, np.arange(0, len(matrix), step), axis=0)
    return np.sqrt(squares[::-1].cumsum(0)[::-1])


def best_of_block(query: np.ndarray, query_rest: np.ndarray, matrix: np.ndarray, rest: np.ndarray,
                  alive: np.ndarray, k: int, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions that can be among the k best (ties included) with exact scores."""
    scores = np.zeros(len(alive))
    for part, start in enumerate(range(0, len(query), step)):
        rows = matrix[start:start + step]
        scores = scores + query[start:start + step] @ (rows if len(alive) == matrix.shape[1] else rows[:, alive])
        if part + 1 < len(rest) and len(alive) > k:
            # One more than the bound outweighs rounding: scores are whole numbers.
            slack = query_rest[part + 1] * rest[part + 1, alive] + 1
            least = np.partition(scores - slack, -k)[-k]
            staying = scores + slack >= least
            alive, scores = alive[staying], scores[staying]
    return alive, scores


def search_blocks(pairs: Iterator[pd.DataFrame], k: int, step: int = DIMENSIONS_AT_A_TIME
                  ) -> Iterator[pd.DataFrame]:
    for batch in pairs:
        for pair in batch.itertuples(index=False):
            ids, matrix = unpacked(pair.n, pair.ids, pair.vectors)
            query_ids, queries = unpacked(pair.query_n, pair.query_ids, pair.query_vectors)
            dimensions = min(len(matrix), len(queries))
            matrix, queries = matrix[:dimensions], queries[:dimensions]
            if not dimensions:
                matrix, queries = np.zeros((1, pair.n)), np.zeros((1, pair.query_n))
            rest, query_rests = rest_lengths(matrix, step), rest_lengths(queries, step)
            found = []
            for at, query_id in enumerate(query_ids):
                alive, scores = best_of_block(queries[:, at], query_rests[:, at], matrix, rest,
                                              np.flatnonzero(ids != query_id), k, step)
                best = np.lexsort((ids[alive], -scores))[:k]
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[alive[best]],
                                           "score": scores[best].astype(np.int64)}))
            yield pd.concat(found)


def nearest(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest whole-number scores of each query among all other vectors.

    Components count in steps of 1/256, rounded down. Ties go to the smaller
    vec_id. Null vectors and those with null or non-finite components take no part;
    shorter vectors count as filled up with zeros. A query never finds its own id.
    Fewer than k other vectors give fewer rows; an empty table gives none.
    """
    candidates = materialize(candidate_blocks(usable(vectors)), "vector-blocks")
    asked = materialize(query_blocks(usable(queries)), "query-blocks")
    # Blocks meet blocks: a few large rows, not every vector with every query.
    pairs = candidates.crossJoin(asked.toDF("query_n", "query_ids", "query_vectors"))
    found = pairs.mapInPandas(lambda batches: search_blocks(batches, k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches for every fiftieth vector."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"), 5)
