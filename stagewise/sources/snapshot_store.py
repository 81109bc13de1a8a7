"""A stored snapshot maintained by merging batches of rows.

The store is a Parquet folder partitioned by a hash bucket of the key. A
merge touches only the buckets its batch hits: it reads those buckets, merges
them with the batch, writes the result to a staging table under the shared
checkpoint folder (so the write no longer depends on the files it replaces)
and overwrites just those partitions. The merge rule must be idempotent and order-free (here: keep the
row that sorts first), so replaying a batch, or applying batches in another
order, leaves the same table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagewise.session import materialize

BUCKET = "__bucket"


def _bucket(key: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def read_store(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The stored rows; none if the store was not written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def merge_first_per_key(spark: SparkSession, path: str, batch: DataFrame, key: str, order: list[str],
                        buckets: int = 64) -> DataFrame:
    """Merge ``batch`` into the store at ``path`` keeping, per ``key``, the row
    that sorts first by ``order`` then every remaining column (ascending,
    NULLs first). Returns the stored table as readers see it."""
    others = [c for c in batch.columns if c != key and c not in order]
    cols = [key, *order, *others]
    incoming = batch.select(*cols).withColumn(BUCKET, _bucket(key, buckets))
    schema = incoming.schema
    # At most ``buckets`` numbers; as literals they keep the scan to those folders.
    touched = [row[0] for row in incoming.select(BUCKET).distinct().collect()]
    stored = read_store(spark, path, schema).where(F.col(BUCKET).isin(touched))
    incoming = incoming.unionByName(stored)
    merged = incoming.groupBy(BUCKET, key).agg(F.min(F.struct(*order, *others)).alias("r")).select(
        key, *[F.col(f"r.{c}").alias(c) for c in [*order, *others]], BUCKET)
    merged = materialize(merged, "snapshot_merge").hint("rebalance", BUCKET)
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(path)
    return read_store(spark, path, schema).drop(BUCKET)
