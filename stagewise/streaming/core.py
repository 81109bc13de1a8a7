"""Building blocks for the streaming jobs: a file-stream source under the
declared schema, an exactly-once changelog sink, and the final view.

Sink guarantee. Every micro-batch's output rows are written to
``{changelog}/batch_id=N`` with ``mode("overwrite")``. A batch that is
replayed after a failure rewrites the same folder, so each batch lands
exactly once even though ``foreachBatch`` itself is at-least-once. The
current table is the newest row per key across batches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewise.sources.schemas import RAW_SCHEMAS
from stagewise.sources.tables import table_path


def stream_source_path(spark: SparkSession, root: str, name: str) -> tuple[str, str | None]:
    """The folder to watch and an optional file-name filter: a table stored
    as one file is watched through its parent folder, a table stored as a
    folder of part files is watched directly."""
    path = table_path(root, name)
    files = spark.read.parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/").split("/")[-1]):
        return root, f"{name}.parquet"
    return path, None


def read_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None,
                path: str | None = None) -> DataFrame:
    """A raw table read as a stream of arriving Parquet files, under its
    declared schema. ``path`` watches an explicit folder instead."""
    glob = None
    if path is None:
        path, glob = stream_source_path(spark, root, name)
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def changelog_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each batch's rows under its id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")
    return write


def start_stream(df: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None],
                 output_mode: str = "update", available_now: bool = True):
    """Start a streaming query writing through ``sink``, resuming from
    ``checkpoint`` if it exists."""
    writer = (df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .foreachBatch(sink))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def wait_for(*queries) -> None:
    """Wait until every query has processed what was available; re-raise a
    query's failure."""
    for query in queries:
        query.awaitTermination()
    for query in queries:
        if query.exception() is not None:
            raise query.exception()


def run_to_end(df: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None],
               output_mode: str = "update", available_now: bool = True) -> None:
    """Run one streaming query over everything available and wait for it."""
    wait_for(start_stream(df, checkpoint, sink, output_mode, available_now))


def latest_per_key(spark: SparkSession, changelog: str, keys: Sequence[str], value_cols: Sequence[str],
                   schema_ddl: str) -> DataFrame:
    """The current table: per key, the row from the newest batch."""
    try:
        log = spark.read.parquet(changelog)
    except AnalysisException:
        return spark.createDataFrame([], schema_ddl)
    newest = log.groupBy(*keys).agg(F.max(F.struct("batch_id", *value_cols)).alias("__r"))
    return newest.select(*keys, *[F.col(f"__r.{c}").alias(c) for c in value_cols])
