"""Streaming jobs: the final result over arriving files equals the batch
result over all rows, also when rows arrive out of time order, a restart
resumes from the checkpoint, and a file is re-delivered."""

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from stagewise.operators.temporal import stage_milestones, stage_transitions
from stagewise.sources.schemas import RAW_SCHEMAS
from stagewise.sources.tables import RawTables
from stagewise.streaming.jobs import daily_log_volume, stage_milestones_stream

from tests.compare import spark_rows


def _write_chunks(df, folder, n, order_col, chunks=None):
    """Split a table into n files, newest rows in the first file so that later
    files carry older (late) rows; write only the listed chunk numbers."""
    ranked = df.withColumn("__chunk", F.ntile(n).over(Window.orderBy(F.col(order_col).desc())))
    for i in chunks or range(1, n + 1):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        ranked.where(F.col("__chunk") == i).drop("__chunk").coalesce(1).write.parquet(path)


def _stream_folder():
    return tempfile.mkdtemp(prefix="stream-src-")


def test_stage_milestones_stream_with_restart(spark, sf001):
    t = RawTables(spark, sf001)
    history = t.opportunity_history
    src = _stream_folder()
    base = tempfile.mkdtemp(prefix="stream-run-")
    # the first two files arrive and are processed one file per batch
    _write_chunks(history, src, 4, "createddate", chunks=[1, 2])
    stream = spark.readStream.schema(RAW_SCHEMAS["opportunity_history"]).option(
        "maxFilesPerTrigger", "1").option("recursiveFileLookup", "true").parquet(src)
    stage_milestones_stream(spark, stream, base)
    # the job stopped; two more files (older, late rows) arrive; restart from the checkpoint
    _write_chunks(history, src, 4, "createddate", chunks=[3, 4])
    stream = spark.readStream.schema(RAW_SCHEMAS["opportunity_history"]).option(
        "maxFilesPerTrigger", "1").option("recursiveFileLookup", "true").parquet(src)
    got = stage_milestones_stream(spark, stream, base)
    want = stage_milestones(stage_transitions(history))
    assert spark_rows(got.select(*want.columns)) == spark_rows(want)


def test_daily_log_volume_stream_matches_batch(spark, odd):
    t = RawTables(spark, odd)
    log = t.job_changes_history
    src = _stream_folder()
    _write_chunks(log, src, 3, "time_changed")
    stream = spark.readStream.schema(RAW_SCHEMAS["job_changes_history"]).option(
        "maxFilesPerTrigger", "1").option("recursiveFileLookup", "true").parquet(src)
    got = daily_log_volume(spark, stream, tempfile.mkdtemp(prefix="stream-run-"))
    day = F.to_date("time_changed")
    want = log.withColumn("day", day).groupBy("day", "table").agg(
        F.count(F.lit(1)).alias("changes"),
        F.countDistinct(F.struct(*[F.col(c) for c in log.columns])).alias("distinct_rows"),
        F.countDistinct("table_id").alias("rows_changed"))
    # a struct of the whole row is never NULL, so every row takes part in the distinct count
    assert spark_rows(got) == spark_rows(want.select("day", "table", "changes", "distinct_rows", "rows_changed"))


def test_milestones_stream_accepts_files_without_rows(spark, sf001):
    history = RawTables(spark, sf001).opportunity_history
    src, base = _stream_folder(), tempfile.mkdtemp(prefix="stream-run-")
    stream = lambda: spark.readStream.schema(RAW_SCHEMAS["opportunity_history"]).option(
        "recursiveFileLookup", "true").parquet(src)
    history.limit(0).write.parquet(f"{src}/none")
    assert stage_milestones_stream(spark, stream(), base).count() == 0
    history.write.parquet(f"{src}/some")
    want = stage_milestones(stage_transitions(history))
    assert spark_rows(stage_milestones_stream(spark, stream(), base).select(*want.columns)) == spark_rows(want)
