"""Published tables and the log of refresh runs.

Nothing here replaces or deletes files. A published table is a folder of versions
and a small log that names the current one: readers see the old version until the new
one is complete. A refresh run writes into a folder of its own, and each finished stage
adds a row to the log of runs, so a stage stopped mid-write is not taken for done.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSIONS = "version string, logged_at long"
FINISHED_STAGES = "run string, inputs string, as_of string, stage string, path string, logged_at long"


def add_entry(spark: SparkSession, path: str, columns: str, *values: str) -> None:
    spark.createDataFrame([(*values, time.time_ns())], columns).coalesce(1).write.mode("append").parquet(path)


def read_log(spark: SparkSession, path: str, columns: str) -> DataFrame:
    """The log at ``path``; no rows if none was written yet."""
    try:
        return spark.read.schema(columns).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], columns)


def publish(df: DataFrame, path: str) -> DataFrame:
    """Make ``df`` the current version of the table at ``path`` and return what readers
    see. Older versions stay for readers that have begun."""
    version = uuid.uuid4().hex
    df.write.parquet(f"{path}/versions/{version}")
    add_entry(df.sparkSession, f"{path}/log", VERSIONS, version)
    return read_published(df.sparkSession, path)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The current version of a published table."""
    version = read_log(spark, f"{path}/log", VERSIONS).agg(F.max_by("version", "logged_at")).first()[0]
    if version is None:
        raise FileNotFoundError(f"no table was published at {path}")
    return spark.read.parquet(f"{path}/versions/{version}")


def latest_run(spark: SparkSession, base: str, inputs: str) -> dict | None:
    """The last run over the same inputs: its id, clock and the path of each finished stage."""
    runs = read_log(spark, f"{base}/log", FINISHED_STAGES).where(F.col("inputs") == inputs)
    row = runs.groupBy("run", "as_of").agg(F.collect_list(F.struct("stage", "path")).alias("stages"), F.max(
        "logged_at").alias("logged_at")).orderBy(F.desc("logged_at")).first()
    return {"run": row.run, "as_of": row.as_of, "stages": dict(row.stages)} if row else None
