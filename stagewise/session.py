"""Session settings the plans rely on, and the shared folder for written tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every plan assumes: UTC wall clock for calendar functions, ANSI casts
# (a strict cast must fail on bad text), and adaptive execution so that join
# strategy, skewed partitions and shuffle partition counts are decided from
# runtime statistics rather than guesses.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the plans depend on to an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, app: str = "stagewise", checkpoint_dir: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A local session for development and tests; clusters bring their own."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.driver.memory", "8g")
    )
    for key, value in REQUIRED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not checkpoint_base(spark, required=False):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
    return spark


def checkpoint_base(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Written intermediate tables, curated outputs of ad-hoc runs and streaming
    checkpoints all live under it, so that any executor (and a restarted job)
    can read them back.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value and required:
        raise RuntimeError("spark.checkpoint.dir is not set; written tables need a shared folder")
    return value


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint base, unique to this call."""
    return f"{checkpoint_base(spark).rstrip('/')}/stagewise/{purpose}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Compute ``df`` once and cut its lineage: the rows are written as a
    Parquet table in a fresh folder under the shared checkpoint folder and
    read back, so every consumer reads the saved rows instead of re-running
    the plan, a lost executor costs a re-read rather than a recomputation,
    and the planner sees the table's real size."""
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)
