"""Streaming versions of the log-driven tables.

Each job reads a raw table as a stream of arriving files, keeps its state in
a checkpoint under a base folder, and writes a changelog (see
:mod:`stagewise.streaming.core`). Restarting with the same base resumes from
the last committed batch: files already processed are not read again, and a
batch replayed after a failure overwrites its own changelog entry, so
nothing is counted twice. No watermark is set, because rows may arrive
arbitrarily late and must still count; state therefore grows with the number
of keys (use the RocksDB state store provider on a cluster).

* :func:`daily_log_volume`     changes, distinct rows and distinct row ids
                               per (day, source table): three concurrent
                               streaming aggregations (two after streaming
                               de-duplication)
* :func:`pair_interviews`      earliest interview-stage change per live pair:
                               a stream-static join to the matches and a
                               streaming ``min``; a late, earlier change
                               replaces the answer
* :func:`stage_milestones_stream`  milestone timestamps per opportunity: each
                               batch's snapshots are appended to a bucketed
                               history table and the touched opportunities are
                               recomputed with the batch operators, because a
                               backdated row can change its successors'
                               transitions
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewise import rules
from stagewise.operators.relational import keep_live
from stagewise.operators.temporal import stage_milestones, stage_transitions
from stagewise.session import scratch_path
from stagewise.sources.tables import RawTables
from stagewise.streaming.core import (
    changelog_writer,
    latest_per_key,
    read_stream,
    run_to_end,
    start_stream,
    wait_for,
)

LOG_COLUMNS = ["time_changed", "table_id", "table", "column", "old_value", "new_value", "job_id"]

# ---------------------------------------------------------------------------
# Daily log volume
# ---------------------------------------------------------------------------


def daily_log_volume(spark: SparkSession, log_stream: DataFrame, base: str) -> DataFrame:
    """Run the three counting streams to the end of the available input and
    return the current (day, table) counts."""
    base = base.rstrip("/")
    with_day = log_stream.withColumn("day", F.to_date("time_changed"))
    parts = {
        "changes": with_day,
        "distinct_rows": with_day.dropDuplicates(LOG_COLUMNS),
        "rows_changed": with_day.dropDuplicates(["day", "table", "table_id"]),
    }
    running = []
    for name, stream in parts.items():
        counted = stream.groupBy("day", "table").agg(F.count(F.lit(1)).alias(name))
        running.append(start_stream(counted, f"{base}/checkpoints/{name}",
                                    changelog_writer(f"{base}/changelog/{name}")))
    wait_for(*running)
    results = [latest_per_key(spark, f"{base}/changelog/{name}", ["day", "table"], [name],
                              f"day date, `table` string, {name} bigint") for name in parts]
    out = results[0]
    for r in results[1:]:
        out = out.join(r, ["day", "table"], "left")
    return out.select("day", "table", "changes", "distinct_rows", "rows_changed")


def stream_daily_log_volume(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Daily changes per source table over the audit log read as a stream.
    The job is started a second time from its checkpoint before the table is
    returned: the restart finds no new files and counts nothing twice."""
    base = base or scratch_path(spark, "streams/daily_log_volume")
    daily_log_volume(spark, read_stream(spark, root, "job_changes_history"), base)
    return daily_log_volume(spark, read_stream(spark, root, "job_changes_history"), base)


# ---------------------------------------------------------------------------
# Pair interviews
# ---------------------------------------------------------------------------


def pair_interviews(spark: SparkSession, log_stream: DataFrame, matches: DataFrame, base: str) -> DataFrame:
    """Earliest interview-stage status change per live (job, developer).

    The stream keeps the earliest change per match id. Matches are looked up when the table is
    read, so a change also counts if its match is stored later."""
    base = base.rstrip("/")
    old = F.col("old_value")
    firsts = log_stream.where(
        (F.col("table") == F.lit(rules.MATCH_TABLE))
        & (F.col("column") == F.lit(rules.MATCH_STATUS_COLUMN))
        & F.col("new_value").isin(list(rules.INTERVIEW_STATUS_CODES))
        & (old.isNull() | old.isin(list(rules.INITIAL_OLD_VALUES)))
    ).groupBy("table_id").agg(F.min("time_changed").alias("time_changed"))
    run_to_end(firsts, f"{base}/checkpoints/matches", changelog_writer(f"{base}/changelog"))
    changes = latest_per_key(spark, f"{base}/changelog", ["table_id"], ["time_changed"],
                             "table_id bigint, time_changed timestamp_ntz")
    live = keep_live(matches, "is_deleted").where(F.col("developer_id").isNotNull()).select(
        F.col("id").alias("table_id"), "job_id", "developer_id")
    return changes.join(live, "table_id").groupBy("job_id", "developer_id").agg(
        F.min("time_changed").alias("first_interview_time"))


def stream_pair_interview_events(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Earliest interview per live pair, over the audit log read as a stream;
    restarted once from its checkpoint before the table is returned."""
    base = base or scratch_path(spark, "streams/pair_interviews")
    t = RawTables(spark, root)
    pair_interviews(spark, read_stream(spark, root, "job_changes_history"), t.job_match, base)
    return pair_interviews(spark, read_stream(spark, root, "job_changes_history"), t.job_match, base)


# ---------------------------------------------------------------------------
# Stage milestones
# ---------------------------------------------------------------------------

MILESTONE_COLUMNS = ["lost_last", "complete_last", "start_first", "trial_first", "signed_first", "chosen_first"]


def _bucket(buckets: int):
    return F.pmod(F.xxhash64(F.col("opportunityid")), F.lit(buckets)).cast("int")


def stage_milestones_stream(spark: SparkSession, history_stream: DataFrame, base: str,
                            buckets: int = 64) -> DataFrame:
    """Six milestone timestamps per opportunity, maintained as snapshots arrive."""
    base = base.rstrip("/")
    store = f"{base}/history"
    changelog = f"{base}/changelog"

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("opportunityid", "createddate", "stagename").withColumn("__bucket", _bucket(buckets))
        rows.write.mode("overwrite").partitionBy("__bucket").parquet(f"{store}/batch_id={batch_id}")
        # A batch without rows writes no file, so the columns are declared.
        stored = spark.read.schema(rows.schema)
        touched = stored.parquet(f"{store}/batch_id={batch_id}").select("opportunityid", "__bucket").distinct()
        history = stored.parquet(store)
        history = history.join(touched.select("__bucket").distinct(), "__bucket", "left_semi") \
            .join(touched.select("opportunityid"), "opportunityid", "left_semi")
        ms = stage_milestones(stage_transitions(history.select("opportunityid", "createddate", "stagename")))
        ms.write.mode("overwrite").parquet(f"{changelog}/batch_id={batch_id}")

    run_to_end(history_stream, f"{base}/checkpoints/history", process, output_mode="append")
    ddl = "opportunityid string, " + ", ".join(f"{c} timestamp_ntz" for c in MILESTONE_COLUMNS)
    return latest_per_key(spark, changelog, ["opportunityid"], MILESTONE_COLUMNS, ddl)


def stream_stage_milestones(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Milestones per opportunity over the stage history read as a stream;
    restarted once from its checkpoint before the table is returned."""
    base = base or scratch_path(spark, "streams/stage_milestones")
    stage_milestones_stream(spark, read_stream(spark, root, "opportunity_history"), base)
    return stage_milestones_stream(spark, read_stream(spark, root, "opportunity_history"), base)
