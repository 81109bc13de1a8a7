"""Links between the raw tables, and values in them that point nowhere."""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewise.sources.tables import RawTables, register_tables

# Table, column, the table whose ``id`` it holds, and for the log the ``table`` text of its rows.
LINKS = (
    ("job_match", "job_id", "jobs", None),
    ("interactive_packet", "job_id", "jobs", None),
    ("self_serve_interview_requests", "job_id", "jobs", None),
    ("job_changes_history", "job_id", "jobs", None),
    ("job_changes_history", "table_id", "job_match", "ms2_job_match"),
    ("job_changes_history", "table_id", "interactive_packet", "ms2_interactive_packet"),
    ("job_changes_history", "table_id", "job_packet", "ms2_job_packet"),
    ("job_changes_history", "table_id", "jobs", "ms2_job"),
    ("jobs", "vertical_eng_leader_id", "staff_user", None),
    ("jobs", "opportunity_owner_id", "staff_user", None),
    ("jobs", "talent_ops_id", "staff_user", None),
    ("interactive_packet_developers", "interactive_packet_id", "interactive_packet", None),
    ("job_packet_developers", "packet_id", "job_packet", None),
    ("opportunity", "accountid", "account", None),
    ("opportunity_history", "opportunityid", "opportunity", None),
    ("opportunity_geo", "opportunityid", "opportunity", None),
)


def link_values(t: RawTables) -> DataFrame:
    """link, target_table, value: every value of every link, each table read once."""
    out = None
    numbered = [(number, *link) for number, link in enumerate(LINKS)]
    for table, links in groupby(numbered, key=lambda link: link[1]):
        values = [F.when(F.lit(True) if logged is None else F.col("table") == logged, F.struct(
            F.lit(number).alias("link"), F.lit(target).alias("target_table"), F.col(column).cast("string").alias("value")))
            for number, _, column, target, logged in links]
        part = t.table(table).select(F.inline(F.array(*values))).where("link is not null")
        out = part if out is None else out.union(part)
    return out


def dangling_links(t: RawTables) -> DataFrame:
    """Per link: its rows, those without a value, and those whose value no target row has.

    Rows are counted per value before they meet the targets, so one job with a tenth
    of the log is one row of the join."""
    counted = link_values(t).groupBy("link", "target_table", "value").agg(F.count(F.lit(1)).alias("n"))
    targets = None
    for name in sorted({target for _, _, target, _ in LINKS}):
        ids = t.table(name).select(F.lit(name).alias("target_table"), F.col("id").cast("string").alias("value"))
        targets = ids if targets is None else targets.union(ids)
    found = counted.join(targets.distinct().withColumn("found", F.lit(True)), ["target_table", "value"], "left")
    lost = F.col("value").isNotNull() & F.col("found").isNull()
    per_link = found.groupBy("link").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("null_rows"),
        F.sum(F.when(lost, F.col("n"))).alias("orphan_rows"), F.count(F.when(lost, 1)).alias("orphan_values"))
    names = t.spark.createDataFrame(
        [(number, *link[:3]) for number, link in enumerate(LINKS)],
        "link int, table_name string, column_name string, target_table string")
    counts = ["rows", "null_rows", "orphan_rows", "orphan_values"]
    return names.join(per_link, "link", "left").fillna(0, counts).select(
        "table_name", "column_name", "target_table", *counts)


def reference_audit(spark: SparkSession, root: str) -> DataFrame:
    """Register the raw tables in the catalog and report every link between them, read by name."""
    register_tables(spark, root)
    return dangling_links(RawTables(spark, "", "raw"))
