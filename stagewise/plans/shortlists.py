"""Legacy shortlists, and how they compare with interactive ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewise import rules
from stagewise.functions.expressions import first_digit_run_id, month_start
from stagewise.operators.relational import keep_live
from stagewise.plans import opportunities as opp
from stagewise.plans import pairs
from stagewise.sources.tables import RawTables


def legacy_sends(log: DataFrame, packets: DataFrame, members: DataFrame) -> DataFrame:
    """One row per (send, member) of legacy shortlists. Each logged send of a shortlist that is
    not deleted counts; one without members gives a row with a null developer."""
    sent = log.where(
        (F.col("table") == rules.LEGACY_PACKET_TABLE) & (F.col("column") == rules.LEGACY_PACKET_STATUS_COLUMN)
        & F.col("new_value").isin(*rules.LEGACY_SENT_STATUSES)
        & (F.col("old_value").isNull() | (F.col("old_value") == rules.LEGACY_INITIAL_STATUS))
    ).select("job_id", F.col("table_id").alias("packet_id"), F.col("time_changed").alias("packet_sent_time"))
    live = keep_live(packets, "is_deleted").select(F.col("id").alias("packet_id"))
    return sent.join(live, "packet_id").join(members, "packet_id", "left").select(
        "job_id", "packet_id", "packet_sent_time", F.lit(rules.OLD_PACKET_TYPE).alias("packet_type"), "developer_id")


def kind_results(sends: DataFrame, interviews: DataFrame, choices: DataFrame) -> DataFrame:
    """Per month and kind of shortlist: developers shown, and those interviewed and chosen later.

    Of several sends of a pair in one kind the earliest counts. ``interviews`` and ``choices`` hold
    one row per pair, with its first interview and its last choice."""
    pair = ["job_id", "developer_id"]
    shown = sends.where("job_id is not null and developer_id is not null").groupBy("packet_type", *pair).agg(
        F.min("packet_sent_time").alias("sent"))
    joined = shown.join(interviews, pair, "left").join(choices, pair, "left")
    return joined.groupBy(month_start("sent").alias("sent_month"), "packet_type").agg(
        F.count(F.lit(1)).alias("shown"),
        F.count(F.when(F.col("first_interview_time") >= F.col("sent"), 1)).alias("interviewed"),
        F.count(F.when(F.col("last_chosen") >= F.col("sent"), 1)).alias("chosen"))


def legacy_packet_sends(spark: SparkSession, root: str) -> DataFrame:
    """Every developer sent to a client in a legacy shortlist, with the send time."""
    t = RawTables(spark, root)
    return legacy_sends(t.job_changes_history, t.job_packet, t.job_packet_developers)


def shortlist_kind_results(spark: SparkSession, root: str) -> DataFrame:
    """Legacy and interactive shortlists compared per month of the send."""
    t = RawTables(spark, root)
    shown = ["job_id", "developer_id", "packet_type", "packet_sent_time"]
    sends = legacy_packet_sends(spark, root).select(shown).union(pairs.first_packet_sends(
        t.interactive_packet, t.interactive_packet_developers, t.job_changes_history).select(shown))
    chosen = opp.live_snapshot(t.opportunity).select(
        F.col("id").alias("opportunityid"), first_digit_run_id("matching_system_job_link__c").alias("job_id"),
        first_digit_run_id("matching_system_developer_link__c").alias("developer_id")).join(
        opp.milestones(t.opportunity_history), "opportunityid").groupBy("job_id", "developer_id").agg(
        F.max("chosen_first").alias("last_chosen"))
    return kind_results(sends, pairs.first_interview_events(t.job_changes_history, t.job_match), chosen)
