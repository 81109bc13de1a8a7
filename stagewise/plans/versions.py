"""Milestone dates as they were known at earlier refreshes."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagewise.operators.relational import last_per_key
from stagewise.plans import opportunities as opp
from stagewise.session import scratch_path
from stagewise.sources.curated import VERSIONS, add_entry, read_log
from stagewise.sources.tables import RawTables

MILESTONES = ["lost_last", "complete_last", "start_first", "trial_first", "signed_first", "chosen_first"]
STORED = "opportunityid string, valid_from timestamp_ntz, " + ", ".join(f"{name} timestamp_ntz" for name in MILESTONES)
# Refreshes see the records created before their time; the last one comes after all records.
REFRESHES = ("2023-01-01", "2024-01-01", "2025-01-01", "2030-01-01")


def stored_versions(spark: SparkSession, store: str) -> DataFrame:
    """All versions that finished refreshes have added."""
    added = [row.version for row in read_log(spark, f"{store}/log", VERSIONS).select("version").collect()]
    if not added:
        return spark.createDataFrame([], STORED)
    return spark.read.schema(STORED).parquet(*[f"{store}/versions/{version}" for version in added])


def add_versions(dates: DataFrame, store: str, at: str) -> None:
    """Add a version for each opportunity that is new or has other dates than its latest one.

    Stored rows are never rewritten: a version ends where the next one begins. Only a
    finished refresh is logged, so one that stopped can simply run again."""
    spark = dates.sparkSession
    latest = last_per_key(stored_versions(spark, store), ["opportunityid"], ["valid_from"], MILESTONES).select(
        "opportunityid", F.struct(*MILESTONES).alias("known"))
    changed = dates.join(latest, "opportunityid", "left").where(
        F.col("known").isNull() | ~F.struct(*MILESTONES).eqNullSafe(F.col("known")))
    version = uuid.uuid4().hex
    changed.select("opportunityid", F.lit(at).cast("timestamp_ntz").alias("valid_from"), *MILESTONES).write.parquet(
        f"{store}/versions/{version}")
    add_entry(spark, f"{store}/log", VERSIONS, version)


def version_periods(spark: SparkSession, store: str) -> DataFrame:
    """Every version with the time at which the next one replaced it."""
    following = Window.partitionBy("opportunityid").orderBy("valid_from")
    return stored_versions(spark, store).select(
        "opportunityid", "valid_from", F.lead("valid_from").over(following).alias("valid_to"), *MILESTONES)


def milestone_dates(t: RawTables, before: str) -> DataFrame:
    """The six dates of every live opportunity from the records created before a time."""
    seen = F.col("createddate") < F.lit(before).cast("timestamp_ntz")
    return opp.live_creation_dates(t.opportunity.where(seen)).select("opportunityid").join(
        opp.milestones(t.opportunity_history.where(seen)), "opportunityid", "left")


def curated_versions(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Every version of each opportunity's milestone dates over all refreshes, with the period
    in which it was current."""
    t = RawTables(spark, root)
    store = store or scratch_path(spark, "milestone-versions")
    for at in REFRESHES:
        add_versions(milestone_dates(t, at), store, at)
    return version_periods(spark, store)
