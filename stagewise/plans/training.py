"""Training data for a model that proposes developers for jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewise.functions.expressions import elapsed_days, first_digit_run_id
from stagewise.operators.relational import keep_live
from stagewise.operators.running import bucketed_running_sum
from stagewise.plans import opportunities as opp
from stagewise.plans import pairs
from stagewise.session import materialize
from stagewise.sources.tables import RawTables


def counts_before(matches: DataFrame, events: dict[str, tuple[str, DataFrame]]) -> DataFrame:
    """Per match, how many events of each kind its developer or job had strictly before it.

    ``events`` gives, per count, the match's key column and a table of (key, at). Matches and
    events of all kinds are swept together in order of time, so a count looks at no pair of rows."""
    swept = None
    for name, (key, happened) in events.items():
        asked = matches.select(F.lit(name).alias("count"), F.col(key).alias("key"), F.col("created_ts").alias("at"),
                               "match_id", F.lit(0).alias("adds"))
        counted = happened.toDF("key", "at").where("key is not null and at is not null").select(
            F.lit(name).alias("count"), "key", "at", F.lit(None).cast("bigint").alias("match_id"), F.lit(1).alias("adds"))
        both = asked.unionByName(counted)
        swept = both if swept is None else swept.unionByName(both)
    # At equal times a match comes before the events, which it must not know.
    summed = bucketed_running_sum(swept, ["count", "key"], "at", ["adds"], "adds", "before", keys_not_null=True)
    return summed.where("match_id is not null").groupBy("match_id").agg(*[
        F.max(F.when(F.col("count") == name, F.col("before"))).cast("bigint").alias(name) for name in events])


def training_rows(t: RawTables) -> DataFrame:
    """One row per live match with a developer: what was known when it was proposed, and
    the days until the pair's first interview and until the developer was chosen."""
    matches = materialize(keep_live(t.job_match, "is_deleted").where("developer_id is not null").select(
        F.col("id").alias("match_id"), "job_id", "developer_id", "created_ts", "source", "confidence"), "live-matches")
    interviews = materialize(pairs.first_interview_events(t.job_changes_history, t.job_match), "first-interviews")
    placed = opp.live_snapshot(t.opportunity).select(
        F.col("id").alias("opportunityid"), first_digit_run_id("matching_system_job_link__c").alias("job_id"),
        first_digit_run_id("matching_system_developer_link__c").alias("developer_id"))
    sales = materialize(placed.join(opp.milestones(t.opportunity_history), "opportunityid").select(
        "job_id", "developer_id", "start_first", "chosen_first"), "placements")
    known = counts_before(matches, {
        "developer_matches": ("developer_id", matches.select("developer_id", "created_ts")),
        "job_matches": ("job_id", matches.select("job_id", "created_ts")),
        "developer_interviews": ("developer_id", interviews.select("developer_id", "first_interview_time")),
        "job_interviews": ("job_id", interviews.select("job_id", "first_interview_time")),
        "developer_starts": ("developer_id", sales.select("developer_id", "start_first")),
    })
    chosen = matches.join(sales.select("job_id", "developer_id", "chosen_first").distinct(), ["job_id", "developer_id"]).where(
        "chosen_first >= created_ts").groupBy("match_id").agg(F.min("chosen_first").alias("chosen"))
    days = lambda event: F.when(F.col(event) >= F.col("created_ts"), elapsed_days(event, "created_ts")).cast("bigint")
    return matches.join(known, "match_id").join(interviews, ["job_id", "developer_id"], "left").join(
        chosen, "match_id", "left").select(
        *matches.columns, *[name for name in known.columns if name != "match_id"],
        days("first_interview_time").alias("days_to_interview"), days("chosen").alias("days_to_chosen"))


def match_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Features and outcomes of every live match, without knowledge from after its proposal."""
    return training_rows(RawTables(spark, root))
