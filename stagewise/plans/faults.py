"""Faults in the sales records that would stop a refresh or make its tables wrong."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewise import rules
from stagewise.operators.relational import last_per_key
from stagewise.plans import opportunities as opp
from stagewise.plans.engagements import corrected_stage
from stagewise.session import materialize, scratch_path
from stagewise.sources.curated import publish
from stagewise.sources.tables import RawTables

UNREADABLE_LEADER = "bad_leader"


def unreadable_id(text: str) -> Column:
    """True for text that a strict cast to a 64-bit id would fail on; NULL is no fault."""
    readable = F.col(text).rlike(r"\A[0-9]+\z") & F.col(text).try_cast("bigint").isNotNull()
    return F.col(text).isNotNull() & ~readable


def find_faults(t: RawTables) -> DataFrame:
    """One row per live opportunity and fault."""
    known_account = t.account.select(F.col("id").alias("accountid"), F.lit(True).alias("has_account"))
    known_job = t.jobs.select(F.col("id").alias("job_id"), F.lit(True).alias("has_job"))
    latest = last_per_key(t.opportunity_history, ["opportunityid"], ["createddate", "stagename"], ["stagename"]).select(
        "opportunityid", F.col("stagename").alias("latest_stage"), F.lit(True).alias("has_history"))
    checked = opp.build_lifecycle(t).join(known_account, "accountid", "left").join(known_job, "job_id", "left").join(
        latest, "opportunityid", "left")
    stage, undated = F.col("curr_stage"), F.col("lost_or_closed_date").isNull()
    faults = {
        "no_account": F.col("has_account").isNull(),
        "no_job": F.col("has_job").isNull(),
        "no_developer": F.col("dev_id").isNull(),
        UNREADABLE_LEADER: unreadable_id("vertical_eng_leader__c"),
        "lost_undated": stage.isin(list(rules.LOST_STAGES)) & undated,
        "completed_undated": (stage == rules.STAGE_COMPLETED) & F.col("complete_date").isNull(),
        "stage_conflict": F.col("has_history") & ~corrected_stage("curr_stage").eqNullSafe(corrected_stage("latest_stage")),
    }
    found = F.array_compact(F.array(*[F.when(holds, F.lit(name)) for name, holds in faults.items()]))
    return checked.select("opportunityid", F.explode(found).alias("fault"))


def opportunity_faults(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Every fault of every live opportunity. Under ``folder``, ``quarantine`` gets the records
    that would stop a refresh and ``opportunity`` all others, in the raw table's columns."""
    t = RawTables(spark, root)
    folder = folder or scratch_path(spark, "checked-opportunities")
    faults = materialize(find_faults(t), "opportunity-faults")
    stopping = faults.where(F.col("fault") == UNREADABLE_LEADER).select(F.col("opportunityid").alias("id"))
    publish(t.opportunity.join(stopping, "id", "left_semi").select(t.opportunity.columns), f"{folder}/quarantine")
    publish(t.opportunity.join(stopping, "id", "left_anti").select(t.opportunity.columns), f"{folder}/opportunity")
    return faults
