"""How long engagements last, how often developers come back, and what open opportunities may bring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagewise.functions.expressions import elapsed_days
from stagewise.operators.running import bucketed_neighbour
from stagewise.plans import opportunities as opp
from stagewise.plans.reports import exact_medians
from stagewise.session import materialize
from stagewise.sources.tables import RawTables

# Engagements are observed up to here: the raw tables hold no record created later.
OBSERVED_UNTIL = "2025-01-01 00:00:00"
MISSPELT_STAGES = {"Resource Choosen": "Resource Chosen"}


def survival(engagements: DataFrame, group: str, until: str) -> DataFrame:
    """Kaplan-Meier estimate per group of how many engagements last longer than some days.

    ``engagements`` has ``begin`` and ``end`` (null: still running). One that has not ended by
    ``until`` counts as at risk up to then. The running product needs a row
    per group and number of days, not one per engagement."""
    clock = F.lit(until).cast("timestamp_ntz")
    seen = engagements.where(F.col("begin") < clock).select(
        group, "begin", F.when(F.col("end") <= clock, F.col("end")).alias("end"))
    days = F.greatest(elapsed_days(F.coalesce("end", clock), "begin"), F.lit(0)).cast("bigint").alias("days")
    counted = seen.select(group, days, "end").groupBy(group, "days").agg(
        F.count(F.lit(1)).alias("seen"), F.count("end").alias("ended"))
    longest_first, in_order = Window.partitionBy(group).orderBy(F.desc("days")), Window.partitionBy(group).orderBy("days")
    at_risk = counted.withColumn("at_risk", F.sum("seen").over(longest_first)).where("ended > 0")
    return at_risk.select(group, "days", "at_risk", "ended", F.product(
        1 - F.col("ended") / F.col("at_risk")).over(in_order).alias("survival"))


def engagement_survival(spark: SparkSession, root: str, until: str = OBSERVED_UNTIL) -> DataFrame:
    """Per client tier, the share of started engagements that last longer than each number
    of days at which one ended. Running engagements count for the time observed."""
    life = opp.build_lifecycle(RawTables(spark, root)).where(F.col("start_date").isNotNull())
    return survival(life.select("client_category", F.col("trial_date").alias("begin"), F.coalesce(
        "complete_date", "lost_date").alias("end")), "client_category", until)


def developer_repeat_hires(spark: SparkSession, root: str) -> DataFrame:
    """Per developer with an engagement: engagements, distinct jobs and companies, first and last
    start, and the shortest, median and longest time in whole days from one start to the next."""
    life = opp.build_lifecycle(RawTables(spark, root)).where("dev_id is not null and start_date is not null")
    hires = life.select(F.col("dev_id").alias("developer_id"), "opportunityid", "job_id", F.lower("account").alias(
        "company"), "start_date")
    totals = hires.groupBy("developer_id").agg(
        F.count(F.lit(1)).alias("engagements"), F.countDistinct("job_id").alias("jobs"),
        F.countDistinct("company").alias("companies"), F.min("start_date").alias("first_start"),
        F.max("start_date").alias("last_start"))
    before = bucketed_neighbour(hires.select("developer_id", "start_date", "opportunityid"), ["developer_id"], "start_date",
                                ["opportunityid"], ["start_date"], "before", unit="year", keys_not_null=True)
    gaps = before.where(F.col("before").isNotNull()).select(
        "developer_id", elapsed_days("start_date", "before.start_date").cast("bigint").alias("days"))
    spread = gaps.groupBy("developer_id").agg(F.min("days").alias("min_days"), F.max("days").alias("max_days"))
    return totals.join(spread, "developer_id", "left").join(
        exact_medians(gaps, "developer_id", "days"), "developer_id", "left").select(
        "developer_id", "engagements", "jobs", "companies", "first_start", "last_start", "min_days",
        F.col("median").cast("double").alias("median_days"), "max_days")


def corrected_stage(stage: str) -> Column:
    """The stage, named ``curr_stage``, without known spelling mistakes."""
    spelling = F.create_map(*[F.lit(text) for pair in MISSPELT_STAGES.items() for text in pair])
    return F.coalesce(spelling[F.col(stage)], F.col(stage)).alias("curr_stage")


def forecast(core: DataFrame, history: DataFrame) -> DataFrame:
    """Per current stage of open opportunities: their value, and what share of it to expect.

    ``core`` has opportunityid, curr_stage and value of all reported opportunities. An opportunity
    is decided once it has started, completed or been lost. The share of a stage is that of
    decided ones that were ever in it and started; a stage that none was in gives null."""
    decided = F.coalesce("start_first", "complete_last", "lost_last").isNotNull()
    cases = materialize(core.join(opp.milestones(history), "opportunityid", "left").select(
        "opportunityid", corrected_stage("curr_stage"), "value", decided.alias("decided"),
        F.col("start_first").isNotNull().cast("bigint").alias("started")), "sales-cases")
    passed = history.select("opportunityid", corrected_stage("stagename")).distinct().join(
        cases.where("decided").select("opportunityid", "started"), "opportunityid").groupBy("curr_stage").agg(
        F.count(F.lit(1)).alias("decided"), F.sum("started").alias("started"))
    waiting = cases.where("not decided").groupBy("curr_stage").agg(
        F.count(F.lit(1)).alias("open_opportunities"), F.coalesce(F.sum("value"), F.lit(0.0)).alias("open_value"))
    zero, share = F.lit(0).cast("bigint"), F.col("started") / F.col("decided")
    return waiting.join(passed.withColumnRenamed("curr_stage", "stage"), F.col("curr_stage").eqNullSafe(
        F.col("stage")), "left").select(
        "curr_stage", "open_opportunities", F.coalesce("decided", zero).alias("decided"),
        F.coalesce("started", zero).alias("started"), share.alias("start_share"), "open_value",
        (F.col("open_value") * share).alias("expected_value"))


def open_value_forecast(spark: SparkSession, root: str) -> DataFrame:
    """The value that open opportunities are likely to bring, per stage they are in now."""
    t = RawTables(spark, root)
    return forecast(opp.opportunity_core(t, opp.clock()), t.opportunity_history)
