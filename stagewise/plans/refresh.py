"""Joint refresh of the two curated tables, and the jobs built on them.

The pair table reads sales outcomes from the opportunity table, and the
opportunity table reads first-interview dates from the pair table. Only two
opportunity columns (``ir_date``, ``D07_ir``) depend on pairs, and no pair
column depends on them, so one ordered pass gives the converged result:

1. opportunity core: everything except the two pair-derived columns,
   including the in-house / test exclusion;
2. pair table, from the core and the raw tables;
3. opportunity table: the core plus the first interview per job.

Each stage is written under a base folder and read back by the next, so the
core is computed once for both consumers and every stage starts from a short
lineage. A log records each finished stage with its run, input files and
clock; a resumed run reuses the clock of the interrupted run, skips finished
stages and builds the rest, which leaves the tables exactly as one
uninterrupted run would.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewise.functions.expressions import elapsed_days, month_start
from stagewise.plans import opportunities as opp
from stagewise.plans import pairs
from stagewise.plans.reports import exact_lower_percentiles
from stagewise.session import scratch_path
from stagewise.sources.curated import FINISHED_STAGES, add_entry, latest_run, publish, read_published
from stagewise.sources.tables import RawTables

STAGES = ("opportunity_core", "job_dev_pairs", "opportunity_value")
CURATED_TABLES = ("job_dev_pairs", "opportunity_value")


def _now() -> str:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0).isoformat(sep=" ")


def refresh_curated(t: RawTables, base: str, as_of: str | None = None, resume: bool = False,
                    stop_after: str | None = None) -> dict:
    """Build the curated tables in a new folder under ``base``; return their paths and
    which stages this call built.

    ``resume`` goes on with the last run over the same input files, under that run's
    clock. If files have changed since, or ``as_of`` names another clock, all
    stages are built anew. ``stop_after`` ends the run after the named stage.
    """
    spark = t.spark
    base = base.rstrip("/")
    inputs = t.fingerprint()
    last = latest_run(spark, base, inputs) if resume else None
    if last is None or as_of not in (None, last["as_of"]):
        last = {"run": uuid.uuid4().hex, "as_of": as_of or _now(), "stages": {}}
    run, as_of = last["run"], last["as_of"]
    clock = opp.clock(as_of)
    # Stages that this call builds get a folder of its own: a stopped one may have left files.
    attempt = uuid.uuid4().hex
    paths = {s: last["stages"].get(s, f"{base}/{run}/{attempt}/{s}") for s in STAGES}
    built: list[str] = []

    def stage(name, build):
        if name in last["stages"]:
            return
        build().write.parquet(paths[name])
        add_entry(spark, f"{base}/log", FINISHED_STAGES, run, inputs, as_of, name, paths[name])
        built.append(name)

    stage("opportunity_core", lambda: opp.opportunity_core(t, clock))
    if stop_after != "opportunity_core":
        core = spark.read.parquet(paths["opportunity_core"])
        stage("job_dev_pairs", lambda: pairs.job_dev_pairs_table(t, core, clock))
        if stop_after != "job_dev_pairs":
            pair_table = spark.read.parquet(paths["job_dev_pairs"])
            stage("opportunity_value", lambda: opp.opportunity_value_table(core, pair_table))
    return {"paths": paths, "built": built, "as_of": as_of}


def publish_run(t: RawTables, store: str, as_of: str | None = None) -> dict[str, DataFrame]:
    """Build both curated tables and make them the current versions under ``store``."""
    run = refresh_curated(t, scratch_path(t.spark, "curated"), as_of)
    return {name: publish(t.spark.read.parquet(run["paths"][name]), f"{store.rstrip('/')}/{name}")
            for name in CURATED_TABLES}


def stored_tables(spark: SparkSession, root: str, store: str, as_of: str | None = None) -> dict[str, DataFrame]:
    """The curated tables as an earlier run stored them under ``store``. Only if one is
    missing there, both are built from the raw tables and stored first."""
    try:
        return {name: read_published(spark, f"{store.rstrip('/')}/{name}") for name in CURATED_TABLES}
    except FileNotFoundError:
        return publish_run(RawTables(spark, root), store, as_of)


def table_summary(spark: SparkSession, tables: dict, built=()) -> DataFrame:
    """One row per written table: its name, rows, columns and whether this
    run built it. Counting runs in Spark over the written files."""
    out = None
    for name, table in tables.items():
        df = spark.read.parquet(table) if isinstance(table, str) else table
        row = df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", F.lit(len(df.columns)).cast("bigint").alias("columns"),
            F.lit(name in built).alias("built_by_this_run"))
        out = row if out is None else out.unionByName(row)
    return out


# ---------------------------------------------------------------------------
# (spark, root) jobs
# ---------------------------------------------------------------------------


def job_dev_pairs(spark: SparkSession, root: str, as_of: str | None = None, store: str | None = None) -> DataFrame:
    """The pair table: the stored one if ``store`` is given, else built through a written
    opportunity core."""
    if store:
        return stored_tables(spark, root, store, as_of)["job_dev_pairs"]
    run = refresh_curated(RawTables(spark, root), scratch_path(spark, "curated"), as_of,
                          stop_after="job_dev_pairs")
    return spark.read.parquet(run["paths"]["job_dev_pairs"])


def opportunity_value(spark: SparkSession, root: str, as_of: str | None = None, store: str | None = None) -> DataFrame:
    """The opportunity table: the stored one if ``store`` is given, else built after the
    pair table it reads."""
    if store:
        return stored_tables(spark, root, store, as_of)["opportunity_value"]
    run = refresh_curated(RawTables(spark, root), scratch_path(spark, "curated"), as_of)
    return spark.read.parquet(run["paths"]["opportunity_value"])


def curated_refresh(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Build both curated tables from one snapshot and one clock; summary."""
    run = refresh_curated(RawTables(spark, root), scratch_path(spark, "curated"), as_of)
    return table_summary(spark, run["paths"], run["built"])


def curated_refresh_restart(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Run the refresh, stop after the pair table, then rerun it: the rerun
    finishes only the missing stage, under the first run's clock."""
    t = RawTables(spark, root)
    base = scratch_path(spark, "curated")
    refresh_curated(t, base, as_of, stop_after="job_dev_pairs")
    run = refresh_curated(t, base, resume=True)
    return table_summary(spark, run["paths"], run["built"])


def publish_curated(spark: SparkSession, root: str, as_of: str | None = None,
                    target: str | None = None) -> DataFrame:
    """Publish both models as replaceable tables under ``target`` (default: a
    fresh folder under the checkpoint base) and report what readers see."""
    published = publish_run(RawTables(spark, root), target or scratch_path(spark, "published"), as_of)
    return table_summary(spark, published, tuple(published))


def first_interview_per_job(spark: SparkSession, root: str, as_of: str | None = None,
                            store: str | None = None) -> DataFrame:
    """Per reported opportunity: its job's earliest interview (any developer),
    else the chosen date, and whether that fell within seven days."""
    return opportunity_value(spark, root, as_of, store).select(
        "opportunityid", "job_id", "opportunity_created_date", "chosen_date", "ir_date", "D07_ir")


def pair_funnel_by_serve_type(spark: SparkSession, root: str, as_of: str | None = None,
                              store: str | None = None) -> DataFrame:
    """Pairs per serve channel and how many were served, interviewed, chosen,
    trialled and started."""
    p = job_dev_pairs(spark, root, as_of, store)
    return p.groupBy("serve_type").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.sum("is_served").alias("served"),
        F.sum("is_si").alias("interviewed"),
        F.sum("is_rc").alias("chosen"),
        F.sum("is_trial").alias("trials"),
        F.sum("is_start").alias("starts"),
    )


def job_funnel_summary(spark: SparkSession, root: str, as_of: str | None = None,
                       store: str | None = None) -> DataFrame:
    """Per job: pairs, served, interviewed and chosen pairs with the first
    interview date from the pair table, and the job's reported opportunities
    and their value from the opportunity table."""
    tables = stored_tables(spark, root, store or scratch_path(spark, "published"), as_of)
    p, o = (tables[name].where(F.col("job_id").isNotNull()) for name in CURATED_TABLES)
    per_pair = p.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.sum("is_served").alias("served"),
        F.sum("is_si").alias("interviewed"),
        F.sum("is_rc").alias("chosen"),
        F.min("si_date").alias("first_interview_date"),
    )
    per_opp = o.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("opportunities"),
        F.sum("value").alias("value"),
    )
    j = per_pair.join(per_opp, "job_id", "full")
    zero = F.lit(0).cast("bigint")
    return j.select(
        "job_id",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("pairs", "served", "interviewed", "chosen")],
        "first_interview_date",
        F.coalesce(F.col("opportunities"), zero).alias("opportunities"),
        "value",
    )


def pair_stage_durations(spark: SparkSession, root: str, as_of: str | None = None,
                         store: str | None = None) -> DataFrame:
    """How fast pairs move through the funnel, per serve channel: exact median
    and 90th percentile of whole days from serve to interview, interview to
    chosen, and chosen to start, over pairs that reached both ends."""
    p = job_dev_pairs(spark, root, as_of, store)
    steps = F.array(
        F.struct(F.lit("serve_to_interview").alias("step"), elapsed_days("si_date", "serve_date").alias("days")),
        F.struct(F.lit("interview_to_chosen").alias("step"), elapsed_days("chosen_date", "si_date").alias("days")),
        F.struct(F.lit("chosen_to_start").alias("step"), elapsed_days("start_date", "chosen_date").alias("days")),
    )
    days = p.select("serve_type", F.explode(steps).alias("s")).select(
        "serve_type", F.col("s.step").alias("step"), F.col("s.days").alias("days")).where(
        F.col("days").isNotNull())
    out = exact_lower_percentiles(days, ["serve_type", "step"], "days", {"p50_days": 0.5, "p90_days": 0.9})
    return out.select("serve_type", "step", F.col("n").cast("bigint").alias("pairs"),
                      F.col("p50_days").cast("bigint").alias("p50_days"),
                      F.col("p90_days").cast("bigint").alias("p90_days"))


def rejections_by_job(spark: SparkSession, root: str, as_of: str | None = None,
                      store: str | None = None) -> DataFrame:
    """Per job: interviewed pairs, soft and hard interview rejections that
    stood (no developer chosen afterwards), and the rejected share."""
    p = job_dev_pairs(spark, root, as_of, store).where(F.col("job_id").isNotNull())
    out = p.groupBy("job_id").agg(
        F.sum("is_si").alias("interviewed"),
        F.count(F.when(F.col("reject_type") == F.lit("soft"), F.lit(1))).alias("soft_rejections"),
        F.count(F.when(F.col("reject_type") == F.lit("hard"), F.lit(1))).alias("hard_rejections"),
    )
    rejected = F.col("soft_rejections") + F.col("hard_rejections")
    return out.withColumn("rejected_share",
                          F.when(F.col("interviewed") > 0, rejected / F.col("interviewed")))


def pair_funnel_by_month(spark: SparkSession, root: str, as_of: str | None = None,
                         store: str | None = None) -> DataFrame:
    """Funnel conversion over time: per month of the serve date, pairs
    served, interviewed and chosen, and the interview and chosen rates.
    Served pairs without a serve date (a self-serve match with no interview)
    form the NULL month."""
    p = job_dev_pairs(spark, root, as_of, store).where(F.col("is_served") == 1)
    out = p.groupBy(month_start("serve_date").alias("serve_month")).agg(
        F.count(F.lit(1)).alias("served"),
        F.sum("is_si").alias("interviewed"),
        F.sum("is_rc").alias("chosen"),
    )
    return out.select("serve_month", "served", "interviewed", "chosen",
                      (F.col("interviewed") / F.col("served")).alias("interview_rate"),
                      (F.col("chosen") / F.col("served")).alias("chosen_rate"))


def staff_opportunity_outcomes(spark: SparkSession, root: str, as_of: str | None = None,
                               store: str | None = None) -> DataFrame:
    """Per staff member and role (vertical engineering leader, opportunity
    owner, talent operations) on the opportunity's job: reported
    opportunities, how many were chosen, started and lost, and their summed
    value. Each opportunity contributes one row per named role."""
    o = opportunity_value(spark, root, as_of, store)
    roles = F.array(*[F.struct(F.lit(role).alias("role"), F.col(role).alias("staff_name"))
                      for role in ("vel", "ae", "talent_ops")])
    stacked = o.select(F.explode(roles).alias("r"), "resource_chosen", "starts", "is_lost", "value").where(
        F.col("r.staff_name").isNotNull())
    return stacked.groupBy(F.col("r.role").alias("role"), F.col("r.staff_name").alias("staff_name")).agg(
        F.count(F.lit(1)).alias("opportunities"),
        F.sum("resource_chosen").alias("chosen"),
        F.sum("starts").alias("started"),
        F.sum("is_lost").alias("lost"),
        F.sum("value").alias("value"),
    )


def client_scorecard(spark: SparkSession, root: str, as_of: str | None = None,
                     store: str | None = None) -> DataFrame:
    """Each client account's reported opportunities: how many had a developer chosen, a trial
    and a paying start, were lost, and were lost after the start; and how many pairs were
    interviewed for the account's jobs.

    Reads only the stored curated tables. Give the ``store`` of an earlier run to report on
    its tables; without one they are stored first."""
    return scorecard(**stored_tables(spark, root, store or scratch_path(spark, "published"), as_of))


def scorecard(job_dev_pairs: DataFrame, opportunity_value: DataFrame) -> DataFrame:
    """The client scorecard from the two curated tables.

    Interviewed developers are counted per job before jobs meet accounts, so a job with very
    many pairs is one row of that join."""
    per_job = job_dev_pairs.where(F.col("si_date").isNotNull()).select("job_id", "developer_id").distinct().groupBy(
        "job_id").agg(F.count(F.lit(1)).alias("interviewed"))
    interviewed = opportunity_value.select("accountid", "job_id").distinct().join(per_job, "job_id").groupBy(
        "accountid").agg(F.sum("interviewed").alias("interviewed_pairs"))
    totals = opportunity_value.groupBy("accountid").agg(
        F.count(F.lit(1)).alias("opportunities"), F.sum("resource_chosen").alias("chosen"),
        F.sum("trials").alias("trials"), F.sum("starts").alias("starts"), F.sum("is_lost").alias("lost"),
        F.sum("is_fire").alias("fired"))
    return totals.join(interviewed, "accountid", "left").fillna(0, ["interviewed_pairs"])
