"""Reports over the raw tables: funnels, stage statistics, activity counts,
approximate summaries and a table profile. Each ``(spark, root)`` function
returns one DataFrame.

Grouped counts are expressed so that Spark aggregates partially before each
shuffle; exact percentiles go through a per-value histogram rather than
collecting a group's values; approximate answers use the built-in sketches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagewise import rules
from stagewise.functions.expressions import elapsed_days, first_digit_run_id, month_start, quarter_start
from stagewise.operators.relational import keep_live, union_tagged
from stagewise.operators.running import bucketed_neighbour
from stagewise.operators.temporal import stage_transitions
from stagewise.plans.opportunities import live_creation_dates, live_snapshot, milestones
from stagewise.sources.schemas import LEGACY_TABLE_NAMES, RAW_TABLE_NAMES
from stagewise.sources.tables import RawTables, read_table

# ---------------------------------------------------------------------------
# Sales funnel and stages
# ---------------------------------------------------------------------------


def monthly_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Live opportunities per creation month and how many reached chosen,
    trial and paying start (logged milestones, no exclusions)."""
    t = RawTables(spark, root)
    snap = live_creation_dates(t.opportunity)
    ms = milestones(t.opportunity_history).select("opportunityid", "chosen_first", "trial_first", "start_first")
    j = snap.join(ms, "opportunityid", "left")
    return j.groupBy(month_start("createddate").alias("creation_month")).agg(
        F.count(F.lit(1)).alias("opportunities"),
        F.count("chosen_first").alias("chosen"),
        F.count("trial_first").alias("trials"),
        F.count("start_first").alias("starts"),
    )


def stage_transition_counts(spark: SparkSession, root: str) -> DataFrame:
    """How often each stage leads to each next stage, and in how many
    opportunities."""
    tr = stage_transitions(RawTables(spark, root).opportunity_history)
    return tr.groupBy("fromstage", "tostage").agg(
        F.count(F.lit(1)).alias("transitions"),
        F.countDistinct("opportunityid").alias("opportunities"),
    )


def _month_index(d: Column) -> Column:
    return (F.year(d) * 12 + F.month(d) - 1).cast("int")


def _month_from_index(i: Column) -> Column:
    return F.make_date((i / 12).cast("int"), (i % 12 + 1).cast("int"), F.lit(1))


def stage_counts_at_month_end(spark: SparkSession, root: str) -> DataFrame:
    """Opportunities sitting in each stage at every month end.

    An opportunity's stage at month end M is its latest snapshot at or before
    M (ties to the larger stage name, NULL last). Rather than pairing every
    opportunity with every month, each opportunity contributes its last
    snapshot of each month as +1 to that stage from that month on and -1 from
    its next snapshot month; the per-(stage, month) deltas are partially
    aggregated, then a running sum over the few (stage, month) rows gives the
    counts, and each count is repeated over the months until the stage's next
    change.
    """
    h = RawTables(spark, root).opportunity_history
    h = h.withColumn("__m", _month_index(F.col("createddate")))
    last_in_month = h.groupBy("opportunityid", "__m").agg(
        F.max(F.struct("createddate", "stagename")).alias("__s")).select(
        "opportunityid", "__m", F.col("__s.stagename").alias("stage"))
    w = Window.partitionBy("opportunityid").orderBy("__m")
    spans = last_in_month.withColumn("__next", F.lead("__m").over(w))
    plus = spans.select("stage", F.col("__m").alias("m"), F.lit(1).cast("bigint").alias("d"))
    minus = spans.where(F.col("__next").isNotNull()).select(
        "stage", F.col("__next").alias("m"), F.lit(-1).cast("bigint").alias("d"))
    deltas = plus.unionByName(minus).groupBy("stage", "m").agg(F.sum("d").alias("d"))
    # The last history month bounds every open level: one scalar, read once.
    last_month = h.agg(F.max("__m")).first()[0]
    if last_month is None:
        last_month = 0
    ws = Window.partitionBy("stage").orderBy("m")
    levels = deltas.withColumn("n", F.sum("d").over(ws.rowsBetween(Window.unboundedPreceding, 0))) \
        .withColumn("__until", F.lead("m").over(ws))
    until = F.coalesce(F.col("__until") - 1, F.lit(int(last_month)))
    expanded = levels.where(F.col("n") > 0).select(
        "stage", "n", F.explode(F.sequence(F.col("m"), until)).alias("m"))
    return expanded.select(
        F.last_day(_month_from_index(F.col("m"))).alias("month_end_date"),
        "stage",
        F.col("n").alias("opportunities"),
    )


def exact_lower_percentiles(values: DataFrame, group: str | list[str], value: str,
                            ps: dict[str, float]) -> DataFrame:
    """Lower nearest-rank percentiles per group: for each p the smallest value
    v with at least p of the group's values at or below v.

    Exact, without gathering a group's values: values are first counted per
    (group, value) (partially aggregated), then a running count over the
    distinct values of each group locates each rank.
    """
    groups = [group] if isinstance(group, str) else list(group)
    hist = values.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("__c"))
    w = Window.partitionBy(*groups).orderBy(value)
    hist = hist.withColumn("__cum", F.sum("__c").over(w.rowsBetween(Window.unboundedPreceding, 0))) \
        .withColumn("__n", F.sum("__c").over(Window.partitionBy(*groups)))
    aggs = [F.max("__n").alias("n")]
    for name, p in ps.items():
        rank = F.ceil(F.col("__n") * F.lit(p))
        aggs.append(F.min(F.when(F.col("__cum") >= rank, F.col(value))).alias(name))
    return hist.groupBy(*groups).agg(*aggs)


def exact_medians(values: DataFrame, group: str, value: str) -> DataFrame:
    """``median`` per group: the middle value, or the mean of the two middle ones.

    Found like :func:`exact_lower_percentiles`, by a running count over distinct values."""
    hist = values.groupBy(group, value).agg(F.count(F.lit(1)).alias("__c"))
    w = Window.partitionBy(group)
    placed = hist.select(group, value, F.sum("__c").over(w).alias("__n"), F.sum("__c").over(
        w.orderBy(value).rowsBetween(Window.unboundedPreceding, 0)).alias("__cum"))
    lower = F.min(F.when(F.col("__cum") * 2 >= F.col("__n"), F.col(value)))
    upper = F.min(F.when(F.col("__cum") * 2 > F.col("__n"), F.col(value)))
    return placed.groupBy(group).agg(((lower + upper) / 2).alias("median"))


def time_to_chosen_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact median and 90th percentile of whole days from creation to chosen,
    per creation quarter."""
    t = RawTables(spark, root)
    snap = live_creation_dates(t.opportunity)
    ms = milestones(t.opportunity_history).select("opportunityid", "chosen_first")
    days = snap.join(ms, "opportunityid", "inner").select(
        quarter_start("createddate").alias("creation_quarter"),
        elapsed_days("chosen_first", "createddate").alias("days"),
    ).where(F.col("days").isNotNull())
    out = exact_lower_percentiles(days, "creation_quarter", "days", {"p50": 0.5, "p90": 0.9})
    return out.select("creation_quarter", F.col("n").cast("bigint").alias("n"),
                      F.col("p50").cast("bigint").alias("p50"), F.col("p90").cast("bigint").alias("p90"))


def lost_reason_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Live opportunities by current stage and stated loss reason."""
    snap = live_snapshot(RawTables(spark, root).opportunity)
    return snap.groupBy(F.col("stagename").alias("curr_stage"), F.col("opp_lost_reason__c").alias("lost_reason")) \
        .agg(F.count(F.lit(1)).alias("opportunities"),
             F.count("opp_lost_reason_elaboration__c").alias("with_elaboration"))


def approx_stage_dwell_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of days spent in a stage before
    the opportunity's next transition (relative rank error 1/accuracy)."""
    tr = stage_transitions(RawTables(spark, root).opportunity_history)
    nxt = bucketed_neighbour(tr, ["opportunityid"], "modified_date", ["tostage"], ["modified_date"], "__n",
                             direction="next").where(F.col("__n").isNotNull())
    dwell = F.timestamp_diff("MICROSECOND", F.col("modified_date"), F.col("__n.modified_date")).cast("double") \
        / F.lit(86400e6)
    nxt = nxt.select(F.col("tostage").alias("stage"), dwell.alias("dwell"))
    return nxt.groupBy("stage").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("dwell", 0.5, accuracy).alias("p50"),
        F.percentile_approx("dwell", 0.9, accuracy).alias("p90"),
    )


# ---------------------------------------------------------------------------
# Matching-system activity
# ---------------------------------------------------------------------------


def packet_feedback_by_job(spark: SparkSession, root: str) -> DataFrame:
    """Per job: shortlists sent, distinct developers shown, and distinct
    developers with feedback / a thumbs-up. Repeated member rows count once."""
    t = RawTables(spark, root)
    sent = t.interactive_packet.where(F.col("status_id").isin(list(rules.SENT_PACKET_STATUSES))).select(
        F.col("id").alias("packet_id"), "job_id")
    mem = t.interactive_packet_developers.select(
        F.col("interactive_packet_id").alias("packet_id"), "developer_id", "customer_feedback").distinct()
    j = sent.join(mem, "packet_id", "left")
    dev = F.col("developer_id")
    fb = F.col("customer_feedback")
    return j.groupBy("job_id").agg(
        F.countDistinct("packet_id").alias("packets"),
        F.countDistinct(dev).alias("developers_shown"),
        F.countDistinct(F.when(fb.isNotNull(), dev)).alias("with_feedback"),
        F.countDistinct(F.when(fb == 1, dev)).alias("thumbs_up"),
    )


def developer_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per developer: live proposals and distinct jobs, shortlist rows, live
    requests and live opportunities whose link names the developer.

    Each source is counted on its own (partially aggregated); the small
    per-developer counts are stacked with a tagged union (missing counts are
    NULL) and summed, instead of a chain of full outer joins.
    """
    t = RawTables(spark, root)
    live_m = F.col("is_deleted") == 0
    counts = {
        "job_match": t.job_match.where(F.col("developer_id").isNotNull()).groupBy("developer_id").agg(
            F.count(F.when(live_m, F.lit(1))).alias("matches"),
            F.countDistinct(F.when(live_m, F.col("job_id"))).alias("jobs_matched")),
        "shortlists": t.interactive_packet_developers.where(F.col("developer_id").isNotNull())
        .groupBy("developer_id").agg(F.count(F.lit(1)).alias("packet_rows")),
        "requests": t.self_serve_interview_requests.where(F.col("developer_id").isNotNull())
        .groupBy("developer_id").agg(F.count(F.when(F.col("is_deleted") == 0, F.lit(1))).alias("requests")),
        "opportunities": live_snapshot(t.opportunity).select(
            first_digit_run_id("matching_system_developer_link__c").alias("developer_id")).where(
            F.col("developer_id").isNotNull()).groupBy("developer_id").agg(
            F.count(F.lit(1)).alias("opportunities")),
    }
    stacked = union_tagged(counts, "source")
    return stacked.groupBy("developer_id").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in
          ("matches", "jobs_matched", "packet_rows", "requests", "opportunities")])


def staff_job_portfolio(spark: SparkSession, root: str) -> DataFrame:
    """Per vertical engineering leader: jobs led, live jobs, and live matches
    on those jobs. Matches are counted per job before the join, so the join
    sees one row per job."""
    t = RawTables(spark, root)
    per_job = keep_live(t.job_match, "is_deleted").groupBy("job_id").agg(F.count(F.lit(1)).alias("__m"))
    jobs = t.jobs.where(F.col("vertical_eng_leader_id").isNotNull()).select(
        F.col("id").alias("job_id"), F.col("vertical_eng_leader_id").alias("leader_id"), "is_deleted")
    j = jobs.join(per_job, "job_id", "left")
    agg = j.groupBy("leader_id").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.count(F.when(F.col("is_deleted") == 0, F.lit(1))).alias("live_jobs"),
        F.coalesce(F.sum("__m"), F.lit(0)).cast("bigint").alias("live_matches"),
    )
    staff = t.staff_user.select(F.col("id").alias("leader_id"), F.col("full_name").alias("leader_name"))
    return agg.join(staff, "leader_id", "left").select("leader_id", "leader_name", "jobs", "live_jobs",
                                                       "live_matches")


def request_to_opportunity_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Per month of a pair's first live request: requested pairs, those with a
    live opportunity for the same job and developer, and the share."""
    t = RawTables(spark, root)
    pairs = keep_live(t.self_serve_interview_requests, "is_deleted").where(
        F.col("developer_id").isNotNull()).groupBy("job_id", "developer_id").agg(
        F.min("created_date").alias("__first"))
    snap = live_snapshot(t.opportunity)
    linked = snap.select(first_digit_run_id("matching_system_job_link__c").alias("job_id"),
                         first_digit_run_id("matching_system_developer_link__c").alias("developer_id")).where(
        F.col("job_id").isNotNull() & F.col("developer_id").isNotNull()).distinct() \
        .withColumn("__hit", F.lit(1))
    j = pairs.join(linked, ["job_id", "developer_id"], "left")
    out = j.groupBy(month_start("__first").alias("request_month")).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count("__hit").alias("converted"),
    )
    return out.withColumn("rate", F.col("converted").cast("double") / F.col("pairs"))


def approx_developers_per_job(spark: SparkSession, root: str, precision: int = 12) -> DataFrame:
    """Distinct developers proposed per job, approximately, with the exact
    proposal count.

    Every job gets a HyperLogLog sketch of ``2 ** precision`` registers, which
    lists its values while they are few and so is exact for small jobs. Sketches
    merge before and after the shuffle; no pair is shuffled.
    """
    m = RawTables(spark, root).job_match.where(F.col("developer_id").isNotNull())
    return m.groupBy("job_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("developer_id", precision)).alias("developers"),
        F.count(F.lit(1)).alias("proposals"),
    )


def approx_top_requested_companies(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` companies (trimmed, lower-cased) with the most live self-serve
    requests. Counts are grouped per company (partially aggregated, so the
    shuffle carries one row per company per task) and the top ``k`` is a
    distributed ordered take; the counts are exact, which meets any
    approximation bound."""
    t = RawTables(spark, root)
    req = keep_live(t.self_serve_interview_requests, "is_deleted").select("job_id")
    jobs = t.jobs.select(F.col("id").alias("job_id"), "company")
    key = F.lower(F.regexp_replace(F.col("company"), r"^\s+|\s+$", ""))
    j = req.join(jobs, "job_id", "inner").select(key.alias("company_key")).where(
        F.col("company_key").isNotNull())
    counts = j.groupBy("company_key").agg(F.count(F.lit(1)).alias("requests"))
    return counts.orderBy(F.col("requests").desc(), F.col("company_key").asc()).limit(k)


# ---------------------------------------------------------------------------
# Table profile
# ---------------------------------------------------------------------------


def profile_table(df: DataFrame, name: str) -> DataFrame:
    """Rows, NULL first-column keys, repeated keys and repeated whole rows of
    one table, in one pass: rows are first grouped by their full content
    (NULLs equal), then the groups are summarised."""
    key = df.columns[0]
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__c"))
    summary = groups.agg(
        F.sum("__c").alias("rows"),
        F.sum(F.when(F.col(key).isNull(), F.col("__c")).otherwise(0)).alias("null_keys"),
        F.countDistinct(key).alias("__keys"),
        F.count(F.lit(1)).alias("__distinct_rows"),
    )
    return summary.select(
        F.lit(name).alias("table_name"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.col("null_keys"), F.lit(0)).cast("bigint").alias("null_keys"),
        (F.coalesce(F.col("rows"), F.lit(0)) - F.col("__keys") - F.coalesce(F.col("null_keys"), F.lit(0)))
        .cast("bigint").alias("repeated_keys"),
        (F.coalesce(F.col("rows"), F.lit(0)) - F.col("__distinct_rows")).cast("bigint").alias("repeated_rows"),
    )


def raw_table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Load every raw table that is still written under its declared schema (a missing or
    mistyped column fails the job) and profile it."""
    out = None
    for name in RAW_TABLE_NAMES:
        if name in LEGACY_TABLE_NAMES:
            continue
        prof = profile_table(read_table(spark, root, name), name.lower())
        out = prof if out is None else out.unionByName(prof)
    return out
