"""The opportunity model: sales lifecycle and value per live opportunity.

Stages, each a function of DataFrames:

1. :func:`live_snapshot`            live opportunity rows, one earliest row per id
2. :func:`labelled`                 account labels, parsed link ids and source fields
3. :func:`lifecycle`                stage milestones turned into backfilled dates
4. :func:`account_first_dates`,
   :func:`active_engagements`       first trial per account and engagements
                                    active when each opportunity was created
5. :func:`opportunity_core`         segments, flags, job and staff attributes,
                                    value, and the in-house / test exclusion
6. :func:`opportunity_value_table`  the core plus the first interview on the
                                    job, read from the pair table

Each ``(spark, root)`` function below reads the raw tables of a snapshot
folder and returns one report or table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagewise import rules
from stagewise.functions.expressions import (
    as_flag,
    elapsed_days,
    first_digit_run_id,
    greatest_strict,
    label_map,
    lower_contains_any,
    month_start,
    strict_long,
    within_days_flag,
)
from stagewise.operators.running import bucketed_running_sum
from stagewise.operators.temporal import stage_milestones, stage_transitions
from stagewise.session import materialize
from stagewise.sources.snapshot_store import merge_first_per_key
from stagewise.sources.tables import RawTables

# ---------------------------------------------------------------------------
# Clock
# ---------------------------------------------------------------------------


def clock(as_of: dt.datetime | str | None = None) -> Column:
    """One 'now' for a whole run, as a zone-less UTC timestamp literal.

    Resolved once in Python, so every row and every stage of a run sees the
    same instant; pass ``as_of`` to make a run reproducible.
    """
    if as_of is None:
        as_of = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    text = as_of if isinstance(as_of, str) else as_of.isoformat(sep=" ")
    return F.lit(text).cast("timestamp_ntz")


# ---------------------------------------------------------------------------
# 1. Live snapshot
# ---------------------------------------------------------------------------


def live_creation_dates(opportunity: DataFrame) -> DataFrame:
    """Each live opportunity's id and creation date, without its other columns."""
    return opportunity.where(F.col("isdeleted") == F.lit(False)).groupBy(F.col("id").alias("opportunityid")).agg(
        F.min("createddate").alias("createddate"))


def live_snapshot(opportunity: DataFrame) -> DataFrame:
    """Rows with ``isdeleted`` false; per id the earliest ``createddate``, ties
    broken by every other column ascending with NULLs first.

    ``min(struct(createddate, other columns...))`` per id: a partial aggregate,
    so a heavily repeated id costs one row per map task in the shuffle.
    """
    others = [c for c in opportunity.columns if c not in ("id", "createddate")]
    live = opportunity.where(F.col("isdeleted") == F.lit(False))
    first = live.groupBy("id").agg(F.min(F.struct("createddate", *others)).alias("r"))
    return first.select("id", *[F.col(f"r.{c}").alias(c) for c in ["createddate", *others]])


def tier_label(col: Column | str, default: str | None) -> Column:
    return label_map(col, rules.TIER_LABELS, default=default, on_null=default)


def region_label(col: Column | str) -> Column:
    return label_map(col, rules.REGION_LABELS, default=rules.REGION_ERROR_LABEL, on_null=None)


def account_labels(account: DataFrame) -> DataFrame:
    """Sortable tier and region labels for every account."""
    tier = F.col("Customer_Category__c")
    return account.select(
        F.col("id").alias("accountid"),
        F.col("name").alias("account"),
        tier_label(tier, rules.UNKNOWN_TIER_LABEL).alias("client_category"),
        F.when(tier == F.lit(rules.PLATINUM_TIER), F.lit(True)).otherwise(F.lit(False)).alias("is_platinum"),
        region_label("region__c").alias("region"),
    )


# ---------------------------------------------------------------------------
# 2. Labels and parsed links
# ---------------------------------------------------------------------------


def labelled(snapshot: DataFrame, account: DataFrame) -> DataFrame:
    """The snapshot joined to its account (ids are unique, so no fan-out),
    with the source fields renamed to the model's vocabulary."""
    acc = account_labels(account)
    o = snapshot.alias("o")
    j = o.join(acc.alias("a"), F.col("o.accountid") == F.col("a.accountid"), "left")
    return j.select(
        F.col("o.id").alias("opportunityid"),
        F.when(F.col("o.leadsource") == F.lit(rules.EXISTING_LEAD_SOURCE), F.lit("existing"))
        .otherwise(F.lit("new")).alias("leadsource"),
        F.col("o.accountid").alias("accountid"),
        F.col("a.account").alias("account"),
        F.coalesce(F.col("a.client_category"), F.lit(rules.UNKNOWN_TIER_LABEL)).alias("client_category"),
        F.coalesce(F.col("a.is_platinum"), F.lit(False)).alias("is_platinum"),
        F.col("o.name").alias("opportunity_name"),
        F.col("o.name__c").alias("developer_name"),
        F.col("o.project_start_date__c").alias("project_start_date"),
        F.concat(F.col("a.account"), F.lit(" - "), F.col("o.name"), F.lit(" - "), F.col("o.name__c"))
        .alias("opportunity_address"),
        F.col("o.closedate").alias("sales_close_date"),
        F.col("o.date_lost__c").alias("lost_or_closed_date"),
        F.col("o.lost_stage__c").alias("lost_stage"),
        F.col("o.stagename").alias("curr_stage"),
        F.col("o.createddate").alias("opportunity_created_date"),
        F.col("o.matching_system_developer_link__c").alias("MS_dev_link"),
        F.col("o.matching_system_job_link__c").alias("MS_job_link"),
        F.col("o.opp_lost_reason__c").alias("lost_reason"),
        F.col("o.opp_lost_reason_elaboration__c").alias("lost_reason_elaboration"),
        F.col("o.aborted_reason__c").alias("aborted_reason"),
        F.col("o.aborted_reason_elaboration__c").alias("aborted_reason_elaboration"),
        F.col("o.isdeleted").alias("isdeleted"),
        F.col("o.vertical_eng_leader__c").alias("vertical_eng_leader__c"),
        F.col("a.region").alias("region"),
        first_digit_run_id(F.col("o.matching_system_job_link__c")).alias("job_id"),
        first_digit_run_id(F.col("o.matching_system_developer_link__c")).alias("dev_id"),
    )


# ---------------------------------------------------------------------------
# 3. Lifecycle dates
# ---------------------------------------------------------------------------


def milestones(history: DataFrame) -> DataFrame:
    """Six milestone timestamps per opportunity from its stage snapshots."""
    return stage_milestones(stage_transitions(history))


def lifecycle(opps: DataFrame, ms: DataFrame) -> DataFrame:
    """Backfilled start/trial/signed/chosen dates and resolved completion and
    loss dates, computed in one projection so that every rule reads the
    logged milestones rather than a value rewritten earlier in the chain.

    * trial: the project start date if a trial was logged, else the logged trial
    * start: likewise for a logged start
    * signed / chosen: the logged date, else the backfilled trial
    * history_start_date: the later of logged start and creation (NULL if
      either is NULL)
    * completion only on a completed current stage: the close date when after
      the logged start; the logged completion when the close date is earlier
      or missing
    * loss only on a non-completed stage with a close date: when the stage is
      lost/aborted, or the close date is after the chosen date, or nothing was
      chosen
    """
    j = opps.join(ms, "opportunityid", "left")
    psd = F.col("project_start_date")
    closed = F.col("lost_or_closed_date")
    stage = F.col("curr_stage")
    start_logged = F.col("start_first")
    trial_b = F.when(F.col("trial_first").isNotNull(), F.coalesce(psd, F.col("trial_first")))
    start_b = F.when(start_logged.isNotNull(), F.coalesce(psd, start_logged))
    chosen_b = F.coalesce(F.col("chosen_first"), trial_b)
    completed = stage == F.lit(rules.STAGE_COMPLETED)
    complete_date = (
        F.when(completed & (closed > start_logged), closed)
        .when(completed & ((closed < start_logged) | closed.isNull()), F.col("complete_last"))
    )
    lost_date = F.when(
        (stage != F.lit(rules.STAGE_COMPLETED)) & closed.isNotNull()
        & (stage.isin(list(rules.LOST_STAGES)) | (closed > chosen_b) | chosen_b.isNull()),
        closed,
    )
    keep = [c for c in opps.columns]
    return j.select(
        *keep,
        complete_date.alias("complete_date"),
        lost_date.alias("lost_date"),
        greatest_strict(start_logged, F.col("opportunity_created_date")).alias("history_start_date"),
        start_b.alias("start_date"),
        trial_b.alias("trial_date"),
        F.coalesce(F.col("signed_first"), trial_b).alias("signed_date"),
        chosen_b.alias("chosen_date"),
    )


# ---------------------------------------------------------------------------
# 4. Account context
# ---------------------------------------------------------------------------


def account_first_dates(life: DataFrame) -> DataFrame:
    """First (backfilled) trial and first creation per account; a NULL
    account id is one group."""
    return life.groupBy("accountid").agg(
        F.min("trial_date").alias("first_trial_date"),
        F.min("opportunity_created_date").alias("first_opportunity_created"),
    )


def engagement_intervals(life: DataFrame) -> DataFrame:
    """Started engagements as intervals: start to completion, else loss, else open."""
    return life.where(F.col("start_date").isNotNull()).select(
        "accountid",
        "opportunityid",
        "start_date",
        F.coalesce(F.col("complete_date"), F.col("lost_date")).alias("end_date"),
    )


def active_engagements(life: DataFrame, bucket_unit: str = "month") -> DataFrame:
    """Per opportunity, how many of its account's engagements were active when
    it was created: started strictly before, and not ended strictly before.

    Counted by a sweep instead of a self-join: each engagement adds +1 at its
    start and -1 at the later of its start and end; each opportunity probes
    the running total at its creation, ordered before changes at the same
    instant. The running total is computed per (account, month) and offset by
    earlier months, so an account with a large share of all engagements is
    spread over many tasks (see :mod:`stagewise.operators.running`).
    Opportunities without an account count 0.
    """
    ended = F.coalesce(F.col("complete_date"), F.col("lost_date"))
    event = "struct<t:timestamp_ntz,kind:int,delta:bigint,probe:boolean>"
    probe = F.struct(F.col("opportunity_created_date").alias("t"), F.lit(0).alias("kind"),
                     F.lit(0).cast("bigint").alias("delta"), F.lit(True).alias("probe"))
    start = F.when(F.col("start_date").isNotNull(), F.struct(
        F.col("start_date").alias("t"), F.lit(1).alias("kind"), F.lit(1).cast("bigint").alias("delta"),
        F.lit(False).alias("probe"))).cast(event)
    end = F.when(F.col("start_date").isNotNull() & ended.isNotNull(), F.struct(
        F.greatest(F.col("start_date"), ended).alias("t"), F.lit(1).alias("kind"),
        F.lit(-1).cast("bigint").alias("delta"), F.lit(False).alias("probe"))).cast(event)
    # One pass over the opportunities emits all three kinds of event.
    events = life.where(F.col("accountid").isNotNull()).select(
        "accountid", "opportunityid", F.explode(F.array(probe.cast(event), start, end)).alias("e")
    ).where(F.col("e").isNotNull()).select(
        "accountid", F.when(F.col("e.probe"), F.col("opportunityid")).alias("opportunityid"),
        F.col("e.t").alias("t"), F.col("e.kind").alias("kind"), F.col("e.delta").alias("delta"))
    swept = bucketed_running_sum(events, ["accountid"], "t", ["kind"], "delta", "active", unit=bucket_unit,
                                 keys_not_null=True)
    counted = swept.where(F.col("kind") == 0).select("opportunityid", "active")
    return life.select("opportunityid", "accountid", "opportunity_created_date").join(
        counted, "opportunityid", "left"
    ).select(
        "opportunityid", "accountid", "opportunity_created_date",
        F.coalesce(F.col("active"), F.lit(0)).cast("bigint").alias("num_engage_at_opp_creation"),
    )


def client_type(created: Column | str, first_trial: Column | str) -> Column:
    """``existing`` when created on a later UTC day than the account's first
    trial; ``new`` otherwise, including when there is no trial."""
    c = F.col(created) if isinstance(created, str) else created
    t = F.col(first_trial) if isinstance(first_trial, str) else first_trial
    return F.when(F.to_date(c) > F.to_date(t), F.lit("existing")).otherwise(F.lit("new"))


def established(location: Column, tier: Column, active: Column) -> Column:
    """Whether the account counts as established for the value rate: the
    active count against a threshold per (location, tier) segment, first
    matching rule wins; unlabelled locations give NULL."""
    n = F.coalesce(active, F.lit(0))
    expr = None
    for locations, tiers, minimum in rules.ESTABLISHMENT_RULES:
        cond = location.isin(list(locations)) & tier.isin(list(tiers))
        expr = F.when(cond, n >= minimum) if expr is None else expr.when(cond, n >= minimum)
    expr = expr.when(location == F.lit(rules.UNLABELED_LOCATION), F.lit(None).cast("boolean"))
    return expr.otherwise(n >= rules.DEFAULT_ESTABLISHED_MIN)


def rate_card_value(region_filled: Column, tier: Column, is_established: Column) -> Column:
    """Hourly value from the rate card; NULL outside it. A NULL establishment
    takes the not-established rate."""
    expr = None
    for region, tier_label_, est, not_est in rules.RATE_CARD:
        cond = (region_filled == F.lit(region)) & (tier == F.lit(tier_label_))
        val = F.when(is_established, F.lit(est)).otherwise(F.lit(not_est))
        expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    return expr.cast("double")


# ---------------------------------------------------------------------------
# 5. Jobs and staff
# ---------------------------------------------------------------------------


def job_staff_enrich(jobs: DataFrame, staff: DataFrame) -> DataFrame:
    """Job attributes, the job tier label (NULL unless an exact tier) and the
    names of its three staff roles. Staff ids are unique, so the three lookups
    never add rows; the directory is small and Spark broadcasts it when its
    runtime size is under the broadcast threshold."""
    s = staff.select("id", "full_name")
    out = jobs
    for role, fk in (("vel", "vertical_eng_leader_id"), ("ae", "opportunity_owner_id"),
                     ("talent_ops", "talent_ops_id")):
        out = out.join(s.withColumnRenamed("id", f"__{role}_id").withColumnRenamed("full_name", role),
                       F.col(fk) == F.col(f"__{role}_id"), "left").drop(f"__{role}_id")
    return out.select(
        F.col("id").alias("job_id"),
        F.col("created_date").alias("job_created_date"),
        "job_value",
        tier_label("customer_category", None).alias("customer_category"),
        "max_acceptable_rate",
        "vel",
        "ae",
        "talent_ops",
    )


def leader_lookup(opps: DataFrame, staff: DataFrame) -> DataFrame:
    """The leader id recorded as text on each opportunity, read strictly (bad
    text fails the job), and the leader's name."""
    s = staff.select(F.col("id").alias("__leader_id"), F.col("full_name").alias("leader_name"))
    with_id = opps.withColumn("leader_id", strict_long("vertical_eng_leader__c"))
    return with_id.join(s, F.col("leader_id") == F.col("__leader_id"), "left").drop("__leader_id")


# ---------------------------------------------------------------------------
# 6. Core and final table
# ---------------------------------------------------------------------------


def excluded_reason(account: Column, name: Column) -> Column:
    """Why the report drops an opportunity, or NULL when it is kept."""
    return (
        F.when(account.isNull(), F.lit("account_null"))
        .when(lower_contains_any(account, (rules.EXCLUDED_ACCOUNT_SUBSTRINGS[0],)), F.lit("account_inhouse"))
        .when(lower_contains_any(account, rules.EXCLUDED_ACCOUNT_SUBSTRINGS[1:]), F.lit("account_test"))
        .when(name.isNull(), F.lit("name_null"))
        .when(lower_contains_any(name, rules.EXCLUDED_OPPORTUNITY_NAME_SUBSTRINGS), F.lit("name_inhouse"))
    )


def keep_external(df: DataFrame) -> DataFrame:
    """Drop in-house and test accounts and in-house opportunity names
    (Unicode lower-case substring match); NULL names drop too."""
    return df.where(
        ~lower_contains_any(F.col("account"), rules.EXCLUDED_ACCOUNT_SUBSTRINGS)
        & ~lower_contains_any(F.col("opportunity_name"), rules.EXCLUDED_OPPORTUNITY_NAME_SUBSTRINGS)
    )


def build_lifecycle(t: RawTables) -> DataFrame:
    """Live, labelled opportunities with their backfilled lifecycle dates."""
    opps = labelled(live_snapshot(t.opportunity), t.account)
    return lifecycle(opps, milestones(t.opportunity_history))


CORE_COLUMNS = [
    "opportunityid", "job_id", "opportunity_name", "developer_name", "dev_id", "accountid", "account",
    "is_platinum", "client_type", "leadsource", "region", "region_filled", "is_established", "MS_job_link",
    "MS_dev_link", "lost_or_closed_date", "lost_stage", "isdeleted", "curr_stage", "opportunity_created_date",
    "creation_month", "project_start_date", "history_start_date", "complete_date", "start_date", "trial_date",
    "signed_date", "chosen_date", "lost_date", "sales_close_date", "is_complete", "starts", "trials",
    "is_signed", "D14_resource_chosen", "resource_chosen", "is_lost", "is_fire", "is_trial_fail",
    "engagement_days", "lost_reason", "lost_reason_elaboration", "aborted_reason",
    "aborted_reason_elaboration",
]

TAIL_COLUMNS = ["client_category", "value", "job_created_date", "vel", "ae", "talent_ops",
                "max_acceptable_rate"]

OPPORTUNITY_VALUE_COLUMNS = CORE_COLUMNS + ["ir_date", "D07_ir"] + TAIL_COLUMNS


def segmented(life: DataFrame, geo: DataFrame, as_of: Column) -> DataFrame:
    """Segments and flags per opportunity (everything that needs only the
    opportunity, its account's other opportunities and its location)."""
    firsts = account_first_dates(life).where(F.col("accountid").isNotNull()).select(
        "accountid", "first_trial_date")
    active = active_engagements(life).select("opportunityid", "num_engage_at_opp_creation")
    g = geo.select("opportunityid", "location", "location_ori")
    j = life.join(firsts, "accountid", "left").join(active, "opportunityid", "left").join(g, "opportunityid", "left")
    cc = F.col("client_category")
    location = F.col("location")
    start = F.col("start_date")
    lost = F.col("lost_date")
    trial = F.col("trial_date")
    chosen = F.col("chosen_date")
    return j.select(
        "opportunityid", "job_id", "opportunity_name", "developer_name", "dev_id", "accountid", "account",
        "is_platinum", "client_category",
        client_type("opportunity_created_date", "first_trial_date").alias("client_type"),
        F.coalesce(F.col("leadsource"), F.lit("new")).alias("leadsource"),
        F.coalesce(F.col("region"), F.col("location_ori")).alias("region"),
        location.alias("region_filled"),
        established(location, cc, F.col("num_engage_at_opp_creation")).alias("is_established"),
        "MS_job_link", "MS_dev_link", "lost_or_closed_date", "lost_stage", "isdeleted", "curr_stage",
        "opportunity_created_date",
        month_start("opportunity_created_date").alias("creation_month"),
        "project_start_date", "history_start_date", "complete_date", "start_date", "trial_date",
        "signed_date", "chosen_date", "lost_date", "sales_close_date",
        as_flag(F.col("complete_date").isNotNull()).alias("is_complete"),
        as_flag(start.isNotNull()).alias("starts"),
        as_flag(trial.isNotNull()).alias("trials"),
        as_flag(F.col("signed_date").isNotNull()).alias("is_signed"),
        within_days_flag(chosen, "opportunity_created_date", rules.CHOSEN_WITHIN_DAYS).alias("D14_resource_chosen"),
        as_flag(chosen.isNotNull()).alias("resource_chosen"),
        as_flag(lost.isNotNull()).alias("is_lost"),
        as_flag(lost.isNotNull() & start.isNotNull()).alias("is_fire"),
        as_flag(lost.isNotNull() & start.isNull() & trial.isNotNull()).alias("is_trial_fail"),
        F.when(start.isNotNull(),
               elapsed_days(F.coalesce(F.col("complete_date"), lost, as_of), trial)).alias("engagement_days"),
        "lost_reason", "lost_reason_elaboration", "aborted_reason", "aborted_reason_elaboration",
        "vertical_eng_leader__c",
    )


def opportunity_core(t: RawTables, as_of: Column, life: DataFrame | None = None) -> DataFrame:
    """Every column of the opportunity table except those drawn from the pair
    table, after the in-house / test exclusion.

    The lifecycle frame feeds the row itself, the per-account first trial and
    the active-engagement sweep; pass a written one, or it is built and saved
    once as a reliable checkpoint so the history is not re-read per consumer.
    """
    if life is None:
        life = materialize(build_lifecycle(t), "lifecycle")
    seg = segmented(life, t.opportunity_geo, as_of)
    led = leader_lookup(seg, t.staff_user)
    jobs = job_staff_enrich(t.jobs, t.staff_user)
    j = led.join(jobs.withColumnRenamed("job_id", "__job_id"), F.col("job_id") == F.col("__job_id"), "left")
    value = F.coalesce(
        F.col("job_value"),
        rate_card_value(F.col("region_filled"), F.col("client_category"), F.col("is_established")),
    )
    out = j.select(
        *[c for c in CORE_COLUMNS if c != "client_category"],
        F.col("client_category").alias("account_tier"),
        F.coalesce(F.col("customer_category"), F.col("client_category")).alias("client_category"),
        value.alias("value"),
        "job_created_date",
        F.coalesce(F.col("vel"), F.col("leader_name")).alias("vel"),
        "ae",
        "talent_ops",
        "max_acceptable_rate",
    )
    return keep_external(out)


def first_interview_per_job(core: DataFrame, pairs: DataFrame) -> DataFrame:
    """Earliest interview for any developer on the opportunity's job (from the
    pair table), else the chosen date, and whether it fell within 7 days of
    creation. The pair side is reduced to one row per job first, so the join
    cannot add rows."""
    ir = pairs.where(F.col("job_id").isNotNull()).groupBy("job_id").agg(F.min("si_date").alias("__ir"))
    ir = ir.withColumnRenamed("job_id", "__ir_job")
    j = core.join(ir, F.col("job_id") == F.col("__ir_job"), "left")
    ir_date = F.coalesce(F.col("__ir"), F.col("chosen_date"))
    return j.select(
        *core.columns,
        ir_date.alias("ir_date"),
        within_days_flag(ir_date, "opportunity_created_date", rules.INTERVIEW_WITHIN_DAYS).alias("D07_ir"),
    )


def opportunity_value_table(core: DataFrame, pairs: DataFrame) -> DataFrame:
    """The 53-column opportunity table."""
    return first_interview_per_job(core, pairs).select(*OPPORTUNITY_VALUE_COLUMNS)


# ---------------------------------------------------------------------------
# Reports over raw tables: (spark, root) -> DataFrame
# ---------------------------------------------------------------------------


def opportunity_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Live opportunities, one earliest row per id, with account tier, region
    and lead-source labels."""
    t = RawTables(spark, root)
    return labelled(live_snapshot(t.opportunity), t.account).select(
        "opportunityid", "accountid", "account", "opportunity_created_date", "curr_stage",
        "client_category", "is_platinum", "region", "leadsource")


def account_labels_report(spark: SparkSession, root: str) -> DataFrame:
    """Sortable tier and region labels for every account."""
    return account_labels(RawTables(spark, root).account)


def stage_transitions_report(spark: SparkSession, root: str) -> DataFrame:
    """Distinct stage transitions per opportunity."""
    return stage_transitions(RawTables(spark, root).opportunity_history)


def stage_milestones_report(spark: SparkSession, root: str) -> DataFrame:
    """Six milestone timestamps per opportunity in the history."""
    return milestones(RawTables(spark, root).opportunity_history)


def link_ids(spark: SparkSession, root: str) -> DataFrame:
    """Job and developer ids parsed from each live opportunity's links."""
    t = RawTables(spark, root)
    snap = live_snapshot(t.opportunity)
    return snap.select(
        F.col("id").alias("opportunityid"),
        first_digit_run_id("matching_system_job_link__c").alias("job_id"),
        first_digit_run_id("matching_system_developer_link__c").alias("dev_id"),
        F.col("matching_system_job_link__c").alias("ms_job_link"),
        F.col("matching_system_developer_link__c").alias("ms_dev_link"),
    )


def opportunity_lifecycle_dates(spark: SparkSession, root: str) -> DataFrame:
    """Backfilled start/trial/signed/chosen and resolved completion/loss dates."""
    life = build_lifecycle(RawTables(spark, root))
    return life.select(
        "opportunityid", "accountid", "curr_stage", "opportunity_created_date", "project_start_date",
        "lost_or_closed_date", "history_start_date", "start_date", "trial_date", "signed_date",
        "chosen_date", "complete_date", "lost_date")


def account_first_dates_report(spark: SparkSession, root: str) -> DataFrame:
    """First trial date and first opportunity creation per account."""
    return account_first_dates(build_lifecycle(RawTables(spark, root)))


def engagement_intervals_report(spark: SparkSession, root: str) -> DataFrame:
    """Started engagements per account as intervals."""
    return engagement_intervals(build_lifecycle(RawTables(spark, root)))


def active_engagements_report(spark: SparkSession, root: str) -> DataFrame:
    """Engagements of the account active at each opportunity's creation."""
    return active_engagements(build_lifecycle(RawTables(spark, root)))


def _month_index(ts: Column) -> Column:
    """Months since year 0, so consecutive months differ by one."""
    return (F.year(ts) * 12 + F.month(ts) - 1).cast("int")


def account_engagement_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Per account and month from its first engagement: engagements started
    and ended in the month and active at the month's end.

    An engagement is active at a month end when it started on or before it
    and had not ended by then (ends before the start count at the start).
    Starts and ends are counted per (account, month) first, so the running
    total per account runs over one row per month, and each level is
    repeated over the quiet months until the account's next change.
    """
    iv = engagement_intervals(build_lifecycle(RawTables(spark, root))).where(F.col("accountid").isNotNull())
    starts = iv.select("accountid", _month_index(F.col("start_date")).alias("m"), F.lit(1).alias("started"),
                       F.lit(0).alias("ended"))
    ends = iv.where(F.col("end_date").isNotNull()).select(
        "accountid", _month_index(F.greatest("start_date", "end_date")).alias("m"), F.lit(0).alias("started"),
        F.lit(1).alias("ended"))
    per_month = starts.unionByName(ends).groupBy("accountid", "m").agg(
        F.sum("started").cast("bigint").alias("started"), F.sum("ended").cast("bigint").alias("ended"))
    w = Window.partitionBy("accountid").orderBy("m")
    levels = per_month.withColumn(
        "active", F.sum(F.col("started") - F.col("ended")).over(w.rowsBetween(Window.unboundedPreceding, 0))
    ).withColumn("__next", F.lead("m").over(w))
    quiet = levels.where(F.col("__next").isNotNull() & (F.col("__next") > F.col("m") + 1)).select(
        "accountid", F.explode(F.sequence(F.col("m") + 1, F.col("__next") - 1)).alias("m"),
        F.lit(0).cast("bigint").alias("started"), F.lit(0).cast("bigint").alias("ended"), "active")
    out = levels.select("accountid", "m", "started", "ended", "active").unionByName(quiet)
    return out.select(
        "accountid",
        F.make_date((F.col("m") / 12).cast("int"), (F.col("m") % 12 + 1).cast("int"), F.lit(1)).alias("month"),
        "started", "ended", F.col("active").cast("bigint").alias("active_at_month_end"))


def account_retention(spark: SparkSession, root: str) -> DataFrame:
    """Whether accounts come back: per account with a started engagement, the
    number of engagements, how many completed, how many completed
    engagements were followed by an engagement starting after the
    completion, and the exact median whole days between consecutive
    engagement starts (NULL with a single engagement).

    Consecutive starts come from the bucketed previous-row lookup and the
    median from a per-account histogram, so the account that owns many more
    engagements than the rest is not gathered into one task.
    """
    from stagewise.operators.running import bucketed_neighbour
    from stagewise.plans.reports import exact_lower_percentiles

    life = build_lifecycle(RawTables(spark, root)).where(
        F.col("accountid").isNotNull() & F.col("start_date").isNotNull())
    starts = life.select("accountid", "opportunityid", "start_date", "complete_date")
    per_account = starts.groupBy("accountid").agg(
        F.count(F.lit(1)).alias("engagements"),
        F.count("complete_date").alias("completed"),
        F.min("start_date").alias("first_start"),
        F.max("start_date").alias("last_start"),
    )
    followed = starts.join(per_account.select("accountid", "last_start"), "accountid").where(
        F.col("last_start") > F.col("complete_date")).groupBy("accountid").agg(
        F.count(F.lit(1)).alias("completed_then_new"))
    paired = bucketed_neighbour(starts, ["accountid"], "start_date", ["opportunityid"], ["start_date"], "__prev",
                                keys_not_null=True).where(F.col("__prev").isNotNull())
    gaps = paired.select("accountid", elapsed_days("start_date", "__prev.start_date").alias("gap_days"))
    median = exact_lower_percentiles(gaps, "accountid", "gap_days", {"p50_gap_days": 0.5}).select(
        "accountid", F.col("p50_gap_days").cast("bigint").alias("p50_gap_days"))
    return per_account.join(followed, "accountid", "left").join(median, "accountid", "left").select(
        "accountid", "engagements", "completed",
        F.coalesce(F.col("completed_then_new"), F.lit(0)).cast("bigint").alias("completed_then_new"),
        "p50_gap_days", "first_start", "last_start")


def client_type_report(spark: SparkSession, root: str) -> DataFrame:
    """New or existing client per live opportunity."""
    life = build_lifecycle(RawTables(spark, root))
    firsts = account_first_dates(life).where(F.col("accountid").isNotNull()).select(
        "accountid", "first_trial_date")
    return life.join(firsts, "accountid", "left").select(
        "opportunityid", "accountid",
        client_type("opportunity_created_date", "first_trial_date").alias("client_type"))


def chosen_within_14_days(spark: SparkSession, root: str) -> DataFrame:
    """Whether a developer was chosen within 14 days of creation."""
    t = RawTables(spark, root)
    snap = live_creation_dates(t.opportunity)
    ms = milestones(t.opportunity_history).select("opportunityid", F.col("chosen_first").alias("chosen_date"))
    j = snap.join(ms, "opportunityid", "left")
    return j.select(
        "opportunityid", "chosen_date",
        elapsed_days("chosen_date", "createddate").alias("days_to_chosen"),
        within_days_flag("chosen_date", "createddate", rules.CHOSEN_WITHIN_DAYS).alias("d14_resource_chosen"),
    )


def opportunity_address(spark: SparkSession, root: str) -> DataFrame:
    """Display label: account - opportunity - developer; NULL if a part is."""
    t = RawTables(spark, root)
    return labelled(live_snapshot(t.opportunity), t.account).select("opportunityid", "opportunity_address")


def opportunity_leader_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Leader id recorded as text on each live opportunity, and the name."""
    t = RawTables(spark, root)
    snap = live_snapshot(t.opportunity).select(F.col("id").alias("opportunityid"), "vertical_eng_leader__c")
    return leader_lookup(snap, t.staff_user).select("opportunityid", "leader_id", "leader_name")


def job_staff_enrich_report(spark: SparkSession, root: str) -> DataFrame:
    """Job attributes with tier label and staff names."""
    t = RawTables(spark, root)
    return job_staff_enrich(t.jobs, t.staff_user)


def internal_exclusions(spark: SparkSession, root: str) -> DataFrame:
    """Live opportunities the sales report drops, with the reason."""
    t = RawTables(spark, root)
    opps = labelled(live_snapshot(t.opportunity), t.account)
    reason = excluded_reason(F.col("account"), F.col("opportunity_name"))
    return opps.select("opportunityid", "account", "opportunity_name", reason.alias("reason")).where(
        F.col("reason").isNotNull())


def opportunity_valuation(spark: SparkSession, root: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Estimated value per reported opportunity with what sets it: the job's own
    value if it has one, else the rate of the region, account tier and establishment."""
    core = opportunity_core(RawTables(spark, root), clock(as_of))
    jobs = RawTables(spark, root).jobs.select(F.col("id").alias("job_id"), "job_value")
    return core.join(jobs, "job_id", "left").select(
        "opportunityid", "job_id", "job_value", "region_filled", "account_tier", "is_established", "value")


def value_by_segment(spark: SparkSession, root: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Estimated value summed by creation month, filled region and tier."""
    core = opportunity_core(RawTables(spark, root), clock(as_of))
    return core.groupBy("creation_month", "region_filled", "client_category").agg(
        F.count(F.lit(1)).alias("opportunities"),
        F.count("value").alias("valued"),
        F.sum("value").alias("value"),
    )


# ---------------------------------------------------------------------------
# Maintained snapshot
# ---------------------------------------------------------------------------


def snapshot_view(stored: DataFrame) -> DataFrame:
    """The maintained snapshot in reporting names."""
    return stored.select(
        F.col("id").alias("opportunityid"), "accountid", "stagename", "createddate",
        F.col("date_lost__c").alias("date_lost"), F.col("project_start_date__c").alias("project_start_date"),
        "isdeleted")


def upsert_opportunity_snapshot(spark: SparkSession, store_path: str, batch: DataFrame) -> DataFrame:
    """Merge a batch of opportunity rows into the stored live snapshot: live
    rows only (a deleted row never removes an earlier live one), earliest
    row per id, ties by every other column. Replaying a batch changes
    nothing, and batches may arrive in any order."""
    live = batch.where(F.col("isdeleted") == F.lit(False))
    return snapshot_view(merge_first_per_key(spark, store_path, live, key="id", order=["createddate"]))
