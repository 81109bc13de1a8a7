"""Hand-built cases for the opportunity model: each pins one rule."""

# Accounts, companies, people, links and ids below are made up for the tests.

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stagewise.plans import opportunities as opp
from stagewise.plans.oracles import reference_sql
from stagewise.operators.temporal import stage_transitions

from tests.tables import tables, ts

AS_OF = "2026-01-01 00:00:00"

BASE_OPP = dict(accountid="A1", name="Alpha hire", name__c="Dev One", stagename="Interviewing",
                createddate=ts("2022-01-10 09:00:00"), isdeleted=False)
ACCOUNT = dict(id="A1", name="Acme Corp", Customer_Category__c="Gold", region__c="Bay Area")


def _opp(**kw):
    row = dict(BASE_OPP)
    row.update(kw)
    return row


def _core(spark, opportunities, history=(), accounts=(ACCOUNT,), geo=(), jobs=()):
    t = tables(spark, opportunity=list(opportunities), opportunity_history=list(history), account=list(accounts),
               opportunity_geo=list(geo), jobs=list(jobs))
    return opp.opportunity_core(t, opp.clock(AS_OF)), t


def _by_id(df):
    return {r["opportunityid"]: r for r in df.collect()}


def test_duplicate_snapshot_gives_one_self_transition(spark):
    row = dict(opportunityid="O1", createddate=ts("2022-02-01 10:00:00"), stagename="Resource Chosen")
    first = dict(opportunityid="O1", createddate=ts("2022-01-20 10:00:00"), stagename="Interviewing")
    t = tables(spark, opportunity_history=[first, row, row, row])
    got = sorted((r.fromstage or "", r.tostage) for r in stage_transitions(t.opportunity_history).collect())
    assert got == [("", "Interviewing"), ("Interviewing", "Resource Chosen"),
                   ("Resource Chosen", "Resource Chosen")]


def test_history_starting_at_paying_stamps_trial_not_start(spark):
    h = [dict(opportunityid="O1", createddate=ts("2022-03-01 00:00:00"), stagename="Paying Customer")]
    core, _ = _core(spark, [_opp(id="O1")], h)
    r = _by_id(core)["O1"]
    assert r.trial_date == ts("2022-03-01 00:00:00")
    assert r.signed_date == r.trial_date and r.chosen_date == r.trial_date
    assert r.start_date is None and r.history_start_date is None
    assert (r.starts, r.trials, r.resource_chosen) == (0, 1, 1)


def test_project_start_overrides_logged_trial_and_start(spark):
    h = [dict(opportunityid="O1", createddate=ts("2022-03-01 00:00:00"), stagename="2 Week Trial Start"),
         dict(opportunityid="O1", createddate=ts("2022-03-15 00:00:00"), stagename="Paying Customer")]
    core, _ = _core(spark, [_opp(id="O1", project_start_date__c=ts("2022-03-20 00:00:00"))], h)
    r = _by_id(core)["O1"]
    assert r.start_date == ts("2022-03-20 00:00:00") and r.trial_date == ts("2022-03-20 00:00:00")
    assert r.history_start_date == ts("2022-03-15 00:00:00")
    assert r.engagement_days == (dt.datetime(2026, 1, 1) - dt.datetime(2022, 3, 20)).days


def test_completion_on_same_instant_as_start_is_null(spark):
    h = [dict(opportunityid="O1", createddate=ts("2022-03-01 00:00:00"), stagename="2 Week Trial Start"),
         dict(opportunityid="O1", createddate=ts("2022-03-15 00:00:00"), stagename="Paying Customer"),
         dict(opportunityid="O1", createddate=ts("2022-09-01 00:00:00"), stagename="Project Successfully Completed")]
    same = _opp(id="O1", stagename="Project Successfully Completed", date_lost__c=ts("2022-03-15 00:00:00"))
    later = _opp(id="O2", stagename="Project Successfully Completed", date_lost__c=ts("2022-10-01 00:00:00"))
    missing = _opp(id="O3", stagename="Project Successfully Completed")
    h2 = [dict(r, opportunityid="O2") for r in h] + [dict(r, opportunityid="O3") for r in h]
    rows = _by_id(_core(spark, [same, later, missing], h + h2)[0])
    assert rows["O1"].complete_date is None and rows["O1"].is_complete == 0
    assert rows["O2"].complete_date == ts("2022-10-01 00:00:00")
    assert rows["O3"].complete_date == ts("2022-09-01 00:00:00")


def test_lost_stage_without_close_date_is_not_lost(spark):
    h = [dict(opportunityid="O1", createddate=ts("2022-02-01 00:00:00"), stagename="Lost")]
    rows = _by_id(_core(spark, [_opp(id="O1", stagename="Lost")], h)[0])
    assert rows["O1"].lost_date is None and rows["O1"].is_lost == 0


def test_loss_after_start_is_a_fire(spark):
    h = [dict(opportunityid="O1", createddate=ts("2022-02-01 00:00:00"), stagename="Resource Chosen"),
         dict(opportunityid="O1", createddate=ts("2022-02-10 00:00:00"), stagename="Paying Customer")]
    rows = _by_id(_core(spark, [_opp(id="O1", stagename="Lost", date_lost__c=ts("2022-06-01 00:00:00"))], h)[0])
    r = rows["O1"]
    assert (r.is_lost, r.is_fire, r.is_trial_fail) == (1, 1, 0)
    assert r.engagement_days == (dt.datetime(2022, 6, 1) - dt.datetime(2022, 2, 10)).days


@pytest.mark.parametrize("offset,flag", [
    (dt.timedelta(days=14, hours=23), 1), (dt.timedelta(days=15), 0), (dt.timedelta(days=-1), 1), (None, 0)])
def test_chosen_within_fourteen_days(spark, offset, flag):
    created = ts("2022-01-10 09:00:00")
    h = [] if offset is None else [dict(opportunityid="O1", createddate=created + offset, stagename="Resource Chosen")]
    rows = _by_id(_core(spark, [_opp(id="O1")], h)[0])
    assert rows["O1"].D14_resource_chosen == flag


def test_engagement_starting_or_ending_at_creation(spark):
    created = ts("2022-05-01 12:00:00")
    paying = "Paying Customer"
    h = [
        # O1 starts exactly when O3 is created: not counted
        dict(opportunityid="O1", createddate=ts("2022-04-01 00:00:00"), stagename="Resource Chosen"),
        dict(opportunityid="O1", createddate=created, stagename=paying),
        # O2 started earlier and ends exactly at O3's creation: still counted
        dict(opportunityid="O2", createddate=ts("2022-03-01 00:00:00"), stagename="Resource Chosen"),
        dict(opportunityid="O2", createddate=ts("2022-03-05 00:00:00"), stagename=paying),
    ]
    o = [_opp(id="O1", createddate=ts("2022-03-20 00:00:00")),
         _opp(id="O2", createddate=ts("2022-02-20 00:00:00"), stagename="Lost", date_lost__c=created),
         _opp(id="O3", createddate=created)]
    t = tables(spark, opportunity=o, opportunity_history=h, account=[ACCOUNT])
    active = {r.opportunityid: r.num_engage_at_opp_creation
              for r in opp.active_engagements(opp.build_lifecycle(t)).collect()}
    assert active["O3"] == 1


def test_active_engagement_sweep_matches_range_join(spark, sf001):
    """The sweep equals the naive range join over all opportunities."""
    t = opp.RawTables(spark, sf001)
    life = opp.build_lifecycle(t)
    swept = opp.active_engagements(life).select("opportunityid", "num_engage_at_opp_creation")
    iv = opp.engagement_intervals(life).alias("i")
    p = life.alias("p")
    naive = p.join(iv, (F.col("p.accountid") == F.col("i.accountid"))
                   & (F.col("i.start_date") < F.col("p.opportunity_created_date"))
                   & (F.col("i.end_date").isNull() | (F.col("i.end_date") >= F.col("p.opportunity_created_date"))),
                   "left").groupBy(F.col("p.opportunityid").alias("opportunityid")).agg(
        F.count(F.col("i.start_date")).alias("num_engage_at_opp_creation"))
    assert sorted(swept.collect()) == sorted(naive.collect())


def test_gold_rest_of_us_uses_default_threshold(spark):
    # Gold in 2.Rest of US with one active engagement counts as established
    h = [dict(opportunityid="E1", createddate=ts("2021-01-05 00:00:00"), stagename="Resource Chosen"),
         dict(opportunityid="E1", createddate=ts("2021-01-10 00:00:00"), stagename="Paying Customer")]
    o = [_opp(id="E1", createddate=ts("2021-01-01 00:00:00")), _opp(id="O1")]
    geo = [dict(opportunityid="O1", location="2.Rest of US")]
    rows = _by_id(_core(spark, o, h, geo=geo)[0])
    assert rows["O1"].is_established is True and rows["O1"].value == 11.7


def test_value_uses_account_tier_but_reports_job_tier(spark):
    o = [_opp(id="O1", matching_system_job_link__c="https://jobs.example/job/77")]
    jobs = [dict(id=77, created_date=ts("2021-12-01 00:00:00"), customer_category="Platinum")]
    geo = [dict(opportunityid="O1", location="1.Bay Area")]
    rows = _by_id(_core(spark, o, geo=geo, jobs=jobs)[0])
    assert rows["O1"].client_category == "1.Platinum" and rows["O1"].value == 22.2


def test_job_value_wins_over_rate_card(spark):
    o = [_opp(id="O1", matching_system_job_link__c="/job/77")]
    jobs = [dict(id=77, created_date=ts("2021-12-01 00:00:00"), job_value=99.5)]
    geo = [dict(opportunityid="O1", location="1.Bay Area")]
    rows = _by_id(_core(spark, o, geo=geo, jobs=jobs)[0])
    assert rows["O1"].value == 99.5


def test_exclusions_match_substrings_and_drop_nulls(spark):
    accounts = [ACCOUNT, dict(id="A2", name="Latest Ltd"), dict(id="A3", name="QUILLMARK pool")]
    o = [_opp(id="O1"), _opp(id="O2", accountid="A2"), _opp(id="O3", accountid="ZZ"),
         _opp(id="O4", accountid="A3"), _opp(id="O5", name=None), _opp(id="O6", name="Quillmark bench")]
    core, t = _core(spark, o, accounts=accounts)
    assert set(_by_id(core)) == {"O1"}


@pytest.mark.parametrize("link,expected", [
    ("/job/42", 42), ("//h2/job/42", 2), ("n/a", None), ("9" * 20, None), ("", None), (None, None),
    ("/job/0042", 42)])
def test_link_id_parsing(spark, link, expected):
    df = spark.createDataFrame([(link,)], "l string")
    assert df.select(opp.first_digit_run_id("l").alias("v")).first().v == expected


def test_non_integer_leader_id_fails_the_job(spark):
    t = tables(spark, opportunity=[_opp(id="O1", vertical_eng_leader__c="x")])
    with pytest.raises((PySparkException, Exception)) as failure:
        opp.leader_lookup(opp.live_snapshot(t.opportunity).select(
            F.col("id").alias("opportunityid"), "vertical_eng_leader__c"), t.staff_user).collect()
    assert "NOT A 64-BIT INTEGER" in str(failure.value).upper()


def test_snapshot_keeps_earliest_live_row(spark):
    o = [_opp(id="O1", createddate=ts("2022-02-01 00:00:00"), stagename="Lost"),
         _opp(id="O1", createddate=ts("2022-01-01 00:00:00"), stagename="Won", isdeleted=True),
         _opp(id="O1", createddate=ts("2022-03-01 00:00:00"), stagename="Later"),
         _opp(id="O2", isdeleted=None)]
    t = tables(spark, opportunity=o)
    snap = opp.live_snapshot(t.opportunity).collect()
    assert [(r.id, r.stagename) for r in snap] == [("O1", "Lost")]


def test_opportunity_value_invariants(spark, sf001):
    t = opp.RawTables(spark, sf001)
    core = opp.opportunity_core(t, opp.clock(AS_OF))
    agg = core.agg(F.count(F.lit(1)).alias("n"), F.countDistinct("opportunityid").alias("ids"),
                   F.sum(F.when(F.col("is_fire") + F.col("is_trial_fail") > F.col("is_lost"), 1).otherwise(0))
                   .alias("bad_flags")).first()
    assert agg.n == agg.ids and agg.bad_flags == 0


def test_snapshot_reference_sql_is_registered():
    assert "row_number()" in reference_sql("opportunity_snapshot")
