"""Hand-built cases for reports on clients, engagements, shortlists and links between tables.

All names, ids and dates are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from stagewise.plans import companies, engagements, links, refresh, shortlists
from stagewise.plans.reports import exact_medians
from stagewise.session import scratch_path
from stagewise.sources.tables import RawTables, register_tables

from tests.tables import frame, tables, ts


def rows(df, *columns):
    return sorted(map(tuple, df.select(*(columns or df.columns)).collect()), key=repr)


# Stored curated tables


def test_reports_read_stored_tables_without_building_them(spark, sf001, monkeypatch):
    store = scratch_path(spark, "store")
    built = []
    original = refresh.refresh_curated
    monkeypatch.setattr(refresh, "refresh_curated", lambda *args, **kwargs: built.append(1) or original(*args, **kwargs))
    as_of = "2026-01-01 00:00:00"
    first = rows(refresh.client_scorecard(spark, sf001, as_of, store))
    assert len(built) == 1
    assert rows(refresh.client_scorecard(spark, "/no/such/folder", store=store)) == first
    stored = rows(refresh.pair_funnel_by_serve_type(spark, "/no/such/folder", store=store))
    assert len(built) == 1
    assert rows(refresh.pair_funnel_by_serve_type(spark, sf001, as_of)) == stored


def test_scorecard_counts_a_shared_job_for_both_accounts(spark):
    pair_table = spark.createDataFrame(
        [(1, 10, "2022-01-01"), (1, 10, "2022-01-02"), (1, 11, None), (1, 12, "2022-01-01"), (2, 10, "2022-01-01"),
         (None, 10, "2022-01-01")], "job_id long, developer_id long, si_date string")
    sales = spark.createDataFrame(
        [("a", 1, 1, 1, 1, 1, 1), ("a", 1, 1, 0, 0, 1, 0), ("a", None, 0, 0, 0, 0, 0), ("b", 1, 0, 0, 0, 0, 0),
         ("b", 2, 0, 0, 0, 0, 0), ("c", 3, 0, 0, 0, 0, 0)],
        "accountid string, job_id long, resource_chosen long, trials long, starts long, is_lost long, is_fire long")
    assert rows(refresh.scorecard(pair_table, sales)) == [
        ("a", 3, 2, 1, 1, 2, 1, 2), ("b", 2, 0, 0, 0, 0, 0, 3), ("c", 1, 0, 0, 0, 0, 0, 0)]


# Catalog tables and links


def test_tables_are_read_by_name_and_follow_the_folder(spark, sf001, odd):
    for root in (sf001, odd):
        register_tables(spark, root)
        named = RawTables(spark, "", "raw")
        assert named.jobs.count() == RawTables(spark, root).jobs.count()
        assert named.fingerprint() == RawTables(spark, "", "raw").fingerprint()


def test_all_links_are_reported_even_without_rows(spark):
    t = tables(spark, jobs=[dict(id=1, talent_ops_id=7), dict(id=2, talent_ops_id=7), dict(id=3)],
               job_match=[dict(id=1, job_id=1), dict(id=2, job_id=99), dict(id=3, job_id=99), dict(id=4)],
               job_changes_history=[dict(table="ms2_job", table_id=5), dict(table="other", table_id=5)])
    found = {row[:3]: row[3:] for row in rows(links.dangling_links(t))}
    assert len(found) == len(links.LINKS)
    assert found["job_match", "job_id", "jobs"] == (4, 1, 2, 1)
    assert found["jobs", "talent_ops_id", "staff_user"] == (3, 1, 2, 1)
    assert found["job_changes_history", "table_id", "jobs"] == (1, 0, 1, 1)
    assert found["opportunity_geo", "opportunityid", "opportunity"] == (0, 0, 0, 0)


# Engagements


def test_survival_can_fall_to_zero_and_running_engagements_only_count_as_at_risk(spark):
    day = lambda n: ts(f"2024-01-{n:02d} 00:00:00")
    engaged = [("gone", day(1), day(3)), ("gone", day(1), day(3)), ("gone", day(2), day(7)), ("runs", day(1), None),
               ("part", day(1), day(2)), ("part", day(1), None), ("part", day(5), day(1)), ("late", ts("2025-01-01 00:00:00"), None),
               ("part", day(1), ts("2025-01-02 00:00:00"))]
    df = spark.createDataFrame(engaged, "tier string, begin timestamp_ntz, end timestamp_ntz")
    assert rows(engagements.survival(df, "tier", "2025-01-01 00:00:00")) == [
        ("gone", 2, 3, 2, pytest.approx(1 / 3)), ("gone", 5, 1, 1, 0.0),
        ("part", 0, 4, 1, 0.75), ("part", 1, 3, 1, pytest.approx(0.5))]


def test_medians_of_even_and_odd_counts(spark):
    df = spark.createDataFrame([("a", v) for v in (5, 1, 1, 9)] + [("b", v) for v in (4, 2, 2)] + [("c", 7)], "k string, v long")
    assert rows(exact_medians(df, "k", "v")) == [("a", 3.0), ("b", 2.0), ("c", 7.0)]


def test_forecast_without_decided_cases_is_null(spark):
    core = spark.createDataFrame(
        [("open1", "Resource Choosen", 10.0), ("open2", "Resource Chosen", None), ("open3", None, 5.0), ("open4", "Rare", 2.0),
         ("won", "Paying Customer", 1.0), ("lost", "Lost", 1.0)], "opportunityid string, curr_stage string, value double")
    history = frame(spark, "opportunity_history", [
        dict(opportunityid=i, createddate=ts(f"2022-01-0{day} 00:00:00"), stagename=stage) for i, day, stage in [
            ("won", 1, None), ("won", 2, "Resource Chosen"), ("won", 2, "Resource Chosen"), ("won", 3, "Paying Customer"),
            ("lost", 1, "Resource Choosen"), ("lost", 2, "Lost"), ("open1", 1, "Resource Choosen")]])
    assert rows(engagements.forecast(core, history)) == [
        ("Rare", 1, 0, 0, None, 2.0, None), ("Resource Chosen", 2, 2, 1, 0.5, 10.0, 5.0), (None, 1, 1, 1, 1.0, 5.0, 5.0)]


def test_forecast_covers_all_open_opportunities(spark, odd):
    report = engagements.open_value_forecast(spark, odd)
    assert report.columns == ["curr_stage", "open_opportunities", "decided", "started", "start_share", "open_value", "expected_value"]
    assert report.where("started > decided or open_opportunities = 0").count() == 0


# Companies


def test_votes_choose_among_accounts_of_one_name(spark):
    t = tables(spark, jobs=[dict(id=i, company=c) for i, c in enumerate(
        ["ACME\t Corp ", "acme corp", "Solo", " \n", None, "Nobody", "Acme corp"])],
        account=[dict(id="a", name="Acme  Corp"), dict(id="b", name="acme corp"), dict(id="s", name="SOLO")])
    votes = spark.createDataFrame([("a", 0), ("a", 0), ("b", 0), ("s", 0), ("s", 0), ("s", 0), ("a", 1), ("b", 1), ("b", None)],
                                  "accountid string, job_id long")
    assert rows(companies.match_accounts(t.jobs, t.account, votes)) == [
        (0, "acme corp", 2, "a"), (1, "acme corp", 2, None), (2, "solo", 1, "s"), (3, None, 0, None), (4, None, 0, None),
        (5, "nobody", 0, None), (6, "acme corp", 2, None)]


# Log and shortlists


def change(table_id, new, at, table="ms2_job_match", column="jobMatchStatusId", old=None, job=1):
    return dict(table=table, column=column, table_id=table_id, new_value=new, old_value=old, time_changed=ts(at), job_id=job)


def test_legacy_sends_without_members_give_one_row(spark):
    send = lambda i, **more: change(i, "Sent", "2020-01-01 00:00:00", "ms2_job_packet", "packetStatusName", **more)
    t = tables(spark, job_packet=[dict(id=1, is_deleted=0), dict(id=2, is_deleted=0), dict(id=3), dict(id=4, is_deleted=1)],
               job_packet_developers=[dict(packet_id=1, developer_id=5), dict(packet_id=1, developer_id=5), dict(packet_id=9, developer_id=5)],
               job_changes_history=[send(1), send(2, old="Draft"), send(2, old="Sent"), send(3), send(4), send(9)])
    sends = shortlists.legacy_sends(t.job_changes_history, t.job_packet, t.job_packet_developers)
    assert rows(sends, "packet_id", "developer_id") == [(1, 5), (1, 5), (2, None)]


def test_results_count_only_later_events_once(spark):
    sends = spark.createDataFrame(
        [(1, 5, "old", ts("2020-01-09 00:00:00")), (1, 5, "old", ts("2020-02-09 00:00:00")), (1, 5, "new", ts("2020-03-01 00:00:00")),
         (1, None, "new", ts("2020-03-01 00:00:00"))], "job_id long, developer_id long, packet_type string, packet_sent_time timestamp_ntz")
    met = spark.createDataFrame([(1, 5, ts("2020-01-09 00:00:00"))], "job_id long, developer_id long, first_interview_time timestamp_ntz")
    chosen = met.withColumnRenamed("first_interview_time", "last_chosen").withColumn(
        "last_chosen", F.lit("2020-03-05").cast("timestamp_ntz"))
    assert [tuple(map(str, row)) for row in rows(shortlists.kind_results(sends, met, chosen))] == [
        ("2020-01-01", "old", "1", "1", "1"), ("2020-03-01", "new", "1", "0", "1")]
