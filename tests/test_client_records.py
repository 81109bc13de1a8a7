"""Hand-built cases for record checks, training data, client records and kept versions.

All names, ids and dates are made up for the tests."""

from stagewise import rules
from stagewise.plans import clients, faults, training, versions
from stagewise.session import scratch_path
from stagewise.sources.curated import read_published

from tests.tables import tables, ts


def rows(df, *columns):
    return sorted(map(tuple, df.select(*(columns or df.columns)).collect()), key=repr)


def sale(id, **fields):
    return {"id": id, "accountid": "a", "isdeleted": False, "createddate": ts("2022-01-01"), "stagename": "Open",
            "matching_system_job_link__c": "/jobs/1", "matching_system_developer_link__c": "/devs/7"} | fields


def stage(id, day, name):
    return {"opportunityid": id, "createddate": ts(day), "stagename": name}


def test_every_fault_is_named(spark):
    lost = ts("2022-03-01")
    t = tables(
        spark, account=[{"id": "a"}], jobs=[{"id": 1}],
        opportunity=[
            sale("fine", stagename="Resource Choosen", vertical_eng_leader__c="12"), sale("deleted", accountid="x", isdeleted=True),
            sale("alone", accountid=None, matching_system_job_link__c="/jobs/2", matching_system_developer_link__c=None),
            sale("leader", vertical_eng_leader__c="12\n"), sale("large", vertical_eng_leader__c="9" * 20),
            sale("lost", stagename="Lost"), sale("aborted", stagename="Project Aborted", date_lost__c=lost),
            sale("done", stagename="Project Successfully Completed", date_lost__c=lost), sale("moved"), sale("tied")],
        opportunity_history=[
            stage("fine", "2022-01-01", "Resource Chosen"), stage("moved", "2022-01-01", "Open"),
            stage("moved", "2022-01-02", "Lost"), stage("tied", "2022-01-02", None), stage("tied", "2022-01-02", "Open")])
    assert rows(faults.find_faults(t)) == sorted([
        ("alone", "no_account"), ("alone", "no_job"), ("alone", "no_developer"), ("leader", "bad_leader"),
        ("large", "bad_leader"), ("lost", "lost_undated"), ("done", "completed_undated"), ("moved", "stage_conflict")], key=repr)


def test_checked_records_are_parted_without_loss(spark, odd):
    folder = scratch_path(spark, "checked")
    found = faults.opportunity_faults(spark, odd, folder)
    apart, kept = read_published(spark, f"{folder}/quarantine"), read_published(spark, f"{folder}/opportunity")
    everything = spark.read.parquet(f"{odd}/opportunity.parquet")
    assert apart.count() + kept.count() == everything.count() and kept.columns == apart.columns
    assert rows(apart.select("id").distinct()) == rows(found.where("fault = 'bad_leader'").select("opportunityid").distinct())


def test_training_rows_know_nothing_from_later(spark):
    match = lambda id, job, dev, day, gone=0: {
        "id": id, "job_id": job, "developer_id": dev, "created_ts": ts(day), "is_deleted": gone}
    interview = lambda id, day: {"table": rules.MATCH_TABLE, "column": rules.MATCH_STATUS_COLUMN, "table_id": id,
                                 "time_changed": ts(day), "new_value": min(rules.INTERVIEW_STATUS_CODES)}
    t = tables(
        spark, job_match=[match(1, 1, 7, "2022-01-01"), match(2, 2, 7, "2022-01-05"), match(3, 1, 8, "2022-01-05"),
                          match(4, 1, 7, "2022-01-05"), match(5, 1, None, "2022-01-02"), match(6, 1, 7, "2022-01-02", 1)],
        job_changes_history=[interview(1, "2022-01-03")],
        opportunity=[sale("s"), sale("t")],
        opportunity_history=[stage("s", "2022-01-02", "Open"), stage("s", "2022-01-04", "Resource Chosen"),
                             stage("t", "2022-01-09", "Resource Chosen")])
    got = {r.match_id: r for r in training.training_rows(t).collect()}
    assert {i: (r.developer_matches, r.job_matches, r.developer_starts) for i, r in got.items()} == {
        1: (0, 0, 0), 2: (1, 0, 0), 3: (0, 1, 0), 4: (1, 1, 0)}
    assert {i: (r.developer_interviews, r.job_interviews, r.days_to_interview) for i, r in got.items()} == {
        1: (0, 0, 2), 2: (1, 0, None), 3: (0, 1, None), 4: (1, 1, None)}
    assert {i: r.days_to_chosen for i, r in got.items()} == {1: 3, 2: None, 3: None, 4: 4}


def test_counts_before_match_a_count_per_row(spark, sf001):
    got = training.match_training_set(spark, sf001).toPandas()
    assert got.match_id.is_unique and len(got) > 0
    for r in got.sample(60, random_state=1).itertuples():
        assert r.developer_matches == ((got.developer_id == r.developer_id) & (got.created_ts < r.created_ts)).sum()
        assert r.job_matches == ((got.job_id == r.job_id) & (got.created_ts < r.created_ts)).sum()
    assert (got.days_to_interview.dropna() >= 0).all() and got.developer_interviews.sum() > 0 and got.developer_starts.sum() > 0


def test_accounts_of_one_client_are_merged(spark):
    account = lambda id, name, tier=None, region=None: {"id": id, "name": name, "Customer_Category__c": tier, "region__c": region}
    t = tables(
        spark, account=[account("a", "Acme  Inc", None, "nowhere"), account("b", " acme inc", "Gold", "Bay Area"),
                        account("c", None), account("d", " "), account("e", "Other")])
    life = spark.createDataFrame(
        [("a", ts("2022-01-01"), ts("2022-02-01")), ("a", ts("2022-03-01"), None), ("b", ts("2022-02-01"), None),
         ("b", ts("2022-05-01"), None), ("b", ts("2022-05-02"), ts("2022-06-01")), (None, ts("2022-05-02"), None), ("zz", ts("2022-05-02"), None)],
        "accountid string, opportunity_created_date timestamp_ntz, trial_date timestamp_ntz")
    merged, members = clients.merge_accounts(clients.ranked_accounts(t.account, life), life)
    assert rows(merged, "client_id", "client_name", "client_category", "region", "accounts", "opportunities", "wrongly_new") == [
        ("b", " acme inc", "2.Gold", "1.Bay Area", 2, 5, 2), ("c", None, "5.Unknown", None, 1, 0, 0),
        ("d", " ", "5.Unknown", None, 1, 0, 0), ("e", "Other", "5.Unknown", None, 1, 0, 0)]
    assert rows(members, "accountid", "client_id") == [("a", "b"), ("b", "b"), ("c", "c"), ("d", "d"), ("e", "e")]


def test_versions_have_no_gaps_and_repeats_change_nothing(spark, sf001):
    store = scratch_path(spark, "versions")
    kept = versions.curated_versions(spark, sf001, store).toPandas()
    t = versions.RawTables(spark, sf001)
    full = versions.milestone_dates(t, versions.REFRESHES[-1])
    current = versions.version_periods(spark, store).where("valid_to is null").select(full.columns)
    assert current.exceptAll(full).isEmpty() and full.exceptAll(current).isEmpty()
    versions.add_versions(full, store, versions.REFRESHES[-1])
    assert versions.version_periods(spark, store).count() == len(kept)
    several = kept.sort_values(["opportunityid", "valid_from"]).groupby("opportunityid")
    assert (several.valid_from.shift(-1).dropna() == kept.loc[several.valid_from.shift(-1).dropna().index].valid_to).all()
    assert several.size().max() > 1
