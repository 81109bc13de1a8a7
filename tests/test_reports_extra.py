"""Reports without a fully stated result, checked against exact or
brute-force versions, held-out accuracy, or their own guarantees."""

import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stagewise.operators.temporal import stage_transitions
from stagewise.plans import loss_risk, reports, stage_chain
from stagewise.sources.tables import RawTables, SchemaMismatchError, read_table


def test_approx_developers_within_bounds(spark, sf001):
    got = reports.approx_developers_per_job(spark, sf001)
    exact = RawTables(spark, sf001).job_match.where(F.col("developer_id").isNotNull()).groupBy("job_id").agg(
        F.countDistinct("developer_id").alias("exact"), F.count(F.lit(1)).alias("n"))
    j = got.join(exact, "job_id").toPandas()
    assert len(j) == exact.count() and (j.proposals == j.n).all()
    err = (j.developers - j.exact).abs() / j.exact
    assert (err <= 0.05).mean() >= 0.95
    assert (err[j.exact <= 100] <= 0.05).all()


def test_approx_dwell_quantiles_rank_error(spark, sf001):
    got = reports.approx_stage_dwell_quantiles(spark, sf001).toPandas()
    tr = stage_transitions(RawTables(spark, sf001).opportunity_history)
    w = Window.partitionBy("opportunityid").orderBy(F.col("modified_date"), F.col("tostage").asc_nulls_first())
    d = tr.withColumn("nx", F.lead("modified_date").over(w)).where(F.col("nx").isNotNull()).select(
        F.col("tostage").alias("stage"),
        (F.timestamp_diff("MICROSECOND", "modified_date", "nx") / 86400e6).alias("dwell")).toPandas()
    for row in got.itertuples():
        values = np.sort(d[d.stage.isna()].dwell.values if row.stage is None else d[d.stage == row.stage].dwell.values)
        assert len(values) == row.n
        for p, v in ((0.5, row.p50), (0.9, row.p90)):
            lo = np.searchsorted(values, v, side="left") + 1
            hi = np.searchsorted(values, v, side="right")
            target = int(np.ceil(p * len(values)))
            assert lo - 0.01 * len(values) - 1 <= target <= hi + 0.01 * len(values) + 1


def test_top_requested_companies_are_the_exact_top(spark, sf001):
    got = reports.approx_top_requested_companies(spark, sf001).toPandas()
    t = RawTables(spark, sf001)
    exact = t.self_serve_interview_requests.where("is_deleted = 0").join(
        t.jobs.select(F.col("id").alias("job_id"), "company"), "job_id").where(F.col("company").isNotNull()) \
        .groupBy(F.lower(F.trim("company")).alias("company_key")).count().toPandas()
    exact = exact.sort_values("count", ascending=False)
    assert len(got) == min(20, len(exact))
    twentieth = exact["count"].iloc[len(got) - 1]
    counts = dict(zip(exact.company_key, exact["count"]))
    for row in got.itertuples():
        assert counts[row.company_key] == row.requests and row.requests >= twentieth


def _power_iteration(counts: pd.DataFrame, steps=5000):
    absorbing = set(stage_chain.ABSORBING)
    states = sorted(set(counts.fromstage) | set(counts.tostage))
    idx = {s: i for i, s in enumerate(states)}
    m = np.zeros((len(states), len(states)))
    for r in counts.itertuples():
        if r.fromstage not in absorbing:
            m[idx[r.fromstage], idx[r.tostage]] += r.n
    for s in absorbing & set(states):
        m[idx[s], :] = 0
        m[idx[s], idx[s]] = 1
    m = m / m.sum(axis=1, keepdims=True)
    return states, idx, np.linalg.matrix_power(m, steps)


def test_absorption_matches_long_run_distribution(spark, sf001):
    hist = RawTables(spark, sf001).opportunity_history
    got = stage_chain.absorption_probabilities(hist).toPandas()
    counts = stage_chain.transition_counts(hist).toPandas()
    states, idx, mk = _power_iteration(counts)
    for r in got.itertuples():
        row = mk[idx[r.stage]]
        assert abs(row[idx["Project Successfully Completed"]] - r.p_complete) < 1e-6
        assert abs(row[idx["OPEN"]] - r.p_open) < 1e-6
        assert abs(r.p_complete + r.p_lost + r.p_open - 1) < 1e-9


def test_loss_model_held_out_auc(spark, sf001):
    t = RawTables(spark, sf001)
    feats = loss_risk.loss_features(t)
    scored = loss_risk.score_loss_risk(feats)
    j = scored.join(feats.select("opportunityid", "is_lost", "opportunity_created_date"), "opportunityid").toPandas()
    assert (j.opportunity_created_date >= pd.Timestamp(loss_risk.TRAIN_BEFORE)).all()
    assert j.p_lost.between(0, 1).all()
    ranks = j.p_lost.rank().values
    pos = j.is_lost.values == 1
    auc = (ranks[pos].sum() - pos.sum() * (pos.sum() + 1) / 2) / (pos.sum() * (~pos).sum())
    assert auc >= 0.58


def test_profile_rejects_a_mistyped_column(spark):
    folder = tempfile.mkdtemp(prefix="bad-table-")
    # made-up rows whose id column has the wrong type
    spark.createDataFrame([("1", "Ada")], "id string, full_name string").write.parquet(
        os.path.join(folder, "staff_user.parquet"))
    with pytest.raises(SchemaMismatchError):
        read_table(spark, folder, "staff_user")
    spark.createDataFrame([(1,)], "id long").write.parquet(os.path.join(folder, "account.parquet"))
    with pytest.raises(SchemaMismatchError):
        read_table(spark, folder, "account")


def test_monthly_funnel_counts_are_bounded(spark, odd):
    rows = reports.monthly_funnel(spark, odd).collect()
    assert rows and all(r.chosen <= r.opportunities and r.trials <= r.opportunities
                        and r.starts <= r.opportunities for r in rows)


def test_account_engagement_timeline_matches_interval_count(spark, sf001):
    from stagewise.plans import opportunities as opp
    got = opp.account_engagement_timeline(spark, sf001)
    iv = opp.engagement_intervals(opp.build_lifecycle(RawTables(spark, sf001))).where(
        F.col("accountid").isNotNull()).toPandas()
    rows = got.toPandas()
    assert not rows.duplicated(["accountid", "month"]).any()
    sample = rows.sample(n=min(300, len(rows)), random_state=3)
    for r in sample.itertuples():
        month_end = pd.Timestamp(r.month) + pd.offsets.MonthBegin(1)
        a = iv[iv.accountid == r.accountid]
        end = a[["start_date", "end_date"]].max(axis=1).where(a.end_date.notna())
        active = ((a.start_date < month_end) & (end.isna() | (end >= month_end))).sum()
        assert active == r.active_at_month_end


def test_pair_stage_durations_are_exact(spark, sf001):
    from stagewise.plans import refresh
    got = refresh.pair_stage_durations(spark, sf001, "2026-01-01 00:00:00").toPandas()
    pairs = refresh.job_dev_pairs(spark, sf001, "2026-01-01 00:00:00").toPandas()
    for r in got.itertuples():
        sub = pairs[pairs.serve_type.isna()] if r.serve_type is None else pairs[pairs.serve_type == r.serve_type]
        a, b = {"serve_to_interview": ("serve_date", "si_date"), "interview_to_chosen": ("si_date", "chosen_date"),
                "chosen_to_start": ("chosen_date", "start_date")}[r.step]
        d = (sub[b] - sub[a]).dropna()
        days = np.sort(np.trunc(d.dt.total_seconds().values / 86400).astype(int))
        assert len(days) == r.pairs
        assert days[int(np.ceil(0.5 * len(days))) - 1] == r.p50_days
        assert days[int(np.ceil(0.9 * len(days))) - 1] == r.p90_days


def test_rejections_by_job_counts(spark, sf001):
    from stagewise.plans import refresh
    got = refresh.rejections_by_job(spark, sf001, "2026-01-01 00:00:00").toPandas().set_index("job_id")
    pairs = refresh.job_dev_pairs(spark, sf001, "2026-01-01 00:00:00").toPandas()
    pairs = pairs[pairs.job_id.notna()]
    want = pairs.groupby("job_id").agg(interviewed=("is_si", "sum"),
                                       soft=("reject_type", lambda s: (s == "soft").sum()),
                                       hard=("reject_type", lambda s: (s == "hard").sum()))
    assert len(got) == len(want)
    for job, r in want.iterrows():
        g = got.loc[job]
        assert (g.interviewed, g.soft_rejections, g.hard_rejections) == (r.interviewed, r.soft, r.hard)


def test_pair_funnel_by_month_counts(spark, sf001):
    from stagewise.plans import refresh
    got = refresh.pair_funnel_by_month(spark, sf001, "2026-01-01 00:00:00").toPandas()
    p = refresh.job_dev_pairs(spark, sf001, "2026-01-01 00:00:00").toPandas()
    p = p[p.is_served == 1]
    month = p.serve_date.dt.to_period("M").dt.start_time
    want = p.assign(m=month).groupby("m", dropna=False).agg(served=("is_si", "size"), interviewed=("is_si", "sum"),
                                                           chosen=("is_rc", "sum"))
    assert got.served.sum() == len(p) and len(got) == len(want)
    for r in got.itertuples():
        key = pd.NaT if r.serve_month is None else pd.Timestamp(r.serve_month)
        w = want.loc[want.index.isna()].iloc[0] if key is pd.NaT else want.loc[key]
        assert (r.served, r.interviewed, r.chosen) == (w.served, w.interviewed, w.chosen)


def test_staff_opportunity_outcomes_counts(spark, sf001):
    from stagewise.plans import refresh
    got = refresh.staff_opportunity_outcomes(spark, sf001, "2026-01-01 00:00:00").toPandas()
    o = refresh.opportunity_value(spark, sf001, "2026-01-01 00:00:00").toPandas()
    for role in ("vel", "ae", "talent_ops"):
        want = o[o[role].notna()].groupby(role).agg(n=("opportunityid", "size"), chosen=("resource_chosen", "sum"),
                                                    lost=("is_lost", "sum"))
        g = got[got.role == role].set_index("staff_name")
        assert len(g) == len(want)
        for name, w in want.iterrows():
            assert (g.loc[name].opportunities, g.loc[name].chosen, g.loc[name].lost) == (w.n, w.chosen, w.lost)


def test_account_retention_matches_brute_force(spark, sf001):
    from stagewise.plans import opportunities as opp
    got = opp.account_retention(spark, sf001).toPandas().set_index("accountid")
    life = opp.build_lifecycle(RawTables(spark, sf001)).where(
        "accountid IS NOT NULL AND start_date IS NOT NULL").select(
        "accountid", "opportunityid", "start_date", "complete_date").toPandas()
    assert len(got) == life.accountid.nunique()
    for acc, g in life.groupby("accountid"):
        g = g.sort_values(["start_date", "opportunityid"])
        r = got.loc[acc]
        last = g.start_date.max()
        assert r.engagements == len(g) and r.completed == g.complete_date.notna().sum()
        assert r.completed_then_new == (g.complete_date.notna() & (g.complete_date < last)).sum()
        gaps = np.sort(np.trunc((g.start_date.diff().dropna().dt.total_seconds() / 86400).values).astype(int))
        if len(gaps) == 0:
            assert pd.isna(r.p50_gap_days)
        else:
            assert r.p50_gap_days == gaps[int(np.ceil(0.5 * len(gaps))) - 1]
