"""The client account behind the company name that people typed on a job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewise.functions.expressions import first_digit_run_id
from stagewise.plans import opportunities as opp
from stagewise.sources.tables import RawTables


def name_key(name: str) -> Column:
    """A name without differences in case and white space; null if nothing is left."""
    return F.nullif(F.btrim(F.regexp_replace(F.lower(name), r"[ \t\n\r]+", " ")), F.lit(""))


def match_accounts(jobs: DataFrame, account: DataFrame, opportunities: DataFrame) -> DataFrame:
    """job_id, company_key, candidates and accountid of every job.

    One account with the job's company name is taken at once. Of several, the one with most
    ``opportunities`` (accountid, job_id) on the job; if they share the most or have
    none, the job stays without an account."""
    keyed = jobs.select(F.col("id").alias("job_id"), name_key("company").alias("company_key"))
    accounts = account.select(F.col("id").alias("accountid"), name_key("name").alias("company_key")).where(
        "company_key is not null")
    named = accounts.groupBy("company_key").agg(F.count(F.lit(1)).alias("candidates"), F.min("accountid").alias("only"))
    votes = opportunities.groupBy("job_id", "accountid").agg(F.count(F.lit(1)).alias("votes"))
    standing = votes.join(accounts, "accountid").join(keyed, ["job_id", "company_key"])
    winner = standing.groupBy("job_id", "votes").agg(
        F.count(F.lit(1)).alias("level"), F.min("accountid").alias("first")).groupBy("job_id").agg(
        F.max(F.struct("votes", "level", "first")).alias("most")).where("most.level = 1").select(
        "job_id", F.col("most.first").alias("voted"))
    return keyed.join(named, "company_key", "left").join(winner, "job_id", "left").select(
        "job_id", "company_key", F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("only")).otherwise(F.col("voted")).alias("accountid"))


def job_client_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Every job with the client account that its company name stands for."""
    t = RawTables(spark, root)
    placed = opp.live_snapshot(t.opportunity).select("accountid", first_digit_run_id(
        "matching_system_job_link__c").alias("job_id"))
    return match_accounts(t.jobs, t.account, placed)
