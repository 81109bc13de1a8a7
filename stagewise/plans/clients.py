"""One record per client, whatever number of accounts it has."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewise import rules
from stagewise.plans import opportunities as opp
from stagewise.plans.companies import name_key
from stagewise.session import materialize, scratch_path
from stagewise.sources.curated import publish
from stagewise.sources.tables import RawTables


def ranked_accounts(account: DataFrame, life: DataFrame) -> DataFrame:
    """Every account with its client's key, its labels and what its opportunities add up to.
    ``rank`` orders a client's accounts: most live opportunities first, then by id."""
    sales = life.where("accountid is not null").groupBy("accountid").agg(
        F.count(F.lit(1)).alias("n"), F.min("trial_date").alias("first_trial_date"))
    # An account without a name is a client of its own.
    keyed = opp.account_labels(account).withColumn("client", F.struct(
        name_key("account").alias("name"), F.when(name_key("account").isNull(), F.col("accountid")).alias("id")))
    return keyed.join(sales, "accountid", "left").withColumn("n", F.coalesce("n", F.lit(0))).withColumn(
        "rank", F.struct((-F.col("n")).alias("fewer"), "accountid"))


def merge_accounts(accounts: DataFrame, life: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The clients, and each account's client_id."""
    first = lambda column, known=F.lit(True): F.min_by(column, F.when(known, F.col("rank")))
    clients = accounts.groupBy("client").agg(
        first("accountid").alias("client_id"), first("account").alias("client_name"),
        F.coalesce(first("client_category", F.col("client_category") != rules.UNKNOWN_TIER_LABEL),
                   first("client_category")).alias("client_category"),
        F.coalesce(first("region", F.col("region") != rules.REGION_ERROR_LABEL), first("region")).alias("region"),
        F.count(F.lit(1)).alias("accounts"), F.sum("n").cast("bigint").alias("opportunities"),
        F.min("first_trial_date").alias("first_trial_date"))
    members = accounts.select("client", "accountid", F.col("first_trial_date").alias("own_trial")).join(
        clients.select("client", "client_id", "first_trial_date"), "client")
    new = opp.client_type("opportunity_created_date", "own_trial") == "new"
    known = opp.client_type("opportunity_created_date", "first_trial_date") == "existing"
    wrong = life.join(members, "accountid").where(new & known).groupBy("client_id").agg(
        F.count(F.lit(1)).alias("wrongly_new"))
    return clients.drop("client").join(wrong, "client_id", "left").withColumn(
        "wrongly_new", F.coalesce("wrongly_new", F.lit(0)).cast("bigint")), members.select("accountid", "client_id")


def client_master(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Accounts of one client merged into one record, and how many opportunities counted as a
    new client's though the client was known. ``folder`` gets the client_id of every account."""
    t = RawTables(spark, root)
    life = materialize(opp.build_lifecycle(t).select("accountid", "opportunity_created_date", "trial_date"), "account-sales")
    clients, members = merge_accounts(materialize(ranked_accounts(t.account, life), "ranked-accounts"), life)
    publish(members, folder or scratch_path(spark, "account-clients"))
    return clients
