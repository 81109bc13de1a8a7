"""Loss-risk scoring: the chance that an opportunity is lost, learned from
earlier opportunities' outcomes and segments.

Features are known when an opportunity is created: the account's tier and
region labels, the lead source, the curated location and the calendar month
of creation. The label is whether the stage history ever entered a lost or
aborted stage. A Spark ML pipeline (one-hot encoded categories into a
regularised logistic regression) is trained on opportunities created before
a cutoff and scores those created on or after it; training and scoring are
distributed like any other Spark job.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewise import rules
from stagewise.plans.opportunities import labelled, live_snapshot
from stagewise.session import materialize
from stagewise.sources.tables import RawTables

CATEGORICAL = ["client_category", "region", "leadsource", "location", "creation_month_of_year"]
TRAIN_BEFORE = "2023-07-01 00:00:00"


def loss_features(t: RawTables) -> DataFrame:
    """One row per live opportunity: creation time, categorical features and
    the lost label."""
    opps = labelled(live_snapshot(t.opportunity), t.account)
    geo = t.opportunity_geo.select("opportunityid", "location")
    lost = t.opportunity_history.where(F.col("stagename").isin(list(rules.LOST_STAGES))).select(
        "opportunityid").distinct().withColumn("__lost", F.lit(1.0))
    j = opps.join(geo, "opportunityid", "left").join(lost, "opportunityid", "left")
    missing = F.lit("(none)")
    return j.select(
        "opportunityid",
        "opportunity_created_date",
        *[F.coalesce(F.col(c), missing).alias(c) for c in ("client_category", "region", "leadsource", "location")],
        F.month("opportunity_created_date").cast("string").alias("creation_month_of_year"),
        F.coalesce(F.col("__lost"), F.lit(0.0)).alias("is_lost"),
    )


def loss_pipeline(reg_param: float = 0.01) -> Pipeline:
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}__idx" for c in CATEGORICAL],
                            handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}__idx" for c in CATEGORICAL],
                            outputCols=[f"{c}__vec" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}__vec" for c in CATEGORICAL], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="is_lost", regParam=reg_param, maxIter=50)
    return Pipeline(stages=[indexer, encoder, assembler, lr])


def score_loss_risk(features: DataFrame, train_before: str = TRAIN_BEFORE) -> DataFrame:
    cutoff = F.lit(train_before).cast("timestamp_ntz")
    train = features.where(F.col("opportunity_created_date") < cutoff)
    score = features.where(F.col("opportunity_created_date") >= cutoff)
    model = loss_pipeline().fit(train)
    scored = model.transform(score)
    return scored.select("opportunityid", vector_to_array("probability")[1].alias("p_lost"))


def loss_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Loss probability for every live opportunity created on or after the
    cutoff, from a model trained on those created before it."""
    return score_loss_risk(materialize(loss_features(RawTables(spark, root)), "loss-features"))
