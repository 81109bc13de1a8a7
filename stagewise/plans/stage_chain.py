"""Stage transitions as a Markov chain: where does an opportunity in each
stage end up?

Transition counts are aggregated in Spark from every opportunity's ordered
stages (NULL stages dropped), plus one count from each opportunity's last
stage to ``OPEN``. Completed, lost, aborted and open are absorbing. The
absorption probabilities solve ``(I - Q) X = R`` over the transient stages.

Only the aggregated count matrix reaches Python: its size is bounded by the
square of the number of distinct stage names (a property of the sales
process, not of the data volume), so the solve runs in one small pandas
batch inside an executor task.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewise import rules
from stagewise.operators.temporal import stage_transitions
from stagewise.sources.tables import RawTables

OPEN = "OPEN"
ABSORBING = (rules.STAGE_COMPLETED, rules.STAGE_LOST, rules.STAGE_ABORTED, OPEN)

RESULT_DDL = "stage string, p_complete double, p_lost double, p_open double"


def transition_counts(history: DataFrame) -> DataFrame:
    """(fromstage, tostage, n) over all opportunities, including each
    opportunity's final step to ``OPEN``."""
    tr = stage_transitions(history.where(F.col("stagename").isNotNull()))
    steps = tr.where(F.col("fromstage").isNotNull()).select("fromstage", "tostage")
    last = tr.groupBy("opportunityid").agg(F.max(F.struct("modified_date", "tostage")).alias("__l")).select(
        F.col("__l.tostage").alias("fromstage"), F.lit(OPEN).alias("tostage"))
    return steps.unionByName(last).groupBy("fromstage", "tostage").agg(F.count(F.lit(1)).alias("n"))


# The solver runs in Python workers; ship this module's functions by value so
# that workers need only numpy and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def solve_absorption(counts: pd.DataFrame, completed: str, lost: str, aborted: str,
                     open_: str) -> pd.DataFrame:
    """Absorption probabilities from a (fromstage, tostage, n) count table."""
    absorbing = [completed, lost, aborted, open_]
    counts = counts[~counts["fromstage"].isin(absorbing)]
    transient = sorted(set(counts["fromstage"]))
    if not transient:
        return pd.DataFrame({"stage": [], "p_complete": [], "p_lost": [], "p_open": []})
    index = {s: i for i, s in enumerate(transient)}
    a_index = {s: i for i, s in enumerate(absorbing)}
    q = np.zeros((len(transient), len(transient)))
    r = np.zeros((len(transient), len(absorbing)))
    for row in counts.itertuples(index=False):
        i = index[row.fromstage]
        if row.tostage in a_index:
            r[i, a_index[row.tostage]] += row.n
        elif row.tostage in index:
            q[i, index[row.tostage]] += row.n
    totals = q.sum(axis=1) + r.sum(axis=1)
    q = q / totals[:, None]
    r = r / totals[:, None]
    # keep stages from which some absorbing state is reachable
    reach = r.sum(axis=1) > 0
    changed = True
    while changed:
        nxt = reach | ((q > 0) & reach[None, :]).any(axis=1)
        changed = bool((nxt != reach).any())
        reach = nxt
    keep = np.flatnonzero(reach)
    x = np.linalg.solve(np.eye(len(keep)) - q[np.ix_(keep, keep)], r[keep])
    return pd.DataFrame({
        "stage": [transient[i] for i in keep],
        "p_complete": x[:, a_index[completed]],
        "p_lost": x[:, a_index[lost]] + x[:, a_index[aborted]],
        "p_open": x[:, a_index[open_]],
    })


def absorption_probabilities(history: DataFrame) -> DataFrame:
    counts = transition_counts(history).withColumn("__chain", F.lit(0))
    completed, lost, aborted = rules.STAGE_COMPLETED, rules.STAGE_LOST, rules.STAGE_ABORTED

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        return solve_absorption(pdf[["fromstage", "tostage", "n"]], completed, lost, aborted, OPEN)

    return counts.groupBy("__chain").applyInPandas(solve, RESULT_DDL)


def stage_absorption_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Probability that an opportunity in each stage completes, is lost or
    stays open, under the chain of observed transitions."""
    return absorption_probabilities(RawTables(spark, root).opportunity_history)
