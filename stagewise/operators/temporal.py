"""Operators over change logs and stage snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagewise import rules


def status_changes(log: DataFrame, tables: Sequence[str], columns: Sequence[str],
                   new_values: Sequence[str], initial_old_values: Sequence[str]) -> DataFrame:
    """Log rows of the given tables and fields that move from an initial value
    (or NULL) to one of ``new_values``. Exact, case-sensitive matching; repeated
    rows stay repeated. A plain filter, so Parquet receives it as pushed
    predicates."""
    old = F.col("old_value")
    return log.where(
        F.col("table").isin(list(tables))
        & F.col("column").isin(list(columns))
        & F.col("new_value").isin(list(new_values))
        & (old.isNull() | old.isin(list(initial_old_values)))
    )


def stage_transitions(history: DataFrame, key: str = "opportunityid", time_col: str = "createddate",
                      stage: str = "stagename") -> DataFrame:
    """Distinct (key, modified_date, fromstage, tostage) transitions.

    Each key's snapshots are ordered by time, then stage with NULL first; the
    from-stage is the previous snapshot's stage (NULL for the first). Exact
    repeats are removed after pairing, so a snapshot logged twice yields its
    real transition plus one self-transition. An opportunity passes few stages,
    so a plain window per key does: one shuffle, which the distinct reuses.
    """
    rows = history.select(F.col(key).alias("opportunityid"), F.col(time_col).alias("modified_date"),
                          F.col(stage).alias("tostage"))
    before = Window.partitionBy("opportunityid").orderBy("modified_date", F.col("tostage").asc_nulls_first())
    return rows.select("opportunityid", "modified_date", F.lag("tostage").over(before).alias("fromstage"),
                       "tostage").distinct()


def _stamp(cond: Column) -> Column:
    return F.when(cond, F.col("modified_date"))


def stage_milestones(transitions: DataFrame) -> DataFrame:
    """Six milestone timestamps per opportunity, in one aggregation.

    lost_last / complete_last take the latest entry into a lost or completed
    stage; start_first the earliest entry into paying from a different non-NULL
    stage; trial_first, signed_first and chosen_first the earliest entry into
    nested stage sets, so skipping a stage still stamps it. One grouped
    aggregate replaces six ranked sub-queries and their joins, and is
    partially aggregated before the shuffle.
    """
    to = F.col("tostage")
    frm = F.col("fromstage")
    return transitions.groupBy("opportunityid").agg(
        F.max(_stamp(to.isin(list(rules.LOST_STAGES)))).alias("lost_last"),
        F.max(_stamp(to == F.lit(rules.STAGE_COMPLETED))).alias("complete_last"),
        F.min(_stamp((to == F.lit(rules.STAGE_PAYING)) & frm.isNotNull()
                     & (frm != F.lit(rules.STAGE_PAYING)))).alias("start_first"),
        F.min(_stamp(to.isin(list(rules.TRIAL_STAGES)))).alias("trial_first"),
        F.min(_stamp(to.isin(list(rules.SIGNED_STAGES)))).alias("signed_first"),
        F.min(_stamp(to.isin(list(rules.CHOSEN_STAGES)))).alias("chosen_first"),
    )
