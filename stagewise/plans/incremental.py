"""Incremental refresh of the pair table.

When new audit-log, match and request rows arrive, only some pairs can
change. :func:`affected_pairs` derives them from the new rows alone (plus
lookups into the current tables); :func:`refresh_pairs_incremental` rebuilds
just those pairs and swaps them into the previous table. The opportunity core
does not read these tables, so the previous refresh's written core is reused
as is. The result equals a full rebuild over all rows.

A pair (job, developer) depends on:

* its matches (new matches name their pair);
* log changes of those matches (a new change names its match's pair);
* rejections keyed by the log's job and the match's developer (a new change,
  or a new match that old changes point to, names that key);
* shortlist sends (a new packet change names the packet's job and members);
* its requests, and requests for the same company and developer on other
  jobs (a new request names its own pair and every sales-outcome pair of the
  same company and developer).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagewise import rules
from stagewise.plans import pairs as P
from stagewise.sources.tables import RawTables


def affected_pairs(t: RawTables, core: DataFrame, new_log: DataFrame, new_matches: DataFrame,
                   new_requests: DataFrame) -> DataFrame:
    """Distinct (job_id, developer_id) pairs whose rows may change. ``t``
    holds all rows, old and new."""
    m = t.job_match.select(F.col("id").alias("m_id"), F.col("job_id").alias("m_job"),
                           F.col("developer_id").alias("m_dev"))
    keys = [new_matches.select("job_id", "developer_id")]

    match_log = new_log.where(F.col("table") == F.lit(rules.MATCH_TABLE))
    via_match = match_log.join(m, F.col("table_id") == F.col("m_id"), "inner")
    keys.append(via_match.select(F.col("m_job").alias("job_id"), F.col("m_dev").alias("developer_id")))
    keys.append(via_match.select(F.col("job_id"), F.col("m_dev").alias("developer_id")))

    nm = new_matches.select(F.col("id").alias("n_id"), F.col("developer_id").alias("n_dev"))
    old_rejections = t.job_changes_history.where(F.col("table") == F.lit(rules.MATCH_TABLE))
    keys.append(old_rejections.join(nm, F.col("table_id") == F.col("n_id"), "inner").select(
        "job_id", F.col("n_dev").alias("developer_id")))

    packet_log = new_log.where(F.col("table") == F.lit(rules.INTERACTIVE_PACKET_TABLE)).select(
        F.col("table_id").alias("p_id")).distinct()
    packets = t.interactive_packet.select(F.col("id").alias("p_id"), "job_id").join(packet_log, "p_id")
    members = t.interactive_packet_developers.select(F.col("interactive_packet_id").alias("p_id"), "developer_id")
    keys.append(packets.join(members, "p_id", "left").select("job_id", "developer_id"))

    keys.append(new_requests.select("job_id", "developer_id"))
    req = new_requests.join(t.jobs.select(F.col("id").alias("job_id"), "company"), "job_id", "inner").select(
        F.lower("company").alias("company_lower"), F.col("developer_id").alias("r_dev")).distinct()
    outcomes = P.pair_outcome_rollup(core).select("job_id", "dev_id", "account_lower")
    keys.append(outcomes.join(req, (F.col("account_lower") == F.col("company_lower"))
                              & (F.col("dev_id") == F.col("r_dev")), "inner").select(
        "job_id", F.col("dev_id").alias("developer_id")))

    out = keys[0]
    for k in keys[1:]:
        out = out.unionByName(k)
    return out.distinct()


def refresh_pairs_incremental(t: RawTables, core: DataFrame, previous: DataFrame, new_log: DataFrame,
                              new_matches: DataFrame, new_requests: DataFrame, as_of: Column) -> DataFrame:
    """The pair table over all rows, from the previous table and the new rows.

    ``t`` holds all rows (old and new); ``as_of`` must be the clock of the
    previous build for the untouched rows to stay identical to a rebuild.
    """
    keys = affected_pairs(t, core, new_log, new_matches, new_requests)
    rebuilt = P.job_dev_pairs_table(t, core, as_of, only_pairs=keys)
    k = keys.select(F.col("job_id").alias("__k_job"), F.col("developer_id").alias("__k_dev"))
    kept = previous.join(k, F.col("job_id").eqNullSafe(F.col("__k_job"))
                         & F.col("developer_id").eqNullSafe(F.col("__k_dev")), "left_anti")
    return kept.unionByName(rebuilt)
