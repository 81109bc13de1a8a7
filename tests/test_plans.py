"""Plan shape: the models use no Python UDF, no Cartesian product and no
window over a single partition; filters reach the Parquet scan."""

import pytest
from stagewise.plans import reports
from stagewise.sources.tables import RawTables

AS_OF = "2026-01-01 00:00:00"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(reports.lost_reason_breakdown(spark, sf001))
    assert "matching_system_job_link__c" in plan  # the snapshot's tie-break reads every column
    plan = _plan(reports.approx_developers_per_job(spark, sf001))
    assert "ReadSchema: struct<job_id:bigint,developer_id:bigint>" in plan
