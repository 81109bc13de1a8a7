"""Joint refresh: a stopped and resumed refresh equals an uninterrupted
one, a second refresh changes nothing, and publishing replaces a table."""

import tempfile

import pytest
from pyspark.sql import functions as F

from stagewise.plans.refresh import refresh_curated
from stagewise.sources.curated import publish, read_published
from stagewise.sources.tables import RawTables

from tests.compare import spark_rows

AS_OF = "2026-01-01 00:00:00"


def _tables(spark, run):
    return {name: spark.read.parquet(path) for name, path in run["paths"].items()}


def test_resumed_refresh_equals_uninterrupted(spark, odd):
    t = RawTables(spark, odd)
    whole = _tables(spark, refresh_curated(t, tempfile.mkdtemp(prefix="whole-"), AS_OF))
    base = tempfile.mkdtemp(prefix="stopped-")
    first = refresh_curated(t, base, AS_OF, stop_after="opportunity_core")
    assert first["built"] == ["opportunity_core"]
    resumed = refresh_curated(t, base, resume=True)
    assert resumed["built"] == ["job_dev_pairs", "opportunity_value"] and resumed["as_of"] == AS_OF
    again = refresh_curated(t, base, resume=True)
    assert again["built"] == []
    got = _tables(spark, resumed)
    for name in ("job_dev_pairs", "opportunity_value"):
        assert spark_rows(got[name]) == spark_rows(whole[name])


def test_rebuild_cascades_after_an_earlier_stage(spark, odd):
    t = RawTables(spark, odd)
    base = tempfile.mkdtemp(prefix="cascade-")
    refresh_curated(t, base, AS_OF)
    run = refresh_curated(t, base, AS_OF, resume=False)
    assert run["built"] == ["opportunity_core", "job_dev_pairs", "opportunity_value"]


def test_second_refresh_takes_new_clock_and_new_data(spark, odd):
    base = tempfile.mkdtemp(prefix="again-")
    t = RawTables(spark, odd)
    first = refresh_curated(t, base, AS_OF, stop_after="opportunity_core")
    rows = spark.read.parquet(first["paths"]["opportunity_core"]).count()
    later = refresh_curated(t, base, "2026-02-01 00:00:00", resume=True, stop_after="opportunity_core")
    assert later["built"] == ["opportunity_core"] and later["as_of"] == "2026-02-01 00:00:00"
    fewer = t.with_tables(opportunity=t.opportunity.where("false"))
    changed = refresh_curated(fewer, base, resume=True, stop_after="opportunity_core")
    assert changed["built"] == ["opportunity_core"]
    assert spark.read.parquet(changed["paths"]["opportunity_core"]).count() == 0
    assert spark.read.parquet(first["paths"]["opportunity_core"]).count() == rows > 0


def test_readers_keep_the_old_version_until_the_new_one_is_complete(spark):
    path = tempfile.mkdtemp(prefix="published-") + "/t"
    publish(spark.range(5), path)
    begun = read_published(spark, path)
    with pytest.raises(Exception, match="stopped"):
        publish(spark.range(9).select(F.raise_error(F.lit("stopped")).cast("long").alias("id")), path)
    assert read_published(spark, path).count() == 5
    publish(spark.range(3), path)
    assert (begun.count(), read_published(spark, path).count()) == (5, 3)


def test_publish_replaces(spark):
    path = tempfile.mkdtemp(prefix="published-") + "/t"
    publish(spark.range(5), path)
    out = publish(spark.range(3).withColumn("x", F.lit(1)), path)
    assert out.count() == 3 and out.columns == ["id", "x"]
