"""Generic operators against brute-force versions on generated rows,
including one hot key holding a third of all rows and NULL keys."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from stagewise.operators.relational import band_join, first_per_key, last_per_key
from stagewise.operators.running import bucketed_neighbour, bucketed_row_number, bucketed_running_sum


def _events(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    base = dt.datetime(2020, 1, 1)
    rows = []
    for i in range(n):
        key = "hot" if i % 3 == 0 else (None if i % 97 == 0 else f"k{rnd.randrange(40)}")
        t = base + dt.timedelta(minutes=rnd.randrange(60 * 24 * 900))
        rows.append((key, t, i, rnd.choice([-1, 1, 2])))
    return spark.createDataFrame(rows, "k string, t timestamp_ntz, id long, v long")


def test_bucketed_running_sum_equals_window(spark):
    df = _events(spark)
    got = bucketed_running_sum(df, ["k"], "t", ["id"], "v", "run")
    w = Window.partitionBy("k").orderBy("t", "id").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("run", F.sum("v").over(w))
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)


def test_bucketed_row_number_equals_row_number(spark):
    df = _events(spark)
    got = bucketed_row_number(df, ["k"], "t", ["id"], "rn", unit="day")
    want = df.withColumn("rn", F.row_number().over(Window.partitionBy("k").orderBy("t", "id")).cast("bigint"))
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)


def test_first_and_last_per_key_equal_ranked_rows(spark):
    df = _events(spark).withColumn("v2", F.when(F.col("id") % 5 == 0, None).otherwise(F.col("v")))
    got = first_per_key(df, ["k"], ["v2", "t", "id"], ["id", "v2"])
    w = Window.partitionBy("k").orderBy(F.col("v2").asc_nulls_first(), "t", "id")
    want = df.withColumn("rn", F.row_number().over(w)).where("rn = 1").select("k", "id", "v2")
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)
    got = last_per_key(df, ["k"], ["v2", "t", "id"], ["id", "v2"])
    w = Window.partitionBy("k").orderBy(F.col("v2").desc_nulls_last(), F.col("t").desc(), F.col("id").desc())
    want = df.withColumn("rn", F.row_number().over(w)).where("rn = 1").select("k", "id", "v2")
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)


def test_band_join_equals_brute_force(spark):
    left = _events(spark, 800, seed=1).select(F.col("k").alias("lk"), F.col("t").alias("lt"), F.col("id").alias("lid"))
    right = _events(spark, 800, seed=2).select(F.col("k").alias("rk"), F.col("t").alias("rt"), F.col("id").alias("rid"))
    cond = (F.col("lt") > F.col("rt")) & (F.timestamp_diff("DAY", F.col("rt"), F.col("lt")) <= 30)
    got = band_join(left, right, [("lk", "rk")], "lt", "rt", days_before=31, days_after=0, condition=cond)
    want = left.join(right, (F.col("lk") == F.col("rk")) & cond, "inner")
    cols = ["lid", "rid"]
    assert sorted(got.select(*cols).collect()) == sorted(want.select(*cols).collect())
    assert got.count() > 0


def test_bucketed_neighbour_equals_lag_and_lead(spark):
    df = _events(spark).withColumn("s", F.when(F.col("id") % 7 == 0, None).otherwise(F.col("v").cast("string")))
    df = df.unionByName(df.where(F.col("id") % 11 == 0))  # exact repeats
    w = Window.partitionBy("k").orderBy(F.col("t").asc_nulls_first(), F.col("s").asc_nulls_first())
    for direction, fn in (("previous", F.lag), ("next", F.lead)):
        got = bucketed_neighbour(df, ["k"], "t", ["s"], ["s", "v"], "nb", direction=direction)
        want = df.withColumn("nb", fn(F.struct("s", "v"), 1).over(w))
        g = sorted(((str(r.k), r.t, str(r.s), r.id, r.nb and r.nb.s) for r in got.collect()), key=str)
        e = sorted(((str(r.k), r.t, str(r.s), r.id, r.nb and r.nb.s) for r in want.collect()), key=str)
        assert g == e
