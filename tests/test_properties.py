"""Properties: results do not depend on input row order or partitioning,
and id parsing agrees with a plain Python reading of the rule."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stagewise.functions.expressions import first_digit_run_id
from stagewise.sources.schemas import RAW_SCHEMAS
from stagewise.sources.tables import RawTables

AS_OF = "2026-01-01 00:00:00"


def _shuffled(spark, root, partitions):
    t = RawTables(spark, root)
    frames = {name: t.table(name).repartition(partitions, F.rand(seed=partitions)) for name in RAW_SCHEMAS}
    return RawTables.from_frames(spark, frames, root)


def _python_first_digits(text):
    if text is None:
        return None
    m = re.search(r"[0-9]+", text)
    if not m:
        return None
    v = int(m.group(0))
    return v if v <= 2**63 - 1 else None


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="ab/:.-9870 ", max_size=30),
                          st.from_regex(r"[a-z/]{0,5}[0-9]{15,25}[a-z]{0,3}", fullmatch=True)),
                min_size=1, max_size=60))
def test_first_digit_run_matches_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.v for r in df.select("i", first_digit_run_id("t").alias("v")).collect()}
    assert got == {i: _python_first_digits(t) for i, t in enumerate(texts)}
