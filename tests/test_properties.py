"""Property tests: number parsing against Python, and closed histograms counting every
value exactly once. Each example is one small DataFrame."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stationkit.functions.parsing import parse_decimal
from stationkit.operators.distributions import compare_histogram, even_bins

SLOW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
NUMBER = re.compile(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)")


def _python_decimal(text):
    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v")
    return float(t) if NUMBER.fullmatch(t) else None


@SLOW
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0123456789.+- \tex", max_size=7)), min_size=1, max_size=60))
def test_decimal_parsing_matches_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.v for r in df.select("i", parse_decimal("t").alias("v")).collect()}
    assert got == {i: _python_decimal(t) for i, t in enumerate(texts)}


@SLOW
@given(st.lists(st.one_of(st.none(), st.integers(-120, 520).map(lambda x: x / 10)), min_size=1, max_size=80))
def test_closed_bins_count_every_value_once(spark, values):
    bins = [(None, -4.0)] + even_bins(-4.0, 2.0, 22) + [(40.0, None)]
    df = spark.createDataFrame([(v, v) for v in values], "past double, present double")
    rows = compare_histogram(df, bins, closed="left").collect()
    present = [v for v in values if v is not None]
    assert sum(r.n_past for r in rows) == len(present)
    for r in rows:
        want = sum(1 for v in present if (r.lo is None or v >= r.lo) and (r.hi is None or v < r.hi))
        assert r.n_past == want == r.n_present
    open_rows = compare_histogram(df.withColumn("present", -F.col("past")), bins, closed="neither").collect()
    assert sum(r.n_past for r in open_rows) <= len(present)
