"""Property checks: number parsing against a plain statement of the rule; histogram totals."""

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starcast.functions.numbers import parse_installs, parse_number, parse_whole
from starcast.operators.distributions import chart_histogram

NUMBER = re.compile(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)")
WHOLE = re.compile(r"[+-]?([0-9]+([.]0*)?|[.]0+)")


def _number(t):
    if t is None:
        return None
    if NUMBER.fullmatch(t):
        return float(t)
    return math.nan if t == "NaN" else None


def _whole(t):
    if t is None or not WHOLE.fullmatch(t):
        return None
    v = int(float(t)) if "." in t else int(t)
    return v if -(2**63) <= v < 2**63 else None


texts = st.one_of(
    st.none(),
    st.from_regex(r"\A[+-]?[0-9]{0,6}(\.[0-9]{0,3})?\Z"),
    st.text(alphabet="0123456789.,+-/ eEM NaN", max_size=8),
)


@settings(max_examples=60, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_parsing_follows_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    rows = df.select(parse_number("t").alias("d"), parse_whole("t").alias("w"), parse_installs("t").alias("i")).collect()
    for v, r in zip(values, rows):
        want = _number(v)
        assert (r.d is None and want is None) or (want is not None and math.isnan(want) and math.isnan(r.d)) or r.d == want
        assert r.w == _whole(v)
        assert r.i == _whole(None if v is None else re.sub(r"[+/,]", "", v))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.floats(min_value=-50, max_value=50, allow_nan=False), min_size=1, max_size=60), st.integers(2, 30))
def test_histogram_counts_sum_to_input(spark, xs, bins):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    hist = chart_histogram(df, "x", bins).collect()
    assert sum(r["count"] for r in hist) == len(xs)
    assert len(hist) <= bins + 1
