"""Property tests of the text casts against plain Python versions of the same rules."""

import datetime as dt
import math

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from quakeset.functions import times
from quakeset.functions.values import to_bool, to_double, to_whole

MISSING = {"", "NA", "N/A", "NaN", "null"}


def py_double(t):
    if t is None or t.strip(" ") in MISSING:
        return None
    try:
        v = float(t.strip(" "))
    except ValueError:
        return None
    return None if math.isnan(v) else v


def py_whole(t):
    v = py_double(t)
    return int(v) if v is not None and v == math.floor(v) and abs(v) < 9e18 else None


def py_bool(t):
    if t is None:
        return None
    s = t.strip(" ").lower()
    if s in ("true", "false"):
        return s == "true"
    v = py_double(t)
    return {1.0: True, 0.0: False}.get(v)


texts = st.one_of(
    st.none(),
    st.sampled_from(["", " ", "NA", "N/A", "NaN", "null", "True", "FALSE", "1", "0", "1.0", "0.0",
                     "2.5", "4.0", "-999", " 12 ", "1e3", "abc", "-0"]),
    st.integers(-10**6, 10**6).map(str),
    st.floats(allow_nan=False, allow_infinity=False, width=32).map(repr),
)


@settings(max_examples=30, deadline=None)
@given(st.lists(texts, min_size=1, max_size=25))
def test_text_casts_follow_the_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    rows = df.select("t", to_double("t").alias("d"), to_whole("t").alias("w"), to_bool("t").alias("b")).collect()
    for r in rows:
        assert r.d == py_double(r.t), r.t
        assert r.w == py_whole(r.t), r.t
        assert r.b == py_bool(r.t), r.t


@settings(max_examples=20, deadline=None)
@given(st.lists(st.datetimes(min_value=dt.datetime(1900, 1, 1), max_value=dt.datetime(2100, 1, 1)),
                min_size=1, max_size=20), st.sampled_from(["T", " "]))
def test_iso_times_round_trip(spark, stamps, sep):
    text = [s.isoformat(sep=sep) for s in stamps]
    df = spark.createDataFrame([(t,) for t in text], "t string")
    got = [r.ts for r in df.select(times.parse_iso("t").alias("ts")).collect()]
    assert got == stamps
    bad = spark.createDataFrame([("2020-02-30T00:00:00",), ("2020-01-01",), ("x",)], "t string")
    assert [r.ts for r in bad.select(times.parse_iso(F.col("t")).alias("ts")).collect()] == [None, None, None]
