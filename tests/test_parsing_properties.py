"""Spark parsers agree with a plain-Python statement of the same rules on random texts."""

from __future__ import annotations

import datetime
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from storelens.functions import parse_amount, parse_count, parse_report_date, timestamp_prefix_date

TEXTS = st.lists(
    st.one_of(
        st.text(alphabet="0123456789+-.eE ,$%a", min_size=0, max_size=8),
        st.from_regex(r"\A[+-]?[0-9]{1,12}(\.[0-9]{0,3})?\Z"),
        st.from_regex(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\Z"),
        st.dates(min_value=datetime.date(1900, 1, 1)).map(lambda d: d.isoformat()),
        st.datetimes(min_value=datetime.datetime(1900, 1, 1)).map(lambda d: d.strftime("%Y-%m-%d %H:%M:%S UTC")),
    ),
    min_size=50, max_size=200,
)


def expected_count(t: str):
    m = re.fullmatch(r"([+-]?[0-9]+)(\.[0-9]*)?", t.strip(" "))
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2 ** 31) <= v < 2 ** 31 else None


def expected_amount(t: str):
    s = t.strip(" \t\n\r\f\v")
    if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", s):
        return float(s)
    return None


def expected_date(t: str):
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t):
        return None
    try:
        d = datetime.date.fromisoformat(t)
    except ValueError:
        return None
    return d if d.year >= 1 else None


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(TEXTS)
def test_parsers_match_the_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", parse_count("t").alias("c"), parse_amount("t").alias("a"),
                     parse_report_date("t").alias("d"), timestamp_prefix_date("t").alias("p")).collect()
    for r in rows:
        assert r.c == expected_count(r.t), r.t
        assert r.a == expected_amount(r.t), r.t
        assert r.d == expected_date(r.t), r.t
        assert r.p == expected_date(r.t[:10]), r.t
