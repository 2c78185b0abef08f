"""Scalar functions on hand-made values, including odd ones."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from twinrecon.functions import (
    match_verdict,
    matched_label,
    mismatched_label,
    normalize_prefix,
    parse_day,
    percent_difference,
    truncate_to_day,
)

VERDICT_CASES = [
    ("10", "10", "Matched", 0.0),
    ("12", "8", "Not Matched", 50.0),
    ("1.0", "1", "Not Matched", 0.0),
    (None, "8", "Not Matched", 8.0),
    ("12", None, "Not Matched", 12.0),
    (None, None, "Not Matched", None),
    ("5", "0", "Not Matched", None),
    ("0", "0", "Matched", None),
    ("-6", "-4", "Not Matched", -50.0),
    ("abc", "8", "Not Matched", None),
    ("NULL", "8", "Not Matched", None),
    (None, "NULL", "Not Matched", None),
    ("1.5d", "1", "Not Matched", None),
    ("NaN", "1", "Not Matched", None),
    (" 2 ", "1", "Not Matched", 100.0),
    ("ww", "WW", "Not Matched", None),
]


def test_verdict_and_difference(spark):
    df = spark.createDataFrame(VERDICT_CASES, "l string, r string, v string, d double")
    got = df.select(match_verdict("l", "r").alias("v"), percent_difference("l", "r").alias("d"), "v", "d").collect()
    for row, case in zip(got, VERDICT_CASES):
        assert row[0] == case[2], case
        if case[3] is None:
            assert row[1] is None, case
        else:
            assert row[1] == pytest.approx(case[3]), case


def test_difference_divides_before_multiplying(spark):
    df = spark.createDataFrame([("72.5", "68.0")], "l string, r string")
    (value,) = df.select(percent_difference("l", "r")).first()
    assert value == abs(72.5 - 68.0) / 68.0 * 100


def test_verdict_is_symmetric(spark):
    df = spark.createDataFrame(VERDICT_CASES, "l string, r string, v string, d double")
    rows = df.select((match_verdict("l", "r") == match_verdict("r", "l")).alias("same")).collect()
    assert all(r.same for r in rows)


DAY_CASES = [
    ("2019-07-03", dt.date(2019, 7, 3)),
    ("2019-07-03 00:00:00", dt.date(2019, 7, 3)),
    ("2019-07-03T11:22:33", dt.date(2019, 7, 3)),
    ("2019/07/03", None),
    ("03-07-2019", None),
    ("20190703", None),
    ("0000-00-00", None),
    ("N/A", None),
    ("2019-02-30", None),
    ("2019-7-3", None),
    (" 2019-07-03", None),
    ("", None),
    (None, None),
]


def test_parse_day(spark):
    df = spark.createDataFrame([(c[0],) for c in DAY_CASES], "s string")
    got = [r[0] for r in df.select(parse_day("s")).collect()]
    assert got == [c[1] for c in DAY_CASES]


def test_parse_day_never_fails_under_ansi(spark):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "true")
    try:
        df = spark.createDataFrame([(c[0],) for c in DAY_CASES], "s string")
        assert len(df.select(parse_day("s")).collect()) == len(DAY_CASES)
        df2 = spark.createDataFrame(VERDICT_CASES, "l string, r string, v string, d double")
        assert len(df2.select(percent_difference("l", "r")).collect()) == len(VERDICT_CASES)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_truncate_and_prefix(spark):
    rows = [
        ("2020-03-04 00:00:00", " TX40-7B  "),
        ("2020-03-04T11:22:33", "TX40"),
        ("2020", "tx40-2a"),
        (None, None),
        ("", "-X"),
    ]
    df = spark.createDataFrame(rows, "d string, f string")
    got = df.select(truncate_to_day("d"), normalize_prefix("f")).collect()
    assert [tuple(r) for r in got] == [
        ("2020-03-04", "TX40"),
        ("2020-03-04", "TX40"),
        ("2020", "tx40"),
        (None, None),
        ("", ""),
    ]


def test_labels():
    assert mismatched_label("tk_egthdm_bfr") == "Number of mismatched events in column (TK_EGTHDM_BFR):"
    assert matched_label("tk_2x") == "Number of matched events in column (TK_2X):"


def test_no_python_udf(spark):
    df = spark.createDataFrame(VERDICT_CASES, "l string, r string, v string, d double")
    plan = df.select(percent_difference("l", "r"), parse_day("l"), normalize_prefix("l"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
    assert F is not None


NUMBER_TEXT = st.one_of(
    st.none(),
    st.integers(min_value=-10**6, max_value=10**6).map(str),
    st.floats(min_value=-1e6, max_value=1e6, allow_nan=False).map(lambda x: repr(round(x, 4))),
    st.sampled_from(["0", "0.0", "NULL", "abc", "", "72.0", "-4"]),
)


def python_difference(lv, rv):
    def num(t):
        try:
            return float(t) if t not in ("", "NULL", "abc") else None
        except ValueError:
            return None

    if lv is None and rv is None:
        return None
    if lv is None:
        return num(rv)
    if rv is None:
        return num(lv)
    ln, rn = num(lv), num(rv)
    if ln is None or rn is None or rn == 0:
        return None
    return abs(ln - rn) / rn * 100


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(NUMBER_TEXT, NUMBER_TEXT), min_size=1, max_size=40))
def test_difference_matches_plain_python(spark, pairs):
    df = spark.createDataFrame(pairs, "l string, r string")
    got = [r[0] for r in df.select(percent_difference("l", "r")).collect()]
    for (lv, rv), value in zip(pairs, got):
        expected = python_difference(lv, rv)
        if expected is None:
            assert value is None, (lv, rv, value)
        else:
            assert value == pytest.approx(expected, rel=1e-12, abs=1e-12), (lv, rv)
