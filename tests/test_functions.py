"""Signature, weight and network expressions on hand-written values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logsieve.functions.text import display_weight, injection_flag, ipv4_network

# (query string, flagged?) as the detector sees it, without lower-casing.
SIGNATURE_CASES = [
    ("id=1'or'1'='1", True),
    ("id=1;drop", True),
    ("id=1%20and%201=1", True),
    ('id=1";%20exec', True),
    ("c=xp_cmdshell", True),
    ("q=red%20orange", True),
    ("a=1;user=bob", True),
    ("id=1;%61%6E%64%20", True),
    ("id=1;%61%6e%64%20", False),
    ("id=1;DROP", False),
    ("id=1%20union%20select", False),
    ("id=1+or+1=1", False),
    ("id=1%27%20or%201=1", False),
    ("id=-1%20or%201", False),
    ("id='or'1", False),
    ("id=é;drop", False),
    ("-", False),
    (None, False),
]


def test_signature_cases(spark):
    df = spark.createDataFrame([(p, f) for p, f in SIGNATURE_CASES], "param string, expected boolean")
    got = df.select("param", "expected", injection_flag(F.col("param")).alias("flag")).collect()
    wrong = [(r.param, r.expected, r.flag) for r in got if r.flag != r.expected]
    assert wrong == []


def test_long_separator_run_does_not_overflow(spark):
    # A hostile query string: one pair, 20,000 semicolons, no keyword.
    hostile = "a=1" + ";" * 20000 + "x"
    also = "a=1" + ";" * 20000 + "select"
    df = spark.createDataFrame([(hostile,), (also,)], "param string")
    flags = [r.flag for r in df.select(injection_flag(F.col("param")).alias("flag")).collect()]
    assert flags == [False, True]


@pytest.mark.parametrize("score,weight", [
    (1, 10), (9, 90), (10, 10), (1000, 1000), (1001, 100), (9999, 999),
    (10000, 1000), (10009, 1000), (10010, 100), (123456, 123),
])
def test_display_weight(spark, score, weight):
    got = spark.range(1).select(display_weight(F.lit(score).cast("bigint")).alias("w")).first().w
    assert got == weight


def test_display_weight_matches_repeated_division(spark):
    def slow(s):
        if s < 10:
            return s * 10
        while s > 1000:
            s //= 10
        return s
    values = list(range(1, 3000)) + [10 ** k + d for k in range(3, 12) for d in (-1, 0, 1, 9, 10)]
    df = spark.createDataFrame([(v,) for v in values], "score bigint")
    got = {r.score: r.w for r in df.select("score", display_weight(F.col("score")).alias("w")).collect()}
    assert all(got[v] == slow(v) for v in values)


def test_ipv4_network(spark):
    cases = [("10.0.3.7", "10.0.3.0/24"), ("203.0.113.77", "203.0.113.0/24"),
             ("2001:db8::1", "2001:db8::1"), ("10.0.3", "10.0.3"), ("a.b.c.d", "a.b.c.d")]
    df = spark.createDataFrame(cases, "ip string, expected string")
    assert all(r.n == r.expected for r in df.select("expected", ipv4_network(F.col("ip")).alias("n")).collect())
