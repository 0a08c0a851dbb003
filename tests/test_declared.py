"""Lines read by the headers of their own file, on made-up log lines."""

from __future__ import annotations

import os

from logsieve.plans import raw_log
from logsieve.plans.declared_log import requests_by_header
from logsieve.sources import tables
from tests.conftest import sf_dir

LINES = [
    (1, "2024-01-01 before any header"),
    (2, "#Software: made up"),
    (3, "#Fields: date time c-ip CS-URI-Stem c-ip"),
    (4, "2024-01-01 00:00:01 10.0.0.1 /Ä/X 10.9.9.9"),
    (5, "2024-01-01 00:00:02 10.0.0.2 /y"),
    (6, None), (7, " \t"), (8, " 2024-01-01 00:00:02 10.0.0.2 /y z"),
    (9, "#fields: c-ip"), (10, "#Fields:c-ip"),
    (11, "#Fields: sc-status cs-uri-query\tc-ip "),
    (12, "500\tA=B  ::1\r"),
    (13, "2024-01-01 00:00:01 10.0.0.1 /x 10.9.9.9"),
    (14, "#Fields:"),
    (15, "nothing"),
]


def test_columns_follow_the_last_header(spark, scratch):
    # The same lines in a second file, delivered in another order but numbered alike.
    rows = [(100 * d + no, d, no, value) for d in (1, 2) for no, value in (LINES if d == 1 else LINES[::-1])]
    lines = spark.createDataFrame(rows, "line_id long, delivery_id long, line_no long, value string").repartition(3)
    out = os.path.join(scratch, "out")
    got = {tuple(r) for r in requests_by_header(lines, out).collect()}
    assert got == {row for d in (100, 200) for row in (
        (d + 4, "10.0.0.1", "2024-01-01", "00:00:01", "/ä/x", None, None), (d + 12, "::1", None, None, None, "a=b", "500"))}
    apart = {(r.line_id, r.reason) for r in spark.read.parquet(f"{out}/lines").where("outcome = 'rejected' and delivery_id = 1").collect()}
    assert apart == {(101, "no_header"), (105, "other_columns"), (106, "blank"), (107, "blank"), (108, "leading_space"), (113, "other_columns"),
                     (115, "other_columns")} | {(100 + no, "directive") for no in (2, 3, 9, 10, 11, 14)}


def test_unchanged_files_give_the_usual_requests(spark):
    lines = tables.access_lines(spark, sf_dir("sf0.001"))
    usual = {tuple(r) for r in raw_log.requests(spark, sf_dir("sf0.001")).collect()}
    got = {tuple(r) for r in requests_by_header(lines).collect()}
    assert got and got <= usual
    whole = {r.line_id for r in lines.collect() if len((r.value or "").split()) == 19}
    assert {r for r in usual if r[0] in whole} == got
