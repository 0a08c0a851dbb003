"""Line shapes, reject reasons and the accepted/rejected partition."""

from __future__ import annotations

from logsieve.operators import normalize
from tests.fixtures import TEMPLATE, lines_df

GOOD = TEMPLATE.format(date="2024-01-01", time="10:00:00", url="/A.asp", param="X=1", ip="10.0.0.1",
                       status="200")
TWELVE = "2024-01-01 10:00:00 W3SVC1 192.0.2.10 GET /a b 80 - 10.0.0.1 UA 200"
FIELDS = "#Fields: date time s-sitename s-ip cs-method cs-uri-stem cs-uri-query s-port cs-username c-ip cs(User-Agent) sc-status sc-substatus sc-win32-status"

LINE_CASES = [
    (TWELVE, None),
    ("2024-01-01 \t 10:00:00  W3SVC1\t192.0.2.10 GET /a b 80 - 10.0.0.1 UA 200 0 0\r\n", None),
    (" ".join(TWELVE.split()[:11]) + " ", "short"),
    (" ".join(TWELVE.split()[:9]), "short"),
    ("", "blank"),
    ("  \t\r", "blank"),
    (None, "blank"),
    ("#Version: 1.0", "directive"),
    (FIELDS, "directive"),
    (" " + GOOD, "leading_space"),
    ("\t" + GOOD, "leading_space"),
    (GOOD + "\x0b", None),
]


def test_line_shapes(spark):
    lines = lines_df(spark, [(i, v) for i, (v, _) in enumerate(LINE_CASES)])
    got = {r.line_id: r.reason for r in normalize.classify_lines(lines).collect()}
    assert [got[i] for i in range(len(LINE_CASES))] == [reason for _, reason in LINE_CASES]


def test_fields_and_lowercase(spark):
    lines = lines_df(spark, [(1, GOOD)])
    r = normalize.normalize_requests(lines).first()
    assert (r.ip, r.log_date, r.log_time, r.url, r.param, r.status) == (
        "10.0.0.1", "2024-01-01", "10:00:00", "/a.asp", "x=1", "200")


def test_accepted_and_rejected_partition_the_input(spark):
    rows = [(i, v) for i, (v, _) in enumerate(LINE_CASES)] + [(100 + i, GOOD) for i in range(3)]
    lines = lines_df(spark, rows)
    accepted = {r.line_id for r in normalize.normalize_requests(lines).select("line_id").collect()}
    rejected = {r.line_id for r in normalize.rejected_lines(lines).select("line_id").collect()}
    assert accepted.isdisjoint(rejected)
    assert accepted | rejected == {i for i, _ in rows}


def test_client_timeline_order(spark):
    rows = []
    for i, (ip, t) in enumerate([("10.0.0.2", "10:00:01"), ("10.0.0.10", "10:00:02"),
                                 ("10.0.0.2", "10:00:00"), ("10.0.0.10", "10:00:02")]):
        rows.append((10 - i, TEMPLATE.format(date="2024-01-01", time=t, url="/", param="-", ip=ip,
                                             status="200")))
    out = normalize.client_timeline(normalize.normalize_requests(lines_df(spark, rows))).collect()
    assert [(r.ip, r.log_time, r.line_id) for r in out] == [
        ("10.0.0.10", "10:00:02", 7), ("10.0.0.10", "10:00:02", 9),
        ("10.0.0.2", "10:00:00", 8), ("10.0.0.2", "10:00:01", 10)]
