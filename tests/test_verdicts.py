"""Current verdicts and validity intervals on hand-built decisions (made up for the tests)."""

from __future__ import annotations

from datetime import datetime

from logsieve.operators import verdicts

ROWS = [
    (1, "10.0.0.1", "Malicious ", datetime(2024, 3, 1, 10), "analyst-1", None),
    (2, "10.0.0.1", "benign", datetime(2024, 3, 2, 10), "analyst-2", None),
    (7, "10.0.0.1", "MALICIOUS", datetime(2024, 3, 2, 10), None, "same time, larger id wins"),
    (3, "10.0.0.2", " benign", datetime(2024, 3, 5, 9), "analyst-3", None),
]
SCHEMA = "verdict_id bigint, ip string, verdict string, decided_at timestamp_ntz, analyst string, note string"


def test_current_verdict_takes_latest_row_whole(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {r.ip: (r.verdict, r.analyst, r.verdict_id, r.reviews)
           for r in verdicts.current_ip_verdicts(df).collect()}
    assert got == {"10.0.0.1": ("malicious", None, 7, 3), "10.0.0.2": ("benign", "analyst-3", 3, 1)}


def test_history_intervals(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {r.verdict_id: (r.verdict, r.valid_to, r.changed) for r in verdicts.verdict_history(df).collect()}
    assert got == {
        1: ("malicious", datetime(2024, 3, 2, 10), False),
        2: ("benign", datetime(2024, 3, 2, 10), True),
        7: ("malicious", None, True),
        3: ("benign", None, False),
    }
