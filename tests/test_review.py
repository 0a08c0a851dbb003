"""Encoded injections against Python's own decoder; session gaps on a small made-up log."""

from __future__ import annotations

import re
from urllib.parse import unquote_to_bytes

from logsieve.functions.text import INJECTION_PATTERN
from logsieve.operators import detect
from logsieve.plans import raw_log

REQUEST = "line_id bigint, ip string, log_date string, log_time string, url string, param string, status string"


def carries(param: str) -> bool:
    return bool(re.search(INJECTION_PATTERN, param, re.ASCII)) or "xp_cmdshell" in param


def decoded(param: str) -> str:
    return unquote_to_bytes(param.replace("+", " ")).decode("utf-8", "replace").lower()


def test_hidden_injections_on_odd_encodings(spark):
    # Query strings made up for the test.
    params = ["id=1+or+1=1", "id=1%27%6f%72", "id=1%2527or", "id=1%20or", "id=1%zz+and", "%", "100%", "a=b%c3+select",
              "x=%78p_%43MDSHELL", "a=b%e2%80%83or", "-", "", "a=1%09union", "a=1%0Bdrop", None]
    rows = [(i, "10.0.0.1", "2024-01-01", "10:00:00", "/", p, "200") for i, p in enumerate(params)]
    got = {r.param for r in detect.hidden_injections(spark.createDataFrame(rows, REQUEST)).collect()}
    assert got == {p for p in params if p is not None and not carries(p) and carries(decoded(p))} and len(got) == 4
