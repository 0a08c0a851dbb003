"""Spread suspicion against the exact solution of its equations."""

from __future__ import annotations

import numpy as np
import pytest

from logsieve.operators.suspicion import spread_suspicion
from logsieve.plans import raw_log


def solved(visits, scores):
    """{(kind, name): suspicion} by solving the linear equations."""
    ips, urls = sorted({ip for ip, _ in visits}), sorted({url for _, url in visits})
    link = np.zeros((len(ips), len(urls)))
    for ip, url in visits:
        link[ips.index(ip), urls.index(url)] = 1
    to_urls, to_ips = (link / link.sum(axis=1, keepdims=True)).T, link / link.sum(axis=0)
    own = np.array([scores.get(ip, 0) for ip in ips]) / sum(scores.values())
    of_ips = np.linalg.solve(np.eye(len(ips)) - 0.5 * to_ips @ to_urls, 0.5 * own)
    return dict(zip([("ip", ip) for ip in ips] + [("url", url) for url in urls], [*of_ips, *(to_urls @ of_ips)]))


def check(rows, want):
    got = {(r.kind, r.name): r.suspicion for r in rows}
    assert len(got) == len(rows) and got == {k: pytest.approx(v, rel=1e-3, abs=1e-12) for k, v in want.items()}


def test_small_graph(spark):
    visits = [("a", "/1"), ("a", "/2"), ("b", "/2"), ("b", "/3"), ("c", "/3"), ("d", "/4"), ("a", "/1")]
    table = spark.createDataFrame(visits, "ip string, url string")
    scores = spark.createDataFrame([("a", 3), ("c", 1)], "ip string, score long")
    check(spread_suspicion(table, scores).collect(), solved(set(visits), {"a": 3, "c": 1}))
    assert spread_suspicion(table, scores.limit(0)).count() == 0
