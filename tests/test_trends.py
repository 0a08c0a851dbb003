"""Distinct clients by period and hourly volume against plain Python."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from logsieve.operators.volume import unusual_hourly_volume
from logsieve.plans import raw_log, trends
from tests.conftest import sf_dir
from tests.plain_log import first_copies, requests_in


def test_distinct_clients(spark, scratch):
    days = {}
    for r in requests_in(sf_dir("sf0.01")):
        if r.at:
            days.setdefault(r.at.date(), set()).add(r.ip)
    exact = lambda last, n: len(set().union(*(days.get(last - timedelta(i), set()) for i in range(n))))
    got = trends.distinct_clients_by_period(spark, sf_dir("sf0.01"), scratch).collect()
    assert {(r.last_date, r.days) for r in got} == {(str(d), n) for d in days for n in (1, 7, 28)}
    for r in got:
        assert r.clients == pytest.approx(exact(date.fromisoformat(r.last_date), r.days), rel=0.05)

    # Adding the same lines again changes nothing; other periods are answered from what is stored.
    trends.add_client_sketches(raw_log.requests(spark, sf_dir("sf0.01")), scratch)
    asked = [(date(2024, 3, 20), 10), (date(2024, 3, 20), 10), (date(1999, 1, 1), 3)]
    again = {(r.last_date, r.days): r.clients for r in trends.distinct_clients(spark, scratch, asked).collect()}
    assert again == {("2024-03-20", 10): pytest.approx(exact(date(2024, 3, 20), 10), rel=0.05), ("1999-01-01", 3): 0.0}
    assert {tuple(r) for r in trends.distinct_clients(spark, scratch).collect()} == set(map(tuple, got))


def plain_volume(times):
    """Rows of (sitename, hour, requests, weeks, expected, ratio) for (sitename, time) pairs."""
    counts = Counter((site, at.replace(minute=0, second=0)) for site, at in times)
    out = set()
    for site in {s for s, _ in counts}:
        hours = [h for s, h in counts if s == site]
        hour = min(hours)
        while hour <= max(hours):
            past = [counts[site, hour - timedelta(weeks=w)] for w in range(1, 5) if hour - timedelta(weeks=w) >= min(hours)]
            expected = sum(past) / len(past) if past else None
            if counts[site, hour] or expected:
                out.add((site, f"{hour:%Y-%m-%d %H}", counts[site, hour], len(past), expected, counts[site, hour] / expected if expected else None))
            hour += timedelta(hours=1)
    return out


def test_hourly_volume_of_the_log(spark):
    sites = first_copies(sf_dir("sf0.01"))
    times = [(sites[r.delivery_id], r.at) for r in requests_in(sf_dir("sf0.01")) if r.delivery_id in sites and r.at]
    assert {tuple(r) for r in trends.unusual_hourly_volume(spark, sf_dir("sf0.01")).collect()} == plain_volume(times)


def test_hourly_volume_with_outages(spark):
    start = datetime(2024, 2, 26, 22)
    times = [(site, start + timedelta(hours=h)) for site, every in (("A", 5), ("a", 24), (None, 300)) for h in range(0, 1100, every) for _ in range(h % 3 + 1)]
    rows = [(site, f"{at:%Y-%m-%d}", f"{at:%H:%M:%S}") for site, at in times] + [("A", "2024-02-30", "00:00:00"), ("A", "x", None)]
    requests = spark.createDataFrame(rows, "sitename string, log_date string, log_time string")
    got = {tuple(r) for r in unusual_hourly_volume(requests).collect()}
    assert got == plain_volume(times)
    assert any(r[2] == 0 for r in got)
