"""Laws that hold between jobs on the stored test tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from logsieve.plans import feed, findings, raw_log
from logsieve.sources import tables
from tests.conftest import sf_dir


def _total(df, col):
    return df.agg(F.sum(col)).first()[0] or 0


def test_rates_sum_to_requests(spark):
    tables_dir = sf_dir("sf0.01")
    assert _total(raw_log.request_rates(spark, tables_dir), "requests") == raw_log.requests(spark, tables_dir).count()
    assert _total(feed.count_request_rates(spark, tables_dir), "requests") == feed.feed_requests(spark, tables_dir).count()


def test_ip_score_minus_bursts_equals_url_score(spark):
    tables_dir = sf_dir("sf0.01")
    ips = raw_log.ip_scores(spark, tables_dir)
    assert _total(ips, "score") - _total(ips, "burst") == _total(raw_log.url_scores(spark, tables_dir), "score")


def test_validation_partitions_inputs(spark):
    tables_dir = sf_dir("sf0.01")
    loaded = {r.line_id for r in feed.feed_requests(spark, tables_dir).select("line_id").collect()}
    invalid = {r.line_id for r in feed.validate_request_feed(spark, tables_dir).select("line_id").collect()}
    every = {r.line_id for r in tables.request_lines(spark, tables_dir).select("line_id").distinct().collect()}
    assert loaded.isdisjoint(invalid) and loaded | invalid == every
    parsed = {r.line_id for r in findings.parse_finding_lines(spark, tables_dir).select("line_id").collect()}
    bad = {r.line_id for r in findings.validate_finding_lines(spark, tables_dir).select("line_id").collect()}
    all_findings = {r.line_id for r in tables.finding_lines(spark, tables_dir).select("line_id").collect()}
    assert parsed.isdisjoint(bad) and parsed | bad == all_findings


def test_sweep_never_increases_with_threshold(spark):
    rows = raw_log.burst_threshold_sweep(spark, sf_dir("sf0.01")).collect()
    by_ip = {}
    for r in rows:
        by_ip.setdefault(r.ip, {})[r.threshold] = r.burst
    for counts in by_ip.values():
        values = [counts.get(t, 0) for t in (50, 100, 150, 200)]
        assert values == sorted(values, reverse=True)
