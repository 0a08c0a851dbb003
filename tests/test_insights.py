"""Estimates, samples, campaigns and learned scores against exact or held-out answers."""

from __future__ import annotations

import math

from logsieve.operators import approx, graph, learn
from logsieve.plans import raw_log


def test_campaigns_follow_shared_payloads(spark):
    # A made-up graph: two chains joined through shared payloads, and a loner.
    edges = [("a", "p1"), ("b", "p1"), ("b", "p2"), ("c", "p2"), ("d", "p3"), ("e", "p4"), ("d", "p4"),
             ("f", "p9")]
    df = spark.createDataFrame(edges, "ip string, param string")
    got = {r.ip: (r.campaign, r.members, r.payloads) for r in graph.attacker_campaigns(df).collect()}
    assert got == {"a": ("a", 3, 1), "b": ("a", 3, 2), "c": ("a", 3, 1), "d": ("d", 2, 2), "e": ("d", 2, 1), "f": ("f", 1, 1)}


def test_components_settle_on_a_long_chain(spark):
    chain = spark.range(500).selectExpr("id a", "id + 1 b")
    got = graph.connected_components(chain, "a", "b").collect()
    assert len(got) == 501 and {r.component for r in got} == {0}


def test_distinct_clients_are_exact_for_small_urls(spark):
    # 2,000 made-up URLs with 10 clients each.
    rows = spark.range(20_000).selectExpr("concat('/u', id % 2000) url", "concat('10.0.', id % 251, '.', id) ip")
    got = approx.approx_distinct_clients_per_url(rows)
    assert got.where("abs(clients_estimate - 10) > 0.5").count() == 0


PROFILE = "ip string, requests bigint, urls bigint, seconds bigint, errors bigint, injection bigint, burst bigint, recovery bigint"


def test_weights_follow_the_signal_that_separates(spark):
    # Made-up clients: only injections tell malicious from benign ones.
    rows = [(f"c{i}", 10, 5, 10, 0, 9 * (i % 2), i % 3, i % 5) for i in range(60)]
    verdicts = spark.createDataFrame([(f"c{i}", "malicious" if i % 2 else "benign") for i in range(60)], "ip string, verdict string")
    weights = {r.signal: r.weight for r in learn.signal_weights(spark.createDataFrame(rows, PROFILE), verdicts).collect()}
    assert weights["injection"] > 1 and max(abs(weights["burst"]), abs(weights["recovery"])) < 0.3


def test_an_unusual_client_scores_highest(spark):
    # Made-up clients: one sends a thousand times as much as the rest.
    rows = [(f"c{i}", 10 + i % 7, 5 + i % 3, 9 + i % 4, i % 2, 0, 0, 0) for i in range(60)] + [("flood", 12_000, 5, 60, 0, 0, 0, 0)]
    scores = {r.ip: r.anomaly_score for r in learn.anomaly_scores(spark.createDataFrame(rows, PROFILE)).collect()}
    assert scores["flood"] > 3 * max(s for ip, s in scores.items() if ip != "flood")


def test_sample_keeps_a_stand_in_for_rare_statuses(spark):

    rows = [(i, "10.0.0.1", "2024-01-01", "10:00:00", "/", "-", "200") for i in range(1, 3001)]
    rows.append((5000, "10.0.0.2", "2024-01-01", "10:00:01", "/x", "-", "418"))
    df = spark.createDataFrame(rows, "line_id bigint, ip string, log_date string, log_time string, "
                                     "url string, param string, status string")
    sample = approx.sample_by_status(df, 0.01, seed=5).collect()
    assert [r.line_id for r in sample if r.status == "418"] == [5000]
    assert 1 <= sum(r.status == "200" for r in sample) <= 30 + 4 * 30 ** 0.5 + 1
    assert len({r.line_id for r in sample}) == len(sample)
