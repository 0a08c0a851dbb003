"""The whole detect-and-score chain on a small hand-built log with known answers."""

from __future__ import annotations

from logsieve.operators import detect, normalize, rank, score
from tests.fixtures import lines_df, small_log_lines


def _stats(spark):
    lines = lines_df(spark, small_log_lines())
    return normalize.normalize_requests(lines), detect.request_stats(normalize.normalize_requests(lines))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_requests_and_injections(spark):
    requests, stats = _stats(spark)
    assert requests.count() == 213
    assert rows(detect.injection_counts(stats), "ip", "log_time", "url", "hits") == [
        ("10.0.0.1", "10:00:00", "/item.asp", 2),
        ("10.0.0.1", "10:00:01", "/item.asp", 1),
        ("10.0.0.2", "10:00:01", "/login.asp", 1),
    ]


def test_rates_and_bursts(spark):
    _, stats = _stats(spark)
    rates = detect.request_rates(stats)
    assert rates.count() == 9
    assert rows(detect.burst_seconds(rates), "ip", "log_time", "requests") == [("10.0.0.3", "10:00:05", 101)]


def test_error_then_success(spark):
    _, stats = _stats(spark)
    assert rows(detect.error_then_success(stats), "ip", "url", "errors") == [
        ("10.0.0.1", "/item.asp", 3), ("10.0.0.5", "/cart.asp", 2)]


def test_scores_and_rankings(spark):
    _, stats = _stats(spark)
    ips = score.ip_scores(stats)
    top = rank.top_n(ips, "ip", 10).orderBy("rank")
    assert [tuple(r) for r in top.select("ip", "injection", "burst", "recovery", "score").collect()] == [
        ("10.0.0.1", 3, 0, 3, 6), ("10.0.0.5", 0, 0, 2, 2), ("10.0.0.2", 1, 0, 0, 1), ("10.0.0.3", 0, 1, 0, 1)]
    distinct = rank.top_n(rank.one_per_score(ips, "ip"), "ip", 10).orderBy("rank")
    assert [r.ip for r in distinct.collect()] == ["10.0.0.1", "10.0.0.5", "10.0.0.2"]
    urls = rank.top_n(score.url_scores(stats), "url", 10).orderBy("rank")
    assert [tuple(r) for r in urls.select("url", "injection", "recovery", "score").collect()] == [
        ("/item.asp", 3, 3, 6), ("/cart.asp", 0, 2, 2), ("/login.asp", 1, 0, 1)]
    weights = rank.url_weights(urls).orderBy("rank").collect()
    assert [r.weight for r in weights] == [60, 20, 10]
    assert weights[0].label == "/item.asp(6)"


def test_score_law(spark):
    """Total IP score minus total bursts equals total URL score."""
    _, stats = _stats(spark)
    ips = score.ip_scores(stats).agg({"score": "sum", "burst": "sum"}).first()
    urls = score.url_scores(stats).agg({"score": "sum"}).first()
    assert ips["sum(score)"] - ips["sum(burst)"] == urls["sum(score)"]


def test_repartitioning_changes_nothing(spark):
    lines = lines_df(spark, small_log_lines())
    a = score.ip_scores(detect.request_stats(normalize.normalize_requests(lines)))
    b = score.ip_scores(detect.request_stats(normalize.normalize_requests(lines.repartition(7))))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_empty_input(spark):
    lines = lines_df(spark, [])
    stats = detect.request_stats(normalize.normalize_requests(lines))
    assert score.ip_scores(stats).count() == 0
    assert score.url_scores(stats).count() == 0
    assert detect.request_rates(stats).count() == 0
