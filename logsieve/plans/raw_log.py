"""Jobs over the raw access log (`access_lines`).

Every job parses the raw lines with the same rules (`normalize_requests`) and
reads only `line_id` and `value` from the table; the scan projects nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsieve.functions.text import injection_flag, ipv4_network
from logsieve.operators import deliveries, detect, normalize, rank, score, traffic, verdicts
from logsieve.sources import tables


def requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted requests of the raw log, re-sent files included."""
    return normalize.normalize_requests(tables.access_lines(spark, tables_dir))


def stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client, second and URL request statistics of the raw log."""
    return detect.request_stats(requests(spark, tables_dir))


def marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request of the raw log as a row of statistics, for jobs that group once."""
    return detect.request_marks(requests(spark, tables_dir))


def injection_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request statistics of the flagged requests alone, filtered before the shuffle."""
    return detect.request_stats(detect.injection_requests(requests(spark, tables_dir)))


def rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed raw lines with the first reason that applies."""
    return normalize.rejected_lines(tables.access_lines(spark, tables_dir))


def injection_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return detect.injection_requests(requests(spark, tables_dir))


def injection_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return detect.injection_counts(injection_stats(spark, tables_dir))


def request_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return detect.request_rates(marks(spark, tables_dir))


def error_then_success(spark: SparkSession, tables_dir: str) -> DataFrame:
    return detect.error_then_success(detect.error_and_success_marks(requests(spark, tables_dir)))


def burst_seconds(spark: SparkSession, tables_dir: str,
                  threshold: int = detect.DEFAULT_BURST_THRESHOLD) -> DataFrame:
    return detect.burst_seconds(request_rates(spark, tables_dir), threshold)


def bursts_by_ip(spark: SparkSession, tables_dir: str,
                 threshold: int = detect.DEFAULT_BURST_THRESHOLD) -> DataFrame:
    return score.bursts_by_ip(request_rates(spark, tables_dir), threshold)


def injections_by_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return score.injections_by_ip(detect.request_marks(injection_requests(spark, tables_dir)))


def injections_by_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    return score.injections_by_url(detect.request_marks(injection_requests(spark, tables_dir)))


def recoveries_by_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return score.recoveries_by_ip(error_then_success(spark, tables_dir))


def recoveries_by_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    return score.recoveries_by_url(error_then_success(spark, tables_dir))


def ip_scores(spark: SparkSession, tables_dir: str,
              threshold: int = detect.DEFAULT_BURST_THRESHOLD) -> DataFrame:
    return score.ip_scores(stats(spark, tables_dir), threshold)


def url_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Injections and recovered errors per URL; only requests that can count towards them are shuffled."""
    counting = F.col("status").isin(detect.ERROR_STATUS, detect.SUCCESS_STATUS) | injection_flag(F.col("param"))
    return score.url_scores(detect.request_marks(requests(spark, tables_dir).where(counting)))


_IP_COLUMNS = ["rank", "ip", "injection", "burst", "recovery", "score"]
_URL_COLUMNS = ["rank", "url", "injection", "recovery", "score"]


def top_ips(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The n highest-scoring clients, ties kept in ip order."""
    return rank.top_n(ip_scores(spark, tables_dir), "ip", n).select(*_IP_COLUMNS)


def top_urls(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The n highest-scoring URLs, ties kept in url order."""
    return rank.top_n(url_scores(spark, tables_dir), "url", n).select(*_URL_COLUMNS)


def top_ips_one_per_score(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The n highest distinct client scores, the smallest ip standing for each."""
    distinct = rank.one_per_score(ip_scores(spark, tables_dir), "ip")
    return rank.top_n(distinct, "ip", n).select(*_IP_COLUMNS)


def top_urls_one_per_score(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The n highest distinct URL scores, the smallest url standing for each."""
    distinct = rank.one_per_score(url_scores(spark, tables_dir), "url")
    return rank.top_n(distinct, "url", n).select(*_URL_COLUMNS)


def ip_breakdown(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return rank.ip_breakdown(top_ips(spark, tables_dir, n))


def url_weights(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return rank.url_weights(top_urls(spark, tables_dir, n))


def daily_ip_scores(spark: SparkSession, tables_dir: str,
                    threshold: int = detect.DEFAULT_BURST_THRESHOLD) -> DataFrame:
    return score.daily_ip_scores(stats(spark, tables_dir), threshold).select(
        "log_date", "ip", "injection", "burst", "recovery", "score")


def daily_score_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each client's daily score against its previous active day.

    The window holds one row per active day of a client, so even the busiest
    client contributes at most one row per calendar day to its partition.
    """
    daily = daily_ip_scores(spark, tables_dir)
    w = Window.partitionBy("ip").orderBy("log_date")
    prev_date = F.lag("log_date").over(w)
    prev_score = F.lag("score").over(w)
    return daily.select(
        "log_date", "ip", "score",
        prev_date.alias("prev_date"),
        prev_score.alias("prev_score"),
    ).withColumn("change", F.col("score") - F.col("prev_score"))


def subnet_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client scores rolled up to IPv4 /24 networks; other addresses stand alone."""
    scores = ip_scores(spark, tables_dir)
    return scores.groupBy(ipv4_network(F.col("ip")).alias("network")).agg(
        F.count(F.lit(1)).alias("clients"),
        F.sum("injection").alias("injection"),
        F.sum("burst").alias("burst"),
        F.sum("recovery").alias("recovery"),
        F.sum("score").alias("score"),
    )


def rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client-second and client-URL roll-up of the raw log's request statistics."""
    return score.signal_rollup(stats(spark, tables_dir))


def recovery_pair_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First error and first recovery times of every recovering pair.

    The statistics feed two sides of a join, so they are checkpointed (a
    reduced table) rather than computed from the log twice.
    """
    return traffic.recovery_pair_times(stats(spark, tables_dir).checkpoint())


def hourly_request_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.hourly_request_volume(requests(spark, tables_dir))


def url_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.url_status_counts(requests(spark, tables_dir))


def client_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.client_profiles(rollup(spark, tables_dir))


def url_attack_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.url_attack_rates(marks(spark, tables_dir))


def scanner_clients(spark: SparkSession, tables_dir: str, min_urls: int = 10) -> DataFrame:
    """Clients probing many distinct URLs that answer 404, with their score from the three signals."""
    scores = ip_scores(spark, tables_dir).select("ip", F.col("score").alias("signals"))
    return traffic.scanner_clients(requests(spark, tables_dir), min_urls).join(scores, "ip", "left").select(
        "ip", "missing_urls", "misses", "requests", F.coalesce("signals", F.lit(0)).cast("bigint").alias("score"))


def injection_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.injection_payloads(requests(spark, tables_dir))


def busiest_client_seconds(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The n busiest client-seconds, ties by ip, log_date, log_time."""
    return rank.top_n(request_rates(spark, tables_dir), ["ip", "log_date", "log_time"], n,
                      by="requests").select("rank", "ip", "log_date", "log_time", "requests")


def burst_threshold_sweep(spark: SparkSession, tables_dir: str,
                          thresholds: tuple[int, ...] = (50, 100, 150, 200)) -> DataFrame:
    return traffic.burst_threshold_sweep(request_rates(spark, tables_dir), thresholds)


def coordinated_bursts(spark: SparkSession, tables_dir: str,
                       threshold: int = detect.DEFAULT_BURST_THRESHOLD) -> DataFrame:
    return traffic.coordinated_bursts(burst_seconds(spark, tables_dir, threshold))


def attacker_url_targets(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Per-URL signals of the top-n clients.

    The roll-up feeds both the ranking and the per-URL rows, so it is
    checkpointed once instead of being computed from the log twice.
    """
    rolled = rollup(spark, tables_dir).checkpoint()
    top = rank.top_n(score.ip_scores_from_rollup(rolled), "ip", n)
    return traffic.attacker_url_targets(rolled, top)


def site_threat_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    reqs = normalize.normalize_requests(tables.access_lines(spark, tables_dir), keep=["delivery_id"])
    seconds = traffic.site_requests(reqs, tables.log_deliveries(spark, tables_dir))
    return traffic.site_threat_summary(seconds)


def late_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    reqs = normalize.normalize_requests(tables.access_lines(spark, tables_dir), keep=["delivery_id"])
    return deliveries.late_lines(reqs, tables.log_deliveries(spark, tables_dir))


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deliveries.redelivered_files(
        tables.log_deliveries(spark, tables_dir), tables.access_lines(spark, tables_dir))


def delivery_lag_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deliveries.delivery_lag_by_site(tables.log_deliveries(spark, tables_dir))


def rejected_line_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    rejected = normalize.rejected_lines(tables.access_lines(spark, tables_dir), keep=["delivery_id"])
    return deliveries.rejected_line_summary(rejected, tables.log_deliveries(spark, tables_dir))


def current_ip_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return verdicts.current_ip_verdicts(tables.ip_verdicts(spark, tables_dir))


def verdict_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return verdicts.verdict_history(tables.ip_verdicts(spark, tables_dir))


def labeled_ip_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return verdicts.labeled_ip_scores(ip_scores(spark, tables_dir),
                                      current_ip_verdicts(spark, tables_dir))


def triage_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return verdicts.triage_queue(ip_scores(spark, tables_dir), current_ip_verdicts(spark, tables_dir))
