"""Traffic summaries of the request table: volume, spread, payloads, floods.

Where a summary needs per-client or per-URL counts it starts from the
request statistics or the signal roll-up, which are already reduced by
client-second; distinct counts are planned by Spark as two-level aggregates,
so a client sending a third of all requests is still split across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsieve.functions.text import date_time, injection_flag
from logsieve.operators.detect import DEFAULT_BURST_THRESHOLD
from logsieve.operators.score import PAIR, SECOND


def hourly_request_volume(requests: DataFrame) -> DataFrame:
    """Per log hour ('yyyy-MM-dd HH'): requests, distinct clients, 5xx responses."""
    hour = F.concat(F.col("log_date"), F.lit(" "), F.substring("log_time", 1, 2))
    return requests.groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("ip").alias("clients"),
        F.count_if(F.col("status").startswith("5")).alias("errors"),
    )


def url_status_counts(requests: DataFrame) -> DataFrame:
    """Per (url, status): requests and distinct clients."""
    return requests.groupBy("url", "status").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("ip").alias("clients"),
    )


def client_profiles(rollup: DataFrame, threshold: int = DEFAULT_BURST_THRESHOLD) -> DataFrame:
    """Per client: volume, distinct URLs and seconds, first/last request time, 500s and signals.

    One aggregate over the signal roll-up: 'second' rows give volume, seconds
    and time span, 'pair' rows give URLs, errors, injections and recoveries.
    """
    is_pair = F.col("level") == F.lit(PAIR)
    is_second = F.col("level") == F.lit(SECOND)
    stamp = F.when(is_second, date_time(F.col("log_date"), F.col("log_time")))
    return rollup.groupBy("ip").agg(
        F.sum(F.when(is_second, F.col("requests"))).cast("bigint").alias("requests"),
        F.count_if(is_pair).alias("urls"),
        F.count_if(is_second).alias("seconds"),
        F.min(stamp).alias("first_seen"),
        F.max(stamp).alias("last_seen"),
        F.sum(F.when(is_pair, F.col("errors"))).cast("bigint").alias("errors"),
        F.sum(F.when(is_pair, F.col("flagged"))).cast("bigint").alias("injection"),
        F.count_if(is_second & (F.col("requests") > F.lit(threshold))).alias("burst"),
        F.coalesce(F.sum(F.when(is_pair & F.col("recovered"), F.col("errors"))), F.lit(0))
        .cast("bigint").alias("recovery"),
    )


def scanner_clients(requests: DataFrame, min_urls: int = 10) -> DataFrame:
    """Clients whose requests name at least `min_urls` distinct URLs that answer 404.

    Requests are counted per client and URL first, so a busy client is spread over its URLs.
    """
    pairs = requests.groupBy("ip", "url").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status") == F.lit("404")).alias("misses"))
    return pairs.groupBy("ip").agg(
        F.count_if(F.col("misses") > 0).alias("missing_urls"), F.sum("misses").alias("misses"),
        F.sum("requests").alias("requests")).where(F.col("missing_urls") >= F.lit(min_urls))


def url_attack_rates(stats: DataFrame) -> DataFrame:
    """Per URL: requests, flagged requests and their share."""
    return stats.groupBy("url").agg(
        F.sum("requests").cast("bigint").alias("requests"),
        F.sum("flagged").cast("bigint").alias("flagged"),
    ).withColumn("share", F.col("flagged").cast("double") / F.col("requests").cast("double"))


def injection_payloads(requests: DataFrame) -> DataFrame:
    """Per distinct flagged query string: requests, distinct clients, first and last time."""
    stamp = date_time(F.col("log_date"), F.col("log_time"))
    return (
        requests.where(injection_flag(F.col("param")))
        .groupBy("param").agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_distinct("ip").alias("clients"),
            F.min(stamp).alias("first_seen"),
            F.max(stamp).alias("last_seen"),
        )
    )


def burst_threshold_sweep(rates: DataFrame, thresholds: tuple[int, ...] = (50, 100, 150, 200)) -> DataFrame:
    """Burst seconds per (ip, threshold) for several thresholds in one pass."""
    ts = F.array(*[F.lit(int(t)) for t in sorted(thresholds)])
    return (
        rates.where(F.col("requests") > F.lit(min(thresholds)))
        .select("ip", "requests", F.explode(ts).alias("threshold"))
        .where(F.col("requests") > F.col("threshold"))
        .groupBy("ip", "threshold").agg(F.count(F.lit(1)).alias("burst"))
        .select("ip", F.col("threshold").cast("int").alias("threshold"), "burst")
    )


def coordinated_bursts(bursts: DataFrame) -> DataFrame:
    """Seconds with two or more bursting clients: clients, their requests, the top client."""
    top = F.min(F.struct((-F.col("requests")).alias("neg"), F.col("ip").alias("ip")))
    return (
        bursts.groupBy("log_date", "log_time").agg(
            F.count(F.lit(1)).alias("clients"),
            F.sum("requests").cast("bigint").alias("requests"),
            top.alias("_top"),
        )
        .where(F.col("clients") >= 2)
        .select("log_date", "log_time", "clients", "requests", F.col("_top.ip").alias("top_ip"))
    )


def attacker_url_targets(rollup: DataFrame, top_ips: DataFrame) -> DataFrame:
    """Per (ip, url) of the given top clients with a signal: requests, injection, recovery.

    `top_ips` is a top-n list, so its size is bounded by n and it is broadcast.
    """
    pairs = rollup.where(F.col("level") == F.lit(PAIR)).join(
        F.broadcast(top_ips.select("ip")), "ip", "left_semi")
    return pairs.select(
        "ip", "url",
        F.col("requests").cast("bigint").alias("requests"),
        F.col("flagged").cast("bigint").alias("injection"),
        F.when(F.col("recovered"), F.col("errors")).otherwise(F.lit(0)).cast("bigint").alias("recovery"),
    ).where((F.col("injection") > 0) | (F.col("recovery") > 0))


def site_requests(requests_with_delivery: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per (sitename, ip, log_date, log_time): requests, flagged and 500s.

    Requests are reduced per delivery and client-second before the join, so
    the join sees one row per delivery, client and second, not one per request.
    """
    per_delivery = requests_with_delivery.groupBy("delivery_id", "ip", "log_date", "log_time").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(injection_flag(F.col("param"))).alias("flagged"),
        F.count_if(F.col("status") == F.lit("500")).alias("errors"),
    )
    return (
        per_delivery.join(deliveries.select("delivery_id", "sitename"), "delivery_id")
        .groupBy("sitename", "ip", "log_date", "log_time").agg(
            F.sum("requests").alias("requests"),
            F.sum("flagged").alias("flagged"),
            F.sum("errors").alias("errors"),
        )
    )


def site_threat_summary(site_seconds: DataFrame, threshold: int = DEFAULT_BURST_THRESHOLD) -> DataFrame:
    """Per sitename: requests, clients, flagged, burst seconds and 500s."""
    return site_seconds.groupBy("sitename").agg(
        F.sum("requests").cast("bigint").alias("requests"),
        F.count_distinct("ip").alias("clients"),
        F.sum("flagged").cast("bigint").alias("flagged"),
        F.count_if(F.col("requests") > F.lit(threshold)).alias("burst_seconds"),
        F.sum("errors").cast("bigint").alias("errors"),
    )


def recovery_pair_times(stats: DataFrame) -> DataFrame:
    """Per recovering pair: errors, first 500, first 200 after it, last request time.

    Everything comes from the per-second statistics.  The first recovery is
    the earliest second, at or after the first 500's second, holding a 200
    that comes after that 500: in a later second any 200 does, in the same
    second only one with a larger line id than the 500, which the second's
    last 200 tells.  The pair state (one row per pair) is joined back to the
    seconds with a 200 of the same pair; the pair state rides along the join
    so it is computed once.
    """
    first_error = F.min(F.when(F.col("errors") > 0, F.struct(
        "log_date", "log_time", F.col("first_error_seq").alias("seq"))))
    last_success = F.max(F.when(F.col("successes") > 0, F.struct(
        "log_date", "log_time", F.col("last_success_seq").alias("seq"))))
    state = stats.groupBy("ip", "url").agg(
        F.sum("errors").alias("errors"),
        first_error.alias("first_error"),
        last_success.alias("last_success"),
        F.max(F.struct("log_date", "log_time")).alias("_last"),
    ).where(F.col("first_error") < F.col("last_success"))
    seconds = stats.where(F.col("successes") > 0).select(
        "ip", "url", F.struct("log_date", "log_time").alias("_second"), "last_success_seq")
    fe = F.col("first_error")
    error_second = F.struct(fe["log_date"].alias("log_date"), fe["log_time"].alias("log_time"))
    after = (F.col("_second") > error_second) | (
        (F.col("_second") == error_second) & (F.col("last_success_seq") > fe["seq"]))
    return (
        seconds.join(state, ["ip", "url"]).where(after)
        .groupBy("ip", "url").agg(
            F.min("_second").alias("_rec"),
            F.first("errors").alias("errors"),
            F.first("first_error").alias("_fe"),
            F.first("_last").alias("_last"),
        )
        .select(
            "ip", "url", F.col("errors").cast("bigint").alias("errors"),
            date_time(F.col("_fe.log_date"), F.col("_fe.log_time")).alias("first_error"),
            date_time(F.col("_rec.log_date"), F.col("_rec.log_time")).alias("first_recovery"),
            date_time(F.col("_last.log_date"), F.col("_last.log_time")).alias("last_status_time"),
        )
    )
