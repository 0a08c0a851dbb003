"""The three attack signals: injection signatures, request floods, error recovery.

Signals read rows of request statistics.  A job that needs a single signal marks
each request (`request_marks`) and groups the marks by that signal's own key:
one scan, one exchange.  A job that needs several reduces the requests once to
`request_stats`, keyed by (ip, log_date, log_time, url), and stores the result.
All buffers are counts and min/max, combined before the shuffle, which also
absorbs floods from a single client.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsieve.functions.text import injection_flag, percent_decoded

SECOND_KEY = ["ip", "log_date", "log_time"]
STATS_KEY = ["ip", "log_date", "log_time", "url"]
ERROR_STATUS = "500"
SUCCESS_STATUS = "200"
DEFAULT_BURST_THRESHOLD = 100


def injection_requests(requests: DataFrame) -> DataFrame:
    """Requests whose query string carries the SQL-injection signature.

    Only `param` is searched and the request's status does not matter.
    """
    return requests.where(injection_flag(F.col("param")))


def hidden_injections(requests: DataFrame) -> DataFrame:
    """Requests whose query string shows the signature only after percent-decoding."""
    param = F.col("param")
    encoded = param.contains("%") | param.contains("+")
    return requests.where(encoded & ~injection_flag(param) & injection_flag(F.lower(percent_decoded(param))))


def request_stats(requests: DataFrame, seq: str = "line_id") -> DataFrame:
    """Per (ip, log_date, log_time, url): request, flagged, 500 and 200 counts.

    `first_error_seq` is the smallest `seq` among the key's 500s and
    `last_success_seq` the largest among its 200s; together with the date and
    time they place the key's first error and last success in log order.
    Status compares as exact text.
    """
    is_error = F.col("status") == F.lit(ERROR_STATUS)
    is_success = F.col("status") == F.lit(SUCCESS_STATUS)
    return requests.groupBy(*STATS_KEY).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(injection_flag(F.col("param"))).alias("flagged"),
        F.count_if(is_error).alias("errors"),
        F.count_if(is_success).alias("successes"),
        F.min(F.when(is_error, F.col(seq))).alias("first_error_seq"),
        F.max(F.when(is_success, F.col(seq))).alias("last_success_seq"),
    )


def request_marks(requests: DataFrame, seq: str = "line_id") -> DataFrame:
    """One row of statistics per request, with the columns of `request_stats`; nothing is grouped."""
    is_error = F.col("status") == F.lit(ERROR_STATUS)
    is_success = F.col("status") == F.lit(SUCCESS_STATUS)
    count = lambda condition: F.coalesce(condition.cast("int"), F.lit(0))
    return requests.select(
        *STATS_KEY, F.lit(1).alias("requests"), count(injection_flag(F.col("param"))).alias("flagged"),
        count(is_error).alias("errors"), count(is_success).alias("successes"),
        F.when(is_error, F.col(seq)).alias("first_error_seq"), F.when(is_success, F.col(seq)).alias("last_success_seq"))


def error_and_success_marks(requests: DataFrame) -> DataFrame:
    """The marks of requests that answered 500 or 200, all that the recovery signal reads."""
    return request_marks(requests.where(F.col("status").isin(ERROR_STATUS, SUCCESS_STATUS)))


def injection_counts(stats: DataFrame) -> DataFrame:
    """Flagged requests per client, second and URL: ip, log_date, log_time, url, hits."""
    return stats.where(F.col("flagged") > 0).select(*STATS_KEY, F.col("flagged").alias("hits"))


def request_rates(stats: DataFrame) -> DataFrame:
    """All requests per client-second, no threshold: ip, log_date, log_time, requests."""
    return stats.groupBy(*SECOND_KEY).agg(F.sum("requests").alias("requests"))


def burst_seconds(rates: DataFrame, threshold: int = DEFAULT_BURST_THRESHOLD) -> DataFrame:
    """Client-seconds with strictly more requests than `threshold`."""
    return rates.where(F.col("requests") > F.lit(threshold))


def order_position(order: list[str], seq: str) -> Column:
    """A request's place in log order: the `order` columns, then the sequence, as one struct."""
    return F.struct(*[F.col(c) for c in order], F.col(seq).alias("seq"))


def recovery_state(
    stats: DataFrame,
    by: tuple[str, ...] = ("ip", "url"),
    order: tuple[str, ...] = ("log_date", "log_time"),
) -> DataFrame:
    """Per pair `by`: its 500 count, first 500 and last 200 in log order.

    `order` lists the stats columns that, followed by the sequence, order a
    pair's requests.  A pair recovers when its first 500 comes before its last
    200: then some 200 follows some 500, which is exactly the rule, and the
    state per pair is constant-size whatever the number of requests.
    """
    order = list(order)
    first_error = F.min(F.when(F.col("errors") > 0, order_position(order, "first_error_seq")))
    last_success = F.max(F.when(F.col("successes") > 0, order_position(order, "last_success_seq")))
    return stats.groupBy(*by).agg(
        F.sum("flagged").alias("flagged"),
        F.sum("errors").alias("errors"),
        first_error.alias("first_error"),
        last_success.alias("last_success"),
    ).withColumn(
        "recovered",
        F.coalesce(F.col("first_error") < F.col("last_success"), F.lit(False)),
    )


def error_then_success(stats: DataFrame) -> DataFrame:
    """Client-URL pairs where a 200 follows a 500: ip, url, errors (all the pair's 500s)."""
    return (
        recovery_state(stats)
        .where(F.col("recovered"))
        .select("ip", "url", "errors")
    )
