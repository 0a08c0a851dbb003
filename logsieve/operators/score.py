"""Signal roll-ups and unweighted scores per client and per URL.

Scores are plain sums of three signals: flagged requests (injection), seconds
over the burst threshold (burst) and 500s of recovering pairs (recovery).

Bursts need requests per client-second and recovery needs state per
client-URL pair.  `signal_rollup` produces both from the request statistics
with a single GROUPING SETS aggregate (one Expand, one exchange), so a score
table costs one scan of the log, not one scan per signal.  Keys enter only
through a signal: clean clients have no row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsieve.operators.detect import DEFAULT_BURST_THRESHOLD, burst_seconds, order_position, recovery_state

SECOND = "second"
PAIR = "pair"


def signal_rollup(
    stats: DataFrame,
    scope: tuple[str, ...] = (),
    order: tuple[str, ...] = ("log_date", "log_time"),
) -> DataFrame:
    """Requests per client-second and recovery state per client-URL pair, in one aggregate.

    `scope` adds grouping columns to both levels (e.g. `log_date` for daily
    scores); `order` are the stats columns that, with the sequence, order a
    pair's requests.  Rows carry `level` ('second' or 'pair'), `requests`,
    `flagged`, `errors` and, for pairs, `recovered`: whether some 200 follows
    some 500, decided as first 500 before last 200.
    """
    scope, order = list(scope), list(order)
    second_cols = [c for c in ["log_date", "log_time"] if c not in scope]
    cols = [*scope, "ip", *second_cols, "url"]
    first_error = F.min(F.when(F.col("errors") > 0, order_position(order, "first_error_seq")))
    last_success = F.max(F.when(F.col("successes") > 0, order_position(order, "last_success_seq")))
    rolled = stats.groupingSets(
        [[*scope, "ip", *second_cols], [*scope, "ip", "url"]], *cols
    ).agg(
        F.sum("requests").alias("requests"),
        F.sum("flagged").alias("flagged"),
        F.sum("errors").alias("errors"),
        first_error.alias("first_error"),
        last_success.alias("last_success"),
        F.grouping("url").alias("_g"),
    )
    return rolled.select(
        *cols,
        F.when(F.col("_g") == 1, F.lit(SECOND)).otherwise(F.lit(PAIR)).alias("level"),
        "requests", "flagged", "errors",
        F.coalesce(F.col("first_error") < F.col("last_success"), F.lit(False)).alias("recovered"),
    )


def _nonzero(df: DataFrame, parts: list[str]) -> DataFrame:
    score = sum((F.col(p) for p in parts[1:]), F.col(parts[0]))
    return df.withColumn("score", score).where(F.col("score") > 0)


def ip_scores_from_rollup(rollup: DataFrame, threshold: int = DEFAULT_BURST_THRESHOLD,
                          scope: tuple[str, ...] = ()) -> DataFrame:
    """Per client (within `scope`): ip, injection, burst, recovery, score."""
    is_pair = F.col("level") == F.lit(PAIR)
    is_second = F.col("level") == F.lit(SECOND)
    summed = rollup.groupBy(*scope, "ip").agg(
        F.coalesce(F.sum(F.when(is_pair, F.col("flagged"))), F.lit(0)).cast("bigint").alias("injection"),
        F.count_if(is_second & (F.col("requests") > F.lit(threshold))).alias("burst"),
        F.coalesce(F.sum(F.when(is_pair & F.col("recovered"), F.col("errors"))), F.lit(0))
        .cast("bigint").alias("recovery"),
    )
    return _nonzero(summed, ["injection", "burst", "recovery"])


def url_scores_from_rollup(rollup: DataFrame) -> DataFrame:
    """Per URL: url, injection, recovery, score.  Bursts carry no URL."""
    return url_scores_from_pairs(rollup.where(F.col("level") == F.lit(PAIR)))


def url_scores_from_pairs(pairs: DataFrame) -> DataFrame:
    summed = pairs.groupBy("url").agg(
        F.sum("flagged").cast("bigint").alias("injection"),
        F.coalesce(F.sum(F.when(F.col("recovered"), F.col("errors"))), F.lit(0))
        .cast("bigint").alias("recovery"),
    )
    return _nonzero(summed, ["injection", "recovery"])


def ip_scores(stats: DataFrame, threshold: int = DEFAULT_BURST_THRESHOLD) -> DataFrame:
    """Per client: ip, injection, burst, recovery, score = their sum."""
    return ip_scores_from_rollup(signal_rollup(stats), threshold)


def url_scores(stats: DataFrame) -> DataFrame:
    """Per URL: url, injection, recovery, score."""
    return url_scores_from_pairs(recovery_state(stats))


def daily_ip_scores(stats: DataFrame, threshold: int = DEFAULT_BURST_THRESHOLD) -> DataFrame:
    """Per (log_date, ip): the three signals and score from that day's requests only.

    Recovery pairs are (ip, url) within the day, ordered by log_time then sequence.
    """
    rollup = signal_rollup(stats, scope=("log_date",), order=("log_time",))
    return ip_scores_from_rollup(rollup, threshold, scope=("log_date",))


def bursts_by_ip(rates: DataFrame, threshold: int = DEFAULT_BURST_THRESHOLD) -> DataFrame:
    """Burst seconds per client: ip, burst.  A burst second adds 1, not its count."""
    return burst_seconds(rates, threshold).groupBy("ip").agg(F.count(F.lit(1)).alias("burst"))


def injections_by_ip(stats: DataFrame) -> DataFrame:
    """Flagged requests per client: ip, injection."""
    return (
        stats.where(F.col("flagged") > 0)
        .groupBy("ip").agg(F.sum("flagged").alias("injection"))
    )


def injections_by_url(stats: DataFrame) -> DataFrame:
    """Flagged requests per URL: url, injection."""
    return (
        stats.where(F.col("flagged") > 0)
        .groupBy("url").agg(F.sum("flagged").alias("injection"))
    )


def recoveries_by_ip(recoveries: DataFrame) -> DataFrame:
    """500s of recovering pairs per client: ip, recovery."""
    return recoveries.groupBy("ip").agg(F.sum("errors").alias("recovery"))


def recoveries_by_url(recoveries: DataFrame) -> DataFrame:
    """500s of recovering pairs per URL: url, recovery."""
    return recoveries.groupBy("url").agg(F.sum("errors").alias("recovery"))
