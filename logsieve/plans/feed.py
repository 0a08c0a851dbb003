"""Jobs over the normalized request feed (`request_lines`).

Feed records are taken as is (already normalized upstream), replays collapse
to one record per line_id, and invalid records are set aside.  The detector
jobs write their findings in the text layouts the scoring report reads and
return what they wrote, read back through the same parser.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.operators import detect, feed, rank, score
from logsieve.operators.feed import REQUEST_FIELDS
from logsieve.plans import raw_log
from logsieve.session import join, run_folder
from logsieve.sources import tables, textio


def feed_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid feed records, one per line_id."""
    return feed.load_request_feed(tables.request_lines(spark, tables_dir))


def load_request_feed(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Load the feed into a request table, setting invalid records aside.

    One pass: records are de-duplicated and classified once, then written as a
    single table partitioned by outcome ('request' or 'invalid'); the request
    table is the 'request' partition, read back with partition pruning.
    """
    output = output or run_folder(spark, "load_request_feed")
    records = feed.parse_request_records(feed.distinct_records(tables.request_lines(spark, tables_dir)))
    outcome = F.when(F.col("reason").isNull(), F.lit("request")).otherwise(F.lit("invalid"))
    (records.select("line_id", "feed_file", "value", "reason", *REQUEST_FIELDS, outcome.alias("outcome"))
     .write.mode("errorifexists").partitionBy("outcome").parquet(join(output, "records")))
    stored = spark.read.parquet(join(output, "records"))
    return stored.where(F.col("outcome") == "request").select("line_id", "feed_file", *REQUEST_FIELDS)


def validate_request_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.validate_request_feed(tables.request_lines(spark, tables_dir))


def _write_and_read(spark: SparkSession, findings: DataFrame, path: str, kind: str) -> DataFrame:
    textio.write_findings_text(findings, path, kind)
    return textio.read_findings_text(spark, path, kind)


def detect_injections(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Injection findings of the feed, written as 'ip date time url<TAB>hits' text."""
    output = output or run_folder(spark, "detect_injections")
    found = detect.injection_counts(detect.request_stats(detect.injection_requests(feed_requests(spark, tables_dir))))
    return _write_and_read(spark, found, join(output, "detector"), "detector")


def count_request_rates(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Requests per client-second of the feed, written as 'ip date time<TAB>requests' text."""
    output = output or run_folder(spark, "count_request_rates")
    rates = detect.request_rates(detect.request_marks(feed_requests(spark, tables_dir)))
    return _write_and_read(spark, rates, join(output, "counter"), "counter")


def detect_error_recovery(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Recovering client-URL pairs of the feed, written as 'ip url<TAB>errors' text."""
    output = output or run_folder(spark, "detect_error_recovery")
    found = detect.error_then_success(detect.error_and_success_marks(feed_requests(spark, tables_dir)))
    return _write_and_read(spark, found, join(output, "state"), "state")


def feed_threat_report(spark: SparkSession, tables_dir: str, output: str | None = None,
                       n: int = 10, threshold: int = detect.DEFAULT_BURST_THRESHOLD) -> DataFrame:
    """Detect, score and rank clients of the feed; writes findings and the IP score table.

    The request statistics are written once and every output is derived from
    that reduced table, so the feed is scanned and shuffled once.
    """
    output = output or run_folder(spark, "feed_threat_report")
    detect.request_stats(feed_requests(spark, tables_dir)).write.mode("errorifexists").parquet(
        join(output, "stats"))
    stats = spark.read.parquet(join(output, "stats"))
    textio.write_findings_text(detect.injection_counts(stats), join(output, "detector"), "detector")
    textio.write_findings_text(detect.request_rates(stats), join(output, "counter"), "counter")
    textio.write_findings_text(detect.error_then_success(stats), join(output, "state"), "state")
    score.ip_scores(stats, threshold).write.mode("errorifexists").parquet(join(output, "ip_scores"))
    scores = spark.read.parquet(join(output, "ip_scores"))
    return rank.top_n(scores, "ip", n).select("rank", "ip", "injection", "burst", "recovery", "score")


def combined_ip_scores(spark: SparkSession, tables_dir: str,
                       threshold: int = detect.DEFAULT_BURST_THRESHOLD) -> DataFrame:
    """Client scores over raw-log requests and feed records together.

    Each source is reduced to per-second statistics on its own (hash
    aggregates over plain line ids) and tagged with its source; the roll-up
    then orders a pair's requests by date, time, source (raw log first) and
    line id, and adds both sources' counts per client-second.
    """
    raw = detect.request_stats(raw_log.requests(spark, tables_dir)).withColumn("source", F.lit(0))
    fed = detect.request_stats(feed_requests(spark, tables_dir)).withColumn("source", F.lit(1))
    rollup = score.signal_rollup(raw.unionByName(fed), order=("log_date", "log_time", "source"))
    return score.ip_scores_from_rollup(rollup, threshold)
