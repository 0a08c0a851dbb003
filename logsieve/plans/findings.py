"""Jobs over archived detector findings (`finding_lines`) and their merge with fresh results."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsieve.functions.text import display_weight
from logsieve.operators import detect, findings, rank
from logsieve.plans import raw_log
from logsieve.session import join, run_folder
from logsieve.sources import tables
from logsieve.sources.store import AdditiveTable

log = logging.getLogger(__name__)


def parse_finding_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return findings.parse_finding_lines(tables.finding_lines(spark, tables_dir))


def validate_finding_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return findings.validate_finding_lines(tables.finding_lines(spark, tables_dir))


REPORT_COLUMNS = ["list", "rank", "key", "injection", "burst", "recovery", "score", "weight", "label"]


def threat_report(ip_scores: DataFrame, url_scores: DataFrame, n: int = 10) -> DataFrame:
    """The n highest distinct scores per list ('ip', 'url'), each with its smallest key.

    label is 'key(score)'; weight is the chart weight for URLs and null for IPs.
    """
    def listing(scores: DataFrame, key: str, name: str, weighted: bool) -> DataFrame:
        top = rank.top_n(rank.one_per_score(scores, key), key, n)
        weight = display_weight(F.col("score")) if weighted else F.lit(None)
        return top.select(
            F.lit(name).alias("list"), "rank", F.col(key).alias("key"),
            "injection", "burst", "recovery", "score",
            weight.cast("bigint").alias("weight"),
            F.concat(F.col(key), F.lit("("), F.col("score").cast("string"), F.lit(")")).alias("label"),
        )

    return listing(ip_scores, "ip", "ip", False).unionByName(listing(url_scores, "url", "url", True))


def build_threat_report(spark: SparkSession, tables_dir: str, output: str | None = None,
                        n: int = 10, threshold: int = 100) -> DataFrame:
    """Score archived findings and report the top distinct scores with chart data.

    Writes the malformed lines set aside, the report, the URL chart records
    (label, weight) and the IP chart records (ip, injection, burst, recovery),
    and prints both lists as 'key : score' lines.
    """
    output = output or run_folder(spark, "build_threat_report")
    lines = tables.finding_lines(spark, tables_dir)
    classified = findings.parse_finding_records(lines, F.col("kind")).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("rejected")))
    classified.write.mode("errorifexists").partitionBy("outcome").parquet(join(output, "lines"))
    stored = spark.read.parquet(join(output, "lines"))
    valid = stored.where(F.col("outcome") == "valid")
    report = threat_report(findings.archive_ip_scores(valid, threshold),
                           findings.archive_url_scores(valid), n)
    report.write.mode("errorifexists").parquet(join(output, "report"))
    report = spark.read.parquet(join(output, "report"))
    urls = report.where(F.col("list") == "url")
    ips = report.where(F.col("list") == "ip")
    urls.orderBy("rank").select(F.col("label").alias("text"), F.col("weight").alias("count")) \
        .coalesce(1).write.mode("errorifexists").json(join(output, "url_chart"))
    ips.orderBy("rank").select(F.col("key").alias("ip"), "injection", "burst", "recovery") \
        .coalesce(1).write.mode("errorifexists").json(join(output, "ip_chart"))
    # The lists hold at most n rows each, so printing them is bounded.
    for name in ("url", "ip"):
        for row in report.where(F.col("list") == name).orderBy("rank").collect():
            print(f"{row.key} : {row.score}")
    return report.select(*REPORT_COLUMNS)


def fresh_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw log's three detector tables as archive rows, from statistics stored once."""
    stats = raw_log.stats(spark, tables_dir).checkpoint()
    return findings.findings_as_rows(
        detect.injection_counts(stats), detect.request_rates(stats), detect.error_then_success(stats))


SEED = "seed:finding_lines"
FINDING_ROW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in findings.FINDING_KEY] + [T.StructField("count", T.LongType())])
SCORE_ROW_SCHEMA = T.StructType([T.StructField("ip", T.StringType()),
                                 T.StructField("archive_score", T.LongType()),
                                 T.StructField("fresh_score", T.LongType())])


def merge_findings_archive(spark: SparkSession, tables_dir: str, store: str | None = None,
                           batch_id: str = "access_lines") -> DataFrame:
    """Upsert the raw log's findings into a findings archive store by kind and key.

    The store adds counts per (kind, ip, log_date, log_time, url).  The first
    run seeds it from the valid archived lines; each merge appends only the
    fresh findings, and a batch id already merged is not merged again.
    """
    table = AdditiveTable(spark, store or run_folder(spark, "findings_archive"),
                          findings.FINDING_KEY, ["count"], FINDING_ROW_SCHEMA)
    merged = table.batches()
    if SEED not in merged:
        table.append(parse_finding_lines(spark, tables_dir), SEED)
    if batch_id in merged:
        log.info("batch %s is already in the findings archive", batch_id)
    else:
        table.append(fresh_findings(spark, tables_dir), batch_id)
    return table.current()


def upsert_ip_scores(spark: SparkSession, tables_dir: str, store: str | None = None,
                     batch_id: str = "access_lines") -> DataFrame:
    """Merge the raw log's client scores into the archived score table, adding by ip.

    The first run seeds the table from the archived findings; each merge
    appends the fresh scores and is recorded, so rerunning with the same
    batch id adds nothing.
    """
    table = AdditiveTable(spark, store or run_folder(spark, "ip_score_table"), ["ip"],
                          ["archive_score", "fresh_score"], SCORE_ROW_SCHEMA)
    merged = table.batches()
    if SEED not in merged:
        archive = findings.archive_ip_scores(parse_finding_lines(spark, tables_dir))
        table.append(archive.select("ip", F.col("score").alias("archive_score"),
                                    F.lit(0).cast("bigint").alias("fresh_score")), SEED)
    if batch_id in merged:
        log.info("batch %s is already in the score table", batch_id)
    else:
        fresh = raw_log.ip_scores(spark, tables_dir).select(
            "ip", F.lit(0).cast("bigint").alias("archive_score"), F.col("score").alias("fresh_score"))
        table.append(fresh, batch_id)
    current = table.current()
    return current.where((F.col("archive_score") != 0) | (F.col("fresh_score") != 0)).select(
        "ip", "archive_score", "fresh_score",
        (F.col("archive_score") + F.col("fresh_score")).alias("total"))


def new_suspects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored clients of the raw log that no valid archived finding names."""
    known = parse_finding_lines(spark, tables_dir).select("ip").distinct()
    return raw_log.ip_scores(spark, tables_dir).join(known, "ip", "left_anti")
