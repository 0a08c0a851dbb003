"""End-to-end batch pipelines over the raw access log, with their outputs.

`threat_scan` is the flagship: parse once, keep the parsed lines, reduce to
per-second statistics once, then derive every signal, score table and top
list from that reduced table.  Each stage is written to the run folder and
read back, which cuts lineage so that no stage is recomputed and a lost
executor only costs the stage that was running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.operators import detect, normalize, rank, score
from logsieve.operators.findings import FINDING_LAYOUTS
from logsieve.session import join, run_folder
from logsieve.sources import tables, textio

ACCEPTED = "request"
REJECTED = "rejected"


def write_parsed_lines(lines: DataFrame, path: str, keep: list[str] | None = None) -> None:
    """Parse raw lines once and store them split by outcome.

    One table partitioned by `outcome`: 'request' rows hold the parsed
    fields, 'rejected' rows hold the raw text and the reason.  Later stages
    read one partition each, so the raw text is scanned and split only here.
    """
    keep = keep or []
    classified = normalize.classify_lines(lines, keep)
    ok = F.col("reason").isNull()
    classified.select(
        "line_id", *keep,
        F.when(~ok, F.col("value")).alias("value"), "reason",
        *normalize.REQUEST_COLUMNS,
        F.when(ok, F.lit(ACCEPTED)).otherwise(F.lit(REJECTED)).alias("outcome"),
    ).write.mode("errorifexists").partitionBy("outcome").parquet(path)


def read_parsed(spark: SparkSession, path: str, outcome: str) -> DataFrame:
    return spark.read.parquet(path).where(F.col("outcome") == outcome).drop("outcome")


def threat_scan(spark: SparkSession, tables_dir: str, output: str | None = None,
                threshold: int = detect.DEFAULT_BURST_THRESHOLD, n: int = 10) -> DataFrame:
    """Run the three detectors over the stored raw log and rank clients by score.

    Writes under `output` (default: a new run folder): `lines` (parsed, with
    rejected lines set aside), `stats`, `rollup`, `ip_scores`, `url_scores`,
    `top_ips` and `top_urls`.  Returns the top-n clients with their signal
    breakdown.
    """
    output = output or run_folder(spark, "threat_scan")
    return scan_lines(tables.access_lines(spark, tables_dir), output, threshold, n)


def scan_lines(lines: DataFrame, output: str, threshold: int = detect.DEFAULT_BURST_THRESHOLD,
               n: int = 10) -> DataFrame:
    """The threat scan over any raw lines (`line_id`, `value`), e.g. text logs from `read_log`."""
    spark = lines.sparkSession
    write_parsed_lines(lines, join(output, "lines"))
    requests = read_parsed(spark, join(output, "lines"), ACCEPTED).select(
        "line_id", *normalize.REQUEST_COLUMNS)
    detect.request_stats(requests).write.mode("errorifexists").parquet(join(output, "stats"))
    rollup = score.signal_rollup(spark.read.parquet(join(output, "stats")))
    rollup.write.mode("errorifexists").parquet(join(output, "rollup"))
    rolled = spark.read.parquet(join(output, "rollup"))
    score.ip_scores_from_rollup(rolled, threshold).write.mode("errorifexists").parquet(
        join(output, "ip_scores"))
    score.url_scores_from_rollup(rolled).write.mode("errorifexists").parquet(join(output, "url_scores"))
    ip_scores = spark.read.parquet(join(output, "ip_scores"))
    url_scores = spark.read.parquet(join(output, "url_scores"))
    rank.top_n(url_scores, "url", n).write.mode("errorifexists").parquet(join(output, "top_urls"))
    rank.top_n(ip_scores, "ip", n).write.mode("errorifexists").parquet(join(output, "top_ips"))
    top = spark.read.parquet(join(output, "top_ips"))
    return top.select("rank", "ip", "injection", "burst", "recovery", "score")


def normalize_access_log(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Parse the raw log into the request table, in client and time order.

    Writes under `output` (default: a new run folder): `lines`, the parsed
    lines with rejected ones set aside with their reason in the
    `outcome=rejected` partition, and `requests_text`, the requests as
    'ip date time<TAB>url param status' lines in client and time order.
    Existing folders are refused.  Returns the ordered request table.
    """
    output = output or run_folder(spark, "normalize_access_log")
    write_parsed_lines(tables.access_lines(spark, tables_dir), join(output, "lines"))
    requests = read_parsed(spark, join(output, "lines"), ACCEPTED).select(
        "line_id", *normalize.REQUEST_COLUMNS)
    textio.write_requests_text(requests, join(output, "requests_text"))
    return normalize.client_timeline(requests)


def export_requests_text(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write the raw log's requests as detector-input text in client and time order."""
    path = join(output or run_folder(spark, "export_requests_text"), "requests")
    requests = normalize.normalize_requests(tables.access_lines(spark, tables_dir))
    textio.write_requests_text(requests, path)
    # Files are not read back in name order, so the returned lines are ordered anew.
    return normalize.client_timeline(requests).select(textio.request_line().alias("value"))


def export_findings_text(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write the raw log's injection, rate and recovery tables as key-tab-count text.

    Each kind goes to its own folder; the statistics they derive from are
    written once first so the log is scanned once.
    """
    output = output or run_folder(spark, "export_findings_text")
    requests = normalize.normalize_requests(tables.access_lines(spark, tables_dir))
    detect.request_stats(requests).write.mode("errorifexists").parquet(join(output, "stats"))
    stats = spark.read.parquet(join(output, "stats"))
    tables_by_kind = {
        "detector": detect.injection_counts(stats),
        "counter": detect.request_rates(stats),
        "state": detect.error_then_success(stats),
    }
    written = None
    for kind in FINDING_LAYOUTS:
        path = join(output, kind)
        textio.write_findings_text(tables_by_kind[kind], path, kind)
        back = spark.read.text(path).select(F.lit(kind).alias("kind"), "value")
        written = back if written is None else written.unionByName(back)
    return written
