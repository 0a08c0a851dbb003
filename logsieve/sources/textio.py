"""The text layouts of normalized requests and detector findings.

Requests:  `ip date time<TAB>url param status`
Findings:  detector `ip date time url<TAB>hits`, counter `ip date time<TAB>requests`,
           state `ip url<TAB>errors`

Writers refuse an existing output folder (Spark's default save mode), so a
rerun never mixes with or replaces earlier results.  Readers attach an input
order column: file path, block start, then position within the split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.operators.feed import REQUEST_FIELDS, parse_request_records
from logsieve.operators.findings import FINDING_LAYOUTS, parse_finding_records

def request_line() -> Column:
    """`ip date time<TAB>url param status` of a request row."""
    return F.concat(
        F.concat_ws(" ", "ip", "log_date", "log_time"), F.lit("\t"),
        F.concat_ws(" ", "url", "param", "status"))


def finding_line(kind: str) -> Column:
    """Key parts joined by spaces, a tab, then the count in decimal."""
    keys, count = FINDING_LAYOUTS[kind]
    return F.concat(F.concat_ws(" ", *keys), F.lit("\t"), F.col(count).cast("string"))


def write_requests_text(requests: DataFrame, path: str) -> None:
    """Write requests as text in client and time order across the output files.

    The global sort range-partitions by key, so part files follow each other in order.
    """
    ordered = requests.orderBy("ip", "log_date", "log_time", "line_id")
    ordered.select(request_line().alias("value")).write.mode("errorifexists").text(path)


def write_findings_text(findings: DataFrame, path: str, kind: str) -> None:
    """Write one finding table in its key-tab-count layout."""
    findings.select(finding_line(kind).alias("value")).write.mode("errorifexists").text(path)


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Raw log text (a file or a folder of files) as lines with an input-order `line_id`.

    `line_id` is (file path, split start, position within the split), taken
    on the scan itself, so it orders lines as delivered whatever the number of
    splits.  Its values depend on how the files are split: order by it, do
    not store it as an identifier.
    """
    lines = spark.read.text(path)
    seq = F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("pos"),
    )
    return lines.select(seq.alias("line_id"), "value")


def _refuse_malformed(parsed: DataFrame, path: str) -> None:
    bad = parsed.where(F.col("reason").isNotNull()).select("value", "reason").first()
    if bad is not None:
        raise ValueError(f"malformed line in {path} ({bad.reason}): {bad.value!r}")


def read_requests_text(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Read a request text folder back: line_id (input order) and the six fields.

    Malformed lines are left out, or with `strict` make the read fail.
    """
    parsed = parse_request_records(read_log(spark, path))
    if strict:
        _refuse_malformed(parsed, path)
    return parsed.where(F.col("reason").isNull()).select("line_id", *REQUEST_FIELDS)


def read_findings_text(spark: SparkSession, path: str, kind: str, strict: bool = False) -> DataFrame:
    """Read one finding text folder back into its typed layout.

    Malformed lines are left out, or with `strict` make the read fail.
    """
    keys, count = FINDING_LAYOUTS[kind]
    parsed = parse_finding_records(read_log(spark, path), F.lit(kind))
    if strict:
        _refuse_malformed(parsed, path)
    return parsed.where(F.col("reason").isNull()).select(*keys, F.col("count").alias(count))
