"""Archived detector findings: parsing, validation and scores.

Each archived line is one finding as text, in the layout of its kind:
detector `ip date time url<TAB>hits`, counter `ip date time<TAB>requests`,
state `ip url<TAB>errors`.  Every valid line counts, repeated ones too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsieve.functions.text import decimal_count, split_ws, token
from logsieve.operators.detect import DEFAULT_BURST_THRESHOLD

# Key columns of each finding layout, in text order, and its count column.
FINDING_LAYOUTS = {
    "detector": (["ip", "log_date", "log_time", "url"], "hits"),
    "counter": (["ip", "log_date", "log_time"], "requests"),
    "state": (["ip", "url"], "errors"),
}
FINDING_KEY = ["kind", "ip", "log_date", "log_time", "url"]


def parse_finding_records(records: DataFrame, kind: Column) -> DataFrame:
    """Finding text read in its kind's layout.

    Adds `reason` ('fields' when the token count is wrong for the kind,
    'count' when the last token is not a decimal integer 0..2^63-1, else null)
    and the parsed ip, log_date, log_time, url and count (absent parts null).
    """
    t = split_ws(F.col("value"))
    n = F.size(t)
    expected = (
        F.when(kind == "detector", F.lit(5)).when(kind == "counter", F.lit(4))
        .when(kind == "state", F.lit(3))
    )
    count = decimal_count(F.element_at(t, -1))
    fields_ok = F.coalesce(n == expected, F.lit(False))
    reason = F.when(~fields_ok, F.lit("fields")).when(count.isNull(), F.lit("count"))
    ok = fields_ok & count.isNotNull()
    return records.select(
        "*",
        reason.alias("reason"),
        F.when(ok, token(t, 0)).alias("ip"),
        F.when(ok & kind.isin("detector", "counter"), token(t, 1)).alias("log_date"),
        F.when(ok & kind.isin("detector", "counter"), token(t, 2)).alias("log_time"),
        F.when(ok & (kind == "detector"), token(t, 3))
        .when(ok & (kind == "state"), token(t, 1)).alias("url"),
        F.when(ok, count).alias("count"),
    )



def parse_finding_lines(lines: DataFrame) -> DataFrame:
    """Valid archived lines as typed rows: line_id, kind, run_name, ip, log_date, log_time, url, count."""
    parsed = parse_finding_records(lines, F.col("kind"))
    return parsed.where(F.col("reason").isNull()).select(
        "line_id", "kind", "run_name", "ip", "log_date", "log_time", "url", "count")


def validate_finding_lines(lines: DataFrame) -> DataFrame:
    """Archived lines that do not parse in their kind's layout: line_id, kind, value, reason."""
    parsed = parse_finding_records(lines, F.col("kind"))
    return parsed.where(F.col("reason").isNotNull()).select("line_id", "kind", "value", "reason")


def findings_as_rows(injections: DataFrame, rates: DataFrame, recoveries: DataFrame) -> DataFrame:
    """The three detector tables as archive rows: kind, ip, log_date, log_time, url, count."""
    null = F.lit(None).cast("string")
    return (
        injections.select(F.lit("detector").alias("kind"), "ip", "log_date", "log_time", "url",
                          F.col("hits").alias("count"))
        .unionByName(rates.select(F.lit("counter").alias("kind"), "ip", "log_date", "log_time",
                                  null.alias("url"), F.col("requests").alias("count")))
        .unionByName(recoveries.select(F.lit("state").alias("kind"), "ip", null.alias("log_date"),
                                       null.alias("log_time"), "url", F.col("errors").alias("count")))
    )


def _key_rows(parsed: DataFrame, threshold: int) -> DataFrame:
    """Archive lines that name a key: detector and state lines, counter lines over the threshold."""
    return parsed.where(
        F.col("kind").isin("detector", "state")
        | ((F.col("kind") == "counter") & (F.col("count") > F.lit(threshold))))


def archive_ip_scores(parsed: DataFrame, threshold: int = DEFAULT_BURST_THRESHOLD) -> DataFrame:
    """Per ip named by the archive: injection (detector hits), burst (counter lines over
    the threshold), recovery (state errors) and their sum."""
    kind = F.col("kind")
    return _key_rows(parsed, threshold).groupBy("ip").agg(
        F.coalesce(F.sum(F.when(kind == "detector", F.col("count"))), F.lit(0)).cast("bigint").alias("injection"),
        F.count_if(kind == "counter").alias("burst"),
        F.coalesce(F.sum(F.when(kind == "state", F.col("count"))), F.lit(0)).cast("bigint").alias("recovery"),
    ).withColumn("score", F.col("injection") + F.col("burst") + F.col("recovery"))


def archive_url_scores(parsed: DataFrame) -> DataFrame:
    """Per url named by a detector or state line: injection, recovery, score (burst 0)."""
    kind = F.col("kind")
    return parsed.where(kind.isin("detector", "state")).groupBy("url").agg(
        F.coalesce(F.sum(F.when(kind == "detector", F.col("count"))), F.lit(0)).cast("bigint").alias("injection"),
        F.lit(0).cast("bigint").alias("burst"),
        F.coalesce(F.sum(F.when(kind == "state", F.col("count"))), F.lit(0)).cast("bigint").alias("recovery"),
    ).withColumn("score", F.col("injection") + F.col("recovery"))
