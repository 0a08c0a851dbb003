"""The normalized request feed: six-field records, replayed at times.

A feed record is `ip date time<TAB>url param status`, already normalized
upstream, so fields are taken as is (no lower-casing).  Rows sharing a
line_id are replays of one record and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsieve.functions.text import is_blank, split_ws, token

REQUEST_FIELDS = ["ip", "log_date", "log_time", "url", "param", "status"]


def parse_request_records(records: DataFrame) -> DataFrame:
    """Request records read as six fields, as is: adds `reason` ('blank', 'fields' or null)."""
    t = split_ws(F.col("value"))
    reason = F.when(is_blank(F.col("value")), F.lit("blank")).when(F.size(t) != 6, F.lit("fields"))
    return records.select(
        "*", reason.alias("reason"),
        *[F.when(F.size(t) == 6, token(t, i)).alias(c) for i, c in enumerate(REQUEST_FIELDS)],
    )



def distinct_records(records: DataFrame) -> DataFrame:
    """One row per line_id; replays are identical, so any copy stands for the record."""
    return records.dropDuplicates(["line_id"])


def load_request_feed(records: DataFrame) -> DataFrame:
    """Valid records as requests: line_id, feed_file, ip, log_date, log_time, url, param, status."""
    parsed = parse_request_records(distinct_records(records))
    return parsed.where(F.col("reason").isNull()).select("line_id", "feed_file", *REQUEST_FIELDS)


def validate_request_feed(records: DataFrame) -> DataFrame:
    """Records that are not six-field requests: line_id, value, reason ('blank' or 'fields')."""
    parsed = parse_request_records(distinct_records(records))
    return parsed.where(F.col("reason").isNotNull()).select("line_id", "value", "reason")
