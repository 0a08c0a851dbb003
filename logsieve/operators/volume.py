"""Hourly volume of each site against the same hour of earlier weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsieve.operators.deliveries import request_timestamp, seconds_between

EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"
WEEK = 7 * 24


def unusual_hourly_volume(requests: DataFrame, weeks: int = 4) -> DataFrame:
    """Per sitename and hour: requests, and what the same hour of up to `weeks` earlier weeks lets expect.

    An hour belongs to a request's own time.  Earlier hours count from the site's
    first request on, with 0 if nothing came, so an outage has a row with no
    requests.  Nothing is reported after a site's last request.  Requests without a
    valid date and time are left out.

    Each hour's count is also handed on to the same hour of the weeks that follow, so
    one grouping compares them all.
    """
    at = seconds_between(F.expr(EPOCH), request_timestamp(F.col("log_date"), F.col("log_time")))
    hours = requests.select("sitename", F.floor(at / 3600).alias("hour")).where("hour is not null").groupBy(
        "sitename", "hour").agg(F.count("*").alias("n")).checkpoint()
    ahead = F.explode(F.sequence(F.lit(0), F.lit(weeks))).alias("ahead")
    compared = hours.select("sitename", "hour", "n", ahead).groupBy("sitename", (F.col("hour") + WEEK * F.col("ahead")).alias("hour")).agg(
        F.sum(F.when(F.col("ahead") == 0, F.col("n")).otherwise(0)).alias("requests"),
        F.sum(F.when(F.col("ahead") > 0, F.col("n")).otherwise(0)).alias("earlier"))
    span = hours.groupBy(F.col("sitename").alias("site")).agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
    known = F.least(F.lit(weeks), F.floor((F.col("hour") - F.col("first")) / WEEK)).cast("int")
    expected = F.when(known > 0, F.col("earlier") / known)
    shown = (F.expr(EPOCH) + F.expr("make_dt_interval(0, cast(hour as int))")).cast("string")
    return compared.join(span, F.col("sitename").eqNullSafe(F.col("site"))).where("hour <= last").select(
        "sitename", F.substring(shown, 1, 13).alias("hour"), "requests", known.alias("weeks"), expected.alias("expected"),
        F.when(expected > 0, F.col("requests") / expected).alias("ratio"))
