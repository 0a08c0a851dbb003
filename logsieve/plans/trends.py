"""Jobs that compare periods: distinct clients of any dates, and hours with the same hour of earlier weeks."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.operators import approx, deliveries, normalize, volume
from logsieve.plans import raw_log
from logsieve.session import join, run_folder
from logsieve.sources import tables

SKETCHES = "log_date date, clients binary"


def add_client_sketches(requests: DataFrame, store: str) -> None:
    """Add the requests' clients to the stored summaries of their dates.

    Requests may be added again, or in any portions: summaries of a date merge into
    the same one.
    """
    approx.daily_client_sketches(requests).write.mode("errorifexists").parquet(join(store, "client_sketches", f"part={uuid.uuid4().hex}"))


def distinct_clients(spark: SparkSession, store: str, periods: list[tuple[date, int]] | None = None) -> DataFrame:
    """Distinct clients of each period (last date, days), from the stored summaries alone.

    By default the periods are the 1, 7 and 28 days that end on each stored date.
    """
    sketches = spark.read.schema(SKETCHES).parquet(join(store, "client_sketches"))
    if periods is None:
        days = F.explode(F.array(*map(F.lit, (1, 7, 28)))).alias("days")
        asked = sketches.select(F.col("log_date").alias("last_date")).distinct().select("last_date", days)
    else:
        asked = spark.createDataFrame(periods, "last_date date, days int")
    return approx.clients_by_period(sketches, asked)


def distinct_clients_by_period(spark: SparkSession, tables_dir: str, store: str | None = None,
                               periods: list[tuple[date, int]] | None = None) -> DataFrame:
    """Summarize the raw log's clients by date in `store`, then answer the periods from there."""
    store = store or run_folder(spark, "distinct_clients_by_period")
    add_client_sketches(raw_log.requests(spark, tables_dir), store)
    return distinct_clients(spark, store, periods)


def unusual_hourly_volume(spark: SparkSession, tables_dir: str, weeks: int = 4) -> DataFrame:
    """Each site's hourly requests, every log file once, against the same hour of earlier weeks."""
    listed = tables.log_deliveries(spark, tables_dir)
    firsts = listed.join(deliveries.first_deliveries(listed).select("delivery_id"), "delivery_id", "left_semi").select("delivery_id", "sitename")
    requests = normalize.normalize_requests(tables.access_lines(spark, tables_dir), keep=["delivery_id"])
    return volume.unusual_hourly_volume(requests.join(firsts, "delivery_id"), weeks)
