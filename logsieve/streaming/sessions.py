"""Client sessions from arriving log lines: final ones, ones still open, and lines that came too late.

The watermark is the latest request time of all earlier batches, less the
lateness allowed.  A session whose idle gap ended before the watermark can't
grow any more: it is final and leaves the state.  Lines from before the
watermark are set aside, never dropped.  Each micro-batch reads only the open
sessions that the batch before it left, so its cost follows the clients active
now and not the stream's history.

A batch writes its results to new folders and records them last.  One that is
stopped before its record runs again and its earlier files are never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsieve.functions.text import date_time
from logsieve.operators.deliveries import request_timestamp, seconds_between
from logsieve.operators.feed import REQUEST_FIELDS
from logsieve.operators.sessions import DEFAULT_IDLE_GAP, EPOCH
from logsieve.session import join
from logsieve.sources.store import read_optional_parquet

DEFAULT_LATENESS = 86_400
SESSIONS = "ip string, first long, last long, first_seen string, last_seen string, requests long"
LATE = "line_id long, " + ", ".join(f"{c} string" for c in REQUEST_FIELDS)
RECORDS = "epoch long, part string, newest long"


def merged(parts: DataFrame, gap: int) -> DataFrame:
    """Join each client's `parts` (rows of SESSIONS) that are at most `gap` seconds apart."""
    in_order = Window.partitionBy("ip").orderBy("first", "last")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("first") - reached > gap, F.lit(True)).cast("int")
    return parts.withColumn("starts", starts).withColumn("nth", F.sum("starts").over(in_order)).groupBy("ip", "nth").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"), F.sum("requests").alias("requests")).drop("nth")


class SessionTable:
    """Sessions under `root`, moved on by micro-batches of requests."""

    def __init__(self, spark: SparkSession, root: str, gap: int = DEFAULT_IDLE_GAP, lateness: int = DEFAULT_LATENESS):
        self.spark, self.root, self.gap, self.lateness = spark, root, gap, lateness

    def records(self) -> DataFrame:
        found = read_optional_parquet(self.spark, join(self.root, "records", "*"), RECORDS)
        return self.spark.createDataFrame([], RECORDS) if found is None else found

    def record(self, epoch: int, part: str, newest: int | None) -> None:
        self.spark.createDataFrame([(epoch, part, newest)], RECORDS).coalesce(1).write.parquet(join(self.root, "records", part))

    def _stored(self, kind: str, schema: str) -> DataFrame:
        """Rows of `kind` that recorded batches wrote, with their part."""
        found = read_optional_parquet(self.spark, join(self.root, kind), f"{schema}, part string")
        if found is None:
            return self.spark.createDataFrame([], f"{schema}, part string")
        return found.join(self.records().select("part"), "part", "left_semi")

    def write(self, requests: DataFrame, epoch: int) -> None:
        """Take in one micro-batch; one that is recorded already changes nothing."""
        last = self.records().orderBy(F.desc("epoch")).first()
        if last and last.epoch >= epoch:
            return
        part = f"{epoch:012d}-{uuid.uuid4().hex[:8]}"
        at = seconds_between(F.expr(EPOCH), request_timestamp(F.col("log_date"), F.col("log_time")))
        timed = requests.withColumn("at", at).where(F.col("at").isNotNull())
        before = last.newest - self.lateness if last and last.newest is not None else None
        late = F.coalesce(F.col("at") < F.lit(before), F.lit(False))
        # Requests of one slot as long as the gap always share a session, so a flood is one row here.
        seen = date_time(F.col("log_date"), F.col("log_time"))
        slots = timed.groupBy("ip", F.floor(F.col("at") / max(self.gap, 1)).alias("slot"), late.alias("late")).agg(
            F.min("at").alias("first"), F.max("at").alias("last"), F.min(seen).alias("first_seen"),
            F.max(seen).alias("last_seen"), F.count(F.lit(1)).alias("requests")).drop("slot").checkpoint()
        newest, any_late = slots.agg(F.max("last"), F.max("late")).first()
        if any_late:
            timed.where(late).select("line_id", *REQUEST_FIELDS).write.parquet(join(self.root, "late", f"part={part}"))
        if last and last.newest is not None:
            newest = max(newest, last.newest) if newest is not None else last.newest
        known = slots.where(~F.col("late")).drop("late")
        if last:
            known = known.unionByName(self.spark.read.schema(SESSIONS).parquet(join(self.root, "open", f"part={last.part}")))
        sessions = merged(known, self.gap).checkpoint()
        final = F.coalesce(F.col("last") + self.gap < F.lit(newest) - self.lateness, F.lit(False))
        sessions.where(final).write.parquet(join(self.root, "final", f"part={part}"))
        sessions.where(~final).write.parquet(join(self.root, "open", f"part={part}"))
        self.record(epoch, part, newest)

    def sessions(self) -> DataFrame:
        """All sessions so far: ip, first_seen, last_seen, seconds, requests, final."""
        last = self.records().agg(F.max("part")).first()[0]
        rows = self._stored("final", SESSIONS).withColumn("final", F.lit(True)).unionByName(
            self._stored("open", SESSIONS).where(F.col("part") == F.lit(last)).withColumn("final", F.lit(False)))
        return rows.select("ip", "first_seen", "last_seen", (F.col("last") - F.col("first")).alias("seconds"), "requests", "final")

    def late(self) -> DataFrame:
        """The requests set aside because they came after their time was closed."""
        return self._stored("late", LATE).drop("part")
