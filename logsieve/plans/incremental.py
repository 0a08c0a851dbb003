"""Incremental loads: delivered log files batch by batch, and findings by log date.

Both keep their progress in the output store itself, so a stopped run can be
restarted with the same arguments and continues where it stopped, without
losing or repeating work.  Nothing already written is deleted or overwritten:
new data always goes to a new folder and becomes visible only when its
progress record is written.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsieve.operators import deliveries, detect, normalize, score
from logsieve.plans.pipeline import ACCEPTED, write_parsed_lines
from logsieve.session import join, run_folder
from logsieve.sources import tables
from logsieve.sources.store import VersionedTable, read_optional_parquet

log = logging.getLogger(__name__)

PROGRESS_SCHEMA = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("log_file", T.StringType()),
    T.StructField("loaded", T.BooleanType()),
    T.StructField("data", T.StringType()),
])

INGESTED_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("delivery_id", T.LongType()),
    T.StructField("log_file", T.StringType()),
    T.StructField("sitename", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("reason", T.StringType()),
    *[T.StructField(c, T.StringType()) for c in normalize.REQUEST_COLUMNS],
    T.StructField("batch", T.StringType()),
    T.StructField("outcome", T.StringType()),
])

INGESTED_COLUMNS = ["line_id", "delivery_id", "log_file", "sitename", "line_no",
                    *normalize.REQUEST_COLUMNS]


def _progress(spark: SparkSession, store: str) -> DataFrame | None:
    return read_optional_parquet(spark, join(store, "_progress", "*"), PROGRESS_SCHEMA)


def ingest_batch(spark: SparkSession, tables_dir: str, store: str, batch_size: int) -> int:
    """Load the next `batch_size` deliveries not yet recorded; returns how many were taken.

    Re-sent copies of a log file (any delivery but its lowest delivery_id) are
    recorded as skipped and logged.  The batch's lines are parsed and written
    to a new folder, then the batch's deliveries are recorded as processed in
    one progress record naming that folder.
    """
    all_deliveries = tables.log_deliveries(spark, tables_dir)
    done = _progress(spark, store)
    pending = all_deliveries if done is None else all_deliveries.join(
        done.select("delivery_id"), "delivery_id", "left_anti")
    bounds = pending.orderBy("delivery_id").limit(batch_size).agg(
        F.min("delivery_id"), F.max("delivery_id")).first()
    lower, upper = bounds[0], bounds[1]
    if upper is None:
        return 0
    batch = pending.where(F.col("delivery_id") <= F.lit(upper))
    firsts = deliveries.first_deliveries(all_deliveries).select(
        "delivery_id", F.lit(True).alias("loaded"))
    batch = batch.join(firsts, "delivery_id", "left").select(
        "delivery_id", "log_file", "sitename", F.coalesce(F.col("loaded"), F.lit(False)).alias("loaded"))
    tag = f"upto-{upper:012d}-{uuid.uuid4().hex[:8]}"
    data = join(store, "lines", f"batch={tag}")
    # The batch holds at most batch_size deliveries, so it is broadcast to pick their lines.
    loaded = F.broadcast(batch.where(F.col("loaded")).select("delivery_id", "log_file", "sitename"))
    # The id range reaches the Parquet scan, which skips row groups of other deliveries.
    in_range = F.col("delivery_id").between(F.lit(lower), F.lit(upper))
    lines = tables.access_lines(spark, tables_dir).where(in_range).join(loaded, "delivery_id")
    write_parsed_lines(lines, data, keep=["delivery_id", "log_file", "sitename", "line_no"])
    for row in batch.where(~F.col("loaded")).select("delivery_id", "log_file").collect():
        log.warning("skipping re-sent log file %s (delivery %s)", row.log_file, row.delivery_id)
    record = batch.select("delivery_id", "log_file", "loaded", F.lit(tag).alias("data"))
    record.coalesce(1).write.mode("errorifexists").parquet(join(store, "_progress", tag))
    return batch.count()


def ingested(spark: SparkSession, store: str, outcome: str = ACCEPTED) -> DataFrame | None:
    """The committed lines of the store (requests, or rejected lines with their reason)."""
    done = _progress(spark, store)
    if done is None:
        return None
    # Only batches with a progress record count; folders of a stopped attempt are ignored.
    committed = done.select(F.col("data").alias("batch")).distinct()
    parsed = (
        spark.read.schema(INGESTED_SCHEMA).parquet(join(store, "lines"))
        .join(committed, "batch", "left_semi")
        .where(F.col("outcome") == outcome).drop("outcome", "batch")
    )
    if outcome == ACCEPTED:
        return parsed.select(*INGESTED_COLUMNS)
    return parsed.select("line_id", "delivery_id", "log_file", "value", "reason")


def ingest_log_deliveries(spark: SparkSession, tables_dir: str, store: str | None = None,
                          batch_size: int = 5000, max_batches: int | None = None) -> DataFrame:
    """Load delivered log files in delivery_id order, once per log file, resumably.

    Runs batches until no delivery is pending (or `max_batches` ran) and
    returns the request table loaded so far.  Every batch looks through the deliveries
    and the progress so far, so many small batches cost more than their lines do.
    """
    store = store or run_folder(spark, "ingest_log_deliveries")
    runs = 0
    while max_batches is None or runs < max_batches:
        if ingest_batch(spark, tables_dir, store, batch_size) == 0:
            break
        runs += 1
    result = ingested(spark, store)
    if result is None:
        raise RuntimeError(f"no deliveries were found to ingest into {store}")
    return result


BACKFILL_KINDS = ("detector", "counter", "state")
_S, _L = T.StringType(), T.LongType()
BACKFILL_SCHEMAS = {
    kind: T.StructType([T.StructField(c, t) for c, t in cols] + [
        T.StructField("run", _S), T.StructField("log_date", _S)])
    for kind, cols in {
        "detector": [("ip", _S), ("log_time", _S), ("url", _S), ("hits", _L)],
        "counter": [("ip", _S), ("log_time", _S), ("requests", _L)],
        "state": [("ip", _S), ("url", _S), ("errors", _L)],
    }.items()
}
MANIFEST_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("log_date", T.StringType()),
    T.StructField("run", T.StringType()),
])


def daily_findings(requests: DataFrame) -> dict[str, DataFrame]:
    """The three finding tables computed per log date, with recovery pairs per date, from statistics stored once."""
    stats = detect.request_stats(requests).checkpoint()
    rollup = score.signal_rollup(stats, scope=("log_date",), order=("log_time",))
    pairs = rollup.where((F.col("level") == "pair") & F.col("recovered"))
    return {
        "detector": detect.injection_counts(stats),
        "counter": detect.request_rates(stats),
        "state": pairs.select("log_date", "ip", "url", F.col("errors").cast("bigint").alias("errors")),
    }


def backfill_findings_by_date(spark: SparkSession, tables_dir: str, first: str | None = None,
                              last: str | None = None, store: str | None = None) -> DataFrame:
    """Recompute the finding tables for log dates in [first, last] and swap them in.

    Findings are stored per kind, partitioned by run and log date.  A
    versioned manifest maps each (kind, log_date) to the run that currently
    holds it; a backfill writes a new run, then commits a manifest in which
    only the dates in range point to it.  Returns rows now stored per kind and date.
    """
    store = store or run_folder(spark, "findings_by_date")
    requests = normalize.normalize_requests(tables.access_lines(spark, tables_dir))
    in_range = F.lit(True)
    if first is not None:
        in_range = in_range & (F.col("log_date") >= F.lit(first))
    if last is not None:
        in_range = in_range & (F.col("log_date") <= F.lit(last))
    requests = requests.where(in_range)
    run = uuid.uuid4().hex[:12]
    for kind, df in daily_findings(requests).items():
        # Rows gather by date, large dates over several tasks, so that not every task writes a file per date.
        df.hint("rebalance", "log_date").write.mode("errorifexists").partitionBy("log_date").parquet(join(store, kind, f"run={run}"))
    fresh = None
    for kind in BACKFILL_KINDS:
        dates = read_optional_parquet(spark, join(store, kind), BACKFILL_SCHEMAS[kind])
        if dates is None:
            continue
        rows = dates.where(F.col("run") == run).select(F.lit(kind).alias("kind"), "log_date").distinct().withColumn("run", F.lit(run))
        fresh = rows if fresh is None else fresh.unionByName(rows)
    manifest = VersionedTable(spark, join(store, "_manifest"))
    current = manifest.current()
    if current is None:
        current = spark.createDataFrame([], MANIFEST_SCHEMA)
    kept = current.where(~in_range) if (first is not None or last is not None) else current.limit(0)
    new_manifest = kept.unionByName(fresh) if fresh is not None else kept
    manifest.commit(new_manifest, f"run={run}")
    return stored_counts(spark, store)


def stored_findings(spark: SparkSession, store: str, kind: str) -> DataFrame | None:
    """The currently stored rows of one kind, as selected by the manifest.

    The join on the partition columns (run, log_date) lets Spark prune
    partitions of superseded runs at scan time (dynamic partition pruning).
    """
    current = VersionedTable(spark, join(store, "_manifest")).current()
    data = read_optional_parquet(spark, join(store, kind), BACKFILL_SCHEMAS[kind])
    if current is None or data is None:
        return None
    pick = current.where(F.col("kind") == kind).select("run", "log_date")
    return data.join(pick, ["run", "log_date"], "left_semi")


def stored_counts(spark: SparkSession, store: str) -> DataFrame:
    counts = None
    for kind in BACKFILL_KINDS:
        rows = stored_findings(spark, store, kind)
        if rows is None:
            continue
        c = rows.groupBy("log_date").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(kind).alias("kind"), "log_date", "rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts
