"""The nightly update: new log files are added to stored findings, and scores follow.

A run takes deliveries that no earlier run has recorded, parses their lines and
stores what they add to two tables that merge by key: requests per client-second and
the state of each client-URL pair.  Counts add up and first and last places are
minima and maxima, so the stored findings are the same however the deliveries were
dealt to runs.

Everything a run writes lies in its own folder, which counts from the moment its
commit record is written.  A stopped run leaves no trace but an unused folder.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsieve.operators import deliveries, detect, rank
from logsieve.operators.normalize import REQUEST_COLUMNS
from logsieve.plans.pipeline import ACCEPTED, write_parsed_lines
from logsieve.session import join, run_folder
from logsieve.sources import tables
from logsieve.sources.store import read_optional_parquet

log = logging.getLogger(__name__)

COMMITS = "seq long, run string, whole boolean"
LINES = f"line_id long, {', '.join(f'{c} string' for c in REQUEST_COLUMNS)}, outcome string"
PROCESSED = "delivery_id long, log_file string, loaded boolean"
SCORES = "ip string, injection bigint, burst bigint, recovery bigint, score bigint"
#: Runs after which the stored findings are merged into one part.
MERGE_EVERY = 20

PAIR_KEY = ["ip", "url"]


def _commits(spark: SparkSession, store: str) -> list:
    """Committed runs, oldest first."""
    found = read_optional_parquet(spark, join(store, "_commits", "*"), T.StructType.fromDDL(COMMITS))
    return [] if found is None else sorted(found.collect(), key=lambda r: r.seq)


def _folders(store: str, commits: list, name: str) -> list[str]:
    """Folders of table `name` in the last run that holds all findings, and in the runs after it."""
    last = max((i for i, c in enumerate(commits) if c.whole), default=0)
    return [join(store, "runs", c.run, name) for c in commits[last:]]


def _merged_seconds(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*detect.SECOND_KEY).agg(F.sum("requests").alias("requests"))


def _merged_pairs(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*PAIR_KEY).agg(F.sum("flagged").alias("flagged"), F.sum("errors").alias("errors"),
                                       F.min("first_error").alias("first_error"), F.max("last_success").alias("last_success"))


def _scores(seconds: DataFrame, pairs: DataFrame, threshold: int) -> DataFrame:
    """Scores of the clients in merged findings; clients without a signal have no row."""
    none = F.lit(0).cast("bigint")
    bursts = detect.burst_seconds(seconds, threshold).select("ip", none.alias("injection"), F.lit(1).alias("burst"), none.alias("recovery"))
    recovered = F.when(F.col("first_error") < F.col("last_success"), F.col("errors")).otherwise(0)
    signals = pairs.select("ip", F.col("flagged").alias("injection"), none.alias("burst"), recovered.alias("recovery"))
    summed = bursts.unionByName(signals).groupBy("ip").agg(*[F.sum(c).cast("bigint").alias(c) for c in ("injection", "burst", "recovery")])
    return summed.withColumn("score", F.expr("injection + burst + recovery")).where("score > 0")


def pending_deliveries(spark: SparkSession, tables_dir: str, store: str, most: int) -> DataFrame:
    """The next deliveries without a record, in delivery_id order: delivery_id, log_file, loaded.

    loaded is false for re-sent copies: any delivery but the first of its log file.
    """
    listed = tables.log_deliveries(spark, tables_dir)
    commits = _commits(spark, store)
    pending = listed.select("delivery_id", "log_file")
    if commits:
        done = spark.read.schema(PROCESSED).parquet(*_folders(store, commits, "deliveries"))
        pending = pending.join(done.select("delivery_id"), "delivery_id", "left_anti")
    firsts = deliveries.first_deliveries(listed).select("delivery_id", F.lit(True).alias("first"))
    return pending.orderBy("delivery_id").limit(most).join(firsts, "delivery_id", "left").select(
        "delivery_id", "log_file", F.coalesce("first", F.lit(False)).alias("loaded"))


def update_once(spark: SparkSession, tables_dir: str, store: str, most: int, n: int = 10,
                threshold: int = detect.DEFAULT_BURST_THRESHOLD) -> bool:
    """One run over at most `most` new deliveries; False when there are none.

    Writes to `runs/<run>`: deliveries (what was taken), lines (requests and, apart,
    rejected lines with their reason), seconds and pairs (what the run adds to the
    findings), scores of all clients so far and top_ips, the n highest of them.
    """
    commits = _commits(spark, store)
    whole = len(commits) % MERGE_EVERY == 0
    run = f"{len(commits) + 1:08d}-{uuid.uuid4().hex[:10]}"
    folder = lambda name: join(store, "runs", run, name)

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.mode("errorifexists").parquet(folder(name))
        return spark.read.schema(rows.schema).parquet(folder(name))

    taken = written(pending_deliveries(spark, tables_dir, store, most), "new_deliveries")
    bounds = taken.agg(F.min("delivery_id"), F.max("delivery_id")).first()
    if bounds[1] is None:
        return False
    for row in taken.where("not loaded").toLocalIterator():
        log.warning("skipping re-sent log file %s (delivery %s)", row.log_file, row.delivery_id)
    # The id range reaches the Parquet scan, which skips row groups of other deliveries.
    lines = tables.access_lines(spark, tables_dir).where(F.col("delivery_id").between(*bounds)).join(
        taken.where("loaded").select("delivery_id"), "delivery_id", "left_semi")
    write_parsed_lines(lines, folder("lines"), keep=["delivery_id"])
    requests = spark.read.schema(LINES).parquet(folder("lines")).where(F.col("outcome") == ACCEPTED).select("line_id", *REQUEST_COLUMNS)
    stats = written(detect.request_stats(requests), "stats")

    earlier = lambda name, like: spark.read.schema(like.schema).parquet(*_folders(store, commits, name)) if commits else like.limit(0)
    seconds = detect.request_rates(stats)
    pairs = detect.recovery_state(stats).drop("recovered")
    if whole:
        seconds = _merged_seconds(seconds.unionByName(earlier("seconds", seconds)))
        pairs = _merged_pairs(pairs.unionByName(earlier("pairs", pairs)))
        taken = taken.unionByName(earlier("deliveries", taken))
    seconds, pairs = written(seconds, "seconds"), written(pairs, "pairs")
    written(taken, "deliveries")
    if whole:
        scores = _scores(seconds, pairs, threshold)
    else:
        # Only clients with new requests can have another score than after the last run.
        seen = written(seconds.select("ip").distinct(), "clients")
        theirs = lambda name, new: new.unionByName(earlier(name, new).join(seen, "ip", "left_semi"))
        scores = _scores(_merged_seconds(theirs("seconds", seconds)), _merged_pairs(theirs("pairs", pairs)), threshold)
        last = spark.read.schema(scores.schema).parquet(join(store, "runs", commits[-1].run, "scores"))
        scores = scores.unionByName(last.join(seen, "ip", "left_anti"))
    written(rank.top_n(written(scores, "scores"), "ip", n), "top_ips")
    record = spark.createDataFrame([(len(commits) + 1, run, whole)], COMMITS)
    record.coalesce(1).write.mode("errorifexists").parquet(join(store, "_commits", run))
    return True


def current(spark: SparkSession, store: str, name: str) -> DataFrame | None:
    """`scores` or `top_ips` as of the last committed run; None before the first."""
    commits = _commits(spark, store)
    return spark.read.parquet(join(store, "runs", commits[-1].run, name)) if commits else None


def nightly_threat_update(spark: SparkSession, tables_dir: str, store: str | None = None, most: int = 5000,
                          runs: int | None = None, threshold: int = detect.DEFAULT_BURST_THRESHOLD) -> DataFrame:
    """Add new deliveries to the findings in `store` and return all client scores.

    Runs over at most `most` deliveries each follow until none is left, or until
    `runs` have ended.  A later call with the same store goes on from there.
    """
    store = store or run_folder(spark, "nightly_threat_update")
    done = 0
    while (runs is None or done < runs) and update_once(spark, tables_dir, store, most, threshold=threshold):
        done += 1
    scores = current(spark, store, "scores")
    return spark.createDataFrame([], SCORES) if scores is None else scores
