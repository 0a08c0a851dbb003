"""Streaming jobs over arriving raw log lines and feed records.

Every job reads its source table as a file stream, runs until the input available
now is consumed, and returns its final result.  A micro-batch takes files up to
`BATCH_BYTES`, so that it keeps all cores busy, or `files_per_batch` files where that
is given.  Run a job again with the same `output` folder and it resumes from its
checkpoint, taking only files it has not seen.

Only sessions have a watermark.  Elsewhere late lines must count however late
they are.  Each micro-batch is therefore reduced by itself and stored, and counts of
the same key are put together on reading; no executor holds them in memory between
batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsieve.operators import detect, feed, normalize, rank, score
from logsieve.operators.feed import REQUEST_FIELDS
from logsieve.operators.sessions import DEFAULT_IDLE_GAP
from logsieve.session import join, run_folder
from logsieve.sources import tables
from logsieve.streaming.sessions import DEFAULT_LATENESS, SessionTable
from logsieve.streaming.sinks import ChangelogTable

_S, _L = T.StringType(), T.LongType()
#: Bytes of source files that one micro-batch takes, unless a number of files is given.
BATCH_BYTES = 256 << 20
#: Tasks for each core that read a micro-batch, where its files are large or many enough.
TASKS_PER_CORE = 4
MIN_TASKS = "spark.sql.files.minPartitionNum"


def line_stream(spark: SparkSession, source: str, schema: T.StructType,
                files_per_batch: int | None = None, parse_partitions: int | None = None) -> DataFrame:
    """A file stream over `source` (a table file, a folder of files, or a glob).

    A micro-batch of few files arrives in as many partitions as they have
    row groups; `parse_partitions` spreads each batch round-robin over that
    many tasks before parsing.  Leave it unset when batches span many files.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    stream = spark.readStream.schema(schema).option(*limit).parquet(source)
    return stream.repartition(parse_partitions) if parse_partitions else stream


def _source(tables_dir: str, name: str, source: str | None) -> str:
    """The stream source: `source` if given, else the stored table.

    The file stream source takes a folder or a glob, not a single file; a glob of
    the exact name matches the table either way, and nothing beside it.
    """
    path = tables.table_path(tables_dir, name)
    return source or f"{path[:-1]}[{path[-1]}]"


def _run(spark: SparkSession, query_builder, checkpoint: str) -> None:
    """Take in what is available now, in several tasks for each core.

    Left alone, Spark packs the files of a batch into about one task more than there
    are cores, and nearly all cores then wait for that one.
    """
    own = spark.conf.get(MIN_TASKS, None)
    if own is None:
        spark.conf.set(MIN_TASKS, str(TASKS_PER_CORE * spark.sparkContext.defaultParallelism))
    try:
        query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    finally:
        if own is None:
            spark.conf.unset(MIN_TASKS)


def _requests_stream(spark: SparkSession, tables_dir: str, source: str | None,
                     files_per_batch: int | None, parse_partitions: int | None = None) -> DataFrame:
    lines = line_stream(spark, _source(tables_dir, "access_lines", source), tables.ACCESS_LINES,
                        files_per_batch, parse_partitions)
    return normalize.normalize_requests(lines)


REQUEST_SCHEMA = T.StructType([T.StructField("line_id", _L)] + [T.StructField(c, _S) for c in REQUEST_FIELDS])


def stream_normalize_lines(spark: SparkSession, tables_dir: str, output: str | None = None,
                           source: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Parse arriving raw lines into the request table, rejected lines to their own partition.

    Spark's file sink commits each micro-batch in its metadata log, so every
    line lands exactly once even across restarts.
    """
    output = output or run_folder(spark, "stream_normalize_lines")
    lines = line_stream(spark, _source(tables_dir, "access_lines", source), tables.ACCESS_LINES,
                        files_per_batch)
    classified = normalize.classify_lines(lines).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("request")).otherwise(F.lit("rejected")))
    _run(spark, classified.writeStream.format("parquet").partitionBy("outcome")
         .option("path", join(output, "lines")), join(output, "_checkpoint"))
    stored = spark.read.parquet(join(output, "lines"))
    return stored.where(F.col("outcome") == "request").select("line_id", *REQUEST_FIELDS)


def stream_injection_alerts(spark: SparkSession, tables_dir: str, output: str | None = None,
                            source: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Emit every arriving request whose query string carries the injection signature."""
    output = output or run_folder(spark, "stream_injection_alerts")
    alerts = detect.injection_requests(_requests_stream(spark, tables_dir, source, files_per_batch))
    _run(spark, alerts.writeStream.format("parquet").option("path", join(output, "alerts")),
         join(output, "_checkpoint"))
    return spark.read.parquet(join(output, "alerts")).select("line_id", *REQUEST_FIELDS)


def stream_request_feed(spark: SparkSession, tables_dir: str, output: str | None = None,
                        source: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Load the feed as it arrives, each line_id once despite replays in later batches.

    Streaming de-duplication on line_id keeps one state entry per record seen.
    """
    output = output or run_folder(spark, "stream_request_feed")
    records = line_stream(spark, _source(tables_dir, "request_lines", source), tables.REQUEST_LINES,
                          files_per_batch)
    parsed = feed.parse_request_records(records.dropDuplicates(["line_id"])).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("request")).otherwise(F.lit("invalid")))
    _run(spark, parsed.writeStream.format("parquet").partitionBy("outcome")
         .option("path", join(output, "records")), join(output, "_checkpoint"))
    stored = spark.read.parquet(join(output, "records"))
    return stored.where(F.col("outcome") == "request").select("line_id", "feed_file", *REQUEST_FIELDS)


RATE_SCHEMA = T.StructType([T.StructField(c, _S) for c in detect.SECOND_KEY] + [T.StructField("requests", _L)])


def _rates_table(spark: SparkSession, output: str) -> ChangelogTable:
    return ChangelogTable(spark, join(output, "rates"), detect.SECOND_KEY, RATE_SCHEMA, merge={"requests": F.sum})


def _rates(requests: DataFrame) -> DataFrame:
    return requests.groupBy(*detect.SECOND_KEY).agg(F.count(F.lit(1)).alias("requests"))


def stream_request_rates(spark: SparkSession, tables_dir: str, output: str | None = None,
                         source: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Per-client, per-second request counts, updated as lines arrive (late ones included)."""
    output = output or run_folder(spark, "stream_request_rates")
    table = _rates_table(spark, output)
    requests = _requests_stream(spark, tables_dir, source, files_per_batch)
    _run(spark, requests.writeStream.foreachBatch(lambda batch, epoch_id: table.write(_rates(batch), epoch_id)),
         join(output, "_checkpoint"))
    return table.current()


def stream_burst_alerts(spark: SparkSession, tables_dir: str, output: str | None = None,
                        source: str | None = None, files_per_batch: int | None = None,
                        threshold: int = detect.DEFAULT_BURST_THRESHOLD) -> DataFrame:
    """Alert once per client-second whose requests exceed the threshold.

    Each micro-batch appends to the alert log only keys not alerted before,
    and keeps the burst table's counts current.  Counts only grow, so a key
    over the threshold stays over it.
    """
    output = output or run_folder(spark, "stream_burst_alerts")
    rates = _rates_table(spark, output)
    bursts = ChangelogTable(spark, join(output, "bursts"), detect.SECOND_KEY, RATE_SCHEMA)
    alerts = ChangelogTable(spark, join(output, "alerts"), detect.SECOND_KEY, RATE_SCHEMA)

    def publish(batch: DataFrame, epoch_id: int) -> None:
        # The batch's counts are stored and read again; keep them so the lines are parsed once.
        fresh = _rates(batch).persist()
        rates.write(fresh, epoch_id)
        totals = fresh
        if epoch_id > 0:
            # Earlier counts are read only for the dates that this batch touches.
            first, last = fresh.agg(F.min("log_date"), F.max("log_date")).first()
            totals = rates.current().where(F.col("log_date").between(F.lit(first), F.lit(last))).join(
                fresh.select(*detect.SECOND_KEY), detect.SECOND_KEY, "left_semi")
        over = totals.where(F.col("requests") > F.lit(threshold)).persist()
        try:
            if not alerts.is_committed(epoch_id):
                new = over.join(alerts.current().select(*detect.SECOND_KEY), detect.SECOND_KEY, "left_anti")
                alerts.write(new, epoch_id)
            bursts.write(over, epoch_id)
        finally:
            over.unpersist()
            fresh.unpersist()

    requests = _requests_stream(spark, tables_dir, source, files_per_batch)
    _run(spark, requests.writeStream.foreachBatch(publish), join(output, "_checkpoint"))
    return bursts.current()


STATS_SCHEMA = T.StructType(
    [T.StructField(c, _S) for c in detect.STATS_KEY]
    + [T.StructField(c, _L) for c in ("requests", "flagged", "errors", "successes",
                                      "first_error_seq", "last_success_seq")])
STATS_MERGE = {"requests": F.sum, "flagged": F.sum, "errors": F.sum, "successes": F.sum,
               "first_error_seq": F.min, "last_success_seq": F.max}


def _run_stats(spark: SparkSession, tables_dir: str, output: str, source: str | None,
               files_per_batch: int | None, after_batch=None,
               parse_partitions: int | None = None) -> ChangelogTable:
    """Keep per-(ip, second, url) statistics current; `after_batch(table, batch, epoch)` publishes."""
    table = ChangelogTable(spark, join(output, "stats"), detect.STATS_KEY, STATS_SCHEMA,
                           bucket_by=["ip"], merge=STATS_MERGE)

    def publish(requests: DataFrame, epoch_id: int) -> None:
        # The statistics feed the changelog and the publisher; keep them so the lines are parsed once.
        batch = detect.request_stats(requests).persist()
        try:
            table.write(batch, epoch_id)
            if after_batch is not None:
                after_batch(table, batch, epoch_id)
        finally:
            batch.unpersist()

    requests = _requests_stream(spark, tables_dir, source, files_per_batch, parse_partitions)
    _run(spark, requests.writeStream.foreachBatch(publish), join(output, "_checkpoint"))
    return table


RECOVERY_SCHEMA = T.StructType([T.StructField("ip", _S), T.StructField("url", _S),
                                T.StructField("errors", _L)])


def stream_error_recovery(spark: SparkSession, tables_dir: str, output: str | None = None,
                          source: str | None = None, files_per_batch: int | None = None,
        parse_partitions: int | None = None) -> DataFrame:
    """Client-URL pairs where a 200 follows a 500 in log order, tracked as lines arrive.

    What is kept are per-second statistics (counts and first/last sequence of
    500s and 200s), so the order is log order, not arrival order.
    """
    output = output or run_folder(spark, "stream_error_recovery")
    table = _run_stats(spark, tables_dir, output, source, files_per_batch,
                       parse_partitions=parse_partitions)
    return detect.error_then_success(table.current())


IP_SCORE_SCHEMA = T.StructType([T.StructField("ip", _S)] + [
    T.StructField(c, _L) for c in ("injection", "burst", "recovery", "score")])
URL_SCORE_SCHEMA = T.StructType([T.StructField("url", _S)] + [
    T.StructField(c, _L) for c in ("injection", "recovery", "score")])


def _ip_score_publisher(scores: ChangelogTable, threshold: int, top: ChangelogTable | None = None,
                        n: int = 10):
    def after(stats: ChangelogTable, batch: DataFrame, epoch_id: int) -> None:
        # Each table keeps its own commit record, so a replay completes what a stop left open.
        if not scores.is_committed(epoch_id):
            touched = batch.select("ip").distinct()
            if epoch_id == 0:
                # Nothing precedes the first epoch: its rows are the whole state.
                current = batch
            else:
                # Only the buckets of the clients this batch touched are read.
                current = stats.current(stats.buckets_of(touched)).join(touched, "ip", "left_semi")
            scores.write(score.ip_scores(current, threshold), epoch_id)
        if top is not None and not top.is_committed(epoch_id):
            best = rank.top_n(scores.current(), "ip", n).select(
                F.col("rank").cast("bigint").alias("rank"), "ip", "injection", "burst", "recovery", "score")
            top.write(best, epoch_id)
    return after


def stream_ip_scores(spark: SparkSession, tables_dir: str, output: str | None = None,
                     source: str | None = None, files_per_batch: int | None = None,
                     threshold: int = detect.DEFAULT_BURST_THRESHOLD,
        parse_partitions: int | None = None) -> DataFrame:
    """A score table keyed by ip, rescored for the clients each micro-batch touches."""
    output = output or run_folder(spark, "stream_ip_scores")
    scores = ChangelogTable(spark, join(output, "ip_scores"), ["ip"], IP_SCORE_SCHEMA)
    _run_stats(spark, tables_dir, output, source, files_per_batch, _ip_score_publisher(scores, threshold),
               parse_partitions)
    return scores.current()


def stream_url_scores(spark: SparkSession, tables_dir: str, output: str | None = None,
                      source: str | None = None, files_per_batch: int | None = None,
        parse_partitions: int | None = None) -> DataFrame:
    """A score table keyed by url, rescored for the URLs each micro-batch touches."""
    output = output or run_folder(spark, "stream_url_scores")
    scores = ChangelogTable(spark, join(output, "url_scores"), ["url"], URL_SCORE_SCHEMA)

    def after(stats: ChangelogTable, batch: DataFrame, epoch_id: int) -> None:
        if scores.is_committed(epoch_id):
            return
        touched = batch.select("url").distinct()
        # Nothing precedes the first epoch: its rows are the whole state.
        current = batch if epoch_id == 0 else stats.current().join(touched, "url", "left_semi")
        scores.write(score.url_scores(current), epoch_id)

    _run_stats(spark, tables_dir, output, source, files_per_batch, after, parse_partitions)
    return scores.current()


TOP_SCHEMA = T.StructType([T.StructField("rank", _L), T.StructField("ip", _S)] + [
    T.StructField(c, _L) for c in ("injection", "burst", "recovery", "score")])


def stream_top_ips(spark: SparkSession, tables_dir: str, output: str | None = None,
                   source: str | None = None, files_per_batch: int | None = None, n: int = 10,
        parse_partitions: int | None = None) -> DataFrame:
    """The top-n clients, republished after every micro-batch.

    The published list is keyed by rank; the latest batch's list is current.
    """
    output = output or run_folder(spark, "stream_top_ips")
    scores = ChangelogTable(spark, join(output, "ip_scores"), ["ip"], IP_SCORE_SCHEMA)
    top = ChangelogTable(spark, join(output, "top_ips"), ["rank"], TOP_SCHEMA)
    _run_stats(spark, tables_dir, output, source, files_per_batch,
               _ip_score_publisher(scores, detect.DEFAULT_BURST_THRESHOLD, top, n), parse_partitions)
    latest = top.changes()
    if latest is None:
        return spark.createDataFrame([], TOP_SCHEMA).select(F.col("rank").cast("int"), *TOP_SCHEMA.fieldNames()[1:])
    last_epoch = latest.agg(F.max("_epoch")).first()[0]
    return latest.where(F.col("_epoch") == last_epoch).select(
        F.col("rank").cast("int").alias("rank"), "ip", "injection", "burst", "recovery", "score")


def stream_sessions(spark: SparkSession, tables_dir: str, output: str | None = None,
                    source: str | None = None, files_per_batch: int | None = None,
                    gap: int = DEFAULT_IDLE_GAP, lateness: int = DEFAULT_LATENESS) -> DataFrame:
    """Sessions of each client as lines arrive; those that no line in time can change are final.

    Lines more than `lateness` seconds older than the newest line of earlier batches
    are set aside: `SessionTable.late` of the folder `sessions` in `output` lists them.
    """
    output = output or run_folder(spark, "stream_sessions")
    table = SessionTable(spark, join(output, "sessions"), gap, lateness)
    requests = _requests_stream(spark, tables_dir, source, files_per_batch)
    _run(spark, requests.writeStream.foreachBatch(table.write), join(output, "_checkpoint"))
    return table.sessions()
