"""Streams stopped and restarted part-way reach the batch results exactly once."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from logsieve.plans import raw_log
from logsieve.sources import tables
from logsieve.streaming import jobs as streams
from tests.conftest import sf_dir
from tests.fixtures import TEMPLATE, lines_df

PIECES = 4


@pytest.fixture(scope="module")
def pieces(spark, tmp_path_factory):
    """access_lines split into PIECES files by line_id range, each in its own folder."""
    root = str(tmp_path_factory.mktemp("lines"))
    lines = tables.access_lines(spark, sf_dir("sf0.001"))
    bounds = lines.agg(F.min("line_id"), F.max("line_id")).first()
    lo, hi = bounds[0], bounds[1] + 1
    step = (hi - lo + PIECES - 1) // PIECES
    for k in range(PIECES):
        part = lines.where((F.col("line_id") >= lo + k * step) & (F.col("line_id") < lo + (k + 1) * step))
        part.coalesce(1).write.parquet(os.path.join(root, f"piece-{k}"))
    return root


def _stage(root, stage_dir, upto):
    """Expose the first `upto` pieces in the stream's source folder."""
    for k in range(upto):
        link = os.path.join(stage_dir, f"piece-{k}")
        if not os.path.exists(link):
            os.symlink(os.path.join(root, f"piece-{k}"), link)


@pytest.mark.parametrize("job,batch", [
    (streams.stream_ip_scores, raw_log.ip_scores),
    (streams.stream_url_scores, raw_log.url_scores),
    (streams.stream_error_recovery, raw_log.error_then_success),
    (streams.stream_request_rates, raw_log.request_rates),
    (streams.stream_burst_alerts, raw_log.burst_seconds),
    (streams.stream_injection_alerts, raw_log.injection_requests),
    (streams.stream_normalize_lines, raw_log.requests),
    (streams.stream_top_ips, raw_log.top_ips),
])
def test_restart_reaches_batch_result(spark, pieces, scratch, job, batch):
    stage_dir = os.path.join(scratch, "source")
    os.makedirs(stage_dir)
    source = os.path.join(stage_dir, "*", "*.parquet")
    output = os.path.join(scratch, "out")
    _stage(pieces, stage_dir, 2)
    job(spark, "", output=output, source=source, files_per_batch=1)
    _stage(pieces, stage_dir, PIECES)
    # The second run resumes from the checkpoint and takes one new file per batch.
    final = job(spark, "", output=output, source=source, files_per_batch=1)
    expected = batch(spark, sf_dir("sf0.001"))
    cols = expected.columns
    assert sorted(map(tuple, final.select(*cols).collect())) == sorted(map(tuple, expected.collect()))


def test_burst_alerts_emit_each_key_once(spark, pieces, scratch):
    stage_dir = os.path.join(scratch, "source")
    os.makedirs(stage_dir)
    _stage(pieces, stage_dir, PIECES)
    output = os.path.join(scratch, "out")
    streams.stream_burst_alerts(spark, "", output=output, source=os.path.join(stage_dir, "*", "*.parquet"),
                                threshold=1, files_per_batch=1)
    alerts = spark.read.parquet(os.path.join(output, "alerts", "changes"))
    assert alerts.count() == alerts.select("ip", "log_date", "log_time").distinct().count()


def test_feed_replays_in_later_batches_count_once(spark, scratch):
    from logsieve.plans import feed

    records = tables.request_lines(spark, sf_dir("sf0.001"))
    ids = records.agg(F.min("line_id"), F.max("line_id")).first()
    middle = (ids[0] + ids[1]) // 2
    first = records.where(F.col("line_id") <= middle)
    # The second file repeats some first-file records, as a replaying feed does.
    second = records.where(F.col("line_id") > middle).unionByName(first.limit(25))
    source = os.path.join(scratch, "feed")
    first.coalesce(1).write.parquet(os.path.join(source, "a"))
    second.coalesce(1).write.parquet(os.path.join(source, "b"))
    out = streams.stream_request_feed(spark, "", output=os.path.join(scratch, "out"),
                                      source=os.path.join(source, "*", "*.parquet"), files_per_batch=1)
    expected = feed.feed_requests(spark, sf_dir("sf0.001"))
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, expected.select(*out.columns).collect()))


def test_small_files_share_a_batch_and_leave_no_state(spark, pieces, scratch):
    """One batch per file, or counts held by the executors, would let a long log take ever longer."""
    output = os.path.join(scratch, "out")
    streams.stream_request_rates(spark, "", output=output, source=os.path.join(pieces, "*", "*.parquet"))
    assert len([n for n in os.listdir(os.path.join(output, "_checkpoint", "commits")) if n.isdigit()]) == 1
    assert not os.path.exists(os.path.join(output, "_checkpoint", "state"))


def test_burst_spread_over_files_is_found(spark, scratch):
    """Clients and lines are made up for the test: no file alone holds enough requests of the second."""
    source = os.path.join(scratch, "lines")
    for k, n in enumerate([3, 1, 2]):
        lines = [(10 * k + i, TEMPLATE.format(date="2024-01-01", time="00:00:01", url="/", param="-", ip="a", status=200))
                 for i in range(n)]
        lines_df(spark, lines).coalesce(1).write.parquet(os.path.join(source, f"{k}"))
    got = streams.stream_burst_alerts(spark, "", os.path.join(scratch, "out"), os.path.join(source, "*", "*.parquet"),
                                      files_per_batch=1, threshold=4)
    assert [tuple(r) for r in got.collect()] == [("a", "2024-01-01", "00:00:01", 6)]


def test_files_of_a_batch_spread_over_many_tasks(spark, scratch, monkeypatch):
    """With about one task for each core, a last one would keep all other cores waiting."""
    source = os.path.join(scratch, "lines")
    lines_df(spark, [(i, TEMPLATE) for i in range(400)]).repartition(20).write.parquet(source)
    tasks, rates = [], streams._rates
    monkeypatch.setattr(streams, "_rates", lambda batch: tasks.append(batch.rdd.getNumPartitions()) or rates(batch))
    got = streams.stream_request_rates(spark, "", output=os.path.join(scratch, "out"), source=source)
    assert [r.requests for r in got.collect()] == [400]
    assert tasks == [20]
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None


def test_feed_files_share_a_batch(spark, scratch):
    """Every batch reports on all partitions of the ids seen, so one batch per file would flood the driver."""
    source, output = os.path.join(scratch, "feed"), os.path.join(scratch, "out")
    records = spark.createDataFrame([(i, "a", "made up for the test") for i in range(100)], tables.REQUEST_LINES)
    records.repartition(5).write.parquet(source)
    streams.stream_request_feed(spark, "", output=output, source=source)
    assert [n for n in os.listdir(os.path.join(output, "_checkpoint", "commits")) if n.isdigit()] == ["0"]
