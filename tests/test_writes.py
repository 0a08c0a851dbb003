"""Jobs that write: outputs, refusal to overwrite, round trips, resuming and idempotent reruns."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from logsieve.operators import detect, normalize
from logsieve.plans import findings, incremental, pipeline, raw_log
from logsieve.sources import tables, textio
from tests.conftest import sf_dir
from tests.fixtures import TEMPLATE


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_threat_scan_writes_its_tables(spark, scratch):
    out = os.path.join(scratch, "scan")
    top = pipeline.threat_scan(spark, sf_dir("sf0.001"), output=out, threshold=100, n=5)
    assert top.count() == 5
    for name in ("lines", "stats", "ip_scores", "url_scores", "top_ips", "top_urls"):
        assert os.path.isdir(os.path.join(out, name)), name
    rejected = spark.read.parquet(os.path.join(out, "lines")).where(F.col("outcome") == "rejected")
    assert _rows(rejected.select("line_id", "value", "reason")) == _rows(
        raw_log.rejected_lines(spark, sf_dir("sf0.001")))
    with pytest.raises(AnalysisException):
        pipeline.threat_scan(spark, sf_dir("sf0.001"), output=out)


def test_request_text_round_trip(spark, scratch):
    path = os.path.join(scratch, "requests")
    requests = normalize.normalize_requests(tables.access_lines(spark, sf_dir("sf0.001")))
    textio.write_requests_text(requests, path)
    back = textio.read_requests_text(spark, path)
    assert _rows(back.drop("line_id")) == _rows(requests.drop("line_id"))
    # Client and time order holds across the output files, in file-name order.
    files = sorted(f for f in os.listdir(path) if f.startswith("part-"))
    keys = []
    for f in files:
        with open(os.path.join(path, f), encoding="utf-8") as fh:
            keys += [line.split("\t")[0].split(" ") for line in fh.read().splitlines()]
    assert [k.encode() for k in map(" ".join, keys)] == sorted(k.encode() for k in map(" ".join, keys))


def test_finding_text_round_trip(spark, scratch):
    stats = detect.request_stats(normalize.normalize_requests(tables.access_lines(spark, sf_dir("sf0.001"))))
    for kind, df in (("detector", detect.injection_counts(stats)), ("counter", detect.request_rates(stats)),
                     ("state", detect.error_then_success(stats))):
        path = os.path.join(scratch, kind)
        textio.write_findings_text(df, path, kind)
        assert _rows(textio.read_findings_text(spark, path, kind)) == _rows(df)
        with pytest.raises(AnalysisException):
            textio.write_findings_text(df, path, kind)


def test_ingest_resumes_without_loss_or_repeat(spark, scratch):
    store = os.path.join(scratch, "ingest")
    tables_dir = sf_dir("sf0.01")
    first = incremental.ingest_log_deliveries(spark, tables_dir, store=store, batch_size=3, max_batches=1)
    partial = first.count()
    final = incremental.ingest_log_deliveries(spark, tables_dir, store=store, batch_size=5)
    whole = incremental.ingest_log_deliveries(spark, tables_dir, store=os.path.join(scratch, "one"),
                                              batch_size=1000)
    assert 0 < partial < final.count()
    assert final.count() == final.select("line_id").distinct().count()
    assert _rows(final) == _rows(whole)
    # Law: normalized rows minus those of re-sent copies.
    firsts = tables.log_deliveries(spark, tables_dir).groupBy("log_file").agg(F.min("delivery_id").alias("delivery_id"))
    expected = normalize.normalize_requests(tables.access_lines(spark, tables_dir), keep=["delivery_id"]) \
        .join(firsts, "delivery_id", "left_semi")
    assert final.count() == expected.count()


def test_many_small_deliveries_load_in_one_batch(spark, scratch):
    """Deliveries and lines are made up for the test; each batch costs a dozen jobs however few lines it has."""
    at = datetime(2024, 1, 1)
    rows = [(k, f"{k}.log", "site", "10.0.0.1", at, at) for k in range(100)]
    spark.createDataFrame(rows, tables.LOG_DELIVERIES).write.parquet(os.path.join(scratch, "log_deliveries.parquet"))
    line = TEMPLATE.format(date="2024-01-01", time="00:00:01", url="/", param="-", ip="a", status=200)
    spark.createDataFrame([(k, k, 1, line) for k in range(100)], tables.ACCESS_LINES).write.parquet(
        os.path.join(scratch, "access_lines.parquet"))
    store = os.path.join(scratch, "store")
    assert incremental.ingest_log_deliveries(spark, scratch, store=store).count() == 100
    assert len(os.listdir(os.path.join(store, "_progress"))) == 1


def test_backfill_replaces_only_its_dates(spark, scratch):
    store = os.path.join(scratch, "by_date")
    tables_dir = sf_dir("sf0.01")
    full = _rows(incremental.backfill_findings_by_date(spark, tables_dir, store=store))
    dates = sorted({r[1] for r in full})
    again = _rows(incremental.backfill_findings_by_date(spark, tables_dir, first=dates[1], last=dates[2],
                                                        store=store))
    assert again == full
    runs = {r.run for r in spark.read.parquet(os.path.join(store, "counter")).select("run").distinct().collect()}
    assert len(runs) == 2


def test_upsert_is_idempotent(spark, scratch):
    store = os.path.join(scratch, "scores")
    tables_dir = sf_dir("sf0.001")
    once = _rows(findings.upsert_ip_scores(spark, tables_dir, store=store, batch_id="b1"))
    twice = _rows(findings.upsert_ip_scores(spark, tables_dir, store=store, batch_id="b1"))
    assert once == twice
    fresh = {r.ip: r.score for r in raw_log.ip_scores(spark, tables_dir).collect()}
    third = {r.ip: r.fresh_score for r in findings.upsert_ip_scores(spark, tables_dir, store=store,
                                                                    batch_id="b2").collect()}
    assert all(third[ip] == 2 * s for ip, s in fresh.items())


def test_merge_findings_is_idempotent(spark, scratch):
    store = os.path.join(scratch, "archive")
    tables_dir = sf_dir("sf0.001")
    once = _rows(findings.merge_findings_archive(spark, tables_dir, store=store, batch_id="b1"))
    twice = _rows(findings.merge_findings_archive(spark, tables_dir, store=store, batch_id="b1"))
    assert once == twice


def test_normalize_access_log_sets_rejects_aside_and_writes_ordered_text(spark, scratch):
    out = os.path.join(scratch, "normalized")
    tables_dir = sf_dir("sf0.001")
    ordered = pipeline.normalize_access_log(spark, tables_dir, output=out)
    rejected = spark.read.parquet(os.path.join(out, "lines")).where(F.col("outcome") == "rejected")
    assert _rows(rejected.select("line_id", "value", "reason")) == _rows(raw_log.rejected_lines(spark, tables_dir))
    text = textio.read_requests_text(spark, os.path.join(out, "requests_text"))
    assert text.count() == ordered.count()
    keys = [(r.ip, r.log_date, r.log_time) for r in ordered.collect()]
    assert [tuple(x.encode() for x in k) for k in keys] == sorted(tuple(x.encode() for x in k) for k in keys)
    with pytest.raises(AnalysisException):
        pipeline.normalize_access_log(spark, tables_dir, output=out)


def test_pipeline_through_text_files_equals_table_pipeline(spark, scratch):
    """Raw lines written as text and read back score the same as the stored table."""
    from logsieve.operators import score

    tables_dir = sf_dir("sf0.01")
    path = os.path.join(scratch, "raw")
    lines = tables.access_lines(spark, tables_dir).where(F.col("value").isNotNull())
    lines.orderBy("line_id").select("value").write.text(path)
    from_text = normalize.normalize_requests(textio.read_log(spark, path))
    scores = score.ip_scores(detect.request_stats(from_text))
    assert _rows(scores) == _rows(raw_log.ip_scores(spark, tables_dir))


def test_strict_readers_refuse_malformed_text(spark, scratch):
    path = os.path.join(scratch, "bad")
    # Made-up finding lines: one valid, one with a count that is not a number.
    spark.createDataFrame([("10.0.0.1 /a\t3",), ("10.0.0.2 /b\tn/a",)], "value string") \
        .coalesce(1).write.text(path)
    assert textio.read_findings_text(spark, path, "state").count() == 1
    with pytest.raises(ValueError):
        textio.read_findings_text(spark, path, "state", strict=True)
    with pytest.raises(ValueError):
        textio.read_requests_text(spark, path, strict=True)


def test_scan_of_text_logs_matches_table_scan(spark, scratch):
    tables_dir = sf_dir("sf0.001")
    raw = os.path.join(scratch, "raw")
    tables.access_lines(spark, tables_dir).where(F.col("value").isNotNull()) \
        .orderBy("line_id").select("value").coalesce(1).write.text(raw)
    from_text = pipeline.scan_lines(textio.read_log(spark, raw), os.path.join(scratch, "text_scan"))
    from_table = pipeline.threat_scan(spark, tables_dir, output=os.path.join(scratch, "table_scan"))
    assert _rows(from_text) == _rows(from_table)
