"""The nightly update: the same scores for any run sizes, stops and late lines."""

from __future__ import annotations

import os

import pytest

from logsieve.plans import nightly
from logsieve.sources import tables
from tests.conftest import sf_dir
from tests.plain_log import first_copies, requests_in


def plain_scores(tables_dir):
    """{ip: (injection, burst, recovery, score)} over the first copy of each log file."""
    kept, found = first_copies(tables_dir), {}
    seconds, pairs = {}, {}
    for r in (r for r in requests_in(tables_dir) if r.delivery_id in kept):
        found.setdefault(r.ip, [0, 0, 0])[0] += r.flagged
        seconds[r.ip, r.log_date, r.log_time] = seconds.get((r.ip, r.log_date, r.log_time), 0) + 1
        pairs.setdefault((r.ip, r.url), []).append(r.status)
    for (ip, *_), n in seconds.items():
        found[ip][1] += n > 100
    for (ip, _), statuses in pairs.items():
        if "500" in statuses and "200" in statuses[statuses.index("500"):]:
            found[ip][2] += statuses.count("500")
    return {(ip, *parts, sum(parts)) for ip, parts in found.items() if sum(parts)}


def rows(df):
    return {tuple(r) for r in df.select("ip", "injection", "burst", "recovery", "score").collect()}


def test_scores_do_not_depend_on_runs(spark, scratch, monkeypatch):
    folder = sf_dir("sf0.01")
    want = plain_scores(folder)
    assert rows(nightly.nightly_threat_update(spark, folder)) == want
    monkeypatch.setattr(nightly, "MERGE_EVERY", 2)
    store = os.path.join(scratch, "store")
    nightly.nightly_threat_update(spark, folder, store, most=5, runs=1)

    # A run that stops before its commit record must leave nothing behind that counts.
    with monkeypatch.context() as stopped:
        stopped.setattr(nightly.rank, "top_n", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            nightly.update_once(spark, folder, store, most=3)
    assert rows(nightly.nightly_threat_update(spark, folder, store, most=4)) == want
    top = nightly.current(spark, store, "top_ips").orderBy("rank").collect()
    assert [(r.ip, r.score) for r in top] == [(r[0], r[-1]) for r in sorted(want, key=lambda r: (-r[-1], r[0].encode()))[:10]]
    assert not nightly.update_once(spark, folder, store, most=3)


def test_no_deliveries(spark, scratch):
    for name in ("access_lines", "log_deliveries"):
        tables.read_table(spark, sf_dir("sf0.001"), name).limit(0).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    assert nightly.nightly_threat_update(spark, scratch).count() == 0
