"""Sessions from the stream against plain answers, with stops, late lines and restarts."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta

import pytest
from logsieve.streaming import jobs
from logsieve.streaming.sessions import SessionTable
from tests.fixtures import TEMPLATE, lines_df

START = datetime(2024, 1, 1, 23, 59)


def split(times, gap):
    """Runs of sorted times without a longer pause than `gap`."""
    runs = []
    for t in sorted(times):
        if runs and t - runs[-1][-1] <= gap:
            runs[-1].append(t)
        else:
            runs.append([t])
    return runs


def test_late_lines_and_a_stop(spark, scratch, monkeypatch):
    """Clients, times and lines are made up for the test."""
    draw, gap, lateness = random.Random(4), 10, 30
    files = [[(draw.choice("abc"), 60 * k + draw.randrange(-60, 60)) for _ in range(40)] for k in range(5)]
    files[2] = []  # a file without requests
    on_time, late, newest = [], [], None
    for rows in files:
        for row in rows:
            (late if newest is not None and row[1] < newest - lateness else on_time).append(row)
        newest = max([t for _, t in rows] + ([] if newest is None else [newest]))
    text = lambda t: (START + timedelta(seconds=t)).strftime("%Y-%m-%d %H:%M:%S")
    want = sorted((ip, text(r[0]), text(r[-1]), r[-1] - r[0], len(r), r[-1] + gap < newest - lateness)
                  for ip in "abc" for r in split([t for i, t in on_time if i == ip], gap))

    source, output = os.path.join(scratch, "lines"), os.path.join(scratch, "out")
    record, stopped = SessionTable.record, []

    def failing(self, epoch, *rest):
        if epoch == 1 and not stopped:
            stopped.append(epoch)
            raise RuntimeError("stopped by the test")
        record(self, epoch, *rest)

    monkeypatch.setattr(SessionTable, "record", failing)
    run = lambda: jobs.stream_sessions(spark, "", output, os.path.join(source, "*", "*.parquet"), gap=gap, lateness=lateness)
    for k, rows in enumerate(files):
        lines = [(100 * k + n, TEMPLATE.format(date=text(t)[:10], time=text(t)[11:], url="/", param="-", ip=ip, status=200))
                 for n, (ip, t) in enumerate(rows)] + [(100 * k + 99, "#Fields: date time")]
        lines_df(spark, lines).coalesce(1).write.parquet(os.path.join(source, f"{k}"))
        if k == 1:
            with pytest.raises(Exception):
                run()
        got = run()
    assert sorted(map(tuple, got.collect())) == want and {r[-1] for r in want} == {True, False}
    aside = SessionTable(spark, os.path.join(output, "sessions")).late().collect()
    assert sorted((r.ip, f"{r.log_date} {r.log_time}") for r in aside) == sorted((ip, text(t)) for ip, t in late) and late
