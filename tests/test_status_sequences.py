"""Error-then-success decisions for one client-URL pair over status sequences."""

from __future__ import annotations

import pytest

from logsieve.operators import detect, normalize
from tests.fixtures import TEMPLATE, lines_df

SEQUENCES = [
    (["500", "200"], 1),
    (["200", "500", "200"], 1),
    (["500", "404", "500", "200"], 2),
    (["500", "500", "200", "500"], 3),
    (["200", "500"], None),
    (["500", "500"], None),
    (["503", "200"], None),
    (["500", "302"], None),
]


def _lines(statuses, times=None, dates=None, ids=None):
    rows = []
    for i, status in enumerate(statuses):
        rows.append(((ids or list(range(1, len(statuses) + 1)))[i], TEMPLATE.format(
            date=(dates or ["2024-01-01"] * len(statuses))[i],
            time=(times or ["10:00:00"] * len(statuses))[i],
            url="/x", param="-", ip="10.0.0.9", status=status)))
    return rows


def _errors(spark, rows):
    stats = detect.request_stats(normalize.normalize_requests(lines_df(spark, rows)))
    out = detect.error_then_success(stats).collect()
    return out[0].errors if out else None


@pytest.mark.parametrize("statuses,errors", SEQUENCES)
def test_sequence(spark, statuses, errors):
    assert _errors(spark, _lines(statuses)) == errors


def test_days_apart(spark):
    assert _errors(spark, _lines(["500", "200"], dates=["2024-01-01", "2024-01-09"])) == 1


def test_log_order_not_arrival_order(spark):
    # The 200 arrives first but happened a second later.
    rows = _lines(["200", "500"], times=["10:00:01", "10:00:00"])
    assert _errors(spark, rows) == 1
    # Same second: line order decides.
    assert _errors(spark, _lines(["200", "500"], ids=[2, 1])) == 1
    assert _errors(spark, _lines(["200", "500"], ids=[1, 2])) is None
