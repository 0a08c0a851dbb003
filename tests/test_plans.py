"""Physical plans: no Python in the hot path, one scan per score table, pruned reads."""

from __future__ import annotations

from logsieve.plans import raw_log
from tests.conftest import sf_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scores_scan_the_log_once_without_python(spark):
    plan = _plan(raw_log.ip_scores(spark, sf_dir("sf0.001")))
    assert plan.count("FileScan parquet") == 1
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "ReadSchema: struct<line_id:bigint,value:string>" in plan


def test_detectors_stay_in_the_jvm(spark):
    for job in (raw_log.injection_counts, raw_log.request_rates, raw_log.error_then_success,
                raw_log.url_scores, raw_log.top_ips):
        plan = _plan(job(spark, sf_dir("sf0.001")))
        assert "Python" not in plan
