"""Results do not depend on ANSI mode or the session time zone."""

from __future__ import annotations

import pytest
from logsieve.plans import findings, raw_log
from logsieve.plans import reference_sql as sql
from tests.conftest import duck, rows_of_duck, rows_of_spark, sf_dir

JOBS = [
    (raw_log.ip_scores, sql.IP_SCORES_SQL),
    (raw_log.rejected_lines, sql.REJECTED_LINES_SQL),
    (raw_log.late_lines, sql.LATE_LINES_SQL),
    (raw_log.delivery_lag_by_site, sql.DELIVERY_LAG_BY_SITE_SQL),
    (raw_log.verdict_history, sql.VERDICT_HISTORY_SQL),
    (findings.validate_finding_lines, sql.VALIDATE_FINDING_LINES_SQL),
]


@pytest.mark.parametrize("conf,value", [("spark.sql.ansi.enabled", "false"),
                                        ("spark.sql.session.timeZone", "America/New_York")])
def test_jobs_under_other_session_settings(spark, conf, value):
    tables_dir = sf_dir("sf0.01")
    before = spark.conf.get(conf)
    spark.conf.set(conf, value)
    try:
        for job, query in JOBS:
            assert rows_of_spark(job(spark, tables_dir)) == rows_of_duck(duck(tables_dir), query), job.__name__
    finally:
        spark.conf.set(conf, before)
