"""Day and hour buckets, bounds and parsed timestamps do not depend on the session time zone."""

from __future__ import annotations

import pytest

from runscope import expected, jobs
from tests.conftest import norm_rows

TIME_QUERIES = ["daily_run_metrics", "hourly_run_volume", "error_summary", "retryable_error_rate",
                "rolling_run_metrics", "ingest_run_pages", "runs_in_window", "run_metrics", "stuck_runs",
                "run_activities", "late_updates"]


@pytest.mark.parametrize("name", TIME_QUERIES)
def test_results_are_the_same_in_another_time_zone(name, spark, duck, sample_dir):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = norm_rows([tuple(r) for r in getattr(jobs, name)(spark, sample_dir).collect()])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == norm_rows(duck.execute(expected.all_sql()[name]).fetchall())
