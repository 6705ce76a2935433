"""Physical plans: no Python in the hot path, filters and column pruning reach the Parquet scan."""

from __future__ import annotations

import pytest

from runscope import jobs
from runscope.functions import time as TM
from runscope.operators import runs as R
from runscope.sources.tables import read_table

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")

PLAIN_JOBS = ["run_metrics", "run_metrics_by_name", "daily_run_metrics", "recent_failed_runs", "latest_runs_all",
              "failure_drilldown", "failure_streaks", "activity_metrics_by_type", "approx_top_error_texts",
              "approx_active_names_daily", "classify_errors", "error_report", "extract_error_messages",
              "mask_parameters", "run_concurrency_peak", "trigger_run_reconciliation", "current_run_state",
              "late_updates", "search_artifacts", "notebook_cell_stats", "artifact_references"]


def plan_text(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAIN_JOBS)
def test_no_python_in_plans(name, spark, sample_dir):
    text = plan_text(getattr(jobs, name)(spark, sample_dir))
    assert not any(node in text for node in PYTHON_NODES)


def test_lower_time_bound_reaches_the_scan(spark, sample_dir):
    text = plan_text(jobs.run_metrics(spark, sample_dir))
    assert "GreaterThanOrEqual(last_updated" in text
    assert "message" not in text.split("ReadSchema")[1].split("\n")[0]
    runs = read_table(spark, sample_dir, "pipeline_runs")
    text = plan_text(R.current_runs_since(R.for_current(runs, "pipeline_name"), TM.hours_back("2026-05-01", 24)))
    assert "GreaterThanOrEqual(last_updated" in text


def test_activity_filters_reach_the_scan(spark, sample_dir):
    text = plan_text(jobs.run_activities(spark, sample_dir))
    assert "GreaterThanOrEqual(activity_run_start" in text and "LessThanOrEqual(activity_run_start" in text
    text = plan_text(jobs.failure_drilldown(spark, sample_dir))
    assert "EqualTo(status,Failed)" in text
