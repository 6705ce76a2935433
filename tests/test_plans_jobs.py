"""Critical paths, outage impact and the nightly refresh on hand-made and sample data."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F

from runscope import jobs
from runscope.operators.graph import linked_service_impact
from runscope.plans.critical_path import run_critical_path
from runscope.schemas import ACTIVITY_RUNS, ARTIFACTS, PIPELINE_RUNS
from runscope.sources.tables import read_table

UTC = dt.timezone.utc


def t(minute):
    return dt.datetime(2026, 4, 1, 10, minute, tzinfo=UTC)


def test_critical_path_follows_the_latest_prerequisite(spark):
    acts = [{"name": "extract", "type": "Copy", "dependsOn": []},
            {"name": "lookup", "type": "Lookup", "dependsOn": []},
            {"name": "transform", "type": "Notebook",
             "dependsOn": [{"activity": "extract"}, {"activity": "lookup"}]},
            {"name": "notify", "type": "Web", "dependsOn": [{"activity": "transform"}]},
            {"name": "side", "type": "Wait", "dependsOn": [{"activity": "extract"}]}]
    catalog = spark.createDataFrame([("/ws/pipelines/p", "pipelines", "p", "Workspace/pipelines",
                                      json.dumps({"activities": acts}), None)], ARTIFACTS)

    def run(rid, name, start, end, retry=""):
        return ("p", rid, name, "T", f"{rid}-{name}{retry}", None, "Succeeded", t(start), t(end),
                (end - start) * 60000, None, None, None, None)
    rows = [run("r1", "extract", 0, 5), run("r1", "lookup", 0, 8), run("r1", "transform", 9, 20),
            run("r1", "notify", 21, 22), run("r1", "side", 6, 30),
            run("r2", "extract", 0, 9), run("r2", "lookup", 0, 3), run("r2", "transform", 10, 12),
            run("r2", "transform", 12, 14, "-retry"), run("r2", "notify", 15, 16)]
    path = run_critical_path(spark.createDataFrame(rows, ACTIVITY_RUNS), catalog)
    got = {}
    for r in path.orderBy("run_id", "step").collect():
        got.setdefault(r["run_id"], []).append(r["activity_name"])
    assert got["r1"] == ["side", "extract"]  # side ended last; its only prerequisite is extract
    assert got["r2"] == ["notify", "transform", "extract"]  # extract ended after lookup
    retry = [r["activity_run_id"] for r in path.collect() if r["activity_name"] == "transform"]
    assert retry == ["r2-transform-retry"]


def test_critical_path_moves_each_execution_once(spark, sample_dir):
    """However long the paths are, executions aren't joined step by step."""
    plan = jobs.run_critical_path(spark, sample_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RepartitionByExpression") == 1 and plan.count("activity_run_end") > 0 and "LogicalRDD" not in plan


def test_linked_service_impact(spark):
    def pipe(name, acts):
        return (f"/ws/pipelines/{name}", "pipelines", name, "T", json.dumps({"activities": acts}), None)
    catalog = spark.createDataFrame([
        pipe("parent", [{"name": "call", "type": "ExecutePipeline",
                         "typeProperties": {"pipeline": {"referenceName": "child"}}}]),
        pipe("child", [{"name": "copy", "type": "Copy", "inputs": [{"referenceName": "ds"}]}]),
        pipe("other", [{"name": "q", "type": "Lookup", "linkedServiceName": {"referenceName": "ls_b"}}]),
        ("/ws/datasets/ds", "datasets", "ds", "T", json.dumps({"linkedServiceName": {"referenceName": "ls_a"}}), None),
        ("/ws/linkedServices/ls_a", "linkedServices", "ls_a", "T", "{}", None),
        ("/ws/linkedServices/ls_b", "linkedServices", "ls_b", "T", "{}", None),
        ("/ws/linkedServices/ls_c", "linkedServices", "ls_c", "T", "{}", None)], ARTIFACTS)

    def r(rid, name, status):
        return (rid, None, name, None, None, None, None, status, None, t(0), None, None, None)
    runs = spark.createDataFrame([r("1", "parent", "Failed"), r("1", "parent", "Failed"), r("2", "child", "Failed"),
                                  r("2", "child", "Succeeded"), r("3", "child", "Succeeded"),
                                  r("4", "other", "Failed"), r("5", "Parent", "Failed")], PIPELINE_RUNS)
    got = {x["linked_service"]: (x["pipelines"], x["failed_runs"])
           for x in linked_service_impact(catalog, runs).collect()}
    assert got == {"ls_a": (2, 2), "ls_b": (1, 1), "ls_c": (0, 0)}


def test_nightly_refresh_writes_every_table(spark, sample_dir):
    summary = {r["table"]: r["rows"] for r in jobs.nightly_monitoring_refresh(spark, sample_dir).collect()}
    assert summary["runs"] == jobs.ingest_run_exports(spark, sample_dir).count()
    assert summary["run_state"] == jobs.current_run_state(spark, sample_dir).count()
    assert summary["shared_run_history"] == summary["runs"]
    assert summary["run_metrics_by_name"] == jobs.run_metrics_by_name(spark, sample_dir).count()
    assert summary["failure_drilldown"] == jobs.failure_drilldown(spark, sample_dir).count()
    assert all(v >= 0 for v in summary.values())


def test_a_second_night_leaves_each_run_and_activity_once(spark, sample_dir):
    base, out = tempfile.mkdtemp(prefix="night-"), tempfile.mkdtemp(prefix="night-")
    for name in ("trigger_runs", "api_errors", "run_updates"):
        read_table(spark, sample_dir, name).limit(50).write.parquet(f"{base}/{name}.parquet")
    runs, activities, pages = (read_table(spark, sample_dir, n) for n in ("pipeline_runs", "activity_runs", "list_pages"))
    # made-up response: a run that only pages know
    body = ('{"value": [{"runId": "only", "pipelineName": "p", "status": "Failed", "lastUpdated": "2026-04-02T00:00:00Z", '
            '"parameters": {"region": "eu"}, "annotations": ["x"], "runDimension": {"k": "v"}}]}')
    page = pages.limit(1).withColumn("entity", F.lit("pipelineRuns")).withColumn("body", F.lit(body))
    night = F.timestamp_add("DAY", F.lit(1), F.lit("2026-04-01").cast("timestamp"))
    some = runs.where("last_updated >= '2026-04-01' and last_updated < '2026-04-05'")
    for second in (False, True):
        # all but one of the first night's runs are updated on another day
        export = some.withColumn("last_updated", F.timestamp_add("DAY", F.lit(20 * second), "last_updated"))
        export.where(F.lit(second) | (F.col("last_updated") >= night)).write.mode("overwrite").parquet(f"{base}/pipeline_runs.parquet")
        activities.where(F.pmod(F.hash("activity_run_id"), F.lit(2)) == int(second)).write.mode("overwrite").parquet(f"{base}/activity_runs.parquet")
        (page if not second else page.limit(0)).write.mode("overwrite").parquet(f"{base}/list_pages.parquet")
        jobs.nightly_monitoring_refresh(spark, base, out)
    shared = spark.read.parquet(f"{out}/shared_run_history")
    assert shared.count() == shared.select("run_id").distinct().count() == some.select("run_id").distinct().count() + 1
    stored = spark.read.parquet(f"{out}/activities")
    assert stored.count() == activities.select("activity_run_id").distinct().count()
    only = spark.read.parquet(f"{out}/runs").where("run_id = 'only'").first()
    assert (only.parameters, only.annotations, only.run_dimension) == ('{"region":"eu"}', ["x"], {"k": "v"})
