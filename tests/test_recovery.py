"""Inputs that used to be rare: quiet days in streams, repeated exports, short last pages, secrets in odd places."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from runscope import jobs
from runscope.functions import json as J
from runscope.functions import text as X
from runscope.functions.rows import distinct_rows
from runscope.operators.runs import current_runs
from runscope.plans import run_query as RQ
from runscope.schemas import ACTIVITY_RUNS, PIPELINE_RUNS, RUN_UPDATES
from runscope.sources.exports import merge_runs, run_exports
from runscope.sources.tables import read_table_stream
from runscope.streaming import jobs as SJ

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 1, tzinfo=UTC)


def run(run_id, status, hours, **more):
    row = {f.name: None for f in PIPELINE_RUNS.fields} | {"run_id": run_id, "pipeline_name": "p", "status": status,
                                                          "last_updated": T0 + dt.timedelta(hours=hours)}
    return tuple((row | more).values())


def test_streams_survive_days_without_failures_or_closed_windows(spark):
    base, root = tempfile.mkdtemp(prefix="days-"), tempfile.mkdtemp(prefix="days-")
    os.makedirs(f"{base}/run_updates.parquet")
    days = [["Queued"], ["Succeeded"], ["Failed", "Succeeded"], ["Queued"], ["Failed"], ["Succeeded"], ["Succeeded"], ["Failed"]]
    for day, statuses in enumerate(days):
        rows = []
        for i, status in enumerate(statuses):
            row = {f.name: None for f in RUN_UPDATES.fields} | {
                "seq": day * 10 + i, "run_id": f"r{day}-{i}", "pipeline_name": "p", "status": status, "duration_ms": 5,
                "last_updated": T0 + dt.timedelta(days=day), "ingested_at": T0 + dt.timedelta(days=day)}
            rows.append(tuple(row.values()))
        table = spark.createDataFrame(rows, RUN_UPDATES).toArrow()
        pq.write_table(table, f"{base}/run_updates.parquet/day-{day}.parquet")
        # each day starts all streams again from their checkpoints
        for name, start in (("metrics", SJ.start_run_metrics), ("alerts", SJ.start_failure_alerts), ("state", SJ.start_run_state)):
            start(read_table_stream(spark, base, "run_updates"), SJ.StreamTables(f"{root}/{name}")).awaitTermination()
    windows = SJ.read_run_metrics(spark, SJ.StreamTables(f"{root}/metrics")).collect()
    assert sorted((r.window_start.day, r.total_runs, r.failed_runs) for r in windows) == [
        (2, 1, 0), (3, 2, 1), (5, 1, 1), (6, 1, 0), (7, 1, 0), (8, 1, 1)]
    assert SJ.read_closed_windows(spark, SJ.StreamTables(f"{root}/metrics")).count() == 2
    assert {r.run_id for r in SJ.read_alerts(spark, SJ.StreamTables(f"{root}/alerts")).collect()} == {"r2-0", "r4-0", "r7-0"}
    changed = SJ.read_changed_runs(spark, SJ.StreamTables(f"{root}/state"))
    assert sorted(r.run_id for r in changed.collect()) == sorted(f"r{d}-{i}" for d, s in enumerate(days) for i in range(len(s)))


def test_a_second_export_into_the_same_table_leaves_one_row_per_run(spark):
    path = f"{tempfile.mkdtemp(prefix='exports-')}/runs"
    first = spark.createDataFrame([run("a", "InProgress", 1), run("b", "Succeeded", 2)], PIPELINE_RUNS)
    second = spark.createDataFrame([run("a", "Succeeded", 30), run("c", "Queued", 31)], PIPELINE_RUNS)
    for export in (first, second, second, first):
        merged = merge_runs(run_exports(export)[0], path)
    assert sorted((r.run_id, r.status) for r in merged.collect()) == [("a", "Succeeded"), ("b", "Succeeded"), ("c", "Queued")]


def test_a_second_activity_export_keeps_the_first_ones_rows(spark):
    out = tempfile.mkdtemp(prefix="exports-")

    def export(*rows):
        base = tempfile.mkdtemp(prefix="base-")
        data = [tuple(({f.name: None for f in ACTIVITY_RUNS.fields} | {"activity_run_id": i, "status": status, "duration_ms": ms,
                       "activity_run_start": start and T0 + dt.timedelta(hours=start)}).values()) for i, status, start, ms in rows]
        spark.createDataFrame(data, ACTIVITY_RUNS).write.parquet(f"{base}/activity_runs.parquet")
        return sorted((r.activity_run_id, r.status, r.run_date and r.run_date.day)
                      for r in jobs.ingest_activity_exports(spark, base, out).collect())

    assert export(("a", "Succeeded", 1, 5), ("q", "InProgress", None, None)) == [("a", "Succeeded", 1), ("q", "InProgress", None)]
    both = [("a", "Succeeded", 1), ("b", "Failed", 1), ("q", "Succeeded", 2)]
    assert export(("b", "Failed", 2, 5), ("q", "Succeeded", 30, 5)) == both
    assert export(("b", "Failed", 2, 5)) == both


@pytest.mark.parametrize("zone", ["Etc/GMT-2", "Etc/GMT+5"])
def test_pages_follow_each_other_in_any_process_time_zone(spark, zone, monkeypatch):
    runs = spark.createDataFrame([run(f"r{i:02d}", "Failed", i, run_start=T0 + dt.timedelta(minutes=i // 3)) for i in range(50)],
                                 PIPELINE_RUNS)
    monkeypatch.setenv("TZ", zone)
    time.tzset()
    try:
        order, token, seen = (("run_start", "DESC"),), None, []
        while True:
            query = RQ.RunQuery(order_by=order, page_size=20, continuation=token)
            page = RQ.apply(runs, query)
            seen += [r.run_id for r in page.orderBy("position").collect()]
            token = RQ.next_token(page, query)
            if token is None:
                break
    finally:
        monkeypatch.undo()
        time.tzset()
    assert seen == [f"r{i:02d}" for i in sorted(range(50), key=lambda i: (-(i // 3), i))]


def test_the_page_after_a_short_one_is_empty(spark):
    base = tempfile.mkdtemp(prefix="short-")
    spark.createDataFrame([run(f"r{i}", "Failed", i) for i in range(50)], PIPELINE_RUNS).write.parquet(f"{base}/pipeline_runs.parquet")
    assert jobs.page_runs(spark, base, pages=1).count() == 50
    seen, token = [], None
    while not seen or token:
        page, token = jobs.run_page(spark, base, token, page_size=20)
        seen += [r.position for r in page.orderBy("position").collect()]
    assert seen == list(range(1, 51))
    assert jobs.page_runs(spark, base, pages=2).count() == 0


def test_only_whole_texts_count_as_json(spark):
    # Made-up bodies, some broken on purpose.
    good = ["404", '"hi"', "null", "{}", '[1, {"a": "}"}]', ' {"a":1}\n', "true"]
    bad = ["404 Not Found", '{"a":1} x', '"hi" there', "", "1,2", "1],[2", "1}", "{", "<html>", "1]"]
    found = spark.createDataFrame([(t,) for t in good + bad], "t string").select("t", J.parse("t").isNotNull().alias("ok")).collect()
    assert {r.t for r in found if r.ok} == set(good)


def test_rows_that_differ_in_which_column_is_null_both_count(spark):
    rows = [("k", "{}", None, [None, "a"]), ("k", None, "{}", [None, "a"]), ("k", None, "{}", ["a"]), ("k", None, "{}", ["a"])]
    assert distinct_rows(spark.createDataFrame(rows, "k string, a string, b string, c array<string>"), ["k"]).count() == 3


def test_no_secret_is_left_in_parameters(spark):
    # Made-up secrets.
    secret, keys = 'tok"en/é1', ("sourceToken", "a.b")
    params = {"sourceToken": secret, "a.b": "dotted", "url": f"http://x?t={secret}&u=dotted", "deep": {"x": [secret]}, "n": None}
    text = json.dumps(params)[:-1] + ', "rate": 10.0, "on": true, "a": 1.50, "b": -1e3, "c": 1234567890123456789012, "d": "x 1.50"}'
    row = spark.createDataFrame([(text,)], "parameters string").select(
        X.masked_params_map("parameters", keys).alias("m"), X.masked_params_json("parameters", keys).alias("j")).first()
    assert row.m["sourceToken"] == row.m["a.b"] == "[hidden]" and row.m["n"] is None
    assert row.m["url"] == "http://x?t=[hidden]&u=[hidden]" and (row.m["rate"], row.m["on"]) == ("10.0", "true")
    assert [row.m[k] for k in "abcd"] == ["1.50", "-1e3", "1234567890123456789012", "x 1.50"]
    for shared in (json.dumps(row.m, ensure_ascii=False), row.j):
        assert secret not in shared and json.dumps(secret, ensure_ascii=False)[1:-1] not in shared and "dotted" not in shared
    assert json.loads(row.j)["deep"] == {"x": ["[hidden]"]}


def test_shared_history_writes_no_secrets(spark):
    base = tempfile.mkdtemp(prefix="share-")
    # Made-up secrets.
    rows = [run(f"r{i}", "Failed", i, parameters=json.dumps({"sourceToken": f"hush{i}x"}), message=f"bad hush{i}x") for i in range(9)]
    spark.createDataFrame(rows, PIPELINE_RUNS).write.parquet(f"{base}/pipeline_runs.parquet")
    shared = jobs.share_run_history(spark, base)
    folder = os.path.dirname(shared.inputFiles()[0].removeprefix("file://")).rpartition("/shared")[0]
    texts = [str(spark.read.parquet(f"{folder}/{name}").collect()) for name in os.listdir(folder)]
    assert shared.count() == 9 and not any("hush" in t for t in texts)


def test_newest_page_records_win(spark):
    def activity(i, status, **more):
        return {"activityRunId": i, "pipelineRunId": "r", "pipelineName": "p", "activityName": "a", "activityType": "Copy", "status": status} | more

    def artifact(name, **more):
        return {"name": name, "properties": {"v": 1}} | more

    # Made-up responses, some broken on purpose.
    bodies = [("activityRuns", 2, [activity("x", "Failed"), activity("x", "Succeeded", durationInMs=7)]),
              ("activityRuns", 1, [activity("x", "InProgress"), activity("y", "Odd"), activity("z", "Failed", durationInMs="7")]),
              ("datasets", 1, [artifact("d"), artifact("D"), artifact(None), artifact("t", properties="text")]),
              ("datasets", 2, [artifact("d", id="new")]), ("pipelines", 1, [artifact("d")])]
    rows = [(i, e, 0, T0 + dt.timedelta(hours=h), json.dumps({"value": v})) for i, (e, h, v) in enumerate(bodies)]
    rows += [(90, "activityRuns", 0, T0, '{"value": ['), (91, "datasets", 0, T0, "{}")]
    base = tempfile.mkdtemp(prefix="pages-")
    (spark.createDataFrame(rows, "page_id long, entity string, page_no int, fetched_at timestamp, body string")
     .write.parquet(f"{base}/resource_pages.parquet"))
    assert [(r.activity_run_id, r.status, r.duration_ms) for r in jobs.ingest_activity_pages(spark, base).collect()] == [("x", "Succeeded", 7)]
    found = jobs.ingest_artifact_pages(spark, base).collect()
    assert sorted((r.kind, r["name"], r.id or "") for r in found) == [("datasets", "D", ""), ("datasets", "d", "new"), ("pipelines", "d", "")]


def test_merging_keeps_what_current_runs_would(spark):
    runs = spark.createDataFrame([run("a", "Failed", 5), run("a", "Queued", 1)], PIPELINE_RUNS)
    assert [r.status for r in current_runs(runs.where(F.lit(True))).collect()] == ["Failed"]
