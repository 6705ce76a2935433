"""Catalog versions, incidents, retries and the unified run history on small hand-made rows."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from runscope import jobs
from runscope.operators import changelog, incidents, versions
from runscope.schemas import ACTIVITY_ATTEMPTS, ACTIVITY_RUNS, ARTIFACT_VERSIONS, PIPELINE_RUNS

T0 = datetime(2026, 4, 1, 12)


def table(spark, schema, rows):
    """Rows given by some of their columns; the others are NULL."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def version(i, name, hours, properties, deleted=False):
    return dict(version_id=i, kind="pipelines", name=name, saved_at=T0 + timedelta(hours=hours), deleted=deleted, properties=properties)


def test_catalog_diff_compares_json_values(spark):
    rows = [version(1, "layout", 0, '{"a":1,"b":{"x":1,"y":[1,2]}}'), version(2, "layout", 5, '{ "b": {"y":[1,2],"x":1}, "a":1}'),
            version(3, "edited", 0, '{"a":1,"b":null,"c":[1,2]}'), version(4, "edited", 5, '{"a":1,"c":[2,1],"Z":0}'),
            version(5, "gone", 0, "{}"), version(6, "gone", 5, None, True), version(7, "new", 5, "{}"),
            version(8, "text", 0, None), version(9, "text", 5, "not json"), version(10, "null", 0, None), version(11, "null", 5, None),
            version(12, "tie", 5, "{}", True), version(13, "tie", 5, "{}"), version(13, "tie", 5, "{}")]
    df = table(spark, ARTIFACT_VERSIONS, rows)
    early, late = "2026-04-01 13:00:00", "2026-04-02 00:00:00"
    got = {r.name: (r.change, r.changed_keys) for r in versions.catalog_diff(df, early, late).collect()}
    assert got == {"edited": ("changed", ["Z", "b", "c"]), "gone": ("removed", None), "new": ("added", None),
                   "tie": ("added", None), "text": ("changed", None)}
    back = {r.name: r.change for r in versions.catalog_diff(df, late, early).collect()}
    assert back == {"edited": "changed", "gone": "added", "new": "removed", "tie": "removed", "text": "changed"}


def test_incidents_last_across_midnight_and_end_after_the_gap(spark):
    ends = [0, 60, 121, 690, 745, 800]  # minutes after noon; midnight is at 720
    rows = [dict(linked_service_name="ls", status="Failed", activity_run_end=T0 + timedelta(minutes=m), pipeline_run_id=f"r{m % 2}",
                 pipeline_name="p") for m in ends]
    found = incidents.linked_service_incidents(table(spark, ACTIVITY_RUNS, rows + rows[:2])).orderBy("incident_start").collect()
    assert [(r.failures, r.runs, r.pipelines) for r in found] == [(2, 1, 1), (1, 1, 1), (3, 2, 1)]


def test_retries_recover_the_failures_before_them(spark):
    def attempt(i, run, status, extra):
        return dict(attempt_id=i, activity_run_id=run, pipeline_name="p", activity_name="a", status=status, extra=extra)
    rows = [attempt(1, "x", "Failed", None), attempt(3, "x", "Succeeded", '{"retryAttempt":2}'), attempt(2, "x", "Failed", '{"retryAttempt":1}'),
            attempt(4, "y", "Failed", '{"retryAttempt":null}'), attempt(4, "y", "Failed", '{"retryAttempt":null}'), attempt(5, "y", "Failed", "{broken")]
    row = incidents.activity_retry_effect(table(spark, ACTIVITY_ATTEMPTS, rows)).first()
    assert (row.failed_attempts, row.recovered_attempts, row.recovery_rate) == (4, 2, 50.0)


def test_newest_record_of_all_sources_wins(spark):
    def run(i, status, hours, **more):
        return dict(run_id=i, pipeline_name="p", status=status, last_updated=T0 + timedelta(hours=hours), **more)
    exports = table(spark, PIPELINE_RUNS, [run("a", "InProgress", 0), run("b", "Succeeded", 1, duration_ms=5)])
    updates = table(spark, PIPELINE_RUNS, [run("a", "Queued", -1), run("a", "Failed", 0), run("b", "Succeeded", 0)])
    pages = table(spark, PIPELINE_RUNS, [run("c", "Cancelled", 0)])
    got = {r.run_id: (r.status, r.in_exports, r.in_updates, r.in_pages, r.agreed)
           for r in changelog.unify_run_history(exports, updates, pages).collect()}
    assert got == {"a": ("Failed", True, True, False, False), "b": ("Succeeded", True, True, False, True),
                   "c": ("Cancelled", False, False, True, True)}


def test_pages_hold_every_run_once_and_follow_their_tokens(spark, duck, sample_dir):
    pages = jobs.publish_run_pages(spark, sample_dir, page_size=300).orderBy("page_no").collect()
    want = duck.execute("SELECT run_id FROM pipeline_runs GROUP BY run_id ORDER BY max(last_updated) DESC NULLS LAST, run_id").fetchall()
    assert [r for p in pages for r in p.run_ids] == [r for r, in want]
    assert [p.page_no for p in pages] == list(range(1, len(pages) + 1)) and {len(p.run_ids) for p in pages[:-1]} == {300}
    assert [p.token for p in pages] == [None, *[p.next_token for p in pages[:-1]]] and pages[-1].next_token is None
    assert jobs.publish_run_pages(spark, sample_dir, 300, pages[2].token).orderBy("page_no").collect() == pages[2:]
    with pytest.raises(ValueError):
        jobs.publish_run_pages(spark, sample_dir, 300, "unknown")


def test_shared_activities_hide_what_any_version_declares_secure(spark):
    import json

    def defined(**policies):
        return json.dumps({"activities": [{"name": n, "policy": p} for n, p in policies.items()]})
    saved = [version(1, "p", 0, defined(once={"secureInput": True}, text={"secureInput": "true"}, out={"secureOutput": True})),
             version(2, "p", 5, defined(once={"secureInput": False}, none=None)), version(3, "p", 6, '{"activities": [{"name": "broken"'),
             version(4, "p", 7, None, True), version(5, "P", 0, defined(none={"secureInput": True, "secureOutput": True}))]
    # payloads made up for the test
    names = ["once", "text", "out", "none", "broken"]
    runs = [dict(activity_run_id=n, pipeline_name="p", activity_name=n, input=f"in {n}", output=f"out {n}", error="in once") for n in names]
    runs += [dict(activity_run_id="null", pipeline_name="p", activity_name="once"), dict(activity_run_id="other", pipeline_name="q", activity_name="once", input="x")]
    runs += [dict(runs[0], duration_ms=5, input="newer", activity_run_end=T0), runs[1]]
    shared = versions.shareable_activities(table(spark, ACTIVITY_RUNS, runs), table(spark, ARTIFACT_VERSIONS, saved))
    assert "error" not in shared.columns
    assert {r.activity_run_id: (r.input, r.output) for r in shared.collect()} == {
        "once": ("[hidden]", "out once"), "text": ("in text", "out text"), "out": ("in out", "[hidden]"), "none": ("in none", "out none"),
        "broken": ("in broken", "out broken"), "null": ("[hidden]", None), "other": ("x", None)}


def test_change_impact_compares_versions_that_have_runs(spark):
    saved = [version(1, "p", 0, "{}"), version(2, "p", 10, "{}"), version(3, "p", 11, "{}"), version(4, "p", 40, None, True), version(4, "p", 40, None, True)]
    runs = [dict(run_id=f"{h}", pipeline_name="p", run_start=T0 + timedelta(hours=h), status=s)
            for h, s in ((-1, "Failed"), (0, "Succeeded"), (9, "Failed"), (11, "Succeeded"), (30, "Succeeded"), (41, "Failed"))]
    runs = table(spark, PIPELINE_RUNS, runs)
    found = versions.definition_change_impact(table(spark, ARTIFACT_VERSIONS, saved), runs, runs).collect()
    assert sorted((r.version_id, r.total_runs, r.failed_runs, r.success_rate, r.previous_success_rate) for r in found) == [
        (1, 2, 1, 50.0, None), (3, 2, 0, 100.0, 50.0)]


def test_copy_volume_and_daily_streaks(spark):
    from runscope.operators import metrics

    def copied(i, read, hours=0, **more):
        body = {"source": {"dataset": "a"}, "sink": {"dataset": "b"}}
        return dict(activity_run_id=i, activity_type="Copy", status="Succeeded", input=str(body).replace("'", '"'),
                    output=f'{{"rowsCopied": {read}, "dataRead": 10, "dataWritten": 7}}', activity_run_start=T0 + timedelta(hours=hours),
                    activity_run_end=T0 + timedelta(hours=hours)) | more
    rows = [copied("1", 5), copied("1", 5), copied("2", 6), copied("3", 1, 13), copied("4", 9, status="Failed"), copied("5", 9, activity_type="Lookup")]
    found = incidents.copy_volume_by_dataset(table(spark, ACTIVITY_RUNS, rows)).orderBy("day").collect()
    assert [(r.day.day, r.source_dataset, r.sink_dataset, r.rows_copied) for r in found] == [(1, "a", "b", 11), (2, "a", "b", 1)]

    runs = [dict(run_id=f"{h:02d}", pipeline_name="p", run_start=T0 + timedelta(hours=h), status=s) for h, s in
            ((0, "Failed"), (1, "Succeeded"), (2, "Failed"), (3, "Failed"), (12, "Failed"), (13, "Succeeded"), (40, "Succeeded"))]
    streaks = metrics.failure_streaks_by_day(table(spark, PIPELINE_RUNS, runs)).collect()
    assert {r.day.day: r.longest_streak for r in streaks if r.longest_streak} == {1: 2, 2: 3}  # it goes on after midnight
