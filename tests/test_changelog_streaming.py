"""The change log in batch, folded in daily batches with restarts, and read as a stream.

Streams read the table split into several files that arrive in two rounds (a stop and a
restart from the same checkpoint); the final results must equal the batch results.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from runscope.operators import catalog as C
from runscope.operators import changelog as CL
from runscope.functions import time as TM
from runscope.operators.runs import keep_first
from runscope.plans.state import STATE_COLUMNS, fold_update_batches, newest_updates
from runscope.sources.exports import merge_by_day
from runscope.sources.tables import read_table, read_table_stream
from runscope.streaming import jobs as SJ

STATE_COLS = ["run_id", "pipeline_name", "status", "last_updated", "seq", "is_active"]


def rows_of(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def split_table(sample_dir, name, order_col, parts, target):
    """Copy a table into ``target/<name>.parquet/`` as ``parts`` files in ``order_col`` order."""
    table = pq.read_table(f"{sample_dir}/{name}.parquet").sort_by(order_col)
    folder = f"{target}/{name}.parquet"
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        path = f"{folder}/part-{i:04d}.parquet"
        files.append((path, table.slice(i * step, step)))
    return files


def deliver(files):
    for path, chunk in files:
        pq.write_table(chunk, path)
        os.utime(path)


@pytest.fixture(scope="module")
def updates(spark, sample_dir):
    return read_table(spark, sample_dir, "run_updates")


def test_fold_with_restart_equals_current_state(spark, updates):
    root = tempfile.mkdtemp(prefix="fold-")
    fold_update_batches(spark, updates, root, stop_after=3)
    table = fold_update_batches(spark, updates, root)  # resumes after the recorded seq
    again = fold_update_batches(spark, updates, root)  # nothing left to merge
    recorded = [r.max_seq for r in spark.read.json(f"{root}/progress").collect()]
    days = updates.groupBy(TM.utc_day("ingested_at")).agg(F.max("seq").alias("last")).collect()
    assert sorted(recorded) == sorted(r.last for r in days)  # one record per batch
    want = rows_of(CL.current_run_state(updates), STATE_COLS)
    assert rows_of(table, STATE_COLS) == want
    assert rows_of(again, STATE_COLS) == want
    caught = fold_update_batches(spark, updates, tempfile.mkdtemp(prefix="fold-"), catch_up=True)
    assert rows_of(caught, STATE_COLS) == want


def test_late_and_regressions_by_hand(spark):
    def t(h):
        return dt.datetime(2026, 4, 1, h, tzinfo=dt.timezone.utc)
    rows = [(1, "r", None, "p", "Queued", None, None, None, None, t(1), None, t(1)),
            (2, "r", None, "p", "Succeeded", None, None, None, None, t(3), None, t(3)),
            (2, "r", None, "p", "Succeeded", None, None, None, None, t(3), None, t(3)),
            (3, "r", None, "p", "InProgress", None, None, None, None, t(2), None, t(5)),
            (4, "r", None, "p", "Succeeded", None, None, None, None, t(3), None, t(6))]
    from runscope.schemas import RUN_UPDATES
    df = spark.createDataFrame(rows, RUN_UPDATES)
    late = [(r["seq"], r["behind_ms"]) for r in CL.late_updates(df).collect()]
    assert late == [(3, 3_600_000)]
    reg = [tuple(r) for r in CL.status_regressions(df).collect()]
    assert reg == [("r", "p", 1, 3)]
    state = CL.current_run_state(df).collect()
    assert [(r["seq"], r["status"]) for r in state] == [(4, "Succeeded")]
    trans = {(r["from_status"], r["to_status"]): r["transitions"] for r in CL.status_transitions(df).collect()}
    assert trans == {("Queued", "InProgress"): 1, ("InProgress", "Succeeded"): 1}


def test_run_state_stream_with_restart(spark, sample_dir, updates):
    feed = tempfile.mkdtemp(prefix="feed-")
    files = split_table(sample_dir, "run_updates", "seq", 5, feed)
    tables = SJ.StreamTables(tempfile.mkdtemp(prefix="stream-"))
    deliver(files[:2])
    SJ.start_run_state(read_table_stream(spark, feed, "run_updates", 1), tables).awaitTermination()
    deliver(files[2:])
    SJ.start_run_state(read_table_stream(spark, feed, "run_updates", 1), tables).awaitTermination()
    state = SJ.read_run_state(spark, tables)
    want = CL.current_run_state(updates)
    assert rows_of(state, STATE_COLS) == rows_of(want, STATE_COLS)
    active = SJ.read_active_runs(spark, tables)
    assert rows_of(active, ["run_id"]) == rows_of(want.where("is_active"), ["run_id"])
    newest = want.agg(F.max("last_updated")).first()[0]
    stuck_want = sorted(r["run_id"] for r in want.where("is_active").collect()
                        if r["last_updated"] < newest - dt.timedelta(hours=6))
    assert sorted(r["run_id"] for r in SJ.read_stuck_runs(spark, tables).collect()) == stuck_want


def test_failure_alerts_stream_once(spark, sample_dir, updates):
    feed = tempfile.mkdtemp(prefix="feed-")
    files = split_table(sample_dir, "run_updates", "seq", 4, feed)
    tables = SJ.StreamTables(tempfile.mkdtemp(prefix="alerts-"))
    deliver(files[:2])
    SJ.start_failure_alerts(read_table_stream(spark, feed, "run_updates", 1), tables).awaitTermination()
    deliver(files[2:])
    SJ.start_failure_alerts(read_table_stream(spark, feed, "run_updates", 1), tables).awaitTermination()
    alerts = SJ.read_alerts(spark, tables)
    failed = updates.where("status = 'Failed'").groupBy("run_id").agg(F.min("seq").alias("seq"))
    assert rows_of(alerts, ["run_id", "seq"]) == rows_of(failed, ["run_id", "seq"])


def test_run_metrics_stream_one_batch_equals_batch(spark, sample_dir, updates):
    tables = SJ.StreamTables(tempfile.mkdtemp(prefix="metrics-"))
    SJ.start_run_metrics(read_table_stream(spark, sample_dir, "run_updates"), tables).awaitTermination()
    got = {r["window_start"]: (r["total_runs"], r["successful_runs"], r["failed_runs"])
           for r in SJ.read_run_metrics(spark, tables).collect()}
    finals = updates.where(F.col("status").isin("Succeeded", "Failed", "Cancelled"))
    first = finals.groupBy("run_id").agg(F.min_by(F.struct("status", "last_updated"), "seq").alias("f"))
    want = (first.groupBy(F.window("f.last_updated", "1 day").start.alias("w"))
            .agg(F.count(F.lit(1)), F.count_if(F.col("f.status") == "Succeeded"),
                 F.count_if(F.col("f.status") == "Failed")).collect())
    assert got == {r[0]: tuple(r[1:]) for r in want}


def test_catalog_stream_equals_batch(spark, sample_dir):
    feed = tempfile.mkdtemp(prefix="feed-")
    files = split_table(sample_dir, "artifact_changes", "change_seq", 4, feed)
    snapshot = read_table(spark, sample_dir, "artifacts")
    tables = SJ.StreamTables(tempfile.mkdtemp(prefix="catalog-"))
    deliver(files[:1])
    SJ.start_catalog_changes(read_table_stream(spark, feed, "artifact_changes", 1), snapshot, tables).awaitTermination()
    deliver(files[1:])
    SJ.start_catalog_changes(read_table_stream(spark, feed, "artifact_changes", 1), snapshot, tables).awaitTermination()
    got = SJ.read_catalog(spark, tables)
    want, _ = C.apply_artifact_changes(snapshot, read_table(spark, sample_dir, "artifact_changes"))
    cols = ["kind", "name", "properties", "etag"]
    assert rows_of(got, cols) == rows_of(want, cols)


def test_closed_windows_are_appended_once(spark, sample_dir):
    feed = tempfile.mkdtemp(prefix="feed-")
    files = split_table(sample_dir, "run_updates", "seq", 6, feed)
    tables = SJ.StreamTables(tempfile.mkdtemp(prefix="windows-"))
    deliver(files[:3])
    SJ.start_run_metrics(read_table_stream(spark, feed, "run_updates", 1), tables).awaitTermination()
    deliver(files[3:])
    SJ.start_run_metrics(read_table_stream(spark, feed, "run_updates", 1), tables).awaitTermination()
    closed = SJ.read_closed_windows(spark, tables).collect()
    every = {r["window_start"]: tuple(r) for r in SJ.read_run_metrics(spark, tables).collect()}
    starts = [r["window_start"] for r in closed]
    assert len(starts) == len(set(starts)) and len(starts) > 0
    for r in closed:
        assert tuple(r) == every[r["window_start"]]


@settings(max_examples=2, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(seed=st.integers(0, 10_000), batches=st.integers(2, 4))
def test_state_is_independent_of_arrival_order(spark, updates, seed, batches):
    """Merging updates in any order and any batch split gives the batch current state."""
    rows = updates.select(*STATE_COLUMNS, TM.utc_day("last_updated").alias("update_date"))
    slot, path = F.pmod(F.xxhash64("seq", F.lit(seed)), F.lit(batches)), f"{tempfile.mkdtemp(prefix='state-')}/runs"
    for b in range(batches):
        table = merge_by_day(newest_updates(rows.where(slot == b)), path, "run_id", "update_date", newest_updates)
    assert rows_of(table, STATE_COLS[:-1]) == rows_of(CL.current_run_state(updates), STATE_COLS[:-1])


def test_a_day_that_all_rows_leave_is_emptied(spark):
    path, schema = f"{tempfile.mkdtemp(prefix='days-')}/t", "k string, v int, day date"

    def merge(*rows):
        df = spark.createDataFrame([(k, v, day and dt.date(2026, 4, day)) for k, v, day in rows], schema)
        table = merge_by_day(df, path, "k", "day", lambda x: keep_first(x, ["k"], [F.desc("v")]))
        return sorted((r.k, r.v, r.day and r.day.day) for r in table.collect())

    assert merge(("a", 1, 1), ("b", 1, None), ("c", 1, 3)) == [("a", 1, 1), ("b", 1, None), ("c", 1, 3)]
    written = {f for f in Path(path).rglob("*.parquet") if "day=2026-04-03" in str(f)}
    assert merge(("a", 2, 2), ("b", 2, 2)) == [("a", 2, 2), ("b", 2, 2), ("c", 1, 3)]
    assert merge(("a", 1, 1)) == [("a", 2, 2), ("b", 2, 2), ("c", 1, 3)]  # an old row again
    assert written == {f for f in Path(path).rglob("*.parquet") if "day=2026-04-03" in str(f)}  # other days stay as they are


def test_streams_over_an_empty_feed_give_empty_tables(spark):
    tables = SJ.StreamTables(tempfile.mkdtemp(prefix="empty-"))
    assert [f(spark, tables).count() for f in (SJ.read_run_state, SJ.read_active_runs, SJ.read_stuck_runs)] == [0, 0, 0]
