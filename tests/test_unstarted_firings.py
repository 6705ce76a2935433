"""Alerts on firings whose runs don't report in time: the sample tables, restarts and streams that run ahead."""

from __future__ import annotations

import datetime as dt
import tempfile

from runscope import jobs
from runscope.schemas import TABLES
from runscope.sources.tables import read_table_stream
from runscope.streaming import jobs as SJ
from tests.conftest import norm_rows, spark_rows

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 4, 1, tzinfo=UTC)
UNSTARTED_SQL = """
WITH entries AS (SELECT trigger_run_id, trigger_name, trigger_run_timestamp AS fired_at, unnest(map_entries(triggered_pipelines)) AS e
                 FROM trigger_runs WHERE trigger_run_timestamp IS NOT NULL)
SELECT trigger_run_id, trigger_name, e.key, e.value, fired_at FROM entries
WHERE NOT EXISTS (SELECT 1 FROM run_updates u WHERE u.run_id = e.value AND u.ingested_at <= fired_at + INTERVAL 1 HOUR)
"""


def test_sample_tables(spark, sample_dir, duck):
    root = tempfile.mkdtemp(prefix="runscope-test-")
    found = spark_rows(jobs.stream_unstarted_firings(spark, sample_dir, root))
    assert found and found == norm_rows(duck.sql(UNSTARTED_SQL).fetchall())
    # once more over the same exports: nothing new
    assert spark_rows(jobs.stream_unstarted_firings(spark, sample_dir, root)) == found


def write(spark, folder, name, rows):
    schema = TABLES[name]
    filled = [tuple(r.get(c) for c in schema.fieldNames()) for r in rows]
    spark.createDataFrame(filled, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def fired(name, minute, runs):
    return {"trigger_run_id": name, "trigger_name": "t", "trigger_run_timestamp": T0 + dt.timedelta(minutes=minute), "triggered_pipelines": runs}


def update(run, minute):
    return {"run_id": run, "ingested_at": T0 + dt.timedelta(minutes=minute)}


def test_batches_restarts_and_a_stream_ahead(spark):
    folder, root = tempfile.mkdtemp(prefix="runscope-test-"), tempfile.mkdtemp(prefix="runscope-test-")
    tables = SJ.StreamTables(root)

    def run():
        firings, updates = (spark.readStream.schema(TABLES[n]).parquet(f"{folder}/{n}.parquet") for n in ("trigger_runs", "run_updates"))
        SJ.start_unstarted_firings(firings, updates, tables).awaitTermination()
        return sorted((r.trigger_run_id, r.pipeline_name, r.run_id) for r in SJ.read_unstarted_firings(spark, tables).collect())

    # firings run a day ahead of the updates: nothing is certain yet
    write(spark, folder, "trigger_runs", [
        fired("f1", 0, {"p": "in time", "q": "late", "r": None}), fired("f2", 5, {"p": "never"}), fired("f3", 6, {}), fired("f4", 7, None),
        fired("f5", 600, {"p": "before", "q": "to the moment"}), fired("f6", 1500, {"p": "last"}), {"trigger_run_id": "f7", "triggered_pipelines": {"p": "x"}}])
    write(spark, folder, "run_updates", [update("before", -60)])
    assert run() == []
    # updates in any order, some twice
    write(spark, folder, "run_updates", [update("other", 200), update("late", 61), update("in time", 90), update("in time", 60), update("in time", 60)])
    write(spark, folder, "trigger_runs", [fired("f8", 1510, {"p": "in time"})])
    early = [("f1", "q", "late"), ("f1", "r", None), ("f2", "p", "never")]
    assert run() == early
    assert run() == early
    write(spark, folder, "run_updates", [update("never", 210), update("to the moment", 660), update("other", 1600)])
    assert run() == early
    SJ.mark_time(spark, tables, T0 + dt.timedelta(days=3))
    assert run() == [*early, ("f6", "p", "last")]


def test_runs_are_matched_by_a_join(spark, sample_dir):
    """Not by a call of Python for each run, whose time grows by milliseconds a run."""
    firings, updates = (read_table_stream(spark, sample_dir, n) for n in ("trigger_runs", "run_updates"))
    query = SJ.start_unstarted_firings(firings, updates, SJ.StreamTables(tempfile.mkdtemp(prefix="runscope-test-")))
    query.awaitTermination()
    assert {o["operatorName"] for o in query.lastProgress["stateOperators"]} == {"symmetricHashJoin"}
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") != SJ.ROCKSDB  # other streams keep their store
