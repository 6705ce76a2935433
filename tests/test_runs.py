"""Run history operators: current records, filters, ordering, paging and lookups."""

from __future__ import annotations

import datetime as dt

import pytest

from runscope.operators import runs as R
from runscope.plans import run_query as RQ
from runscope.schemas import PIPELINE_RUNS
from runscope.sources.tables import read_table

UTC = dt.timezone.utc


def ts(h, m=0):
    return dt.datetime(2026, 4, 1, h, m, tzinfo=UTC)


def run(run_id, status, last, dur=None, name="p", start=None, msg=None):
    return (run_id, None, name, None, start, None, dur, status, msg, last, None, None, True)


@pytest.fixture(scope="module")
def odd_runs(spark):
    rows = [
        run("a", "InProgress", ts(1)), run("a", "Succeeded", ts(2), 5), run("a", "InProgress", ts(2)),
        run("b", "InProgress", ts(3), 1), run("b", "Failed", ts(3), 1), run("b", "Failed", ts(3), 9),
        run("c", "Queued", None), run("c", "InProgress", ts(4)),
        run("d", "Queued", None), run("d", "Queued", None),
        run("e", "Cancelling", ts(5), name="P"), run("e", "Cancelling", ts(5), name="P"),
        run("f", "Succeeded", ts(6), None, name=None),
    ]
    return spark.createDataFrame(rows, PIPELINE_RUNS)


def test_current_record_rules(odd_runs):
    cur = {r["run_id"]: r for r in R.current_runs(odd_runs).collect()}
    assert cur["a"]["status"] == "Succeeded"  # final status wins a tie on last_updated
    assert (cur["b"]["status"], cur["b"]["duration_ms"]) == ("Failed", 9)
    assert cur["c"]["status"] == "InProgress"  # NULL last_updated is lowest
    assert cur["d"]["status"] == "Queued"
    assert len(cur) == 6


def test_filters(odd_runs):
    cur = R.current_runs(odd_runs)

    def ids(filters):
        return sorted(r["run_id"] for r in R.filter_runs(cur, filters).collect())
    assert ids([("pipeline_name", "In", ["p"]), ("status", "NotEquals", "Succeeded")]) == ["b", "c", "d"]
    assert ids([("pipeline_name", "In", [])]) == []
    assert ids([("pipeline_name", "NotIn", [])]) == ["a", "b", "c", "d", "e", "f"]  # also a NULL field
    assert ids([("pipeline_name", "NotIn", ["p"])]) == ["e"]
    assert ids([("pipeline_name", "Equals", "P")]) == ["e"]
    assert ids([("duration_ms", "Equals", "9")]) == ["b"]
    with pytest.raises(ValueError):
        ids([("nope", "Equals", "x")])
    with pytest.raises(ValueError):
        ids([("status", "Like", "x")])


def test_window_and_active(odd_runs, spark):
    inside = R.runs_in_window(odd_runs, "2026-04-01 02:00:00", "2026-04-01 04:00:00")
    assert sorted(r["run_id"] for r in inside.collect()) == ["a", "b", "c"]
    everything = R.runs_in_window(odd_runs)
    assert everything.count() == 6
    active = sorted(r["run_id"] for r in R.active_runs(R.current_runs(odd_runs)).collect())
    assert active == ["c", "d", "e"]
    stuck = {r["run_id"]: r["idle_hours"] for r in R.stuck_runs(R.current_runs(odd_runs), ts(12), 6).collect()}
    assert stuck == {"c": 8.0, "d": None, "e": 7.0}


def test_latest_and_limits(odd_runs):
    cur = R.current_runs(odd_runs)
    assert R.latest_runs(cur, "p", 0).count() == 0
    with pytest.raises(ValueError):
        R.latest_runs(cur, "p", -1)
    top = R.latest_runs_all(cur, 1).collect()
    assert sorted((r["pipeline_name"], r["position"]) for r in top if r["pipeline_name"]) == [("P", 1), ("p", 1)]


def test_get_runs_and_unknown_ids(spark, odd_runs):
    ids = spark.createDataFrame([("a",), ("a",), ("zz",), (None,)], "run_id string")
    got = R.get_runs(odd_runs, ids).collect()
    assert [(r["run_id"], r["status"]) for r in got] == [("a", "Succeeded")]


@pytest.mark.parametrize("keys", [(("status", "ASC"), ("run_start", "DESC")),
                                  (("last_updated", "DESC"),),
                                  (("pipeline_name", "DESC"), ("duration_ms", "ASC"))])
def test_pages_concatenate_to_the_whole_order(spark, sample_dir, keys):
    runs = read_table(spark, sample_dir, "pipeline_runs")
    whole = [r["run_id"] for r in R.order_runs(R.current_runs(runs), keys).orderBy("position").collect()]
    size = 700
    query = RQ.RunQuery(order_by=keys, page_size=size)
    seen, positions = [], []
    while True:
        page = RQ.apply(runs, query).orderBy("position").collect()
        seen += [r["run_id"] for r in page]
        positions += [r["position"] for r in page]
        if len(page) < size:
            break
        token = RQ.make_token(keys, page[-1].asDict())
        query = RQ.RunQuery(order_by=keys, page_size=size, continuation=token)
    assert seen == whole
    assert positions == list(range(1, len(whole) + 1))


def test_token_from_another_order_is_rejected():
    token = RQ.make_token((("status", "ASC"),), {"status": "Failed", "run_id": "x"})
    with pytest.raises(ValueError):
        RQ.read_token(token, (("status", "DESC"),))


def test_trigger_history_filters(spark):
    from runscope.schemas import TRIGGER_RUNS
    triggers = spark.createDataFrame([
        ("t1", "tr_a", "ScheduleTrigger", ts(1), "Succeeded", None, None, {"p": "a", "q": "zz"}, None, None),
        ("t2", "tr_a", "ScheduleTrigger", None, "Inprogress", None, None, {}, None, None),
        ("t3", "tr_b", "ScheduleTrigger", ts(9), "Failed", None, None, None, None, None),
    ], TRIGGER_RUNS)
    runs = spark.createDataFrame([run("a", "Succeeded", ts(2))], PIPELINE_RUNS)
    cur = R.current_runs(runs)

    def keys(**kw):
        return sorted((r["trigger_run_id"], r["run_id"], r["run_status"])
                      for r in R.trigger_history(triggers, cur, **kw).collect())
    assert keys() == [("t1", "a", "Succeeded"), ("t1", "zz", None), ("t2", None, None), ("t3", None, None)]
    assert keys(names=["tr_a"], statuses=["Inprogress"]) == [("t2", None, None)]
    assert keys(after="2026-04-01 00:00:00", before="2026-04-01 05:00:00") == [("t1", "a", "Succeeded"),
                                                                              ("t1", "zz", None)]


def test_numbering_with_more_ranges_than_rows(spark):
    from pyspark.sql import functions as F
    from runscope.functions.rows import number_rows
    df = spark.createDataFrame([(i % 3, f"k{i:02d}") for i in range(10)], "g int, k string")
    got = number_rows(df, [F.col("g").desc(), F.col("k").asc()], partitions=32).orderBy("position").collect()
    assert [r["position"] for r in got] == list(range(1, 11))
    assert [(r["g"], r["k"]) for r in got] == sorted(((r[0], r[1]) for r in df.collect()), key=lambda x: (-x[0], x[1]))
