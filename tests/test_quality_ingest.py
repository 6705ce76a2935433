"""Record checks, masking before sharing, and ingestion of raw pages and overlapping exports."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from runscope.operators import quality as Q
from runscope.operators import runs as R
from runscope.operators.runs import current_runs
from runscope.schemas import ACTIVITY_RUNS, LIST_PAGES, PIPELINE_RUNS
from runscope.sources import exports as X
from runscope.sources import pages as P
from runscope.sources.tables import read_table

UTC = dt.timezone.utc
T = dt.datetime(2026, 4, 1, tzinfo=UTC)

# Parameter texts made up for the test; the tokens are fake secrets.
PARAMS = {
    "full": '{"windowStart": "2026-04-01", "region": " ", "batchSize": 0, "sourceToken": "st_fake_1"}',
    "partial": '{"windowStart": "", "region": null, "sourceToken": "st_fake_2", "nested": {"b": [1, "x"]}}',
    "array": "[1, 2]",
    "broken": '{"windowStart": "x"',
    "none": None,
    "dupes": '{"region": "", "region": "eu", "windowStart": "w", "batchSize": false}',
}


@pytest.fixture(scope="module")
def param_runs(spark):
    rows = [(k, None, "p", v, None, None, None, "Succeeded",
             ("token st_fake_1 leaked" if k == "full" else "m" * 1005 if k == "partial" else None),
             T, None, None, None) for k, v in PARAMS.items()]
    return spark.createDataFrame(rows, PIPELINE_RUNS)


def test_validate_required(param_runs):
    got = {r["run_id"]: (r["missing"], r["is_valid"], r["reason"]) for r in Q.validate_required(param_runs).collect()}
    every = ["windowStart", "region", "batchSize"]
    assert got["full"] == ([], True, None)
    assert got["partial"] == (every, False, "Missing required parameters: windowStart, region, batchSize")
    assert got["array"][0] == every and got["broken"][0] == every and got["none"][0] == every
    assert got["dupes"] == ([], True, None)


def test_mask_truncate_and_share(param_runs):
    masked = {r["run_id"]: r["params"] for r in Q.mask_parameters(param_runs).collect()}
    assert masked["full"] == {"windowStart": "2026-04-01", "region": " ", "batchSize": "0", "sourceToken": "[hidden]"}
    assert masked["partial"]["region"] is None and masked["partial"]["nested"] == '{"b":[1,"x"]}'
    assert masked["array"] is None and masked["broken"] is None and masked["none"] is None
    cut = {r["run_id"]: (r["message"], r["truncated"]) for r in Q.truncate_messages(param_runs, 1000).collect()}
    assert cut["partial"] == ("m" * 1000 + "... (truncated)", True)
    assert cut["none"] == (None, False)
    shared = Q.shareable_runs(param_runs)
    assert Q.leaked_secrets(shared).count() == 0
    text = " ".join(str(v) for r in shared.drop("_secrets").collect() for v in r)
    assert "st_fake_1" not in text and "st_fake_2" not in text
    full = [r for r in shared.collect() if r["run_id"] == "full"][0]
    assert json.loads(full["parameters"])["sourceToken"] == "[hidden]"


def test_validate_run_records_keeps_repeats(spark, sample_dir):
    runs = read_table(spark, sample_dir, "pipeline_runs")
    checked = Q.validate_run_records(runs)
    assert checked.count() == runs.count()
    with pytest.raises(ValueError):
        Q.validate_run_records(runs, ["run_id", "nope"])


def page(records, extra=None):
    body = {"value": records, "continuationToken": None}
    body.update(extra or {})
    return json.dumps(body)


def rec(run_id, **kw):
    r = {"runId": run_id, "pipelineName": "p", "status": "Succeeded", "runStart": "2026-03-15T09:53:51.7018029Z",
         "durationInMs": 5, "isLatest": True, "invokedBy": {"name": "x"}}
    r.update(kw)
    return r


def test_run_pages(spark):
    pages = [
        (1, "pipelineRuns", 0, T, page([rec("a"), rec("b", durationInMs=None), rec("c", status="")])),
        (2, "pipelineRuns", 0, T, page([rec("a"), rec("d", durationInMs="7"), rec("e", durationInMs=1.5)])),
        (3, "pipelineRuns", 1, T, '{"value": [{"runId": "x"'),
        (4, "pipelineRuns", 2, T, '{"value": []}'),
        (5, "pipelineRuns", 3, T, '{"items": []}'),
        (6, "triggers", 0, T, page([rec("t")])),
        (7, "pipelineRuns", 4, T, page([rec(" A ", pipelineName="Größe", message="")])),
    ]
    runs, broken, invalid = P.parse_run_pages(spark.createDataFrame(pages, LIST_PAGES))
    got = {r["run_id"]: r for r in runs.collect()}
    assert sorted(got) == [" A ", "a", "b"]
    assert got["a"]["run_start"] == dt.datetime(2026, 3, 15, 9, 53, 51, 701802, tzinfo=UTC).astimezone(
        got["a"]["run_start"].tzinfo) or got["a"]["run_start"].microsecond == 701802
    assert got["b"]["duration_ms"] is None and got[" A "]["message"] == ""
    assert sorted(r["page_id"] for r in broken.collect()) == [3, 5]
    assert sorted(r["run_id"] for r in invalid.collect()) == ["c", "d", "e"]


def test_run_exports_quarantine_and_choice(spark):
    rows = [("r", None, "p", None, None, None, 1, "InProgress", None, T, None, None, True),
            ("r", None, "p", None, None, None, 2, "Succeeded", None, T, None, None, True),
            ("r", None, "p", None, None, None, 3, "Weird", None, T, None, None, True),
            ("s", None, "p", None, None, None, None, "succeeded", None, T, None, None, True)]
    runs, quarantine = X.run_exports(spark.createDataFrame(rows, PIPELINE_RUNS))
    got = [(r["run_id"], r["status"], r["update_date"]) for r in runs.collect()]
    assert got == [("r", "Succeeded", dt.date(2026, 4, 1))]
    assert quarantine.count() == 2


def test_activity_exports_choice(spark):
    def a(end, dur, status="Succeeded"):
        return ("p", "r", "x", "Copy", "id1", None, status, T, end, dur, None, None, None, None)
    rows = [a(None, 50), a(T, 1), a(T, 3), a(T, 3), a(None, None, "Bogus")]
    acts, quarantine = X.activity_exports(spark.createDataFrame(rows, ACTIVITY_RUNS))
    got = acts.collect()
    assert len(got) == 1 and got[0]["duration_ms"] == 3 and got[0]["run_date"] == dt.date(2026, 4, 1)
    assert quarantine.count() == 1


def test_activity_exports_sort_only_rows_whose_id_repeats(spark, monkeypatch):
    ends = [(f"a{i}", 1) for i in range(200)] + [("a7", 5), ("a7", 5), ("a9", None), (None, 2), (None, 3)]
    rows = [tuple({"activity_run_id": key, "status": "Succeeded", "duration_ms": end}.get(c) for c in ACTIVITY_RUNS.names) for key, end in ends]
    sorted_rows, keep_first = [], R.keep_first
    monkeypatch.setattr(R, "keep_first", lambda df, *how: sorted_rows.append(df.count()) or keep_first(df, *how))
    acts, _ = X.activity_exports(spark.createDataFrame(rows, ACTIVITY_RUNS))
    best = {r.activity_run_id: r.duration_ms for r in acts.collect()}
    assert acts.count() == 201 and best == {**{f"a{i}": 1 for i in range(200)}, "a7": 5, None: 3}
    assert sorted_rows == [7]
    monkeypatch.setattr(R, "MARK_WORDS", 1)  # most keys now share a bit with a repeated one
    assert {r.activity_run_id: r.duration_ms for r in R.keep_first_of_long(
        spark.createDataFrame(ends, "activity_run_id string, duration_ms long"), "activity_run_id",
        [F.col("duration_ms").desc_nulls_last()]).collect()} == best
