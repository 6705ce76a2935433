"""Round trips through list responses: table rows to pages (and page files) and back."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from runscope.schemas import LIST_PAGES
from runscope.sources import pages as P
from runscope.sources.tables import read_table

UTC = dt.timezone.utc


def iso(ts):
    return None if ts is None else ts.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%S.%f") + "0Z"


def chunks(items, n):
    for i in range(0, len(items), n):
        yield items[i:i + n]


def test_artifact_pages_round_trip(spark, sample_dir):
    artifacts = read_table(spark, sample_dir, "artifacts").collect()
    pages, page_id = [], 0
    for kind in {a["kind"] for a in artifacts}:
        records = []
        for a in artifacts:
            if a["kind"] != kind:
                continue
            try:
                props = json.loads(a["properties"])
            except ValueError:
                props = a["properties"]
            records.append({"id": a["id"], "name": a["name"], "type": a["type"], "properties": props,
                            "etag": a["etag"]})
        for part in chunks(records, 3):
            page_id += 1
            pages.append((page_id, kind, page_id, None, json.dumps({"value": part, "nextLink": None})))
    pages.append((999, "datasets", 0, None, '{"value": [{"id": "x"'))
    df = spark.createDataFrame(pages, LIST_PAGES)
    for kind in {a["kind"] for a in artifacts}:
        got, broken, invalid = P.parse_artifact_pages(df, kind)
        got = {r["id"]: r for r in got.collect()}
        want = [a for a in artifacts if a["kind"] == kind]
        ok = [a for a in want if isinstance(_load(a["properties"]), dict)]
        assert set(got) == {a["id"] for a in ok}
        for a in ok:
            g = got[a["id"]]
            assert (g["name"], g["type"], g["etag"]) == (a["name"], a["type"], a["etag"])
            assert json.loads(g["properties"]) == json.loads(a["properties"])
            assert list(json.loads(g["properties"])) == list(json.loads(a["properties"]))  # key order kept
        assert invalid.count() == len(want) - len(ok)
        assert [r["page_id"] for r in broken.collect()] == ([999] if kind == "datasets" else [])


def _load(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


def test_activity_pages_round_trip(spark, sample_dir):
    acts = read_table(spark, sample_dir, "activity_runs")
    rows = {tuple(r[c] for c in acts.columns if c != "extra") for r in acts.collect()}
    cols = [c for c in acts.columns if c != "extra"]
    names = {"pipeline_name": "pipelineName", "pipeline_run_id": "pipelineRunId", "activity_name": "activityName",
             "activity_type": "activityType", "activity_run_id": "activityRunId",
             "linked_service_name": "linkedServiceName", "status": "status",
             "activity_run_start": "activityRunStart", "activity_run_end": "activityRunEnd",
             "duration_ms": "durationInMs", "input": "input", "output": "output", "error": "error"}
    records = []
    for r in rows:
        d = dict(zip(cols, r))
        rec = {}
        for c, v in d.items():
            if c in ("activity_run_start", "activity_run_end"):
                v = iso(v)
            elif c in ("input", "output", "error") and v is not None:
                v = _load(v) if _load(v) is not None else v
            rec[names[c]] = v
        records.append(rec)
    pages = [(i, "activityRuns", i, None, json.dumps({"value": part})) for i, part in enumerate(chunks(records, 500))]
    got, broken, invalid = P.parse_activity_pages(spark.createDataFrame(pages, LIST_PAGES))
    assert broken.count() == 0 and invalid.count() == 0
    got_rows = got.collect()
    assert len(got_rows) == len(rows)
    by_id = {}
    for r in rows:
        by_id.setdefault(r[cols.index("activity_run_id")], []).append(dict(zip(cols, r)))
    for g in got_rows:
        candidates = by_id[g["activity_run_id"]]
        assert any(all(_same(g[c], w[c]) for c in cols) for w in candidates)


def _same(a, b):
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.astimezone(UTC) == b.astimezone(UTC)
    if isinstance(a, str) and isinstance(b, str) and _load(a) is not None and _load(b) is not None:
        return _load(a) == _load(b)
    return a == b


def test_page_files_round_trip(spark, sample_dir):
    pages = read_table(spark, sample_dir, "list_pages")
    folder = tempfile.mkdtemp(prefix="pages-")
    for r in pages.where("entity = 'pipelineRuns'").collect():
        with open(os.path.join(folder, f"page-{r['page_id']:05d}.json"), "w", encoding="utf-8") as fh:
            fh.write(r["body"])
    from_files = P.read_page_files(spark, folder, "pipelineRuns")
    runs_files, broken_files, _ = P.parse_run_pages(from_files)
    runs_table, broken_table, _ = P.parse_run_pages(pages)
    assert sorted(map(tuple, runs_files.collect())) == sorted(map(tuple, runs_table.collect()))
    assert broken_files.count() == broken_table.count()
