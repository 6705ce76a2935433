"""Catalog operators and definition graphs on a small hand-made catalog with cycles and odd names."""

from __future__ import annotations

import json
import random
from collections import deque

import pytest

from runscope.operators import catalog as C
from runscope.operators import graph as G
from runscope.schemas import ARTIFACT_CHANGES, ARTIFACTS, PIPELINE_RUNS, SCRIPT_IMPORTS


def act(name, typ="Copy", deps=(), **extra):
    a = {"name": name, "type": typ, "dependsOn": [{"activity": d, "dependencyConditions": ["Succeeded"]}
                                                  for d in deps]}
    a.update(extra)
    return a


def pipeline(name, activities):
    return (f"/ws/pipelines/{name}", "pipelines", name, "Workspace/pipelines",
            json.dumps({"activities": activities}), None)


def ref(name):
    return {"referenceName": name}


CATALOG = [
    pipeline("p_main", [
        act("Load", inputs=[ref("ds_in"), ref("ds_in")], outputs=[ref("ds_out")],
            linkedServiceName=ref("ls_wh")),
        act("Transform", "Notebook", ["Load"], typeProperties={"notebook": ref("nb_one")}),
        act("Call child", "ExecutePipeline", ["Transform", "Ghost"], typeProperties={"pipeline": ref("p_child")}),
        act("Also", "Wait", ["Load", "Load"]),
    ]),
    pipeline("p_child", [
        act("A", deps=["C"]), act("B", deps=["A"]), act("C", deps=["B"]), act("D", deps=["C"]), act("E"),
        act("Back", "ExecutePipeline", ["E"], typeProperties={"pipeline": ref("p_main")}),
        act("Odd", inputs=[{"referenceName": 7}], typeProperties={"pipeline": ref("p_missing")}),
    ]),
    pipeline("p_alone", [act("Only", "ExecutePipeline", typeProperties={"pipeline": ref("P_ALONE")})]),
    ("/ws/pipelines/broken", "pipelines", "broken", "Workspace/pipelines", '{"activities": [', None),
    ("/ws/datasets/ds_in", "datasets", "ds_in", "Workspace/datasets",
     json.dumps({"linkedServiceName": ref("ls_lake"), "folder": {"name": "Größe/日次"}, "description": "in"}), None),
    ("/ws/datasets/DS_OUT", "datasets", "DS_OUT", "Workspace/datasets",
     json.dumps({"linkedServiceName": ref("ls_wh"), "folder": {"name": 3}}), '"e1"'),
    ("/ws/datasets/ds_unused", "datasets", "ds_unused", "Workspace/datasets", "{}", None),
    ("/ws/linkedServices/ls_wh", "linkedServices", "ls_wh", "Workspace/linkedServices",
     json.dumps({"connectVia": ref("ir-one")}), None),
    ("/ws/linkedServices/ls_lake", "linkedServices", "ls_lake", "Workspace/linkedServices", "{}", None),
    ("/ws/linkedServices/ls_idle", "linkedServices", "ls_idle", "Workspace/linkedServices", "{}", None),
    ("/ws/notebooks/nb_one", "notebooks", "nb_one", "Workspace/notebooks", json.dumps({"cells": [
        {"cell_type": "code", "source": ["x = 1\n", "größe = 2"]},
        {"cell_type": "markdown", "source": ["# title"]},
        {"cell_type": "code", "source": "not a list"},
        {"cell_type": "raw"}]}), None),
    ("/ws/notebooks/Nb_Ülk", "notebooks", "Nb_Ülk", "Workspace/notebooks", "not json", None),
    ("/ws/sqlScripts/sq_ledger", "sqlScripts", "sq_ledger", "Workspace/sqlScripts", "{}", None),
    ("/ws/sqlScripts/SQ_LEDGER_2", "sqlScripts", "SQ_LEDGER_2", "Workspace/sqlScripts", "{}", None),
]


@pytest.fixture(scope="module")
def artifacts(spark):
    return spark.createDataFrame(CATALOG, ARTIFACTS)


def bfs(edges, start):
    out, seen, q = {}, set(), deque([(start, 0)])
    while q:
        node, d = q.popleft()
        for nxt in edges.get(node, []):
            if nxt not in out:
                out[nxt] = d + 1
                q.append((nxt, d + 1))
    return out


def test_references_dangling_unused(artifacts):
    refs = {(r["name"], r["ref_kind"], r["ref_name"]): r["refs"] for r in G.artifact_references(artifacts).collect()}
    assert refs[("p_main", "datasets", "ds_in")] == 2
    assert refs[("p_main", "datasets", "ds_out")] == 1
    assert refs[("p_main", "pipelines", "p_child")] == 1
    assert refs[("ls_wh", "integrationRuntimes", "ir-one")] == 1
    assert not any(k[2] == 7 or k[2] == "7" for k in refs)
    dangling = {(r["name"], r["ref_kind"], r["ref_name"]): r["case_match"]
                for r in G.dangling_references(artifacts).collect()}
    assert dangling == {("p_main", "datasets", "ds_out"): "DS_OUT", ("p_child", "pipelines", "p_missing"): None,
                        ("p_alone", "pipelines", "P_ALONE"): "p_alone"}
    unused = {r["name"] for r in G.unused_artifacts(artifacts).collect()}
    assert unused == {"ds_unused", "DS_OUT", "ls_idle", "Nb_Ülk"}


def test_call_graph_and_lineage_match_bfs(artifacts):
    calls = {"p_main": ["p_child"], "p_child": ["p_main"], "p_alone": ["P_ALONE"]}  # "Odd" is no call
    got = {(r["pipeline_name"], r["callee"]): r["depth"] for r in G.call_graph_closure(artifacts).collect()}
    want = {(s, d): k for s in calls for d, k in bfs(calls, s).items()}
    assert got == want
    assert got[("p_main", "p_main")] == 2
    refs = G.artifact_references(artifacts).collect()
    edges = {}
    for r in refs:
        edges.setdefault((r["kind"], r["name"]), []).append((r["ref_kind"], r["ref_name"]))
    lineage = {(r["pipeline_name"], r["ref_kind"], r["ref_name"]): r["depth"]
               for r in G.artifact_lineage(artifacts).collect()}
    want = {}
    for p in ("p_main", "p_child", "p_alone", "broken"):
        for (k, n), d in bfs(edges, ("pipelines", p)).items():
            want[(p, k, n)] = d
    assert lineage == want
    assert lineage[("p_main", "integrationRuntimes", "ir-one")] == 2


def test_activity_depth_downstream_and_cycles(artifacts):
    depth = {(r["pipeline_name"], r["activity_name"]): (r["dependencies"], r["depth"])
             for r in G.activity_dependency_depth(artifacts).collect()}
    assert depth[("p_main", "Load")] == (0, 0)
    assert depth[("p_main", "Transform")] == (1, 1)
    assert depth[("p_main", "Call child")] == (1, 2)  # the unknown "Ghost" is ignored
    assert depth[("p_main", "Also")] == (1, 1)
    for a in ("A", "B", "C", "D"):
        assert depth[("p_child", a)][1] is None
    assert depth[("p_child", "E")] == (0, 0) and depth[("p_child", "Back")] == (1, 1)
    down = {(r["pipeline_name"], r["activity_name"]): (r["direct"], r["downstream"])
            for r in G.downstream_activities(artifacts).collect()}
    assert down[("p_main", "Load")] == (2, 3)
    assert down[("p_child", "A")] == (1, 3)  # B, C and D; itself excluded
    cycles = {(r["pipeline_name"], r["cycle_kind"]) for r in G.dependency_cycles(artifacts).collect()}
    assert cycles == {("p_child", "activities"), ("p_main", "calls"), ("p_child", "calls")}


def test_lookups_listing_search_counts(spark, artifacts):
    req = spark.createDataFrame([("datasets", "ds_in"), ("datasets", "ds_in"), ("datasets", "DS_IN"),
                                 ("pipelines", "nope")], "kind string, name string")
    got = C.get_artifacts(artifacts, req).collect()
    assert [(r["name"], r["description"], r["folder"]) for r in got] == [("ds_in", "in", "Größe/日次")]
    listed = C.list_artifacts(artifacts, "datasets", 0, 0).orderBy("position").collect()
    assert [r["name"] for r in listed] == ["DS_OUT", "ds_in", "ds_unused"]
    page = C.list_artifacts(artifacts, "datasets", 1, 1).collect()
    assert [(r["position"], r["name"]) for r in page] == [(2, "ds_in")]
    with pytest.raises(ValueError):
        C.list_artifacts(artifacts, "datasets", -1, 0)
    with pytest.raises(ValueError, match="Unsupported artifact type: pipelines"):
        C.artifacts_by_type(artifacts, "pipelines")

    def names(df):
        return sorted(r["name"] for r in df.collect())
    assert names(C.search_artifacts(artifacts, "LEDGER")) == ["SQ_LEDGER_2", "sq_ledger"]
    assert names(C.search_artifacts(artifacts, "ülk")) == ["Nb_Ülk"]
    assert names(C.search_artifacts(artifacts, "ledger$")) == ["sq_ledger"]
    assert names(C.search_artifacts(artifacts, "ledger", [])) == []
    assert names(C.search_artifacts(artifacts, "p_", ["pipelines"])) == []
    counts = C.artifact_counts(artifacts).first().asDict()
    assert counts == {"notebooks": 2, "sql_scripts": 2, "datasets": 3, "linked_services": 3, "total": 10}
    assert tuple(C.artifact_counts(artifacts.where("false")).first()) == (0, 0, 0, 0, 0)
    cells = {r["name"]: tuple(r)[1:] for r in C.notebook_cell_stats(artifacts).collect()}
    assert cells["nb_one"] == (4, 2, 1, 2, len("x = 1\n") + len("größe = 2"))
    assert cells["Nb_Ülk"] == (0, 0, 0, 0, 0)
    folders = {(r["kind"], r["folder"]): r["artifacts"] for r in C.artifacts_by_folder(artifacts).collect()}
    assert folders[("datasets", "Größe/日次")] == 1 and folders[("datasets", None)] == 2


def test_changes_apply_idempotently(spark, artifacts):
    changes = spark.createDataFrame([
        (1, 1, None, "upsert", "datasets", "ds_in", '{"v": 1}', '"a"'),
        (2, 1, None, "upsert", "datasets", "ds_in", '{"v": 2}', None),
        (2, 1, None, "upsert", "datasets", "ds_in", '{"v": 2}', None),  # redelivered copy
        (3, 2, None, "delete", "datasets", "ds_unused", None, None),
        (4, 2, None, "delete", "datasets", "never_there", None, None),
        (5, 2, None, "upsert", "datasets", "ds_new", '{"n": true}', '"n"'),
        (6, 2, None, "upsert", "triggers", "t", "{}", None),
        (7, 2, None, "upsert", "datasets", None, "{}", None),
        (8, 2, None, "upsert", "datasets", "ds_bad", '{"trunc', None),
        (9, 3, None, "upsert", "datasets", "ds_arr", "[1]", None),
        (10, 3, None, "delete", "datasets", "DS_OUT", None, None),
        (11, 3, None, "upsert", "datasets", "DS_OUT", '{"back": 1}', None),
    ], ARTIFACT_CHANGES)
    once, quarantine = C.apply_artifact_changes(artifacts, changes)
    twice, _ = C.apply_artifact_changes(once, changes)
    rows = {(r["kind"], r["name"]): r for r in once.collect()}
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert rows[("datasets", "ds_in")]["properties"] == '{"v": 2}' and rows[("datasets", "ds_in")]["etag"] is None
    assert rows[("datasets", "ds_in")]["id"] == "/ws/datasets/ds_in"
    assert ("datasets", "ds_unused") not in rows
    assert rows[("datasets", "ds_new")]["id"] == "/ws/datasets/ds_new"
    assert rows[("datasets", "DS_OUT")]["properties"] == '{"back": 1}'
    assert len(rows) == len(CATALOG) - 1 + 1
    assert {r["change_seq"] for r in quarantine.collect()} == {6, 7, 8, 9}
    deleted = C.delete_artifacts(artifacts, changes)
    assert deleted.count() == len(CATALOG) - 2


def test_import_sql_scripts(spark, artifacts):
    subs = spark.createDataFrame([
        ("imp_a", "SELECT 1", "first", None, None, _ts(1)),
        ("imp_a", "SELECT 2", "second", None, None, _ts(2)),
        ("imp_a", "SELECT 9", None, None, None, _ts(2)),
        (" IMP_A ", "SELECT 3", None, None, None, _ts(1)),
        ("imp_b", "", None, None, None, _ts(3)),
        ("sq_ledger", "SELECT 'new'", "replaced", None, None, _ts(3)),
    ], SCRIPT_IMPORTS)
    scripts, quarantine = C.import_sql_scripts(subs)
    got = {r["name"]: (r["query"], r["description"]) for r in scripts.collect()}
    assert got == {"imp_a": ("SELECT 9", None), " IMP_A ": ("SELECT 3", None), "sq_ledger": ("SELECT 'new'", "replaced")}
    assert quarantine.count() == 1
    cat = {(r["kind"], r["name"]): r for r in C.upsert_scripts(artifacts, scripts).collect()}
    props = json.loads(cat[("sqlScripts", "sq_ledger")]["properties"])
    assert props == {"description": "replaced", "type": "SqlQuery",
                     "content": {"query": "SELECT 'new'", "metadata": {"language": "sql"}}}
    assert cat[("sqlScripts", "imp_a")]["id"] == "/ws/sqlScripts/imp_a"


def test_idle_and_uncataloged(spark, artifacts):
    import datetime as dt
    runs = spark.createDataFrame([
        ("r1", None, "p_main", None, None, None, None, "Succeeded", None, _ts(40), None, None, None),
        ("r2", None, "P_MAIN", None, None, None, None, "Succeeded", None, _ts(1), None, None, None),
        ("r2", None, "P_MAIN", None, None, None, None, "Succeeded", None, _ts(1), None, None, None),
    ], PIPELINE_RUNS)
    since = dt.datetime(2026, 3, 20, tzinfo=dt.timezone.utc)
    from pyspark.sql import functions as F
    idle = {r["name"]: r["last_update"] for r in C.idle_definitions(artifacts, runs, F.lit(since)).collect()}
    assert set(idle) == {"p_child", "p_alone", "broken"}
    unc = [tuple(r) for r in C.uncataloged_run_names(runs, artifacts).collect()]
    assert unc == [("P_MAIN", 1, "p_main")]


def _ts(day):
    import datetime as dt
    return dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=day)


GRAPH_QUERIES = {
    "artifact_references": G.artifact_references,
    "dangling_references": G.dangling_references,
    "unused_artifacts": G.unused_artifacts,
    "call_graph_closure": G.call_graph_closure,
    "artifact_lineage": G.artifact_lineage,
    "downstream_activities": G.downstream_activities,
    "dependency_cycles": G.dependency_cycles,
    "activity_dependency_depth": G.activity_dependency_depth,
    "notebook_cell_stats": C.notebook_cell_stats,
    "artifacts_by_folder": C.artifacts_by_folder,
}


@pytest.mark.parametrize("name", sorted(GRAPH_QUERIES))
def test_graph_sql_on_cyclic_catalog(name, artifacts):
    import duckdb
    import pandas as pd
    from runscope import expected
    from tests.conftest import norm_rows
    con = duckdb.connect()
    frame = pd.DataFrame(CATALOG, columns=["id", "kind", "name", "type", "properties", "etag"])
    con.register("artifacts_frame", frame)
    con.execute("CREATE VIEW artifacts AS SELECT * FROM artifacts_frame")
    con.execute("CREATE TABLE pipeline_runs (pipeline_name VARCHAR, run_id VARCHAR, status VARCHAR)")
    df = GRAPH_QUERIES[name](artifacts)
    want = norm_rows(con.execute(expected.all_sql()[name]).fetchall())
    got = norm_rows([tuple(r[c] for c in df.columns) for r in df.collect()])
    assert got == want


def test_deployment_plan_equals_a_plain_order(spark):
    r = random.Random(11)
    names = [f"p{i:02d}" for i in range(40)]
    # made-up pipelines that mostly call later ones; some call back, themselves or one that doesn't exist
    calls = {n: {r.choice(names[i + 1:] or names[-1:]) for _ in range(r.randrange(3))} for i, n in enumerate(names[:-1])} | {"p39": set()}
    calls["p30"], calls["p38"], calls["p37"], calls["p36"] = {"p29"}, {"p38"}, {"nowhere"}, {"P39"}
    calls["p29"] |= {"p30"}
    rows = [(n, "pipelines", n, "t", json.dumps({"activities": [{"typeProperties": {"pipeline": {"referenceName": c}}} for c in some]}), None)
            for n, some in calls.items()]
    rows += [("x", "notebooks", "p39", "t", "{", None), ("l", "linkedServices", "l", "t", '{"connectVia": {"referenceName": "runtime"}}', None), rows[0]]
    found = {(x.kind, x["name"]): (x.stage, x.problem) for x in G.deployment_plan(spark.createDataFrame(rows, ARTIFACTS)).collect()}

    def reached(name, seen):
        for c in calls.get(name, ()):
            if c not in seen:
                seen.add(c)
                reached(c, seen)
        return seen

    def plain(name):
        below = reached(name, set())
        if not below <= set(names):
            return None, "missing"
        if any(n in reached(n, set()) for n in below | {name}):
            return None, "cycle"
        return 1 + max((plain(c)[0] for c in calls[name]), default=0), None

    want = {("pipelines", n): plain(n) for n in names}
    assert {p for _, p in want.values()} == {None, "missing", "cycle"} and max(s or 0 for s, _ in want.values()) > 2
    assert found == want | {("notebooks", "p39"): (1, None), ("linkedServices", "l"): (1, None)}
