"""The backfill plan against a plain version, on the sample table and on made-up copies."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from runscope import jobs
from runscope.operators import backfill
from runscope.schemas import TABLES
from runscope.sources.tables import read_table

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 4, 10, tzinfo=UTC)


def dataset(text, side):
    try:
        name = json.loads(text)[side]["dataset"]
    except (TypeError, ValueError, KeyError):
        return None
    return name if isinstance(name, str) else None


def plain_plan(rows, first, last):
    """Stages by going through all copies in order of their end."""
    copies = [r for r in {repr(r): r for r in rows}.values() if r["activity_type"] == "Copy" and r["status"] == "Succeeded"
              and r["activity_run_start"] and r["activity_run_end"] and r["activity_run_start"] <= r["activity_run_end"]]
    written, plan = {}, []
    # a copy of no length may end when another does, but never reads from it
    for r in sorted(copies, key=lambda r: r["activity_run_end"]):
        source, sink, end = dataset(r["input"], "source"), dataset(r["input"], "sink"), r["activity_run_end"]
        before = [w for w in written.get(source, {}) if w < r["activity_run_start"]] if source is not None else []
        stages = [s for s in written[source][max(before)] if s is not None] if before else []
        stage = max(stages) + 1 if stages else 0 if first <= end < last else None
        if sink is not None:
            written.setdefault(sink, {}).setdefault(end, []).append(stage)
        if stage is not None:
            plan.append((r["activity_run_id"], r["pipeline_run_id"], r["pipeline_name"], sink, stage))
    return sorted(plan, key=repr)


def planned(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def copy(number, source, sink, start, minutes, **other):
    start = T0 + dt.timedelta(minutes=start)
    row = dict.fromkeys(TABLES["activity_runs"].fieldNames())
    given = json.dumps({"source": {"dataset": source}, "sink": {"dataset": sink}})
    return row | {"activity_run_id": f"a{number}", "pipeline_run_id": "r", "pipeline_name": "p", "activity_type": "Copy", "status": "Succeeded",
                  "activity_name": "copy", "input": given, "activity_run_start": start, "activity_run_end": start + dt.timedelta(minutes=minutes)} | other


def plan_of(spark, rows, first, last):
    return planned(backfill.backfill_plan(spark.createDataFrame([tuple(r.values()) for r in rows], TABLES["activity_runs"]), first, last))


def test_sample_table(spark, sample_dir):
    names = ["activity_run_id", "pipeline_run_id", "pipeline_name", "activity_name", "activity_type", "status", "activity_run_start",
             "activity_run_end", "duration_ms", "input", "output", "error", "extra"]
    raw = read_table(spark, sample_dir, "activity_runs").where("activity_type = 'Copy'").select(*names)
    rows = [r.asDict() | {c: r[c] and r[c].astimezone(UTC) for c in ("activity_run_start", "activity_run_end")} for r in raw.collect()]
    found = planned(jobs.backfill_plan(spark, sample_dir))
    assert found == plain_plan(rows, T0, T0 + dt.timedelta(days=3))
    assert max(r[-1] for r in found) > 3


@pytest.mark.parametrize("seed", range(3))
def test_random_copies_with_ties(spark, seed):
    rng = random.Random(seed)
    names = [None, "a", "b", "c", "d", 7]
    rows = [copy(i, rng.choice(names), rng.choice(names), rng.randrange(-100, 900), rng.randrange(4)) for i in range(300)]
    rows += rng.sample(rows, 20)
    end = T0 + dt.timedelta(minutes=90)
    assert plan_of(spark, rows, T0, end) == plain_plan(rows, T0, end)


def test_long_chain_and_odd_rows(spark):
    chain = [copy(i, f"d{i}", f"d{i + 1}", 10 * i, 5) for i in range(40)]
    odd = [copy("broken", "d1", "x", 50, 1, input="{"), copy("failed", "d1", "x", 50, 1, status="Failed"), copy("endless", "d1", "x", 50, 1, activity_run_end=None),
           copy("backwards", "d1", "x", 50, -1), copy("same moment", "d1", "x", 5, 1), copy("just after", "d1", "x", 6, 1)]
    found = {r[0]: r[-1] for r in plan_of(spark, chain + odd, T0, T0 + dt.timedelta(minutes=6))}
    assert found == {f"a{i}": i for i in range(40)} | {"ajust after": 1}
    assert plan_of(spark, [], T0, T0 + dt.timedelta(days=1)) == []
