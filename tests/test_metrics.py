"""Run and activity measures checked against brute-force Python on generated runs."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from runscope.functions.quantiles import exact_percentiles
from runscope.operators import metrics as M
from runscope.operators.runs import current_runs
from runscope.schemas import ACTIVITY_RUNS, PIPELINE_RUNS
from runscope.sources.tables import read_table

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 1, tzinfo=UTC)


def generated_runs(seed: int, pipelines: int = 4, runs: int = 160, days: int = 6):
    """Runs with long failure streaks that cross midnight, whole failed days and NULL starts."""
    rnd = random.Random(seed)
    rows = []
    for p in range(pipelines):
        fail_rate = [0.1, 0.6, 0.95, 0.0][p % 4]
        for i in range(runs):
            start = None if rnd.random() < 0.03 else T0 + dt.timedelta(minutes=rnd.randrange(days * 24 * 60))
            status = "Failed" if rnd.random() < fail_rate else rnd.choice(["Succeeded", "Cancelled", "InProgress"])
            dur = rnd.choice([None, 0, rnd.randrange(1, 10_000_000)])
            end = start + dt.timedelta(milliseconds=dur) if start is not None and dur is not None else None
            last = end or start or T0
            rows.append((f"r{seed}-{p}-{i:04d}", None, f"pipe_{p}", None, start, end, dur, status, None, last,
                         None, None, True))
    return rows


def brute_streaks(rows):
    by = {}
    for r in rows:
        if r[4] is not None:
            by.setdefault(r[2], []).append(r)
    out = {}
    for name, rs in by.items():
        rs.sort(key=lambda r: (r[4], r[0]))
        best, best_start, cur, cur_start = 0, None, 0, None
        for r in rs:
            if r[7] == "Failed":
                if cur == 0:
                    cur_start = r[4]
                cur += 1
                if cur > best:
                    best, best_start = cur, cur_start
            else:
                cur = 0
        out[name] = (best, best_start, cur)
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_failure_streaks_match_brute_force(spark, seed):
    rows = generated_runs(seed)
    df = spark.createDataFrame(rows, PIPELINE_RUNS)
    got = {r["pipeline_name"]: (r["longest_streak"], r["longest_streak_start"], r["current_streak"])
           for r in M.failure_streaks(df).collect()}
    want = brute_streaks(rows)
    assert set(got) == set(want)
    for name in want:
        g, w = got[name], want[name]
        assert g[0] == w[0] and g[2] == w[2], (name, g, w)
        assert (g[1] is None and w[1] is None) or g[1].astimezone(UTC) == w[1], (name, g, w)


def nearest_rank(values, p):
    s = sorted(values)
    return s[max(math.ceil(p * len(s) - 1e-12), 1) - 1]


def test_exact_percentiles_are_nearest_rank(spark):
    rnd = random.Random(7)
    rows = [(f"g{g}", v) for g in range(5) for v in
            ([rnd.randrange(0, 50) for _ in range(rnd.randrange(1, 300))] if g else [5] * 10)]
    df = spark.createDataFrame(rows, "g string, v long")
    got = {r["g"]: r for r in exact_percentiles(df, ["g"], "v", {"a": 0.5, "b": 0.9, "c": 0.99}, "n").collect()}
    for g in {r[0] for r in rows}:
        vals = [v for k, v in rows if k == g]
        assert got[g]["n"] == len(vals)
        for col, p in (("a", 0.5), ("b", 0.9), ("c", 0.99)):
            assert got[g][col] == nearest_rank(vals, p), (g, col)


def test_concurrency_peak_matches_sweep(spark):
    rows = generated_runs(5, pipelines=3, runs=120, days=3)
    as_of = dt.datetime(2026, 3, 5, tzinfo=UTC)
    df = spark.createDataFrame(rows, PIPELINE_RUNS)
    got = {(r["pipeline_name"], r["day"]): r["peak"] for r in M.run_concurrency_peak(df, as_of).collect()}
    want = {}
    for name in {r[2] for r in rows}:
        ivs = [(r[4], r[5] or as_of) for r in rows if r[2] == name and r[4] is not None]
        ivs = [(s, e) for s, e in ivs if e > s]
        day = T0.date()
        while day <= as_of.date():
            ds = dt.datetime.combine(day, dt.time(), UTC)
            de = ds + dt.timedelta(days=1)
            pieces = [(max(s, ds), min(e, de)) for s, e in ivs if s < de and e > ds]
            if pieces:
                want[(name, day)] = max(sum(1 for s, e in pieces if s <= t < e) for t, _ in pieces)
            day += dt.timedelta(days=1)
    assert got == want


def test_rolling_metrics_equal_daily_sums(spark):
    rows = generated_runs(9, days=12)
    cur = current_runs(spark.createDataFrame(rows, PIPELINE_RUNS))
    daily = {(r["pipeline_name"], r["day"]): r["total_runs"] for r in M.daily_run_metrics(cur).collect()}
    rolling = M.rolling_run_metrics(cur, "2026-03-01", "2026-03-12").collect()
    for r in rolling:
        want = sum(daily.get((r["pipeline_name"], r["day"] - dt.timedelta(days=k)), 0) for k in range(7))
        assert r["total_runs"] == want


def test_metrics_by_name_sum_to_all(spark, sample_dir):
    runs = read_table(spark, sample_dir, "pipeline_runs")
    as_of = "2026-05-01 00:00:00"
    total = M.run_metrics(runs, as_of, 7).first()
    parts = M.run_metrics_by_name(runs, as_of, 7).collect()
    assert sum(p["total_runs"] for p in parts) == total["total_runs"]
    assert sum(p["failed_runs"] for p in parts) == total["failed_runs"]
    empty = M.run_metrics(runs, as_of, 7, pipeline_name="no such pipeline").first()
    assert tuple(empty) == (0, 0, 0, 0.0, 0.0)


def test_approximate_queries_stay_within_their_bounds(spark, sample_dir):
    acts = read_table(spark, sample_dir, "activity_runs")
    runs = read_table(spark, sample_dir, "pipeline_runs")
    approx = {r["activity_type"]: r for r in M.approx_duration_percentiles(acts).collect()}
    uniq = {tuple(r) for r in acts.collect()}
    cols = ACTIVITY_RUNS.fieldNames()
    ok = [dict(zip(cols, r)) for r in uniq]
    ok = [r for r in ok if r["status"] == "Succeeded" and r["duration_ms"] is not None]
    for t, row in approx.items():
        vals = sorted(r["duration_ms"] for r in ok if r["activity_type"] == t)
        assert row["executions"] == len(vals)
        for col, p in (("p50_ms", 0.5), ("p90_ms", 0.9), ("p99_ms", 0.99)):
            rank = math.ceil(p * len(vals) - 1e-12)
            if len(vals) < 100:
                assert row[col] == vals[rank - 1]
            else:
                ranks = [i + 1 for i, v in enumerate(vals) if v == row[col]]
                assert ranks and min(abs(k - rank) for k in ranks) <= 0.01 * len(vals)
    names = M.approx_active_names_daily(runs).collect()
    exact = {}
    for r in runs.where("run_start is not null").select("run_start", "pipeline_name").collect():
        exact.setdefault(r[0].astimezone(UTC).date(), set()).add(r[1])
    for r in names:
        n = len(exact[r["day"]])
        assert r["active_names"] == n if n <= 100 else abs(r["active_names"] - n) <= 0.15 * n


def test_top_error_texts_within_bounds(spark, sample_dir):
    import json
    acts = read_table(spark, sample_dir, "activity_runs")
    failed = {tuple(r) for r in acts.where("status = 'Failed'").collect()}
    n = len(failed)
    counts = {}
    err_idx = ACTIVITY_RUNS.fieldNames().index("error")
    for r in failed:
        try:
            v = json.loads(r[err_idx]) if r[err_idx] else None
        except ValueError:
            v = None
        m = v.get("message") if isinstance(v, dict) else None
        if isinstance(m, str) and m:
            counts[m] = counts.get(m, 0) + 1
    top = M.approx_top_error_texts(acts).collect()
    ranked = sorted(counts.values(), reverse=True)
    kth = ranked[19] if len(ranked) >= 20 else 0
    for r in top:
        assert abs(r["occurrences"] - counts[r["message"]]) <= 0.001 * n
        assert counts[r["message"]] >= kth - 0.002 * n
    shown = {r["message"] for r in top}
    for m, c in counts.items():
        if c > kth + 0.002 * n:
            assert m in shown


def test_exact_percentiles_over_wide_ranges(spark):
    rnd = random.Random(11)
    rows = [("hot", rnd.choice([rnd.randrange(0, 10**12), rnd.randrange(0, 100), 777]))
            for _ in range(3000)] + [("cold", 5), ("cold", 10**12)]
    df = spark.createDataFrame(rows, "g string, v long")
    got = {r["g"]: r for r in exact_percentiles(df, ["g"], "v", {"a": 0.5, "b": 0.9, "c": 0.99}, "n").collect()}
    for g in ("hot", "cold"):
        vals = [v for k, v in rows if k == g]
        for col, p in (("a", 0.5), ("b", 0.9), ("c", 0.99)):
            assert got[g][col] == nearest_rank(vals, p), (g, col)
