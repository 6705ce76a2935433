"""Missed firings, joint failures, message groups, metric shifts, period percentiles, listing gaps and code search
against plain versions, on the sample tables and on made-up rows."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
import re
import tempfile
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from runscope import jobs
from runscope.operators import code_search, trends, triggers
from runscope.operators import runs as R
from runscope.sources import exports as X
from runscope.sources import pages as P
from runscope.sources.tables import read_table

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 1, tzinfo=UTC)


# --- missed firings

def plain_missed(times):
    """Per gap that is too long: its start, the interval in microseconds and the firings it lacks."""
    times = sorted(set(times))
    gaps = [(b - a) // dt.timedelta(microseconds=1) for a, b in zip(times, times[1:])]
    for i, gap in enumerate(gaps):
        near = sorted(gaps[max(0, i - 10):i] + gaps[i + 1:i + 11])
        if len(near) >= 10 and 2 * gap >= 3 * (every := near[len(near) // 2]):
            yield times[i], every, math.floor(gap / every + 0.5) - 1


def test_missed_firings_equal_a_plain_search(spark, sample_dir):
    table = read_table(spark, sample_dir, "trigger_runs")
    fired = defaultdict(list)
    for r in table.where("trigger_type <> 'BlobEventsTrigger' and trigger_run_timestamp is not null").collect():
        fired[r.trigger_name].append(r.trigger_run_timestamp.astimezone(UTC))
    want = sorted((name, t, every // 1000, n) for name, times in fired.items() for t, every, n in plain_missed(times))
    found = sorted((r.trigger_name, r.last_fired.astimezone(UTC), r.interval_ms, r.missed_firings) for r in triggers.missed_firings(table).collect())
    assert found == want and want


def test_steady_triggers_miss_nothing_and_gaps_are_found(spark):
    def at(*minutes):
        return [T0 + dt.timedelta(minutes=m) for m in minutes]
    steady, changed = at(*range(0, 3000, 60)), at(*range(0, 1200, 60), *range(1200, 1500, 10))
    gap, few = at(*(m for m in range(0, 3000, 60) if m not in (1200, 1260))), at(0, 60, 600, 660)
    jitter = at(*(m + (m * 7 % 11) for m in range(0, 3000, 60)))
    rows = [(n, "ScheduleTrigger", t) for n, ts in {"steady": steady, "changed": changed, "gap": gap, "few": few, "jitter": jitter}.items() for t in ts]
    table = spark.createDataFrame(rows + rows[:9] + [("gap", "ScheduleTrigger", None), ("gap", "BlobEventsTrigger", T0 + dt.timedelta(minutes=1230))],
                                  "trigger_name string, trigger_type string, trigger_run_timestamp timestamp")
    found = [(r.trigger_name, r.missed_firings, r.interval_ms) for r in triggers.missed_firings(table).collect()]
    assert found == [("gap", 2, 3_600_000)]


# --- failures


def plain_groups(messages):
    """Each message's group, by comparing all pairs."""
    sets = [set(re.sub("[0-9]+", "0", m).split()) for m in messages]
    group = list(range(len(messages)))
    for i, j in combinations(range(len(messages)), 2):
        if 10 * len(sets[i] & sets[j]) >= 7 * len(sets[i] | sets[j]) and group[i] != group[j]:
            old, new = group[j], group[i]
            group = [new if g == old else g for g in group]
    return group


# --- trends

def plain_cuts(values):
    """The cheapest cuts among all there are."""
    n, noise = len(values), np.mean(np.diff(values) ** 2) / 2
    ways = []
    for k in range(n // 3):
        for places in combinations(range(3, n - 2), k):
            bounds = (0, *places, n)
            if all(b - a >= 3 for a, b in zip(bounds, bounds[1:])):
                spread = sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in zip(bounds, bounds[1:]))
                ways.append((round(spread / noise + 3 * math.log(n) * k, 7), k, places))
    return list(min(ways)[2])


def test_cuts_are_the_cheapest_ones():
    r = np.random.default_rng(6)
    for n in (14, 15, 17):
        for step in (0, 2, 9):
            values = r.normal(size=n) + step * (np.arange(n) >= 6) - step * (np.arange(n) >= 11)
            assert trends.cuts(values) == plain_cuts(values)
    assert trends.cuts(np.ones(30)) == trends.cuts(np.arange(13.0)) == []


def test_metric_shifts_name_the_day(spark):
    r = random.Random(7)
    days = [(T0 + dt.timedelta(days=i)).date() for i in range(40)]
    rows = [("moved", d, 90.0 + r.random(), (100.0 if i < 25 else 400.0) * (1 + r.random() / 50)) for i, d in enumerate(days)]
    rows += [("steady", d, 90.0 + r.random(), 0.0) for d in days] + [("short", d, float(i > 5), 1.0) for i, d in enumerate(days[:10])]
    found = trends.metric_shifts(spark.createDataFrame(rows, "pipeline_name string, day date, success_rate double, average_duration_ms double")).collect()
    assert [(x.pipeline_name, x.measure, x.day) for x in found] == [("moved", "duration", days[25])]
    assert (found[0].before, found[0].after) == pytest.approx((101, 404), rel=0.01)


def test_period_percentiles_come_from_summaries_within_their_error(spark):
    r = random.Random(8)
    sizes = {f"few{n}": n for n in (1, 2, 3, 10, 20, 50, 99)} | {"many": 30000}
    rows = [(p, "Succeeded", int(r.expovariate(1e-4)), T0 + dt.timedelta(days=r.randrange(10))) for p, n in sizes.items() for _ in range(n)]
    rows += [("few1", "Failed", 5, T0), ("few1", "Succeeded", None, T0)]
    table = spark.createDataFrame(rows, "pipeline_name string, status string, duration_ms long, last_updated timestamp")
    periods = [("2026-03-01", "2026-03-10"), ("2026-03-02", "2026-03-05"), ("2027-01-01", "2027-01-02")]
    found = {(x.pipeline_name, str(x.first_day)): x for x in trends.period_percentiles(trends.duration_summaries(table), periods).collect()}
    for p in sizes:
        for first, last in periods:
            values = sorted(v for q, s, v, t in rows if q == p and s == "Succeeded" and v is not None and first <= str(t.date()) <= last)
            if not values:
                assert (p, first) not in found
                continue
            x, n = found[p, first], len(values)
            assert x.runs == n
            for percent, value in ((50, x.p50_ms), (90, x.p90_ms), (99, x.p99_ms)):
                rank = -(-percent * n // 100)
                ranks = [i + 1 for i, v in enumerate(values) if v == value]
                assert ranks and min(abs(i - rank) for i in ranks) <= (0.01 * n if n >= 100 else 0), (p, first, percent)


# --- listings and partitions

def test_listing_gaps(spark):
    # made-up responses, some broken on purpose
    good, on, token = '{"value": []}', '{"value": [], "nextLink": "x"}', '{"value": [1], "continuationToken": "y"}'
    listings = {"whole": [(0, on), (1, token), (2, good), (1, on)], "lost": [(0, on), (3, on)], "broken": [(0, '{"value": ['), (1, '{"value": 1, "nextLink": "x"}')],
                "again": [(0, "{"), (0, on), (1, good)], "empty link": [(0, '{"value": [], "nextLink": ""}')], "start": [(2, '{"value": [], "nextLink": null}')]}
    rows = [(e, n, b) for e, pages in listings.items() for n, b in pages]
    for block in (2, 10_000):
        found = P.listing_gaps(spark.createDataFrame(rows, "entity string, page_no int, body string"), block).collect()
        assert {x.entity: (x.pages, x.missing_pages, x.unreadable_pages, x.complete) for x in found} == {
            "whole": (3, [], [], True), "lost": (5, [1, 2, 4], [], False), "broken": (2, [], [0, 1], False),
            "again": (2, [], [], True), "empty link": (1, [], [], True), "start": (3, [0, 1], [], False)}


def test_a_window_reads_only_the_days_asked_for(spark, sample_dir):
    path = f"{tempfile.mkdtemp(prefix='runs-')}/runs"
    X.merge_runs(X.run_exports(read_table(spark, sample_dir, "pipeline_runs"))[0], path)
    for bounds in (("2026-04-01 12:00:00", "2026-04-03 08:00:00"), (None, "2026-03-05 00:00:00"), ("2026-04-29 00:00:00", None), (None, None)):
        stored, plain = (jobs.runs_in_window(spark, sample_dir, *bounds, run_table=table) for table in (path, None))
        assert sorted(map(str, stored.collect())) == sorted(map(str, plain.collect()))
    stored = R.stored_runs_in_window(spark.read.parquet(path), "2026-04-01 12:00:00", "2026-04-03 08:00:00")
    plan = stored._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*update_date#\d+ >= 2026-04-01[^]]*update_date#\d+ <= 2026-04-03", plan), plan


# --- code search

def test_code_search_equals_plain_scores(spark):
    r = random.Random(9)
    words = ["Region", "dim_calendar", "SELECT", "Größe", "x1", "λ"]
    # made-up scripts and notebooks
    texts = [" ".join(r.choice(words) + r.choice([",", ";", "\n", ""]) for _ in range(r.randrange(12))) for _ in range(40)]
    rows = []
    for i, t in enumerate(texts):
        half = len(t) // 2
        cells = [{"source": t}] if i % 3 else [{"source": [t[:half], t[half:]]}, {"source": None}, {}]
        body = {"content": {"query": t}} if i % 2 else {"cells": cells}
        rows.append((str(i), "sqlScripts" if i % 2 else "notebooks", f"n{i}", json.dumps(body)))
    rows += [("40", "notebooks", "broken", "{"), ("41", "pipelines", "no code", '{"content": {"query": "region"}}')]
    texts.append("")
    counts = [Counter(re.findall(r"\w+", t.lower())) for t in texts]
    n, mean = len(texts), sum(c.total() for c in counts) / len(texts)
    index = code_search.code_index(spark.createDataFrame(rows, "id string, kind string, name string, properties string"))
    for search in ("region DIM_CALENDAR region", "größe", "nothing", ""):
        want = defaultdict(float)
        for word in set(re.findall(r"\w+", search.lower())):
            d = sum(word in c for c in counts)
            for i, c in enumerate(counts):
                if c[word]:
                    want[str(i)] += math.log(1 + (n - d + 0.5) / (d + 0.5)) * 2.2 * c[word] / (c[word] + 1.2 * (0.25 + 0.75 * c.total() / mean))
        assert {x.id: x.score for x in code_search.search_code(*index, search).collect()} == pytest.approx(dict(want))


def test_joint_failures_of_the_sample_hold_for_their_subsets(spark, sample_dir):
    found = {tuple(x.activities): x.hours for x in jobs.activities_failing_together(spark, sample_dir, 0.0).collect()}
    for some, hours in found.items():
        assert hours >= 2 and all(found[part] >= hours for k in range(2, len(some)) for part in combinations(some, k))
