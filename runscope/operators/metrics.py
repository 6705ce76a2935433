"""Success and duration measures over run and activity history.

Every measure is a single aggregation with map-side partial aggregation, so a pipeline
holding a large share of all runs is pre-aggregated in each task before the shuffle.
Mean durations leave out NULL and zero durations; rates are percentages, unrounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runscope.functions import json as J
from runscope.functions import time as TM
from runscope.functions.quantiles import exact_percentiles
from runscope.functions.rows import distinct_rows, number_small, salted_join
from runscope.operators.runs import FINAL_STATUSES, current_runs_since, for_current
from runscope.session import work_root


def _pct(part: Column, whole: Column) -> Column:
    return F.coalesce(F.try_divide(part.cast("double"), whole.cast("double")) * 100.0, F.lit(0.0))


def run_measures() -> list[Column]:
    """total, successful and failed runs, mean non-zero duration and success rate."""
    duration = F.nullif(F.col("duration_ms"), F.lit(0))
    total = F.count(F.lit(1))
    ok = F.count_if(F.col("status") == "Succeeded")
    return [total.alias("total_runs"),
            ok.alias("successful_runs"),
            F.count_if(F.col("status") == "Failed").alias("failed_runs"),
            F.coalesce(F.avg(duration), F.lit(0.0)).alias("average_duration_ms"),
            _pct(ok, total).alias("success_rate")]


def run_metrics(pipeline_runs: DataFrame, as_of, days: float = 7, pipeline_name: str | None = None) -> DataFrame:
    """One row of run measures over runs updated within ``days`` before ``as_of`` (no upper bound)."""
    cur = current_runs_since(for_current(pipeline_runs, "pipeline_name"), TM.days_back(as_of, days))
    if pipeline_name:
        cur = cur.where(F.col("pipeline_name") == pipeline_name)
    return cur.agg(*run_measures())


def run_metrics_by_name(pipeline_runs: DataFrame, as_of, days: float = 7) -> DataFrame:
    cur = current_runs_since(for_current(pipeline_runs, "pipeline_name"), TM.days_back(as_of, days))
    return cur.groupBy("pipeline_name").agg(*run_measures())


def daily_run_metrics(current: DataFrame) -> DataFrame:
    """Run measures per pipeline and UTC day of last update."""
    return (current.where(F.col("last_updated").isNotNull())
            .groupBy("pipeline_name", TM.utc_day("last_updated").alias("day"))
            .agg(*run_measures()))


def rolling_run_metrics(current: DataFrame, first_day: str, last_day: str, window_days: int = 7) -> DataFrame:
    """Trailing ``window_days`` run measures per pipeline for each day in ``[first_day, last_day]``.

    Daily partial sums are computed once; each day's sums are then added into the
    ``window_days`` days whose window covers it, so no run is read more than once.
    """
    duration = F.nullif(F.col("duration_ms"), F.lit(0))
    daily = (current.where(F.col("last_updated").isNotNull())
             .groupBy("pipeline_name", TM.utc_day("last_updated").alias("d"))
             .agg(F.count(F.lit(1)).alias("n"),
                  F.count_if(F.col("status") == "Succeeded").alias("ok"),
                  F.count_if(F.col("status") == "Failed").alias("bad"),
                  F.sum(duration).alias("dur_sum"),
                  F.count(duration).alias("dur_n")))
    spread = daily.withColumn("day", F.explode(F.sequence(F.col("d"), F.date_add(F.col("d"), window_days - 1))))
    spread = spread.where(F.col("day").between(F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day))))
    total = F.sum("n")
    ok = F.sum("ok")
    return (spread.groupBy("pipeline_name", "day")
            .agg(total.alias("total_runs"), ok.alias("successful_runs"), F.sum("bad").alias("failed_runs"),
                 F.coalesce(F.try_divide(F.sum("dur_sum").cast("double"), F.sum("dur_n")), F.lit(0.0))
                 .alias("average_duration_ms"),
                 _pct(ok, total).alias("success_rate")))


def hourly_run_volume(current: DataFrame) -> DataFrame:
    return (current.where(F.col("run_start").isNotNull())
            .groupBy(TM.utc_hour("run_start").alias("hour"), "status")
            .agg(F.count(F.lit(1)).alias("runs")))


def duration_percentiles(current: DataFrame) -> DataFrame:
    """Exact median, 90th and 99th percentile of succeeded run durations per pipeline."""
    ok = current.where((F.col("status") == "Succeeded") & F.col("duration_ms").isNotNull())
    return exact_percentiles(ok, ["pipeline_name"], "duration_ms",
                             {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}, count_col="runs")


def sla_breaches(current: DataFrame, limits: DataFrame | None = None, default_limit_ms: int = 3_600_000) -> DataFrame:
    """Finished runs whose duration exceeds their pipeline's limit (``limits``: pipeline_name, limit_ms)."""
    done = current.where(F.col("status").isin(*FINAL_STATUSES) & F.col("duration_ms").isNotNull())
    if limits is not None:
        done = done.join(limits.select("pipeline_name", F.col("limit_ms").alias("_limit")), "pipeline_name", "left")
        limit = F.coalesce(F.col("_limit"), F.lit(default_limit_ms))
    else:
        limit = F.lit(default_limit_ms)
    out = done.withColumn("limit_ms", limit.cast("long"))
    return (out.where(F.col("duration_ms") > F.col("limit_ms"))
            .withColumn("over_ms", F.col("duration_ms") - F.col("limit_ms")))


def duration_anomalies(current: DataFrame, min_runs: int = 20, spread: int = 5) -> DataFrame:
    """Succeeded runs longer than median + ``spread`` * max(median absolute deviation, 1) of their pipeline.

    Medians are lower medians, computed exactly and skew-safely (see ``exact_percentiles``).
    """
    work_root(current.sparkSession)
    # used three times below, so the exports are reduced once and saved
    ok = current.where((F.col("status") == "Succeeded") & (F.col("duration_ms") > 0)) \
        .select("run_id", "pipeline_name", "duration_ms").checkpoint()
    med = exact_percentiles(ok, ["pipeline_name"], "duration_ms", {"median_ms": 0.5}, count_col="n") \
        .where(F.col("n") >= min_runs).drop("n")
    with_med = salted_join(ok, med, ["pipeline_name"])
    dev = with_med.withColumn("absdev", F.abs(F.col("duration_ms") - F.col("median_ms")))
    mad = exact_percentiles(dev, ["pipeline_name"], "absdev", {"deviation_ms": 0.5})
    return (salted_join(with_med, mad, ["pipeline_name"])
            .where(F.col("duration_ms") > F.col("median_ms") + spread * F.greatest(F.col("deviation_ms"), F.lit(1)))
            .withColumn("ratio", F.col("duration_ms").cast("double") / F.col("median_ms")))


def rerun_outcomes(current: DataFrame) -> DataFrame:
    """Per group of attempts: count, first and final status, and whether a rerun recovered a failure.

    Attempts are ordered by run start with unknown starts last, ties by run_id.
    """
    runs = current.where(F.col("run_group_id").isNotNull())
    key = F.struct(F.col("run_start").isNull().alias("late"), F.col("run_start"), F.col("run_id"))
    first = F.min_by(F.struct("status", "pipeline_name"), key)
    last = F.max_by(F.col("status"), key)
    out = runs.groupBy("run_group_id").agg(F.count(F.lit(1)).alias("attempts"),
                                           first.alias("_first"), last.alias("final_status"))
    return (out.select("run_group_id", F.col("_first.pipeline_name").alias("pipeline_name"), "attempts",
                       F.col("_first.status").alias("first_status"), "final_status")
            .withColumn("recovered", F.coalesce((F.col("first_status") == "Failed")
                                                & (F.col("final_status") == "Succeeded"), F.lit(False))))


def trigger_start_latency(trigger_runs: DataFrame, current: DataFrame) -> DataFrame:
    """Delay from each firing to the start of each run it started, summarised per trigger."""
    links = (trigger_runs.where(F.col("trigger_run_timestamp").isNotNull())
             .select("trigger_name", "trigger_run_timestamp",
                     F.explode("triggered_pipelines").alias("_pipeline", "run_id")))
    starts = current.where(F.col("run_start").isNotNull()).select("run_id", "run_start")
    delays = links.join(starts, "run_id").select(
        "trigger_name", TM.millis_between("run_start", "trigger_run_timestamp").alias("delay"))
    return delays.groupBy("trigger_name").agg(F.count(F.lit(1)).alias("starts"),
                                              F.avg("delay").alias("mean_delay_ms"),
                                              F.max("delay").alias("max_delay_ms"))


def run_concurrency_peak(current: DataFrame, as_of) -> DataFrame:
    """Peak number of a pipeline's runs running at one instant, per UTC day.

    A run occupies ``[run_start, run_end or as_of)``. Each interval is cut at day
    boundaries, then a sweep over +1/-1 events runs per (pipeline, day), so even the
    busiest pipeline is split into one independent task per day. Ends sort before starts
    at the same instant, so touching runs do not overlap.
    """
    end = F.coalesce(F.col("run_end"), TM.ts_literal(as_of))
    runs = (current.where(F.col("run_start").isNotNull())
            .select("pipeline_name", F.col("run_start").alias("s"), end.alias("e"))
            .where(F.col("e") > F.col("s")))
    last_day = TM.utc_day(F.timestamp_micros(F.unix_micros("e") - 1))
    pieces = runs.withColumn("day", F.explode(F.sequence(TM.utc_day("s"), last_day)))
    ds = TM.day_start("day")
    de = TM.day_start(F.date_add("day", 1))
    pieces = pieces.select("pipeline_name", "day",
                           F.greatest("s", ds).alias("ps"), F.least("e", de).alias("pe"))
    events = pieces.select("pipeline_name", "day",
                           F.explode(F.array(F.struct(F.col("ps").alias("t"), F.lit(1).alias("d")),
                                             F.struct(F.col("pe").alias("t"), F.lit(-1).alias("d")))).alias("ev"))
    w = (Window.partitionBy("pipeline_name", "day").orderBy(F.col("ev.t"), F.col("ev.d"))
         .rowsBetween(Window.unboundedPreceding, 0))
    return (events.withColumn("level", F.sum("ev.d").over(w))
            .groupBy("pipeline_name", "day").agg(F.max("level").cast("long").alias("peak")))


def streak_days(current: DataFrame) -> DataFrame:
    """Per pipeline and UTC day with runs, the streaks of failed runs in, into and out of that day.

    Runs are grouped per (pipeline, UTC day) to find streaks inside each day in parallel;
    only one summary row per pipeline-day is then chained in day order, so a pipeline with
    a third of all runs is never sorted in one task.
    """
    runs = (current.where(F.col("run_start").isNotNull())
            .select("pipeline_name", "run_id", "run_start", (F.col("status") == "Failed").alias("f"))
            .withColumn("day", TM.utc_day("run_start")))
    order = [F.col("run_start"), F.col("run_id")]
    wd = Window.partitionBy("pipeline_name", "day").orderBy(*order)
    # i numbers the day's runs; i minus the failures so far is constant along a streak of failures,
    # so both come from one sort of the day's runs
    runs = (runs.withColumn("i", F.row_number().over(wd))
            .withColumn("fi", F.sum(F.col("f").cast("long")).over(wd.rowsBetween(Window.unboundedPreceding, 0))))
    # islands of failures inside a day
    isl = (runs.where("f").groupBy("pipeline_name", "day", (F.col("i") - F.col("fi")).alias("g"))
           .agg(F.count(F.lit(1)).alias("len"), F.min("i").alias("first_i"), F.max("i").alias("last_i"),
                F.min_by("run_start", "i").alias("start")))
    day_n = runs.groupBy("pipeline_name", "day").agg(F.count(F.lit(1)).alias("n"))
    isl = isl.join(day_n, ["pipeline_name", "day"])
    summary = isl.groupBy("pipeline_name", "day").agg(
        F.max(F.when(F.col("first_i") == 1, F.col("len"))).alias("prefix"),
        F.max(F.when(F.col("first_i") == 1, F.col("start"))).alias("prefix_start"),
        F.max(F.when(F.col("last_i") == F.col("n"), F.col("len"))).alias("suffix"),
        F.max(F.when(F.col("last_i") == F.col("n"), F.col("start"))).alias("suffix_start"),
        F.max_by(F.struct("len", F.col("start")), F.struct(F.col("len"), -F.unix_micros("start"))).alias("best"))
    days = (day_n.join(summary, ["pipeline_name", "day"], "left")
            .select("pipeline_name", "day", "n",
                    F.coalesce("prefix", F.lit(0)).alias("prefix"), "prefix_start",
                    F.coalesce("suffix", F.lit(0)).alias("suffix"), "suffix_start",
                    F.coalesce(F.col("best.len"), F.lit(0)).alias("best_len"),
                    F.col("best.start").alias("best_start")))
    days = days.withColumn("full", F.col("prefix") == F.col("n"))
    # chain days: a streak crossing midnight is the previous days' trailing streak plus this day's prefix
    wp = Window.partitionBy("pipeline_name").orderBy("day")
    days = (days.withColumn("k", F.row_number().over(wp))
            .withColumn("brk", F.sum(F.when(~F.col("full"), 1).otherwise(0))
                        .over(wp.rowsBetween(Window.unboundedPreceding, 0))))
    # run of full days ending at each day, and the trailing streak of the last non-full day before it
    wb = Window.partitionBy("pipeline_name", "brk").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    days = days.withColumn("full_sum", F.sum(F.when(F.col("full"), F.col("n")).otherwise(0)).over(wb))
    days = (days.withColumn("anchor_suffix", F.first(F.when(~F.col("full"), F.col("suffix")), True).over(wb))
            .withColumn("anchor_start", F.first(F.when(~F.col("full"), F.col("suffix_start")), True).over(wb))
            .withColumn("first_full_start", F.first(F.when(F.col("full"), F.col("prefix_start")), True).over(wb)))
    # carry = failed streak running at the end of this day
    days = days.withColumn(
        "carry",
        F.when(F.col("full"), F.coalesce(F.col("anchor_suffix"), F.lit(0)) + F.col("full_sum"))
        .otherwise(F.col("suffix")))
    days = days.withColumn(
        "carry_start",
        F.when(F.col("full"), F.when(F.coalesce(F.col("anchor_suffix"), F.lit(0)) > 0, F.col("anchor_start"))
               .otherwise(F.col("first_full_start")))
        .otherwise(F.col("suffix_start")))
    return (days.withColumn("prev_carry", F.coalesce(F.lag("carry").over(wp), F.lit(0)))
            .withColumn("prev_start", F.lag("carry_start").over(wp)))


def failure_streaks_by_day(current: DataFrame) -> DataFrame:
    """The longest streak of failed runs that any run of a pipeline's UTC day ends, counted across midnight."""
    into = F.when(F.col("prefix") > 0, F.col("prev_carry") + F.col("prefix")).otherwise(0)
    return streak_days(current).select("pipeline_name", "day", F.greatest("best_len", into).cast("long").alias("longest_streak"))


def failure_streaks(current: DataFrame) -> DataFrame:
    """Longest and current run of consecutive failed runs per pipeline, in run start order."""
    days, prev_carry, prev_start = streak_days(current), F.col("prev_carry"), F.col("prev_start")
    # candidate streaks: best inside a non-full day, the prefix of a day joined with the carry
    cand = days.select(
        "pipeline_name", "k", "day", "carry", "full",
        F.array(
            F.struct(F.col("best_len").alias("len"), F.col("best_start").alias("start")),
            F.struct(F.when(~F.col("full"), prev_carry + F.col("prefix")).otherwise(F.lit(0)).alias("len"),
                     F.when(prev_carry > 0, prev_start).otherwise(F.col("prefix_start")).alias("start")),
            F.struct(F.col("carry").alias("len"), F.col("carry_start").alias("start"))).alias("c"))
    cand = cand.select("pipeline_name", "k", "carry", F.explode("c").alias("s")).where(F.col("s.len") > 0)
    best = cand.groupBy("pipeline_name").agg(
        F.max_by(F.struct(F.col("s.len").alias("len"), F.col("s.start").alias("start")),
                 F.struct(F.col("s.len"), -F.unix_micros("s.start"))).alias("b"))
    last = days.groupBy("pipeline_name").agg(F.max_by("carry", "k").alias("current_streak"))
    return (last.join(best, "pipeline_name", "left")
            .select("pipeline_name",
                    F.coalesce(F.col("b.len"), F.lit(0)).cast("long").alias("longest_streak"),
                    F.col("b.start").alias("longest_streak_start"),
                    F.col("current_streak").cast("long").alias("current_streak")))


# --- activity measures -----------------------------------------------------------------

def unique_activities(activity_runs: DataFrame, keep: list[str]) -> DataFrame:
    """Activity rows with exact repeats counted once, narrowed to ``keep``."""
    return distinct_rows(activity_runs, keep)


def activity_metrics_by_type(activity_runs: DataFrame) -> DataFrame:
    acts = unique_activities(activity_runs, ["activity_type", "status", "duration_ms"])
    duration = F.nullif(F.col("duration_ms"), F.lit(0))
    n = F.count(F.lit(1))
    failed = F.count_if(F.col("status") == "Failed")
    return acts.groupBy("activity_type").agg(
        n.alias("executions"),
        F.count_if(F.col("status") == "Succeeded").alias("succeeded"),
        failed.alias("failed"),
        F.count_if(F.col("status") == "Skipped").alias("skipped"),
        F.count_if(F.col("status") == "Cancelled").alias("cancelled"),
        F.coalesce(F.avg(duration), F.lit(0.0)).alias("average_duration_ms"),
        _pct(failed, n).alias("failure_rate"))


def activity_failure_hotspots(activity_runs: DataFrame, k: int = 20) -> DataFrame:
    acts = unique_activities(activity_runs, ["pipeline_name", "activity_name", "status"])
    n = F.count(F.lit(1))
    failed = F.count_if(F.col("status") == "Failed")
    groups = (acts.groupBy("pipeline_name", "activity_name")
              .agg(failed.alias("failures"), n.alias("executions"), _pct(failed, n).alias("failure_rate"))
              .where(F.col("failures") > 0))
    order = [F.col("failures").desc(), F.col("pipeline_name").asc(), F.col("activity_name").asc()]
    return number_small(groups.orderBy(*order).limit(k), order)


def linked_service_failure_rates(activity_runs: DataFrame) -> DataFrame:
    acts = unique_activities(activity_runs, ["linked_service_name", "pipeline_name", "status"]) \
        .where(F.col("linked_service_name").isNotNull())
    n = F.count(F.lit(1))
    failed = F.count_if(F.col("status") == "Failed")
    return acts.groupBy("linked_service_name").agg(
        n.alias("executions"), failed.alias("failures"), _pct(failed, n).alias("failure_rate"),
        F.count_distinct("pipeline_name").alias("pipelines"))


def approx_duration_percentiles(activity_runs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of succeeded activity durations per type.

    The quantile sketch's rank error is about 1/accuracy of the count, so types with fewer
    executions than ``accuracy`` are exact.
    """
    acts = unique_activities(activity_runs, ["activity_type", "status", "duration_ms"]) \
        .where((F.col("status") == "Succeeded") & F.col("duration_ms").isNotNull())
    sketch = acts.groupBy("activity_type").agg(
        F.count(F.lit(1)).alias("executions"),
        F.percentile_approx("duration_ms", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return sketch.select("activity_type", "executions", F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p90_ms"),
                         F.col("q")[2].alias("p99_ms"))


def approx_active_names_daily(pipeline_runs: DataFrame, lg_k: int = 12) -> DataFrame:
    """Per UTC day of run start: exact distinct runs and an HLL estimate of distinct pipelines.

    The sketch is exact while it is in its small-set mode (well above 100 names at lg_k 12),
    and its relative standard error is about 1.6 % beyond. Day sketches can be stored and
    merged into longer periods with ``hll_union_agg``.
    """
    runs = pipeline_runs.where(F.col("run_start").isNotNull())
    day = TM.utc_day("run_start").alias("day")
    # apart, since a distinct count beside a sketch would build one sketch per run
    names = runs.groupBy(day).agg(F.hll_sketch_estimate(F.hll_sketch_agg("pipeline_name", lg_k)).alias("active_names"))
    return runs.groupBy(day).agg(F.count_distinct("run_id").alias("runs")).join(names, "day")


def approx_top_error_texts(activity_runs: DataFrame, k: int = 20, tracked: int = 10_000) -> DataFrame:
    """The ``k`` most frequent failed-activity error messages, from a frequent-items sketch.

    The sketch tracks ``tracked`` items per task and merges map-side partial results, so
    its memory stays fixed however many distinct messages there are.
    """
    failed = unique_activities(activity_runs.where(F.col("status") == "Failed"), ["error"])
    msgs = failed.select(J.nonempty_string_at(J.parse("error"), "$.message").alias("message")) \
        .where(F.col("message").isNotNull())
    top = msgs.agg(F.expr(f"approx_top_k(message, {int(k)}, {int(tracked)})").alias("top"))
    items = top.select(F.posexplode("top").alias("pos", "item"))
    return items.select((F.col("pos") + 1).cast("long").alias("position"),
                        F.col("item.item").alias("message"),
                        F.col("item.count").cast("long").alias("occurrences"))
