"""Stored duration summaries that answer any period, and days on which a pipeline's measures shifted."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runscope.functions import time as TM

SKETCH_SIZE = 2000  # ranks are off by some 0.15 %; fewer values than that are kept exactly


def duration_summaries(current: DataFrame) -> DataFrame:
    """One row per pipeline and UTC day of last update: the succeeded runs' durations as a mergeable sketch."""
    runs = current.where((F.col("status") == "Succeeded") & F.col("duration_ms").isNotNull() & F.col("last_updated").isNotNull())
    return runs.groupBy("pipeline_name", TM.utc_day("last_updated").alias("day")).agg(
        F.count(F.lit(1)).alias("runs"), F.kll_sketch_agg_bigint("duration_ms", F.lit(SKETCH_SIZE)).alias("durations"))


def period_percentiles(summaries: DataFrame, periods: Iterable[tuple[str, str]]) -> DataFrame:
    """Duration percentiles per pipeline and period, from ``duration_summaries`` alone.

    A period is a first and a last day, both included; periods may overlap. Each percentile is a duration that
    occurred, with a rank within one hundredth of the exact one, and exact for few runs.
    """
    days = F.array(*[F.struct(F.lit(a).cast("date").alias("first_day"), F.lit(b).cast("date").alias("last_day")) for a, b in periods])
    hit = F.filter(days, lambda p: F.col("day").between(p["first_day"], p["last_day"]))
    merged = (summaries.select("pipeline_name", "runs", "durations", F.explode(hit).alias("period"))
              .groupBy("pipeline_name", "period.first_day", "period.last_day")
              .agg(F.sum("runs").alias("runs"), F.kll_merge_agg_bigint("durations", F.lit(SKETCH_SIZE)).alias("durations")))
    return merged.select("pipeline_name", "first_day", "last_day", "runs",
                         *[F.kll_sketch_get_quantile_bigint("durations", F.lit(p / 100)).alias(f"p{p}_ms") for p in (50, 90, 99)])


def cuts(values: np.ndarray, shortest: int = 3, fewest: int = 14) -> list[int]:
    """Where a series moves to another level: the first places of all stretches but the first.

    The cuts make the squared deviations from the stretches' means least, in units of the noise between
    neighbours, with 3 ln(n) to pay for each cut. Equal costs go to fewer cuts, then to earlier ones.
    """
    n = len(values)
    noise = np.mean(np.diff(values) ** 2) / 2 if n >= fewest else 0
    if not noise:
        return []
    centred = values - values.mean()
    sums, squares = (np.append(0, np.cumsum(x)) for x in (centred, centred ** 2))
    best: list[tuple[float, int, tuple[int, ...]] | None] = [(0.0, 0, ())] + [None] * n
    for end in range(shortest, n + 1):
        starts = np.arange(end - shortest + 1)
        spread = (squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)) / noise
        ways = []
        for start in starts.tolist():
            if best[start] is not None:
                cost, count, places = best[start]
                new = (places + (start,)) if start else places
                ways.append((cost + spread[start] + (3 * np.log(n) if start else 0), len(new), new))
        least = min(cost for cost, *_ in ways)
        # sums of equal terms in another order differ in their last digits
        best[end] = min((w for w in ways if w[0] <= least + 1e-9 * max(1.0, least)), key=lambda w: w[1:])
    return list(best[n][2])


def metric_shifts(daily: DataFrame) -> DataFrame:
    """Days on which a pipeline's success rate or mean duration moved to a new level, from its daily run metrics.

    ``before`` and ``after`` are the means of the stretches on both sides, for durations the geometric
    mean in milliseconds. A pipeline has one row per day here, so a task gets short series only.
    """
    def shifts(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("day")
        values, measure = series["value"].to_numpy(), series["measure"].iloc[0]
        found = cuts(values)
        means = [values[a:b].mean() for a, b in zip([0, *found], [*found, len(values)])]
        if measure == "duration":
            means = np.exp(means).tolist()
        return pd.DataFrame({"pipeline_name": series["pipeline_name"].iloc[0], "measure": measure, "day": series["day"].iloc[found],
                             "before": means[:-1], "after": means[1:]})

    measures = F.array(F.struct(F.lit("success_rate").alias("measure"), F.col("success_rate").alias("value")),
                       F.struct(F.lit("duration").alias("measure"), F.when(F.col("average_duration_ms") > 0, F.log("average_duration_ms")).alias("value")))
    return (daily.select("pipeline_name", "day", F.inline(measures)).where("value is not null").groupBy("pipeline_name", "measure")
            .applyInPandas(shifts, "pipeline_name string, measure string, day date, before double, after double"))
