"""What to copy again after a period of bad data, and in which order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runscope.functions import json as J
from runscope.functions import time as TM
from runscope.functions.rows import distinct_rows
from runscope.session import work_root


def copies_since(activity_runs: DataFrame, first) -> DataFrame:
    """Succeeded copies that ended at ``first`` or later, with the datasets they read and wrote; exact repeats count once."""
    given = J.parse("input")
    done = activity_runs.where((F.col("activity_type") == "Copy") & (F.col("status") == "Succeeded")
                               & (F.col("activity_run_end") >= first) & (F.col("activity_run_start") <= F.col("activity_run_end")))
    named = done.withColumns({"started": F.col("activity_run_start"), "ended": F.col("activity_run_end"),
                              "source_dataset": J.string_at(given, "$.source.dataset"), "sink_dataset": J.string_at(given, "$.sink.dataset")})
    return distinct_rows(named, ["activity_run_id", "pipeline_run_id", "pipeline_name", "started", "ended", "source_dataset", "sink_dataset"])


def with_origins(copies: DataFrame) -> DataFrame:
    """Each copy with ``origin``: the dataset it read and when that was last written before the copy started.

    Times are sorted within an hour of a dataset; what earlier hours leave behind comes from one row per hour. So
    a dataset that most copies read is still spread over many tasks.
    """
    writes = copies.where("sink_dataset is not null").select(F.col("sink_dataset").alias("dataset"), F.col("ended").alias("at"),
                                                             F.col("ended").alias("written")).distinct()
    reads = copies.where("source_dataset is not null").select(F.col("source_dataset").alias("dataset"), F.col("started").alias("at"),
                                                              F.struct("*").alias("copy"))
    hour = ["dataset", "hour"]
    events = reads.unionByName(writes, allowMissingColumns=True).withColumn("hour", TM.utc_hour("at"))
    # a write at the very moment of a read comes after it
    in_hour = Window.partitionBy(*hour).orderBy("at", F.col("written").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    earlier_hours = Window.partitionBy("dataset").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    left_behind = events.groupBy(*hour).agg(F.max("written").alias("last")).select(*hour, F.max("last").over(earlier_hours).alias("before"))
    found = (events.withColumn("written", F.last("written", ignorenulls=True).over(in_hour)).where("copy is not null")
             .join(left_behind, hour).withColumn("written", F.coalesce("written", "before")))
    origin = F.when(F.col("written").isNotNull(), F.struct("dataset", F.col("written").alias("ended")))
    return found.select("copy.*", origin.alias("origin")).unionByName(copies.where("source_dataset is null"), allowMissingColumns=True)


def longest_ways(links: DataFrame, starts: DataFrame) -> DataFrame:
    """For each ``node``, the most steps (``stage``) that lead to it from one of ``starts``; nodes that none reaches are left out.

    ``links`` lead from ``node`` to ``up``, without cycles. Each pass doubles the steps that a link spans, so
    passes grow with the logarithm of the longest chain. The driver only learns whether links are left.
    """
    work_root(links.sparkSession)
    steps, ways, links = 1, starts.select("node", F.lit(0).cast("long").alias("stage")).checkpoint(), links.checkpoint()
    while not links.isEmpty():
        top = ways.select(F.col("node").alias("up"), "stage")
        longer = links.join(top, "up").select("node", (F.col("stage") + steps).alias("stage"))
        ways = ways.unionByName(longer).groupBy("node").agg(F.max("stage").alias("stage")).checkpoint()
        links = links.join(links.select(F.col("node").alias("up"), F.col("up").alias("top")), "up").select("node", F.col("top").alias("up")).distinct().checkpoint()
        steps *= 2
    return ways


def backfill_plan(activity_runs: DataFrame, first, last) -> DataFrame:
    """Copies to repeat because they ended from ``first`` until before ``last``, or read what such a copy led to.

    A copy reads what was written last before it started; if several copies wrote the dataset at that moment, it
    reads from all of them. ``stage`` tells the order: whoever repeats the copies stage by stage never reads
    data that is still bad. Older copies can't pass on bad data, so only those since ``first`` are read.
    """
    first, last = TM.ts_literal(first), TM.ts_literal(last)
    copies = copies_since(activity_runs, first)
    work_root(copies.sparkSession)
    copies = with_origins(copies.checkpoint()).checkpoint()
    # copies that wrote a dataset at the same moment are one node: readers depend on all of them
    writes = copies.where("sink_dataset is not null").withColumn("node", F.struct(F.col("sink_dataset").alias("dataset"), "ended"))
    links = writes.where("origin is not null").select("node", F.col("origin").alias("up")).distinct()
    ways = longest_ways(links, writes.where(F.col("ended") < last).select("node").distinct())
    stage = F.coalesce(F.col("stage") + 1, F.when(F.col("ended") < last, F.lit(0).cast("long")))
    return (copies.join(ways.withColumnRenamed("node", "origin"), "origin", "left").withColumn("stage", stage).where("stage is not null")
            .select("activity_run_id", "pipeline_run_id", "pipeline_name", "sink_dataset", "stage"))
