"""Triggers that should have fired and didn't."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runscope.functions.rows import in_chunks

SCHEDULED = ("ScheduleTrigger", "TumblingWindowTrigger")


def missed_firings(trigger_runs: DataFrame, around: int = 10) -> DataFrame:
    """Gaps between a scheduled trigger's firings that are too long for its own rhythm.

    A gap's interval is the upper median of the up to ``around`` gaps before it and after it; with fewer than
    ``around`` of them it isn't judged. A gap of one and a half intervals or more lacks ``missed_firings``.
    Failed firings count as fired, repeated ones once.
    """
    fired = (trigger_runs.where(F.col("trigger_type").isin(*SCHEDULED) & F.col("trigger_run_timestamp").isNotNull())
             .select("trigger_name", F.col("trigger_run_timestamp").alias("last_fired")).distinct())
    trigger = Window.partitionBy("chunk", "trigger_name").orderBy("last_fired")
    gaps = (in_chunks(fired, [F.col("trigger_name"), F.col("last_fired")], around + 1)
            .withColumn("next_fired", F.lead("last_fired").over(trigger))
            .withColumn("gap", F.unix_micros("next_fired") - F.unix_micros("last_fired")))
    near = F.sort_array(F.concat(F.collect_list("gap").over(trigger.rowsBetween(-around, -1)),
                                 F.collect_list("gap").over(trigger.rowsBetween(1, around))))
    judged = (gaps.withColumn("near", near).where(F.col("own") & F.col("gap").isNotNull() & (F.size("near") >= around))
              .withColumn("interval", F.get("near", F.floor(F.size("near") / 2).cast("int"))))
    return judged.where("2 * gap >= 3 * interval").select(
        "trigger_name", "last_fired", "next_fired", F.expr("interval div 1000").alias("interval_ms"),
        F.expr("(2 * gap + interval) div (2 * interval) - 1").alias("missed_firings"))
