"""Folding delivered batches of run updates into a stored current-state table.

Updates arrive in batches (one per UTC day of ``ingested_at``), in ascending ``seq``. They are merged into
a Parquet table partitioned by the day of the runs' last update, and then the highest ``seq`` merged so far is
recorded; a restarted job resumes after it. A batch that was merged but not recorded is merged again, which
changes nothing, since the greatest (last_updated, seq) per run always wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runscope.functions import time as TM
from runscope.operators.changelog import current_run_state
from runscope.operators.runs import is_active
from runscope.sources.exports import merge_by_day, stored_rows

STATE_COLUMNS = ["run_id", "pipeline_name", "status", "run_start", "run_end", "duration_ms", "last_updated", "seq"]


def pending_batches(run_updates: DataFrame, after_seq: int | None) -> list[int]:
    """The highest seq of each delivery day still to merge, oldest first: one small row per day."""
    pending = run_updates if after_seq is None else run_updates.where(F.col("seq") > after_seq)
    days = pending.groupBy(TM.utc_day("ingested_at").alias("day")).agg(F.max("seq").alias("last"))
    return [r["last"] for r in days.orderBy("last").collect()]


def newest_updates(run_updates: DataFrame) -> DataFrame:
    return current_run_state(run_updates).drop("is_active")


def fold_update_batches(spark: SparkSession, run_updates: DataFrame, state_root: str,
                        stop_after: int | None = None, catch_up: bool = False) -> DataFrame:
    """Merge the batches that wait into the state table under ``state_root``, one by one; returns each run's state.

    The highest seq is recorded after each batch. ``stop_after`` merges at most that many; the next call
    continues there. ``catch_up`` merges all that wait in one pass and records once, for first loads: the result
    is the same, and no day is written more than once. Batches are a range of ``seq``, which reaches the scan;
    copies of an update share its seq.
    """
    runs, progress = f"{state_root}/runs", f"{state_root}/progress"
    updates = run_updates.select(*STATE_COLUMNS, TM.utc_day("last_updated").alias("update_date"))
    merged = stored_rows(spark, progress, "max_seq long", "json").agg(F.max("max_seq")).first()[0]
    batches = pending_batches(run_updates, merged)[:stop_after]
    for last in batches[-1:] if catch_up else batches:
        batch = updates.where(F.col("seq") <= last)
        merge_by_day(newest_updates(batch if merged is None else batch.where(F.col("seq") > merged)),
                     runs, "run_id", "update_date", newest_updates)
        spark.range(1, numPartitions=1).select(F.lit(last).cast("long").alias("max_seq")).write.mode("append").json(progress)
        merged = last
    return stored_rows(spark, runs, updates.schema).drop("update_date").withColumn("is_active", is_active())
