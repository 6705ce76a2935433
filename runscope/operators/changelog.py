"""The run status change log: current state, late and out-of-order updates, transitions.

Copies of one delivered update share its ``seq`` and count once. Event time is
``last_updated``; arrival order is ``seq``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runscope.functions import time as TM
from runscope.operators.runs import FINAL_STATUSES, is_active, keep_first


def unique_updates(run_updates: DataFrame) -> DataFrame:
    return run_updates.dropDuplicates(["seq"])


def state_order() -> list[Column]:
    """Newest event first; among equal event times, the later arrival."""
    return [F.col("last_updated").desc_nulls_last(), F.col("seq").desc()]


def current_run_state(run_updates: DataFrame) -> DataFrame:
    """One row per run: its update with the greatest (last_updated, seq), with an active flag.

    Arrival order only breaks event-time ties, so a late update never replaces a newer state.
    """
    return keep_first(run_updates, ["run_id"], state_order()).withColumn("is_active", is_active())


def late_updates(run_updates: DataFrame) -> DataFrame:
    """Updates that arrived after a newer update of the same run, and how far behind they were."""
    u = unique_updates(run_updates)
    w = Window.partitionBy("run_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    u = u.withColumn("_newest_before", F.max("last_updated").over(w))
    return (u.where(F.col("_newest_before") > F.col("last_updated"))
            .select("seq", "run_id", "status", "last_updated", "ingested_at",
                    TM.millis_between("_newest_before", "last_updated").alias("behind_ms")))


def status_regressions(run_updates: DataFrame) -> DataFrame:
    """Runs whose consecutive updates (arrival order) go from a final status to another status."""
    u = unique_updates(run_updates)
    w = Window.partitionBy("run_id").orderBy("seq")
    u = u.withColumn("_prev", F.lag("status").over(w))
    reg = F.col("_prev").isin(*FINAL_STATUSES) & (F.col("status") != F.col("_prev"))
    u = u.withColumn("_reg", F.coalesce(reg, F.lit(False)))
    out = u.groupBy("run_id").agg(F.min_by("pipeline_name", "seq").alias("pipeline_name"),
                                  F.count_if("_reg").alias("regressions"),
                                  F.min(F.when(F.col("_reg"), F.col("seq"))).alias("first_regression_seq"))
    return out.where(F.col("regressions") > 0)


def status_transitions(run_updates: DataFrame) -> DataFrame:
    """Counts of status changes between consecutive updates in event-time order, per pipeline."""
    u = unique_updates(run_updates)
    w = Window.partitionBy("run_id").orderBy(F.col("last_updated").asc_nulls_first(), "seq")
    u = u.withColumn("from_status", F.lag("status").over(w))
    return (u.where(F.col("from_status").isNotNull() & (F.col("from_status") != F.col("status")))
            .groupBy("pipeline_name", "from_status", F.col("status").alias("to_status"))
            .agg(F.count(F.lit(1)).alias("transitions")))


UNIFIED = ["run_id", "pipeline_name", "status", "run_start", "run_end", "duration_ms", "last_updated"]


def unify_run_history(exports: DataFrame, updates: DataFrame, pages: DataFrame) -> DataFrame:
    """One current record per run over three sources, with the sources that hold it and whether they agree.

    The newest record wins, whichever source it is from; among equally new ones a final status,
    then the longest duration.
    """
    order = [F.col("last_updated").desc_nulls_last(), F.col("status").isin(*FINAL_STATUSES).desc_nulls_last(),
             *[F.col(c).desc_nulls_last() for c in ("duration_ms", "run_start", "run_end")], F.col("status"), F.col("pipeline_name")]
    sources = {"in_exports": exports, "in_updates": updates, "in_pages": pages}
    rows = [df.select(*UNIFIED, F.lit(name).alias("source")) for name, df in sources.items()]
    each = keep_first(rows[0].unionByName(rows[1]).unionByName(rows[2]), ["run_id", "source"], order)
    run = Window.partitionBy("run_id")
    return (each.withColumns({name: F.max(F.col("source") == name).over(run) for name in sources}
                             | {"agreed": F.min("status").over(run) == F.max("status").over(run),
                                "_first": F.row_number().over(run.orderBy(*order))})
            .where("_first = 1").select(*UNIFIED, *sources, "agreed"))
