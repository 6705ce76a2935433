"""The critical path of a run: the chain of activity executions that set its total duration.

Starting from the activity execution that finished last, each step goes to the
prerequisite (by the pipeline definition's ``dependsOn``) whose execution in the same run
finished latest; the chain ends at an activity without executed prerequisites. A run's
executions are brought together once, and its whole chain is then followed in one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runscope.operators.graph import dependency_edges, pipeline_activities
from runscope.operators.runs import keep_first


def last_finish():
    """Latest end first; ties by activity run id."""
    return [F.col("activity_run_end").desc_nulls_last(), F.col("activity_run_id").asc()]


def run_critical_path(activity_runs: DataFrame, artifacts: DataFrame, max_steps: int | None = None) -> DataFrame:
    """One row per step of each run's critical path, step 1 being the last activity to finish.

    Executions of one activity in a run are reduced to the one that ended last, and a
    prerequisite only qualifies if it ended no later than the step started.
    """
    prereqs = (dependency_edges(pipeline_activities(artifacts)).groupBy("pipeline_name", F.col("src").alias("activity_name"))
               .agg(F.collect_set("dst").alias("prereqs")))
    execs = activity_runs.where("activity_run_end is not null and pipeline_run_id is not null").select(
        "pipeline_name", "pipeline_run_id", "activity_name", "activity_run_id", "activity_run_start", "activity_run_end", "duration_ms", "status")
    # both the choice of executions and the grouping find a run's rows in one partition
    execs = keep_first(execs.join(prereqs, ["pipeline_name", "activity_name"], "left").repartition("pipeline_run_id"),
                       ["pipeline_run_id", "activity_name"], last_finish())
    # sorted by the first two fields, as ``last_finish`` does
    execution = F.struct((-F.unix_micros("activity_run_end")).alias("order"), "activity_run_id", "activity_name", "pipeline_name", "status",
                         "activity_run_start", "activity_run_end", "duration_ms", "prereqs")
    runs = execs.groupBy("pipeline_run_id").agg(F.array_sort(F.collect_list(execution)).alias("execs"))

    def followed(path: Column, _: Column) -> Column:
        """``path`` with its next step, or with NULL where it ends."""
        last = F.element_at(path, -1)
        before = F.get(F.filter("execs", lambda e: F.array_contains(last["prereqs"], e["activity_name"])
                                & (e["activity_run_end"] <= last["activity_run_start"])), F.lit(0))
        seen = F.exists(path, lambda step: step["activity_name"] == before["activity_name"])
        return F.when(last.isNull(), path).otherwise(F.concat(path, F.array(F.when(~seen, before))))

    rounds = F.slice("execs", 1, F.size("execs") if max_steps is None else max_steps - 1)
    path = F.aggregate(rounds, F.array(F.get("execs", F.lit(0))), followed)
    return (runs.select("pipeline_run_id", F.posexplode(path).alias("place", "at")).where("at is not null")
            .select(F.col("pipeline_run_id").alias("run_id"), "at.pipeline_name", (F.col("place") + 1).cast("long").alias("step"),
                    *[f"at.{c}" for c in ("activity_name", "activity_run_id", "status", "activity_run_start", "activity_run_end", "duration_ms")]))
