"""Joins across runs, activities and triggers that explain failures and find gaps in the exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runscope.functions import json as J
from runscope.functions import time as TM
from runscope.functions.rows import distinct_rows
from runscope.operators.runs import current_runs_since, for_current, trigger_links


def failure_drilldown(pipeline_runs: DataFrame, activity_runs: DataFrame, as_of, hours: float = 24) -> DataFrame:
    """Recent failed runs, each with its failed activities and their error code and message.

    A failed run without a failed activity keeps one row with NULL activity fields; the
    message then falls back to the run's own message.
    """
    runs = for_current(pipeline_runs, "pipeline_name", "message")
    failed = (current_runs_since(runs, TM.hours_back(as_of, hours))
              .where(F.col("status") == "Failed")
              .select("run_id", "pipeline_name", "last_updated", F.col("message").alias("_run_message")))
    # only activities of the recent failed runs are read further; repeats collapse on the output columns
    wanted = failed.select(F.col("run_id").alias("pipeline_run_id"))
    v = J.parse("error")
    acts = (activity_runs.where(F.col("status") == "Failed").join(wanted, "pipeline_run_id", "left_semi")
            .select(F.col("pipeline_run_id").alias("run_id"), "activity_run_id", "activity_name", "activity_type",
                    J.nonempty_string_at(v, "$.errorCode").alias("error_code"),
                    J.nonempty_string_at(v, "$.message").alias("_act_message"))
            .distinct())
    joined = failed.join(acts, "run_id", "left")
    return joined.select("run_id", "pipeline_name", "last_updated", "activity_run_id", "activity_name",
                         "activity_type", "error_code",
                         F.coalesce("_act_message", "_run_message").alias("error_message"))


def orphan_activity_runs(activity_runs: DataFrame, pipeline_runs: DataFrame) -> DataFrame:
    """Activity runs whose pipeline run is absent from the run exports (one row per activity run id)."""
    runs = pipeline_runs.select(F.col("run_id").alias("pipeline_run_id")).distinct()
    acts = activity_runs.select("activity_run_id", "pipeline_run_id", "pipeline_name")
    orphans = acts.join(runs, "pipeline_run_id", "left_anti")
    return orphans.groupBy("activity_run_id").agg(F.min("pipeline_run_id").alias("pipeline_run_id"),
                                                   F.min("pipeline_name").alias("pipeline_name"))


def runs_without_activities(current: DataFrame, activity_runs: DataFrame) -> DataFrame:
    """Started (not queued) runs with no activity run at all."""
    acts = activity_runs.select(F.col("pipeline_run_id").alias("run_id")).distinct()
    return (current.where(F.col("status") != "Queued").join(acts, "run_id", "left_anti")
            .select("run_id", "pipeline_name", "status", "run_start"))


def trigger_run_reconciliation(trigger_runs: DataFrame, current: DataFrame) -> DataFrame:
    """Every run a firing claims to have started, matched to the exports, with an outcome and delay."""
    links = trigger_links(trigger_runs).select("trigger_run_id", "trigger_name", "trigger_run_timestamp",
                                               "pipeline_name", "run_id")
    runs = current.select("run_id", F.col("pipeline_name").alias("_run_pipeline"), "run_start",
                          F.lit(True).alias("_found"))
    j = links.join(runs, "run_id", "left")
    outcome = (F.when(F.col("run_id").isNull() & F.col("pipeline_name").isNull(), "nothing_started")
               .when(F.col("_found").isNull(), "missing_run")
               .when(~F.col("_run_pipeline").eqNullSafe(F.col("pipeline_name")), "name_mismatch")
               .otherwise("started"))
    delay = F.when(F.col("_found").isNotNull(), TM.millis_between("run_start", "trigger_run_timestamp"))
    return j.select("trigger_run_id", "trigger_name", "pipeline_name", "run_id",
                    outcome.alias("outcome"), delay.alias("start_delay_ms"))


def activity_error_codes(activity_runs: DataFrame) -> DataFrame:
    """Failed activities per type, error code and failure type taken from the error payload."""
    failed = distinct_rows(activity_runs.where(F.col("status") == "Failed"),
                           ["activity_type", "pipeline_name", "error"])
    v = J.parse("error")
    obj = J.is_object(v)
    code = F.when(obj, F.nullif(J.text_at(v, "$.errorCode"), F.lit("")))
    ftype = F.when(obj, F.nullif(J.text_at(v, "$.failureType"), F.lit("")))
    return (failed.select("activity_type", "pipeline_name", code.alias("error_code"), ftype.alias("failure_type"))
            .groupBy("activity_type", "error_code", "failure_type")
            .agg(F.count(F.lit(1)).alias("failures"), F.count_distinct("pipeline_name").alias("pipelines")))


def skipped_after_failure(activity_runs: DataFrame) -> DataFrame:
    """How many activities were skipped in the runs where each activity failed."""
    acts = distinct_rows(activity_runs, ["pipeline_run_id", "pipeline_name", "activity_name", "status"])
    skipped = (acts.where(F.col("status") == "Skipped").groupBy("pipeline_run_id")
               .agg(F.count(F.lit(1)).alias("_skipped")))
    failed = acts.where(F.col("status") == "Failed").join(skipped, "pipeline_run_id", "left")
    return (failed.groupBy("pipeline_name", "activity_name")
            .agg(F.count(F.lit(1)).alias("failures"),
                 F.coalesce(F.sum("_skipped"), F.lit(0)).cast("long").alias("skipped"))
            .withColumn("mean_skipped", F.col("skipped").cast("double") / F.col("failures")))
