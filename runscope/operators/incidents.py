"""Failures of activities over time: incidents on linked services, and what retries achieved."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runscope.functions import json as J
from runscope.functions import time as TM
from runscope.functions.rows import distinct_rows


def linked_service_incidents(activity_runs: DataFrame, gap_hours: float = 1) -> DataFrame:
    """Failures on one linked service that follow each other within ``gap_hours``, as one row per incident.

    Failures are first grouped inside each UTC day; only the days' groups, at most one per gap, are then
    joined up across midnight. A service with a third of all failures is thus never sorted in one task.
    """
    gap = int(gap_hours * 3_600_000_000)
    failures = activity_runs.where((F.col("status") == "Failed") & F.col("linked_service_name").isNotNull()
                                   & F.col("activity_run_end").isNotNull())
    failures = (distinct_rows(failures, ["linked_service_name", "activity_run_end", "pipeline_run_id", "pipeline_name"])
                .withColumn("day", TM.utc_day("activity_run_end")))

    def number(df: DataFrame, keys: list[str], start: str, end: str, name: str) -> DataFrame:
        w = Window.partitionBy(*keys).orderBy(start)
        apart = F.unix_micros(start) - F.unix_micros(F.lag(end).over(w)) > gap
        return (df.withColumn("_new", F.coalesce(apart, F.lit(False)).cast("long"))
                .withColumn(name, F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))).drop("_new"))

    part = ["linked_service_name", "day", "part"]
    runs = (number(failures, ["linked_service_name", "day"], "activity_run_end", "activity_run_end", "part")
            .groupBy(*part, "pipeline_name", "pipeline_run_id")
            .agg(F.count(F.lit(1)).alias("n"), F.min("activity_run_end").alias("first"), F.max("activity_run_end").alias("last")))
    parts = runs.groupBy(*part).agg(F.min("first").alias("start"), F.max("last").alias("end"))
    incidents = number(parts, ["linked_service_name"], "start", "end", "incident").select(*part, "incident")
    return (runs.join(incidents, part).groupBy("linked_service_name", "incident")
            .agg(F.min("first").alias("incident_start"), F.max("last").alias("incident_end"), F.sum("n").alias("failures"),
                 F.countDistinct("pipeline_run_id").alias("runs"), F.countDistinct("pipeline_name").alias("pipelines"))
            .drop("incident"))


def activity_retry_effect(activity_attempts: DataFrame) -> DataFrame:
    """Per activity, its failed attempts and how many of them a later attempt of the same execution made good.

    An attempt without a readable whole number in ``retryAttempt`` is the first one.
    """
    number = F.coalesce(J.integer_at(J.parse("extra"), "$.retryAttempt"), F.lit(0))
    attempts = (activity_attempts.select("attempt_id", "activity_run_id", "pipeline_name", "activity_name", "status", number.alias("number"))
                .dropDuplicates(["attempt_id"]))
    success = F.max(F.when(F.col("status") == "Succeeded", F.col("number"))).over(Window.partitionBy("activity_run_id"))
    failed = attempts.withColumn("success", success).where("status = 'Failed'")
    return (failed.groupBy("pipeline_name", "activity_name")
            .agg(F.count(F.lit(1)).alias("failed_attempts"), F.count_if(F.col("success") > F.col("number")).alias("recovered_attempts"))
            .withColumn("recovery_rate", F.col("recovered_attempts") / F.col("failed_attempts") * 100))


def copy_volume_by_dataset(activity_runs: DataFrame) -> DataFrame:
    """Succeeded copies with their rows and bytes, per UTC day, source and sink dataset; unknown ones are NULL."""
    given, result = J.parse("input"), J.parse("output")
    copies = activity_runs.where("activity_type = 'Copy' and status = 'Succeeded'").withColumns({
        "day": TM.utc_day("activity_run_start"),
        "source_dataset": J.string_at(given, "$.source.dataset"), "sink_dataset": J.string_at(given, "$.sink.dataset"),
        "rows_copied": F.coalesce(J.integer_at(result, "$.rowsCopied"), F.lit(0)),
        "bytes_read": F.coalesce(J.integer_at(result, "$.dataRead"), F.lit(0))})
    keys = ["day", "source_dataset", "sink_dataset"]
    return (distinct_rows(copies, [*keys, "rows_copied", "bytes_read"]).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("copies"), F.sum("rows_copied").alias("rows_copied"), F.sum("bytes_read").alias("bytes_read")))
