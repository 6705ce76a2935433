"""Saved versions of catalog artifacts: what changed between two times, and what the changes did to runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runscope.functions import json as J
from runscope.functions import time as TM
from runscope.functions.rows import salted_join
from runscope.functions.text import HIDDEN
from runscope.operators.runs import keep_first


def catalog_at(artifact_versions: DataFrame, at) -> DataFrame:
    """The artifacts that exist at a time, each with its newest version saved by then."""
    saved = artifact_versions.where(F.col("saved_at") <= TM.ts_literal(at))
    newest = keep_first(saved, ["kind", "name"], [F.col("saved_at").desc(), F.col("version_id").desc()])
    return newest.where(~F.col("deleted")).select("kind", "name", "properties")


def catalog_diff(artifact_versions: DataFrame, before, after) -> DataFrame:
    """Artifacts added, removed or changed between two times, with the top-level keys that differ.

    Definitions compare as JSON values, whatever their layout and key order. What is no JSON object
    compares as text and has no keys.
    """
    def side(at, name):
        fields = F.transform_values(J.object_as_map(J.parse("properties")), lambda _, v: F.to_json(v))
        return catalog_at(artifact_versions, at).select("kind", "name", F.struct("properties", fields.alias("fields")).alias(name))

    both = side(before, "old").join(side(after, "new"), ["kind", "name"], "full")
    old, new = F.col("old.fields"), F.col("new.fields")
    differ = F.filter(F.array_sort(F.array_union(F.map_keys(old), F.map_keys(new))),
                      lambda k: ~F.try_element_at(old, k).eqNullSafe(F.try_element_at(new, k)))
    objects = old.isNotNull() & new.isNotNull()
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(F.when(objects, F.size(differ) > 0).otherwise(~F.col("old.properties").eqNullSafe(F.col("new.properties"))), "changed"))
    return (both.select("kind", "name", change.alias("change"), F.when(objects, differ).alias("changed_keys"))
            .where("change is not null"))


def definition_change_impact(artifact_versions: DataFrame, pipeline_runs: DataFrame, current: DataFrame) -> DataFrame:
    """Success rate of each pipeline version's runs, next to that of the version before it that has runs.

    A version is in force from its save to the next one. Runs find theirs by pipeline and UTC day, so a
    busy pipeline with many versions is neither sorted in one task nor matched with all of them.
    """
    versions = (artifact_versions.where("kind = 'pipelines'").dropDuplicates(["version_id"])
                .select("version_id", F.col("name").alias("pipeline_name"), "saved_at", "deleted"))
    w = Window.partitionBy("pipeline_name").orderBy("saved_at", "version_id")
    last_day = pipeline_runs.agg(TM.utc_day(F.max("run_start"))).first()[0]
    first, last = TM.utc_day("saved_at"), F.coalesce(TM.utc_day("until"), F.lit(last_day).cast("date"))
    days = (versions.withColumn("until", F.lead("saved_at").over(w)).where(~F.col("deleted"))
            .withColumn("day", F.explode(F.when(first <= last, F.sequence(first, last)))))
    runs = current.where("run_start is not null").select("pipeline_name", "run_start", "status", TM.utc_day("run_start").alias("day"))
    met = runs.join(days, ["pipeline_name", "day"]).where("run_start >= saved_at and (until is null or run_start < until)")
    rates = (met.groupBy("version_id", "pipeline_name", "saved_at")
             .agg(F.count(F.lit(1)).alias("total_runs"), F.count_if(F.col("status") == "Failed").alias("failed_runs"),
                  (F.count_if(F.col("status") == "Succeeded") / F.count(F.lit(1)) * 100).alias("success_rate")))
    return rates.withColumn("previous_success_rate", F.lag("success_rate").over(w))


def shareable_activities(activity_runs: DataFrame, artifact_versions: DataFrame) -> DataFrame:
    """One row per activity run, without the inputs and outputs that any version of its pipeline declares secure.

    Errors are left out, since their texts may quote a payload.
    """
    activities = (artifact_versions.where("kind = 'pipelines'")
                  .select(F.col("name").alias("pipeline_name"), F.explode(J.array_at(J.parse("properties"), "$.activities")).alias("activity"))
                  .select("pipeline_name", J.string_at("activity", "$.name").alias("activity_name"),
                          J.is_true_at("activity", "$.policy.secureInput").alias("hide_input"),
                          J.is_true_at("activity", "$.policy.secureOutput").alias("hide_output")))
    secure = (activities.where("hide_input or hide_output").groupBy("pipeline_name", "activity_name")
              .agg(F.max("hide_input").alias("hide_input"), F.max("hide_output").alias("hide_output")))
    columns = ["activity_run_id", "pipeline_run_id", "pipeline_name", "activity_name", "activity_type", "status",
               "activity_run_start", "activity_run_end", "duration_ms", "input", "output"]
    newest = [F.col("activity_run_end").desc_nulls_last(), F.col("duration_ms").desc_nulls_last(), *columns]
    runs = keep_first(activity_runs.select(*columns), ["activity_run_id"], newest)
    joined = salted_join(runs, secure, ["pipeline_name", "activity_name"], "left")
    for name in ("input", "output"):
        joined = joined.withColumn(name, F.when(F.col(f"hide_{name}"), F.lit(HIDDEN)).otherwise(F.col(name)))
    return joined.select(*columns)
