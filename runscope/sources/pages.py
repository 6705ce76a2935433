"""Raw list responses of the workspace API turned into typed run rows.

Each page body is ``{"value": [records], "continuationToken": ...}`` with camelCase record
fields and ISO timestamps with up to seven fractional digits (cut to microseconds).
Pages that are not JSON or lack a ``value`` array are quarantined with their page id;
records missing a run id, pipeline name or status, or with a non-integer duration, are
quarantined with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runscope.functions import json as J
from runscope.operators.runs import ACTIVITY_STATUSES, keep_first

# Declared record schema of a run list entry: camelCase field, output column, output type.
RUN_RECORD_FIELDS = (
    ("runId", "run_id", "string"),
    ("runGroupId", "run_group_id", "string"),
    ("pipelineName", "pipeline_name", "string"),
    ("runStart", "run_start", "timestamp"),
    ("runEnd", "run_end", "timestamp"),
    ("durationInMs", "duration_ms", "bigint"),
    ("status", "status", "string"),
    ("message", "message", "string"),
    ("lastUpdated", "last_updated", "timestamp"),
    ("isLatest", "is_latest", "boolean"),
)
RUN_DETAIL_FIELDS = (
    ("parameters", "parameters", "json"),
    ("annotations", "annotations", "array<string>"),
    ("runDimension", "run_dimension", "map<string,string>"),
)

REQUIRED_TEXT = ("runId", "pipelineName", "status")


def _field(r, name: str, dtype: str):
    node = J.at(r, f"$.{name}")
    if dtype == "string":
        return J.string_at(r, f"$.{name}")
    if dtype == "timestamp":
        return F.try_to_timestamp(J.string_at(r, f"$.{name}"))
    if dtype == "json":
        return F.when(J.is_object(node), F.to_json(node))
    if "<" in dtype:
        return F.try_variant_get(node, "$", dtype)
    if dtype == "boolean":
        return F.when(F.schema_of_variant(node) == "BOOLEAN", F.try_variant_get(node, "$", "boolean"))
    return F.when(F.schema_of_variant(node) == "BIGINT", F.try_variant_get(node, "$", "bigint"))


def parse_run_pages(list_pages: DataFrame, entity: str = "pipelineRuns",
                    details: bool = False) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(typed runs, broken pages, invalid records).

    Typed runs are distinct over all output columns, so records repeated across
    re-fetched or overlapping pages appear once. With ``details``, parameters, annotations and dimensions
    come too, and repeated records stay.
    """
    pages = list_pages.where(F.col("entity") == entity).select("page_id", "body", J.parse("body").alias("v"))
    pages = pages.withColumn("records", J.array_at("v", "$.value"))
    broken = (pages.where(F.col("records").isNull())
              .select("page_id", F.when(F.col("v").isNull(), "body is not valid JSON")
                      .otherwise("no value array").alias("reason")))
    recs = pages.where(F.col("records").isNotNull()).select("page_id", F.explode("records").alias("r"))
    fields = RUN_RECORD_FIELDS + (RUN_DETAIL_FIELDS if details else ())
    cols = [_field(F.col("r"), src, t).alias(dst) for src, dst, t in fields]
    dur = J.at("r", "$.durationInMs")
    dur_ok = dur.isNull() | F.is_variant_null(dur) | (F.schema_of_variant(dur) == "BIGINT")
    checks = [F.when(F.coalesce(J.string_at("r", f"$.{f}"), F.lit("")) == "", F.lit(f"missing {f}"))
              for f in REQUIRED_TEXT]
    checks.append(F.when(~dur_ok, F.lit("durationInMs is not an integer")))
    typed = recs.select("page_id", *cols, F.array_compact(F.array(*checks)).alias("problems"))
    invalid = (typed.where(F.size("problems") > 0)
               .select("page_id", "run_id", F.array_join("problems", "; ").alias("reason")))
    runs = typed.where(F.size("problems") == 0).select(*[dst for _, dst, _ in fields])
    return runs if details else runs.distinct(), broken, invalid


def listing_gaps(pages: DataFrame, block: int = 10_000) -> DataFrame:
    """Per listing (``entity``), the pages that it lacks and those that can't be read, found by following its links.

    Pages are numbered from 0. A page that can be read and names a next page or a continuation token leads to the
    page after it, fetched or not. A page fetched again counts once, and can be read if any of its copies can.
    Numbers are compared in blocks, so a long listing isn't held in one place.
    """
    v = J.parse("body")
    readable = J.is_object(v) & J.array_at(v, "$.value").isNotNull()
    leads_on = readable & F.coalesce(J.nonempty_string_at(v, "$.nextLink"), J.nonempty_string_at(v, "$.continuationToken")).isNotNull()
    found = (pages.select("entity", F.col("page_no").cast("long").alias("page"), readable.alias("readable"), leads_on.alias("leads_on"))
             .groupBy("entity", "page").agg(F.max("readable").alias("readable"), F.max("leads_on").alias("leads_on")))
    last = found.groupBy("entity").agg(F.max(F.col("page") + F.col("leads_on").cast("int")).alias("last"))
    fetched = found.groupBy("entity", F.expr(f"page div {block}").alias("block")).agg(
        F.collect_list("page").alias("fetched"), F.sort_array(F.collect_list(F.when(~F.col("readable"), F.col("page")))).alias("unreadable"))
    expected = F.sequence(F.col("block") * block, F.least(F.col("last"), F.col("block") * block + block - 1))
    none = F.array().cast("array<bigint>")
    blocks = (last.select("entity", "last", F.explode(F.expr(f"sequence(0L, last div {block})")).alias("block"))
              .join(fetched, ["entity", "block"], "left")
              .select("entity", "last", "block", F.array_except(expected, F.coalesce("fetched", none)).alias("missing"),
                      F.coalesce("unreadable", none).alias("unreadable")))

    def joined(name):  # the blocks' arrays one after another
        return F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("block", name))), lambda x: x[name]))

    return (blocks.groupBy("entity", "last").agg(joined("missing").alias("missing_pages"), joined("unreadable").alias("unreadable_pages"))
            .select("entity", (F.col("last") + 1).alias("pages"), "missing_pages", "unreadable_pages",
                    (F.size("missing_pages") + F.size("unreadable_pages") == 0).alias("complete")))


def read_page_files(spark, path: str, entity: str) -> DataFrame:
    """Saved list responses, one JSON document per file, as list page rows of ``entity``.

    ``page_id`` is a hash of the file path and ``fetched_at`` the file's modification time,
    so re-reading the same folder yields the same pages.
    """
    files = spark.read.option("wholetext", "true").text(path).select(
        F.col("value").alias("body"), F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_modification_time").alias("fetched_at"))
    return files.select(F.xxhash64("_path").alias("page_id"), F.lit(entity).alias("entity"),
                        F.lit(None).cast("int").alias("page_no"), "fetched_at", "body")


def newest() -> list[Column]:
    """A record read again later replaces the earlier one; on one page the last one counts."""
    return [F.col("fetched_at").desc_nulls_last(), F.col("page_id").desc(), F.col("place").desc()]


def _records_as_text(list_pages: DataFrame, *entities: str) -> tuple[DataFrame, DataFrame]:
    """(one row per record of every good page with the record's JSON text, broken pages with reasons)."""
    pages = list_pages.where(F.col("entity").isin(*entities)).select(
        "page_id", "entity", "fetched_at", F.from_json("body", "struct<value: array<string>>").alias("p"),
        J.parse("body").alias("v"))
    good = J.array_at("v", "$.value").isNotNull()
    broken = pages.where(~F.coalesce(good, F.lit(False))).select(
        "page_id", F.when(F.col("v").isNull(), "body is not valid JSON").otherwise("no value array").alias("reason"))
    recs = pages.where(good).select("page_id", "entity", "fetched_at", F.posexplode("p.value").alias("place", "record"))
    return recs, broken


# Declared record schema of an artifact list entry; properties stay JSON text in their original order.
ARTIFACT_RECORD = "struct<id: string, name: string, type: string, properties: string, etag: string>"


def parse_artifact_pages(list_pages: DataFrame, *kinds: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(artifacts of ``kinds``, broken pages, invalid records) from list responses of those kinds.

    A record is valid when name is a non-empty string and properties is a JSON object. Each kind
    and name gives one row, the record from the newest page.
    """
    recs, broken = _records_as_text(list_pages, *kinds)
    typed = recs.withColumn("a", F.from_json("record", ARTIFACT_RECORD)).withColumn("r", J.parse("record"))
    checks = F.array_compact(F.array(
        F.when(F.coalesce(J.string_at("r", "$.name"), F.lit("")) == "", F.lit("missing name")),
        F.when(~J.is_object(J.at("r", "$.properties")), F.lit("properties are not a JSON object"))))
    typed = typed.select("page_id", "fetched_at", "place", F.col("entity").alias("kind"), "a.*", checks.alias("problems"))
    invalid = typed.where(F.size("problems") > 0).select("page_id", "id", F.array_join("problems", "; ").alias("reason"))
    artifacts = keep_first(typed.where(F.size("problems") == 0), ["kind", "name"], newest())
    return artifacts.select("id", "kind", "name", "type", "properties", "etag"), broken, invalid


# Declared record schema of an activity run list entry: camelCase field, output column, type.
ACTIVITY_RECORD_FIELDS = (
    ("pipelineName", "pipeline_name", "string"),
    ("pipelineRunId", "pipeline_run_id", "string"),
    ("activityName", "activity_name", "string"),
    ("activityType", "activity_type", "string"),
    ("activityRunId", "activity_run_id", "string"),
    ("linkedServiceName", "linked_service_name", "string"),
    ("status", "status", "string"),
    ("activityRunStart", "activity_run_start", "timestamp"),
    ("activityRunEnd", "activity_run_end", "timestamp"),
    ("durationInMs", "duration_ms", "bigint"),
    ("input", "input", "json"),
    ("output", "output", "json"),
    ("error", "error", "json"),
)

ACTIVITY_REQUIRED = ("pipelineRunId", "pipelineName", "activityName", "activityType", "activityRunId", "status")


def parse_activity_pages(list_pages: DataFrame, entity: str = "activityRuns") -> tuple[DataFrame, DataFrame, DataFrame]:
    """(typed activity runs, broken pages, invalid records); input, output and error stay JSON text.

    Each activity run gives one row, the valid record from the newest page.
    """
    recs, broken = _records_as_text(list_pages, entity)
    text_fields = [f for f, _, t in ACTIVITY_RECORD_FIELDS if t == "json"]
    raw = F.from_json("record", "struct<" + ", ".join(f"{f}: string" for f in text_fields) + ">")
    typed = recs.select("page_id", "fetched_at", "place", J.parse("record").alias("r"), raw.alias("raw"))
    cols = [(F.col(f"raw.{src}") if t == "json" else _field(F.col("r"), src, t)).alias(dst)
            for src, dst, t in ACTIVITY_RECORD_FIELDS]
    dur = J.at("r", "$.durationInMs")
    checks = [F.when(F.coalesce(J.string_at("r", f"$.{f}"), F.lit("")) == "", F.lit(f"missing {f}"))
              for f in ACTIVITY_REQUIRED]
    checks.append(F.when(~(dur.isNull() | F.is_variant_null(dur) | (F.schema_of_variant(dur) == "BIGINT")),
                         F.lit("durationInMs is not an integer")))
    status = J.string_at("r", "$.status")
    checks.append(F.when((status != "") & ~status.isin(*ACTIVITY_STATUSES), F.lit("unknown status")))
    typed = typed.select("page_id", "fetched_at", "place", *cols, F.array_compact(F.array(*checks)).alias("problems"))
    invalid = typed.where(F.size("problems") > 0).select("page_id", "activity_run_id",
                                                         F.array_join("problems", "; ").alias("reason"))
    acts = keep_first(typed.where(F.size("problems") == 0), ["activity_run_id"], newest()) \
        .select(*[dst for _, dst, _ in ACTIVITY_RECORD_FIELDS])
    return acts, broken, invalid
