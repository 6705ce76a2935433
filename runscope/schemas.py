"""Declared schemas of the exported workspace tables.

Reads always pass these, so a drifting export fails loudly instead of being re-inferred.
JSON payloads stay text; they are parsed where an operator needs them.
"""

from pyspark.sql.types import (ArrayType, BooleanType, IntegerType, LongType, MapType, StringType,
                               StructField, StructType, TimestampType)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, T, B = StringType(), LongType(), TimestampType(), BooleanType()
STRING_MAP = MapType(StringType(), StringType())

PIPELINE_RUNS = _schema(
    ("run_id", S), ("run_group_id", S), ("pipeline_name", S), ("parameters", S),
    ("run_start", T), ("run_end", T), ("duration_ms", L), ("status", S), ("message", S),
    ("last_updated", T), ("annotations", ArrayType(StringType())), ("run_dimension", STRING_MAP),
    ("is_latest", B))

RUN_UPDATES = _schema(
    ("seq", L), ("run_id", S), ("run_group_id", S), ("pipeline_name", S), ("status", S),
    ("run_start", T), ("run_end", T), ("duration_ms", L), ("message", S), ("last_updated", T),
    ("is_latest", B), ("ingested_at", T))

ACTIVITY_RUNS = _schema(
    ("pipeline_name", S), ("pipeline_run_id", S), ("activity_name", S), ("activity_type", S),
    ("activity_run_id", S), ("linked_service_name", S), ("status", S), ("activity_run_start", T),
    ("activity_run_end", T), ("duration_ms", L), ("input", S), ("output", S), ("error", S),
    ("extra", S))

TRIGGER_RUNS = _schema(
    ("trigger_run_id", S), ("trigger_name", S), ("trigger_type", S), ("trigger_run_timestamp", T),
    ("status", S), ("message", S), ("properties", STRING_MAP), ("triggered_pipelines", STRING_MAP),
    ("run_dimension", STRING_MAP), ("dependency_status", S))

ARTIFACTS = _schema(
    ("id", S), ("kind", S), ("name", S), ("type", S), ("properties", S), ("etag", S))

ARTIFACT_CHANGES = _schema(
    ("change_seq", L), ("batch_id", L), ("changed_at", T), ("op", S), ("kind", S), ("name", S),
    ("properties", S), ("etag", S))

API_ERRORS = _schema(
    ("error_id", L), ("occurred_at", T), ("context", S), ("error_class", S),
    ("status_code", IntegerType()), ("net_code", S), ("message", S), ("request_id", S),
    ("run_id", S), ("body", S))

LIST_PAGES = _schema(
    ("page_id", L), ("entity", S), ("page_no", IntegerType()), ("fetched_at", T), ("body", S))

SCRIPT_IMPORTS = _schema(
    ("name", S), ("query", S), ("description", S), ("pool_name", S), ("database_name", S),
    ("submitted_at", T))

ARTIFACT_VERSIONS = _schema(
    ("version_id", L), ("kind", S), ("name", S), ("saved_at", T), ("deleted", B), ("properties", S), ("etag", S))

ACTIVITY_ATTEMPTS = _schema(
    ("attempt_id", L), ("activity_run_id", S), ("pipeline_run_id", S), ("pipeline_name", S), ("activity_name", S),
    ("status", S), ("attempt_start", T), ("attempt_end", T), ("error", S), ("extra", S))

TABLES = {
    "pipeline_runs": PIPELINE_RUNS,
    "run_updates": RUN_UPDATES,
    "activity_runs": ACTIVITY_RUNS,
    "trigger_runs": TRIGGER_RUNS,
    "artifacts": ARTIFACTS,
    "artifact_changes": ARTIFACT_CHANGES,
    "api_errors": API_ERRORS,
    "list_pages": LIST_PAGES,
    "resource_pages": LIST_PAGES,
    "script_imports": SCRIPT_IMPORTS,
    "artifact_versions": ARTIFACT_VERSIONS,
    "activity_attempts": ACTIVITY_ATTEMPTS,
}
