"""Ready-made jobs, one per query: each takes ``(spark, base_dir)`` and returns a DataFrame.

``base_dir`` holds the exported tables as ``<name>.parquet``. Defaults follow the
workspace's reporting conventions: reports are computed as of ``AS_OF``; lookbacks are
7 days for metrics, 24 hours for failures, 6 hours for stuck runs and 30 days for idle
definitions. Jobs that write tables put them in a fresh folder under the session's
checkpoint folder (``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runscope import session as S
from runscope.functions import time as TM
from runscope.operators import backfill as B
from runscope.operators import catalog as C
from runscope.operators import changelog as CL
from runscope.operators import code_search as CS
from runscope.operators import diagnostics as D
from runscope.operators import errors as E
from runscope.operators import failures as FL
from runscope.operators import graph as G
from runscope.operators import incidents as I
from runscope.operators import metrics as M
from runscope.operators import quality as Q
from runscope.operators import runs as R
from runscope.operators import trends as TD
from runscope.operators import triggers as TR
from runscope.operators import versions as V
from runscope.plans import run_pages as RP
from runscope.plans import run_query as RQ
from runscope.sources import exports as X
from runscope.sources import pages as P
from runscope.sources.tables import read_table

AS_OF = "2026-05-01 00:00:00"
HISTORY_FIRST_DAY = "2026-03-01"
HISTORY_LAST_DAY = "2026-04-30"


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    S.prepare(spark)
    return read_table(spark, base_dir, name)


def _current(spark, base_dir, *columns) -> DataFrame:
    """Current runs, narrowed to ``columns`` (plus the keys of the choice) when given."""
    return R.current_runs(R.for_current(_t(spark, base_dir, "pipeline_runs"), *columns))


# --- catalog --------------------------------------------------------------------------------

def get_artifact(spark, base_dir):
    """Resolve every catalog reference made by a definition to the artifact it names."""
    artifacts = _t(spark, base_dir, "artifacts")
    refs = G.artifact_references(artifacts).where(F.col("ref_kind").isin(*C.KINDS))
    requests = refs.select(F.col("ref_kind").alias("kind"), F.col("ref_name").alias("name"))
    return C.get_artifacts(artifacts, requests)


def list_artifacts(spark, base_dir, kind="pipelines", skip=0, top=0):
    """List one kind's artifacts by name with positions, after an offset and up to a page size (0: all)."""
    return C.list_artifacts(_t(spark, base_dir, "artifacts"), kind, skip, top) \
        .select("position", "id", "name", "etag")


def artifacts_by_type(spark, base_dir, kind="datasets"):
    """Every artifact of one of the four listable kinds; pipelines and other kinds are rejected."""
    return C.artifacts_by_type(_t(spark, base_dir, "artifacts"), kind)


def search_artifacts(spark, base_dir, pattern="ledger", kinds=None):
    """Artifacts of chosen kinds whose name matches a case-insensitive, unanchored pattern."""
    return C.search_artifacts(_t(spark, base_dir, "artifacts"), pattern, kinds)


def search_code(spark, base_dir, text="region dim_calendar"):
    """SQL scripts and notebooks ranked by how well they match search words, through a stored index."""
    sizes, postings = CS.code_index(_t(spark, base_dir, "artifacts"))
    out = S.fresh_dir(spark, "code_index")
    X.write_table(sizes, f"{out}/sizes")
    postings.repartitionByRange("word").sortWithinPartitions("word").write.parquet(f"{out}/postings")  # a word lies in few files
    return CS.search_code(*[spark.read.schema(df.schema).parquet(f"{out}/{name}") for df, name in ((sizes, "sizes"), (postings, "postings"))], text)


def artifact_counts(spark, base_dir):
    """One row with the numbers of notebooks, SQL scripts, datasets and linked services, and their total."""
    return C.artifact_counts(_t(spark, base_dir, "artifacts"))


def artifact_references(spark, base_dir):
    """Every reference a definition makes to another artifact, with how often it is made."""
    return G.artifact_references(_t(spark, base_dir, "artifacts"))


def dangling_references(spark, base_dir):
    """References to catalog artifacts that do not exist, with a target differing only in case."""
    return G.dangling_references(_t(spark, base_dir, "artifacts"))


def unused_artifacts(spark, base_dir):
    """Datasets, linked services and notebooks that no definition references."""
    return G.unused_artifacts(_t(spark, base_dir, "artifacts"))


def artifacts_by_folder(spark, base_dir):
    """Number of artifacts per kind and folder."""
    return C.artifacts_by_folder(_t(spark, base_dir, "artifacts"))


def notebook_cell_stats(spark, base_dir):
    """Cell counts by type and code size for each notebook."""
    return C.notebook_cell_stats(_t(spark, base_dir, "artifacts"))


def idle_definitions(spark, base_dir, as_of=AS_OF, days=30):
    """Pipeline definitions with no run updated in the last days, with their last update."""
    return C.idle_definitions(_t(spark, base_dir, "artifacts"), _t(spark, base_dir, "pipeline_runs"),
                              TM.days_back(as_of, days))


def uncataloged_run_names(spark, base_dir):
    """Pipeline names seen in runs without a definition of exactly that name."""
    return C.uncataloged_run_names(_t(spark, base_dir, "pipeline_runs"), _t(spark, base_dir, "artifacts"))


# --- errors ---------------------------------------------------------------------------------

def extract_error_messages(spark, base_dir):
    """One readable message from each mixed-shape error payload."""
    return E.extract_error_messages(_t(spark, base_dir, "api_errors"))


def classify_errors(spark, base_dir):
    """Category, caller-or-internal code and retryable flag of each client error."""
    return E.classify_errors(_t(spark, base_dir, "api_errors"))


def error_report(spark, base_dir):
    """The long and short descriptions of each client error shown to operators."""
    return E.error_report(_t(spark, base_dir, "api_errors"))


def parse_json_or_default(spark, base_dir, default="{}"):
    """Whether each error body parses as JSON or takes the default, and the resulting JSON type."""
    return E.parse_json_or_default(_t(spark, base_dir, "api_errors"), default)


def error_summary(spark, base_dir):
    """Daily client error counts by category, code and retryability."""
    return E.error_summary(_t(spark, base_dir, "api_errors")) \
        .select("day", "category", "code", "retryable", "errors", "contexts")


def retryable_error_rate(spark, base_dir):
    """Hourly error volume and retryable share per API operation."""
    return E.retryable_error_rate(_t(spark, base_dir, "api_errors"))


# --- quality ----------------------------------------------------------------------------------

def validate_required(spark, base_dir, required=Q.REQUIRED_PARAMETERS):
    """Check required run parameters and write valid and rejected runs to separate tables."""
    checked = Q.validate_required(_current(spark, base_dir, "parameters"), required)
    out = S.fresh_dir(spark, "validate_required")
    X.write_table(checked.where("is_valid"), f"{out}/valid")
    X.write_table(checked.where("NOT is_valid"), f"{out}/rejected")
    return spark.read.parquet(f"{out}/valid").unionByName(spark.read.parquet(f"{out}/rejected"))


def validate_run_records(spark, base_dir, required=Q.REQUIRED_RUN_FIELDS):
    """Check required fields of every export row; write clean rows and rejected rows with reasons."""
    checked = Q.validate_run_records(_t(spark, base_dir, "pipeline_runs"), required)
    out = S.fresh_dir(spark, "validate_run_records")
    X.write_table(checked.where("is_valid").drop("missing", "is_valid", "reason"), f"{out}/clean")
    X.write_table(checked.where("NOT is_valid").drop("is_valid"), f"{out}/rejected")
    return checked.select("run_id", "missing", "is_valid")


def truncate_messages(spark, base_dir, limit=1000):
    """Run messages cut at a length limit, marked where they were cut."""
    return Q.truncate_messages(_current(spark, base_dir, "message"), limit)


def mask_parameters(spark, base_dir, secret_keys=Q.SECRET_KEYS):
    """Run parameters as a text map with secret values hidden."""
    return Q.mask_parameters(_current(spark, base_dir, "parameters"), secret_keys)


def share_run_history(spark, base_dir, secret_keys=Q.SECRET_KEYS):
    """Publish current runs with secrets hidden and messages cut, partitioned by update day.

    The rows are checked for any remaining secret value before they are written.
    """
    shared = Q.shareable_runs(_current(spark, base_dir), secret_keys)
    out = S.fresh_dir(spark, "share_run_history")
    if not Q.leaked_secrets(shared).isEmpty():
        raise RuntimeError("secret values remain in the shared run history")
    final = f"{out}/shared"
    X.write_table(shared.drop("_secrets"), final, ["update_date"])
    return spark.read.parquet(final).select("run_id", "pipeline_name", "status", "run_start", "run_end",
                                            "duration_ms", "last_updated", "message", "parameters")


def share_activity_history(spark, base_dir):
    """Publish activity runs without the inputs and outputs that pipeline definitions declare secure."""
    shared = V.shareable_activities(_t(spark, base_dir, "activity_runs"), _t(spark, base_dir, "artifact_versions"))
    out = S.fresh_dir(spark, "share_activity_history")
    X.write_table(shared, out)
    return spark.read.schema(shared.schema).parquet(out)


# --- saved versions and incidents ---------------------------------------------------------------

def catalog_diff(spark, base_dir, before="2026-04-01 00:00:00", after=AS_OF):
    """Artifacts added, removed and changed between two times."""
    return V.catalog_diff(_t(spark, base_dir, "artifact_versions"), before, after)


def definition_change_impact(spark, base_dir):
    """Success rate of each pipeline version's runs, next to that of the version before it."""
    return V.definition_change_impact(_t(spark, base_dir, "artifact_versions"), _t(spark, base_dir, "pipeline_runs"),
                                      _current(spark, base_dir, "pipeline_name", "run_start"))


def linked_service_incidents(spark, base_dir, gap_hours=1):
    """Failures that follow each other closely on one linked service, grouped into incidents."""
    return I.linked_service_incidents(_t(spark, base_dir, "activity_runs"), gap_hours)


def activity_retry_effect(spark, base_dir):
    """Failed attempts per activity and how many of them a retry made good."""
    return I.activity_retry_effect(_t(spark, base_dir, "activity_attempts"))


def copy_volume_by_dataset(spark, base_dir):
    """Rows and bytes copied per UTC day, source and sink dataset."""
    return I.copy_volume_by_dataset(_t(spark, base_dir, "activity_runs"))


def failure_streaks_by_day(spark, base_dir):
    """Longest streak of consecutive failed runs per pipeline and UTC day."""
    return M.failure_streaks_by_day(_current(spark, base_dir, "pipeline_name", "run_start"))


# --- diagnostics --------------------------------------------------------------------------------

def failure_drilldown(spark, base_dir, as_of=AS_OF, hours=24):
    """Recently failed runs with their failed activities and error code and message."""
    return D.failure_drilldown(_t(spark, base_dir, "pipeline_runs"), _t(spark, base_dir, "activity_runs"),
                               as_of, hours)


def failure_streaks(spark, base_dir):
    """Longest and current streak of consecutive failed runs per pipeline."""
    return M.failure_streaks(_current(spark, base_dir, "pipeline_name", "run_start"))


def rerun_outcomes(spark, base_dir):
    """Per group of attempts: attempts, first and final status, and whether a rerun recovered."""
    return M.rerun_outcomes(_current(spark, base_dir, "pipeline_name", "run_group_id", "run_start"))


def stuck_runs(spark, base_dir, as_of=AS_OF, hours=6):
    """Active runs without an update for more than some hours."""
    return R.stuck_runs(_current(spark, base_dir, "pipeline_name"), as_of, hours) \
        .select("run_id", "pipeline_name", "status", "last_updated", "idle_hours")


def orphan_activity_runs(spark, base_dir):
    """Activity runs whose pipeline run is missing from the run exports."""
    return D.orphan_activity_runs(_t(spark, base_dir, "activity_runs"), _t(spark, base_dir, "pipeline_runs"))


def runs_without_activities(spark, base_dir):
    """Started runs without any activity run."""
    return D.runs_without_activities(_current(spark, base_dir, "pipeline_name", "run_start"),
                                     _t(spark, base_dir, "activity_runs"))


def trigger_run_reconciliation(spark, base_dir):
    """Each run a trigger firing claims, matched against the runs, with outcome and delay."""
    return D.trigger_run_reconciliation(_t(spark, base_dir, "trigger_runs"),
                                        _current(spark, base_dir, "pipeline_name", "run_start"))


def activity_error_codes(spark, base_dir):
    """Failed activities per type, error code and failure type."""
    return D.activity_error_codes(_t(spark, base_dir, "activity_runs"))


def skipped_after_failure(spark, base_dir):
    """Activities skipped in the runs where each activity failed."""
    return D.skipped_after_failure(_t(spark, base_dir, "activity_runs"))


def duration_anomalies(spark, base_dir):
    """Succeeded runs far longer than usual for their pipeline (median and median deviation)."""
    return M.duration_anomalies(_current(spark, base_dir, "pipeline_name")) \
        .select("run_id", "pipeline_name", "duration_ms", "median_ms", "deviation_ms", "ratio")


def missed_trigger_firings(spark, base_dir):
    """Times at which scheduled triggers should have fired by their own rhythm and didn't."""
    return TR.missed_firings(_t(spark, base_dir, "trigger_runs"))


def backfill_plan(spark, base_dir, first="2026-04-10 00:00:00", last="2026-04-13 00:00:00"):
    """Copies to repeat after a period of bad data, with what read from them, in an order that works."""
    return B.backfill_plan(_t(spark, base_dir, "activity_runs"), first, last)


def activities_failing_together(spark, base_dir, share=0.005):
    """Sets of activities that often fail in the same hour."""
    return FL.activities_failing_together(_t(spark, base_dir, "activity_runs"), share)


def failure_message_groups(spark, base_dir):
    """Failure messages that differ only in names and numbers, with how often and since when they occur."""
    return FL.failure_message_groups(_current(spark, base_dir, "pipeline_name", "message"))


def metric_shifts(spark, base_dir):
    """Days on which a pipeline's success rate or mean duration moved to a new level."""
    return TD.metric_shifts(M.daily_run_metrics(_current(spark, base_dir, "pipeline_name")))


PERIODS = (("2026-03-01", "2026-03-31"), ("2026-04-01", "2026-04-30"), ("2026-04-24", "2026-04-30"))


def period_duration_percentiles(spark, base_dir, periods=PERIODS):
    """Store a duration summary per pipeline and day, and answer any periods from these."""
    summaries = TD.duration_summaries(_current(spark, base_dir, "pipeline_name"))
    out = S.fresh_dir(spark, "duration_summaries")
    X.write_table(summaries, out, ["day"])
    return TD.period_percentiles(spark.read.schema(summaries.schema).parquet(out), periods)


# --- graphs -------------------------------------------------------------------------------------

def call_graph_closure(spark, base_dir):
    """Pipelines each pipeline reaches through call activities, with the shortest chain."""
    return G.call_graph_closure(_t(spark, base_dir, "artifacts"))


def activity_dependency_depth(spark, base_dir):
    """Depth of each activity in its pipeline's dependency graph; NULL on or behind a cycle."""
    return G.activity_dependency_depth(_t(spark, base_dir, "artifacts")) \
        .select("pipeline_name", "activity_name", "activity_type", "dependencies", "depth")


def downstream_activities(spark, base_dir):
    """Per activity, how many activities depend on it directly and transitively."""
    return G.downstream_activities(_t(spark, base_dir, "artifacts"))


def artifact_lineage(spark, base_dir):
    """Everything each pipeline depends on transitively, with the fewest hops."""
    return G.artifact_lineage(_t(spark, base_dir, "artifacts"))


def linked_service_impact(spark, base_dir):
    """Per linked service, the pipelines depending on it and their failed runs."""
    return G.linked_service_impact(_t(spark, base_dir, "artifacts"), _t(spark, base_dir, "pipeline_runs"))


def deployment_plan(spark, base_dir):
    """The order in which to create the catalog in an empty workspace, and what can't be created."""
    return G.deployment_plan(_t(spark, base_dir, "artifacts"))


def dependency_cycles(spark, base_dir):
    """Pipelines whose activity dependencies or call chains form a cycle."""
    return G.dependency_cycles(_t(spark, base_dir, "artifacts"))


# --- ingestion ------------------------------------------------------------------------------------

def listing_gaps(spark, base_dir):
    """The pages that each fetched listing lacks or that can't be read."""
    pages = [_t(spark, base_dir, name).select("entity", "page_no", "body") for name in ("list_pages", "resource_pages")]
    return P.listing_gaps(pages[0].unionByName(pages[1]))


def ingest_run_pages(spark, base_dir):
    """Parse run list pages, quarantine broken pages and invalid records, and write the typed runs."""
    runs, broken, invalid = P.parse_run_pages(_t(spark, base_dir, "list_pages"))
    out = S.fresh_dir(spark, "ingest_run_pages")
    X.write_table(broken, f"{out}/quarantine_pages")
    X.write_table(invalid, f"{out}/quarantine_records")
    X.write_table(runs, f"{out}/runs")
    return spark.read.parquet(f"{out}/runs")


def unify_run_history(spark, base_dir):
    """Write one current record per run from exports, the change log and list pages; quarantine what is broken."""
    runs, broken, invalid = P.parse_run_pages(_t(spark, base_dir, "list_pages"))
    unified = CL.unify_run_history(_t(spark, base_dir, "pipeline_runs"), _t(spark, base_dir, "run_updates"), runs)
    out = S.fresh_dir(spark, "unify_run_history")
    X.write_table(broken, f"{out}/quarantine_pages")
    X.write_table(invalid, f"{out}/quarantine_records")
    X.write_table(unified, f"{out}/runs")
    return spark.read.schema(unified.schema).parquet(f"{out}/runs")


def ingest_activity_pages(spark, base_dir):
    """Parse activity run list pages, quarantine what is broken, and write one typed row per activity run."""
    activities, broken, invalid = P.parse_activity_pages(_t(spark, base_dir, "resource_pages"))
    out = S.fresh_dir(spark, "ingest_activity_pages")
    X.write_table(broken, f"{out}/quarantine_pages")
    X.write_table(invalid, f"{out}/quarantine_records")
    X.write_table(activities, f"{out}/activities")
    return spark.read.parquet(f"{out}/activities").select(
        "activity_run_id", "pipeline_run_id", "pipeline_name", "activity_name", "activity_type", "linked_service_name",
        "status", "activity_run_start", "activity_run_end", "duration_ms", "input", "output", "error")


def ingest_artifact_pages(spark, base_dir):
    """Build the catalog from the list pages of all five kinds, partitioned by kind, and quarantine what is broken."""
    artifacts, broken, invalid = P.parse_artifact_pages(_t(spark, base_dir, "resource_pages"), *C.KINDS)
    out = S.fresh_dir(spark, "ingest_artifact_pages")
    X.write_table(broken, f"{out}/quarantine_pages")
    X.write_table(invalid, f"{out}/quarantine_records")
    X.write_table(artifacts, f"{out}/catalog", ["kind"])
    return spark.read.parquet(f"{out}/catalog").select("kind", "name", "id", "type", "properties", "etag")


def ingest_run_exports(spark, base_dir, out=None):
    """Reduce overlapping run exports to current records and write them partitioned by update day.

    With the ``out`` of an earlier export, both are merged, so each run has one row.
    """
    runs, quarantine = X.run_exports(_t(spark, base_dir, "pipeline_runs"))
    out = out or S.fresh_dir(spark, "ingest_run_exports")
    X.write_table(quarantine, f"{out}/quarantine")
    return X.merge_runs(runs, f"{out}/runs").select(*runs.columns)


def ingest_activity_exports(spark, base_dir, out=None):
    """Deduplicate activity exports, quarantine unknown statuses and write them by start day.

    With the ``out`` of an earlier export, both are merged, so each activity run has one row.
    """
    acts, quarantine = X.activity_exports(_t(spark, base_dir, "activity_runs"))
    out = out or S.fresh_dir(spark, "ingest_activity_exports")
    X.write_table(quarantine, f"{out}/quarantine")
    return X.merge_activities(acts, f"{out}/activities").select(
        "activity_run_id", "pipeline_name", "pipeline_run_id", "activity_name", "activity_type",
        "linked_service_name", "status", "activity_run_start", "activity_run_end", "duration_ms", "input",
        "output", "error", "extra", "run_date")


def ingest_trigger_exports(spark, base_dir, out=None):
    """Write trigger firings and the link table of runs they started."""
    triggers, links = X.trigger_exports(_t(spark, base_dir, "trigger_runs"))
    out = out or S.fresh_dir(spark, "ingest_trigger_exports")
    X.write_table(triggers, f"{out}/triggers")
    X.write_table(links, f"{out}/trigger_links")
    return spark.read.parquet(f"{out}/trigger_links")


# --- catalog changes ------------------------------------------------------------------------------

def apply_artifact_changes(spark, base_dir, out=None):
    """Apply change batches to the catalog and write the next version, skipping batches already applied."""
    from runscope.sources.versioned import VersionedTable
    artifacts = _t(spark, base_dir, "artifacts")
    changes = _t(spark, base_dir, "artifact_changes")
    out = out or S.fresh_dir(spark, "apply_artifact_changes")
    table = VersionedTable(spark, f"{out}/catalog", ["kind"])
    head = table.latest()
    applied = head[1].get("last_batch_id") if head else None
    if applied is not None:
        changes = changes.where(F.col("batch_id") > applied)
        artifacts = table.read()
    catalog, quarantine = C.apply_artifact_changes(artifacts, changes)
    X.write_table(quarantine, f"{out}/quarantine", mode="append")
    last_batch = changes.agg(F.max("batch_id")).first()[0]
    if last_batch is not None or head is None:
        table.commit(catalog, {"last_batch_id": last_batch if last_batch is not None else applied})
    return table.read().select("kind", "name", "id", "type", "properties", "etag")


def upsert_artifacts(spark, base_dir):
    """The catalog after applying the valid upsert rows of the change table."""
    return C.upsert_artifacts(_t(spark, base_dir, "artifacts"), _t(spark, base_dir, "artifact_changes")) \
        .select("kind", "name", "properties", "etag")


def delete_artifacts(spark, base_dir):
    """The catalog after removing artifacts named by delete rows."""
    return C.delete_artifacts(_t(spark, base_dir, "artifacts"), _t(spark, base_dir, "artifact_changes")) \
        .select("id", "kind", "name", "type", "properties", "etag")


def import_sql_scripts(spark, base_dir):
    """Register submitted SQL texts as script artifacts and write the updated catalog."""
    scripts, quarantine = C.import_sql_scripts(_t(spark, base_dir, "script_imports"))
    out = S.fresh_dir(spark, "import_sql_scripts")
    X.write_table(quarantine, f"{out}/quarantine")
    X.write_table(C.upsert_scripts(_t(spark, base_dir, "artifacts"), scripts), f"{out}/catalog", ["kind"])
    return scripts


# --- run metrics ---------------------------------------------------------------------------------

def run_metrics(spark, base_dir, as_of=AS_OF, days=7, pipeline_name=None):
    """Run counts, mean duration and success rate over the last days, for one pipeline or all."""
    return M.run_metrics(_t(spark, base_dir, "pipeline_runs"), as_of, days, pipeline_name)


def run_metrics_by_name(spark, base_dir, as_of=AS_OF, days=7):
    """The run metrics of every pipeline in one pass."""
    return M.run_metrics_by_name(_t(spark, base_dir, "pipeline_runs"), as_of, days)


def daily_run_metrics(spark, base_dir):
    """Run metrics per pipeline and UTC day of last update."""
    return M.daily_run_metrics(_current(spark, base_dir, "pipeline_name"))


def rolling_run_metrics(spark, base_dir, first_day=HISTORY_FIRST_DAY, last_day=HISTORY_LAST_DAY):
    """Trailing seven-day run metrics per pipeline for each day."""
    return M.rolling_run_metrics(_current(spark, base_dir, "pipeline_name"), first_day, last_day)


def activity_metrics_by_type(spark, base_dir):
    """Activity executions by outcome, mean duration and failure rate per type."""
    return M.activity_metrics_by_type(_t(spark, base_dir, "activity_runs"))


def activity_failure_hotspots(spark, base_dir, k=20):
    """The activities that failed most often."""
    return M.activity_failure_hotspots(_t(spark, base_dir, "activity_runs"), k) \
        .select("position", "pipeline_name", "activity_name", "failures", "executions", "failure_rate")


def linked_service_failure_rates(spark, base_dir):
    """Activity executions, failures and pipelines per linked service."""
    return M.linked_service_failure_rates(_t(spark, base_dir, "activity_runs"))


def hourly_run_volume(spark, base_dir):
    """Runs started per UTC hour and current status."""
    return M.hourly_run_volume(_current(spark, base_dir, "run_start"))


def duration_percentiles(spark, base_dir):
    """Exact median, 90th and 99th percentile of succeeded run durations per pipeline."""
    return M.duration_percentiles(_current(spark, base_dir, "pipeline_name")) \
        .select("pipeline_name", "runs", "p50_ms", "p90_ms", "p99_ms")


def approx_duration_percentiles(spark, base_dir):
    """Approximate activity duration percentiles per type (exact for small types)."""
    return M.approx_duration_percentiles(_t(spark, base_dir, "activity_runs"))


def approx_active_names_daily(spark, base_dir):
    """Distinct runs and an estimate of distinct pipelines started per UTC day."""
    return M.approx_active_names_daily(_t(spark, base_dir, "pipeline_runs"))


def approx_top_error_texts(spark, base_dir, k=20):
    """The most frequent failed-activity error messages with approximate counts."""
    return M.approx_top_error_texts(_t(spark, base_dir, "activity_runs"), k)


def sla_breaches(spark, base_dir, default_limit_ms=3_600_000):
    """Finished runs longer than their pipeline's time limit."""
    return M.sla_breaches(_current(spark, base_dir, "pipeline_name"), None, default_limit_ms) \
        .select("run_id", "pipeline_name", "status", "duration_ms", "limit_ms", "over_ms")


def run_concurrency_peak(spark, base_dir, as_of=AS_OF):
    """Peak number of a pipeline's simultaneously running runs per UTC day."""
    return M.run_concurrency_peak(_current(spark, base_dir, "pipeline_name", "run_start", "run_end"), as_of)


def trigger_start_latency(spark, base_dir):
    """Delay from trigger firings to the start of the runs they started, per trigger."""
    return M.trigger_start_latency(_t(spark, base_dir, "trigger_runs"), _current(spark, base_dir, "run_start"))


# --- run lookups ---------------------------------------------------------------------------------

RUN_RECORD = ["run_id", "pipeline_name", "status", "run_start", "run_end", "duration_ms", "message",
              "last_updated", "run_group_id", "is_latest"]


def get_run(spark, base_dir):
    """Current record of every run that a client error refers to."""
    ids = _t(spark, base_dir, "api_errors").select("run_id")
    return R.get_runs(_t(spark, base_dir, "pipeline_runs"), ids).select(*RUN_RECORD)


EXAMPLE_FILTERS = (("pipeline_name", "In", ["sync_ledger_hourly"]), ("status", "NotEquals", "Succeeded"))


def filter_runs(spark, base_dir, filters=EXAMPLE_FILTERS):
    """Current runs matching field filters (Equals, NotEquals, In, NotIn)."""
    return R.filter_runs(_current(spark, base_dir, *{f[0] for f in filters}, "pipeline_name", "run_start"), filters) \
        .select("run_id", "pipeline_name", "status", "run_start", "duration_ms", "last_updated")


def runs_in_window(spark, base_dir, after="2026-04-01 00:00:00", before="2026-04-07 23:59:59", run_table=None):
    """Current runs whose last update lies within optional inclusive bounds.

    With the path of an ingested ``run_table``, they come from there and only the days asked for are read.
    """
    if run_table:
        return R.stored_runs_in_window(spark.read.parquet(run_table), after, before).select("run_id", "pipeline_name", "status", "last_updated")
    return R.runs_in_window(R.for_current(_t(spark, base_dir, "pipeline_runs"), "pipeline_name"), after, before) \
        .select("run_id", "pipeline_name", "status", "last_updated")


EXAMPLE_ORDER = (("status", "ASC"), ("run_start", "DESC"))


def order_runs(spark, base_dir, keys=EXAMPLE_ORDER):
    """Every current run numbered in a multi-key sort order."""
    return R.order_runs(_current(spark, base_dir, *[k for k, _ in keys], "pipeline_name", "run_start"), keys) \
        .select("position", "run_id", "pipeline_name", "status", "run_start", "last_updated")


def run_page(spark, base_dir, token=None, keys=EXAMPLE_ORDER, page_size=100):
    """The page of current runs that ``token`` continues with, the first without one, and the next page's token.

    The token is None where no page follows. One from another sort order is an error.
    """
    query = RQ.RunQuery(order_by=tuple(keys), page_size=page_size, continuation=token)
    page = RQ.apply(R.for_current(_t(spark, base_dir, "pipeline_runs"), *[k for k, _ in keys], "pipeline_name", "run_start"), query)
    return page.select("position", "run_id", "pipeline_name", "status", "run_start", *[
        k for k, _ in keys if k not in ("run_id", "pipeline_name", "status", "run_start")]), RQ.next_token(page, query)


def page_runs(spark, base_dir, keys=EXAMPLE_ORDER, page_size=100, pages=2):
    """Page ``pages`` of the current runs in ``keys`` order, reached through continuation tokens."""
    page, token = run_page(spark, base_dir, None, keys, page_size)
    for _ in range(pages - 1):
        if token is None:
            page = page.limit(0)  # the page before was the last one
            break
        page, token = run_page(spark, base_dir, token, keys, page_size)
    return page.select("position", "run_id", "pipeline_name", "status", "run_start")


EXAMPLE_QUERY = RQ.RunQuery(filters=(RQ.RunFilter("status", "In", ("Failed", "Cancelled")),),
                            after="2026-04-24 00:00:00", order_by=(("last_updated", "DESC"),))


def publish_run_pages(spark, base_dir, page_size=100, token=None):
    """Write the run history as JSON pages for callers, from a token's page on if one is given."""
    pages = RP.run_pages(_current(spark, base_dir, "pipeline_name", "run_start", "run_end"), page_size, token)
    out = S.fresh_dir(spark, "publish_run_pages")
    pages.write.json(out)
    return spark.read.schema(pages.schema).json(out).select("page_no", F.col("runs.run_id").alias("run_ids"), "token", "next_token")


def query_runs(spark, base_dir, query=EXAMPLE_QUERY):
    """A full run query: filters, update-time bounds, sort keys and optional paging."""
    used = {f[0] for f in query.filter_tuples()} | {c for c, _ in query.order_by} | {"pipeline_name", "run_start"}
    return RQ.apply(R.for_current(_t(spark, base_dir, "pipeline_runs"), *sorted(used)), query) \
        .select("position", "run_id", "pipeline_name", "status", "last_updated")


def active_runs(spark, base_dir):
    """Runs currently queued, running or cancelling."""
    return R.active_runs(_current(spark, base_dir, "pipeline_name", "run_start")) \
        .select("run_id", "pipeline_name", "status", "run_start", "last_updated")


def latest_runs(spark, base_dir, pipeline_name="sync_ledger_hourly", limit=10):
    """The newest runs of one pipeline by run start."""
    return R.latest_runs(_current(spark, base_dir, "pipeline_name", "run_start"), pipeline_name, limit) \
        .select("position", "run_id", "status", "run_start", "duration_ms")


def latest_runs_all(spark, base_dir, limit=10):
    """The newest runs of every pipeline by run start, in one pass."""
    return R.latest_runs_all(_current(spark, base_dir, "pipeline_name", "run_start"), limit) \
        .select("pipeline_name", "position", "run_id", "status", "run_start")


def recent_failed_runs(spark, base_dir, as_of=AS_OF, hours=24):
    """Runs that failed within the last hours, newest update first."""
    return R.recent_failed_runs(_t(spark, base_dir, "pipeline_runs"), as_of, hours) \
        .select("position", "run_id", "pipeline_name", "last_updated", "message")


def run_activities(spark, base_dir, start="2026-04-01 00:00:00", end="2026-04-30 23:59:59"):
    """Activities of every failed run that started within the range."""
    failed = _current(spark, base_dir, "status").where(F.col("status") == "Failed").select("run_id")
    return R.run_activities(_t(spark, base_dir, "activity_runs"), failed, start, end,
                            keep=["activity_run_id", "pipeline_run_id", "activity_name", "activity_type", "status",
                                  "activity_run_start", "duration_ms"])


def trigger_history(spark, base_dir, names=None, statuses=None, after=None, before=None):
    """Trigger firings with the runs they started and those runs' current status."""
    return R.trigger_history(_t(spark, base_dir, "trigger_runs"), _current(spark, base_dir, "pipeline_name"),
                             names, statuses, after, before) \
        .select("trigger_run_id", "trigger_name", "trigger_type", "trigger_run_timestamp", "status",
                "pipeline_name", "run_id", "run_status")


# --- change log ------------------------------------------------------------------------------------

def current_run_state(spark, base_dir):
    """The latest state of each run from the status change log."""
    return CL.current_run_state(_t(spark, base_dir, "run_updates")) \
        .select("run_id", "pipeline_name", "run_group_id", "status", "run_start", "run_end", "duration_ms",
                "message", "last_updated", "seq", "is_active")


def late_updates(spark, base_dir):
    """Updates that arrived after a newer update of the same run, and how far behind."""
    return CL.late_updates(_t(spark, base_dir, "run_updates"))


def status_regressions(spark, base_dir):
    """Runs whose updates move from a final status back to another status."""
    return CL.status_regressions(_t(spark, base_dir, "run_updates"))


def status_transitions(spark, base_dir):
    """Counts of status transitions per pipeline in event-time order."""
    return CL.status_transitions(_t(spark, base_dir, "run_updates"))


# --- stored state and streams -------------------------------------------------------------------

def merge_run_updates(spark, base_dir, state_root=None):
    """Fold the daily update batches into a stored run state table (restartable)."""
    from runscope.plans.state import fold_update_batches
    root = state_root or S.fresh_dir(spark, "merge_run_updates")
    return fold_update_batches(spark, _t(spark, base_dir, "run_updates"), root).select(
        "run_id", "pipeline_name", "status", "run_start", "run_end", "duration_ms", "last_updated", "seq", "is_active")


def _stream_tables(spark, name, root=None):
    from runscope.streaming.jobs import StreamTables
    return StreamTables(root or S.fresh_dir(spark, name))


def _updates_stream(spark, base_dir):
    from runscope.sources.tables import read_table_stream
    S.prepare(spark)
    return read_table_stream(spark, base_dir, "run_updates")


def stream_run_state(spark, base_dir, root=None):
    """Keep each run's current status from the change log read as a stream."""
    from runscope.streaming import jobs as SJ
    tables = _stream_tables(spark, "stream_run_state", root)
    SJ.start_run_state(_updates_stream(spark, base_dir), tables, active=False).awaitTermination()
    return SJ.read_run_state(spark, tables).select("run_id", "pipeline_name", "status", "last_updated", "seq", "is_active")


def stream_active_runs(spark, base_dir, root=None):
    """Keep the set of queued, running and cancelling runs from the change log read as a stream."""
    from runscope.streaming import jobs as SJ
    tables = _stream_tables(spark, "stream_active_runs", root)
    SJ.start_run_state(_updates_stream(spark, base_dir), tables).awaitTermination()
    return SJ.read_active_runs(spark, tables)


def stream_stuck_runs(spark, base_dir, root=None, hours=6):
    """Flag runs active without any update for more than ``hours`` of event time, from the stream."""
    from runscope.streaming import jobs as SJ
    tables = _stream_tables(spark, "stream_stuck_runs", root)
    SJ.start_run_state(_updates_stream(spark, base_dir), tables).awaitTermination()
    return SJ.read_stuck_runs(spark, tables, hours)


def stream_failure_alerts(spark, base_dir, root=None):
    """One alert per failed run, appended exactly once, from the change log read as a stream."""
    from runscope.streaming import jobs as SJ
    tables = _stream_tables(spark, "stream_failure_alerts", root)
    SJ.start_failure_alerts(_updates_stream(spark, base_dir), tables).awaitTermination()
    return SJ.read_alerts(spark, tables)


def stream_unstarted_firings(spark, base_dir, root=None, limit_hours=1):
    """Alerts on firings whose pipeline runs haven't reported in time, from firings and run updates read as streams.

    The exports end here, so once they are read, a mark a day after the last firing lets every limit pass.
    """
    from runscope.sources.tables import read_table_stream
    from runscope.streaming import jobs as SJ
    tables = _stream_tables(spark, "stream_unstarted_firings", root)

    def read():
        SJ.start_unstarted_firings(read_table_stream(spark, base_dir, "trigger_runs"), _updates_stream(spark, base_dir), tables,
                                   limit_hours=limit_hours).awaitTermination()

    read()
    last = _t(spark, base_dir, "trigger_runs").agg(F.unix_micros(F.max("trigger_run_timestamp"))).first()[0]
    if last is not None:
        SJ.mark_time(spark, tables, dt.datetime.fromtimestamp(last // 1_000_000, dt.timezone.utc) + dt.timedelta(hours=limit_hours + 24))
        read()
    return SJ.read_unstarted_firings(spark, tables)


def stream_run_metrics(spark, base_dir, root=None):
    """Daily tumbling-window measures of finished runs from the change log read as a stream."""
    from runscope.streaming import jobs as SJ
    tables = _stream_tables(spark, "stream_run_metrics", root)
    SJ.start_run_metrics(_updates_stream(spark, base_dir), tables).awaitTermination()
    return SJ.read_run_metrics(spark, tables)


def stream_catalog_changes(spark, base_dir, root=None):
    """Apply catalog change batches read as a stream to the stored catalog."""
    from runscope.sources.tables import read_table_stream
    from runscope.streaming import jobs as SJ
    S.prepare(spark)
    tables = _stream_tables(spark, "stream_catalog_changes", root)
    changes = read_table_stream(spark, base_dir, "artifact_changes")
    SJ.start_catalog_changes(changes, _t(spark, base_dir, "artifacts"), tables).awaitTermination()
    return SJ.read_catalog(spark, tables).select("kind", "name", "properties", "etag")


# --- plans ---------------------------------------------------------------------------------------

def run_critical_path(spark, base_dir):
    """Per run, the chain of activity executions that determined its duration."""
    from runscope.plans.critical_path import run_critical_path as critical_path
    return critical_path(_t(spark, base_dir, "activity_runs"), _t(spark, base_dir, "artifacts"))


def nightly_monitoring_refresh(spark, base_dir, out_root=None, as_of=AS_OF):
    """Rebuild every monitoring table as of a time; returns rows written per table."""
    from runscope.plans.refresh import nightly_monitoring_refresh as refresh
    return refresh(spark, base_dir, out_root, as_of=as_of)
