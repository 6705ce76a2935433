"""The nightly monitoring refresh: one scheduled job that rebuilds every monitoring table.

Steps, each reading what the previous ones wrote so later steps prune by partition:

1. ingest run list pages, run exports, activity exports and trigger exports;
2. fold the status change log into the stored run state (resuming after the last merged update);
3. refresh per-pipeline and daily run metrics and activity metrics;
4. rebuild the failure drilldown and the error summary;
5. publish the shared run history with secrets masked.

It returns one row per table written with its row count, for the scheduler's log.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runscope import session as S
from runscope.operators import diagnostics as D
from runscope.operators import errors as E
from runscope.operators import metrics as M
from runscope.operators import quality as Q
from runscope.plans.state import fold_update_batches
from runscope.sources import exports as X
from runscope.sources import pages as P
from runscope.sources.tables import read_table


def nightly_monitoring_refresh(spark: SparkSession, base_dir: str, out_root: str | None = None,
                               as_of=None, days: int = 7, hours: int = 24) -> DataFrame:
    S.prepare(spark)
    out = (out_root or S.fresh_dir(spark, "nightly_monitoring_refresh")).rstrip("/")
    def t(name):
        return read_table(spark, base_dir, name)
    written = {}

    def write(df, name):
        X.write_table(df, f"{out}/{name}")
        written[name] = f"{out}/{name}"

    page_runs, broken, invalid = P.parse_run_pages(t("list_pages"), details=True)
    write(page_runs, "page_runs")
    write(broken, "quarantine_pages")
    write(invalid, "quarantine_page_records")
    # runs that only list pages name are runs like any other; pages are parsed once
    page_runs = spark.read.schema(page_runs.schema).parquet(written["page_runs"])
    runs, run_q = X.run_exports(t("pipeline_runs").unionByName(page_runs, allowMissingColumns=True))
    tables = {"runs": X.merge_runs(runs, f"{out}/runs")}
    write(run_q, "quarantine_runs")
    acts, act_q = X.activity_exports(t("activity_runs"))
    tables["activities"] = X.merge_activities(acts, f"{out}/activities")
    write(act_q, "quarantine_activities")
    triggers, links = X.trigger_exports(t("trigger_runs"))
    write(triggers, "triggers")
    write(links, "trigger_links")

    tables["run_state"] = fold_update_batches(spark, t("run_updates"), f"{out}/run_state", catch_up=True)

    current = tables["runs"].drop("update_date")
    activities = tables["activities"].drop("run_date")
    if as_of is None:
        as_of = current.agg(F.max("last_updated")).first()[0]
    write(M.run_metrics_by_name(current, as_of, days), "run_metrics_by_name")
    write(M.daily_run_metrics(current), "daily_run_metrics")
    write(M.activity_metrics_by_type(activities), "activity_metrics_by_type")
    write(D.failure_drilldown(current, activities, as_of, hours), "failure_drilldown")
    write(E.error_summary(t("api_errors")), "error_summary")
    shared = Q.shareable_runs(current)
    if not Q.leaked_secrets(shared).isEmpty():
        raise RuntimeError("secret values remain in the shared run history")
    # all of it each time: a run's day changes with its update
    X.clustered(shared.drop("_secrets"), ["update_date"]).write.mode("overwrite").partitionBy("update_date").option(
        "partitionOverwriteMode", "static").parquet(f"{out}/shared_run_history")
    written["shared_run_history"] = f"{out}/shared_run_history"

    counts = []
    tables |= {name: spark.read.parquet(path) for name, path in written.items()}
    for name, df in tables.items():
        counts.append(df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows"))
    return reduce(DataFrame.unionByName, counts)
