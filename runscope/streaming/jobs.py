"""Streaming jobs: run state, active runs, stuck runs, failure alerts, unstarted firings, windowed metrics, catalog."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runscope.functions import time as TM
from runscope.operators import catalog as C
from runscope.operators.changelog import current_run_state
from runscope.operators.runs import FINAL_STATUSES, is_active, keep_first
from runscope.sources.exports import stored_rows
from runscope.sources.versioned import VersionedTable

STATE = "run_id string, pipeline_name string, status string, run_start timestamp, last_updated timestamp, seq long"
STATE_COLUMNS = [c.split()[0] for c in STATE.split(", ")]
ACTIVE_COLUMNS = STATE_COLUMNS[:-1]
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass
class StreamTables:
    """Where one streaming job keeps its checkpoint and its sink tables."""
    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    def table(self, spark: SparkSession, name: str) -> VersionedTable:
        return VersionedTable(spark, f"{self.root}/{name}")


def _start(df: DataFrame, tables: StreamTables, handler, available_now: bool, output_mode: str = "append",
           processing_time: str | None = None) -> StreamingQuery:
    writer = (df.writeStream.outputMode(output_mode).option("checkpointLocation", tables.checkpoint)
              .foreachBatch(handler))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for a query started inside; it keeps them, while the session gets its own back."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


# --- run state ---------------------------------------------------------------------------------

def start_run_state(updates: DataFrame, tables: StreamTables, available_now: bool = True,
                    active: bool = True) -> StreamingQuery:
    """Keep each run's newest update in the stream's state, and append the runs that a trigger changed to ``changed``.

    With ``active``, the table of runs queued, running or cancelling follows; finished runs leave it. What a
    trigger writes depends on the runs it touches and those active, not on all runs so far.
    """
    spark = updates.sparkSession
    changed_path, active_path = f"{tables.root}/changed", f"{tables.root}/active"
    _create(spark, changed_path, CHANGED)
    _create(spark, active_path, ACTIVE, "slot")
    newest = F.max_by(F.struct(*STATE_COLUMNS), F.struct("last_updated", "seq"))
    states = updates.groupBy("run_id").agg(newest.alias("run")).select("run.*", is_active("run.status").alias("is_active"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_part(batch, changed_path, batch_id)
        if active:
            # two slots take turns, so a trigger that is run again still finds the set before it
            before = stored_rows(spark, active_path, f"{ACTIVE}, slot long").where(
                (F.col("slot") == (batch_id + 1) % 2) & (F.col("after_batch") == batch_id - 1)).drop("slot", "after_batch")
            changed = _read_parts(spark, changed_path, CHANGED, batch_id + 1, batch_id)
            # a row without a run holds the newest event time
            clock = before.where("run_id is null").select("last_updated").unionByName(changed.select("last_updated"))
            clock = clock.agg(F.max("last_updated").alias("last_updated"))
            now = (before.where("run_id is not null").join(changed, "run_id", "left_anti")
                   .unionByName(changed.where("is_active").select(*ACTIVE_COLUMNS)).unionByName(clock, allowMissingColumns=True))
            _write_part(now.withColumn("after_batch", F.lit(batch_id).cast("long")), active_path, batch_id % 2, "slot")

    return _start(states, tables, handle, available_now, "update")


def read_run_state(spark: SparkSession, tables: StreamTables) -> DataFrame:
    """Every run with its newest update and an active flag."""
    return current_run_state(read_changed_runs(spark, tables))


def _newest_active(spark: SparkSession, tables: StreamTables) -> DataFrame:
    rows = stored_rows(spark, f"{tables.root}/active", f"{ACTIVE}, slot long")
    return rows.where(F.col("after_batch") == rows.agg(F.max("after_batch")).scalar())


def read_active_runs(spark: SparkSession, tables: StreamTables) -> DataFrame:
    """Runs queued, running or cancelling."""
    return _newest_active(spark, tables).where("run_id is not null").select(*ACTIVE_COLUMNS)


def read_stuck_runs(spark: SparkSession, tables: StreamTables, hours: float = 6) -> DataFrame:
    """Active runs without an update for more than ``hours`` of event time before the newest update seen."""
    newest = _newest_active(spark, tables).where("run_id is null").agg(F.max("last_updated")).scalar()
    return (read_active_runs(spark, tables).where(F.col("last_updated") < newest - F.expr(f"INTERVAL {int(hours * 3600)} SECONDS"))
            .select("run_id", "pipeline_name", "status", "last_updated",
                    TM.hours_between(newest, "last_updated").alias("idle_hours")))


def read_changed_runs(spark: SparkSession, tables: StreamTables) -> DataFrame:
    """The runs that each trigger changed, with their state after it."""
    return _read_parts(spark, f"{tables.root}/changed", CHANGED)


# --- tables that grow by one part per micro-batch --------------------------------------------------

# Declared, so that a table that no batch has written rows to yet reads as empty.
ALERTS = "run_id string, pipeline_name string, failed_at timestamp, message string, seq long"
CHANGED = f"{STATE}, is_active boolean"
ACTIVE = f"{STATE.removesuffix(', seq long')}, after_batch long"
COUNTED = "run_id string, status string, duration_ms long, seq long, window_start timestamp, window_end timestamp, newest timestamp"
PROGRESS = "max_event timestamp"
CLOSED = ("window_start timestamp, window_end timestamp, total_runs long, successful_runs long, failed_runs long, "
          "dur_sum long, dur_n long")


def _create(spark: SparkSession, path: str, schema: str, part: str = "batch_id") -> None:
    """Make the table's folder if it isn't there; existing parts stay."""
    spark.createDataFrame([], f"{schema}, {part} long").write.mode("append").partitionBy(part).parquet(path)


def _read_parts(spark: SparkSession, path: str, schema: str, before_batch: int | None = None, from_batch: int = 0) -> DataFrame:
    """The table's rows, or those of batches from ``from_batch`` to before ``before_batch``."""
    rows = stored_rows(spark, path, f"{schema}, batch_id long").where(F.col("batch_id") >= from_batch)
    return (rows if before_batch is None else rows.where(F.col("batch_id") < before_batch)).drop("batch_id")


def _write_part(df: DataFrame, path: str, number: int, part: str = "batch_id") -> None:
    """Write one batch's rows into its own partition; a replayed batch rewrites the same partition."""
    (df.withColumn(part, F.lit(number).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(part).parquet(path))


# --- failure alerts ----------------------------------------------------------------------------

def start_failure_alerts(updates: DataFrame, tables: StreamTables, available_now: bool = True) -> StreamingQuery:
    """Append one alert per failed run, from its lowest-seq Failed update, exactly once.

    Alerts are written per micro-batch into their own partition; a re-run batch rewrites
    its partition and only compares against alerts of earlier batches.
    """
    spark = updates.sparkSession
    path = f"{tables.root}/alerts"
    _create(spark, path, ALERTS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        failed = batch.where(F.col("status") == "Failed")
        first = keep_first(failed, ["run_id"], [F.col("seq").asc()]).select(
            "run_id", "pipeline_name", F.col("last_updated").alias("failed_at"), "message", "seq")
        earlier = _read_parts(spark, path, ALERTS, batch_id).select("run_id")
        _write_part(first.join(earlier, "run_id", "left_anti"), path, batch_id)

    return _start(updates, tables, handle, available_now)


def read_alerts(spark: SparkSession, tables: StreamTables) -> DataFrame:
    return _read_parts(spark, f"{tables.root}/alerts", ALERTS)


# --- firings whose runs don't report ---------------------------------------------------------------

UNSTARTED = "trigger_run_id string, trigger_name string, pipeline_name string, run_id string, fired_at timestamp"


def start_unstarted_firings(firings: DataFrame, updates: DataFrame, tables: StreamTables, available_now: bool = True,
                            limit_hours: float = 1, lateness_hours: float = 1) -> StreamingQuery:
    """Append an alert for each run that a trigger firing names and that no update reports within ``limit_hours``.

    The stream's state holds the firings that wait and the times at which runs reported. A firing's limit has
    passed when both streams are ``lateness_hours`` beyond it, so neither may run ahead and cause false alerts. Rows
    that arrive later than that are left out. If a stream is quiet, or has been since a restart, ``mark_time`` lets limits pass.
    """
    spark = firings.sparkSession
    path, marks_path = f"{tables.root}/unstarted", f"{tables.root}/marks"
    _create(spark, path, UNSTARTED)
    spark.createDataFrame([], "at timestamp").write.mode("append").parquet(marks_path)

    def timed(rows: DataFrame, at: str) -> DataFrame:
        marks = spark.readStream.schema("at timestamp").parquet(marks_path)
        # no constant as key: if a trigger brings marks alone on one side, Spark would look for that key only on the other
        marks = marks.select(F.concat(F.lit("mark "), F.col("at").cast("string")).alias("key"), F.col("at").alias(at))
        return rows.unionByName(marks, allowMissingColumns=True).withWatermark(at, f"{int(lateness_hours * 3600)} seconds")

    named = firings.where("trigger_run_timestamp is not null").select(
        "trigger_run_id", "trigger_name", F.col("trigger_run_timestamp").alias("fired_at"), F.explode("triggered_pipelines").alias("pipeline_name", "run_id"))
    run = F.concat(F.lit("run "), "run_id")
    # firings without a run id wait alone, so they don't meet in one task
    alone = F.concat(F.lit("firing "), F.to_json(F.array("trigger_run_id", "pipeline_name")))
    waiting = timed(named.withColumn("key", F.coalesce(run, alone)), "fired_at")
    reports = timed(updates.where("run_id is not null").select(run.alias("key"), F.col("ingested_at").alias("reported_at")), "reported_at")
    in_time = F.col("reported_at") <= F.col("fired_at") + F.expr(f"INTERVAL '{limit_hours * 3600:.6f}' SECOND")
    unreported = (waiting.join(reports.withColumnRenamed("key", "reported"), (F.col("key") == F.col("reported")) & in_time, "left")
                  .where("reported is null").select("trigger_run_id", "trigger_name", "pipeline_name", "run_id", "fired_at"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        # marks are left out only here, since a filter before the join would keep them from moving the watermark
        _write_part(batch.where("trigger_run_id is not null"), path, batch_id)

    # the times of all runs stay in the state, so it is kept on disk
    with _settings(spark, {"spark.sql.streaming.stateStore.providerClass": ROCKSDB}):
        return _start(unreported, tables, handle, available_now)


def mark_time(spark: SparkSession, tables: StreamTables, at) -> None:
    """Tell the stream of unstarted firings that everything up to ``at`` (a timestamp) has arrived, less the lateness allowed."""
    spark.range(1).select(TM.ts_literal(at).alias("at")).write.mode("append").parquet(f"{tables.root}/marks")


def read_unstarted_firings(spark: SparkSession, tables: StreamTables) -> DataFrame:
    """Every alert so far: a run that a firing names and that didn't report in time."""
    return _read_parts(spark, f"{tables.root}/unstarted", UNSTARTED)


# --- windowed metrics --------------------------------------------------------------------------

def start_run_metrics(updates: DataFrame, tables: StreamTables, available_now: bool = True,
                      lateness_hours: float = 96) -> StreamingQuery:
    """Run measures per UTC day of each run's final update, each run counted once, by its final update of lowest seq.

    The stream's state holds the runs of days that the watermark hasn't passed, ``lateness_hours`` behind the
    newest final update; updates of earlier days are left out. Each trigger appends the runs it has counted
    to ``counted``, and the windows that can't change any more to ``closed_windows``, each once.
    """
    spark = updates.sparkSession
    counted_path, progress_path, closed_path = (f"{tables.root}/{name}" for name in ("counted", "progress", "closed_windows"))
    late = F.expr(f"INTERVAL {int(lateness_hours * 3600)} SECONDS")
    for path, schema in ((counted_path, COUNTED), (progress_path, PROGRESS), (closed_path, CLOSED)):
        _create(spark, path, schema)
    first = F.min_by(F.struct("status", "duration_ms", "seq"), "seq").alias("first")
    counted = (updates.where(F.col("status").isin(*FINAL_STATUSES)).withWatermark("last_updated", f"{int(lateness_hours * 3600)} seconds")
               .groupBy("run_id", F.window("last_updated", "1 day").alias("w")).agg(first, F.max("last_updated").alias("newest"))
               .select("run_id", "first.*", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "newest"))

    def watermark(before_batch: int):
        # as Spark has it, in whole milliseconds; NULL before the first batch
        seen = _read_parts(spark, progress_path, PROGRESS, before_batch).agg(F.max("max_event")).first()[0]
        return F.date_trunc("millisecond", F.lit(seen).cast("timestamp")) - late

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_part(batch, counted_path, batch_id)
        newest = _read_parts(spark, counted_path, COUNTED, batch_id + 1, batch_id).agg(F.max("newest").alias("max_event"))
        _write_part(newest, progress_path, batch_id)
        # later batches leave out updates of windows that end before the watermark of this one
        passed, before = watermark(batch_id), watermark(batch_id - 1)
        closing = (F.col("window_end") <= passed) & F.coalesce(F.col("window_end") > before, F.lit(True))
        # a run that was final on two days counts on one, so the days around are read too, but no others
        near = (F.col("window_end") <= passed + 2 * late) & F.coalesce(F.col("window_end") > before - late, F.lit(True))
        runs = _read_parts(spark, counted_path, COUNTED, batch_id + 1).where(near)
        _write_part(_windows(runs).where(closing), closed_path, batch_id)

    return _start(counted, tables, handle, available_now, "update")


def _windows(counted: DataFrame) -> DataFrame:
    duration = F.nullif(F.col("duration_ms"), F.lit(0))
    return keep_first(counted, ["run_id"], [F.col("seq").asc()]).groupBy("window_start", "window_end").agg(
        F.count(F.lit(1)).alias("total_runs"),
        F.count_if(F.col("status") == "Succeeded").alias("successful_runs"),
        F.count_if(F.col("status") == "Failed").alias("failed_runs"),
        F.sum(duration).alias("dur_sum"), F.count(duration).alias("dur_n"))


def _measures(w: DataFrame) -> DataFrame:
    return w.select("window_start", "window_end", "total_runs", "successful_runs", "failed_runs",
                    F.coalesce(F.try_divide(F.col("dur_sum").cast("double"), F.col("dur_n")), F.lit(0.0))
                    .alias("average_duration_ms"),
                    F.coalesce(F.try_divide(F.col("successful_runs").cast("double"), F.col("total_runs")) * 100.0,
                               F.lit(0.0)).alias("success_rate"))


def read_run_metrics(spark: SparkSession, tables: StreamTables) -> DataFrame:
    """Every window seen so far, with its current measures."""
    return _measures(_windows(_read_parts(spark, f"{tables.root}/counted", COUNTED)))


def read_closed_windows(spark: SparkSession, tables: StreamTables) -> DataFrame:
    """Windows appended as final, each exactly once."""
    return _measures(_read_parts(spark, f"{tables.root}/closed_windows", CLOSED))


# --- catalog -----------------------------------------------------------------------------------

CATALOG_COLUMNS = ["kind", "name", "id", "type", "properties", "etag", "change_seq", "deleted"]


def start_catalog_changes(changes: DataFrame, snapshot: DataFrame, tables: StreamTables,
                          available_now: bool = True) -> StreamingQuery:
    """Merge each micro-batch of catalog changes into the stored catalog.

    The stored catalog remembers the change_seq applied to every key, deletes included, so a
    change older than one already applied never wins, whatever the batch boundaries.
    Invalid changes go to the ``quarantine`` table with their reason.
    """
    spark = changes.sparkSession
    catalog_t = tables.table(spark, "catalog")
    quarantine_path = f"{tables.root}/quarantine"
    defaults = C.kind_defaults(snapshot)

    def handle(batch: DataFrame, batch_id: int) -> None:
        head = catalog_t.latest()
        if head and head[1]["batch_id"] >= batch_id:
            return
        checked = C.change_validity(batch)
        (checked.where(F.col("reason").isNotNull()).withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
         .parquet(quarantine_path))
        winners = keep_first(checked.where(F.col("reason").isNull()), ["kind", "name"], [F.col("change_seq").desc()])
        prev = catalog_t.read()
        if prev is None:
            prev = snapshot.select("kind", "name", "id", "type", "properties", "etag",
                                   F.lit(None).cast("long").alias("change_seq"), F.lit(False).alias("deleted"))
        known = prev.select("kind", "name", F.col("id").alias("_id"), F.col("type").alias("_old_type"))
        incoming = (winners.join(known, ["kind", "name"], "left")
                    .join(defaults, "kind", "left")
                    .select("kind", "name", F.coalesce("_id", F.concat("_prefix", "name")).alias("id"),
                            F.coalesce("_old_type", "_type").alias("type"),
                            "properties", "etag", "change_seq", (F.col("op") == "delete").alias("deleted")))
        merged = keep_first(prev.select(*CATALOG_COLUMNS).unionByName(incoming.select(*CATALOG_COLUMNS)),
                            ["kind", "name"], [F.col("change_seq").desc_nulls_last()])
        catalog_t.commit(merged, {"batch_id": batch_id})

    return _start(changes, tables, handle, available_now)


def read_catalog(spark: SparkSession, tables: StreamTables) -> DataFrame:
    cat = tables.table(spark, "catalog").read()
    return cat.where(~F.col("deleted")).select("kind", "name", "id", "type", "properties", "etag")
