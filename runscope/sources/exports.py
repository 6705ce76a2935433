"""Ingestion of overlapping exports into clean, partitioned tables, and table writers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runscope.functions import time as TM
from runscope.functions.rows import hashable_columns
from runscope.operators.runs import ACTIVITY_STATUSES, RUN_STATUSES, current_order, keep_first_of_long, trigger_links


SENT_KEYS = 1_000_000  # up to so many keys, 8 bytes each, go to every task instead of all stored keys being shuffled
OPEN_DAYS = 8  # so many days a task writes side by side; it sorts its rows only if they fall on more


def clustered(df: DataFrame, partition_by: list[str], files: int | None = None) -> DataFrame:
    """``df`` range-partitioned on the partition columns plus a row hash, for a partitioned write.

    Each task then covers a contiguous run of partition values (few files per partition instead
    of one per task), and a value holding a large share of the rows is split over several tasks.
    """
    n = files or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *[F.col(c) for c in partition_by], F.xxhash64(*hashable_columns(df)))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite", files: int | None = None) -> None:
    """Write a Parquet table; partitioned overwrites replace only the partitions being written."""
    if partition_by:
        writer = clustered(df, partition_by, files).write.mode(mode).partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    else:
        writer = df.write.mode(mode)
    writer.parquet(path)


def stored_rows(spark: SparkSession, path: str, schema: T.StructType | str, format: str = "parquet") -> DataFrame:
    """The table at ``path``; no rows before anything was written there."""
    try:
        return spark.read.schema(schema).format(format).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _on_days(day: str, days: set) -> Column:
    known = F.col(day).isin([d for d in days if d is not None])
    return F.coalesce(known, F.lit(False)) | F.col(day).isNull() if None in days else known


def merge_by_day(rows: DataFrame, path: str, key: str, day: str, choose: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Merge ``rows``, one per key, into the table at ``path``, partitioned by ``day``, and return the whole table.

    ``choose`` keeps one row per key, whatever rows it is given at once. Only days are read and written again
    that ``rows`` fall on or that hold an earlier row of one of their keys; a row may move to another day.
    The driver sees one value per such day. Merging the same rows again changes nothing, so a delivery whose
    merge was interrupted is simply merged again.
    """
    spark = rows.sparkSession

    def write(df: DataFrame) -> None:
        writers = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
        spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", str(max(OPEN_DAYS, int(writers))))
        try:
            # adaptive execution writes a large day in several tasks and small ones together
            df.hint("rebalance", F.col(day)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(day).parquet(path)
        finally:
            spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", writers)

    stored = stored_rows(spark, path, rows.schema)
    if stored.isEmpty():
        write(rows)
        return spark.read.schema(rows.schema).parquet(path)
    rows = rows.persist()
    try:
        # keys meet as hashes: an equal hash of another key only has one more day written again
        keys = rows.select(F.xxhash64(key).alias("_key")).distinct()
        if rows.count() <= SENT_KEYS:
            keys = F.broadcast(keys)
        found = (stored.select(day, F.xxhash64(key).alias("_key")).join(keys.withColumn("_new", F.lit(1)), "_key", "left").groupBy(day)
                 .agg(F.count(F.lit(1)).alias("rows"), F.count("_new").alias("replaced")).where("replaced > 0").collect())
        new_days = {r[day] for r in rows.select(day).distinct().collect()}
        merged = choose(stored.where(_on_days(day, new_days | {r[day] for r in found})).unionByName(rows))
        # a day all of whose rows are replaced may have none left, and would keep its old ones
        may_be_empty = {r[day] for r in found if r["rows"] == r["replaced"]}
        if may_be_empty:
            may_be_empty -= {r[day] for r in merged.select(day).where(_on_days(day, may_be_empty)).distinct().collect()}
        write(merged)
    finally:
        rows.unpersist()
    for value in may_be_empty:
        folder = f"{path}/{day}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"
        spark.createDataFrame([], rows.drop(day).schema).write.mode("overwrite").parquet(folder)
    return spark.read.schema(rows.schema).parquet(path)


def whole_current_runs(pipeline_runs: DataFrame) -> DataFrame:
    """``current_runs`` for rows that keep all their columns."""
    return keep_first_of_long(pipeline_runs, "run_id", current_order(pipeline_runs.columns))


def run_exports(pipeline_runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(current record per run with ``update_date``, quarantined rows with an unknown status)."""
    known = F.col("status").isin(*RUN_STATUSES)
    quarantine = pipeline_runs.where(~F.coalesce(known, F.lit(False))).withColumn("reason", F.lit("unknown status"))
    runs = whole_current_runs(pipeline_runs.where(known)).withColumn("update_date", TM.utc_day("last_updated"))
    return runs, quarantine


def merge_runs(runs: DataFrame, path: str) -> DataFrame:
    """Merge current runs into the run table at ``path`` and return it, one row per run."""
    return merge_by_day(runs, path, "run_id", "update_date", whole_current_runs)


def current_activities(activity_runs: DataFrame) -> DataFrame:
    """One row per activity run id: a known end first, then the latest end, then the longest duration."""
    # after the stated rule, the remaining columns only make ties between different rows deterministic
    order = [F.col("activity_run_end").isNotNull().desc(), F.col("activity_run_end").desc_nulls_last(),
             F.col("duration_ms").desc_nulls_last()] + \
        [F.col(c).asc_nulls_last() for c in ("status", "activity_run_start", "pipeline_run_id", "pipeline_name",
                                             "activity_name", "activity_type", "linked_service_name", "input",
                                             "output", "error", "extra")]
    return keep_first_of_long(activity_runs, "activity_run_id", order)


def activity_exports(activity_runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(current row per activity run id with ``run_date``, quarantined rows with an unknown status)."""
    known = F.col("status").isin(*ACTIVITY_STATUSES)
    quarantine = activity_runs.where(~F.coalesce(known, F.lit(False))).withColumn("reason", F.lit("unknown status"))
    return current_activities(activity_runs.where(known)).withColumn("run_date", TM.utc_day("activity_run_start")), quarantine


def merge_activities(activities: DataFrame, path: str) -> DataFrame:
    """Merge current activity runs into the table at ``path`` and return it, one row per activity run."""
    return merge_by_day(activities, path, "activity_run_id", "run_date", current_activities)


def trigger_exports(trigger_runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(trigger firings unchanged, link table of the runs each firing started)."""
    links = trigger_links(trigger_runs).select("trigger_run_id", "trigger_name", "trigger_type",
                                               "trigger_run_timestamp", "status", "pipeline_name", "run_id")
    return trigger_runs, links
