"""A small stored table that each change replaces as a whole, such as the catalog.

A change writes a new folder and then appends one commit record with the folder's name and the job's progress
(such as the last batch applied). A job that stops between the two leaves a folder that no record names;
readers only see committed ones.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runscope.sources.exports import stored_rows


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, partition_by: list[str] | None = None):
        self.spark, self.root, self.partition_by = spark, root.rstrip("/"), partition_by or []

    def _newest(self):
        commits = stored_rows(self.spark, f"{self.root}/_commits", "version long, folder string, progress string", "json")
        return commits.orderBy(F.desc("version")).first()

    def latest(self) -> tuple[int, dict] | None:
        """The newest commit's number and progress record, or None before the first commit."""
        head = self._newest()
        return head and (head.version, json.loads(head.progress))

    def read(self) -> DataFrame | None:
        """The table as the newest commit left it."""
        head = self._newest()
        return head and self.spark.read.parquet(f"{self.root}/{head.folder}")

    def commit(self, df: DataFrame, progress: dict) -> None:
        """Write ``df`` as the next version and record ``progress`` with it."""
        folder, head = f"version-{uuid.uuid4().hex}", self._newest()
        df.write.partitionBy(*self.partition_by).parquet(f"{self.root}/{folder}")
        record = {"version": head.version + 1 if head else 1, "folder": folder, "progress": json.dumps(progress)}
        self.spark.range(1).select(*[F.lit(value).alias(name) for name, value in record.items()]).write.mode("append").json(f"{self.root}/_commits")
