"""Batch and streaming readers for the exported workspace tables.

A table lives at ``<base_dir>/<name>.parquet``, either as one file or as a folder of parts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from runscope.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one exported table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(base_dir, name))


def read_tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base_dir, n) for n in names]


def stream_path(path: str) -> str:
    """Path for a file stream source.

    File streams list folders; a table stored as a single file is addressed by a glob
    that matches exactly that file.
    """
    if os.path.isfile(path):
        head, tail = os.path.split(path)
        return f"{head}/{tail[:-1]}[{tail[-1]}]"
    return path


def read_table_stream(spark: SparkSession, base_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read an exported table as a stream; every file added later arrives as new rows."""
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(table_path(base_dir, name)))
