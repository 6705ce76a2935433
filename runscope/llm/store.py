"""Tables that a job writes on its way, in the session's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runscope.session import fresh_dir
from runscope.sources.tables import table_path


BATCH = "8m"  # of texts that go to Python at once: a task holds several copies of a batch, in the JVM and in Python


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A table of a folder. From then on, the session sends rows to Python in small batches."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH)
    return spark.read.parquet(table_path(base_dir, name))


def row_key(doc_id: str, text: str) -> Column:
    """What tells documents apart, also those without an id, which come last in its order: id and a hash of the text."""
    return F.struct(F.col(doc_id).isNull().alias("unnamed"), F.col(doc_id).alias("id"), F.xxhash64(text).alias("hash"))


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df``, written as Parquet to a new shared folder and read from there.

    Later steps read only the columns they need, start from files instead of a long lineage when an
    executor is lost, and see the same rows each time.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
