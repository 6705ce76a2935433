"""The run history cut into list pages, each with the token that fetches the next one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runscope.functions.rows import number_rows

RECORD = ["run_id", "pipeline_name", "status", "run_start", "run_end", "duration_ms", "last_updated"]


def run_pages(current: DataFrame, page_size: int = 100, token: str | None = None) -> DataFrame:
    """One row per page of runs, newest update first: its number, records, own token and the next page's.

    A token names the run that its page begins with, so it does not depend on any time zone. With a
    ``token``, pages begin at the one it belongs to; an unknown token raises ValueError.
    """
    order = [F.col("last_updated").desc_nulls_last(), F.col("run_id")]
    runs = number_rows(current.select(*RECORD), order).withColumn("page_no", F.floor((F.col("position") - 1) / page_size) + 1)
    begins = (runs.where((F.col("position") - 1) % page_size == 0).where("page_no > 1")
              .select("page_no", F.base64(F.encode("run_id", "UTF-8")).alias("token")))
    if token is not None:
        first = begins.where(F.col("token") == token).first()
        if first is None:
            raise ValueError(f"Unknown continuation token: {token}")
        runs = runs.where(F.col("page_no") >= first.page_no)
    records = F.transform(F.array_sort(F.collect_list(F.struct("position", F.struct(*RECORD).alias("run")))), lambda r: r["run"])
    following = begins.select((F.col("page_no") - 1).alias("page_no"), F.col("token").alias("next_token"))
    return (runs.groupBy("page_no").agg(records.alias("runs"))
            .join(begins, "page_no", "left").join(following, "page_no", "left").select("page_no", "runs", "token", "next_token"))
