"""Record checks and clean-up before run history is stored or shared."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runscope.functions import text as X
from runscope.functions import time as TM

REQUIRED_PARAMETERS = ("windowStart", "region", "batchSize")
REQUIRED_RUN_FIELDS = ("run_id", "pipeline_name", "status", "last_updated", "parameters")
SECRET_KEYS = ("sourceToken",)


def validate_required(current: DataFrame, required=REQUIRED_PARAMETERS) -> DataFrame:
    """Per run: required parameters it lacks (in required order), validity and a rejection reason."""
    missing = X.missing_keys("parameters", tuple(required))
    return (current.select("run_id", missing.alias("missing"))
            .withColumn("is_valid", F.size("missing") == 0)
            .withColumn("reason", X.missing_reason(F.col("missing"))))


def validate_run_records(pipeline_runs: DataFrame, required=REQUIRED_RUN_FIELDS) -> DataFrame:
    """Per export row (repeats included): missing required fields, validity and reason."""
    types = dict(pipeline_runs.dtypes)
    for name in required:
        if name not in types:
            raise ValueError(f"Unknown field: {name}")
    missing = X.missing_fields([(n, types[n] == "string") for n in required])
    return (pipeline_runs.withColumn("missing", missing)
            .withColumn("is_valid", F.size("missing") == 0)
            .withColumn("reason", X.missing_reason(F.col("missing"))))


def truncate_messages(current: DataFrame, limit: int = 1000) -> DataFrame:
    return current.select("run_id", X.truncate("message", limit).alias("message"),
                          X.is_truncated("message", limit).alias("truncated"))


def mask_parameters(current: DataFrame, secret_keys=SECRET_KEYS) -> DataFrame:
    return current.select("run_id", X.masked_params_map("parameters", tuple(secret_keys)).alias("params"))


def shareable_runs(current: DataFrame, secret_keys=SECRET_KEYS, limit: int = 1000) -> DataFrame:
    """Current runs with secrets hidden in parameters (and in messages that quote them) and messages cut."""
    secrets = X.secret_values("parameters", tuple(secret_keys))
    scrubbed = F.aggregate(secrets, F.col("message"),
                           lambda acc, s: F.replace(acc, s, F.lit(X.HIDDEN)))
    return current.select(
        "run_id", "pipeline_name", "status", "run_start", "run_end", "duration_ms", "last_updated",
        X.truncate(scrubbed, limit).alias("message"),
        X.masked_params_json("parameters", tuple(secret_keys)).alias("parameters"),
        TM.utc_day("last_updated").alias("update_date"),
        secrets.alias("_secrets"))


def leaked_secrets(shared: DataFrame) -> DataFrame:
    """Rows of a shareable table whose own secret values still appear in any text column."""
    texts = [c for c, t in shared.dtypes if t == "string"]
    found = F.exists("_secrets", lambda s: F.greatest(*[F.coalesce(F.col(c).contains(s), F.lit(False))
                                                        for c in texts]) if len(texts) > 1
                     else F.coalesce(F.col(texts[0]).contains(s), F.lit(False)))
    return shared.where(found)
