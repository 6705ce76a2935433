"""Client error payloads: messages, categories, operator-facing reports and error volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runscope.functions import errors as E
from runscope.functions import json as J
from runscope.functions import time as TM


def classified(api_errors: DataFrame) -> DataFrame:
    """The errors with category, code and retryable columns added."""
    cat = E.category()
    return (api_errors.withColumn("category", cat)
            .withColumn("code", E.error_code(F.col("category")))
            .withColumn("retryable", E.retryable(F.col("category"))))


def classify_errors(api_errors: DataFrame) -> DataFrame:
    return classified(api_errors).select("error_id", "category", "code", "retryable")


def extract_error_messages(api_errors: DataFrame) -> DataFrame:
    return api_errors.select("error_id", E.message_from_body("body").alias("message"))


# Operator-facing texts per category (long form, then short form).
NETWORK_TEXT = ("Network error: Unable to connect to the workspace. "
                "Please check your workspace URL and network connectivity.")
TIMEOUT_TEXT = "Request timeout: The operation took too long to complete. Please try again."


def error_report(api_errors: DataFrame) -> DataFrame:
    """A long and a short description of each error."""
    df = classified(api_errors)
    m = F.coalesce(F.col("message"), F.lit(""))
    v = J.parse("body")
    obj = J.is_object(v)
    code = F.when(obj, J.nonempty_string_at(v, "$.error.code"))
    details = F.when(obj, F.filter(F.transform(F.coalesce(J.array_at(v, "$.error.details"),
                                                          F.array().cast("array<variant>")),
                                               lambda d: J.string_at(d, "$.message")),
                                   lambda x: x.isNotNull()))
    code_part = F.when(code.isNotNull(), F.concat(F.lit(" (Code: "), code, F.lit(")"))).otherwise(F.lit(""))
    details_part = F.when(F.coalesce(F.size(details) > 0, F.lit(False)),
                          F.concat(F.lit(" Details: "), F.array_join(details, ", "))).otherwise(F.lit(""))
    request_part = F.when(F.col("request_id").isNotNull(),
                          F.concat(F.lit(" (Request ID: "), F.col("request_id"), F.lit(")"))).otherwise(F.lit(""))
    cat = F.col("category")
    long_text = (F.when(cat == "api", F.concat(F.lit("API error: "), m, code_part, details_part, request_part))
                 .when(cat == "auth", F.concat(F.lit("Authentication failed: "), m))
                 .when(cat == "config", F.concat(F.lit("Configuration error: "), m))
                 .when(cat == "network", F.lit(NETWORK_TEXT))
                 .when(cat == "timeout", F.lit(TIMEOUT_TEXT))
                 .otherwise(F.concat(F.col("context"), F.lit(": "),
                                     F.when(m == "", F.lit(E.UNKNOWN_ERROR)).otherwise(m))))
    short_body = (F.when(cat == "api", F.concat(F.lit("API error: "), m, code_part))
                  .when(cat == "auth", F.concat(F.lit("Authentication error: "), m))
                  .when(cat == "config", F.concat(F.lit("Configuration error: "), m))
                  .otherwise(F.when(m == "", F.lit("An error occurred")).otherwise(m)))
    short_text = F.concat(F.lit("Error in "), F.col("context"), F.lit(": "), short_body)
    return df.select("error_id", long_text.alias("long_text"), short_text.alias("short_text"))


def parse_json_or_default(api_errors: DataFrame, default: str = "{}") -> DataFrame:
    """Whether each body parsed as JSON or took the default, and the JSON type of the result."""
    parsed = J.parse("body")
    fallback = F.parse_json(F.lit(default))
    value = F.coalesce(parsed, fallback)
    return api_errors.select("error_id", parsed.isNull().alias("is_default"), J.json_type(value).alias("value_type"))


def error_summary(api_errors: DataFrame) -> DataFrame:
    df = classified(api_errors)
    return (df.groupBy(TM.utc_day("occurred_at").alias("day"), "category", "code", "retryable")
            .agg(F.count(F.lit(1)).alias("errors"), F.count_distinct("context").alias("contexts")))


def retryable_error_rate(api_errors: DataFrame) -> DataFrame:
    df = classified(api_errors)
    n = F.count(F.lit(1))
    r = F.count_if(F.col("retryable"))
    return (df.groupBy("context", TM.utc_hour("occurred_at").alias("hour"))
            .agg(n.alias("errors"), r.alias("retryable_errors"),
                 (r.cast("double") / n).alias("retryable_share")))
