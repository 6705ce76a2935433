"""Rules that classify client errors and extract readable messages from error payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from runscope.functions import json as J

UNKNOWN_ERROR = "Unknown error occurred"

# Network error codes that mean the workspace could not be reached, and the timeout code.
NETWORK_CODES = ("ENOTFOUND", "ECONNREFUSED")
TIMEOUT_CODE = "ETIMEDOUT"

# HTTP statuses that are the caller's fault (reported as InvalidRequest).
CALLER_STATUSES = (400, 401, 403, 404, 429)

# Message paths tried in order when a payload is a JSON object.
MESSAGE_PATHS = ("$.message", "$.error.message", "$.response.data.error.message")


def category(error_class="error_class", net_code="net_code", message="message") -> Column:
    """api, auth, config, network, timeout or generic; the first rule that matches wins."""
    ec, nc, msg = F.col(error_class), F.col(net_code), F.col(message)
    return (F.when(ec == "api", "api")
            .when(ec == "auth", "auth")
            .when(ec == "config", "config")
            .when(nc.isin(*NETWORK_CODES), "network")
            .when((nc == TIMEOUT_CODE) | F.coalesce(msg.contains("timeout"), F.lit(False)), "timeout")
            .otherwise("generic"))


def error_code(cat: Column, status="status_code") -> Column:
    """InvalidRequest for caller errors (some API statuses, auth, config), else InternalError."""
    st = F.col(status)
    caller = ((cat == "api") & F.coalesce(st.isin(*CALLER_STATUSES), F.lit(False))) | cat.isin("auth", "config")
    return F.when(caller, "InvalidRequest").otherwise("InternalError")


def retryable(cat: Column, status="status_code") -> Column:
    """Only API errors with a 4xx status are not worth retrying."""
    st = F.col(status)
    return ~((cat == "api") & F.coalesce(st.between(400, 499), F.lit(False)))


def message_from_body(body="body") -> Column:
    """One readable message from a raw error body.

    NULL body: the unknown-error text. Text that is not JSON: returned as it is. A JSON
    string: that string. Otherwise the first non-empty string among ``message``,
    ``error.message`` and ``response.data.error.message``, else the unknown-error text.
    """
    b = F.col(body) if isinstance(body, str) else body
    v = J.parse(b)
    candidates = [J.nonempty_string_at(v, p) for p in MESSAGE_PATHS]
    return (F.when(b.isNull(), F.lit(UNKNOWN_ERROR))
            .when(v.isNull(), b)
            .when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))
            .otherwise(F.coalesce(*candidates, F.lit(UNKNOWN_ERROR))))
