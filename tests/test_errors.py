"""Error payload handling, checked against a direct Python statement of each rule."""

from __future__ import annotations

import json

import pytest

from runscope.operators import errors as E
from runscope.schemas import API_ERRORS
from runscope.sources.tables import read_table

UNKNOWN = "Unknown error occurred"

# Bodies made up for the test: every shape the extraction must handle.
ODD_BODIES = [
    None, "not json at all", '"plain text"', '""', "null", "[1, 2]", "{}", "12.5", "true",
    '{"message": "top"}',
    '{"message": "", "error": {"message": "inner"}}',
    '{"message": 5, "error": {"message": ""}, "response": {"data": {"error": {"message": "deep"}}}}',
    '{"message": "first", "message": "last"}',
    '{"error": {"mess',
    "<html><body>502</body></html>",
    '{"error": {"code": "TooManyRequests", "message": "slow down", "details": [{"message": "a"}, {"message": "b"}]}}',
    '{"error": {"code": "", "details": []}}',
    '{"message": "Größe überschritten – 曜日"}',
]


def parse(body):
    if body is None:
        return None, False
    try:
        return json.loads(body), True
    except ValueError:
        return None, False


def expected_message(body):
    if body is None:
        return UNKNOWN
    value, ok = parse(body)
    if not ok:
        return body
    if isinstance(value, str):
        return value
    if isinstance(value, dict):
        for path in (["message"], ["error", "message"], ["response", "data", "error", "message"]):
            node = value
            for key in path:
                node = node.get(key) if isinstance(node, dict) else None
            if isinstance(node, str) and node != "":
                return node
    return UNKNOWN


def category(r):
    if r["error_class"] in ("api", "auth", "config"):
        return r["error_class"]
    if r["net_code"] in ("ENOTFOUND", "ECONNREFUSED"):
        return "network"
    if r["net_code"] == "ETIMEDOUT" or (r["message"] is not None and "timeout" in r["message"]):
        return "timeout"
    return "generic"


def expected_classification(r):
    cat = category(r)
    st = r["status_code"]
    code = "InvalidRequest" if (cat == "api" and st in (400, 401, 403, 404, 429)) or cat in ("auth", "config") \
        else "InternalError"
    retry = not (cat == "api" and st is not None and 400 <= st <= 499)
    return cat, code, retry


def expected_report(r):
    cat = category(r)
    m = r["message"] or ""
    value, ok = parse(r["body"])
    obj = value if ok and isinstance(value, dict) else {}
    err = obj.get("error") if isinstance(obj.get("error"), dict) else {}
    c = err.get("code") if isinstance(err.get("code"), str) and err.get("code") != "" else None
    details = err.get("details") if isinstance(err.get("details"), list) else []
    d = [x.get("message") for x in details if isinstance(x, dict) and isinstance(x.get("message"), str)]
    code_part = f" (Code: {c})" if c else ""
    if cat == "api":
        long = f"API error: {m}{code_part}" + (" Details: " + ", ".join(d) if d else "") + \
            (f" (Request ID: {r['request_id']})" if r["request_id"] is not None else "")
        short = f"API error: {m}{code_part}"
    elif cat == "auth":
        long, short = f"Authentication failed: {m}", f"Authentication error: {m}"
    elif cat == "config":
        long, short = f"Configuration error: {m}", f"Configuration error: {m}"
    elif cat == "network":
        long, short = E.NETWORK_TEXT, m or "An error occurred"
    elif cat == "timeout":
        long, short = E.TIMEOUT_TEXT, m or "An error occurred"
    else:
        long, short = f"{r['context']}: " + (m or UNKNOWN), m or "An error occurred"
    return long, f"Error in {r['context']}: {short}"


def expected_json_type(body):
    value, ok = parse(body)
    if not ok:
        value = {}
    for t, name in ((dict, "object"), (list, "array"), (str, "string"), (bool, "boolean")):
        if isinstance(value, t):
            return name
    return "null" if value is None else "number"


@pytest.fixture(scope="module")
def odd_errors(spark):
    rows = []
    classes = ["api", "auth", "config", "other"]
    nets = [None, "ENOTFOUND", "ECONNREFUSED", "ETIMEDOUT", "ECONNRESET"]
    statuses = [None, 400, 404, 409, 429, 499, 500]
    messages = [None, "", "timeout of 30000ms exceeded", "Timeout upstream", "boom"]
    for i, body in enumerate(ODD_BODIES * 3):
        rows.append((i, None, f"ctx_{i % 4}", classes[i % 4], statuses[i % 7], nets[i % 5], messages[i % 5],
                     None if i % 3 else f"req-{i}", None, body))
    return spark.createDataFrame(rows, API_ERRORS)


@pytest.fixture(scope="module")
def sample_errors(spark, sample_dir):
    return read_table(spark, sample_dir, "api_errors")


@pytest.mark.parametrize("which", ["odd_errors", "sample_errors"])
def test_messages_classes_reports_types(which, request):
    df = request.getfixturevalue(which)
    src = {r["error_id"]: r.asDict() for r in df.collect()}
    for r in E.extract_error_messages(df).collect():
        assert r["message"] == expected_message(src[r["error_id"]]["body"]), src[r["error_id"]]["body"]
    for r in E.classify_errors(df).collect():
        assert (r["category"], r["code"], r["retryable"]) == expected_classification(src[r["error_id"]])
    for r in E.error_report(df).collect():
        assert (r["long_text"], r["short_text"]) == expected_report(src[r["error_id"]])
    for r in E.parse_json_or_default(df).collect():
        body = src[r["error_id"]]["body"]
        assert r["is_default"] == (not parse(body)[1]), body
        assert r["value_type"] == expected_json_type(body), body


def test_error_rollups_sum_to_errors(sample_errors):
    summary = E.error_summary(sample_errors).agg({"errors": "sum"}).first()[0]
    hourly = E.retryable_error_rate(sample_errors).agg({"errors": "sum"}).first()[0]
    assert summary == hourly == sample_errors.count()
