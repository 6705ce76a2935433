"""Text and parameter clean-up expressions used before run history is shared."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from runscope.functions import json as J

TRUNCATION_SUFFIX = "... (truncated)"
HIDDEN = "[hidden]"
#: What stands before a number in JSON text, strings as a whole, and the number.
NUMBER_OUTSIDE_STRINGS = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)(-?\d[\d.eE+-]*+)'


def truncate(col, limit: int = 1000, suffix: str = TRUNCATION_SUFFIX) -> Column:
    """Cut text longer than ``limit`` code points to its first ``limit`` and append the suffix."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.char_length(c) > limit, F.concat(F.substring(c, 1, limit), F.lit(suffix))).otherwise(c)


def is_truncated(col, limit: int = 1000) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.char_length(c) > limit, F.lit(False))


def without_secrets(text: Column, secrets: Column) -> Column:
    """``text`` with every value in the array ``secrets`` hidden, wherever it occurs."""
    return F.aggregate(secrets, text, lambda acc, s: F.replace(acc, s, F.lit(HIDDEN)))


def masked_params_map(params="parameters", secret_keys=("sourceToken",)) -> Column:
    """Top-level JSON parameters as a text map with every secret key's value hidden.

    Strings are unquoted, numbers and booleans as written, nested values compact JSON,
    JSON null NULL. Copies of a secret inside other values are hidden too. NULL or unparsable
    parameters, or a non-object, give NULL.
    """
    m = J.object_as_map(J.parse(params))
    keys = F.array(*[F.lit(k) for k in secret_keys])
    # a parsed number loses how it was written (1.50, 1e3), one in quotes doesn't
    written = F.from_json(F.regexp_replace(params, NUMBER_OUTSIDE_STRINGS, '$1"$2"'), "map<string,string>")
    return F.transform_values(
        m, lambda k, v: F.when(F.array_contains(keys, k), F.lit(HIDDEN)).otherwise(
            without_secrets(F.when(J.json_type(v) == "number", F.coalesce(F.try_element_at(written, k), J.variant_text(v)))
                            .otherwise(J.variant_text(v)), secret_values(params, secret_keys))))


def masked_params_json(params="parameters", secret_keys=("sourceToken",)) -> Column:
    """Parameters JSON text with every top-level secret key's value replaced; other values kept typed.

    Copies of a secret inside other values are hidden too, also where JSON escapes their signs.
    Unparsable parameters are dropped (NULL) rather than passed on, since they cannot be checked.
    """
    m = J.object_as_map(J.parse(params))
    keys = F.array(*[F.lit(k) for k in secret_keys])
    hidden = F.parse_json(F.lit(f'"{HIDDEN}"'))
    shared = F.to_json(F.transform_values(
        m, lambda k, v: F.when(F.array_contains(keys, k), hidden).otherwise(v)))
    secrets = secret_values(params, secret_keys)
    escaped = F.transform(secrets, lambda s: F.regexp_extract(F.to_json(F.array(s)), r'(?s)^\["(.*)"\]$', 1))
    return without_secrets(without_secrets(shared, escaped), secrets)


def secret_values(params="parameters", secret_keys=("sourceToken",)) -> Column:
    """The non-empty text values of the secret keys, as an array."""
    m = J.object_as_map(J.parse(params))
    vals = [J.variant_text(F.try_element_at(m, F.lit(k))) for k in secret_keys]
    return F.filter(F.array(*vals), lambda x: x.isNotNull() & (x != ""))


def missing_keys(params="parameters", required=("windowStart", "region", "batchSize")) -> Column:
    """Required keys absent from a JSON object, JSON null or ''; all of them for non-objects."""
    m = J.object_as_map(J.parse(params))
    checks = []
    for key in required:
        node = F.try_element_at(m, F.lit(key))
        missing = node.isNull() | F.is_variant_null(node) | \
            ((F.schema_of_variant(node) == "STRING") & (F.try_variant_get(node, "$", "string") == ""))
        checks.append(F.when(missing, F.lit(key)))
    return F.array_compact(F.array(*checks))


def missing_fields(fields: list[tuple[str, bool]]) -> Column:
    """Names of fields that are NULL, or the empty string for text fields, in the given order."""
    checks = []
    for name, is_text in fields:
        c = F.col(name)
        missing = c.isNull() | (c == "") if is_text else c.isNull()
        checks.append(F.when(missing, F.lit(name)))
    return F.array_compact(F.array(*checks))


def missing_reason(missing: Column) -> Column:
    return F.when(F.size(missing) > 0,
                  F.concat(F.lit("Missing required parameters: "), F.array_join(missing, ", ")))
