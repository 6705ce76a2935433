"""JSON payload access on text columns, through Spark's VARIANT type.

Payloads are parsed with ``try_parse_json``: text that is not JSON as a whole becomes NULL, JSON
``null`` becomes a variant null, and repeated object keys keep the last value (the session
must run with ``spark.sql.variant.allowDuplicateKeys``, which ``runscope.session`` sets).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse(text) -> Column:
    """Parse JSON text to a variant; NULL when the text is NULL or not valid JSON."""
    # the parser stops after the first value; inside brackets and braces, whatever follows it is an error
    t = _c(text)
    whole = (F.try_parse_json(F.concat(F.lit("["), t, F.lit("]"))).isNotNull()
             & F.try_parse_json(F.concat(F.lit('{"v":'), t, F.lit("}"))).isNotNull())
    return F.when(whole, F.try_parse_json(t))


def json_type(v) -> Column:
    """JSON type of a variant: object, array, string, number, boolean or null (NULL for SQL NULL)."""
    t = F.schema_of_variant(_c(v))
    return (F.when(_c(v).isNull(), F.lit(None).cast("string"))
            .when(t.startswith("OBJECT"), "object")
            .when(t.startswith("ARRAY"), "array")
            .when(t == "STRING", "string")
            .when(t == "BOOLEAN", "boolean")
            .when(t == "VOID", "null")
            .otherwise("number"))


def is_object(v) -> Column:
    return F.coalesce(F.schema_of_variant(_c(v)).startswith("OBJECT"), F.lit(False))


def at(v, path: str) -> Column:
    """The variant at a JSON path, NULL when absent."""
    return F.try_variant_get(_c(v), path, "variant")


def string_at(v, path: str) -> Column:
    """The value at ``path`` when it is a JSON string, else NULL (numbers are not converted)."""
    node = at(v, path)
    return F.when(F.schema_of_variant(node) == "STRING", F.try_variant_get(node, "$", "string"))


def nonempty_string_at(v, path: str) -> Column:
    return F.nullif(string_at(v, path), F.lit(""))


def integer_at(v, path: str) -> Column:
    """The value at ``path`` when it is a JSON integer, else NULL."""
    node = at(v, path)
    return F.when(F.schema_of_variant(node) == "BIGINT", F.try_variant_get(node, "$", "bigint"))


def is_true_at(v, path: str) -> Column:
    """Whether the value at ``path`` is the JSON value true; false when absent."""
    node = at(v, path)
    return F.coalesce(F.when(F.schema_of_variant(node) == "BOOLEAN", F.try_variant_get(node, "$", "boolean")), F.lit(False))


def text_at(v, path: str) -> Column:
    """The value at ``path`` as text: strings unquoted, other values as compact JSON; JSON null is NULL."""
    node = at(v, path)
    return (F.when(node.isNull() | F.is_variant_null(node), F.lit(None).cast("string"))
            .when(F.schema_of_variant(node) == "STRING", F.try_variant_get(node, "$", "string"))
            .otherwise(F.to_json(node)))


def array_at(v, path: str) -> Column:
    """The JSON array at ``path`` as an array of variants; NULL when absent or not an array."""
    return F.try_variant_get(_c(v), path, "array<variant>")


def object_as_map(v) -> Column:
    """A JSON object as a map from its top-level keys to variant values; NULL for non-objects."""
    return F.try_variant_get(_c(v), "$", "map<string,variant>")


def variant_text(node: Column) -> Column:
    """A variant as text: strings unquoted, numbers and booleans as written, nested as JSON, null as NULL."""
    return (F.when(node.isNull() | F.is_variant_null(node), F.lit(None).cast("string"))
            .when(F.schema_of_variant(node) == "STRING", F.try_variant_get(node, "$", "string"))
            .otherwise(F.to_json(node)))
