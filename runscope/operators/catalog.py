"""The artifact catalog: lookups, listings, search, counts and change application.

An artifact is identified by ``(kind, name)``, exact case. Catalog versions are new
DataFrames; writers put them in new folders (Parquet tables cannot be updated in place).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runscope.functions import json as J
from runscope.functions.rows import number_rows, number_small
from runscope.operators.runs import keep_first

KINDS = ("pipelines", "notebooks", "sqlScripts", "datasets", "linkedServices")
# The four kinds that type listing, search and counts cover; pipelines are listed elsewhere.
SEARCHABLE_KINDS = ("notebooks", "sqlScripts", "datasets", "linkedServices")


def with_description_and_folder(artifacts: DataFrame) -> DataFrame:
    v = J.parse("properties")
    return (artifacts.withColumn("description", J.string_at(v, "$.description"))
            .withColumn("folder", J.string_at(v, "$.folder.name")))


def get_artifacts(artifacts: DataFrame, requests: DataFrame) -> DataFrame:
    """Requested ``(kind, name)`` pairs present in the catalog, with description and folder."""
    wanted = requests.select("kind", "name").distinct()
    found = artifacts.join(wanted, ["kind", "name"], "left_semi")
    return with_description_and_folder(found).select("id", "kind", "name", "type", "etag", "description", "folder")


TOP_K = 10_000  # rows that one task may sort for a page; deeper pages are numbered by all tasks


def list_artifacts(artifacts: DataFrame, kind: str, skip: int = 0, top: int = 0) -> DataFrame:
    """One kind's artifacts by name (binary order, ties by id), after ``skip`` rows, at most ``top`` (0: all)."""
    if skip is None:
        skip = 0
    if top is None:
        top = 0
    if skip < 0 or top < 0:
        raise ValueError("skip and top must not be negative")
    order = [F.col("name").asc(), F.col("id").asc()]
    rows = artifacts.where(F.col("kind") == kind).select("id", "name", "etag")
    if 0 < top and skip + top <= TOP_K:
        page = rows.orderBy(*order).limit(skip + top)
        return number_small(page, order).where(F.col("position") > skip)
    listed = number_rows(rows, order).where(F.col("position") > skip)
    return listed.where(F.col("position") <= skip + top) if top else listed


def artifacts_by_type(artifacts: DataFrame, kind: str) -> DataFrame:
    if kind not in SEARCHABLE_KINDS:
        raise ValueError(f"Unsupported artifact type: {kind}")
    return artifacts.where(F.col("kind") == kind).select("id", "name", "type", "properties", "etag")


def java_pattern(pattern: str) -> str:
    """A search pattern in Java regex form: ignore case (Unicode too) and let '$' match only at the end."""
    out = []
    i, in_class = 0, False
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\" and i + 1 < len(pattern):
            out.append(pattern[i:i + 2])
            i += 2
            continue
        if ch == "[" and not in_class:
            in_class = True
        elif ch == "]" and in_class:
            in_class = False
        elif ch == "$" and not in_class:
            out.append("\\z")
            i += 1
            continue
        out.append(ch)
        i += 1
    return "(?iu)" + "".join(out)


def search_artifacts(artifacts: DataFrame, pattern: str, kinds=None) -> DataFrame:
    """Artifacts of the chosen kinds (default: the four searchable kinds) whose name matches anywhere."""
    chosen = SEARCHABLE_KINDS if kinds is None else [k for k in kinds if k in SEARCHABLE_KINDS]
    if not chosen:
        return artifacts.where(F.lit(False)).select("kind", "name", "id")
    return (artifacts.where(F.col("kind").isin(*chosen) & F.col("name").rlike(java_pattern(pattern)))
            .select("kind", "name", "id"))


def artifact_counts(artifacts: DataFrame) -> DataFrame:
    counts = [F.count_if(F.col("kind") == k) for k in SEARCHABLE_KINDS]
    names = ["notebooks", "sql_scripts", "datasets", "linked_services"]
    out = artifacts.agg(*[c.alias(n) for c, n in zip(counts, names)])
    return out.withColumn("total", sum((F.col(n) for n in names), F.lit(0)).cast("long"))


def artifacts_by_folder(artifacts: DataFrame) -> DataFrame:
    return (with_description_and_folder(artifacts)
            .groupBy("kind", "folder").agg(F.count(F.lit(1)).alias("artifacts")))


def notebook_cell_stats(artifacts: DataFrame) -> DataFrame:
    """Cells, code and markdown cells, and code size (source items and code points) per notebook."""
    v = J.parse("properties")
    cells = F.coalesce(J.array_at(v, "$.cells"), F.array().cast("array<variant>"))
    nb = artifacts.where(F.col("kind") == "notebooks").select("name", cells.alias("cells"))

    def cell_type(c):
        return J.string_at(c, "$.cell_type")

    code = F.filter("cells", lambda c: F.coalesce(cell_type(c) == "code", F.lit(False)))
    sources = F.transform(code, lambda c: F.coalesce(J.array_at(c, "$.source"), F.array().cast("array<variant>")))
    items = F.flatten(sources)
    lengths = F.transform(items, lambda e: F.coalesce(F.char_length(J.string_at(e, "$")), F.lit(0)))
    return nb.select(
        "name",
        F.size("cells").cast("long").alias("cells"),
        F.size(code).cast("long").alias("code_cells"),
        F.size(F.filter("cells", lambda c: F.coalesce(cell_type(c) == "markdown", F.lit(False)))).cast("long")
        .alias("markdown_cells"),
        F.size(items).cast("long").alias("code_items"),
        F.aggregate(lengths, F.lit(0).cast("long"), lambda acc, x: acc + x).alias("code_chars"))


def idle_definitions(artifacts: DataFrame, pipeline_runs: DataFrame, since) -> DataFrame:
    """Pipeline definitions with no run updated at or after ``since``, with their last update."""
    last = pipeline_runs.groupBy("pipeline_name").agg(F.max("last_updated").alias("last_update"))
    defs = artifacts.where(F.col("kind") == "pipelines").select("name")
    joined = defs.join(last, defs["name"] == last["pipeline_name"], "left")
    return (joined.where(F.col("last_update").isNull() | (F.col("last_update") < since))
            .select("name", "last_update"))


def case_matches(artifacts: DataFrame, kind: str | None = None) -> DataFrame:
    """Least exact name per (kind, lower-cased name), for finding targets that differ only in case."""
    a = artifacts if kind is None else artifacts.where(F.col("kind") == kind)
    return a.groupBy("kind", F.lower("name").alias("lname")).agg(F.min("name").alias("case_match"))


def uncataloged_run_names(pipeline_runs: DataFrame, artifacts: DataFrame) -> DataFrame:
    """Run pipeline names with no pipeline definition of exactly that name, with a same-but-for-case match."""
    names = pipeline_runs.groupBy("pipeline_name").agg(F.count_distinct("run_id").alias("runs"))
    defs = artifacts.where(F.col("kind") == "pipelines").select(F.col("name").alias("pipeline_name"))
    missing = names.join(defs, "pipeline_name", "left_anti")
    cm = case_matches(artifacts, kind="pipelines").drop("kind")
    return (missing.join(cm, F.lower(missing["pipeline_name"]) == cm["lname"], "left")
            .select("pipeline_name", "runs", "case_match"))


# --- changes --------------------------------------------------------------------------------

def change_validity(changes: DataFrame) -> DataFrame:
    """Changes (copies of one change_seq counted once) with a ``reason`` column, NULL when valid."""
    v = J.parse("properties")
    reason = (F.when(F.col("name").isNull() | (F.col("name") == ""), "missing name")
              .when(~F.col("kind").isin(*KINDS), F.concat(F.lit("unknown kind: "), F.col("kind")))
              .when(~F.col("op").isin("upsert", "delete"), F.concat(F.lit("unknown op: "), F.col("op")))
              .when((F.col("op") == "upsert") & ~J.is_object(v), "properties are not a JSON object"))
    return changes.dropDuplicates(["change_seq"]).withColumn("reason", reason)


def winning_changes(changes: DataFrame) -> DataFrame:
    """The valid change with the highest change_seq per (kind, name)."""
    valid = change_validity(changes).where(F.col("reason").isNull()).drop("reason")
    return keep_first(valid, ["kind", "name"], [F.col("change_seq").desc()])


def kind_defaults(artifacts: DataFrame) -> DataFrame:
    """Per kind: the id prefix and type that existing artifacts of that kind use, for new artifacts."""
    return artifacts.groupBy("kind").agg(
        F.min(F.regexp_extract("id", r"^(.*/)[^/]*$", 1)).alias("_prefix"),
        F.min("type").alias("_type"))


def apply_changes(artifacts: DataFrame, winners: DataFrame) -> DataFrame:
    """The next catalog: winners' deletes remove, upserts replace properties and etag or add."""
    touched = winners.select("kind", "name")
    kept = artifacts.join(touched, ["kind", "name"], "left_anti")
    upserts = winners.where(F.col("op") == "upsert").select("kind", "name", "properties", "etag")
    old = artifacts.select("kind", "name", F.col("id").alias("_old_id"), F.col("type").alias("_old_type"))
    new = (upserts.join(old, ["kind", "name"], "left")
           .join(kind_defaults(artifacts), "kind", "left")
           .select(F.coalesce("_old_id", F.concat("_prefix", "name")).alias("id"), "kind", "name",
                   F.coalesce("_old_type", "_type").alias("type"), "properties", "etag"))
    return kept.select("id", "kind", "name", "type", "properties", "etag").unionByName(new)


def apply_artifact_changes(artifacts: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(next catalog, quarantined changes with reason)."""
    checked = change_validity(changes)
    quarantine = checked.where(F.col("reason").isNotNull())
    return apply_changes(artifacts, winning_changes(changes)), quarantine


def upsert_artifacts(artifacts: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply only the valid upsert rows of a change table."""
    upserts = changes.where(F.col("op") == "upsert")
    return apply_changes(artifacts, winning_changes(upserts))


def delete_artifacts(artifacts: DataFrame, changes: DataFrame) -> DataFrame:
    """Remove artifacts named by delete rows; unknown names and repeats do nothing."""
    deletes = changes.where((F.col("op") == "delete") & F.col("name").isNotNull()).select("kind", "name").distinct()
    return artifacts.join(deletes, ["kind", "name"], "left_anti")


SCRIPT_TYPE = "SqlQuery"
SCRIPT_LANGUAGE = "sql"


def import_sql_scripts(script_imports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(imported scripts, quarantined submissions): the latest non-empty submission of each name.

    Ties on submission time go to the greatest query text. Names are kept exactly.
    """
    bad = F.col("query").isNull() | (F.col("query") == "")
    quarantine = script_imports.where(bad).withColumn("reason", F.lit("empty query"))
    latest = keep_first(script_imports.where(~bad), ["name"],
                        [F.col("submitted_at").desc_nulls_last(), F.col("query").desc()])
    scripts = latest.select("name", "description", "query",
                            F.lit(SCRIPT_TYPE).alias("script_type"), F.lit(SCRIPT_LANGUAGE).alias("language"))
    return scripts, quarantine


def scripts_as_changes(scripts: DataFrame) -> DataFrame:
    """Imported scripts as upsert rows for the catalog (sqlScripts kind)."""
    props = F.to_json(F.struct(
        F.col("description").alias("description"),
        F.col("script_type").alias("type"),
        F.struct(F.col("query").alias("query"),
                 F.struct(F.col("language").alias("language")).alias("metadata")).alias("content")))
    return scripts.select(F.lit("sqlScripts").alias("kind"), "name", F.lit("upsert").alias("op"),
                          props.alias("properties"), F.lit(None).cast("string").alias("etag"))


def upsert_scripts(artifacts: DataFrame, scripts: DataFrame) -> DataFrame:
    """The catalog with each imported script replacing or adding the sqlScripts artifact of its name."""
    return apply_changes(artifacts, scripts_as_changes(scripts))
