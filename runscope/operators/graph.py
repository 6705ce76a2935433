"""Graphs implied by artifact definitions: references, call chains, activity dependencies, lineage.

Reachability is computed by breadth-first frontier joins. Each round joins only the
newly reached pairs to the edges, drops pairs already known, and checkpoints the result
to cut lineage; the loop stops when a round reaches nothing new, after as many rounds as
the longest shortest chain. Only an emptiness check goes to the driver each round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runscope.functions import json as J
from runscope.functions.rows import salted_join
from runscope.session import work_root

# Artifact kinds that references can point to inside the catalog; runtimes live outside it.
CATALOG_REF_KINDS = ("pipelines", "notebooks", "datasets", "linkedServices")


def _empty_variants() -> Column:
    return F.array().cast("array<variant>")


def _each_activity(definition: Column) -> Column:
    """One row per element of a pipeline definition's activities array (none when absent)."""
    return F.explode(F.coalesce(J.array_at(definition, "$.activities"), _empty_variants()))


def _ref(kind: str, name: Column) -> Column:
    return F.struct(F.lit(kind).alias("ref_kind"), name.alias("ref_name"))


def activity_references(a: Column) -> Column:
    """The references one pipeline activity makes, as an array of (ref_kind, ref_name)."""
    def named(kind):
        return lambda x: _ref(kind, J.string_at(x, "$.referenceName"))
    ins = F.transform(F.coalesce(J.array_at(a, "$.inputs"), _empty_variants()), named("datasets"))
    outs = F.transform(F.coalesce(J.array_at(a, "$.outputs"), _empty_variants()), named("datasets"))
    single = F.array(_ref("notebooks", J.string_at(a, "$.typeProperties.notebook.referenceName")),
                     _ref("pipelines", J.string_at(a, "$.typeProperties.pipeline.referenceName")),
                     _ref("linkedServices", J.string_at(a, "$.linkedServiceName.referenceName")))
    return F.concat(ins, outs, single)


def artifact_references(artifacts: DataFrame) -> DataFrame:
    """Every reference a definition makes, one row per distinct target with the number of places."""
    base = artifacts.select("kind", "name", J.parse("properties").alias("v"))
    acts = (base.where(F.col("kind") == "pipelines")
            .select("kind", "name", _each_activity(F.col("v")).alias("a")))
    pl = acts.select("kind", "name", F.explode(activity_references(F.col("a"))).alias("r"))
    ds = base.where(F.col("kind") == "datasets").select(
        "kind", "name", _ref("linkedServices", J.string_at("v", "$.linkedServiceName.referenceName")).alias("r"))
    ls = base.where(F.col("kind") == "linkedServices").select(
        "kind", "name", _ref("integrationRuntimes", J.string_at("v", "$.connectVia.referenceName")).alias("r"))
    refs = pl.unionByName(ds).unionByName(ls).select("kind", "name", "r.ref_kind", "r.ref_name")
    return (refs.where(F.col("ref_name").isNotNull())
            .groupBy("kind", "name", "ref_kind", "ref_name").agg(F.count(F.lit(1)).alias("refs")))


def dangling_references(artifacts: DataFrame) -> DataFrame:
    """References to catalog kinds whose exact target is missing, with a same-but-for-case match."""
    refs = artifact_references(artifacts).where(F.col("ref_kind").isin(*CATALOG_REF_KINDS)).drop("refs")
    targets = artifacts.select(F.col("kind").alias("ref_kind"), F.col("name").alias("ref_name"))
    missing = refs.join(targets, ["ref_kind", "ref_name"], "left_anti")
    cm = (artifacts.groupBy(F.col("kind").alias("ref_kind"), F.lower("name").alias("_lname"))
          .agg(F.min("name").alias("case_match")))
    return (missing.join(cm, (missing["ref_kind"] == cm["ref_kind"]) & (F.lower(missing["ref_name"]) == cm["_lname"]),
                         "left")
            .select("kind", "name", missing["ref_kind"], "ref_name", "case_match"))


def unused_artifacts(artifacts: DataFrame) -> DataFrame:
    """Datasets, linked services and notebooks that no definition references."""
    used = artifact_references(artifacts).select(F.col("ref_kind").alias("kind"), F.col("ref_name").alias("name"))
    return (artifacts.where(F.col("kind").isin("datasets", "linkedServices", "notebooks"))
            .join(used, ["kind", "name"], "left_anti").select("kind", "name", "id"))


# --- reachability ------------------------------------------------------------------------------

def closure(edges: DataFrame, keys: list[str] | None = None, sources: DataFrame | None = None) -> DataFrame:
    """Pairs ``(keys..., src, dst, depth)`` with dst reachable from src by one or more edges.

    ``edges`` has ``keys + [src, dst]``; nodes only connect within equal ``keys``. ``depth``
    is the fewest edges. ``sources`` (``keys + [src]``) restricts the starting nodes.
    """
    keys = keys or []
    spark = edges.sparkSession
    work_root(spark)  # makes sure checkpoints have a folder
    # every round joins the edges, so they are materialised once instead of re-parsed per round
    e = edges.select(*keys, "src", "dst").distinct().checkpoint()
    start = e if sources is None else e.join(sources.select(*keys, "src").distinct(), [*keys, "src"], "left_semi")
    reach = start.withColumn("depth", F.lit(1).cast("long")).checkpoint()
    frontier = reach
    depth = 1
    while True:
        depth += 1
        step = (frontier.select(*keys, "src", F.col("dst").alias("_mid"))
                .join(e.select(*keys, F.col("src").alias("_mid"), F.col("dst").alias("_next")), [*keys, "_mid"])
                .select(*keys, "src", F.col("_next").alias("dst")).distinct())
        new = step.join(reach.select(*keys, "src", "dst"), [*keys, "src", "dst"], "left_anti") \
            .withColumn("depth", F.lit(depth).cast("long")).checkpoint()
        if new.isEmpty():
            return reach
        # a union of checkpointed rounds has shallow lineage; it needs no checkpoint of its own
        reach = reach.unionByName(new)
        frontier = new


def call_edges(artifacts: DataFrame) -> DataFrame:
    """Pipeline P calls Q when one of P's activities is an ExecutePipeline naming Q."""
    acts = (artifacts.where(F.col("kind") == "pipelines")
            .select(F.col("name").alias("src"),
                    _each_activity(J.parse("properties")).alias("a")))
    return (acts.where(J.string_at("a", "$.type") == "ExecutePipeline")
            .select("src", J.string_at("a", "$.typeProperties.pipeline.referenceName").alias("dst"))
            .where(F.col("dst").isNotNull()))


def call_graph_closure(artifacts: DataFrame) -> DataFrame:
    return (closure(call_edges(artifacts))
            .select(F.col("src").alias("pipeline_name"), F.col("dst").alias("callee"), "depth"))


def pipeline_activities(artifacts: DataFrame) -> DataFrame:
    """One row per (pipeline_name, activity_name) with its type and its raw dependsOn entries."""
    acts = (artifacts.where(F.col("kind") == "pipelines")
            .select(F.col("name").alias("pipeline_name"),
                    _each_activity(J.parse("properties")).alias("a")))
    acts = acts.select("pipeline_name", J.string_at("a", "$.name").alias("activity_name"),
                       J.string_at("a", "$.type").alias("activity_type"),
                       F.transform(F.coalesce(J.array_at("a", "$.dependsOn"), _empty_variants()),
                                   lambda d: J.string_at(d, "$.activity")).alias("depends_on"))
    return (acts.where(F.col("activity_name").isNotNull())
            .groupBy("pipeline_name", "activity_name")
            .agg(F.min("activity_type").alias("activity_type"),
                 F.array_distinct(F.flatten(F.collect_list("depends_on"))).alias("depends_on")))


def dependency_edges(activities: DataFrame) -> DataFrame:
    """Edges ``src`` depends on ``dst`` within a pipeline, for prerequisites that exist in it."""
    deps = activities.select("pipeline_name", F.col("activity_name").alias("src"),
                             F.explode("depends_on").alias("dst")).where(F.col("dst").isNotNull())
    names = activities.select("pipeline_name", F.col("activity_name").alias("dst"))
    return deps.join(names, ["pipeline_name", "dst"], "left_semi").distinct()


def activity_dependency_depth(artifacts: DataFrame) -> DataFrame:
    """Longest chain of prerequisites before each activity; NULL on or behind a dependency cycle.

    Layers are peeled like a topological sort: an activity gets its depth once every
    prerequisite has one.
    """
    work_root(artifacts.sparkSession)
    acts = pipeline_activities(artifacts).checkpoint()
    edges = dependency_edges(acts).checkpoint()
    counts = edges.groupBy("pipeline_name", "src").agg(F.count(F.lit(1)).alias("dependencies")).checkpoint()
    nodes = (acts.join(counts.withColumnRenamed("src", "activity_name"), ["pipeline_name", "activity_name"], "left")
             .select("pipeline_name", "activity_name", "activity_type",
                     F.coalesce("dependencies", F.lit(0)).cast("long").alias("dependencies")))
    nodes = nodes.checkpoint()
    assigned = nodes.where(F.col("dependencies") == 0).select(
        "pipeline_name", "activity_name", F.lit(0).cast("long").alias("depth")).checkpoint()
    while True:
        known = assigned.select("pipeline_name", F.col("activity_name").alias("dst"), F.col("depth").alias("d"))
        ready = (edges.join(known, ["pipeline_name", "dst"])
                 .groupBy("pipeline_name", "src").agg(F.count(F.lit(1)).alias("k"), F.max("d").alias("m")))
        ready = (ready.join(counts, ["pipeline_name", "src"]).where(F.col("k") == F.col("dependencies"))
                 .select("pipeline_name", F.col("src").alias("activity_name"), (F.col("m") + 1).alias("depth")))
        new = ready.join(assigned, ["pipeline_name", "activity_name"], "left_anti").checkpoint()
        if new.isEmpty():
            break
        assigned = assigned.unionByName(new)
    return nodes.join(assigned, ["pipeline_name", "activity_name"], "left")


def downstream_activities(artifacts: DataFrame) -> DataFrame:
    """Per activity: activities depending on it directly, and directly or transitively (itself excluded)."""
    acts = pipeline_activities(artifacts)
    edges = dependency_edges(acts)
    direct = edges.groupBy("pipeline_name", F.col("dst").alias("activity_name")).agg(
        F.count_distinct("src").alias("direct"))
    reversed_edges = edges.select("pipeline_name", F.col("dst").alias("src"), F.col("src").alias("dst"))
    reach = closure(reversed_edges, ["pipeline_name"]).where(F.col("src") != F.col("dst"))
    down = reach.groupBy("pipeline_name", F.col("src").alias("activity_name")).agg(
        F.count_distinct("dst").alias("downstream"))
    return (acts.select("pipeline_name", "activity_name")
            .join(direct, ["pipeline_name", "activity_name"], "left")
            .join(down, ["pipeline_name", "activity_name"], "left")
            .select("pipeline_name", "activity_name",
                    F.coalesce("direct", F.lit(0)).cast("long").alias("direct"),
                    F.coalesce("downstream", F.lit(0)).cast("long").alias("downstream")))


def _node(kind: Column, name: Column) -> Column:
    return F.struct(kind.alias("kind"), name.alias("name"))


def artifact_lineage(artifacts: DataFrame) -> DataFrame:
    """Everything each pipeline reaches through references, transitively, with the fewest hops."""
    refs = artifact_references(artifacts)
    edges = refs.select(_node(F.col("kind"), F.col("name")).alias("src"),
                        _node(F.col("ref_kind"), F.col("ref_name")).alias("dst"))
    sources = artifacts.where(F.col("kind") == "pipelines").select(_node(F.col("kind"), F.col("name")).alias("src"))
    reach = closure(edges, sources=sources)
    return reach.select(F.col("src.name").alias("pipeline_name"), F.col("dst.kind").alias("ref_kind"),
                        F.col("dst.name").alias("ref_name"), "depth")


def linked_service_impact(artifacts: DataFrame, pipeline_runs: DataFrame) -> DataFrame:
    """Per linked service: pipelines that depend on it transitively and their distinct failed runs."""
    deps = (artifact_lineage(artifacts).where(F.col("ref_kind") == "linkedServices")
            .select(F.col("ref_name").alias("linked_service"), "pipeline_name").distinct())
    failed = pipeline_runs.where(F.col("status") == "Failed").select("pipeline_name", "run_id").distinct()
    per_ls = deps.groupBy("linked_service").agg(F.count(F.lit(1)).alias("pipelines"))
    fails = salted_join(failed, deps, ["pipeline_name"]).groupBy("linked_service").agg(
        F.count_distinct("run_id").alias("failed_runs"))
    services = (artifacts.where(F.col("kind") == "linkedServices")
                .select(F.col("name").alias("linked_service")).distinct())
    return (services.join(per_ls, "linked_service", "left").join(fails, "linked_service", "left")
            .select("linked_service", F.coalesce("pipelines", F.lit(0)).cast("long").alias("pipelines"),
                    F.coalesce("failed_runs", F.lit(0)).cast("long").alias("failed_runs")))


def dependency_cycles(artifacts: DataFrame) -> DataFrame:
    """Pipelines with an activity that reaches itself, or that reach themselves through calls."""
    edges = dependency_edges(pipeline_activities(artifacts))
    act_cycles = (closure(edges, ["pipeline_name"]).where(F.col("src") == F.col("dst"))
                  .select("pipeline_name").distinct().withColumn("cycle_kind", F.lit("activities")))
    call_cycles = (closure(call_edges(artifacts)).where(F.col("src") == F.col("dst"))
                   .select(F.col("src").alias("pipeline_name")).distinct().withColumn("cycle_kind", F.lit("calls")))
    return act_cycles.unionByName(call_cycles)


# --- deployment ----------------------------------------------------------------------------------

def deployment_plan(artifacts: DataFrame) -> DataFrame:
    """The stage at which each artifact can be created, so that all it refers to exists by then, or why it can't be.

    ``stage`` starts at 1. It is NULL for an artifact that refers, directly or through others, to one that the
    catalog lacks (``problem`` 'missing') or else to a cycle ('cycle'). Integration runtimes exist already. Each round
    places what waits for nothing any more, so there are as many as the longest chain has links.
    """
    work_root(artifacts.sparkSession)
    node, target = ["kind", "name"], ["ref_kind", "ref_name"]
    waiting = artifacts.select(*node).distinct().checkpoint()
    refs = artifact_references(artifacts).where("ref_kind <> 'integrationRuntimes'").select(*node, *target).checkpoint()
    lacking = refs.join(waiting.toDF(*target), target, "left_anti").select(*node).distinct().checkpoint()
    planned, stage = waiting.limit(0).withColumn("stage", F.lit(0).cast("long")), 0
    while True:
        stage += 1
        ready = waiting.join(refs, node, "left_anti").checkpoint()
        if ready.isEmpty():
            break
        planned = planned.unionByName(ready.withColumn("stage", F.lit(stage).cast("long")))
        waiting = waiting.join(ready, node, "left_anti").checkpoint()
        refs = refs.join(ready.toDF(*target), target, "left_anti").checkpoint()
    newest = lacking
    while not newest.isEmpty():
        newest = refs.join(newest.toDF(*target), target, "left_semi").select(*node).distinct().join(lacking, node, "left_anti").checkpoint()
        lacking = lacking.unionByName(newest)
    blocked = waiting.join(lacking.withColumn("problem", F.lit("missing")), node, "left").select(
        *node, F.lit(None).cast("long").alias("stage"), F.coalesce("problem", F.lit("cycle")).alias("problem"))
    return planned.withColumn("problem", F.lit(None).cast("string")).unionByName(blocked)
