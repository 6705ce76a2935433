"""A Merkle tree over the rows of a table, with a proof for each row.

Each source's rows, in the order of their ids, are the leaves of a tree in which three consecutive nodes
become one; the sources' roots are joined the same way into the root of the table. Whoever holds a row and
its siblings on the way up can tell whether the row is in the table with that root, and unchanged.

A tree is worked on in blocks of some thousand neighbours. On the way up, each block sends one node to the next
outer block. On the way down, a block's rows meet the outer siblings of that node in one cogrouped task, which
builds the block's own levels again and continues them with those from outside.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runscope.functions.rows import number_rows, salted_join
from runscope.llm.store import saved

ARITY = 3


def digest(*parts: Column) -> Column:
    """SHA-256 of texts one after another, as lower-case hexadecimal digits."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*columns: Column) -> Column:
    """The digest of a row's values, each with its length in bytes before it, so that no two rows read alike."""
    texts = [c.cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _hash(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def levels_above(nodes: list[str], size: int, levels: int) -> Iterator[list[str]]:
    """Each level of a block's tree from ``nodes`` on; ``size`` is the number of nodes in the whole tree's level."""
    for _ in range(levels):
        if size == 1:
            break
        yield nodes
        nodes = [_hash(*nodes[i:i + ARITY]) for i in range(0, len(nodes), ARITY)]
        size = -(-size // ARITY)
    yield nodes


def block_top(nodes: pd.DataFrame, levels: int) -> pd.DataFrame:
    """The one node that a block sends to the next outer one."""
    nodes = nodes.sort_values("place")
    *below, (top,) = levels_above(nodes["node"].tolist(), int(nodes["size"].iloc[0]), levels)
    return pd.DataFrame({"tree": nodes["tree"].iloc[:1], "place": nodes["block"].iloc[:1], "node": [top],
                         "size": -(-nodes["size"].iloc[:1] // ARITY ** len(below))})


def siblings(nodes: pd.DataFrame, outer: pd.DataFrame, levels: int) -> Iterator[tuple[list[str], list[str]]]:
    """For each of a block's nodes in order, the siblings left and right of its way at each level up to the root."""
    *below, _ = levels_above(nodes["node"].tolist(), int(nodes["size"].iloc[0]), levels)
    outer_left, outer_right = list(outer["left"].iloc[0]), list(outer["right"].iloc[0])
    for i in range(len(nodes)):
        left, right = [], []
        for level in below:
            start = i - i % ARITY
            left.append("".join(level[start:i]))
            right.append("".join(level[i + 1:start + ARITY]))
            i //= ARITY
        yield left + outer_left, right + outer_right


PATHS = "tree long, place long, left array<string>, right array<string>, subroot string, root string"


def node_paths(nodes: pd.DataFrame, outer: pd.DataFrame, levels: int) -> pd.DataFrame:
    nodes = nodes.sort_values("place")
    left, right = zip(*siblings(nodes, outer, levels))
    return pd.DataFrame({"tree": nodes["tree"], "place": nodes["place"], "left": left, "right": right,
                         "subroot": outer["subroot"].iloc[0], "root": outer["root"].iloc[0]})


def row_proofs(rows: pd.DataFrame, outer: pd.DataFrame, levels: int) -> pd.DataFrame:
    """Each row's digest over its siblings, and the root that follows from them and the row as it was received."""
    rows = rows.sort_values("place")
    proofs, folded = [], []
    for node, (left, right) in zip(rows["received"], siblings(rows, outer, levels)):
        for a, b in zip(left, right):
            node = _hash(a, node, b)
        folded.append(node)
        proofs.append(_hash(*[s for pair in zip(left, right) for s in pair]))
    return pd.DataFrame({"doc_id": rows["doc_id"], "leaf": rows["node"], "subroot": outer["subroot"].iloc[0],
                         "root": outer["root"].iloc[0], "proof_sha256": proofs, "folded_root": folded})


def in_blocks(nodes: DataFrame, levels: int):
    return nodes.withColumn("block", F.floor(F.col("place") / ARITY ** levels)).groupBy("tree", "block")


def cogrouped(nodes: DataFrame, outer: DataFrame, levels: int, finish, schema: str) -> DataFrame:
    """``finish`` applied to each block together with the outer way of its top."""
    outer = outer.withColumnRenamed("place", "block").groupBy("tree", "block")
    return in_blocks(nodes, levels).cogroup(outer).applyInPandas(lambda a, b: finish(a, b, levels), schema)


def outer_paths(nodes: DataFrame, trees: int, levels: int) -> DataFrame:
    """The way to the root from the top of each block of ``nodes``, in one or more ``trees``.

    Each call works on a table some thousand times smaller than the one before it, until each tree has one
    node; then those of all trees become the nodes of one last tree.
    """
    tops = saved(in_blocks(nodes, levels).applyInPandas(lambda a: block_top(a, levels), "tree long, place long, node string, size long"), "nodes")
    if not tops.where("size > 1").isEmpty():
        return saved(cogrouped(tops, outer_paths(tops, trees, levels), levels, node_paths, PATHS), "paths")
    if trees > 1:
        roots = tops.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), "node", F.lit(trees).cast("long").alias("size"))
        paths = cogrouped(roots, outer_paths(roots, 1, levels), levels, node_paths, PATHS)
        found = paths.select(F.col("place").alias("tree"), "left", "right", "root").join(tops.select("tree", F.col("node").alias("subroot")), "tree")
        return saved(found.select("tree", F.lit(0).cast("long").alias("place"), "left", "right", "subroot", "root"), "paths")
    none = F.array().cast("array<string>")
    return tops.select("tree", "place", none.alias("left"), none.alias("right"), F.col("node").alias("subroot"), F.col("node").alias("root"))


def proofs(rows: DataFrame, leaf: Column, received: Column, doc_id: str = "doc_id", source: str = "source",
           levels: int = 8) -> DataFrame:
    """Each row's place in the Merkle tree over all rows, and whether the row as received still fits there.

    ``leaf`` is a row's digest (see ``row_digest``), ``received`` that of the copy to be verified. Returns
    ``doc_id``, ``leaf``, ``subroot`` (of the row's source), ``root``, ``proof_sha256`` (over the siblings
    that the proof consists of, from the leaf to the root and from left to right), ``folded_root`` (what
    the siblings make of ``received``) and ``verified`` (whether that is the root).

    Rows without a source make up a source of their own, the first; so do ids: those without one come
    first. Rows with equal ids are ordered by their digests. A table of one row has that row's leaf as its
    root. An empty table gives no rows. A source may hold any share
    of the rows: it is dealt over blocks of 3^``levels`` rows, which take some 1 MB each at 8 levels.
    """
    leaves = rows.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), leaf.alias("node"), received.alias("received"))
    order = [F.col(c).asc_nulls_first() for c in ("source", "doc_id", "node", "received")]
    # null has no equal in a join, so sources are compared with a sign before them
    leaves = number_rows(leaves, order).withColumn("key", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).drop("source")
    sources = saved(leaves.groupBy("key").agg(F.min("position").alias("first"), F.count("node").alias("size")), "sources")
    trees = number_rows(sources, [F.col("first")], "number").select("key", "first", "size", (F.col("number") - 1).alias("tree"))
    nodes = saved(salted_join(leaves, trees, ["key"])
                  .select("tree", (F.col("position") - F.col("first")).alias("place"), "size", "doc_id", "node", "received"), "leaves")
    found = cogrouped(nodes, outer_paths(nodes.select("tree", "place", "size", "node"), sources.count(), levels), levels, row_proofs,
                      f"doc_id {rows.schema[doc_id].dataType.simpleString()}, leaf string, subroot string, root string, "
                      "proof_sha256 string, folded_root string")
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
