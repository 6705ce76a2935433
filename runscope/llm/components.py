"""Connected components of a graph given as pairs of node ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runscope.llm.store import saved


def connected_components(links: DataFrame) -> DataFrame:
    """For each node in ``links`` (columns ``a``, ``b``), the smallest node that it reaches, as ``root``.

    Each round gives every node the smallest root among its neighbours and then follows that root's
    own root, so the rounds grow with the logarithm of the longest path. A node with very many
    neighbours spreads out: minima are first taken in each task, and the joins' large side can be split.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = saved(both.where("a <> b").distinct(), "links")
    roots = saved(both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("root")), "roots")
    while True:
        near = (both.join(roots.select(F.col("node").alias("b"), "root"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near")))
        lower = roots.join(near, "node").select("node", "root", F.least("root", "near").alias("low"))
        follow = roots.select(F.col("node").alias("low"), F.col("root").alias("next"))
        found = saved(lower.join(follow, "low").select("node", F.col("root").alias("was"), F.col("next").alias("root")), "roots")
        roots = found.select("node", "root")
        if found.where("was <> root").isEmpty():
            return roots
