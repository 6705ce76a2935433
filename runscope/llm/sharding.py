"""Stable placement of rows on shards by a weighted hash tree of regions, racks and shards.

At each level a row draws a number for every child from a hash of its key and the child's name, and
goes to the child with the smallest draw. Draws are exponential with the child's weight as rate, so a
child gets its share of the rows. If a weight changes, only draws below that node's parent change:
rows move into or out of the changed subtree, and none move between the others.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass
class Node:
    """A region, a rack or, if it has a number, a shard."""

    name: str
    children: list[Node] = field(default_factory=list)
    shard: int | None = None
    capacity: float = 1.0

    def child(self, name: str) -> Node:
        """The child of that name, added if there is none."""
        for node in self.children:
            if node.name == name:
                return node
        self.children.append(Node(name))
        return self.children[-1]

    @property
    def weight(self) -> float:
        return self.capacity if self.shard is not None else sum(c.weight for c in self.children)


def grown_tree(shards: int, racks: int = 2, shards_per_rack: int = 2, founded: int = 16) -> Node:
    """A tree of ``shards`` shards in which each one beyond ``founded`` takes rows only into itself.

    The first ``founded`` shards fill regions of ``racks`` racks with ``shards_per_rack`` shards each.
    Every later shard opens a region of its own, so the rows that it draws can only go to it.
    """
    root, per_region = Node("root"), racks * shards_per_rack
    for shard in range(shards):
        late = shard >= founded
        region = f"region-{shard - founded + -(-founded // per_region) if late else shard // per_region}"
        rack = "rack-0" if late else f"rack-{shard % per_region // shards_per_rack}"
        root.child(region).child(f"{region}/{rack}").child(f"{region}/{rack}/shard-{shard}").shard = shard
    return root


def place(key: Column, tree: Node) -> Column:
    """The shard of each row, from its key; children without weight get no rows."""
    if tree.shard is not None:
        return F.lit(tree.shard)
    children = [c for c in tree.children if c.weight > 0]
    if len(children) == 1:
        return place(key, children[0])
    # the hash's upper 53 bits as a number between 0 and 1, both excluded
    uniform = [(F.shiftrightunsigned(F.xxhash64(key, F.lit(c.name)), 11) + 0.5) * 2.0**-53 for c in children]
    draws = [-F.log(u) / c.weight for u, c in zip(uniform, children)]
    least = F.least(*draws)
    out = place(key, children[-1])
    for draw, child in reversed([*zip(draws, children)][:-1]):
        out = F.when(draw == least, place(key, child)).otherwise(out)
    return out


def assign_shards(rows: DataFrame, tree: Node, key: str = "doc_id", shard: str = "shard") -> DataFrame:
    """``rows`` with the column ``shard``; nothing is moved. Equal keys, nulls included, go together."""
    return rows.withColumn(shard, place(F.col(key), tree))


def number_rows_in_shards(rows: DataFrame, shard: str = "shard", key: str = "doc_id", slot: str = "slot",
                          buckets: int = 1024) -> DataFrame:
    """``rows`` numbered from 0 in each shard, without gaps, in the column ``slot``.

    Each shard's rows are dealt over ``buckets`` by a hash of all columns and numbered there; a bucket
    starts where the ones before it end. Their sizes, at most shards times ``buckets`` numbers, are
    the only thing that is gathered. Pass only the columns that the result needs, since they move.
    """
    dealt = rows.withColumn("_bucket", F.pmod(F.xxhash64(*rows.columns), F.lit(buckets)))
    before = Window.partitionBy(shard).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(shard, "_bucket").count()
              .select(shard, "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")))
    others = [c for c in rows.columns if c not in (shard, key)]  # rows of equal ids keep their places too
    numbered = dealt.withColumn("_n", F.row_number().over(Window.partitionBy(shard, "_bucket").orderBy(key, *others)))
    return (numbered.join(F.broadcast(starts), [shard, "_bucket"])
            .withColumn(slot, F.col("_start") + F.col("_n") - 1).drop("_bucket", "_start", "_n"))


def write_shards(rows: DataFrame, path: str, shard: str = "shard") -> None:
    """Write ``rows`` to one folder per shard. A shard is spread over files, so a large one needs no large task."""
    rows.write.partitionBy(shard).parquet(path)
