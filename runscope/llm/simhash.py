"""Near-duplicate documents by SimHash fingerprints, linked through a Gray-order hierarchical index.

A fingerprint has 64 bits; two documents are linked if theirs differ in at most ``radius`` bits.

Fingerprints sorted by Gray rank (the order in which neighbours differ in one bit) share most of their
bits with their neighbours. The index groups them in that order: a node keeps the bits that all
fingerprints below it have in common and that no node above it holds already. A search adds up the
differences from the top down and leaves a whole group as soon as they exceed the radius.

For the work to spread over a cluster, the index is built ``radius + 1`` times, each time with another
block of bits as its top level. A pair within the radius agrees in at least one block, so it meets
below one top node, and each top node is searched on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runscope.llm.components import connected_components
from runscope.llm.store import row_key, saved
from runscope.llm.words import SPACES

BITS = 64
#: Fingerprints below one top node that one search handles; larger nodes are split into parts, searched in pairs.
PART = 1 << 13
FAN_OUT = 16
PAIRS_AT_ONCE = 1 << 20
#: Row v has the bits of the byte value v, highest first.
BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The SimHash of a text: each bit is set if it is set in over half of the shingles' hashes.

    A shingle is ``shingle`` words in a row, joined by spaces, with A-Z as a-z; repeats count. It is
    hashed by XXH64 with seed 42. A text with fewer words is one shingle; one without words has
    fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()  # of bytes, both follow ASCII
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]).tolist()
    shingle = min(shingle, len(words))
    starts = [0, *ends[:len(words) - shingle]]
    hash_of, counts, n = xxhash.xxh64_intdigest, np.zeros((8, 256), dtype=np.int64), len(starts)
    for k in range(0, n, 1 << 16):  # in runs, for very long texts
        hashes = np.array([hash_of(joined[a:b - 1], 42) for a, b in zip(starts[k:k + (1 << 16)], ends[shingle - 1 + k:])],
                          dtype=">u8")
        places = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
        counts += np.bincount(places.ravel(), minlength=2048).reshape(8, 256)
    bits = (counts @ BITS_OF_BYTE).ravel() * 2 > n
    return int.from_bytes(np.packbits(bits).tobytes(), "big")


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (its 64 bits as a long) of each row of ``docs``."""
    schema = T.StructType([T.StructField("doc_id", docs.schema[doc_id].dataType), T.StructField("fingerprint", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=schema.names)

    return docs.select(doc_id, text).mapInArrow(run, schema)


def gray_rank(x: np.ndarray) -> np.ndarray:
    """The place of each value in the order of Gray codes."""
    for shift in (1, 2, 4, 8, 16, 32):
        x = x ^ (x >> np.uint64(shift))
    return x


class GrayIndex:
    """Fingerprints in Gray order under nodes that hold the bits shared below them."""

    def __init__(self, values: np.ndarray):
        self.values = values[np.argsort(gray_rank(values))]
        # from the leaves up: (shared bits, their pattern) of each node
        levels = [(np.full(len(values), np.uint64(2**64 - 1)), self.values)]
        while len(levels[-1][0]) > 1:
            mask, pattern = levels[-1]
            starts = np.arange(0, len(mask), FAN_OUT)
            differs = np.bitwise_or.reduceat(pattern ^ np.repeat(pattern[starts], FAN_OUT)[:len(mask)], starts)
            shared = np.bitwise_and.reduceat(mask, starts) & ~differs
            levels.append((shared, pattern[starts] & shared))
        self.levels = levels[::-1]
        # a node leaves out what its parent holds
        self.own = [self.levels[0][0]] + [low[0] & ~np.repeat(high[0], FAN_OUT)[:len(low[0])]
                                          for high, low in zip(self.levels, self.levels[1:])]

    def later_within(self, first: int, last: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of places (i, j), i < j, within the radius of each other, for i from first to last."""
        query = np.arange(first, last)
        node, apart = np.zeros(len(query), dtype=np.int64), np.zeros(len(query), dtype=np.uint8)
        for depth, ((_, pattern), own) in enumerate(zip(self.levels, self.own)):
            if depth:
                width = np.minimum(FAN_OUT, len(own) - node * FAN_OUT)
                query, apart = np.repeat(query, width), np.repeat(apart, width)
                node = np.repeat(node * FAN_OUT - np.cumsum(width) + width, width) + np.arange(len(query))
            apart = apart + np.bitwise_count((self.values[query] ^ pattern[node]) & own[node])
            below = FAN_OUT ** (len(self.levels) - 1 - depth)
            near = (apart <= radius) & ((node + 1) * below - 1 > query)
            query, node, apart = query[near], node[near], apart[near]
        return query, node


def unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of a[i] and b[i] for all i; ``root`` names each member's group by its smallest member."""
    while len(a):
        x, y = root[a], root[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root = root[root]
    return root


def spanning_links(values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same values as all pairs within the radius do, one a value at most."""
    index = GrayIndex(values)
    size, root = len(values), np.arange(len(values))
    step = max(1, PAIRS_AT_ONCE // size)
    for first in range(0, size, step):
        root = unite(root, *index.later_within(first, min(size, first + step), radius))
    linked = np.flatnonzero(root != np.arange(size))
    return index.values[linked], index.values[root[linked]]


def near_links(prints: DataFrame, radius: int = 4) -> DataFrame:
    """Links ``a``, ``b`` between different fingerprints that connect all those within the radius.

    ``prints`` holds distinct longs in ``fingerprint``. Only links that keep the groups connected are
    returned, so a large group of near copies yields a few links per member, not one per pair.
    """
    tables = radius + 1
    edges = [BITS * k // tables for k in range(tables + 1)]
    blocks = F.array(*[F.shiftrightunsigned(F.shiftleft("fingerprint", BITS - high), BITS - high + low)
                       for low, high in zip(edges, edges[1:])])
    keyed = prints.select("fingerprint", F.posexplode(blocks).alias("table", "block"))
    # at most 2^13 blocks in each of 5 tables, whatever the input's size (radius 4)
    parts = (keyed.groupBy("table", "block").count()
             .select("table", "block", F.ceil(F.col("count") / PART).cast("int").alias("parts")).where("parts > 1"))
    parts = F.broadcast(parts) if max(b - a for a, b in zip(edges, edges[1:])) <= 13 else parts
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    cells = (keyed.join(parts, ["table", "block"], "left").fillna(1, ["parts"])
             .select("fingerprint", "table", "block", own.alias("own"), other.alias("other"))
             .select("fingerprint", F.xxhash64("table", "block", F.least("own", "other"), F.greatest("own", "other")).alias("cell")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [pa.concat_arrays([*x]).to_numpy(zero_copy_only=False) for x in zip(*(b.columns for b in batches))]
        if not kept:
            return
        values, cell = kept[0].view(np.uint64), kept[1]
        order = np.argsort(cell, kind="stable")
        values, cell = values[order], cell[order]
        ends = np.flatnonzero(np.append(cell[1:] != cell[:-1], True)) + 1
        starts = np.append(0, ends[:-1])
        found = [spanning_links(values[a:b], radius) for a, b in zip(starts, ends) if b - a > 1]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in zip(*found)], names=["a", "b"])

    return cells.repartition("cell").mapInArrow(run, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle: int = 4, radius: int = 4) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``fingerprint`` (a long) and ``component_id``.

    ``component_id`` is the smallest id among all documents that a document reaches over links between
    fingerprints at most ``radius`` bits apart, itself included; null only if none of them has an id.
    Null texts count as empty, and all texts without words have fingerprint 0. Repeated rows stay and
    share their component. Other columns are ignored.
    """
    marked = saved(fingerprints(docs, doc_id, text, shingle), "fingerprints")
    prints = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    roots = connected_components(near_links(prints.select("fingerprint"), radius))
    rooted = (prints.join(roots, prints.fingerprint == roots.node, "left")
              .select("fingerprint", "least_id", F.coalesce("root", "fingerprint").alias("root")))
    components = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    return (marked.join(rooted.join(components, "root").select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))


def without_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                            shingle: int = 4, radius: int = 4) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, the one with the smallest id.

    Rows without an id come last. Of those and of rows of equal id, the smallest hash of the text decides.
    """
    keyed = docs.select(row_key(doc_id, text).alias("key"), F.col(text).alias("text"))
    groups = near_duplicates(keyed, "key", "text", shingle, radius)
    gone = groups.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("key")).distinct()
    whole = docs.select(F.struct("*").alias("doc"), row_key(doc_id, text).alias("key"))
    return whole.join(gone, "key", "left_anti").dropDuplicates(["key"]).select("doc.*")
