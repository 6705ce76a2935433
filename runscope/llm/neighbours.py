"""Approximate nearest neighbours by inner product, through cross-polytope hashing.

A pseudo-rotation (random signs and a Hadamard transform, three times) turns a unit vector, and its
bucket is the axis that it then lies nearest to, with its sign. Each table has a rotation of its own.
A search looks into the buckets of several of its nearest axes in every table and compares exactly,
in double precision on the original vectors, with all vectors that it finds there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runscope.llm.store import saved

ROWS_PER_CELL = 20_000
EPSILON = np.finfo(np.float64).eps
HELD = 1 << 20  # candidates that a task holds before it drops all but the best of each search


class Polytope:
    """The buckets of vectors in each table; ``spread`` if their lengths differ, with ``longest`` the largest."""

    def __init__(self, dimension: int, tables: int, spread: bool, longest: float, seed: int = 11):
        self.spread, self.longest = spread, longest
        self.size = 1 << (dimension + spread - 1).bit_length()
        self.signs = np.random.default_rng(seed).choice([-1.0, 1.0], (tables, 3, self.size))

    def unit(self, vectors: np.ndarray, search: bool) -> np.ndarray:
        """Unit vectors whose angles order as the inner products do.

        If lengths differ, one more coordinate fills each indexed vector up to the longest one's length.
        """
        out = np.zeros((len(vectors), self.size))
        length = np.linalg.norm(vectors, axis=1, keepdims=True)
        out[:, :vectors.shape[1]] = vectors / (length if search or not self.spread else self.longest)
        if self.spread and not search:
            out[:, vectors.shape[1]] = np.sqrt(np.maximum(0, 1 - (length[:, 0] / self.longest) ** 2))
        return out

    def buckets(self, vectors: np.ndarray, probes: int, search: bool) -> np.ndarray:
        """For each vector, ``probes`` buckets in each table, nearest axis first."""
        units, found = self.unit(vectors, search), []
        for table, signs in enumerate(self.signs):
            turned = units
            for flips in signs:
                turned = hadamard(turned * flips)
            both = np.hstack([turned, -turned])  # positive axes, then negative ones
            best = np.argpartition(-both, probes - 1, axis=1)[:, :probes] if probes > 1 else both.argmax(axis=1)[:, None]
            found.append(best + table * 2 * self.size)
        return np.hstack(found)


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The fast Walsh-Hadamard transform of each row, scaled to keep lengths."""
    size, width = rows.shape[1], 1
    while width < size:
        pairs = rows.reshape(len(rows), -1, 2, width)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(-1, size)
        width *= 2
    return rows / np.sqrt(size)


def matrix(column: pa.Array) -> np.ndarray:
    """A list column without nulls, all of one length, as rows of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The inner product of each row of ``a`` with the same row of ``b``, rounded alike however many rows there are."""
    return np.add.reduce(np.ascontiguousarray(a * b), axis=1)


class Best:
    """The ``k`` best candidates of each search among those added."""

    def __init__(self, k: int):
        self.k, self.parts, self.held = k, [], 0

    def add(self, search: np.ndarray, vectors: np.ndarray, ids: np.ndarray, others: np.ndarray) -> None:
        longest = np.linalg.norm(others, axis=1).max()
        for at in range(0, len(search), 512):
            scores = vectors[at:at + 512] @ others.T
            k = min(self.k, scores.shape[1])
            # ties at the border stay, since the smaller id has to win; how a matrix product is rounded
            # depends on its shape, so it only chooses the pairs, with room for its errors
            border = np.partition(scores, -k, axis=1)[:, -k, None]
            room = 2 * EPSILON * others.shape[1] * np.linalg.norm(vectors[at:at + 512], axis=1, keepdims=True) * longest
            query, other = np.nonzero(scores >= border - room)
            self.parts.append((search[at + query], ids[other], products(vectors[at + query], others[other])))
            self.held += len(query)
        if self.held > HELD:
            self.parts = [self.result()]
            self.held = min(len(self.parts[0][0]), HELD // 2)

    def result(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        search, found, score = (np.concatenate(x) for x in zip(*self.parts))
        order = np.lexsort((found, -score, search))
        search, found, score = search[order], found[order], score[order]
        new = np.append(True, (search[1:] != search[:-1]) | (found[1:] != found[:-1]))
        search, found, score = search[new], found[new], score[new]
        rank = np.arange(len(search)) - np.searchsorted(search, search)
        return search[rank < self.k], found[rank < self.k], score[rank < self.k]


def usable(vector: str) -> Column:
    """Whether a vector has a direction: neither null nor zero, and all components finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(rows: DataFrame, searches: Column, k: int = 20, vec_id: str = "vec_id", vector: str = "embedding",
            tables: int = 16) -> DataFrame:
    """The ``k`` rows with the largest inner product found for each row that ``searches`` selects.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; of equal scores the smaller id is
    first. A row is no neighbour of itself; if there are no more than ``k`` others, all are returned. A
    search whose buckets hold fewer than that is compared with all rows. Rows without an id, or whose vector is null, zero, holds null or non-finite components or
    differs in length from most, take no part. Repeated rows count once. An empty table gives no rows.

    Equal vectors are searched and indexed once. Only the k + 1 smallest ids of such a group can be
    among anyone's ``k`` nearest, so no others are kept as candidates. Ids must be whole numbers.
    """
    valid = (rows.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("v"), searches.alias("searched"))
             .where(F.col("id").isNotNull() & usable("v")))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x.cast("double") * x))
    size = valid.agg(F.mode(F.size("v"))).first()[0] or 1
    valid = valid.where(F.size("v") == size)
    low, high = valid.agg(F.min(length), F.max(length)).first()
    polytope = Polytope(size, tables, bool(low) and high > 1.01 * low, high or 1.0)

    first = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    groups = (valid.select("id", "v").withColumn("n", first).where(F.col("n") <= k + 1)
              .groupBy("v").agg(F.sort_array(F.collect_set("id")).alias("ids")).withColumn("at", F.col("ids")[0]))
    queries = valid.where("searched").select("id", "v").distinct().join(groups.select("v", "at"), "v")

    def buckets(probes: int, search: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    found = polytope.buckets(matrix(batch.column(1)), probes, search)
                    which = pa.array(np.repeat(np.arange(len(found)), found.shape[1]))
                    yield pa.RecordBatch.from_arrays([pa.array(found.ravel(), pa.int32()), *(c.take(which) for c in batch.columns)],
                                                     names=["bucket", "at", "v"])
        return run

    kind = groups.schema["v"].dataType.simpleString()
    indexed = groups.select("at", "v").mapInArrow(buckets(1, False), f"bucket int, at long, v {kind}")
    probing = (queries.select("at", "v").dropDuplicates(["at"])
               .mapInArrow(buckets(max(8, polytope.size // 8), True), f"bucket int, at long, v {kind}"))
    # a large bucket is dealt over several cells, each of which sees all searches; there are
    # 2 * size buckets a table at most
    parts = F.broadcast(indexed.groupBy("bucket").agg(F.ceil(F.count("at") / ROWS_PER_CELL).cast("int").alias("parts")))
    cells = (indexed.join(parts, "bucket").withColumn("part", F.pmod(F.xxhash64("at"), F.col("parts")).cast("int"))
             .select("bucket", "part", F.lit(True).alias("indexed"), "at", "v")
             .unionByName(probing.join(parts, "bucket").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
                          .select("bucket", "part", F.lit(False).alias("indexed"), "at", "v")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, cell, searching = Best(k + 1), None, []
        for batch in batches:
            keys = np.stack([batch.column(i).cast(pa.int64()).to_numpy(zero_copy_only=False) for i in range(3)], axis=1)
            ids, vectors = batch.column(3).to_numpy(), matrix(batch.column(4))
            ends = np.append(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1, len(keys))
            for a, b in zip(np.append(0, ends[:-1]), ends):
                if cell != tuple(keys[a, :2]):
                    cell, searching = tuple(keys[a, :2]), []
                if not keys[a, 2]:
                    searching.append((ids[a:b], vectors[a:b]))
                else:
                    for search in searching:
                        best.add(*search, ids[a:b], vectors[a:b])
        if best.parts:
            yield pa.RecordBatch.from_arrays([*map(pa.array, best.result())], names=["search", "at", "score"])

    order = Window.partitionBy("search").orderBy(F.desc("score"), "at")

    def best_of(cells: DataFrame) -> DataFrame:
        found = (cells.repartition("bucket", "part").sortWithinPartitions("bucket", "part", "indexed")
                 .mapInArrow(compare, "search long, at long, score double")
                 .groupBy("search", "at").agg(F.max("score").alias("score")))
        return found.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1).drop("n")

    found = saved(best_of(cells), "neighbours")
    # searches that found too few are compared with all rows, dealt over cells of their own
    n_groups, n_ids = groups.agg(F.count("at"), F.sum(F.size("ids"))).first()
    others = F.sum(F.size("ids")) - F.max((F.col("search") == F.col("at")).cast("int"))
    full = (found.join(groups.select("at", "ids"), "at").groupBy("search").agg(others.alias("others"))
            .where(F.col("others") >= min(k, (n_ids or 0) - 1)))
    few = saved(queries.select("at", "v").dropDuplicates(["at"]).join(full, F.col("at") == F.col("search"), "left_anti"), "searches")
    if not few.isEmpty():
        n_parts = -(-n_groups // ROWS_PER_CELL)
        part = F.pmod(F.xxhash64("at"), F.lit(n_parts)).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.lit(n_parts - 1)))
        blocks = (groups.select(F.lit(0).alias("bucket"), part.alias("part"), F.lit(True).alias("indexed"), "at", "v")
                  .unionByName(few.select(F.lit(0).alias("bucket"), every.alias("part"), F.lit(False).alias("indexed"), "at", "v")))
        found = found.join(few.select(F.col("at").alias("search")), "search", "left_anti").unionByName(best_of(blocks))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (queries.select(F.col("id").alias("query_id"), F.col("at").alias("search"))
            .join(found.join(groups.select("at", "ids"), "at").select("search", "score", F.explode("ids").alias("vec_id")), "search")
            .where("query_id <> vec_id").withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
