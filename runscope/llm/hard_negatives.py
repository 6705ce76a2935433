"""Hard negatives: vectors of another label that are fairly, but not too, close to a labelled vector.

The vectors lie in an R-tree packed by Sort-Tile-Recursive: sorted by one coordinate and cut into slabs, each
slab sorted by the next coordinate and cut again, until a page is left. A node's bounding box gives an
interval for each coordinate's share of an inner product, and so for the whole. A search takes nodes in
the order of the best score that they could hold, and leaves out those outside its score window and those
that can't reach its last place any more.

The tree's upper part is a table of tiles, its lower part is built in memory tile by tile. Each search
first visits the tile that promises most, then only those that may still improve on what it found there.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runscope.functions.rows import number_rows
from runscope.llm.store import saved

PAGE = 256           # vectors
FAN_OUT = 16
TILES = 32           # at least, in a table of some size
ROWS_PER_TILE = 1 << 16
SEARCHES_PER_BLOCK = 4096
LAST = (1 << 63) - 1
FAR = 1 << 62        # beyond any score


def packed_order(vectors: np.ndarray, rows: np.ndarray, axis: int = 0) -> Iterator[np.ndarray]:
    """The pages that ``rows`` are packed into; rows alike stay in their order."""
    pages = ceil(len(rows) / PAGE)
    if pages <= 1:
        yield rows
        return
    slabs = max(2, ceil(pages ** (1 / vectors.shape[1])))
    rows = rows[np.argsort(vectors[rows, axis], kind="stable")]
    size = ceil(pages / slabs) * PAGE
    for at in range(0, len(rows), size):
        yield from packed_order(vectors, rows[at:at + size], (axis + 1) % vectors.shape[1])


def bounds(search: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest inner product of each search with anything in each box."""
    up, down = np.maximum(search, 0), np.minimum(search, 0)
    return up @ low.T + down @ high.T, up @ high.T + down @ low.T


class Tree:
    """The R-tree of one label's vectors in a tile. ``ids`` ascend."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        pages = list(packed_order(vectors, np.arange(len(ids))))
        self.pages = [(ids[p], vectors[p]) for p in pages]
        low, high = (np.stack([f(v, axis=0) for _, v in self.pages]) for f in (np.min, np.max))
        self.levels = [(low, high, np.array([i.min() for i, _ in self.pages]))]
        while len(low) > FAN_OUT:
            at = np.arange(0, len(low), FAN_OUT)
            low, high = np.minimum.reduceat(low, at), np.maximum.reduceat(high, at)
            self.levels.append((low, high, np.minimum.reduceat(self.levels[-1][2], at)))

    def nodes(self, level: int, first: int, last: int, search: np.ndarray, window: tuple[int, int]) -> list[tuple]:
        """The nodes from ``first`` to before ``last`` that may hold scores in the window, as entries of a queue."""
        low, high, ids = (x[first:last] for x in self.levels[level])
        least, most = bounds(search, low, high)
        fits = np.flatnonzero((most >= window[0]) & (least <= window[1]))
        most = np.minimum(most[fits], window[1]).astype(np.int64)
        return [(-m, i, level, first + n, id(self), self) for m, i, n in zip(most.tolist(), ids[fits].tolist(), fits.tolist())]


def best_first(trees: list[Tree], search: np.ndarray, window: tuple[int, int], k: int) -> list[tuple[int, int]]:
    """The ``k`` best (negated score, id) within the window, smaller ids first where scores are equal."""
    queue = [node for tree in trees for node in tree.nodes(len(tree.levels) - 1, 0, FAN_OUT, search, window)]
    heapify(queue)
    best: list[tuple[int, int]] = []
    while queue:
        most, least_id, level, n, _, tree = heappop(queue)
        if len(best) == k and (most, least_id) > best[-1]:
            break
        if level:
            for node in tree.nodes(level - 1, n * FAN_OUT, (n + 1) * FAN_OUT, search, window):
                heappush(queue, node)
        else:
            ids, vectors = tree.pages[n]
            scores = vectors @ search
            fits = np.flatnonzero((scores >= (-best[-1][0] if len(best) == k else window[0])) & (scores <= window[1]))
            if len(fits):
                found = zip((-scores[fits]).astype(np.int64).tolist(), ids[fits].tolist())
                best = sorted([*best, *found])[:k]
    return best


# --- cells: the rows of one table held in a task while those of another pass by --------------------------

CELL = ["cell", "passing", "id", "label", "v", "w", "low", "high", "last"]


def cell_rows(df: DataFrame, passing: bool, **columns) -> DataFrame:
    """``df`` in the common form of both tables of a cell; columns that it lacks are null."""
    kinds = {"id": "long", "label": "long", "w": "array<long>", "low": "long", "high": "long", "last": "long"}
    have = {c: F.col(c) for c in df.columns} | columns | {"passing": F.lit(passing)}
    return df.select(*[have[c].alias(c) if c in have else F.lit(None).cast(kinds[c]).alias(c) for c in CELL])


def matrix(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def meet(held: DataFrame, passing: DataFrame, prepare, visit, schema: str) -> DataFrame:
    """``visit(prepare(held rows), passing rows)`` for each cell, the passing ones batch by batch.

    ``visit`` gives arrays as ``schema`` has them, or nothing.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, parts, ready = None, [], None
        for batch in batches:
            keys = np.stack([batch.column(i).cast(pa.int64()).to_numpy(zero_copy_only=False) for i in (0, 1)], axis=1)
            ends = np.append(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1, len(keys))
            for a, b in zip(np.append(0, ends[:-1]).tolist(), ends.tolist()):
                if a == b:
                    continue
                if cell != keys[a, 0]:
                    cell, parts, ready = keys[a, 0], [], None
                if not keys[a, 1]:
                    parts.append(batch.slice(a, b - a))
                elif parts:
                    ready = ready or prepare(pa.Table.from_batches(parts).combine_chunks().to_batches()[0])
                    found = visit(ready, int(cell), batch.slice(a, b - a))
                    if found is not None:
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=names)

    names = [c.split()[0] for c in schema.split(", ")]
    return (cell_rows(held, False).unionByName(cell_rows(passing, True))
            .repartition("cell").sortWithinPartitions("cell", "passing", "id").mapInArrow(run, schema))


class Index:
    """The packed vectors (``cell``, ``id``, ``label``, ``v``) and the bounding boxes of their tiles."""

    def __init__(self, rows: DataFrame, size: int, largest: int):
        # inner products of doubles are exact, and fast, as long as they stay below 2^53
        self.kind = kind = np.float64 if size * largest ** 2 < 1 << 53 else np.int64
        n = rows.count()
        tile = min(ROWS_PER_TILE, max(PAGE, ceil(n / TILES)))
        slab = tile * max(1, isqrt(ceil(n / tile)))
        slabs = number_rows(rows, [F.col("label"), F.col("v")[0], F.col("id")]).withColumn("slab", F.floor((F.col("position") - 1) / slab))
        tiles = number_rows(slabs.drop("position"), [F.col("slab"), F.col("label"), F.col("v")[1], F.col("id")])
        self.rows = saved(tiles.select(F.floor((F.col("position") - 1) / tile).alias("cell"), "id", "label", "v"), "tiles")

        def box(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                cells, ids, labels = (c.to_numpy(zero_copy_only=False) for c in batch.columns[:3])
                order = np.lexsort((ids, labels, cells))
                cells, ids, labels, v = cells[order], ids[order], labels[order], matrix(batch.column(3), np.int64)[order]
                at = np.flatnonzero(np.append(True, (cells[1:] != cells[:-1]) | (labels[1:] != labels[:-1]))[:len(cells)])
                if len(at):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(cells[at]), pa.array(np.minimum.reduceat(ids, at)), pa.array(labels[at]),
                         pa.array(list(np.minimum.reduceat(v, at))), pa.array(list(np.maximum.reduceat(v, at)))],
                        names=["tile", "id", "label", "v", "w"])

        self.boxes = saved(self.rows.mapInArrow(box, "tile long, id long, label long, v array<long>, w array<long>"), "boxes")

    def tiles_of(self, searches: DataFrame, same_label: bool, first: bool) -> DataFrame:
        """``search`` and ``tile``, where the tile may hold something for the search; only the best if ``first``.

        Searches are held in blocks while all boxes pass by.
        """
        kind, blocks = self.kind, ceil(searches.count() / SEARCHES_PER_BLOCK)

        def prepare(batch: pa.RecordBatch) -> tuple:
            return tuple(batch.column(i).to_numpy(zero_copy_only=False) for i in (2, 3, 6, 7, 8)) + (matrix(batch.column(4), kind),)

        def visit(held: tuple, cell: int, boxes: pa.RecordBatch):
            ids, labels, low, high, last, vectors = held
            tile, box_id, box_label = (boxes.column(i).to_numpy(zero_copy_only=False) for i in (6, 2, 3))
            least, most = bounds(vectors, matrix(boxes.column(4), kind), matrix(boxes.column(5), kind))
            fits = (labels[:, None] == box_label) == same_label
            fits &= (least <= high[:, None]) & ((most > low[:, None]) | ((most == low[:, None]) & (box_id <= last[:, None])))
            if first:
                most = np.where(fits, np.minimum(most, high[:, None]), -FAR)
                best = most.argmax(axis=1)
                some = np.flatnonzero(fits.any(axis=1))
                return ids[some], tile[best[some]], most[some, best[some]].astype(np.int64)
            search, box = np.nonzero(fits)
            return ids[search], tile[box], np.zeros(len(box), dtype=np.int64)

        held = searches.withColumn("cell", F.pmod(F.xxhash64("id"), F.lit(max(1, blocks))))
        passing = self.boxes.withColumn("cell", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(1, blocks) - 1).cast("long")))).withColumnRenamed("tile", "low")
        found = meet(held, passing, prepare, visit, "search long, tile long, most long")
        if first:
            return found.groupBy("search").agg(F.max_by("tile", F.struct("most", "tile")).alias("tile"))
        return found.select("search", "tile").distinct()

    def visit(self, searches: DataFrame, tiles: DataFrame, k: int, same_label: bool) -> DataFrame:
        """The ``k`` best rows of each given tile for each search sent there."""
        kind = self.kind

        def prepare(batch: pa.RecordBatch) -> dict[int, Tree]:
            ids, labels = (batch.column(i).to_numpy(zero_copy_only=False) for i in (2, 3))
            vectors, order = matrix(batch.column(4), kind), np.argsort(ids, kind="stable")
            return {x: Tree(ids[at], vectors[at]) for x in np.unique(labels).tolist() for at in [order[labels[order] == x]]}

        def visit(trees: dict[int, Tree], cell: int, batch: pa.RecordBatch):
            ids, labels, low, high = (batch.column(i).to_pylist() for i in (2, 3, 6, 7))
            out = []
            for search, label, *window, vector in zip(ids, labels, low, high, matrix(batch.column(4), kind)):
                some = [tree for x, tree in trees.items() if (x == label) == same_label]
                out += [(search, i, -score) for score, i in best_first(some, vector, tuple(window), k)]
            return [np.array(x, dtype=np.int64) for x in zip(*out)] if out else None

        sent = searches.join(tiles.withColumnRenamed("search", "id"), "id").withColumnRenamed("tile", "cell")
        return meet(self.rows, sent, prepare, visit, "search long, found long, score long")

    def search(self, searches: DataFrame, k: int, same_label: bool) -> DataFrame:
        """The ``k`` rows of highest inner product with each search within its window, as ``search``, ``found``, ``score``, ``rank``.

        ``searches`` holds ``id``, ``label``, ``v``, ``low`` and ``high``. Equal scores go by the smaller id.
        """
        place = F.row_number().over(Window.partitionBy("search").orderBy(F.desc("score"), "found"))
        searches = saved(searches.withColumn("last", F.lit(LAST)), "searches")
        best = saved(self.tiles_of(searches, same_label, first=True), "tiles")
        found = saved(self.visit(searches, best, k, same_label), "found")
        kth = found.withColumn("n", place).where(F.col("n") == k).select(F.col("search").alias("id"), "score", "found")
        raised = saved(searches.join(kth, "id", "left").select(
            "id", "label", "v", F.coalesce("score", "low").alias("low"), "high", F.coalesce("found", "last").alias("last")), "searches")
        rest = self.tiles_of(raised, same_label, first=False).join(best, ["search", "tile"], "left_anti")
        return (found.unionByName(self.visit(raised, rest, k, same_label))
                .withColumn("rank", place).where(F.col("rank") <= k))


def hundredths(x: Column) -> Column:
    """A whole number divided by 100 and rounded down."""
    return F.call_function("div", x - F.pmod(x, F.lit(100)), F.lit(100))


def hard_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, percent: tuple[int, int] = (30, 90),
                   scale: int = 256, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the nearest rows of other labels in a window.

    ``anchors`` selects rows. Components count in whole steps of 1 / ``scale``, rounded down, so scores are whole
    numbers. A negative's score lies within ``percent`` of the positive's. Returns ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``; higher
    scores come first, of equal ones the smaller id. All are returned where there are fewer than asked for.

    Rows without an id or label, and those whose vector is null or empty, holds null or non-finite
    components or differs in length from most, take no part. Of rows with equal ids one counts, the one of
    smallest label and vector. Ids and labels must be whole numbers, and scores fit into 64 bits. An empty table gives no rows.
    """
    steps = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = (rows.where(finite & (F.size(vector) > 0) & F.col(vec_id).isNotNull() & F.col(label).isNotNull())
             .select(F.col(vec_id).cast("long").alias("id"), F.col(label).cast("long").alias("label"), steps.alias("v"),
                     F.coalesce(anchors, F.lit(False)).alias("anchor")))
    size = valid.agg(F.mode(F.size("v"), deterministic=True)).first()[0] or 1
    valid = saved(valid.where(F.size("v") == size).groupBy("id").agg(F.min(F.struct("label", "v", "anchor")).alias("row"))
                  .select("id", "row.*"), "vectors")
    largest = valid.agg(F.max(F.greatest(F.array_max("v"), -F.array_min("v")))).first()[0] or 0
    index = Index(valid.drop("anchor"), size, largest)

    chosen = valid.where("anchor").drop("anchor")
    near = index.search(chosen.withColumns({"low": F.lit(-FAR), "high": F.lit(FAR)}), positives + 1, same_label=True)
    order = Window.partitionBy("search").orderBy("rank")
    pairs = (near.where("search <> found").withColumn("n", F.row_number().over(order)).where(F.col("n") <= positives)
             .select(F.col("search").alias("anchor_id"), F.col("found").alias("positive_id"), F.col("score").alias("positive_score")))
    # the window's ends, rounded inwards
    low, high = -hundredths(-F.col("positive_score") * percent[0]), hundredths(F.col("positive_score") * percent[1])
    pairs = number_rows(pairs.withColumns({"low": low, "high": high}).where("low <= high"), [F.col("anchor_id"), F.col("positive_id")], "pair")
    searches = pairs.join(chosen.withColumnRenamed("id", "anchor_id"), "anchor_id").select(F.col("pair").alias("id"), "label", "v", "low", "high")
    return (index.search(searches, negatives, same_label=False).join(pairs.withColumnRenamed("pair", "search"), "search")
            .select("anchor_id", "positive_id", "rank", F.col("found").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
