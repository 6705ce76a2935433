"""Documents that contain benchmark items, found by SimHash over windows of each item's size.

A window has as many words as an item; a text with fewer words is one window as a whole. Its SimHash is looked up in a multi-index of the items'
SimHashes: 64 bits in 8 blocks, and by the pigeonhole principle two fingerprints at most ``radius``
bits apart have a block in which they differ by at most ``radius // 8`` bits. The items found this
way are then compared with the window exactly, by their weighted shingles.

Windows with fewer shingles from the benchmark than the least similarity asks for can match no item;
they get no fingerprint. This is exact, and leaves few windows of a clean text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runscope.llm.store import row_key
from runscope.llm.words import char_offsets, find_words, slices

#: Benchmark text that the driver and each task hold at once; more is handled in blocks of about this size.
BLOCK_BYTES = 16 << 20
BLOCKS = 8
#: Windows times items that are looked up together.
PAIRS_AT_ONCE = 1 << 20


def simhashes(shingles: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """The SimHash of the ``size`` shingle hashes from each start on: bits set in over half of them."""
    out = np.zeros((len(starts), 8), dtype=np.uint8)
    step = max(1, (1 << 22) // (64 * size))
    for k in range(0, len(starts), step):
        windows = shingles[starts[k:k + step, None] + np.arange(size)]
        bits = np.unpackbits(windows.view(np.uint8).reshape(*windows.shape, 8), axis=2)
        out[k:k + step] = np.packbits(bits.sum(axis=1, dtype=np.int64) * 2 > size, axis=1)
    return out


def postings(blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows of a column of bytes in order of their value, and where each value begins."""
    return np.argsort(blocks, kind="stable").astype(np.int32), np.searchsorted(np.sort(blocks), np.arange(257)).astype(np.int32)


class Items:
    """Benchmark items of one size and shingle length, with the multi-index over their SimHashes."""

    def __init__(self, size: int, shingle: int, members: list[tuple[int, np.ndarray]], radius: int):
        self.size, self.shingle, self.radius = size, shingle, radius
        self.numbers = np.array([number for number, _ in members], dtype=np.int32)
        self.hashes = np.stack([hashes for _, hashes in members])
        prints = simhashes(self.hashes.ravel(), np.arange(len(members)) * self.hashes.shape[1], self.hashes.shape[1])
        self.prints = prints.view(np.uint64).ravel()
        self.index = [postings(block) for block in prints.T]

    def within_radius(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(place in ``prints``, place of the item) of all pairs of fingerprints at most ``radius`` bits apart."""
        values = np.arange(256, dtype=np.uint8)
        flips = values[np.bitwise_count(values) <= self.radius // BLOCKS]
        whole, pairs = prints.view(np.uint64).ravel(), []
        for block, (order, begins) in zip(prints.T, self.index):
            near = (block[:, None] ^ flips).ravel().astype(np.int64)
            count = begins[near + 1] - begins[near]
            place = np.arange(count.sum()) + np.repeat(begins[near] - np.cumsum(count) + count, count)
            window, item = np.repeat(np.arange(len(near)) // len(flips), count), order[place]
            close = np.bitwise_count(whole[window] ^ self.prints[item]) <= self.radius
            pairs.append(window[close] * len(self.prints) + item[close])
        return np.divmod(np.unique(np.concatenate(pairs)), len(self.prints))

    def matches(self, shingles: np.ndarray, starts: np.ndarray, n: int, least: float) -> Iterator[tuple[float, int, int]]:
        """(similarity, start, item number) of each window of ``n`` shingles that is similar enough to an item."""
        both = n + self.hashes.shape[1]
        prints = simhashes(shingles, starts, n)
        step = max(1, PAIRS_AT_ONCE // len(self.prints))
        for k in range(0, len(starts), step):
            windows, items = self.within_radius(prints[k:k + step])
            last = None
            for w, i in zip(windows.tolist(), items.tolist()):
                if w != last:
                    last, start = w, int(starts[k + w])
                    own = Counter(shingles[start:start + n].tolist())
                other = Counter(self.hashes[i].tolist())
                shared = sum((own & other).values())
                if shared >= least * (both - shared):
                    yield shared / (both - shared), start, int(self.numbers[i])


class Benchmark:
    """What the search needs of one block of benchmark items."""

    def __init__(self, texts: list[str | None], shingle: int, radius: int):
        groups: dict[tuple[int, int], list[tuple[int, np.ndarray]]] = {}
        for row, part in slices(pa.array([t or "" for t in texts], pa.large_string())):
            words = find_words(part)
            grams = {n: words.grams(n)[0] for n in range(1, shingle + 1)}
            for number, (first, size) in enumerate(zip(words.first.tolist(), np.diff(words.first).tolist()), row):
                if size:
                    n = min(shingle, size)
                    groups.setdefault((size, n), []).append((number, grams[n][first:first + size - n + 1].copy()))
        self.groups = [Items(size, n, members, radius) for (size, n), members in groups.items()]
        self.known = {n: np.unique(np.concatenate([h for g, m in groups.items() if g[1] == n for _, h in m]))
                      for n in {n for _, n in groups}}
        # a quick test that lets few unknown shingles through
        self.maybe = {n: np.zeros(1 << 22, dtype=bool) for n in self.known}
        for n, hashes in self.known.items():
            self.maybe[n][hashes >> np.uint64(42)] = True

    def search(self, column: pa.Array, least: float) -> Iterator[tuple[int, int, float, int, int]]:
        """(row, item number, similarity, start, end) of the best window for each text and item in it."""
        for row, part in slices(column):
            words = find_words(part)
            best: dict[tuple[int, int], tuple[float, int, int]] = {}
            for n, known in self.known.items():
                hashes, inside = words.grams(n)
                hit = inside & self.maybe[n][hashes >> np.uint64(42)]
                places = np.flatnonzero(hit)
                hit[places] = known[np.minimum(np.searchsorted(known, hashes[places]), len(known) - 1)] == hashes[places]
                if not hit.any():
                    continue
                sums, text_of = np.append(0, np.cumsum(hit)), words.texts()
                sizes, hits = np.diff(words.first), np.diff(sums[words.first])
                for items in self.groups:
                    if items.shingle != n:
                        continue
                    # windows with enough shingles of the benchmark, inside one text
                    n_shingles = items.size - n + 1
                    enough = sums[n_shingles:] - sums[:-n_shingles] >= least * n_shingles
                    starts = np.flatnonzero(enough[:max(0, len(text_of) - items.size + 1)])
                    starts = starts[text_of[starts] == text_of[starts + items.size - 1]]
                    # whole texts shorter than that; a similar one has at least as many of the benchmark's shingles
                    short = np.flatnonzero((sizes < items.size) & (hits > 0) & (hits >= least * n_shingles))
                    windows = [(items.size, starts)] + [(k, words.first[short[sizes[short] == k]]) for k in np.unique(sizes[short]).tolist()]
                    for size, starts in windows:
                        for similarity, start, item in items.matches(hashes, starts, size - n + 1, least):
                            key, found = (int(text_of[start]), item), (similarity, -start, start + size - 1)
                            best[key] = max(best.get(key, found), found)
            if best:
                chars = char_offsets(words.data)
                for (text, item), (similarity, start, last) in best.items():
                    base = chars[words.offsets[text]]
                    yield (row + text, item, similarity, int(chars[words.starts[-start]] - base),
                           int(chars[words.ends[last]] - base))


def _task(items: Benchmark, least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [*items.search(batch.column(1), least)]
            if found:
                rows, *rest = zip(*found)
                types = (pa.int32(), pa.float64(), pa.int32(), pa.int32())
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), *map(pa.array, rest, types)],
                                                 names=["doc_id", "number", "similarity", "start", "end"])
    return run


def contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 item_id: str = "item_id", item_text: str = "text", shingle: int = 5,
                 least: float = 0.8, radius: int = 23) -> DataFrame:
    """One row per document and benchmark item in it.

    Returns ``doc_id``, ``item_id``, ``similarity`` and the passage's character offsets ``start`` and
    ``end`` (exclusive), for the most similar window of the item's size in words; of equals the first.
    A document with fewer words than the item is compared as a whole.
    Similarity is the weighted Jaccard of the shingles of ``shingle`` words, repeats counted, and at
    least ``least``. A radius of 23 bits is the most that blocks differing by two bits guarantee.

    White space and the case of A-Z don't matter. An item with fewer words is a single shingle. Null
    and empty texts on either side match nothing; repeated documents or items yield repeated rows.
    """
    schema = T.StructType([T.StructField("doc_id", docs.schema[doc_id].dataType), T.StructField("number", T.IntegerType()),
                           T.StructField("similarity", T.DoubleType()), T.StructField("start", T.IntegerType()),
                           T.StructField("end", T.IntegerType())])
    items = benchmark.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("item_text"))
    size = items.agg(F.sum(F.octet_length("item_text"))).first()[0] or 0
    blocks = ceil(size / BLOCK_BYTES)
    names = T.StructType([T.StructField("item_id", benchmark.schema[item_id].dataType)])
    out = None
    for block in range(max(1, blocks)):
        rows: list[Row] = items.where(F.pmod(F.xxhash64("item_id", "item_text"), F.lit(max(1, blocks))) == block).collect()
        found = docs.select(doc_id, text).mapInArrow(_task(Benchmark([r.item_text for r in rows], shingle, radius), least), schema)
        numbered = docs.sparkSession.createDataFrame([(r.item_id, i) for i, r in enumerate(rows)],
                                                     T.StructType([*names, T.StructField("number", T.IntegerType())]))
        named = found.join(F.broadcast(numbered), "number").select("doc_id", "item_id", "similarity", "start", "end")
        out = named if out is None else out.unionByName(named)
    return out


def without_contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` without the rows that contain a benchmark item, whether or not they have an id of their own."""
    keyed = docs.select(row_key(doc_id, text).alias("key"), F.col(text).alias("text"))
    found = contaminated(keyed, benchmark, "key", "text", **options).select(F.col("doc_id").alias("key")).distinct()
    whole = docs.select(F.struct("*").alias("doc"), row_key(doc_id, text).alias("key"))
    return whole.join(found, "key", "left_anti").select("doc.*")
