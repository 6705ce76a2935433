"""A text quality classifier: random Fourier features over document statistics, ridge, isotonic scores.

Cosines of random projections of the statistics approximate a Gaussian kernel, so a linear fit on them
can bend around the labels. The fit needs only sums over the labelled documents, which each task
makes for itself. Scores are then mapped to shares of good documents by isotonic regression, on
labelled documents that the fit has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runscope.llm.store import saved
from runscope.llm.words import find_words, slices, text_bytes

FEATURES = 384
WIDTH = 3.0  # of the kernel, in standard deviations of the statistics
RIDGE = 1e-3
STEPS = 1000  # scores are counted in so many steps for the isotonic fit
#: Bytes by kind: capital and small ASCII letters, digits, other printable ASCII, line breaks, beyond ASCII.
KINDS = [range(65, 91), range(97, 123), range(48, 58), [b for b in range(33, 127) if not chr(b).isalnum()], [10], range(128, 256)]


def share(found: np.ndarray, bounds: np.ndarray, of: np.ndarray) -> np.ndarray:
    """For each text, how many of its places (bounds[i] to bounds[i + 1]) are marked, per ``of``."""
    return np.diff(np.append(0, np.cumsum(found))[bounds]) / np.maximum(of, 1)


def statistics(column: pa.Array) -> np.ndarray:
    """One row of numbers per text, made from its characters and words alone."""
    out = []
    for _, part in slices(column):
        data, offsets = text_bytes(part)
        words, size = find_words(part), np.diff(offsets)
        n, of = np.diff(words.first), words.texts()
        stats = [np.log1p(n), np.log1p(size / np.maximum(n, 1))]
        for kind in KINDS:
            table = np.zeros(256, dtype=bool)
            table[list(kind)] = True
            stats.append(share(table[data], offsets, size))
            if kind is KINDS[3]:  # words that end with two signs or are one sign
                sign = table[data]
                # a word of one byte has the end of another word or text before it
                stats.append(share(sign[words.ends - 1] & sign[words.ends - 2] & (words.ends - words.starts > 1), words.first, n))
                stats.append(share(sign[words.ends - 1] & (words.ends - words.starts == 1), words.first, n))
        same = np.append(False, (words.hashes[1:] == words.hashes[:-1]) & (of[1:] == of[:-1]))[:len(of)]
        stats.append(share(same, words.first, n))
        for length in (1, 3):  # words and runs of three that occurred before in the text
            hashes, inside = words.grams(length)
            order = np.lexsort((hashes, of))
            again = (hashes[order][1:] == hashes[order][:-1]) & (of[order][1:] == of[order][:-1]) & inside[order][1:]
            stats.append(share(np.append(False, again)[:len(of)], words.first, n))
        lengths = words.ends - words.starts
        stats.append(share(lengths > 12, words.first, n))
        stats.append(share(lengths < 4, words.first, n))
        out.append(np.stack(stats, axis=1))
    return np.concatenate(out) if out else np.zeros((0, 15))


@dataclass
class Model:
    mean: np.ndarray
    scale: np.ndarray
    projection: np.ndarray
    phase: np.ndarray
    weights: np.ndarray
    steps: np.ndarray   # raw scores, rising
    levels: np.ndarray  # and what they mean

    def features(self, stats: np.ndarray) -> np.ndarray:
        waves = np.cos((stats - self.mean) / self.scale @ self.projection + self.phase)
        return np.hstack([waves * np.sqrt(2 / len(self.phase)), np.ones((len(stats), 1))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        parts = [self.features(stats[i:i + 1000]) @ self.weights for i in range(0, len(stats), 1000)]
        return np.concatenate(parts) if parts else np.zeros(0)

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(stats), self.steps, self.levels)


def isotonic(value: np.ndarray, good: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising line nearest to the shares good / n at the rising values: neighbours out of order are pooled."""
    pools: list[list[float]] = []
    for v, g, m in zip(value, good, n):
        pools.append([v * m, g, m])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    at, good, n = np.array(pools).T
    return at / n, (good + 0.5) / (n + 1)


def fit(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality",
        seed: int = 7) -> Model:
    """Learn from all rows of ``docs`` whose id has a label (0 or 1) in ``labels``.

    Without labels of both kinds there is nothing to learn: every text then scores the share of good
    labels, or 0.5 if there are none. An id with several labels or texts counts once for each pair.
    """
    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array(list(statistics(texts)), pa.list_(pa.float64()))

    marks = labels.where(F.col(label).isin(0, 1)).select(F.col(doc_id).alias("_id"), F.col(label).cast("double").alias("y"))
    known = saved(docs.select(F.col(doc_id).alias("_id"), measured(text).alias("x")).join(marks, "_id")
                  .select("x", "y", (F.pmod(F.xxhash64("_id"), F.lit(5)) == 0).alias("later")), "labelled")
    size = len(statistics(pa.array([""]))[0])
    first = known.agg(F.avg("y"), *[f(F.col("x")[i]) for f in (F.avg, F.stddev_pop) for i in range(size)]).first()
    share_good = 0.5 if first[0] is None else first[0]
    mean, scale = np.array([[v or 0.0 for v in first[1:size + 1]], [v or 1.0 for v in first[size + 1:]]])
    random = np.random.default_rng(seed)
    model = Model(mean, scale, random.normal(size=(size, FEATURES)) / WIDTH, random.uniform(0, 2 * np.pi, FEATURES),
                  np.zeros(FEATURES + 1), np.array([0.0]), np.array([share_good]))
    if share_good in (0, 1) or first[0] is None:
        return model

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            z = model.features(np.array(batch.column(0).to_pylist()).reshape(-1, size))
            total += z.T @ np.column_stack([z, batch.column(1).to_numpy(zero_copy_only=False)])
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total))], names=["i", "sums"])

    def added(rows: pa.Table) -> pa.Table:
        return pa.table({"i": rows["i"].combine_chunks()[:1], "sums": [np.sum(rows["sums"].to_pylist(), axis=0)]})

    # a row of the matrix per task and feature, added up by feature
    sums = (known.where(~F.col("later")).select("x", "y").mapInArrow(products, "i int, sums array<double>")
            .groupBy("i").applyInArrow(added, "i int, sums array<double>").orderBy("i").collect())
    matrix = np.array([r.sums for r in sums])
    n = matrix[-1, -2]
    model.weights = np.linalg.solve(matrix[:, :-1] + RIDGE * n / FEATURES * np.eye(FEATURES + 1), matrix[:, -1])

    @F.pandas_udf("double")
    def raw(x: pd.Series) -> pd.Series:
        return pd.Series(model.raw(np.stack(x)))

    step = F.round(F.least(F.greatest(raw("x"), F.lit(-1.0)), F.lit(2.0)) * STEPS)
    counts = known.where("later").groupBy(step.alias("step")).agg(F.sum("y"), F.count("y")).orderBy("step").collect()
    if counts:
        value, good, of = np.array(counts, dtype=float).T
        model.steps, model.levels = isotonic(value / STEPS, good, of)
    return model


def quality_score(model: Model, text: str = "text") -> Column:
    """The chance that a text is good, from 0 to 1. Null texts count as empty and get a score too."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(statistics(texts)))

    return score(text)
