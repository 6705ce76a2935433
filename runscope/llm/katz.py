"""A Katz backoff model over pairs of words: Good-Turing discounts, exact backoff weights, and scores.

Words are those of ``runscope.llm.words``; each text begins after a start token and ends with an end
token. A pair seen in training keeps its discounted share of its context. What the discounts free goes
to the words not seen after that context, in proportion to their own discounted share of all tokens, by
a backoff weight that makes the probabilities of all words sum to exactly 1. Words never seen in
training count as one more word.

Most pairs of a corpus occur once, so a row for each would outweigh the texts. Documents therefore
travel in blocks of about one million tokens. Each block sends the hash of every distinct word and pair
once, sorted and packed, to the partition of the count table that holds that range of hashes, and gets
the corpus-wide counts back in the same order. A block then evaluates its tokens one by one: the pair's
own probability, or else the word's, to which the context's weight is added from the table of contexts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runscope.llm.store import saved
from runscope.llm.words import STEP, find_words, mix, slices

START, END = 1, 2          # tokens beside the hashes of words
DISCOUNTED = 5             # counts up to this are discounted
SPARE = 0.05               # added to each context's count, so that contexts without discounts leave room too
BLOCK = 1 << 20            # tokens of a block, unless one slice of text has more
RANGES = 1 << 10           # ranges of hashes in the count table, at least
RANGE = 1 << 21            # tokens for each range in large corpora

PARTS = "block long, row int, {id}, n_tokens long, n_known long, base_score double, score double, unseen array<long>, " \
        "contexts array<struct<context: long, kept: double, seen: double>>"


def pack(values: np.ndarray) -> bytes:
    """Unsigned 64-bit values, compressed with bytes of equal weight side by side."""
    planes = np.ascontiguousarray(values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T)
    return zstandard.ZstdCompressor(write_content_size=True).compress(planes.tobytes())


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), dtype=np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(np.uint64).ravel()


def pack_sorted(values: np.ndarray) -> bytes:
    return pack(np.diff(values, prepend=np.uint64(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data), dtype=np.uint64)


def to_blocks(docs: DataFrame, doc_id: str, text: str, learn: Column) -> DataFrame:
    """The documents as rows of many: ids, lengths in tokens, distinct words and each token's place among them."""
    kind = docs.schema[doc_id].dataType.simpleString()
    schema = f"block long, ids array<{kind}>, lengths array<int>, learn array<boolean>, words binary, tokens binary, " \
             "n_tokens long, n_learned long, n_texts long"

    def block(number: int, parts: list) -> pa.RecordBatch:
        ids, lengths, learned, tokens = ([p[k] for p in parts] for k in range(4))
        lengths, learned = np.concatenate(lengths), np.concatenate(learned)
        words, places = np.unique(np.concatenate(tokens), return_inverse=True)
        lists = [pa.ListArray.from_arrays(pa.array([0, len(lengths)], pa.int32()), x)
                 for x in (pa.concat_arrays(ids), pa.array(lengths), pa.array(learned))]
        sizes = lengths.sum(), (lengths - 1)[learned].sum(), learned.sum()
        return pa.RecordBatch.from_arrays(
            [pa.array([number]), *lists, pa.array([pack_sorted(words)]), pa.array([pack(places)]), *[pa.array([int(x)]) for x in sizes]],
            names=["block", "ids", "lengths", "learn", "words", "tokens", "n_tokens", "n_learned", "n_texts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, parts, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for row, part in slices(batch.column(1)):
                found = find_words(part)
                inner = np.repeat(found.first[1:-1], 2)  # between two texts lie an end and a start
                tokens = np.insert(found.hashes, inner, np.tile(np.array([END, START], np.uint64), len(part) - 1))
                tokens = np.concatenate([np.array([START], np.uint64), tokens, np.array([END], np.uint64)])
                learned = batch.column(2).slice(row, len(part)).to_numpy(zero_copy_only=False).astype(bool)
                if parts and size + len(tokens) > BLOCK:
                    yield block(number, parts)
                    number, parts, size = number + 1, [], 0
                parts.append((batch.column(0).slice(row, len(part)), (np.diff(found.first) + 2).astype(np.int32), learned, tokens))
                size += len(tokens)
        if parts:
            yield block(number, parts)

    return docs.select(doc_id, text, F.coalesce(learn, F.lit(False)).alias("_learn")).mapInArrow(run, schema)


class Tokens:
    """A block's tokens and the keys that it asks for: even ones for words, odd ones for pairs."""

    def __init__(self, block: dict):
        self.words, self.places = unpack_sorted(block["words"]), unpack(block["tokens"]).astype(np.int32)
        self.lengths = np.array(block["lengths"])
        first = np.zeros(len(self.places), dtype=bool)
        first[np.cumsum(self.lengths) - self.lengths] = True
        self.at = np.flatnonzero(~first)  # all but the starts, which nothing predicts
        hashes = self.words[self.places]
        pairs = mix(hashes[self.at - 1] * np.uint64(STEP) + hashes[self.at]) | np.uint64(1)
        alone = mix(self.words) & ~np.uint64(1)
        self.keys, found = np.unique(np.concatenate([pairs, alone]), return_inverse=True)
        self.pair, self.word = found[:len(pairs)], found[len(pairs):]

    def learned(self, learn: list[bool]) -> np.ndarray:
        """How often each key occurs in the texts to learn from."""
        use = np.repeat(np.array(learn, dtype=bool), self.lengths)
        n = np.bincount(self.pair[use[self.at]], minlength=len(self.keys))
        n[self.word] += np.bincount(self.places[use], minlength=len(self.words))
        return n


def count_table(blocks: DataFrame, ranges: int) -> DataFrame:
    """For each block and range of hashes the corpus-wide counts of the block's keys, in their order.

    A count is doubled, and one more in the first block that has the key, which alone adds it to sums over
    distinct pairs. Rows without a block hold, for a range, how many words and pairs have each small count.
    """
    shift = np.uint64(64 - (ranges - 1).bit_length())

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block = batch.slice(i, 1).to_pylist()[0]
                tokens = Tokens(block)
                n, of = tokens.learned(block["learn"]), (tokens.keys >> shift).astype(np.int64)
                starts = np.flatnonzero(np.diff(of, prepend=-1))
                ends = np.append(starts[1:], len(of))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(of[starts]), pa.array([block["block"]] * len(starts)),
                     pa.array([pack_sorted(tokens.keys[a:b]) for a, b in zip(starts, ends)], pa.binary()),
                     pa.array([pack(n[a:b]) for a, b in zip(starts, ends)], pa.binary())], names=["range", "block", "keys", "n"])

    def count(table: pa.Table) -> pa.Table:
        keys = [unpack_sorted(x) for x in table["keys"].to_pylist()]
        n = np.concatenate([unpack(x) for x in table["n"].to_pylist()]).astype(np.int64)
        distinct, found = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.zeros(len(distinct), dtype=np.int64)
        np.add.at(total, found, n)
        learned = np.flatnonzero(n)
        reply = 2 * total[found]
        reply[learned[np.unique(found[learned], return_index=True)[1]]] += 1
        pair = (distinct & np.uint64(1)).astype(bool)
        small = [np.bincount(np.minimum(total[x], DISCOUNTED + 2), minlength=DISCOUNTED + 3) for x in (~pair, pair)]
        ends = np.cumsum([len(k) for k in keys])
        return pa.table({
            "range": pa.array([table["range"][0].as_py()] * (len(keys) + 1), pa.int64()),
            "block": pa.array([*table["block"].to_pylist(), None], pa.int64()),
            "counts": pa.array([*[pack(x) for x in np.split(reply, ends[:-1])], None], pa.binary()),
            "types": pa.array([*[None] * len(keys), np.concatenate(small).tolist()], pa.list_(pa.int64()))})

    asked = blocks.select("block", "lengths", "learn", "words", "tokens").mapInArrow(ask, "range long, block long, keys binary, n binary")
    return asked.groupBy("range").applyInArrow(count, "range long, block long, counts binary, types array<long>")


def discounts(types: list[int]) -> np.ndarray:
    """Good-Turing factors for the counts 0 to DISCOUNTED + 1, given how many words or pairs have each.

    This is Katz's form, under which larger counts stay. Where the counts of counts give no factor
    between 0 and 1, as in small corpora, a count keeps the share r / (r + 0.5).
    """
    factors = [1.0]
    for r in range(1, DISCOUNTED + 1):
        large = (DISCOUNTED + 1) * types[DISCOUNTED + 1] / max(types[1], 1)
        factor = ((r + 1) * types[r + 1] / (r * types[r]) - large) / (1 - large) if types[r] and large < 1 else 0
        factors.append(factor if 0 < factor < 1 else r / (r + 0.5))
    return np.array([*factors, 1.0])


def discounted(n: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return n * factors[np.minimum(n, DISCOUNTED + 1)]


def score(docs: DataFrame, learn: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's log10 probability under the model of the rows where ``learn`` holds.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (seen in training), ``train_tokens``, ``base_score`` and
    ``score``. ``base_score`` is that of single words whose counts are each raised by a half. Null and
    empty texts are an end token alone. Repeated rows each get their score. A null ``learn`` is false.
    Other columns are ignored.
    """
    blocks = saved(to_blocks(docs, doc_id, text, learn), "blocks")
    size, n, texts = [x or 0 for x in blocks.agg(*[F.sum(c) for c in ("n_tokens", "n_learned", "n_texts")]).first()]
    counts = saved(count_table(blocks, max(RANGES, 1 << (size // RANGE).bit_length())), "counts")
    types = [x or 0 for x in counts.agg(*[F.sum(F.get("types", F.lit(i))) for i in range(2 * DISCOUNTED + 6)]).first()]
    words, pairs = types[:DISCOUNTED + 3], types[DISCOUNTED + 3:]
    words[min(texts, DISCOUNTED + 2)] -= 1  # the start is no word
    word_factors, pair_factors, distinct = discounts(words), discounts(pairs), max(sum(words[1:]), 0)
    # what the discounts take from words belongs to all unseen words together
    unseen = sum(r * words[r] * (1 - word_factors[r]) for r in range(1, DISCOUNTED + 1)) / n if n else 1.0
    unseen = max(float(unseen), 1e-12)

    def evaluate(left: pa.Table, right: pa.Table) -> pa.Table:
        block = left.to_pylist()[0]
        tokens, replies = Tokens(block), sorted(zip(right["range"].to_pylist(), right["counts"].to_pylist()))
        found = np.concatenate([unpack(x) for _, x in replies]).astype(np.int64)
        count, own = found >> 1, (found & 1).astype(bool)
        of = count[tokens.word]
        p = np.where(of > 0, discounted(of, word_factors) / max(n, 1), unseen)
        word, context, pair = tokens.places[tokens.at], tokens.places[tokens.at - 1], count[tokens.pair]
        share = discounted(pair, pair_factors) / (of[context] + SPARE)
        token_score = np.log10(np.where(pair > 0, share, p[word]))
        base = np.log10((of + 0.5) / (n + 0.5 * (distinct + 1)))[word]
        starts = np.cumsum(tokens.lengths - 1) - (tokens.lengths - 1)
        backed = (pair == 0) & (of[context] > 0)
        ends = np.append(np.cumsum(backed) - backed, backed.sum())[np.append(starts, len(backed))]
        hashes = tokens.words.view(np.int64)
        # each distinct pair counts once, in the block that owns it
        once = np.unique(tokens.pair, return_index=True)[1]
        once = once[own[tokens.pair[once]]]
        kept, seen = (np.bincount(context[once], x[once], len(of)).astype(float) for x in (share, p[word]))
        some = np.flatnonzero(kept)
        sums = pa.StructArray.from_arrays([pa.array(hashes[some]), pa.array(kept[some]), pa.array(seen[some])], ["context", "kept", "seen"])
        rows = len(starts)
        return pa.table({
            "block": pa.array([block["block"]] * rows), "row": pa.array(np.arange(rows, dtype=np.int32)),
            "doc_id": left["ids"].combine_chunks().flatten(), "n_tokens": pa.array((tokens.lengths - 1).astype(np.int64)),
            "n_known": pa.array(np.add.reduceat((of[word] > 0).astype(np.int64), starts)),
            "base_score": pa.array(np.add.reduceat(base, starts)), "score": pa.array(np.add.reduceat(token_score, starts)),
            "unseen": pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(hashes[context[backed]])),
            "contexts": pa.ListArray.from_arrays(pa.array([0] + [len(some)] * rows, pa.int32()), sums)})

    schema = PARTS.format(id=f"doc_id {docs.schema[doc_id].dataType.simpleString()}")
    parts = saved(blocks.select("block", "ids", "lengths", "words", "tokens").groupBy("block")
                  .cogroup(counts.where("block is not null").select("block", "range", "counts").groupBy("block"))
                  .applyInArrow(evaluate, schema), "parts")
    weights = (parts.select(F.inline("contexts")).groupBy("context").agg(F.sum("kept").alias("kept"), F.sum("seen").alias("seen"))
               .select("context", F.log10((1 - F.col("kept")) / F.greatest(1 - F.col("seen"), F.lit(unseen))).alias("weight")))
    backed = (parts.select("block", "row", F.explode("unseen").alias("context")).join(weights, "context")
              .groupBy("block", "row").agg(F.sum("weight").alias("weight")))
    return (parts.drop("unseen", "contexts").join(backed, ["block", "row"], "left")
            .select("doc_id", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"), "base_score",
                    (F.col("score") + F.coalesce("weight", F.lit(0.0))).alias("score")))
