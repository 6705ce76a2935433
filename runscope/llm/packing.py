"""Token sequences of fixed capacity, packed by reciprocal classes.

A piece of a document belongs to class k if k pieces of its length fit into a sequence and k + 1 do
not. A sequence takes exactly k pieces of class k, so each task fills its sequences on its own, piece
by piece, without looking for a place. Documents are cut so that the pieces nearly fill their class:
into whole sequences first, then into the lengths at which a class begins.

What a task has in unfinished sequences at its end is gathered from all tasks and packed again the
same way; only then are the few pieces left put together first-fit.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from runscope.llm.store import saved
from runscope.llm.words import find_words, slices

CUT_COST = 8   # one more cut must save so many unused tokens
SHORTEST = 32  # tokens that a piece has at least if it is cut off before a document's end
KEPT_WORDS = 300_000
TOKENS_PER_TASK = 1 << 18  # when the unfinished sequences of all tasks are packed again


class WordTokenizer:
    """Token ids of texts, each different word tokenized once per slice of texts, frequent ones once per task.

    For tokenizers that fold case, drop white space and never join ASCII letters with signs other than
    the apostrophe. A text that spells out a special token is tokenized as a whole.
    """

    def __init__(self, file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_file(file)
        self.model = self.tokenizer.model
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[int, bytes] = {}

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids, each text's followed by ``end_id``, and where each text starts in them."""
        if any(pc.any(pc.match_substring(texts, special)).as_py() for special in self.special):
            each = [[*x.ids, end_id] for x in self.tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)]
            return np.concatenate(each).astype("<u4"), np.append(0, np.cumsum([len(x) for x in each]))
        words = find_words(texts, for_tokens=True)
        hashes, at, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        ids = [self.known.get(h) for h in hashes.tolist()]
        new = np.array([i for i, x in enumerate(ids) if x is None], dtype=np.int64)
        starts, ends, data = words.starts[at[new]], words.ends[at[new]], words.data.tobytes()
        # words of small ASCII letters are as the model takes them; others are prepared for it first
        others = np.append(0, np.cumsum((words.data < 97) | (words.data > 122)))
        plain = others[starts] == others[ends]
        for i, a, b in zip(new[plain].tolist(), starts[plain].tolist(), ends[plain].tolist()):
            ids[i] = np.array([t.id for t in self.model.tokenize(data[a:b].decode())], dtype="<u4").tobytes()
        rest = [data[a:b].decode() for a, b in zip(starts[~plain].tolist(), ends[~plain].tolist())]
        for i, x in zip(new[~plain].tolist(), self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            ids[i] = np.array(x.ids, dtype="<u4").tobytes()
        if len(self.known) < KEPT_WORDS:
            self.known.update((h, ids[i]) for h, i in zip(hashes[new].tolist(), new.tolist()))
        ids.append(np.array([end_id], dtype="<u4").tobytes())
        # the end of a text is one more word
        which = np.insert(which, words.first[1:], len(hashes))
        size = np.array([len(x) // 4 for x in ids])
        flat, start, each = np.frombuffer(b"".join(ids), dtype="<u4"), np.cumsum(size) - size, size[which]
        before = np.append(0, np.cumsum(each))
        out = flat[np.repeat(start[which] - before[:-1], each) + np.arange(before[-1])]
        return out, before[words.first + np.arange(len(words.first))]


@cache  # a worker process keeps its words from task to task
def word_tokenizer(file: str) -> WordTokenizer:
    return WordTokenizer(file)


@cache
def piece_lengths(capacity: int) -> list[tuple[int, ...]]:
    """How to cut each number of tokens below ``capacity`` so that little of the sequences stays unused.

    A piece of class k leaves capacity / k less its length unused. Cuts are made at the longest
    lengths of later classes, where next to nothing is.
    """
    best: list[tuple[float, tuple[int, ...]]] = [(0, ())]
    for tokens in range(1, capacity):
        k = capacity // tokens
        ways = [(capacity / k - tokens, (tokens,))]
        for later in range(k + 1, capacity // SHORTEST + 1):
            first = capacity // later
            unused, rest = best[tokens - first]
            ways.append((CUT_COST + capacity / later - first + unused, (first, *rest)))
        best.append(min(ways))
    return [lengths for _, lengths in best]


class Sequences:
    """Sequences being filled by one task. A piece is a tuple that ends with its ids as bytes."""

    def __init__(self, capacity: int, number: int):
        self.capacity, self.number, self.open = capacity, number, defaultdict(list)
        self.done: list[tuple] = []

    def close(self, pieces: list[tuple]) -> None:
        offset = 0
        for piece in pieces:
            self.done.append((*piece, self.number, offset))
            offset += len(piece[-1]) // 4
        self.number += 1

    def add(self, piece: tuple) -> None:
        k = self.capacity // (len(piece[-1]) // 4)
        self.open[k].append(piece)
        if len(self.open[k]) == k:
            self.close(self.open.pop(k))

    def left(self) -> list[tuple]:
        return [piece for pieces in self.open.values() for piece in pieces]

    def close_first_fit(self) -> None:
        """Put the pieces of unfinished sequences together, long ones first, each where it first fits."""
        room, found = [], []
        for piece in sorted(self.left(), key=lambda p: -len(p[-1])):
            size = len(piece[-1]) // 4
            i = next((i for i, free in enumerate(room) if free >= size), len(room))
            if i == len(room):
                room.append(self.capacity)
                found.append([])
            room[i] -= size
            found[i].append(piece)
        for pieces in found:
            self.close(pieces)


def pack(docs: DataFrame, tokenizer_file: str, end_id: int, doc_id: str = "doc_id", text: str = "text",
         capacity: int = 2048) -> DataFrame:
    """All documents' tokens as pieces placed in sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (the document's tokens before it), ``doc_tokens``
    (all of its tokens), ``ids`` (little-endian unsigned 32-bit token ids), ``sequence_id`` and
    ``offset`` (the sequence's tokens before it). A document's tokens end with ``end_id``; a null or
    empty text has no others. Every row of ``docs`` is packed, repeated ones too; an empty table gives
    no rows. Other columns are ignored. ``tokenizer_file`` must exist on every executor.
    """
    id_field = T.StructField("doc_id", docs.schema[doc_id].dataType)
    schema = T.StructType([id_field] + [T.StructField(n, T.LongType()) for n in ("start", "doc_tokens")]
                          + [T.StructField("ids", T.BinaryType())]
                          + [T.StructField(n, T.LongType()) for n in ("sequence_id", "offset")])

    def batch_of(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
        types = (id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=schema.names)

    def drained(sequences: Sequences, id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
        if sequences.done:
            done, sequences.done = sequences.done, []
            yield batch_of(done, id_type)

    def cut_and_fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, id_type = word_tokenizer(tokenizer_file), None
        sequences, lengths = Sequences(capacity, TaskContext.get().partitionId() << 32), piece_lengths(capacity)
        for batch in batches:
            id_type, keys = batch.column(0).type, batch.column(0).to_pylist()
            for row, part in slices(batch.column(1)):
                ids, starts = tokenizer.encode(part, end_id)
                for i, (first, last) in enumerate(zip(starts[:-1].tolist(), starts[1:].tolist())):
                    whole, rest = divmod(last - first, capacity)
                    at = first
                    for size in (capacity,) * whole + lengths[rest]:
                        sequences.add((keys[row + i], at - first, last - first, ids[at:at + size].tobytes()))
                        at += size
                yield from drained(sequences, id_type)
        if left := sequences.left():
            yield batch_of([(*piece, None, None) for piece in left], id_type)

    def fill_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences, id_type = Sequences(capacity, 1 << 62 | TaskContext.get().partitionId() << 32), None
        for batch in batches:
            id_type = batch.column(0).type
            for piece in zip(*(c.to_pylist() for c in batch.columns[:4])):
                sequences.add(piece)
            yield from drained(sequences, id_type)
        sequences.close_first_fit()
        yield from drained(sequences, id_type)

    pieces = saved(docs.select(doc_id, text).mapInArrow(cut_and_fill, schema), "pieces")
    left = pieces.where("sequence_id is null")
    tokens = left.agg(F.sum(F.octet_length("ids")) / 4).first()[0] or 0
    again = left.repartition(max(1, ceil(tokens / TOKENS_PER_TASK))).mapInArrow(fill_again, schema)
    return pieces.where("sequence_id is not null").unionByName(again)
