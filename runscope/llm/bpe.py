"""Byte-pair encoding of texts, and decoding, with the merges of many words done in one numpy pass.

The symbols of all words that aren't known yet lie in one flat array. Each round finds the rank of every
pair of neighbours by binary search in the sorted pairs of the vocabulary, and merges each word's pair of
lowest rank wherever the word has it, until no word has a pair left.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from runscope.llm.words import find_words, slices

NO_PAIR = np.iinfo(np.int64).max
KEPT_WORDS = 300_000
IDS_PER_SLICE = 1 << 18


class BytePairs:
    """The vocabulary, merges and text rules of a tokenizer file.

    The file's rules must fold case, drop white space and never join ASCII letters with signs other than
    the apostrophe. Every merge must come after those that make its two parts.
    """

    def __init__(self, file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.rules = Tokenizer.from_file(file)
        with open(file, encoding="utf-8") as f:
            model = json.load(f)["model"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"]
        left, right, self.merged = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in model["merges"]], dtype=np.int64).T
        rank = np.arange(len(left))
        made = np.full(max(vocab.values()) + 1, -1)
        made[self.merged] = rank
        if (np.maximum(made[left], made[right]) >= rank).any():
            raise ValueError(f"{file}: a merge comes before one of its parts")
        pairs = left << 32 | right
        self.ranks = np.argsort(pairs)
        self.pairs = pairs[self.ranks]
        # symbols by their character, inside and at the end of a word
        self.symbols = np.zeros((2, 0x200), dtype=np.int64)
        for token, number in vocab.items():
            for ends, letter in ((0, token), (1, token.removesuffix(suffix))):
                if len(letter) == 1 and len(token) == 1 + ends * len(suffix):
                    self.symbols[ends, ord(letter)] = number
        self.special = {t.content: number for number, t in self.rules.get_added_tokens_decoder().items()}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        names = {number: token for token, number in (vocab | self.special).items()}
        self.tokens = pa.array([names.get(i, "") for i in range(max(names) + 1)])
        self.known: dict[int, bytes] = {}

    def pair_ranks(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The rank of the pair that begins at each place in ``at``, if it lies in one word and can be merged."""
        after = np.minimum(at + 1, len(symbols) - 1)
        pair = symbols[at] << 32 | symbols[after]
        place = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        fits = (self.pairs[place] == pair) & (word[at] == word[after]) & (after > at)
        return np.where(fits, self.ranks[place], NO_PAIR)

    def merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The tokens that words are merged into, and each token's word; ``word`` ascends."""
        done = []
        rank = self.pair_ranks(symbols, word, np.arange(len(symbols)))
        while len(symbols):
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(word))))
            busy = lowest != NO_PAIR
            if not busy.all():
                done.append((symbols[~busy], word[~busy]))
                symbols, word, rank, lowest = symbols[busy], word[busy], rank[busy], lowest[busy]
            at = np.flatnonzero(rank == lowest)
            # where pairs overlap, as in "aaa", every second one from the left is merged
            number = np.arange(len(at))
            run = np.maximum.accumulate(np.where(np.append(True, at[1:] != at[:-1] + 1)[:len(at)], number, 0))
            at = at[(number - run) % 2 == 0]
            symbols[at] = self.merged[rank[at]]
            stays = np.ones(len(symbols), dtype=bool)
            stays[at + 1] = False
            symbols, word, rank = symbols[stays], word[stays], rank[stays]
            at -= np.arange(len(at))
            changed = np.concatenate([at, at[at > 0] - 1])
            rank[changed] = self.pair_ranks(symbols, word, changed)
        if not done:
            return symbols, word
        symbols, word = map(np.concatenate, zip(*done))
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word as bytes of int32."""
        pieces, of = [], []
        for i, word in enumerate(words):
            if word.isascii() and word.isalpha() and word.islower():
                pieces.append(word)
                of.append(i)
            else:
                parts = self.rules.pre_tokenizer.pre_tokenize_str(self.rules.normalizer.normalize_str(word))
                pieces += [piece for piece, _ in parts]
                of += [i] * len(parts)
        sizes = np.array([len(p) for p in pieces], dtype=np.int64)
        letters = np.frombuffer("".join(pieces).encode("utf-32-le"), dtype="<u4")
        symbols = self.symbols[0, letters]
        ends = np.cumsum(sizes) - 1
        symbols[ends] = self.symbols[1, letters[ends]]
        tokens, piece = self.merge(symbols, np.repeat(np.arange(len(pieces)), sizes))
        bounds = np.searchsorted(np.array(of, dtype=np.int64)[piece], np.arange(len(words) + 1)).tolist()
        ids = tokens.astype("<i4")
        return [ids[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]

    def encode_plain(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """As ``encode``, for texts without special tokens."""
        words = find_words(texts, for_tokens=True)
        hashes, at, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        ids = [self.known.get(h) for h in hashes.tolist()]
        new = [i for i, x in enumerate(ids) if x is None]
        data = words.data.tobytes()
        spans = zip(words.starts[at[new]].tolist(), words.ends[at[new]].tolist())
        for i, found in zip(new, self.encode_words([data[a:b].decode() for a, b in spans])):
            ids[i] = found
        if len(self.known) < KEPT_WORDS:
            self.known.update((h, ids[i]) for h, i in zip(hashes[new].tolist(), new))
        size = np.array([len(x) // 4 for x in ids], dtype=np.int64)
        flat, start, each = np.frombuffer(b"".join(ids), dtype="<i4"), np.cumsum(size) - size, size[which]
        before = np.append(0, np.cumsum(each))
        return flat[np.repeat(start[which] - before[:-1], each) + np.arange(before[-1])], before[words.first]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in one array, and where each text starts in it, and the end."""
        if not any(pc.any(pc.match_substring(texts, token)).as_py() for token in self.special):
            return self.encode_plain(texts)
        # the text between special tokens is encoded part by part
        split = [self.special_pattern.split(text) for text in texts.to_pylist()]
        ids, starts = self.encode_plain(pa.array([part for parts in split for part in parts[::2]], pa.large_string()))
        parts = np.array([len(x) // 2 + 1 for x in split])
        followed = np.ones(len(starts) - 1, dtype=bool)
        followed[np.cumsum(parts) - 1] = False
        ids = np.insert(ids, starts[1:][followed], [self.special[token] for x in split for token in x[1::2]])
        starts = starts + np.append(0, np.cumsum(followed))
        return ids, starts[np.append(0, np.cumsum(parts))]

    def decode(self, ids: pa.Array) -> pa.Array:
        """The text of each list of ids: its tokens, a space between them."""
        tokens = self.tokens.take(ids.flatten())
        offsets = np.append(0, np.cumsum(pc.list_value_length(ids).to_numpy(zero_copy_only=False)))
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), tokens), " ")


@cache  # a worker process keeps its words from task to task
def byte_pairs(file: str) -> BytePairs:
    return BytePairs(file)


def _schema(docs: DataFrame, doc_id: str, *more: T.StructField) -> T.StructType:
    return T.StructType([T.StructField("doc_id", docs.schema[doc_id].dataType), T.StructField("ids", T.ArrayType(T.IntegerType())), *more])


def encode(docs: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each text's token ids: ``doc_id`` and ``ids``.

    A null or empty text, or one of white space alone, has no ids. Special tokens that a text spells out
    become their own id. Every row is encoded, repeated ones and those without an id too; an empty table
    gives no rows. Other columns are ignored. ``tokenizer_file`` must exist on every executor.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = byte_pairs(tokenizer_file)
        for batch in batches:
            for row, texts in slices(batch.column(1)):
                ids, starts = coder.encode(texts)
                lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(texts)), lists], names=["doc_id", "ids"])

    return docs.select(doc_id, text).mapInArrow(run, _schema(docs, doc_id))


def decode(coded: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", ids: str = "ids") -> DataFrame:
    """The text that each row's ids stand for: ``doc_id``, ``ids`` and ``text``.

    The vocabulary marks the ends of words; tokens are written as it has them, with a space between them.
    No ids, or null in their place, give an empty text. ``ids`` must be of the vocabulary.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = byte_pairs(tokenizer_file)
        for batch in batches:
            lists = pc.fill_null(batch.column(1), pa.scalar([], batch.column(1).type))
            ends, row = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False)), 0
            while row < len(ends):
                limit = (ends[row - 1] if row else 0) + IDS_PER_SLICE
                end = max(row + 1, int(np.searchsorted(ends, limit, side="right")))
                part = lists.slice(row, end - row)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), part, coder.decode(part)],
                                                 names=["doc_id", "ids", "text"])
                row = end

    return coded.select(doc_id, ids).mapInArrow(run, _schema(coded, doc_id, T.StructField("text", T.StringType())))
