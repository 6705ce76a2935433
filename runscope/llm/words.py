"""Words of a column of texts as arrays: where they lie and what they hash to.

A word is a run of characters other than ASCII white space; A-Z count as a-z. All positions are
byte offsets into the UTF-8 bytes of the whole column, so one pass of array operations handles many
texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\x0b\x0c\r"
U64 = 1 << 64
STEP = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2^64

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IN_WORD = np.ones(256, dtype=bool)
IN_WORD[list(SPACES)] = False
#: 1 for ASCII letters, 2 for ASCII signs but the apostrophe, 0 for all other bytes.
LETTER_OR_SIGN = np.array([chr(b).isalpha() + 2 * (not chr(b).isalnum() and b > 32 and b not in b"'\x7f") if b < 128 else 0
                           for b in range(256)], dtype=np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(STEP))


@lru_cache(maxsize=4)
def powers(base: int, size: int) -> np.ndarray:
    """base^0 .. base^(size-1) modulo 2^64."""
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run ``values[start:end]``; equal runs have equal hashes wherever they lie."""
    size = 1 << max(16, int(len(values)).bit_length())
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(STEP, size)[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(pow(STEP, -1, U64), size)[starts] + np.uint64(1))


@dataclass
class Words:
    data: np.ndarray     # lower-cased bytes of all texts
    offsets: np.ndarray  # where each text starts in data, and the end
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray    # number of each text's first word, and the number of words
    hashes: np.ndarray

    def texts(self) -> np.ndarray:
        """The number of the text that each word lies in."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the n words from each word on, and whether they lie in one text."""
        total = len(self.hashes)
        out, inside = np.zeros(total, dtype=np.uint64), np.zeros(total, dtype=bool)
        if total >= n:
            for k in range(n):
                out[:total - n + 1] = out[:total - n + 1] * np.uint64(STEP) + self.hashes[k:total - n + 1 + k]
            left = np.repeat(self.first[1:], np.diff(self.first)) - np.arange(total)
            inside = left >= n
        return mix(out), inside


def slices(column: pa.Array, limit: int = 1 << 20) -> Iterator[tuple[int, pa.Array]]:
    """The column in runs of rows with about ``limit`` bytes of text, each with its first row's number.

    A text longer than that makes a run of its own, so memory follows the longest text.
    """
    column = column.cast(pa.large_string()).fill_null("")  # shares the texts' bytes if none is null
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield row, column[row:end]
        row = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a large_string column without nulls, and where each text starts in them."""
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def find_words(column: pa.Array, for_tokens: bool = False) -> Words:
    """The words of a column that ``slices`` gave.

    With ``for_tokens``, ASCII letters and signs side by side part words too, and capitals that a
    combining mark follows stay, since some marks join small letters only.
    """
    raw, offsets = text_bytes(column)
    data = LOWER[raw]
    if for_tokens:
        marked = np.flatnonzero((raw[1:] == 0xCC) | (raw[1:] == 0xCD))  # U+0300 to U+036F begin so
        data[marked] = raw[marked]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = IN_WORD[data]
    text_start = offsets[:-1][offsets[:-1] < offsets[1:]]  # of texts that aren't empty
    before, after = inside[:-2].copy(), inside[2:].copy()
    before[text_start] = False
    after[text_start[1:] - 1] = False
    if for_tokens:
        kind = LETTER_OR_SIGN[data]
        parted = np.flatnonzero(kind[1:] ^ kind[:-1] == 3)
        after[parted] = before[parted + 1] = False
    starts = np.flatnonzero(inside[1:-1] & ~before)
    ends = np.flatnonzero(inside[1:-1] & ~after) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets),
                 run_hashes(BYTE_VALUES[data], starts, ends))


def char_offsets(data: np.ndarray) -> np.ndarray:
    """For each byte offset, the end included, the number of characters before it."""
    out = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=out[1:])
    return out
