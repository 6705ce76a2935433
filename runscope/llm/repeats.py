"""Passages that repeat across documents, found by content-defined chunks and cut out.

Each text is cut into chunks of whole words. A gear hash rolls over the bytes and is looked at where
words end; the text is cut where it is the smallest within ``reach`` words on both sides. A cut so
depends on the words near it alone: text inserted before a passage moves its chunks but does not
change them, and equal passages have equal chunks but for their two ends. Runs of chunks that are long
enough for a passage are matched by a 64-bit digest of their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runscope.llm.store import saved
from runscope.llm.words import BYTE_VALUES, SPACES, Words, char_offsets, find_words, run_hashes, slices

GEAR = (BYTE_VALUES >> np.uint64(32)).astype(np.uint32)
GEAR[list(SPACES)] = GEAR[32]  # a line break where a copy has a blank changes nothing
GEAR_BYTES = 32  # a byte leaves a 32-bit gear hash after 32 shifts


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The gear hash h = (h << 1) + GEAR[byte] after each byte, over the last 32 bytes.

    Hashes over 1, 2, 4, ... 32 bytes are each the sum of two of half the length.
    """
    out, width = GEAR[data], 1
    while width < GEAR_BYTES:
        out[width:] += out[:-width] << np.uint32(width)
        width *= 2
    return out


def cuts(words: Words, reach: int) -> np.ndarray:
    """For each word, whether a chunk ends with it."""
    texts = words.texts()
    hashes = gear_hashes(words.data)[words.ends - 1].astype(np.int64)
    far = np.int64(1) << 40
    hashes[words.ends - words.offsets[texts] < GEAR_BYTES] = far  # its window would reach into the text before
    # texts lie ``reach`` places apart, so that no text sees its neighbours
    place = np.arange(len(texts)) + (texts + 1) * reach
    spread = np.full(len(texts) + (len(words.first) + 1) * reach, far)
    spread[place] = hashes
    smallest = hashes < far
    for k in range(1, reach + 1):
        smallest &= (hashes < spread[place - k]) & (hashes <= spread[place + k])
    last = words.first[1:][np.diff(words.first) > 0] - 1
    smallest[last] = True
    return smallest


def window_texts(column: pa.Array, min_words: int, reach: int) -> Iterator[tuple[np.ndarray, dict[str, np.ndarray]]]:
    """Row numbers and windows of a column of texts; ``start`` and ``end`` are character offsets.

    A window is a run of whole chunks with at least ``min_words`` words: the shortest from each chunk on,
    and the shortest up to each chunk. Together they cover every longer run to both of its ends.
    """
    for row, part in slices(column):
        words = find_words(part)
        if not len(words.starts):
            continue
        last = np.flatnonzero(cuts(words, reach))
        first = np.concatenate([[0], last[:-1] + 1])
        texts, numbers = words.texts()[last], np.arange(len(last))
        until = np.searchsorted(last, first + min_words - 1)
        since = np.searchsorted(first, last - min_words + 1, side="right") - 1
        onward = (until < len(last)) & (texts[np.minimum(until, len(last) - 1)] == texts)
        back = (since >= 0) & (texts[since] == texts) & (until[since] != numbers)  # the others are there already
        a, b = np.concatenate([numbers[onward], since[back]]), np.concatenate([until[onward], numbers[back]])
        texts, first, last = texts[a], first[a], last[b]
        chars = char_offsets(words.data)
        base = chars[words.offsets[texts]]
        yield row + texts, {
            "word": (first - words.first[texts]).astype(np.int32), "n_words": (last - first + 1).astype(np.int32),
            "start": (chars[words.starts[first]] - base).astype(np.int32),
            "end": (chars[words.ends[last]] - base).astype(np.int32),
            "digest": run_hashes(words.hashes, first, last + 1).view(np.int64)}


def windows(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = 25, reach: int = 3) -> DataFrame:
    """One row per window: the document's id, a checksum of its text, and the window's first word, size, place, digest."""
    id_type = docs.schema[doc_id].dataType
    schema = T.StructType([T.StructField("id", id_type), T.StructField("crc", T.LongType())]
                          + [T.StructField(c, T.IntegerType()) for c in ("word", "n_words", "start", "end")]
                          + [T.StructField("digest", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, found in window_texts(batch.column(2), min_words, reach):
                take = pa.array(rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(take), batch.column(1).take(take), *map(pa.array, found.values())],
                    names=schema.names)

    return docs.select(F.col(doc_id).alias("id"), F.crc32(text).alias("crc"), F.col(text)).mapInArrow(run, schema)


def repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      min_words: int = 25, reach: int = 3) -> DataFrame:
    """Passages of a document that an earlier document (by id) has as well.

    Returns ``doc_id``, ``text_crc32``, ``start``, ``end`` (character offsets, end exclusive),
    ``n_words`` and ``first_doc_id``, the smallest id that has a window of the passage. Each word of a
    passage lies in a run of at least ``min_words`` words that stand in the same order in one document
    of smaller id; stock phrases from here and there make no passage. The partial chunks at its two
    ends, some 5 to 12 words each, are not counted, so ``min_words`` of 25 finds repeats of more than
    50 words. A stretch of one word over and over has no cuts inside and is found only as a whole.

    The smallest id keeps its text, repeats inside one document included. Rows of equal id count as
    one document. Rows without an id come last, in the order of their texts' checksums, and are documents of
    their own unless their texts are equal; ``first_doc_id`` is null where only such have the passage. Null and empty texts, and an empty
    table, have no passages. Equal rows yield equal passages, once. Other columns are ignored.
    """
    parts = saved(windows(docs, doc_id, text, min_words, reach), "windows")
    unnamed = F.when(F.col("id").isNull(), F.col("crc"))
    owners = (parts.groupBy("digest")
              .agg(F.min("id").alias("owner"), F.max("id").alias("last"), F.min(unnamed).alias("owner_crc"), F.max(unnamed).alias("last_crc"))
              .where("owner < last or owner_crc < last_crc or (owner is not null and owner_crc is not null)")
              .select("digest", "owner", "owner_crc"))
    first = F.col("id").eqNullSafe(F.col("owner")) & (F.col("id").isNotNull() | (F.col("crc") == F.col("owner_crc")))
    repeats = (parts.join(owners, "digest").where(~first)
               .select("id", "crc", "word", (F.col("word") + F.col("n_words")).alias("until"), "start", "end", "owner"))
    # windows that overlap or touch are one passage
    order = Window.partitionBy("id", "crc").orderBy("word", "until")
    before = F.max("until").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (repeats.withColumn("apart", F.coalesce(F.col("word") > before, F.lit(True)).cast("int"))
            .withColumn("passage", F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("id", "crc", "passage")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"),
                 (F.max("until") - F.min("word")).cast("long").alias("n_words"), F.min("owner").alias("first_doc_id"))
            .select(F.col("id").alias("doc_id"), F.col("crc").alias("text_crc32"), "start", "end", "n_words",
                    "first_doc_id"))


def without_passages(docs: DataFrame, passages: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the given passages cut out of their texts; all other columns and rows stay as they are.

    ``passages`` is what ``repeated_passages`` returns. A text that is a repeat as a whole becomes empty.
    """
    spans = (passages.groupBy("doc_id", "text_crc32")
             .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")))
    whole = docs.select(F.struct("*").alias("doc"))  # apart from the columns beside it
    body = F.col("doc")[text]
    joined = whole.join(spans, F.col("doc")[doc_id].eqNullSafe(F.col("doc_id")) & (F.crc32(body) == F.col("text_crc32")), "left")
    # what stays lies between the end of one passage and the start of the next
    begins = F.concat(F.array(F.lit(0)), F.col("spans.end"))
    ends = F.concat(F.col("spans.start"), F.array(F.length(body)))
    kept = F.array_join(F.zip_with(begins, ends, lambda a, b: F.substring(body, a + 1, b - a)), "")
    cut = F.when(F.col("spans").isNull(), body).otherwise(F.trim(kept))
    return joined.select(*[cut.alias(c) if c == text else F.col("doc")[c].alias(c) for c in docs.columns])
