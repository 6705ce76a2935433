"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, base_dir)`` and returns the documents it keeps, with their columns;
the last one returns token sequences. ``run`` writes each stage's result and reads it for the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runscope.llm import decontaminate, packing, quality, repeats, simhash
from runscope.llm.queries import GOOD, remainder
from runscope.llm.store import read, saved


def keep_good_text(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents whose text is likely to be good by the labels of four fifths of the ids."""
    model = quality.fit(docs, read(spark, base_dir, "labels").where(remainder() != 0))
    return docs.where(quality.quality_score(model) >= GOOD)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near duplicates."""
    return simhash.without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, without the passages that documents of smaller id have as well.

    A document that has nothing else goes; ``n_chars`` follows the text.
    """
    cut = repeats.without_passages(docs.withColumn("n_chars", F.length("text").cast("long")), repeats.repeated_passages(docs))
    return cut.where((F.length("text") > 0) | (F.col("n_chars") == 0) | F.col("text").isNull()).withColumn("n_chars", F.length("text").cast("long"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that contain no item of the benchmark."""
    return decontaminate.without_contaminated(docs, read(spark, base_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents' tokens, packed into sequences of 2048."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)


STAGES = [
    ("quality classifier", keep_good_text),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
