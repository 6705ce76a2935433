"""The operators applied to whole tables of a folder; each query takes ``(spark, base_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runscope.llm import bpe, decontaminate, html_text, katz, neighbours, packing, perspectives, quality, repeats, sharding, simhash
from runscope.llm.store import read

SHARDS = 16
GOOD = 0.3


def remainder(doc_id: str = "doc_id") -> Column:
    """Which fifth of the documents a row belongs to, by its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5, F.lit(0))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages of documents that documents of smaller id have as well."""
    return repeats.repeated_passages(read(spark, base_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's SimHash and the smallest id among its near duplicates."""
    found = simhash.near_duplicates(read(spark, base_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return neighbours.nearest(read(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(read(spark, base_dir, "documents"), file, end_id=1).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset")


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that contain items of the benchmark."""
    return decontaminate.contaminated(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard of each document, its place there, and its shard if there were one more."""
    docs = sharding.assign_shards(read(spark, base_dir, "documents"), sharding.grown_tree(SHARDS))
    docs = sharding.assign_shards(docs, sharding.grown_tree(SHARDS + 1), shard="grown_shard")
    return sharding.number_rows_in_shards(docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("key").alias("law"), "shard", "grown_shard")).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of each web page."""
    pages = read(spark, base_dir, "pages")
    return (pages.select("page_id", "url", html_text.extract(html_text.fit(pages)).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def conversation_perspectives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each conversation once per participant, with that speaker as the assistant."""
    return perspectives.rotate_perspectives(read(spark, base_dir, "conversations"))


def document_likelihood(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's log10 probability under a backoff model learned from four fifths of the ids."""
    scored = katz.score(read(spark, base_dir, "documents"), learn=remainder() != 1)
    return scored.select("doc_id", (remainder() == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's chance of being good, learned from the labels of four fifths of the ids."""
    docs, labels = read(spark, base_dir, "documents"), read(spark, base_dir, "labels")
    model = quality.fit(docs, labels.where(remainder() != 0))
    scored = docs.select("doc_id", (remainder() == 0).alias("held_out"), quality.quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text that these decode to."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    coded = bpe.decode(bpe.encode(read(spark, base_dir, "documents"), file), file)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("text", 256).alias("decoded_sha256"))
