"""Ranked search in the code and notes of SQL scripts and notebooks, through an inverted index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runscope.functions import json as J


def words(text: Column) -> Column:
    """The longest runs of letters, digits and underscores, in small letters."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{Nd}_]+)"), F.lit(1))


def code_text(properties="properties") -> Column:
    """A script's query, or the sources of all cells of a notebook with line breaks between; missing parts are empty."""
    v = J.parse(properties)
    none = F.array().cast("array<variant>")

    def source(cell):
        lines = F.transform(F.coalesce(J.array_at(cell, "$.source"), none), lambda x: F.coalesce(J.string_at(x, "$"), F.lit("")))
        return F.coalesce(J.string_at(cell, "$.source"), F.array_join(lines, ""))

    return (F.when(F.col("kind") == "sqlScripts", F.coalesce(J.string_at(v, "$.content.query"), F.lit("")))
            .otherwise(F.array_join(F.transform(F.coalesce(J.array_at(v, "$.cells"), none), source), "\n")))


def code_index(artifacts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one row per artifact with the number of its words, one row per artifact and word with its occurrences)."""
    texts = artifacts.where(F.col("kind").isin("sqlScripts", "notebooks")).select("id", "kind", "name", words(code_text()).alias("words"))
    sizes = texts.select("id", "kind", "name", F.size("words").cast("long").alias("n_words"))
    return sizes, texts.select("id", F.explode("words").alias("word")).groupBy("word", "id").agg(F.count(F.lit(1)).alias("occurrences"))


def search_code(sizes: DataFrame, postings: DataFrame, text: str) -> DataFrame:
    """The artifacts that have at least one word of ``text``, with their BM25 score.

    ``sizes`` and ``postings`` are what ``code_index`` returns. Rare words count more, as do repeated ones, less so
    in long texts.
    """
    wanted = sizes.sparkSession.range(1).select(F.explode(F.array_distinct(words(F.lit(text)))).alias("word"))
    wanted = [r.word for r in wanted.collect()]
    hits = postings.where(F.col("word").isin(wanted))
    having = hits.groupBy("word").agg(F.count(F.lit(1)).alias("having"))
    all_ = sizes.agg(F.count(F.lit(1)).alias("artifacts"), F.avg("n_words").alias("mean"))
    rarity = F.log(1 + (F.col("artifacts") - F.col("having") + 0.5) / (F.col("having") + 0.5))
    often = F.col("occurrences") * 2.2 / (F.col("occurrences") + 1.2 * (0.25 + 0.75 * F.col("n_words") / F.col("mean")))
    weights = having.withColumns({c: all_.select(c).scalar() for c in all_.columns})
    return (hits.join(weights, "word").join(sizes, "id").groupBy("id", "kind", "name").agg(F.sum(rarity * often).alias("score")))
