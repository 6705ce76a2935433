"""The queries' columns, and texts and pages that once were read together with what stands beside them."""

from __future__ import annotations

import os
import zlib

import pytest

from runscope.llm import html_text, quality, queries, repeats

COLUMNS = {
    queries.near_duplicate_documents: "doc_id long, fingerprint string, component_id long",
    queries.nearest_embeddings: "query_id long, rank int, vec_id long, score double",
    queries.packed_documents: "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long",
    queries.sharded_documents: "doc_id long, size long, text_crc32 long, law string, shard int, slot long, grown_shard int",
    queries.page_texts: "page_id long, url string, text string, n_chars long",
    queries.document_likelihood: "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    queries.document_quality: "doc_id long, held_out boolean, score double, predicted int",
    queries.encoded_documents: "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string",
}


@pytest.mark.parametrize("query", COLUMNS, ids=lambda q: q.__name__)
def test_columns(spark, query):
    found = query(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    assert [f"{name} {kind.replace('bigint', 'long')}" for name, kind in found.dtypes] == COLUMNS[query].split(", ")


def test_a_text_reads_alike_after_any_other():
    import pyarrow as pa
    alone, *others = ([*quality.statistics(pa.array([*before, "- one two"]))[-1]] for before in ([], ["Hello"], ["Hello."], ["", "!!"]))
    assert others == [alone] * 3


def test_text_after_a_marked_article_is_left_out():
    scores = {k: -0.5 for k in html_text.COMMON_TAGS | {html_text.OTHER_TAG}} | {html_text.WORD: 3.0, html_text.LINKED: -3.0}
    # made-up page
    page = ("<body><p>Published by someone on a day</p><h1>The title</h1><article><p>" + "Some words of the text. " * 9
            + "</p></article><p>All rights reserved by the people who made this page and all others</p></body>")
    assert html_text.main_text(page, scores) == "The title " + " ".join(["Some words of the text."] * 9)


def test_rows_without_an_id_are_documents_of_their_own(spark):
    from tests.llm.test_corpus_operators import prose
    passage = prose(1, 100)
    texts = [f"{prose(i, 80)} {passage} {prose(i + 50, 80)}" for i in range(2, 5)]
    docs = spark.createDataFrame([(None, t) for t in [*texts, texts[0]]], "doc_id long, text string")
    found = repeats.repeated_passages(docs).collect()
    assert len(found) == 2 and {(r.doc_id, r.first_doc_id) for r in found} == {(None, None)}
    left = [r.text for r in repeats.without_passages(docs, repeats.repeated_passages(docs)).collect()]
    first = min(texts, key=lambda t: zlib.crc32(t.encode()))  # keeps the passage, in all of its copies
    assert sorted(t for t in left if t in texts) == [first] * (2 if first == texts[0] else 1)
    named = docs.union(spark.createDataFrame([(7, texts[1])], docs.schema))
    assert {r.first_doc_id for r in repeats.repeated_passages(named).collect()} == {7}
