"""Byte-pair encoding, Merkle proofs and hard negatives against plain versions, on small made-up rows."""

from __future__ import annotations

import math
import os
import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from runscope.llm import bpe, hard_negatives, manifest


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


# --- encoding

def test_encoding_and_decoding_equal_the_tokenizer(spark, tokenizer_file):
    r, signs = random.Random(3), "aAbBtTsS  '-.é́ßΣ1२日<|\n\t\xa0İſ"
    # made-up texts; the second line holds special tokens spelled out
    texts = [None, "", " \n\t", "aaaaaaa aaa AAAA", "x's 's ''s it's", "lo" * 3000, "日本語" * 200,
             "a<|endoftext|>b <|startoftext|>", "<|endoftext|><|endoftext|>", "<|endoftext"]
    texts += ["".join(r.choice(signs) for _ in range(r.randrange(60))) for _ in range(800)]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, ids string, doc string")
    found = {x.doc_id: x for x in bpe.decode(bpe.encode(docs, tokenizer_file), tokenizer_file).collect()}
    library = Tokenizer.from_file(tokenizer_file)
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert (found[i].ids, found[i].text) == (ids, library.decode(ids, skip_special_tokens=False)), repr(text)


def test_encoding_keeps_repeated_rows_and_those_without_id(spark, tokenizer_file):
    docs = spark.createDataFrame([(None, "one"), (None, "one"), (1, "one")], "doc_id long, text string")
    assert bpe.encode(docs, tokenizer_file).groupBy("ids").count().collect()[0]["count"] == 3
    assert bpe.decode(bpe.encode(docs.limit(0), tokenizer_file), tokenizer_file).count() == 0
    none = spark.createDataFrame([(1, None), (2, [])], "doc_id long, ids array<int>")
    assert [r.text for r in bpe.decode(none, tokenizer_file).collect()] == ["", ""]


# --- proofs

def H(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """The root, and each node's siblings left and right of it at every level."""
    paths, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, w in enumerate(place):
            first = w - w % 3
            paths[i].append(("".join(nodes[first:w]), "".join(nodes[w + 1:first + 3])))
            place[i] = w // 3
        nodes = [H(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


@pytest.mark.parametrize("levels", [1, 8])
def test_proofs_equal_a_plain_tree_and_show_changed_rows(spark, levels):
    sizes = {None: 1, "": 2, "a": 31, "z": 9, "é": 3}  # in the order of their bytes
    rows = [(i * 7 % 46, s, f"text {i}" if i % 5 else None) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame([(*r, "other") for r in rows], "doc_id long, source string, text string, leaf string").repartition(3)
    changed = F.when(F.col("doc_id") % 4 == 0, F.lit("changed")).otherwise(F.col("text"))
    leaf = [manifest.row_digest(F.col("doc_id"), t) for t in (F.col("text"), changed)]
    found = {r.doc_id: r for r in manifest.proofs(docs, *leaf, levels=levels).collect()}

    def plain_leaf(i, text):
        return H(f"{len(str(i))}:{i}", "-" if text is None else f"{len(text.encode())}:{text}")
    groups = [sorted(r for r in rows if r[1] == s) for s in sizes]
    trees = [plain_tree([plain_leaf(i, t) for i, _, t in g]) for g in groups]
    root, above = plain_tree([subroot for subroot, _ in trees])
    assert len(found) == len(rows)
    for group, (subroot, paths), top in zip(groups, trees, above):
        for (i, _, text), path in zip(group, paths):
            node = plain_leaf(i, "changed" if i % 4 == 0 else text)
            for left, right in path + top:
                node = H(left, node, right)
            assert tuple(found[i]) == (i, plain_leaf(i, text), subroot, root, H(*[a + b for a, b in path + top]), node, i % 4 != 0)


def test_proofs_of_one_row_repeated_rows_and_no_rows(spark):
    rows = spark.createDataFrame([(1, "a")], "doc_id long, source string")
    leaf = manifest.row_digest(F.col("doc_id"))
    only = manifest.proofs(rows, leaf, leaf).first()
    assert only.leaf == only.subroot == only.root == only.folded_root and only.verified and only.proof_sha256 == H()
    repeated = manifest.proofs(rows.union(rows).union(spark.createDataFrame([(None, None)], rows.schema)), leaf, leaf).collect()
    assert len(repeated) == 3 and all(r.verified for r in repeated)
    assert manifest.proofs(rows.limit(0), leaf, leaf).count() == 0


# --- hard negatives

def plain_negatives(rows, anchors, positives=5, negatives=10):
    out = []
    for a, label, v in rows:
        if a not in anchors:
            continue
        ranked = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, other, w in rows)
        for score, i, _ in [x for x in ranked if x[2] == label and x[1] != a][:positives]:
            fits = [x for x in ranked if x[2] != label and -30 * score <= -100 * x[0] <= -90 * score]
            out += [(a, i, n + 1, x[1], -score, -x[0]) for n, x in enumerate(fits[:negatives])]
    return sorted(out)


@pytest.mark.parametrize("spread, copies", [(1.0, 0), (0.15, 0), (0.4, 400)])
def test_hard_negatives_equal_a_full_search(spark, spread, copies):
    r = random.Random(copies)
    centres = [[r.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    vectors = [[x + r.gauss(0, spread) for x in centres[i % 5]] for i in range(900)]
    vectors[100:100 + copies] = [vectors[0]] * copies  # one vector under many labels
    rows = [(i, r.randrange(4), v) for i, v in enumerate(vectors)]
    odd = [(2000, None, vectors[1]), (2001, 1, None), (2002, 1, [math.nan] * 6), (2003, 1, [math.inf] * 6), (2004, 1, [1.0]),
           (2005, 1, [None] * 6), (None, 1, vectors[2]), (2006, 1, [])]
    table = spark.createDataFrame([(*x, 0) for x in rows + odd + rows[:20]], "vec_id long, label int, embedding array<double>, rank int")
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 90 == 0)
    whole = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows]
    assert sorted(map(tuple, found.collect())) == plain_negatives(whole, range(0, 900, 90))


def test_hard_negatives_of_few_rows(spark):
    schema = "vec_id long, label int, embedding array<double>"
    rows = spark.createDataFrame([(0, 1, [1.0, 0.0]), (1, 1, [1.0, 0.0]), (2, 2, [0.5, 0.0]), (3, 2, [1.0, 0.0])], schema)
    found = hard_negatives.hard_negatives(rows, F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, 65536, 32768)]
    assert hard_negatives.hard_negatives(rows.limit(0), F.lit(True)).count() == 0
    # a negative score has no window, a zero score one of zero alone
    away = spark.createDataFrame([(0, 1, [1.0, 0.0]), (1, 1, [-1.0, 0.0]), (2, 1, [0.0, 1.0]), (3, 2, [0.0, 2.0])], schema)
    assert [r[1] for r in hard_negatives.hard_negatives(away, F.col("vec_id") == 0).collect()] == [2]
