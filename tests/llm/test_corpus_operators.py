"""The corpus operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from runscope.llm import (decontaminate, html_text, katz, neighbours, packing, perspectives, quality, repeats, sharding,
                          simhash)

SCHEMA = "doc_id long, text string, _id string, id string, spans string, start string"  # columns named as inner ones


def prose(seed: int, n: int, size: int = 400) -> str:
    """Made-up text of n words."""
    r = random.Random(seed)
    return " ".join("".join(chr(97 + ord(c) % 26) for c in f"{r.randrange(size) * 7919:x}") for _ in range(n))


def docs_of(spark, texts):
    """Documents numbered from 0; a pair gives its own id."""
    rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame([(*r, "x", "y", "z", "s") for r in rows], SCHEMA)


ODD = [(None, "no id"), (None, None), (3, None), (4, ""), (5, " \n\t "), (6, "one"), (6, "one"), (6, "two"), (7, "ß İ 日本 \x00")]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


# --- repeated passages

def test_repeated_passages_are_found_wherever_they_lie_and_cut_out(spark):
    passage = prose(1, 60)
    texts = [prose(i, 150 + i) for i in range(10, 30)]
    texts[4] += "\n" + passage
    texts[9] = passage + " " + texts[9]
    texts[15] = texts[15][:300] + " " + passage.replace(" ", "\n") + " " + texts[15][300:]
    short = prose(2, 12)
    texts[6], texts[7] = f"{texts[6]} {short}", f"{short} {texts[7]}"
    docs = docs_of(spark, texts)
    found = repeats.repeated_passages(docs)
    rows = found.collect()
    assert sorted((r.doc_id, r.first_doc_id) for r in rows) == [(9, 4), (15, 4)]
    for r in rows:
        assert " ".join(texts[r.doc_id][r.start:r.end].split()) in passage and r.n_words >= 25
    cut = {r.doc_id: r.text for r in repeats.without_passages(docs, found).collect()}
    assert all(cut[i] == t for i, t in enumerate(texts) if i not in (9, 15))
    assert len(cut[15].split()) < len(texts[15].split()) - 25


def test_repeated_passages_of_odd_rows(spark):
    text = prose(5, 80)
    docs = docs_of(spark, [*ODD, (1, text), (1, text), (2, text), (2, text), (None, text)])
    found = repeats.repeated_passages(docs)
    assert sorted((str(r.doc_id), r.first_doc_id) for r in found.collect()) == [("2", 1), ("None", 1)]
    cut = repeats.without_passages(docs, found)
    assert cut.columns == docs.columns and cut.count() == docs.count()
    assert Counter(r.text for r in cut.where("text like '%' and length(text) > 100").collect()) == {text: 2}
    assert repeats.repeated_passages(docs.limit(0)).count() == 0


def test_phrases_of_several_documents_are_no_repeated_passage(spark):
    words = prose(3, 120, size=4000).split()
    # each earlier document has 24 words in a row; together they have all phrases of the last one
    texts = [f"{prose(100 + i, 20)} {' '.join(words[i:i + 24])} {prose(300 + i, 20)}" for i in range(0, 97, 3)]
    docs = docs_of(spark, [*texts, " ".join(words)])
    assert repeats.repeated_passages(docs).where(F.col("doc_id") == len(texts)).count() == 0


def test_a_repeat_is_found_up_to_its_outermost_chunks(spark):
    passage = prose(4, 70, size=4000)
    texts = [f"{prose(20 + i, 40)} {passage} {prose(60 + i, 40)}" for i in range(12)] + ["again " * 60, "again " * 60]
    rows = {r.doc_id: r for r in repeats.repeated_passages(docs_of(spark, texts)).collect()}
    assert sorted(rows) == [*range(1, 12), 13] and rows[13].n_words == 60
    for i in range(1, 12):
        cut = texts[i][rows[i].start:rows[i].end]
        assert cut in passage and len(cut.split()) == rows[i].n_words >= 70 - 2 * 13


# --- near duplicates by SimHash

def test_near_duplicate_groups_match_all_pairs(spark):
    r = random.Random(3)
    texts = [prose(i, 300) for i in range(40)]
    for i in range(60):
        words = texts[r.randrange(len(texts))].split()
        words[r.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    docs = docs_of(spark, [(i + 100, t) for i, t in enumerate(texts)] + ODD)
    rows = [r for r in simhash.near_duplicates(docs).collect()]
    prints = [r.fingerprint for r in rows]
    groups = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if ((prints[i] ^ prints[j]) & (2**64 - 1)).bit_count() <= 4:
                a, b = groups[i], groups[j]
                groups = [b if g == a else g for g in groups]
    least = {g: min((r.doc_id for r, h in zip(rows, groups) if h == g and r.doc_id is not None), default=None) for g in set(groups)}
    assert len(rows) == docs.count() and len(set(groups)) < 60
    assert all(r.component_id == least[g] for r, g in zip(rows, groups))
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {*least.values(), None}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_fingerprint_is_the_majority_of_shingle_hashes():
    import xxhash
    text = "The quick\tbrown FOX jumps over the quick brown fox jumps Ä"
    words = "the quick brown fox jumps over the quick brown fox jumps Ä".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(len(words) - 3)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) == want
    assert simhash.fingerprint(" \n") == simhash.fingerprint(None) == 0
    assert simhash.fingerprint("Two words") == xxhash.xxh64_intdigest(b"two words", 42)


def test_gray_index_finds_all_pairs_also_in_a_dense_group():
    random_ = np.random.default_rng(1)
    centre = random_.integers(0, 2**63, 30, dtype=np.uint64)
    flips = np.uint64(1) << random_.integers(0, 64, (3, 900), dtype=np.uint64)
    values = np.unique(np.repeat(centre, 30) ^ flips[0] ^ flips[1] ^ flips[2])
    index = simhash.GrayIndex(values)
    found = set(zip(*(x.tolist() for x in index.later_within(0, len(values), 4))))
    near = np.bitwise_count(index.values[:, None] ^ index.values) <= 4
    assert found == {(i, j) for i, j in zip(*(x.tolist() for x in np.nonzero(near))) if i < j}


def test_large_groups_are_searched_in_parts(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PART", 50)
    values = sorted({1 << a | 1 << b for a in range(40) for b in range(40)})  # all within 4 bits of each other
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "fingerprint long")).collect()
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a, b in links:
        root[find(a)] = find(b)
    assert len({find(v) for v in values}) == 1 and len(links) < 40 * len(values)


# --- nearest neighbours

def vectors_of(spark, vectors, ids=None):
    rows = [(i, v) for i, v in zip(ids or range(len(vectors)), vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>")


@pytest.mark.parametrize("lengths", [False, True])
def test_nearest_against_brute_force(spark, lengths):
    random_ = np.random.default_rng(2)
    x = random_.normal(size=(800, 32))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    if lengths:
        x *= random_.uniform(0.5, 2, (800, 1))
    x = x.astype(np.float32)
    x[700:] = x[5]  # a hot vector
    rows = vectors_of(spark, x.tolist())
    found = defaultdict(list)
    for r in neighbours.nearest(rows, F.col("vec_id") % 20 == 0, k=10).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    hits = 0
    for q in range(0, 800, 20):
        scores = x.astype(float) @ x[q].astype(float)
        want = [i for i in np.lexsort((np.arange(800), -scores)) if i != q][:10]
        assert len(found[q]) == 10 and all(abs(scores[i] - s) < 1e-12 for i, s in found[q])
        hits += len(set(want) & {i for i, _ in found[q]})
    assert hits >= 0.9 * 400


def test_nearest_with_odd_vectors(spark):
    rows = vectors_of(spark, [[1.0, 0.0], [1.0, 0.0], None, [0.0, 0.0], [float("nan"), 1.0], [None, 1.0], [1.0], [0.5, 0.5], [1.0, 0.0]],
                      [0, 1, 2, 3, 4, 5, 6, 7, 1])
    found = neighbours.nearest(rows, F.lit(True), k=5).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r["rank"], r.vec_id, r.score) for r in found] == [
        (0, 1, 1, 1.0), (0, 2, 7, 0.5), (1, 1, 0, 1.0), (1, 2, 7, 0.5), (7, 1, 0, 0.5), (7, 2, 1, 0.5)]
    assert neighbours.nearest(rows.limit(0), F.lit(True)).count() == 0


def test_each_search_gets_all_neighbours_it_can_have(spark):
    random_ = np.random.default_rng(5)
    few = vectors_of(spark, random_.normal(size=(15, 64)).tolist())
    assert Counter(r.query_id for r in neighbours.nearest(few, F.lit(True)).collect()) == {i: 14 for i in range(15)}
    dense = random_.normal(size=64) + 0.01 * random_.normal(size=(60, 64))
    far = vectors_of(spark, [(-dense[0]).tolist(), *dense.tolist()])
    found = neighbours.nearest(far, F.col("vec_id") == 0).orderBy("rank").collect()
    x = np.array([-dense[0], *dense], dtype=np.float32).astype(float)
    assert [r.vec_id for r in found] == (np.argsort(-(x[1:] @ x[0]))[:20] + 1).tolist()


def test_a_pair_compared_twice_counts_once():
    x = np.random.default_rng(6).normal(size=(200, 64))
    ids, best = np.arange(200), neighbours.Best(20)
    best.add(ids, x, ids, x)
    for i in range(200):
        best.add(ids[i:i + 1], x[i:i + 1], ids, x)
    search, found, _ = best.result()
    assert len(set(zip(search.tolist(), found.tolist()))) == len(search) == 200 * 20


# --- packing

def test_packing_is_exact_and_nearly_full(spark, tokenizer_file):
    r = random.Random(4)
    texts = [prose(i, r.choice([0, 3, 50, 400, 3000])) for i in range(200)] + [t for _, t in ODD] + ["a <|endoftext|> b"]
    docs = docs_of(spark, texts)
    pieces = packing.pack(docs, tokenizer_file, end_id=1).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for i, text in enumerate(texts):
        parts = sorted(by_doc[i], key=lambda p: p.start)
        ids = np.frombuffer(b"".join(bytes(p.ids) for p in parts), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert all(p.doc_tokens == len(ids) for p in parts)
        assert [p.start for p in parts] == np.cumsum([0, *(len(p.ids) // 4 for p in parts[:-1])]).tolist()
    total = 0
    for parts in by_sequence.values():
        parts.sort(key=lambda p: p.offset)
        sizes = [len(p.ids) // 4 for p in parts]
        assert [p.offset for p in parts] == np.cumsum([0, *sizes[:-1]]).tolist() and sum(sizes) <= 2048
        total += sum(sizes)
    assert total > 0.95 * 2048 * (len(by_sequence) - 1)
    assert packing.pack(docs.limit(0), tokenizer_file, end_id=1).count() == 0


def test_packing_keeps_repeated_rows(spark, tokenizer_file):
    pieces = packing.pack(docs_of(spark, ODD), tokenizer_file, end_id=1).collect()
    assert Counter(p.doc_id for p in pieces) == Counter(i for i, _ in ODD)


# --- benchmark decontamination

def test_contaminated_documents_match_brute_force(spark):
    items = [prose(i, n) for i, n in enumerate([30, 30, 45, 20, 3, 7])]
    edited = items[2].split()
    edited[0] = "other"
    texts = [prose(i, 200) for i in range(100, 130)]
    texts[1] += f"\n{items[0].upper()}"
    texts[2] = f"{items[1]} {texts[2]}"
    texts[3] = f"{texts[3]} {' '.join(edited)} {texts[4]}"
    texts[5] += " " + " ".join(items[0].split()[:15])  # half an item is not enough
    texts[6] += " " + items[5]
    texts += [" ".join(items[2].split()[:n]) for n in (44, 38, 37, 20)]  # shorter than the item
    benchmark = spark.createDataFrame([*enumerate(items), (90, None), (91, ""), (92, items[1])], "item_id long, text string")
    docs = docs_of(spark, [*texts, *((i and i + 1000, t) for i, t in ODD)])

    def similarity(a, b):
        n = min(5, len(b))
        x, y = (Counter(tuple(w[i:i + n]) for i in range(len(w) - n + 1)) for w in (a, b))
        return sum((x & y).values()) / sum((x | y).values())

    want = set()
    for d, text in enumerate(texts):
        words = text.lower().split()
        for i, item in [*enumerate(items), (92, items[1])]:
            item = item.split()
            best = max(similarity(words[k:k + len(item)], item) for k in range(max(1, len(words) - len(item) + 1)))
            if best >= 0.8:
                want.add((d, i, round(best, 9)))
    rows = decontaminate.contaminated(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id, round(r.similarity, 9)) for r in rows} == want and len(want) >= 5
    assert {(30, 2), (31, 2)} <= {(d, i) for d, i, _ in want}
    row = next(r for r in rows if r.doc_id == 1 and r.item_id == 0)
    assert texts[1][row.start:row.end] == items[0].upper()
    kept = decontaminate.without_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == docs.count() - len({d for d, _, _ in want})
    assert decontaminate.contaminated(docs, benchmark.limit(0)).count() == 0
    assert decontaminate.contaminated(docs.limit(0), benchmark).count() == 0


def test_a_large_benchmark_is_searched_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 500)
    items = [prose(i, 25) for i in range(12)]
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    rows = decontaminate.contaminated(docs_of(spark, items), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == {(i, i) for i in range(12)}


def test_documents_without_an_id_are_kept_or_dropped_one_by_one(spark):
    item, texts = prose(1, 30), [prose(i, 100) for i in range(10, 14)]
    benchmark = spark.createDataFrame([(0, item)], "item_id long, text string")
    docs = docs_of(spark, [(None, f"{texts[0]} {item}"), (None, texts[1]), (None, None), (7, texts[2]), (7, item)])
    kept = decontaminate.without_contaminated(docs, benchmark)
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([(None, texts[1]), (None, None), (7, texts[2])])
    docs = docs_of(spark, [(None, texts[0]), (None, texts[0]), (None, texts[1]), (None, texts[2]), (5, texts[2]), (5, texts[3])])
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([(None, texts[0]), (None, texts[1]), (5, texts[2]), (5, texts[3])])


def test_cutting_passages_keeps_documents_without_text(spark):
    docs = docs_of(spark, [None, "", prose(1, 80), prose(2, 80)])
    assert {r.doc_id for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()} == {0, 1, 2, 3}


# --- sharding

def test_one_more_shard_takes_rows_only_into_itself(spark):
    rows = spark.range(20000).withColumnRenamed("id", "doc_id")
    placed = sharding.assign_shards(rows, sharding.grown_tree(16))
    placed = sharding.assign_shards(placed, sharding.grown_tree(17), shard="grown").collect()
    assert {r.grown for r in placed if r.grown != r.shard} == {16}
    sizes = Counter(r.shard for r in placed)
    assert len(sizes) == 16 and max(sizes.values()) < 1.2 * 20000 / 16 and min(sizes.values()) > 0.8 * 20000 / 16


def test_a_changed_weight_moves_rows_only_in_or_out_of_its_subtree(spark):
    before, after = sharding.grown_tree(16), sharding.grown_tree(16)
    after.children[0].children[0].children[0].capacity = 3.0  # shard 0, in the region of shards 0 to 3
    rows = sharding.assign_shards(sharding.assign_shards(spark.range(20000), before, key="id"), after, key="id", shard="later").collect()
    moved = [(r.shard, r.later) for r in rows if r.shard != r.later]
    assert moved and all(b < 4 for _, b in moved)
    assert 0.12 < sum(r.later == 0 for r in rows) / len(rows) < 0.22  # 3 of 18


def test_slots_have_no_gaps(spark):
    rows = sharding.assign_shards(docs_of(spark, [*ODD, *map(str, range(300))]), sharding.grown_tree(16))
    numbered = sharding.number_rows_in_shards(rows.select("doc_id", "text", "shard")).collect()
    assert len(numbered) == 309
    for shard in {r.shard for r in numbered}:
        slots = sorted(r.slot for r in numbered if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert len({r.shard for r in numbered if r.doc_id == 6}) == 1


# --- page texts

# Made-up pages.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><nav><a href="/a">Home</a> <a href="/b">News</a></nav>
<div class="ad">Buy this now.</div><article><header><h1>A title &amp; more</h1></header><p>First <b>par</b>agraph
of the   story &lt;here&gt;.<script>var a = "</p>";</script><p>Second one.<br>A line.<aside>Not this</aside>
<form>Name <input name=x></form><div id="comments"><p>Nice!</p></div></article><footer>&copy; us</footer></body></html>"""
PLAIN = """<body><header>Our site</header><ul class=menu><li><a>Home</a><li><a>More</a></ul><div><h2>The title of it</h2>
<p>A long enough paragraph of plain text to win.</p><p>And one more paragraph with words.</p></div>
<ul><li><a href=x>Other</a></li><li><a href=y>Link</a></li></ul><section class="comments">Great read, thank you all</section></body>"""


def test_main_text_of_pages(spark):
    pages = spark.createDataFrame([(0, PAGE), (1, PLAIN), (2, None), (3, ""), (4, "no tags & 1 < 2"), (5, "<p"), (6, "<nav>Menu</nav>"),
                                   *[(7 + i, PAGE) for i in range(20)]], "page_id long, html string")
    scores = html_text.fit(pages)
    found = {r.page_id: r.text for r in pages.select("page_id", html_text.extract(scores).alias("text")).collect()}
    assert found[0] == found[7] == "A title & more First paragraph of the story <here>. Second one. A line."
    assert found[1] == "The title of it A long enough paragraph of plain text to win. And one more paragraph with words."
    assert found[2] == found[3] == found[6] == "" and found[4] == "no tags & 1 < 2"
    empty = pages.limit(0)
    assert empty.select(html_text.extract(html_text.fit(empty))).count() == 0


@pytest.mark.parametrize("names", ["siteHeader", "header", "page-header", "sideBar", "adBox top", "cookie_notice", "Copyright"])
def test_named_elements_beside_the_text_are_left_out(names):
    scores = {k: -0.5 for k in html_text.COMMON_TAGS | {html_text.OTHER_TAG}} | {html_text.WORD: 3.0, html_text.LINKED: -3.0}
    page = f'<div class="{names}">Words that are not the text</div><div class="post-header">Title</div><p>The text of this page</p>'
    assert html_text.main_text(page, scores) == "Title The text of this page"


# Made-up pages whose main text lies outside their <article> elements.
@pytest.mark.parametrize("others", [
    '<ol class="comment-list"><li><article><p>Great read, thank you</p></article></li></ol>',
    '<hr><ul><li><a href=x>More</a></li><li><a href=y>And more</a></li></ul><article><h3><a href=z>Next story</a></h3></article>'])
def test_a_main_text_beside_small_articles_is_kept(others):
    scores = {k: -0.5 for k in html_text.COMMON_TAGS | {html_text.OTHER_TAG}} | {html_text.WORD: 1.0, html_text.LINKED: -1.0}
    text = prose(1, 80)
    assert html_text.main_text(f"<body><div><p>{text}</p></div>{others}</body>", scores) == text


# Made-up parts of an article.
@pytest.mark.parametrize("part, kept", [
    ('<section id="related-work">', True), ('<h2 id="search-index">', True), ('<div id="social-history">', True),
    ('<section id="search">', True), ('<h3 id="notices">', True), ('<div id="comments">', False),
    ('<div class="share-buttons">', False), ('<div class="wide commentList">', False), ('<section class="related-posts">', False),
    ('<section id="comments">', False), ('<div role="navigation">', False)])
def test_parts_of_an_article_are_left_out_by_whole_names_only(part, kept):
    scores = {k: -0.5 for k in html_text.COMMON_TAGS | {html_text.OTHER_TAG}} | {html_text.WORD: 3.0, html_text.LINKED: -3.0}
    page = f"<article><p>The text begins</p>{part}Some words of it</{part[1:].split()[0]}><p>and ends here</p></article>"
    assert html_text.main_text(page, scores) == f"The text begins {'Some words of it ' * kept}and ends here"


def test_many_unclosed_tags_and_quotes_take_linear_time():
    scores = {k: -0.5 for k in html_text.COMMON_TAGS | {html_text.OTHER_TAG}} | {html_text.WORD: 1.0, html_text.LINKED: -1.0}
    assert len(html_text.main_text("<p>word <b>two " * 20000, scores).split()) == 40000
    html_text.main_text('<a href="' * 5000, scores)


# --- perspectives

def test_each_participant_is_the_assistant_once(spark):
    # Made-up turns.
    turns = [(1, 0, "system", "Be kind"), (1, 1, "ann", "Hi"), (1, 2, "bob", "Ho"), (1, 3, "ann", None), (1, 4, None, "?"),
             (None, 0, "ann", "alone"), (2, 0, "system", "only"), (1, 2, "bob", "Ho")]
    rows = perspectives.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()
    assert Counter((r.conv_id, r.perspective) for r in rows) == {(1, "ann"): 6, (1, "bob"): 6, (None, "ann"): 1}
    for r in rows:
        trained = r.message[r.train_start:r.train_end]
        assert (r.role == "assistant") == (trained != "") and trained.endswith("<|im_end|>") == (trained != "")
    ann = [r for r in rows if r.conv_id == 1 and r.perspective == "ann"]
    assert {(r.turn, r.role, r.name) for r in ann} == {(0, "system", None), (1, "assistant", None), (2, "user", "bob"),
                                                      (3, "assistant", None), (4, "user", None)}
    assert next(r.message for r in ann if r.turn == 2) == "<|im_start|>user name=bob\nHo<|im_end|>\n"
    assert next(r.message[r.train_start:r.train_end] for r in ann if r.turn == 1) == "Hi<|im_end|>"


# --- backoff model

def plain_backoff(texts: list[str]):
    """The model over pairs, stated word by word: probabilities of a word alone and after a context."""
    lines = [["<s>", *t.lower().split(), "</s>"] for t in texts]
    words, pairs = Counter(w for t in lines for w in t[1:]), Counter(p for t in lines for p in zip(t, t[1:]))
    of = Counter(c for t in lines for c in t[:-1])

    def shares(counts):
        types = Counter(counts.values())
        factors = katz.discounts([types[r] for r in range(katz.DISCOUNTED + 2)])
        return {k: n * (factors[n] if n <= katz.DISCOUNTED else 1) for k, n in counts.items()}

    p = {w: x / sum(words.values()) for w, x in shares(words).items()}
    kept = {(c, w): x / (of[c] + katz.SPARE) for (c, w), x in shares(pairs).items()}
    unseen = 1 - sum(p.values())

    def after(context, word):
        if (context, word) in kept:
            return kept[context, word]
        left = 1 - sum(x for (c, _), x in kept.items() if c == context)
        return p.get(word, unseen) * left / (1 - sum(p[w] for c, w in kept if c == context))

    return words, after


@pytest.mark.parametrize("block", [katz.BLOCK, 100])
def test_backoff_scores_are_those_of_a_plain_model_that_sums_to_one(spark, monkeypatch, block):
    monkeypatch.setattr(katz, "BLOCK", block)
    texts = [prose(i, 60, size=12) for i in range(30)] + ["rare " + prose(99, 3, size=12)]
    words, after = plain_backoff(texts)
    for context in ("<s>", "rare", texts[0].split()[0], "neverseen"):
        assert sum(after(context, w) for w in [*words, "unseenword"]) == pytest.approx(1, abs=1e-9)
    held = ["", "unseenword", f"{texts[3]} unseenword RARE {texts[4]}", prose(50, 80, size=14), "rare rare"]
    docs = docs_of(spark, [*texts, None, *held]).coalesce(2)
    scored = {r.doc_id: r for r in katz.score(docs, F.col("doc_id") < len(texts)).collect()}
    n, v = sum(words.values()), len(words)
    for i, text in enumerate([*texts, None, *held]):
        tokens = [*(text or "").lower().split(), "</s>"]
        row = scored[i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(t in words for t in tokens), n)
        assert row.base_score == pytest.approx(sum(math.log10((words[t] + 0.5) / (n + 0.5 * (v + 1))) for t in tokens))
        assert row.score == pytest.approx(sum(math.log10(after(c, w)) for c, w in zip(["<s>", *tokens], tokens)))


def test_backoff_scores_of_odd_rows(spark):
    docs = docs_of(spark, ODD)
    rows = katz.score(docs, F.lit(True)).collect()
    assert Counter(r.doc_id for r in rows) == Counter(i for i, _ in ODD) and all(r.score < 0 for r in rows)
    none = katz.score(docs, F.lit(None).cast("boolean")).collect()
    assert len(none) == len(ODD) and {r.train_tokens for r in none} == {0}
    assert katz.score(docs.limit(0), F.lit(True)).count() == 0


# --- quality

def test_quality_on_held_out_documents(spark):
    r = random.Random(6)
    good = [prose(i, r.randint(5, 300)) for i in range(300)]
    bad = [" ".join(w.upper() + "!!" for w in prose(i, r.randint(5, 300)).split()) for i in range(150)]
    bad += [" ".join([w] * 15) for w in prose(9, 150).split()]
    docs = docs_of(spark, good + bad)
    labels = docs.select("doc_id", (F.col("doc_id") < 300).cast("int").alias("quality"))
    model = quality.fit(docs, labels.where("doc_id % 3 <> 0"))
    scored = docs.where("doc_id % 3 = 0").select("doc_id", quality.quality_score(model).alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in scored)
    assert sum((r.score >= 0.5) == (r.doc_id < 300) for r in scored) > 0.95 * len(scored)
    odd = docs_of(spark, ODD).select(quality.quality_score(model).alias("score")).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)


def test_quality_without_labels_of_both_kinds(spark):
    docs = docs_of(spark, ["a b c", "d e f"])
    labels = spark.createDataFrame([(0, 1), (1, None)], "doc_id long, quality int")
    assert {r[0] for r in docs.select(quality.quality_score(quality.fit(docs, labels))).collect()} == {1.0}
    assert {r[0] for r in docs.select(quality.quality_score(quality.fit(docs, labels.limit(0)))).collect()} == {0.5}


def test_checksums_of_pieces_are_those_of_their_ids(spark, tokenizer_file):
    piece = packing.pack(docs_of(spark, ["hello"]), tokenizer_file, end_id=1).withColumn("crc", F.crc32("ids")).first()
    assert piece.crc == zlib.crc32(bytes(piece.ids))


def test_slices_share_the_bytes_of_their_column():
    import pyarrow as pa

    from runscope.llm.words import slices
    column = pa.array(["one text", "", "another"] * 5)[1:]
    parts = [part for _, part in slices(column, limit=20)]
    assert len(parts) > 1 and {part.buffers()[2].address for part in parts} == {column.buffers()[2].address}
    assert [text for part in parts for text in part.to_pylist()] == column.to_pylist()
