"""The main text of web pages, as the best-scoring run of their words and tags.

A page is a sequence of words and tags. Words score above zero and tags below, and a linear scan finds
the contiguous region with the largest sum: long prose outweighs its few tags, menus and link lists
don't. The scores are learned from pages that mark their article: how much more often words, words in
links and each tag occur inside an article than outside.

Elements that are never part of an article (menus, forms, scripts, adverts, comments ...) score zero
and are left out of the text, also inside the region.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from math import log

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A comment, a declaration, or a tag with its name and attributes, in which > may be quoted.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^"'>]|"[^"]*"|'[^']*')*+|[^>]*)>""", re.S)
NAMED = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that don't interrupt a line of text.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements whose content is no markup up to their end tag, and no text of the page.
RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "xmp"}
ASIDE = {"head", "nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "svg", "canvas", "object",
         "audio", "video"}
ARTICLE = {"article", "main"}
#: Words in class, id and role names that mark what isn't the article.
ASIDE_NAMES = {"ad", "ads", "adbox", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment",
               "comments", "consent", "contentinfo", "cookie", "cookies", "copyright", "disqus", "footer", "masthead", "menu",
               "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "pagination", "popup", "promo",
               "related", "replies", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored",
               "subscribe", "toolbar", "topbar", "widget"}
#: Words that stand beside those in names of whole elements, as in share-buttons or comment-list.
PART_NAMES = {"area", "article", "articles", "bar", "block", "body", "bottom", "box", "button", "buttons", "container", "content",
              "entry", "form", "icons", "inline", "inner", "item", "items", "link", "links", "list", "page", "post", "posts",
              "section", "site", "slot", "thread", "top", "unit", "wrap", "wrapper"}
#: Elements whose ids are often made from a title in the text.
TITLED = {"h1", "h2", "h3", "h4", "h5", "h6", "section"}
#: Outside an article, names made of these words alone mark the page's header if one of them is "header".
PAGE_HEADER = {"header", "site", "page", "main", "top", "global"}
BLOCKS = {"address", "article", "aside", "blockquote", "div", "dl", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5",
          "h6", "header", "hr", "main", "nav", "ol", "p", "pre", "section", "table", "ul"}
#: Elements that end by themselves where one of these starts.
ENDED_BY = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
            "th": {"td", "th", "tr"}, "option": {"option"}, "head": {"body"}}

TITLES = {"h1", "h2", "h3"}
WORD, LINKED, OTHER_TAG = "word", "linked word", "other tag"
#: Tags with a score of their own; all others share one.
COMMON_TAGS = {"a", "b", "blockquote", "br", "div", "em", "h1", "h2", "h3", "h4", "i", "img", "li", "ol", "p", "section",
               "span", "strong", "table", "td", "tr", "ul"}


def is_aside_name(name: str) -> bool:
    """Whether a name as a whole says that its element is an aside."""
    forms = (re.findall("[a-z]+", x.lower()) for x in (name, re.sub("([a-z])([A-Z])", r"\1 \2", name)))
    return any(not ASIDE_NAMES.isdisjoint(words) and ASIDE_NAMES.union(PART_NAMES).issuperset(words) for words in forms)


def is_aside(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element holds no article text. A header is part of an article only inside it.

    Inside an article, a name counts only as a whole: social-history may be the id of a part of the text,
    share-buttons isn't. Ids of headings and sections don't count there, but for a section of comments.
    """
    if name in ASIDE or name == "header" and not in_article:
        return True
    if not attributes or name in ARTICLE or name in ("html", "body"):
        return False
    named = [(kind.lower(), "".join(values)) for kind, *values in NAMED.findall(attributes)]
    if in_article:
        return any(is_aside_name(x) for kind, value in named for x in value.split()
                   if kind != "id" or name not in TITLED or name == "section" and x.lower() == "comments")
    names = " ".join(value for _, value in named)
    words = set(re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", names).lower()))  # siteHeader has two
    if "header" in words and words <= PAGE_HEADER:
        return True
    return not ASIDE_NAMES.isdisjoint(words.union(re.findall("[a-z]+", names.lower())))


def tokens(html: str) -> Iterator[tuple[str, str, int, bool]]:
    """Each run of text and each tag: its kind, the text or tag name, the article it is in, whether aside.

    Articles are numbered from 1, those inside another one as that; 0 is outside. An element that isn't
    closed ends with the element around it.
    """
    open_: list[tuple[str, bool]] = []  # each open element and whether it is an aside
    asides = articles = links = at = number = 0

    def close(depth: int) -> None:
        nonlocal asides, articles, links
        for name, aside in open_[depth:]:
            asides -= aside
            articles -= name in ARTICLE
            links -= name == "a"
        del open_[depth:]

    while at < len(html):
        found = MARKUP.search(html, at)
        until = found.start() if found else len(html)
        if until > at:
            yield LINKED if links else WORD, html[at:until], number if articles else 0, asides > 0
        if not found:
            return
        at, ends, name = found.end(), found[1], (found[2] or "").lower()
        if not name:
            continue
        if ends:
            depth = next((i for i in reversed(range(len(open_))) if open_[i][0] == name), len(open_))
            close(depth)
        elif name in RAW:
            stop = re.compile(f"</{re.escape(name)}[^>]*>", re.I).search(html, at)
            at = stop.end() if stop else len(html)
            continue
        else:
            if open_ and name in ENDED_BY.get(open_[-1][0], ()):
                close(len(open_) - 1)
            if name not in VOID:
                aside = is_aside(name, found[3], articles > 0)
                open_.append((name, aside))
                asides += aside
                number += name in ARTICLE and not articles
                articles += name in ARTICLE
                links += name == "a"
        yield name if name in COMMON_TAGS else OTHER_TAG, name, number if articles else 0, asides > 0


def marked_article(found: list[tuple[str, str, int, bool]]) -> int:
    """The number of the article that holds most of the page's plain words, asides left out; 0 if none does.

    Comments and teasers are often marked as articles too, beside a main text that isn't.
    """
    words = Counter()
    for kind, text, article, aside in found:
        if kind == WORD and not aside:
            words[article] += len(text.split())
    article, most = max(words.items(), key=lambda x: x[1], default=(0, 0))
    return article if 2 * most > words.total() else 0


def fit(pages: DataFrame, html: str = "html") -> dict[str, float]:
    """The score of a word, a linked word and each tag, from all pages that mark an article.

    A score is the logarithm of how many of a kind lie inside articles for each one outside. Words
    count at least 0.5 and tags at most -0.5, but no tag or linked word outweighs a plain word. Kinds
    that no page has are taken as even.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        inside, outside = Counter(), Counter()
        for batch in batches:
            for page in batch[html].dropna():
                found = [*tokens(page)]
                if marked := marked_article(found):
                    for kind, text, article, _ in found:
                        (inside if article == marked else outside)[kind] += len(text.split())
        if kinds := sorted(inside | outside):
            yield pd.DataFrame({"kind": kinds, "inside": [inside[k] for k in kinds], "outside": [outside[k] for k in kinds]})

    counts = (pages.select(html).mapInPandas(count, "kind string, inside long, outside long")
              .groupBy("kind").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside")).collect())
    odds = {r.kind: log((r.inside + 1) / (r.outside + 1)) for r in counts}
    word = max(0.5, odds.get(WORD, 0.0))
    scores = {kind: min(-0.5, max(-word, odds.get(kind, 0.0))) for kind in COMMON_TAGS | {OTHER_TAG}}
    return scores | {WORD: word, LINKED: min(word, max(-word, odds.get(LINKED, 0.0)))}


def main_text(html: str | None, scores: dict[str, float]) -> str:
    """The text of the page's best region: white space in a block as one space, blocks joined by one.

    On a page that marks its article, other words count against a region, but for headings before the article.
    """
    found = [*tokens(html or "")]
    marked = marked_article(found)
    best = total = 0.0
    start = first = last = 0
    titled = passed = False
    for i, (kind, text, article, aside) in enumerate(found):
        if total <= 0:
            total, start = 0.0, i
        titled ^= kind in TITLES  # a heading's start and end
        passed |= article > 0 and article == marked
        if not aside and marked and kind in (WORD, LINKED):
            # the page says itself which words are its article, links included
            total += scores[WORD] * len(text.split()) * (1 if article == marked or titled and not passed else -1)
        elif not aside:
            total += scores[kind] * len(text.split())
        if total > best:
            best, first, last = total, start, i + 1
    parts = []
    for kind, text, _, aside in found[first:last]:
        if kind in (WORD, LINKED):
            parts.append("" if aside else text)
        elif text not in INLINE:
            parts.append("\n")
    return " ".join(unescape("".join(parts)).split())


def extract(scores: dict[str, float], html: str = "html") -> Column:
    """The main text of each page; empty if it has none. Null pages count as empty."""
    @F.pandas_udf("string")
    def text(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(page, scores) for page in pages], dtype=object)

    return text(html)
