"""The main text of web pages, by a decision tree over flat text blocks.

A page is cut into blocks of text, the pieces between block-level tags.  A small
tree decides for each block whether it belongs to the article: by its number of
words and share of linked words, by those of the blocks before and after it,
and by whether the markup around it names an article or something beside it.
The tree is trained on the labelled blocks below.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moteflow.llm.batches import add_from_text, read_table

BLOCK_TAGS = set("""address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre search section
    select summary table tbody td tfoot th thead tr ul""".split())
EMPTY_TAGS = {"br", "hr"}
# Their content is never shown as text of the page.
HIDDEN_TAGS = set("head iframe math noembed noframes noscript object script style svg template textarea title".split())
ARTICLE_TAGS = {"article", "main"}
ASIDE_TAGS = set("aside button dialog footer form menu nav search select".split())
# Words in an element's class, id or role that name what stands beside an article.
ASIDE_NAMES = set("""ad ads adsense advert advertisement adverts alert banner breadcrumb breadcrumbs byline comment comments
    complementary consent contentinfo cookie cookies disqus footer gdpr login masthead menu modal nav navbar navigation
    newsletter notice notices pager pagination paywall popup promo promoted recommended related respond search share sharing
    sidebar signup social sponsor sponsored subscribe subscription toolbar topbar widget widgets""".split())
NAMES = re.compile(r"[a-z]+")

# Blocks of made-up pages, in page order: page, words, linked words, what the markup names (article, aside,
# none) and whether the block is main text.
LABELLED_BLOCKS = """
a 1 1 aside no;    a 2 2 aside no;    a 9 0 aside no;    a 7 0 article yes;  a 60 0 article yes; a 3 0 article yes
a 1 0 article yes; a 85 4 article yes; a 12 12 article yes; a 40 0 article yes; a 30 0 aside no; a 5 1 aside no
b 6 6 none no;     b 25 0 none no;    b 4 0 article yes; b 1 0 article yes;  b 2 0 article yes;  b 11 1 article yes
b 90 0 aside no;   b 45 2 aside no;   b 8 0 none no;     b 120 0 none no;    b 3 3 none no
c 1 1 none no;     c 1 1 none no;     c 2 2 none no;     c 8 0 none yes;     c 70 0 none yes;    c 55 3 none yes
c 6 0 none yes;    c 95 0 none yes;   c 14 0 none yes;   c 38 1 none yes;    c 4 4 none no;      c 5 5 none no
d 3 3 none no;     d 2 2 none no;     d 4 0 none no;     d 3 3 none no;      d 10 0 none yes;    d 44 0 none yes
d 21 2 none yes;   d 130 5 none yes;  d 2 0 aside no;    d 75 0 aside no;    d 60 0 aside no;    d 7 5 none no
e 5 5 aside no;    e 3 0 aside no;    e 300 2 article yes; e 1 0 article yes; e 18 0 article yes; e 2 2 article yes
e 220 0 aside no;  e 35 0 aside no;   e 1 0 aside no;    e 9 9 aside no
f 2 2 none no;     f 3 3 none no;     f 12 0 none yes;   f 33 0 none yes;    f 5 0 none yes;     f 61 2 none yes
f 9 8 none no;     f 8 7 none no;     f 6 6 none no;     f 3 0 none no;      f 2 1 none no
g 2 2 none no;     g 3 3 none no;     g 9 0 none yes;    g 80 0 none yes;    g 2 0 none yes;     g 64 0 none yes
g 1 0 none yes;    g 47 1 none yes;   g 3 0 none yes;    g 36 0 none yes;    g 4 4 none no;      g 3 0 none no
h 4 4 none no;     h 22 0 none no;    h 5 5 none no;     h 7 0 none yes;     h 52 0 none yes;    h 2 0 none yes
h 71 0 none yes;   h 3 3 none no;     h 2 0 none no;     h 6 6 none no
i 3 3 aside no;    i 90 0 article yes; i 15 15 article yes; i 44 0 article yes; i 6 6 aside no;  i 70 0 aside no
i 2 2 aside no;    i 50 0 article yes; i 5 5 article yes; i 39 0 article yes; i 8 8 article yes; i 61 3 article yes
i 4 4 aside no;    i 110 0 aside no;  i 1 1 aside no;    i 48 0 aside no
"""
DEPTH = 6


class Block(NamedTuple):
    text: str
    words: int
    linked: int
    place: str


class _Blocks(HTMLParser):
    """Collects the text blocks of one page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        # Open block elements, with what each one's markup names.
        self.open: list[tuple[str, str | None]] = []
        self.tags: Counter[str] = Counter()
        self.places: Counter[str | None] = Counter()
        self.hidden, self.link = "", False
        self.pieces: list[str] = []
        self.linked = 0

    def finish_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            place = "aside" if self.places["aside"] else "article" if self.places["article"] else "none"
            self.blocks.append(Block(text, text.count(" ") + 1, self.linked, place))
        self.pieces.clear()
        self.linked = 0

    def leave(self) -> None:
        tag, place = self.open.pop()
        self.tags[tag] -= 1
        self.places[place] -= 1

    def _named(self, tag: str, attributes: list) -> str | None:
        words = {word for name, value in attributes if name in ("class", "id", "role") and value
                 for token in value.lower().split() if not token.startswith(("has-", "no-", "with-")) for word in NAMES.findall(token)}
        if tag in ARTICLE_TAGS:
            return "aside" if words & {"comment", "comments"} else "article"
        if tag in ("html", "body"):
            return None
        # An article may have a header of its own, with its title.
        beside = tag in ASIDE_TAGS or (tag == "header" and not self.places["article"]) or words & ASIDE_NAMES
        return "aside" if beside else None

    def handle_starttag(self, tag: str, attributes: list) -> None:
        if self.hidden:
            # A page's body starts even if its head was never closed.
            if self.hidden != "head" or tag != "body":
                return
            self.hidden = ""
        if tag in HIDDEN_TAGS:
            self.hidden = tag
        elif tag in BLOCK_TAGS:
            self.finish_block()
            self.link = False
            if self.open and self.open[-1][0] in ("p", tag if tag == "li" else "p"):
                self.leave()
            if tag not in EMPTY_TAGS:
                place = self._named(tag, attributes)
                self.open.append((tag, place))
                self.tags[tag] += 1
                self.places[place] += 1
        elif tag == "br":
            self.pieces.append(" ")
        elif tag == "a":
            self.link = True

    def handle_startendtag(self, tag: str, attributes: list) -> None:
        if tag not in HIDDEN_TAGS:
            self.handle_starttag(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            if tag == self.hidden:
                self.hidden = ""
        elif tag == "a":
            self.link = False
        elif tag in BLOCK_TAGS:
            self.finish_block()
            self.link = False
            if self.tags[tag]:
                while self.open[-1][0] != tag:
                    self.leave()
                self.leave()

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.pieces.append(data)
            if self.link:
                self.linked += len(data.split())


def text_blocks(html: str) -> list[Block]:
    """The blocks of text that a page shows, in page order, each with single spaces."""
    page = _Blocks()
    page.feed(html)
    page.close()
    page.finish_block()
    return page.blocks


def block_features(blocks: list[Block]) -> np.ndarray:
    """Words and share of linked words of each block and its neighbours, and what the markup says of it.

    The markup speaks against a block beside the article (-1) and for one
    within it (1); where a page marks its article, it also speaks against
    what lies outside.
    """
    marked = any(b.place == "article" for b in blocks)
    sizes = np.array([0, *(b.words for b in blocks), 0], float)
    links = np.array([0, *(b.linked for b in blocks), 0]) / np.maximum(sizes, 1)
    named = np.array([b.place == "aside" for b in blocks], float)
    inside = np.array([1 if b.place == "article" else -1 if marked else 0 for b in blocks], float)
    return np.column_stack([sizes[1:-1], links[1:-1], sizes[:-2], links[:-2], sizes[2:], links[2:], named, inside])


class Tree(NamedTuple):
    """A decision: the feature and the value up to which ``low`` decides; a leaf has no feature."""

    main: bool
    feature: int = -1
    value: float = 0.0
    low: Tree | None = None
    high: Tree | None = None

    def decide(self, features: np.ndarray) -> np.ndarray:
        if self.feature < 0:
            return np.full(len(features), self.main)
        low = features[:, self.feature] <= self.value
        out = np.empty(len(features), bool)
        out[low], out[~low] = self.low.decide(features[low]), self.high.decide(features[~low])
        return out


def fit_tree(features: np.ndarray, main: np.ndarray, depth: int = DEPTH) -> Tree:
    """Split by the feature and value that leave the purest halves (least Gini impurity), down to ``depth``."""
    leaf = Tree(bool(2 * main.sum() > len(main)))
    if not depth or main.all() or not main.any():
        return leaf
    best = (np.inf, 0, 0.0)
    for feature in range(features.shape[1]):
        values = np.unique(features[:, feature])
        for value in (values[1:] + values[:-1]) / 2:
            low = features[:, feature] <= value
            impurity = sum(len(part) * part.mean() * (1 - part.mean()) for part in (main[low], main[~low]))
            best = min(best, (round(impurity, 9), feature, value))
    if best[0] == np.inf:
        return leaf
    low = features[:, best[1]] <= best[2]
    return Tree(leaf.main, best[1], best[2], *(fit_tree(features[part], main[part], depth - 1) for part in (low, ~low)))


def trained_tree(table: str = LABELLED_BLOCKS) -> Tree:
    """The tree for a table of labelled blocks."""
    pages: dict[str, list[tuple[Block, bool]]] = {}
    for row in table.replace("\n", ";").split(";"):
        if row.strip():
            page, words, linked, place, main = row.split()
            pages.setdefault(page, []).append((Block("", int(words), int(linked), place), main == "yes"))
    return fit_tree(np.vstack([block_features([b for b, _ in rows]) for rows in pages.values()]),
                    np.array([main for rows in pages.values() for _, main in rows]))


def with_article(pages: DataFrame, html: str = "html", name: str = "article_text") -> DataFrame:
    """Add ``name``, the main text of each page: its blocks in page order, one a line.

    Character references are decoded, and white space within a block becomes
    one space.  Null and empty pages, and those without main text, give the
    empty text.  A column of the same name is replaced; all others stay.
    """
    tree = trained_tree()

    def convert(texts: pa.Array) -> list[pa.Array]:
        out = []
        for value in texts.to_pylist():
            blocks = text_blocks(value)
            main = tree.decide(block_features(blocks)) if blocks else ()
            out.append("\n".join(b.text for b, kept in zip(blocks, main) if kept))
        return [pa.array(out, pa.string())]

    return add_from_text(pages, html, f"{name} string", convert)


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return with_article(read_table(spark, folder, "pages")).select(
        "page_id", "url", F.col("article_text").alias("text"), F.length("article_text").cast("bigint").alias("n_chars"))
