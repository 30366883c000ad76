"""Extract the main text of web pages.

A page is read as a flat list of text blocks in page order. Each block is described by
its number of words and the share of its text inside links, by the same two numbers of
the blocks before and after it, and by the nearest enclosing element that tells content
from page furniture. A small decision tree, trained on the labelled table below, decides
which blocks belong to the article; scripts, styles, forms and other elements without
prose never become blocks.

Pages are independent, so nothing is shuffled. Null or empty pages give an empty text;
broken markup and pages that end early are read as far as they go. Only a script or style
without its end tag runs to the end of the page, as in browsers.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstar.llm.corpus import read_table

# Elements without prose. The first three may hold whole articles that the page does not show.
UNSHOWN = frozenset("template noscript dialog".split())
SKIPPED = UNSHOWN | frozenset("svg math iframe object canvas audio video head title form select textarea button".split())
# Elements that do not end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rt rp s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
FURNITURE = frozenset("nav header footer aside menu".split())
CONTENT = frozenset("article main".split())
# Words in class, id and role attributes that name page furniture or content.
FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer header login masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo "
    "promotion recommended related replies reply respond search share sharing sidebar signup social sponsor sponsored "
    "subscribe teaser toolbar complementary contentinfo alert gdpr paywall".split()
)
CONTENT_NAMES = frozenset("article articlebody entry main post story".split())

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<code>script|style)\b[^>]*(?:(?<=/)>|>.*?(?:</(?P=code)\s*>|\Z)|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attrs>(?:=\s*+(?:\"[^\"]*+\"|'[^']*+')|[^>])*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)",
    re.S | re.I,
)
COMMENT_NAMES = frozenset("comment comments disqus replies reply respond".split())
# A name such as with-sidebar, no-comments, comments-open or ad-free tells what a part of the page has, not what it is.
HAS = re.compile(r"(?:^|[-_])(?:with|without|no|has|have)(?:[-_]|(?=[A-Z])).*|.*[-_](?:open|opened|closed|enabled|disabled|allowed|free)$")
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Place of a block: the nearest telling element around it.
UNKNOWN, ARTICLE, BESIDE, COMMENTS = 0, 1, 2, 3
COLUMNS = ("in_article", "in_furniture", "words", "links", "words_before", "links_before", "words_after", "links_after")
# Labelled blocks: the columns above, then 1 for main text.
LABELLED = """
1 0 9 0.0 5 0.0 80 0.0 1
1 0 1 0.0 90 0.0 40 0.0 1
1 0 2 0.0 60 0.0 3 0.9 1
1 0 120 0.05 9 0.0 70 0.0 1
1 0 45 0.0 2 0.0 0 0.0 1
1 0 12 0.3 50 0.0 60 0.1 1
1 0 5 1.0 80 0.0 75 0.0 1
1 0 3 0.0 0 0.0 0 0.0 1
1 0 30 0.1 3 1.0 4 1.0 1
1 0 2 0.0 1 0.0 3 0.0 1
1 0 6 0.0 4 1.0 5 0.0 1
1 0 1 0.0 3 0.0 6 0.8 1
1 0 4 0.8 9 0.0 2 0.0 1
0 1 3 1.0 2 1.0 4 1.0 0
0 1 60 0.0 4 1.0 70 0.0 0
0 1 12 0.0 3 0.0 8 0.0 0
0 1 150 0.0 90 0.0 20 0.2 0
0 1 1 1.0 0 0.0 1 1.0 0
0 1 25 0.4 80 0.0 0 0.0 0
0 1 8 0.0 120 0.0 6 0.0 0
0 1 40 0.0 35 0.0 50 0.0 0
0 1 90 0.0 60 0.0 80 0.0 0
0 1 30 0.0 0 0.0 45 0.0 0
0 1 4 0.0 0 0.0 30 0.0 0
0 0 60 0.0 8 0.0 75 0.0 1
0 0 45 0.1 70 0.0 2 0.0 1
0 0 110 0.0 3 1.0 90 0.0 1
0 0 25 0.0 0 0.0 0 0.0 1
0 0 22 0.2 4 1.0 3 1.0 1
0 0 30 0.0 2 0.5 40 0.1 1
0 0 8 0.0 60 0.0 85 0.0 1
0 0 6 0.0 40 0.0 50 0.0 1
0 0 2 0.0 90 0.0 30 0.0 1
0 0 7 0.0 3 1.0 95 0.0 1
0 0 9 0.0 2 1.0 40 0.0 1
0 0 4 1.0 3 1.0 5 1.0 0
0 0 2 1.0 90 0.0 3 1.0 0
0 0 30 0.9 25 0.9 28 0.8 0
0 0 14 0.8 60 0.0 12 0.9 0
0 0 40 0.7 6 1.0 10 1.0 0
0 0 3 0.0 2 1.0 4 1.0 0
0 0 5 0.0 3 0.0 4 0.0 0
0 0 4 0.0 60 0.0 2 0.8 0
0 0 6 0.0 70 0.0 0 0.0 0
0 0 7 0.0 5 1.0 3 0.0 0
0 0 5 0.6 80 0.0 70 0.0 0
0 0 4 0.0 0 0.0 0 0.0 1
"""


@dataclass(frozen=True)
class Tree:
    """A node sends a row left when ``column`` is at most ``limit``; a leaf only has its ``answer``."""

    answer: bool
    column: int = -1
    limit: float = 0.0
    left: Tree | None = None
    right: Tree | None = None

    def decide(self, row: tuple[float, ...]) -> bool:
        node = self
        while node.column >= 0:
            node = node.left if row[node.column] <= node.limit else node.right
        return node.answer


def fit_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 6) -> Tree:
    """Split where the Gini impurity falls most, until a node is pure or ``depth`` is used up."""
    best, place = np.inf, (-1, 0.0)
    if depth and labels.any() and not labels.all():
        for column in range(rows.shape[1]):
            values = np.unique(rows[:, column])
            for limit in (values[1:] + values[:-1]) / 2:
                sides = [labels[m] for m in (rows[:, column] <= limit, rows[:, column] > limit)]
                impurity = sum(len(x) * x.mean() * (1 - x.mean()) for x in sides)
                if impurity < best - 1e-12:
                    best, place = impurity, (column, float(limit))
    answer = bool(labels.mean() >= 0.5)
    if place[0] < 0:
        return Tree(answer)
    left = rows[:, place[0]] <= place[1]
    return Tree(answer, *place, fit_tree(rows[left], labels[left], depth - 1), fit_tree(rows[~left], labels[~left], depth - 1))


def trained_tree() -> Tree:
    table = np.array([line.split() for line in LABELLED.split("\n") if line], float)
    return fit_tree(table[:, :-1], table[:, -1])


def place_of(tag: str, attrs: str, outer: int) -> int | None:
    """What an element in the place ``outer`` says about its content; None if nothing.

    An element named both as content and as furniture leaves the decision to its blocks. In
    a comments section all but a main element are comments, articles too.
    """
    if tag == "main":
        return ARTICLE
    if outer == COMMENTS:
        return None
    furniture: set[str] = set()
    content = False
    for name in " ".join("".join(m) for m in NAMES.findall(attrs)).split() if "=" in attrs else ():
        words = {w.lower() for w in WORDS.findall(HAS.sub("", name))}
        furniture |= words & FURNITURE_NAMES
        # The footer of an entry is a footer.
        content |= bool(words & CONTENT_NAMES) and not words & FURNITURE_NAMES
    beside = COMMENTS if furniture & COMMENT_NAMES else BESIDE
    if tag == "article":
        return COMMENTS if beside == COMMENTS and not content else ARTICLE
    if tag in FURNITURE:
        return beside
    if furniture and tag not in ("body", "html"):
        return beside if not content else None if outer == BESIDE else UNKNOWN
    return ARTICLE if content else None


def without_prose(page: str, tokens: list[re.Match]) -> dict[int, int]:
    """The numbers of the start and end tags between which a page is skipped.

    An element is not skipped if its end tag is missing, if an article begins inside it, or if
    it is a form around at least half of the page's text.
    """
    opened: dict[str, list[tuple[int, int, int]]] = defaultdict(list)
    found: dict[int, int] = {}
    forms = []
    at = size = articles = 0
    for i, m in enumerate(tokens):
        size += len(page[at : m.start()].strip())
        at = m.end()
        tag = (m["tag"] or "").lower()
        if tag in CONTENT and not m["end"]:
            articles += 1
        elif tag in SKIPPED and not m["end"]:
            opened[tag].append((i, size, articles))
        elif tag in SKIPPED and opened[tag]:
            start, before, articles_before = opened[tag].pop()
            if articles > articles_before and tag not in UNSHOWN:
                continue
            if tag == "form":
                forms.append((start, i, size - before))
            else:
                found[start], size = i, before
    size += len(page[at:].strip())
    return found | {start: end for start, end, inside in forms if 2 * inside < size}


def blocks(page: str | None) -> list[tuple[str, int, float]]:
    """``(text, place, share of its characters in links)`` of each block in page order."""
    page = page or ""
    found: list[tuple[str, int, float]] = []
    text: list[str] = []
    linked = 0
    links = 0  # open <a> elements
    around: list[tuple[str, int]] = [("", UNKNOWN)]  # open elements that are not inline, with their place
    opened: dict[str, int] = defaultdict(int)  # how many of them there are of each tag

    def close() -> None:
        nonlocal linked
        joined = " ".join(html.unescape("".join(text)).split())
        if joined:
            found.append((joined, around[-1][1], min(1.0, linked / len(joined))))
        text.clear()
        linked = 0

    def add(part: str) -> None:
        nonlocal linked
        text.append(part)
        linked += len(part.strip()) if links else 0

    tokens = list(TOKEN.finditer(page))
    skipped = without_prose(page, tokens)
    at, skipped_to = 0, -1
    for i, m in enumerate(tokens):
        if i <= skipped_to:
            at = m.end()
            continue
        if m.start() > at:
            add(page[at : m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if m["code"] or tag in SKIPPED:
            close()
            skipped_to = skipped.get(i, -1)
            continue
        if tag == "a":
            links = 0 if m["end"] else 1
        if not tag or tag in INLINE and not m["end"] and place_of(tag, m["attrs"], around[-1][1]) is None:
            continue
        if m["end"] and tag in INLINE and not opened[tag]:
            continue
        close()
        if tag in VOID or tag == "p":
            links = 0 if tag == "p" else links
        elif not m["end"]:
            place = place_of(tag, m["attrs"], around[-1][1])
            around.append((tag, around[-1][1] if place is None else place))
            opened[tag] += 1
        elif opened[tag]:
            last = ""
            while last != tag:
                last = around.pop()[0]
                opened[last] -= 1
    add(page[at:])
    close()
    return found


def main_text(page: str | None, tree: Tree) -> str:
    found = blocks(page)
    shape = [(0, 0.0), *((len(t.split()), link) for t, _, link in found), (0, 0.0)]
    return " ".join(t for i, (t, place, _) in enumerate(found, 1) if tree.decide((place == ARTICLE, place in (BESIDE, COMMENTS), *shape[i], *shape[i - 1], *shape[i + 1])))


def extract(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every page."""

    def texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tree = trained_tree()
        for rows in batches:
            found = [main_text(page, tree) for page in rows.pop("html")]
            yield rows.assign(text=found, n_chars=[len(t) for t in found])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInPandas(texts, "page_id long, url string, text string, n_chars long")


def extract_pages(spark, tables_dir: str) -> DataFrame:
    """The main text of every stored page."""
    return extract(read_table(spark, tables_dir, "pages"))
