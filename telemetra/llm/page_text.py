"""Extract the article text of web pages.

A page becomes a flat list of text blocks.  Each block is described by its word
count and the share of its words in links, by the same figures of the blocks
before and after it, and by the kind of container it stands in.  A decision tree,
fitted to the labelled table ``LABELLED``, tells article text from the rest.

Character references are decoded, white space inside a block becomes one space,
and the chosen blocks are joined by line breaks in page order.  Missing pages and
pages without article text give an empty text.
"""

from __future__ import annotations

import re
from html import unescape

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.llm.tables import add_columns

#: Elements whose content is never page text.
_HIDDEN = "script|style|title|noscript|template|textarea|select|button|iframe|object|svg|audio|video|canvas"
_MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    |<svg(?=[\s/])(?:[^>"'/]++|"[^"]*+"|'[^']*+'|/(?!>))*+/>
    |<(?P<hidden>{_HIDDEN})(?=[\s/>])(?:[^>"']++|"[^"]*+"|'[^']*+')*+>.*?(?:</(?P=hidden)\s*+>|\Z)
    |<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>
    |<[/!?a-zA-Z][^>]*+>""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_LABELS = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)

#: Elements that hold blocks and are always closed.
_CONTAINERS = frozenset("address article aside body blockquote center details dialog div dl fieldset figure footer form header main menu nav ol section table ul".split())
#: Elements that begin a new block; others are part of the running text.
_BLOCKS = _CONTAINERS | frozenset("caption dd dt figcaption h1 h2 h3 h4 h5 h6 head hr html legend li p pre summary tbody td tfoot th thead tr".split())

_ARTICLE_TAGS = frozenset(("article", "main"))
_OTHER_TAGS = frozenset(("nav", "footer", "aside", "form", "menu", "dialog"))
_ARTICLE_NAMES = frozenset("article content entry main post story".split())
_OTHER_NAMES = frozenset(
    "ad ads adsense advert advertisement alert banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer discussion"
    " footer form gdpr header login masthead menu modal nav navbar navigation newsletter notice notification paywall popup promo recommended"
    " related replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)

#: Compound names with one of these words tell how an element looks or what else the page has, not what the element is.
_STATES = frozenset("active closed disabled enabled has hidden hide is no not open show visible with without".split())

#: Labelled blocks: words, link share, the same of the block before and of the block after, the container
#: (1 article, -1 page furniture, 0 neither), whether the page marks an article at all, and whether it is article text.
FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "container", "marked")
LABELLED = """
8 0 0 0 60 0 1 1 1
60 0 8 0 45 0 1 1 1
1 0 60 0 55 0 1 1 1
45 .1 1 0 3 0 1 1 1
3 0 45 .1 0 0 1 1 1
12 1 30 0 40 0 1 1 1
2 1 25 .2 9 0 1 1 1
5 0 1 1 4 0 1 1 1
1 1 0 0 1 1 -1 1 0
1 1 1 1 12 0 -1 1 0
12 0 1 1 8 0 -1 1 0
9 0 30 0 0 0 -1 1 0
40 0 55 0 35 0 -1 1 0
70 0 40 0 0 0 -1 1 0
25 .1 12 0 50 0 -1 1 0
3 0 45 0 2 1 -1 1 0
6 0 1 1 9 0 0 1 0
30 0 9 0 8 0 0 1 0
2 .5 3 0 60 0 0 1 0
15 .2 80 0 0 0 0 1 0
50 0 4 1 20 0 0 1 0
1 1 0 0 1 1 -1 0 0
15 0 1 1 7 0 -1 0 0
60 0 20 0 40 0 -1 0 0
4 0 55 0 10 .5 -1 0 0
35 0 0 0 30 .1 -1 0 0
8 0 2 1 70 0 0 0 1
4 0 1 1 50 0 0 0 1
1 0 40 0 35 0 0 0 1
3 0 60 0 20 0 0 0 1
2 0 25 0 30 0 0 0 1
70 0 8 0 55 .1 0 0 1
55 .1 70 0 6 0 0 0 1
25 0 40 0 35 0 0 0 1
18 .1 30 0 2 1 0 0 1
6 0 55 .1 40 0 0 0 1
40 .2 6 0 12 0 0 0 1
12 0 40 .2 30 0 0 0 1
30 0 1 1 1 1 0 0 1
1 1 0 0 1 1 0 0 0
1 1 32 0 1 1 0 0 0
1 1 45 0 2 1 0 0 0
2 1 60 .1 0 0 0 0 0
1 1 0 0 40 0 0 0 0
2 1 1 1 35 0 0 0 0
2 1 1 1 3 1 0 0 0
3 1 2 1 2 0 0 0 0
14 .9 20 0 30 0 0 0 0
20 .8 3 1 4 1 0 0 0
5 0 1 1 1 1 0 0 0
3 0 2 1 0 0 0 0 0
6 .5 4 1 3 .6 0 0 0
4 0 3 0 2 0 0 0 0
2 0 0 0 3 1 0 0 0
"""


def fit_tree(rows: np.ndarray, labels: np.ndarray, least: int = 2):
    """A classification tree by Gini impurity: a label, or (feature, limit, tree up to it, tree above it)."""
    if len(set(labels)) == 1 or len(rows) < 2 * least:
        return bool(2 * labels.sum() >= len(labels))
    best = (np.inf, 0, 0.0)
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= limit
            n = low.sum()
            if least <= n <= len(rows) - least:
                p, q = labels[low].mean(), labels[~low].mean()
                best = min(best, (n * p * (1 - p) + (len(rows) - n) * q * (1 - q), feature, float(limit)))
    if best[0] == np.inf:
        return bool(2 * labels.sum() >= len(labels))
    _, feature, limit = best
    low = rows[:, feature] <= limit
    return feature, limit, fit_tree(rows[low], labels[low], least), fit_tree(rows[~low], labels[~low], least)


def article_tree():
    table = np.array([line.split() for line in LABELLED.split("\n") if line], float)
    return fit_tree(table[:, :-1], table[:, -1])


def _is_article(tree, features: tuple) -> bool:
    while isinstance(tree, tuple):
        feature, limit, low, high = tree
        tree = low if features[feature] <= limit else high
    return tree


def _container(tag: str, attributes: str) -> int:
    """What an element's name, class, id and role say about its content: 1 article, -1 page furniture, 0 nothing."""
    if tag in _ARTICLE_TAGS:
        return 1
    if tag in _OTHER_TAGS:
        return -1
    if attributes and tag not in ("body", "html"):
        names = {n for value in _LABELS.findall(attributes) for n in value.lower().strip("\"'").split()}
        compounds = [set(re.split(r"[^a-z]+", n)) for n in names]
        # A whole name says more than a part of another one.
        for words in (names, set().union(*[c for c in compounds if not c & _STATES])):
            if words & _OTHER_NAMES:
                return -1
            if words & _ARTICLE_NAMES:
                return 1
    return 0


def text_blocks(html: str) -> list[tuple[str, float, int]]:
    """The page's blocks in order: text, share of its words in links, and container."""
    blocks: list[tuple[str, float, int]] = []
    parts: list[str] = []
    linked: list[str] = []
    stack: list[tuple[str, int]] = [("", 0)]
    own, in_link, at = 0, False, 0

    def close() -> None:
        nonlocal own
        words = unescape("".join(parts)).split()
        if words:
            in_links = len(unescape(" ".join(linked)).split())
            blocks.append((" ".join(words), min(1.0, in_links / len(words)), own or stack[-1][1]))
        parts.clear()
        linked.clear()
        own = 0

    for m in _MARKUP.finditer(html):
        if m.start() > at:
            parts.append(html[at : m.start()])
            if in_link:
                linked.append(parts[-1])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if tag == "a":
            in_link = not m["end"]
        elif tag == "br":
            parts.append(" ")
        elif tag in _BLOCKS:
            close()
            if tag not in _CONTAINERS:
                own = 0 if m["end"] else min(0, _container(tag, m["attributes"]))
            elif not m["end"]:
                kind = _container(tag, m["attributes"])
                # An article's own header holds its headline.
                if tag == "header" and not kind:
                    kind = 0 if stack[-1][1] == 1 else -1
                stack.append((tag, kind or stack[-1][1]))
            elif any(tag == t for t, _ in stack):
                while stack.pop()[0] != tag:
                    pass
    parts.append(html[at:])
    close()
    return blocks


def article_text(html: str | None, tree) -> str:
    """The text of the blocks that the tree takes for article text."""
    blocks = text_blocks(html or "")
    marked = float(any(container == 1 for _, _, container in blocks))
    sizes = [(0, 0.0), *[(text.count(" ") + 1, links) for text, links, _ in blocks], (0, 0.0)]
    chosen = [
        text
        for n, (text, _, container) in enumerate(blocks, 1)
        if _is_article(tree, (*sizes[n], *sizes[n - 1], *sizes[n + 1], container, marked))
    ]
    return "\n".join(chosen)


def extract_articles(pages: DataFrame, html: str = "html") -> DataFrame:
    """Append ``article``, the extracted text, to every page."""
    tree = article_tree()

    def make():
        return lambda documents: [[article_text(d, tree) for d in documents]]

    return add_columns(pages, [html], make, "article string")


def article_report(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """One row per page: its id, url, extracted ``text`` and the text's length in code points."""
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(html).alias("html"))
    done = extract_articles(rows)
    return done.select("page_id", "url", F.col("article").alias("text"), F.char_length("article").cast("bigint").alias("n_chars"))
