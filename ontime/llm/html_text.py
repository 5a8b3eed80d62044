"""Main text of web pages by a tree-structured graphical model.

Each element of a page is content or not. Potentials on single elements come
from what they look like, potentials between parent and child from how
elements nest; both are relative frequencies in labelled pages. One pass of
messages from the leaves to the root and one back (sum-product) give the exact
probability that an element is content.

A labelled page is one whose author marked the article with ``<article>`` or
``<main>``.

Names such as "sidebar" stand on parts beside an article, but also on wrappers
around it. How likely a named element lies beside the article follows from its
words, as labelled pages use them, and from what it holds of the page. That
chance weighs on all elements inside; it is never certain.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pages to learn from, at most about this many.
MAX_LABELLED_PAGES = 5_000
ROWS_PER_BATCH = 128

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr img".split())
# A start tag that also ends an open element of these kinds, up to a container.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
CONTAINERS = frozenset("html head body div section article main aside nav header footer form table ul ol dl "
                       "blockquote figure details fieldset".split())
# Names, and words in classes, ids and roles, that parts beside an article tend to have.
SURROUNDING = frozenset("""
    head nav header footer aside form script style noscript template iframe svg button select textarea dialog
    menu navbar navigation breadcrumb breadcrumbs sidebar banner notice notices alert cookie cookies consent
    ad ads advert adverts advertisement advertising sponsor sponsored promo promotion newsletter subscribe signup
    login popup modal comment comments reply replies disqus respond share sharing social related recommended
    widget toolbar pagination copyright hidden
    complementary contentinfo search""".split())
# Names that begin so tell how an element looks, not what it is: "has-sidebar", "overflow-hidden".
DESCRIBING = frozenset("has no not with without overflow".split())
# Elements that hold the article whatever they are called.
WHOLE = frozenset("html body main".split())

_TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|textarea|title|noscript|iframe)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</\1\s*>|$)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^>]*(?:>|$)|<[a-z][^>]*(?:>|$)|[^<]+|<",
    re.IGNORECASE | re.DOTALL)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_NAME_WORD = re.compile(r"[a-z]+")


# Odds that a named element lies beside the article, by its share of the page's text,
# by where the first top heading is, and by where the largest marked article is.
BESIDE = {"share little": 10.0, "share most": 0.1, "share whole": 0.05, "heading held": 0.2, "heading apart": 10.0,
          "article held": 0.01, "article apart": 20.0}


def _surrounds(attributes: str) -> set[str]:
    """Words in the class, id or role of a tag that parts beside an article tend to have."""
    found: set[str] = set()
    for value in _NAMED.findall(attributes):
        for name in "".join(value).lower().split():
            words = _NAME_WORD.findall(name)
            if words and words[0] not in DESCRIBING:
                found |= SURROUNDING.intersection(words)
    return found


class Page:
    """Elements of a page in page order, each with parent, tag and text size.

    Markup inside a line belongs to the element around it, unless its names
    say that it is no part of an article.
    """

    def __init__(self, html: str):
        self.parent, self.tags, self.size, self.linked = [-1], ["html"], [0], [0]
        self.names: dict[int, set[str]] = {}
        self.pieces: list[tuple[int, str]] = []
        self.marked = self.in_link = False
        self.open: Counter = Counter()
        stack = [0]
        for m in _TOKEN.finditer(html):
            tag = m[3]
            if tag is None:
                token = m[0]
                if token[0] != "<" or token == "<":
                    self._text(stack, unescape(token))
                continue
            tag = tag.lower()
            if tag not in INLINE:
                self.pieces.append((-1, " "))
            if tag == "a":
                self.in_link = not m[2]
            if m[2]:
                self._close(stack, {tag}, frozenset())
            elif tag not in VOID and (tag not in INLINE or _surrounds(m[4])):
                if tag == "p" or tag in CONTAINERS or tag in ENDS or tag[0] == "h" and tag[1:].isdigit():
                    self._close(stack, ENDS.get(tag, {"p"}), CONTAINERS)
                self._open(stack, tag, m[4])
        self._measure()

    def _open(self, stack: list[int], tag: str, attributes: str) -> None:
        self.marked |= tag in ("article", "main")
        self.parent.append(stack[-1])
        names = set() if tag in WHOLE else _surrounds(attributes)
        if tag in SURROUNDING:
            names.add(tag)
        if names:
            self.names[len(self.tags)] = names
        self.tags.append(tag)
        self.open[tag] += 1
        self.size.append(0)
        self.linked.append(0)
        stack.append(len(self.tags) - 1)

    def _close(self, stack: list[int], tags: set[str], until: frozenset[str]) -> None:
        if not any(self.open[tag] for tag in tags):
            return
        for i in range(len(stack) - 1, 0, -1):
            tag = self.tags[stack[i]]
            if tag in tags:
                self.open.subtract(self.tags[closed] for closed in stack[i:])
                del stack[i:]
                return
            if tag in until:
                return

    def _text(self, stack: list[int], text: str) -> None:
        self.pieces.append((stack[-1], text))
        length = len(text) - text.count(" ")
        self.size[stack[-1]] += length
        if self.in_link:
            self.linked[stack[-1]] += length

    def _measure(self) -> None:
        """Sum up text by element, and find the top heading and the largest marked article."""
        self.whole, self.last = list(self.size), list(range(len(self.tags)))
        for i in range(len(self.tags) - 1, 0, -1):
            parent = self.parent[i]
            self.whole[parent] += self.whole[i]
            self.last[parent] = max(self.last[parent], self.last[i])
        marks = [i for i, tag in enumerate(self.tags) if tag in ("article", "main")] if self.marked else []
        self.article = max(marks, key=self.whole.__getitem__, default=None)
        self.heading = self.tags.index("h1") if "h1" in self.tags else None

    def around(self, i: int, inner: int | None) -> bool:
        """Whether element ``i`` is or holds element ``inner``; elements lie in page order."""
        return inner is not None and i <= inner <= self.last[i]

    def holds(self, i: int) -> list[str]:
        """What element ``i`` holds of the page."""
        share = self.whole[i] / (self.whole[0] or 1)
        shown = ["share " + ("little" if share < 0.5 else "most" if share < 0.8 else "whole")]
        if self.heading is not None:
            shown.append("heading held" if self.around(i, self.heading) else "heading apart")
        if self.around(i, self.article):
            shown.append("article held")
        elif self.article is not None and not self.around(self.article, i):
            shown.append("article apart")
        return shown

    def looks(self, i: int) -> tuple[str, ...]:
        """What element ``i`` shows by itself."""
        size = self.size[i]
        return (f"tag {self.tags[i]}", f"size {min(3, len(str(size)) - 1) if size else 'none'}",
                f"linked {2 * self.linked[i] > size}")

    def nesting(self, i: int) -> str:
        """The kind of bond between element ``i`` and its parent."""
        return "container" if self.tags[i] in CONTAINERS else "part"

    def beside(self) -> list[bool]:
        """Which elements of a marked page lie in named parts that do not hold the article."""
        made: list[bool] = []
        for i, parent in enumerate(self.parent):
            made.append(i > 0 and made[parent] or i in self.names and not self.around(i, self.article))
        return made

    def labels(self) -> list[int]:
        """1 for elements of the marked article, without named parts in it."""
        made: list[int] = []
        for i, (tag, beside) in enumerate(zip(self.tags, self.beside())):
            in_article = tag in ("article", "main") or i > 0 and made[self.parent[i]]
            made.append(int(bool(in_article) and not beside))
        return made


# Observations that stand in where labelled pages are silent.
PRIOR = Counter({
    ("tag p", 1): 8.0, ("tag p", 0): 0.5, ("tag html", 0): 50.0, ("judged", 1): 10.0,
    ("judged", 0): 10.0, ("container", 0, 0): 5.0, ("container", 0, 1): 5.0, ("container", 1, 1): 5.0,
    ("container", 1, 0): 1.0, ("part", 0, 0): 1.0, ("part", 0, 1): 0.01, ("part", 1, 1): 5.0, ("part", 1, 0): 0.1,
})


def observe(html: str) -> Counter:
    """Counts of looks by state, of nesting by both states, and of names by place in one page.

    Looks count only outside of parts beside the article: a list in a menu says nothing
    about a list in an article.
    """
    page = Page(html)
    seen: Counter = Counter()
    if page.marked:
        labels, beside = page.labels(), page.beside()
        for i, names in page.names.items():
            seen.update((f"name {name}", int(not page.around(i, page.article))) for name in names)
        for i, label in enumerate(labels):
            if not beside[i]:
                seen[("judged", label)] += 1
                seen.update((look, label) for look in page.looks(i))
            if i:
                seen[(page.nesting(i), labels[page.parent[i]], label)] += 1
    return seen


class ContentModel:
    """Potentials from counts, and the marginals that follow from them."""

    def __init__(self, counts: Counter):
        self.counts = counts + PRIOR
        self.known: dict[str, tuple[float, float]] = {}
        self.bonds = {}
        for kind in ("container", "part"):
            for state in (0, 1):
                both = [self.counts[(kind, state, child)] for child in (0, 1)]
                self.bonds[kind, state] = (both[0] / sum(both), both[1] / sum(both))

    def _look(self, look: str) -> tuple[float, float]:
        if look not in self.known:
            seen = self.counts[look, 0] + self.counts[look, 1]
            # What no labelled page shows says nothing, however common content is.
            self.known[look] = (1.0, 1.0) if not seen else tuple(
                (self.counts[look, s] + 0.5) / (self.counts["judged", s] + 1) for s in (0, 1))
        return self.known[look]

    def _beside(self, page: Page, i: int) -> float:
        """Probability that the named element ``i`` lies beside the article, not around it."""
        odds = 0.0
        for name in page.names[i]:
            around, beside = (self.counts[f"name {name}", s] for s in (0, 1))
            # However often a name was seen in one place, it can turn up in the other.
            odds = max(odds, (5 + beside + around / 5) / (1 + around + beside / 5))
        for shown in page.holds(i):
            odds *= BESIDE[shown]
        return odds / (1 + odds)

    def content(self, page: Page) -> list[float]:
        """Probability of each element of ``page`` to be content."""
        n = len(page.tags)
        up0, up1, own = [1.0] * n, [1.0] * n, []
        # Probability that no named element around an element lies beside the article.
        free = [1.0] * n
        for i in range(n):
            if i:
                free[i] = free[page.parent[i]]
            if i in page.names:
                free[i] = min(free[i], 1 - self._beside(page, i))
            for look in page.looks(i):
                a, b = self._look(look)
                up0[i] *= a
                up1[i] *= b
            # Beside the article, any look is as likely as where it is most common.
            up0[i], up1[i] = free[i] * up0[i] + (1 - free[i]) * max(up0[i], up1[i]), free[i] * up1[i]
        sent: list[tuple[float, float]] = [(1.0, 1.0)] * n
        for i in range(n - 1, 0, -1):
            kind, parent = page.nesting(i), page.parent[i]
            (a, b), (c, d) = self.bonds[kind, 0], self.bonds[kind, 1]
            m0, m1 = a * up0[i] + b * up1[i], c * up0[i] + d * up1[i]
            total = m0 + m1 or 1.0
            sent[i] = (m0 / total or 1e-300, m1 / total or 1e-300)
            p0, p1 = up0[parent] * sent[i][0], up1[parent] * sent[i][1]
            total = p0 + p1 or 1.0
            up0[parent], up1[parent] = p0 / total, p1 / total
        for i in range(n):
            if i:
                parent = page.parent[i]
                rest0, rest1 = (1 - own[parent]) / sent[i][0], own[parent] / sent[i][1]
                (a, b), (c, d) = self.bonds[page.nesting(i), 0], self.bonds[page.nesting(i), 1]
                b0, b1 = up0[i] * (a * rest0 + c * rest1), up1[i] * (b * rest0 + d * rest1)
            else:
                b0, b1 = up0[0], up1[0]
            own.append(b1 / (b0 + b1) if b0 + b1 else 0.0)
        return own

    def text(self, html: str) -> str:
        """Text of the content elements, with single spaces between blocks."""
        page = Page(html)
        content = self.content(page)
        return " ".join("".join(text for i, text in page.pieces if i < 0 or content[i] > 0.5).split())


def learn(pages: DataFrame, max_pages: int = MAX_LABELLED_PAGES) -> ContentModel:
    """Learn from about ``max_pages`` of ``pages``, drawn by a hash of the text.

    Only counts per kind of element reach the driver.
    """
    share = min(1.0, max_pages / max(1, pages.count()))
    drawn = pages.select("html").filter(F.pmod(F.xxhash64("html"), F.lit(1_000_000)) < int(share * 1_000_000))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for html in batch.column(0):
                seen += observe(html.as_py() or "")
        yield pa.RecordBatch.from_pydict({"key": pa.array(map("\t".join, (map(str, k) for k in seen)), pa.string()),
                                          "n": pa.array(seen.values(), pa.float64())})

    counts: Counter = Counter()
    for key, n in drawn.mapInArrow(run, "key string, n double").groupBy("key").agg(F.sum("n")).collect():
        counts[tuple(int(part) if part in ("0", "1") else part for part in key.split("\t"))] = n
    return ContentModel(counts)


def extract_text(pages: DataFrame, model: ContentModel | None = None) -> DataFrame:
    """Main text of each row of ``pages`` (``page_id``, ``url``, ``html``).

    ``text`` is empty for pages without an article and for NULL html. Without
    a ``model``, one is learned from ``pages``.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model or learn(pages))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        extract = shared.value.text
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_PER_BATCH):
                part = batch.slice(start, ROWS_PER_BATCH)
                texts = pa.array([extract(html) if html else "" for html in part.column(2).to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), texts], ["page_id", "url", "text"])

    kinds = dict(pages.dtypes)
    return (pages.select("page_id", "url", "html")
            .mapInArrow(run, f"page_id {kinds['page_id']}, url string, text string"))
