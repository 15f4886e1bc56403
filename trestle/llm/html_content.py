"""The main text of web pages, by a graphical model over each page's element tree.

Every element is content or not. Its own features (tag, words in class and id, amount of text, share of links) speak
for either, and potentials tie each element to its parent. Sum-product messages, first upward and then downward, give
each element's marginal. The weights are fitted to labelled pages by likelihood, with the same messages.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose text is never shown as text.
SILENT = frozenset("head title script style noscript template svg math iframe object select textarea button".split())
#: Elements that flow within a line: they do not separate words.
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var".split())
#: An open element that the start of another one ends.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: What the words in class, id and role say about an element.
HINTS = {
    "main": "article main content post entry story body text prose page",
    "navigation": "nav navigation menu navbar breadcrumb breadcrumbs pagination pager toc tabs header masthead topbar skip",
    "frame": "footer foot colophon copyright legal sidebar aside widget rail secondary",
    "advert": "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner outbrain taboola",
    "notice": "cookie cookies consent gdpr notice alert popup modal overlay newsletter subscribe subscription signup login paywall form search",
    "comment": "comment comments reply replies respond disqus discussion",
    "related": "related recommended more share sharing social follow tags meta byline author",
}
_HINT = {word: kind for kind, words in HINTS.items() for word in words.split()}
#: The attribute that marks content in labelled pages: 1 from this element down, 0 from this element down.
LABEL = "data-label"


class Element:
    __slots__ = ("tag", "parent", "children", "features", "label", "chars", "linked", "words", "silent")

    def __init__(self, tag: str, parent: int, silent: bool):
        self.tag, self.parent, self.silent = tag, parent, silent
        self.children: list[int] = []
        self.features: list[str] = []
        self.label = self.chars = self.linked = self.words = 0


class Page(HTMLParser):
    """A page's elements, parents first, and its pieces of text with the element that each belongs to."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.elements = [Element("#page", -1, False)]
        self.pieces: list[tuple[int, str]] = []
        self.open = [0]
        self.feed(html)
        self.close()
        self._describe()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            # A paragraph ends where the next block begins, with whatever was left open inside it.
            for at in range(len(self.open) - 1, 0, -1):
                name = self.elements[self.open[at]].tag
                if name == "p" or name in CLOSES.get(tag, ()):
                    if tag != "br":
                        del self.open[at:]
                    break
                if name not in INLINE:
                    break
        parent = self.open[-1]
        if tag in VOID:
            if tag in ("br", "hr"):
                self.pieces.append((parent, " "))
            return
        above = self.elements[parent]
        element = Element(tag, parent, above.silent or tag in SILENT)
        element.label = above.label
        hints = set()
        for name, value in attrs:
            if name in ("class", "id", "role") and value:
                hints.update(_HINT[w] for w in re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1-\2", value).lower()) if w in _HINT)
            elif name == LABEL:
                element.label = int(value == "1")
            elif name == "hidden" or (name == "style" and value and re.search(r"display:\s*none", value)):
                element.silent = True
        element.features = [f"tag {tag}", *(f"hint {h}" for h in hints)]
        above.children.append(len(self.elements))
        self.open.append(len(self.elements))
        self.elements.append(element)
        if tag not in INLINE:
            self.pieces.append((parent, " "))

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            name = self.elements[self.open[at]].tag
            if name == tag:
                del self.open[at:]
                break
            if tag in INLINE and name not in INLINE:
                return
        if tag not in INLINE:
            self.pieces.append((self.open[-1], " "))

    def handle_data(self, data: str) -> None:
        if not self.elements[self.open[-1]].silent:
            self.pieces.append((self.open[-1], data))

    def _describe(self) -> None:
        elements = self.elements
        for at, text in self.pieces:
            elements[at].chars += len(text.strip())
        for element in reversed(elements):
            if element.tag == "a":
                element.linked = element.chars
            if element.parent >= 0:
                elements[element.parent].chars += element.chars
                elements[element.parent].linked += element.linked
        for element in elements:
            links = element.linked / element.chars if element.chars else 0
            element.features += [f"size {min(4, int(math.log10(element.chars + 1)))}", f"links {min(2, int(links * 3))}"]


def marginals(page: Page, weights: dict[str, float]) -> tuple[list[float], list[tuple[float, float]]]:
    """The probability that each element is content, and that it and its parent both are, or neither is.

    Messages carry the log-odds of content. A child's potential adds "tie" if its label equals its parent's.
    """
    elements = page.elements
    own = [sum(weights.get(f, 0.0) for f in e.features) + weights.get("bias", 0.0) for e in elements]
    tie = math.exp(min(max(weights.get("tie", 0.0), -8), 8))
    pass_on = lambda odds: math.log((tie * math.exp(odds) + 1) / (math.exp(odds) + tie))
    clip = lambda x: min(max(x, -30.0), 30.0)
    up, sent = own[:], [0.0] * len(own)
    for at in range(len(elements) - 1, 0, -1):
        up[at] = clip(up[at])
        sent[at] = pass_on(up[at])
        up[elements[at].parent] += sent[at]
    full = up[:]
    full[0] = clip(full[0])
    both = [(0.0, 0.0)] * len(own)
    for at in range(1, len(elements)):
        above = clip(full[elements[at].parent] - sent[at])
        full[at] = clip(up[at] + pass_on(above))
        a, b = math.exp(above), math.exp(up[at])
        total = tie * a * b + a + b + tie
        both[at] = (tie * a * b / total, tie / total)
    return [1 / (1 + math.exp(-x)) for x in full], both


def fit(labelled: list[str], rounds: int = 30, rate: float = 0.3, decay: float = 1e-3) -> dict[str, float]:
    """Weights that make the labels of these pages likely. Pages mark content with the attribute LABEL.

    Gradient ascent: each weight grows by how much more often its feature goes with content in the labels than in
    the marginals. No pages give no weights, and then every element is as likely as not.
    """
    pages = [Page(html) for html in labelled]
    weights: dict[str, float] = defaultdict(float)
    sizes: dict[str, float] = defaultdict(lambda: 1e-8)
    for _ in range(rounds):
        for page in pages:
            slope: dict[str, float] = defaultdict(float)
            content, both = marginals(page, weights)
            for at, element in enumerate(page.elements):
                miss = element.label - content[at]
                slope["bias"] += miss
                for feature in element.features:
                    slope[feature] += miss
                if at:
                    slope["tie"] += (element.label == page.elements[element.parent].label) - sum(both[at])
            for name, value in slope.items():
                value -= decay * weights[name]
                sizes[name] += value * value
                weights[name] += rate * value / math.sqrt(sizes[name])
    return dict(weights)


def main_text(html: str, weights: dict[str, float]) -> str:
    """The text of the elements that are more likely content than not, in page order, with single spaces."""
    page = Page(html)
    content, _ = marginals(page, weights)
    return " ".join("".join(text if text == " " or content[at] > 0.5 else "" for at, text in page.pieces).split())


def extract(pages: DataFrame, weights: dict[str, float], html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The columns in keep, text and n_chars of every page. Null and empty pages have an empty text."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html or "", weights) for html in batch.column("html").to_pylist()]
            yield pa.record_batch([batch.column("row"), pa.array(texts, pa.string())], ["row", "text"])

    source = pages.select(F.struct(*(pages[c] for c in keep)).alias("row"), pages[html_col].alias("html"))
    found = source.mapInArrow(read, f"row {source.schema['row'].dataType.simpleString()}, text string")
    return found.select(*(F.col("row").getField(c).alias(c) for c in keep), "text", F.length("text").cast("long").alias("n_chars"))
