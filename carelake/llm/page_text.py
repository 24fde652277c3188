"""Main text of web pages: boosted trees over the page's elements.

A page becomes a tree of block elements.  Boosted trees judge each element by
its tag, the words in its attributes, its depth, the amount of text and links
below it and its place among its siblings.  The final choice is made for the
tree as a whole: an element can only be kept inside kept ancestors, and of all
such choices the likeliest is taken, by one pass from the leaves up.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.llm.boosted_trees import BoostedTrees, fit_trees
from carelake.llm.page_layouts import page

TRAINING_PAGES = 1500

BLOCKS = frozenset(
    "body article section main nav header footer aside div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th caption"
    " blockquote pre figure figcaption address details summary form fieldset hr html".split()
)
HIDDEN = frozenset("head title script style noscript template button select textarea svg iframe object".split())
# What a head can hold; anything else ends it, also without an end tag.
HEAD_PARTS = frozenset("title script style noscript template base link meta".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
# An element of the first kind ends open elements of the second.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
SCOPES = frozenset("body article section main nav header footer aside div ul ol dl table blockquote figure form html".split())

TAG_GROUPS = (("article", "main"), ("nav",), ("header",), ("footer",), ("aside",), ("section",), ("div",), ("p",), ("h1",), ("h2", "h3", "h4", "h5", "h6"), ("ul", "ol", "li"), ("table", "tr", "td", "th"))
ATTRIBUTE_GROUPS = (
    "article|content|post|entry|story|body|text|main|blog",
    "nav|menu|breadcrumb|navbar|topnav",
    "foot|footer|copyright|bottom|legal",
    "side|sidebar|widget|related|recommended|aside|tags|more",
    "ad|ads|advert|advertisement|banner|promo|sponsor|sponsored",
    "cookie|notice|consent|newsletter|subscribe|popup|modal|alert",
    "comment|comments|responses|discussion|disqus|replies",
    "head|header|masthead|logo|share|social|buttons",
)
_GROUP = {word: i for i, words in enumerate(ATTRIBUTE_GROUPS) for word in words.split("|")}
_SPACE = re.compile(r"[ \t\n\r\f\v]+")


class _Element:
    __slots__ = ("tag", "parent", "depth", "marks", "children", "text", "links", "below", "label")

    def __init__(self, tag: str, parent: _Element | None, marks: tuple[int, ...] = (), label: int | None = None):
        self.tag, self.parent, self.marks = tag, parent, marks
        self.depth = parent.depth + 1 if parent else 0
        self.label = label if label is not None or parent is None else parent.label
        self.children = self.text = self.links = self.below = 0


class _Reader(HTMLParser):
    """Elements in page order, and the text blocks with the element they lie in.

    ``unclosed`` has the places of hidden elements without an end tag.  They end
    at the next block element; the reader adds those that it finds.
    """

    def __init__(self, unclosed: frozenset[tuple[int, int]] = frozenset()) -> None:
        super().__init__(convert_charrefs=True)
        self.known = unclosed
        self.unclosed = set(unclosed)
        self.forms: list[_Element] = []
        self.elements = [_Element("html", None)]
        self.blocks: list[tuple[int, str]] = []
        self.open: list[tuple[str, int]] = [("html", 0)]
        self.hidden: list[tuple[str, tuple[int, int]]] = []
        self.link = 0
        self.parts: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        if self.parts:
            text = _SPACE.sub(" ", "".join(self.parts)).strip(" ")
            if text:
                at = self.open[-1][1]
                self.blocks.append((at, text))
                self.elements[at].text += len(text)
                self.elements[at].links += min(self.linked, len(text))
        self.parts, self.linked = [], 0

    def close(self) -> None:
        super().close()
        self.show_from(0)
        self.end_block()
        self.drop_forms()

    def show_from(self, at: int) -> None:
        """End the hidden elements from ``at`` on, which had no end tags."""
        self.unclosed.update(place for tag, place in self.hidden[at:] if tag in HIDDEN and tag != "head")
        del self.hidden[at:]

    def drop_forms(self) -> None:
        """Leave out closed forms, unless one holds most of the page's text."""
        if not self.forms:
            return
        for e in reversed(self.elements):
            e.below += e.text
            if e.parent:
                e.parent.below += e.below
        gone = {id(e) for e in self.forms if 2 * e.below <= self.elements[0].below}
        place: dict[int, int] = {}
        kept = []
        for i, e in enumerate(self.elements):
            if id(e) in gone or id(e.parent) in gone:
                gone.add(id(e))
            else:
                place[i] = len(kept)
                kept.append(e)
        self.elements = kept
        self.blocks = [(place[at], text) for at, text in self.blocks if at in place]

    def pop_to(self, at: int) -> None:
        self.end_block()
        del self.open[at:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        while self.hidden:
            name, place = self.hidden[-1]
            if tag in HEAD_PARTS if name == "head" else place not in self.known or tag not in BLOCKS and tag != name:
                break
            self.hidden.pop()
        if self.hidden:
            if tag in BLOCKS | HIDDEN and tag not in EMPTY:
                self.hidden.append((tag, self.getpos()))
            return
        if tag == "br":
            self.parts.append(" ")
        if tag in HIDDEN:
            self.hidden.append((tag, self.getpos()))
            return
        if tag == "a":
            self.link += 1
        if tag not in BLOCKS:
            return
        self.end_block()
        self.link = 0
        for i in range(len(self.open) - 1, 0, -1):
            name = self.open[i][0]
            if name == "p" or name in ENDS.get(tag, ()):
                self.pop_to(i)
                if name != "p":
                    break
            elif name in SCOPES:
                break
        if tag in EMPTY or tag in ("html", "body"):
            return
        named = dict(attrs)
        words = re.split(r"[^a-z]+", " ".join(named.get(k) or "" for k in ("class", "id", "role")).lower())
        label = named.get("data-main")
        parent = self.elements[self.open[-1][1]]
        parent.children += 1
        self.elements.append(_Element(tag, parent, tuple({_GROUP[w] for w in words if w in _GROUP}), int(label) if label in ("0", "1") else None))
        self.open.append((tag, len(self.elements) - 1))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in EMPTY:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            for i in range(len(self.hidden) - 1, -1, -1):
                if self.hidden[i][0] == tag:
                    self.show_from(i + 1)
                    self.hidden.pop()
                    return
            if all(name != tag for name, _ in self.open[1:]):
                return
            self.show_from(0)  # the element around them ends
        if tag == "a":
            self.link = max(self.link - 1, 0)
        if tag in BLOCKS:
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i][0] == tag:
                    if tag == "form":
                        self.forms.append(self.elements[self.open[i][1]])
                    self.pop_to(i)
                    return

    def handle_data(self, data: str) -> None:
        if len(self.hidden) == 1 and self.hidden[0][0] == "head" and data.strip():
            self.hidden.clear()
        if not self.hidden:
            self.parts.append(data)
            if self.link:
                self.linked += len(data)


def read_page(html: str) -> _Reader:
    reader = _Reader()
    while True:
        reader.feed(html)
        reader.close()
        if len(reader.unclosed) == len(reader.known):
            return reader
        reader = _Reader(frozenset(reader.unclosed))


def features(reader: _Reader) -> np.ndarray:
    """One row per element."""
    elements = reader.elements
    number = {id(e): i for i, e in enumerate(elements)}
    parent = np.array([number[id(e.parent)] if e.parent else 0 for e in elements])
    own = np.array([[e.text, e.links, 1] for e in elements], dtype=float)
    total = own.copy()
    for i in range(len(elements) - 1, 0, -1):
        total[parent[i]] += total[i]
    index, seen = np.zeros(len(elements)), np.zeros(len(elements))
    inherited = np.zeros((len(elements), len(TAG_GROUPS) + len(ATTRIBUTE_GROUPS)))
    for i, e in enumerate(elements):
        index[i] = seen[parent[i]]
        seen[parent[i]] += 1
        if i:
            inherited[i] = inherited[parent[i]] * 0.5
        for k, tags in enumerate(TAG_GROUPS):
            if e.tag in tags:
                inherited[i, k] = 1
        for k in e.marks:
            inherited[i, len(TAG_GROUPS) + k] = 1
    siblings = seen[parent]
    whole = max(total[0, 0], 1.0)
    return np.column_stack(
        [
            inherited,
            np.array([e.depth for e in elements]),
            np.log1p(total[:, 0]),
            total[:, 0] / whole,
            total[:, 1] / np.maximum(total[:, 0], 1),
            total[:, 0] / total[:, 2],
            total[:, 2],
            np.log1p(own[:, 0]),
            siblings,
            index / np.maximum(siblings, 1),
            total[:, 0] / np.maximum(total[parent, 0], 1),
        ]
    )


def choose(reader: _Reader, odds: np.ndarray) -> list[str]:
    """Text blocks of the likeliest choice in which kept elements have kept ancestors.

    Elements without text of their own follow from the others and count a little.
    """
    elements = reader.elements
    number = {id(e): i for i, e in enumerate(elements)}
    parent = [number[id(e.parent)] if e.parent else -1 for e in elements]
    weight = np.array([1.0 if e.text else 0.1 for e in elements])
    gain = odds * weight  # of keeping an element over dropping it
    gain[0] = 0.0
    best = gain.copy()
    for i in range(len(elements) - 1, 0, -1):
        best[parent[i]] += max(best[i], 0.0)
    kept = np.zeros(len(elements), dtype=bool)
    kept[0] = True
    for i in range(1, len(elements)):
        kept[i] = kept[parent[i]] and best[i] > 0
    return [text for at, text in reader.blocks if kept[at]]


@lru_cache(maxsize=1)
def trained() -> BoostedTrees:
    """Trees fitted on ``TRAINING_PAGES`` made-up layouts, the same every time."""
    x, y = [], []
    for seed in range(TRAINING_PAGES):
        reader = read_page(page(seed))
        labels = np.array([-1 if e.label is None else e.label for e in reader.elements])
        x.append(features(reader)[labels >= 0])
        y.append(labels[labels >= 0])
    return fit_trees(np.concatenate(x), np.concatenate(y).astype(float))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page, blocks joined by line breaks.

    A null or empty page, and one without main text, gives an empty text.
    Headings count as text; the title in the page's head does not.  Columns other
    than ``page_id``, ``url`` and ``html`` are ignored, and repeated rows repeat.
    """
    model = trained()

    @F.arrow_udf(T.StringType())
    def text(pages: pa.Array) -> pa.Array:
        out: list[str] = []
        values = pages.fill_null("")
        for start in range(0, len(values), 500):
            readers = [read_page(html) for html in values.slice(start, 500).to_pylist()]
            odds = model.log_odds(np.concatenate([features(r) for r in readers]))
            ends = np.cumsum([len(r.elements) for r in readers])
            out += ["\n".join(choose(r, o)) for r, o in zip(readers, np.split(odds, ends[:-1]))]
        return pa.array(out, pa.string())

    return pages.select("page_id", "url", text(F.col("html").cast("string")).alias("text"))
