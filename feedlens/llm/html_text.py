"""The main text of web pages, as flat blocks that a decision tree keeps or drops.

A page is read once into blocks of text in page order. For each block the tree
sees how many words it has, which share of them are links, the same for the
blocks before and after it, and whether the markup around it names an article
or something that surrounds one. The tree is trained on :data:`EXAMPLES`.
"""

from __future__ import annotations

import functools
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.llm.batches import text_slices

#: Elements without text of the page.
SILENT = frozenset("head title script style noscript template textarea select option svg math iframe object audio video canvas".split())
#: Elements within a line of text.
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong
    sub sup time tt u var wbr img br""".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end an open one of the same row, unless a container stands between them.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
CONTAINERS = frozenset("ul ol menu dl table".split())

#: Elements, roles and words of classes and ids around what is no part of an article, wherever it stands.
APART = frozenset("""nav footer aside form dialog menu button ad ads advert adverts advertisement advertising adsense sponsor sponsored promo
    promotion comment comments respond reply replies disqus cookie cookies consent gdpr newsletter subscribe subscription signup login navbar
    navigation breadcrumb breadcrumbs pagination pager share sharing social related recommended popup modal search complementary contentinfo""".split())
#: Words that also name frames around whole pages; an article inside is an article still.
AROUND = frozenset("header masthead banner sidebar widget widgets notice notices alert disclaimer toolbar topbar copyright legal".split())
ARTICLE = frozenset("article main".split())

#: Labelled blocks of pages without helpful markup: words and link_pct (percent of words that are links)
#: of the block, the one before and the one after it; keep: 1 for main text.
EXAMPLES = """
words link_pct words_before link_pct_before words_after link_pct_after keep
1     100      0            0               1           100            0
1     100      1            100             1           100            0
2     100      1            100             8           0              0
3     100      2            100             70          0              0
12    90       8            80              10          95             0
25    80       30           0               20          90             0
9     60       50           0               4           100            0
6     100      90           0               3           100            0
4     0        2            100             3           100            0
7     0        2            100             2           100            0
5     0        4            60              3           90             0
6     0        1            100             0           0              0
7     0        0            0               60          0              1
5     0        2            100             80          0              1
9     0        1            100             45          5              1
4     0        50           0               70          0              1
3     0        30           0               25          0              1
60    0        9            0               70          0              1
45    5        80           0               2           100            1
30    10       3            100             40          0              1
100   20       60           10              90          0              1
22    0        5            100             3           100            1
12    0        60           0               5           0              1
8     0        0            0               0           0              1
14    0        0            0               11          0              1
5     0        14           0               12          0              1
2     0        0            0               0           0              1
1     0        0            0               0           0              1
4     0        0            0               9           0              1
"""


@functools.lru_cache(maxsize=10_000)
def _place(tag: str, names: str) -> int | None:
    """What an element says about its content: -2 apart, -1 around, 1 article, None nothing."""
    words = {tag, *re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", names).lower())}
    if tag in ("html", "body"):
        return None
    if tag in ARTICLE:
        return -2 if words & APART else 1
    return -2 if words & APART else -1 if words & AROUND else 1 if words & ARTICLE else None


class _Blocks(HTMLParser):
    """Blocks of a page: text, number of words, number of linked words and place."""

    def __init__(self):
        super().__init__()
        self.blocks: list[tuple[str, int, int, int]] = []
        self._open: list[tuple[str, int]] = []
        self._count: Counter[str] = Counter()
        self._silent = self._links = 0
        self._text: list[str] = []
        self._linked: list[str] = []

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers aren't needed."""
        return j

    def end_block(self) -> None:
        words = "".join(self._text).split()
        if words:
            place = max(-1, self._open[-1][1]) if self._open else 0
            self.blocks.append((" ".join(words), len(words), len("".join(self._linked).split()), place))
        self._text, self._linked = [], []

    def _close(self, tag: str) -> None:
        while self._open:
            name, _ = self._open.pop()
            self._count[name] -= 1
            self._silent -= name in SILENT
            self._links -= name == "a"
            if name == tag:
                return

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in INLINE:
            self.end_block()
            if self._open and self._open[-1][0] == "p":
                self._close("p")
            self._close_row(tag)
            if tag == "body" and self._count["head"]:
                self._close("head")
        elif tag == "br":
            self._text.append(" ")
        if tag in EMPTY:
            return
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        own, around = _place(tag, names), self._open[-1][1] if self._open else 0
        place = around if own is None or around == -2 else own if tag in ARTICLE or own < 0 or around >= 0 else around
        if tag in INLINE and tag != "a" and place == around:
            return
        if place != around:
            self.end_block()
        self._open.append((tag, place))
        self._count[tag] += 1
        self._silent += tag in SILENT
        self._links += tag == "a"

    def _close_row(self, tag: str) -> None:
        ends = ENDS.get(tag, ())
        if any(self._count[name] for name in ends):
            for name, _ in reversed(self._open[-100:]):
                if name in CONTAINERS:
                    return
                if name in ends:
                    return self._close(name)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self._count[tag]:
            if tag not in INLINE or self._open[-1] != (tag, self._open[-2][1] if len(self._open) > 1 else 0):
                self.end_block()
            self._close(tag)
        elif tag not in INLINE:
            self.end_block()

    def handle_data(self, data: str) -> None:
        if not self._silent:
            self._text.append(data)
            if self._links:
                self._linked.append(data + " ")


def page_blocks(html: str) -> list[tuple[str, int, int, int]]:
    """Text, words, linked words and place of each block of a page."""
    parser = _Blocks()
    parser.feed(html)
    if not re.match("<[/!?a-zA-Z]", parser.rawdata):  # a tag or comment that the page's end cuts off is no text
        parser.close()
    parser.end_block()
    return parser.blocks


def features(blocks: list[tuple[str, int, int, int]]) -> np.ndarray:
    """Each block's place and what :data:`EXAMPLES` hold of it; beyond the page's ends there are no words."""
    own = np.array([(words, 100 * min(linked, words) / words) for _, words, linked, _ in blocks]).reshape(-1, 2)
    none = np.zeros((min(1, len(own)), 2))
    place = np.array([b[3] for b in blocks], float).reshape(-1, 1)
    return np.hstack([place, own, np.vstack([none, own[:-1]]), np.vstack([own[1:], none])])


def grow(x: np.ndarray, keep: np.ndarray, smallest: int = 1) -> tuple | bool:
    """A decision tree: ``(column, limit, tree up to it, tree above)``, or the answer of a leaf.

    Each split leaves the fewest wrong pairs within its sides (Gini impurity),
    and lies midway between the examples that it parts; ties go to the first column.
    """
    share = keep.mean()
    if share in (0, 1) or len(keep) < 2 * smallest:
        return bool(share >= 0.5)
    best = None
    for column in range(x.shape[1]):
        values = np.unique(x[:, column])
        for limit in (values[1:] + values[:-1]) / 2:
            low = x[:, column] <= limit
            if min(low.sum(), (~low).sum()) < smallest:
                continue
            wrong = sum(len(part) * part.mean() * (1 - part.mean()) for part in (keep[low], keep[~low]))
            if best is None or wrong < best[0] - 1e-12:
                best = wrong, column, float(limit), low
    if best is None:
        return bool(share >= 0.5)
    _, column, limit, low = best
    return column, limit, grow(x[low], keep[low], smallest), grow(x[~low], keep[~low], smallest)


def decide(tree: tuple | bool, row: list[float]) -> bool:
    while not isinstance(tree, bool):
        column, limit, low, high = tree
        tree = low if row[column] <= limit else high
    return tree


@functools.cache
def main_text_tree() -> tuple | bool:
    """The tree of :data:`EXAMPLES`, each of which would be kept inside an article and dropped in something apart from it."""
    table = np.array([line.split() for line in EXAMPLES.strip().splitlines()[1:]], float)
    placed = [np.column_stack([np.full(len(table), place), table]) for place in (-1, 0, 1)]
    placed[0][:, -1], placed[2][:, -1] = 0, 1
    every = np.vstack(placed)
    return grow(every[:, :-1], every[:, -1])


def main_text(html: str) -> str:
    """The blocks of a page that belong to its article, joined by spaces."""
    blocks, tree = page_blocks(html), main_text_tree()
    return " ".join(block[0] for block, row in zip(blocks, features(blocks).tolist()) if decide(tree, row))


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with the main ``text`` of each page in place of its ``html``.

    Character references are decoded and white space becomes one space. A null
    or empty page, or one without an article, has an empty text. A column named ``text`` is replaced;
    rows, repeated ones too, and other columns stay as they are.
    """
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in (html, "text")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            texts = [main_text(page or "") for page in part.column(part.num_columns - 1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(texts, pa.string())], names=part.schema.names)

    rows = pages.select(*kept, F.col(f"`{html}`").alias("text"))
    return rows.mapInArrow(extract, T.StructType(rows.schema.fields))
