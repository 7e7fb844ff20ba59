"""Main text of web pages by tag-path ratios.

A page is cut into blocks of text, each with its tag path from the root.
Navigation, adverts and other template text repeats short, unpunctuated
blocks on the same few paths, while an article's paths carry long sentences.
So the text length and the punctuation marks are added up per path and
divided by the path's blocks, both ratios are smoothed over neighbouring
blocks in page order and fused, and the blocks above a threshold mark the
article, which is the element around them.

Inside the article, too, the path ratios decide.  A path that carries far less
than the article's typical path, and no more than a sentence or two, is an
advert or a notice.  Headings, lists, tables, quotes and code stay whatever
their ratios are, and so does a short line on a path that also carries long
ones.  Links are content where their own path's ratios reach the threshold, or
where the path also carries text of the article; other lists of links are
menus.

Some tags, classes, ids and roles tell what a part is.  Comments, adverts and
notices are never the article, however long they are.  A name of the page's
layout only lowers its blocks' ratios, since layouts name what stands beside
the article on the article's own element, too.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame

from tracklake.llm.batches import map_texts

# Smoothing weights over a block and its neighbours at distance 1 and 2.
KERNEL = np.array([0.05, 0.25, 0.4, 0.25, 0.05])
# Blocks reach the article from this share of the page's highest fused ratio.
THRESHOLD = 0.3
# A path inside the article carries text of it from this share of the typical path's ratio, or from this ratio
# (130 characters with three punctuation marks) where the others are much longer.
PATH_SHARE = 0.3
PATH_ENOUGH = 20.0
# Factor on the ratios of blocks in an element named like template.
NAMED = 0.1

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub"
    " sup time tt u var wbr img".split()
)
_CLOSES_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main"
    " menu nav ol p pre section table ul".split()
)
# A new item ends an open one of these tags, looked for inside its list or table only.
_ITEMS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
_TEMPLATE_TAGS = frozenset("head nav aside footer form button select menu dialog iframe object canvas audio video".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# What stands in these is short by nature.
_STRUCTURED = _HEADINGS | frozenset("li dt dd td th caption figcaption blockquote pre address".split())
_NEVER_NAMED = _HEADINGS | {"html", "body", "main"}
# Text by or for others than the article's author and reader.
_FOREIGN_NAMES = re.compile(
    r"(?<![a-z])(ads?|advert\w*|sponsor\w*|promo\w*|cookies?|consent|gdpr|notices?|notifications?|alerts?|comments?|disqus"
    r"|replies|newsletter|subscribe|subscription|login|signup|popup|modal)(?![a-z])"
)
_TEMPLATE_NAMES = re.compile(
    r"(?<![a-z])(banners?|nav|navbar|navigation|menus?|breadcrumbs?|sidebars?|footer|share|sharing|social|related|recommended"
    r"|overlay|toolbar|pagination|pager|widgets?|contentinfo|complementary|search)(?![a-z])"
)
# has-comments or no-ads say something about the article's own element.
_ABOUT = re.compile(r"(?<![\w-])(?:has|with|no|without)-[\w-]+")
_HEADER_NAMES = re.compile(r"(?<![a-z])(header|masthead|topbar|banner)(?![a-z])")
_NAMING = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?<![\w-])(?:hidden(?=[\s/=]|$)|aria-hidden\s*=\s*["']?true|style\s*=\s*["'][^"']*display\s*:\s*none)""", re.I)
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|svg|math|title)\b[^>]*+>.*?(?:</\1\b[^>]*+>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:\"[^\"]*+\"|'[^']*+'|[^>\"'])*+)>"
    r"|</?[a-z][^>]*+>|<[!?/][^>]*+>",
    re.I | re.S,
)
_PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？]")


class _Element:
    __slots__ = ("tag", "path", "template", "foreign", "named", "structured", "article", "parent", "first", "last")

    def __init__(self, tag, path, parent, first):
        self.tag, self.path, self.parent, self.first, self.last = tag, path, parent, first, None
        self.template = self.foreign = self.named = self.structured = False
        self.article = parent and parent.article


class _Page:
    """Blocks of one page, with the path and the element of each."""

    def __init__(self, html: str):
        self.paths: dict[tuple[int, str], int] = {}
        self.blocks: list[tuple[str, _Element, bool]] = []
        self.pieces: list[str] = []
        self.linked = self.unlinked = False
        self.links = 0
        self.open: Counter = Counter()
        self.stack = [_Element("", 0, None, 0)]
        self.elements: list[_Element] = []
        end = 0
        # A tag cut off by the end of the page ends there.
        for m in _MARKUP.finditer(f"{html}>"):
            if m.start() > end:
                self.add(html[end : m.start()])
            end = m.end()
            if m[3]:
                tag = m[3].lower()
                self.close(tag) if m[2] else self.start(tag, m[4])
        self.add(html[end:])
        self.end_block()
        for e in self.stack:
            e.last = len(self.blocks)
        self.settle_names()

    def settle_names(self) -> None:
        """Pass names on to the elements inside, and drop those that can't be right.

        An element that holds the article isn't template whatever it is
        called, nor is one with a layout's name that holds most of the page's
        punctuated text.  If nothing but comments, adverts and notices is
        left of a page without a marked article, their names are wrong.
        """
        others = {e for e in self.elements if e.foreign}
        for e in self.elements:
            if e.parent in others:
                others.add(e)
        marks = [0 if e.template else len(_PUNCTUATION.findall(t)) for t, e, _ in self.blocks]
        before = [0, *accumulate(marks)]

        def held(e: _Element) -> int:
            return before[e.last] - before[e.first]

        articles = [e for e in self.elements if e.article is e]
        article = max((e for e in articles if e not in others), key=held, default=None)
        # Several articles among the comments are comments; a single one with most of the text is the article.
        if not article and len(articles) == 1 and 2 * held(articles[0]) > before[-1]:
            article = articles[0]
        if not article and all(e.template or e in others for _, e, _ in self.blocks):
            others = set()
            for e in self.elements:
                e.foreign = False
        own = [0 if e in others else n for n, (_, e, _) in zip(marks, self.blocks)]
        before = [0, *accumulate(own)]
        for e in self.elements:
            if article and e.first <= article.first and article.last <= e.last:
                e.foreign = e.named = False
            elif 2 * held(e) > before[-1]:
                e.named = False
            e.foreign = e.foreign or e.parent.foreign
            e.named = e.named or e.parent.named

    def add(self, text: str) -> None:
        text = unescape(text)
        self.pieces.append(text)
        if text and not text.isspace():
            if self.links:
                self.linked = True
            else:
                self.unlinked = True

    def end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.blocks.append((text, self.stack[-1], self.linked and not self.unlinked))
        self.pieces, self.linked, self.unlinked = [], False, False

    def pop(self) -> None:
        e = self.stack.pop()
        self.open[e.tag] -= 1
        e.last = len(self.blocks)

    def close_within(self, tags, border) -> None:
        """Close the nearest open element of ``tags``, not looking past ``border``."""
        if any(self.open[t] > 0 for t in tags):
            for depth in range(len(self.stack) - 1, 0, -1):
                if self.stack[depth].tag in tags:
                    while len(self.stack) > depth:
                        self.pop()
                    return
                if self.stack[depth].tag in border:
                    return

    def start(self, tag: str, attributes: str) -> None:
        if tag in _INLINE:
            self.links += tag == "a"
            return
        self.end_block()
        if tag in _VOID:
            return
        if tag in _CLOSES_PARAGRAPH:
            self.close_within({"p"}, {"table", "td", "th", "button"})
        if tag in _ITEMS:
            self.close_within(*_ITEMS[tag])
        parent = self.stack[-1]
        names = " ".join(a or b or c for a, b, c in _NAMING.findall(attributes)).lower()
        path = self.paths.setdefault((parent.path, f"{tag}.{names}"), len(self.paths) + 1)
        element = _Element(tag, path, parent, len(self.blocks))
        article = parent.article
        element.structured = parent.structured or tag in _STRUCTURED
        element.template = parent.template or tag in _TEMPLATE_TAGS or bool(_HIDDEN.search(attributes)) or not article and tag == "header"
        if names and tag not in _NEVER_NAMED:
            told = _ABOUT.sub("", names)
            element.foreign = bool(_FOREIGN_NAMES.search(told))
            element.named = bool(_TEMPLATE_NAMES.search(told) or not article and _HEADER_NAMES.search(told))
        if not article and (tag in ("article", "main") or "main" in names.split()):
            element.article = element
        self.stack.append(element)
        self.elements.append(element)
        self.open[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _INLINE:
            self.links = max(0, self.links - (tag == "a"))
            return
        self.end_block()
        if self.open[tag] > 0:
            while self.stack[-1].tag != tag:
                self.pop()
            self.pop()
            self.links = 0


def _fused_ratios(blocks: list[tuple[str, _Element, bool]]) -> tuple[np.ndarray, np.ndarray]:
    """Text ratio times punctuation ratio of each block's path, smoothed and as they are."""
    keys: dict = {}
    path = np.array([keys.setdefault((e.path, link), len(keys)) for _, e, link in blocks])
    length = np.array([len(t) for t, _, _ in blocks], float)
    marks = np.array([len(_PUNCTUATION.findall(t)) for t, _, _ in blocks], float)
    nodes = np.bincount(path)
    ratios = [(np.bincount(path, weights=x) / nodes)[path] for x in (length, marks + 0.1)]
    smooth = [np.convolve(np.pad(r, 2, mode="edge"), KERNEL, mode="valid") for r in ratios]
    lowered = np.where([e.named for _, e, _ in blocks], NAMED, 1)
    return np.sqrt(smooth[0] * smooth[1]) * lowered, np.sqrt(ratios[0] * ratios[1]) * lowered


def _carries_text(blocks: list[tuple[str, _Element, bool]], own: np.ndarray) -> np.ndarray:
    """Tell for each block whether its path's ratios are those of the article's text.

    The typical ratio is the one that half of the text reaches.
    """
    order = np.argsort(own)
    length = np.cumsum(np.array([len(t) for t, _, _ in blocks])[order])
    typical = own[order[np.searchsorted(length, length[-1] / 2)]]
    return own >= min(PATH_SHARE * typical, PATH_ENOUGH)


def main_text(html: str) -> str:
    """Return the main text of a page, blocks joined by one space."""
    page = _Page(html)
    shown = [(i, b) for i, b in enumerate(page.blocks) if not b[1].template and not b[1].foreign]
    if any(b[1].article and not b[1].named for _, b in shown):
        shown = [(i, b) for i, b in shown if b[1].article]
    if not shown:
        return ""
    ratios, own = _fused_ratios([b for _, b in shown])
    high = ratios >= THRESHOLD * ratios.max()
    core = np.flatnonzero(high)
    first, last = shown[core[0]][0], shown[core[-1]][0]
    region = shown[core[0]][1][1]
    while region.parent and not (region.first <= first and last < region.last):
        region = region.parent
    if region.article:
        region = region.article
    elif region.parent and region.tag not in ("div", "section", "td", "body", "html"):
        region = region.parent
    held = [k for k, (i, _) in enumerate(shown) if region.first <= i < region.last]
    inside, high, linked = [shown[k][1] for k in held], high[held], (own >= THRESHOLD * own.max())[held]
    text_paths = _carries_text(inside, own[held])
    carries = {e.path for (_, e, link), h in zip(inside, high) if h and not link}

    def belongs(element: _Element, link: bool, high: bool, linked: bool, text_path: bool) -> bool:
        if element.named and not high:
            return False
        if link:
            return bool(element.article) and (linked or element.path in carries or element.tag in _HEADINGS)
        return text_path or element.structured

    return " ".join(b[0] for b, h, o, t in zip(inside, high, linked, text_paths) if belongs(b[1], b[2], h, o, t))


def extract(pages: DataFrame, keep: list[str], html: str = "html") -> DataFrame:
    """Return the ``keep`` columns with ``text``, the page's main text.

    Character references are decoded and white space inside a block becomes
    one space.  A null or empty page, and one without an article, has empty
    text.  Repeated rows are each returned.  Bytes that aren't UTF-8 become
    replacement characters.
    """
    return map_texts(pages, html, keep, "text string", lambda texts: [[main_text(t.decode(errors="replace")) for t in texts]])
