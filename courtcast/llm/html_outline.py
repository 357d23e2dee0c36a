"""Web pages as trees of blocks, and what their blocks look like in numbers."""

from __future__ import annotations

import re
from collections.abc import Sequence
from html.parser import HTMLParser

import numpy as np

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rb rp rt ruby s samp small "
    "span strike strong sub sup time tt u var".split()
)
UNSEEN = frozenset("canvas iframe noscript object script style svg template textarea title".split())
CONTROLS = frozenset("button input select textarea".split())
# Blocks that end where one of the same list begins, unless the first tag of the list lies between them.
SIBLINGS = {tag: tags for tags in ("ul ol li", "dl dt dd", "table tr", "tr td th", "select option") for tag in tags.split()[1:]}
SIBLINGS["li"], SIBLINGS["tr"] = "menu ul ol li", "table thead tbody tfoot tr"
HOLDS_PARAGRAPHS = frozenset("article aside body div footer form header li main nav section table td th".split())

# Words in a block's class, id or role, and its tag, by what they say about it.
WORD_GROUPS = {
    "advert": "ad ads adsense advert advertisement advertising adverts banner outbrain promo promoted promotion sponsor sponsored taboola",
    "menu": "breadcrumb breadcrumbs menu menubar nav navbar navigation pager pagination sitemap tabs toc",
    "header": "brand header logo masthead tagline toolbar topbar",
    "footer": "colophon contentinfo copyright footer imprint legal",
    "aside": "aside complementary popular rail recommended related sidebar teaser teasers trending widget widgets",
    "comments": "comment commentlist comments discussion disqus replies reply respond",
    "notice": "alert consent cookie cookies dialog gdpr modal newsletter notice overlay paywall popup signup subscribe",
    "form": "contact fieldset form login poll register search survey",
    "share": "follow share sharing social",
    "main": "article articlebody blog body content entry main news post story text",
    "frame": "col column container grid inner layout outer page row site wrap wrapper",
}
GROUP_OF = {word: 1 << i for i, words in enumerate(WORD_GROUPS.values()) for word in words.split()}
KINDS = {
    tag: i
    for i, tags in enumerate(["p", "h1 h2 h3 h4 h5 h6", "ul ol dl", "li dt dd", "table tbody thead tr td th", "blockquote figure figcaption pre"])
    for tag in tags.split()
}
TEXT_KIND, OTHER_KIND = len(KINDS), len(KINDS) + 1

_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_CUT_TAG = re.compile(r"<[a-zA-Z/!?][^<>]*\Z")


class Outline(HTMLParser):
    """The blocks of one page and the text runs between them, in the page's order, the page itself first.

    A run is the text between two block borders, with white space as single spaces; inline tags don't
    end it. Scripts, styles and other unseen or hidden elements have no text.
    """

    def __init__(self, html: str | None) -> None:
        super().__init__(convert_charrefs=True)
        self.parent, self.kind, self.groups, self.end = [-1], [OTHER_KIND], [0], [0]
        self.controls, self.texts, self.link_chars = [0], [""], [0]
        self._open = [("page", 0, False)]  # tag, node, whether its text is hidden
        self._run: list[str] = []
        self._linked, self._in_link = 0, False
        html = html or ""
        if html.rfind("<!--") > html.rfind("-->"):  # a comment that never ends
            html = html[: html.rfind("<!--")]
        self.feed(_CUT_TAG.sub("", html))
        self.close()
        while self._open:
            self._leave()

    def _add(self, kind: int, groups: int, text: str = "", linked: int = 0) -> int:
        self.parent.append(self._open[-1][1])
        self.kind.append(kind)
        self.groups.append(groups)
        self.controls.append(0)
        self.texts.append(text)
        self.link_chars.append(linked)
        self.end.append(len(self.end) + 1)
        return len(self.parent) - 1

    def _end_run(self) -> None:
        if self._run:
            text = " ".join("".join(self._run).split())
            if text:
                self._add(TEXT_KIND, 0, text, min(self._linked, len(text)))
            self._run, self._linked = [], 0

    def _leave(self) -> None:
        self._end_run()
        self.end[self._open.pop()[1]] = len(self.parent)

    def _close_up_to(self, tags: Sequence[str], borders: Sequence[str]) -> None:
        """End the innermost open block of ``tags`` and all in it, if no border lies between."""
        for i in range(len(self._open) - 1, 0, -1):
            tag = self._open[i][0]
            if tag in tags:
                while len(self._open) > i:
                    self._leave()
                return
            if tag in borders:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in CONTROLS:
            self.controls[self._open[-1][1]] += 1
        if tag in ("br", "hr"):
            self._run.append(" ")
        if tag == "a":
            self._in_link = True
        if tag in VOID or tag in INLINE:
            return
        if tag in SIBLINGS:
            *borders, one, other = ["", *SIBLINGS[tag].split()]
            self._close_up_to((tag,) if tag in ("li", "tr", "option") else (one, other), borders)
        elif self._open[-1][0] == "p":
            self._leave()
        words = [tag]
        hidden = tag in UNSEEN or self._open[-1][2]
        for name, value in attrs:
            if name in ("class", "id", "role", "itemprop") and value:
                words += _WORDS.findall(value)
            elif name == "hidden" or (name == "style" and value and "display:none" in value.replace(" ", "").lower()):
                hidden = True
        groups = 0
        for word in words:
            groups |= GROUP_OF.get(word.lower(), 0)
        self._end_run()
        self._open.append((tag, self._add(KINDS.get(tag, OTHER_KIND), groups if tag != "body" else 0), hidden))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # the slash means nothing in HTML

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        if tag == "br":
            self._run.append(" ")
        elif tag not in VOID and tag not in INLINE:
            self._close_up_to((tag,), HOLDS_PARAGRAPHS if tag == "p" else ())

    def handle_data(self, data: str) -> None:
        if not self._open[-1][2]:
            self._run.append(data)
            if self._in_link:
                self._linked += len(data)


class Blocks:
    """The nodes of many pages one after the other, with their features."""

    def __init__(self, pages: Sequence[Outline]) -> None:
        sizes = np.array([len(page.parent) for page in pages])
        first = np.cumsum(sizes) - sizes
        shift = np.repeat(first, sizes)

        def joined(name: str) -> np.ndarray:
            return np.concatenate([np.array(getattr(page, name), dtype=np.int64) for page in pages])

        self.page = np.repeat(np.arange(len(pages)), sizes)
        self.parent = joined("parent") + shift
        self.parent[first] = first  # a page is its own parent
        self.end = joined("end") + shift
        self.texts = [text for page in pages for text in page.texts]
        self.kind = joined("kind")
        self.groups, self._controls, self._link_chars = joined("groups"), joined("controls"), joined("link_chars")
        self.levels = self._levels(first)

    def _levels(self, first: np.ndarray) -> list[np.ndarray]:
        """Nodes by depth, the pages first."""
        nodes = np.arange(len(self.parent))
        self.depth = np.zeros(len(nodes), dtype=np.int64)
        # A node lies in all blocks that begin before it and end behind it.
        ended = np.bincount(self.end, minlength=len(nodes) + 1)[:-1]
        self.depth = nodes - np.cumsum(ended)
        order = np.argsort(self.depth, kind="stable")
        return np.split(order, np.cumsum(np.bincount(self.depth))[:-1])

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sums over each node and all below it."""
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[self.end] - sums[:-1]

    def features(self) -> np.ndarray:
        """One row per node: what it is, what it lies in, its text, and how it compares with its siblings."""
        n, parent = len(self.parent), self.parent
        above = np.zeros(n, dtype=np.int64)
        for nodes in self.levels[1:]:
            above[nodes] = above[parent[nodes]] | self.groups[parent[nodes]]
        chars = np.fromiter(map(len, self.texts), np.int64, n)
        words = np.array([text.count(" ") + 1 if text else 0 for text in self.texts])
        stops = np.array([text.count(".") + text.count("!") + text.count("?") + text.count("。") for text in self.texts])
        commas = np.array([text.count(",") + text.count("、") for text in self.texts])
        before = np.cumsum(chars) - chars
        chars_in, words_in, runs_in = self.sums(chars), self.sums(words), self.sums(chars > 0)
        page = np.searchsorted(self.page, self.page)
        page_chars = np.maximum(chars_in[page], 1)

        siblings = np.bincount(parent, minlength=n)
        sibling_chars = np.bincount(parent, weights=chars_in, minlength=n)
        same = np.unique(parent * 16 + self.kind, return_inverse=True, return_counts=True)
        by_parent = np.lexsort((np.arange(n), parent))
        place, neighbours = np.empty(n, dtype=np.int64), np.zeros((2, n))
        place[by_parent] = np.arange(n) - np.searchsorted(parent[by_parent], parent[by_parent])
        together = parent[by_parent][1:] == parent[by_parent][:-1]
        neighbours[0, by_parent[1:]] = np.where(together, words_in[by_parent[:-1]], 0)
        neighbours[1, by_parent[:-1]] = np.where(together, words_in[by_parent[1:]], 0)

        numbers = [
            chars_in,
            words_in / np.maximum(runs_in, 1),
            self.sums(self._link_chars) / np.maximum(chars_in, 1),
            self.sums(stops) / np.maximum(words_in, 1),
            self.sums(commas) / np.maximum(words_in, 1),
            chars_in / (self.end - np.arange(n)),
            self.sums(self._controls),
            chars_in / page_chars,
            chars_in / np.maximum(chars_in[parent], 1),
            (before - before[page]) / page_chars,
            self.depth,
            place,
            siblings[parent],
            sibling_chars[parent] / np.maximum(siblings[parent], 1),
            same[2][same[1]] / np.maximum(siblings[parent], 1),
            words_in[parent] / np.maximum(runs_in[parent], 1),
            *neighbours,
        ]
        bits = np.arange(len(WORD_GROUPS))
        own_groups, outer_groups = ((groups[:, None] >> bits) & 1 for groups in (self.groups, above))
        kinds = self.kind[:, None] == np.arange(OTHER_KIND)
        return np.column_stack([*numbers, own_groups, outer_groups, kinds]).astype(np.float64)
