"""Main text of HTML pages, by a tree-structured graphical model.

Every block element and every run of text in it is a node that is either
content or boilerplate. What a node looks like (tag, names, links, length)
speaks for a state given that of its parent: what stands inside a menu need not
look like one. Sum-product
message passing, first from the leaves up and then from the root down, gives
each run of text its exact probability of being content. All probabilities
are smoothed counts from labelled pages.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Container
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from lexirank.llm.labelled_pages import LABELLED_PAGES

INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
#: Elements whose inside is no page text at all.
SILENT = frozenset("script style noscript template textarea title iframe svg object select button canvas audio video".split())
#: Those of them that hold no tags; unclosed, they reach to the end of the page.
RAW = frozenset("script style textarea title".split())
VOID = frozenset("area base col embed hr input link meta param source track".split())
#: An element here ends when a sibling starts that is listed with it.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|</?[a-zA-Z!?][^>]*+(?:>|\Z)""", re.S
)
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
LABEL = re.compile(r'data-main="([01])"')


@dataclass
class Tree:
    """Nodes in page order, parents before children; text is None for elements."""

    parents: list[int] = field(default_factory=lambda: [-1])
    signs: list[list[str]] = field(default_factory=lambda: [["root"]])
    texts: list[str | None] = field(default_factory=lambda: [None])
    labels: list[int] = field(default_factory=lambda: [1])

    def add(self, parent: int, signs: list[str], text: str | None = None, label: int | None = None) -> int:
        self.parents.append(parent)
        self.signs.append(signs)
        self.texts.append(text)
        self.labels.append(self.labels[parent] if label is None else label)
        return len(self.parents) - 1


def raw_end(page: str, name: str, at: int) -> int:
    close = re.compile(f"</{re.escape(name)}[^>]*(?:>|\\Z)", re.I).search(page, at)
    return close.end() if close else len(page)


def silent_ends(page: str, at: int) -> dict[int, int]:
    """Ends of the silent elements from ``at`` on, by the end of their start tag; unclosed ones have none."""
    ends: dict[int, int] = {}
    opened: dict[str, list[int]] = defaultdict(list)
    while found := TAG.search(page, at):
        at = found.end()
        name = (found[2] or "").lower()
        if name not in SILENT:
            continue
        if found[1]:
            if opened[name]:
                ends[opened[name].pop()] = at
        elif not found[3].endswith("/"):
            if name in RAW:
                at = raw_end(page, name, at)
            else:
                opened[name].append(at)
    return ends


def parse(page: str) -> Tree:
    """The tree of block elements and text runs. Unclosed, stray and broken tags never lose text."""
    tree, stack, pieces = Tree(), [(0, "root")], []
    still_open: Counter[str] = Counter()
    at = linked = 0
    in_link = False
    ends: dict[int, int] | None = None

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            share, words = linked / len(text), text.count(" ") + 1
            signs = [
                "text<" + stack[-1][1],
                "links:" + ("many" if share > 0.6 else "some" if share > 0.2 else "few"),
                "words:" + ("many" if words > 20 else "some" if words > 6 else "few"),
            ]
            tree.add(stack[-1][0], signs, text)
        pieces.clear()
        linked = 0

    def take(end: int) -> None:
        nonlocal linked
        if end > at:
            pieces.append(page[at:end])
            linked += (end - at) * in_link

    while found := TAG.search(page, at):
        take(found.start())
        at = found.end()
        name = (found[2] or "").lower()
        if not name:
            continue
        if name in INLINE:
            if name == "a":
                in_link = not found[1]
            elif name == "br":
                pieces.append(" ")
            continue
        if found[1]:
            flush()
            while still_open[name]:
                ended = stack.pop()[1]
                still_open[ended] -= 1
                if ended == name:
                    break
            continue
        if name in SILENT:
            if not found[3].endswith("/"):
                if name in RAW:
                    at = raw_end(page, name, at)
                else:
                    ends = silent_ends(page, found.start()) if ends is None else ends
                    at = ends.get(at, at)
            continue
        flush()
        if name in VOID:
            continue
        if stack[-1][1] == "p" or name in CLOSED_BY.get(stack[-1][1], ()):
            still_open[stack.pop()[1]] -= 1
        signs = ["tag:" + name, name + "<" + stack[-1][1]]
        names = " ".join("".join(m) for m in NAMES.findall(found[3]))
        parts = set(re.findall(r"[a-z]+", re.sub("(?<=[a-z])(?=[A-Z])", " ", names).lower()))
        signs += sorted("name:" + part for part in parts)
        label = LABEL.search(found[3])
        stack.append((tree.add(stack[-1][0], signs, None, int(label[1]) if label else None), name))
        still_open[name] += 1
    take(len(page))
    flush()
    return tree


def known_signs(signs: list[str], known: Container[str]) -> list[str]:
    """The signs to go by; an element without known names has that as a sign of its own."""
    if signs[0].startswith("tag:") and not any(sign.startswith("name:") and sign in known for sign in signs):
        signs = [*signs, "unnamed:" + signs[0][4:]]
    return [sign for sign in signs if sign in known]


@dataclass
class PageModel:
    follow: np.ndarray  # follow[parent state, child state]; state 1 is content
    #: How likely a sign is for boilerplate in boilerplate, for boilerplate in content, and for content.
    look: dict[str, tuple[float, float, float]]

    def content(self, tree: Tree) -> list[float]:
        """The probability of each node to be content, given the whole page, which as such is content."""
        n = len(tree.parents)
        (t00, t01), (t10, t11) = self.follow.tolist()
        steps = []  # the potential of each pair of a parent's and its child's state, given the child's signs
        for signs in tree.signs:
            inner = start = text = 1.0
            for sign in known_signs(signs, self.look):
                a, b, c = self.look[sign]
                inner, start, text = inner * a, start * b, text * c
            total = inner + start + text
            steps.append((t00 * inner / total, t01 * text / total, t10 * start / total, t11 * text / total))
        below0, below1 = [1.0] * n, [1.0] * n
        up0, up1 = [1.0] * n, [1.0] * n
        for i in range(n - 1, 0, -1):  # leaves to root: below0 and below1 gather what the subtree says
            s00, s01, s10, s11 = steps[i]
            a, b = s00 * below0[i] + s01 * below1[i], s10 * below0[i] + s11 * below1[i]
            up0[i], up1[i] = a / (a + b), b / (a + b)
            parent = tree.parents[i]
            a, b = below0[parent] * up0[i], below1[parent] * up1[i]
            below0[parent], below1[parent] = a / (a + b), b / (a + b)
        all0, all1 = [0.0] * n, [1.0] * n
        for i in range(1, n):  # root to leaves: the parent's view without this child's own message
            s00, s01, s10, s11 = steps[i]
            parent = tree.parents[i]
            a, b = all0[parent] / up0[i], all1[parent] / up1[i]
            a, b = below0[i] * (a * s00 + b * s10), below1[i] * (a * s01 + b * s11)
            all0[i], all1[i] = a / (a + b), b / (a + b)
        return all1

    def main_text(self, page: str | None) -> str:
        """Content blocks in page order, separated by an empty line."""
        tree = parse(page or "")
        return "\n\n".join(t for t, p in zip(tree.texts, self.content(tree)) if t and p >= 0.5)


def train(pages: tuple[str, ...] = LABELLED_PAGES, smoothing: float = 0.1) -> PageModel:
    """Count states, signs and parent-child steps in pages whose elements carry data-main="1" or "0".

    Inside boilerplate, elements are built like those inside an article; only
    their names and links tell them apart.
    """
    trees = [parse(page) for page in pages]
    names = {sign for tree in trees for signs in tree.signs for sign in signs}
    names |= {"unnamed:" + sign[4:] for sign in names if sign.startswith("tag:")}
    steps, seen = np.full((2, 2), smoothing), defaultdict(lambda: np.full(3, smoothing))
    nodes = {False: np.full(3, 2 * smoothing), True: np.full(3, 2 * smoothing)}  # of elements and of text runs
    is_text = {}
    for tree in trees:
        for parent, signs, text, state in zip(tree.parents[1:], tree.signs[1:], tree.texts[1:], tree.labels[1:]):
            steps[tree.labels[parent], state] += 1
            kind = 2 if state else tree.labels[parent]
            nodes[text is not None][kind] += 1
            for sign in known_signs(signs, names):
                is_text[sign] = text is not None
                seen[sign][kind] += 1
    look = {}
    for sign, counts in seen.items():
        of = nodes[is_text[sign]].copy()
        of[1] = nodes[False][1] + nodes[True][1]  # boilerplate hardly ever starts with a bare run of text
        shares = counts / of
        if not sign.startswith(("links:", "name:")):
            shares[[0, 2]] = (counts[0] + counts[2]) / (of[0] + of[2])
        look[sign] = tuple(shares.tolist())
    return PageModel(steps / steps.sum(1, keepdims=True), look)


def main_text(model: PageModel, page: str = "html") -> Column:
    """The main text of each page; NULL and pages without content give an empty string."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(model.main_text)

    return extract(F.coalesce(F.col(page), F.lit("")))
