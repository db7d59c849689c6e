"""The main text of web pages, told from boilerplate by a minimum cut.

A page is a graph of its text blocks. A classifier gives each block a cost for
either label, which become its capacities to the two terminals; neighbours in
the page, and blocks with the same parent, are tied by smoothness edges. The
minimum cut is the labelling with the lowest total cost, so a short paragraph
among paragraphs stays with them, whatever it looks like by itself.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statforge.llm.tables import map_texts

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^"'>]|"[^"]*"|'[^']*')*+)>""", re.S)
#: Elements whose content is no text of the page.
SILENT = {"script", "style", "noscript", "template", "head", "title", "svg", "annotation", "annotation-xml", "iframe", "object", "textarea", "select", "canvas", "audio", "video"}
RAW = {"script", "style", "textarea", "title"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q",
    "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img", "br", "ruby", "rt", "rp",
}
#: Formulas are part of their line; their annotations hold the source once more and aren't shown.
INLINE |= {"math", "semantics", "annotation", "annotation-xml", "mi", "mn", "mo", "ms", "mtext", "mspace", "mrow", "mfrac", "msqrt", "mroot", "msup",
           "msub", "msubsup", "munder", "mover", "munderover", "mstyle", "mpadded", "mphantom", "merror", "mfenced", "menclose", "mtable", "mtr", "mtd"}
#: Opening one of these ends an open paragraph; opening the same item again ends the one before.
ITEMS = {"li", "dt", "dd", "tr", "td", "th", "option"}

BOILERPLATE = {"nav", "header", "footer", "aside", "form", "menu", "button", "dialog", "address", "fieldset"}
ARTICLE = {"article", "main"}
NAMES = re.compile(
    r"(?:^|[\s_-])(?:nav|navbar|navigation|menu|header|masthead|footer|side|sidebar|ads?|advert|advertisement|sponsor|sponsored|banner|promo|cookies?|consent|"
    r"notice|alert|popup|modal|share|sharing|social|related|recommended|comments?|respond|replies|disqus|subscribe|newsletter|signup|login|search|"
    r"breadcrumbs?|pagination|pager|toolbar|widget|tags|copyright|legal|disclaimer|complementary|contentinfo)(?:$|[\s_-])", re.I,
)
NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)

#: Classifier weights: log-odds of main text against boilerplate.
WEIGHTS = {"start": -0.5, "article": 5.0, "boilerplate": -12.0, "heading": 0.7, "paragraph": 1.0, "words": 0.12, "links": -4.0}
LONGEST = 25
#: Capacities of the smoothness edges.
NEXT, SIBLING = 0.6, 0.9


@dataclass
class Block:
    text: str
    parent: int
    score: float


@dataclass
class Element:
    """parent: its number. named: whether its class, id or role names boilerplate. held: characters of text in it."""

    parent: int
    article: bool
    named: bool
    held: int = 0


def named_boilerplate(elements: list[Element]) -> list[float]:
    """By element, how far names of its own and around it tell boilerplate, from 0 to 1.

    A name counts in full on an element with up to half of the page's text, and
    less the more it has: one around nearly everything tells of the layout. The
    largest article is free of the names around it, as is one that is most of it.
    """
    for e in reversed(elements[1:]):
        elements[e.parent].held += e.held
    total = max(1, elements[0].held)
    largest = max((e for e in elements if e.article and not e.named), key=lambda e: e.held, default=None)
    # By element, how far it is boilerplate, and whether it is in the largest article.
    found = [(0.0, False)]
    for e in elements[1:]:
        told, inside = found[e.parent]
        inside = inside or e is largest
        if e.named and not e.article:
            told = max(told, min(1.0, 2 - 2 * e.held / total))
        elif e is largest or inside and e.article and not e.named and 2 * e.held > largest.held:
            told = 0.0
        found.append((told, inside))
    return [told for told, _ in found]


def blocks(html: str) -> list[Block]:
    """The text blocks of a page in page order, with their classifier score."""
    # Open elements: name, own number, inside an article, inside an element for boilerplate, silent
    stack: list[tuple[str, int, bool, bool, bool]] = [("", 0, False, False, False)]
    elements = [Element(0, False, False)]
    found: list[Block] = []
    holders: list[tuple[int, bool]] = []
    text: list[str] = []
    linked, at = 0, 0

    def end() -> None:
        nonlocal linked
        line = " ".join(unescape("".join(text)).split())
        if line:
            around = next(e for e in reversed(stack) if e[0] not in INLINE)
            w = WEIGHTS
            score = w["start"] + w["words"] * min(LONGEST, line.count(" ") + 1) + w["links"] * min(1.0, linked / len(line))
            score += w["article"] * around[2]
            score += w["heading"] * bool(re.fullmatch("h[1-6]", around[0])) + w["paragraph"] * (around[0] in ("p", "blockquote", "pre"))
            parent = next((e for e in reversed(stack[: stack.index(around)]) if e[0] not in INLINE), stack[0])
            found.append(Block(line, parent[1], score))
            holders.append((around[1], around[3]))
            elements[around[1]].held += len(line)
        text.clear()
        linked = 0

    def add(piece: str) -> None:
        nonlocal linked
        if piece and not stack[-1][4]:
            text.append(piece)
            if any(e[0] == "a" for e in stack[-4:]):
                linked += len(piece)

    def close(k: int) -> None:
        if any(e[0] not in INLINE for e in stack[k:]):
            end()
        del stack[k:]

    while m := TAG.search(html, at):
        add(html[at : m.start()])
        at = m.end()
        if not m[2]:
            continue
        name = m[2].lower()
        if m[1]:
            k = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == name), 0)
            if k:
                close(k)
            elif name not in INLINE:
                end()
            continue
        if name == "br":
            add(" ")
            continue
        if name not in INLINE:
            end()
            k = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] not in INLINE), 0)
            if k and (stack[k][0] == "p" or name in ITEMS and stack[k][0] == name):
                del stack[k:]
        if name in VOID:
            continue
        _, parent, article, off, silent = stack[-1]
        names = " ".join(filter(None, (x for g in NAMED.findall(m[3]) for x in g))) if "=" in m[3] else ""
        own_header = name == "header" and article  # the heading of an article, unlike that of a page
        if own_header:
            names = re.sub("header", "", names, flags=re.I)
        elements.append(Element(parent, name in ARTICLE, name not in ("html", "body") and bool(NAMES.search(names))))
        off = off or name in BOILERPLATE and not own_header
        silent = silent or name in SILENT or bool(m[3]) and bool(HIDDEN.search(m[3]))
        stack.append((name, len(elements) - 1, article or name in ARTICLE, off, silent))
        if name in RAW:
            over = re.compile(rf"</{name}\s*>", re.I).search(html, at)
            at = over.end() if over else len(html)
            stack.pop()
    add(html[at:])
    end()
    told = named_boilerplate(elements)
    for block, (holder, off) in zip(found, holders, strict=True):
        block.score += WEIGHTS["boilerplate"] * (1.0 if off else told[holder])
    return found


def min_cut(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source: positive scores are capacities from it, negative ones to the sink (Dinic's method)."""
    n = len(scores)
    source, sink = n, n + 1
    to: list[int] = []
    room: list[float] = []
    out: list[list[int]] = [[] for _ in range(n + 2)]

    def link(a: int, b: int, there: float, back: float) -> None:
        for x, y, cap in ((a, b, there), (b, a, back)):
            out[x].append(len(to))
            to.append(y)
            room.append(cap)

    for k, s in enumerate(scores):
        link(source, k, s, 0.0) if s > 0 else link(k, sink, -s, 0.0)
    for a, b, cap in edges:
        link(a, b, cap, cap)
    while True:
        level = [-1] * (n + 2)
        level[source], queue = 0, deque([source])
        while queue:
            x = queue.popleft()
            for e in out[x]:
                if room[e] > 1e-9 and level[to[e]] < 0:
                    level[to[e]] = level[x] + 1
                    queue.append(to[e])
        if level[sink] < 0:
            return [x >= 0 for x in level[:n]]
        tried, path, x = [0] * (n + 2), [], source
        while True:
            if x == sink:
                flow = min(room[e] for e in path)
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow
                k = next(k for k, e in enumerate(path) if room[e] <= 1e-9)
                x = to[path[k] ^ 1]
                del path[k:]
            elif tried[x] < len(out[x]):
                e = out[x][tried[x]]
                if room[e] > 1e-9 and level[to[e]] == level[x] + 1:
                    path.append(e)
                    x = to[e]
                else:
                    tried[x] += 1
            elif path:
                x = to[path.pop() ^ 1]
                tried[x] += 1
            else:
                break


def main_text(html: str | None) -> str:
    """The blocks that the cut leaves with the content terminal, one to a line; empty if there are none."""
    found = blocks(html or "")
    edges, last = [], {}
    for k, b in enumerate(found):
        if k:
            edges.append((k - 1, k, NEXT))
        if b.parent in last:
            edges.append((last[b.parent], k, SIBLING))
        last[b.parent] = k
    keep = min_cut([b.score for b in found], edges)
    return "\n".join(b.text for b, stays in zip(found, keep, strict=True) if stays)


def page_texts(pages: DataFrame) -> DataFrame:
    """Per page row: page_id, url, text and n_chars. A null or empty page has an empty text."""

    def start() -> Callable[[list[str | None]], dict[str, list]]:
        return lambda pages: {"main": [main_text(p) for p in pages]}

    source = pages.select("page_id", "url", F.col("html").alias("text"))
    out = map_texts(source, ["page_id", "url"], {"main": ("string", pa.string())}, start)
    return out.select("page_id", "url", F.col("main").alias("text"), F.length("main").cast("long").alias("n_chars"))
