"""A small HTML tree for the page extractors.

Runs inside Spark tasks (one page at a time); it is a helper of the extraction
functions, not an engine of its own. Tree rules follow a lenient browser-less
parser: void elements never nest, an end tag closes the nearest open element
of that name (unmatched end tags are ignored), nothing is closed implicitly,
and script, style and template bodies and comments are not text.

Pages are cut into tags and texts at their angle brackets. What a tag means is
looked up, as the pages of a site repeat theirs, and so are the elements of a
table or a table row, by the names and classes of its tags (its markup). An
element becomes an object only when a selector finds it. The tree is the one that the standard
library parser gives; a page with less common markup is handed to that parser
whole.

Selectors cover what the pages need: ``tag``, ``.cls``, ``tag.cls.cls2``
compounds joined by descendant (space), child (``>``) and adjacent sibling
(``+``) combinators.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable
from html import unescape
from html import parser as _hp
from html.parser import HTMLParser

VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr keygen command basefont frame".split()
)
NOT_TEXT = frozenset(("script", "style", "template"))


class Document:
    """A page as tags with texts between them: ``texts[k]`` comes before the k-th tag.

    Lists over the elements, in document order: ``tags`` (name, attributes,
    classes, kind), ``parents``, the tags that ``opened`` and ``closed`` each of
    them, and ``ends``, the first element after its descendants. ``markup`` has
    a character for each tag, the same one for tags equal in name and classes.
    ``blocks`` are the tables and rows that were looked up: the first element of
    each, the first one after it, and where its classes are.
    """

    __slots__ = (
        "texts", "tags", "parents", "opened", "closed", "ends", "raw", "escaped", "mixed", "markup", "places", "blocks",
        "_by_class", "_apart",
    )

    def __init__(self, texts: list[str], escaped: bool):
        self.texts, self.escaped = texts, escaped
        self.tags: list[tuple] = []
        self.parents: list[int] = []
        self.opened: list[int] = []
        self.closed: list[int] = []
        self.ends: list[int] = []
        self.raw: dict[int, str] = {}  # bodies of scripts and styles that aren't among the texts
        self.mixed = False  # whether some of the texts are no text of the page
        self.markup, self.places = "", _PLACES
        self.blocks: list[tuple[int, int, dict]] = []
        self._by_class: dict[str, list[int]] = {}
        self._apart: dict[str, list[int]] | None = None

    def apart(self) -> dict[str, list[int]]:
        """The elements of each class that are in none of the blocks."""
        if self._apart is None:
            self._apart = {}
            after = 0
            for first, end, _ in [*self.blocks, (len(self.tags), 0, {})]:
                for e in range(after, first):
                    for c in self.tags[e][2]:
                        self._apart.setdefault(c, []).append(e)
                after = end
        return self._apart

    def with_class(self, cls: str) -> list[int]:
        found = self._by_class.get(cls)
        if found is None:
            found = list(self.apart().get(cls, ()))
            inside = [first + e for first, _, classes in self.blocks if cls in classes for e in classes[cls]]
            if inside:
                found = sorted(found + inside) if found else inside
            self._by_class[cls] = found
        return found

    def strings(self, first: int, last: int) -> list[str]:
        texts = [t for t in self.texts[first:last] if t]
        return [unescape(t) if "&" in t else t for t in texts] if self.escaped else texts


class Node:
    """An element of a document, or the whole page; elements ``start`` to ``end`` are its descendants."""

    __slots__ = ("page", "index", "tag", "attrs", "classes", "start", "end")

    def __init__(self, page: Document, index: int):
        self.page, self.index, self.start = page, index, index + 1
        if index < 0:
            self.tag, self.attrs, self.classes, self.end = None, {}, frozenset(), len(page.tags)
        else:
            self.tag, self.attrs, self.classes = page.tags[index][:3]
            self.end = page.ends[index]

    def get(self, name: str, default: str | None = None) -> str | None:
        return self.attrs.get(name, default)

    def _texts(self) -> tuple[int, int]:
        """The range of texts between the tags that open and close the element."""
        if self.index < 0:
            return 0, len(self.page.texts)
        return self.page.opened[self.index] + 1, self.page.closed[self.index] + 1

    @property
    def children(self) -> list[Node | str]:
        page, (k, last) = self.page, self._texts()
        out: list[Node | str] = [page.raw[self.index]] if self.index in page.raw else []
        e = self.start
        while e < self.end:
            out += page.strings(k, page.opened[e] + 1)
            out.append(Node(page, e))
            k, e = page.closed[e] + 1, page.ends[e]
        return out + page.strings(k, last)

    def elements(self) -> list[Node]:
        out, e = [], self.start
        while e < self.end:
            out.append(Node(self.page, e))
            e = self.page.ends[e]
        return out

    def descendants(self) -> list[Node]:
        return [Node(self.page, e) for e in range(self.start, self.end)]

    def strings(self) -> list[str]:
        page = self.page
        if not page.mixed and self.index not in page.raw:
            return page.strings(*self._texts())
        out, stack = [], self.children[::-1]
        while stack:
            item = stack.pop()
            if isinstance(item, str):
                out.append(item)
            elif item.tag not in NOT_TEXT:
                stack.extend(reversed(item.children))
        return out

    def text(self, sep: str = "") -> str:
        """Text nodes, each stripped of white space at both ends, empty ones dropped, joined by sep."""
        return sep.join([s for t in self.strings() if (s := t.strip())])

    def inside(self, tag: str) -> bool:
        """Whether the element is a descendant of one with this name."""
        page, e = self.page, self.index
        while e >= 0 and (e := page.parents[e]) >= 0:
            if page.tags[e][0] == tag:
                return True
        return False

    def texts_of(self, parts: Callable[[Node], tuple[Node | None, ...]]) -> list[str | None]:
        """The texts of the descendants that ``parts`` finds; None for each that isn't there.

        ``parts`` may go by names and classes only. Where it finds its elements is
        thus the same for all elements with the same markup, and looked up.
        """
        page = self.page
        first, last = (0, 0) if page.mixed or self.index < 0 else (page.opened[self.index], page.closed[self.index])
        key = parts, page.markup[first:last]
        places = page.places.get(key)
        if places is None:
            found = parts(self)
            if not key[1] or any(n is not None and n.tag in NOT_TEXT for n in found):
                return [None if n is None else n.text() for n in found]
            places = [None if n is None else (n._texts()[0] - first, n._texts()[1] - first) for n in found]
            if len(key[1]) <= MOST_IN_BLOCK:
                page.places[key] = places
        texts = page.texts[first:last + 1]
        if page.escaped and "&" in "".join(texts):
            texts = [unescape(t) if "&" in t else t for t in texts]
        return [
            p and (texts[p[0]].strip() if p[1] - p[0] == 1 else "".join([t.strip() for t in texts[p[0]:p[1]]])) for p in places
        ]

    def _found(self, tag: str | None, cls: str | None) -> list[int] | range:
        """Descendants with a tag name and a class, in document order."""
        page = self.page
        if cls is None:
            found = range(self.start, self.end)
        else:
            found = page.with_class(cls)
            if self.index >= 0:
                found = found[bisect_left(found, self.start):bisect_left(found, self.end)]
        return found if tag is None else [e for e in found if page.tags[e][0] == tag]

    def _selected(self, selector: str) -> list[int] | range:
        chain, tag, cls = _CACHE.get(selector) or _compile(selector)
        found = self._found(tag, cls)
        return found if chain is None else [e for e in found if _match(self.page, e, chain, len(chain) - 1)]

    def select(self, selector: str) -> list[Node]:
        return [Node(self.page, e) for e in self._selected(selector)]

    def select_one(self, selector: str) -> Node | None:
        found = self._selected(selector)
        return Node(self.page, found[0]) if found else None

    def find_all(self, tag: str | None = None, cls: str | None = None) -> list[Node]:
        return [Node(self.page, e) for e in self._found(tag, cls)]

    def find(self, tag: str | None = None, cls: str | None = None) -> Node | None:
        found = self._found(tag, cls)
        return Node(self.page, found[0]) if found else None


class _TreeBuilder:
    """Adds elements to a document, tag by tag."""

    def __init__(self, page: Document):
        self.page = page
        self.stack = [-1]  # open elements

    def start(self, k: int, tag: tuple) -> None:
        page = self.page
        e = len(page.tags)
        page.tags.append(tag)
        page.parents.append(self.stack[-1])
        page.opened.append(k)
        page.closed.append(k)
        page.ends.append(e + 1)
        if tag[3] == OPENS:
            self.stack.append(e)

    def end(self, k: int, name: str) -> None:
        for i in range(len(self.stack) - 1, 0, -1):
            if self.page.tags[self.stack[i]][0] == name:
                self.close(i, k)
                return

    def close(self, i: int, k: int) -> None:
        """End the open elements from the i-th on."""
        for e in self.stack[i:]:
            self.page.closed[e], self.page.ends[e] = k, len(self.page.tags)
        del self.stack[i:]


#: Kinds of tags: elements with and without content, end tags, what is left out, and scripts or styles with their body.
OPENS, EMPTY, ENDS, SKIPPED, RAW = range(5)


def _element(name: str, attrs: list[tuple[str, str | None]], empty: bool) -> tuple:
    named = {k: ("" if v is None else v) for k, v in attrs}
    return _tag(name, named, frozenset((named.get("class") or "").split()), EMPTY if empty or name in VOID else OPENS)


def _tag(name: str | None, attrs: dict | None, classes: frozenset | None, kind: int) -> tuple:
    """A tag with the character that stands for it in the markup."""
    return name, attrs, classes, kind, _MARKS.setdefault((name, classes, kind), chr(min(len(_MARKS) + 1, MOST_MARKS)))


class _Standard(HTMLParser):
    """The standard library parser; each of its events counts as a tag, and texts come before a skipped one."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.page = Document([], escaped=False)
        self.page.mixed = True
        self.builder = _TreeBuilder(self.page)

    def _next(self, text: str = "") -> int:
        self.page.texts.append(text)
        return len(self.page.texts) - 1

    def handle_starttag(self, tag, attrs):
        self.builder.start(self._next(), _element(tag, attrs, False))

    def handle_startendtag(self, tag, attrs):
        self.builder.start(self._next(), _element(tag, attrs, True))

    def handle_endtag(self, tag):
        self.builder.end(self._next(), tag)

    def handle_data(self, data):
        self._next(data)


class _Unusual(Exception):
    """The page holds markup that is left to the standard parser."""


_IN_TAG = r"""[^>"']*+(?:(?:"[^"]*"|'[^']*')[^>"']*+)*+>"""
_APART = re.compile(
    rf"<(!--.*?--\s*|script(?=[\s>]){_IN_TAG}.*?</\s*script\s*|style(?=[\s>]){_IN_TAG}.*?</\s*style\s*)>", re.S | re.I
)
#: All bytes but brackets.
_NO_BRACKETS = bytes(b for b in range(256) if b not in b"<>")
_TOKENS = re.compile(
    rf"(<!--.*?--\s*>|<script(?=[\s>]){_IN_TAG}.*?</\s*script\s*>|<style(?=[\s>]){_IN_TAG}.*?</\s*style\s*>|<[a-z]{_IN_TAG}|<[^>]*>)",
    re.S | re.I,
)
#: A start tag whose quotes all enclose values, so that nothing after it changes what it means.
_START = re.compile(r"""<[a-zA-Z][-a-zA-Z0-9:]*(?:\s+[-:.\w]+(?:\s*=\s*(?:"[^"]*"|'[^']*'|[^\s"'<>=`/]+))?)*\s*/?>""")
_ENDTAG = re.compile(r"</\s*([a-zA-Z][-.a-zA-Z0-9:_]*)\s*>")
_COMMENT = re.compile(r"<!--.*?--\s*>", re.S)
_DOCTYPE = re.compile(r"<![dD][oO][cC][tT][yY][pP][eE]\s[^>]*>")
_RAW_END = {t: re.compile(r"</\s*%s\s*>" % t, re.I) for t in ("script", "style")}

#: What pages repeat, beside their tags: the characters that stand for these, the elements of tables and rows by their markup,
#: and where texts stand in an element. All of it is emptied, between two pages, when it is full.
_MARKS: dict[tuple, str] = {}
_BLOCKS: dict[str, tuple | None] = {}
_PLACES: dict[tuple, list] = {}
MOST_TAGS = 10_000
#: Tags of a table or row that is remembered, at most.
MOST_IN_BLOCK = 250
MOST_MARKS = 0x10FFFF


def _make_room() -> None:
    global _PLACES
    if len(_TAGS) >= MOST_TAGS:
        _TAGS.clear()
    if max(len(_MARKS), len(_BLOCKS), len(_PLACES)) >= MOST_TAGS:
        for known in (_TAGS, _MARKS, _BLOCKS):
            known.clear()
        _PLACES = {}  # pages from before keep theirs


def _start_tag(source: str) -> tuple:
    """A start tag's name, attributes, classes and kind, read as the standard parser does."""
    m = _hp.tagfind_tolerant.match(source, 1)
    k = m.end()
    attrs = []
    while k < len(source):
        am = _hp.attrfind_tolerant.match(source, k)
        if not am:
            break
        name, rest, value = am.group(1, 2, 3)
        if not rest:
            value = None
        elif value[:1] == "'" == value[-1:] or value[:1] == '"' == value[-1:]:
            value = value[1:-1]
        attrs.append((name.lower(), unescape(value) if value else value))
        k = am.end()
    end = source[k:].strip()
    if end not in (">", "/>"):
        raise _Unusual
    return _element(m.group(1).lower(), attrs, end == "/>")


def _read_tag(inner: str) -> tuple:
    """What a tag means; plain ones are remembered, but not comments, as few of them repeat."""
    source = f"<{inner}>"
    if inner.startswith("!--") and _COMMENT.fullmatch(source):
        return _tag(None, None, None, SKIPPED)
    if end := _ENDTAG.fullmatch(source):
        tag = _tag(end.group(1).lower(), None, None, ENDS)
    elif start := _START.match(source):
        tag = _start_tag(start.group())
        if tag[0] in _RAW_END and tag[3] == OPENS:
            close = _RAW_END[tag[0]].search(source, start.end())
            if close is None or close.end() != len(source):
                raise _Unusual
            return *_tag(*tag[:3], RAW), source[start.end():close.start()]
        if start.end() != len(source):
            raise _Unusual
        if tag[0] in NOT_TEXT:
            return tag
    elif _DOCTYPE.fullmatch(source):
        return _tag(None, None, None, SKIPPED)
    else:
        raise _Unusual
    _TAGS[inner] = tag
    return tag


class _Tags(dict):
    """Tags by their source, without its brackets; those that aren't known yet are read."""

    def __missing__(self, inner: str) -> tuple:
        return _read_tag(inner)


_TAGS = _Tags()


def _cut(html: str) -> list[str]:
    """Texts and tags by turns, the tags without their brackets."""
    out = []
    for i, part in enumerate(_APART.split(html)):
        if i % 2:
            out.append(part)
        else:
            brackets = part.encode("utf-8", "surrogatepass").translate(None, _NO_BRACKETS)
            if brackets != b"<>" * (len(brackets) // 2):  # some don't enclose a tag
                raise _Unusual
            out += part.replace("<", ">").split(">")
    return out


def _block(tags: list[tuple]) -> tuple | None:
    """Parents, opening and closing tags and ends of the elements of a table or row, and those of each class, counted from its first one.

    None for one that isn't closed by its last tag, whose tags close elements
    outside of it, that holds scripts, styles or templates, or that is long.
    """
    if len(tags) > MOST_IN_BLOCK or any(t[3] == RAW or t[0] in NOT_TEXT for t in tags):
        return None
    page = Document([], escaped=True)
    builder = _TreeBuilder(page)
    for k, tag in enumerate(tags):
        if tag[3] == ENDS:
            if all(page.tags[e][0] != tag[0] for e in builder.stack[1:]):
                return None
            builder.end(k, tag[0])
        elif tag[3] != SKIPPED:
            builder.start(k, tag)
        if len(builder.stack) == 1 and k < len(tags) - 1:
            return None
    if len(builder.stack) > 1:
        return None
    return page.parents[1:], page.opened, page.closed, page.ends, page.apart()


def _tree(parts: list[str], escaped: bool) -> Node:
    """The tree of a page that is cut into texts and tags by turns."""
    if "<" in parts[-1] or len(parts) % 2 == 0:
        raise _Unusual
    page = Document(parts[::2], escaped)
    builder = _TreeBuilder(page)
    stack, tags, parents, opened, closed, ends = builder.stack, page.tags, page.parents, page.opened, page.closed, page.ends
    seen = list(map(_TAGS.__getitem__, parts[1::2]))
    if len(_MARKS) >= MOST_MARKS:
        raise _Unusual
    markup = page.markup = "".join([tag[4] for tag in seen])
    block_ends = {name: _tag(name, None, None, ENDS)[4] for name in ("table", "tr")}
    name = None  # of the innermost open element
    n = k = 0
    while k < len(seen):
        tag = seen[k]
        kind = tag[3]
        if kind == ENDS:
            if tag[0] == name:
                e = stack.pop()
                closed[e], ends[e] = k, n
            else:
                builder.end(k, tag[0])
            name = tags[stack[-1]][0] if len(stack) > 1 else None
        elif kind != SKIPPED:
            if tag[0] in block_ends and (last := markup.find(block_ends[tag[0]], k, k + MOST_IN_BLOCK) + 1):
                source = markup[k:last]
                block = _BLOCKS[source] if source in _BLOCKS else _BLOCKS.setdefault(source, _block(seen[k:last]))
                if block is not None:
                    parents.append(stack[-1])
                    parents += [n + e for e in block[0]]
                    tags += [seen[k + t] for t in block[1]]
                    opened += [k + t for t in block[1]]
                    closed += [k + t for t in block[2]]
                    ends += [n + e for e in block[3]]
                    page.blocks.append((n, len(tags), block[4]))
                    n, k = len(tags), last
                    continue
            if kind == RAW:
                if tag[5]:
                    page.raw[n] = tag[5]
                tag = (*tag[:3], EMPTY)
            elif tag[0] == "template":
                page.mixed = True
            tags.append(tag)
            parents.append(stack[-1])
            opened.append(k)
            closed.append(k)
            if kind == OPENS:
                stack.append(n)
                name = tag[0]
            n += 1
            ends.append(n)
        k += 1
    builder.close(1, len(seen))
    return Node(page, -1)


def _quick(html: str) -> Node:
    """The tree of a page with common markup.

    Anything else (a stray ``<``, processing instructions, marked sections,
    tolerant end tags, unclosed raw-text elements) raises ``_Unusual``.
    """
    _make_room()
    escaped = "&" in html
    try:
        return _tree(_cut(html), escaped)
    except _Unusual:  # such as brackets in attributes
        parts = _TOKENS.split(html)
        parts[1::2] = [tag[1:-1] for tag in parts[1::2]]
        return _tree(parts, escaped)


def parse(html: str) -> Node:
    try:
        return _quick(html)
    except _Unusual:
        return parse_standard(html)


def parse_standard(html: str) -> Node:
    """The same tree built by the standard library parser alone."""
    parser = _Standard()
    parser.feed(html)
    parser.close()
    parser.builder.close(1, parser._next())
    return Node(parser.page, -1)


#: Selectors by their source: all parts, unless the last part's tag name or class says it all, and those two.
_CACHE: dict[str, tuple] = {}


def _compile(selector: str) -> tuple:
    chain = []
    comb = " "
    for tok in selector.replace(">", " > ").replace("+", " + ").split():
        if tok in (">", "+"):
            comb = tok
            continue
        tag, *classes = tok.split(".")
        chain.append((comb, tag or None, frozenset(classes)))
        comb = " "
    _, tag, classes = chain[-1]
    simple = len(chain) == 1 and len(classes) <= 1
    _CACHE[selector] = found = (None if simple else chain, tag, next(iter(classes), None))
    return found


def _prev_element(page: Document, e: int) -> int | None:
    prev, other = None, page.parents[e] + 1
    while other < e:
        prev, other = other, page.ends[other]
    return prev


def _match(page: Document, e: int, chain, i: int) -> bool:
    comb, tag, classes = chain[i]
    name, _, has = page.tags[e][:3]
    if (tag is not None and name != tag) or not classes <= has:
        return False
    if i == 0:
        return True
    parent = page.parents[e]
    if comb == " ":
        while parent >= 0:
            if _match(page, parent, chain, i - 1):
                return True
            parent = page.parents[parent]
        return False
    if comb == ">":
        return parent >= 0 and _match(page, parent, chain, i - 1)
    prev = _prev_element(page, e)
    return prev is not None and _match(page, prev, chain, i - 1)
