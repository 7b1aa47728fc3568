"""A small element tree over the standard library's ``html.parser``.

Captured pages are untidy: unclosed ``<p>`` and ``<b>``, markup inside scripts and comments,
entities.  ``html.parser`` only emits events, so this module keeps a stack of open elements and
applies the HTML5 tree-building rules that matter for locating elements: void elements never
open, a block start tag closes an open paragraph, a block end tag closes everything opened after
its element, an inline end tag is ignored when a block was opened after its element, and a
stray end tag is ignored.  Script and style bodies are raw text, comments are
dropped, entities are decoded.  Each element remembers where its inner HTML starts and ends in
the source, so inner HTML is an exact slice of the page.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from typing import Callable, Iterator

# Elements that never have content (HTML5 "void elements").
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Start tags that close an open <p> first (HTML5 "in body" insertion mode).
CLOSES_P = frozenset(
    (
        "address article aside blockquote center details dialog dir div dl fieldset figcaption "
        "figure footer header hgroup main menu nav ol p section summary ul h1 h2 h3 h4 h5 h6 "
        "pre listing form li dd dt plaintext table hr xmp"
    ).split()
)

# Elements that stop the search for an open <p> (HTML5 "button scope" boundaries).
P_SCOPE_BOUNDARY = frozenset(
    "button applet caption html table td th marquee object template".split()
)

# HTML5 "special" elements: their end tags close everything opened inside them, while the end
# tag of any other element stops (and is ignored) when it meets one of these first.
SPECIAL_ELEMENTS = frozenset(
    (
        "address applet area article aside base basefont bgsound blockquote body br button caption "
        "center col colgroup dd details dir div dl dt embed fieldset figcaption figure footer form "
        "frame frameset h1 h2 h3 h4 h5 h6 head header hgroup hr html iframe img input keygen li link "
        "listing main marquee menu meta nav noembed noframes noscript object ol p param plaintext pre "
        "script search section select source style summary table tbody td template textarea tfoot th "
        "thead title tr track ul wbr xmp"
    ).split()
)

_CLASS_SPLIT = re.compile(r"[ \t\n\f\r]+")


class Element:
    __slots__ = ("tag", "attrs", "children", "inner_start", "inner_end")

    def __init__(self, tag: str, attrs: dict[str, str], inner_start: int):
        self.tag = tag
        self.attrs = attrs
        self.children: list[Element | str] = []
        self.inner_start = inner_start
        self.inner_end = inner_start

    def get(self, name: str) -> str | None:
        return self.attrs.get(name)

    def classes(self) -> list[str]:
        value = self.attrs.get("class")
        return [t for t in _CLASS_SPLIT.split(value) if t] if value else []

    def iter(self) -> Iterator[Element]:
        """Descendant elements in document order (pre-order), not including this one."""
        stack = [c for c in reversed(self.children) if isinstance(c, Element)]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(c for c in reversed(node.children) if isinstance(c, Element))

    def find(self, pred: Callable[[Element], bool]) -> Element | None:
        """First descendant in document order that satisfies ``pred``."""
        for node in self.iter():
            if pred(node):
                return node
        return None

    def find_all(self, pred: Callable[[Element], bool]) -> list[Element]:
        return [node for node in self.iter() if pred(node)]

    def text(self) -> str:
        """All descendant text in document order, script bodies excluded, not trimmed."""
        parts: list[str] = []
        stack: list[Element | str] = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            elif node.tag != "script":
                stack.extend(reversed(node.children))
        return "".join(parts)


_ROW_GROUPS = ("tbody", "thead", "tfoot")
# What a start tag closes if still open, and where the search for it ends.
CLOSES_IN_TABLE = {
    "td": (("td", "th"), ("tr", "table")),
    "th": (("td", "th"), ("tr", "table")),
    "tr": (("tr",), ("table",)),
    **{group: (_ROW_GROUPS + ("tr",), ("table",)) for group in _ROW_GROUPS},
    "option": (("option",), ("select",)),
}


class _TreeBuilder(HTMLParser):
    def __init__(self, source: str):
        super().__init__(convert_charrefs=True)
        self.source = source
        self._line_starts = [0] + [m.end() for m in re.finditer("\n", source)]
        self.root = Element("#document", {}, 0)
        self.stack: list[Element] = [self.root]

    def _offset(self) -> int:
        line, col = self.getpos()
        return self._line_starts[line - 1] + col

    def _close_to(self, index: int, at: int) -> None:
        for node in self.stack[index:]:
            node.inner_end = at
        del self.stack[index:]

    def _open_p_index(self) -> int | None:
        for i in range(len(self.stack) - 1, 0, -1):
            tag = self.stack[i].tag
            if tag == "p":
                return i
            if tag in P_SCOPE_BOUNDARY:
                return None
        return None

    def handle_starttag(self, tag, attrs):
        start = self._offset()
        if tag in CLOSES_P:
            i = self._open_p_index()
            if i is not None:
                self._close_to(i, start)
        if tag in ("li", "dd", "dt"):
            for i in range(len(self.stack) - 1, 0, -1):
                t = self.stack[i].tag
                if t == tag or (tag != "li" and t in ("dd", "dt")):
                    self._close_to(i, start)
                    break
                if t in ("ul", "ol", "dl") or t in P_SCOPE_BOUNDARY:
                    break
        if tag in CLOSES_IN_TABLE:
            closed, within = CLOSES_IN_TABLE[tag]
            found = None
            for i in range(len(self.stack) - 1, 0, -1):
                if self.stack[i].tag in within:
                    break
                if self.stack[i].tag in closed:
                    found = i
            if found is not None:
                self._close_to(found, start)
        values: dict[str, str] = {}
        for name, value in attrs:
            if name not in values:
                values[name] = "" if value is None else value
        text = self.get_starttag_text() or ""
        node = Element(tag, values, start + len(text))
        self.stack[-1].children.append(node)
        if tag not in VOID_ELEMENTS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        # HTML5 ignores the self-closing slash on non-void elements.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        at = self._offset()
        closes_through = tag in SPECIAL_ELEMENTS
        for i in range(len(self.stack) - 1, 0, -1):
            node_tag = self.stack[i].tag
            if node_tag == tag:
                self._close_to(i, at)
                return
            if not closes_through and node_tag in SPECIAL_ELEMENTS:
                # An inline end tag never closes a block opened after its element: HTML5
                # ignores it.
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)

    def finish(self) -> Element:
        self.close()
        self._close_to(1, len(self.source))
        self.root.inner_end = len(self.source)
        return self.root


def parse_html(source: str) -> Element:
    """Parse a page into an element tree rooted at a document node."""
    builder = _TreeBuilder(source)
    builder.feed(source)
    return builder.finish()


def inner_html(source: str, node: Element | None) -> str | None:
    """Exact source slice between an element's start tag and its end (None for no element)."""
    if node is None:
        return None
    return source[node.inner_start : node.inner_end]


__all__ = ["Element", "inner_html", "parse_html"]
