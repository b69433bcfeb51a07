"""Parsing of HTML into a tree of block elements and the text blocks they contain.

The parser tolerates malformed HTML like a browser, runs in linear time and does not recurse.
Sibling prose elements, such as the paragraphs of an article, share one node, so pages built from
the same template have the same tree regardless of article length.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

from quayside.llm.markup import (
    BLOCK_TAGS,
    IMPLICITLY_CLOSED_BY,
    RAW_TEXT_TAGS,
    VOID_TAGS,
    Element,
    Role,
    parse_start_tag,
)
from quayside.operators.tasks import register_pickle_by_value

# Matches a comment, declaration or tag. If unterminated, the match extends to the end of the page.
_MARKUP = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))|[!?][^>]*>?"
    r"""|(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?|/[^>]*>?)""",
    re.DOTALL,
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.I) for tag in RAW_TEXT_TAGS
}
_ELEMENT_CACHE_SIZE = 50_000


class Node(NamedTuple):
    """A block element. Nodes are indexed in order of first appearance; node 0 is the page root."""

    parent: int
    label: str
    role: int


class Block(NamedTuple):
    """The text between two block boundaries, with the number of characters inside links."""

    node: int
    text: str
    link_chars: int


class PageOutline(NamedTuple):
    """The visible block elements and text blocks of a page."""

    nodes: list[Node]
    blocks: list[Block]


class PageParser:
    """HTML parser that caches parsed start tags across pages."""

    def __init__(self) -> None:
        self._elements: dict[tuple[str, str], Element] = {}

    def read(self, html: str) -> PageOutline:
        """Parse a complete HTML page into its outline."""
        if len(self._elements) > _ELEMENT_CACHE_SIZE:
            self._elements.clear()
        tree = _TreeBuilder()
        for text, end_slash, tag, attributes in _tokenize_html(
            html.removeprefix("\N{BYTE ORDER MARK}")
        ):
            if text:
                tree.add_text(text)
            if end_slash:
                tree.end(tag)
            elif tag:
                if (tag, attributes) not in self._elements:
                    self._elements[tag, attributes] = parse_start_tag(tag, attributes)
                tree.start(self._elements[tag, attributes])
        tree.end_block()
        return PageOutline(tree.nodes, tree.blocks)


def _tokenize_html(html: str) -> Iterator[tuple[str, str, str, str]]:
    """Yield each text run with the end-tag slash, name and attributes of the next tag, if any."""
    pos = 0
    while match := _MARKUP.search(html, pos):
        end_slash, tag, attributes = match.groups("")
        text = html[pos : match.start()]
        pos = match.end()
        tag = tag.lower()
        if tag in RAW_TEXT_TAGS:
            if not end_slash and not attributes.endswith("/"):
                end_match = _RAW_TEXT_ENDS[tag].search(html, pos)
                pos = end_match.end() if end_match else len(html)
            end_slash = tag = ""
        yield text, end_slash, tag, attributes
    yield html[pos:], "", "", ""


class _OpenElement(NamedTuple):
    tag: str
    node: int
    hidden: bool


class _TreeBuilder:
    def __init__(self) -> None:
        self.nodes = [Node(-1, "", 0)]
        self.blocks: list[Block] = []
        self._stack = [_OpenElement("", 0, False)]
        self._open_tags: Counter[str] = Counter()
        self._prose_nodes: dict[Node, int] = {}
        self._parts: list[str] = []
        self._link_chars = 0
        self._in_link = False

    def add_text(self, text: str) -> None:
        if not self._stack[-1].hidden:
            self._parts.append(_decode_char_refs(text))
            if self._in_link:
                self._link_chars += len(self._parts[-1])

    def start(self, element: Element) -> None:
        tag = element.tag
        is_block = element.tag in BLOCK_TAGS
        if is_block:
            self._end_implied_by(tag)
        elif tag == self._stack[-1].tag == "a":
            self.end(tag)
        _, node, hidden = self._stack[-1]
        hidden = hidden or element.hidden
        if is_block and not hidden:
            self.end_block()
        if tag in VOID_TAGS or element.is_empty:
            return
        if is_block and not hidden:
            node = self._node_for(Node(node, element.label, element.role))
        if tag == "a":
            self._in_link = element.is_link
        if is_block or hidden or tag == "a":
            self._stack.append(_OpenElement(tag, node, hidden))
            self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS and not self._stack[-1].hidden:
            self.end_block()
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            if self._stack[-1].node != self._stack[-2].node:
                self.end_block()
            closed_tag = self._stack.pop().tag
            self._open_tags[closed_tag] -= 1
            self._in_link = self._in_link and closed_tag != "a"

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                link_chars = min(self._link_chars, len(text))
                self.blocks.append(Block(self._stack[-1].node, text, link_chars))
            self._parts, self._link_chars = [], 0

    def _end_implied_by(self, tag: str) -> None:
        """Close elements that ``tag`` implicitly ends. An unclosed link ends with its parent."""
        while True:
            innermost = self._stack[-2 if self._stack[-1].tag == "a" else -1].tag
            if tag not in IMPLICITLY_CLOSED_BY.get(innermost, ()):
                return
            self.end(innermost)

    def _node_for(self, node: Node) -> int:
        index = len(self.nodes)
        if node.role & Role.PROSE:
            index = self._prose_nodes.setdefault(node, index)
        if index == len(self.nodes):
            self.nodes.append(node)
        return index


def _decode_char_refs(text: str) -> str:
    """Decode character references, including numeric ones beyond Python's integer digit limit."""
    if "&#" in text:
        text = re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text)
    return unescape(text)


register_pickle_by_value(__name__)
