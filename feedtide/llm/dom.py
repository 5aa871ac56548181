"""Parse an HTML page into a tree of block elements, with text nodes as leaves.

The parser accepts any input and runs in linear time. Like a browser, it implicitly closes unclosed
elements and ignores unmatched end tags.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

TEXT_NODE = "#text"
# Element kinds inferred from markup, in increasing order of precedence. The FURNITURE kinds are boilerplate.
PLAIN, NAMED_MAIN, MAIN, ARTICLE, NAMED_FURNITURE, ARTICLE_HEADER, FURNITURE = range(7)

# Standard HTML tags, grouped by how they affect text extraction.
_NON_RENDERED_TAGS = set(
    "iframe noembed noframes noscript script style svg template textarea title".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer header label menu nav object select video".split()
)
HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_TABLE_HEADER_TAGS = ("th", "thead", "tr")
_BLOCK_TAGS = _BOILERPLATE_TAGS | set(
    "address article blockquote caption center dd details div dl dt fieldset figcaption figure form h1 h2 "
    "h3 h4 h5 h6 hgroup hr legend li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# For elements with an optional end tag: the siblings they implicitly close, and the parents that limit the scope.
_IMPLICIT_CLOSE_RULES = {
    "li": (["li"], ["menu", "ol", "ul"]),
    "dd": (["dd", "dt"], ["dl"]),
    "dt": (["dd", "dt"], ["dl"]),
    "td": (["td", "th"], ["table"]),
    "th": (["td", "th"], ["table"]),
    "tr": (["tr"], ["table"]),
}

# Common class, id and role keywords that indicate boilerplate or main content.
_BOILERPLATE_WORDS = set(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog aside banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright dialog "
    "disqus foot footer gdpr header login masthead menu menubar modal nav navbar navigation newsletter "
    "notice pager pagination popup promo recommended related replies reply respond search share sharing "
    "side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_MAIN_CONTENT_WORDS = set("article content entry main post story".split())
# Class name prefixes that describe a state or topic, as in "has-sidebar".
_QUALIFIERS = set("category has is no tag with without".split())
# Class name suffixes that describe a state, as in "comments-open".
_STATES = set("closed disabled enabled open".split())
# Headings that introduce reader comments or related-article teasers.
_BOILERPLATE_HEADING = re.compile(
    r"(\d+|reader) (comments?|replies)|comments \(\d+\)|leave a (comment|reply)|related (articles|posts|stories)",
    re.IGNORECASE,
)

_MARKUP = re.compile(
    r"""<(/?)([A-Za-z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*)>?|<!(?=--).*?(?:--!?>|\Z)|<[!?/][^>]*>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Python raises an error when parsing an integer with thousands of digits.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_END_TAGS = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for name in _NON_RENDERED_TAGS
}


class Node(NamedTuple):
    """An element or text node. ``linked`` is the number of text characters inside links."""

    parent: int
    depth: int
    name: str
    kind: int
    text: str
    linked: int


class BlockTree:
    """A parsed page, with ``nodes`` in document order. Node 0 is the root and is its own parent."""

    def __init__(self, html: str) -> None:
        self.nodes = [Node(0, 0, "", PLAIN, "", 0)]
        self._open: list[tuple[str, int]] = [("", 0)]
        self._places: dict[str, list[int]] = defaultdict(list)
        self._run: list[str] = []
        self._linked = 0

        pos = 0
        while match := _MARKUP.search(html, pos):
            if match.start() > pos:
                self._add_text(html[pos : match.start()])
            pos = match.end()
            is_end_tag, name, attributes = match.groups("")
            name = name.lower()
            if name == "br":
                self._add_text(" ")
            elif is_end_tag:
                self._end(name)
            elif name in _NON_RENDERED_TAGS and not attributes.endswith("/"):
                pos = _END_TAGS[name].search(html, pos).end()
            elif name not in ("", "html", "head", "body"):
                self._start(name, attributes)
        self._add_text(html[pos:])
        self._end_run()

    def _add_text(self, text: str) -> None:
        self._run.append(
            unescape(_OVERLONG_CHAR_REFERENCE.sub("\ufffd", text))
            if "&" in text
            else text
        )
        if self._places["a"]:
            self._linked += len(self._run[-1])

    def _add_node(self, name: str, kind: int = PLAIN, text: str = "") -> int:
        parent = self._open[-1][1]
        depth = self.nodes[parent].depth + 1
        link_chars = min(self._linked, len(text))
        self.nodes.append(Node(parent, depth, name, kind, text, link_chars))
        return len(self.nodes) - 1

    def _end_run(self) -> None:
        if self._run:
            if text := " ".join("".join(self._run).split()):
                self._add_node(TEXT_NODE, text=text)
                self._heed_heading(self._open[-1][1], text)
            self._run, self._linked = [], 0

    def _heed_heading(self, node: int, text: str) -> None:
        """Mark a plain element as boilerplate if it starts with a heading such as "3 comments"."""
        parent = self.nodes[node].parent
        is_leading_heading = (
            self.nodes[node].name in HEADING_TAGS[1:] and 0 < parent == node - 1
        )
        if (
            is_leading_heading
            and self.nodes[parent].kind == PLAIN
            and _BOILERPLATE_HEADING.fullmatch(text)
        ):
            self.nodes[parent] = self.nodes[parent]._replace(kind=NAMED_FURNITURE)

    def _start(self, name: str, attributes: str) -> None:
        is_block = name in _BLOCK_TAGS
        if is_block:
            self._end("p")
        elif name == "a":
            self._end("a")
        if name in _IMPLICIT_CLOSE_RULES:
            sibling, parent = map(self._innermost, _IMPLICIT_CLOSE_RULES[name])
            if sibling > parent:
                self._close_from(sibling)
        if name not in _VOID_TAGS and name not in _NON_RENDERED_TAGS:
            kind = self._kind(name, attributes)
            node = self._open[-1][1]
            if is_block or kind >= NAMED_FURNITURE:
                self._end_run()
                node = self._add_node(name, kind)
            self._places[name].append(len(self._open))
            self._open.append((name, node))

    def _end(self, name: str) -> None:
        if name in _BLOCK_TAGS:
            self._end_run()
        stack_indices = self._places[name]
        # An inline element's end tag does not close a block that was opened inside it.
        if stack_indices and (
            name in _BLOCK_TAGS or self._open[stack_indices[-1]][1] == self._open[-1][1]
        ):
            self._close_from(stack_indices[-1])

    def _innermost(self, names: list[str]) -> int:
        return max(
            (self._places[name][-1] for name in names if self._places[name]), default=0
        )

    def _close_from(self, stack_index: int) -> None:
        if self._open[stack_index - 1][1] != self._open[-1][1]:
            self._end_run()
        while len(self._open) > stack_index:
            self._places[self._open.pop()[0]].pop()

    def _kind(self, name: str, attribute_text: str) -> int:
        hint_words = set()
        if attribute_text:
            attributes = {
                key.lower(): value.strip("\"'")
                for key, value in _ATTRIBUTE.findall(attribute_text)
            }
            if _is_hidden(attributes):
                return FURNITURE
            # Inside a code block, a class such as "comment" is only for syntax highlighting.
            if name in _BLOCK_TAGS or not (self._places["pre"] or self._places["code"]):
                hint_words = _extract_hint_words(name, attributes)
        boilerplate_words = hint_words & _BOILERPLATE_WORDS
        if self._places["article"] and (
            name == "header" or boilerplate_words == {"header"}
        ):
            return ARTICLE_HEADER
        if name in _BOILERPLATE_TAGS:
            return FURNITURE
        if name == "form" or boilerplate_words:
            return NAMED_FURNITURE
        if name in ("article", "main"):
            return ARTICLE if name == "article" else MAIN
        return PLAIN if _MAIN_CONTENT_WORDS.isdisjoint(hint_words) else NAMED_MAIN


def _is_hidden(attributes: dict[str, str]) -> bool:
    has_hidden_attribute = (
        "hidden" in attributes or attributes.get("aria-hidden") == "true"
    )
    return has_hidden_attribute or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )


def _extract_hint_words(name: str, attributes: dict[str, str]) -> set[str]:
    """Extract the words in an element's class, id and role. Skip heading ids, which only repeat the heading."""
    words = set()
    for attribute in (
        ("class", "role") if name in HEADING_TAGS else ("class", "id", "role")
    ):
        for value in attributes.get(attribute, "").split():
            parts = [part.lower() for part in _NAME_PART.findall(value)]
            if parts and parts[0] not in _QUALIFIERS and parts[-1] not in _STATES:
                words.update(parts)
    return (
        words - {"header"}
        if name in HEADING_TAGS or name in _TABLE_HEADER_TAGS
        else words
    )
