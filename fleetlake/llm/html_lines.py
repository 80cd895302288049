"""Parse a web page into lines of visible text, using the standard library's event-based parser.

A line ends wherever a browser would start a new one, so minified and indented markup give the same
lines. No DOM tree is built: only open elements are tracked, and each line references its container.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser


def _name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Standard HTML tags, grouped by how they are rendered.
VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
NON_TEXT_TAGS = _name_set(
    "audio button canvas datalist iframe noscript object script select style svg template "
    "textarea title video"
)
HEADING_TAGS = _name_set("h1 h2 h3 h4 h5 h6")
CONTAINER_TAGS = _name_set("article center div main td")
BOILERPLATE_TAGS = _name_set("aside dialog footer form header menu nav")
BLOCK_TAGS = (CONTAINER_TAGS | BOILERPLATE_TAGS | HEADING_TAGS) | _name_set(
    "address blockquote body caption dd details dl dt fieldset figcaption figure hgroup hr li ol "
    "p pre section summary table th tr ul"
)
# Keywords in role, class and id attributes that commonly mark an element as boilerplate.
BOILERPLATE_KEYWORDS = _name_set(
    "ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs "
    "byline comment comments complementary consent contentinfo cookie cookies copyright crumbs "
    "dialog foot footer gdpr header login masthead menu modal nav navbar navigation newsletter "
    "notice pager pagination popup promo related replies reply search share side sidebar signup "
    "social sponsor sponsored subscribe teaser toolbar topbar widget"
)
# Optional end tags, as start tag -> (tags it implicitly closes, scope boundary tags). An element
# is not closed if a scope boundary has been opened inside it.
IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "li": (("li",), ("menu", "ol", "ul")),
    "tr": (("tr",), ("table",)),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
}

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Classes such as "has-sidebar" or "tag-cookies" do not describe the element's own role.
_DESCRIPTIVE_CLASS = re.compile(r"\b(?:has|no|with|tag|category)[-_]\S+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python's int() rejects strings with thousands of digits, and no code point needs more than seven.
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element spanning the lines from ``start`` to ``end`` (exclusive)."""

    tag: str
    classes: str
    start: int
    end: int = 0
    outer_box: Element | None = None
    article: Element | None = None
    unseen: bool = False


@dataclass(slots=True)
class Line:
    """A line of text with collapsed whitespace, and the number of tags since the previous line.

    ``bare`` is true if the text is directly inside its container (``box``), with no wrapping tag.
    """

    text: str
    tags: int
    links: int
    link_chars: int
    box: Element
    article: Element | None
    headline: bool
    bare: bool


class Page(HTMLParser):
    """A parsed page: its ``lines``, boilerplate elements (``furniture``) and ``main`` element."""

    def __init__(self, html: str):
        super().__init__()
        self.lines: list[Line] = []
        self.furniture: list[Element] = []
        self.main: Element | None = None
        self.root = self._box = Element("", "", 0)
        self._stack = [self.root]
        self._open: dict[str, list[int]] = defaultdict(list)
        self._pending: list[str] = []
        self._tags = self._links = self._link_chars = 0
        self.feed(
            _OVERLONG_REFERENCE.sub(r"&#\1", html.removeprefix("\N{BYTE ORDER MARK}"))
        )
        self.close()
        self._end_line()
        for element in self._stack:
            element.end = len(self.lines)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        parent = self._stack[-1]
        if (tag in BLOCK_TAGS or tag == "br") and not parent.unseen:
            self._end_line()
        if tag in BLOCK_TAGS and (parent.tag == "p" or not parent.unseen):
            self._close("p")
        self._tags += 1
        if tag in IMPLIED_END_TAGS:
            closable_tags, scope_tags = IMPLIED_END_TAGS[tag]
            innermost = max(
                closable_tags + scope_tags, key=lambda name: self._open[name][-1:]
            )
            if innermost in closable_tags:
                self._close(innermost)
        if tag not in VOID_TAGS and tag not in ("html", "head", "body"):
            self._push(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag == "p" and not self._open[tag] and not self._stack[-1].unseen:
            self._end_line()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].unseen:
            self._pending.append(data)
            if self._open["a"] and not data.isspace():
                self._links += 1
                self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class can raise on it."""
        return self.parse_bogus_comment(i, report)

    def _push(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._stack[-1]
        element = Element(
            tag, attributes.get("class", ""), len(self.lines), outer_box=self._box
        )
        element.article = parent.article or (element if tag == "article" else None)
        element.unseen = parent.unseen or tag in NON_TEXT_TAGS or _is_hidden(attributes)
        if tag in BOILERPLATE_TAGS or (
            attributes and self._is_named_furniture(tag, attributes)
        ):
            if tag in BLOCK_TAGS:
                self.furniture.append(element)
            else:
                element.unseen = True
        if tag == "main" or attributes.get("role") == "main":
            self.main = self.main or element
        if tag in CONTAINER_TAGS or (tag == "section" and element.classes):
            self._box = element
        self._stack.append(element)
        self._open[tag].append(len(self._stack))

    def _is_named_furniture(self, tag: str, attributes: dict[str, str]) -> bool:
        """Return whether the element's class, id or role contains a boilerplate keyword.

        Heading ids are ignored because they repeat the heading text. Elements inside code are
        ignored because their classes are for syntax highlighting.
        """
        if tag == "main" or self._open["pre"] or self._open["code"]:
            return False
        attr_names = (
            ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
        )
        attr_text = _DESCRIPTIVE_CLASS.sub(
            "", " ".join(attributes.get(name, "") for name in attr_names)
        )
        return not BOILERPLATE_KEYWORDS.isdisjoint(
            map(str.lower, _NAME_WORD.findall(attr_text))
        )

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag``, if any, and all unclosed elements inside it."""
        while self._open[tag]:
            element = self._stack[-1]
            if element.tag in BLOCK_TAGS and not element.unseen:
                self._end_line()
            self._stack.pop()
            self._open[element.tag].pop()
            self._box, element.end = element.outer_box, len(self.lines)
            if element.tag == tag:
                break

    def _end_line(self) -> None:
        text = " ".join("".join(self._pending).split())
        self._pending.clear()
        if text:
            counts = (self._tags, self._links, self._link_chars)
            article = self._stack[-1].article
            is_headline = bool(self._open["h1"])
            is_bare = self._stack[-1] is self._box
            self.lines.append(
                Line(text, *counts, self._box, article, is_headline, is_bare)
            )
            self._tags = self._links = self._link_chars = 0


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or ("style" in attributes and bool(_HIDDEN_STYLE.search(attributes["style"])))
    )
