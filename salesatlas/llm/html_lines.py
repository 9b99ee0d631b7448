"""Parse HTML into text lines with markup metadata, in one streaming pass of `HTMLParser`."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Standard HTML elements, grouped by their role in a page.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote figcaption caption address summary".split()
)
LISTING_TAGS = frozenset(
    "ul ol li dl dt dd table thead tbody tfoot tr th td figure hgroup".split()
)
BOILERPLATE_TAGS = frozenset("nav menu header footer aside dialog".split())
SECTION_TAGS = frozenset(
    "html body main article section div center details form fieldset".split()
)
BLOCK_TAGS = PROSE_TAGS | LISTING_TAGS | BOILERPLATE_TAGS | SECTION_TAGS | {"br", "hr"}
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = frozenset(
    "title script style noscript template svg canvas iframe object audio video "
    "button select textarea".split()
)

# Open elements that each start tag implicitly closes, innermost first.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords in a class, id or role attribute that mark an element as boilerplate.
BOILERPLATE_NAMES = frozenset("""
    nav navbar navigation menu menubar topbar toolbar breadcrumb breadcrumbs pager pagination
    header masthead banner footer foot contentinfo copyright legal disclaimer
    aside side sidebar complementary widget related recommended trending share sharing social
    notice cookie cookies consent gdpr alert dialog modal popup
    ad ads advert adverts advertisement advertising promo sponsor sponsored
    search login signup subscribe newsletter
    comment comments reply replies responses discussion
    """.split())

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


class Element:
    """An HTML element spanning the lines from `first` (inclusive) to `end` (exclusive).

    `furniture` is true if its tag or attributes mark it as boilerplate. `kind` is equal for
    elements with the same tag, class and id, ignoring digits in the class and id.
    """

    __slots__ = (
        "tag",
        "parent",
        "kind",
        "furniture",
        "article",
        "unread",
        "first",
        "end",
    )

    def __init__(self, tag: str, attributes: dict, parent: Element | None, first: int):
        self.tag = tag
        self.parent = parent
        self.first = first
        self.end = first
        self.kind = (tag,)
        self.article = tag in ("article", "main")
        self.furniture = tag in BOILERPLATE_TAGS or tag == "form"
        self.unread = tag in IGNORED_TAGS or (parent is not None and parent.unread)
        if attributes and tag not in ("html", "body"):
            self._read_attributes(attributes)

    def _read_attributes(self, attributes: dict) -> None:
        # A heading's id is generated from its text, so it says nothing about its role in the page.
        attribute_names = (
            ("class", "role") if self.tag in HEADING_TAGS else ("class", "id", "role")
        )
        tokens = _NAME_WORD.findall(
            " ".join([attributes.get(name) or "" for name in attribute_names])
        )
        self.kind += tuple(tokens)
        self.furniture |= not BOILERPLATE_NAMES.isdisjoint(map(str.lower, tokens))
        self.article |= attributes.get("role") in ("article", "main")
        self.unread |= (
            "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or _HIDDEN_STYLE.search(attributes.get("style") or "") is not None
            or (self.furniture and self.tag not in BLOCK_TAGS)
        )


@dataclass
class Line:
    """Text between two block tags, with its link text length (`linked`) and tag count (`tags`)."""

    text: str
    linked: int
    tags: int
    block: Element


def parse_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Return a page's non-empty text lines and its block elements, in document order."""
    parser = _LineParser()
    parser.feed(_OVERLONG_REFERENCE.sub("�", html))
    parser.close()
    return parser.lines, parser.blocks


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        root = Element("html", {}, None, 0)
        self.lines, self.blocks = [], [root]
        self._open = [root]
        self._open_blocks = [root]
        self._open_tags = Counter()
        self._pieces, self._linked, self._tags = [], 0, 0

    def handle_starttag(self, tag, attrs):
        if tag in BLOCK_TAGS:
            self._end_line()
            for implied in () if tag == "br" else ("p", *IMPLIED_END_TAGS.get(tag, ())):
                if self._open_blocks[-1].tag == implied:
                    self._close(implied)
        elif tag == "a" and self._open[-1].tag == "a":
            self._close(tag)
        self._tags += 1
        if tag not in VOID_TAGS:
            element = Element(tag, dict(attrs), self._open_blocks[-1], len(self.lines))
            element.unread |= self._open[-1].unread
            self._open.append(element)
            self._open_tags[tag] += 1
            if tag in BLOCK_TAGS:
                self._open_blocks.append(element)
                self.blocks.append(element)

    def handle_endtag(self, tag):
        self._tags += 1
        if tag in BLOCK_TAGS:
            self._end_line()
        if self._open_tags[tag]:
            self._close(tag)

    def handle_data(self, data):
        if not self._open[-1].unread:
            self._pieces.append(data)
            if self._open_tags["a"]:
                self._linked += len(" ".join(data.split()))

    def parse_marked_section(self, i, report=1):
        """Parse `<![...>` as a comment, as browsers do. `HTMLParser` can raise an error on it."""
        return self.parse_bogus_comment(i, report)

    def close(self):
        super().close()
        self._end_line()
        for element in self._open_blocks:
            element.end = len(self.lines)

    def _close(self, tag: str) -> None:
        """Close the innermost open `tag` and its descendants. Inline tags never close a block."""
        while tag in BLOCK_TAGS or self._open[-1].tag not in BLOCK_TAGS:
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            if element.tag in BLOCK_TAGS:
                self._open_blocks.pop().end = len(self.lines)
            if element.tag == tag:
                break

    def _end_line(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                link_chars = min(self._linked, len(text))
                self.lines.append(
                    Line(text, link_chars, self._tags, self._open_blocks[-1])
                )
                self._tags = 0
            self._pieces, self._linked = [], 0
