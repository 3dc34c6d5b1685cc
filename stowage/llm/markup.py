"""Parse HTML, including malformed HTML, into a tree of block elements and text blocks."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

#: Roles that can be inferred from an element's own markup. ``FURNITURE`` marks boilerplate.
FURNITURE = "furniture"
ARTICLE = "article"
CONTENT = "content"

_TOKEN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|textarea|title)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
           | [!?/][^>]*+>? )""",
    re.IGNORECASE | re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Class names that describe a state or a topic instead of the element, as in "has-sidebar".
_MODIFIER = re.compile(r"(?:^|[-_])(?:has|no|with|without|tag|category)[-_].*")

# Inline tags do not split a text block. Void tags have no content.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img input ins kbd label mark nobr q "
    "ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Document-level tags, which are optional and do not help distinguish pages.
_ROOT_TAGS = frozenset(("html", "head", "body"))
# Open elements that each start tag implicitly closes. Every block tag also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dt": ("p", "dt", "dd"),
    "dd": ("p", "dt", "dd"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
    "option": ("option",),
}

# Tags, and words in class, id and role attributes, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header iframe menu nav noscript object select "
    "svg template video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog foot footer header masthead "
    "menu modal nav navbar navigation newsletter notice pagination popup promo related replies "
    "share sidebar social sponsor sponsored subscribe toolbar widget".split()
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())

# Elements nested deeper than this only split text blocks, which bounds the recursion depth.
_MAX_DEPTH = 48


class Block(NamedTuple):
    """Unescaped, whitespace-normalized text between block tags, indexed per page by ``number``."""

    number: int
    text: str
    link_chars: int


@dataclass(slots=True)
class Element:
    """A block element. ``name`` is its tag plus its first class or id without digits: ``div.post-``."""

    name: str
    role: str = ""
    children: list[Element | Block] = field(default_factory=list)


def parse(html: str) -> Element:
    """Parse a page into block elements and text, dropping scripts, styles, comments and inline tags."""
    parser = _PageParser()
    parts = _TOKEN.split(html)
    parser.add_text(parts[0])
    for closing, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if tag and closing:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    parser.end_block()
    return parser.root


class _PageParser:
    def __init__(self):
        self.root = Element("body")
        self._open = [("", self.root)]
        self._open_tags = Counter()
        self._texts = []
        self._link_chars = 0
        self._in_link = False
        self._blocks = 0

    def add_text(self, text: str) -> None:
        self._texts.append(unescape(text))
        self._link_chars += self._in_link * len(text.strip())

    def end_block(self) -> None:
        if self._texts:
            if text := " ".join("".join(self._texts).split()):
                block = Block(self._blocks, text, min(self._link_chars, len(text)))
                self._open[-1][1].children.append(block)
                self._blocks += 1
            self._texts, self._link_chars = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            return self.add_text(" ")
        name, role = _classify_element(tag, attributes)
        is_empty = (
            tag in _VOID_TAGS
            or tag in _ROOT_TAGS
            or attributes[-2:] in ("/", " /", '"/', "'/")
        )
        if tag in _INLINE_TAGS and (
            is_empty or role != FURNITURE and not self._open_tags[tag]
        ):
            self._in_link |= tag == "a" and "href" in attributes.lower()
            return
        self.end_block()
        if tag not in _INLINE_TAGS:
            while self._open[-1][0] in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self._close()
        if not is_empty:
            element = parent = self._open[-1][1]
            if len(self._open) < _MAX_DEPTH or role == FURNITURE != parent.role:
                parent.children.append(element := Element(name, role))
            self._open.append((tag, element))
            self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        is_open = self._open_tags[tag]
        if tag == "a" or is_open:
            self._in_link = False
        if is_open or tag not in _INLINE_TAGS:
            self.end_block()
        while is_open and self._close() != tag:
            pass

    def _close(self) -> str:
        tag, _ = self._open.pop()
        self._open_tags[tag] -= 1
        return tag


@lru_cache(maxsize=4096)
def _classify_element(tag: str, attributes: str) -> tuple[str, str]:
    """Return an element's name and role."""
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    labels = " ".join(
        attrs.get(name, "") for name in ("class", "id", "role", "itemprop")
    ).split()
    name = f"{tag}.{re.sub('[0-9]+', '', labels[0])}" if labels else tag
    words = {
        w.lower()
        for label in labels
        for w in _NAME_WORD.findall(_MODIFIER.sub("", label))
    }
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    if tag == "main" or attrs.get("role") == "main":
        return name, ARTICLE
    if tag in _BOILERPLATE_TAGS or is_hidden or words & _BOILERPLATE_WORDS:
        return name, FURNITURE
    return name, (
        ARTICLE if tag == "article" else CONTENT if words & _CONTENT_WORDS else ""
    )
