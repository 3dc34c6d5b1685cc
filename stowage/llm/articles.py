"""Article extraction: select the wrapper slots that contain a page's main content.

Slots are classified using other pages from the same host: fixed text and links are boilerplate,
and the article is the region with the most variable text. Semantic markup is also used as a signal.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import attrgetter

from stowage.llm.markup import ARTICLE, CONTENT, FURNITURE, Block
from stowage.llm.wrappers import GROUP, TEXT, Pattern, align

_HEADING_TAGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
_PROSE_TAGS = _HEADING_TAGS | {
    TEXT,
    "p",
    "blockquote",
    "pre",
    "ul",
    "ol",
    "dl",
    "figure",
}
# Within an article, these tags and any element with a class are dropped if they are boilerplate.
_CONTAINER_TAGS = frozenset(("div", "section", "table", "ul", "ol"))
_LAYOUT_TAGS = frozenset(("article", "div", "form", "section"))

# Weight multipliers for elements marked up as article or content, and for repeated records such
# as comments or teasers.
_ROLE_FACTORS = {ARTICLE: 100.0, CONTENT: 3.0}
_RECORD_FACTOR = 0.25


def extract_article_text(page: Pattern, wrapper: Pattern | None) -> str:
    """Return the page's article text. Regions not in the wrapper are scored from the page alone."""
    return " ".join(block.text for block in sorted(_Region(page, wrapper).article()))


class _Region:
    """A page subtree aligned with the corresponding wrapper node."""

    def __init__(self, node: Pattern, known: Pattern | None):
        known = known or node
        self.name = node.name
        self.tag = node.name.partition(".")[0]
        self.blocks = node.blocks
        parts = list(_match_regions(node, known))
        # A form or misleadingly named layout element can enclose the entire article.
        content_chars = sum(part.varying for part in parts if not part.is_furniture)
        for part in parts:
            may_wrap_article = (
                part.tag in _LAYOUT_TAGS and "comment" not in part.name.lower()
            )
            if part.is_furniture and part.is_titled and may_wrap_article:
                part.is_furniture = part.varying <= content_chars
        self.parts = parts = [part for part in parts if not part.is_furniture]
        self.is_furniture = node.role == FURNITURE

        if slot := known.slot:
            block_ratio = len(node.blocks) / known.count
            plain_chars = 0 if slot.is_fixed else slot.chars - slot.link_chars
            self.varying = self.weight = plain_chars * block_ratio
            self.links = slot.link_chars * block_ratio
            self.is_titled = False
            return
        #: Expected character counts for variable text and links, and the article candidate score.
        self.varying = sum(part.varying for part in parts)
        self.links = sum(part.links for part in parts)
        self.weight = sum(part.weight for part in parts) + (self.tag == "article")
        #: Whether the region contains a page title with body text or is marked up as an article.
        self.is_titled = node.role == ARTICLE or any(
            part.is_titled or part.tag == "h1" and 0 < part.varying < self.varying
            for part in parts
        )
        if known.repeated and self.tag not in _PROSE_TAGS:
            self.weight *= _RECORD_FACTOR
        else:
            self.weight *= _ROLE_FACTORS.get(node.role or self.is_titled and CONTENT, 1)

    def article(self) -> Iterator[Block]:
        """Yield article blocks, recursing into the top-scoring container until prose dominates."""
        prose = [part for part in self.parts if part.tag in _PROSE_TAGS and part.weight]
        containers = [
            part for part in self.parts if part.tag not in _PROSE_TAGS and part.weight
        ]
        best = max(containers, key=attrgetter("weight"), default=None)
        prose_weight = sum(
            part.weight for part in prose if part.tag not in _HEADING_TAGS
        )
        if (
            self.tag == "article"
            or prose
            and (best is None or prose_weight >= best.weight)
        ):
            yield from self._without_template()
        elif best:
            has_title = not best.is_titled and any(
                part.tag in _HEADING_TAGS for part in prose
            )
            for part in prose if has_title else ():
                yield from part._without_template()
            # An article can span sibling containers with the same class.
            for container in containers:
                if container is best or container.name == best.name != best.tag:
                    yield from container.article()

    def _without_template(self) -> Iterator[Block]:
        yield from self.blocks
        for part in self.parts:
            is_container = part.tag in _CONTAINER_TAGS or part.name != part.tag
            if (
                not is_container
                or part.tag in _HEADING_TAGS
                or part.varying > part.links
            ):
                yield from part._without_template()


def _match_regions(node: Pattern, known: Pattern) -> Iterator[_Region]:
    for page_child, wrapper_child in align(node.children, known.children):
        if page_child and page_child.name == GROUP:
            yield from _match_regions(page_child, wrapper_child or page_child)
        elif page_child:
            yield _Region(page_child, wrapper_child)
