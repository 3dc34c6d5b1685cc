"""Wrapper induction: union-free regular expressions over the tags and text of a host's pages.

The initial wrapper matches only the first page. Each subsequent page is aligned with it, and every
mismatch generalises it: differing text becomes a slot, adjacent siblings with the same structure
become a repeated group, and content on only one side becomes an optional group (following
Crescenzi, Mecca and Merialdo, 2001). Wrappers align with each other in the same way, so tasks can
infer them independently and merge the results.
"""

from __future__ import annotations

import json
from collections import defaultdict, deque
from collections.abc import Iterator
from dataclasses import astuple, dataclass, field
from difflib import SequenceMatcher
from heapq import nlargest
from zlib import crc32

from stowage.llm.markup import FURNITURE, Block, Element

#: Names of patterns that do not represent an HTML element.
TEXT, GROUP = "#text", "#group"

# Elements that are distinguished by their content when they have no class or id.
_GENERIC_TAGS = frozenset(("div", "section", "table", "tr", "td"))
_MAX_GROUP_LENGTH = 4
_VARIES = -1


@dataclass(slots=True)
class Slot:
    """Statistics for the text observed at one position in a wrapper.

    ``text`` and ``page`` are checksums, each set to ``_VARIES`` once two observations differ.
    """

    chars: int
    link_chars: int
    text: int
    page: int

    @property
    def is_fixed(self) -> bool:
        """Whether the text is constant across pages with different articles."""
        return self.text != _VARIES and self.page == _VARIES

    def add(self, other: Slot) -> None:
        self.chars += other.chars
        self.link_chars += other.link_chars
        self.text = self.text if self.text == other.text else _VARIES
        self.page = self.page if self.page == other.page else _VARIES


@dataclass(slots=True)
class Pattern:
    """An element, text slot or group observed ``count`` times. Patterns are aligned by ``key``.

    In a single-page pattern, a slot also stores its ``blocks``.
    """

    key: str
    name: str
    role: str = ""
    count: int = 1
    optional: bool = False
    repeated: bool = False
    slot: Slot | None = None
    children: list[Pattern] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)

    def absorb(self, other: Pattern, with_blocks: bool = False) -> None:
        """Generalise this pattern in place to also match ``other``, which must not be reused."""
        self.count += other.count
        self.optional |= other.optional
        self.repeated |= other.repeated
        if self.slot:
            self.slot.add(other.slot)
            if with_blocks:
                self.blocks += other.blocks
            return
        pairs = align(self.children, other.children)
        for left, right in pairs:
            if left and right:
                left.absorb(right, with_blocks)
            else:
                (left or right).optional = True
        self.children = [left or right for left, right in pairs]

    def descendants(self) -> Iterator[Pattern]:
        stack = [self]
        while stack:
            yield (pattern := stack.pop())
            stack += pattern.children

    def to_json(self) -> str:
        def serialize(p: Pattern) -> list:
            slot = p.slot and astuple(p.slot)
            children = list(map(serialize, p.children))
            return [
                p.key,
                p.name,
                p.role,
                p.count,
                p.optional,
                p.repeated,
                slot,
                children,
            ]

        return json.dumps(serialize(self), separators=(",", ":"))

    @staticmethod
    def from_json(text: str) -> Pattern:
        def deserialize(fields: list) -> Pattern:
            *scalar_fields, slot, children = fields
            return Pattern(
                *scalar_fields, slot and Slot(*slot), list(map(deserialize, children))
            )

        return deserialize(json.loads(text))

    def __str__(self) -> str:
        """Render the pattern as a regular expression, such as ``<ul>(<li>#text</li>)+</ul>``."""
        body = "".join(map(str, self.children))
        if self.slot:
            body = "#fixed" if self.slot.is_fixed else TEXT
        elif self.name != GROUP:
            body = f"<{self.name}>{body}</{self.name}>"
        quantifier = ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        return f"({body}){quantifier}" if quantifier else body


def build_page_pattern(page: Element) -> Pattern:
    """Build the wrapper for a single page, with repeats collapsed."""
    # Duplicates of an article differ in their boilerplate but share their longest blocks.
    article_checksum = crc32("".join(nlargest(3, _texts(page), key=len)).encode())

    def build_pattern(node: Element | Block) -> Pattern:
        if isinstance(node, Block):
            slot = Slot(
                len(node.text),
                node.link_chars,
                crc32(node.text.encode()),
                article_checksum,
            )
            return Pattern(TEXT, TEXT, slot=slot, blocks=[node])
        children = _collapse_repeats(list(map(build_pattern, node.children)))
        child_key = children[0].key if children and node.name in _GENERIC_TAGS else ""
        return Pattern(
            f"{node.name} {node.role}>{child_key}",
            node.name,
            node.role,
            children=children,
        )

    return build_pattern(page)


def align(
    left: list[Pattern], right: list[Pattern]
) -> list[tuple[Pattern | None, ...]]:
    """Align two pattern sequences by key, pairing unmatched patterns with None."""
    if _keys(left) == _keys(right):
        return list(zip(left, right))
    left, right = _wrap_matching_groups(left, right), _wrap_matching_groups(right, left)
    matcher = SequenceMatcher(None, _keys(left), _keys(right))
    pairs = []
    for opcode, left_start, left_end, right_start, right_end in matcher.get_opcodes():
        left_parts, right_parts = (
            left[left_start:left_end],
            right[right_start:right_end],
        )
        if opcode == "equal":
            pairs += zip(left_parts, right_parts)
        else:
            pairs += [(part, None) for part in left_parts] + [
                (None, part) for part in right_parts
            ]
    return _pair_unmatched_parts(pairs)


def _pair_unmatched_parts(
    pairs: list[tuple[Pattern | None, ...]],
) -> list[tuple[Pattern | None, ...]]:
    """Pair unmatched parts that have equal keys, unless a required part separates them.

    A wrapper stores layouts in the order it encountered them, which varies between tasks.
    """
    segment = 0
    unmatched_right = defaultdict(deque)
    unmatched_left = []
    for index, (left, right) in enumerate(pairs):
        if left and right:
            segment += not (left.optional or right.optional)
        elif left:
            unmatched_left.append((index, (segment, left.key)))
        else:
            unmatched_right[segment, right.key].append(index)
    for index, match_key in unmatched_left:
        if unmatched_right.get(match_key):
            right_index = unmatched_right[match_key].popleft()
            pairs[index], pairs[right_index] = (
                pairs[index][0],
                pairs[right_index][1],
            ), (None, None)
    return list(filter(any, pairs))


def _collapse_repeats(parts: list[Pattern]) -> list[Pattern]:
    """Collapse consecutive equal subsequences into one repeated pattern, shortest first."""
    for size in range(1, _MAX_GROUP_LENGTH + 1):
        if len(parts) < 2 * size:
            break
        keys, collapsed, start = _keys(parts), [], 0
        while start < len(parts):
            pattern, end = parts[start], start + size
            while keys[start : start + size] == keys[end : end + size]:
                end += size
            if end > start + size:
                pattern, *repeats = (
                    _group(parts[i : i + size]) for i in range(start, end, size)
                )
                for repeat in repeats:
                    pattern.absorb(repeat, with_blocks=True)
                pattern.repeated = True
            collapsed.append(pattern)
            start = end if end > start + size else start + 1
        parts = collapsed
    return parts


def _wrap_matching_groups(
    parts: list[Pattern], other_parts: list[Pattern]
) -> list[Pattern]:
    """Wrap each subsequence of ``parts`` in a group if it matches a group in ``other_parts``."""
    groups = {
        other.key: _keys(other.children) for other in other_parts if other.name == GROUP
    }
    for keys in groups.values():
        grouped = []
        for part in parts:
            grouped.append(part)
            if _keys(grouped[-len(keys) :]) == keys:
                grouped[-len(keys) :] = [_group(grouped[-len(keys) :])]
        parts = grouped
    return parts


def _group(parts: list[Pattern]) -> Pattern:
    if len(parts) == 1:
        return parts[0]
    return Pattern(
        f"({','.join(_keys(parts))})", GROUP, count=parts[0].count, children=parts
    )


def _keys(parts: list[Pattern]) -> list[str]:
    return [part.key for part in parts]


def _texts(element: Element) -> Iterator[str]:
    for child in element.children:
        if isinstance(child, Element):
            yield from _texts(child) if child.role != FURNITURE else ()
        elif child.link_chars < len(child.text) / 2:
            yield child.text
