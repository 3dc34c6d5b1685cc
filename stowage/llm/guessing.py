"""Password strength estimation by minimum-cost segmentation into known patterns.

Costs are measured in bits (log2 of the number of guesses an attacker needs), so segment costs are
additive. Based on Wheeler (2016).
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, pairwise, product
from math import log2
from typing import NamedTuple

#: Per-segment cost of guessing which pattern type comes next.
SEGMENT_PENALTY_BITS = 2.0

# Passwords and password fragments from the top of public most-used lists.
COMMON_PASSWORDS = (
    "password admin welcome letmein iloveyou monkey dragon master login sunshine princess "
    "football baseball shadow superman secret hunter trustno root guest test changeme"
).split()

# US keyboard layout, unshifted and shifted. Each row starts half a key right of the one above it.
_KEYBOARD_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
_SHIFTED_KEYBOARD_ROWS = ("!@#$%^&*()_+", "QWERTYUIOP{}", 'ASDFGHJKL:"', "ZXCVBNM<>?")
_KEY_POSITIONS = {
    key: (row, column)
    for layout in (_KEYBOARD_ROWS, _SHIFTED_KEYBOARD_ROWS)
    for row, keys in enumerate(layout)
    for column, key in enumerate(keys)
}
_ADJACENT_KEY_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}

# Maps leetspeak characters to the letters they replace.
_LEET_SUBSTITUTIONS = dict(zip("4@31!05$7", "aaeiiosst"))

_YEAR = r"(?:19|20)\d\d"
_MONTH = "(?:0[1-9]|1[0-2])"
_DAY = r"(?:0[1-9]|[12]\d|3[01])"
_DAY_OF_YEAR = f"(?:{_DAY}[-./]?{_MONTH}|{_MONTH}[-./]?{_DAY})"
# Date formats, each paired with the number of guesses an attacker would need for it.
_DATE_PATTERNS = [
    (re.compile(f"(?=({pattern}))", re.ASCII), num_guesses)
    for pattern, num_guesses in (
        (_YEAR, 200),
        (rf"{_DAY_OF_YEAR}[-./]?\d\d", 2 * 365 * 100),
        (f"{_DAY_OF_YEAR}[-./]?{_YEAR}|{_YEAR}[-./]?{_DAY_OF_YEAR}", 4 * 365 * 200),
    )
]
_REPEAT_PATTERN = re.compile(r"(.{1,32}?)\1++", re.DOTALL)
_MIN_PATTERN_LENGTH = 3


class Segment(NamedTuple):
    pattern: str
    start: int
    end: int
    bits: float


class PasswordStrengthEstimator:
    """Models an attacker who tries common passwords first, then ``words`` in the given order."""

    def __init__(self, words: Iterable[str] = ()):
        ranked_words = dict.fromkeys(chain(COMMON_PASSWORDS, words))
        self._ranks = {word: rank for rank, word in enumerate(ranked_words, start=1)}
        self._beginnings = {
            word[:end] for word in ranked_words for end in range(1, len(word) + 1)
        }

    def bits(self, password: str) -> float:
        return total_bits(self.segmentation(password))

    def segmentation(self, password: str) -> list[Segment]:
        """Return the minimum-cost split into pattern and brute-force segments, in linear time."""
        segments_by_end = defaultdict(list)
        for segment in self.patterns(password):
            segments_by_end[segment.end].append(segment)

        # Track the minimum cost of each prefix and the last segment of its optimal segmentation.
        costs, last_segments = [0.0], []
        brute_start, brute_bits = 0, 0.0
        for pos, character in enumerate(password):
            if costs[pos] < costs[brute_start] + brute_bits:
                brute_start, brute_bits = pos, 0.0
            brute_bits += character_bits(character)
            candidates = [
                *segments_by_end[pos + 1],
                Segment("brute", brute_start, pos + 1, brute_bits),
            ]
            last_segments.append(
                min(candidates, key=lambda segment: costs[segment.start] + segment.bits)
            )
            costs.append(
                costs[last_segments[-1].start]
                + last_segments[-1].bits
                + SEGMENT_PENALTY_BITS
            )

        segments, end = [], len(password)
        while end:
            segments.append(last_segments[end - 1])
            end = segments[-1].start
        return segments[::-1]

    def patterns(self, password: str) -> Iterator[Segment]:
        """Yield word, date, repeat, keyboard walk and sequence matches, which may overlap."""
        runs = self._runs(password)
        matches = [
            *_filter_by_min_length(self._words(password), _find_dates(password)),
            *runs,
        ]
        yield from matches
        for start, end in _get_uncovered_spans(runs, matches):
            for run in self._runs(password[start:end]):
                yield run._replace(start=start + run.start, end=start + run.end)

    def _runs(self, password: str) -> list[Segment]:
        return _filter_by_min_length(
            self._repeats(password),
            _find_sequences(
                password,
                "walk",
                _keyboard_step,
                len(_KEY_POSITIONS),
                len(_ADJACENT_KEY_OFFSETS),
            ),
            _find_sequences(password, "sequence", _alphabet_step, 26, 2),
        )

    def _words(self, password: str) -> Iterator[Segment]:
        normalized = "".join(
            _LEET_SUBSTITUTIONS.get(character, character.lower()[0])
            for character in password
        )
        for start in range(len(password)):
            end = start + 1
            while end <= len(password) and normalized[start:end] in self._beginnings:
                if rank := self._ranks.get(normalized[start:end]):
                    yield Segment(
                        "word",
                        start,
                        end,
                        log2(rank) + _variation_bits(password[start:end]),
                    )
                end += 1

    def _repeats(self, password: str) -> Iterator[Segment]:
        for match in _REPEAT_PATTERN.finditer(password):
            unit_bits = self.bits(match[1]) - SEGMENT_PENALTY_BITS
            yield Segment(
                "repeat", *match.span(), unit_bits + log2(len(match[0]) / len(match[1]))
            )


def total_bits(segments: Iterable[Segment]) -> float:
    return sum(segment.bits + SEGMENT_PENALTY_BITS for segment in segments)


def character_bits(character: str) -> float:
    """Return a character's brute-force cost, based on its class size (e.g. 10 for digits)."""
    if not character.isascii():
        return log2(100)
    return log2(10 if character.isdigit() else 26 if character.isalpha() else 33)


def _filter_by_min_length(*matches: Iterable[Segment]) -> list[Segment]:
    return [
        segment
        for segment in chain(*matches)
        if segment.end - segment.start >= _MIN_PATTERN_LENGTH
    ]


def _get_uncovered_spans(
    runs: list[Segment], matches: list[Segment]
) -> Iterator[tuple[int, int]]:
    """Yield the spans that remain of each run after trimming matches that overlap its ends.

    In "adminmnbvcx" the longest walk starts inside the word, but the best segmentation uses both.
    """
    matches_by_pos = {pos: [] for run in runs for pos in (run.start, run.end - 1)}
    for match in matches:
        for pos in matches_by_pos.keys() & range(match.start, match.end):
            matches_by_pos[pos].append(match)
    for run in runs:
        starts = {run.start, *(match.end for match in matches_by_pos[run.start])}
        ends = {run.end, *(match.start for match in matches_by_pos[run.end - 1])}
        for start, end in product(starts, ends):
            if _MIN_PATTERN_LENGTH <= end - start < run.end - run.start:
                yield start, end


def _variation_bits(token: str) -> int:
    """Count one bit per leet substitution and per uppercase letter. All caps counts as one bit."""
    uppercase_bits = 1 if token.isupper() else sum(map(str.isupper, token))
    return uppercase_bits + sum(character in _LEET_SUBSTITUTIONS for character in token)


def _find_dates(password: str) -> Iterator[Segment]:
    for pattern, num_guesses in _DATE_PATTERNS:
        for match in pattern.finditer(password):
            yield Segment("date", *match.span(1), log2(num_guesses))


def _find_sequences(
    password: str,
    pattern_name: str,
    step_fn: Callable[[str, str], object],
    num_starts: int,
    num_directions: int,
) -> Iterator[Segment]:
    """Yield the maximal runs in which each character is one step from the previous one."""
    pos = 0
    for is_walk, group in groupby(
        (step_fn(*pair) for pair in pairwise(password)), key=bool
    ):
        steps = list(group)
        if is_walk:
            run_lengths = [len(list(run)) for _, run in groupby(steps)]
            bits = log2(num_starts) + sum(
                log2(num_directions * length) for length in run_lengths
            )
            yield Segment(pattern_name, pos, pos + len(steps) + 1, bits)
        pos += len(steps)


def _keyboard_step(first: str, second: str) -> tuple[int, int] | None:
    if first not in _KEY_POSITIONS or second not in _KEY_POSITIONS:
        return None
    (row, column), (next_row, next_column) = (
        _KEY_POSITIONS[first],
        _KEY_POSITIONS[second],
    )
    offset = next_row - row, next_column - column
    return offset if offset in _ADJACENT_KEY_OFFSETS else None


def _alphabet_step(first: str, second: str) -> int | None:
    step = ord(second) - ord(first)
    return step if abs(step) == 1 and (first + second).isalnum() else None
