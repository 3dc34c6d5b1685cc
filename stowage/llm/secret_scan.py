"""Detect secrets in text using regex patterns and password strength estimation."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, col, desc, explode, lower, when

from stowage.llm.frames import terms, sanitize_text
from stowage.llm.guessing import COMMON_PASSWORDS, PasswordStrengthEstimator, total_bits
from stowage.llm.workers import apply_in_batches
from stowage.session import materialize

# Finding kinds detected by regex alone: kind -> (pattern, capture group, minimum group length).
_PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        2,
        6,
    ),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile("[0-9a-f]{24,}"), 0, 24),
}
PATTERN_KINDS = tuple(_PATTERNS)
#: All finding kinds, in tie-break order for findings with the same start offset.
KINDS = (*PATTERN_KINDS, "weak", "strong")

_CREDENTIAL_NAME = (
    "(?:pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?"
    "|(?:api|access|private|secret)[_-]?key|(?<![a-z])(?:pass|pin|auth))"
)
# Matches a credential value in an assignment, a sentence, a header or a URL.
_CREDENTIAL = re.compile(
    rf"""
    (?: {_CREDENTIAL_NAME} ["']? [ \t]*+ (?: := | => | [:=] ) [ \t]*+
      | pass(?:word|phrase|code) \ (?:is|was) :? \ ++
      | (?<![a-z])bearer \ ++ )
    (?: "([^"\n]++)" | '([^'\n]++)' | ["']?([^\s"',;]*[^\s"',;.]) )
    | ://[^\s:/@]++:([^\s/@]++)@
    """,
    re.IGNORECASE | re.ASCII | re.VERBOSE,
)
# Matches a credential placeholder: a variable, a template field, a mask or a keyword.
_PLACEHOLDER = re.compile(
    r"\$[A-Z_]+|(?:\$[{(]|%\(|[{<\[]).*|[xX*.•_-]+|(?i:none|null|true|false|redacted)"
)

_MIN_VALUE_LENGTH = 4
_RESULT_SCHEMA = "array<struct<kind: string, start: long, end: long, bits: double, patterns: string>>"


class _Finding(NamedTuple):
    kind: str
    start: int
    end: int
    bits: float | None = None
    patterns: str | None = None


_FINDING_ARROW_TYPE = pa.struct(
    zip(
        _Finding._fields,
        (pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.string()),
    )
)


def get_frequent_words(documents: DataFrame, max_words: int = 20_000) -> list[str]:
    """Return the top words of 3 to 24 letters by document frequency, as an attack dictionary."""
    words = documents.select(
        explode(array_distinct(terms(sanitize_text()))).alias("word")
    )
    word_counts = (
        words.groupBy("word").count().filter(col("word").rlike(r"^\p{L}{3,24}$"))
    )
    sort_cols = desc("count"), "word"
    # Materialize first: collecting directly would send every task's top words to the driver.
    top_words = materialize(word_counts.orderBy(*sort_cols).limit(max_words))
    return [row.word for row in top_words.orderBy(*sort_cols).collect()]


def scan_secrets(
    documents: DataFrame, dictionary: Sequence[str] = (), strong_bits: float = 48.0
) -> DataFrame:
    """Add a ``secrets`` column with the findings in each full ``text``, sorted by start and kind.

    Each finding has a ``kind`` and ``start`` and ``end`` offsets in code points. The ``assign``,
    ``access`` and ``hex`` kinds are regex matches. In addition, each candidate credential is
    segmented to minimize its guess cost, using ``dictionary`` as the ranked word list. It is
    ``strong`` (typical of generated keys) at or above ``strong_bits`` and ``weak`` otherwise, with
    its cost in ``bits`` and its segment types in ``patterns``. Placeholders are ignored, as are
    single plain words that are not common passwords, as in "the password is required".

    Null and empty texts have no findings. Rows are scanned independently and none are dropped.
    An existing ``secrets`` column is replaced.
    """
    guesser = documents.sparkSession.sparkContext.broadcast(
        PasswordStrengthEstimator(dictionary)
    )
    text = when(_may_contain_secret(sanitize_text()), sanitize_text()).otherwise("")
    return documents.withColumn(
        "secrets",
        apply_in_batches(
            partial(_scan_batch, guesser, strong_bits), text, _RESULT_SCHEMA
        ),
    )


def _may_contain_secret(text: Column) -> Column:
    """Prefilter for texts the patterns above could match, so the rest need not leave the JVM.

    The filter has no false negatives. Java tries every regex branch and range at every character,
    so substring checks run first, credential names are matched only by lookbehind from a colon or
    equals sign, and hex digits are listed explicitly.
    """
    lower_text = lower(text)
    assignment_pattern = (
        rf"""[:=](?<=(?i:{_CREDENTIAL_NAME})["']?[ \t]?.|[ \t][ \t].)"""
    )
    return (
        ((text.contains(":") | text.contains("=")) & text.rlike(assignment_pattern))
        | (text.contains("://") & text.rlike(r"://[^\s/@]++@"))
        | text.contains("AKIA")
        | lower_text.contains("bearer ")
        | (
            lower_text.contains("pass")
            & text.rlike("(?i)pass(?:word|phrase|code) (?:is|was)")
        )
        | text.rlike("[0123456789abcdef]{24,}")
    )


def _scan_batch(guesser: Broadcast, strong_bits: float, texts: pa.Array) -> pa.Array:
    def scan_text(text: str) -> list[_Finding]:
        findings = [
            *_find_by_pattern(text),
            *_find_by_guess_cost(text, guesser.value, strong_bits),
        ]
        return sorted(
            findings, key=lambda finding: (finding.start, KINDS.index(finding.kind))
        )

    return pa.array(
        list(map(scan_text, texts.to_pylist())), pa.list_(_FINDING_ARROW_TYPE)
    )


def _find_by_pattern(text: str) -> Iterator[_Finding]:
    for kind, (pattern, group, min_length) in _PATTERNS.items():
        for match in pattern.finditer(text):
            if len(match[group]) >= min_length:
                yield _Finding(kind, *match.span())


def _find_by_guess_cost(
    text: str, guesser: PasswordStrengthEstimator, strong_bits: float
) -> Iterator[_Finding]:
    for match in _CREDENTIAL.finditer(text):
        value = match[match.lastindex]
        if len(value) < _MIN_VALUE_LENGTH or _PLACEHOLDER.fullmatch(value):
            continue
        segments = guesser.segmentation(value)
        bits = total_bits(segments)
        patterns = " ".join(segment.pattern for segment in segments)
        if (
            patterns != "word"
            or not value.isalpha()
            or value.lower() in COMMON_PASSWORDS
        ):
            kind = "strong" if bits >= strong_bits else "weak"
            yield _Finding(kind, *match.span(match.lastindex), bits, patterns)
