"""String helpers that work around edge cases in Spark's built-in functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import base64, lit, regexp_extract, replace, unbase64


def full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def to_base64(text: Column) -> Column:
    """Encode a string's UTF-8 bytes as standard Base64, without the line breaks Spark adds."""
    return replace(base64(text.cast("binary")), lit("\r\n"))


def from_base64(encoded: Column) -> Column:
    return unbase64(encoded).cast("string")


def extract_url_host(url: Column) -> Column:
    """Extract the text after ``http(s)://`` up to the next slash, or "" without that prefix."""
    return regexp_extract(url, r"\Ahttps?://([^/]*)", 1)
