"""Tests that pseudonymization is format-preserving, consistent and reversible. All PII is synthetic."""

from __future__ import annotations

import re
from datetime import date
from ipaddress import IPv4Address

import pytest
from pyspark.sql.functions import array, col, floor, lit

from stowage.errors import InvalidOption
from stowage.llm.feistel import Feistel
from stowage.llm.pseudonyms import pseudonymize
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    make_documents_df_from_rows,
    add_conflicting_columns,
)
from tests.support import collect_column, get_physical_plan

VALID_PII = {
    "Ann.Lée+42@mail.example.com": "email",
    "ann.lée+42@mail.example.com": "email",
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "GB82WEST12345698765432": "iban",
    "DE89 3704 0044 0532 0130 00": "iban",
    "+1 (415) 555-0132": "phone",
    "415-555-0132": "phone",
    "+44 20 7946 0958": "phone",
    "203.0.113.45": "ip",
    "078-05-1120": "ssn",
    "2024-02-29": "date",
    "29.02.2024": "date",
    "02/29/2024": "date",
    "2024/02/29": "date",
    "1900-01-01": "date",
    "2099-12-31": "date",
}
INVALID_PII_TEXT = (
    "4111111111111112 GB83WEST12345698765432 256.1.1.1 1.2.3.4.5 666-05-1120 2023-02-29 2100-01-01 "
    "0.4111111111111111 x4111111111111111 version 2.0. +44 20 user@localhost 1,234"
)
LONG_TEXT = f"{generate_prose(1, 40_000)} 😀 4111111111111111 203.0.113.45 on 2024-02-29T10:00:00."
TEXTS = [
    *(f"Is it {value}." for value in VALID_PII),
    LONG_TEXT,
    INVALID_PII_TEXT,
    *EDGE_CASE_TEXTS,
]


def replace(spark, texts, secret="test secret", **options):
    return sorted(
        pseudonymize(make_documents_df(spark, texts), secret, **options).collect()
    )


@pytest.fixture(scope="module")
def replaced(spark):
    return replace(spark, TEXTS)


@pytest.fixture(scope="module")
def pseudonym_of(replaced):
    return {
        value: row.text[len("Is it ") : -1] for value, row in zip(VALID_PII, replaced)
    }


def get_format_mask(value: str) -> str:
    return re.sub(
        r"\d", "9", re.sub(r"[^\W\d_]", lambda match: "aA"[match[0].isupper()], value)
    )


def extract_digits(value: str) -> str:
    return re.sub(r"\D", "", value)


def test_replaces_valid_pii_and_preserves_format(replaced, pseudonym_of):
    for (value, pii_type), row in zip(VALID_PII.items(), replaced):
        assert row.pseudonyms == [(pii_type, pseudonym_of[value])]
        assert pseudonym_of[value] != value
        assert get_format_mask(row.text) == get_format_mask(f"Is it {value}.")


def test_pseudonyms_pass_checksum_and_range_validation(pseudonym_of):
    for card in ("4111111111111111", "3782-822463-10005"):
        weighted_digits = [
            int(d) * (1 + i % 2)
            for i, d in enumerate(extract_digits(pseudonym_of[card])[::-1])
        ]
        assert sum(sum(divmod(number, 10)) for number in weighted_digits) % 10 == 0
    iban = pseudonym_of["GB82WEST12345698765432"]
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    assert IPv4Address(pseudonym_of["203.0.113.45"])
    assert 1900 <= date.fromisoformat(pseudonym_of["2024-02-29"]).year <= 2099


def test_pseudonyms_are_consistent_across_formats_and_documents(replaced, pseudonym_of):
    assert (
        extract_digits(pseudonym_of["4111 1111 1111 1111"])
        == pseudonym_of["4111111111111111"]
    )
    assert extract_digits(pseudonym_of["+1 (415) 555-0132"]) == "1" + extract_digits(
        pseudonym_of["415-555-0132"]
    )
    assert (
        len({pseudonym_of[value].lower() for value in VALID_PII if "@" in value}) == 1
    )
    pseudonym_date = date.fromisoformat(pseudonym_of["2024-02-29"])
    assert pseudonym_of["29.02.2024"] == f"{pseudonym_date:%d.%m.%Y}"
    assert pseudonym_of["02/29/2024"] == f"{pseudonym_date:%m/%d/%Y}"
    expected = LONG_TEXT
    for value in ("4111111111111111", "203.0.113.45", "2024-02-29"):
        expected = expected.replace(value, pseudonym_of[value])
    assert replaced[len(VALID_PII)].text == expected


def test_invalid_pii_and_edge_case_texts_are_unchanged(replaced):
    actual = [(row.text, row.pseudonyms) for row in replaced[len(VALID_PII) + 1 :]]
    assert actual == [(text, []) for text in (INVALID_PII_TEXT, *EDGE_CASE_TEXTS)]


def test_restore_requires_original_secret(spark, replaced):
    pseudonymized_texts = [row.text for row in replaced]
    assert [
        row.text for row in replace(spark, pseudonymized_texts, restore=True)
    ] == TEXTS
    wrong_secret_rows = replace(
        spark, pseudonymized_texts[: len(VALID_PII)], "another secret", restore=True
    )
    assert not {row.text for row in wrong_secret_rows} & set(TEXTS)
    with pytest.raises(InvalidOption):
        replace(spark, [], "")


@pytest.mark.parametrize("high, low", [(17, 4297), (10, 10), (1, 7)])
def test_feistel_network_is_a_permutation(spark, high, low):
    digits = array(floor(col("id") / low), col("id") % low)
    encrypted_digits = Feistel("test secret").numbers(
        digits, lit([high, low]), lit("tweak")
    )
    permuted_df = spark.range(high * low).select(
        (encrypted_digits[0] * low + encrypted_digits[1]).alias("n")
    )
    assert collect_column(permuted_df, "n") == list(range(high * low))


def test_handles_edge_case_rows_and_empty_input(spark, pseudonym_of):
    rows = [(None, "203.0.113.45"), (1, "203.0.113.45"), (1, "203.0.113.45")]
    result = pseudonymize(
        add_conflicting_columns(make_documents_df_from_rows(spark, rows), "pseudonyms"),
        "test secret",
    )
    assert collect_column(result, "text") == [pseudonym_of["203.0.113.45"]] * 3
    assert "Python" not in get_physical_plan(result)
    assert replace(spark, []) == []
