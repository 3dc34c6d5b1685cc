"""Format-preserving pseudonymization of PII, using only built-in Spark functions.

A value that passes validation for its PII type is replaced by another valid value of the same type,
length and format. The replacement is a keyed permutation: equal values get equal pseudonyms across
documents and runs, distinct values get distinct ones, and no lookup table is stored.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    element_at,
    floor,
    format_string,
    greatest,
    left,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    size,
    split,
    substr,
    substring_index,
    transform,
    translate,
    when,
    zip_with,
)

from stowage.errors import InvalidOption
from stowage.functions.columns import evaluate_once
from stowage.llm.feistel import Feistel
from stowage.llm.frames import with_fields

# There are 73,049 days from 1900 through 2099, which is exactly the product of these radices.
_FIRST_DAY = "1900-01-01"
_DAY_RADICES = (17, 4297)


class _DateFormat(NamedTuple):
    pattern: str
    to_iso: str
    from_iso: str


_DATE_FORMATS = (
    _DateFormat(r"(\d{4})-(\d\d)-(\d\d)", "$1-$2-$3", "$1-$2-$3"),
    _DateFormat(r"(\d{4})/(\d\d)/(\d\d)", "$1-$2-$3", "$1/$2/$3"),
    _DateFormat(r"(\d\d)\.(\d\d)\.(\d{4})", "$3-$2-$1", "$3.$2.$1"),
    _DateFormat(r"(\d\d)/(\d\d)/(\d{4})", "$3-$1-$2", "$2/$3/$1"),
)


def _pseudonymize_email(value: Column, cipher: Feistel) -> Column:
    """Pseudonymize the local part of an email address, preserving the domain."""
    local_part = substring_index(value, "@", 1)
    domain = substring_index(value, "@", -1)
    return concat_ws("@", cipher.text(local_part, lower(domain)), domain)


def _pseudonymize_iban(value: Column, cipher: Feistel) -> Column:
    """Pseudonymize an IBAN with valid check digits, recomputing them and keeping the country code."""
    compact = replace(value, lit(" "))
    country = left(compact, lit(2))
    check_digits = compact.substr(3, 2)
    account = _drop_prefix(compact, 4)

    def compute_check_digits(bban: Column) -> Column:
        def update_mod97(acc: Column, char: Column) -> Column:
            return concat(acc.cast("string"), conv(char, 36, 10)).cast("int") % 97

        chars = split(concat(bban, country, lit("00")), "")
        return format_string("%02d", 98 - aggregate(chars, lit(0), update_mod97))

    pseudonym = evaluate_once(
        cipher.text(account, country),
        lambda encrypted: concat(country, compute_check_digits(encrypted), encrypted),
    )
    return when(
        compute_check_digits(account) == check_digits,
        _replace_preserving_format(value, "[A-Z0-9]", pseudonym),
    )


def _pseudonymize_card(value: Column, cipher: Feistel) -> Column:
    """Pseudonymize a card number that passes the Luhn check.

    The first digit (the card network) is preserved and the check digit is recomputed.
    """
    digits = _extract_digits(value)
    payload = left(digits, F.length(digits) - 1)
    network = left(payload, lit(1))

    def append_check_digit(prefix: Column) -> Column:
        def apply_luhn_weight(digit: Column, index: Column) -> Column:
            doubled = translate(digit, "0123456789", "0246813579")
            return when(index % 2 == 0, doubled).otherwise(digit).cast("int")

        weighted_digits = transform(split(reverse(prefix), ""), apply_luhn_weight)
        total = aggregate(weighted_digits, lit(0), lambda acc, x: acc + x)
        return concat(prefix, pmod(-total, 10).cast("string"))

    account = cipher.text(_drop_prefix(payload, 1), concat(lit("card"), network))
    pseudonym = evaluate_once(concat(network, account), append_check_digit)
    return when(
        append_check_digit(payload) == digits,
        _replace_preserving_format(value, r"\d", pseudonym),
    )


def _pseudonymize_phone(value: Column, cipher: Feistel) -> Column:
    """Pseudonymize up to the last ten digits of a phone number with 8 to 15 digits.

    The first digit of a country code is always preserved.
    """
    digits = _extract_digits(value)
    prefix_length = greatest(F.length(digits) - 10, value.startswith("+").cast("int"))
    pseudonym = concat(
        left(digits, prefix_length),
        cipher.text(_drop_prefix(digits, prefix_length), lit("phone")),
    )
    return when(
        F.length(digits).between(8, 15),
        _replace_preserving_format(value, r"\d", pseudonym),
    )


def _pseudonymize_ssn(value: Column, cipher: Feistel) -> Column:
    """Pseudonymize an SSN with an area of 1 to 899 (except 666) and a nonzero group and serial."""
    area, group, serial = (split(value, "-")[i].cast("int") for i in range(3))

    def format_ssn(parts: Column) -> Column:
        new_area = parts[0] + 1 + (parts[0] >= 665).cast("int")
        return format_string("%03d-%02d-%04d", new_area, parts[1] + 1, parts[2] + 1)

    offsets = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)
    encrypted = cipher.numbers(offsets, lit([898, 99, 9999]), lit("social security"))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return when(is_valid, evaluate_once(encrypted, format_ssn))


def _pseudonymize_ipv4(value: Column, cipher: Feistel) -> Column:
    """Pseudonymize an IPv4 address with octets up to 255, preserving each octet's digit count."""
    octets = split(value, r"\.").cast("array<int>")

    def select_by_width(*choices: int) -> Column:
        return transform(
            octets, lambda octet: element_at(lit(list(choices)), F.length(octet))
        )

    lower_bounds = select_by_width(0, 10, 100)
    radices = select_by_width(10, 90, 156)
    offsets = zip_with(
        octets, lower_bounds, lambda octet, lower_bound: octet - lower_bound
    )
    new_octets = zip_with(
        cipher.numbers(offsets, radices, lit("address")),
        lower_bounds,
        lambda a, b: a + b,
    )
    return when(
        array_max(octets) <= 255, array_join(new_octets.cast("array<string>"), ".")
    )


def _pseudonymize_date(value: Column, cipher: Feistel) -> Column:
    """Pseudonymize a valid date from 1900 through 2099, mapping it consistently across formats."""

    def convert_by_format(convert: Callable[[_DateFormat], Column]) -> Column:
        return coalesce(
            *(when(value.rlike(fmt.pattern), convert(fmt)) for fmt in _DATE_FORMATS)
        )

    epoch, (high_radix, low_radix) = lit(_FIRST_DAY).cast("date"), _DAY_RADICES

    def format_date(parts: Column) -> Column:
        iso_date = date_add(epoch, parts[0] * low_radix + parts[1]).cast("string")
        return convert_by_format(
            lambda fmt: regexp_replace(iso_date, _DATE_FORMATS[0].pattern, fmt.from_iso)
        )

    def pseudonymize_day(day_offset: Column) -> Column:
        digits = array(floor(day_offset / low_radix), day_offset % low_radix)
        encrypted = cipher.numbers(digits, lit([high_radix, low_radix]), lit("date"))
        return when(
            day_offset.between(0, high_radix * low_radix - 1),
            evaluate_once(encrypted, format_date),
        )

    parsed_date = convert_by_format(
        lambda fmt: regexp_replace(value, fmt.pattern, fmt.to_iso)
    ).try_cast("date")
    return evaluate_once(datediff(parsed_date, epoch), pseudonymize_day)


class _PiiType(NamedTuple):
    """A PII type. ``pseudonym`` maps a match of ``pattern`` to its replacement, or null if invalid."""

    name: str
    pattern: str
    pseudonym: Callable[[Column, Feistel], Column]


_EMAIL_LOCAL_CHAR = r"[\wÀ-ÖØ-öø-ÿ.%+-]"
_IPV4_OCTET = r"(?:0|[1-9]\d{0,2})"

_EMAIL_PII_TYPE = _PiiType(
    "email",
    rf"{_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9.-]+\.[A-Za-z]{{2,}}",
    _pseudonymize_email,
)
_NUMERIC_PII_TYPES = (
    _PiiType(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: \d{1,3})?)",
        _pseudonymize_iban,
    ),
    _PiiType(
        "card",
        r"[1-9](?:\d{12,18}|\d{3}(?:[ -]\d{4}){3}|\d{3}[ -]\d{6}[ -]\d{5})",
        _pseudonymize_card,
    ),
    _PiiType("ip", rf"{_IPV4_OCTET}(?:\.{_IPV4_OCTET}){{3}}", _pseudonymize_ipv4),
    _PiiType(
        "date", "|".join(fmt.pattern for fmt in _DATE_FORMATS), _pseudonymize_date
    ),
    _PiiType("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    _PiiType(
        "phone",
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}"
        r"|\+1(?:[ .-]?\(?\d\)?){9}\d|\+[2-9](?:[ .-]?\(?\d\)?){6,13}\d",
        _pseudonymize_phone,
    ),
)
_PII_TYPES = (_EMAIL_PII_TYPE, *_NUMERIC_PII_TYPES)
PII_TYPE_NAMES = tuple(pii_type.name for pii_type in _PII_TYPES)

# Numeric matches must not adjoin letters, digits or decimal fractions, but a time may follow a date.
_CANDIDATE_PATTERN = (
    rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_PII_TYPE.pattern}"
    rf"|(?=[\dA-Z+(])(?<![A-Za-z0-9])(?<!\d\.)(?:{'|'.join(pii_type.pattern for pii_type in _NUMERIC_PII_TYPES)})"
    r"(?:(?=T\d\d:)|(?![A-Za-z0-9]|\.\d))"
)


def pseudonymize(documents: DataFrame, secret: str, restore: bool = False) -> DataFrame:
    """Add the fields of :func:`pseudonymize_text` as columns, replacing any with the same name.

    Rows are processed independently and none are dropped.
    """
    result = pseudonymize_text(col("text"), secret, restore)
    return with_fields(
        documents,
        result,
        lambda struct: {name: struct[name] for name in ("text", "pseudonyms")},
    )


def pseudonymize_text(text: Column, secret: str, restore: bool = False) -> Column:
    """Return a struct whose ``text`` has its PII pseudonymized, or restored if ``restore`` is set.

    Covers email addresses, IBANs, card, phone and US social security numbers, IPv4 addresses and
    dates; slash-separated dates ending in the year are parsed as MM/DD/YYYY. Values that fail
    validation and all other text are left unchanged. Length is preserved and null text stays null.

    The ``pseudonyms`` field lists the ``kind`` and new ``value`` of each replacement in text order.
    Anyone who knows ``secret`` can restore the values, and it is embedded in the query plan.
    """
    if not secret:
        raise InvalidOption("Pseudonyms need a secret that is not empty")
    cipher = Feistel(secret, inverse=restore)

    def pseudonymize_match(value: Column) -> Column:
        def try_pii_type(pii_type: _PiiType) -> Column:
            candidate = F.struct(
                lit(pii_type.name).alias("kind"),
                pii_type.pseudonym(value, cipher).alias("value"),
                value.alias("original"),
            )
            return when(value.rlike(f"^(?:{pii_type.pattern})$"), candidate)

        return coalesce(*map(try_pii_type, _PII_TYPES))

    def apply_replacements(candidates: Column) -> Column:
        def append_replacement(prefix: Column, candidate: Column) -> Column:
            return concat(
                prefix, coalesce(candidate["value"], candidate["original"], lit(""))
            )

        replacements = F.filter(
            candidates, lambda candidate: candidate["value"].isNotNull()
        )
        new_text = array_join(
            zip_with(split(text, _CANDIDATE_PATTERN), candidates, append_replacement),
            "",
        )
        return F.struct(
            when(size(replacements) > 0, new_text).otherwise(text).alias("text"),
            transform(
                replacements, lambda replacement: replacement.dropFields("original")
            ).alias("pseudonyms"),
        )

    search_text = when(text.rlike("[0-9@]"), text).otherwise("")
    matches = regexp_extract_all(search_text, lit(_CANDIDATE_PATTERN), 0)
    return evaluate_once(transform(matches, pseudonymize_match), apply_replacements)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, r"\D", "")


def _drop_prefix(text: Column, length: Column | int) -> Column:
    return substr(text, lit(length) + 1)


def _replace_preserving_format(
    value: Column, pattern: str, replacement: Column
) -> Column:
    """Replace the characters of ``value`` matching ``pattern`` with those of ``replacement``, in order."""
    pairs = zip_with(
        split(value, pattern),
        split(replacement, ""),
        lambda sep, char: concat_ws("", sep, char),
    )
    return array_join(pairs, "")
