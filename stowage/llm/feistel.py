"""A keyed permutation of mixed-radix numbers, implemented as a column expression."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    char,
    coalesce,
    concat_ws,
    lit,
    pmod,
    sequence,
    sha2,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from stowage.functions.columns import evaluate_once

_ROUNDS = 10

# Inclusive code point ranges. A character is always substituted within its own range.
_ALPHABETS = ("09", "az", "AZ", "àö", "ÀÖ", "øþ", "ØÞ")


@dataclass(frozen=True)
class Feistel:
    """An alternating Feistel network whose halves are a number's even and odd digit positions.

    Each round computes a SHA-256 of the secret and one half, and uses it to shift each digit of the
    other half. This is a bijection for any radices, so no cycle walking is needed.
    """

    secret: str = field(repr=False)
    inverse: bool = False

    def numbers(self, digits: Column, radices: Column, tweak: Column) -> Column:
        """Map ``digits`` to new digits below ``radices``. ``tweak`` selects the permutation."""

        def permute(params: Column) -> Column:
            def apply_round(state: Column, round_num: Column) -> Column:
                fixed_half = F.filter(state, lambda _, i: i % 2 != round_num % 2).cast(
                    "array<string>"
                )
                digest = sha2(
                    concat_ws("|", params["context"], round_num, fixed_half), 256
                )
                return evaluate_once(
                    digest, lambda seed: shift_half(state, round_num, seed)
                )

            def shift_half(state: Column, round_num: Column, seed: Column) -> Column:
                def shift_digit(value: Column, i: Column) -> Column:
                    radix = params["radices"][i]
                    offset = pmod(xxhash64(seed, i), radix) * (
                        -1 if self.inverse else 1
                    )
                    shifted = pmod(value + offset, radix).cast("int")
                    return when(i % 2 == round_num % 2, shifted).otherwise(value)

                return transform(state, shift_digit)

            first_round, last_round = (_ROUNDS, 1) if self.inverse else (1, _ROUNDS)
            rounds = sequence(lit(first_round), lit(last_round))
            return aggregate(rounds, digits.cast("array<int>"), apply_round)

        context = concat_ws("|", sha2(lit(self.secret), 256), tweak, size(radices))
        return evaluate_once(
            struct(context.alias("context"), radices.alias("radices")), permute
        )

    def text(self, text: Column, tweak: Column) -> Column:
        """Map digits to digits and letters to letters, preserving case and all other characters."""

        def permute(encoded_chars: Column) -> Column:
            def decode_character(encoded: Column, value: Column) -> Column:
                substituted = char(
                    F.ascii(encoded["character"]) - encoded["value"] + value
                )
                return when(encoded["radix"] > 1, substituted).otherwise(
                    encoded["character"]
                )

            values = self.numbers(encoded_chars["value"], encoded_chars["radix"], tweak)
            return array_join(zip_with(encoded_chars, values, decode_character), "")

        return evaluate_once(transform(split(text, ""), _encode_character), permute)


def _encode_character(character: Column) -> Column:
    def to_struct(value: Column, radix: int) -> Column:
        return struct(
            character.alias("character"),
            value.alias("value"),
            lit(radix).alias("radix"),
        )

    code_point = F.ascii(character)
    ranges = [(ord(first), ord(last)) for first, last in _ALPHABETS]
    cases = (
        when(code_point.between(lo, hi), to_struct(code_point - lo, hi - lo + 1))
        for lo, hi in ranges
    )
    return coalesce(*cases, to_struct(lit(0), 1))
