"""A keyed Feistel permutation of mixed-radix digit strings, implemented as Spark column expressions."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    char,
    coalesce,
    concat,
    concat_ws,
    conv,
    length,
    lit,
    regexp_extract_all,
    sequence,
    sha2,
    transform,
    when,
    zip_with,
)

from wallglean.functions.values import let, join_with_spaces

ROUNDS = 10

_ALPHABETS = (string.digits, string.ascii_lowercase, string.ascii_uppercase)


def permute_digits(digits: Column, radices: Column, key: Column) -> Column:
    """Apply a keyed bijection to an array of `digits`, each less than the corresponding entry of `radices`.

    The Feistel halves are the even and odd positions. Each round adds an offset to every digit of one half, modulo its
    radix. Offsets are derived with SHA-256 from `key` and the other half, so the mapping is reversible with the key.
    """

    def apply_rounds(radices: Column) -> Column:
        def apply_round(state: Column, round_number: Column) -> Column:
            def is_in_active_half(index: Column) -> Column:
                return (index + round_number) % 2 == 1

            def shift_digit(digit: Column, index: Column, seed: Column) -> Column:
                offset = conv(
                    sha2(concat(seed, index.cast("string")), 256).substr(1, 15), 16, 10
                ).cast("bigint")
                return when(
                    is_in_active_half(index), (digit + offset) % radices[index]
                ).otherwise(digit)

            fixed_half = F.filter(state, lambda _, index: ~is_in_active_half(index))
            seed = sha2(
                concat_ws(
                    ":",
                    key,
                    round_number.cast("string"),
                    join_with_spaces(radices),
                    join_with_spaces(fixed_half),
                ),
                256,
            )
            return let(
                seed,
                lambda seed: transform(
                    state, lambda digit, index: shift_digit(digit, index, seed)
                ),
            )

        return aggregate(
            sequence(lit(1), lit(ROUNDS)), digits.cast("array<bigint>"), apply_round
        )

    return let(radices, apply_rounds)


def split_characters(text: Column) -> Column:
    """Split a single-line string into an array of characters."""
    return regexp_extract_all(text, lit("."), 0)


def permute_characters(text: Column, key: Column) -> Column:
    """Permute an ASCII alphanumeric string, preserving each position's class: digit, lowercase or uppercase."""

    def get_alphabet(character: Column) -> Column:
        return coalesce(
            *(
                when(character.between(alphabet[0], alphabet[-1]), alphabet)
                for alphabet in _ALPHABETS
            )
        )

    def apply_permutation(characters: Column) -> Column:
        alphabets = transform(characters, get_alphabet)
        digits = zip_with(
            characters,
            alphabets,
            lambda character, alphabet: F.ascii(character) - F.ascii(alphabet),
        )
        digits = permute_digits(
            digits, transform(alphabets, lambda alphabet: length(alphabet)), key
        )
        permuted_characters = zip_with(
            digits, alphabets, lambda digit, alphabet: char(F.ascii(alphabet) + digit)
        )
        return array_join(permuted_characters, "")

    return let(split_characters(text), apply_permutation)
