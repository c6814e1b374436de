"""Format-preserving pseudonymisation of PII: personal identifiers, dates and addresses.

A value is replaced only if it is valid for its PII type, and its pseudonym is valid too. The replacement is a keyed
permutation (see `feistel`), so it is deterministic across documents and runs, and distinct values stay distinct.
It needs no lookup table or shuffle and uses only built-in Spark expressions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    date_format,
    datediff,
    floor,
    format_string,
    left,
    length,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
    zip_with,
)

from wallglean.functions.values import let, alias_columns
from wallglean.llm.feistel import split_characters, permute_characters, permute_digits
from wallglean.llm.frames import unique_column_name

# The 73,049 days from 1900 to 2099 are encoded as two-digit mixed-radix numbers.
_MIN_DATE = date(1900, 1, 1)
_DAY_RADICES = [17, 4297]
_MAX_DATE = _MIN_DATE + timedelta(_DAY_RADICES[0] * _DAY_RADICES[1] - 1)

# Date formats, keyed by separator.
_DATE_FORMATS = {"-": "yyyy-MM-dd", ".": "dd.MM.yyyy", "/": "MM/dd/yyyy"}

# A social security number has an area from 1 to 899 but not 666, a group from 1 to 99 and a serial from 1 to 9999.
_SSN_RADICES = [898, 99, 9999]
_INVALID_SSN_AREA = 666


@dataclass(frozen=True)
class PiiType:
    """A PII type, defined by a regex, a validator for its matches and a keyed pseudonymisation function.

    Values must start with a digit, an uppercase letter, `(` or `+`, unless `clue` gives a substring they all contain.
    """

    pattern: str
    is_valid: Callable[[Column], Column]
    pseudonym: Callable[[Column, Column], Column]
    clue: str | None = None


def _strip_non_alphanumeric(value: Column) -> Column:
    return regexp_replace(value, "[^0-9A-Za-z]", "")


def _extract_numbers(value: Column) -> Column:
    return regexp_extract_all(value, lit("[0-9]+"), 0).cast("array<bigint>")


def _interleave(separators: Column, tokens: Column) -> Column:
    return array_join(
        zip_with(
            separators, tokens, lambda separator, token: concat_ws("", separator, token)
        ),
        "",
    )


def _restore_separators(value: Column, chars: Column) -> Column:
    """Replace the alphanumeric characters of `value` with `chars`, preserving its separators."""
    return _interleave(split(value, "[0-9A-Za-z]"), split_characters(chars))


def _luhn_remainder(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    terms = transform(
        split_characters(reverse(digits)).cast("array<int>"), weight_digit
    )
    return aggregate(terms, lit(0), lambda total, term: total + term) % 10


def _pseudonymise_card(value: Column, key: Column) -> Column:
    """Pseudonymise a card number, preserving the first (network) digit and recomputing the Luhn check digit."""
    digits = _strip_non_alphanumeric(value)
    payload = concat(
        digits.substr(1, 1),
        permute_characters(digits.substr(lit(2), length(digits) - 2), key),
    )

    def append_check_digit(payload: Column) -> Column:
        return concat(
            payload,
            pmod(-_luhn_remainder(concat(payload, lit("0"))), lit(10)).cast("string"),
        )

    return _restore_separators(value, let(payload, append_check_digit))


def _iban_remainder(iban: Column) -> Column:
    def accumulate(remainder: Column, char: Column) -> Column:
        return (
            remainder * when(char <= "9", 10).otherwise(100)
            + conv(char, 36, 10).cast("int")
        ) % 97

    return aggregate(
        split_characters(concat(substr(iban, lit(5)), iban.substr(1, 4))),
        lit(0),
        accumulate,
    )


def _pseudonymise_iban(value: Column, key: Column) -> Column:
    """Pseudonymise an IBAN, preserving the country code and recomputing the check digits."""
    country = value.substr(1, 2)

    def build_iban(account: Column) -> Column:
        check_digits = 98 - _iban_remainder(concat(country, lit("00"), account))
        return format_string("%s%02d%s", country, check_digits, account)

    return _restore_separators(
        value,
        let(
            permute_characters(substr(_strip_non_alphanumeric(value), lit(5)), key),
            build_iban,
        ),
    )


def _pseudonymise_ssn(value: Column, key: Column) -> Column:
    area, group, serial = (_extract_numbers(value)[i] for i in range(3))
    digits = array(
        area - 1 - (area > _INVALID_SSN_AREA).cast("int"), group - 1, serial - 1
    )

    def format_ssn(digits: Column) -> Column:
        area, group, serial = (digits[i] + 1 for i in range(3))
        return format_string(
            "%03d-%02d-%04d",
            area + (area >= _INVALID_SSN_AREA).cast("int"),
            group,
            serial,
        )

    return let(permute_digits(digits, lit(_SSN_RADICES), key), format_ssn)


def _pseudonymise_phone(value: Column, key: Column) -> Column:
    """Pseudonymise a phone number, preserving the +1 calling code or the first two digits of any other code."""
    digits = _strip_non_alphanumeric(value)
    prefix_length = (
        when(value.startswith("+1"), 1).when(value.startswith("+"), 2).otherwise(0)
    )
    number = permute_characters(substr(digits, prefix_length + 1), key)
    return _restore_separators(value, concat(left(digits, prefix_length), number))


def _pseudonymise_ipv4(value: Column, key: Column) -> Column:
    """Pseudonymise an IPv4 address, preserving the number of digits in each octet."""

    def lower_bound(octet: Column) -> Column:
        return when(octet < 10, 0).when(octet < 100, 10).otherwise(100)

    octets = _extract_numbers(value)
    radices = transform(
        octets, lambda octet: when(octet < 10, 10).when(octet < 100, 90).otherwise(156)
    )
    digits = permute_digits(
        transform(octets, lambda octet: octet - lower_bound(octet)), radices, key
    )
    return array_join(
        zip_with(
            octets,
            digits,
            lambda octet, digit: (lower_bound(octet) + digit).cast("string"),
        ),
        ".",
    )


def _dispatch_on_date_format(
    value: Column, build_expr: Callable[[str], Column]
) -> Column:
    return coalesce(
        *(
            when(value.contains(separator), build_expr(fmt))
            for separator, fmt in _DATE_FORMATS.items()
        )
    )


def _parse_date(value: Column) -> Column:
    def parse_with_format(fmt: str) -> Column:
        fields = (
            value.substr(fmt.index(field) + 1, len(field))
            for field in ("yyyy", "MM", "dd")
        )
        return concat_ws("-", *fields).try_cast("date")

    return _dispatch_on_date_format(value, parse_with_format)


def _pseudonymise_date(value: Column, key: Column) -> Column:
    offset = datediff(_parse_date(value), lit(_MIN_DATE))
    radix = _DAY_RADICES[1]

    def format_date(digits: Column) -> Column:
        permuted_date = date_add(
            lit(_MIN_DATE), (digits[0] * radix + digits[1]).cast("int")
        )
        return _dispatch_on_date_format(
            value, lambda fmt: date_format(permuted_date, fmt)
        )

    return let(
        permute_digits(
            array(floor(offset / radix), offset % radix), lit(_DAY_RADICES), key
        ),
        format_date,
    )


def _pseudonymise_email(value: Column, key: Column) -> Column:
    """Lowercase and permute the ASCII alphanumerics in an email's local part, preserving the domain."""
    local_part = substring_index(value, "@", 1)
    domain = substring_index(value, "@", -1)
    permuted = permute_characters(
        lower(_strip_non_alphanumeric(local_part)), concat_ws("@", key, lower(domain))
    )
    return concat_ws("@", _restore_separators(local_part, permuted), domain)


# If several patterns match at the same position, the first one listed takes precedence.
PII_TYPES = {
    "email": PiiType(
        r"[\p{L}\d][\p{L}\d._%+-]{0,63}+@(?:[A-Za-z\d-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        lambda value: value.rlike("[0-9A-Za-z].*@"),
        _pseudonymise_email,
        clue="@",
    ),
    "iban": PiiType(
        r"[A-Z]{2}\d{2}(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){3,7}(?: \d{1,3})?)",
        lambda value: _iban_remainder(_strip_non_alphanumeric(value)) == 1,
        _pseudonymise_iban,
    ),
    "card": PiiType(
        r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        lambda value: _luhn_remainder(_strip_non_alphanumeric(value)) == 0,
        _pseudonymise_card,
    ),
    "date": PiiType(
        r"\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4}",
        lambda value: _parse_date(value).between(_MIN_DATE, _MAX_DATE),
        _pseudonymise_date,
    ),
    "ssn": PiiType(
        r"\d{3}-\d\d-\d{4}",
        lambda value: ~value.rlike("^000|^666|^9|-00-|-0000"),
        _pseudonymise_ssn,
    ),
    "ipv4": PiiType(
        r"(?<!\d\.)(?:(?:0|[1-9]\d{0,2})\.){3}(?:0|[1-9]\d{0,2})(?!\.\d)",
        lambda value: array_max(_extract_numbers(value)) <= 255,
        _pseudonymise_ipv4,
    ),
    "phone": PiiType(
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+[1-9](?:\)?[ .-]?\(?\d){7,14}",
        lambda value: ~value.startswith("+1")
        | (length(_strip_non_alphanumeric(value)) == 11),
        _pseudonymise_phone,
    ),
}


def _build_pii_pattern(pii_types: Iterable[PiiType]) -> str:
    return rf"(?<![0-9A-Za-z])(?:{'|'.join(pii_type.pattern for pii_type in pii_types) or '(?!)'})(?![0-9A-Za-z])"


def _find_pii_matches(text: Column, pii_types: Collection[PiiType]) -> Column:
    """Extract PII candidates. If no `clue` is present, a fast path skips ordinary words with one test per character."""
    has_marker = reduce(
        or_,
        (text.contains(pii_type.clue) for pii_type in pii_types if pii_type.clue),
        lit(False),
    )
    fast_pattern = "(?=[0-9A-Z(+])" + _build_pii_pattern(
        pii_type for pii_type in pii_types if not pii_type.clue
    )
    full_matches, fast_matches = (
        regexp_extract_all(text, lit(pattern), 0)
        for pattern in (_build_pii_pattern(pii_types), fast_pattern)
    )
    return when(has_marker, full_matches).otherwise(fast_matches)


def pseudonymise(
    documents: DataFrame,
    secret: str,
    pii_types: Mapping[str, PiiType] = PII_TYPES,
    *,
    report: bool = True,
) -> DataFrame:
    """Pseudonymise valid `pii_types` matches in `text`. If `report` is set, add `replaced`: their types, in order.

    Length and separators are preserved, and a value gets the same pseudonym regardless of punctuation. Matches that
    fail validation or are part of a longer word are left unchanged. Anyone with `secret` can reverse the pseudonyms.
    Keys derived from it appear in query plans, so protect the event log as you would the secret.

    Null or empty text is left unchanged, with no replacements. Texts are never truncated. Rows are processed
    independently, so duplicate rows get identical results and `doc_id` is not required.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")
    pattern = _build_pii_pattern(pii_types.values())

    def build_replacement(value: Column) -> Column:
        branches = []
        for name, pii_type in pii_types.items():
            key = lit(hashlib.sha256(f"{name}:{secret}".encode()).hexdigest())
            replacement = struct(
                *alias_columns(kind=lit(name), text=pii_type.pseudonym(value, key))
            )
            branches.append(
                when(
                    value.rlike(f"^(?:{pii_type.pattern})$"),
                    when(pii_type.is_valid(value), replacement),
                )
            )
        return coalesce(
            *branches, struct(*alias_columns(kind=lit(None).cast("string"), text=value))
        )

    matches_col = unique_column_name(documents, "matches")
    text = col("text")
    matches = col(matches_col)
    rewritten = _interleave(split(text, pattern), matches["text"])
    output_columns = {"text": when(size(matches) > 0, rewritten).otherwise(text)}
    if report:
        output_columns["replaced"] = coalesce(array_compact(matches["kind"]), array())
    replacements = transform(
        _find_pii_matches(text, pii_types.values()), build_replacement
    )
    return (
        documents.withColumn(matches_col, replacements)
        .withColumns(output_columns)
        .drop(matches_col)
    )
