"""Tests that pseudonyms are format-preserving, valid, consistent for equal values and reversible with the key."""

import hashlib
import re
from datetime import datetime
from ipaddress import IPv4Address
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_doc_id, create_documents_df
from wallglean.llm.feistel import ROUNDS, permute_digits
from wallglean.llm.pseudonyms import PII_TYPES, pseudonymise

# All numbers, addresses and secrets here are synthetic or published example values.
VALID_PII_BY_TYPE = {
    "card": [
        "4111111111111111",
        "4111 1111 1111 1111",
        "5555-5555-5555-4444",
        "378282246310005",
        "3782 822463 10005",
    ],
    "iban": [
        "DE89370400440532013000",
        "DE89 3704 0044 0532 0130 00",
        "GB82WEST12345698765432",
    ],
    "date": ["2000-02-29", "29.02.2000", "02/29/2000", "1900-01-01", "2099-12-31"],
    "ssn": ["078-05-1120", "665-99-9999", "667-01-0001", "899-12-3456"],
    "ipv4": ["192.0.2.1", "198.51.100.255"],
    "phone": [
        "+1 (202) 555-0143",
        "202-555-0143",
        "(202) 555-0143",
        "+44 20 7946 0958",
    ],
    "email": [
        "some.one+7@example.com",
        "Some.One+7@Example.com",
        "béa.78@mail3.example.org",
    ],
}
NON_PII_VALUES = [
    *(
        "4111111111111112",
        "x4111111111111111",
        "41111111111111110000000",
        "DE88370400440532013000",
    ),
    *(
        "2001-02-29",
        "31.13.2000",
        "1899-12-31",
        "666-12-3456",
        "123-00-4567",
        "256.1.1.1",
        "1.2.3.4.5",
        "01.2.3.4",
    ),
    *("+1 234 5678", "version 4.0.", "@handle", *EDGE_CASE_TEXTS),
]
PII_VALUES = [value for values in VALID_PII_BY_TYPE.values() for value in values]
SENTENCE = f"Call {VALID_PII_BY_TYPE['phone'][0]}, or\nmail <{VALID_PII_BY_TYPE['email'][0]}>. 😀 4111111111111112 {VALID_PII_BY_TYPE['ipv4'][0]}."


@pytest.fixture(scope="module")
def results(spark):
    texts = [*PII_VALUES, *NON_PII_VALUES, SENTENCE]
    rows_by_id = collect_by_doc_id(
        pseudonymise(
            create_documents_df(spark, list(enumerate(texts))), "first secret"
        ),
        "text",
        "replaced",
    )
    return {text: rows_by_id[doc_id] for doc_id, text in enumerate(texts)}


def symbols(value):
    return re.sub(r"[\W_]", "", value)


def invert_permutation(digits, radices, key):
    digits = list(digits)
    for round_number in range(ROUNDS, 0, -1):
        parts = (
            key,
            str(round_number),
            *(
                " ".join(map(str, numbers))
                for numbers in (radices, digits[round_number % 2 :: 2])
            ),
        )
        seed = hashlib.sha256(":".join(parts).encode()).hexdigest()
        for pos in range(1 - round_number % 2, len(digits), 2):
            shift = int(hashlib.sha256(f"{seed}{pos}".encode()).hexdigest()[:15], 16)
            digits[pos] = (digits[pos] - shift) % radices[pos]
    return digits


@pytest.mark.parametrize("radices", [[10], [3, 26, 7]])
def test_feistel_network_is_a_permutation_invertible_with_the_key(spark, radices):
    domain = [list(digits) for digits in product(*map(range, radices))]
    digits_df = spark.createDataFrame(
        [(digits,) for digits in domain], "digits array<int>"
    )
    pairs = digits_df.select(
        "digits", permute_digits(col("digits"), lit(radices), lit("key"))
    ).collect()
    assert sorted(permuted for _, permuted in pairs) == domain
    assert all(
        invert_permutation(permuted, radices, "key") == digits
        for digits, permuted in pairs
    )


def test_replaces_valid_pii_and_preserves_format(results):
    def to_format_mask(value):
        return re.sub("[A-Za-z]", "a", re.sub("[0-9]", "9", value))

    for pii_type, values in VALID_PII_BY_TYPE.items():
        for value in values:
            pseudonym, replaced_types = results[value]
            assert (replaced_types, to_format_mask(pseudonym)) == (
                [pii_type],
                to_format_mask(value),
            )
            assert pseudonym != value


def test_pseudonyms_are_valid(results):
    pseudonyms = {
        pii_type: [results[value][0] for value in values]
        for pii_type, values in VALID_PII_BY_TYPE.items()
    }
    for card in map(symbols, pseudonyms["card"]):
        assert (
            sum(
                sum(divmod(int(digit) * (1 + i % 2), 10))
                for i, digit in enumerate(card[::-1])
            )
            % 10
            == 0
        )
    for iban in map(symbols, pseudonyms["iban"]):
        assert (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )
    for area, group, serial in (map(int, ssn.split("-")) for ssn in pseudonyms["ssn"]):
        assert 0 < area < 900 and area != 666 and group and serial
    assert all(map(IPv4Address, pseudonyms["ipv4"]))


def test_equal_values_get_consistent_pseudonyms_across_formats(results):
    for pii_type in ("card", "iban", "email"):
        assert (
            len(
                {
                    symbols(results[value][0]).lower()
                    for value in VALID_PII_BY_TYPE[pii_type][:2]
                }
            )
            == 1
        )
    assert (
        len(
            {
                symbols(results[value][0])[-10:]
                for value in VALID_PII_BY_TYPE["phone"][:3]
            }
        )
        == 1
    )
    date_formats = ["%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y"]
    assert (
        len(
            {
                datetime.strptime(results[value][0], fmt)
                for value, fmt in zip(VALID_PII_BY_TYPE["date"], date_formats)
            }
        )
        == 1
    )


def test_non_pii_text_is_unchanged(results):
    assert [results[text] for text in NON_PII_VALUES] == [
        (text, []) for text in NON_PII_VALUES
    ]
    expected = SENTENCE
    for pii_type in ("phone", "email", "ipv4"):
        expected = expected.replace(
            VALID_PII_BY_TYPE[pii_type][0], results[VALID_PII_BY_TYPE[pii_type][0]][0]
        )
    assert results[SENTENCE] == (expected, ["phone", "email", "ipv4"])


def test_different_secret_changes_pseudonyms_without_python_udf_or_shuffle(
    spark, results
):
    card = VALID_PII_BY_TYPE["card"][0]
    result_df = pseudonymise(
        create_documents_df(spark, [(1, card)]),
        "second secret",
        {"card": PII_TYPES["card"]},
    )
    assert result_df.first().text not in (card, results[card][0])
    assert not re.search(
        "EvalPython|InArrow|InPandas|Exchange",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )
