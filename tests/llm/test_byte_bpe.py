"""Test that the backtracking BPE encoder matches tiktoken and that its token ids decode to the original text."""

import sys
import unicodedata
from functools import cache

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    collect_by_doc_id,
    generate_corpus_with_duplicates,
    create_documents_df,
)
from wallglean.llm import byte_bpe
from wallglean.llm.byte_bpe import (
    SPLIT_PATTERN,
    Codec,
    Vocabulary,
    decode_documents,
    encode_documents,
)
from wallglean.llm.inputs import load_byte_vocabulary, tokenizer_file

VOCABULARY_FILES = ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]


def build_codecs(ranks):
    oracle = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return Codec(ranks, SPLIT_PATTERN), oracle


@cache
def codecs(file):
    return build_codecs(Vocabulary.from_rank_file(tokenizer_file(file)).ranks)


def assert_matches_oracle(codec, oracle, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(oracle.encode_ordinary, texts))
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("file", VOCABULARY_FILES)
@settings(deadline=None, max_examples=300)
@given(
    text=st.text(st.characters(exclude_categories=["Cn", "Cs"]))
    | st.text("aeinrst \n'=-0é", max_size=80)
)
def test_matches_tiktoken(file, text):
    assert_matches_oracle(*codecs(file), [text])


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.lists(st.text("ab"), min_size=5),
)
def test_matches_tiktoken_for_any_ranks(tokens, texts):
    tokens = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in tokens
    ]
    assert_matches_oracle(
        *build_codecs({token: rank for rank, token in enumerate(tokens)}), texts
    )


def test_unicode_pretokenization_matches_tiktoken():
    assigned_chars = [
        c
        for c in map(chr, range(sys.maxunicode))
        if unicodedata.category(c) not in ("Cn", "Cs", "Co")
    ]
    assert_matches_oracle(
        *codecs(VOCABULARY_FILES[0]),
        [
            f"a{c}'s  {c}{c}1\n\n{c}"
            for c in assigned_chars[:12_000] + assigned_chars[12_000::50]
        ],
    )


def test_matches_tiktoken_with_long_pieces_and_full_cache(monkeypatch):
    monkeypatch.setattr(byte_bpe, "MEMO_ENTRIES", 100)
    assert_matches_oracle(
        *codecs(VOCABULARY_FILES[0]),
        ["a" * 30_001, "-" * 3_001, " " * 5_000, "theand" * 4_000, "<|endoftext|>"],
    )


def test_encode_decode_documents_round_trip(spark):
    rows, vocabulary, (_, oracle) = (
        generate_corpus_with_duplicates(),
        load_byte_vocabulary(),
        codecs(VOCABULARY_FILES[0]),
    )
    expected = {
        doc_id: (oracle.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    }
    documents_df = create_documents_df(spark, rows)
    assert (
        collect_by_doc_id(
            encode_documents(documents_df, vocabulary, round_trip=True),
            "ids",
            "decoded",
        )
        == expected
    )
    assert (
        collect_by_doc_id(
            decode_documents(encode_documents(documents_df, vocabulary), vocabulary),
            "ids",
            "decoded",
        )
        == expected
    )


def test_unknown_ids_decode_to_null(spark):
    rows = [(1, None), (2, [64, None]), (3, [-1]), (4, [50_256]), (5, [64])]
    encoded_df = spark.createDataFrame(rows, "doc_id bigint, ids array<int>").coalesce(
        1
    )
    decoded_df = decode_documents(encoded_df, load_byte_vocabulary())
    assert collect_by_doc_id(decoded_df, "decoded") == {
        1: b"",
        2: None,
        3: None,
        4: None,
        5: b"a",
    }


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})
