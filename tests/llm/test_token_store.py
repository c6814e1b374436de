"""Tests that token files round-trip the exact token IDs produced by tokenizing the full texts."""

from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import generate_corpus_with_duplicates, create_documents_df
from wallglean.llm import batches
from wallglean.llm.bit_packing import (
    TokenFile,
    TokenFileWriter,
    required_bit_width,
    pack,
    unpack,
)
from wallglean.llm.inputs import tokenizer_file
from wallglean.llm.token_store import PackingConfig, TokenStore
from wallglean.llm.word_encoder import WordEncoder

WORD_MODEL = "word_bpe_49k.json"
BYTE_MODEL = "byte_bpe_50k.json"
FRAGMENTS = st.sampled_from(
    [" ", "\n", "\x01", "́", " ", "Σ", "'s", "a", "7", "<|endoftext|>"]
)


@cache
def word_encoders():
    model_json = Path(tokenizer_file(WORD_MODEL)).read_text()
    return WordEncoder(model_json), Tokenizer.from_str(model_json)


def build_token_file(ids):
    stream = pa.BufferOutputStream()
    writer = TokenFileWriter(stream, bits=11, block_ids=128)
    writer.add(pa.array([5, 6]), ids, np.array([100, len(ids) - 100]))
    writer.finish()
    return stream.getvalue().to_pybytes()


def test_bit_width_is_minimal_for_vocabulary_size():
    assert [
        required_bit_width(vocab_size)
        for vocab_size in (1, 2, 3, 32_000, 49_408, 65_536, 65_537)
    ] == [1, 1, 2, 15, 16, 16, 17]
    with pytest.raises(ValueError, match="does not fit"):
        pack(np.array([8]), 3)


@pytest.mark.parametrize("bits", range(1, 33))
def test_ids_are_bit_packed_without_padding(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 192)
    packed = pack(ids, bits)
    assert packed == sum(
        int(token_id) << pos * bits for pos, token_id in enumerate(ids)
    ).to_bytes(24 * bits, "little")
    assert unpack(packed, bits, 61, 192).tolist() == ids[61:].tolist()


def test_range_reads_access_only_overlapping_blocks():
    ids = np.arange(1000)
    file_bytes = build_token_file(ids)
    # Deliberately corrupt the first block.
    token_file = TokenFile(pa.BufferReader(b"\xff" + file_bytes[1:]))
    for start, stop in [(128, 129), (255, 257), (130, 1000), (1000, 1000)]:
        assert token_file.ids(start, stop).tolist() == ids[start:stop].tolist()
    with pytest.raises(ValueError, match="block 0"):
        token_file.ids(127, 129)
    with pytest.raises(ValueError, match="not a complete"):
        TokenFile(pa.BufferReader(file_bytes[:-1]))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(FRAGMENTS | st.text(max_size=4)).map("".join), min_size=1, max_size=3
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    encoder, tokenizer = word_encoders()
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    ids, token_counts = encoder.encode(pa.array(texts))
    assert (ids.tolist(), token_counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


@pytest.mark.parametrize("model", [WORD_MODEL, BYTE_MODEL])
def test_store_round_trips_all_documents_in_order(
    spark, tmp_path, configure, monkeypatch, model
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    monkeypatch.setattr(batches, "BATCH_BYTES", 2000)
    rows = [
        (None, "no id"),
        *sorted(
            [
                *generate_corpus_with_duplicates(),
                (2000, "twice"),
                (2000, "twice"),
                (2000, "a tie"),
            ]
        ),
    ]
    tokenizer = Tokenizer.from_file(tokenizer_file(model))
    expected = []
    start = 0
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, len(ids), ids))
        start += len(ids)

    store = TokenStore(spark, str(tmp_path / "token store"))
    packing_config = PackingConfig(
        tokenizer_file(model),
        end_id=2,
        by_word=model == WORD_MODEL,
        block_ids=256,
        file_ids=2000,
    )
    store.write(create_documents_df(spark, rows[::-1]), packing_config)
    (tmp_path / "token store" / "0000000-00000-lost.tokens").write_bytes(
        b"left by a lost executor"
    )

    assert store.manifest().count() > 3
    assert store.read().orderBy("start").collect() == expected
    assert store.read(range(-5, 400)).orderBy("start").collect() == [
        row for row in expected[1:] if -5 <= row[0] < 400
    ]
    assert (
        store.read(raw=True).orderBy("start").first().ids
        == np.array(expected[0][3], "<u4").tobytes()
    )
    with pytest.raises(FileExistsError):
        store.write(create_documents_df(spark, rows), packing_config)
