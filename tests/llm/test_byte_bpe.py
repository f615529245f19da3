"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import hashlib
import struct

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from eventlake.llm import byte_bpe, plans
from eventlake.llm.byte_bpe import Codec, Vocabulary
from tests.comparing import in_order, query, collect_rows
from tests.llm.builders import (
    assert_colliding_columns_preserved,
    make_corpus,
    make_df,
    with_colliding_columns,
)

BYTES = tuple(bytes([code]) for code in range(256))


def build_tiktoken_encoding(vocabulary: Vocabulary) -> tiktoken.Encoding:
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens) if token}
    return tiktoken.Encoding(
        "test", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )


def encode_token_ids(codec: Codec, text: str) -> list[int]:
    return np.frombuffer(codec.encode(text), "<u4").tolist()


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return plans.load_default_vocabulary()


@pytest.fixture(scope="module")
def encoders(vocabulary) -> tuple[Codec, tiktoken.Encoding]:
    return Codec(vocabulary), build_tiktoken_encoding(vocabulary)


@settings(deadline=None, max_examples=300)
@given(
    st.text(
        st.characters(max_codepoint=0x52F)
        | st.sampled_from("'s \n\x00\u2028\u3000語😀")
    )
)
def test_token_ids_match_tiktoken(encoders, text):
    codec, reference = encoders
    assert encode_token_ids(codec, text) == reference.encode_ordinary(text)


def test_pretokenization_matches_tiktoken_across_code_points():
    # Merges never cross pre-token boundaries, so these reveal how each character was classified.
    merges = [
        prefix + bytes([lead_byte])
        for prefix in (b"a", b"1", b"!")
        for lead_byte in range(256)
    ]
    probe_vocab = Vocabulary((*BYTES, *merges))
    codec = Codec(probe_vocab)
    reference = build_tiktoken_encoding(probe_vocab)
    for start in range(0, 0x40000, 0x800):
        if start != 0xD800:
            text = "".join(
                f"a{chr(code)}1{chr(code)}" for code in range(start, start + 0x800)
            )
            assert encode_token_ids(codec, text) == reference.encode_ordinary(
                text
            ), hex(start)


@settings(deadline=None, max_examples=100)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=14),
    st.text("ab", max_size=40),
)
def test_arbitrary_ranks_match_tiktoken_even_with_unreachable_tokens(tokens, text):
    vocab = Vocabulary((*BYTES, *[token.encode() for token in tokens]))
    assert encode_token_ids(Codec(vocab), text) == build_tiktoken_encoding(
        vocab
    ).encode_ordinary(text)


def test_encodes_very_long_word_in_linear_time(encoders):
    codec, reference = encoders
    assert encode_token_ids(codec, "ab" * 5_000) == reference.encode_ordinary(
        "ab" * 5_000
    )
    assert len(encode_token_ids(codec, "ab" * 500_000)) == 100 * len(
        encode_token_ids(codec, "ab" * 5_000)
    )


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_rows_round_trip(spark, vocabulary, packed):
    texts = [
        None,
        "",
        " ",
        "<|endoftext|>",
        "naïve 語\x00\r\n",
        "again",
        "again",
        "long text " * 200_000,
    ]
    df = with_colliding_columns(
        make_corpus(spark, [(None, text) for text in texts]), "token_ids", "decoded"
    )
    result_df = byte_bpe.decode(byte_bpe.encode(df, vocabulary, packed), vocabulary)
    assert_colliding_columns_preserved(result_df)
    reference = build_tiktoken_encoding(vocabulary)
    expected = [
        (len(reference.encode_ordinary(text or "")), (text or "").encode())
        for text in texts
    ]
    assert collect_rows(result_df, "n_tokens", "decoded") == in_order(expected)


def test_null_ids_and_partial_utf8_sequences_decode_as_bytes(spark):
    ids_df = make_df(
        spark, [(None,), ([],), ([0xC3],), ([97, None, 98],)], "token_ids array<int>"
    )
    decoded_df = byte_bpe.decode(ids_df, Vocabulary(BYTES))
    assert collect_rows(decoded_df, "decoded") == in_order(
        [(b"",), (b"",), (b"\xc3",), (b"ab",)]
    )


def test_empty_corpus_returns_no_rows(spark, vocabulary):
    assert byte_bpe.encode(make_corpus(spark, []), vocabulary).isEmpty()


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary(BYTES[1:])


def test_round_trip_plan_hashes_match_tiktoken(spark, data_root, vocabulary):
    data_dir = data_root / "sf0.01"
    reference = build_tiktoken_encoding(vocabulary)
    expected = []
    for doc_id, text in collect_rows(
        query(data_dir, "SELECT doc_id, text FROM documents")
    ):
        token_ids = reference.encode_ordinary(text)
        hash_inputs = struct.pack(f"<{len(token_ids)}I", *token_ids), text.encode()
        expected.append(
            (
                doc_id,
                len(token_ids),
                *[hashlib.sha256(data).hexdigest() for data in hash_inputs],
            )
        )
    assert collect_rows(plans.token_round_trip(spark, str(data_dir))) == in_order(
        expected
    )
