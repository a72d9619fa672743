"""Parity tests for byte-level BPE against tiktoken and tokenizers on full texts."""

from __future__ import annotations

import base64
import sys
from itertools import batched

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spotledger.llm import bpe
from spotledger.llm.pretokens import get_tokenizer_path
from spotledger.llm.queries import MULTILINGUAL_RANKS, TRAINING_VOCABULARY
from spotledger.llm.vocabulary import from_ranks, load_vocabulary
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_key, create_documents_df

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_TEXT_STRATEGY = st.text(
    " \n\t\r\x1c\u0085\u00a0\u1680\u2003\u205f\u3000.,'astlé1!語", max_size=40
)


def build_tiktoken_encoding(ranks: dict[bytes, int] | None = None) -> tiktoken.Encoding:
    lines = map(
        bytes.split, get_tokenizer_path(MULTILINGUAL_RANKS).read_bytes().splitlines()
    )
    ranks = ranks or {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(get_tokenizer_path(MULTILINGUAL_RANKS))


@pytest.fixture(scope="module")
def expected():
    return build_tiktoken_encoding()


@pytest.fixture(scope="module")
def forgetful(vocabulary):
    return bpe.Encoder(vocabulary, offsets=False, cache_ids=64)


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, vocabulary, expected):
    encoded_df = bpe.encode(
        create_documents_df(spark, enumerate(EDGE_CASE_TEXTS)), vocabulary
    )
    rows_by_id = collect_by_key(bpe.decode(encoded_df, vocabulary))
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        assert rows_by_id[doc_id]["ids"] == expected.encode_ordinary(text or "")
        assert rows_by_id[doc_id]["decoded"] == (text or "")


@settings(deadline=None, max_examples=400)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(max_size=20), min_size=1, max_size=6))
def test_text_splitting_and_small_cache_preserve_token_ids(forgetful, expected, texts):
    [ids] = forgetful.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(expected.encode_ordinary, texts))


def test_matches_tiktoken_across_all_unicode_planes(vocabulary, expected):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, sys.maxunicode, 97),
    ]
    batches = batched(map(chr, code_points), 500)
    texts = [
        "".join(f"a{character} {character}1" for character in batch)
        for batch in batches
    ]
    [ids] = bpe.Encoder(vocabulary, offsets=False).encode(pa.array(texts))
    assert ids.to_pylist() == list(map(expected.encode_ordinary, texts))


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=14),
    st.lists(st.text("ab", max_size=16), min_size=1, max_size=20),
)
def test_from_ranks_builds_equivalent_merges_for_any_rank_order(tokens, texts):
    ranked_tokens = [*(bytes([byte]) for byte in range(256)), *map(str.encode, tokens)]
    ranks = {token: rank for rank, token in enumerate(ranked_tokens)}
    [ids] = bpe.Encoder(from_ranks(ranks), offsets=False, cache_ids=64).encode(
        pa.array(texts)
    )
    assert ids.to_pylist() == list(
        map(build_tiktoken_encoding(ranks).encode_ordinary, texts)
    )


def test_ids_and_offsets_match_tokenizers_library(spark):
    path = get_tokenizer_path(TRAINING_VOCABULARY)
    reference_tokenizer = Tokenizer.from_file(str(path))
    vocabulary = load_vocabulary(path)
    encoded_df = bpe.encode(
        create_documents_df(spark, enumerate(EDGE_CASE_TEXTS)), vocabulary, offsets=True
    )
    rows_by_id = collect_by_key(bpe.decode(encoded_df, vocabulary))
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        encoding = reference_tokenizer.encode(text or "", add_special_tokens=False)
        row = rows_by_id[doc_id]
        assert row["ids"] == encoding.ids
        assert list(zip(row["starts"], row["ends"])) == encoding.offsets
        assert row["decoded"] == (text or "")


def test_decode_replaces_truncated_utf8_and_unknown_ids(spark, vocabulary, expected):
    emoji_ids = expected.encode_ordinary("🦀")
    letter_ids = expected.encode_ordinary("a")
    rows = [
        (0, emoji_ids),
        (1, emoji_ids[:-1] + letter_ids),
        (2, [-5, None, 10**6]),
        (3, None),
    ]
    encoded_df = spark.createDataFrame(rows, "doc_id long, ids array<int>")
    rows_by_id = collect_by_key(bpe.decode(encoded_df, vocabulary))
    assert [rows_by_id[doc_id]["decoded"] for doc_id in range(4)] == [
        "🦀",
        "\ufffda",
        "\ufffd" * 3,
        "",
    ]
    assert rows_by_id[1]["decoded_bytes"] == "🦀".encode()[:-1] + b"a"


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Encoder(
            load_vocabulary(get_tokenizer_path("word_bpe_49k.json")), offsets=False
        )
