"""Tests for token counts against reference tokenizers run on the full text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from spotledger.llm.hash_table import HashTable
from spotledger.llm.pretokens import get_tokenizer_path
from spotledger.llm.queries import COUNTING_MODEL
from spotledger.llm.token_counts import SentencePieceLengths, TokenCounter, count_tokens
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_key, create_documents_df


def make_reference_token_counter(name: str):
    path = str(get_tokenizer_path(name))
    if name.endswith(".model"):
        processor = SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text or ""))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(
        SentencePieceLengths(get_tokenizer_path(COUNTING_MODEL)),
        pa.array(["a a  a  a é é"]),
    )


@pytest.fixture(scope="module")
def expected():
    return make_reference_token_counter(COUNTING_MODEL)


@pytest.mark.parametrize(
    "name", [COUNTING_MODEL, "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_edge_case_counts_match_reference_tokenizer(spark, name):
    texts = EDGE_CASE_TEXTS * 2
    reference_counter = make_reference_token_counter(name)
    actual = collect_by_key(
        count_tokens(
            create_documents_df(spark, enumerate(texts)), get_tokenizer_path(name)
        )
    )
    assert [actual[doc_id]["n_tokens"] for doc_id in range(len(texts))] == list(
        map(reference_counter, texts)
    )


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.text("   ▁\n\r\ta.é語\x81", max_size=50) | st.text(), min_size=1, max_size=6
    )
)
def test_pretokenization_handles_repeated_whitespace_and_space_markers(
    counter, expected, texts
):
    assert counter.count(pa.array(texts)).tolist() == list(map(expected, texts))


def test_each_cache_tier_avoids_repeated_tokenizer_calls():
    calls = []

    class SentencePieceLengthsSpy(SentencePieceLengths):
        def of(self, pretoken):
            calls.append(pretoken)
            return super().of(pretoken)

    spy = SentencePieceLengthsSpy(get_tokenizer_path(COUNTING_MODEL))
    counter = TokenCounter(spy, pa.array(["often often once"]))
    assert calls == [" often"]
    for _ in range(2):
        counter.count(pa.array(["often rare rare"]))
    assert calls == [" often", " rare"]


def test_hash_collisions_never_return_wrong_value():
    table = HashTable(4)
    keys = np.arange(12, dtype=np.uint64)
    assert table.get_or_add(keys, lambda indices: indices * 10).tolist() == list(
        range(0, 120, 10)
    )
    assert table.get(keys).tolist() == [-1] * 8 + [80, 90, 100, 110]
