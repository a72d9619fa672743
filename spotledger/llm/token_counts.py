"""Exact token counts that tokenize only a small part of the text and need no shuffle.

A text's token count is the sum over its pre-tokens. Each pre-token is looked up in a broadcast
table of frequent pre-tokens, then in a per-worker cache, and is tokenized only if both miss.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import left, lit
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_format
from tokenizers import Tokenizer

from spotledger.llm.arrays import sizes_to_offsets
from spotledger.llm.batches import broadcast, with_computed_columns
from spotledger.llm.frames import sanitize_text
from spotledger.llm.hash_table import HashTable
from spotledger.llm.pretokens import (
    SPACE_MARK,
    Pretokens,
    before_spaces,
    select_split_rule,
    nowhere,
    split_pretokens,
)
from spotledger.llm.vocabulary import load_vocabulary

TABLE_SLOTS = 1 << 18
CACHE_SLOTS = 1 << 22
# The broadcast table is built from up to SAMPLE_SIZE sampled documents, truncated to SAMPLE_CHARS.
# Sampling stops at that limit, so it scans only a few partitions regardless of the input size.
SAMPLE_SIZE = 2000
SAMPLE_CHARS = 2000
SAMPLE_FRACTION = 0.1
COUNT_FIELDS = "n_tokens long"


def count_tokens(
    documents: DataFrame, tokenizer_path: str | Path, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Add ``n_tokens``, the token count of each full ``text``, excluding BOS and EOS tokens.

    ``tokenizer_path`` points to a SentencePiece ``.model``, a ``tokenizers`` file or ``.tiktoken``
    ranks. The broadcast table is built from at most ``sample_size`` random excerpts, which affect
    its hit rate but never the counts. Null or empty text has 0 tokens. Duplicate rows are kept.
    """
    counter = build_token_counter(documents, tokenizer_path, sample_size)
    return with_computed_columns(documents, sanitize_text(), COUNT_FIELDS, counter)


def build_token_counter(
    documents: DataFrame, tokenizer_path: str | Path, sample_size: int = SAMPLE_SIZE
) -> Callable[[pa.Array], list]:
    """Build the batch function behind ``count_tokens``, so it can be composed with others."""
    path = Path(tokenizer_path)
    lengths = (
        SentencePieceLengths(path) if path.suffix == ".model" else BpeLengths(path)
    )
    sample = documents.sample(SAMPLE_FRACTION, seed=0).select(
        left(sanitize_text(), lit(SAMPLE_CHARS))
    )
    texts = pa.array([row[0] for row in sample.take(sample_size)], pa.string())
    counter = broadcast(documents.sparkSession, TokenCounter(lengths, texts))
    return lambda batch: [counter.value.count(batch)]


class TokenCounter:
    """Token counter with a two-tier cache: one built before the broadcast, one per worker."""

    def __init__(
        self, lengths: SentencePieceLengths | BpeLengths, sample: pa.Array
    ) -> None:
        self._lengths = lengths
        self._frequent = HashTable(TABLE_SLOTS)
        pretokens = lengths.split(sample)
        keys, indices, counts = np.unique(
            pretokens.hashes(), return_index=True, return_counts=True
        )
        by_frequency = np.argsort(counts)[np.count_nonzero(counts == 1) :]
        self._frequent.put(
            keys[by_frequency], self._encode(pretokens, indices[by_frequency])
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        pretokens = self._lengths.split(texts)
        keys = pretokens.hashes()
        token_counts = self._frequent.get(keys)
        miss_indices = np.flatnonzero(token_counts < 0)
        token_counts[miss_indices] = self._cache.get_or_add(
            keys[miss_indices],
            lambda uncached: self._encode(pretokens, miss_indices[uncached]),
        )
        return np.diff(sizes_to_offsets(token_counts)[pretokens.bounds])

    def _encode(self, pretokens: Pretokens, indices: np.ndarray) -> np.ndarray:
        strings = pretokens.values().take(indices).cast(pa.large_string()).to_pylist()
        return np.fromiter(map(self._lengths.of, strings), np.int32, len(strings))

    @cached_property
    def _cache(self) -> HashTable:
        return HashTable(CACHE_SLOTS)


class SentencePieceLengths:
    """Pre-tokenization and token counting for a SentencePiece model."""

    def __init__(self, path: Path) -> None:
        model = model_format.ModelProto.FromString(path.read_bytes())
        self._rule, self._prefix = nowhere, ""
        if _can_split_on_spaces(model):
            # Add the dummy prefix once per text, not once per pre-token.
            self._rule = before_spaces
            self._prefix = " " * model.normalizer_spec.add_dummy_prefix
            model.normalizer_spec.add_dummy_prefix = False
        self._model = model.SerializeToString()

    def split(self, texts: pa.Array) -> Pretokens:
        """Split a batch of texts into pre-tokens."""
        texts = texts.cast(pa.string())
        prefixed = pc.binary_join_element_wise(self._prefix, texts, "")
        return split_pretokens(
            pc.if_else(pc.equal(texts, ""), texts, prefixed), self._rule
        )

    def of(self, pretoken: str) -> int:
        """Return the token count of one pre-token."""
        return len(self._processor.encode(pretoken))

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)


class BpeLengths:
    """Pre-tokenization and token counting for a ``tokenizers`` vocabulary."""

    def __init__(self, path: Path) -> None:
        self._vocabulary = load_vocabulary(path)
        self._rule = select_split_rule(self._vocabulary)

    def split(self, texts: pa.Array) -> Pretokens:
        """Split a batch of texts into pre-tokens."""
        return split_pretokens(texts, self._rule)

    def of(self, pretoken: str) -> int:
        """Return the token count of one pre-token."""
        return len(self._tokenizer.encode(pretoken, add_special_tokens=False))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._vocabulary)


def _can_split_on_spaces(model: model_format.ModelProto) -> bool:
    """Return whether the model applies no normalization and no piece crosses a word boundary."""
    pieces = [piece.piece for piece in model.pieces]
    return (
        model.trainer_spec.model_type == model_format.TrainerSpec.BPE
        and not model.trainer_spec.treat_whitespace_as_suffix
        and not model.normalizer_spec.precompiled_charsmap
        and not model.normalizer_spec.remove_extra_whitespaces
        and model.normalizer_spec.escape_whitespaces
        and SPACE_MARK in pieces
        and not any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in pieces)
    )
