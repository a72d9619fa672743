"""Split texts at boundaries that no token can span, so each pre-token can be encoded separately.

A text's tokens are the concatenation of its pre-tokens' tokens, so encodings of repeated pre-tokens
can be cached. Each split rule returns the byte offsets at which a new pre-token starts.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from spotledger.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    hash_spans,
    is_whitespace,
)

SplitRule = Callable[[np.ndarray], np.ndarray]

# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_MULTIBYTE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
_PUNCTUATION_BYTES = b".,"
# The marker that SentencePiece uses to represent a space.
SPACE_MARK = "▁"


class Pretokens(NamedTuple):
    """Pre-token byte offsets (``cuts``) into ``data``, and per-text indices (``bounds``) into ``cuts``."""

    data: np.ndarray
    cuts: np.ndarray
    bounds: np.ndarray

    def values(self) -> pa.Array:
        """Return the bytes of each pre-token."""
        return to_binary_array(self.data, self.cuts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each pre-token."""
        return hash_spans(self.data, self.cuts[:-1], self.cuts[1:])


def get_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return Path(directory, name)


def split_pretokens(texts: pa.Array, rule: SplitRule) -> Pretokens:
    """Split a batch of texts into pre-tokens using ``rule``. Empty texts yield no pre-tokens."""
    data, text_offsets = flatten_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[rule(data)] = True
    is_boundary[text_offsets] = True
    split_offsets = np.flatnonzero(is_boundary)
    return Pretokens(data, split_offsets, np.searchsorted(split_offsets, text_offsets))


def after_words(data: np.ndarray) -> np.ndarray:
    """Split where whitespace starts or a period or comma follows a-z, as the byte-level regex does."""
    is_space = is_whitespace(data)
    space_starts = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
    is_ambiguous = (data[space_starts - 1] >= 0x80) & np.isin(
        data[space_starts - 2], _MULTIBYTE_SPACE_BYTES
    )
    punct_offsets = (
        np.flatnonzero(
            np.any([data[1:] == byte for byte in _PUNCTUATION_BYTES], axis=0)
        )
        + 1
    )
    return np.concatenate(
        [
            space_starts[~is_ambiguous],
            punct_offsets[data[punct_offsets - 1] - np.uint8(ord("a")) < 26],
        ]
    )


def before_spaces(data: np.ndarray) -> np.ndarray:
    """Split at the start of each run of spaces, unless it may follow a literal ``SPACE_MARK``."""
    is_space = data == ord(" ")
    return (
        np.flatnonzero(
            is_space[1:] & ~is_space[:-1] & (data[:-1] != SPACE_MARK.encode()[-1])
        )
        + 1
    )


def nowhere(data: np.ndarray) -> np.ndarray:
    """Never split. This is safe for any tokenizer, but only identical texts get cache hits."""
    return np.empty(0, np.int64)


def select_split_rule(tokenizer_json: str) -> SplitRule:
    """Select the finest split rule that leaves the output of a ``tokenizers`` definition unchanged."""
    definition = json.loads(tokenizer_json)
    pre_tokenizer = definition["pre_tokenizer"] or {}
    is_byte_level = (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    may_split_added_tokens = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or len(after_words(np.frombuffer(token["content"].encode(), np.uint8)))
        for token in definition["added_tokens"]
    )
    return after_words if is_byte_level and not may_split_added_tokens else nowhere
