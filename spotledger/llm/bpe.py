"""Byte-level BPE encoding and decoding. Both are map-only and require no shuffle."""

from __future__ import annotations

import os
from functools import cached_property
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from spotledger.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    to_list_array,
)
from spotledger.llm.batches import broadcast, with_computed_columns
from spotledger.llm.frames import sanitize_text
from spotledger.llm.hash_table import HashTable
from spotledger.llm.pretokens import after_words, select_split_rule, split_pretokens
from spotledger.llm.vocabulary import token_bytes

# Capacity of each worker's pre-token cache, in token ids. The cache is reset when full.
CACHE_IDS = 1 << 23
# A tokenizer call costs more than encoding a word, so uncached pre-tokens are concatenated.
_PRETOKENS_PER_STRING = 256
_STRINGS_PER_CALL = 64
_REPLACEMENT = "\N{REPLACEMENT CHARACTER}".encode()


def encode(documents: DataFrame, vocabulary: str, offsets: bool = False) -> DataFrame:
    """Tokenize each full ``text`` into an ``ids`` column, without BOS or EOS tokens.

    ``vocabulary`` comes from ``load_vocabulary``. With ``offsets``, ``starts`` and ``ends`` hold
    each token's span in code points; tokens that split a character all span that character. Null
    or empty text yields no tokens. Rows are encoded independently, so duplicates are preserved.
    """
    encoder_bc = broadcast(documents.sparkSession, Encoder(vocabulary, offsets))
    schema_ddl = "ids array<int>" + (
        ", starts array<int>, ends array<int>" if offsets else ""
    )
    return with_computed_columns(
        documents,
        sanitize_text(),
        schema_ddl,
        lambda texts: encoder_bc.value.encode(texts),
    )


def decode(encoded_df: DataFrame, vocabulary: str) -> DataFrame:
    """Decode each row's ``ids`` into ``decoded_bytes`` and ``decoded`` text columns.

    Token bytes are concatenated before UTF-8 decoding, so a character split across tokens is
    restored. A truncated character is preserved in the bytes and becomes U+FFFD in the text.
    Unknown or null ids also decode to U+FFFD, and a null list decodes to an empty string.
    """
    tokens = [
        _REPLACEMENT if token is None else token for token in token_bytes(vocabulary)
    ]
    lookup_bc = broadcast(encoded_df.sparkSession, pa.array([*tokens, _REPLACEMENT]))
    unknown_id = len(tokens)

    def concat_token_bytes(id_lists: pa.Array) -> list[pa.Array]:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        indices = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        data, byte_offsets = flatten_bytes(lookup_bc.value.take(indices))
        return [
            to_binary_array(
                data,
                byte_offsets[
                    sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
                ],
            )
        ]

    decoded_df = with_computed_columns(
        encoded_df, col("ids"), "decoded_bytes binary", concat_token_bytes
    )
    return decoded_df.withColumn("decoded", sanitize_text("decoded_bytes"))


class Encoder:
    """Batch text encoder that calls the tokenizer only for uncached pre-tokens.

    The cache maps a pre-token's hash to an offset in a pool, which stores its token count followed
    by its token ids.
    """

    def __init__(
        self, vocabulary: str, offsets: bool, cache_ids: int = CACHE_IDS
    ) -> None:
        if select_split_rule(vocabulary) is not after_words:
            raise ValueError(
                "Expected a byte-level vocabulary that leaves the text as it is"
            )
        self._vocabulary = vocabulary
        self._offsets = offsets
        self._cache_ids = cache_ids
        self._byte_counts = np.array(
            [len(token or b"") for token in token_bytes(vocabulary)]
        )
        self._forget(capacity=0)

    def encode(self, texts: pa.Array) -> list[pa.Array]:
        """Return list arrays of token ids and, if enabled, start and end offsets."""
        if self._used >= len(self._pool):
            self._forget(self._cache_ids)
        pretokens = split_pretokens(texts, after_words)
        pool_offsets = self._places.get_or_add(
            pretokens.hashes(),
            lambda miss_indices: self._remember(pretokens.values().take(miss_indices)),
        )
        token_counts = self._pool[pool_offsets]
        id_offsets = sizes_to_offsets(token_counts)
        ids = self._pool[
            np.repeat(pool_offsets + 1 - id_offsets[:-1], token_counts)
            + np.arange(id_offsets[-1])
        ]
        bounds = id_offsets[pretokens.bounds]
        spans = (
            self._character_spans(pretokens.data, ids, bounds) if self._offsets else []
        )
        return [to_list_array(values, bounds) for values in (ids, *spans)]

    def _forget(self, capacity: int) -> None:
        self._places = HashTable(capacity // 2)
        self._pool = np.empty(capacity, np.int32)
        self._used = 0

    def _remember(self, pretokens: pa.Array) -> np.ndarray:
        """Encode pre-tokens, append them to the cache pool and return their pool offsets."""
        ids, bounds = self._library_ids(pretokens)
        entries = np.insert(ids, bounds[:-1], np.diff(bounds))
        start, self._used = self._used, self._used + len(entries)
        if self._used > len(self._pool):
            self._pool = np.resize(self._pool, self._used)
        self._pool[start : self._used] = entries
        return start + bounds[:-1] + np.arange(len(pretokens))

    def _library_ids(self, pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Run the tokenizer and return the flat token ids and each pre-token's bounds in them.

        Pre-tokens are concatenated only where pre-tokenization would split them again.
        """
        data, byte_offsets = flatten_bytes(pretokens)
        keep_boundary = ~np.isin(byte_offsets, after_words(data), kind="table")
        keep_boundary[::_PRETOKENS_PER_STRING] = True
        strings = (
            to_binary_array(data, byte_offsets[keep_boundary])
            .cast(pa.large_string())
            .to_pylist()
        )
        flat_ids: list[int] = []
        for batch in batched(strings, _STRINGS_PER_CALL):
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                flat_ids += encoding.ids
        ids = np.array(flat_ids, np.int32)
        return ids, np.searchsorted(
            sizes_to_offsets(self._byte_counts[ids]), byte_offsets
        )

    def _character_spans(
        self, data: np.ndarray, ids: np.ndarray, bounds: np.ndarray
    ) -> list[np.ndarray]:
        """Convert each token's byte span to code point offsets within its text."""
        byte_to_char = np.cumsum(data & 0xC0 != 0x80) - 1
        byte_offsets = sizes_to_offsets(self._byte_counts[ids])
        starts = byte_to_char[byte_offsets[:-1]]
        ends = byte_to_char[byte_offsets[1:] - 1] + 1
        text_starts = starts[np.repeat(bounds[:-1], np.diff(bounds))]
        return [starts - text_starts, ends - text_starts]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default: Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Tokenizer.from_str(self._vocabulary)
