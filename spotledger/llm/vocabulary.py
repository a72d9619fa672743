"""Load byte-level BPE vocabularies as JSON definitions for the ``tokenizers`` library."""

from __future__ import annotations

import base64
from collections.abc import Mapping
from itertools import pairwise
from pathlib import Path

from tokenizers import Tokenizer, decoders, models, pre_tokenizers


def load_vocabulary(path: str | Path) -> str:
    """Load a ``tokenizers`` file or a ``.tiktoken`` rank file as a JSON tokenizer definition.

    Rank files use the standard byte-level split pattern and no special tokens.
    """
    path = Path(path)
    if path.suffix != ".tiktoken":
        tokenizer = Tokenizer.from_file(str(path))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer.to_str()
    lines = (line.split() for line in path.read_bytes().splitlines() if line)
    return from_ranks({base64.b64decode(token): int(rank) for token, rank in lines})


def from_ranks(ranks: Mapping[bytes, int]) -> str:
    """Build a JSON tokenizer definition that exactly reproduces BPE with these merge ranks."""
    byte_to_char = byte_to_unicode_table()

    def to_unicode(token: bytes) -> str:
        return "".join(byte_to_char[byte] for byte in token)

    merge_pairs = (
        _find_last_merge(token, ranks) for token in sorted(ranks, key=ranks.get)
    )
    merges = [
        (to_unicode(left), to_unicode(right))
        for left, right in filter(None, merge_pairs)
    ]
    token_to_id = {to_unicode(token): rank for token, rank in ranks.items()}
    tokenizer = Tokenizer(models.BPE(token_to_id, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.decoder = decoders.ByteLevel()
    return tokenizer.to_str()


def token_bytes(vocabulary: str) -> list[bytes | None]:
    """Return each token id's bytes by inverting the byte-to-Unicode table, or None if unused."""
    tokenizer = Tokenizer.from_str(vocabulary)
    char_to_byte = {char: byte for byte, char in enumerate(byte_to_unicode_table())}
    id_to_bytes = {
        token_id: bytes(char_to_byte[char] for char in token)
        for token, token_id in tokenizer.get_vocab(with_added_tokens=False).items()
    }
    for token_id, added_token in tokenizer.get_added_tokens_decoder().items():
        id_to_bytes[token_id] = added_token.content.encode()
    return [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 1)]


def byte_to_unicode_table() -> list[str]:
    """Map each byte to its own character if visible, else to the next code point from U+0100."""
    substitutes = map(chr, range(256, 512))
    chars = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in chars
    ]


def _find_last_merge(
    token: bytes, ranks: Mapping[bytes, int]
) -> tuple[bytes, bytes] | None:
    """Return the final pair that BPE merges to form a token, or None if no merge produces it.

    Wherever the token is formed, no earlier merge has crossed its boundaries. The pair is therefore
    the same in every context, and one merge rule per token is enough.
    """
    parts = [bytes([byte]) for byte in token]
    while len(parts) > 2:
        pairs = (left + right for left, right in pairwise(parts))
        candidates = [
            (ranks[pair], idx, pair) for idx, pair in enumerate(pairs) if pair in ranks
        ]
        if not candidates:
            return None
        _, idx, pair = min(candidates)
        parts[idx : idx + 2] = [pair]
    return (parts[0], parts[1]) if len(parts) == 2 else None
