"""Binary shard format for the packed token ids of a sequence of documents.

All integers are 64-bit little-endian::

    words      the Simple-8b words of all documents
    offsets    the word offset of each block, followed by the total word count
    doc_ids    one per document; 0 for a null id
    sizes      the token count of each document
    footer     the counts of words, blocks, documents and (leading) null ids, then ``MAGIC``

Each document starts a new block, so block boundaries can be derived from the sizes.
"""

from __future__ import annotations

import struct
from array import array
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from spotledger.llm import simple8b
from spotledger.llm.arrays import sizes_to_offsets, run_starts

MAGIC = b"TOKS8B01"
_FOOTER_FORMAT = "<4q8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
_WORD_BYTES = 8


def write_shard(file: pa.NativeFile, documents: Iterable[dict]) -> tuple[int, int]:
    """Stream packed documents to a file and return the document and token counts.

    Each document has a ``doc_id``, ``n_tokens``, ``words`` (as bytes) and ``block_words``.
    Documents with a null id must come first.
    """
    block_words = array("q")
    doc_ids = array("q")
    sizes = array("q")
    n_null_ids = 0
    for document in documents:
        file.write(document["words"])
        block_words.extend(document["block_words"])
        doc_ids.append(document["doc_id"] or 0)
        sizes.append(document["n_tokens"])
        n_null_ids += document["doc_id"] is None
    offsets = sizes_to_offsets(np.array(block_words))
    for table in (offsets, doc_ids, sizes):
        file.write(np.array(table, "<i8").tobytes())
    file.write(
        struct.pack(
            _FOOTER_FORMAT, offsets[-1], len(block_words), len(sizes), n_null_ids, MAGIC
        )
    )
    return len(sizes), sum(sizes)


class ShardReader:
    """Random-access reader for a shard's token ids. Only the index tables are held in memory."""

    def __init__(self, file: pa.NativeFile) -> None:
        footer = file.read_at(_FOOTER_BYTES, max(file.size() - _FOOTER_BYTES, 0))
        if len(footer) < _FOOTER_BYTES or not footer.endswith(MAGIC):
            raise ValueError("This is not a token file, or its end is missing")
        n_words, n_blocks, n_documents, n_null_ids, _ = struct.unpack(
            _FOOTER_FORMAT, footer
        )
        self._file = file
        index_tables = self._read(
            n_words, n_words + n_blocks + 1 + 2 * n_documents
        ).view("<i8")
        self._offsets, doc_ids, sizes = np.split(
            index_tables, [n_blocks + 1, n_blocks + 1 + n_documents]
        )
        self._blocks, _ = simple8b.block_bounds(sizes)
        self.doc_ids = pa.array(doc_ids, mask=np.arange(n_documents) < n_null_ids)
        self.bounds = sizes_to_offsets(sizes)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``, reading only the blocks needed."""
        start_block = np.searchsorted(self._blocks, start, "right") - 1
        stop_block = np.searchsorted(self._blocks, stop)
        values = simple8b.unpack(
            self._read(self._offsets[start_block], self._offsets[stop_block])
        )
        return values[
            start - self._blocks[start_block] : stop - self._blocks[start_block]
        ]

    def document_runs(self, tokens_per_range: int) -> Iterator[tuple[int, int]]:
        """Split the documents into contiguous ranges of roughly ``tokens_per_range`` tokens."""
        range_starts = np.flatnonzero(run_starts(self.bounds[:-1] // tokens_per_range))
        return pairwise([*range_starts.tolist(), len(self.doc_ids)])

    def _read(self, start_word: int, stop_word: int) -> np.ndarray:
        content = self._file.read_at(
            _WORD_BYTES * int(stop_word - start_word), _WORD_BYTES * int(start_word)
        )
        return np.frombuffer(content, "<u8")
