"""Simple-8b encoding, from Anh and Moffat, "Index compression using 64-bit words" (2010).

The high 4 bits of a word select the count and bit width of the values in the other 60, with the
first value in the lowest bits. Selector 0 is an escape: it stores only the high 4 bits of the next
word's single value, so any 64-bit integer can be encoded. Values are packed in blocks, and no word
crosses a block boundary, so packing is vectorised across blocks and each decodes independently.
"""

from __future__ import annotations

import numpy as np

from spotledger.llm.arrays import sizes_to_offsets, ragged_range

BLOCK_VALUES = 256
PAYLOAD_BITS = 60
ESCAPE = 0
# Values per word and bits per value, indexed by selector.
COUNTS = np.array([0, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
_SINGLE_VALUE_SELECTOR = len(COUNTS) - 1


def block_bounds(row_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split rows into blocks and return the blocks' value offsets and the rows' block offsets."""
    blocks_per_row = -(-row_sizes // BLOCK_VALUES)
    row_indices, block_indices = ragged_range(blocks_per_row)
    block_sizes = np.minimum(
        row_sizes[row_indices] - block_indices * BLOCK_VALUES, BLOCK_VALUES
    )
    return sizes_to_offsets(block_sizes), sizes_to_offsets(blocks_per_row)


def pack(
    values: np.ndarray, block_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily pack non-empty blocks of integers. Return the words and the blocks' word offsets."""
    values = values.astype(np.int64).view(np.uint64)
    value_offsets, selectors = _choose_words(_densest_selectors(values), block_offsets)
    words = selectors.astype(np.uint64) << PAYLOAD_BITS
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        starts = value_offsets[word_indices]
        payload = np.zeros(len(word_indices), np.uint64)
        for slot in range(COUNTS[selector]):
            payload |= values[starts + slot] << int(slot * WIDTHS[selector])
        words[word_indices] |= payload & (2**PAYLOAD_BITS - 1)
    high_bits = values[value_offsets] >> PAYLOAD_BITS
    escape_indices = np.flatnonzero(high_bits)
    word_offsets = np.searchsorted(value_offsets, block_offsets)
    return np.insert(
        words, escape_indices, high_bits[escape_indices]
    ), word_offsets + np.searchsorted(escape_indices, word_offsets)


def unpack(words: np.ndarray) -> np.ndarray:
    """Decode a sequence of complete blocks into signed 64-bit integers."""
    selectors = (words >> PAYLOAD_BITS).astype(np.uint8)
    value_offsets = sizes_to_offsets(COUNTS[selectors])
    values = np.zeros(value_offsets[-1], np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        starts = value_offsets[word_indices]
        payload = words[word_indices]
        width = int(WIDTHS[selector])
        for slot in range(COUNTS[selector]):
            values[starts + slot] = (payload >> slot * width) & (2**width - 1)
    escape_indices = np.flatnonzero(selectors == ESCAPE)
    values[value_offsets[escape_indices]] |= words[escape_indices] << PAYLOAD_BITS
    return values.view(np.int64)


def _densest_selectors(values: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most values starting at each position."""
    best_selectors = np.full(len(values), _SINGLE_VALUE_SELECTOR, np.uint8)
    window_max = values.astype(np.min_scalar_type(values.max(initial=0)))
    for selector in range(_SINGLE_VALUE_SELECTOR - 1, ESCAPE, -1):
        n_extra = COUNTS[selector] - COUNTS[selector + 1]
        window_max = np.maximum(window_max[:-n_extra], window_max[n_extra:])
        fits = window_max < 2 ** int(WIDTHS[selector])
        if not fits.any():
            break
        best_selectors[: len(fits)] -= fits
    return best_selectors


def _choose_words(
    best_selectors: np.ndarray, block_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's start position and selector, advancing all blocks one word at a time."""
    chosen_selectors = np.zeros(len(best_selectors), np.uint8)
    positions = block_offsets[:-1]
    block_ends = block_offsets[1:]
    while len(positions):
        min_selectors = 1 + np.searchsorted(-COUNTS[1:], positions - block_ends)
        chosen_selectors[positions] = selectors = np.maximum(
            best_selectors[positions], min_selectors
        )
        positions = positions + COUNTS[selectors]
        unfinished = positions < block_ends
        positions = positions[unfinished]
        block_ends = block_ends[unfinished]
    positions = np.flatnonzero(chosen_selectors)
    return positions, chosen_selectors[positions]
