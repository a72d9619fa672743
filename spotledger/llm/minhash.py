"""Build and compare word shingle sets and MinHash signatures within a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from spotledger.llm.arrays import (
    sizes_to_offsets,
    hash_runs,
    mix64,
    ragged_range,
    run_starts,
    split_words,
)

# Each MinHash value in a signature is truncated to this type.
MINHASH_DTYPE = np.dtype("<u2")
# Maximum probability that signature verification rejects a pair at the similarity threshold.
_VERIFICATION_FALSE_NEGATIVE_RATE = 1e-9
_SHINGLES_PER_PRODUCT = 4096


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash LSH settings. ``percent`` is the Jaccard similarity threshold for near duplicates.

    A pair with similarity s shares no band with probability ``(1 - s ** band_rows) ** bands``. With
    the defaults, that is 3e-6 at 0.8, 7e-9 at 0.85 and 4e-13 at 0.9.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_rows: int = 5

    @property
    def hashes(self) -> int:
        """The number of MinHash values in a signature."""
        return self.bands * self.band_rows

    @cached_property
    def least_agreement(self) -> int:
        """The minimum number of matching MinHash values, which near duplicates almost always reach."""
        threshold = self.percent / 100
        trials = self.hashes
        probabilities = (
            math.comb(trials, k) * threshold**k * (1 - threshold) ** (trials - k)
            for k in range(trials + 1)
        )
        return sum(
            cdf <= _VERIFICATION_FALSE_NEGATIVE_RATE
            for cdf in accumulate(probabilities)
        )


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing.

    A text shorter than ``shingle_words`` yields one shingle, and a text with no words yields none.
    """
    words = split_words(texts, lower=True)
    n_words = np.diff(words.bounds)
    counts = np.maximum(n_words - shingle_words + 1, n_words > 0)
    rows, positions = ragged_range(counts)
    starts = words.bounds[rows] + positions
    hashes = hash_runs(
        words.hashes(), starts, starts + np.minimum(n_words, shingle_words)[rows]
    )
    sorted_hashes = (
        np.sort(hashes[start:end]) for start, end in pairwise(sizes_to_offsets(counts))
    )
    return [shingles[run_starts(shingles)] for shingles in sorted_hashes]


def compute_signatures(shingle_sets: Sequence[np.ndarray], n_hashes: int) -> np.ndarray:
    """Compute each set's MinHash signature using multiply-add-shift universal hashing."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    starts = sizes_to_offsets(sizes)[:-1][sizes > 0]
    keys = np.concatenate(shingle_sets) >> 32
    coefficients = mix64(
        mix64(np.arange(1, 2 * n_hashes + 1, dtype=np.uint64))
    ).reshape(n_hashes, 2)
    signatures = np.zeros((len(shingle_sets), n_hashes), MINHASH_DTYPE)
    hashed = np.empty_like(keys)
    for i, (multiplier, offset) in enumerate(coefficients):
        np.multiply(keys, multiplier, out=hashed)
        hashed += offset
        signatures[sizes > 0, i] = np.minimum.reduceat(hashed, starts) >> 32
    return signatures


def unpack_signatures(packed: Sequence[bytes]) -> np.ndarray:
    """Decode packed signatures into a matrix with one signature per row."""
    return np.frombuffer(b"".join(packed), MINHASH_DTYPE).reshape(len(packed), -1)


def verify_band_pairs(
    left: np.ndarray,
    right: np.ndarray,
    candidate_mask: np.ndarray,
    band: int,
    config: MinHashConfig,
) -> np.ndarray:
    """Flag candidate pairs that match in enough MinHash values and share no earlier band."""
    verified = np.zeros_like(candidate_mask)
    for row in np.flatnonzero(candidate_mask.any(axis=1)):
        matches = right[candidate_mask[row]] == left[row]
        earlier_bands = matches.reshape(-1, config.bands, config.band_rows)[:, :band]
        is_new = ~earlier_bands.all(axis=2).any(axis=1)
        verified[row, candidate_mask[row]] = is_new & (
            matches.sum(axis=1) >= config.least_agreement
        )
    return verified


def compute_jaccard_matches(
    shingle_sets: Sequence[np.ndarray], threshold_percent: int
) -> np.ndarray:
    """Return a boolean matrix of the pairs whose exact Jaccard similarity meets the threshold.

    Only off-diagonal entries are meaningful, and an empty set matches nothing. Intersection sizes
    come from multiplying the incidence matrix of shared shingles by its transpose.
    """
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles)
    is_first = run_starts(shingles[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    set_indices = np.repeat(np.arange(len(shingle_sets)), sizes)[order[is_shared]]
    chunks, columns = np.divmod(
        np.cumsum(is_first[is_shared]) - 1, _SHINGLES_PER_PRODUCT
    )
    intersections = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    for start, end in pairwise([*np.flatnonzero(run_starts(chunks)), len(chunks)]):
        incidence = np.zeros((len(shingle_sets), columns[end - 1] + 1), np.float32)
        incidence[set_indices[start:end], columns[start:end]] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return 100 * intersections >= threshold_percent * np.maximum(
        sizes[:, None] + sizes - intersections, 1
    )


def find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest node index reachable from each node of a symmetric adjacency matrix."""
    roots = np.full(len(adjacency), -1)
    for node in range(len(adjacency)):
        frontier = [node] if roots[node] < 0 else []
        while len(frontier):
            roots[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
