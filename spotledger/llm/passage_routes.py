"""Generate candidate pairs for matching passages against earlier passages in a corpus.

A *window* is a fixed-length word n-gram, and a *passage* is ``PASSAGE_WINDOWS`` consecutive windows
of one document. If a window also occurs in a document with a smaller id, its passage gets a *route*
to a passage of such a document. Routes carry no offsets and may be false positives; they only prune
source passages that cannot produce new matches. A window is misrouted only if its hash collides
with that of an earlier, different window.

Windows are shuffled by hash, and routes are then shuffled by hash to deduplicate them. Both are
packed into compressed columnar *payloads*, at about seven bytes per window. Each mapper
deduplicates locally and emits each hash for only one document, so even a passage that appears in a
third of the corpus does not create a hot key.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from spotledger.llm.arrays import (
    hash_runs,
    mix64,
    ragged_range,
    run_starts,
    split_words,
)
from spotledger.llm.batches import map_groups, map_slices
from spotledger.llm.frames import estimate_num_partitions

PASSAGE_WINDOWS = 256
# Compressed input size per bucket, equivalent to about half a million windows.
BUCKET_INPUT_BYTES = 2 << 20
# Maximum payloads per mapper. Any more and they would be too small to justify their overhead.
MAX_FAN_OUT = 8192
_BITS_WITHIN_BUCKET = 48
_PAYLOAD_SCHEMA = "bucket long, windows binary, routes binary"
_ROUTE_SCHEMA = "doc_id long, passage long, source_id long, source_passage long"


class _ShuffleStage(NamedTuple):
    """Partitioning for one shuffle: hash width, number of hash ranges and buckets per range."""

    bits: int
    ranges: int
    buckets_per_range: int


def passage_routes(texts: DataFrame, window_words: int) -> DataFrame:
    """Return distinct routes from (``doc_id``, ``passage``) to (``source_id``, ``source_passage``).

    ``texts`` must have non-null ``doc_id`` and ``text`` columns.
    """
    stages = _plan_shuffle_stages(estimate_num_partitions(texts, BUCKET_INPUT_BYTES))
    payloads = map_slices(
        texts,
        _PAYLOAD_SCHEMA,
        partial(_build_initial_payloads, window_words, stages[0]),
    )
    for stage in stages[1:]:
        payloads = map_groups(
            payloads, ["bucket"], _PAYLOAD_SCHEMA, partial(_forward_windows, stage)
        )
    for stage in stages:
        payloads = map_groups(
            payloads, ["bucket"], _PAYLOAD_SCHEMA, partial(_forward_routes, stage)
        )
    return map_groups(
        payloads,
        ["bucket"],
        _ROUTE_SCHEMA,
        lambda bucket: _opened(bucket)[1].T.tolist(),
    )


def _plan_shuffle_stages(n_buckets: int) -> list[_ShuffleStage]:
    """Plan the fewest shuffles that progressively split the hash space into one range per bucket."""
    n_stages = max(1, math.ceil(math.log(n_buckets, MAX_FAN_OUT)))
    fan_out = math.ceil(n_buckets ** (1 / n_stages))
    bits = min(63, _BITS_WITHIN_BUCKET + n_buckets.bit_length())
    return [
        _ShuffleStage(bits, fan_out**level, fan_out ** (n_stages - level))
        for level in range(1, n_stages + 1)
    ]


def _build_initial_payloads(
    window_words: int, stage: _ShuffleStage, batch: pa.RecordBatch
) -> list:
    words = split_words(batch["text"])
    rows, positions = ragged_range(
        np.maximum(np.diff(words.bounds) - window_words + 1, 0)
    )
    starts = words.bounds[rows] + positions
    hashes = hash_runs(words.hashes(), starts, starts + window_words) >> 64 - stage.bits
    windows = [
        hashes.view(np.int64),
        batch["doc_id"].to_numpy()[rows],
        positions // PASSAGE_WINDOWS,
    ]
    return list(
        zip(*_partition_into_payloads(stage, *_deduplicate_windows(np.stack(windows))))
    ) or [[], [], []]


def _forward_windows(stage: _ShuffleStage, bucket: Iterator[dict]) -> Iterator[tuple]:
    return _partition_into_payloads(stage, *_opened(bucket))


def _forward_routes(stage: _ShuffleStage, bucket: Iterator[dict]) -> Iterator[tuple]:
    windows, routes = _opened(bucket)
    return _partition_into_payloads(stage, windows[:, :0], routes)


def _partition_into_payloads(
    stage: _ShuffleStage, windows: np.ndarray, routes: np.ndarray
) -> Iterator[tuple]:
    """Partition windows and routes into one payload per hash range. Windows must be sorted by hash."""
    range_width = (
        2**stage.bits // (stage.ranges * stage.buckets_per_range) + 1
    ) * stage.buckets_per_range
    route_hashes = mix64(
        mix64(routes[0].astype(np.uint64)) + routes[1].astype(np.uint64)
    )
    route_ranges = (route_hashes >> 64 - stage.bits).view(np.int64) // range_width
    order = np.argsort(route_ranges, kind="stable")
    keyed_tables = (windows[0] // range_width, windows), (
        route_ranges[order],
        routes[:, order],
    )
    salt = (int(windows[0].sum()) + int(route_hashes.sum())) % stage.buckets_per_range
    for range_id in np.union1d(
        *(ranges[run_starts(ranges)] for ranges, _ in keyed_tables)
    ).tolist():
        bounds = [range_id, range_id + 1]
        parts = (
            table[:, slice(*ranges.searchsorted(bounds))]
            for ranges, table in keyed_tables
        )
        yield range_id * stage.buckets_per_range + salt, *map(_pack_columns, parts)


def _opened(bucket: Iterator[dict]) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a bucket into its deduplicated windows and distinct routes, both incoming and new."""
    payloads = list(bucket)
    first_windows, new_routes = _deduplicate_windows(
        np.hstack([_unpack_columns(row["windows"], 3) for row in payloads])
    )
    routes = _lexsort_table(
        np.hstack(
            [new_routes, *(_unpack_columns(row["routes"], 4) for row in payloads)]
        )
    )
    return first_windows, routes[:, _is_group_start(routes)]


def _deduplicate_windows(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keep the (hash, document, passage) entries of each hash's first document; route the rest to it."""
    windows = windows.take(np.argsort(windows[0]), axis=1)
    is_first = run_starts(windows[0])
    duplicate_indices = np.flatnonzero(~(is_first & np.roll(is_first, -1)))
    sorted_duplicates = windows[:, duplicate_indices] = _lexsort_table(
        windows[:, duplicate_indices]
    )
    sources = sorted_duplicates[:, is_first[duplicate_indices]][
        :, np.cumsum(is_first[duplicate_indices]) - 1
    ]
    is_later = sorted_duplicates[1] > sources[1]
    is_first[duplicate_indices] = ~is_later & _is_group_start(sorted_duplicates)
    routes = _lexsort_table(
        np.vstack([sorted_duplicates[1:], sources[1:]])[:, is_later]
    )
    return windows.compress(is_first, axis=1), routes[:, _is_group_start(routes)]


def _lexsort_table(table: np.ndarray) -> np.ndarray:
    return table[:, np.lexsort(table[::-1])]


def _is_group_start(sorted_table: np.ndarray) -> np.ndarray:
    return np.any(list(map(run_starts, sorted_table)), axis=0)


def _pack_columns(table: np.ndarray) -> bytes:
    """Pack integer columns: delta-encode the first, then byte-shuffle and compress them all."""
    table = np.array(table, "<i8", order="C")
    table[0, 1:] -= table[0, :-1]
    return zstandard.compress(
        table[..., None].view(np.uint8).transpose(0, 2, 1).tobytes(), 1
    )


def _unpack_columns(payload: bytes, n_columns: int) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(payload), np.uint8).reshape(
        n_columns, 8, -1
    )
    table = byte_planes.transpose(0, 2, 1).copy().view("<i8")[..., 0]
    table[0] = np.cumsum(table[0])
    return table
