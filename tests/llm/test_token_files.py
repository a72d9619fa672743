"""Round-trip tests for Simple-8b encoding and token files."""

from __future__ import annotations

import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spotledger.llm import simple8b
from spotledger.llm.shard_file import ShardReader
from spotledger.llm.token_files import read_token_files, write_token_files

SCHEMA = "doc_id long, ids array<long>"
VALUE_RUN_STRATEGY = st.tuples(
    st.integers(-(2**63), 2**63 - 1) | st.integers(0, 70), st.integers(1, 130)
)


def pack_simple8b(values: list[int]) -> np.ndarray:
    bounds, _ = simple8b.block_bounds(np.array([len(values)]))
    return simple8b.pack(np.array(values, np.int64), bounds)[0]


def read_token_rows(spark, token_dir) -> list[tuple]:
    rows = read_token_files(spark, str(token_dir)).collect()
    return sorted(
        ((row.start, row.doc_id, row.ids) for row in rows), key=lambda row: row[:2]
    )


def test_packs_selector_in_high_bits_and_first_value_in_low_bits():
    assert pack_simple8b([1, 2, 3, 20_000]).tolist() == [
        12 << 60 | 20_000 << 45 | 3 << 30 | 2 << 15 | 1
    ]


@pytest.mark.parametrize("selector", range(1, 16))
def test_each_selector_packs_values_up_to_its_bit_width(selector):
    count = int(simple8b.COUNTS[selector])
    max_value = 2 ** int(simple8b.WIDTHS[selector]) - 1
    assert (pack_simple8b([max_value] * count) >> 60).tolist() == [selector]
    assert len(pack_simple8b([max_value + 1] * count)) > 1


def test_escapes_values_wider_than_60_bits():
    assert pack_simple8b([5 << 60 | 7]).tolist() == [5, 15 << 60 | 7]


@settings(deadline=None, max_examples=200)
@given(st.lists(st.lists(VALUE_RUN_STRATEGY, max_size=6), min_size=1, max_size=4))
def test_int64_values_round_trip_and_blocks_decode_independently(rows):
    rows = [
        [value for value, run_length in runs for _ in range(run_length)]
        for runs in rows
    ]
    values = np.array(sum(rows, []), np.int64)
    bounds, _ = simple8b.block_bounds(np.array(list(map(len, rows))))
    words, offsets = simple8b.pack(values, bounds)
    assert simple8b.unpack(words).tolist() == values.tolist()
    for block in range(len(bounds) - 1):
        decoded = simple8b.unpack(words[offsets[block] : offsets[block + 1]])
        assert decoded.tolist() == values[bounds[block] : bounds[block + 1]].tolist()


def test_documents_round_trip_in_id_order_across_shards(spark, tmp_path):
    rng = random.Random(1)
    token_dir = tmp_path / "token files"
    doc_ids = [-(2**63), 2**63 - 1, *rng.sample(range(-500, 10**12), 80)]
    rows = [
        (doc_id, rng.choices(range(50_257), k=rng.randint(0, 700)))
        for doc_id in doc_ids
    ]
    write_token_files(spark.createDataFrame(rows, SCHEMA), str(token_dir), shards=7)
    assert len(list(token_dir.glob("shards/*.s8b"))) == 7
    (token_dir / "shards" / "000003-lost-attempt.s8b").write_bytes(b"half a file")

    starts = accumulate((len(ids) for _, ids in sorted(rows)), initial=0)
    assert read_token_rows(spark, token_dir) == [
        (start, *row) for start, row in zip(starts, sorted(rows))
    ]


def test_preserves_duplicate_rows_and_rows_with_nulls(spark, tmp_path):
    rows = [(4, [1, None, 2]), (None, [9]), (3, None), (2, [5]), (2, [5])]
    write_token_files(spark.createDataFrame(rows, SCHEMA), str(tmp_path))
    assert read_token_rows(spark, tmp_path) == [
        (0, None, [9]),
        (1, 2, [5]),
        (2, 2, [5]),
        (3, 3, []),
        (3, 4, [1, 2]),
    ]


def test_writes_empty_table_and_rejects_overwrite(spark, tmp_path):
    write_token_files(spark.createDataFrame([], SCHEMA), str(tmp_path))
    assert read_token_rows(spark, tmp_path) == []
    with pytest.raises(FileExistsError):
        write_token_files(spark.createDataFrame([(1, [1])], SCHEMA), str(tmp_path))


def test_shard_reader_reads_ranges_and_rejects_truncated_file(spark, tmp_path):
    rows = [(1, list(range(1000))), (2, list(range(1000, 1300)))]
    write_token_files(spark.createDataFrame(rows, SCHEMA), str(tmp_path), shards=1)
    [shard] = tmp_path.glob("shards/*.s8b")
    reader = ShardReader(pa.BufferReader(shard.read_bytes()))
    for start, stop in [(0, 1300), (255, 257), (256, 512), (990, 1010), (1300, 1300)]:
        assert reader.ids(start, stop).tolist() == list(range(start, stop))
    with pytest.raises(ValueError, match="token file"):
        ShardReader(pa.BufferReader(shard.read_bytes()[:-3]))
