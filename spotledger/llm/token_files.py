"""Read and write token ids as binary files for a training data loader, sorted by ``doc_id``.

A folder contains ``shards``, in the ``shard_file`` format, and a Parquet ``manifest`` that lists
them in order. Each task attempt writes to a unique file name and only the committed attempt is
recorded in the manifest, so a lost executor leaves at worst an orphan file. Tasks open the shards
through ``pyarrow.fs``, so the folder may be on a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from spotledger.llm import simple8b
from spotledger.llm.arrays import to_binary_array, flatten_lists, to_list_array
from spotledger.llm.batches import map_groups, with_computed_columns
from spotledger.llm.frames import range_partition_id, estimate_num_partitions
from spotledger.llm.shard_file import ShardReader, write_shard
from spotledger.operators.sizing import shuffle_partitions
from spotledger.storage.paths import SharedPath

SHARD_INPUT_BYTES = 1 << 30
_IDS_PER_BATCH = 1 << 19
_WRITE_BUFFER_BYTES = 1 << 20
_SHARD_FIELDS = "shard int, file string, n_documents long, n_tokens long"


def write_token_files(
    encoded: DataFrame, folder: str, shards: int | None = None
) -> None:
    """Write the ``ids`` of every ``doc_id`` to a folder that has no manifest yet.

    The ids are bit-packed before the single shuffle that sorts the documents. ``shards`` defaults
    to one per ``SHARD_INPUT_BYTES`` of input. Null arrays are treated as empty and null elements
    are dropped. Rows with a null ``doc_id`` sort first. Rows with a duplicate ``doc_id`` are all
    kept, ordered by their packed bytes. Empty input produces an empty manifest.
    """
    target = SharedPath(encoded.sparkSession, folder)
    if (target / "manifest").exists():
        raise FileExistsError(f"{folder} already holds token files")
    (target / "shards").make_folder()
    shards_dir = (target / "shards").absolute()

    def write_group(documents: Iterator[dict]) -> Iterator[tuple]:
        first = next(documents)
        file_name = f"{first['shard']:06d}-{uuid.uuid4().hex}.s8b"
        fs, path = _resolve_path(shards_dir, file_name)
        with fs.open_output_stream(path, buffer_size=_WRITE_BUFFER_BYTES) as file:
            counts = write_shard(file, chain([first], documents))
        yield first["shard"], file_name, *counts

    shard = range_partition_id(
        encoded, shards or estimate_num_partitions(encoded, SHARD_INPUT_BYTES)
    )
    rows = encoded.select(shard.alias("shard"), col("doc_id").cast("long"), "ids")
    packed_schema = "n_tokens long, words binary, block_words array<short>"
    packed = with_computed_columns(rows, col("ids"), packed_schema, _pack_rows).drop(
        "ids"
    )
    manifest = map_groups(
        packed, ["shard"], _SHARD_FIELDS, write_group, order=["doc_id", "words"]
    )
    # The unpartitioned window is safe because there is only one row per shard.
    start = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    manifest.withColumn("start", start).write.parquet(str(target / "manifest"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, token ``ids`` and global token offset ``start``."""
    source = SharedPath(spark, folder)
    shards_dir = (source / "shards").absolute()

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            fs, path = _resolve_path(shards_dir, shard["file"])
            with fs.open_input_file(path) as file:
                yield from _read_document_batches(ShardReader(file), shard["start"])

    manifest = spark.read.schema(f"{_SHARD_FIELDS}, start long").parquet(
        str(source / "manifest")
    )
    repartitioned = manifest.repartition(shuffle_partitions(spark))
    return repartitioned.mapInArrow(
        read_shards, "doc_id long, start long, ids array<long>"
    )


def _pack_rows(rows: pa.Array) -> list:
    if rows.flatten().null_count:
        non_null_ids = [
            [x for x in row or [] if x is not None] for row in rows.to_pylist()
        ]
        rows = pa.array(non_null_ids, rows.type)
    ids, bounds = flatten_lists(rows)
    blocks, document_blocks = simple8b.block_bounds(np.diff(bounds))
    words, offsets = simple8b.pack(ids, blocks)
    data = words.astype("<u8").view(np.uint8)
    content = to_binary_array(data, words.itemsize * offsets[document_blocks])
    return [np.diff(bounds), content, to_list_array(np.diff(offsets), document_blocks)]


def _read_document_batches(reader: ShardReader, start: int) -> Iterator[pa.RecordBatch]:
    for first, last in reader.document_runs(_IDS_PER_BATCH):
        bounds = reader.bounds[first : last + 1]
        ids = to_list_array(reader.ids(bounds[0], bounds[-1]), bounds - bounds[0])
        yield pa.record_batch(
            {
                "doc_id": reader.doc_ids[first:last],
                "start": start + bounds[:-1],
                "ids": ids,
            }
        )


def _resolve_path(directory: str, file_name: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop path for Arrow, which needs an escaped URI and ``s3`` instead of ``s3a``."""
    uri = re.sub("^s3a:", "s3:", f"{directory}/{file_name}")
    return FileSystem.from_uri(quote(uri, safe=":/@"))
