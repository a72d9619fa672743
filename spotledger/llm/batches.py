"""Helpers for processing Arrow batches in Python, in slices that bound worker memory."""

from __future__ import annotations

import ctypes
import pickle
import platform
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spotledger.llm.frames import with_struct_fields

# Keep slices small: the kernels allocate temporary arrays tens of times the size of their input.
SLICE_BYTES = 2 << 20
OUTPUT_ROWS = 8192
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Sequence[Iterable]


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batch size to a few slices, unless it is already configured.

    Spark's default 64 MB batch is held twice off-heap in the executor and again in the worker.
    The setting does not affect results. Operators do not call this; the application should.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(7 * SLICE_BYTES // 2))


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object along with its code. Workers reuse it and its caches across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    schema_ddl: str,
    func: Callable[[pa.Array], Columns],
) -> DataFrame:
    """Add the columns in ``schema_ddl`` by applying ``func`` to slices of ``input_col``.

    Only the input column is sent to Python, and Spark prunes the UDF if no output column is used.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    @arrow_udf(schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in _iter_slices(batches):
            yield _to_record_batch(func(chunk), arrow_schema).to_struct_array()

    # Mark the UDF nondeterministic, or Spark reruns it in a separate worker for each filter on
    # its output columns.
    return with_struct_fields(
        df, compute_udf.asNondeterministic()(input_col), schema.names
    )


def map_slices(
    df: DataFrame, schema_ddl: str, func: Callable[[pa.RecordBatch], Columns]
) -> DataFrame:
    """Map each input slice to any number of output rows matching ``schema_ddl``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_slices(batches):
            yield _to_record_batch(func(chunk), arrow_schema)

    return df.mapInArrow(map_partition, schema_ddl)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    schema_ddl: str,
    func: Callable[[Iterator[dict]], Iterable[tuple]],
    order: Sequence[str] = (),
) -> DataFrame:
    """Stream each group's rows, sorted by ``order``, through ``func`` to produce output rows.

    Unlike ``applyInArrow``, this avoids materializing whole groups and a round trip per group.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record for chunk in _iter_slices(batches) for record in chunk.to_pylist()
        )
        groups = groupby(records, itemgetter(*keys))
        results = (result for _, group in groups for result in func(group))
        for output_rows in batched(results, OUTPUT_ROWS):
            yield _to_record_batch(list(zip(*output_rows)), arrow_schema)

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order)
        .mapInArrow(map_partition, schema_ddl)
    )


class _PickleByValue:
    """Wrapper that unpickles as the wrapped object. Plain pickle stores classes by reference."""

    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def _iter_slices[Batch: (pa.Array, pa.RecordBatch)](
    batches: Iterable[Batch],
) -> Iterator[Batch]:
    """Yield a task's input in slices, releasing unused allocator memory after each batch."""
    for batch in batches:
        yield from _split_batch(batch)
        del batch
        _release_memory()


def _split_batch[Batch: (pa.Array, pa.RecordBatch)](batch: Batch) -> Iterator[Batch]:
    """Recursively halve a batch until each slice fits in ``SLICE_BYTES`` or has a single row."""
    if len(batch) > 1 and batch.nbytes > SLICE_BYTES:
        yield from _split_batch(batch.slice(0, len(batch) // 2))
        yield from _split_batch(batch.slice(len(batch) // 2))
    elif len(batch):
        # Copy, so the last slice does not keep its whole batch alive while the next one is read.
        yield batch.take(np.arange(len(batch)))


def _release_memory() -> None:
    """Return unused memory to the OS so idle workers kept for reuse do not stay at peak size."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
