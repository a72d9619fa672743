"""Column expressions and sizing helpers shared by the corpus operators."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    broadcast,
    coalesce,
    col,
    from_json,
    get,
    lit,
    make_valid_utf8,
    percentile_approx,
    shiftrightunsigned,
    split,
    transform,
    when,
    xxhash64,
)

from spotledger.operators.sizing import known_input_bytes, shuffle_partitions

WORD = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

# Broadcast threshold: a table with this many ids or positions takes tens of megabytes.
BROADCAST_ENTRIES = 1_000_000


def sanitize_text(col_name: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(col_name).cast("string")), lit(""))


def split_on_whitespace(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty strings."""
    return array_remove(split(text, WHITESPACE_PATTERN), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, regardless of how often or where ``body`` references it.

    A named column does not guarantee this: the optimizer may inline its expression into a filter
    or a lambda, where it is evaluated for every array element.
    """
    return transform(array(value), lambda x: body(x))[0]


def deterministic_uniform(*cols: Column) -> Column:
    """Hash the columns to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*cols), 11) / float(2**53)


def with_struct_fields(
    df: DataFrame, struct_col: Column, field_names: Sequence[str]
) -> DataFrame:
    """Evaluate a struct once and add the given fields as columns, replacing any of the same name."""
    temp_name = "_record" + "_" * max(map(len, df.columns))
    fields = {name: col(temp_name)[name] for name in field_names}
    return df.withColumn(temp_name, struct_col).withColumns(fields).drop(temp_name)


def broadcast_if_small(df: DataFrame, num_entries: int) -> DataFrame:
    """Add a broadcast hint if ``df`` has few fixed-width entries, so joins avoid shuffling text."""
    return broadcast(df) if num_entries <= BROADCAST_ENTRIES else df


def estimate_num_partitions(df: DataFrame, target_bytes: int) -> int:
    """Estimate a partition count from input size, with the shuffle partition count as a minimum."""
    return max(
        shuffle_partitions(df.sparkSession),
        math.ceil(known_input_bytes(df) / target_bytes),
    )


def range_partition_id(documents: DataFrame, num_partitions: int) -> Column:
    """Return each row's partition id, using ascending ``doc_id`` ranges with similar row counts.

    Unlike ``repartitionByRange``, this reads only the ids to compute the bounds, and the bounds are
    stable across retries and repeated uses of the column. Null ids go to partition 0.
    """
    percentages = array_literal(
        [rank / num_partitions for rank in range(1, num_partitions + 1)], "double"
    )
    quantiles = percentile_approx(
        col("doc_id").cast("long"), percentages, 20 * num_partitions
    )
    split_points = sorted(set((documents.select(quantiles).first()[0] or [])[:-1]))
    bounds = array_literal(split_points, "long")
    strides = lit([2**power for power in range(len(split_points).bit_length(), -1, -1)])

    def binary_search_step(low: Column, stride: Column) -> Column:
        exceeds_bound = get(bounds, low + stride - 1) < col("doc_id")
        return when(exceeds_bound, low + stride).otherwise(low)

    return aggregate(strides, lit(0), binary_search_step)


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal that is a single query plan node regardless of its length."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")
