"""Estimate input sizes without triggering a Spark job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Spark reports at least this many bytes for an input of unknown size.
_UNKNOWN_BYTES = 2**62


def input_bytes(df: DataFrame) -> int:
    """Return the size of a DataFrame's input files. An unknown size counts as very large."""
    leaves = df._jdf.queryExecution().withCachedData().collectLeaves()
    return sum(
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )


def known_input_bytes(df: DataFrame) -> int:
    """Return the size of a DataFrame's input files, or 0 if it is unknown."""
    size = input_bytes(df)
    return size if size < _UNKNOWN_BYTES else 0


def is_large(df: DataFrame) -> bool:
    """Return whether a DataFrame's input size exceeds the auto-broadcast join threshold.

    Optimizations that need an extra pass, such as hot key detection, apply only to large inputs.
    """
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return input_bytes(df) > sql_conf.autoBroadcastJoinThreshold()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
