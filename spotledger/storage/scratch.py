"""Scratch space for intermediate results that survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spotledger.datatypes import to_ddl
from spotledger.operators.sizing import is_large
from spotledger.session import is_local
from spotledger.storage.paths import SharedPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SCOPE: ContextVar[SharedPath | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> SharedPath:
    """Return the shared directory configured in ``spark.checkpoint.dir``.

    Only a local session may leave it unset, in which case a temporary directory is used.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="spotledger-"))
        checkpoint_dir = sc.getCheckpointDir()
    return SharedPath(spark, checkpoint_dir)


def scratch_path(spark: SparkSession, prefix: str) -> SharedPath:
    """Return a unique scratch path, deleted on scope exit or, if unscoped, on application exit."""
    return _current_folder(spark).unique_child(prefix)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Clean up on exit any scratch space that this thread allocates within the context."""
    with _current_folder(spark).transient_child("scope") as scope_dir:
        token = _SCOPE.set(scope_dir)
        try:
            yield
        finally:
            _SCOPE.reset(token)


def staged(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialize a DataFrame in scratch space and read it back, optionally in another session.

    This truncates the lineage like a checkpoint. Using Parquet also provides size statistics and
    allows column pruning on later reads.
    """
    return _stage_at(df, scratch_path(spark or df.sparkSession, "stage"))


def stage_result(spark: SparkSession, compute: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of ``compute`` and clean up any intermediate data it staged."""
    path = scratch_path(spark, "stage")
    with scratch_scope(spark):
        return _stage_at(compute(), path)


def iterate_until(
    initial_df: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    is_done: Callable[[DataFrame], bool],
) -> DataFrame:
    """Apply ``step`` until ``is_done`` is true, keeping at most two iterations in scratch space."""
    spark = initial_df.sparkSession
    df = staged(initial_df)
    if is_done(df):
        return df
    with ExitStack() as previous_stack:
        while True:
            with ExitStack() as current_stack:
                step_dir = current_stack.enter_context(
                    _current_folder(spark).transient_child("pass")
                )
                path = step_dir / "rows"
                with scratch_scope(spark):
                    df = _stage_at(step(df), path)
                previous_stack.close()
                if is_done(df):
                    result_path = scratch_path(spark, "stage")
                    path.move_to(result_path)
                    return read_parquet(spark, df.schema, result_path)
                previous_stack.push(current_stack.pop_all())


def stage_if_large(df: DataFrame) -> DataFrame:
    """Stage a DataFrame for reuse, unless it is small enough that recomputing it is cheaper."""
    return staged(df) if is_large(df) else df


def write_parquet(df: DataFrame, path: SharedPath) -> None:
    """Write a DataFrame as Parquet to a directory that must not already exist."""
    df.write.parquet(str(path))


def read_parquet(
    spark: SparkSession, schema: StructType, *paths: SharedPath | str
) -> DataFrame:
    """Read Parquet with an explicit schema. Missing columns are null; extra columns are ignored."""
    return spark.read.schema(to_ddl(schema)).parquet(*map(str, paths))


def _stage_at(df: DataFrame, path: SharedPath) -> DataFrame:
    write_parquet(df, path)
    return read_parquet(path.spark, df.schema, path)


def _current_folder(spark: SparkSession) -> SharedPath:
    return SharedPath(
        spark, str(_SCOPE.get() or _application_folder(shared_folder(spark)))
    )


@cache
def _application_folder(shared_dir: SharedPath) -> SharedPath:
    return shared_dir.temporary_child("spotledger")
