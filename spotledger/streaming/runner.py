"""Exactly-once streaming writes to warehouse tables.

On restart, Spark replays the in-flight micro-batch from its checkpoint. To keep writes idempotent,
each table commits its latest batch ID atomically with its rows and skips batches already committed.
Checkpoints are stored inside the warehouse so that they stay in sync with the tables.

No stream sets a watermark: CRM updates can arrive weeks late, and none may be dropped.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from spotledger.datatypes import to_ddl
from spotledger.plans.run import Run
from spotledger.session import with_settings
from spotledger.sources.inputs import SOURCES
from spotledger.storage.paths import SharedPath
from spotledger.storage.scratch import scratch_scope, staged
from spotledger.storage.warehouse import Snapshot, Table


@dataclass(frozen=True)
class MicroBatch:
    """A single micro-batch of the stream identified by ``name``."""

    run: Run
    name: str
    number: int
    rows: DataFrame

    def apply(self, table: Table, transform: Callable[[Snapshot], Snapshot]) -> None:
        """Apply ``transform`` to the table and commit, unless this batch is already committed."""
        snapshot = self.run.warehouse.open(table)
        if snapshot.marks.get(self.name, -1) >= self.number:
            self.run.report.operation(
                self.name, f"batch {self.number} is already in {table.name}"
            )
            return
        counts = transform(snapshot).marked(self.name, self.number).commit().counts
        self.run.report.operation(
            self.name, f"batch {self.number} went into {table.name}", counts
        )


def read_source_stream(
    spark: SparkSession, source: str, input_dir: SharedPath
) -> DataFrame:
    """Stream Parquet files recursively from a directory using the source's schema."""
    reader = spark.readStream.schema(to_ddl(SOURCES[source]))
    return reader.option("recursiveFileLookup", "true").parquet(str(input_dir))


def process_available(
    run: Run,
    name: str,
    stream_df: DataFrame,
    batch_handler: Callable[[MicroBatch], None],
) -> None:
    """Resume a stream from its checkpoint, process all available data, and stop.

    Streaming aggregations emit only the keys updated in each batch, with their running values.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Fully materialize each batch once, even if it is then skipped, so that its state is saved.
        # Reading it back in the run's own session enables adaptive query execution downstream.
        with scratch_scope(run.spark):
            batch_handler(MicroBatch(run, name, batch_id, staged(batch_df, run.spark)))

    if run.state_partitions:
        stream_df = with_settings(
            stream_df, {"spark.sql.shuffle.partitions": str(run.state_partitions)}
        )
    query = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", str(run.warehouse.root / f"_checkpoints/{name}"))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
