"""Streaming ingestion of raw step logs into the funnel history table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spotledger.crm.lines import STEP_LOGS
from spotledger.crm.step_log import append_records, parse_step_logs
from spotledger.functions.expressions import literal
from spotledger.plans.opening import initialize_table, create_trial_run
from spotledger.plans.run import Run
from spotledger.sources.inputs import DataDir
from spotledger.storage.warehouse import Snapshot
from spotledger.streaming.replay import replay
from spotledger.streaming.runner import MicroBatch, process_available
from spotledger.tables import DEALS, STEP_HISTORY


def follow_step_logs(run: Run, api_lines: DataFrame) -> None:
    """Append each step log in a stream of raw API lines to the history table exactly once.

    Records are deduplicated against the IDs already in the table, so duplicates are detected
    however late they arrive and the stream stays stateless.
    """
    initialize_table(run, DEALS)

    def process_batch(batch: MicroBatch) -> None:
        def append_batch(snapshot: Snapshot) -> Snapshot:
            return append_records(run, snapshot, parse_step_logs(batch.rows))

        batch.apply(STEP_HISTORY, append_batch)

    process_available(
        run,
        "follow_step_logs",
        api_lines.filter(f"endpoint = {literal(STEP_LOGS)}"),
        process_batch,
    )


def stream_step_log_append(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Replay the raw step logs as a stream and return the resulting funnel history."""
    run = create_trial_run(spark, data_dir)
    replay(run, "api_lines", follow_step_logs)
    return run.warehouse.read(STEP_HISTORY)
