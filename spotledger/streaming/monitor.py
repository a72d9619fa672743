"""Deal feed monitoring: edit volume, delivery counts and ingestion delay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spotledger import policy
from spotledger.crm.records import get_timestamped_records
from spotledger.datatypes import BIGINT, DOUBLE, TIMESTAMP_NTZ, fields, struct
from spotledger.functions.expressions import exprs
from spotledger.functions.times import seconds_between
from spotledger.operators.merge import filter_by_keys
from spotledger.operators.shape import union_all
from spotledger.plans.opening import create_trial_run
from spotledger.plans.run import Run
from spotledger.sources.inputs import DataDir
from spotledger.storage.warehouse import Snapshot, Table
from spotledger.streaming.replay import replay
from spotledger.streaming.runner import MicroBatch, process_available

CHANGE_WINDOWS = Table(
    "change_windows",
    struct(
        fields(TIMESTAMP_NTZ, "window_start"),
        fields(BIGINT, "deliveries edits deal_count"),
        fields(TIMESTAMP_NTZ, "last_fetched_at"),
        fields(DOUBLE, "max_delay_seconds"),
    ),
)


def aggregate_deliveries(
    deal_feed: DataFrame, window_minutes: int = policy.POLL_MINUTES
) -> DataFrame:
    """Compute running totals per edit-time window, and per deal and edit within each window.

    Streaming does not support distinct counts, and streaming deduplication would send all records
    of a hot deal to one task. Instead, each deal and edit forms its own group, which is partially
    aggregated before the shuffle. ``is_new`` is true while a group has appeared in only one batch.
    """
    grouping_sets = "'window', NULL, NULL, 'deal', id, NULL, 'edit', id, edited_at"
    return (
        get_timestamped_records(deal_feed, "fetched_at")
        .selectExpr(
            "*", f"window(edited_at, '{window_minutes} minutes').start AS window_start"
        )
        .selectExpr(
            "window_start",
            f"stack(3, {grouping_sets}) AS (kind, deal, instant)",
            "fetched_at",
            f"{seconds_between('edited_at', 'fetched_at')} AS delay_seconds",
            # In a stream this is the batch timestamp, which is checkpointed and stable on replay.
            "current_timestamp() AS batch_time",
        )
        .groupBy("window_start", "kind", "deal", "instant")
        .agg(
            *exprs(
                "count(*) AS deliveries",
                "max(fetched_at) AS last_fetched_at",
                "max(delay_seconds) AS max_delay_seconds",
                "min(batch_time) = max(batch_time) AS is_new",
            )
        )
    )


def update_windows(windows_df: DataFrame, deliveries_df: DataFrame) -> DataFrame:
    """Merge a batch from ``aggregate_deliveries`` into its windows, adding new edits and deals."""
    increments_df = deliveries_df.selectExpr(
        "*",
        "bigint(is_new AND kind = 'edit') AS edits",
        "bigint(is_new AND kind = 'deal') AS deal_count",
    )
    return (
        union_all(
            [filter_by_keys(windows_df, deliveries_df, "window_start"), increments_df]
        )
        .groupBy("window_start")
        .agg(
            *exprs(
                "max(deliveries) AS deliveries",
                "sum(edits) AS edits",
                "sum(deal_count) AS deal_count",
                "max(last_fetched_at) AS last_fetched_at",
                "max(max_delay_seconds) AS max_delay_seconds",
            )
        )
    )


def follow_change_windows(run: Run, deal_feed: DataFrame) -> None:
    """Incrementally update the change windows table from a stream of deals."""

    def process_batch(batch: MicroBatch) -> None:
        def merge_batch(stored: Snapshot) -> Snapshot:
            return stored.patched(update_windows(stored.rows(), batch.rows))

        batch.apply(CHANGE_WINDOWS, merge_batch)

    process_available(
        run, "follow_change_windows", aggregate_deliveries(deal_feed), process_batch
    )


def stream_change_windows(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the feed's delivery, edit and deal counts and max delay per 45-minute edit window."""
    run = create_trial_run(spark, data_dir)
    replay(
        run, "deal_feed", follow_change_windows, ["fetched_at", "id", "lastupdatedate"]
    )
    return run.warehouse.read(CHANGE_WINDOWS)
