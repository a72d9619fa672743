"""Incremental refresh of the revenue basket as installments arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spotledger.billing.basket import allocate_dues, compute_placement_shares
from spotledger.billing.dues import extract_dues
from spotledger.datatypes import BIGINT, DOUBLE, fields, struct
from spotledger.operators.merge import merge_rows, prune_to_incoming_keys
from spotledger.plans.opening import initialize_tables, create_trial_run
from spotledger.plans.run import Run
from spotledger.sources.inputs import DataDir
from spotledger.storage.scratch import stage_if_large
from spotledger.storage.warehouse import Snapshot, Table
from spotledger.streaming.replay import replay
from spotledger.streaming.runner import MicroBatch, process_available
from spotledger.tables import BASKET, DUES, ITEMS

# Persist the shares to avoid re-aggregating a large deal's items in every micro-batch.
SHARES = Table(
    "placement_shares",
    struct(
        fields(BIGINT, "main_id channel_id displaylocation_id"), fields(DOUBLE, "share")
    ),
)

# Commit metadata key for the items table version that the shares were computed from.
_ITEMS_VERSION_KEY = "items_version"


def follow_basket(run: Run, deal_feed: DataFrame) -> None:
    """Refresh basket rows for only the installments present in a stream of deals.

    Streaming state holds the latest record for each installment; nulls are filled from the dues
    table. The dues and items tables are only read, and no repairs are run.
    """
    dues, items, basket = initialize_tables(run, [DUES, ITEMS, BASKET])
    shares_df = _get_placement_shares(run, items)
    if not basket.version:
        basket.replaced(allocate_dues(dues.rows(), shares_df)).commit()

    def process_batch(batch: MicroBatch) -> None:
        def refresh_basket(stored: Snapshot) -> Snapshot:
            dues_df = stage_if_large(merge_rows(dues.rows(), batch.rows, DUES.key))
            allocated_df = allocate_dues(
                dues_df, prune_to_incoming_keys(shares_df, dues_df, "main_id")
            )
            # Delete an installment's old rows even if it moved to a deal without placements.
            return stored.patched(allocated_df, cleared=batch.rows)

        batch.apply(BASKET, refresh_basket)

    process_available(run, "follow_basket", extract_dues(deal_feed), process_batch)


def stream_basket_refresh(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Replay the feed's installments and return the incrementally refreshed basket."""
    run = create_trial_run(spark, data_dir)
    replay(
        run, "deal_feed", follow_basket, ["record_id", "id", "lastupdatedate", "dues"]
    )
    return run.warehouse.read(BASKET)


def _get_placement_shares(run: Run, items: Snapshot) -> DataFrame:
    shares = run.warehouse.open(SHARES)
    if shares.marks.get(_ITEMS_VERSION_KEY) != items.version:
        shares = shares.replaced(compute_placement_shares(items.rows()))
        shares = shares.marked(_ITEMS_VERSION_KEY, items.version).commit()
    return shares.rows()
